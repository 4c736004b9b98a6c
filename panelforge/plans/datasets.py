"""The seven indicator datasets and the nine declared output tables.

A :class:`DatasetSpec` says how a delivered wide extract becomes long
observations (id columns, filters, measure name) and how those become a
staging panel (pass-through, or a conditional pivot). Everything else in the
library is generic over entity, period and dimension columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from types import MappingProxyType

from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

KEYS = ("country", "year")


@dataclass(frozen=True)
class PivotSpec:
    """Long rows to panel columns: ``how(measure where by == code)`` per code."""
    by: str
    mapping: MappingProxyType          # code -> output column, in output order
    how: str = "avg"                   # "avg" or "sum"
    delta: tuple[str, str, str] | None = None   # (left, right, out): out = left - right


@dataclass(frozen=True)
class DatasetSpec:
    name: str                          # dataset and table name
    code: str                          # the statistics office's dataset code
    id_columns: tuple[str, ...]        # delivered ids, geography last (as ``country``)
    filters: MappingProxyType          # column -> code or list of codes, ANDed
    measure: str                       # name of the long value column
    load_columns: tuple[str, ...]      # long output columns, in order
    pivot: PivotSpec | None = None     # None: the staging panel passes rows through

    @property
    def dimensions(self) -> tuple[str, ...]:
        """Dimension code columns (ids other than the geography)."""
        return tuple(c for c in self.id_columns if c != "country")

    @property
    def panel_columns(self) -> tuple[str, ...]:
        if self.pivot is None:
            return (*KEYS, self.measure)
        cols = [*KEYS, *self.pivot.mapping.values()]
        if self.pivot.delta:
            cols.append(self.pivot.delta[2])
        return tuple(cols)


def _m(d: dict) -> MappingProxyType:
    return MappingProxyType(dict(d))


# Filter codes and pivot codes the models rely on (sex M/F, the all-sector
# total, the 15-74 age band, the whole-economy sector of the pay gap, and the
# female/male mean-age-at-first-marriage indicators).
SEXES = ("M", "F")
ALL_SECTORS = "TOTAL"
WHOLE_ECONOMY = "B-S_X_O"
AGE_15_74 = "Y15-74"
AGE_WOMEN, AGE_MEN = "FAGEMAR1", "MAGEMAR1"

MARRIAGE_RATE = DatasetSpec(
    "marriage_rate", "tps00206", ("freq", "indic_de", "country"), _m({}),
    "marriage_rate", ("country", "year", "marriage_rate"))
DIVORCE_RATE = DatasetSpec(
    "divorce_rate", "tps00216", ("freq", "indic_de", "country"), _m({}),
    "divorce_rate", ("country", "year", "divorce_rate"))
AGE_AT_MARRIAGE = DatasetSpec(
    "age_at_marriage", "tps00014", ("freq", "indic_de", "country"), _m({}),
    "age_at_marriage", ("indic_de", "country", "year", "age_at_marriage"),
    PivotSpec("indic_de", _m({AGE_WOMEN: "age_at_marriage_f", AGE_MEN: "age_at_marriage_m"}), "avg"))
GENDER_PAY_GAP = DatasetSpec(
    "gender_pay_gap", "sdg_05_20", ("freq", "unit", "nace_r2", "country"),
    _m({"nace_r2": WHOLE_ECONOMY}),
    "gender_pay_gap", ("country", "year", "gender_pay_gap"))
HOURS_WORKED = DatasetSpec(
    "hours_worked", "lfsa_ewhan2",
    ("freq", "nace_r2", "wstatus", "worktime", "age", "sex", "unit", "country"),
    _m({"sex": list(SEXES)}),
    "hours_worked", ("country", "year", "sex", "hours_worked"),
    PivotSpec("sex", _m({"M": "hours_worked_m", "F": "hours_worked_f"}), "avg",
              ("hours_worked_m", "hours_worked_f", "hours_worked_delta")))
ACCIDENTS = DatasetSpec(
    "accidents", "hsw_n2_01", ("freq", "unit", "nace_r2", "sex", "country"),
    _m({"sex": list(SEXES), "nace_r2": ALL_SECTORS}),
    "accidents", ("country", "year", "sex", "accidents"),
    PivotSpec("sex", _m({"M": "accidents_m", "F": "accidents_f"}), "sum"))
EMPLOYED = DatasetSpec(
    "employed", "lfsa_eegan2", ("freq", "unit", "sex", "age", "nace_r2", "country"),
    _m({"sex": list(SEXES), "age": AGE_15_74, "nace_r2": ALL_SECTORS}),
    "employed", ("country", "year", "sex", "employed"),
    PivotSpec("sex", _m({"M": "employed_m", "F": "employed_f"}), "avg"))

DATASETS = MappingProxyType({s.name: s for s in (
    MARRIAGE_RATE, DIVORCE_RATE, AGE_AT_MARRIAGE, GENDER_PAY_GAP,
    HOURS_WORKED, ACCIDENTS, EMPLOYED)})


def only(spec: DatasetSpec, **codes: object) -> DatasetSpec:
    """``spec`` whose load keeps only these codes, besides its own filters."""
    return replace(spec, filters=_m({**spec.filters, **codes}))


def with_filters(filters: Mapping[str, Mapping[str, object]]) -> Mapping[str, DatasetSpec]:
    """All datasets with ``filters`` (dataset -> column -> codes) in place of the built-in ones.

    A dataset that ``filters`` leaves out is loaded whole. ``DATASETS`` stays as it is.
    """
    unknown = sorted(set(filters) - set(DATASETS))
    if unknown:
        raise ValueError(f"filters for unknown dataset(s) {unknown}")
    return _m({n: replace(s, filters=_m(filters.get(n, {}))) for n, s in DATASETS.items()})


# The two marts: a spine panel and the panels attached to it, in column order.
RELATIONSHIPS_PANELS = ("marriage_rate", "divorce_rate", "age_at_marriage", "gender_pay_gap")
GENDER_GAP_PANELS = ("hours_worked", "gender_pay_gap", "accidents", "employed")
MARTS = MappingProxyType({"relationships": RELATIONSHIPS_PANELS, "gender_gap": GENDER_GAP_PANELS})

# Aggregate areas that distort cross-country means (exact codes).
AGGREGATE_AREAS = ("XU36", "XE19")


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, D, DT = StringType(), LongType(), DoubleType(), DateType()


def panel_schema(spec: DatasetSpec) -> StructType:
    return _schema(*[(c, S if c == "country" else L if c == "year" else D)
                     for c in spec.panel_columns])


def mart_columns(mart: str) -> tuple[str, ...]:
    cols: list[str] = list(KEYS)
    for name in MARTS[mart]:
        cols += [c for c in DATASETS[name].panel_columns if c not in KEYS]
    return tuple(cols)


def mart_schema(mart: str, dated: bool = True) -> StructType:
    fields = [("year_date", DT)] if dated else []
    fields += [(c, S if c == "country" else L if c == "year" else D) for c in mart_columns(mart)]
    return _schema(*fields)


def load_schema(spec: DatasetSpec) -> StructType:
    return _schema(*[(c, L if c == "year" else D if c == spec.measure else S)
                     for c in spec.load_columns])


# Declared tables: seven staging panels and two dated, partitioned marts.
DECLARED = MappingProxyType({
    **{f"staging.{n}": panel_schema(s) for n, s in DATASETS.items()},
    "analytics.relationships": mart_schema("relationships"),
    "analytics.gender_gap": mart_schema("gender_gap"),
})
NAMESPACES = ("load", "staging", "analytics")
