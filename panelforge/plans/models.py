"""Load, staging and mart models, composed from the generic operators.

* ``load``   -- wide extract to long observations: unpivot every period
  column, keep the spec's codes, drop NULL and NaN cells, parse the year.
* ``stage``  -- long observations to a (country, year) panel: pass-through or
  a conditional pivot, optionally with a male-minus-female gap.
* ``mart``   -- a spine panel with the other panels left-joined on its keys.

All three are lazy plans; nothing here triggers a job except the emptiness
check of :func:`load`, which reads at most one row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.functions.columns import year_end
from panelforge.operators.checks import require_non_empty
from panelforge.operators.panel import align, sort_panel, to_panel, with_gap
from panelforge.operators.reshape import existing, rename_geography, slice_by, to_observations
from panelforge.plans.datasets import DATASETS, KEYS, MARTS, DatasetSpec, mart_columns


def load(raw: DataFrame, spec: DatasetSpec, *, check_empty: bool = True,
         require_rows_after_filter: bool = False, prefix: str = "y") -> DataFrame:
    """Wide extract to long observations (``spec.load_columns``).

    The emptiness check runs on the raw extract, before the filters, so a
    filter that matches nothing yields an empty typed table; pass
    ``require_rows_after_filter`` to make that an error too. A filter on
    anything but an id column of the extract raises, naming it.
    """
    raw = rename_geography(raw)
    unknown = [c for c in spec.filters if c not in existing(raw, spec.id_columns)]
    if unknown:
        raise ValueError(f"dataset {spec.name!r} has no id column(s) {unknown} to filter on")
    if check_empty:
        require_non_empty(raw, spec.name)
    kept = slice_by(raw, spec.filters)
    if require_rows_after_filter:
        require_non_empty(kept, f"{spec.name} (after filters {dict(spec.filters)})")
    long = to_observations(kept, spec.id_columns, spec.measure, dataset=spec.name, prefix=prefix)
    return long.select(*spec.load_columns)


def stage(long: DataFrame, spec: DatasetSpec, keys: Sequence[str] = KEYS) -> DataFrame:
    """Long observations to the spec's staging panel (``spec.panel_columns``).

    Other ``keys`` give a panel for each of several deliveries, for example.
    """
    if spec.pivot is None:
        return long.select(*keys, spec.measure)
    p = spec.pivot
    panel = to_panel(long, keys, p.by, p.mapping, spec.measure, p.how)
    if p.delta:
        panel = with_gap(panel, *p.delta)
    return panel


def stage_extract(raw: DataFrame, spec: DatasetSpec, **load_options) -> DataFrame:
    """Staging panel straight from the wide extract, as one lazy plan."""
    return stage(load(raw, spec, **load_options), spec)


def mart(panels: Mapping[str, DataFrame], name: str, *, dated: bool = False,
         ordered: bool | None = None) -> DataFrame:
    """Build a mart from its staging panels.

    ``panels`` maps dataset name to staging panel. The first panel of the
    mart is the spine: only its keys appear, and NULL countries stay
    unmatched. ``dated`` adds a leading ``year_date`` (31 December of the
    year). By default the undated mart is sorted by key, NULLs last, and the
    dated one is not.
    """
    names = MARTS[name]
    spine = panels[names[0]].select(*DATASETS[names[0]].panel_columns)
    others = [panels[n].select(*DATASETS[n].panel_columns) for n in names[1:]]
    cols = mart_columns(name)
    out = align(spine, others, KEYS).select(*cols)
    if dated:
        out = out.select(year_end("year").alias("year_date"), *cols)
    if ordered is None:
        ordered = not dated
    # Sorted by key, NULLs last; rows tied on a repeated key are ordered by
    # their measures so that the order is the same on every run.
    return sort_panel(out, cols) if ordered else out


def relationships(panels: Mapping[str, DataFrame], dated: bool = False) -> DataFrame:
    return mart(panels, "relationships", dated=dated)


def gender_gap(panels: Mapping[str, DataFrame], dated: bool = False) -> DataFrame:
    return mart(panels, "gender_gap", dated=dated)


def mart_from_extracts(extracts: Mapping[str, DataFrame], name: str, **kw) -> DataFrame:
    """A mart computed from raw extracts in one plan (replace-mode semantics)."""
    panels = {n: stage_extract(extracts[n], DATASETS[n]) for n in MARTS[name]}
    return mart(panels, name, **kw)


def year_dates(long: DataFrame) -> DataFrame:
    """Distinct years of a long table with their year-end dates."""
    return long.select("year").distinct().select("year", year_end("year").alias("year_date"))


def men_only(long_accidents: DataFrame) -> DataFrame:
    """Accident figures of men, NULL for other rows (CASE without ELSE)."""
    return long_accidents.select("country", "year", "sex",
                                 F.when(F.col("sex") == "M", F.col("accidents")).alias("accidents_if_m"))
