"""Projections, filters and wide-to-long reshaping.

Every operator is a lazy ``DataFrame -> DataFrame`` function. Filters on id
columns are plain column predicates, so Catalyst pushes them through the
unpivot (``Expand``) into the Parquet scan; period columns are resolved from
the schema while the plan is built, so only the columns an operator needs are
read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.functions.columns import present
from panelforge.functions.labels import period_columns

GEOGRAPHY_HEADERS = ("geo", "geo\\TIME_PERIOD")


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns that exist; names that are absent are ignored.

    Column order, types and values are unchanged.
    """
    present_names = set(df.columns)
    todo = {old: new for old, new in mapping.items() if old in present_names}
    return df.withColumnsRenamed(todo) if todo else df


def rename_geography(df: DataFrame, target: str = "country") -> DataFrame:
    """Name the delivered geography header ``country``; no-op when already so."""
    if target in df.columns:
        return df
    return rename(df, {h: target for h in GEOGRAPHY_HEADERS})


def project(df: DataFrame, *columns: str, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Pick, order and alias columns. Never removes duplicate rows."""
    aliases = aliases or {}
    return df.select(*[F.col(c).alias(aliases.get(c, c)) for c in columns])


def slice_by(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Keep rows whose codes match exactly; several conditions are ANDed.

    A scalar value means equality, a list or tuple means membership. Matching
    is case- and space-sensitive and NULL never matches.
    """
    cond = None
    for name, wanted in conditions.items():
        if isinstance(wanted, (list, tuple, set, frozenset)):
            c = F.col(name).isin(list(wanted))
        else:
            c = F.col(name) == F.lit(wanted)
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any listed double column is NULL or NaN.

    Zeros and negative values stay. (``isNotNull`` alone would keep NaN.)
    """
    cond = None
    for c in columns:
        cond = present(c) if cond is None else cond & present(c)
    return df if cond is None else df.where(cond)


def drop_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL; NaN cells stay."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def existing(df: DataFrame, names: Iterable[str]) -> list[str]:
    """The names that are columns of ``df``, in the given order."""
    have = set(df.columns)
    return [n for n in names if n in have]


def to_long(df: DataFrame, ids: Sequence[str], value: str, *,
            periods: Sequence[str] | None = None, variable: str = "period",
            drop_nulls: bool = False) -> DataFrame:
    """Wide to long, keeping period labels as strings.

    ``ids`` are kept as they exist in ``df``. With ``periods`` only those
    columns are unpivoted (and so only they are read); otherwise every other
    column is. ``drop_nulls`` removes NULL cells but keeps NaN, as SQL
    ``UNPIVOT`` does.
    """
    id_cols = existing(df, ids)
    if periods is None:
        periods = [c for c in df.columns if c not in set(id_cols)]
    missing = [p for p in periods if p not in df.columns]
    if missing:
        raise ValueError(f"period columns not in the frame: {missing}")
    out = df.unpivot(id_cols, list(periods), variable, value)
    return drop_null(out, [value]) if drop_nulls else out


def to_long_checked(df: DataFrame, ids: Sequence[str], value: str, *,
                    variable: str = "period", dataset: str = "",
                    prefix: str = "y") -> DataFrame:
    """Dynamic unpivot: every non-id column must be a period label.

    A stray column (for example ``note`` or ``y2020-Q1``) raises while the
    plan is built, naming the column, instead of failing deep in a job.
    NULL and NaN cells are kept.
    """
    id_cols = existing(df, ids)
    labels = [label for label, _ in period_columns(df.columns, id_cols, dataset, prefix)]
    return df.unpivot(id_cols, labels, variable, value)


def to_observations(df: DataFrame, ids: Sequence[str], value: str, *,
                    year: str = "year", dataset: str = "", prefix: str = "y",
                    periods: Sequence[str] | None = None,
                    drop: str = "missing") -> DataFrame:
    """Wide to long with the period parsed into a BIGINT ``year``.

    Labels are parsed from the schema while the plan is built (a stray label
    raises, naming it), and the unpivot emits the year text directly, so the
    only per-row work is a cast. ``drop`` is ``"missing"`` (NULL and NaN
    cells give no row), ``"null"`` (only NULL does) or ``"none"``.
    """
    id_cols = existing(df, ids)
    parsed = period_columns(df.columns, id_cols, dataset, prefix)
    if periods is not None:
        wanted = set(periods)
        parsed = [(label, y) for label, y in parsed if label in wanted]
    if not parsed:
        raise ValueError(f"no period columns in dataset {dataset!r}")
    values = [F.col(label).alias(str(y)) for label, y in parsed]
    long = df.unpivot(id_cols, values, year, value)
    long = long.withColumn(year, F.col(year).cast("bigint"))
    if drop == "missing":
        return drop_missing(long, [value])
    if drop == "null":
        return drop_null(long, [value])
    return long
