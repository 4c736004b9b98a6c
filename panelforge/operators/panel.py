"""Indicator panels: conditional pivots, gaps, spine joins, ordering.

A panel is meant to hold one row per (entity, period). Pivots are written as
conditional aggregates (``avg(CASE WHEN ...)``) rather than ``groupBy.pivot``:
that needs one exchange instead of two, keeps unknown categories as groups,
and lets the partial (map-side) aggregation collapse a hot key before the
shuffle. Joins are left equi-joins on the spine's keys; Spark and adaptive
execution choose the algorithm from measured sizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AGGS = {"avg": F.avg, "sum": F.sum, "min": F.min, "max": F.max, "count": F.count}


def pivot_columns(by: str, mapping: Mapping[str, str], value: str, how: str = "avg") -> list[Column]:
    """One conditional aggregate per category code: ``how(value if by == code)``.

    A category with no cell in a group gives NULL (also for ``sum``).
    """
    agg = _AGGS[how]
    return [agg(F.when(F.col(by) == F.lit(code), F.col(value))).alias(out)
            for code, out in mapping.items()]


def to_panel(df: DataFrame, keys: Sequence[str], by: str, mapping: Mapping[str, str],
             value: str, how: str = "avg") -> DataFrame:
    """Long observations to one row per distinct key, one column per category.

    Rows whose category is not in ``mapping`` still make a group (with NULL
    measures); NULL keys form their own group.
    """
    return df.groupBy(*keys).agg(*pivot_columns(by, mapping, value, how))


def with_gap(df: DataFrame, left: str, right: str, out: str) -> DataFrame:
    """Append ``left - right``; NULL when either side is NULL."""
    return df.withColumn(out, F.col(left) - F.col(right))


def align(spine: DataFrame, panels: Sequence[DataFrame], keys: Sequence[str],
          how: str = "left") -> DataFrame:
    """Attach panels to a spine, each joined on the spine's keys.

    Every spine row stays; no match gives NULLs; NULL keys never match;
    k matches repeat the spine row k times. Each panel should carry only its
    keys and the measures to attach.
    """
    out = spine
    for panel in panels:
        out = out.join(panel, list(keys), how)
    return out


def order_columns(keys: Sequence[str], nulls_last: bool = True) -> list[Column]:
    return [F.col(k).asc_nulls_last() if nulls_last else F.col(k).asc_nulls_first() for k in keys]


def sort_panel(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending multi-key sort, NULLs last, strings by code point."""
    return df.orderBy(*order_columns(keys))


def preview(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` in key order (a top-k, not a sort)."""
    if order_by:
        return df.orderBy(*order_columns(order_by)).limit(n)
    return df.limit(n)
