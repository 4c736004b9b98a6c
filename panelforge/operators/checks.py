"""Data checks and profiles: emptiness, dimension codes, key audits.

Profiles are single-scan aggregates: the dimension columns are unpivoted into
(dimension, value) pairs and aggregated with partial (map-side) aggregation,
so a hot code costs one row per task in the shuffle, never a big group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class EmptyExtractError(ValueError):
    """A dataset that must hold rows holds none."""


def require_non_empty(df: DataFrame | None, name: str) -> DataFrame:
    """Return ``df`` unchanged, or raise naming the dataset when it has no rows."""
    if df is None or df.isEmpty():
        raise EmptyExtractError(f"dataset {name!r} is empty or missing")
    return df


def require_all_non_empty(frames: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    """Check several datasets in one small job; raise naming the first empty one.

    Each dataset contributes at most one row with no columns read, so the job
    touches only the first split of each input.
    """
    probes = [df.select(F.lit(name).alias("dataset")).limit(1) for name, df in frames.items()]
    if not probes:
        return frames
    union = probes[0]
    for p in probes[1:]:
        union = union.unionByName(p)
    present = {r.dataset for r in union.collect()}
    for name in frames:
        if name not in present:
            raise EmptyExtractError(f"dataset {name!r} is empty or missing")
    return frames


def dimension_values(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Every distinct code present in each dimension column.

    One row per (dimension, value); a column holding NULL yields one row with
    a NULL value. Values compare exactly (case, spaces, Unicode).
    """
    long = df.select(*[F.col(d).cast("string").alias(d) for d in dims]) \
             .unpivot([], list(dims), "dimension", "value")
    return long.distinct()


def dimension_profile(df: DataFrame, dims: Sequence[str], lg_k: int = 14) -> DataFrame:
    """Per dimension: rows, NULL rows and an approximate distinct count.

    Each dimension gets a mergeable HyperLogLog sketch (``hll_sketch_agg``,
    2^lg_k buckets, about 0.8% relative standard error at lg_k = 14, exact
    for small cardinalities). The sketch is a compact binary object merged
    across tasks, so the profile costs one scan and constant memory whatever
    the cardinality. Sketches skip the empty string, which is counted apart.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for d in dims:
        aggs += [F.count(F.when(F.col(d).isNull(), 1)).alias(f"n_{d}"),
                 (F.hll_sketch_estimate(F.hll_sketch_agg(F.col(d), lg_k))
                  + F.coalesce(F.max(F.when(F.col(d) == "", 1)), F.lit(0))).alias(f"a_{d}")]
    one = df.agg(*aggs)
    stack = F.stack(F.lit(len(dims)), *[x for d in dims for x in
                                        (F.lit(d), F.col(f"n_{d}"), F.col(f"a_{d}"))])
    return one.select(F.col("_rows").alias("row_count"), stack.alias("dimension", "null_rows", "approx_distinct")) \
              .select("dimension", F.col("row_count").cast("bigint"),
                      F.col("null_rows").cast("bigint"), F.col("approx_distinct").cast("bigint"))


def key_counts(panel: DataFrame, keys: Sequence[str] = ("country", "year")) -> DataFrame:
    """Rows per key; NULL keys form their own groups."""
    return panel.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def key_audit(panel: DataFrame, keys: Sequence[str] = ("country", "year"),
              entity: str = "country") -> DataFrame:
    """One row: row_count, distinct non-NULL keys, duplicated keys, NULL-entity rows."""
    per_key = key_counts(panel, keys)
    named = F.col(entity).isNotNull()
    return per_key.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.when(named, 1)).cast("bigint").alias("distinct_keys"),
        F.count(F.when(named & (F.col("row_count") > 1), 1)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(~named, F.col("row_count"))), F.lit(0)).cast("bigint").alias("null_country_rows"))


def unmergeable_keys(panel: DataFrame, keys: Sequence[str] = ("country", "year"),
                     entity: str = "country") -> DataFrame:
    """Keys a merge must set aside: NULL entity, or a key held by several rows.

    One row per such key with how many rows carry it. For NULL entities the
    key is the remaining key columns (e.g. one row per year).
    """
    per_key = key_counts(panel, keys)
    return per_key.where(F.col(entity).isNull() | (F.col("row_count") > 1))


def code_matches(df: DataFrame, column: str, codes: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` equals each code exactly; zero when none."""
    aggs = [F.count(F.when(F.col(column) == F.lit(c), 1)).alias(f"c{i}") for i, c in enumerate(codes)]
    stack = F.stack(F.lit(len(codes)), *[x for i, c in enumerate(codes) for x in (F.lit(c), F.col(f"c{i}"))])
    return df.agg(*aggs).select(stack.alias("code", "matching_rows")) \
             .select(F.lit(column).alias("column"), "code", F.col("matching_rows").cast("bigint"))
