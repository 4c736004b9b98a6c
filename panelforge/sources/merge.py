"""Idempotent upsert of a keyed frame into a versioned table.

``upsert(target, source, keys)`` is the relational core: target rows whose
key the source does not carry, plus every source row. A matched key has all
its other columns replaced (NULLs included), a new key is inserted, and no
target row is ever deleted. Applying the same source twice gives the same
table.

:func:`merge_into` writes the merged rows once, to a new folder of the table,
and then publishes them (:mod:`panelforge.sources.versions`). When the table is
partitioned by a column that is a function of the key (``year_date`` of
``year``), only the partitions the source touches are read and written. A run
that stops before it publishes has changed nothing, and readers see the table
before or after a merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelforge.sources.tables import conform
from panelforge.sources.versions import Lake, Written


class MergeKeyError(ValueError):
    """The source has NULL or repeated keys, so the merge is not well defined."""


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           null_safe: bool = False) -> DataFrame:
    """Target rows whose key is absent from the source, plus all source rows.

    With ``null_safe`` a NULL key component matches NULL (``<=>``), so a
    NULL-keyed row is replaced rather than inserted again.
    """
    if null_safe:
        src_keys = source.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
        cond = [target[k].eqNullSafe(src_keys[f"_k_{k}"]) for k in keys]
        kept = target.join(src_keys, cond, "left_anti")
    else:
        kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def check_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a key column is NULL or a key occurs twice in the source."""
    bad = source.groupBy(*keys).count() \
                .where(F.greatest(*[F.col(k).isNull() for k in keys]) | (F.col("count") > 1)) \
                .limit(1).collect()
    if bad:
        raise MergeKeyError(f"merge source has a NULL or repeated key, for example {bad[0].asDict()}")


def create_if_absent(spark: SparkSession, lake: Lake, table: str, schema: StructType, partition_by: str | None = None,
                     seed: DataFrame | None = None, cluster_by: Sequence[str] = ()) -> bool:
    """Create a table, empty or from ``seed``, when the lake does not have it. True if created."""
    if lake.exists(spark, table):
        return False
    if seed is None:
        lake.publish(spark, Written(table, schema, partition_by, {}, True))
    else:
        lake.replace(conform(seed, schema), table, partition_by, cluster_by)
    return True


def write_merge(spark: SparkSession, source: DataFrame, lake: Lake, table: str, schema: StructType, keys: Sequence[str],
                partition_by: str | None = None, cluster_by: Sequence[str] = (), null_safe: bool = False,
                touched: Sequence[str] | None = None) -> Written:
    """Write the merged rows of every affected partition, without publishing them.

    An absent target counts as empty. ``partition_by`` must be a function
    of the keys, so that a key never moves between partitions. ``touched`` may list the
    source's partition values as text (for a source stored partitioned, see
    :func:`panelforge.sources.tables.partition_values`); otherwise they are
    computed from the source.
    """
    source = conform(source, schema)
    current = lake.read(spark, table) if lake.exists(spark, table) else spark.createDataFrame([], schema)
    if partition_by:
        # The touched partition values are bounded by the partition domain
        # (one per year), not by the data, so they are listed on the driver
        # and used as a static partition filter on the target.
        column = F.col(partition_by)
        if touched is None:
            values = [r[0] for r in source.select(partition_by).distinct().collect()]
        else:
            values = [F.lit(v).cast(schema[partition_by].dataType) for v in touched]
        affected = column.isin([v for v in values if v is not None])
        current = current.where(affected | column.isNull() if any(v is None for v in values) else affected)
    merged = upsert(current, source, keys, null_safe).select(*schema.names)
    return lake.write(merged, table, partition_by, cluster_by, whole=not partition_by)


def merge_into(spark: SparkSession, source: DataFrame, lake: Lake, table: str, schema: StructType,
               keys: Sequence[str], partition_by: str | None = None,
               cluster_by: Sequence[str] = (), check: bool = True,
               null_safe: bool = False) -> DataFrame:
    """Upsert ``source`` into a table of the lake and return it read back.

    Creates the table from ``schema`` when absent. With ``check`` a NULL or
    repeated source key raises before anything is written.
    """
    if check:
        check_keys(source, keys)
    lake.publish(spark, write_merge(spark, source, lake, table, schema, keys, partition_by, cluster_by, null_safe))
    return lake.read(spark, table)
