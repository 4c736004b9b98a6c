"""Table sinks and scans: replace, declared schemas, partitioned layouts.

* :func:`replace_table` fully replaces a catalog table (schema included).
* :func:`ensure_table` creates a declared, typed, empty table when absent.
* :func:`conform` checks column names against a declared schema and casts.
* :func:`write_partitioned` writes one folder per partition value, with rows
  range-partitioned and sorted on (partition, cluster columns) so each file
  covers a narrow, sorted key range -- a filter on the cluster column then
  skips most files through Parquet statistics.
* :func:`read_partitioned` reads such a folder back with the declared types
  and column order (the partition column would otherwise move to the end).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelforge.sources.lake import Files


class SchemaMismatch(ValueError):
    """A frame's columns differ from the declared ones."""


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespaces(spark: SparkSession, names: Sequence[str], location: str | None = None) -> None:
    """Create databases that are absent; existing ones are left as they are."""
    for n in names:
        where = f" LOCATION '{location.rstrip('/')}/{n}.db'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{n}`{where}")


def ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(spark: SparkSession, table: str, schema: StructType,
                 partition_by: Sequence[str] = ()) -> bool:
    """Create a typed, empty Parquet table when absent. True if created."""
    if spark.catalog.tableExists(table):
        return False
    part = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(table)} ({ddl(schema)}) USING parquet{part}")
    return True


def ensure_declared(spark: SparkSession, declared: Mapping[str, StructType],
                    namespaces: Sequence[str], location: str | None = None,
                    partition_by: Mapping[str, Sequence[str]] | None = None) -> list[str]:
    """Create the namespaces and every declared table that is absent."""
    ensure_namespaces(spark, namespaces, location)
    partition_by = partition_by or {}
    return [t for t, s in declared.items() if ensure_table(spark, t, s, partition_by.get(t, ()))]


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """The frame in declared column order and types.

    A missing or an extra column raises, naming it. (``DataFrame.to`` would
    silently drop extras and fill missing nullable columns with NULL.)
    """
    have, want = list(df.columns), [f.name for f in schema.fields]
    missing = [c for c in want if c not in have]
    extra = [c for c in have if c not in want]
    if missing or extra:
        parts = []
        if missing:
            parts.append(f"missing column(s) {missing}")
        if extra:
            parts.append(f"extra column(s) {extra}")
        raise SchemaMismatch("frame does not match the declared schema: " + "; ".join(parts))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Fully replace a catalog table (schema included); return it read back."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
    return df.sparkSession.read.table(table)


def insert_declared(df: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Replace the rows of a declared table with a conformed frame.

    Columns are matched by name: a table keeps its partition columns at the end.
    """
    stored = df.sparkSession.read.table(table)
    if {(f.name, f.dataType) for f in stored.schema} != {(f.name, f.dataType) for f in schema}:
        raise SchemaMismatch(f"table {table} exists with other columns: {stored.schema.simpleString()}")
    conform(df, schema).select(*stored.columns).write.insertInto(table, overwrite=True)
    return df.sparkSession.read.table(table)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.table(table)


def clustered(df: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str] = ()) -> DataFrame:
    """Range-partition and sort on (partition columns, cluster columns)."""
    keys = [*partition_by, *cluster_by]
    if not keys:
        return df
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_partitioned(df: DataFrame, uri: str, partition_by: Sequence[str],
                      cluster_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """One folder per partition value; rows of a cluster key kept together.

    Overwriting replaces the whole folder, whatever mode the session prefers for partitions.
    """
    clustered(df, partition_by, cluster_by).write.mode(mode).option("partitionOverwriteMode", "static") \
        .partitionBy(*partition_by).parquet(uri)


def partition_values(spark: SparkSession, uri: str, column: str) -> list[str]:
    """Values of ``column`` present in a partitioned folder, from its directory
    names alone (no job). Suited to values that need no path escaping, such
    as dates and integers."""
    prefix = f"{column}="
    return [n[len(prefix):] for n in Files(spark).list_names(uri) if n.startswith(prefix)]


def read_partitioned(spark: SparkSession, uri: str, schema: StructType) -> DataFrame:
    """Read a partitioned folder with declared types, in declared order."""
    return spark.read.schema(schema).parquet(uri).select(*[f.name for f in schema.fields])
