"""Jobs: landing extracts and storing tables.

Extracts land in the raw tables of one lake, which each delivery replaces. Other
jobs write under a fresh folder of the session's storage root (see
:mod:`panelforge.sources.lake`) or into the ``load``/``staging``/``analytics``
namespaces, and returns what it stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.jobs.common import extract, home_lake, loaded, mart_of, namespaces, staged
from panelforge.jobs.models import LOAD_EMPLOYED_SQL, LOAD_HOURS_WORKED_SQL
from panelforge.operators.reshape import rename_geography, slice_by
from panelforge.plans.datasets import DATASETS, DECLARED, HOURS_WORKED, NAMESPACES, DatasetSpec, mart_schema
from panelforge.plans.models import load
from panelforge.plans.reports import union_all
from panelforge.sources.extracts import ingest, ingest_all, write_raw
from panelforge.sources.lake import new_run_dir, warehouse_dir
from panelforge.sources.tables import (ensure_declared, insert_declared, read_partitioned, replace_table,
                                       write_partitioned)

DATED_MARTS = {"analytics.relationships": ["year_date"], "analytics.gender_gap": ["year_date"]}


# ------------------------------------------------------------------ landing

INGEST_DATASET_SQL = "SELECT * RENAME (geo AS country) FROM hours_worked"


def ingest_dataset(spark: SparkSession, source: str) -> DataFrame:
    """Land the hours extract as the raw table of all runs, geography named ``country``."""
    return ingest(spark, "hours_worked", source, home_lake(spark).root)


def _landed_counts(landed: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in landed.items():
        ids = set(DATASETS[name].id_columns)
        years = sum(1 for c in df.columns if c not in ids)
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                       .select(F.lit(name).alias("dataset"), "rows", F.lit(years).cast("bigint").alias("year_columns")))
    return union_all(parts)


def ingest_all_datasets(spark: SparkSession, source: str) -> DataFrame:
    """Land all seven extracts and report landed rows and year columns per dataset."""
    return _landed_counts(ingest_all(spark, list(DATASETS), source, home_lake(spark).root))


INGEST_ALL_DATASETS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS dataset, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{n}' "
    f"AND column_name NOT IN ({', '.join(repr(c) for c in (*s.id_columns, 'geo'))})) AS BIGINT) AS year_columns "
    f"FROM {n}" for n, s in DATASETS.items())


SINK_PARQUET_OVERWRITE_SQL = "SELECT * RENAME (geo AS country) FROM accidents"


def sink_parquet_overwrite(spark: SparkSession, source: str) -> DataFrame:
    """Write the landed accidents twice to one folder; only the second write remains."""
    landed = rename_geography(extract(spark, source, "accidents"))
    folder = f"{new_run_dir(spark, 'raw-overwrite')}/accidents"
    write_raw(slice_by(landed, {"sex": "M"}), folder)
    write_raw(landed, folder)
    return spark.read.parquet(folder)


# ------------------------------------------------------- partitioned marts


def store_dated_mart(spark: SparkSession, source: str, mart: str, folder: str,
                     cluster: bool = True) -> DataFrame:
    """Write a dated mart partitioned by year_date (country-clustered) and read it back."""
    write_partitioned(mart_of(spark, source, mart, dated=True), folder, ["year_date"],
                      ["country"] if cluster else [])
    return read_partitioned(spark, folder, mart_schema(mart))


def sink_partitioned(spark: SparkSession, source: str) -> DataFrame:
    """The dated gender-gap mart stored with one folder per year_date, read back."""
    folder = f"{new_run_dir(spark, 'partitioned')}/gender_gap"
    # Range-partitioning on (year_date, country) rather than year_date alone
    # keeps the write parallel: one task per year would not scale.
    return store_dated_mart(spark, source, "gender_gap", folder)


def sink_clustered(spark: SparkSession, source: str) -> DataFrame:
    """The dated relationships mart partitioned by year_date, countries kept together."""
    folder = f"{new_run_dir(spark, 'clustered')}/relationships"
    return store_dated_mart(spark, source, "relationships", folder, cluster=True)


def mart_year_slice(spark: SparkSession, source: str, first: str = "2015-12-31",
                    last: str = "2019-12-31") -> DataFrame:
    """Five years of the stored gender-gap mart, read by a year_date filter.

    The filter is on the partition column, so only the matching partition
    folders are listed and read.
    """
    folder = f"{new_run_dir(spark, 'year-slice')}/gender_gap"
    stored = store_dated_mart(spark, source, "gender_gap", folder)
    return stored.where(F.col("year_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


# ------------------------------------------------------------ catalog tables

SINK_TABLE_REPLACE_SQL = LOAD_EMPLOYED_SQL
PYTHON_TABLE_TRANSFORM_SQL = LOAD_HOURS_WORKED_SQL


def pivot_query(spec: DatasetSpec, table: str) -> str:
    """SQL statement of a dataset's staging panel over its stored observations."""
    columns = [f"{spec.pivot.how}({spec.measure}) FILTER (WHERE {spec.pivot.by} = '{code}') AS {name}"
               for code, name in spec.pivot.mapping.items()]
    return f"SELECT country, year, {', '.join(columns)} FROM {table} GROUP BY ALL"


def scan_table(spark: SparkSession, source: str, year: int = 2020) -> DataFrame:
    """Store the hours panel, then query it by table name for one year."""
    namespaces(spark)
    replace_table(staged(spark, source, "hours_worked"), "staging.hours_worked")
    return spark.sql("SELECT country, year, hours_worked_delta FROM `staging`.`hours_worked` "
                     "WHERE year = :year", args={"year": year})


def sink_table_replace(spark: SparkSession, source: str) -> DataFrame:
    """Store men's employment rows, then replace the table with all rows."""
    namespaces(spark)
    rows = loaded(spark, source, "employed")
    replace_table(slice_by(rows, {"sex": "M"}), "load.employed")
    return replace_table(rows, "load.employed")


def sink_query_as_table(spark: SparkSession, source: str) -> DataFrame:
    """Store the employment observations, then materialize a SQL query over them as a table."""
    namespaces(spark)
    replace_table(loaded(spark, source, "employed"), "load.employed")
    return replace_table(spark.sql(pivot_query(DATASETS["employed"], "`load`.`employed`")), "staging.employed")


def table_declared_schema(spark: SparkSession, source: str) -> DataFrame:
    """Create the declared namespaces and tables if absent, then write the
    hours panel into its declared table, conformed to the declared schema."""
    ensure_declared(spark, DECLARED, NAMESPACES, warehouse_dir(spark), DATED_MARTS)
    return insert_declared(staged(spark, source, "hours_worked"), "staging.hours_worked",
                           DECLARED["staging.hours_worked"])


def hours_to_long(raw: DataFrame) -> DataFrame:
    """A user-written transform: the raw hours extract to long observations."""
    return load(raw, HOURS_WORKED)


def python_table_transform(spark: SparkSession, source: str) -> DataFrame:
    """Apply a user DataFrame function to the raw hours extract and store the result."""
    namespaces(spark)
    return replace_table(extract(spark, source, "hours_worked").transform(hours_to_long), "load.hours_worked")
