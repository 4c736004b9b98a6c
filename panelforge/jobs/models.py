"""Jobs: load, staging and mart tables built from a folder of extracts.

Each job takes ``(spark, source)`` where ``source`` is the folder holding the
delivered extracts (``<name>.parquet``). Load and staging jobs replace their
stored table (``load.<name>``, ``staging.<name>``) and return it read back;
the mart jobs replace ``analytics.<mart>``. The ``*_SQL`` constants state the
same results in plain SQL over tables named like the extracts; tests compare
the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.jobs.common import extract, mart_of, namespaces, staged
from panelforge.operators.checks import require_non_empty
from panelforge.operators.panel import sort_panel
from panelforge.plans.datasets import DATASETS, mart_columns
from panelforge.plans.models import load
from panelforge.sources.tables import replace_table

# ---------------------------------------------------------------- load layer

_YEAR = "CAST(replace(substr(period, 2), '_', '') AS BIGINT)"
_PERIODS = "COLUMNS('^y_?[0-9]+$')"


def _unpivot_sql(table: str, where: str, select: str) -> str:
    src = f"(SELECT * FROM {table} WHERE {where})" if where else table
    return (f"SELECT {select} FROM (UNPIVOT {src} ON {_PERIODS} INTO NAME period VALUE v) "
            f"WHERE NOT isnan(v)")


LOAD_MARRIAGE_RATE_SQL = _unpivot_sql(
    "marriage_rate", "", f"geo AS country, {_YEAR} AS year, v AS marriage_rate")
LOAD_DIVORCE_RATE_SQL = _unpivot_sql(
    "divorce_rate", "", f"geo AS country, {_YEAR} AS year, v AS divorce_rate")
LOAD_AGE_AT_MARRIAGE_SQL = _unpivot_sql(
    "age_at_marriage", "", f"indic_de, geo AS country, {_YEAR} AS year, v AS age_at_marriage")
LOAD_GENDER_PAY_GAP_SQL = _unpivot_sql(
    "gender_pay_gap", "nace_r2 = 'B-S_X_O'", f"geo AS country, {_YEAR} AS year, v AS gender_pay_gap")
LOAD_HOURS_WORKED_SQL = _unpivot_sql(
    "hours_worked", "sex IN ('M', 'F')", f"geo AS country, {_YEAR} AS year, sex, v AS hours_worked")
LOAD_ACCIDENTS_SQL = _unpivot_sql(
    "accidents", "sex IN ('M', 'F') AND nace_r2 = 'TOTAL'",
    f"geo AS country, {_YEAR} AS year, sex, v AS accidents")
LOAD_EMPLOYED_SQL = _unpivot_sql(
    "employed", "sex IN ('M', 'F') AND age = 'Y15-74' AND nace_r2 = 'TOTAL'",
    f"geo AS country, {_YEAR} AS year, sex, v AS employed")


def _store_load(spark: SparkSession, source: str, name: str) -> DataFrame:
    namespaces(spark)
    raw = require_non_empty(extract(spark, source, name), name)
    return replace_table(load(raw, DATASETS[name], check_empty=False), f"load.{name}")


def load_marriage_rate(spark: SparkSession, source: str) -> DataFrame:
    """Marriage-rate extract to long (country, year, marriage_rate) rows."""
    return _store_load(spark, source, "marriage_rate")


def load_divorce_rate(spark: SparkSession, source: str) -> DataFrame:
    """Divorce-rate extract (labels like ``y_2020``) to long rows."""
    return _store_load(spark, source, "divorce_rate")


def load_age_at_marriage(spark: SparkSession, source: str) -> DataFrame:
    """Mean age at first marriage to long rows that keep the indicator code."""
    return _store_load(spark, source, "age_at_marriage")


def load_gender_pay_gap(spark: SparkSession, source: str) -> DataFrame:
    """Pay-gap extract to long rows for the whole economy (any unit)."""
    return _store_load(spark, source, "gender_pay_gap")


def load_hours_worked(spark: SparkSession, source: str) -> DataFrame:
    """Weekly hours to long rows for men and women, every other dimension kept."""
    return _store_load(spark, source, "hours_worked")


def load_accidents(spark: SparkSession, source: str) -> DataFrame:
    """Accidents at work to long rows for men and women, all sectors (any unit)."""
    return _store_load(spark, source, "accidents")


def load_employed(spark: SparkSession, source: str) -> DataFrame:
    """Employment to long rows for men and women aged 15-74, all sectors."""
    return _store_load(spark, source, "employed")


# ------------------------------------------------------------- staging layer


def _store_staging(spark: SparkSession, source: str, name: str) -> DataFrame:
    namespaces(spark)
    return replace_table(staged(spark, source, name), f"staging.{name}")


def staging_marriage_rate(spark: SparkSession, source: str) -> DataFrame:
    """Marriage-rate panel: loaded rows passed through (duplicates kept)."""
    return _store_staging(spark, source, "marriage_rate")


def staging_divorce_rate(spark: SparkSession, source: str) -> DataFrame:
    """Divorce-rate panel: loaded rows passed through (duplicates kept)."""
    return _store_staging(spark, source, "divorce_rate")


def staging_gender_pay_gap(spark: SparkSession, source: str) -> DataFrame:
    """Pay-gap panel: loaded rows passed through (duplicates kept)."""
    return _store_staging(spark, source, "gender_pay_gap")


def staging_age_at_marriage(spark: SparkSession, source: str) -> DataFrame:
    """Female and male mean age at first marriage per country and year."""
    return _store_staging(spark, source, "age_at_marriage")


def staging_hours_worked(spark: SparkSession, source: str) -> DataFrame:
    """Mean weekly hours of men and women and their gap per country and year."""
    return _store_staging(spark, source, "hours_worked")


def staging_accidents(spark: SparkSession, source: str) -> DataFrame:
    """Accidents at work of men and women (sums over units) per country and year."""
    return _store_staging(spark, source, "accidents")


def staging_employed(spark: SparkSession, source: str) -> DataFrame:
    """Mean employment of men and women per country and year."""
    return _store_staging(spark, source, "employed")


# ----------------------------------------------------------------- the marts


def _store_mart(spark: SparkSession, source: str, name: str) -> DataFrame:
    namespaces(spark)
    stored = replace_table(mart_of(spark, source, name, ordered=False), f"analytics.{name}")
    return sort_panel(stored, mart_columns(name))


def mart_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Marriage rate per country and year with divorce rate, ages and pay gap, sorted."""
    return _store_mart(spark, source, "relationships")


def mart_gender_gap(spark: SparkSession, source: str) -> DataFrame:
    """Hours by sex per country and year with pay gap, accidents and employment, sorted."""
    return _store_mart(spark, source, "gender_gap")


def mart_relationships_dated(spark: SparkSession, source: str) -> DataFrame:
    """The relationships mart with a leading year-end date (unsorted)."""
    return mart_of(spark, source, "relationships", dated=True)


def mart_gender_gap_dated(spark: SparkSession, source: str) -> DataFrame:
    """The gender-gap mart with a leading year-end date (unsorted)."""
    return mart_of(spark, source, "gender_gap", dated=True)
