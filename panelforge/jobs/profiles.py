"""Jobs: profile and validate the extracts and the staging panels.

These run before a refresh to catch what would otherwise fail late or
silently: stray columns, unparseable period labels, filter codes absent from
the data, cells lost to NULL and NaN, and keys a merge would have to set
aside. The ``*_SQL`` constants state the exact results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.jobs.common import extract, extracts, staged_many
from panelforge.operators.checks import dimension_profile, dimension_values
from panelforge.operators.reshape import rename_geography
from panelforge.plans import reports
from panelforge.plans.datasets import DATASETS, DIVORCE_RATE, HOURS_WORKED

HOURS_DIMENSIONS = HOURS_WORKED.id_columns   # freq ... unit, country


def distinct_dimension_values(spark: SparkSession, source: str) -> DataFrame:
    """Every code present in each dimension column of the hours extract."""
    return dimension_values(rename_geography(extract(spark, source, "hours_worked")), HOURS_DIMENSIONS)


DISTINCT_DIMENSION_VALUES_SQL = (
    "SELECT DISTINCT dimension, value FROM (SELECT freq, nace_r2, wstatus, worktime, age, sex, unit, "
    "geo AS country FROM hours_worked) UNPIVOT INCLUDE NULLS (value FOR dimension IN "
    "(freq, nace_r2, wstatus, worktime, age, sex, unit, country))")


def dimension_profile_approx(spark: SparkSession, source: str) -> DataFrame:
    """Rows, NULLs and approximate distinct counts per dimension of the hours extract."""
    return dimension_profile(rename_geography(extract(spark, source, "hours_worked")), HOURS_DIMENSIONS)


def raw_label_check(spark: SparkSession, source: str) -> DataFrame:
    """Each column of each extract classified as id, period or stray."""
    return reports.column_roles(spark, extracts(spark, source, DATASETS), DATASETS)


def _labels_sql(select: str, where: str = "") -> str:
    parts = []
    for name, spec in DATASETS.items():
        ids = ", ".join(f"'{c}'" for c in (*spec.id_columns, "geo"))
        parts.append(f"SELECT '{name}' AS dataset, column_name, "
                     f"CASE WHEN column_name IN ({ids}) THEN 'id' "
                     "WHEN regexp_full_match(replace(column_name, '_', ''), 'y[0-9]+') THEN 'period' "
                     "ELSE 'stray' END AS role, ordinal_position AS pos "
                     f"FROM information_schema.columns WHERE table_name = '{name}'")
    return f"SELECT {select} FROM ({' UNION ALL '.join(parts)}) {where}"


RAW_LABEL_CHECK_SQL = _labels_sql(
    "dataset, column_name, role, CASE WHEN role = 'period' "
    "THEN CAST(substr(replace(column_name, '_', ''), 2) AS BIGINT) END AS year")


def cast_year(spark: SparkSession, source: str) -> DataFrame:
    """Every period label of every extract parsed into its year; a bad label fails."""
    return reports.period_years(spark, extracts(spark, source, DATASETS), DATASETS)


CAST_YEAR_SQL = _labels_sql(
    "dataset, column_name AS label, CAST(substr(replace(column_name, '_', ''), 2) AS BIGINT) AS year",
    "WHERE role <> 'id'")


def string_replace_literal(spark: SparkSession, source: str) -> DataFrame:
    """The divorce-rate period labels with every underscore removed."""
    return reports.cleaned_labels(spark, extract(spark, source, "divorce_rate"),
                                  [*DIVORCE_RATE.id_columns, "geo"])


STRING_REPLACE_LITERAL_SQL = (
    "SELECT column_name AS label, replace(column_name, '_', '') AS cleaned FROM information_schema.columns "
    "WHERE table_name = 'divorce_rate' AND column_name NOT IN ('freq', 'indic_de', 'geo')")


def filter_code_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Raw rows matching each code the load filters and pivots rely on."""
    parts = []
    for name, spec in DATASETS.items():
        part = reports.code_coverage(extract(spark, source, name), name, spec)
        if part is not None:
            parts.append(part)
    return reports.union_all(parts)


def load_drop_report(spark: SparkSession, source: str) -> DataFrame:
    """Per load model: rows in, rows kept, and cells dropped as NULL or NaN."""
    return reports.union_all([reports.drop_report(extract(spark, source, n), n, s)
                              for n, s in DATASETS.items()])


def _drop_sql() -> str:
    filters = {
        "marriage_rate": "TRUE", "divorce_rate": "TRUE", "age_at_marriage": "TRUE",
        "gender_pay_gap": "nace_r2 = 'B-S_X_O'",
        "hours_worked": "sex IN ('M', 'F')",
        "accidents": "sex IN ('M', 'F') AND nace_r2 = 'TOTAL'",
        "employed": "sex IN ('M', 'F') AND age = 'Y15-74' AND nace_r2 = 'TOTAL'",
    }
    parts = []
    for name, cond in filters.items():
        parts.append(
            f"SELECT '{name}' AS dataset, (SELECT count(*) FROM {name}) AS rows_in, "
            f"(SELECT count(*) FROM {name} WHERE {cond}) AS rows_kept, "
            f"(SELECT count(*) FROM (SELECT * FROM {name} WHERE {cond}) "
            "UNPIVOT INCLUDE NULLS (v FOR period IN (COLUMNS('^y_?[0-9]+$')))) AS cells, "
            f"(SELECT count(*) FROM (SELECT * FROM {name} WHERE {cond}) "
            "UNPIVOT INCLUDE NULLS (v FOR period IN (COLUMNS('^y_?[0-9]+$'))) WHERE v IS NULL) AS null_cells, "
            f"(SELECT count(*) FROM (SELECT * FROM {name} WHERE {cond}) "
            "UNPIVOT (v FOR period IN (COLUMNS('^y_?[0-9]+$'))) WHERE isnan(v)) AS nan_cells")
    body = " UNION ALL ".join(parts)
    return ("SELECT dataset, CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_kept AS BIGINT) AS rows_kept, "
            "CAST(cells AS BIGINT) AS cells, CAST(null_cells AS BIGINT) AS null_cells, "
            "CAST(nan_cells AS BIGINT) AS nan_cells, CAST(cells - null_cells - nan_cells AS BIGINT) AS rows_out "
            f"FROM ({body})")


LOAD_DROP_REPORT_SQL = _drop_sql()


def staging_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Per staging panel: rows, distinct keys, duplicated keys and NULL-country rows."""
    return reports.panel_audit(staged_many(spark, source, DATASETS))


