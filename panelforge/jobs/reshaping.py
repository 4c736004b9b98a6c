"""Jobs: the general operators applied to the delivered extracts.

Each job shows one operator on real extracts -- renames, projections, code
filters, the missing-value drop, the three unpivot forms, conditional pivots,
spine joins, ordering and previews. The ``*_SQL`` constants state the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.jobs.common import extract, loaded, staged, staged_many
from panelforge.jobs.models import LOAD_ACCIDENTS_SQL, LOAD_HOURS_WORKED_SQL, LOAD_MARRIAGE_RATE_SQL
from panelforge.operators.checks import require_non_empty as check_non_empty
from panelforge.operators.panel import align, preview, sort_panel, to_panel, with_gap
from panelforge.operators.reshape import (drop_missing, project, rename_geography, slice_by,
                                          to_long, to_long_checked, to_observations)
from panelforge.plans.datasets import ACCIDENTS, AGE_AT_MARRIAGE, HOURS_WORKED, KEYS, SEXES
from panelforge.plans.models import men_only, year_dates

_YEAR = "CAST(replace(substr(period, 2), '_', '') AS BIGINT)"
_PERIODS = "COLUMNS('^y_?[0-9]+$')"


def _landed(spark: SparkSession, source: str, name: str) -> DataFrame:
    return rename_geography(extract(spark, source, name))


# ----------------------------------------------------------- scans, renames

SCAN_PARQUET_SQL = "SELECT * FROM gender_pay_gap"
RENAME_COLUMNS_SQL = "SELECT * RENAME (geo AS country) FROM employed"
REQUIRE_NON_EMPTY_SQL = "SELECT * FROM age_at_marriage"


def scan_parquet(spark: SparkSession, source: str) -> DataFrame:
    """The pay-gap extract with the schema stored in the file."""
    return extract(spark, source, "gender_pay_gap")


def rename_columns(spark: SparkSession, source: str) -> DataFrame:
    """The employment extract with its geography header named ``country``."""
    return _landed(spark, source, "employed")


def require_non_empty(spark: SparkSession, source: str) -> DataFrame:
    """The age-at-marriage extract, unchanged, or an error naming it when empty."""
    return check_non_empty(extract(spark, source, "age_at_marriage"), "age_at_marriage")


# ------------------------------------------------------------------ filters

PROJECT_COLUMNS_SQL = f"SELECT year, country, hours_worked AS hours FROM ({LOAD_HOURS_WORKED_SQL})"
FILTER_EQUALS_SQL = "SELECT * RENAME (geo AS country) FROM employed WHERE age = 'Y15-74' AND nace_r2 = 'TOTAL'"
FILTER_IN_SQL = "SELECT * RENAME (geo AS country) FROM hours_worked WHERE sex IN ('M', 'F')"
DROP_MISSING_CELLS_SQL = (f"SELECT indic_de, geo AS country, period, v AS age_at_marriage FROM "
                    f"(UNPIVOT age_at_marriage ON {_PERIODS} INTO NAME period VALUE v) WHERE NOT isnan(v)")


def project_columns(spark: SparkSession, source: str) -> DataFrame:
    """Long hours rows as (year, country, hours); duplicates stay."""
    return project(loaded(spark, source, "hours_worked"), "year", "country", "hours_worked",
                   aliases={"hours_worked": "hours"})


def filter_equals(spark: SparkSession, source: str) -> DataFrame:
    """Raw employment rows for ages 15-74 in all sectors (exact codes)."""
    return slice_by(_landed(spark, source, "employed"), {"age": "Y15-74", "nace_r2": "TOTAL"})


def filter_in(spark: SparkSession, source: str) -> DataFrame:
    """Raw hours rows whose sex code is exactly M or F."""
    return slice_by(_landed(spark, source, "hours_worked"), {"sex": list(SEXES)})


def drop_missing_cells(spark: SparkSession, source: str) -> DataFrame:
    """Long age-at-marriage cells without NULL or NaN (zeros and negatives stay)."""
    raw = _landed(spark, source, "age_at_marriage")
    periods = [c for c in raw.columns if c not in AGE_AT_MARRIAGE.id_columns]
    long = to_long(raw, ["indic_de", "country"], "age_at_marriage", periods=periods)
    return drop_missing(long, ["age_at_marriage"])


# ----------------------------------------------------------------- unpivots

UNPIVOT_DYNAMIC_SQL = ("SELECT freq, unit, nace_r2, sex, geo AS country, period, v AS accidents FROM "
                       f"(SELECT * FROM accidents UNPIVOT INCLUDE NULLS (v FOR period IN ({_PERIODS})))")
UNPIVOT_LISTED_SQL = ("SELECT freq, nace_r2, wstatus, worktime, age, sex, unit, geo AS country, period, "
                      "v AS hours_worked FROM (UNPIVOT hours_worked ON y2015, y2016, y2017, y2018, y2019 "
                      "INTO NAME period VALUE v)")
UNPIVOT_EXCLUDING_SQL = ("SELECT freq, indic_de, geo AS country, period, v AS divorce_rate FROM "
                         "(UNPIVOT divorce_rate ON COLUMNS(* EXCLUDE (freq, indic_de, geo)) "
                         "INTO NAME period VALUE v)")
LISTED_YEARS = ("y2015", "y2016", "y2017", "y2018", "y2019")


def unpivot_dynamic(spark: SparkSession, source: str) -> DataFrame:
    """Accidents long: every non-id column a period, NULL and NaN cells kept."""
    return to_long_checked(_landed(spark, source, "accidents"), ACCIDENTS.id_columns, "accidents",
                           dataset="accidents")


def unpivot_listed(spark: SparkSession, source: str) -> DataFrame:
    """Hours long over five listed years only; NULL cells dropped, NaN kept."""
    return to_long(_landed(spark, source, "hours_worked"), HOURS_WORKED.id_columns, "hours_worked",
                   periods=list(LISTED_YEARS), drop_nulls=True)


def unpivot_excluding(spark: SparkSession, source: str) -> DataFrame:
    """Divorce rates long over every column but the ids; labels unchanged."""
    df = _landed(spark, source, "divorce_rate")
    excluded = ("freq", "indic_de", "country")
    return to_long(df, excluded, "divorce_rate",
                   periods=[c for c in df.columns if c not in excluded], drop_nulls=True)


# ------------------------------------------------------------------- pivots

PIVOT_AVG_SQL = (
    "SELECT geo AS country, " + _YEAR + " AS year, "
    "AVG(CASE WHEN worktime = 'FT' THEN v END) AS hours_ft, AVG(CASE WHEN worktime = 'PT' THEN v END) AS hours_pt "
    f"FROM (UNPIVOT hours_worked ON {_PERIODS} INTO NAME period VALUE v) WHERE NOT isnan(v) GROUP BY 1, 2")
PIVOT_SUM_SQL = (
    "SELECT geo AS country, " + _YEAR + " AS year, "
    "SUM(CASE WHEN sex = 'M' THEN v END) AS accidents_m, SUM(CASE WHEN sex = 'F' THEN v END) AS accidents_f, "
    "SUM(CASE WHEN sex = 'T' THEN v END) AS accidents_t "
    f"FROM (UNPIVOT (SELECT * FROM accidents WHERE unit = 'NR') ON {_PERIODS} INTO NAME period VALUE v) "
    "WHERE NOT isnan(v) GROUP BY 1, 2")
UNPIVOT_THEN_PIVOT_SQL = (
    "SELECT geo AS country, " + _YEAR + " AS year, "
    "AVG(CASE WHEN sex = 'F' THEN v END) AS value_f, AVG(CASE WHEN sex = 'M' THEN v END) AS value_m "
    f"FROM (UNPIVOT (SELECT * FROM hours_worked WHERE sex IN ('M', 'F')) ON {_PERIODS} "
    "INTO NAME period VALUE v) GROUP BY 1, 2")


def pivot_avg(spark: SparkSession, source: str) -> DataFrame:
    """Mean full-time and part-time hours per country and year (all sexes)."""
    long = to_observations(_landed(spark, source, "hours_worked"), HOURS_WORKED.id_columns, "hours_worked",
                           dataset="hours_worked")
    return to_panel(long, KEYS, "worktime", {"FT": "hours_ft", "PT": "hours_pt"}, "hours_worked", "avg")


def pivot_sum(spark: SparkSession, source: str) -> DataFrame:
    """Accident counts (unit NR, all sectors) of men, women and all persons."""
    raw = slice_by(_landed(spark, source, "accidents"), {"unit": "NR"})
    long = to_observations(raw, ACCIDENTS.id_columns, "accidents", dataset="accidents")
    return to_panel(long, KEYS, "sex", {"M": "accidents_m", "F": "accidents_f", "T": "accidents_t"},
                    "accidents", "sum")


def pivot_delta(spark: SparkSession, source: str) -> DataFrame:
    """The employment panel with men minus women appended."""
    return with_gap(staged(spark, source, "employed"), "employed_m", "employed_f", "employed_delta")


def unpivot_then_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Raw hours straight to female and male means per country and year.

    Only NULL cells are dropped here, so a NaN cell makes its mean NaN.
    """
    raw = slice_by(_landed(spark, source, "hours_worked"), {"sex": list(SEXES)})
    long = to_observations(raw, HOURS_WORKED.id_columns, "value", dataset="hours_worked", drop="null")
    return to_panel(long, KEYS, "sex", {"F": "value_f", "M": "value_m"}, "value", "avg")


# ---------------------------------------------------------- joins and order

YEAR_END_DATE_SQL = (f"SELECT DISTINCT year, make_date(CAST(year AS INTEGER), 12, 31) AS year_date "
                     f"FROM ({LOAD_MARRIAGE_RATE_SQL})")
CASE_WHEN_NULL_SQL = (f"SELECT country, year, sex, CASE WHEN sex = 'M' THEN accidents END AS accidents_if_m "
                      f"FROM ({LOAD_ACCIDENTS_SQL})")


def join_left_composite(spark: SparkSession, source: str) -> DataFrame:
    """Every pay-gap row with the hours gap of its country and year attached."""
    p = staged_many(spark, source, ["gender_pay_gap", "hours_worked"])
    right = p["hours_worked"].select("country", "year", "hours_worked_delta")
    return align(p["gender_pay_gap"], [right], KEYS)


def join_spine_multiway(spark: SparkSession, source: str) -> DataFrame:
    """The employment panel with accidents and the hours gap attached."""
    p = staged_many(spark, source, ["employed", "accidents", "hours_worked"])
    hours = p["hours_worked"].select("country", "year", "hours_worked_delta")
    return align(p["employed"], [p["accidents"], hours], KEYS)


def sort_by_keys(spark: SparkSession, source: str) -> DataFrame:
    """The hours panel ordered by country then year, NULL country last."""
    return sort_panel(staged(spark, source, "hours_worked"), KEYS)


def limit_preview(spark: SparkSession, source: str) -> DataFrame:
    """Any ten long hours rows, for a look at the contents."""
    return preview(loaded(spark, source, "hours_worked"), 10)


def top_k_by_keys(spark: SparkSession, source: str) -> DataFrame:
    """The first twenty rows of the age-at-marriage panel in key order."""
    return preview(staged(spark, source, "age_at_marriage"), 20, order_by=KEYS)


def year_end_date(spark: SparkSession, source: str) -> DataFrame:
    """Each reported marriage-rate year with its 31 December date."""
    return year_dates(loaded(spark, source, "marriage_rate"))


def case_when_null(spark: SparkSession, source: str) -> DataFrame:
    """Long accident rows with the figure kept for men and NULL otherwise."""
    return men_only(loaded(spark, source, "accidents"))

