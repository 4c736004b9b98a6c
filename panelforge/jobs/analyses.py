"""Jobs: analyses of the replace-mode marts built from a folder of extracts.

Each job computes its mart (or panels) from the extracts in the same lazy
plan as the analysis. The ``*_SQL`` constants state each result in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.jobs.common import extract, loaded, mart_of, staged, staged_many
from panelforge.operators.panel import to_panel, with_gap
from panelforge.operators.reshape import rename_geography, slice_by, to_observations
from panelforge.plans import analysis as A
from panelforge.plans.datasets import AGGREGATE_AREAS, DATASETS, GENDER_PAY_GAP, HOURS_WORKED, mart_columns
from panelforge.plans.models import mart, stage, stage_extract


def _relationships(spark: SparkSession, source: str) -> DataFrame:
    return mart_of(spark, source, "relationships", ordered=False)


def _gender_gap(spark: SparkSession, source: str) -> DataFrame:
    return mart_of(spark, source, "gender_gap", ordered=False)


# SQL helpers: Pearson r and least-squares slope with NULL for degenerate series.


PAY_GAP_BY_SECTOR_TREND_SQL = (
    "WITH l AS (SELECT nace_r2, geo AS country, CAST(replace(substr(period, 2), '_', '') AS BIGINT) AS year, "
    "v AS gap FROM (UNPIVOT gender_pay_gap ON COLUMNS('^y_?[0-9]+$') INTO NAME period VALUE v) "
    "WHERE NOT isnan(v) AND geo IS NOT NULL), "
    "y AS (SELECT nace_r2, year, CAST(count(DISTINCT country) AS BIGINT) AS countries, avg(gap) AS mean_pay_gap "
    "FROM l GROUP BY nace_r2, year) "
    "SELECT a.nace_r2, a.year, a.countries, a.mean_pay_gap, a.mean_pay_gap - b.mean_pay_gap AS change "
    "FROM y a LEFT JOIN y b ON b.nace_r2 = a.nace_r2 AND b.year = a.year - 1")

HOURS_GAP_BY_WORKTIME_SQL = (
    "SELECT geo AS country, CAST(replace(substr(period, 2), '_', '') AS BIGINT) AS year, worktime, "
    "AVG(CASE WHEN sex = 'M' THEN v END) AS hours_worked_m, AVG(CASE WHEN sex = 'F' THEN v END) AS hours_worked_f, "
    "AVG(CASE WHEN sex = 'M' THEN v END) - AVG(CASE WHEN sex = 'F' THEN v END) AS hours_worked_delta "
    "FROM (UNPIVOT (SELECT * FROM hours_worked WHERE sex IN ('M', 'F')) ON COLUMNS('^y_?[0-9]+$') "
    "INTO NAME period VALUE v) WHERE NOT isnan(v) GROUP BY 1, 2, 3")


def pay_gap_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Per country: Pearson r of the pay gap with the marriage and divorce rates."""
    return A.correlation(_relationships(spark, source), "gender_pay_gap",
                         {"marriage": "marriage_rate", "divorce": "divorce_rate"})


def marriage_age_gap_trend(spark: SparkSession, source: str) -> DataFrame:
    """Per country: trends of female and male ages at marriage and of their gap."""
    return A.marriage_age_gap_trend(_relationships(spark, source))


def labour_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Per country and year: male-female differences and ratios at work."""
    p = staged_many(spark, source, ["hours_worked", "accidents", "employed"])
    return A.labour_gaps(p["hours_worked"], p["accidents"], p["employed"])


def gap_co_movement(spark: SparkSession, source: str) -> DataFrame:
    """Per country and gap: does the labour gap move with the pay gap?"""
    return A.gap_co_movement(_gender_gap(spark, source))


def pay_gap_trend(spark: SparkSession, source: str) -> DataFrame:
    """Per year: reporting countries, mean pay gap, change on the year before."""
    return A.yearly_trend(_relationships(spark, source), "gender_pay_gap", "mean_pay_gap")


def pay_gap_trend_excluding(spark: SparkSession, source: str) -> DataFrame:
    """The pay-gap trend over countries only, aggregate areas left out."""
    return A.yearly_trend(_relationships(spark, source), "gender_pay_gap", "mean_pay_gap",
                          exclude=AGGREGATE_AREAS)


def hours_gap_trend(spark: SparkSession, source: str) -> DataFrame:
    """Per year: countries reporting an hours gap, its mean and change."""
    return A.yearly_trend(_gender_gap(spark, source), "hours_worked_delta", "mean_hours_gap")


def employment_gap_trend(spark: SparkSession, source: str) -> DataFrame:
    """Per year: countries reporting an employment gap, its mean and change."""
    return A.yearly_trend(_gender_gap(spark, source), F.col("employed_m") - F.col("employed_f"),
                          "mean_employment_gap")


def age_gap_trend(spark: SparkSession, source: str) -> DataFrame:
    """Per year: countries reporting both ages at marriage, the mean of male
    minus female age, and its change on the year before -- the cross-country
    view of whether the age gap narrows."""
    return A.yearly_trend(_relationships(spark, source),
                          F.col("age_at_marriage_m") - F.col("age_at_marriage_f"), "mean_age_gap")


def accidents_gap_trend(spark: SparkSession, source: str) -> DataFrame:
    """Per year: countries reporting numbers of accidents for both sexes, the mean of
    male minus female accidents at work, and its change on the year before.

    Rates are left out: only rows in the unit NR are numbers of accidents."""
    numbers = slice_by(extract(spark, source, "accidents"), {"unit": "NR"})
    return A.yearly_trend(stage_extract(numbers, DATASETS["accidents"]), F.col("accidents_m") - F.col("accidents_f"),
                          "mean_accidents_gap")


def pay_gap_by_sector_trend(spark: SparkSession, source: str) -> DataFrame:
    """Per sector code and year: countries reporting a pay gap, its mean, and
    the change on the year before, from every sector row of the extract (the
    load model keeps the whole economy only)."""
    raw = rename_geography(extract(spark, source, "gender_pay_gap"))
    long = to_observations(raw, GENDER_PAY_GAP.id_columns, "gender_pay_gap", dataset="gender_pay_gap")
    return A.yearly_trend(long, "gender_pay_gap", "mean_pay_gap", by=["nace_r2"])


def hours_gap_by_worktime(spark: SparkSession, source: str) -> DataFrame:
    """Per country, year and working-time code (full-time, part-time, total):
    mean weekly hours of men and of women and their gap, so that a gap driven
    by more women working part time can be told from a like-for-like gap."""
    raw = slice_by(rename_geography(extract(spark, source, "hours_worked")), HOURS_WORKED.filters)
    long = to_observations(raw, HOURS_WORKED.id_columns, "hours_worked", dataset="hours_worked")
    panel = to_panel(long, ["country", "year", "worktime"], "sex",
                     {"M": "hours_worked_m", "F": "hours_worked_f"}, "hours_worked", "avg")
    return with_gap(panel, "hours_worked_m", "hours_worked_f", "hours_worked_delta")


def accident_rate_gap(spark: SparkSession, source: str) -> DataFrame:
    """Per country and year: accidents at work per thousand employed men and women, and the gap.

    Accidents are counts (unit NR) and employment is in thousands (unit THS)."""
    return A.accident_rate_gap(loaded(spark, source, "accidents", unit="NR"), loaded(spark, source, "employed", unit="THS"))


def divorce_ratio_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Per country: did the divorce-to-marriage ratio return to its trend after the marriages lost in 2020?"""
    return A.divorce_ratio_recovery(loaded(spark, source, "marriage_rate", indic_de="MARRT"),
                                    loaded(spark, source, "divorce_rate", indic_de="DIVRT"), since=2020)


def gap_convergence(spark: SparkSession, source: str) -> DataFrame:
    """In how many countries men and women converge, or drift apart, in pay, age at marriage, hours and employment.

    Employment is compared by rates (unit PC), not by numbers of people."""
    p = staged_many(spark, source, ["gender_pay_gap", "age_at_marriage", "hours_worked"])
    rates = stage(loaded(spark, source, "employed", unit="PC"), DATASETS["employed"])
    return A.gap_convergence({
        "pay": (p["gender_pay_gap"], F.col("gender_pay_gap")),
        "marriage_age": (p["age_at_marriage"], F.col("age_at_marriage_m") - F.col("age_at_marriage_f")),
        "hours": (p["hours_worked"], F.col("hours_worked_delta")),
        "employment": (rates, F.col("employed_m") - F.col("employed_f"))})


def marriage_rate_drop(spark: SparkSession, source: str) -> DataFrame:
    """Per country: the largest fall of the marriage rate between consecutive years."""
    return A.largest_fall(staged(spark, source, "marriage_rate"), "marriage_rate")


def divorce_marriage_ratio(spark: SparkSession, source: str) -> DataFrame:
    """Per year: mean marriage and divorce rates and the divorce-to-marriage ratio."""
    return A.divorce_marriage_ratio(_relationships(spark, source))


def mart_coverage_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Per mart, year and measure: how many countries have a value."""
    panels = staged_many(spark, source, DATASETS)
    parts = []
    for name in ("relationships", "gender_gap"):
        measures = [c for c in mart_columns(name) if c not in ("country", "year")]
        parts.append(A.coverage_by_year(mart(panels, name, ordered=False), name, measures))
    return parts[0].unionByName(parts[1])
