"""Jobs on the series of figures that single countries report: missing years, breaks, and what the pay gap moves with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.jobs.common import extract, extracts
from panelforge.jobs.refresh import ONE_SERIES, new_lake
from panelforge.plans.datasets import AGE_MEN, AGE_WOMEN, DATASETS, with_filters
from panelforge.plans.models import stage_extract
from panelforge.series import breaks, drivers, missing
from panelforge.series.figures import figures, series

#: Filters that leave one comparable series per country and measure of both marts.
COMPARABLE = {**ONE_SERIES, "marriage_rate": {"indic_de": "MARRT"}, "divorce_rate": {"indic_de": "DIVRT"},
              "age_at_marriage": {"indic_de": [AGE_WOMEN, AGE_MEN]}}
YEARS = range(2005, 2025)


def stored_series(spark: SparkSession, source: str, shortest: int) -> DataFrame:
    """Every country's series of both marts' measures, stored so that the extracts are read once."""
    found = series(figures(extracts(spark, source, DATASETS), with_filters(COMPARABLE)), shortest)
    return new_lake(spark, "series").replace(found, "series")


def fill_missing_years(spark: SparkSession, source: str) -> DataFrame:
    """Every series of three figures or more, year by year, with estimates and ranges for late and missing figures."""
    return missing.fill_missing_years(stored_series(spark, source, 3), YEARS)


def series_breaks(spark: SparkSession, source: str) -> DataFrame:
    """The stretches of each series between its breaks, with slope and jump, so that a changed method isn't taken for a trend."""
    found = series(figures(extracts(spark, source, DATASETS), with_filters(COMPARABLE)), breaks.SHORTEST)
    return breaks.series_breaks(found)


def pay_gap_drivers(spark: SparkSession, source: str) -> DataFrame:
    """How the pay gap moves with marriage, divorce, age at marriage, hours and employment within countries.

    Employment is compared by rates (unit PC), not by numbers of people."""
    names = ["gender_pay_gap", "marriage_rate", "divorce_rate", "age_at_marriage", "employed"]
    specs = with_filters({**COMPARABLE, "employed": {**COMPARABLE["employed"], "unit": "PC"}})
    found = figures(extracts(spark, source, names), specs)
    panel = stage_extract(extract(spark, source, "hours_worked"), DATASETS["hours_worked"], check_empty=False)
    hours = panel.select("country", F.lit("hours_gap").alias("measure"), "year", F.col("hours_worked_delta").alias("value"))
    measures = ["gender_pay_gap", "marriage_rate", "divorce_rate", "age_at_marriage_m", "age_at_marriage_f", "hours_gap", "employed_m", "employed_f"]
    # One aggregation lines all measures up by country and year.
    wide = found.unionByName(hours.where("country IS NOT NULL")).groupBy("country", "year").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in measures])
    rows = wide.dropna(subset=measures).select(
        "country", "year", "gender_pay_gap", "marriage_rate", "divorce_rate", "hours_gap",
        (F.col("age_at_marriage_m") - F.col("age_at_marriage_f")).alias("marriage_age_gap"),
        (F.col("employed_m") - F.col("employed_f")).alias("employment_gap"))
    terms = ["marriage_rate", "divorce_rate", "marriage_age_gap", "hours_gap", "employment_gap"]
    return drivers.fixed_effects(new_lake(spark, "drivers").replace(rows, "observations"), "gender_pay_gap", terms)
