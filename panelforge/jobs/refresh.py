"""Jobs: full and merge refreshes over a folder of delivered extracts.

The merge jobs treat the delivered prior marts (``<mart>_prior.parquet``) as
the stored state of the marts: a fresh lake folder is seeded with them, then
the refresh merges the current extracts into it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.jobs.common import extract, extracts, home_lake, namespaces, staged_many
from panelforge.plans import geographies, history, refresh as R, releases
from panelforge.plans.datasets import DATASETS, MARTS, with_filters
from panelforge.plans.reports import union_all
from panelforge.sources.lake import new_run_dir
from panelforge.sources.versions import Lake


def prior_mart(spark: SparkSession, source: str, mart: str) -> DataFrame:
    """The delivered snapshot of a mart's stored state."""
    return extract(spark, source, f"{mart}_prior")


def new_lake(spark: SparkSession, job: str) -> Lake:
    return Lake(new_run_dir(spark, job))


# ------------------------------------------------------------ replace mode

def full_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild raw, load, staging and both marts, each table replaced; report row counts."""
    namespaces(spark)
    lake = home_lake(spark)
    R.run_steps(R.full_refresh_steps(spark, source, lake))
    return R.written_tables(spark, lake)


# -------------------------------------------------------------- merge mode

def merge_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Merge the current extracts into the gender-gap mart's prior state."""
    lake = new_lake(spark, "merge-refresh")
    return R.merge_refresh(spark, source, lake, "gender_gap", prior_mart(spark, source, "gender_gap"))


#: Filters that leave one comparable series per country and measure of the gender-gap mart.
ONE_SERIES = {
    "hours_worked": {"sex": ["M", "F"], "nace_r2": "TOTAL", "wstatus": "EMP", "worktime": "TOTAL", "age": "Y15-74"},
    "gender_pay_gap": {"unit": "PC", "nace_r2": "B-S_X_O"},
    "accidents": {"unit": "NR", "sex": ["M", "F"], "nace_r2": "TOTAL"},
    "employed": {"unit": "THS", "sex": ["M", "F"], "age": "Y15-74", "nace_r2": "TOTAL"},
}


def refresh_own_filters(spark: SparkSession, source: str, filters: Mapping[str, Mapping[str, object]] = ONE_SERIES) -> DataFrame:
    """The merge refresh of the gender-gap mart with the caller's own load filters."""
    lake = new_lake(spark, "own-filters")
    return R.merge_refresh(spark, source, lake, "gender_gap", prior_mart(spark, source, "gender_gap"), specs=with_filters(filters))


def refresh_text_releases(spark: SparkSession, source: str) -> DataFrame:
    """Bring the relationships mart up to date with the office's half-yearly text releases."""
    return releases.merge_releases(spark, extract(spark, source, "release_lines"), new_lake(spark, "text-releases"),
                          "relationships", prior_mart(spark, source, "relationships"))


def figure_revisions(spark: SparkSession, source: str) -> DataFrame:
    """Every published figure that a text release revised, added or withdrew; merged marts keep no trace of it."""
    return releases.figure_revisions(extract(spark, source, "release_lines"))


def relationships_history(spark: SparkSession, source: str) -> DataFrame:
    """Every state of the relationships mart across the text releases, so that it can be read as published on any date."""
    return history.add_releases(spark, extract(spark, source, "release_lines"), new_lake(spark, "history"),
                                "relationships", prior_mart(spark, source, "relationships"))


def conform_geographies(spark: SparkSession, source: str) -> DataFrame:
    """Store all extracts with mistyped geography codes repaired (``conformed/<dataset>``), and report every faulty label."""
    lake, raws = new_lake(spark, "geographies"), extracts(spark, source, DATASETS)
    repairs = lake.replace(geographies.code_repairs(raws), "geography_repairs")
    R.run_steps([(f"conformed:{n}", lambda n=n: lake.replace(geographies.with_repaired_codes(raws[n], repairs), f"conformed/{n}")) for n in raws])
    return repairs


def merge_refresh_restart(spark: SparkSession, source: str, stop_after: str = "staging-written:accidents") -> DataFrame:
    """The merge refresh stopped after a step and resumed; equals one run without a stop."""
    lake, prior = new_lake(spark, "merge-restart"), prior_mart(spark, source, "gender_gap")
    R.run_steps(R.merge_refresh_steps(spark, source, lake, ["gender_gap"], {"gender_gap": prior}), until=stop_after)
    return R.merge_refresh(spark, source, lake, "gender_gap", prior, resume=True)


def merge_upsert_mart(spark: SparkSession, source: str) -> DataFrame:
    """Merge the current extracts into the relationships mart's prior state."""
    lake = new_lake(spark, "merge-upsert")
    return R.merge_refresh(spark, source, lake, "relationships", prior_mart(spark, source, "relationships"))


def merge_refresh_all(spark: SparkSession, source: str) -> DataFrame:
    """One merge-mode run refreshing both marts (the pay-gap panel is landed,
    loaded and merged once for both); returns the merged row count per mart."""
    lake = new_lake(spark, "merge-refresh-all")
    priors = {m: prior_mart(spark, source, m) for m in MARTS}
    R.run_steps(R.merge_refresh_steps(spark, source, lake, list(MARTS), priors))
    counts = [lake.read(spark, f"analytics/{m}")
              .agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(m).alias("mart"), "rows")
              for m in MARTS]
    return union_all(counts)


def merge_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Keys of the seven staging panels a merge sets aside; their rows are written beside the staging targets."""
    lake = new_lake(spark, "quarantine")
    return R.quarantined_keys(lake.replace(R.quarantined(staged_many(spark, source, DATASETS)), R.QUARANTINE))


def merge_change_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per mart: prior keys updated, new keys inserted, prior keys kept."""
    panels = staged_many(spark, source, DATASETS)
    return union_all([R.change_summary(prior_mart(spark, source, m), R.new_mart(panels, m), m) for m in MARTS])


