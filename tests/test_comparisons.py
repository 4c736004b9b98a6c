"""Rates, trends and refreshes that compare like with like. All figures are made up for the tests."""

import logging

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.jobs import analyses
from panelforge.jobs import refresh as jobs
from panelforge.plans import analysis as A
from panelforge.plans.datasets import DATASETS, with_filters


def test_accident_rates_use_each_restated_figure_once(spark):
    accidents = spark.createDataFrame([
        ("QM", 2020, "M", 10.0), ("QM", 2020, "M", 10.0), ("QM", 2020, "M", 20.0), ("QM", 2020, "F", 6.0),
        ("QN", 2020, "M", 5.0), ("QN", 2020, "F", 4.0), ("QO", 2020, "M", 5.0), (None, 2020, "M", 5.0)],
        "country string, year bigint, sex string, accidents double")
    employed = spark.createDataFrame([
        ("QM", 2020, "M", 5.0), ("QM", 2020, "F", 3.0), ("QN", 2020, "M", 0.0), ("QN", 2020, "F", 2.0),
        ("QO", 2020, "M", 0.0), (None, 2020, "M", 1.0)], "country string, year bigint, sex string, employed double")
    got = sorted(tuple(r) for r in A.accident_rate_gap(accidents, employed).collect())
    assert got == [("QM", 2020, 3.0, 2.0, 1.0), ("QN", 2020, None, 2.0, None)]


def test_ratio_recovers_within_its_former_distance(spark):
    ratios = {"QM": {2015: 0.4, 2016: 0.52, 2017: 0.6, 2018: 0.68, 2020: 1.5, 2021: 0.95}, "QN": {2018: 0.5, 2019: 0.5, 2020: 0.5}}
    rows = [(c, y, r) for c, of in ratios.items() for y, r in of.items()]
    divorces = spark.createDataFrame([(c, y, 2 * r) for c, y, r in rows for _ in range(2)], "country string, year bigint, divorce_rate double")
    marriages = spark.createDataFrame([(c, y, 2.0) for c, y, _ in rows] + [("QM", 2022, 0.0)], "country string, year bigint, marriage_rate double")
    got = {(r.country, r.year): r for r in A.divorce_ratio_recovery(marriages, divorces).collect()}
    assert set(got) == {("QM", 2020), ("QM", 2021)}
    before = {y: r for y, r in ratios["QM"].items() if y < 2020}
    # The furthest earlier ratio is 0.016 off the line, that of 2021 is 0.014 off.
    slope, start = np.polyfit(np.array(list(before)) - 2020, list(before.values()), 1)
    assert got["QM", 2021].expected == pytest.approx(start + slope)
    assert not got["QM", 2020].on_trend and got["QM", 2021].on_trend


def test_convergence_counts_countries_by_slope(spark):
    panel = spark.createDataFrame([
        ("narrows", 2019, -3.0), ("narrows", 2020, 1.0), ("widens", 2019, 1.0), ("widens", 2020, -3.0), ("flat", 2019, 2.0),
        ("flat", 2020, -2.0), ("one year", 2019, 1.0), ("one year", 2020, None), (None, 2019, 1.0), (None, 2020, 2.0)],
        "country string, year bigint, v double")
    got = A.gap_convergence({"pay": (panel, F.col("v")), "none": (panel.where("false"), F.col("v"))})
    assert sorted(tuple(r) for r in got.collect()) == [("none", 0, 0, 0), ("pay", 3, 1, 1)]


@pytest.mark.parametrize("job", [analyses.accident_rate_gap, analyses.divorce_ratio_recovery])
def test_jobs_return_one_row_per_country_and_year(spark, odd, job):
    rows = job(spark, odd).collect()
    assert rows and len({(r.country, r.year) for r in rows}) == len(rows)


def test_convergence_job_covers_four_gaps(spark, odd):
    rows = {r.gap: r for r in analyses.gap_convergence(spark, odd).collect()}
    assert set(rows) == {"pay", "marriage_age", "hours", "employment"}
    assert all(r.countries >= r.narrowing + r.widening > 0 for r in rows.values())


def _marts(df):
    return {(r.country, r.year): tuple(r) for r in df.collect()}


def test_own_filters_replace_the_built_in_ones(spark, sf0001):
    got = _marts(jobs.refresh_own_filters(spark, sf0001))
    expected = {}
    hours = spark.read.parquet(f"{sf0001}/hours_worked.parquet").where(
        "sex IN ('M', 'F') AND nace_r2 = 'TOTAL' AND wstatus = 'EMP' AND worktime = 'TOTAL' AND age = 'Y15-74' AND geo IS NOT NULL")
    for row in hours.collect():
        for year in range(2005, 2025):
            if row[f"y{year}"] is not None and row[f"y{year}"] == row[f"y{year}"]:
                expected.setdefault((row.geo, year), {}).setdefault(row.sex, []).append(row[f"y{year}"])
    assert expected
    for key, of in expected.items():
        for sex, value in zip("MF", got[key][3:5], strict=True):
            assert value == (pytest.approx(np.mean(of[sex])) if sex in of else None)


def test_filters_without_rows_leave_the_mart_as_it_was(spark, sf0001, caplog):
    filters = {**jobs.ONE_SERIES, "hours_worked": {"sex": ["none"]}}
    with caplog.at_level(logging.WARNING, logger="panelforge"):
        got = _marts(jobs.refresh_own_filters(spark, sf0001, filters))
    assert got == _marts(jobs.prior_mart(spark, sf0001, "gender_gap"))
    assert [r.args[0] for r in caplog.records] == ["hours_worked"]


def test_filters_on_unknown_columns_and_datasets_are_named(spark, sf0001):
    with pytest.raises(ValueError, match="colour"):
        jobs.refresh_own_filters(spark, sf0001, {**jobs.ONE_SERIES, "employed": {"colour": "red"}})
    with pytest.raises(ValueError, match="weddings"):
        with_filters({"weddings": {}})
    assert DATASETS["employed"].filters["age"] == "Y15-74"
