"""The stored history of a mart across text releases. All figures are made up for the tests."""

import datetime as dt

import pytest

from panelforge.jobs import refresh as jobs
from panelforge.plans.history import add_releases, as_published
from panelforge.plans.releases import merge_releases
from panelforge.sources.versions import Lake

R1, R2, R3 = dt.date(2023, 7, 1), dt.date(2024, 1, 1), dt.date(2024, 7, 1)
LINES = "release date, dataset string, series string, y2020 string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_periods_by_hand(spark, scratch):
    lines = spark.createDataFrame([
        # A divorce rate waits for the marriage rate that brings its key into the mart.
        (R1, "divorce_rate", "A,DIVRT,QM", "2"), (R2, "marriage_rate", "A,MARRT,QM", "5 p"), (R3, "marriage_rate", "A,MARRT,QM", "5.0"),
        # The prior state holds until a marriage rate arrives; two rows for one key are set aside.
        (R1, "divorce_rate", "A,DIVRT,QN", "3"), (R2, "marriage_rate", "A,MARRT,QN", "4"), (R2, "marriage_rate", "A,MARNR,QN", "900"),
        (R3, "marriage_rate", "A,MARRT,QN", "4"), (R3, "divorce_rate", "A,DIVRT,QM", "n/a"), (R3, "marriage_rate", "QM", "1")], LINES)
    prior = spark.createDataFrame([(dt.date(2020, 12, 31), c, 2020, 1.0, None, None, None, 9.0) for c in ("QN", "QZ")],
                                  "year_date date, country string, year bigint, marriage_rate double, divorce_rate double, "
                                  "age_at_marriage_f double, age_at_marriage_m double, gender_pay_gap double")
    expected = [("QM", 5.0, 2.0, None, R2, None), ("QN", 1.0, None, 9.0, None, R3), ("QN", 4.0, 3.0, None, R3, None), ("QZ", 1.0, None, 9.0, None, None)]
    columns = ["country", "marriage_rate", "divorce_rate", "gender_pay_gap", "valid_from", "valid_to"]
    lake = Lake(f"{scratch}/lake")
    for release in (R1, R2, R3, R3):
        history = add_releases(spark, lines.where(lines.release == release), lake, "relationships", prior)
    assert rows(history.select(*columns)) == expected
    assert rows(add_releases(spark, lines, Lake(f"{scratch}/once"), "relationships", prior).select(*columns)) == expected
    aside = {n: lake.read(spark, f"history/relationships{n}").count() for n in ("_quarantine", "_malformed_lines", "_unreadable_cells")}
    assert aside == {"_quarantine": 2, "_malformed_lines": 1, "_unreadable_cells": 1}
    skipped = spark.createDataFrame([(dt.date(2023, 9, 1), "divorce_rate", "A,DIVRT,QM", "2")], LINES)
    with pytest.raises(ValueError, match="2023-09-01"):
        add_releases(spark, skipped, lake, "relationships")


def test_a_later_release_leaves_closed_periods_where_they_are(spark, scratch):
    lake, parts = Lake(f"{scratch}/lake"), []
    for release, rate in ((R1, "1"), (R2, "2"), (R3, "3")):
        add_releases(spark, spark.createDataFrame([(release, "marriage_rate", "A,MARRT,QM", rate)], LINES), lake, "relationships")
        parts.append(lake.state(spark)["history/relationships"]["parts"])
    assert parts[2][f"valid_to={R2}"] == parts[1][f"valid_to={R2}"] and len(parts[2]) == 3


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_every_date_reads_as_merged_by_then(spark, scratch, folder, request):
    source = request.getfixturevalue(folder)
    lines, prior = spark.read.parquet(f"{source}/release_lines.parquet"), jobs.prior_mart(spark, source, "relationships")
    history = jobs.relationships_history(spark, source)
    assert rows(as_published(history, dt.date(2000, 1, 1))) == rows(prior)
    for (release,) in lines.select("release").distinct().collect():
        merged = merge_releases(spark, lines.where(lines.release <= release), Lake(f"{scratch}/{release}"), "relationships", prior)
        assert rows(as_published(history, release)) == rows(merged)
    assert rows(history.where("valid_to IS NULL").drop("valid_from", "valid_to")) == rows(jobs.refresh_text_releases(spark, source))
