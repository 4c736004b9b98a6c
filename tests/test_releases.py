"""Text releases: revised figures, and marts merged from them. All figures are made up for the tests."""

import datetime as dt
import re

import pytest

from panelforge.jobs import refresh as jobs
from panelforge.plans import refresh as R
from panelforge.plans.releases import figure_revisions, merge_releases
from panelforge.sources.versions import Lake

R1, R2, R3 = dt.date(2023, 7, 1), dt.date(2024, 1, 1), dt.date(2024, 7, 1)
LINES = "release date, dataset string, series string, `2019` string, y2020 string"


def revisions(df):
    return sorted(tuple(r) for r in df.select("series", "year", "release", "change", "old_value", "new_value").collect())


def test_revisions_by_hand(spark):
    lines = spark.createDataFrame([
        (R1, "marriage_rate", "A,MARRT,QM", "4.0", "5"), (R2, "marriage_rate", "A,MARRT,QM", " 4.0 p ", "5.5 bp"),
        (R2, "marriage_rate", "A,MARRT,QM", " 4.0 p ", "5.5 bp"), (R3, "marriage_rate", "A,MARRT,QM", ": c", "n/a"),
        # Without a line in the second release; an unreadable cell is then still missing.
        (R1, "marriage_rate", "A,MARRT,QN", "1", "2"), (R3, "marriage_rate", "A,MARRT,QN", "1", "12,4"),
        # An unreadable cell in the first release.
        (R1, "marriage_rate", "A,MARRT,QO", "?", ""), (R2, "marriage_rate", "A,MARRT,QO", "3", None),
        (R3, "marriage_rate", "A,MARRT,QO", "3.00", ":"),
        # The first release of its own dataset is later.
        (R2, "other", "X", "1", "1"), (R3, "other", "X", "1", "-1")], LINES)
    assert revisions(figure_revisions(lines)) == sorted([
        ("A,MARRT,QM", 2020, R2, "revised", 5.0, 5.5), ("A,MARRT,QM", 2019, R3, "withdrawn", 4.0, None),
        ("A,MARRT,QN", 2019, R2, "withdrawn", 1.0, None), ("A,MARRT,QN", 2020, R2, "withdrawn", 2.0, None),
        ("A,MARRT,QN", 2019, R3, "added", None, 1.0), ("A,MARRT,QO", 2019, R2, "added", None, 3.0),
        ("X", 2020, R3, "revised", 1.0, -1.0)])


def read(cell):
    """(readable, number) of a cell."""
    text = (cell or "").strip(" ")
    number = re.fullmatch(r"(-?\d+(\.\d+)?) *[a-z]*", text)
    return (True, float(number[1])) if number else (re.fullmatch(r"(: *[a-z]*)?", text) is not None, None)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_revisions_as_found_one_by_one(spark, folder, request):
    source = request.getfixturevalue(folder)
    lines = [r.asDict() for r in spark.read.parquet(f"{source}/release_lines.parquet").collect()]
    labels = [c for c in lines[0] if c.startswith("y")]
    expected = []
    for dataset in {r["dataset"] for r in lines}:
        own = [r for r in lines if r["dataset"] == dataset]
        by_key = {(r["series"], r["release"]): r for r in own}
        for series in {r["series"] for r in own}:
            for label in labels:
                before = None
                for i, release in enumerate(sorted({r["release"] for r in own})):
                    readable, now = read(by_key.get((series, release), {}).get(label))
                    now = now if readable else before
                    if i and now != before:
                        change = "added" if before is None else "withdrawn" if now is None else "revised"
                        expected.append((dataset, series, int(label[1:]), release, change, before, now))
                    before = now
    got = [tuple(r) for r in jobs.figure_revisions(spark, source).collect()]
    assert expected and sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_merged_releases_equal_one_merge_after_another(spark, folder, request):
    source = request.getfixturevalue(folder)
    lines = [r.asDict() for r in spark.read.parquet(f"{source}/release_lines.parquet").collect()]
    mart = {(r.country, r.year): tuple(r)[3:] for r in spark.read.parquet(f"{source}/relationships_prior.parquet").collect()}
    staging = {n: {} for n in ("marriage_rate", "divorce_rate", "age_at_marriage", "gender_pay_gap")}
    for release in sorted({r["release"] for r in lines}):
        for name, target in staging.items():
            rows = {}
            for r in lines:
                codes = r["series"].split(",")
                if r["release"] != release or r["dataset"] != name or len(codes) != (4 if name == "gender_pay_gap" else 3):
                    continue
                if name == "gender_pay_gap" and codes[2] != "B-S_X_O":
                    continue
                for label in (c for c in r if c.startswith("y")):
                    if (value := read(r[label])[1]) is not None:
                        rows.setdefault((codes[-1], int(label[1:])), []).append((codes[1], value))
            for key, found in rows.items():
                if name == "age_at_marriage":
                    of = lambda code: [v for c, v in found if c == code]
                    target[key] = tuple(sum(v) / len(v) if v else None for v in (of("FAGEMAR1"), of("MAGEMAR1")))
                elif len(found) == 1:
                    target[key] = (found[0][1],)
        for key, rate in staging["marriage_rate"].items():
            mart[key] = (*rate, *staging["divorce_rate"].get(key, (None,)), *staging["age_at_marriage"].get(key, (None, None)),
                         *staging["gender_pay_gap"].get(key, (None,)))
    merged = jobs.refresh_text_releases(spark, source).collect()
    got = {(r.country, r.year): tuple(r)[3:] for r in merged}
    assert len(merged) == len(got) and set(got) == set(mart)
    assert all(r.year_date == dt.date(r.year, 12, 31) for r in merged)
    for key, values in mart.items():
        assert got[key] == pytest.approx(values, nan_ok=True), key


def test_replayed_releases_change_nothing_and_odd_lines_are_set_aside(spark, scratch):
    lines = spark.createDataFrame([
        (R1, "marriage_rate", "A,MARRT,QM", "4.0", "5"), (R2, "marriage_rate", "A,MARRT,QM", "4.1 p", "12,4"),
        (R1, "divorce_rate", "A,DIVRT,QM", "2", ":"),
        (R2, "marriage_rate", "A,MARRT,QN", "1", "1"), (R2, "marriage_rate", "A,MARNR,QN", "900", None),
        (R2, "marriage_rate", "A,QM", "1", "1"), (R2, "weddings", "A,MARRT,QM", "1", "1")], LINES)
    lake = Lake(f"{scratch}/lake")
    once = sorted(tuple(r)[1:5] for r in merge_releases(spark, lines, lake, "relationships").collect())
    # 2019 of QN has two rows in its release, 2020 of QM is unreadable in the second one.
    assert once == [("QM", 2019, 4.1, 2.0), ("QM", 2020, 5.0, None), ("QN", 2020, 1.0, None)]
    assert sorted(tuple(r)[1:5] for r in merge_releases(spark, lines, lake, "relationships").collect()) == once
    assert lake.read(spark, "staging/_malformed_lines").count() == 2
    cells = lake.read(spark, "staging/_unreadable_cells").collect()
    assert [tuple(r) for r in cells] == [("marriage_rate", "A,MARRT,QM", 2020, R2, "12,4")]
    aside = lake.read(spark, R.QUARANTINE).select("panel", "release", "country", "year", "marriage_rate").collect()
    assert sorted(tuple(r) for r in aside) == [("marriage_rate", R2, "QN", 2019, 1.0), ("marriage_rate", R2, "QN", 2019, 900.0)]
