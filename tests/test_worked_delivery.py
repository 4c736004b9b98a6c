"""Whole jobs over a delivery small enough to work out by hand. All figures are made up for the tests."""

import datetime as dt

import pytest

from panelforge.jobs import analyses, profiles, refresh, storage
from panelforge.plans.datasets import mart_schema

YEARS = ("2019", "2020", "2021")
EXTRACTS = {
    "marriage_rate": ("freq indic_de geo", [("A MARRT QM", 5, 4, 3), ("A MARRT QN", 2, None, 0), ("A MARRT -", 1, None, None)]),
    "divorce_rate": ("freq indic_de geo", [("A DIVRT QM", 1, 2, 3), ("A DIVRT QN", 1, None, 2)]),
    "age_at_marriage": ("freq indic_de geo", [("A FAGEMAR1 QM", 28, 29, 30), ("A MAGEMAR1 QM", 31, 31, 31), ("A FAGEMAR1 QN", 30, None, None)]),
    "gender_pay_gap": ("freq unit nace_r2 geo", [("A PC B-S_X_O QM", 10, 12, 14), ("A PC B-S_X_O QN", 5, None, None), ("A PC J QM", 99, 99, 99),
                                                 *[("A PC B-S_X_O QO", 1, 1, None)] * 2]),
    "hours_worked": ("freq nace_r2 wstatus worktime age sex unit geo", [("A TOTAL EMP TOTAL Y15-74 M HR QM", 40, 40, 40), ("A TOTAL EMP TOTAL Y15-74 F HR QM", 35, 33, 31)]),
    "accidents": ("freq unit nace_r2 sex geo", [("A NR TOTAL M QM", 10, 8, 6), ("A NR TOTAL F QM", 4, 4, 4)]),
    "employed": ("freq unit sex age nace_r2 geo", [("A THS M Y15-74 TOTAL QM", 50, 50, 50), ("A THS F Y15-74 TOTAL QM", 50, 50, 50)]),
}


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("delivery"))
    for name, (ids, rows) in EXTRACTS.items():
        prefix = "y_" if name == "divorce_rate" else "y"
        schema = ", ".join([f"{c} string" for c in ids.split()] + [f"{prefix}{y} double" for y in YEARS])
        values = [tuple(None if c == "-" else c for c in codes.split()) + tuple(v if v is None else float(v) for v in cells) for codes, *cells in rows]
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")
    for mart, keys in {"relationships": [("QM", 2019), ("QM", 2018), ("QZ", 2019)], "gender_gap": [("QM", 2021)]}.items():
        schema = mart_schema(mart)
        rows = [(dt.date(y, 12, 31), c, y, *[7.0] * (len(schema) - 3)) for c, y in keys]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{mart}_prior.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_marriage_ages_draw_closer(spark, delivery):
    assert rows(analyses.marriage_age_gap_trend(spark, delivery)) == [("QM", pytest.approx(1), pytest.approx(0), pytest.approx(-1), True), ("QN", None, None, None, None)]


def test_gaps_move_with_the_pay_gap_or_against_it(spark, delivery):
    assert rows(analyses.gap_co_movement(spark, delivery)) == [
        ("QM", "accidents", 3, pytest.approx(-2), pytest.approx(2), False), ("QM", "employed", 3, pytest.approx(0), pytest.approx(2), False),
        ("QM", "hours", 3, pytest.approx(2), pytest.approx(2), True)]


def test_divorces_per_marriage(spark, delivery):
    assert rows(analyses.divorce_marriage_ratio(spark, delivery)) == [
        (2019, 2, 3.5, 1.0, pytest.approx(2 / 7)), (2020, 1, 4.0, 2.0, 0.5), (2021, 2, 1.5, 2.5, pytest.approx(5 / 3))]


def test_coverage_counts_countries(spark, delivery):
    found = {(m, y, c): n for m, y, c, n in rows(analyses.mart_coverage_by_year(spark, delivery))}
    wanted = {"marriage_rate": (2, 1, 2), "divorce_rate": (2, 1, 2), "age_at_marriage_f": (2, 1, 1), "age_at_marriage_m": (1, 1, 1), "gender_pay_gap": (2, 1, 1)}
    expected = {("relationships", int(y), c): n for c, counts in wanted.items() for y, n in zip(YEARS, counts, strict=True)}
    expected |= {("gender_gap", int(y), c): 1 for c in mart_schema("gender_gap").names[3:] for y in YEARS}
    assert found == expected


def test_key_audit(spark, delivery):
    assert rows(profiles.staging_key_audit(spark, delivery)) == [
        ("accidents", 3, 3, 0, 0), ("age_at_marriage", 4, 4, 0, 0), ("divorce_rate", 5, 5, 0, 0), ("employed", 3, 3, 0, 0),
        ("gender_pay_gap", 8, 6, 2, 0), ("hours_worked", 3, 3, 0, 0), ("marriage_rate", 6, 5, 0, 1)]


def test_change_summary(spark, delivery):
    assert rows(refresh.merge_change_summary(spark, delivery)) == [("gender_gap", 1, 2, 0, 3), ("relationships", 1, 4, 2, 7)]


def test_full_refresh_counts_and_landing_replaces(spark, delivery, sf0001):
    storage.ingest_all_datasets(spark, sf0001)
    counts = {"marriage_rate": (3, 6, 6), "divorce_rate": (2, 5, 5), "age_at_marriage": (3, 7, 4), "gender_pay_gap": (5, 8, 8),
              "hours_worked": (2, 6, 3), "accidents": (2, 6, 3), "employed": (2, 6, 3)}
    expected = [(layer, name, n) for name, layers in counts.items() for layer, n in zip(("raw", "load", "staging"), layers, strict=True)]
    # The raw tables hold this delivery alone, not the larger one that landed before.
    assert rows(refresh.full_refresh(spark, delivery)) == sorted([*expected, ("analytics", "relationships", 6), ("analytics", "gender_gap", 3)], key=str)


def test_stored_panels_answer_queries(spark, delivery):
    assert rows(storage.scan_table(spark, delivery)) == [("QM", 2020, 7.0)]
    assert rows(storage.sink_query_as_table(spark, delivery)) == [("QM", int(y), 50.0, 50.0) for y in YEARS]
