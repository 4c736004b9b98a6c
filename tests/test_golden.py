"""Both marts on small hand-made extracts with worked-out expected rows.

The extracts use bare year labels (``2020``, ``_2020``), so the models run with
an empty label prefix. Values are invented for the test.
"""

import math

import pytest

from panelforge.plans.datasets import DATASETS
from panelforge.plans.models import load, mart, stage

NAN = float("nan")

RAW = {
    "marriage_rate": ("freq string, indic_de string, country string, `2020` double, `2021` double",
                      [("A", "MAR", "AA", 4.0, 5.0), ("A", "MAR", "BB", 3.5, NAN)]),
    "divorce_rate": ("freq string, indic_de string, country string, `_2020` double, `_2021` double",
                     [("A", "DIV", "AA", 1.5, None), ("A", "DIV", "BB", 0.0, 2.0), ("A", "DIV", "CC", 1.0, 1.0)]),
    "age_at_marriage": ("freq string, indic_de string, country string, `2020` double, `2021` double",
                        [("A", "FAGEMAR1", "AA", 30.0, 30.5), ("A", "MAGEMAR1", "AA", 32.5, None),
                         ("A", "OTHER", "BB", 99.0, None)]),
    "gender_pay_gap": ("freq string, unit string, nace_r2 string, country string, `2020` double, `2021` double",
                       [("A", "PC", "B-S_X_O", "AA", 12.0, 11.5), ("A", "PC", "C", "AA", 99.0, 99.0),
                        ("A", "PC", "B-S_X_O", "BB", -0.5, None)]),
    "hours_worked": ("freq string, nace_r2 string, wstatus string, worktime string, age string, sex string, "
                     "unit string, country string, `2020` double, `2021` double",
                     [("A", "TOTAL", "EMP", "FT", "Y15-74", "M", "HR", "AA", 42.0, 40.0),
                      ("A", "C", "EMP", "FT", "Y15-74", "M", "HR", "AA", 42.0, NAN),
                      ("A", "C", "EMP", "PT", "Y15-24", "M", "HR", "AA", 24.0, None),
                      ("A", "TOTAL", "EMP", "FT", "Y15-74", "F", "HR", "AA", 34.0, 41.0),
                      ("A", "TOTAL", "EMP", "FT", "Y15-74", "T", "HR", "BB", 99.0, 99.0),
                      ("A", "TOTAL", "EMP", "FT", "Y15-74", "M", "HR", "BB", 38.0, None)]),
    "accidents": ("freq string, unit string, nace_r2 string, sex string, country string, `2020` double, `2021` double",
                  [("A", "NR", "TOTAL", "M", "AA", 100.0, 90.0), ("A", "RT", "TOTAL", "M", "AA", 2.5, None),
                   ("A", "NR", "TOTAL", "F", "AA", 40.0, None), ("A", "NR", "C", "F", "AA", 999.0, 999.0)]),
    "employed": ("freq string, unit string, sex string, age string, nace_r2 string, country string, "
                 "`2020` double, `2021` double",
                 [("A", "THS", "M", "Y15-74", "TOTAL", "AA", 500.0, 510.0),
                  ("A", "THS", "F", "Y15-74", "TOTAL", "AA", 450.0, 470.0),
                  ("A", "THS", "F", "Y15-24", "TOTAL", "AA", 999.0, 999.0),
                  ("A", "THS", "M", "Y15-74", "C", "BB", 999.0, 999.0)]),
}

RELATIONSHIPS = [
    ("AA", 2020, 4.0, 1.5, 30.0, 32.5, 12.0),
    ("AA", 2021, 5.0, None, 30.5, None, 11.5),
    ("BB", 2020, 3.5, 0.0, None, None, -0.5),
]
GENDER_GAP = [
    ("AA", 2020, 36.0, 34.0, 2.0, 12.0, 102.5, 40.0, 500.0, 450.0),
    ("AA", 2021, 40.0, 41.0, -1.0, 11.5, 90.0, None, 510.0, 470.0),
    ("BB", 2020, 38.0, None, None, -0.5, None, None, None, None),
]


@pytest.fixture(scope="module")
def panels(spark):
    out = {}
    for name, (schema, rows) in RAW.items():
        raw = spark.createDataFrame(rows, schema)
        out[name] = stage(load(raw, DATASETS[name], prefix=""), DATASETS[name])
    return out


def _same(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if b is None or isinstance(b, str):
                assert a == b, (g, w)
            else:
                assert a is not None and math.isclose(a, b), (g, w)


def test_relationships_mart(panels):
    got = [tuple(r) for r in mart(panels, "relationships").collect()]
    _same(got, RELATIONSHIPS)


def test_gender_gap_mart(panels):
    got = [tuple(r) for r in mart(panels, "gender_gap").collect()]
    _same(got, GENDER_GAP)


def test_dated_mart_leads_with_year_end(panels):
    df = mart(panels, "gender_gap", dated=True)
    assert df.columns[:3] == ["year_date", "country", "year"]
    dates = {(r.country, r.year): r.year_date.isoformat() for r in df.collect()}
    assert dates[("AA", 2021)] == "2021-12-31"


def test_unknown_indicator_makes_all_null_staging_row(panels):
    rows = panels["age_at_marriage"].where("country = 'BB'").collect()
    assert [(r.year, r.age_at_marriage_f, r.age_at_marriage_m) for r in rows] == [(2020, None, None)]


def test_hours_mean_keeps_repeated_values(panels):
    row = panels["hours_worked"].where("country = 'AA' AND year = 2020").collect()[0]
    assert row.hours_worked_m == pytest.approx(36.0)
