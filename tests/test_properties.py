"""Properties over small generated frames (values are generated, not real)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelforge.operators.panel import to_panel
from panelforge.operators.reshape import to_long, to_observations
from panelforge.plans.datasets import DATASETS, KEYS
from panelforge.plans.models import mart
from panelforge.sources.merge import merge_into
from panelforge.sources.versions import Lake

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

cell = st.one_of(st.none(), st.floats(min_value=-50, max_value=50, allow_nan=False).map(lambda v: round(v, 1)))
countries = st.sampled_from(["QA", "QB", "XU36", "qa", "QA ", None])


@SETTINGS
@given(st.lists(st.tuples(countries, st.sampled_from(["M", "F", "T"]), cell, cell, cell), max_size=12))
def test_unpivot_yields_rows_times_periods(spark, rows):
    df = spark.createDataFrame(rows, "country string, sex string, y2019 double, y2020 double, y_2021 double")
    assert to_long(df, ["country", "sex"], "v").count() == len(rows) * 3
    kept = sum(1 for r in rows for v in r[2:] if v is not None)
    assert to_observations(df, ["country", "sex"], "v").count() == kept


@SETTINGS
@given(st.dictionaries(st.tuples(st.sampled_from(["QA", "QB", "QC"]), st.integers(2005, 2008),
                                 st.sampled_from(["M", "F"])),
                       st.floats(min_value=0, max_value=100, allow_nan=False), max_size=15))
def test_pivot_undoes_unpivot_on_unique_keys(spark, cells):
    rows = [(c, y, s, v) for (c, y, s), v in cells.items()]
    long = spark.createDataFrame(rows, "country string, year bigint, sex string, v double")
    panel = to_panel(long, KEYS, "sex", {"M": "m", "F": "f"}, "v", "avg")
    back = panel.unpivot(list(KEYS), ["m", "f"], "code", "v").where("v IS NOT NULL").collect()
    got = {(r.country, r.year, r.code.upper()): r.v for r in back}
    assert got == {(c, y, s): v for (c, y, s), v in cells.items()}


@SETTINGS
@given(st.dictionaries(st.tuples(st.sampled_from(["QA", "QB"]), st.integers(2018, 2021)), cell, max_size=8),
       st.dictionaries(st.tuples(st.sampled_from(["QA", "QB", "QC"]), st.integers(2019, 2022)), cell, max_size=8))
def test_merging_twice_equals_merging_once(spark, tmp_path_factory, target, source):
    schema = "year_date date, country string, year bigint, v double"
    def rows(cells):
        return [(dt.date(y, 12, 31), c, y, v) for (c, y), v in cells.items()]

    folder = str(tmp_path_factory.mktemp("merge"))
    struct = spark.createDataFrame([], schema).schema
    merge_into(spark, spark.createDataFrame(rows(target), schema), Lake(folder), "t", struct, KEYS, "year_date")
    src = spark.createDataFrame(rows(source), schema)
    once = sorted(merge_into(spark, src, Lake(folder), "t", struct, KEYS, "year_date").collect())
    twice = sorted(merge_into(spark, src, Lake(folder), "t", struct, KEYS, "year_date").collect())
    assert once == twice
    assert {(r.country, r.year): r.v for r in once} == {**target, **source}


@SETTINGS
@given(st.lists(st.tuples(countries, st.integers(2005, 2007), cell), max_size=10),
       st.dictionaries(st.tuples(st.sampled_from(["QA", "QB"]), st.integers(2005, 2007)), cell, max_size=6))
def test_mart_keeps_spine_rows_when_other_panels_are_unique(spark, spine_rows, other):
    spine = spark.createDataFrame(spine_rows, "country string, year bigint, marriage_rate double")
    uniq = [(c, y, v) for (c, y), v in other.items()]
    divorce = spark.createDataFrame(uniq, "country string, year bigint, divorce_rate double")
    ages = spark.createDataFrame([(c, y, v, v) for c, y, v in uniq],
                                 "country string, year bigint, age_at_marriage_f double, age_at_marriage_m double")
    gap = spark.createDataFrame(uniq, "country string, year bigint, gender_pay_gap double")
    panels = {"marriage_rate": spine, "divorce_rate": divorce, "age_at_marriage": ages, "gender_pay_gap": gap}
    out = mart(panels, "relationships")
    assert out.count() == len(spine_rows)
    assert out.columns == ["country", "year", *[c for n in ("marriage_rate", "divorce_rate", "age_at_marriage",
                                                             "gender_pay_gap")
                                                 for c in DATASETS[n].panel_columns[2:]]]
