"""Edge and failure cases: empty and late extracts, headers, stray columns,
codes that match nothing, NULL and repeated keys, degenerate series.

All rows are built by the tests; values are invented.
"""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelforge.functions.labels import LabelError
from panelforge.operators.checks import EmptyExtractError, require_non_empty
from panelforge.operators.reshape import rename_geography, to_long_checked
from panelforge.plans import analysis as A
from panelforge.plans.datasets import DATASETS, EMPLOYED, MARRIAGE_RATE
from panelforge.plans.models import load, mart, stage
from panelforge.sources.extracts import ingest, try_read
from panelforge.sources.tables import SchemaMismatch, conform
from panelforge.plans.datasets import DECLARED

MR = "freq string, indic_de string, geo string, y2020 double, y2021 double"


def test_empty_extract_names_dataset(spark):
    empty = spark.createDataFrame([], MR)
    with pytest.raises(EmptyExtractError, match="marriage_rate"):
        load(empty, MARRIAGE_RATE)
    with pytest.raises(EmptyExtractError, match="age_at_marriage"):
        require_non_empty(None, "age_at_marriage")


def test_rows_with_all_cells_missing_still_count(spark):
    df = spark.createDataFrame([("A", "MARRT", "QA", None, None)], MR)
    assert require_non_empty(df, "marriage_rate") is df
    assert load(df, MARRIAGE_RATE).count() == 0


def test_late_extract_succeeds_on_third_attempt(spark, scratch):
    good = spark.createDataFrame([("A", "MARRT", "QA", 1.0, 2.0)], MR)
    answers = iter([None, None, good])
    waits = []
    landed = ingest(spark, "marriage_rate", "unused", scratch, reader=lambda *a: next(answers),
                    sleep=waits.append, wait=10.0)
    assert landed.columns[:3] == ["freq", "indic_de", "country"]
    assert landed.count() == 1
    assert waits == [10.0, 10.0]


def test_three_empty_attempts_raise(spark, scratch):
    with pytest.raises(EmptyExtractError, match="hours_worked"):
        ingest(spark, "hours_worked", scratch, scratch, sleep=lambda s: None)


def test_missing_extract_reads_as_empty(spark, scratch):
    assert try_read(spark, os.path.join(scratch, "absent.parquet")) is None


def test_geography_header_renamed_either_way(spark):
    header = "geo\\TIME_PERIOD"
    assert len(header) == 15
    schema = StructType([StructField("freq", StringType()), StructField(header, StringType())])
    delivered = spark.createDataFrame([("A", "QA")], schema)
    assert rename_geography(delivered).columns == ["freq", "country"]
    landed = spark.createDataFrame([("A", "QA")], "freq string, country string")
    assert rename_geography(landed).columns == ["freq", "country"]
    assert rename_geography(spark.createDataFrame([("A", "QA")], "freq string, geo string")).columns == \
        ["freq", "country"]


def test_new_year_column_needs_no_change(spark):
    df = spark.createDataFrame([("A", "MARRT", "QA", 1.0, 2.0, 3.0)], MR + ", y2022 double")
    assert sorted(r.year for r in load(df, MARRIAGE_RATE).collect()) == [2020, 2021, 2022]


@pytest.mark.parametrize("stray", ["note", "y2020-Q1"])
def test_stray_column_is_named(spark, stray):
    df = spark.createDataFrame([("A", "MARRT", "QA", 1.0, 2.0, None)], MR + f", `{stray}` double")
    with pytest.raises(LabelError, match=stray.replace("-", "\\-")):
        load(df, MARRIAGE_RATE)
    with pytest.raises(LabelError, match=stray.replace("-", "\\-")):
        to_long_checked(rename_geography(df), ["freq", "indic_de", "country"], "v")


def test_unused_id_absent_gives_same_output(spark):
    df = spark.createDataFrame([("A", "MARRT", "QA", 1.0, 2.0)], MR)
    assert sorted(load(df, MARRIAGE_RATE).collect()) == sorted(load(df.drop("freq"), MARRIAGE_RATE).collect())


def test_filter_matching_nothing_is_an_empty_typed_table(spark):
    df = spark.createDataFrame([("A", "THS", "M", "Y15-74", "C", "QA", 1.0, 2.0)],
                               "freq string, unit string, sex string, age string, nace_r2 string, geo string, "
                               "y2020 double, y2021 double")
    out = load(df, EMPLOYED)
    assert out.count() == 0
    assert out.dtypes == [("country", "string"), ("year", "bigint"), ("sex", "string"), ("employed", "double")]
    with pytest.raises(EmptyExtractError, match="employed"):
        load(df, EMPLOYED, require_rows_after_filter=True)


def test_codes_compare_exactly(spark):
    rows = [("A", "THS", s, "Y15-74", "TOTAL", "QA", 1.0, 2.0) for s in ("M", "m", "M ", " F", "F", "T")]
    df = spark.createDataFrame(rows, "freq string, unit string, sex string, age string, nace_r2 string, "
                                     "geo string, y2020 double, y2021 double")
    assert sorted({r.sex for r in load(df, EMPLOYED).collect()}) == ["F", "M"]


def test_nan_and_null_cells_dropped_zero_and_negative_kept(spark):
    df = spark.createDataFrame([("A", "MARRT", "QA", float("nan"), None), ("A", "MARRT", "QB", 0.0, -1.0)], MR)
    assert sorted(r.marriage_rate for r in load(df, MARRIAGE_RATE).collect()) == [-1.0, 0.0]


def _panels(spark, marriage_rows):
    mr = stage(load(spark.createDataFrame(marriage_rows, MR), MARRIAGE_RATE), MARRIAGE_RATE)
    empty = {n: stage(load(spark.createDataFrame([("A", "X", "QZ", None, None)], MR), MARRIAGE_RATE), MARRIAGE_RATE)
             for n in ("divorce_rate",)}
    dv = empty["divorce_rate"].withColumnRenamed("marriage_rate", "divorce_rate")
    age = spark.createDataFrame([], "country string, year bigint, age_at_marriage_f double, age_at_marriage_m double")
    gpg = spark.createDataFrame([], "country string, year bigint, gender_pay_gap double")
    return {"marriage_rate": mr, "divorce_rate": dv, "age_at_marriage": age, "gender_pay_gap": gpg}


def test_duplicate_key_repeats_mart_rows_in_replace_mode(spark):
    rows = [("A", "MARRT", "QA", 4.0, None), ("A", "MARNR", "QA", 150.0, None)]
    assert mart(_panels(spark, rows), "relationships").count() == 2


def test_null_key_stays_on_spine_and_sorts_last(spark):
    rows = [("A", "MARRT", None, 4.0, None), ("A", "MARRT", "QA", 1.0, None), ("A", "MARRT", "QB", 2.0, None)]
    got = [r.country for r in mart(_panels(spark, rows), "relationships").collect()]
    assert got == ["QA", "QB", None]


def test_conform_rejects_missing_and_extra_columns(spark):
    schema = DECLARED["staging.hours_worked"]
    df = spark.createDataFrame([("QA", 2020, 1.0, 2.0, -1.0)], schema)
    with pytest.raises(SchemaMismatch, match="hours_worked_delta"):
        conform(df.drop("hours_worked_delta"), schema)
    with pytest.raises(SchemaMismatch, match="note"):
        conform(df.withColumn("note", F.lit(1)), schema)
    assert conform(df.select(*reversed(df.columns)), schema).columns == df.columns


def test_constant_or_single_point_series_gives_null_correlation(spark):
    df = spark.createDataFrame([("QA", 2019, 5.0, 1.0), ("QA", 2020, 5.0, 2.0), ("QB", 2020, 1.0, 1.0)],
                               "country string, year bigint, gender_pay_gap double, marriage_rate double")
    df = df.withColumn("divorce_rate", F.col("marriage_rate"))
    rows = {r.country: r for r in A.correlation(df, "gender_pay_gap",
                                                {"marriage": "marriage_rate", "divorce": "divorce_rate"}).collect()}
    assert rows["QA"].n_marriage == 2 and rows["QA"].r_marriage is None
    assert rows["QB"].n_marriage == 1 and rows["QB"].r_marriage is None


def test_gap_in_years_gives_no_change(spark):
    df = spark.createDataFrame([("QA", 2019, 1.0), ("QA", 2021, 3.0), ("QA", 2022, 4.0)],
                               "country string, year bigint, gender_pay_gap double")
    rows = {r.year: r.change for r in A.yearly_trend(df, "gender_pay_gap", "mean_pay_gap").collect()}
    assert rows == {2019: None, 2021: None, 2022: 1.0}


def test_largest_fall_prefers_earliest_year_on_ties(spark):
    df = spark.createDataFrame([("QA", 2010, 5.0), ("QA", 2011, 4.0), ("QA", 2012, 5.0), ("QA", 2013, 4.0),
                                ("QB", 2010, 1.0), ("QB", 2011, 2.0), ("QC", 2010, 3.0), ("QC", 2012, 1.0)],
                               "country string, year bigint, marriage_rate double")
    rows = {r.country: (r.year, r.fall) for r in A.largest_fall(df, "marriage_rate").collect()}
    assert rows == {"QA": (2011, 1.0)}


def test_ratio_with_zero_denominator_is_null(spark):
    h = spark.createDataFrame([("QA", 2020, 40.0, 0.0)], "country string, year bigint, hours_worked_m double, "
                                                          "hours_worked_f double")
    a = spark.createDataFrame([], "country string, year bigint, accidents_m double, accidents_f double")
    e = spark.createDataFrame([], "country string, year bigint, employed_m double, employed_f double")
    row = A.labour_gaps(h, a, e).collect()[0]
    assert row.hours_diff == 40.0 and row.hours_ratio is None and row.accidents_ratio is None


def test_every_spec_declares_its_panel():
    for name, spec in DATASETS.items():
        assert DECLARED[f"staging.{name}"].fieldNames() == list(spec.panel_columns)


def test_csv_and_tsv_extracts_read_ids_as_text_and_years_as_doubles(spark, scratch):
    # A made-up delivery: ':' marks a missing cell, as statistics offices write it.
    text = "freq\tindic_de\tgeo\ty2020\ty_2021\nA\tMARRT\tQA\t4.5\t:\nA\tMARRT\t007\t 3.0 \t2\n"
    with open(os.path.join(scratch, "marriage_rate.tsv"), "w") as f:
        f.write(text)
    landed = ingest(spark, "marriage_rate", scratch, os.path.join(scratch, "lake"), fmt="tsv")
    assert landed.dtypes == [("freq", "string"), ("indic_de", "string"), ("country", "string"),
                             ("y2020", "double"), ("y_2021", "double")]
    assert sorted(tuple(r) for r in landed.collect()) == [("A", "MARRT", "007", 3.0, 2.0),
                                                          ("A", "MARRT", "QA", 4.5, None)]


def test_first_empty_extract_in_order_is_named(spark, scratch):
    from panelforge.sources.extracts import ingest_all
    good = spark.createDataFrame([("A", "MARRT", "QA", 1.0, 2.0)], MR)
    good.write.parquet(os.path.join(scratch, "marriage_rate.parquet"))
    with pytest.raises(EmptyExtractError, match="divorce_rate"):
        ingest_all(spark, ["marriage_rate", "divorce_rate", "employed"], scratch, os.path.join(scratch, "lake"),
                   sleep=lambda s: None)


def test_batched_emptiness_check_names_first_empty_dataset(spark):
    from panelforge.operators.checks import require_all_non_empty
    full = spark.createDataFrame([("A", "MARRT", "QA", 1.0, 2.0)], MR)
    empty = spark.createDataFrame([], MR)
    frames = {"marriage_rate": full, "divorce_rate": empty, "employed": empty}
    with pytest.raises(EmptyExtractError, match="divorce_rate"):
        require_all_non_empty(frames)
    assert require_all_non_empty({"marriage_rate": full}) == {"marriage_rate": full}
