"""Results that must not depend on how rows are spread, and rows that merges set aside.

All rows are made up for the tests."""

from pyspark.sql import functions as F

from panelforge.operators.checks import dimension_profile
from panelforge.plans import analysis as A
from panelforge.plans import refresh as R
from panelforge.plans.datasets import DECLARED
from panelforge.sources.tables import SchemaMismatch, ensure_declared, insert_declared, write_partitioned

COLUMNS = "country string, year bigint, y double, x double"


def spread(df):
    """Uneven partitions, so partial sums round differently."""
    return df.repartitionByRange(12, F.xxhash64(*df.columns))


def test_constant_series_have_no_correlation_or_slope(spark):
    rows = [(f"C{c}", 2000 + i, 0.1 * c + 0.3, 0.7 * i) for c in range(40) for i in range(23)]
    found = A.correlation(spread(spark.createDataFrame(rows, COLUMNS)), "y", {"x": "x"}).collect()
    assert len(found) == 40 and all(r.r_x is None and r.n_x == 23 for r in found)
    one_year = [(f"C{c}", 2019, 0.1 * i, 0.7 * i) for c in range(40) for i in range(23)]
    slopes = spread(spark.createDataFrame(one_year, COLUMNS)).groupBy("country").agg(A.slope("y").alias("s")).collect()
    assert all(r.s is None for r in slopes)


def test_yearly_change_reads_its_input_once(spark, scratch, capsys):
    rows = [("A", 2000, 1.0, 0.0), ("A", 2001, 3.0, 0.0), ("B", 2001, 5.0, 0.0), ("A", 2003, 7.0, 0.0)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/t")
    trend = A.yearly_trend(spark.read.parquet(f"{scratch}/t"), "y", "mean")
    capsys.readouterr()
    trend.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert {r.year: (r.countries, r["mean"], r.change) for r in trend.collect()} == {
        2000: (1, 1.0, None), 2001: (2, 4.0, 3.0), 2003: (1, 7.0, None)}


def test_merged_and_quarantined_rows_are_the_whole_panel(spark):
    rows = [("A", 2000, 1.0), ("A", 2001, 2.0), ("A", 2001, 3.0), (None, 2000, 4.0), ("B", 2000, None), ("C", 2000, 5.0), ("C", 2000, 5.0)]
    panel = spark.createDataFrame(rows, "country string, year bigint, marriage_rate double")
    merged = [tuple(r) for r in R.mergeable(panel).collect()]
    aside = R.quarantined({"marriage_rate": panel})
    assert sorted(map(str, merged + [tuple(r)[1:] for r in aside.collect()])) == sorted(map(str, rows))
    assert {tuple(r) for r in R.quarantined_keys(aside).collect()} == {
        ("marriage_rate", "A", 2001, 2), ("marriage_rate", None, 2000, 1), ("marriage_rate", "C", 2000, 2)}


def test_profile_counts_the_empty_string(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), ("",), (None,)], "d string")
    assert dimension_profile(df, ["d"]).first().approx_distinct == 3


def test_declared_table_takes_columns_by_name(spark, scratch):
    name = "analytics_by_name.relationships"
    schema = DECLARED["analytics.relationships"]
    ensure_declared(spark, {name: schema}, ["analytics_by_name"], scratch, {name: ["year_date"]})
    row = spark.range(1).select(*[(F.lit("2020-12-31").cast("date") if f.name == "year_date" else F.lit("AA") if f.name == "country"
                                   else F.lit(2020)).cast(f.dataType).alias(f.name) for f in schema])
    stored = insert_declared(row, name, schema).select(*schema.fieldNames()).collect()
    assert stored == row.collect()
    try:
        insert_declared(row.select("country"), name, row.select("country").schema)
    except SchemaMismatch:
        return
    raise AssertionError("a table with other columns was accepted")


def test_overwriting_replaces_all_partitions(spark, scratch):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for year in (2000, 2001):
            write_partitioned(spark.createDataFrame([("A", year)], "country string, year bigint"), f"{scratch}/p", ["year"])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert [r.year for r in spark.read.parquet(f"{scratch}/p").collect()] == [2001]
