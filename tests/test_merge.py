"""Upsert into stored tables: the merge scenario, idempotence, restarts.

Rows are built by the tests; values are invented.
"""

import datetime as dt
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from panelforge.jobs import refresh as jobs
from panelforge.plans import refresh as R
from panelforge.plans.datasets import DATASETS, MARTS, mart_schema
from panelforge.sources.extracts import read_raw
from panelforge.sources.merge import MergeKeyError, create_if_absent, merge_into, write_merge
from panelforge.sources.versions import Lake

SCHEMA = "year_date date, country string, year bigint, v double"
KEYS = ["country", "year"]


def d(y):
    return dt.date(y, 12, 31)


TARGET = [(d(2019), "AA", 2019, 3.0), (d(2020), "AA", 2020, 4.0), (d(2020), "BB", 2020, 3.5),
          (d(2020), "CC", 2020, 2.0)]
SOURCE = [(d(2020), "AA", 2020, 4.5), (d(2020), "CC", 2020, None), (d(2021), "AA", 2021, 5.0)]
RESULT = {("AA", 2019): 3.0, ("AA", 2020): 4.5, ("BB", 2020): 3.5, ("CC", 2020): None, ("AA", 2021): 5.0}


def _schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


def _state(df):
    rows = df.collect()
    assert len(rows) == len({(r.country, r.year) for r in rows}), "a key occurs twice"
    return {(r.country, r.year): r.v for r in rows}


@pytest.fixture(params=[None, "year_date"], ids=["unpartitioned", "partitioned"])
def part(request):
    return request.param


def _seeded(spark, scratch, part):
    lake = Lake(f"{scratch}/lake")
    create_if_absent(spark, lake, "t", _schema(spark), part, seed=spark.createDataFrame(TARGET, SCHEMA))
    return lake


def _merged(spark, lake, rows, part=None):
    return merge_into(spark, spark.createDataFrame(rows, SCHEMA), lake, "t", _schema(spark), KEYS, part)


BEFORE = {(r[1], r[2]): r[3] for r in TARGET}


def test_merge_scenario(spark, scratch, part):
    out = _merged(spark, _seeded(spark, scratch, part), SOURCE, part)
    assert out.columns == ["year_date", "country", "year", "v"]
    assert _state(out) == RESULT


def test_merging_twice_or_an_empty_source_changes_nothing(spark, scratch, part):
    lake = _seeded(spark, scratch, part)
    _merged(spark, lake, SOURCE, part)
    assert _state(_merged(spark, lake, SOURCE, part)) == RESULT
    assert _state(_merged(spark, lake, [], part)) == RESULT


def test_first_merge_creates_the_target(spark, scratch, part):
    out = _merged(spark, Lake(f"{scratch}/new"), SOURCE, part)
    assert _state(out) == {("AA", 2020): 4.5, ("CC", 2020): None, ("AA", 2021): 5.0}
    assert _merged(spark, Lake(f"{scratch}/empty"), [], part).count() == 0


def test_null_or_repeated_source_keys_are_refused(spark, scratch):
    lake = _seeded(spark, scratch, None)
    for rows in ([(d(2020), None, 2020, 1.0)], [(d(2020), "AA", 2020, 1.0), (d(2020), "AA", 2020, 2.0)]):
        with pytest.raises(MergeKeyError):
            _merged(spark, lake, rows)
    assert _state(lake.read(spark, "t")) == BEFORE


def test_a_null_partition_is_merged_too(spark, scratch):
    lake, schema = Lake(f"{scratch}/lake"), "k string, year int, v int"
    merge = lambda rows: merge_into(spark, spark.createDataFrame(rows, schema), lake, "t", spark.createDataFrame([], schema).schema,
                                    ["k", "year"], "year", check=False, null_safe=True)
    merge([("a", None, 1), ("b", None, 2), ("a", 2020, 3)])
    assert {tuple(r) for r in merge([("a", None, 4)]).collect()} == {("a", None, 4), ("b", None, 2), ("a", 2020, 3)}


def test_a_stop_before_publishing_leaves_the_table_as_it_was(spark, scratch, part):
    lake = _seeded(spark, scratch, part)
    reader = lake.read(spark, "t")
    write_merge(spark, spark.createDataFrame(SOURCE, SCHEMA), lake, "t", _schema(spark), KEYS, part)
    assert _state(lake.read(spark, "t")) == BEFORE
    assert len(lake.unused_folders(spark, 1)) == 1
    # The next run merges the same source from the start; who read before goes on with what was there.
    assert _state(_merged(spark, lake, SOURCE, part)) == RESULT
    assert _state(reader) == BEFORE


def test_a_stop_during_the_write_leaves_the_table_as_it_was(spark, scratch, part):
    lake = _seeded(spark, scratch, part)
    # Made to fail for the test once some rows are read.
    broken = spark.createDataFrame(SOURCE, SCHEMA).withColumn("v", F.when(F.col("year") == 2021, F.raise_error(F.lit("stopped")).cast("double")).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stopped"):
        merge_into(spark, broken, lake, "t", _schema(spark), KEYS, part, check=False)
    assert _state(lake.read(spark, "t")) == BEFORE
    assert _state(_merged(spark, lake, SOURCE, part)) == RESULT


def test_all_tables_go_back_together(spark, scratch, part):
    lake = _seeded(spark, scratch, part)
    lake.replace(spark.range(3), "raw/x")
    before = lake.versions(spark)[-1]
    _merged(spark, lake, SOURCE, part)
    lake.replace(spark.range(5), "raw/x")
    lake.replace(spark.range(1), "raw/later")
    for _ in range(2):
        lake.restore(spark, before)
        assert _state(lake.read(spark, "t")) == BEFORE and lake.read(spark, "raw/x").count() == 3
        assert not lake.exists(spark, "raw/later")
    assert lake.read(spark, "raw/x", before + 2).count() == 5
    # Rows that only the undone versions had can go.
    unused = lake.unused_folders(spark, lake.versions(spark)[-1])
    assert len([f for f in unused if "/raw/" in f]) == 2 and any("/t/" in f for f in unused)
    with pytest.raises(ValueError, match="no version 99"):
        lake.read(spark, "t", 99)


def test_partitioned_merge_writes_only_touched_partitions(spark, scratch):
    lake = _seeded(spark, scratch, "year_date")
    before = lake.state(spark)["t"]["parts"]
    out = _merged(spark, lake, SOURCE, "year_date")
    after = lake.state(spark)["t"]["parts"]
    assert {p for p in after if after[p] != before.get(p)} == {"year_date=2020-12-31", "year_date=2021-12-31"}
    plan = out.where(F.col("year_date") == d(2019))._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(year_date" in plan


@pytest.fixture(scope="module")
def uninterrupted(spark, sf0001, tmp_path_factory):
    lake = Lake(str(tmp_path_factory.mktemp("once")))
    prior = spark.read.parquet(f"{sf0001}/gender_gap_prior.parquet")
    once = R.merge_refresh(spark, sf0001, lake, "gender_gap", prior)
    return sorted(once.collect()), sorted(lake.read(spark, R.QUARANTINE).collect(), key=str)


@pytest.mark.parametrize("resume", [False, True])
@pytest.mark.parametrize("stop", ["load:employed", "quarantine", "staging-written:accidents",
                                  "staging:employed", "mart-written:gender_gap"])
def test_refresh_resumed_after_any_stop_equals_one_run(spark, sf0001, scratch, uninterrupted, stop, resume):
    once_rows, once_quarantine = uninterrupted
    prior = spark.read.parquet(f"{sf0001}/gender_gap_prior.parquet")
    lake = Lake(f"{scratch}/stopped")
    R.run_steps(R.merge_refresh_steps(spark, sf0001, lake, ["gender_gap"], {"gender_gap": prior}), until=stop)
    resumed = R.merge_refresh(spark, sf0001, lake, "gender_gap", prior, resume=resume)
    assert sorted(resumed.collect()) == once_rows
    assert resumed.columns == mart_schema("gender_gap").fieldNames()
    assert sorted(lake.read(spark, R.QUARANTINE).collect(), key=str) == once_quarantine


def _small_delivery(spark, folder, hours):
    """Extracts of the gender-gap mart, made up for the test: a NULL country, a repeated key and a missing cell in each."""
    for n in MARTS["gender_gap"]:
        codes = {c: v[0] if isinstance(v, list) else v for c, v in DATASETS[n].filters.items()}
        ids = [c for c in DATASETS[n].id_columns if c != "country"]
        rows = [(*[codes.get(c, "A") for c in ids], geo, v, None)
                for geo, v in [("AA", hours), ("BB", 2.0), ("BB", 3.0), (None, 4.0)]]
        schema = ", ".join([*[f"{c} string" for c in [*ids, "geo"]], "y2020 double", "y2021 double"])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{n}.parquet")


def test_a_resumed_refresh_computes_again_only_what_it_must(spark, scratch):
    _small_delivery(spark, f"{scratch}/in", 1.0)
    lake, layers = Lake(f"{scratch}/stopped"), [f"{x}/{n}" for x in ("load", "new") for n in MARTS["gender_gap"]] + [R.QUARANTINE]
    writes = lambda: {t: lake.state(spark)[t]["parts"] for t in layers}
    rows = lambda lake: [sorted(lake.read(spark, t).collect(), key=str) for t in [*layers, "analytics/gender_gap"]]

    def once(name, **options):
        fresh = Lake(f"{scratch}/{name}")
        R.merge_refresh(spark, f"{scratch}/in", fresh, "gender_gap", **options)
        return rows(fresh)

    R.run_steps(R.merge_refresh_steps(spark, f"{scratch}/in", lake, ["gender_gap"]), until="staging-written:accidents")
    before = writes()
    R.merge_refresh(spark, f"{scratch}/in", lake, "gender_gap", resume=True)
    assert writes() == before and rows(lake) == once("same")
    # Other filters or another delivery are no continuation of the stopped run.
    specs = {**DATASETS, "employed": replace(DATASETS["employed"], filters={"sex": "no such sex"})}
    R.merge_refresh(spark, f"{scratch}/in", lake, "gender_gap", resume=True, specs=specs)
    assert {t for t in layers if writes()[t] != before[t]} == {"load/employed", "new/employed", R.QUARANTINE}
    _small_delivery(spark, f"{scratch}/in", 9.0)
    R.merge_refresh(spark, f"{scratch}/in", lake, "gender_gap", resume=True)
    assert all(writes()[t] != before[t] for t in layers) and rows(lake)[:-1] == once("other")[:-1]


def test_the_restart_job_loads_each_extract_once(spark, scratch, monkeypatch):
    _small_delivery(spark, f"{scratch}/in", 1.0)
    spark.createDataFrame([], mart_schema("gender_gap")).write.parquet(f"{scratch}/in/gender_gap_prior.parquet")
    monkeypatch.setattr(jobs, "new_lake", lambda spark, job: Lake(f"{scratch}/lake"))
    # Hours of one country and year are averaged, so a repeated row is no repeated key there.
    assert sorted((r.country, r.year, r.hours_worked_m) for r in jobs.merge_refresh_restart(spark, f"{scratch}/in").collect()) \
        == [("AA", 2020, 1.0), ("BB", 2020, 2.5)]
    assert {n: len(list(Path(f"{scratch}/lake/load/{n}").glob("_write=*"))) for n in MARTS["gender_gap"]} == dict.fromkeys(MARTS["gender_gap"], 1)


def test_text_extracts_with_bare_years_and_flags_refresh_alike(spark, sf0001, scratch):
    def cell(v):  # flags are made up for the test
        return ":" if v != v or v is None else f"{v!r} p"

    for n in MARTS["relationships"]:
        wide = spark.read.parquet(f"{sf0001}/{n}.parquet").toPandas()
        years = [c for c in wide.columns if c.startswith("y")]
        for c in years:
            wide[c] = [cell(v) for v in wide[c].astype(float).tolist()]
        wide.rename(columns={c: c.lstrip("y") for c in years}).to_csv(f"{scratch}/{n}.tsv", sep="\t", index=False)
    text = R.merge_refresh(spark, str(scratch), Lake(f"{scratch}/text"), "relationships", fmt="tsv", prefix="")
    stored = R.merge_refresh(spark, sf0001, Lake(f"{scratch}/stored"), "relationships")
    assert sorted(text.collect(), key=str) == sorted(stored.collect(), key=str) and stored.count()


def test_a_refresh_takes_other_filters(spark, sf0001, scratch):
    name = MARTS["relationships"][0]
    none = {**DATASETS, name: replace(DATASETS[name], filters={"country": "no such country"})}
    assert R.merge_refresh(spark, sf0001, Lake(f"{scratch}/none"), "relationships", specs=none).count() == 0


def test_an_unreadable_cell_is_named(spark, scratch):
    Path(f"{scratch}/x.tsv").write_text("geo\ty2020\nAA\t1.5 bp\nBB\t: c\nCC\t\n")
    assert [r.y2020 for r in read_raw(spark, f"{scratch}/x.tsv", "tsv").collect()] == [1.5, None, None]
    Path(f"{scratch}/y.tsv").write_text("geo\ty2020\nAA\t1,5\n")
    with pytest.raises(Exception, match="not a number: 1,5"):
        read_raw(spark, f"{scratch}/y.tsv", "tsv").collect()
