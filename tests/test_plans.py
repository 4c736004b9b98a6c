"""Plan and layout checks for what a row comparison cannot see: pushed
filters, pruned columns and partitions, no Python evaluation, file layout."""

import inspect

import pytest

from panelforge.jobs import analyses, models, profiles, reshaping, storage
from panelforge.jobs.common import loaded, staged
from panelforge.sources.lake import Files


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_code_filters_reach_the_parquet_scan(spark, sf001, capsys):
    plan = plan_of(loaded(spark, sf001, "employed"), capsys)
    assert "PushedFilters" in plan
    for pushed in ("EqualTo(age,Y15-74)", "EqualTo(nace_r2,TOTAL)", "In(sex, [F,M])"):
        assert pushed in plan, pushed


def test_unused_ids_are_not_read(spark, sf001, capsys):
    plan = plan_of(loaded(spark, sf001, "accidents"), capsys)
    schema_line = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "freq" not in schema_line
    assert "y2005" in schema_line


def test_listed_years_are_the_only_years_read(spark, sf001, capsys):
    plan = plan_of(reshaping.unpivot_listed(spark, sf001), capsys)
    schema_line = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert all(f"y{y}" in schema_line for y in range(2015, 2020))
    assert "y2014" not in schema_line and "y2020" not in schema_line


def test_year_slice_reads_only_matching_partitions(spark, sf001, capsys):
    df = storage.mart_year_slice(spark, sf001)
    plan = plan_of(df, capsys)
    line = next(ln for ln in plan.splitlines() if "PartitionFilters" in ln)
    assert "year_date" in line and "2015-12-31" in line and "2019-12-31" in line
    assert {r.year for r in df.select("year").distinct().collect()} <= set(range(2015, 2020))


def test_staging_aggregates_before_the_shuffle(spark, sf001, capsys):
    plan = plan_of(staged(spark, sf001, "hours_worked"), capsys)
    assert "partial_avg" in plan                      # map-side combine before the exchange
    assert "hashpartitioning(country" in plan


PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _lazy_jobs():
    out = []
    for module in (models, analyses, reshaping, profiles):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and \
                    list(inspect.signature(fn).parameters)[:2] == ["spark", "source"]:
                out.append(pytest.param(fn, id=name))
    return out


@pytest.mark.parametrize("job", _lazy_jobs())
def test_no_python_evaluation(spark, sf0001, capsys, job):
    plan = plan_of(job(spark, sf0001), capsys)
    assert not any(node in plan for node in PY_NODES)


def test_clustered_files_hold_sorted_disjoint_country_ranges(spark, sf001):
    df = storage.sink_clustered(spark, sf001)
    files = Files(spark)
    folder = df.inputFiles()[0].rsplit("/year_date=", 1)[0]
    partition = next(n for n in files.list_names(folder) if n.startswith("year_date="))
    ranges = []
    for name in files.list_names(f"{folder}/{partition}"):
        if name.endswith(".parquet"):
            countries = [r.country for r in spark.read.parquet(f"{folder}/{partition}/{name}").collect()]
            named = [c for c in countries if c is not None]
            assert named == sorted(named)
            if named:
                ranges.append((named[0], named[-1]))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
