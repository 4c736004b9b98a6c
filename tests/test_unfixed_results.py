"""Jobs whose rows are not fixed, checked against brute-force versions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelforge.jobs import profiles, reshaping
from panelforge.jobs.common import extract, loaded
from panelforge.operators.reshape import rename_geography


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_preview_rows_are_real_rows(spark, folder):
    preview = [tuple(r) for r in reshaping.limit_preview(spark, folder).collect()]
    every = Counter(tuple(r) for r in loaded(spark, folder, "hours_worked").collect())
    assert len(preview) == min(10, sum(every.values()))
    for row, n in Counter(preview).items():
        assert every[row] >= n


def test_profile_counts_exact_and_distinct_within_five_percent(spark, folder):
    got = {r.dimension: r for r in profiles.dimension_profile_approx(spark, folder).collect()}
    raw = rename_geography(extract(spark, folder, "hours_worked"))
    dims = ["freq", "nace_r2", "wstatus", "worktime", "age", "sex", "unit", "country"]
    assert list(got) == dims
    exact = raw.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count(F.when(F.col(d).isNull(), 1)).alias(f"n_{d}") for d in dims],
                    *[F.countDistinct(d).alias(f"d_{d}") for d in dims]).collect()[0]
    for d in dims:
        assert got[d].row_count == exact["rows"]
        assert got[d].null_rows == exact[f"n_{d}"]
        assert abs(got[d].approx_distinct - exact[f"d_{d}"]) <= 0.05 * exact[f"d_{d}"]
