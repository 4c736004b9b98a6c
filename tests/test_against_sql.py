"""Every job that has a SQL statement of its result is compared with it.

The statements (``<JOB>_SQL`` beside each job) run in DuckDB over the same
Parquet tables; results must agree row for row (order-insensitive unless the
job promises an order), at sf0.01 and on the odd tables, which hold NULL
geographies, repeated rows and repeated keys.
"""

import inspect

import pytest

from panelforge.jobs import analyses, models, profiles, refresh, reshaping, storage, streams
from tests.helpers import assert_matches_sql, duck_over

MODULES = (models, analyses, reshaping, profiles, storage, refresh, streams)
ORDERED = {"mart_relationships", "mart_gender_gap", "sort_by_keys", "top_k_by_keys"}
KEYS = ("country", "year")


def _jobs():
    out = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if fn.__module__ == module.__name__ and isinstance(sql, str):
                out.append(pytest.param(fn, sql, id=name))
    return out


JOBS = _jobs()


def test_every_module_has_checked_jobs():
    assert len(JOBS) >= 30


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck_over(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_over(odd)


@pytest.mark.parametrize("job,sql", JOBS)
def test_sf001(spark, sf001, duck_sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, duck_sf001, order_by=KEYS if job.__name__ in ORDERED else ())


@pytest.mark.parametrize("job,sql", JOBS)
def test_odd_tables(spark, odd, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, duck_odd, order_by=KEYS if job.__name__ in ORDERED else ())
