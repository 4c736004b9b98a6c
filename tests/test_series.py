"""Breaks, missing years and regressions, against plain versions of each. All figures are made up for the tests."""

import itertools

import numpy as np
import pytest

from panelforge.jobs import series as jobs
from panelforge.series.breaks import stretches
from panelforge.series.drivers import fixed_effects
from panelforge.series.figures import figures
from panelforge.series.missing import SETTINGS, estimates


def plain_cut(x, y):
    """Starts of the best cut, from every possible one."""
    n, best = len(x), None
    for b in range(n // 4):
        cuts = []
        for inner in itertools.combinations(range(4, n - 3), b):
            edges = (0, *inner, n)
            if all(j - i >= 4 for i, j in itertools.pairwise(edges)):
                error = sum(float(np.sum((y[i:j] - np.polyval(np.polyfit(x[i:j], y[i:j], 1), x[i:j])) ** 2)) for i, j in itertools.pairwise(edges))
                cuts.append((round(error, 8), inner))
        error, inner = min(cuts)
        weighed = round(n * np.log(max(error / n, 0.001)) + 4 * b * np.log(n), 8)
        if best is None or weighed < best[0]:
            best = weighed, inner
    return (0, *best[1])


def test_breaks_equal_the_best_of_all_cuts():
    rng, found = np.random.default_rng(3), set()
    for case in range(60):
        years = np.sort(rng.choice(np.arange(2005, 2025), rng.integers(4, 18), replace=False))
        values = np.round(rng.normal(0, 0.2, len(years)) + 5 * (years > 2012) * (case % 3 > 0) - 7 * (years > 2018) * (case % 3 > 1), 1)
        if case % 10 == 0:
            values = np.abs(years - 2014.0)      # many cuts without any error
        got, _ = stretches(np.stack([years, years]), np.stack([values, -values]))
        assert [g[0] for g in got] == [years[i] for i in plain_cut(years - 2014.0, values)]
        assert [g[1] for g in got[:-1]] == [years[np.searchsorted(years, g[0]) - 1] for g in got[1:]] and got[-1][1] == years[-1]
        found.add(len(got))
    assert found >= {1, 2, 3}


def test_slope_and_jump():
    years, values = np.arange(2005, 2015), np.array([1.0, 2, 3, 4, 5, 16, 15, 14, 13, 12])
    assert list(stretches(years[None], values[None])) == [[(2005, 2009, pytest.approx(1), None), (2010, 2014, pytest.approx(-1), pytest.approx(10))]]


@pytest.mark.parametrize("setting", SETTINGS)
def test_estimates_ignore_the_own_figure(setting):
    years, values = np.array([2005, 2006, 2009, 2010, 2014]), np.array([1.0, 3, 2, 8, 5])
    wanted = np.arange(2004, 2017)
    both = estimates(np.stack([years, years + 1]), np.stack([values, values * 2]), wanted, *setting)
    estimate, error = (v[0] for v in both)
    assert both[0][1][1:] == pytest.approx(estimate[:-1] * 2)
    for year in years:
        others = years != year
        alone, its_error = estimates(years[None, others], values[None, others], np.array([year]), *setting)
        assert (alone[0, 0], its_error[0, 0]) == pytest.approx((estimate[wanted == year][0], error[wanted == year][0]))
    if setting == (0.0, False):
        assert estimate[wanted == 2012] == pytest.approx(6.5) and estimate[wanted == 2016] == pytest.approx(5)
        assert estimate[wanted == 2006] == pytest.approx(1.25) and estimate[wanted == 2005] == pytest.approx(3)


def test_estimates_beat_straight_lines(spark, sf001):
    filled = jobs.fill_missing_years(spark, sf001).toPandas()
    assert len(filled) == 20 * len(filled[["country", "measure"]].drop_duplicates()) and filled[["estimate", "low", "high"]].notna().all(axis=None)
    for measure, rows in filled.dropna(subset="reported").groupby("measure"):
        lines = []
        for _, own in rows.groupby("country"):
            x, y = own.sort_values("year")[["year", "reported"]].to_numpy().T
            lines += [abs(y[i] - np.interp(x[i], np.delete(x, i), np.delete(y, i))) for i in range(len(x))]
        if len(rows) >= 400:
            assert (rows.reported - rows.estimate).abs().mean() <= np.mean(lines), measure
            assert 0.85 <= rows.reported.between(rows.low, rows.high).mean() <= 0.95, measure


def test_figures_average_different_values(spark):
    row = lambda code, geo, *cells: ("A", code, geo, *cells)
    df = spark.createDataFrame([row("MARRT", "QM", 1.0, None), row("MARRT", "QM", 1.0, float("nan")), row("MARRT", "QM", 4.0, 2.0),
                                row("MARNR", "QM", 900.0, 900.0), row("MARRT", None, 5.0, 5.0), row("MARRT", "qm", 6.0, None)],
                               "freq string, indic_de string, geo string, y2019 double, y2020 double")
    specs = jobs.with_filters(jobs.COMPARABLE)
    assert sorted(tuple(r) for r in figures({"marriage_rate": df}, specs).collect()) == [
        ("QM", "marriage_rate", 2019, 2.5), ("QM", "marriage_rate", 2020, 2.0), ("qm", "marriage_rate", 2019, 6.0)]


def test_regression_equals_one_with_all_constants(spark):
    rng, rows = np.random.default_rng(5), []
    for c in range(12):
        for year in sorted(rng.choice(np.arange(2005, 2016), 8, replace=False)):
            a, b = rng.normal(c, 1), rng.normal(year - 2010, 2)
            rows.append((f"Q{c}", int(year), *map(float, (2 * a - b + 3 * c + np.sin(year) + rng.normal(), a, b))))
    schema = "country string, year bigint, y double, a double, b double"
    got = fixed_effects(spark.createDataFrame(rows, schema), "y", ["a", "b"]).collect()

    countries, years = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.array([[r[3], r[4], *[r[0] == c for c in countries], *[r[1] == t for t in years[1:]]] for r in rows], dtype=float)
    y = np.array([r[2] for r in rows])
    rest, inverse = y - x @ np.linalg.lstsq(x, y, rcond=None)[0], np.linalg.inv(x.T @ x)
    pulls = [x[own].T @ rest[own] for own in (np.array([r[0] == c for r in rows]) for c in countries)]
    errors = np.sqrt(np.diag(inverse @ sum(np.outer(p, p) for p in pulls) @ inverse) * 12 / 11)
    expected = np.linalg.lstsq(x, y, rcond=None)[0]
    assert [(r.term, r.observations, r.countries) for r in got] == [("a", 96, 12), ("b", 96, 12)]
    assert [r.coefficient for r in got] == pytest.approx(expected[:2]) and [r.std_error for r in got] == pytest.approx(errors[:2])

    # A term that is the same in all years of a country isn't determined, nor is anything without rows.
    fixed = [(c, t, v, a, float(c[1:]) / 3) for c, t, v, a, _ in rows]
    for given, n in ((fixed, 96), (rows[:8], 8), ([], 0)):
        got = fixed_effects(spark.createDataFrame(given, schema), "y", ["a", "b"]).collect()
        assert [(r.term, r.coefficient, r.std_error, r.observations) for r in got] == [("a", None, None, n), ("b", None, None, n)]
