"""Estimates of missing figures from the other figures of the same series.

A series is taken for a path that wanders from year to year, with noise on
each published figure and, if it helps, a steady trend. How much noise, and
whether there is a trend, is chosen per measure: the setting whose estimates of
known figures, each made without that figure, are nearest on average. One setting, no noise
and no trend, draws straight lines between neighbours, so the choice is never worse than that.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.series.figures import alike

#: Noise of a figure against the path's change in a year (as variances), and whether there is a trend.
SETTINGS = tuple((noise, trend) for trend in (False, True) for noise in (0.0, 0.3, 1.0, 3.0, 10.0, 100.0))
#: Errors of this share of the level are expected even where the other figures lie on a line.
LEAST_ERROR = 0.01
ESTIMATES = "country string, measure string, year bigint, reported double, estimate double, low double, high double"


def estimates(years: np.ndarray, values: np.ndarray, wanted: np.ndarray, noise: float, trend: bool) -> tuple[np.ndarray, np.ndarray]:
    """Estimates for the ``wanted`` years and their expected errors, each made without that year's own figure.

    ``years`` and ``values`` have a row for each series, and so have the results.
    """
    n = years.shape[1]
    x, y = years.astype(float), values.astype(float)
    middle = x.mean(axis=1, keepdims=True)

    def drift(t):
        return np.stack([np.ones_like(t), (t - middle) / 10], axis=2)[:, :, :1 + trend]

    # The best unbiased linear estimate solves one system for all years.
    corner = np.zeros((len(x), 1 + trend, 1 + trend))
    path = noise * np.eye(n) - np.abs(x[:, :, None] - x[:, None, :]) / 2
    inverse = np.linalg.inv(np.block([[path, drift(x)], [drift(x).transpose(0, 2, 1), corner]]))
    pull = np.einsum("sij,sj->si", inverse[:, :n, :n], y)
    own = np.einsum("sii->si", inverse)[:, :n]
    spread = (y * pull).sum(axis=1)

    t = np.broadcast_to(wanted.astype(float), (len(x), len(wanted)))
    near = np.concatenate([-np.abs(t[:, :, None] - x[:, None, :]) / 2, drift(t)], axis=2)
    weights = near @ inverse
    estimate = np.einsum("stj,sj->st", weights[:, :, :n], y)
    variance = (noise - (weights * near).sum(axis=2)) * spread[:, None]
    free = np.full(t.shape, n - 1 - trend)
    level = np.repeat(np.abs(y).mean(axis=1)[:, None], len(wanted), axis=1)
    s, at, k = np.nonzero(wanted[None, :, None] == years[:, None, :])
    estimate[s, at] = y[s, k] - pull[s, k] / own[s, k]
    variance[s, at] = (spread[s] - pull[s, k] ** 2 / own[s, k]) / own[s, k]
    free[s, at] -= 1
    level[s, at] = (np.abs(y).sum(axis=1)[s] - np.abs(y[s, k])) / (n - 1)
    return estimate, np.sqrt((variance.clip(min=0) + (LEAST_ERROR * level) ** 2) / (free + 1))


def reported(years: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Figures of the ``wanted`` years, NaN where there is none."""
    found = np.full((len(years), len(wanted)), np.nan)
    s, at, k = np.nonzero(wanted[None, :, None] == years[:, None, :])
    found[s, at] = values[s, k]
    return found


def learned_settings(series: DataFrame, wanted: np.ndarray, coverage: float) -> dict[str, tuple[float, bool, float]]:
    """Per measure: noise, trend, and how many expected errors enclose the share ``coverage`` of its figures."""
    def tried(batches):
        for batch in batches:
            for rows, years, values in alike(batch):
                figures = reported(years, values, wanted)
                known = ~np.isnan(figures)
                measures = np.repeat(rows["measure"].to_numpy(), known.sum(axis=1))
                for i, setting in enumerate(SETTINGS):
                    estimate, error = estimates(years, values, wanted, *setting)
                    off = np.abs(figures - estimate)[known]
                    yield pd.DataFrame({"measure": measures, "setting": i, "off": off, "errors": off / error[known].clip(min=1e-12)})

    found = (series.mapInPandas(tried, "measure string, setting int, off double, errors double").groupBy("measure", "setting")
             .agg(F.avg("off").alias("off"), F.percentile_approx("errors", F.lit(coverage), F.lit(10000)).alias("width")))
    best = found.groupBy("measure").agg(F.min_by(F.struct("setting", "width"), F.struct("off", "setting")).alias("best"))
    return {r.measure: (*SETTINGS[r.best.setting], r.best.width) for r in best.collect()}


def fill_missing_years(series: DataFrame, years: Sequence[int], coverage: float = 0.9) -> DataFrame:
    """One row per series and year with the reported figure, an estimate made without it, and a range.

    ``low`` to ``high`` encloses the share ``coverage`` of all reported figures of a measure.
    ``series`` holds rows of :func:`panelforge.series.figures.series` with three figures or more; it is read twice.
    """
    wanted = np.array(years)
    settings = learned_settings(series, wanted, coverage)

    def fill(batches):
        for batch in batches:
            for measure, same in batch.groupby("measure"):
                noise, trend, width = settings[measure]
                for rows, years, values in alike(same):
                    estimate, error = estimates(years, values, wanted, noise, trend)
                    cells = {"reported": reported(years, values, wanted), "estimate": estimate, "low": estimate - width * error, "high": estimate + width * error}
                    yield pd.DataFrame({"country": np.repeat(rows["country"].to_numpy(), len(wanted)), "measure": measure,
                                        "year": np.tile(wanted, len(rows)), **{c: v.ravel() for c, v in cells.items()}})
    return series.mapInPandas(fill, ESTIMATES)
