"""Breaks in a series: the years where one straight line gives way to another."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from panelforge.series.figures import alike

SHORTEST = 4                  # figures in a stretch
LEAST_VARIANCE = 0.001        # figures are published with one decimal
STRETCHES = "country string, measure string, first_year bigint, last_year bigint, slope double, jump double"


def line_errors(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``[s, i, j]``: squared distances of figures i to j - 1 of series s from their own least-squares line, summed."""
    count, n = x.shape
    errors = np.full((count, n + 1, n + 1), np.inf)
    for length in range(SHORTEST, n + 1):
        xs, ys = (np.lib.stride_tricks.sliding_window_view(v, length, axis=1) for v in (x, y))
        dx, dy = xs - xs.mean(axis=2, keepdims=True), ys - ys.mean(axis=2, keepdims=True)
        slopes = (dx * dy).sum(axis=2, keepdims=True) / (dx * dx).sum(axis=2, keepdims=True)
        starts = np.arange(n - length + 1)
        errors[:, starts, starts + length] = ((dy - slopes * dx) ** 2).sum(axis=2)
    return errors


def cuts(x: np.ndarray, y: np.ndarray) -> list[list[int]]:
    """For each series, where the stretches of its best cut begin, and the end of the last.

    For each number of breaks the cut with the least error counts, the earlier
    breaks on a tie; among these, error and breaks are weighed against each
    other, and the fewer breaks win a tie. Errors closer than rounding are ties.
    """
    n = x.shape[1]
    errors = line_errors(x, y)
    close = 1e-10 * ((y - y.mean(axis=1, keepdims=True)) ** 2).sum(axis=1) + 1e-12
    # Least error from each figure on, by number of breaks, and where the next stretch then begins.
    least, following = [errors[:, :, n]], []
    while (len(least) + 1) * SHORTEST <= n:
        totals = errors + least[-1][:, None, :]
        least.append(totals.min(axis=2))
        following.append((totals <= least[-1][:, :, None] + close[:, None, None]).argmax(axis=2))
    weighed = np.stack([n * np.log(np.maximum(e[:, 0] / n, LEAST_VARIANCE)) + 4 * b * np.log(n) for b, e in enumerate(least)])
    found = []
    for s, breaks in enumerate((weighed <= weighed.min(axis=0) + 1e-9).argmax(axis=0)):
        starts = [0]
        for b in range(breaks, 0, -1):
            starts.append(int(following[b - 1][s, starts[-1]]))
        found.append([*starts, n])
    return found


def stretches(years: np.ndarray, values: np.ndarray) -> Iterator[list[tuple]]:
    """For each series, ``first_year, last_year, slope, jump`` of its stretches; all have as many figures."""
    x, y = (years - years[:, :1]).astype(float), values.astype(float)
    for own, xs, ys, edges in zip(years, x, y, cuts(x, y), strict=True):
        found, before = [], None
        for i, j in pairwise(edges):
            middle, level = xs[i:j].mean(), ys[i:j].mean()
            dx = xs[i:j] - middle
            slope = dx @ (ys[i:j] - level) / (dx @ dx)
            start = level + slope * dx[0]
            jump = None if before is None else float(start - before[0] - before[1] * (xs[i] - before[2]))
            found.append((int(own[i]), int(own[j - 1]), float(slope), jump))
            before = level, slope, middle
        yield found


def series_breaks(series: DataFrame) -> DataFrame:
    """Per country, measure and stretch of a series: its years, slope and jump from the line before.

    ``series`` holds rows of :func:`panelforge.series.figures.series` with four figures or more.
    """
    def cut(batches):
        for batch in batches:
            rows = [(r.country, r.measure, *s) for own, years, values in alike(batch)
                    for r, found in zip(own.itertuples(), stretches(years, values), strict=True) for s in found]
            yield pd.DataFrame(rows, columns=["country", "measure", "first_year", "last_year", "slope", "jump"]).astype({"jump": object})
    return series.mapInPandas(cut, STRETCHES)
