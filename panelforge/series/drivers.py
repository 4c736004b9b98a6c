"""Which measures move together within countries: a regression with constants per country and year."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT = "term string, coefficient double, std_error double, observations bigint, countries bigint"
#: A term counts as determined if this share of its sum of squares is left beside all other terms and constants.
LEAST_SHARE = 1e-10


def within(points: np.ndarray, years: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """One country's terms and outcome, and a column per year, all less their means in the country."""
    rows = np.stack([np.asarray(p, dtype=float) for p in points])
    constants = (rows[:, :1] == years[None, :]).astype(float)
    return rows[:, 1:terms + 2] - rows[:, 1:terms + 2].mean(axis=0), constants - constants.mean(axis=0)


def summed(countries: DataFrame, products) -> np.ndarray:
    """Sum over countries of the array that ``products(points)`` gives for each; added up by the tasks, then by Spark."""
    def add(batches):
        total = 0.0
        for batch in batches:
            for points in batch["points"]:
                total = total + products(points)
        yield pd.DataFrame({"at": np.arange(np.size(total)), "x": np.ravel(total)})
    cells = countries.mapInPandas(add, "at int, x double").groupBy("at").agg(F.sum("x").alias("x")).orderBy("at").collect()
    return np.array([c.x for c in cells])


def fixed_effects(observations: DataFrame, outcome: str, terms: Sequence[str]) -> DataFrame:
    """Least squares of ``outcome`` on ``terms`` with a constant per country and per year: one row per term.

    ``observations`` holds one row per country and year without missing values.
    ``std_error`` is clustered by country: the sandwich estimate times G / (G - 1)
    for G countries. Coefficients are NULL where the observations don't determine
    all of them. Countries stay in the tasks; only sums of a size set by the
    number of terms and years reach the driver.
    """
    k, spark = len(terms), observations.sparkSession
    points = F.collect_list(F.array(*[F.col(c).cast("double") for c in ("year", *terms, outcome)]))
    countries = observations.groupBy("country").agg(points.alias("points"))
    size = observations.agg(F.count(F.lit(1)), F.count_distinct("country"), F.collect_set("year")).first()
    n, groups, years = size[0], size[1], np.array(sorted(size[2]), dtype=float)
    missing = spark.createDataFrame([(t, None, None, n, groups) for t in terms], RESULT)
    if groups < 2:
        return missing

    def squares(points):
        values, constants = within(points, years, k)
        both = np.concatenate([values, constants], axis=1)
        raw = np.stack([np.asarray(p, dtype=float) for p in points])[:, 1:k + 1]
        return np.concatenate([(both.T @ both).ravel(), (raw ** 2).sum(axis=0)])

    sums = summed(countries, squares)
    raw, gram = sums[-k:], sums[:-k].reshape(k + 1 + len(years), -1)
    # Yearly constants first: what they explain is taken from the terms and the outcome.
    explained = np.linalg.pinv(gram[k + 1:, k + 1:], rcond=1e-10, hermitian=True) @ gram[k + 1:, :k + 1]
    left = gram[:k + 1, :k + 1] - gram[:k + 1, k + 1:] @ explained
    scale = np.sqrt(raw)
    if not scale.all() or np.linalg.eigvalsh(left[:k, :k] / np.outer(scale, scale)).min() < LEAST_SHARE:
        return missing
    inverse = np.linalg.inv(left[:k, :k])
    coefficients = inverse @ left[:k, k]

    def pulls(points):
        values, constants = within(points, years, k)
        rest = values - constants @ explained
        pull = rest[:, :k].T @ (rest[:, k] - rest[:, :k] @ coefficients)
        return np.outer(pull, pull)

    spread = inverse @ summed(countries, pulls).reshape(k, k) @ inverse * groups / (groups - 1)
    errors = np.sqrt(np.diag(spread))
    return spark.createDataFrame([(t, float(c), float(e), n, groups) for t, c, e in zip(terms, coefficients, errors, strict=True)], RESULT)
