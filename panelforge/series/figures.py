"""Comparable figures: one value per country, measure and year."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.plans.analysis import named, restated_mean
from panelforge.plans.datasets import DatasetSpec
from panelforge.plans.models import load
from panelforge.plans.reports import union_all

FIGURE_KEYS = ["country", "measure", "year"]


def figures(extracts: Mapping[str, DataFrame], specs: Mapping[str, DatasetSpec]) -> DataFrame:
    """``country, measure, year, value``: the mean of the different values that the extracts give.

    ``measure`` is the mart column that a row feeds. Missing values and rows
    without a country are left out; an empty extract adds nothing.
    """
    parts = []
    for name, raw in extracts.items():
        spec = specs[name]
        measure = F.lit(spec.measure)
        if spec.pivot:
            measure = F.create_map(*[F.lit(x) for pair in spec.pivot.mapping.items() for x in pair])[F.col(spec.pivot.by)]
        long = named(load(raw, spec, check_empty=False))
        parts.append(long.select("country", measure.alias("measure"), "year", F.col(spec.measure).alias("value")))
    return restated_mean(union_all(parts).where(F.col("measure").isNotNull()), FIGURE_KEYS, "value")


def series(figures: DataFrame, shortest: int) -> DataFrame:
    """One row per country and measure with its ``years`` and ``values`` in order, from ``shortest`` figures on.

    Series are few bytes but much work, so they are spread over all shuffle partitions, however small.
    """
    spread = figures.repartition(int(figures.sparkSession.conf.get("spark.sql.shuffle.partitions")), "country", "measure")
    points = F.array_sort(F.collect_list(F.struct("year", "value")))
    return (spread.groupBy("country", "measure").agg(points.alias("points")).where(F.size("points") >= shortest)
            .select("country", "measure", F.col("points.year").alias("years"), F.col("points.value").alias("values")))


def alike(batch: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Series of a batch that have as many figures: their rows, and years and values with a row for each."""
    for _, rows in batch.groupby(batch["years"].map(len)):
        yield rows, np.stack(rows["years"].to_list()), np.stack(rows["values"].to_list())
