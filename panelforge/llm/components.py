"""Connected components of links that stay spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import checkpointed


def local_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the components that the links ``left[i] - right[i]`` touch.

    ``labels[i]`` is the smallest index known to be linked with ``i``; start
    with ``np.arange(n)``. Returns the updated labels.
    """
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` has two BIGINT columns, ``src`` and ``dst``; NULLs and self-links
    are ignored. Returns ``node, component`` for every node with a link,
    the smallest one of each component included.

    Alternates two local steps until nothing changes: every node hands its
    larger neighbours, then its smaller ones, to its smallest neighbour. Each
    round is one aggregation and one join per step, and its links are
    checkpointed, so lineage stays short and no component meets in one task.
    """
    links = checkpointed(
        links.where("src != dst")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    before = None
    while (now := _checksum(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        links = _hand_over(both, "dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        smallest = links.groupBy("src").agg(F.min("dst").alias("dst"))
        links = smallest.unionByName(
            _hand_over(links, "dst != least").select(F.col("dst").alias("src"), F.col("least").alias("dst")))
        links = checkpointed(links.where("src != dst").distinct())
    return (links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            .unionByName(links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()))


def _hand_over(links: DataFrame, kept: str) -> DataFrame:
    """Each link with the smallest node among its ``src`` and that node's neighbours."""
    least = links.groupBy("src").agg(F.least("src", F.min("dst")).alias("least"))
    return links.join(least, "src").where(kept)


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.col("dst").cast("decimal(38,0)")),
                           F.bit_xor(F.xxhash64("src", "dst"))).first())
