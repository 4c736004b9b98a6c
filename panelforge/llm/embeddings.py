"""Near-duplicate embeddings: all pairs of a label, compared in 8-bit tiles.

Vectors of a label are dealt into tiles, and each pair of tiles is one group.
There, unit vectors are rounded to 8-bit codes and multiplied as matrices. The
rounding error of a product is at most ``e1 + e2 + e1 e2``, with ``e`` the length
of what rounding took from either vector, so only pairs that could still reach
the threshold are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import checkpointed
from panelforge.llm.components import connected_components, local_components

#: Rows of a tile multiplied at once, and pairs computed again at once.
STRIP_ROWS = 512
PAIRS_AT_ONCE = 1 << 18


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of the unit vectors, their scales, and the length of each rounding error."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None])
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def tile_links(vectors: np.ndarray, copies: np.ndarray, split: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare rows before ``split`` with those after it, or all rows with each other if ``split`` is 0.

    Returns, per row, the copies of other rows within ``threshold``, and the
    smallest row of its component. Codes are multiplied as floats, exact while
    sums of their products stay below 2^24 (or 2^53 for longer vectors).
    """
    n, size = vectors.shape
    norms = np.linalg.norm(vectors, axis=1)
    codes, scale, error = quantise(vectors)
    codes = codes.astype(np.float32 if size * 127 ** 2 < 1 << 24 else np.float64)
    counts, labels = np.zeros(n, np.int64), np.arange(n)
    for start in range(0, split or n, STRIP_ROWS):
        stop = min(start + STRIP_ROWS, split or n)
        right = split or start
        near = (codes[start:stop] @ codes[right:].T) * scale[start:stop, None] * scale[right:]
        near += error[start:stop, None] + error[right:] + error[start:stop, None] * error[right:] + 1e-9
        i, j = np.nonzero(near >= threshold)
        i, j = i + start, j + right
        if not split:
            i, j = i[i < j], j[i < j]
        for at in range(0, len(i), PAIRS_AT_ONCE):
            a, b = i[at:at + PAIRS_AT_ONCE], j[at:at + PAIRS_AT_ONCE]
            linked = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b]) >= threshold
            a, b = a[linked], b[linked]
            np.add.at(counts, a, copies[b])
            np.add.at(counts, b, copies[a])
            labels = local_components(labels, a, b)
    return counts, labels


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, tile_rows: int = 2048) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Vectors of equal
    label and length are linked when their cosine is at least ``threshold``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable, and ``kept`` marks the row that bears it.

    Vectors that are NULL, empty, zero or hold NULL or non-finite components,
    and rows with a NULL label or ``vec_id``, link with nothing. Equal vectors
    are compared once and counted as often as they occur. Rows that share a
    ``vec_id`` share its component. Other columns are ignored.

    Work grows with the square of a label's distinct vectors; ``tile_rows``
    bounds what one group holds, however large the label.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite)
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(usable, F.lit(False)).alias("usable"))
    keys = {"key_a": F.xxhash64("label", "embedding"), "key_b": F.xxhash64(F.lit(1), "embedding", "label")}
    good = rows.where("usable").withColumns(keys).withColumn("size", F.size("embedding"))
    tiles = good.groupBy("label", "size").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    distinct = good.groupBy("key_a", "key_b").agg(
        F.any_value("label").alias("label"), F.any_value("size").alias("size"),
        F.any_value("embedding").alias("embedding"), F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    dealt = (distinct.join(tiles, ["label", "size"])
             .withColumn("tile", F.pmod("key_a", "tiles").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("label", "size", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                     "tile", "key_a", "key_b", "first_id", "copies", "embedding"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("tile")
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        values = table["embedding"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        # Powers of two keep every digit and keep squares within range.
        values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
        split = 0 if low == high else int((table["tile"].to_numpy() == low).sum())
        if low != high and split in (0, table.num_rows):
            return table.slice(0, 0).select(["key_a", "key_b", "first_id"]).append_column(
                "links", pa.array([], pa.int64())).append_column("root_id", pa.array([], pa.int64()))
        links, labels = tile_links(values, table["copies"].to_numpy(), split, threshold)
        ids, used = table["first_id"].to_numpy(), links > 0
        return pa.table({"key_a": table["key_a"].to_numpy()[used], "key_b": table["key_b"].to_numpy()[used],
                         "first_id": ids[used], "links": links[used], "root_id": ids[labels[used]]})

    found = checkpointed(dealt.groupBy("label", "size", "low", "high").applyInArrow(
        compare, "key_a bigint, key_b bigint, first_id bigint, links bigint, root_id bigint"))
    # Ids of equal vectors belong together too.
    copies = (good.join(distinct.where("copies > 1").select("key_a", "key_b", "first_id"), ["key_a", "key_b"])
              .select(F.col("vec_id").alias("src"), F.col("first_id").alias("dst")))
    groups = connected_components(found.select(F.col("first_id").alias("src"), F.col("root_id").alias("dst")).union(copies))
    counts = (distinct.select("key_a", "key_b", "copies").join(
        found.groupBy("key_a", "key_b").agg(F.sum("links").alias("links")), ["key_a", "key_b"], "left")
        .select("key_a", "key_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    keyed = rows.select("vec_id", *(F.when(F.col("usable"), key).alias(name) for name, key in keys.items()))
    return (keyed.join(counts, ["key_a", "key_b"], "left").join(groups, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").cast("long").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
