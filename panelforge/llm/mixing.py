"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.common import word_count

#: Hash slices that split the documents of one source and size class.
SLICES = 64


def cyclic_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """``source, weight``: ``weights`` in turn over the sources in code point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*(F.lit(float(w)) for w in weights))
    return docs.select("source").distinct().select("source", F.get(listed, place % len(weights)).alias("weight"))


def source_targets(sizes: DataFrame, max_copies: int = 3) -> DataFrame:
    """Add ``target``: each source's share by ``weight`` of the sum of ``source_size``.

    No target exceeds ``max_copies`` times its source; what is cut off is shared
    among the others by weight, until none is above. Ordered by how soon sources
    fill up, the level at which one would be filled if all before it were full
    rises up to the final level and falls after it, so the level is its maximum.
    One row per source.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    full = max_copies * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    everything = Window.partitionBy()
    return (sizes.withColumn("level", (F.sum("source_size").over(everything) - full) / F.sum("weight").over(onward))
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("level") * F.col("weight"),
                                          (max_copies * F.col("source_size")).cast("double")))
            .drop("level"))


def mix_sources(docs: DataFrame, weights: DataFrame, max_copies: int = 3, seed: int = 0) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` has ``doc_id, text, source``; ``weights`` has one row ``source,
    weight`` (positive) per source, NULL included. Returns ``row`` (the whole
    input row), ``size`` (its words), ``source_size``, ``target`` and ``copies``.

    Every document of a source expects target / source_size copies. Documents
    are ordered by size, their expected copies summed up, one random offset per
    source (from ``seed``) added, and a document is taken once for each whole
    number its stretch of the sum crosses. Neighbours in size stand in for each
    other, so the words taken stay within about one document of the target.
    Runs over equal rows agree. Documents without words (or a NULL text) have size 0;
    sources without any words are not taken.

    The running sum needs no task that sees a whole source: counts per size
    class and hash slice give each slice its start, and rows are numbered inside it.
    """
    named = [F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed")]
    rows = docs.select(
        F.struct("*").alias("row"), *named, word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    place = ["name", "unnamed", "class", "slice"]
    rows = (rows.withColumn("class", F.floor(4 * F.log2(F.col("size") + 1)).cast("int"))
            .withColumn("slice", F.pmod("draw", F.lit(SLICES)).cast("int")))
    slices = rows.groupBy(*place).agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(
        slices.groupBy("name", "unnamed").agg(F.sum("words").alias("source_size"))
        .join(weights.select(*named, "weight"), ["name", "unnamed"])
        .withColumn("source", F.when(~F.col("unnamed"), F.col("name"))), max_copies)
    source = Window.partitionBy("name", "unnamed").orderBy("class", "slice")
    starts = (slices.withColumn("start", F.sum("n").over(source) - F.col("n")).drop("n", "words")
              .join(targets.select("name", "unnamed", "source_size", "target"), ["name", "unnamed"]))
    rank = F.row_number().over(Window.partitionBy(*place).orderBy("size", "draw"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = (F.pmod(F.xxhash64(F.lit(seed), "name", "unnamed"), F.lit(1000)) + 0.5) / 1000
    upto = lambda n: F.floor(n * F.col("rate") + offset)
    return (rows.join(starts, place).withColumn("rank", F.col("start") + rank).withColumn("rate", rate)
            .select("row", "size", "source_size", "target",
                    (upto(F.col("rank")) - upto(F.col("rank") - 1)).cast("int").alias("copies")))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: every input row of ``mix_sources``, as often as it is taken."""
    return (mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("row.*"))
