"""What several corpus operators share: cut lineage, word counts, spread ids."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.sources.lake import storage_root

#: Words are runs of anything but ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(storage_root(df.sparkSession))
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.size(F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")), F.lit(0)).cast("long")


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id written as text: a fixed way to set documents apart."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")), F.lit(0)) % divisor


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all texts in a row, a space after each text, and the text that each belongs to."""
    chars = np.frombuffer("".join(t + " " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return chars, np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])


def parts(texts: list[str], chars: int = 1 << 18) -> Iterator[list[tuple[int, str]]]:
    """The texts with their numbers, about ``chars`` characters at a time; longer texts are cut."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text)), chars):
            held.append((i, text[at:at + chars]))
            size += len(held[-1][1]) + 1
            if size >= chars:
                yield held
                held, size = [], 0
    if held:
        yield held


def for_tasks(spark: SparkSession, model: object) -> Callable[[], object]:
    """Send a model to all executors; tasks get it by calling the result. Its class travels with it."""
    shared = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(shared.value)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def numbered(rows: DataFrame, order: list[str], group: str = "group") -> DataFrame:
    """``rows`` with ``rank``, their place from 0 within ``group`` by ``order``, and ``size``, the rows of the group.

    Rows are ranged over the cluster by group and order together, so a group of
    any size is spread, and only counts per group and partition are added up.
    The result is checkpointed; ``group`` may be a struct with NULLs.
    """
    placed = checkpointed(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                          .withColumn("_place", F.monotonically_increasing_id()))
    # The upper bits of the ids are the partition, so those of one partition and group follow each other.
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    runs = placed.groupBy(group, "_part").agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    upto = Window.partitionBy(group).orderBy("_part")
    runs = runs.select(group, "_part", (F.col("_first") - F.sum("_n").over(upto) + F.col("_n")).alias("_shift"),
                       F.sum("_n").over(Window.partitionBy(group)).alias("size"))
    return placed.join(runs, [group, "_part"]).withColumn("rank", F.col("_place") - F.col("_shift")).drop("_place", "_part", "_shift")
