"""Document fingerprints: bottom-k sketches of word shingles.

A sketch is the sorted list of a text's ``k`` smallest distinct shingle hashes.
The sketch of several parts is the ``k`` smallest of their sketches' hashes, so
sketches merge across parts, and any two can be compared.
All functions take and return column expressions or DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import WHITE_SPACE, let

SKETCH_SIZE = 128


def sketch(text: Column, k: int = SKETCH_SIZE, words: int = 5) -> Column:
    """Sketch (array of BIGINT) of a text's lower-cased word shingles.

    A text with fewer words has one shingle, all of them; a NULL text or one
    without words has an empty sketch. Texts of any length are read whole.
    """
    def shingles(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - words),
                              lambda i: F.xxhash64(*(F.get(hashes, i + j) for j in range(words))))
        return F.when(F.size(hashes) >= words, windows).when(F.size(hashes) > 0, F.array(F.xxhash64(hashes)))

    tokens = F.filter(F.split(F.lower(text), WHITE_SPACE), lambda w: w != "")
    found = let(F.transform(tokens, lambda w: F.xxhash64(w)), shingles)
    return F.coalesce(F.slice(F.sort_array(F.array_distinct(found)), 1, k), F.array().cast("array<bigint>"))


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Sketch of two texts' shingles taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of either text that both have; 1 for two empty texts."""
    return let(merge(a, b, k), lambda both: F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while there are fewer than ``k``."""
    reach = (F.element_at(a, k).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, at most 1; NULL if ``a`` has none."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) > 0, F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def merge_parts(parts: DataFrame, keys: list[str], column: str = "sketch", k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per ``keys`` from the sketches of its parts.

    The hashes of a group are ranked after its parts have been thinned out: a
    hash is kept only if it is among the ``k`` smallest of one of 32 shares of
    the parts, so even the largest group meets as 32 sketches at most.
    """
    shares = parts.withColumn("share", F.pmod(F.xxhash64(column), F.lit(32)))
    for group in ([*keys, "share"], keys):
        shares = shares.groupBy(*group).agg(F.reduce(
            F.collect_set(column), F.array().cast("array<bigint>"), lambda a, b: merge(a, b, k)).alias(column))
    return shares


def as_text(a: Column) -> Column:
    """The sketch as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
