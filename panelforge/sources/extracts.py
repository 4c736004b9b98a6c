"""Delivered wide extracts: reading, landing in the raw lake, retrying.

Extracts arrive as Parquet (schema from the file) or as CSV/TSV, where ids
are read as strings and period columns cast to doubles without inference.
Landing renames the geography header to ``country`` and replaces the
dataset's raw table; nothing else changes (NULL and NaN cells stay).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.labels import label_year
from panelforge.operators.checks import EmptyExtractError
from panelforge.operators.reshape import rename_geography
from panelforge.sources.lake import Files
from panelforge.sources.versions import Lake


def extract_path(source: str, name: str, fmt: str = "parquet") -> str:
    ext = {"parquet": "parquet", "csv": "csv", "tsv": "tsv"}[fmt]
    return f"{source.rstrip('/')}/{name}.{ext}"


#: A number, or a colon for a missing figure; letters after either are flags.
NUMBER_CELL = r"^([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*[A-Za-z]*$"
MISSING_CELL = r"^(:\s*[A-Za-z]*)?$"


def flagged_number(cell: Column) -> Column:
    """Number of a text cell, without the letters that flag it (``12.1 p``); NULL for any other text."""
    number = F.regexp_extract(F.trim(cell), NUMBER_CELL, 1)
    return F.when(number != "", number).cast("double")


def unreadable(cell: Column) -> Column:
    """Whether a text cell is neither a number nor missing (NULL, empty or ``:``)."""
    text = F.trim(cell)
    return F.coalesce(~text.rlike(NUMBER_CELL) & ~text.rlike(MISSING_CELL), F.lit(False))


def cell_number(cell: Column) -> Column:
    """:func:`flagged_number`, but an unreadable cell raises an error that quotes it."""
    return F.when(unreadable(cell), F.raise_error(F.concat(F.lit("not a number: "), cell)).cast("double")) \
            .otherwise(flagged_number(cell))


def read_raw(spark: SparkSession, uri: str, fmt: str = "parquet", prefix: str = "y") -> DataFrame:
    """Read one extract. Parquet keeps the schema stored in the file.

    For CSV or TSV every column is read as a string; columns whose name is a
    period label then become numbers (:func:`cell_number`).
    """
    if fmt == "parquet":
        return spark.read.parquet(uri)
    sep = "\t" if fmt == "tsv" else ","
    df = spark.read.option("header", "true").option("sep", sep).option("inferSchema", "false").csv(uri)
    return df.select(*[cell_number(F.col(f"`{c}`")).alias(c) if label_year(c, prefix) is not None else F.col(f"`{c}`")
                       for c in df.columns])


def read_extract(spark: SparkSession, source: str, name: str, fmt: str = "parquet") -> DataFrame:
    return read_raw(spark, extract_path(source, name, fmt), fmt)


def try_read(spark: SparkSession, uri: str, fmt: str = "parquet", prefix: str = "y") -> DataFrame | None:
    """The extract, or None when it is missing or has no rows."""
    if not Files(spark).exists(uri):
        return None
    df = read_raw(spark, uri, fmt, prefix)
    return None if df.isEmpty() else df


def write_raw(df: DataFrame, uri: str) -> None:
    """Replace a raw dataset's Parquet folder; no index or extra column."""
    df.write.mode("overwrite").parquet(uri)


def ingest(spark: SparkSession, name: str, source: str, lake: str, *, fmt: str = "parquet", prefix: str = "y",
           attempts: int = 3, wait: float = 10.0,
           reader: Callable[[SparkSession, str, str], DataFrame | None] | None = None,
           sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Land one delivered extract as the lake's table ``raw/<name>``, replacing the one before, and return it read back.

    A missing or empty delivery counts as late: it is retried, ``attempts``
    in all, waiting ``wait`` seconds between attempts; after the last empty
    attempt a ValueError names the dataset. Errors other than emptiness
    propagate at once. The geography header is renamed ``country``. ``prefix``
    is what period labels begin with; a ``reader`` replaces :func:`try_read`.
    """
    reader = reader or partial(try_read, prefix=prefix)
    uri = extract_path(source, name, fmt)
    for attempt in range(1, attempts + 1):
        df = reader(spark, uri, fmt)
        if df is not None:
            return Lake(lake).replace(rename_geography(df), f"raw/{name}")
        if attempt < attempts:
            sleep(wait)
    raise EmptyExtractError(f"dataset {name!r} is still empty after {attempts} attempts")


def ingest_all(spark: SparkSession, names: Sequence[str], source: str, lake: str, *,
               parallel: bool = True, **kw) -> dict[str, DataFrame]:
    """Land several extracts; if any stays empty, the first such in ``names`` raises.

    With ``parallel`` the extracts are landed concurrently (one Spark job
    each, submitted from driver threads), so a late extract's waits do not
    hold up the others.
    """
    if not parallel or len(names) < 2:
        return {n: ingest(spark, n, source, lake, **kw) for n in names}
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = {n: pool.submit(ingest, spark, n, source, lake, **kw) for n in names}
    return {n: futures[n].result() for n in names}
