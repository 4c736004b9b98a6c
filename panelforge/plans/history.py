"""Every state of a mart across text releases, as periods of validity.

The stored history holds one row per key and period in which all measures
stayed the same: ``valid_from`` is the release that brought them (NULL for the
state before the first release) and ``valid_to`` the one that replaced them
(NULL while they hold). It is partitioned by ``valid_to``, so that a later
release rewrites only the rows that still hold, and old periods stay where they are.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions.columns import year_end
from panelforge.plans import refresh as R
from panelforge.plans.datasets import DATASETS, KEYS, MARTS, mart_columns, mart_schema
from panelforge.plans.releases import malformed_lines, release_panel, unreadable_cells
from panelforge.sources.versions import Lake

RELEASE_KEYS = ["release", *KEYS]


def as_published(history: DataFrame, day: dt.date) -> DataFrame:
    """The mart as it was published on a date."""
    day = F.lit(day)
    began = F.col("valid_from").isNull() | (F.col("valid_from") <= day)
    return history.where(began & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).drop("valid_from", "valid_to")


def later_lines(spark: SparkSession, lines: DataFrame, lake: Lake, table: str) -> DataFrame:
    """Lines of releases after those already in the history; a release that was skipped then raises."""
    if not lake.exists(spark, table):
        return lines
    merged = lake.read(spark, table)
    last = merged.agg(F.max("release")).first()[0]
    if last is None:
        return lines
    late = lines.where(F.col("release") < F.lit(last)).select("release").distinct().join(merged, "release", "left_anti").first()
    if late:
        raise ValueError(f"release {late.release} is older than {last}, which the history already holds")
    return lines.where(F.col("release") > F.lit(last))


def add_releases(spark: SparkSession, lines: DataFrame, lake: Lake, mart_name: str, prior: DataFrame | None = None) -> DataFrame:
    """Add the releases in ``lines`` to the stored history of a mart, and return the history.

    Each release is merged as by :func:`panelforge.plans.releases.merge_releases`, and the
    same rows are set aside, in tables partitioned by release. ``prior`` is the
    mart before the first release, used when there is no history yet.
    Releases that the history holds already are passed over. All tables are published together.

    Besides the history, the newest row of each panel is kept per key
    (``history/<mart>_panels``); with it, later releases need none of the earlier ones.
    """
    names = MARTS[mart_name]
    specs = {n: DATASETS[n] for n in names}
    measures = [c for c in mart_columns(mart_name) if c not in KEYS]
    table, merged_table, panels_table = (f"history/{mart_name}{x}" for x in ("", "_releases", "_panels"))
    started = lake.exists(spark, table)
    lines = later_lines(spark, lines, lake, merged_table)
    if started and lines.isEmpty():
        return lake.read(spark, table)

    R.run_steps([(f"panel:{n}", lambda n=n: lake.replace(release_panel(lines, specs[n]), f"new/{n}")) for n in names])
    panels = {n: lake.read(spark, f"new/{n}") for n in names}

    # One row per key and release with what each panel brought; a NULL release is the state before.
    rows = [R.mergeable(p, RELEASE_KEYS).select(*RELEASE_KEYS, F.struct(*[c for c in p.columns if c not in RELEASE_KEYS]).alias(n))
            for n, p in panels.items()]
    before = F.lit(None).cast("date").alias("release")
    if started:
        rows.append(lake.read(spark, panels_table).select(before, *KEYS, *names))
        holding = lake.read(spark, table).where("valid_to IS NULL")
    else:
        holding = prior if prior is not None else spark.createDataFrame([], mart_schema(mart_name))
        holding = holding.withColumn("valid_from", F.lit(None).cast("date"))
    rows.append(holding.select(before, *KEYS, F.struct("valid_from", F.struct(*measures).alias("state")).alias("held")))
    news = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    news = lake.replace(news.groupBy(*RELEASE_KEYS).agg(*[F.max(c).alias(c) for c in [*names, "held"]]), f"new/history_{mart_name}")

    written = [lake.write(periods(news, names, measures), table, "valid_to", ["country"], whole=False),
               lake.write(newest_panels(news, names), panels_table)]
    releases = lines.select("release").distinct()
    written.append(lake.write(releases.unionByName(lake.read(spark, merged_table)) if started else releases, merged_table))
    for name, aside in {"_quarantine": R.quarantined(panels, RELEASE_KEYS), "_malformed_lines": malformed_lines(lines, specs),
                        "_unreadable_cells": unreadable_cells(lines, specs)}.items():
        written.append(lake.write(aside, f"history/{mart_name}{name}", "release", whole=False))
    lake.publish(spark, *written)
    return lake.read(spark, table)


def periods(news: DataFrame, names: tuple[str, ...], measures: list[str]) -> DataFrame:
    """History rows that still held before the releases in ``news``, and those that these bring."""
    over_time = Window.partitionBy(*KEYS).orderBy(F.col("release").asc_nulls_first())
    newest = {n: F.last(n, ignorenulls=True).over(over_time) for n in names}
    rows = news.select(*RELEASE_KEYS, F.last("held", ignorenulls=True).over(over_time).alias("held"),
                       *[c.alias(n) for n, c in newest.items()])
    # The first panel decides which keys a merge writes; other keys keep their state.
    fields = [F.col(f"{n}.{c}").alias(c) for n in names for c in DATASETS[n].panel_columns if c not in KEYS]
    merged = F.when(F.col("release").isNotNull() & F.col(names[0]).isNotNull(), F.struct(*fields))
    states = (rows.withColumn("state", F.coalesce(merged, F.col("held.state")))
              .withColumn("previous", F.lag("state").over(over_time))
              .where(F.col("state").isNotNull() & ~F.col("state").eqNullSafe(F.col("previous")))
              .withColumn("valid_to", F.lead("release").over(over_time)))
    return states.select(year_end("year").alias("year_date"), *KEYS, *[F.col(f"state.{m}").alias(m) for m in measures],
                         F.coalesce("release", "held.valid_from").alias("valid_from"), "valid_to")


def newest_panels(news: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Per key, the newest row of each panel."""
    when = F.coalesce("release", F.lit("0001-01-01").cast("date"))
    return news.groupBy(*KEYS).agg(*[F.max_by(n, F.when(F.col(n).isNotNull(), when)).alias(n) for n in names])
