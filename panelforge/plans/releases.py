"""Text releases: lines of several datasets, published again and again.

A line holds ``release`` (its date), ``dataset``, ``series`` (the codes of the
dataset's id columns, joined by commas) and one text cell per year, labelled
``y2005`` or just ``2005``. Cells can carry flags (``12.1 p``).

* :func:`figure_revisions` compares every figure with the release before.
* :func:`merge_releases` brings marts up to date with any number of releases.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions.labels import label_year, parse_year
from panelforge.operators.reshape import slice_by, to_observations
from panelforge.plans import refresh as R
from panelforge.plans.datasets import DATASETS, KEYS, MARTS, DatasetSpec
from panelforge.plans.models import stage
from panelforge.plans.reports import union_all
from panelforge.sources.extracts import flagged_number, unreadable
from panelforge.sources.versions import Lake

LINE_KEYS = ("release", "dataset", "series")


def year_cells(lines: DataFrame) -> dict[str, int]:
    """Cell columns and their years; a column that is neither a key nor a year raises, naming it."""
    cells = [c for c in lines.columns if c not in LINE_KEYS]
    return {c: parse_year(c, "release lines", "" if label_year(c, "") is not None else "y") for c in cells}


# ---------------------------------------------------------------- revisions

def figure_revisions(lines: DataFrame) -> DataFrame:
    """Figures that a release revised, added or withdrew: ``dataset, series, year, release, change, old_value, new_value``.

    A figure whose series has no line in a release is missing there. An
    unreadable cell leaves a figure as it was. Copies of a line count once.

    Every line also stands, empty, for the dataset's next release, where a real
    line of the series takes its place; so a series that disappears is noticed
    without listing all series for all releases.
    """
    years = year_cells(lines)
    in_order = Window.partitionBy("dataset").orderBy("release")
    releases = (lines.select("dataset", "release").distinct()
                .withColumn("following", F.lead("release").over(in_order))
                .withColumn("first", F.row_number().over(in_order) == 1))
    cells = F.array(*[F.col(f"`{c}`").cast("string") for c in years])
    own = F.struct("release", "first", F.lit(True).alias("real"), cells.alias("cells"))
    empty = F.struct(F.col("following").alias("release"), F.lit(False).alias("first"), F.lit(False).alias("real"),
                     F.array_repeat(F.lit(None).cast("string"), len(years)).alias("cells"))
    once = (lines.join(releases, ["dataset", "release"])
            .select("dataset", "series", F.inline(F.array(own, empty))).where(F.col("release").isNotNull())
            .groupBy("dataset", "series", "release")
            .agg(F.max("first").alias("first"), F.max(F.struct("real", "cells")).alias("line")))
    labels = F.array(*[F.lit(y).cast("bigint") for y in years.values()])
    # All years of a series stay where the series is.
    figures = once.repartition("dataset", "series").select(
        "dataset", "series", "release", "first", F.explode(F.map_from_arrays(labels, "line.cells")).alias("year", "cell"))
    over_time = Window.partitionBy("dataset", "series", "year").orderBy("release")
    read = F.when(~unreadable(F.col("cell")), F.struct(flagged_number(F.col("cell")).alias("value")))
    changed = (figures.withColumn("now", F.last(read, ignorenulls=True).over(over_time)["value"])
               .withColumn("before", F.lag("now").over(over_time))
               .where(~F.col("first") & ~F.col("now").eqNullSafe(F.col("before"))))
    change = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "withdrawn").otherwise("revised")
    return changed.select("dataset", "series", "year", "release", change.alias("change"),
                          F.col("before").alias("old_value"), F.col("now").alias("new_value"))


# -------------------------------------------------------------------- merge

def well_formed(spec: DatasetSpec):
    """Condition: the line belongs to the dataset and has as many codes as its id columns."""
    return (F.col("dataset") == spec.name) & (F.size(F.split("series", ",")) == len(spec.id_columns))


def release_panel(lines: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The dataset's staging panel of every release, ``release`` first; unreadable cells count as missing."""
    codes = F.split("series", ",")
    ids = [codes[i].alias(c) for i, c in enumerate(spec.id_columns)]
    cells = [flagged_number(F.col(f"`{c}`")).alias(str(year)) for c, year in year_cells(lines).items()]
    wide = slice_by(lines.where(well_formed(spec)).select("release", *ids, *cells), spec.filters)
    long = to_observations(wide, ("release", *spec.id_columns), spec.measure, dataset=spec.name, prefix="")
    return stage(long, spec, ("release", *KEYS))


def latest(panel: DataFrame) -> DataFrame:
    """Each key's row of the newest release that has it: what upserting one release after the other leaves."""
    row = F.struct(*[c for c in panel.columns if c != "release"])
    return panel.groupBy(*KEYS).agg(F.max_by(row, "release").alias("row")).select("row.*")


def malformed_lines(lines: DataFrame, specs: Mapping[str, DatasetSpec]) -> DataFrame:
    """Lines of other datasets, or with too few or too many codes."""
    known = F.lit(False)
    for spec in specs.values():
        known = known | F.coalesce(well_formed(spec), F.lit(False))
    return lines.where(~known)


def unreadable_cells(lines: DataFrame, specs: Mapping[str, DatasetSpec]) -> DataFrame:
    """``dataset, series, year, release, cell`` of well-formed lines' cells that are neither a number nor missing."""
    years = year_cells(lines)
    labels = F.array(*[F.lit(y).cast("bigint") for y in years.values()])
    cells = F.array(*[F.col(f"`{c}`").cast("string") for c in years])
    parts = [lines.where(well_formed(spec)).select("dataset", "series", "release", F.explode(F.map_from_arrays(labels, cells)).alias("year", "cell"))
             for spec in specs.values()]
    return union_all(parts).where(unreadable(F.col("cell"))).select("dataset", "series", "year", "release", "cell")


def merge_releases(spark: SparkSession, lines: DataFrame, lake: Lake, mart_name: str, prior: DataFrame | None = None) -> DataFrame:
    """Merge all releases in ``lines``, oldest first, into a stored mart and return it.

    Each release upserts its panels into the staging targets, where a dataset
    without lines keeps what it had, and the mart built from those into the
    stored mart. A staging key is never deleted, so the mart of the last release
    holds every key of those before it: it is enough to upsert the newest row of
    each key and build the mart once. Merging the same releases again changes nothing.

    Stored beside the staging targets: ``_quarantine`` (rows with a NULL country
    or a key that occurs more than once in a release, with panel and release),
    ``_malformed_lines`` and ``_unreadable_cells``.
    """
    specs = {n: DATASETS[n] for n in MARTS[mart_name]}
    keys = ["release", *KEYS]

    def panel_step(n):
        return lambda: lake.replace(release_panel(lines, specs[n]), f"new/{n}")

    def panel(n):
        return lake.read(spark, f"new/{n}")

    def set_aside(name, rows):
        return lambda: lake.replace(rows(), f"staging/{name}")

    steps = [(f"panel:{n}", panel_step(n)) for n in specs]
    steps += [("aside:quarantine", set_aside("_quarantine", lambda: R.quarantined({n: panel(n) for n in specs}, keys))),
              ("aside:lines", set_aside("_malformed_lines", lambda: malformed_lines(lines, specs))),
              ("aside:cells", set_aside("_unreadable_cells", lambda: unreadable_cells(lines, specs)))]
    steps += R.merge_steps(spark, lake, [mart_name], lambda n: latest(R.mergeable(panel(n), keys)),
                           {mart_name: prior} if prior is not None else {})
    R.run_steps(steps)
    return lake.read(spark, f"analytics/{mart_name}")
