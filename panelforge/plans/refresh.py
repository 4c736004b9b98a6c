"""The two refresh modes as ordered, idempotent steps.

* **Replace mode** (:func:`full_refresh_steps`): land the extracts, then
  replace every load, staging and mart table in the catalog; each layer reads
  the stored layer before it.
* **Merge mode** (:func:`merge_refresh_steps`): land and replace raw and load;
  compute each staging panel once (a stored candidate); set aside rows whose
  key is NULL or repeated (the quarantine); upsert the rest into the staging
  targets; build the dated mart from the merged staging targets (stored,
  partitioned by ``year_date``) and upsert it into the stored mart, which is
  partitioned by ``year_date`` and clustered by country. Storing candidates
  cuts the lineage, so no upstream work is repeated by later steps or lost
  with an executor.

Every step can run again with the same inputs and end in the same state, and
every table is published whole, as a version of the lake (see
:mod:`panelforge.sources.versions`). A refresh that stopped part way is therefore
resumed by running it again from the start. With ``resume`` the merge mode lands
the delivery again, but leaves load tables, candidates and the quarantine that the
stopped run had already made from the same files. ``until`` stops a run after a
named step, for running one layer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators.checks import key_counts
from panelforge.operators.reshape import slice_by
from panelforge.plans.datasets import DATASETS, KEYS, MARTS, DatasetSpec, mart_schema, panel_schema
from panelforge.plans.models import load, mart, stage
from panelforge.plans.reports import union_all
from panelforge.sources.extracts import extract_path, ingest
from panelforge.sources.lake import Files
from panelforge.sources.merge import create_if_absent, write_merge
from panelforge.sources.tables import conform, replace_table
from panelforge.sources.versions import Lake, Written


#: Table of the rows that a refresh set aside.
QUARANTINE = "staging/_quarantine"


Step = tuple[str, Callable[[], None]]
log = logging.getLogger(__name__)


def layer_of(step_name: str) -> str:
    return step_name.split(":", 1)[0]


def run_steps(steps: Iterable[Step], until: str | None = None, parallel: bool = True) -> list[str]:
    """Run steps in order, stopping after the one named ``until``.

    Consecutive steps of one layer (``raw:*``, ``load:*``, ...) touch
    different tables and are independent, so with ``parallel`` they are
    submitted together from driver threads and Spark runs their jobs
    concurrently; a layer completes before the next starts. With ``until``
    only the steps up to and including that one run.
    """
    steps = list(steps)
    if until is not None:
        names = [n for n, _ in steps]
        if until not in names:
            raise ValueError(f"no step named {until!r}")
        steps = steps[:names.index(until) + 1]
    groups: list[list[Step]] = []
    for step in steps:
        if groups and parallel and layer_of(groups[-1][0][0]) == layer_of(step[0]):
            groups[-1].append(step)
        else:
            groups.append([step])
    done = []
    for group in groups:
        if len(group) == 1:
            group[0][1]()
        else:
            with ThreadPoolExecutor(max_workers=len(group)) as pool:
                for future in [pool.submit(fn) for _, fn in group]:
                    future.result()
        done += [n for n, _ in group]
    return done


# -------------------------------------------------------------- quarantine

def mergeable(panel: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows whose country is set and whose key, (country, year) by default, occurs once."""
    measures = [c for c in panel.columns if c not in keys]
    # Of a key that occurs once, any value is its only one.
    return (panel.where(F.col("country").isNotNull()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_rows"), *[F.max(c).alias(c) for c in measures])
            .where("_rows = 1").select(*panel.columns))


def quarantined(panels: Mapping[str, DataFrame], keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows set aside, with their panel's name: NULL countries and repeated keys.

    Columns are those of all panels; measures of other panels are NULL. With
    the rows of :func:`mergeable` these are the whole panel.
    """
    parts = []
    for name, panel in panels.items():
        repeated = key_counts(panel, keys).where("country IS NOT NULL AND row_count > 1").select(*keys)
        rows = panel.where(F.col("country").isNull()).unionByName(panel.join(repeated, list(keys), "left_semi"))
        parts.append(rows.select(F.lit(name).alias("panel"), *panel.columns))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def quarantined_keys(rows: DataFrame) -> DataFrame:
    """``panel, country, year, row_count`` of the rows set aside."""
    return rows.groupBy("panel", *KEYS).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


# ------------------------------------------------------------ merge mode

def _datasets_of(marts: Iterable[str]) -> list[str]:
    wanted = {n for m in marts for n in MARTS[m]}
    return [n for n in DATASETS if n in wanted]


def merge_refresh_steps(spark: SparkSession, source: str, lake: Lake, marts: Iterable[str],
                        priors: Mapping[str, DataFrame] | None = None,
                        ingest_options: Mapping | None = None, specs: Mapping[str, DatasetSpec] = DATASETS,
                        prefix: str = "y", resume: bool = False) -> list[Step]:
    """The merge-mode refresh of ``marts`` as named steps.

    ``specs`` may carry other filters (:func:`panelforge.plans.datasets.with_filters`); a dataset
    none of whose rows pass is logged and gives an empty panel. ``prefix`` is what period labels
    of the extracts begin with. ``resume`` goes on with what a stopped run of the same code left
    in the lake: a table before the merges is kept if its delivery and spec are still the same.
    """
    marts = list(marts)
    names = _datasets_of(marts)
    ingest_options = dict(ingest_options or {})
    delivered: dict[str, str | None] = {}

    def delivery(n):
        # What a caller's own reader returns can't be told from files.
        return None if ingest_options.get("reader") else Files(spark).stamp(extract_path(source, n, ingest_options.get("fmt", "parquet")))

    def made(table, made_from):
        return resume and made_from is not None and lake.state(spark).get(table, {}).get("made_from") == made_from

    def written_as(table):
        return lake.state(spark)[table]["parts"]

    def land(n):
        def run():
            before = delivery(n)
            ingest(spark, n, source, lake.root, prefix=prefix, **ingest_options)
            delivered[n] = before if before == delivery(n) else None
        return run

    def load_step(n):
        def run():
            made_from = {"delivery": delivered[n], "spec": repr(specs[n]), "prefix": prefix} if delivered.get(n) else None
            if made(f"load/{n}", made_from):
                return
            # The landed extract was checked for rows when it was landed.
            raw = lake.read(spark, f"raw/{n}")
            loaded = lake.replace(load(raw, specs[n], check_empty=False, prefix=prefix), f"load/{n}", made_from=made_from)
            if loaded.isEmpty() and slice_by(raw, specs[n].filters).isEmpty():
                log.warning("no row of dataset %s passes its filters %s", n, dict(specs[n].filters))
        return run

    def panel_step(n):
        def run():
            made_from = {"load": written_as(f"load/{n}"), "spec": repr(specs[n])}
            if not made(f"new/{n}", made_from):
                lake.replace(stage(lake.read(spark, f"load/{n}"), specs[n]), f"new/{n}", made_from=made_from)
        return run

    def panel(n):
        return lake.read(spark, f"new/{n}")

    def quarantine_step():
        made_from = {n: written_as(f"new/{n}") for n in names}
        if not made(QUARANTINE, made_from):
            lake.replace(quarantined({n: panel(n) for n in names}), QUARANTINE, made_from=made_from)

    steps: list[Step] = [(f"raw:{n}", land(n)) for n in names]
    steps += [(f"load:{n}", load_step(n)) for n in names]
    steps += [(f"panel:{n}", panel_step(n)) for n in names]
    steps.append(("quarantine", quarantine_step))
    return steps + merge_steps(spark, lake, marts, lambda n: mergeable(panel(n)), priors)


def merge_steps(spark: SparkSession, lake: Lake, marts: Iterable[str], new_rows: Callable[[str], DataFrame],
                priors: Mapping[str, DataFrame] | None = None) -> list[Step]:
    """Upsert ``new_rows(dataset)``, one row per key, into the staging targets, and the marts built from those."""
    marts, priors = list(marts), priors or {}
    names = _datasets_of(marts)
    written: dict[str, Written] = {}

    def write_staging(n):
        def run():
            # The quarantine leaves one row per key, so the merge source is
            # well defined without a separate key check. An absent target is
            # created from the declared schema by the first merge.
            written[n] = write_merge(spark, new_rows(n), lake, f"staging/{n}", panel_schema(DATASETS[n]), KEYS)
        return run

    def publish(n):
        return lambda: lake.publish(spark, written[n])

    def mart_step(m):
        def run():
            panels = {n: lake.read(spark, f"staging/{n}") for n in MARTS[m]}
            lake.replace(conform(mart(panels, m, dated=True, ordered=False), mart_schema(m)), f"new/{m}", "year_date", ["country"])
        return run

    def write_mart(m):
        def run():
            create_if_absent(spark, lake, f"analytics/{m}", mart_schema(m), "year_date", priors.get(m), ["country"])
            years = [part.split("=", 1)[1] for part in lake.state(spark)[f"new/{m}"]["parts"]]
            written[m] = write_merge(spark, lake.read(spark, f"new/{m}"), lake, f"analytics/{m}", mart_schema(m), KEYS,
                                     "year_date", ["country"], touched=years)
        return run

    steps: list[Step] = [(f"staging-written:{n}", write_staging(n)) for n in names]
    steps += [(f"staging:{n}", publish(n)) for n in names]
    for m in marts:
        steps += [(f"mart-new:{m}", mart_step(m)), (f"mart-written:{m}", write_mart(m)), (f"mart:{m}", publish(m))]
    return steps


def merge_refresh(spark: SparkSession, source: str, lake: Lake, mart_name: str,
                  prior: DataFrame | None = None, until: str | None = None,
                  specs: Mapping[str, DatasetSpec] = DATASETS, prefix: str = "y", resume: bool = False,
                  **ingest_options) -> DataFrame:
    """Run the merge-mode refresh of one mart and return the stored mart; ``resume`` as in :func:`merge_refresh_steps`."""
    steps = merge_refresh_steps(spark, source, lake, [mart_name],
                                {mart_name: prior} if prior is not None else {}, ingest_options, specs, prefix, resume)
    run_steps(steps, until)
    return lake.read(spark, f"analytics/{mart_name}")


def undone_changes(spark: SparkSession, lake: Lake, mart_name: str, undone: int) -> DataFrame:
    """What going back changed in a stored mart: rows that differ between version ``undone`` and now.

    ``change`` is ``removed`` for keys that only ``undone`` has, else ``restored``;
    measures are the present ones, NULL for removed keys. NULL equals NULL.
    """
    table = f"analytics/{mart_name}"
    dated = ["year_date", *KEYS]
    measures = [c for c in mart_schema(mart_name).names if c not in dated]
    now = lake.read(spark, table).select(*dated, F.struct(*measures).alias("now"))
    before = lake.read(spark, table, undone).select(*dated, F.struct(*measures).alias("before"))
    changed = now.join(before, dated, "full").where(~F.col("now").eqNullSafe(F.col("before")))
    change = F.when(F.col("now").isNull(), "removed").otherwise("restored")
    return changed.select(*dated, change.alias("change"), "now.*")


def new_mart(panels: Mapping[str, DataFrame], mart_name: str) -> DataFrame:
    """The dated mart a merge refresh builds into empty staging targets."""
    return mart({n: mergeable(panels[n]) for n in MARTS[mart_name]}, mart_name, dated=True, ordered=False)


def change_summary(prior: DataFrame, new: DataFrame, mart_name: str) -> DataFrame:
    """Keys updated, inserted and kept when ``new`` is merged into ``prior``."""
    p = prior.select(*KEYS).distinct().withColumn("_p", F.lit(1))
    n = new.select(*KEYS).distinct().withColumn("_n", F.lit(1))
    both = p.join(n, list(KEYS), "full")
    return both.agg(
        F.count(F.when(F.col("_p").isNotNull() & F.col("_n").isNotNull(), 1)).cast("bigint").alias("updated"),
        F.count(F.when(F.col("_p").isNull(), 1)).cast("bigint").alias("inserted"),
        F.count(F.when(F.col("_n").isNull(), 1)).cast("bigint").alias("kept"),
        F.count(F.lit(1)).cast("bigint").alias("total_after"),
    ).select(F.lit(mart_name).alias("mart"), "*")


# ----------------------------------------------------------- replace mode

def full_refresh_steps(spark: SparkSession, source: str, lake: Lake,
                       ingest_options: Mapping | None = None, specs: Mapping[str, DatasetSpec] = DATASETS,
                       prefix: str = "y") -> list[Step]:
    """The replace-mode refresh of both marts as named steps: raw tables in ``lake``, all others in the catalog.

    ``specs`` and ``prefix`` are those of :func:`merge_refresh_steps`.
    """
    ingest_options = dict(ingest_options or {})
    names = list(DATASETS)

    def land(n):
        return lambda: ingest(spark, n, source, lake.root, prefix=prefix, **ingest_options)

    def load_step(n):
        def run():
            raw = lake.read(spark, f"raw/{n}")
            replace_table(load(raw, specs[n], check_empty=False, prefix=prefix), f"load.{n}")
        return run

    def stage_step(n):
        return lambda: replace_table(stage(spark.read.table(f"load.{n}"), specs[n]), f"staging.{n}")

    def mart_step(m):
        def run():
            panels = {n: spark.read.table(f"staging.{n}") for n in MARTS[m]}
            replace_table(mart(panels, m), f"analytics.{m}")
        return run

    steps: list[Step] = [(f"raw:{n}", land(n)) for n in names]
    steps += [(f"load:{n}", load_step(n)) for n in names]
    steps += [(f"staging:{n}", stage_step(n)) for n in names]
    steps += [(f"analytics:{m}", mart_step(m)) for m in MARTS]
    return steps


def written_tables(spark: SparkSession, lake: Lake) -> DataFrame:
    """(layer, name, rows) for every table a replace-mode refresh wrote."""
    parts = []
    for n in DATASETS:
        parts.append(("raw", n, lake.read(spark, f"raw/{n}")))
    for layer in ("load", "staging"):
        for n in DATASETS:
            parts.append((layer, n, spark.read.table(f"{layer}.{n}")))
    for m in MARTS:
        parts.append(("analytics", m, spark.read.table(f"analytics.{m}")))
    return union_all([df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                        .select(F.lit(layer).alias("layer"), F.lit(n).alias("name"), "rows")
                      for layer, n, df in parts])

