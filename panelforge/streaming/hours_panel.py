"""The staged hours panel, maintained continuously as extract rows arrive.

Extract files landing in a folder are read as a stream. Each micro-batch is
unpivoted and filtered exactly like the batch load model (stateless), then a
streaming aggregation keeps, per (country, year), the running sums and counts
behind the male and female means in the state store. Every micro-batch emits
the panel rows it changed (update mode), and ``foreachBatch`` upserts them,
NULL-safe on the keys, into a Parquet panel partitioned by year, so only the
touched years are rewritten.

Progress (source offsets) and aggregation state live in the checkpoint
folder. After a stop the query resumes from the last committed batch; a batch
that ran again after a failure re-upserts the same rows, which changes
nothing. The split of rows into files and batches does not change the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from panelforge.plans.datasets import HOURS_WORKED, KEYS, panel_schema
from panelforge.plans.models import load
from panelforge.sources.merge import create_if_absent, merge_into
from panelforge.sources.versions import Lake

PANEL, PANEL_SCHEMA = "hours_panel", panel_schema(HOURS_WORKED)


def hours_panel_updates(rows: DataFrame) -> DataFrame:
    """Streaming (or batch) raw hours rows to per-key panel rows."""
    long = load(rows, HOURS_WORKED, check_empty=False)
    panel = long.groupBy(*KEYS).agg(
        F.avg(F.when(F.col("sex") == "M", F.col("hours_worked"))).alias("hours_worked_m"),
        F.avg(F.when(F.col("sex") == "F", F.col("hours_worked"))).alias("hours_worked_f"))
    return panel.withColumn("hours_worked_delta", F.col("hours_worked_m") - F.col("hours_worked_f"))


def upsert_batch(panel_dir: str):
    """A ``foreachBatch`` function upserting a batch of panel rows into ``panel_dir``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The merge runs several jobs; the stateful aggregation must run once.
        rows = batch.select(*PANEL_SCHEMA.fieldNames()).persist()
        try:
            merge_into(spark, rows, Lake(panel_dir), PANEL, PANEL_SCHEMA, KEYS,
                       partition_by="year", check=False, null_safe=True)
        finally:
            rows.unpersist()
    return write


def start_hours_panel(spark: SparkSession, landing: str, raw_schema: StructType, panel_dir: str,
                      checkpoint: str, *, files_per_batch: int = 64,
                      available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``landing`` into ``panel_dir``.

    ``available_now`` processes everything that has arrived, in batches of
    ``files_per_batch`` files, then stops; otherwise the query keeps running
    and picks up new files as they land. Every batch rewrites the year
    partitions it touches, so batches should be large enough for that to be
    small next to the data they carry.
    """
    rows = spark.readStream.schema(raw_schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = (hours_panel_updates(rows).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_batch(panel_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_available(spark: SparkSession, landing: str, raw_schema: StructType, panel_dir: str,
                  checkpoint: str, files_per_batch: int = 64) -> DataFrame:
    """Process every landed file not yet consumed, then return the panel."""
    query = start_hours_panel(spark, landing, raw_schema, panel_dir, checkpoint,
                              files_per_batch=files_per_batch, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_panel(spark, panel_dir)


def read_panel(spark: SparkSession, panel_dir: str) -> DataFrame:
    """The panel as stored; an empty typed panel if no batch has written yet."""
    create_if_absent(spark, Lake(panel_dir), PANEL, PANEL_SCHEMA, "year")
    return Lake(panel_dir).read(spark, PANEL)
