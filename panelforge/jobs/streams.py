"""Job: the continuously maintained hours panel over landed extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.jobs.common import extract
from panelforge.sources.extracts import write_raw
from panelforge.sources.lake import new_run_dir
from panelforge.streaming.hours_panel import run_available


def hours_panel_stream(spark: SparkSession, source: str) -> DataFrame:
    """Land the hours extract, run the stream over what has landed, and
    return the panel. Started again on the same folders, the stream resumes
    from its checkpoint and picks up only files that landed since."""
    run = new_run_dir(spark, "hours-stream")
    landing, panel, checkpoint = f"{run}/landing", f"{run}/panel", f"{run}/checkpoint"
    raw = extract(spark, source, "hours_worked")
    write_raw(raw, landing)
    return run_available(spark, landing, raw.schema, panel, checkpoint)
