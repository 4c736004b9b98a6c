"""The streaming hours panel equals the batch staging panel whatever the
arrival of files, across a stop and restart."""

from panelforge.jobs.common import extract
from panelforge.plans.datasets import HOURS_WORKED
from panelforge.plans.models import load, stage
from panelforge.sources.lake import Files
from panelforge.streaming.hours_panel import run_available
from tests.helpers import rows_equal


def test_panel_survives_restart_between_arrivals(spark, odd, scratch):
    raw = extract(spark, odd, "hours_worked")
    holding, landing = f"{scratch}/holding", f"{scratch}/landing"
    raw.repartition(4).write.parquet(holding)
    files = Files(spark)
    parts = [n for n in files.list_names(holding) if n.endswith(".parquet")]
    assert len(parts) == 4
    files.mkdirs(landing)
    for name in parts[:2]:
        files.rename(f"{holding}/{name}", f"{landing}/{name}")
    panel, checkpoint = f"{scratch}/panel", f"{scratch}/checkpoint"
    first = run_available(spark, landing, raw.schema, panel, checkpoint, files_per_batch=1)
    assert first.count() > 0
    for name in parts[2:]:
        files.rename(f"{holding}/{name}", f"{landing}/{name}")
    resumed = run_available(spark, landing, raw.schema, panel, checkpoint, files_per_batch=1)
    expected = stage(load(raw, HOURS_WORKED), HOURS_WORKED)
    ok, why = rows_equal(resumed.collect(), expected.collect())
    assert ok, why
    again = run_available(spark, landing, raw.schema, panel, checkpoint)
    ok, why = rows_equal(again.collect(), expected.collect())
    assert ok, why


def test_stream_over_nothing_gives_an_empty_typed_panel(spark, odd, scratch):
    raw = extract(spark, odd, "hours_worked")
    landing = f"{scratch}/landing"
    Files(spark).mkdirs(landing)
    panel = run_available(spark, landing, raw.schema, f"{scratch}/panel", f"{scratch}/checkpoint")
    assert panel.count() == 0
    assert panel.columns == ["country", "year", "hours_worked_m", "hours_worked_f", "hours_worked_delta"]
