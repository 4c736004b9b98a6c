"""Executors need no copy of this package: models and functions travel with the job."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = '''
import sys
sys.path.append({root!r})
from pyspark.sql import SparkSession, functions as F
from panelforge.llm.blocks import extract_main_text, BlockLabeller
from panelforge.llm.language import identify_languages, learn_languages
from panelforge.llm.scoring import score_texts

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
spark.sparkContext.setCheckpointDir({folder!r})


def importable(batches):
    import importlib.util
    import pyarrow as pa
    for batch in batches:
        yield pa.record_batch([pa.array([importlib.util.find_spec("panelforge") is not None])], names=["found"])


assert not spark.range(1).mapInArrow(importable, "found boolean").first().found
docs = spark.createDataFrame([(1, "one two three", "en"), (2, "eins zwei drei", "de")], "doc_id int, text string, lang string")
pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("<p>"), "text").alias("html"))
assert [r.lang_pred for r in identify_languages(docs, learn_languages(docs)).collect()] == ["en", "de"]
assert extract_main_text(pages, BlockLabeller()).count() == 2
assert score_texts(docs, F.lit(True)).where("score < 0").count() == 2
print("all ran")
'''


def test_operators_run_where_the_package_is_missing(tmp_path):
    script = tmp_path / "job.py"
    script.write_text(SCRIPT.format(root=str(Path(__file__).parents[2]), folder=str(tmp_path / "checkpoints")))
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    ran = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=300)
    assert "all ran" in ran.stdout, ran.stderr[-2000:]
