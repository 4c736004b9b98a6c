"""From raw documents to packed training sequences, stage by stage.

Every stage works on all that the one before it kept, and its result is stored,
so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.language import identify_languages, learn_languages
from panelforge.llm.lines import drop_boilerplate_lines
from panelforge.llm.mixing import cyclic_weights, emit_copies, mix_sources
from panelforge.llm.packing import pack_documents
from panelforge.llm.simhash import near_duplicate_texts
from panelforge.sources.lake import Files, new_run_dir

#: A text in none of the known languages has fewer of its n-grams explained by the best of them: mostly
#: 0.15 to 0.35, as related languages share some, while new texts in a known one are nearly all above 0.85.
MIN_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents whose text is in a language that the labelled ones teach."""
    found = identify_languages(docs, learn_languages(docs))
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without the lines that many pages of their source share."""
    cleaned = drop_boilerplate_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The first document of each group of near duplicates; exact repeats of a row go too.

    Documents without an id can't be named by a group and stay.
    """
    groups = near_duplicate_texts(docs, words=4, max_distance=4)
    first = groups.where("doc_id IS NULL OR doc_id = component_id").select(F.col("doc_id").alias("first_id")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi").dropDuplicates(["doc_id", "text"])


def mixed_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return emit_copies(mix_sources(docs, cyclic_weights(docs)))


def packed(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Token sequences: one row per piece of a document, with its ids and its place."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", known_language),
    ("lines", without_boilerplate),
    ("near_duplicates", one_of_each_group),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's table replaces the one before it."""
    folder, files, before = new_run_dir(spark, "corpus"), Files(spark), None
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if before:
            files.delete(before)
        before = f"{folder}/{name}"
    return docs
