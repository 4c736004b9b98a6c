"""Runnable corpus jobs of the form ``job(spark, source_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.blocks import extract_main_text, sample_texts, train_labeller
from panelforge.llm.common import id_remainder
from panelforge.llm.embeddings import near_duplicate_vectors
from panelforge.llm.language import identify_languages, learn_languages
from panelforge.llm.lines import drop_boilerplate_lines
from panelforge.llm.mixing import cyclic_weights, mix_sources
from panelforge.llm.packing import pack_documents
from panelforge.llm.quality import learn_quality, score_quality
from panelforge.llm.scoring import score_texts
from panelforge.llm.secrets import find_secrets
from panelforge.llm.simhash import near_duplicate_texts


def embedding_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.98 or more within their label."""
    return near_duplicate_vectors(spark.read.parquet(f"{source}/embeddings.parquet"))


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Credentials in every document: counts of the common kinds, and where all of them stand."""
    found = find_secrets(spark.read.parquet(f"{source}/documents.parquet"))
    common = ("assign", "access", "hex")
    spans = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in common),
        F.sha2(spans(of_kind(*common)), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))


def boilerplate_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the lines that many pages of its source share."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "source", "text")
    return drop_boilerplate_lines(docs)


def text_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of those at most 4 bits apart."""
    return near_duplicate_texts(spark.read.parquet(f"{source}/documents.parquet"), words=4, max_distance=4)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Words that each document gives to a mix with sources weighted 5, 2, 1 in turn."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text", "source")
    mixed = mix_sources(docs, cyclic_weights(docs))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Log10 probability of every document under word frequencies and under a bit mixer; a tenth is held out."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def languages(spark: SparkSession, source: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, learn_languages(docs.where(~held_out)), keep=["doc_id"])
    found = found.select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's tokens stand in training sequences of 4,096, with a checksum of each piece.

    ``tokenizers`` is the folder with the tokenizer files; TOKENIZER_DIR by default.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(f"{source}/documents.parquet"), path, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Article text of every page, without menus, notices, adverts, comments and other surroundings."""
    pages = spark.read.parquet(f"{source}/pages.parquet")
    found = extract_main_text(pages, train_labeller(sample_texts(pages)))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def text_quality(spark: SparkSession, source: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document as labelled ones teach it; a fifth is held out from learning."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    labels = spark.read.parquet(f"{source}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(docs, learn_quality(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
