"""Jobs over a folder of corpus tables: each takes (spark, folder).

The folder holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as
``<table>.parquet``.  Each job applies one operator of this package to its
whole table and returns ids with digests of what the operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm import (
    bpe,
    decontamination,
    fingerprints,
    html_text,
    importance,
    language_model,
    line_dedup,
    quality,
    secrets,
    sharding,
    shingle_join,
    toxicity,
)
from surveyframe.plans.tables import table

SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _joined(values: Column) -> Column:
    return F.array_join(values, ",")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract(pages).withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of the fixed patterns' matches, and all spans."""
    found = secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: ~s["learned"])
    named = lambda spans: _joined(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in secrets.KINDS]
    counts = [(F.size(kinds) - n).cast("bigint").alias(f"n_{k}") for k, n in zip(secrets.KINDS, counts)]
    return found.select(
        "doc_id", *counts, F.sha2(named(base), 256).alias("base_sha256"), named(F.col("secrets")).alias("spans")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = decontamination.benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(_joined(F.col("items")), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of the fit."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").filter(_fold(5) != 0)
    scored = toxicity.score(docs, toxicity.train(toxicity.bounded_sample(labels, docs)))
    return scored.select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.edit_trial(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document and the text that they decode to, as digests.

    tokenizers: the folder of vocabulary files, by default TOKENIZER_DIR.
    """
    definition = bpe.read_definition(tokenizers or os.environ["TOKENIZER_DIR"])
    encoded = bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), definition).drop("text")
    return bpe.decode(encoded, definition).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document."""
    return sharding.place(table(spark, folder, "documents"), "doc_id", SHARDS)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh is held out of the counts."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = language_model.train(docs.filter(_fold(7) != 2))
    return language_model.score(docs, model).select(
        "doc_id",
        (_fold(7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under similarity of word 5-grams."""
    return shingle_join.similar_documents(table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines cut that repeat an earlier one."""
    return line_dedup.without_repeats(table(spark, folder, "documents").select("doc_id", "text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out of the fit."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    labels, size = table(spark, folder, "labels").filter(_fold(3) != 1), ("n_chars",)
    scored = quality.score(docs, quality.train(quality.labelled_sample(labels, docs), size), size)
    return scored.select(
        "doc_id",
        (_fold(3) == 1).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"),
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw of a quarter of the documents that leans towards the benchmark's wording."""
    drawn = importance.draw(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
