"""Cleaning of a document corpus, stage by stage, up to token ids.

Each stage takes (spark, docs, folder) and works on all documents that the
stages before it kept.  Its result is written as Parquet and read again, so a
lost executor costs only tasks of the current stage.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm import bpe, decontamination, line_dedup, shingle_join, toxicity
from surveyframe.plans.tables import table
from surveyframe.sources.shared import new_state_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels, labelled = table(spark, folder, "labels"), table(spark, folder, "documents")
    model = toxicity.train(toxicity.bounded_sample(labels, labelled))
    # a column of the documents that has the score's name waits under another
    scored = toxicity.score(docs.withColumnRenamed("toxicity", "own toxicity"), model)
    kept = scored.filter("toxicity < 0.5").drop("toxicity")
    return kept.withColumnRenamed("own toxicity", "toxicity").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the lines that repeat an earlier one.

    A document goes when the cut leaves nothing but white space.
    """
    kept = line_dedup.without_repeats(docs.withColumnRenamed("n_removed", "own n_removed"))
    kept = kept.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"(?U)\S"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return kept.drop("n_removed").withColumnRenamed("own n_removed", "n_removed").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the lowest doc_id of each group of similar ones."""
    copies = shingle_join.similar_groups(docs).filter("node != component")
    return docs.join(copies, docs["doc_id"] == copies["node"], "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which benchmark passages make less than a twentieth."""
    found = decontamination.benchmark_passages(docs, table(spark, folder, "benchmark"))
    hit = found.filter("contaminated").select(F.col("doc_id").alias("hit_id"))
    return docs.join(hit, docs["doc_id"] == hit["hit_id"], "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text: ids (packed 32-bit integers) and n_tokens."""
    definition = bpe.read_definition(os.environ["TOKENIZER_DIR"])
    encoded = bpe.encode(docs, definition).drop("text")
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_state_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
