"""Importance resampling: documents drawn by their likeness to a target collection.

Words are lower-cased runs of letters and digits.  A text's features are all
runs of one and two words, repeats counted, hashed into ``BUCKETS``.  A
feature that the target uses more often than the documents do speaks for a
document.  The mean of these gains, with random noise of an extreme value
distribution added, ranks the documents, so that the best ranks are a draw
without replacement that leans towards the target.

Texts are scanned once: separators are folded to single spaces, and one
overlapping regular expression gives the runs that start at each word.  Their
buckets are kept in a table, two bytes a feature, from which Spark takes the
counts of the whole collection first and the weight of each document then.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.llm.schema import widened
from surveyframe.sources.shared import new_state_dir

BUCKETS = 10_000
#: Documents with fewer words are not drawn.
SHORTEST = 20

#: Bytes beyond ASCII belong to words; capitals A-Z count as small letters.
_FOLD = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
#: From the space before each word: the run of it and the next word, and the word alone.
_RUNS = regex.compile(rb" (?=(([^ ]++)(?: [^ ]++)?))")


def feature_buckets(text: str | None) -> np.ndarray:
    """Buckets of a text's features: those of its words, then those of its pairs of words."""
    folded = b" " + b" ".join((text or "").encode("utf-8", "replace").translate(_FOLD).split())
    runs = [m.groups() for m in _RUNS.finditer(folded, overlapped=True)]
    # no word follows the last
    codes = [crc32(word) for _, word in runs] + [crc32(pair) for pair, _ in runs[:-1]]
    return (np.array(codes, np.uint32) % BUCKETS).astype("<u2")


def with_features(docs: DataFrame) -> DataFrame:
    """``docs`` with a column features in place of text: packed 16-bit buckets."""
    rest = docs.drop("text", "features")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [feature_buckets(t.as_py()).tobytes() for t in batch.column(-1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.binary())], names)

    names = [*rest.columns, "features"]
    return docs.select(*rest.columns, "text").mapInArrow(scan, widened(rest, "features binary"))


def feature_counts(featured: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            packed = b"".join(batch.column(0).to_pylist())
            total += np.bincount(np.frombuffer(packed, "<u2"), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = featured.select("features").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in counts.collect():  # BUCKETS rows at most
        out[bucket] = n
    return out


def gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight, in whole thousandths."""
    own, target = own.astype(float), target.astype(float)
    ratio = (target + 1) * (own.sum() + BUCKETS) / ((own + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weighted(featured: DataFrame, gain: np.ndarray) -> DataFrame:
    """Columns n_features, n_words and weight in place of features."""
    rest = featured.drop("features", "n_features", "n_words", "weight")
    shared = featured.sparkSession.sparkContext.broadcast(gain)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            found = [np.frombuffer(f, "<u2") for f in batch.column(-1).to_pylist()]
            sizes = np.array([len(f) for f in found], np.int64)
            sums = np.array([gain[f].sum() for f in found], np.int64)
            columns = [pa.array(c) for c in (sizes, (sizes + 1) // 2, sums // np.maximum(sizes, 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names)

    names = [*rest.columns, "n_features", "n_words", "weight"]
    schema = widened(rest, "n_features bigint, n_words bigint, weight bigint")
    return featured.select(*rest.columns, "features").mapInArrow(weigh, schema)


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """A column rank for the best percent of the rows that are long enough.

    Scores are whole thousandths, so that few differ: their counts tell how
    many rows stand above each score, and only rows of one score are sorted.
    """
    drawable = F.col("n_words") >= SHORTEST
    counts = scored.filter(drawable).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    above = pd.DataFrame({"at": counts["score"], "above": counts["count"].cumsum() - counts["count"]}).astype("int64")
    above = scored.sparkSession.createDataFrame(above, "at bigint, above bigint")
    drawn = percent * int(counts["count"].sum()) // 100
    place = F.row_number().over(Window.partitionBy("score").orderBy(drawable.desc(), "doc_id"))
    placed = scored.withColumn("place", place).join(F.broadcast(above), F.col("score") == F.col("at"), "left")
    rank = F.col("above") + F.col("place")
    return placed.withColumn("rank", F.when(drawable & (rank <= drawn), rank)).drop("place", "at", "above")


def draw(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Documents ranked in a draw that favours those like the target texts.

    docs: doc_id, text; target: text.  Every row is returned once, without its
    text: doc_id, n_features, n_words, weight, score and rank, 1 for the best.
    Only ``percent`` of the documents of SHORTEST words or more have a rank;
    of equal scores the lower doc_id comes first.  A null text has no
    features and weight 0.  The same seed gives the same draw.
    """
    spark = docs.sparkSession
    path = new_state_dir(spark, "features")
    with_features(docs.select("doc_id", "text")).write.parquet(path)
    featured = spark.read.parquet(path)
    gain = gains(feature_counts(featured), feature_counts(with_features(target.select("text"))))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(share))).cast("bigint")
    return _ranked(_weighted(featured, gain).withColumn("score", F.col("weight") + noise).checkpoint(), percent)
