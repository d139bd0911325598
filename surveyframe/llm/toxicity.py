"""Toxicity classifier on character n-grams.

A linear model over the distinct character 5- and 6-grams of a text, each
scaled by its naive Bayes log-count ratio between toxic and other labelled
texts.  N-grams are hashed to 2^20 features, of which the model keeps those
whose ratio has the most support.  The model is fitted on a bounded sample of
the labelled rows (``SAMPLE``); scoring reads every text once, whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.llm.schema import widened
from surveyframe.sources.shared import state_root

SIZES = (5, 6)
BITS = 20
#: Labelled texts that a model is fitted on, at most.
SAMPLE = 20_000
#: Features that a model keeps, at most.
KEPT = 8_192
#: Labelled texts that must hold a kept feature.
SUPPORT = 5

_FOLD = np.arange(128, dtype=np.uint32)
_FOLD[[c for c in range(128) if not chr(c).isalnum()]] = 32
_FOLD[65:91] += 32


class Features:
    """Distinct hashed n-grams of one text at a time."""

    def __init__(self) -> None:
        self.last = np.zeros(1 << BITS, np.int32)

    def __call__(self, text: str | None) -> np.ndarray:
        chars = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "replace"), np.uint32)
        low = chars < 128
        chars = np.where(low, _FOLD[np.where(low, chars, 0)], chars)
        out = []
        for n in SIZES:
            size = max(0, len(chars) - n + 1)
            h = np.full(size, n, np.uint32)
            for k in range(n):
                h = (h ^ chars[k : k + size]) * np.uint32(0x01000193)
            h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            out.append((h >> np.uint32(32 - BITS)).astype(np.int32))
        codes = np.concatenate(out)
        place = np.arange(len(codes), dtype=np.int32)
        self.last[codes] = place  # the last of equal codes stays
        return codes[self.last[codes] == place]


def _fit(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, steps: int = 300, decay: float = 1e-3):
    """Logistic regression by accelerated gradient steps; weights already hold the ratios."""
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    columns = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    scale = ratios[columns]
    squares = np.bincount(at, scale**2, len(rows))
    rate = 4 / (squares.mean() + 1 + 4 * decay) if len(rows) else 0
    share = labels.mean()
    cost = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    weights, bias = np.zeros(len(ratios)), 0.0
    speed, lift = np.zeros(len(ratios)), 0.0
    for _ in range(steps):
        margin = np.bincount(at, scale * weights[columns], len(rows)) + bias
        error = cost * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(rows)
        speed = 0.9 * speed - rate * (np.bincount(columns, scale * error[at], len(ratios)) + decay * weights)
        lift = 0.9 * lift - rate * error.sum()
        weights, bias = weights + speed, bias + lift
    return weights * ratios, bias


def select_features(counts: pd.DataFrame, toxic: int, other: int) -> pd.DataFrame:
    """Features with their log-count ratios: the KEPT with the strongest evidence.

    counts: code, toxic, other (texts of each label that hold the feature).
    """
    p, q = counts["toxic"] + 1, counts["other"] + 1
    ratio = np.log(p / (toxic + 2)) - np.log(q / (other + 2))
    weight = np.abs(ratio) * np.sqrt(p + q)
    return counts.assign(ratio=ratio, weight=weight).nlargest(KEPT, "weight")[["code", "ratio"]]


def train(labelled: DataFrame, text: str = "text", label: str = "toxic") -> tuple[np.ndarray, float]:
    """Weight per feature and bias, from rows with a text and a label 0 or 1.

    Callers bound the number of rows (see ``bounded_sample``).  Without rows of
    both labels the model gives the observed label, or 0, to every text.
    """
    state_root(labelled.sparkSession)
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    rows = rows.filter(F.col("label").isin(0, 1)).checkpoint()
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    weights = np.zeros(1 << BITS, np.float32)
    if len(sizes) < 2:
        return weights, 4.0 if 1 in sizes else -4.0

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features, total = Features(), np.zeros((2, 1 << BITS), np.int32)
        for batch in batches:
            for t, y in zip(batch["text"], batch["label"]):
                total[y, features(t)] += 1
        codes = np.flatnonzero(total.sum(0))
        yield pd.DataFrame({"code": codes, "toxic": total[1, codes], "other": total[0, codes]})

    counts = rows.mapInPandas(count, "code int, toxic int, other int").groupBy("code")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    evidence = F.abs(F.log((F.col("toxic") + 1) / (sizes[1] + 2)) - F.log((F.col("other") + 1) / (sizes[0] + 2)))
    best = counts.filter(F.col("toxic") + F.col("other") >= SUPPORT).orderBy(
        (evidence * F.sqrt(F.col("toxic") + F.col("other") + 2)).desc(), "code"
    )
    kept = select_features(best.limit(KEPT).toPandas(), sizes[1], sizes[0]).sort_values("code")
    codes = kept["code"].to_numpy(np.int64)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features, column = Features(), np.full(1 << BITS, -1, np.int32)
        column[codes] = np.arange(len(codes))
        for batch in batches:
            found = [column[features(t)] for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "columns": [f[f >= 0].tobytes() for f in found]})

    sample = rows.mapInPandas(encode, "label int, columns binary").toPandas()
    found = [np.frombuffer(b, np.int32) for b in sample["columns"]]
    fitted, bias = _fit(found, sample["label"].to_numpy(float), kept["ratio"].to_numpy(float))
    weights[codes] = fitted
    return weights, bias


def bounded_sample(labels: DataFrame, docs: DataFrame, size: int = SAMPLE) -> DataFrame:
    """Texts of up to ``size`` labelled documents, picked by a hash of doc_id.

    labels: doc_id, toxic; rows without either are left out.
    """
    usable = labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    # size bounds what is broadcast
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``docs`` with a column toxicity: the likelihood of label 1, from 0 to 1.

    Every column is kept, but for one already named toxicity, which is
    replaced.  A null text scores as an empty one.
    """
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, (weights, bias) = Features(), shared.value
        for batch in batches:
            margin = np.array([weights[features(t.as_py())].sum() + bias for t in batch.column(at)], float)
            scores = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(apply, widened(docs, "toxicity double"))
