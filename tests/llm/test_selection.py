"""Quality scores and the draw towards a target, against plain statements of both."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from surveyframe.llm import importance, quality
from tests.llm.test_rows import TEXTS, docs


def plain_draw(table, target, percent, seed):
    """n_features, weight, score and rank of each (doc_id, text), counted in dictionaries."""

    def features(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), Counter(zlib.crc32(r.encode()) % 10_000 for r in runs)

    found = {i: features(t) for i, t in table}
    own, wanted = (sum((c for _, c in rows), Counter()) for rows in (found.values(), [features(t) for t in target]))
    size, goal = own.total() + 10_000, wanted.total() + 10_000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * size / ((own[b] + 1) * goal))) for b in own}
    out = {}
    for i, (_, counts) in found.items():
        weight = sum(gain[b] * n for b, n in counts.items()) // max(counts.total(), 1)
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long = sorted((i for i in out if found[i][0] >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(long[: percent * len(long) // 100]):
        out[i][3] = rank + 1
    return out


@pytest.mark.parametrize("percent", [25, 100])
def test_draw(spark, percent):
    random.seed(5)
    some = lambda words, n: " ".join(random.choices(words, k=n))
    texts = TEXTS + [some(["Ab", "cd", "é1", "x-y", "the"], random.randrange(60)) for _ in range(400)] + ["a b c d " * 6] * 40
    table, target = docs(spark, texts), docs(spark, [some(["AB", "the"], 50), None, "", "zz"])
    drawn = importance.draw(table, target, percent, seed=3)
    got = {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in drawn.collect()}
    assert got == plain_draw(enumerate(texts), [r["text"] for r in target.collect()], percent, 3)


def test_draw_from_sample_documents(spark, odd):
    table, target = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("documents", "benchmark"))
    table = table.dropDuplicates(["doc_id"]).persist()
    got = {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in importance.draw(table, target).collect()}
    assert got == plain_draw(table.select("doc_id", "text").collect(), [r["text"] for r in target.collect()], 25, 7)


def test_draw_from_nothing(spark):
    nothing = docs(spark, TEXTS).limit(0)
    assert importance.draw(nothing, nothing).count() == 0
    assert {r["rank"] for r in importance.draw(docs(spark, TEXTS), nothing, 100).collect()} == {None, 1, 2}


@pytest.fixture(scope="module")
def labelled(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")]


def test_quality_of_held_out_documents(labelled):
    table, labels = labelled
    held = F.col("doc_id") % 4 == 0
    model = quality.train(quality.labelled_sample(labels.filter(~held), table), ("n_chars",))
    truth = labels.filter(held).select("doc_id", F.col("quality").alias("truth"))
    scored = quality.score(table.withColumn("quality", F.lit("old")), model, ("n_chars",)).join(truth, "doc_id")
    right = {
        r["truth"]: r["right"]
        for r in scored.groupBy("truth").agg(F.avg(((F.col("quality") >= 0.5) == (F.col("truth") == 1)).cast("int")).alias("right")).collect()
    }
    assert right[0] > 0.9 and right[1] > 0.97


def test_pairs_of_features(spark):
    """The chance equals that of the weights of all pairs, summed one by one."""
    rows = docs(spark, [*TEXTS, "Some words, some more.", "SHOUTED WORDS!!"] * 3)
    labels = rows.select("doc_id", "label")
    model = quality.train(quality.labelled_sample(labels, rows, "label"))
    linear, factors, base = model.stages[-1].linear.toArray(), model.stages[-1].factors.toArray(), model.stages[-1].intercept
    for r in model.transform(quality._described(rows, ())).select("_features", "_chances").collect():
        x = dict(zip(r["_features"].indices.tolist(), r["_features"].values.tolist())) if hasattr(r["_features"], "indices") else dict(enumerate(r["_features"]))
        total = base + sum(linear[i] * v for i, v in x.items())
        places = sorted(x)
        total += sum(factors[i] @ factors[j] * x[i] * x[j] for k, i in enumerate(places) for j in places[k + 1 :])
        assert math.isclose(r["_chances"][1], 1 / (1 + math.exp(-total)), rel_tol=1e-6)


def test_quality_without_labels(spark):
    rows = docs(spark, TEXTS)
    labels = rows.select("doc_id", "label")
    for wanted, chance in ((labels.limit(0), 0.5), (labels.filter("label = 1"), 1.0), (labels.filter("label = 0"), 0.0)):
        scored = quality.score(rows, quality.train(quality.labelled_sample(wanted, rows, "label")))
        assert {r["quality"] for r in scored.collect()} == {chance}
