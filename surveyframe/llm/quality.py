"""Quality classifier: a factorisation machine on words, structure and metadata.

A text's features are its distinct words, statistics of its structure and
columns of its row, each hashed to a place of one vector.  Besides a weight,
every feature has a short vector of factors; the product of two features'
factors weighs the pair.  Spark's factorisation machine fits them on a bounded
sample of labelled rows (``SAMPLE``) and sums the weights of all pairs in time
linear in the features, as half the square of their sum less their squares.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts that a model is fitted on, at most.
SAMPLE = 20_000
#: Places for words, and for statistics and metadata.
WORDS, TRAITS = 1 << 12, 1 << 9
FACTORS = 4
#: Steps of the fit, and texts that each looks at, about.
STEPS, BATCH = 100, 2_000
#: Columns that the features are made in, dropped again after scoring.
_OWN = ("_words", "_traits", "_word_counts", "_word_shares", "_trait_counts", "_features", "_raw", "_chances", "_label")


def _level(value: Column) -> Column:
    """A number's step on a scale that is fine near 0; 'none' without a number."""
    return F.coalesce(F.round(2 * F.log1p(F.abs(value))).cast("int").cast("string"), F.lit("none"))


def _described(docs: DataFrame, metadata: tuple[str, ...]) -> DataFrame:
    """``docs`` with the text's words and its traits, such as ``upper=4``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.withColumn("_words", F.array_remove(F.split(F.lower(text), r"\s+"), ""))
    docs = docs.withColumns({"_words": F.array_distinct("_words"), "_n": F.size("_words").cast("double")})
    size = F.greatest(F.char_length(text), F.lit(1)).cast("double")
    percent = lambda pattern: 100 * F.regexp_count(text, F.lit(pattern)) / size
    traits = {
        "length": size,
        "upper": percent(r"\p{Lu}"),
        "symbols": percent(r"[^\p{L}\p{N}\s]"),
        "distinct": 100 * F.size("_words") / F.greatest("_n", F.lit(1)),
        "word": 10 * size / (F.col("_n") + 1),
        "line": size / (1 + F.regexp_count(text, F.lit("\n"))),
        "sentence": F.col("_n") / (1 + F.regexp_count(text, F.lit(r"[.!?]\s"))),
    }
    numbers = {f.name for f in docs.schema if f.dataType.typeName() not in ("string", "boolean", "date", "timestamp")}
    known = [_level(F.col(c)) if c in numbers else F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in metadata]
    named = [F.concat(F.lit(f"{name}="), _level(value)) for name, value in traits.items()]
    named += [F.concat(F.lit(f"column {name}="), value) for name, value in zip(metadata, known)]
    return docs.withColumn("_traits", F.array(*named)).drop("_n")


def labelled_sample(labels: DataFrame, docs: DataFrame, label: str = "quality", size: int = SAMPLE) -> DataFrame:
    """Up to ``size`` rows of ``docs`` with their label, picked by a hash of doc_id.

    labels: doc_id and the label, 0 or 1; other rows are left out.
    """
    usable = labels.select("doc_id", F.col(label).cast("double").alias("_label")).filter("_label in (0, 1)")
    picked = usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    # size bounds what is broadcast
    return docs.join(F.broadcast(picked), "doc_id")


def train(sample: DataFrame, metadata: tuple[str, ...] = ()) -> PipelineModel | float:
    """A model fitted on what ``labelled_sample`` gives.

    metadata: columns of the documents that are features too, numbers by
    their size and other values as they are.  Without rows of both labels the
    model is the chance that every text gets: that of the label seen, or 0.5.
    """
    described = _described(sample, metadata).select("_words", "_traits", "_label")
    # many short steps read it, so it is kept in a few even parts
    described = described.repartition(8).persist()
    try:
        seen = {r["_label"]: r["count"] for r in described.groupBy("_label").count().collect()}
        if len(seen) < 2:
            return max(seen, default=0.5)
        stages = [
            HashingTF(numFeatures=WORDS, binary=True, inputCol="_words", outputCol="_word_counts"),
            Normalizer(inputCol="_word_counts", outputCol="_word_shares"),
            HashingTF(numFeatures=TRAITS, binary=True, inputCol="_traits", outputCol="_trait_counts"),
            VectorAssembler(inputCols=["_word_shares", "_trait_counts"], outputCol="_features"),
        ]
        machine = FMClassifier(
            **{"featuresCol": "_features", "labelCol": "_label", "rawPredictionCol": "_raw", "probabilityCol": "_chances"},
            **{"predictionCol": "", "factorSize": FACTORS, "maxIter": STEPS, "stepSize": 0.05, "regParam": 1e-4, "seed": 7},
            miniBatchFraction=min(1.0, BATCH / sum(seen.values())),
        )
        featured = PipelineModel(stages).transform(described)
        return PipelineModel([*stages, machine.fit(featured)])
    finally:
        described.unpersist()


def score(docs: DataFrame, model: PipelineModel | float, metadata: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with a column quality: the likelihood of label 1, from 0 to 1.

    Every column is kept, but for one already named quality, which is
    replaced.  A null text scores as an empty one.
    """
    if isinstance(model, float):
        return docs.withColumn("quality", F.lit(model))
    scored = model.transform(_described(docs.drop("quality"), metadata))
    return scored.withColumn("quality", vector_to_array("_chances")[1]).drop(*_OWN)
