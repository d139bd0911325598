"""Models learned from the response table with Spark ML: topics of free-text
answers and a predictor of unfinished responses.

Both fit distributed estimators (k-means, logistic regression) on
features built per response with built-in transformers; nothing is
collected to the driver except the fitted model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.sources.shared import new_state_dir

PLACEHOLDERS = ["n/a", "na", "none", "nan", "-"]


def _written(rows: DataFrame, name: str) -> DataFrame:
    """The rows as a table: a fit and its use read their input several times."""
    path = new_state_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _few_parts(rows: DataFrame) -> DataFrame:
    """Rows to learn from, in a partition for each core: every step of a fit
    sends a vector as wide as the model from each partition."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def text_answers(responses: DataFrame) -> DataFrame:
    """Free-text answers: non-blank ``txt_answer`` of columns whose qid ends
    with TEXT."""
    trimmed = F.regexp_replace("txt_answer", r"(?U)^\s+|\s+\z", "")
    return responses.filter(F.col("qid").endswith("TEXT") & F.col("txt_answer").isNotNull() & (trimmed != "")).select(
        "survey_id", "q_recode", "response_id", "txt_answer"
    )


def open_text_topics(
    responses: DataFrame, k: int = 8, features: int = 1 << 14, max_iter: int = 25, seed: int = 7, terms: int = 6
) -> DataFrame:
    """Label every free-text answer with a topic, one of ``k`` groups of answers
    with similar words: ``survey_id, q_recode, response_id, txt_answer, topic,
    topic_terms``.  Topics are shared across surveys, so surveys can be compared
    on them.  Every word counts, by its hash, but stop words only in answers of
    nothing else; answers without a letter, and placeholders such as N/A, have
    a NULL topic.  topic_terms are the words that are most a topic's own."""
    trimmed = F.lower(F.regexp_replace("txt_answer", r"(?U)^\s+|\s+\z", ""))
    answers = text_answers(responses)
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="txt_answer", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+"),
            StopWordsRemover(inputCol="tokens", outputCol="kept"),
        ]
    )
    blank = trimmed.isin(*PLACEHOLDERS) | ~trimmed.rlike(r"\p{L}")
    words = F.when(blank, F.array().cast("array<string>")).when(F.size("kept") > 0, F.col("kept")).otherwise(F.col("tokens"))
    answers = pipeline.fit(answers).transform(answers).withColumn("words", words).drop("tokens", "kept")
    answers = _written(answers, "text-answers")
    answers = HashingTF(inputCol="words", outputCol="features", numFeatures=features, binary=True).transform(answers)
    worded = answers.filter(F.size("words") > 0)
    if worded.isEmpty():
        nothing = [F.lit(None).cast("int").alias("topic"), F.lit(None).cast("array<string>").alias("topic_terms")]
        return answers.select("survey_id", "q_recode", "response_id", "txt_answer", *nothing)
    groups = KMeans(k=k, maxIter=max_iter, distanceMeasure="cosine", seed=seed, predictionCol="topic").fit(_few_parts(worded))
    columns = ["survey_id", "q_recode", "response_id", "txt_answer", "words"]
    labelled = groups.transform(worded).select(*columns, "topic").unionByName(
        answers.filter(F.size("words") == 0).select(*columns, F.lit(None).cast("int").alias("topic"))
    )
    counts = labelled.select("topic", F.explode("words").alias("word")).groupBy("topic", "word").count()
    share = F.col("count") * F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    place = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("share"), "word"))
    top = counts.withColumn("share", share).withColumn("place", place).filter(F.col("place") <= terms)
    named = top.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("t"))
    # one row for each of the k topics
    return labelled.join(F.broadcast(named), "topic", "left").select(
        "survey_id",
        "q_recode",
        "response_id",
        "txt_answer",
        "topic",
        F.transform("t", lambda e: e["word"]).alias("topic_terms"),
    )


def topic_share_by_survey(topics: DataFrame) -> DataFrame:
    """Answers per survey and text column, and the share of each topic in them.

    topics: see ``open_text_topics``.  A topic goes by its terms; answers
    without one count under the name ''."""
    column = ["survey_id", "q_recode"]
    name = F.coalesce(F.array_join("topic_terms", " "), F.lit(""))
    counts = topics.groupBy(*column, name.alias("name")).agg(F.count("*").alias("n"))
    found = counts.groupBy(*column).agg(F.sum("n").alias("answers"), F.collect_list(F.struct("name", "n")).alias("found"))
    shares = F.transform("found", lambda t: F.struct(t["name"], t["n"] / F.col("answers")))
    return found.select(*column, "answers", F.map_from_entries(shares).alias("topic_shares"))


def early_questions(columns: DataFrame, share: float = 0.5) -> DataFrame:
    """``survey_id, q_recode`` of the first ``share`` of each survey's question
    columns, never the last one.  columns: survey_id, q_recode, qid, col_no, for
    the survey's latest export."""
    first = columns.filter(F.col("qid").contains("QID")).groupBy("survey_id", "q_recode").agg(F.min("col_no").alias("at"))
    in_order = Window.partitionBy("survey_id").orderBy("at", "q_recode")
    placed = first.withColumns({"place": F.percent_rank().over(in_order), "next": F.lead("at").over(in_order)})
    return placed.filter((F.col("place") < share) & F.col("next").isNotNull()).select("survey_id", "q_recode")


def _answer_token() -> Column:
    return F.concat_ws("=", F.col("survey_id"), F.col("q_recode"), F.sha2("txt_answer", 256))


def _with_early(rows: DataFrame, early: DataFrame) -> DataFrame:
    """Rows with ``early``: whether the question is.  Early questions are few beside the answers."""
    known = F.broadcast(early.select("survey_id", "q_recode").distinct().withColumn("early", F.lit(True)))
    return rows.join(known, ["survey_id", "q_recode"], "left").withColumn("early", F.coalesce("early", F.lit(False)))


def response_features(responses: DataFrame, early: DataFrame) -> DataFrame:
    """One row per response: whether it finished and the tokens
    ``<column>=<answer>`` of the early questions it answered (per survey)."""
    rows = _with_early(responses.filter(F.col("response_id").isNotNull()), early)
    told = F.col("early") & F.col("qid").contains("QID") & F.col("txt_answer").isNotNull()
    each = rows.groupBy("survey_id", "response_id").agg(
        F.max(F.when(F.col("q_recode") == "Finished", F.col("txt_answer") == "True")).alias("finished"),
        F.collect_set(F.when(told, _answer_token())).alias("tokens"),
        F.size(F.collect_set(F.when(told, F.col("q_recode")))).cast("bigint").alias("answered"),
    )
    return each.filter(F.col("finished").isNotNull())


def _with_features(rows: DataFrame) -> DataFrame:
    """Rows with ``features``, the hashed ``tokens``, in their place."""
    return HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18).transform(rows).drop("tokens")


def _fit_completion(
    responses: DataFrame, early: DataFrame, test_share: float = 0.2, seed: int = 11
) -> tuple[LogisticRegressionModel | None, DataFrame]:
    """Model of unfinished responses, and all responses with their features and split.

    Without responses to learn from there is no model."""
    feats = _with_features(response_features(responses, early).drop("answered"))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "survey_id", "response_id"), F.lit(1000))
    data = feats.withColumn("split", F.when(bucket < int(test_share * 1000), "test").otherwise("train")).withColumn(
        "label", (~F.col("finished")).cast("double")
    )
    data = _written(data, "response-features")
    learner = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    train = data.filter(F.col("split") == "train")
    return None if train.isEmpty() else learner.fit(_few_parts(train)), data


def completion_predictor(responses: DataFrame, early: DataFrame, test_share: float = 0.2, seed: int = 11) -> DataFrame:
    """Probability that each response is not finished, from the answers it
    gave to early questions (see ``early_questions``), by logistic regression on hashed answer tokens.  Responses are
    split by a hash of their ids into train and test; the test rows give
    held-out accuracy.  Returns ``survey_id, response_id, finished, split,
    p_unfinished``."""
    model, data = _fit_completion(responses, early, test_share, seed)
    scored = model.transform(data) if model else data
    chance = vector_to_array(F.col("probability"))[1] if model else F.lit(None).cast("double")
    return scored.select("survey_id", "response_id", "finished", "split", chance.alias("p_unfinished"))


def completion_drivers(responses: DataFrame, early: DataFrame, questions: DataFrame) -> DataFrame:
    """Every answer with its weight in the model of unfinished responses.

    questions: survey_id, q_recode, question (the column's text).  An answer
    above 0 makes quitting likelier.  Answers to questions that are not early
    have neither weight nor rank; rank 1 is a survey's largest weight."""
    answer = ["survey_id", "q_recode", "txt_answer"]
    told = F.col("qid").contains("QID") & F.col("txt_answer").isNotNull()
    each = responses.filter(F.col("response_id").isNotNull()).groupBy("survey_id", "response_id").agg(
        F.coalesce(F.max(F.when(F.col("q_recode") == "Finished", F.col("txt_answer"))) == "True", F.lit(False)).alias("finished"),
        F.collect_set(F.when(told, F.struct("q_recode", "txt_answer"))).alias("given"),
    )
    counts = each.select("survey_id", "finished", F.explode("given").alias("e")).groupBy(
        "survey_id", "e.q_recode", "e.txt_answer"
    ).agg(F.count("*").alias("responses"), F.count_if(~F.col("finished")).alias("unfinished"))
    counts = _with_early(_written(counts, "answer-counts"), early)
    model, _ = _fit_completion(responses, early)
    if model:
        # the model's margin for an answer alone is its weight and the intercept
        margin = vector_to_array(F.col("rawPrediction"))[1] - model.intercept
        alone = model.transform(_with_features(counts.filter("early").withColumn("tokens", F.array(_answer_token()))))
        weights = alone.select(*answer, "responses", "unfinished", margin.alias("weight"))
        others = counts.filter("not early")
    else:
        weights, others = None, counts
    others = others.select(
        *answer, "responses", "unfinished", F.lit(None).cast("double").alias("weight"), F.lit(None).cast("int").alias("driver_rank")
    )
    rows = others if weights is None else others.unionByName(_ranked(weights))
    return rows.join(F.broadcast(questions), ["survey_id", "q_recode"], "left").select(
        *answer, "question", "responses", "unfinished", "weight", "driver_rank"
    )


def _ranked(weights: DataFrame) -> DataFrame:
    """Answers with ``driver_rank``, from 1 for the survey's largest weight."""
    # ranked within steps of weight, so that no task sorts all answers of a survey
    weights = weights.withColumn("step", F.floor(F.col("weight") * 1000))
    steps = weights.groupBy("survey_id", "step").agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.partitionBy("survey_id").orderBy(F.desc("step"))) - F.col("n")
    steps = steps.select("survey_id", "step", above.alias("above"))
    place = F.row_number().over(Window.partitionBy("survey_id", "step").orderBy(F.desc("weight")))
    ranked = weights.withColumn("place", place).join(steps, ["survey_id", "step"])
    rank = (F.col("above") + F.col("place")).cast("int").alias("driver_rank")
    return ranked.select("survey_id", "q_recode", "txt_answer", "responses", "unfinished", "weight", rank)


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the predictor on its test rows."""
    test = scored.filter(F.col("split") == "test").select(
        (~F.col("finished")).cast("double").alias("label"), F.col("p_unfinished").alias("raw")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label").evaluate(test)
