"""Model jobs: held-out accuracy of the completion predictor and topic
labels on every free-text answer."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from surveyframe.operators import models as ML
from surveyframe.plans import jobs


def test_completion_predictor_beats_chance_on_held_out(spark, small):
    scored = jobs.completion_predictor(spark, small)
    assert scored.filter(F.col("split") == "test").count() > 0
    assert ML.held_out_auc(scored) > 0.6


def test_features_are_made_once(spark, tiny):
    """Scores come from the features that the model learned from, not from the answers again."""
    read = jobs.completion_predictor(spark, tiny).inputFiles()
    assert read and all("/response-features-" in path for path in read)


def test_every_text_answer_gets_a_topic(spark, small):
    responses = jobs.survey_responses(spark, small)
    answers = ML.text_answers(responses)
    topics = ML.open_text_topics(responses, k=4, max_iter=10)
    assert topics.count() == answers.count()
    assert topics.filter((F.col("topic") < 0) | (F.col("topic") >= 4)).count() == 0
    without = {r.txt_answer.strip().lower() for r in topics.filter("topic is null").collect()}
    assert all(t in ML.PLACEHOLDERS or not re.search(r"[^\W\d_]", t) for t in without)
    same_words = F.array_sort(F.array_distinct(F.split(F.lower("txt_answer"), r"[^\p{L}\p{N}]+")))
    assert topics.groupBy(same_words).agg(F.count_distinct("topic").alias("n")).filter("n > 1").count() == 0
    shares = ML.topic_share_by_survey(topics).collect()
    assert sum(r.answers for r in shares) == answers.count()
    assert all(abs(sum(r.topic_shares.values()) - 1) < 1e-9 for r in shares)
    assert len({name for r in shares for name in r.topic_shares} - {""}) > 1


def test_text_answers_are_split_once(spark, tiny):
    """Labelled answers come with the words that the topics were learned from."""
    read = jobs.open_text_topics(spark, tiny).inputFiles()
    assert read and all("/text-answers-" in path for path in read)


def test_drivers_hold_every_answer_with_ranked_weights(spark, tiny):
    drivers = jobs.completion_drivers(spark, tiny).toPandas()
    given = jobs.survey_responses(spark, tiny).toPandas()
    given = given[given["qid"].str.contains("QID") & given["txt_answer"].notna() & given["response_id"].notna()]
    counts = given.groupby(["survey_id", "q_recode", "txt_answer"])["response_id"].nunique()
    assert drivers.set_index(["survey_id", "q_recode", "txt_answer"])["responses"].sort_index().equals(counts.sort_index())
    assert drivers["question"].notna().any() and (drivers["unfinished"] <= drivers["responses"]).all()
    ranked = drivers.dropna(subset=["weight"])
    assert ranked["weight"].nunique() > 1 and drivers["driver_rank"].notna().sum() == len(ranked)
    for _, survey in ranked.groupby("survey_id"):
        survey = survey.sort_values("driver_rank")
        assert survey["driver_rank"].tolist() == list(range(1, len(survey) + 1))
        assert survey["weight"].is_monotonic_decreasing


def test_models_without_input(spark, tiny):
    responses = jobs.survey_responses(spark, tiny)
    placeholders = responses.withColumn("txt_answer", F.when(F.col("txt_answer").isNotNull(), "N/A"))
    assert {(r.topic, r.topic_terms) for r in ML.open_text_topics(placeholders).collect()} == {(None, None)}
    assert ML.topic_share_by_survey(ML.open_text_topics(responses.limit(0))).count() == 0
    early = responses.select("survey_id", "q_recode").distinct()
    unknown = responses.filter("q_recode != 'Finished'")
    assert ML.completion_predictor(unknown, early).count() == 0
    questions = early.withColumn("question", F.lit("?"))
    assert ML.completion_drivers(unknown, early, questions).filter("weight is not null").count() == 0


def test_early_questions_are_those_of_the_latest_export(spark):
    rows = [("s", i, f"Q{i}", f"QID{i}") for i in range(1, 4)]
    columns = spark.createDataFrame(rows, "survey_id string, col_no int, q_recode string, qid string")
    assert [r.q_recode for r in ML.early_questions(columns).orderBy("q_recode").collect()] == ["Q1"]
