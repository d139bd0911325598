"""Survey questions that repeat a question of the library."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyframe.functions.html import with_clean_text
from surveyframe.operators.questions import choices, flatten_paths, question_attributes


def compared_text(text: Column) -> Column:
    """Lower-cased text with single blanks between words and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def worded_questions(definitions: DataFrame) -> DataFrame:
    """``survey_id, qid, question_type, wording, choice_set`` of each question with a text.

    choice_set is a digest of the distinct choice labels, whatever their order and
    keys; questions without choices share one."""
    asked = question_attributes(definitions).select(
        "survey_id", "qid", F.lit(True).alias("asked"), "question_type", F.col("question_text_unsafe").alias("html")
    )
    offered = choices(flatten_paths(definitions)).select(
        "survey_id", "qid", F.lit(False).alias("asked"), F.lit(None).alias("question_type"), F.col("display").alias("html")
    )
    texts = with_clean_text(asked.unionByName(offered), "html", "text").withColumn("text", compared_text(F.col("text")))
    labels = F.array_sort(F.collect_set(F.when(~F.col("asked"), F.col("text"))))
    questions = texts.groupBy("survey_id", "qid").agg(
        F.max("question_type").alias("question_type"),
        F.max(F.when(F.col("asked"), F.col("text"))).alias("wording"),
        F.sha2(F.to_json(labels), 256).alias("choice_set"),
    )
    return questions.filter("wording != ''")


def library_question_matches(definitions: DataFrame, library: DataFrame) -> DataFrame:
    """Pairs of a survey question and a library question of one type and wording:
    ``survey_id, qid, library_survey_id, library_qid, same_choices``.

    Markup, case and spacing don't matter, punctuation and accents do.  A question
    may match several.  same_choices: both offer the same labels, or none."""
    own, other = worded_questions(definitions).alias("own"), worded_questions(library).alias("other")
    same = (F.col("own.wording") == F.col("other.wording")) & F.col("own.question_type").eqNullSafe(
        F.col("other.question_type")
    )
    return own.join(other, same).select(
        "own.survey_id",
        "own.qid",
        F.col("other.survey_id").alias("library_survey_id"),
        F.col("other.qid").alias("library_qid"),
        (F.col("own.choice_set") == F.col("other.choice_set")).alias("same_choices"),
    )
