"""Definition fetch bookkeeping: quarantine of unusable fetches, changes
between consecutive fetches of a survey, and keeping a codebook table
current as new fetches land."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.operators.layout import CODEBOOK_COLUMNS, survey_codebook
from surveyframe.sources.pages import definition_state, distinct_fetches, latest_usable_definitions, parsed_json

# question attributes whose change (as JSON values) marks a question changed
COMPARED_ATTRIBUTES = ["QuestionText_Unsafe", "QuestionType", "Selector", "Choices"]


def definition_quarantine(definitions: DataFrame) -> DataFrame:
    """Distinct fetches whose doc is unusable: 'null', 'invalid_json' or
    'no_result'."""
    state = definition_state(F.col("doc"))
    return (
        distinct_fetches(definitions)
        .select("survey_id", "fetched_at", state.alias("reason"))
        .filter(F.col("reason") != "ok")
    )


def _signature(q: Column) -> Column:
    """The compared attributes of a question as canonical JSON: VARIANT
    objects keep their keys sorted, so key order and spacing drop out."""
    return F.to_json(
        F.struct(*[F.to_json(F.try_variant_get(q, f"$.{a}", "variant")).alias(a) for a in COMPARED_ATTRIBUTES])
    )


def codebook_changes(definitions: DataFrame) -> DataFrame:
    """Questions added, removed or changed between each usable fetch of a
    survey and the previous usable one."""
    usable = distinct_fetches(definitions).filter(definition_state(F.col("doc")) == "ok")
    fetches = usable.select("survey_id", "fetched_at").withColumn(
        "previous_at",
        F.lag("fetched_at").over(Window.partitionBy("survey_id").orderBy("fetched_at")),
    )
    qs = F.try_variant_get(parsed_json(F.col("doc")), "$.result.Questions", "map<string,variant>")
    questions = usable.select(
        "survey_id", "fetched_at", F.explode(qs).alias("qid", "q")
    ).select("survey_id", "fetched_at", "qid", _signature(F.col("q")).alias("sig"))
    pairs = fetches.filter(F.col("previous_at").isNotNull())
    newer = pairs.join(questions, ["survey_id", "fetched_at"]).select(
        "survey_id", "fetched_at", "previous_at", "qid", F.col("sig").alias("new_sig")
    )
    older = pairs.join(
        questions.withColumnRenamed("fetched_at", "previous_at"), ["survey_id", "previous_at"]
    ).select("survey_id", "fetched_at", "previous_at", "qid", F.col("sig").alias("old_sig"))
    both = newer.join(older, ["survey_id", "fetched_at", "previous_at", "qid"], "full_outer")
    change = (
        F.when(F.col("old_sig").isNull(), F.lit("added"))
        .when(F.col("new_sig").isNull(), F.lit("removed"))
        .when(F.col("old_sig") != F.col("new_sig"), F.lit("changed"))
    )
    return both.select("survey_id", "fetched_at", "previous_at", "qid", change.alias("change")).filter(
        F.col("change").isNotNull()
    )


def codebook_refresh(current: DataFrame | None, definitions: DataFrame) -> DataFrame:
    """New codebook rows of the surveys that a batch of definition fetches changes.

    ``current`` holds the codebook columns plus ``fetched_at`` (the fetch
    each survey's rows came from), or is None for an empty table.  Surveys
    whose latest usable fetch in the batch is newer than the one in the
    table are rebuilt; the others have no rows here."""
    latest = latest_usable_definitions(definitions)
    if current is not None:
        have = current.groupBy("survey_id").agg(F.max("fetched_at").alias("have_at"))
        latest = latest.join(have, "survey_id", "left").filter(
            F.col("have_at").isNull() | (F.col("fetched_at") > F.col("have_at"))
        ).drop("have_at")
    rebuilt = survey_codebook(latest).join(latest.select("survey_id", "fetched_at"), "survey_id")
    return rebuilt.select(*CODEBOOK_COLUMNS, "fetched_at")


# Reference SQL (DuckDB, landed tables as views) for definition bookkeeping.

DEFINITION_QUARANTINE_SQL = """
SELECT DISTINCT survey_id, fetched_at,
       CASE WHEN doc IS NULL THEN 'null' WHEN NOT json_valid(doc) THEN 'invalid_json' ELSE 'no_result' END AS reason
FROM survey_definitions
WHERE doc IS NULL OR NOT json_valid(doc) OR coalesce(json_type(doc, '$.result'), '') <> 'OBJECT'
"""

READ_DEFINITIONS_SQL = """
WITH d AS (SELECT DISTINCT survey_id, fetched_at, doc FROM survey_definitions),
r AS (SELECT *, coalesce(json_valid(doc) AND json_type(doc, '$.result') = 'OBJECT', false) AS readable FROM d)
SELECT survey_id, fetched_at, readable,
       CASE WHEN readable THEN json_extract_string(doc, '$.result.SurveyName') END AS survey_name,
       CASE WHEN readable THEN (CASE WHEN json_type(doc, '$.result.Questions') = 'OBJECT'
            THEN len(json_keys(doc, '$.result.Questions')) ELSE 0 END)::INT END AS n_questions,
       CASE WHEN readable THEN (CASE WHEN json_type(doc, '$.result.Blocks') = 'OBJECT'
            THEN len(json_keys(doc, '$.result.Blocks')) ELSE 0 END)::INT END AS n_blocks,
       CASE WHEN readable THEN (CASE WHEN json_type(doc, '$.result.SurveyFlow.Flow') = 'ARRAY'
            THEN json_array_length(doc, '$.result.SurveyFlow.Flow') ELSE 0 END)::INT END AS n_flow_nodes
FROM r
"""
