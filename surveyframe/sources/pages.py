"""Scans of landed JSON payloads: pages of the survey list and survey
definitions.  Bodies are parsed on executors with fixed schemas; nothing is
inferred from the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ownerId", T.StringType()),
        T.StructField("creationDate", T.StringType()),
        T.StructField("lastModified", T.StringType()),
        T.StructField("isActive", T.BooleanType()),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField(
            "result",
            T.StructType(
                [
                    T.StructField("elements", T.ArrayType(ELEMENT_SCHEMA)),
                    T.StructField("nextPage", T.StringType()),
                ]
            ),
        ),
        T.StructField("meta", T.StructType([T.StructField("httpStatus", T.StringType())])),
    ]
)


def parsed_json(text: Column) -> Column:
    """The text as a VARIANT, NULL when it is not valid JSON.

    An object may repeat a key; the last value counts.  Spark takes that from the
    session, and reads it anew when it copies a plan, so it stays set there."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)


def has_result_object(variant: Column) -> Column:
    """True when the parsed payload holds a ``result`` object."""
    return F.coalesce(
        F.try_variant_get(variant, "$.result", "map<string,variant>").isNotNull(), F.lit(False)
    )


def read_catalog_pages(pages: DataFrame) -> DataFrame:
    """One parsed row per fetched page of the survey list.

    ``readable``: the body is valid JSON holding a ``result`` object.
    ``next_page``, ``n_elements`` and ``http_status`` are NULL when the page
    is not readable; ``n_elements`` is also NULL when ``elements`` is not an
    array.  The parsed page itself is kept as ``page`` for later stages.
    """
    v = parsed_json(F.col("body"))
    readable = has_result_object(v)
    return pages.select(
        "page_id",
        "brand_id",
        "page_url",
        "fetched_at",
        readable.alias("readable"),
        F.try_variant_get(v, "$.meta.httpStatus", "string").alias("http_status"),
        F.when(readable, F.try_variant_get(v, "$.result.nextPage", "string")).alias("next_page"),
        F.when(
            readable,
            F.size(F.try_variant_get(v, "$.result.elements", "array<variant>")),
        )
        .cast("int")
        .alias("n_elements"),
    )


def catalog_elements(pages: DataFrame) -> DataFrame:
    """``(page_id, fetched_at, element_pos, element)`` for every element of
    every readable page whose ``result.elements`` is an array."""
    v = parsed_json(F.col("body"))
    parsed = F.from_json(F.col("body"), PAGE_SCHEMA)
    return (
        pages.select("page_id", "fetched_at", has_result_object(v).alias("ok"), parsed.alias("p"))
        .filter("ok")
        .select(
            "page_id",
            "fetched_at",
            F.posexplode(F.col("p.result.elements")).alias("element_pos", "element"),
        )
    )


# ---------------------------------------------------------------- definitions

DEFINITION_SCHEMA = "struct<result: struct<SurveyName: string, Questions: map<string,string>, Blocks: map<string,string>, SurveyFlow: struct<Flow: array<string>>>>"


def distinct_fetches(definitions: DataFrame) -> DataFrame:
    """Definition fetches with rows landed twice counted once."""
    return definitions.dropDuplicates(["survey_id", "fetched_at"])


def definition_state(doc: Column) -> Column:
    """'null', 'invalid_json', 'no_result' or 'ok' for a definition doc."""
    v = parsed_json(doc)
    return (
        F.when(doc.isNull(), F.lit("null"))
        .when(v.isNull(), F.lit("invalid_json"))
        .when(~has_result_object(v), F.lit("no_result"))
        .otherwise(F.lit("ok"))
    )


def read_definitions(definitions: DataFrame) -> DataFrame:
    """One row per distinct ``(survey_id, fetched_at)`` with shape counts.

    ``readable``: the doc is valid JSON whose ``result`` is an object.  For
    readable rows ``survey_name`` is ``result.SurveyName`` and the counts are
    the keys of ``Questions`` and ``Blocks`` and the top-level flow nodes,
    0 when a part is absent; they are NULL for unreadable rows."""
    v = parsed_json(F.col("doc"))
    readable = has_result_object(v)

    def count(path: str, kind: str) -> Column:
        return F.when(
            readable, F.coalesce(F.size(F.try_variant_get(v, path, kind)), F.lit(0))
        ).cast("int")

    return distinct_fetches(definitions).select(
        "survey_id",
        "fetched_at",
        readable.alias("readable"),
        F.when(readable, F.try_variant_get(v, "$.result.SurveyName", "string")).alias("survey_name"),
        count("$.result.Questions", "map<string,variant>").alias("n_questions"),
        count("$.result.Blocks", "map<string,variant>").alias("n_blocks"),
        count("$.result.SurveyFlow.Flow", "array<variant>").alias("n_flow_nodes"),
    )


def usable_definitions(definitions: DataFrame) -> DataFrame:
    """Distinct fetches whose doc is valid JSON with a ``result`` object."""
    return distinct_fetches(definitions).filter(definition_state(F.col("doc")) == "ok")


def latest_usable_definitions(definitions: DataFrame) -> DataFrame:
    """Per survey, the latest usable fetch ``(survey_id, fetched_at, doc)``.

    One row per survey, chosen by ``max_by`` in a partial aggregation, so
    no survey's documents are gathered in one place."""
    usable = usable_definitions(definitions)
    return usable.groupBy("survey_id").agg(
        F.max_by(F.struct("fetched_at", "doc"), "fetched_at").alias("d")
    ).select("survey_id", "d.fetched_at", "d.doc")
