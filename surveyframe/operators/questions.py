"""Question trees of survey definitions, flattened and regrouped.

``flatten_paths`` turns the ``result.Questions`` object of each survey's
latest usable definition into one row per leaf.  Spark's JSON functions write
numbers and arrays anew (``1.50`` becomes ``1.5``), so documents are walked in
Arrow batches by a small reader that keeps their source text; each document is
read once, whatever its depth.  The question, choice, setting and answer
tables are then filters and per-key aggregations of those leaves, with
``min_by(value, leaf_no)`` as "first in document order".
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from json.decoder import scanstring

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.functions.html import with_clean_text
from surveyframe.sources.pages import latest_usable_definitions, parsed_json

_BLANKS = re.compile(r"[ \t\n\r]*")
_JSON = json.JSONDecoder(strict=False)


def json_leaves(text: str) -> Iterator[tuple[list[str], str | None]]:
    """Path and value of each leaf of a JSON object, in document order.

    Only objects are descended; an empty one gives nothing.  Strings are
    decoded, null is None, and all else is the source text."""
    path: list[str] = []
    at = text.index("{") + 1
    while True:
        at = _BLANKS.match(text, at).end()
        if text[at] == ",":
            at += 1
        elif text[at] == "}":
            if not path:
                return
            path.pop()
            at += 1
        else:
            key, at = scanstring(text, at + 1, False)
            at = _BLANKS.match(text, text.index(":", at) + 1).end()
            if text[at] == "{":
                path.append(key)
                at += 1
                continue
            value, end = _JSON.raw_decode(text, at)
            yield [*path, key], value if value is None or isinstance(value, str) else text[at:end]
            at = end


def _storable(text: str | None) -> str | None:
    """``text`` with halves of surrogate pairs, which UTF-8 lacks, as ``?``."""
    return text and text.encode("utf-8", "replace").decode()


def flatten_paths(definitions: DataFrame) -> DataFrame:
    """One row per leaf of every survey's question tree:
    ``survey_id, leaf_no, path, value``, leaves numbered in document order."""

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for survey, doc in zip(batch.column(0), batch.column(1)):
                found = [
                    ([_storable(k) for k in path[2:]], _storable(value))
                    for path, value in json_leaves(doc.as_py())
                    if path[:2] == ["result", "Questions"] and len(path) > 2
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([survey.as_py()] * len(found), pa.string()),
                        pa.array(range(len(found)), pa.int32()),
                        pa.array([path for path, _ in found], pa.list_(pa.string())),
                        pa.array([value for _, value in found], pa.string()),
                    ],
                    ["survey_id", "leaf_no", "path", "value"],
                )

    latest = latest_usable_definitions(definitions).select("survey_id", "doc")
    return latest.mapInArrow(leaves, "survey_id string, leaf_no int, path array<string>, value string")


# ---------------------------------------------------------------- questions


def question_variants(definitions: DataFrame) -> DataFrame:
    """``survey_id, qid, q``: each question of the latest usable definition
    as a VARIANT, one row per key of ``result.Questions``."""
    latest = latest_usable_definitions(definitions)
    qs = F.try_variant_get(parsed_json(F.col("doc")), "$.result.Questions", "map<string,variant>")
    return latest.select("survey_id", F.explode(qs).alias("qid", "q"))


def _string_field(v: Column, name: str) -> Column:
    f = F.try_variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))


def question_attributes(definitions: DataFrame) -> DataFrame:
    """One row per question: type, selector, sub-selector, export tag and
    raw HTML text, each NULL unless a string."""
    q = F.col("q")
    return question_variants(definitions).select(
        "survey_id",
        "qid",
        _string_field(q, "QuestionType").alias("question_type"),
        _string_field(q, "Selector").alias("selector"),
        _string_field(q, "SubSelector").alias("sub_selector"),
        _string_field(q, "DataExportTag").alias("data_export_tag"),
        _string_field(q, "QuestionText_Unsafe").alias("question_text_unsafe"),
    )


def _rest(path: Column) -> Column:
    """Path elements after the question id."""
    return F.slice(path, 2, F.greatest(F.size(path) - 1, F.lit(1)))


def _no_excluded_segment(path: Column) -> Column:
    after = _rest(path)
    return ~F.exists(after, lambda p: p.isin("Choices", "Answers", "Language"))


def _is_setting(digits_last: bool) -> Column:
    path = F.col("path")
    last = F.element_at(path, -1)
    last_digits = F.regexp_replace(last, "-", "").rlike(r"^[0-9]+\z")
    return (
        (F.size(path) >= 3)
        & _no_excluded_segment(path)
        & (F.get(path, 1) != "Labels")
        & (last_digits if digits_last else ~last_digits)
    )


def _setting_name() -> Column:
    """A question setting's path as a dotted name, without the group key
    after ``AdditionalQuestions``."""
    rest = _rest(F.col("path"))
    named = F.filter(
        F.transform(rest, lambda p, i: F.struct(p.alias("p"), i.alias("i"))),
        lambda e: ~((e["i"] > 0) & (F.get(rest, e["i"] - 1) == "AdditionalQuestions")),
    )
    return F.array_join(F.transform(named, lambda e: e["p"]), ".")


def question_settings(leaves: DataFrame) -> DataFrame:
    """Nested question settings by dotted name, e.g.
    ``Validation.Settings.ForceResponse``; the group key after
    ``AdditionalQuestions`` is left out.  First value in document order."""
    rows = leaves.filter(_is_setting(digits_last=False))
    return (
        rows.select("survey_id", F.get(F.col("path"), 0).alias("qid"), _setting_name().alias("setting"), "leaf_no", "value")
        .groupBy("survey_id", "qid", "setting")
        .agg(F.min_by("value", "leaf_no").alias("value"))
    )


def choice_settings(leaves: DataFrame) -> DataFrame:
    """Per-choice question settings such as ``VariableNaming.1``, keyed by
    ``cqid``; first value in document order."""
    rows = leaves.filter(_is_setting(digits_last=True))
    path = F.col("path")
    last = F.element_at(path, -1)
    qid = F.get(path, 0)
    setting = F.array_join(F.slice(path, 2, F.size(path) - 2), ".")
    cqid = F.when(last.rlike(r"^[0-9]+\z"), F.concat(qid, F.lit("-"), last)).otherwise(qid)
    return (
        rows.select("survey_id", cqid.alias("cqid"), setting.alias("setting"), qid.alias("qid"), "leaf_no", "value")
        .groupBy("survey_id", "cqid", "setting")
        .agg(F.min_by("qid", "leaf_no").alias("qid"), F.min_by("value", "leaf_no").alias("value"))
        .select("survey_id", "cqid", "setting", "qid", "value")
    )


def question_sheet(definitions: DataFrame) -> DataFrame:
    """All that a definition says about a question, apart from its choices:
    ``survey_id, qid, attributes, settings, labels``.

    attributes are its direct values, settings its nested ones by dotted name,
    both without NULLs; labels maps the keys of a scale's labels to their text,
    NULL where it has none.  Every question has a row, and maps may be empty."""
    attribute = (F.size("path") == 2) & (F.get(F.col("path"), 1) != "Labels")
    named = flatten_paths(definitions).filter(attribute | _is_setting(digits_last=False)).select(
        "survey_id",
        F.get(F.col("path"), 0).alias("qid"),
        attribute.alias("direct"),
        F.when(attribute, F.get(F.col("path"), 1)).otherwise(_setting_name()).alias("name"),
        "leaf_no",
        "value",
    )
    named = named.groupBy("survey_id", "qid", "direct", "name").agg(F.min_by("value", "leaf_no").alias("value"))

    def entries(condition: Column) -> Column:
        return F.map_from_entries(F.collect_list(F.when(condition, F.struct("name", "value"))))

    maps = named.filter("value is not null").groupBy("survey_id", "qid").agg(
        entries(F.col("direct")).alias("attributes"), entries(~F.col("direct")).alias("settings")
    )
    labels = F.transform_values(
        F.try_variant_get(F.col("q"), "$.Labels", "map<string,variant>"), lambda _, v: _string_field(v, "Display")
    )
    none = F.create_map().cast("map<string,string>")
    questions = question_variants(definitions).select("survey_id", "qid", F.coalesce(labels, none).alias("labels"))
    return questions.join(maps, ["survey_id", "qid"], "left").select(
        "survey_id",
        "qid",
        F.coalesce("attributes", none).alias("attributes"),
        F.coalesce("settings", none).alias("settings"),
        "labels",
    )


def _grouped(leaves: DataFrame, kind: str) -> DataFrame:
    """Leaves under ``<kind>.<k>.rest`` or
    ``AdditionalQuestions.<g>.<kind>.<k>.rest`` (not under Language):
    adds ``key`` (``k`` or ``#g-k``) and ``rest`` (path below the key)."""
    p = F.col("path")
    direct = (F.size(p) >= 4) & (F.get(p, 1) == kind)
    grouped = (F.size(p) >= 6) & (F.get(p, 1) == "AdditionalQuestions") & (F.get(p, 3) == kind)
    key = F.when(direct, F.get(p, 2)).otherwise(F.concat(F.lit("#"), F.get(p, 2), F.lit("-"), F.get(p, 4)))
    rest = F.when(direct, F.slice(p, 4, F.size(p))).otherwise(F.slice(p, 6, F.size(p)))
    return leaves.filter(direct | grouped).select(
        "survey_id", F.get(p, 0).alias("qid"), key.alias("key"), rest.alias("rest"), "leaf_no", "value"
    )


def choices(leaves: DataFrame) -> DataFrame:
    """One row per answer choice, side-by-side sub-question choices
    included: label and image, first value in document order, raw HTML."""
    rows = _grouped(leaves, "Choices")
    rest = F.array_join(F.col("rest"), ".")
    cqid = F.when(F.col("key").startswith("#"), F.concat("qid", "key")).otherwise(F.concat("qid", F.lit("-"), "key"))

    def pick(name: str) -> Column:
        return F.min_by(F.when(rest == name, F.col("value")), F.when(rest == name, F.col("leaf_no")))

    return (
        rows.withColumn("cqid", cqid)
        .groupBy("survey_id", "cqid")
        .agg(
            F.min_by("qid", "leaf_no").alias("qid"),
            F.min_by("key", "leaf_no").alias("choice_key"),
            pick("Display").alias("display"),
            pick("Image.Display").alias("image_display"),
            pick("Image.ImageLocation").alias("image_location"),
        )
        .select("survey_id", "cqid", "qid", "choice_key", "display", "image_display", "image_location")
    )


def answer_scale(leaves: DataFrame) -> DataFrame:
    """Answer scale leaves of matrix and side-by-side questions with a
    running count per question in document order (it counts leaves)."""
    rows = _grouped(leaves, "Answers")
    order = Window.partitionBy("survey_id", "qid").orderBy("leaf_no")
    return rows.select(
        "survey_id",
        "qid",
        F.row_number().over(order).cast("int").alias("answer_sort"),
        F.col("key").alias("answer_key"),
        F.array_join("rest", ".").alias("setting"),
        "value",
    )


def _entry_text(v: Column) -> Column:
    """A JSON scalar as text; whole numbers without a decimal part."""
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    number = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    whole = F.try_variant_get(v, "$", "decimal(38,0)")
    exact = F.try_variant_get(v, "$", "decimal(38,18)")
    return (
        F.when(kind == "STRING", as_text)
        .when(number & (whole.cast("decimal(38,18)") == exact), whole.cast("string"))
        .otherwise(F.to_json(v))
    )


def choice_order(definitions: DataFrame) -> DataFrame:
    """Each question's display order of choices: one row per non-null entry
    of its top-level ``ChoiceOrder`` array, with its 0-based position."""
    order = F.try_variant_get(F.col("q"), "$.ChoiceOrder", "array<variant>")
    rows = question_variants(definitions).select(
        "survey_id", "qid", F.posexplode(order).alias("choice_order", "entry")
    ).filter(~F.is_variant_null(F.col("entry")) & F.col("entry").isNotNull())
    key = _entry_text(F.col("entry"))
    return rows.select(
        "survey_id",
        "qid",
        F.col("choice_order").cast("int").alias("choice_order"),
        key.alias("choice_key"),
        F.concat("qid", F.lit("-"), key).alias("cqid"),
    )


def recode_map(leaves: DataFrame) -> DataFrame:
    """Each choice's recode value from the question's ``RecodeValues``, as written.

    leaves: see ``flatten_paths``."""
    found = leaves.filter((F.size("path") == 3) & (F.get("path", F.lit(1)) == "RecodeValues"))
    rows = found.select("survey_id", F.col("path")[0].alias("qid"), F.col("path")[2].alias("choice_key"), "value")
    return rows.withColumnRenamed("value", "recode_value").select(
        "survey_id",
        "qid",
        "choice_key",
        "recode_value",
        F.concat("qid", F.lit("-"), "choice_key").alias("cqid"),
        F.concat("qid", F.lit("-"), "recode_value").alias("recoded_cqid"),
        F.coalesce(F.col("recode_value") != F.col("choice_key"), F.lit(True)).alias("differs"),
    )


def question_text_clean(definitions: DataFrame, leaves: DataFrame) -> DataFrame:
    """Plain text of each question's HTML text and each choice's label."""
    q = question_attributes(definitions).select(
        "survey_id", F.col("qid").alias("cqid"), F.lit("question").alias("source"),
        F.col("question_text_unsafe").alias("html"),
    )
    c = choices(leaves).select(
        "survey_id", "cqid", F.lit("choice").alias("source"), F.col("display").alias("html")
    )
    return with_clean_text(q.unionByName(c), "html", "clean_text").select(
        "survey_id", "cqid", "source", "clean_text"
    )


def question_type_mix(attributes: DataFrame) -> DataFrame:
    """Questions and surveys per (question_type, selector)."""
    return attributes.groupBy("question_type", "selector").agg(
        F.count(F.lit(1)).alias("n_questions"), F.count_distinct("survey_id").alias("n_surveys")
    )


# Reference SQL (DuckDB, landed tables as views) for the question table.

LATEST_USABLE_DEFINITIONS_SQL = """
SELECT survey_id, fetched_at, doc FROM (
  SELECT DISTINCT survey_id, fetched_at, doc FROM survey_definitions
  WHERE json_valid(doc) AND json_type(doc, '$.result') = 'OBJECT')
QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY fetched_at DESC) = 1
"""

QUESTION_ATTRIBUTES_SQL = """
WITH l AS (""" + LATEST_USABLE_DEFINITIONS_SQL + """),
v AS (
  SELECT l.survey_id, j.key AS qid, j.value AS o
  FROM l, json_each(json_extract(l.doc, '$.result.Questions')) AS j
  WHERE json_type(l.doc, '$.result.Questions') = 'OBJECT')
SELECT survey_id, qid,
       CASE WHEN json_type(o, '$.QuestionType') = 'VARCHAR' THEN json_extract_string(o, '$.QuestionType') END AS question_type,
       CASE WHEN json_type(o, '$.Selector') = 'VARCHAR' THEN json_extract_string(o, '$.Selector') END AS selector,
       CASE WHEN json_type(o, '$.SubSelector') = 'VARCHAR' THEN json_extract_string(o, '$.SubSelector') END AS sub_selector,
       CASE WHEN json_type(o, '$.DataExportTag') = 'VARCHAR' THEN json_extract_string(o, '$.DataExportTag') END AS data_export_tag,
       CASE WHEN json_type(o, '$.QuestionText_Unsafe') = 'VARCHAR' THEN json_extract_string(o, '$.QuestionText_Unsafe') END AS question_text_unsafe
FROM v
"""

QUESTION_TYPE_MIX_SQL = """
WITH a AS (""" + QUESTION_ATTRIBUTES_SQL + """)
SELECT question_type, selector, count(*)::BIGINT AS n_questions, count(DISTINCT survey_id)::BIGINT AS n_surveys
FROM a GROUP BY question_type, selector
"""
