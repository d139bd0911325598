"""Survey flow and block layout, and the codebook assembled from them.

Flow and block arrays are read from the definition as VARIANT values:
array order is kept and fields of any JSON type are read without
failing the row.  All tables here are per-survey and small; joins between
them are keyed by ``survey_id`` plus a block, question or choice key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.functions.html import with_clean_text
from surveyframe.functions.keys import codebook_cqid
from surveyframe.operators import questions as Q
from surveyframe.sources.pages import latest_usable_definitions, parsed_json
from surveyframe.sources.shared import state_root


def _text(v: Column, field: str) -> Column:
    """A field of a VARIANT object as text, NULL when absent or null."""
    return F.try_variant_get(v, f"$.{field}", "string")


def _parsed_latest(definitions: DataFrame) -> DataFrame:
    return latest_usable_definitions(definitions).select(
        "survey_id", "fetched_at", parsed_json(F.col("doc")).alias("v")
    )


def _top_nodes(definitions: DataFrame) -> DataFrame:
    flow = F.try_variant_get(F.col("v"), "$.result.SurveyFlow.Flow", "array<variant>")
    return _parsed_latest(definitions).select(
        "survey_id", F.posexplode(flow).alias("flow_sort", "node")
    )


def flow_nodes(definitions: DataFrame) -> DataFrame:
    """Top-level flow nodes with position, type and block reference."""
    node = F.col("node")
    embedded = F.try_variant_get(node, "$.EmbeddedData", "array<variant>")
    nested = F.try_variant_get(node, "$.Flow", "array<variant>")
    return _top_nodes(definitions).select(
        "survey_id",
        F.col("flow_sort").cast("int").alias("flow_sort"),
        _text(node, "FlowID").alias("flow_id"),
        _text(node, "Type").alias("flow_type"),
        _text(node, "ID").alias("block_id"),
        F.coalesce(F.size(embedded) > 0, F.lit(False)).alias("has_embedded"),
        nested.isNotNull().alias("has_nested"),
    )


def flow_tree(definitions: DataFrame) -> DataFrame:
    """Every flow node at any depth with its position path and parent.

    Each level is kept before the next is made from it, so that a definition
    is parsed once however deep its flow is."""
    state_root(definitions.sparkSession)
    top = _top_nodes(definitions).select(
        "survey_id",
        F.col("flow_sort").cast("string").alias("sort_path"),
        F.lit(0).alias("depth"),
        F.lit(None).cast("string").alias("parent_flow_id"),
        "node",
    )
    levels = [top.checkpoint()]
    while not levels[-1].isEmpty():
        kids = levels[-1].select(
            "survey_id",
            "sort_path",
            "depth",
            _text(F.col("node"), "FlowID").alias("parent"),
            F.posexplode(F.try_variant_get(F.col("node"), "$.Flow", "array<variant>")).alias("pos", "child"),
        ).select(
            "survey_id",
            F.concat("sort_path", F.lit("."), F.col("pos").cast("string")).alias("sort_path"),
            (F.col("depth") + 1).alias("depth"),
            F.col("parent").alias("parent_flow_id"),
            F.col("child").alias("node"),
        )
        levels.append(kids.checkpoint())
    out = levels[0]
    for part in levels[1:]:
        out = out.unionByName(part)
    node = F.col("node")
    return out.select(
        "survey_id",
        "sort_path",
        F.col("depth").cast("int").alias("depth"),
        "parent_flow_id",
        _text(node, "FlowID").alias("flow_id"),
        _text(node, "Type").alias("flow_type"),
        _text(node, "ID").alias("block_id"),
    )


def embedded_fields(definitions: DataFrame) -> DataFrame:
    """Embedded data fields set by top-level flow nodes."""
    items = F.try_variant_get(F.col("node"), "$.EmbeddedData", "array<variant>")
    rows = _top_nodes(definitions).select(
        "survey_id",
        F.col("flow_sort").cast("int").alias("flow_sort"),
        _text(F.col("node"), "FlowID").alias("flow_id"),
        F.posexplode(items).alias("item_pos", "item"),
    )
    item = F.col("item")
    return rows.select(
        "survey_id",
        "flow_sort",
        "flow_id",
        F.col("item_pos").cast("int").alias("item_pos"),
        _text(item, "Field").alias("field"),
        _text(item, "Type").alias("type"),
        _text(item, "Value").alias("value"),
    ).filter(F.col("field").isNotNull() & F.col("type").isNotNull())


def _blocks(definitions: DataFrame) -> DataFrame:
    v = F.col("v")
    as_map = F.map_values(F.try_variant_get(v, "$.result.Blocks", "map<string,variant>"))
    as_array = F.try_variant_get(v, "$.result.Blocks", "array<variant>")
    return _parsed_latest(definitions).select(
        "survey_id", F.explode(F.coalesce(as_map, as_array)).alias("b")
    )


def block_elements(definitions: DataFrame) -> DataFrame:
    """Elements of every block (questions and page breaks) with their
    position; blocks lacking ID, Type or Description are skipped."""
    b = F.col("b")
    blocks = _blocks(definitions).select(
        "survey_id",
        _text(b, "ID").alias("block_id"),
        _text(b, "Type").alias("block_type"),
        _text(b, "Description").alias("block_description"),
        F.try_variant_get(b, "$.BlockElements", "array<variant>").alias("elements"),
    ).filter(
        F.col("block_id").isNotNull() & F.col("block_type").isNotNull() & F.col("block_description").isNotNull()
    )
    rows = blocks.select(
        "survey_id", "block_id", "block_type", "block_description",
        F.posexplode("elements").alias("block_element_sort", "el"),
    )
    el = F.col("el")
    return rows.select(
        "survey_id",
        "block_id",
        F.col("block_element_sort").cast("int").alias("block_element_sort"),
        "block_type",
        "block_description",
        _text(el, "Type").alias("element_type"),
        F.coalesce(_text(el, "QuestionID"), F.lit("")).alias("qid"),
    )


def place_blocks(definitions: DataFrame) -> DataFrame:
    """Block elements at every top-level flow position that shows their
    block; elements of blocks never shown at the top keep NULL positions."""
    els = block_elements(definitions)
    nodes = flow_nodes(definitions).filter(F.col("block_id").isNotNull()).select(
        "survey_id", "block_id", "flow_sort", "flow_id"
    )
    return els.join(nodes, ["survey_id", "block_id"], "left").select(
        "survey_id",
        "block_id",
        "block_element_sort",
        "flow_sort",
        "flow_id",
        "block_description",
        "element_type",
        "qid",
    )


def orphan_questions(definitions: DataFrame) -> DataFrame:
    """Questions that no non-trash block lists; ``in_trash`` when a trash
    block lists them."""
    qs = Q.question_variants(definitions).select("survey_id", "qid")
    els = block_elements(definitions)
    live = els.filter(F.coalesce(F.col("block_type") != "Trash", F.lit(True))).select("survey_id", "qid").distinct()
    trash = (
        els.filter(F.col("block_type") == "Trash")
        .select("survey_id", "qid")
        .distinct()
        .withColumn("in_trash", F.lit(True))
    )
    return (
        qs.join(live, ["survey_id", "qid"], "left_anti")
        .join(trash, ["survey_id", "qid"], "left")
        .select("survey_id", "qid", F.coalesce("in_trash", F.lit(False)).alias("in_trash"))
    )


# ------------------------------------------------------------------ codebook

CODEBOOK_COLUMNS = [
    "survey_id",
    "flow_sort",
    "flow_id",
    "block_element_sort",
    "block_description",
    "qid",
    "cqid",
    "question_text",
    "question_type",
    "selector",
    "sub_selector",
    "data_export_tag",
    "choice_export_tag",
    "display",
    "image_display",
    "image_location",
    "variable_naming",
    "choice_order",
    "choice_key",
]


def _question_choices(definitions: DataFrame, leaves: DataFrame) -> DataFrame:
    """Questions full-outer-joined with their choices and per-choice
    settings; HTML is cleaned once per question and once per choice."""
    attrs = with_clean_text(Q.question_attributes(definitions), "question_text_unsafe", "question_text")
    ch = with_clean_text(Q.choices(leaves), "display", "display_text")
    settings = Q.choice_settings(leaves).groupBy("survey_id", "cqid").agg(
        F.max(F.when(F.col("setting") == "VariableNaming", F.col("value"))).alias("variable_naming"),
        F.max(F.when(F.col("setting") == "ChoiceDataExportTags", F.col("value"))).alias("choice_export_tag"),
    )
    order = Q.choice_order(definitions).select(
        "survey_id", "cqid", F.col("choice_order"), F.col("choice_key").alias("order_key")
    )
    ch = (
        ch.join(settings, ["survey_id", "cqid"], "left")
        .join(order, ["survey_id", "cqid"], "left")
        .select(
            "survey_id",
            "qid",
            F.col("cqid").alias("choice_cqid"),
            F.col("display_text").alias("display"),
            "image_display",
            "image_location",
            "variable_naming",
            "choice_export_tag",
            "choice_order",
            F.col("order_key").alias("choice_key"),
        )
    )
    return attrs.join(ch, ["survey_id", "qid"], "full_outer")


def codebook_rows(definitions: DataFrame, include_embedded: bool = False) -> DataFrame:
    """Placed codebook rows before the one-row-per-key rule."""
    leaves = Q.flatten_paths(definitions)
    placed = place_blocks(definitions)
    qc = _question_choices(definitions, leaves)
    rows = placed.join(qc, ["survey_id", "qid"], "left").select(
        "survey_id",
        "flow_sort",
        "flow_id",
        "block_id",
        "block_element_sort",
        "block_description",
        "qid",
        codebook_cqid(F.col("choice_cqid"), F.lit(None).cast("string"), F.col("qid")).alias("cqid"),
        F.coalesce("question_text", F.lit("")).alias("question_text"),
        "question_type",
        "selector",
        "sub_selector",
        "data_export_tag",
        "choice_export_tag",
        F.coalesce("display", F.lit("")).alias("display"),
        "image_display",
        "image_location",
        "variable_naming",
        "choice_order",
        "choice_key",
    )
    if include_embedded:
        emb = embedded_fields(definitions).select(
            "survey_id",
            "flow_sort",
            "flow_id",
            F.lit(None).cast("string").alias("block_id"),
            F.lit(None).cast("int").alias("block_element_sort"),
            F.lit(None).cast("string").alias("block_description"),
            F.lit("").alias("qid"),
            F.col("field").alias("cqid"),
            F.lit("").alias("question_text"),
            F.lit(None).cast("string").alias("question_type"),
            F.col("type").alias("selector"),
            F.lit(None).cast("string").alias("sub_selector"),
            F.lit(None).cast("string").alias("data_export_tag"),
            F.lit(None).cast("string").alias("choice_export_tag"),
            F.coalesce(F.col("value"), F.lit("")).alias("display"),
            F.lit(None).cast("string").alias("image_display"),
            F.lit(None).cast("string").alias("image_location"),
            F.lit(None).cast("string").alias("variable_naming"),
            F.lit(None).cast("int").alias("choice_order"),
            F.lit(None).cast("string").alias("choice_key"),
        )
        rows = rows.unionByName(emb)
    return rows


def survey_codebook(definitions: DataFrame, include_embedded: bool = False) -> DataFrame:
    """The codebook of each survey's latest usable definition: a row per
    choice, or per question without choices, placed by flow and block, one
    row per ``(survey_id, cqid)``.  The kept row is the first by flow
    position (unplaced last), block, element position and choice order;
    all page breaks share the key ''."""
    rows = codebook_rows(definitions, include_embedded)
    order = Window.partitionBy("survey_id", "cqid").orderBy(
        F.col("flow_sort").asc_nulls_last(),
        F.col("block_id").asc_nulls_last(),
        F.col("block_element_sort").asc_nulls_last(),
        F.col("choice_order").asc_nulls_last(),
        F.col("qid").asc_nulls_last(),
        F.col("display").asc_nulls_last(),
    )
    return (
        rows.withColumn("__rn", F.row_number().over(order))
        .filter("__rn = 1")
        .select(*CODEBOOK_COLUMNS)
    )


# Reference SQL (DuckDB, landed tables as views) for the flow and block tables.

_LATEST_USABLE_SQL = """
SELECT survey_id, fetched_at, doc FROM (
  SELECT DISTINCT survey_id, fetched_at, doc FROM survey_definitions
  WHERE json_valid(doc) AND json_type(doc, '$.result') = 'OBJECT')
QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY fetched_at DESC) = 1
"""

FLOW_NODES_SQL = """
WITH l AS (""" + _LATEST_USABLE_SQL + """),
n AS (
  SELECT l.survey_id, CAST(j.key AS INT) AS flow_sort, j.value AS node
  FROM l, json_each(json_extract(l.doc, '$.result.SurveyFlow.Flow')) AS j
  WHERE json_type(l.doc, '$.result.SurveyFlow.Flow') = 'ARRAY')
SELECT survey_id, flow_sort,
       json_extract_string(node, '$.FlowID') AS flow_id,
       json_extract_string(node, '$.Type') AS flow_type,
       json_extract_string(node, '$.ID') AS block_id,
       coalesce(json_type(node, '$.EmbeddedData') = 'ARRAY' AND json_array_length(node, '$.EmbeddedData') > 0, false) AS has_embedded,
       coalesce(json_type(node, '$.Flow') = 'ARRAY', false) AS has_nested
FROM n
"""

EMBEDDED_FIELDS_SQL = """
WITH l AS (""" + _LATEST_USABLE_SQL + """),
n AS (
  SELECT l.survey_id, CAST(j.key AS INT) AS flow_sort, j.value AS node
  FROM l, json_each(json_extract(l.doc, '$.result.SurveyFlow.Flow')) AS j
  WHERE json_type(l.doc, '$.result.SurveyFlow.Flow') = 'ARRAY'),
e AS (
  SELECT n.survey_id, n.flow_sort, json_extract_string(n.node, '$.FlowID') AS flow_id,
         CAST(i.key AS INT) AS item_pos, i.value AS item
  FROM n, json_each(json_extract(n.node, '$.EmbeddedData')) AS i
  WHERE json_type(n.node, '$.EmbeddedData') = 'ARRAY')
SELECT survey_id, flow_sort, flow_id, item_pos,
       json_extract_string(item, '$.Field') AS field,
       json_extract_string(item, '$.Type') AS type,
       json_extract_string(item, '$.Value') AS value
FROM e
WHERE json_extract_string(item, '$.Field') IS NOT NULL AND json_extract_string(item, '$.Type') IS NOT NULL
"""

BLOCK_ELEMENTS_SQL = """
WITH l AS (""" + _LATEST_USABLE_SQL + """),
b AS (
  SELECT l.survey_id, j.value AS blk
  FROM l, json_each(json_extract(l.doc, '$.result.Blocks')) AS j
  WHERE json_type(l.doc, '$.result.Blocks') IN ('OBJECT', 'ARRAY')),
k AS (
  SELECT survey_id, blk,
         json_extract_string(blk, '$.ID') AS block_id,
         json_extract_string(blk, '$.Type') AS block_type,
         json_extract_string(blk, '$.Description') AS block_description
  FROM b
  WHERE json_extract_string(blk, '$.ID') IS NOT NULL AND json_extract_string(blk, '$.Type') IS NOT NULL
    AND json_extract_string(blk, '$.Description') IS NOT NULL
    AND json_type(blk, '$.BlockElements') = 'ARRAY')
SELECT k.survey_id, k.block_id, CAST(e.key AS INT) AS block_element_sort, k.block_type, k.block_description,
       json_extract_string(e.value, '$.Type') AS element_type,
       coalesce(json_extract_string(e.value, '$.QuestionID'), '') AS qid
FROM k, json_each(json_extract(k.blk, '$.BlockElements')) AS e
"""
