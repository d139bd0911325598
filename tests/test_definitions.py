"""Definition tables against plain-Python walks of the JSON documents, and
the codebook on a hand-made definition."""

from __future__ import annotations

import datetime
import json

import pandas as pd
import pytest

from surveyframe.operators import layout as L
from surveyframe.operators import questions as Q
from surveyframe.operators.definitions import definition_quarantine
from surveyframe.plans import jobs
from surveyframe.sources.pages import catalog_elements, read_catalog_pages, read_definitions
from tests import bruteforce_defs as BD
from tests.compare import same_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_question_tables_match_json_walk(spark, request, which):
    folder = request.getfixturevalue(which)
    defs = pd.read_parquet(f"{folder}/survey_definitions.parquet")
    leaves = BD.flatten(defs)
    cases = {
        "flatten_paths": leaves,
        "choices": BD.choices(leaves),
        "question_settings": BD.settings(leaves, False),
        "choice_settings": BD.settings(leaves, True),
        "answer_scale": BD.answer_scale(leaves),
    }
    for name, expected in cases.items():
        got = getattr(jobs, name)(spark, folder).toPandas()
        ok, diff = same_rows(expected, got, list(expected.columns))
        assert ok, f"{name}: {diff}"


def test_html_to_text_matches_rule(spark, small):
    pages = pd.read_parquet(f"{small}/pages.parquet")
    expected = pd.DataFrame({"page_id": pages.page_id, "text": [BD.clean_html(h) for h in pages.html]})
    ok, diff = same_rows(expected, jobs.html_to_text(spark, small).toPandas())
    assert ok, diff


# A made-up definition exercising flow, blocks, page breaks, side-by-side
# choices, images, variable names and a question outside every block.
DOC = {
    "result": {
        "SurveyFlow": {"Flow": [
            {"FlowID": "FL_1", "Type": "EmbeddedData",
             "EmbeddedData": [{"Field": "site", "Type": "Custom", "Value": "north"}]},
            {"FlowID": "FL_2", "Type": "Block", "ID": "BL_1"},
            {"FlowID": "FL_3", "Type": "Branch", "Flow": [{"FlowID": "FL_4", "Type": "Block", "ID": "BL_2"}]},
        ]},
        "Blocks": {
            "BL_1": {"ID": "BL_1", "Type": "Default", "Description": "Main", "Options": {"Locked": False},
                     "BlockElements": [{"Type": "Question", "QuestionID": "QID1"}, {"Type": "Page Break"},
                                       {"Type": "Question", "QuestionID": "QID2"}]},
            "BL_2": {"ID": "BL_2", "Type": "Standard", "Description": "Extra",
                     "BlockElements": [{"Type": "Question", "QuestionID": "QID3"}]},
        },
        "Questions": {
            "QID1": {"QuestionText_Unsafe": "<p>Your <b>team</b>?</p>", "QuestionType": "MC", "Selector": "SAVR",
                     "DataExportTag": "Q1", "ChoiceOrder": [2, "1"], "VariableNaming": {"1": "fin"},
                     "Choices": {"1": {"Display": "Finance"},
                                 "2": {"Display": "R&amp;D", "Image": {"Display": "lab", "ImageLocation": "IM_1"}}},
                     "Language": {"ES": {"Choices": {"1": {"Display": "Finanzas"}}}}},
            "QID2": {"QuestionText_Unsafe": "Comments", "QuestionType": "TE", "Selector": "SL",
                     "DataExportTag": "Q2", "Validation": {"Settings": {"ForceResponse": "OFF"}}},
            "QID3": {"QuestionText_Unsafe": "Rate", "QuestionType": "SBS", "Selector": "SBSMatrix",
                     "DataExportTag": "Q3", "AdditionalQuestions": {"1": {
                         "Choices": {"4": {"Display": "Desk"}},
                         "Answers": {"9": {"Display": "Good"}, "10": {"Display": "Bad"}}}}},
            "QID4": {"QuestionText_Unsafe": "In no block", "QuestionType": "TE", "Selector": "SL",
                     "DataExportTag": "Q4"},
        },
    }
}


@pytest.fixture(scope="module")
def one_definition(spark):
    import datetime as dt

    return spark.createDataFrame([("SV_1", dt.datetime(2026, 1, 1), json.dumps(DOC))],
                                 "survey_id string, fetched_at timestamp_ntz, doc string")


def test_codebook_of_hand_made_definition(one_definition):
    got = L.survey_codebook(one_definition).toPandas()
    cols = ["cqid", "qid", "flow_sort", "block_element_sort", "question_text", "display", "choice_order",
            "choice_key", "variable_naming", "image_location"]
    expected = pd.DataFrame(
        [
            ("QID1-2", "QID1", 1, 0, "Your team?", "R&D", 0, "2", None, "IM_1"),
            ("QID1-1", "QID1", 1, 0, "Your team?", "Finance", 1, "1", "fin", None),
            ("", "", 1, 1, "", "", None, None, None, None),
            ("QID2", "QID2", 1, 2, "Comments", "", None, None, None, None),
            ("QID3#1-4", "QID3", None, 0, "Rate", "Desk", None, None, None, None),
        ],
        columns=cols,
    )
    ok, diff = same_rows(expected, got, cols)
    assert ok, diff
    assert len(got) == got[["survey_id", "cqid"]].drop_duplicates().shape[0]


def test_answer_scale_of_hand_made_definition(one_definition):
    got = Q.answer_scale(Q.flatten_paths(one_definition)).toPandas()
    assert sorted(zip(got.answer_key, got.value, got.answer_sort)) == [("#1-10", "Bad", 2), ("#1-9", "Good", 1)]


def test_layout_tables_of_hand_made_definition(one_definition):
    emb = L.embedded_fields(one_definition).collect()
    assert [(r.field, r.type, r.value, r.flow_sort) for r in emb] == [("site", "Custom", "north", 0)]
    tree = {(r.sort_path, r.depth, r.parent_flow_id, r.block_id) for r in L.flow_tree(one_definition).collect()}
    assert ("2.0", 1, "FL_3", "BL_2") in tree and len(tree) == 4
    orphans = [(r.qid, r.in_trash) for r in L.orphan_questions(one_definition).collect()]
    assert orphans == [("QID4", False)]
    settings = Q.question_settings(Q.flatten_paths(one_definition)).collect()
    assert ("QID2", "Validation.Settings.ForceResponse", "OFF") in {(r.qid, r.setting, r.value) for r in settings}


def test_flow_tree_of_any_depth_reads_definitions_once(spark):
    import datetime as dt
    import json

    flow = []
    for i in reversed(range(12)):
        flow = [{"FlowID": f"FL_{i}", "Type": "Branch", "Flow": flow}]
    doc = json.dumps({"result": {"SurveyFlow": {"Flow": flow}}})
    rows = spark.createDataFrame([("S", dt.datetime(2026, 1, 1), doc)], "survey_id string, fetched_at timestamp_ntz, doc string")
    tree = L.flow_tree(rows)
    got = {(r["sort_path"], r["depth"], r["parent_flow_id"], r["flow_id"]) for r in tree.collect()}
    assert got == {(".".join("0" * (i + 1)), i, f"FL_{i - 1}" if i else None, f"FL_{i}") for i in range(12)}
    assert "parse_json" not in tree._jdf.queryExecution().optimizedPlan().toString()


def test_leaves_keep_source_text(spark):
    import datetime as dt

    # made up for the test: numbers and arrays in unusual notation, half a surrogate pair, nested empty objects
    doc = r'''{"meta": {"a": 1}, "result" : {"Questions": {"QID1": {"n": 1.50, "e":1e3, "list": [1, 2,{"a" :"\u00e9"}],
        "text": "{\"a\": 1}", "half": "x\ud83d", "no": null, "yes": true, "none": {}, "in": {"a.b": {"c": ""}}}}}}'''
    defs = spark.createDataFrame(
        [("SV_1", dt.datetime(2026, 1, 1), doc), ("SV_2", dt.datetime(2026, 1, 1), '{"result": {"Questions": []}}')],
        "survey_id string, fetched_at timestamp_ntz, doc string",
    )
    got = [(r.leaf_no, ".".join(r.path[1:]), r.value) for r in Q.flatten_paths(defs).orderBy("leaf_no").collect()]
    assert got == [
        (0, "n", "1.50"),
        (1, "e", "1e3"),
        (2, "list", r'[1, 2,{"a" :"\u00e9"}]'),
        (3, "text", '{"a": 1}'),
        (4, "half", "x?"),
        (5, "no", None),
        (6, "yes", "true"),
        (7, "in.a.b.c", ""),
    ]


def _sheet(defs, in_library):
    leaves = BD.flatten(defs)
    nested = BD.settings(leaves, False)
    for survey, result in BD.latest(defs).items():
        for qid, q in (result.get("Questions") or {}).items():
            own = leaves[(leaves.survey_id == survey) & [p[0] == qid and len(p) == 2 and p[1] != "Labels" for p in leaves.path]]
            attributes = {p[1]: v for p, v in zip(own.path, own.value) if v is not None}
            mine = nested[(nested.survey_id == survey) & (nested.qid == qid)]
            settings = {s: v for s, v in zip(mine.setting, mine.value) if v is not None}
            labels = q.get("Labels") if isinstance(q.get("Labels"), dict) else {}
            shown = {k: v.get("Display") if isinstance(v, dict) else None for k, v in labels.items()}
            shown = {k: v if isinstance(v, str) else None for k, v in shown.items()}
            yield survey, in_library, qid, attributes, settings, shown


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_question_sheet_matches_json_walk(spark, request, which):
    folder = request.getfixturevalue(which)
    got = jobs.question_sheet(spark, folder).toPandas()
    names = {"survey_definitions": False, "library_definitions": True}
    rows = [r for t, lib in names.items() for r in _sheet(pd.read_parquet(f"{folder}/{t}.parquet"), lib)]
    ok, diff = same_rows(pd.DataFrame(rows, columns=got.columns), got)
    assert ok, diff
    assert any(rows[i][5] for i in range(len(rows)))


def test_recode_values_as_written(spark):
    questions = '{"QID1": {"RecodeValues": {"1": 1.50, "2": "2", "3": 3.0, "4": 1e2, "5": null}}, "QID2": {"RecodeValues": []}}'
    rows = [("s", "2026-01-01", f'{{"result": {{"Questions": {questions}}}}}')]
    definitions = spark.createDataFrame(rows, "survey_id string, fetched_at string, doc string")
    found = Q.recode_map(Q.flatten_paths(definitions)).orderBy("choice_key").collect()
    assert [r.recode_value for r in found] == ["1.50", "2", "3.0", "1e2", None]
    assert [r.differs for r in found] == [True, False, True, True, True] and found[0].recoded_cqid == "QID1-1.50"


def test_repeated_keys_are_read(spark):
    at = datetime.datetime(2026, 1, 1)
    # made up: an object that repeats a key, and a body cut short
    doc = '{"result": {"SurveyName": "old", "SurveyName": "new", "Questions": {"QID1": {"QuestionType": "MC"}}}}'
    defs = spark.createDataFrame([("a", at, doc), ("b", at, doc[:-1])], "survey_id string, fetched_at timestamp, doc string")
    got = {r.survey_id: (r.readable, r.survey_name, r.n_questions) for r in read_definitions(defs).collect()}
    assert got == {"a": (True, "new", 1), "b": (False, None, None)}
    assert [r.reason for r in definition_quarantine(defs).collect()] == ["invalid_json"]
    assert [r.question_type for r in Q.question_attributes(defs).collect()] == ["MC"]
    body = '{"result": {"elements": [{"id": "SV_1", "name": "x", "name": "y"}], "nextPage": null}}'
    pages = spark.createDataFrame([(1, "b", "u", at, body)], "page_id long, brand_id string, page_url string, fetched_at timestamp, body string")
    assert [(r.readable, r.n_elements) for r in read_catalog_pages(pages).collect()] == [(True, 1)]
    assert [(r.element["id"], r.element["name"]) for r in catalog_elements(pages).collect()] == [("SV_1", "y")]
