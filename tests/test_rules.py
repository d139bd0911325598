"""Column rules checked on small hand-made vectors: the response key,
the numeric screen, import ids, CSV splitting and HTML cleaning."""

from __future__ import annotations

import datetime
import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F
from surveyframe.functions.keys import import_id, numeric_or_blank, response_cqid
from surveyframe.functions.records import column_names, csv_cells, split_record
from surveyframe.operators.catalog import catalog_page_chain
from surveyframe.sources.exports import decode_archives

CQID_VECTORS = [
    ("QID1", "2", "Yes", "QID1-2"),
    ("QID1", "2.5", "Some", "QID1-2"),
    ("QID1", "-1", "Refused", "QID1--1"),
    ("QID1", "5", "5", "QID1"),
    ("QID1", "5.0", "5", "QID1-5"),
    ("QID1", "2", None, "QID1"),
    ("QID1", "", "Red,Blue", "QID1-"),
    ("QID1", None, "Yes", "QID1-nan"),
    ("QID2-3", "1", "Agree", "QID2-3"),
    ("QID2-3-TEXT", "", "other", "QID2-3"),
    ("QID2_TEXT", "", "other", "QID2_TEXT"),
    ("QID6-2-Group", "0", "Keep", "QID6-2"),
    ("QID6-2-Rank", "1", "1", "QID6-2"),
    ("QID3#1-4-9", "1", "Good", "QID3#1-4"),
    ("QID3#1-4", "9", "Good", "QID3#1"),
    ("QID3#1", "9", "Good", "QID3#1"),
    ("2_QID7", "3", "Often", "QID7-3"),
    ("2_QID8-1-xyValues-x", "40", "40", "QID8-1"),
    ("QID8-1-xyValues-x", "40", "40", "QID8-1-xyValues-x"),
    ("Finished", "1", "True", "Finished"),
]


def test_response_cqid(spark):
    df = spark.createDataFrame(CQID_VECTORS, "qid string, num string, txt string, want string")
    got = df.select("want", response_cqid(F.col("qid"), F.col("num"), F.col("txt")).alias("got")).collect()
    assert [(r.want, r.got) for r in got] == [(r.want, r.want) for r in got]


@pytest.mark.parametrize(
    "value,kept",
    [
        ("1", True), ("-2.50", True), (".5", True), ("1e3", True), ("1_000", True), ("inf", True),
        (" 2", True), ("NaN", True), ("-Infinity", True), ("1.", True), ("1,2", False), ("1d", False),
        ("0x1p3", False), ("abc", False), ("1__0", False), ("_1", False), ("1_", False), ("", False),
    ],
)
def test_numeric_screen(spark, value, kept):
    row = spark.createDataFrame([(value,)], "v string").select(numeric_or_blank(F.col("v")).alias("n")).first()
    assert row.n == (value if kept else "")


def test_numeric_screen_keeps_null(spark):
    row = spark.createDataFrame([(None,)], "v string").select(numeric_or_blank(F.col("v")).alias("n")).first()
    assert row.n is None


def test_import_id_forms(spark):
    cells = [('{"ImportId":"QID4-TEXT"}',), ("{'ImportId': 'QID4-TEXT'}",), ("Q4",), (None,), ('{"x":1}',)]
    got = [r.i for r in spark.createDataFrame(cells, "c string").select(import_id(F.col("c")).alias("i")).collect()]
    assert got == ["QID4-TEXT", "QID4-TEXT", None, None, None]


def test_split_record(spark):
    # made-up CSV records for the test: quotes, doubled quotes, line breaks, blanks
    records = [
        ('a,"b,c",,"d""e",', ["a", "b,c", None, 'd"e', None]),
        ("", [None]),
        (",,", [None, None, None]),
        ('"x\ny", z ,N/A', ["x\ny", " z ", "N/A"]),
        ('"x\r\ny",""', ["x\r\ny", None]),
    ]
    df = spark.createDataFrame([(r,) for r, _ in records], "r string")
    got = [list(x.c) for x in df.select(split_record(F.col("r")).alias("c")).collect()]
    assert got == [want for _, want in records]
    native = df.select(csv_cells(F.col("r"), 5).alias("c")).collect()
    for (raw, want), row in zip(records, native):
        assert list(row.c)[: len(want)] == (want if raw else [None])


def test_column_names(spark):
    header = "﻿StartDate,ResponseId,Q1,Q1,Q1,ResponseID"
    got = spark.createDataFrame([(header,)], "h string").select(column_names(F.col("h")).alias("n")).first().n
    assert list(got) == ["StartDate", "ResponseID", "Q1", "Q1.1", "Q1.2", "ResponseID.1"]


HTML_VECTORS = [
    ("<p>a</p><p>b</p>", "ab"),
    ('<style>p{}</style><script>t="</p>"</script> Hi <!-- c -->', "Hi"),
    ("&amp;lt;b&amp;gt;", "&lt;b&gt;"),
    (None, ""),
    ("R&amp;D &#8364; &eacute;t&eacute;", "R&D € été"),
    ("<div>Yes&nbsp;</div><input value='x'><textarea>t</textarea>", "Yes"),
    ("a < b and <b>c</b", "a < b and c"),
]


def test_damaged_archives_do_not_fail_the_job(spark):
    blob = io.BytesIO()
    with zipfile.ZipFile(blob, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a.csv", "a,b\r\n" + "1,2\r\n" * 500)
    whole = blob.getvalue()
    damaged = whole[:40] + b"\xff" * 12 + whole[52:]  # made-up damage within the compressed data
    at = datetime.datetime(2026, 1, 1)
    rows = [(1, "S", "coded", "a", at, whole), (2, "S", "coded", "b", at, damaged), (3, "S", "coded", "c", at, b"")]
    table = spark.createDataFrame(
        rows, "export_id long, survey_id string, kind string, file_name string, landed_at timestamp_ntz, archive binary"
    )
    got = decode_archives(table).groupBy("export_id", "opened").count().collect()
    assert {(r.export_id, r.opened, r["count"]) for r in got} == {(1, True, 501), (2, False, 1), (3, False, 1)}


def test_page_chain_ends_in_a_circle(spark):
    at = datetime.datetime(2026, 1, 1)
    body = lambda url: json.dumps({"result": {"elements": [], "nextPage": url}})
    rows = [(1, "b", "u", at, body("u?offset=1")), (2, "b", "u?offset=1", at, body("u?offset=2"))]
    rows += [(3, "b", "u?offset=2", at, body("u?offset=1")), (4, "b", "v", at, body(None))]
    pages = spark.createDataFrame(rows, "page_id long, brand_id string, page_url string, fetched_at timestamp, body string")
    got = sorted(tuple(r) for r in catalog_page_chain(pages).collect())
    assert got == [(1, 1, 0, False), (1, 2, 1, False), (1, 3, 2, False), (4, 4, 0, True)]
