"""The response pipeline against plain-Python statements of its rules, on
the sample tables and on the odd copy (nulls, repeated rows and keys)."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from surveyframe.functions.records import with_csv_cells
from surveyframe.operators import exports as E
from surveyframe.operators import responses as R
from surveyframe.plans import jobs
from surveyframe.plans.tables import export_tables
from tests import bruteforce as B
from tests.compare import same_rows


def landed(folder):
    return (
        pd.read_parquet(f"{folder}/export_jobs.parquet"),
        pd.read_parquet(f"{folder}/export_records.parquet"),
        pd.read_parquet(f"{folder}/export_archives.parquet"),
    )


@pytest.mark.parametrize("which", ["small", "odd"])
def test_survey_responses_match_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = B.responses(*landed(folder))
    got = jobs.survey_responses(spark, folder).toPandas()
    assert list(got.columns) == R.RESPONSE_COLUMNS
    ok, diff = same_rows(expected, got)
    assert ok, diff


def test_responses_until_match_rules(spark, small):
    cutoff = dt.datetime(2026, 7, 1)
    expected = B.responses(*landed(small), cutoff=pd.Timestamp(cutoff))
    got = jobs.responses_until(spark, small, cutoff).toPandas()
    ok, diff = same_rows(expected, got)
    assert ok, diff


def test_align_matches_cell_level_join(spark, odd):
    expected = B.align(*landed(odd))
    got = jobs.align_answers(spark, odd).toPandas()
    ok, diff = same_rows(expected, got)
    assert ok, diff


def test_quarantine_matches_rules(spark, odd):
    j, r, a = landed(odd)
    want = {e: q for e, q in B.quarantine(j, r, a).items() if q is not None}
    got = {row.export_id: row.reason for row in jobs.export_quarantine(spark, odd).collect()}
    assert got == want


def test_read_exports_cells(spark, small):
    recs = pd.read_parquet(f"{small}/export_records.parquet").drop_duplicates(["export_id", "record_no"])
    rows = []
    for r in recs.itertuples():
        text = r.record[1:] if r.record_no == 0 and r.record.startswith("﻿") else r.record
        for i, c in enumerate(B.split_cells(text)):
            rows.append((r.export_id, r.record_no, i, c))
    expected = pd.DataFrame(rows, columns=["export_id", "record_no", "cell_no", "cell"])
    got = jobs.read_exports(spark, small).toPandas()
    ok, diff = same_rows(expected, got)
    assert ok, diff


def test_archives_equal_records_when_landed_twice(spark, small):
    _, records, archives = export_tables(spark, small)
    from_archives = jobs.read_export_archives(spark, small)
    both = from_archives.select("export_id").distinct().join(records.select("export_id").distinct(), "export_id")
    a = from_archives.join(both, "export_id").select("export_id", "record_no", "record")
    r = records.join(both, "export_id").select("export_id", "record_no", "record").distinct()
    assert a.exceptAll(r).count() == 0 and r.exceptAll(a).count() == 0


def test_result_does_not_depend_on_partitioning(spark, small):
    jobs_t, records, archives = export_tables(spark, small)
    base = R.survey_responses(E.Landing(jobs_t, records, archives))
    shuffled = R.survey_responses(E.Landing(jobs_t, records.repartition(5, "record"), archives))
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_batch_of_surveys_equals_union_of_single_runs(spark, small):
    jobs_t, records, archives = export_tables(spark, small)
    all_rows = R.survey_responses(E.Landing(jobs_t, records, archives))
    ids = [r.survey_id for r in jobs_t.select("survey_id").distinct().limit(3).collect()]
    for sid in ids:
        one = R.survey_responses(
            E.Landing(
                jobs_t.filter(F.col("survey_id") == sid),
                records.filter(F.col("survey_id") == sid),
                archives.filter(F.col("survey_id") == sid),
            )
        )
        part = all_rows.filter(F.col("survey_id") == sid)
        assert one.exceptAll(part).count() == 0 and part.exceptAll(one).count() == 0


def test_choice_counts_from_responses(spark, small):
    resp = B.responses(*landed(small))
    rows = resp[resp.qid.str.contains("QID") & resp.txt_answer.notna()]
    expected = rows.groupby(["survey_id", "qid", "cqid", "txt_answer"]).size().reset_index(name="n")
    got = jobs.choice_counts(spark, small).toPandas()
    ok, diff = same_rows(expected, got)
    assert ok, diff


def test_plan_has_no_python_or_cartesian_in_key_rules(spark, small):
    plan = jobs.survey_responses(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_shared_table_has_no_folder_per_survey(spark, small):
    folders = {os.path.dirname(file) for file in jobs.survey_responses(spark, small).inputFiles()}
    assert len(folders) == 1


def test_response_ids_are_read_without_moving_records(spark, small):
    landing = E.Landing(*export_tables(spark, small))
    exports = landing.usable_exports()
    # without the hint, no table is small enough
    name = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(name, "-1")
    try:
        ids = R.response_id_cells(landing, landing.raw_files, exports)
        plan = ids._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(name)
    assert "BroadcastHashJoin [export_id" in plan


def test_filters_on_cells_do_not_repeat_the_parse(spark):
    records = spark.createDataFrame([("a,b,c",), ("d,,f",), (None,)], "record string")
    cells = with_csv_cells(records, "record", "cells", 3)
    found = cells.filter(F.get("cells", F.lit(1)).isNotNull() & (F.get("cells", F.lit(2)) <= "c"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_csv(") == 1
    assert [r["cells"] for r in found.collect()] == [["a", "b", "c"]]
    assert cells.filter("record is null").first()["cells"] == [None] * 3
