"""Estimates checked against exact answers within their stated error."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from surveyframe.plans import jobs
from tests import bruteforce as B


def test_distinct_respondents_within_error(spark, small):
    j = pd.read_parquet(f"{small}/export_jobs.parquet")
    r = pd.read_parquet(f"{small}/export_records.parquet")
    a = pd.read_parquet(f"{small}/export_archives.parquet")
    exact: dict[str, set] = {}
    sids = dict(zip(r.export_id, r.survey_id)) | dict(zip(a.export_id, a.survey_id))
    for eid, recs in B.files(r, a).items():
        names, _ = B.header(recs)
        if "ResponseID" not in names:
            continue
        pos = names.index("ResponseID")
        for no, rec in recs.items():
            if no >= 3:
                cells = B.split_cells(rec)
                if pos < len(cells) and cells[pos] is not None:
                    exact.setdefault(sids[eid], set()).add(cells[pos])
    got = {row.survey_id: row.estimate for row in jobs.approx_distinct_respondents(spark, small).collect()}
    for sid, ids in exact.items():
        n = len(ids)
        assert got[sid] == n if n < 100 else abs(got[sid] - n) <= 0.05 * n


def test_duration_quantiles_rank_error(spark, small):
    resp = jobs.survey_responses(spark, small)
    dur = (
        resp.filter((F.col("q_recode") == "Duration (in seconds)") & F.col("response_id").isNotNull())
        .groupBy("survey_id", "response_id").agg(F.max("txt_answer").alias("d"))
        .select("survey_id", F.col("d").try_cast("double").alias("d")).filter("d is not null").toPandas()
    )
    got = jobs.approx_duration_quantiles(spark, small).toPandas().set_index("survey_id")
    for sid, g in dur.groupby("survey_id"):
        vals = sorted(g.d)
        n = len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got.loc[sid, col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_frequent_text_answers_bounds(spark, small):
    resp = jobs.survey_responses(spark, small).filter(F.col("qid").endswith("TEXT")).toPandas()
    resp["answer"] = resp.txt_answer.str.strip().str.lower()
    resp = resp[resp.answer.notna() & (resp.answer != "")]
    exact = resp.groupby(["survey_id", "q_recode", "answer"]).size()
    totals = resp.groupby(["survey_id", "q_recode"]).size()
    got = {(r.survey_id, r.q_recode, r.answer): r.n_est for r in jobs.approx_frequent_text_answers(spark, small).collect()}
    for (sid, col, ans), n in exact.items():
        total = totals[(sid, col)]
        if n >= 0.01 * total:
            assert (sid, col, ans) in got
        if n < 0.005 * total:
            assert (sid, col, ans) not in got
        if (sid, col, ans) in got:
            assert abs(got[(sid, col, ans)] - n) <= 0.005 * total


def test_sample_is_reproducible_and_sized(spark, small):
    a = jobs.sample_responses_per_survey(spark, small)
    b = jobs.sample_responses_per_survey(spark, small).repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    pop = jobs.survey_responses(spark, small).filter(F.col("response_id").isNotNull()).select(
        "survey_id", "response_id").distinct().groupBy("survey_id").count().toPandas().set_index("survey_id")["count"]
    kept = a.groupBy("survey_id").count().toPandas().set_index("survey_id")["count"]
    for sid, n in pop.items():
        k = kept.get(sid, 0)
        assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
