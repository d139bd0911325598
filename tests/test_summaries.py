"""Summaries of the response table against plain-Python statements of what
they return, on the sample tables and on the odd copy."""

from __future__ import annotations

import re
import statistics
from collections import defaultdict
from functools import cache

import pandas as pd
import pytest

from surveyframe.operators import summaries as S
from surveyframe.plans import jobs
from tests import bruteforce as B
from tests import bruteforce_defs as BD
from tests.compare import same_rows


@cache
def landed(folder):
    return tuple(pd.read_parquet(f"{folder}/{t}.parquet") for t in ("export_jobs", "export_records", "export_archives"))


@cache
def responses(folder):
    found = B.responses(*landed(folder)).astype(object)
    return found.where(found.notna(), None)


@cache
def questions(folder):
    """(survey, question id) -> the question's JSON object."""
    surveys = BD.latest(pd.read_parquet(f"{folder}/survey_definitions.parquet"))
    return {(s, q): v for s, r in surveys.items() for q, v in r.get("Questions", {}).items() if isinstance(v, dict)}


def number(text):
    return float(text) if text and B.screen(text) else None


def by_response(folder):
    """(survey, response) -> column -> (text, code)."""
    out = defaultdict(dict)
    for r in responses(folder).itertuples():
        if r.response_id is not None:
            out[r.survey_id, r.response_id].setdefault(r.q_recode, (r.txt_answer, r.num_answer))
    return out


def groups(rows, *keys):
    out = defaultdict(list)
    for r in rows:
        out[tuple(getattr(r, k) for k in keys)].append(r)
    return out


def statements(folder):
    """Response rows of matrix statements, with their question's id."""
    for r in responses(folder).itertuples():
        if re.fullmatch(r"QID[0-9]+-[0-9]+", r.qid or ""):
            question = r.qid.split("-")[0]
            if questions(folder).get((r.survey_id, question), {}).get("QuestionType") == "Matrix":
                yield question, r


def respondent_wide(folder):
    for (survey, response), columns in by_response(folder).items():
        columns = {q: v for q, v in columns.items() if q != "ResponseID"}
        if columns:
            answers = {q: text for q, (text, _) in columns.items() if text is not None}
            yield survey, response, answers, {q: code for q, (_, code) in columns.items() if code}


def survey_completion_stats(folder):
    each = defaultdict(list)
    for (survey, _), columns in by_response(folder).items():
        each[survey].append(columns)
    for survey in set(responses(folder).survey_id):
        mine = each[survey]
        finished = sum(c.get("Finished", (None,))[0] == "True" for c in mine)
        times = [number(c.get("Duration (in seconds)", (None,))[0]) for c in mine]
        times = [t for t in times if t is not None]
        rate = finished / len(mine) if mine else None
        yield survey, len(mine), finished, rate, statistics.median(times) if times else None


def dropoff_points(folder):
    files = B.files(*landed(folder)[1:])
    each = defaultdict(list)
    for (survey, _), columns in by_response(folder).items():
        each[survey].append(columns)
    for survey, (_, labelled, _) in B.latest_pulls(*landed(folder)).items():
        asked = [(i, q, p) for i, (q, p) in enumerate(zip(*B.header(files[labelled]))) if "QID" in (p or q)]
        given = [({i for i, q, _ in asked if c.get(q, (None,))[0] is not None}, c) for c in each[survey]]
        for i, q, p in asked:
            reached = [(g, c) for g, c in given if g and max(g) >= i]
            left = sum(max(g) == i and c.get("Finished", (None,))[0] != "True" for g, c in reached)
            qid = p if p and "QID" in p else q
            answered = sum(i in g for g, _ in given)
            yield survey, i, q, qid, answered, len(reached), left, left / len(reached) if reached else None


def scale_reliability(folder):
    scores = defaultdict(lambda: defaultdict(dict))
    for question, r in statements(folder):
        if number(r.num_answer) is not None:
            scores[r.survey_id, question][r.response_id][r.q_recode] = number(r.num_answer)
    for (survey, question), found in scores.items():
        names = sorted({q for s in found.values() for q in s})
        whole = [[s[q] for q in names] for response, s in found.items() if response is not None and len(s) == len(names)]
        alpha, k = None, len(names)
        if k > 1 and len(whole) > 1 and len({sum(s) for s in whole}) > 1:
            parts = sum(statistics.variance(column) for column in zip(*whole))
            alpha = round(k / (k - 1) * (1 - parts / statistics.variance([sum(s) for s in whole])), 6)
        yield survey, question, k, len(whole), alpha


def matrix_row_means(folder):
    for (survey, qid), rows in groups((r for _, r in statements(folder)), "survey_id", "qid").items():
        codes = [number(r.num_answer) for r in rows if r.num_answer]
        yield survey, qid, len(codes), statistics.fmean(codes) if codes else None


def straightlining(folder):
    found = defaultdict(list)
    for question, r in statements(folder):
        if r.response_id is not None and r.num_answer:
            found[r.survey_id, question, r.response_id].append((r.qid, r.num_answer))
    for key, codes in found.items():
        if len({qid for qid, _ in codes}) >= 3:
            yield *key, len({qid for qid, _ in codes}), len({code for _, code in codes}) == 1


def nps_by_question(folder):
    for (survey, qid), rows in groups(responses(folder).itertuples(), "survey_id", "qid").items():
        if questions(folder).get((survey, qid), {}).get("Selector") == "NPS":
            scores = [number(r.num_answer) for r in rows]
            scores = [s for s in scores if s is not None and s in range(11)]
            high, low = sum(s >= 9 for s in scores), sum(s <= 6 for s in scores)
            if scores:
                yield survey, qid, len(scores), high, low, 100 * (high - low) / len(scores)


def rank_mean_positions(folder):
    ranks = [r for r in responses(folder).itertuples() if r.qid.endswith("-Rank") and (number(r.num_answer) or 0.5) % 1 == 0]
    for key, rows in groups(ranks, "survey_id", "cqid").items():
        found = [number(r.num_answer) for r in rows]
        yield *key, len(found), statistics.fmean(found), found.count(1)


def question_response_rates(folder):
    rows = list(responses(folder).itertuples())
    totals = {s: {r.response_id for r in v} - {None} for (s, q), v in groups(rows, "survey_id", "q_recode").items() if q == "ResponseID"}
    for (survey, column), found in groups((r for r in rows if "QID" in r.qid), "survey_id", "q_recode").items():
        total = len(totals.get(survey, ()))
        answered = len({r.response_id for r in found if r.txt_answer is not None} - {None})
        yield survey, column, max(r.qid for r in found), total, answered, answered / total if total else None


def open_text_stats(folder):
    texts = (r for r in responses(folder).itertuples() if r.qid.endswith("TEXT"))
    for key, rows in groups(texts, "survey_id", "q_recode").items():
        given = [r.txt_answer for r in rows if r.txt_answer and r.txt_answer.strip()]
        sizes = [len(t) for t in given]
        idle = sum(t.strip().lower() in ("n/a", "na", "none", "nan", "-") for t in given)
        yield *key, len(given), statistics.fmean(sizes) if sizes else None, max(sizes, default=None), idle


CASES = [
    respondent_wide,
    survey_completion_stats,
    dropoff_points,
    scale_reliability,
    matrix_row_means,
    straightlining,
    nps_by_question,
    rank_mean_positions,
    question_response_rates,
    open_text_stats,
]


@pytest.mark.parametrize("expected", CASES, ids=lambda f: f.__name__)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_summary_matches_statement(spark, request, which, expected):
    folder = request.getfixturevalue(which)
    got = getattr(jobs, expected.__name__)(spark, folder).toPandas()
    want = pd.DataFrame(list(expected(folder)), columns=got.columns)
    ok, diff = same_rows(want, got)
    assert ok, diff


def test_responses_with_only_an_id_are_kept(spark):
    rows = [("s", "R1", "ResponseID", "R1", None), ("s", "R2", "Q1", "Yes", "1"), ("s", "R2", "Q1", "Yes", "1"), ("s", "R2", "Q2", None, "")]
    responses = spark.createDataFrame(rows, "survey_id string, response_id string, q_recode string, txt_answer string, num_answer string")
    wide = {r["response_id"]: (r["answers"], r["codes"]) for r in S.respondent_wide(responses).collect()}
    assert wide == {"R1": ({}, {}), "R2": ({"Q1": "Yes"}, {"Q1": "1"})}
