"""Question pairs against plain-Python counts, and cases with known strength."""

from __future__ import annotations

import datetime
import html
import json
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd
import pytest

from surveyframe.operators import questions as Q
from surveyframe.operators.library import library_question_matches
from surveyframe.plans import jobs
from tests.compare import same_rows

RESPONSES = "survey_id string, response_id string, q_recode string, qid string, txt_answer string"


def brute_associations(rows):
    """Pearson's statistic over whole tables, empty cells included."""
    answers = defaultdict(dict)
    for r in rows:
        if r.response_id is not None and r.txt_answer is not None and "QID" in (r.qid or "") and not r.qid.endswith("TEXT"):
            answers[r.survey_id, r.response_id].setdefault(r.q_recode, r.txt_answer)
    tables = defaultdict(Counter)
    for (survey, _), cells in answers.items():
        for a, b in combinations(sorted(cells), 2):
            tables[survey, a, b][cells[a], cells[b]] += 1
    for key, table in tables.items():
        n = sum(table.values())
        left, right = Counter(), Counter()
        for (x, y), k in table.items():
            left[x] += k
            right[y] += k
        chi2 = sum((table[x, y] - p * q / n) ** 2 / (p * q / n) for x, p in left.items() for y, q in right.items())
        m = min(len(left), len(right))
        yield *key, n, round(math.sqrt(chi2 / (n * (m - 1))), 6) if m > 1 else None


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_associations_match_whole_tables(spark, folder, request):
    folder = request.getfixturevalue(folder)
    want = {r[:3]: r[3:] for r in brute_associations(jobs.survey_responses(spark, folder).collect())}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.question_associations(spark, folder).collect()}
    assert want and want.keys() == got.keys()
    for key, (n, v) in want.items():
        assert got[key][0] == n
        assert got[key][1] == (None if v is None else pytest.approx(v, abs=2e-6)), key


def plain(markup):
    """Compared form of a text, by other means than the library's."""
    text = re.sub(r"(?s)<!--.*?-->|<(style|script)\b.*?</\1\s*>|<[^>]*>", "", markup or "")
    return " ".join(html.unescape(text).lower().split())


def brute_matches(own, library):
    by_wording = defaultdict(list)
    for r in library:
        by_wording[r[2:4]].append(r)
    for survey, qid, kind, text, labels in own:
        for r in by_wording[kind, text] if text else []:
            yield survey, qid, r[0], r[1], labels == r[4]


@pytest.mark.parametrize("folder", ["tiny", "small", "odd"])
def test_library_matches(spark, folder, request):
    folder = request.getfixturevalue(folder)
    sides = []
    for name in ("survey_definitions", "library_definitions"):
        definitions = spark.read.parquet(f"{folder}/{name}.parquet")
        labels = defaultdict(set)
        for r in Q.choices(Q.flatten_paths(definitions)).collect():
            labels[r.survey_id, r.qid].add(plain(r.display))
        sides.append([
            (r.survey_id, r.qid, r.question_type, plain(r.question_text_unsafe), labels[r.survey_id, r.qid])
            for r in Q.question_attributes(definitions).collect()
        ])
    names = ["survey_id", "qid", "library_survey_id", "library_qid", "same_choices"]
    want = pd.DataFrame(list(brute_matches(*sides)), columns=names)
    got = jobs.library_question_matches(spark, folder).toPandas()
    assert len(want) or folder.endswith("odd")
    ok, diff = same_rows(want, got)
    assert ok, diff


def test_library_matches_by_wording_type_and_choices(spark):
    def survey(name, **questions):
        return name, datetime.datetime(2026, 1, 1), json.dumps({"result": {"Questions": questions}})

    def question(text, kind="MC", *labels):
        choices = {str(i): {"Display": label} for i, label in enumerate(labels, 1)}
        return {"QuestionText_Unsafe": text, "QuestionType": kind} | ({"Choices": choices} if labels else {})

    schema = "survey_id string, fetched_at timestamp, doc string"
    own = [survey("s", QID1=question("<b>How  are</b> you?", "MC", "Good", "Bad"), QID2=question("", "TE"),
                  QID3={"QuestionText_Unsafe": "Untyped"}, QID4=question("Why?", "TE"))]
    library = [
        survey("l", QID1=question("how are you? ", "MC", "<i>bad</i>", "GOOD"), QID2=question("How are you?", "MC", "Good"),
               QID3=question("How are you?", "TE"), QID4=question("How are you", "MC"), QID5=question("", "TE"),
               QID6={"QuestionText_Unsafe": "untyped"}),
        survey("m", QID1=question("WHY?", "TE")),
    ]
    got = library_question_matches(spark.createDataFrame(own, schema), spark.createDataFrame(library, schema))
    assert sorted(map(tuple, got.collect())) == [
        ("s", "QID1", "l", "QID1", True), ("s", "QID1", "l", "QID2", False),
        ("s", "QID3", "l", "QID6", True), ("s", "QID4", "m", "QID1", True),
    ]
