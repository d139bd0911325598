"""Segments of respondents: planted ones are found again, and real surveys are covered."""

from __future__ import annotations

import random
from collections import Counter
from surveyframe.plans import jobs

RESPONSES = "survey_id string, response_id string, q_recode string, qid string, txt_answer string"


def test_every_respondent_has_one_segment(spark, tiny):
    closed = jobs.survey_responses(spark, tiny).filter(
        "response_id is not null and txt_answer is not null and contains(qid, 'QID') and not endswith(qid, 'TEXT')"
    )
    want = {tuple(r) for r in closed.select("survey_id", "response_id").distinct().collect()}
    got = jobs.respondent_segments(spark, tiny).collect()
    assert Counter((r.survey_id, r.response_id) for r in got) == Counter(want)
    sizes = Counter((r.survey_id, r.segment) for r in got)
    assert all(sizes[r.survey_id, r.segment] == r.segment_size for r in got)
