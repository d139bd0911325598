"""Answers are stored with their response, so that summaries don't move them."""

from __future__ import annotations

import pytest

from surveyframe.plans import jobs


def plan_without_small_tables(spark, folder, job):
    """The plan of a job when no table is small enough to be broadcast without a hint."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(name, "-1")
    try:
        return getattr(jobs, job)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(name)


@pytest.mark.parametrize("job", ["dropoff_points", "respondent_wide", "survey_completion_stats", "approx_duration_quantiles"])
def test_answers_are_grouped_where_they_lie(spark, small, job):
    moves = [line for line in plan_without_small_tables(spark, small, job).splitlines() if "Exchange" in line]
    assert not [line for line in moves if "response_id" in line]


def test_responses_meet_the_codebook_where_they_lie(spark, small):
    plan = plan_without_small_tables(spark, small, "responses_with_codebook")
    assert "BroadcastHashJoin [survey_id" in plan and "Exchange hashpartitioning" not in plan
