"""Weights and population estimates against a row-by-row statement, on the
sample tables and on rows made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pytest

from surveyframe.operators import weights as W
from surveyframe.plans import jobs


def expected(wide, population):
    """(survey, response) -> (weight, matched), one response at a time."""
    targets = defaultdict(dict)
    for p in population:
        if p.people > 0:
            targets[p.survey_id].setdefault(p.field, {})[p.value] = p.people
    surveys = defaultdict(list)
    for r in wide:
        surveys[r.survey_id].append(r)
    out = {}
    for survey, rows in surveys.items():
        fields = {f: t for f, t in sorted(targets[survey].items()) if any(f in r.columns for r in rows)}
        if not fields:
            continue
        out.update({(survey, r.response_id): (None, None) for r in rows})
        counted = [r for r in rows if all(r.answers.get(f) in t for f, t in fields.items())]
        weight = dict.fromkeys((r.response_id for r in counted), 1.0)

        def gaps(field):
            held = defaultdict(float)
            for r in counted:
                held[r.answers[field]] += weight[r.response_id]
            people = sum(fields[field][v] for v in held)
            return {v: (fields[field][v] / people, w / sum(weight.values())) for v, w in held.items()}

        close = lambda: all(abs(a - b) <= 1e-9 for f in fields for a, b in gaps(f).values())
        for _ in range(100):
            if close():
                break
            for f in fields:
                factor = {v: a / b for v, (a, b) in gaps(f).items()}
                for r in counted:
                    weight[r.response_id] *= factor[r.answers[f]]
        total = sum(weight.values())
        out.update({(survey, k): (w * len(counted) / total, close()) for k, w in weight.items()})
    return out


@pytest.mark.parametrize("name", ["tiny", "odd"])
def test_weights_and_estimates(spark, request, name):
    folder = request.getfixturevalue(name)
    responses = jobs.survey_responses(spark, folder).toPandas()
    columns = responses.groupby("survey_id")["q_recode"].agg(set)
    wide = jobs.respondent_wide(spark, folder).toPandas()
    wide["columns"] = wide["survey_id"].map(columns)
    population = pd.read_parquet(f"{folder}/population_counts.parquet").dropna().drop_duplicates()
    want = expected(list(wide.itertuples()), list(population.itertuples()))
    found = jobs.response_weights(spark, folder).collect()
    assert len(found) == len(want) > 0
    for r in found:
        weight, matched = want[r.survey_id, r.response_id]
        assert r.matched == matched and (weight is None) == (r.weight is None)
        assert weight is None or r.weight == pytest.approx(weight, rel=1e-6)

    shares = defaultdict(float)
    given = responses[responses["qid"].str.contains("QID") & responses["txt_answer"].notna()]
    given = given.drop_duplicates(["survey_id", "response_id", "q_recode", "txt_answer"])
    for r in given.itertuples():
        weight, matched = want.get((r.survey_id, r.response_id), (None, None))
        if matched:
            shares[r.survey_id, r.q_recode, r.txt_answer] += weight
    totals = defaultdict(float)
    for key, weight in shares.items():
        totals[key[:2]] += weight
    estimates = {(r.survey_id, r.q_recode, r.txt_answer): r for r in jobs.population_estimates(spark, folder).collect()}
    assert estimates.keys() == shares.keys()
    assert all(r.weighted_share == pytest.approx(shares[k] / totals[k[:2]], rel=1e-6) for k, r in estimates.items())


def test_weights_follow_the_population(spark):
    # made-up responses: three from the north, one from the south, one from a place without a count
    sites = {"a": "north", "b": "north", "c": "north", "d": "south", "e": "moon"}
    rows = [("s", "site", "site", k, None, v, None) for k, v in sites.items()]
    responses = spark.createDataFrame(
        rows, "survey_id string, q_recode string, qid string, response_id string, num_answer string, txt_answer string, cqid string"
    )
    counts = [("s", "site", "north", 50), ("s", "site", "south", 50), ("s", "site", "depot", 9), ("s", "wave", "1", 5)]
    population = spark.createDataFrame(counts, "survey_id string, field string, value string, people bigint")
    found = {r.response_id: r.weight for r in W.response_weights(responses, population).collect()}
    assert found.pop("e") is None
    assert found == pytest.approx({"a": 2 / 3, "b": 2 / 3, "c": 2 / 3, "d": 2.0})
