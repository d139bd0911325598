"""Kept tables: batches in turn, repeated batches, and writes that stop midway."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from surveyframe.operators import landing as G
from surveyframe.operators.responses import align_answers, keyed
from surveyframe.plans import jobs
from surveyframe.streaming.kept import KeptTable, refresh_codebook, upsert_catalog
from tests.compare import same_rows


def new_table(spark, buckets=16):
    return KeptTable(spark, tempfile.mkdtemp(prefix="kept-"), "survey_id", buckets)


def same(a, b):
    ok, why = same_rows(a.toPandas(), b.toPandas())
    assert ok, why


@pytest.mark.parametrize("name, change", [("catalog_pages", upsert_catalog), ("survey_definitions", refresh_codebook)])
def test_batches_in_turn(spark, small, name, change):
    landed = spark.read.parquet(f"{small}/{name}.parquet")
    middle = landed.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    early, late = landed.filter(F.col("fetched_at") <= F.lit(middle)), landed.filter(F.col("fetched_at") > F.lit(middle))
    whole = change(new_table(spark), landed)
    for batches in ([early, late], [late, early, late]):
        table = new_table(spark)
        for batch in batches:
            found = change(table, batch)
        same(whole, found)
    version = table.places.latest_version()
    change(table, landed)
    assert table.places.latest_version() == version


def test_only_touched_buckets_are_written(spark):
    table = new_table(spark)
    rows = spark.createDataFrame([(f"s{i}", i) for i in range(200)], "survey_id string, n int")
    assert table.replace(rows) == 16
    before = table._folders()
    assert table.replace(rows.filter("n = 3").withColumn("n", F.lit(-3))) == 1
    after = table._folders()
    assert sum(before[b] != after[b] for b in before) == 1
    assert sorted(r["n"] for r in table.read().collect()) == sorted([-3, *(i for i in range(200) if i != 3)])
    assert table.replace(rows.limit(0)) == 0


def test_a_stopped_write_leaves_the_table(spark, monkeypatch):
    table = new_table(spark)
    table.replace(spark.createDataFrame([("a", 1), ("b", 2)], "survey_id string, n int"))

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(table.places, "write", stop)
    with pytest.raises(RuntimeError):
        table.replace(spark.createDataFrame([("a", 10)], "survey_id string, n int"))
    assert sorted(map(tuple, table.read().collect())) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_each_response_comes_from_its_newest_pull(spark, folder, request):
    landing = jobs._landing(spark, request.getfixturevalue(folder))
    merged = G.responses_all_pulls(landing).persist()
    # the same choice, made cell by cell
    pulls = landing.pulls(all_pulls=True)
    every = keyed(align_answers(landing, pulls=pulls)).filter("response_id is not null")
    every = every.join(pulls.select("pull_id", "requested_at"), "pull_id")
    newest = every.groupBy("survey_id", "response_id").agg(F.max_by("pull_id", F.struct("requested_at", "pull_id")).alias("pull_id"))
    same(every.join(newest, ["survey_id", "response_id", "pull_id"]).select(*merged.columns), merged)
    latest = jobs.survey_responses(spark, request.getfixturevalue(folder)).filter("response_id is not null")
    known = latest.select("survey_id", "response_id").distinct()
    same(latest, merged.join(known, ["survey_id", "response_id"], "left_semi").select(*latest.columns))
