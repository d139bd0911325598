"""Incremental and streaming loads: whatever the batch cuts, stops and
restarts, the final tables equal the batch jobs over the whole input."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pandas as pd
from pyspark.sql import functions as F

from surveyframe.operators import exports as E
from surveyframe.operators import responses as R
from surveyframe.operators import summaries as S
from surveyframe.plans import jobs
from surveyframe.plans.tables import export_tables, table
from surveyframe.streaming import streams as ST


def split_files(frame: pd.DataFrame, key: str, parts: int, order=None, only=None, folder=None) -> str:
    """Write ``frame`` as ``parts`` parquet files cut on ``key``, oldest
    first by modification time, into a folder (a new one by default).
    ``only`` limits which parts are written."""
    folder = folder or tempfile.mkdtemp(prefix="landed-")
    values = sorted(frame[key].unique())
    groups = [values[i::parts] for i in range(parts)] if order == "mixed" else [
        values[i * len(values) // parts:(i + 1) * len(values) // parts] for i in range(parts)
    ]
    for i, g in enumerate(groups):
        if only is not None and i not in only:
            continue
        part = frame[frame[key].isin(g)]
        if len(part):
            path = os.path.join(folder, f"part-{i:03d}.parquet")
            part.to_parquet(path, index=False)
            os.utime(path, (time.time() + i, time.time() + i))
    return folder


def records_only(spark, folder):
    jobs_t, records, archives = export_tables(spark, folder)
    return R.survey_responses(E.Landing(jobs_t, records, archives.limit(0)))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_ingest_any_batches_and_restart(spark, small):
    recs = pd.read_parquet(f"{small}/export_records.parquet")
    jobs_t = table(spark, small, "export_jobs")
    state = tempfile.mkdtemp(prefix="ingest-")
    # the first run sees half of the files; the rest land later and the
    # second run resumes from the checkpoint
    landed = split_files(recs, "landed_at", 6, only={0, 1, 2})
    ST.ingest_responses(spark, landed, jobs_t, state, keep_counts=True, files_per_batch=1)
    split_files(recs, "landed_at", 6, only={3, 4, 5}, folder=landed)
    store = ST.ingest_responses(spark, landed, jobs_t, state, keep_counts=True, files_per_batch=2)
    expected = records_only(spark, small)
    assert same(store.responses(), expected)
    assert same(store.counts(), S.choice_counts(expected))
    # a folder for each batch at most, however many surveys there are
    assert 1 < len(os.listdir(store.responses_path)) <= 5
    assert not any(name.startswith("survey_id") for name in os.listdir(store.responses_path))


def test_incremental_load_equals_batch(spark, small):
    jobs_t, records, archives = export_tables(spark, small)
    expected = R.survey_responses(E.Landing(jobs_t, records, archives))
    months = [dt.datetime(2026, m, 1) for m in range(2, 13)]
    store = ST.incremental_load(spark, jobs_t, records, archives, months, tempfile.mkdtemp(prefix="inc-"))
    assert same(store.responses(), expected)


def test_catalog_stream_equals_batch(spark, small):
    pages = pd.read_parquet(f"{small}/catalog_pages.parquet")
    landed = split_files(pages.iloc[::-1], "page_id", len(pages), order="mixed")
    got = ST.catalog_upsert_stream(spark, landed, tempfile.mkdtemp(prefix="cat-"), files_per_batch=1)
    assert same(got, jobs.catalog_upsert(spark, small))


def test_export_status_stream_equals_batch(spark, small):
    j = pd.read_parquet(f"{small}/export_jobs.parquet")
    landed = split_files(j, "requested_at", 5)
    got = ST.export_status_stream(spark, landed, tempfile.mkdtemp(prefix="status-"), files_per_batch=1)
    assert same(got, jobs.export_job_status(spark, small))


def test_late_responses_any_batches(spark, small):
    recs = pd.read_parquet(f"{small}/export_records.parquet")
    whole = ST.late_arrivals(spark, f"{small}/export_records.parquet", tempfile.mkdtemp(prefix="late-"))
    cut = ST.late_arrivals(spark, split_files(recs, "landed_at", 5), tempfile.mkdtemp(prefix="late-"), files_per_batch=1)
    assert same(whole, cut)
    total = whole.agg(F.sum(F.col("on_time") + F.col("late"))).first()[0]
    assert total and total > 0


def test_records_alone_start_no_decoding(spark, tiny):
    jobs_t, records, _ = export_tables(spark, tiny)
    files = E.Landing(jobs_t, records, None).raw_files
    assert "MapInPandas" not in files._jdf.queryExecution().optimizedPlan().toString()
    assert files.count() == records.count()
