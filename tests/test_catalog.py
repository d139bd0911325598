"""Successors of crawled pages against a search of all pairs."""

from __future__ import annotations

import datetime as dt
import json
import random

from surveyframe.operators.catalog import page_successors


def test_successor_is_earliest_fetch_not_before(spark):
    draw = random.Random(7)
    pages = []
    for page in range(120):
        at = dt.datetime(2026, 1, 1, 0, draw.randrange(12))
        follows = draw.choice([None, "a", "b", "c", "d"])
        pages.append((page, draw.choice("abc"), at, json.dumps({"result": {"elements": [], "nextPage": follows}})))
    expected = {}
    for page, _, at, body in pages:
        follows = json.loads(body)["result"]["nextPage"]
        later = [(t, p) for p, url, t, _ in pages if url == follows and t >= at and p != page]
        if later:
            expected[page] = min(later)[1]
    # a page that landed twice changes nothing
    table = spark.createDataFrame(pages + pages[:9], "page_id bigint, page_url string, fetched_at timestamp_ntz, body string")
    got = page_successors(table).collect()
    assert len(got) == len(expected) and {r.page_id: r.succ for r in got} == expected
