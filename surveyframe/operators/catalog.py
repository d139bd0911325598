"""The survey catalog: one row per survey element of each landed list page,
a current catalog kept by upsert, its history, and the crawl chains of the
list pages.

Catalog pages are small (100 elements each), so the work here is narrow
scans and per-survey aggregations; nothing is gathered per brand or per
crawl.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.sources.pages import catalog_elements, has_result_object, parsed_json
from surveyframe.sources.shared import state_root

CATALOG_COLUMNS = [
    "page_id",
    "element_pos",
    "fetched_at",
    "survey_id",
    "survey_name",
    "is_active",
    "created",
    "last_modified",
]
CURRENT_COLUMNS = [
    "survey_id",
    "survey_name",
    "is_active",
    "created",
    "last_modified",
    "first_seen",
    "last_seen",
]


def survey_catalog(pages: DataFrame) -> DataFrame:
    """One row per element of every readable page, duplicates kept; texts
    exactly as landed."""
    return catalog_elements(pages).select(
        "page_id",
        F.col("element_pos").cast("int").alias("element_pos"),
        "fetched_at",
        F.col("element.id").alias("survey_id"),
        F.col("element.name").alias("survey_name"),
        F.col("element.isActive").alias("is_active"),
        F.col("element.creationDate").alias("created"),
        F.col("element.lastModified").alias("last_modified"),
    )


# --------------------------------------------------------------- upsert


def _version_key() -> Column:
    return F.struct("fetched_at", "page_id", "element_pos")


def catalog_state(catalog: DataFrame) -> DataFrame:
    """Reduce catalog rows to one merge state row per survey: the newest
    element (by fetched_at, then page_id, then element_pos) with its
    ordering key, and the first and last time the survey was listed."""
    rows = catalog.filter(F.col("survey_id").isNotNull())
    return rows.groupBy("survey_id").agg(
        F.max(
            F.struct(
                _version_key().alias("k"),
                "survey_name",
                "is_active",
                "created",
                "last_modified",
            )
        ).alias("v"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def merge_catalog_state(current: DataFrame | None, batch_rows: DataFrame) -> DataFrame:
    """Merge a batch of catalog rows into the state table.

    The merge is a per-survey maximum of the version key and a min / max of
    the listing times, so it is associative, commutative and idempotent: an
    older batch never replaces a newer row and a batch applied twice
    changes nothing."""
    incoming = catalog_state(batch_rows)
    if current is None:
        return incoming
    both = current.unionByName(incoming)
    return both.groupBy("survey_id").agg(
        F.max("v").alias("v"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def current_catalog(state: DataFrame) -> DataFrame:
    """The current catalog from a merge state table."""
    return state.select(
        "survey_id",
        F.col("v.survey_name").alias("survey_name"),
        F.col("v.is_active").alias("is_active"),
        F.col("v.created").alias("created"),
        F.col("v.last_modified").alias("last_modified"),
        "first_seen",
        "last_seen",
    )


# --------------------------------------------------------------- history


def catalog_history(pages: DataFrame) -> DataFrame:
    """Validity intervals of each survey's name and active flag.

    A version starts at a survey's first listing and wherever the
    ``(survey_name, is_active)`` pair differs from the previous listing;
    the window is per survey, whose listings are one per crawl and page."""
    rows = survey_catalog(pages).filter(F.col("survey_id").isNotNull())
    order = Window.partitionBy("survey_id").orderBy("fetched_at", "page_id", "element_pos")
    prev_name = F.lag("survey_name").over(order)
    prev_active = F.lag("is_active").over(order)
    first = F.row_number().over(order) == 1
    changed = first | ~prev_name.eqNullSafe(F.col("survey_name")) | ~prev_active.eqNullSafe(F.col("is_active"))
    starts = rows.withColumn("starts", changed).filter("starts")
    versions = Window.partitionBy("survey_id").orderBy("fetched_at", "page_id", "element_pos")
    nxt = F.lead("fetched_at").over(versions)
    return starts.select(
        "survey_id",
        F.col("fetched_at").alias("valid_from"),
        nxt.alias("valid_to"),
        "survey_name",
        "is_active",
        nxt.isNull().alias("is_current"),
    )


# --------------------------------------------------------------- chains


def _readable_pages(pages: DataFrame) -> DataFrame:
    v = parsed_json(F.col("body"))
    return pages.select(
        "page_id",
        "page_url",
        "fetched_at",
        has_result_object(v).alias("ok"),
        F.try_variant_get(v, "$.result.nextPage", "string").alias("next_page"),
    ).filter("ok").drop("ok")


def page_successors(pages: DataFrame) -> DataFrame:
    """``(page_id, succ)``: the page a crawl visits after each readable page:
    the readable page fetched from its ``nextPage`` URL with the earliest
    fetched_at not before its own (ties: smaller page_id)."""
    r = _readable_pages(pages).filter("fetched_at is not null")
    fetches = r.select(F.col("page_url").alias("url"), F.col("fetched_at").alias("at"), F.col("page_id").alias("id"))
    in_turn = Window.partitionBy("url").orderBy("at", "id")
    fetches = fetches.distinct().withColumn("after", F.lead("id").over(in_turn))
    asks = r.filter("next_page is not null").select(
        F.col("next_page").alias("url"), F.col("fetched_at").alias("at"), "page_id"
    )
    both = fetches.unionByName(asks.distinct(), allowMissingColumns=True)
    # going back in time, the least fetch so far is the earliest not before the asking page
    fetch = F.when(F.col("id").isNotNull(), F.struct("at", "id", "after"))
    found = both.withColumn("first", F.min(fetch).over(Window.partitionBy("url").orderBy(F.desc("at"))))
    # a page may name its own URL, but is not its own successor
    succ = F.when(F.col("first.id") == F.col("page_id"), F.col("first.after")).otherwise(F.col("first.id"))
    return found.filter("page_id is not null").select("page_id", succ.alias("succ")).filter("succ is not null")


def _jumps(succ: DataFrame, pages: int) -> tuple[list[DataFrame], DataFrame]:
    """Tables of the page reached after 1, 2, 4, ... hops, and those who never arrive.

    No chain is longer than there are pages, so a page that has a next one
    after that many hops leads into a cycle."""
    jumps = [succ.select("page_id", F.col("succ").alias("to"))]
    while True:
        last = jumps[-1].filter("to is not null")
        if last.isEmpty() or 1 << (len(jumps) - 1) > pages:
            return jumps, last.select("page_id")
        step = jumps[-1].alias("a").join(jumps[-1].alias("b"), F.col("a.to") == F.col("b.page_id"), "left")
        jumps.append(step.select(F.col("a.page_id").alias("page_id"), F.col("b.to").alias("to")).checkpoint())


def catalog_page_chain(pages: DataFrame) -> DataFrame:
    """Every crawl chain followed from its first page.

    Chains are walked by pointer doubling: jump tables for 1, 2, 4, ...
    hops are built with self-joins, so a chain of n pages costs O(log n)
    joins instead of n rounds.  A start is a readable page whose URL holds
    no ``offset=``; ``complete`` is true when the chain's last page has no
    next page.  Pages fetched at the same time can name each other in a
    circle; the walk then ends before it goes back to a lower page_id."""
    state_root(pages.sparkSession)
    r = _readable_pages(pages)
    succ = page_successors(pages)
    nodes = r.select("page_id", "next_page").join(succ, "page_id", "left").checkpoint()
    jumps, endless = _jumps(nodes, nodes.count())
    if not endless.isEmpty():
        circles = endless.withColumn("circle", F.lit(True))
        back = F.col("circle").isNotNull() & (F.col("succ") <= F.col("page_id"))
        nodes = nodes.join(circles, "page_id", "left").select(
            "page_id", "next_page", F.when(~back, F.col("succ")).alias("succ")
        )
        jumps, _ = _jumps(nodes.checkpoint(), nodes.count())
    # hops from each start to the end of its chain
    starts = r.filter(~F.col("page_url").contains("offset=")).select(
        F.col("page_id").alias("start_page_id"), F.col("page_id").alias("at"), F.lit(0).alias("hops")
    )
    walk = starts
    for k in range(len(jumps) - 1, -1, -1):
        j = jumps[k].select(F.col("page_id").alias("at"), F.col("to"))
        walk = walk.join(j, "at", "left").select(
            "start_page_id",
            F.coalesce("to", "at").alias("at"),
            (F.col("hops") + F.when(F.col("to").isNotNull(), F.lit(1 << k)).otherwise(0)).alias("hops"),
        )
    ends = walk.join(nodes.select(F.col("page_id").alias("at"), "next_page"), "at").select(
        "start_page_id", "hops", F.col("next_page").isNull().alias("complete")
    )
    # one row per hop, then resolve the page at each hop from its bits
    visits = ends.select(
        "start_page_id", "complete", F.explode(F.sequence(F.lit(0), F.col("hops"))).alias("hop")
    ).withColumn("page_id", F.col("start_page_id"))
    for k in range(len(jumps)):
        j = jumps[k].select(F.col("page_id").alias("pid"), F.col("to"))
        bit = (F.col("hop").bitwiseAND(F.lit(1 << k))) != 0
        visits = visits.join(j, F.col("page_id") == F.col("pid"), "left").select(
            "start_page_id", "complete", "hop", F.when(bit, F.col("to")).otherwise(F.col("page_id")).alias("page_id")
        )
    return visits.select("start_page_id", "page_id", F.col("hop").cast("int").alias("hop"), "complete")


# Reference SQL (DuckDB, landed tables as views) for the catalog jobs.

SURVEY_CATALOG_SQL = """
WITH ok AS (
  SELECT page_id, fetched_at, CAST(json_extract(body, '$.result.elements') AS JSON[]) AS els
  FROM catalog_pages
  WHERE json_valid(body) AND json_type(body, '$.result') = 'OBJECT'
    AND json_type(body, '$.result.elements') = 'ARRAY'),
e AS (SELECT page_id, fetched_at, els, generate_subscripts(els, 1) AS i FROM ok)
SELECT page_id, (i - 1)::INT AS element_pos, fetched_at,
       json_extract_string(els[i], '$.id') AS survey_id,
       json_extract_string(els[i], '$.name') AS survey_name,
       CASE WHEN json_type(els[i], '$.isActive') = 'BOOLEAN' THEN CAST(json_extract(els[i], '$.isActive') AS BOOLEAN) END AS is_active,
       json_extract_string(els[i], '$.creationDate') AS created,
       json_extract_string(els[i], '$.lastModified') AS last_modified
FROM e
"""

CATALOG_UPSERT_SQL = """
WITH c AS (""" + SURVEY_CATALOG_SQL + """),
r AS (
  SELECT *, row_number() OVER (PARTITION BY survey_id ORDER BY fetched_at DESC, page_id DESC, element_pos DESC) AS rn,
         min(fetched_at) OVER (PARTITION BY survey_id) AS first_seen,
         max(fetched_at) OVER (PARTITION BY survey_id) AS last_seen
  FROM c WHERE survey_id IS NOT NULL)
SELECT survey_id, survey_name, is_active, created, last_modified, first_seen, last_seen FROM r WHERE rn = 1
"""

CATALOG_HISTORY_SQL = """
WITH c AS (""" + SURVEY_CATALOG_SQL + """),
o AS (
  SELECT *, row_number() OVER w AS rn,
         lag(survey_name) OVER w AS prev_name, lag(is_active) OVER w AS prev_active
  FROM c WHERE survey_id IS NOT NULL
  WINDOW w AS (PARTITION BY survey_id ORDER BY fetched_at, page_id, element_pos)),
s AS (
  SELECT * FROM o
  WHERE rn = 1 OR prev_name IS DISTINCT FROM survey_name OR prev_active IS DISTINCT FROM is_active)
SELECT survey_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY survey_id ORDER BY fetched_at, page_id, element_pos) AS valid_to,
       survey_name, is_active,
       lead(fetched_at) OVER (PARTITION BY survey_id ORDER BY fetched_at, page_id, element_pos) IS NULL AS is_current
FROM s
"""

READ_CATALOG_PAGES_SQL = """
SELECT page_id, brand_id, page_url, fetched_at,
       coalesce(json_valid(body) AND json_type(body, '$.result') = 'OBJECT', false) AS readable,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.meta.httpStatus') END AS http_status,
       CASE WHEN coalesce(json_valid(body) AND json_type(body, '$.result') = 'OBJECT', false)
            THEN json_extract_string(body, '$.result.nextPage') END AS next_page,
       CASE WHEN coalesce(json_valid(body) AND json_type(body, '$.result') = 'OBJECT', false)
             AND json_type(body, '$.result.elements') = 'ARRAY'
            THEN json_array_length(body, '$.result.elements')::INT END AS n_elements
FROM catalog_pages
"""
