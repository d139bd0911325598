"""Bookkeeping over export jobs and landed files: job status, landing lag,
duplicate landings, column drift between pulls, responses missing from one
side of a pull, response ids repeated in a file, pull-over-pull changes,
and the merge of every pull into one response table.

Per-file and per-pull tables are small; the record-level parts read only
the header records or the response-id cell of each record, and aggregate
on keys that include the response id, so no single survey lands in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.operators.exports import COMPLETE, Landing, column_dictionary
from surveyframe.operators.responses import RESPONSE_COLUMNS, align_answers, keyed, response_id_cells


def export_job_status(jobs: DataFrame) -> DataFrame:
    """Jobs per survey by status, pulls, fully complete pulls and the last
    request time."""
    per_pull = jobs.groupBy("survey_id", "pull_id").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count(F.when(F.col("status") == "complete", 1)).alias("complete"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancelled"),
        F.count(F.when(F.col("status") == "in progress", 1)).alias("in_progress"),
        F.max("requested_at").alias("last_requested_at"),
    )
    return rollup_job_status(per_pull)


def rollup_job_status(per_pull: DataFrame) -> DataFrame:
    """Survey-level job status from per-pull counts."""
    return per_pull.groupBy("survey_id").agg(
        F.sum("jobs").cast("bigint").alias("jobs"),
        F.sum("complete").cast("bigint").alias("complete"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.sum("cancelled").cast("bigint").alias("cancelled"),
        F.sum("in_progress").cast("bigint").alias("in_progress"),
        F.count(F.lit(1)).alias("pulls"),
        F.count(F.when(F.col("complete") == F.col("jobs"), 1)).alias("complete_pulls"),
        F.max("last_requested_at").alias("last_requested_at"),
    )


def first_landings(records: DataFrame, archives: DataFrame) -> DataFrame:
    """``(export_id, first_landed_at)`` over both landing forms."""
    r = records.groupBy("export_id").agg(F.min("landed_at").alias("t"))
    a = archives.groupBy("export_id").agg(F.min("landed_at").alias("t"))
    return r.unionByName(a).groupBy("export_id").agg(F.min("t").alias("first_landed_at"))


def export_landing_lag(jobs: DataFrame, records: DataFrame, archives: DataFrame) -> DataFrame:
    """Seconds from request to first landing of each complete export;
    ``late`` beyond one day."""
    j = jobs.filter(F.col("status") == COMPLETE).join(first_landings(records, archives), "export_id")
    micros = F.expr("timestampdiff(MICROSECOND, requested_at, first_landed_at)")
    lag = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return j.select(
        "export_id",
        "survey_id",
        "requested_at",
        "first_landed_at",
        lag.alias("lag_seconds"),
        (lag > 86400).alias("late"),
    )


def duplicate_landings(records: DataFrame, archives: DataFrame) -> DataFrame:
    """Exports landed more than once: several copies of record 0, or records
    as well as an archive."""
    copies = records.filter(F.col("record_no") == 0).groupBy("export_id").agg(
        F.count(F.lit(1)).alias("record_copies")
    )
    arch = archives.select("export_id").distinct().withColumn("in_archive", F.lit(True))
    j = copies.join(arch, "export_id", "left").select(
        "export_id", "record_copies", F.coalesce("in_archive", F.lit(False)).alias("in_archive")
    )
    return j.filter((F.col("record_copies") > 1) | ((F.col("record_copies") >= 1) & F.col("in_archive")))


def export_column_drift(landing: Landing) -> DataFrame:
    """Column names added or removed between consecutive usable labelled
    exports of a survey."""
    usable = (
        landing.usable_exports().filter(F.col("use_labels")).select(
            "export_id", "survey_id", "requested_at"
        )
    )
    ordered = usable.withColumn(
        "previous_export_id",
        F.lag("export_id").over(Window.partitionBy("survey_id").orderBy("requested_at", "export_id")),
    ).filter(F.col("previous_export_id").isNotNull())
    names = column_dictionary(landing).select("export_id", "q_recode").filter(
        F.col("q_recode").isNotNull()
    )
    newer = ordered.join(names, "export_id").select("survey_id", "export_id", "previous_export_id", "q_recode", F.lit(True).alias("in_new"))
    older = ordered.join(
        names.withColumnRenamed("export_id", "previous_export_id"), "previous_export_id"
    ).select("survey_id", "export_id", "previous_export_id", "q_recode", F.lit(True).alias("in_old"))
    both = newer.join(older, ["survey_id", "export_id", "previous_export_id", "q_recode"], "full_outer")
    change = F.when(F.col("in_old").isNull(), F.lit("added")).when(F.col("in_new").isNull(), F.lit("removed"))
    return both.select("survey_id", "export_id", "previous_export_id", "q_recode", change.alias("change")).filter(
        F.col("change").isNotNull()
    )


def response_ids(landing: Landing, exports: DataFrame, distinct_records: bool = True) -> DataFrame:
    """``(export_id, record_no, response_id)`` of every response record of
    the files listed in ``exports``.  With ``distinct_records`` false,
    landing copies are kept (for callers that take distinct ids anyway)."""
    files = landing.files() if distinct_records else landing.raw_files
    return response_id_cells(landing, files, exports).select("export_id", "record_no", "response_id")


def duplicate_responses(landing: Landing) -> DataFrame:
    """Response ids recorded more than once within one usable file."""
    usable = landing.usable_exports().select("export_id")
    ids = response_ids(landing, usable).filter(F.col("response_id").isNotNull())
    return (
        ids.groupBy("export_id", "response_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def _pull_ids(landing: Landing) -> tuple[DataFrame, DataFrame]:
    """Usable pulls and the distinct response ids of each side's file:
    ``(survey_id, pull_id, side, response_id)``."""
    pulls = landing.pulls(all_pulls=True)
    sides = pulls.select(
        "survey_id",
        "pull_id",
        F.explode(
            F.array(
                F.struct(F.col("l_export").alias("export_id"), F.lit("labelled").alias("side")),
                F.struct(F.col("c_export").alias("export_id"), F.lit("coded").alias("side")),
            )
        ).alias("s"),
    ).select("survey_id", "pull_id", "s.export_id", "s.side")
    ids = (
        response_ids(landing, sides, distinct_records=False)
        .filter(F.col("response_id").isNotNull())
        .join(F.broadcast(sides), "export_id")
        .select("survey_id", "pull_id", "side", "response_id")
        .distinct()
    )
    return pulls, ids


def export_pair_gaps(landing: Landing) -> DataFrame:
    """Response ids found in only one file of a usable pull."""
    _, ids = _pull_ids(landing)
    lab = ids.filter(F.col("side") == "labelled").select("survey_id", "pull_id", "response_id", F.lit(True).alias("l"))
    cod = ids.filter(F.col("side") == "coded").select("survey_id", "pull_id", "response_id", F.lit(True).alias("c"))
    both = lab.join(cod, ["survey_id", "pull_id", "response_id"], "full_outer")
    only = F.when(F.col("c").isNull(), F.lit("labelled")).when(F.col("l").isNull(), F.lit("coded"))
    return both.select("survey_id", "pull_id", "response_id", only.alias("only_in")).filter(
        F.col("only_in").isNotNull()
    )


def new_responses_per_pull(landing: Landing) -> DataFrame:
    """Per usable pull: responses, ids new since the survey's previous usable
    pull, and ids that disappeared."""
    pulls, ids = _pull_ids(landing)
    order = pulls.withColumn(
        "previous_pull_id",
        F.lag("pull_id").over(Window.partitionBy("survey_id").orderBy("requested_at", "pull_id")),
    ).select("survey_id", "pull_id", "previous_pull_id")
    lab = ids.filter(F.col("side") == "labelled").select("pull_id", "response_id")
    cur = lab.join(order.select("pull_id", "previous_pull_id"), "pull_id")
    prev = lab.select(F.col("pull_id").alias("previous_pull_id"), "response_id")
    new = cur.join(prev, ["previous_pull_id", "response_id"], "left_anti").groupBy("pull_id").agg(
        F.count(F.lit(1)).alias("new_responses")
    )
    # ids of the previous pull, seen from the pull that follows it
    prev_of = prev.join(order.filter(F.col("previous_pull_id").isNotNull()).select("pull_id", "previous_pull_id"), "previous_pull_id")
    dropped = prev_of.join(lab, ["pull_id", "response_id"], "left_anti").groupBy("pull_id").agg(
        F.count(F.lit(1)).alias("dropped")
    )
    totals = lab.groupBy("pull_id").agg(F.count(F.lit(1)).alias("responses"))
    return (
        order.join(totals, "pull_id", "left")
        .join(new, "pull_id", "left")
        .join(dropped, "pull_id", "left")
        .select(
            "survey_id",
            "pull_id",
            "previous_pull_id",
            F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"),
            F.coalesce("new_responses", F.lit(0)).cast("bigint").alias("new_responses"),
            F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"),
        )
    )


def responses_all_pulls(landing: Landing) -> DataFrame:
    """Every usable pull merged: each non-NULL response once, with the rows
    of the newest pull that contains it."""
    pulls = landing.pulls(all_pulls=True)
    rows = keyed(align_answers(landing, pulls=pulls, newest_only=True))
    return rows.filter(F.col("response_id").isNotNull()).select(*RESPONSE_COLUMNS)


def code_label_map(aligned: DataFrame) -> DataFrame:
    """Which label each exported code stands for, per column, with the
    number of labels seen for the code."""
    pairs = aligned.filter(
        (F.coalesce(F.col("q_recode") != "ResponseID", F.lit(True)))
        & F.col("coded").isNotNull()
        & F.col("txt_answer").isNotNull()
    )
    counts = pairs.groupBy("survey_id", "q_recode", "coded", "txt_answer").agg(F.count(F.lit(1)).alias("n"))
    labels = F.count(F.lit(1)).over(Window.partitionBy("survey_id", "q_recode", "coded"))
    return counts.withColumn("labels_for_code", labels)


def survey_inventory(
    catalog_rows: DataFrame, definitions: DataFrame, jobs: DataFrame, responses: DataFrame
) -> DataFrame:
    """One overview row per survey seen in the catalog, the definitions or
    the export jobs."""
    from surveyframe.sources.pages import definition_state

    listed = catalog_rows.filter(F.col("survey_id").isNotNull()).select("survey_id").distinct().withColumn(
        "in_catalog", F.lit(True)
    )
    defs = definitions.groupBy("survey_id").agg(
        F.max(definition_state(F.col("doc")) == "ok").alias("usable_definition")
    )
    pulls = jobs.groupBy("survey_id", "pull_id").agg(
        F.min(F.col("status") == COMPLETE).alias("all_complete")
    ).groupBy("survey_id").agg(F.count(F.when(F.col("all_complete"), 1)).alias("complete_pulls"))
    resp = responses.groupBy("survey_id").agg(
        F.count_distinct("response_id").alias("responses"), F.count(F.lit(1)).alias("cells")
    )
    ids = (
        listed.select("survey_id")
        .unionByName(definitions.select("survey_id"))
        .unionByName(jobs.select("survey_id"))
        .filter(F.col("survey_id").isNotNull())
        .distinct()
    )
    return (
        ids.join(listed, "survey_id", "left")
        .join(defs, "survey_id", "left")
        .join(pulls, "survey_id", "left")
        .join(resp, "survey_id", "left")
        .select(
            "survey_id",
            F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
            F.coalesce("usable_definition", F.lit(False)).alias("usable_definition"),
            F.coalesce("complete_pulls", F.lit(0)).cast("bigint").alias("complete_pulls"),
            F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"),
            F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
        )
    )


# Reference SQL (DuckDB, landed tables as views) for the bookkeeping jobs.

EXPORT_JOB_STATUS_SQL = """
WITH p AS (
  SELECT survey_id, pull_id, count(*) AS jobs,
         count(*) FILTER (WHERE status = 'complete') AS complete,
         count(*) FILTER (WHERE status = 'failed') AS failed,
         count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
         count(*) FILTER (WHERE status = 'in progress') AS in_progress,
         max(requested_at) AS last_requested_at
  FROM export_jobs GROUP BY survey_id, pull_id)
SELECT survey_id,
       sum(jobs)::BIGINT AS jobs, sum(complete)::BIGINT AS complete, sum(failed)::BIGINT AS failed,
       sum(cancelled)::BIGINT AS cancelled, sum(in_progress)::BIGINT AS in_progress,
       count(*)::BIGINT AS pulls, (count(*) FILTER (WHERE complete = jobs))::BIGINT AS complete_pulls,
       max(last_requested_at) AS last_requested_at
FROM p GROUP BY survey_id
"""

EXPORT_LANDING_LAG_SQL = """
WITH f AS (
  SELECT export_id, min(landed_at) AS t FROM export_records GROUP BY export_id
  UNION ALL
  SELECT export_id, min(landed_at) AS t FROM export_archives GROUP BY export_id),
g AS (SELECT export_id, min(t) AS first_landed_at FROM f GROUP BY export_id)
SELECT j.export_id, j.survey_id, j.requested_at, g.first_landed_at,
       floor(date_diff('microsecond', j.requested_at, g.first_landed_at) / 1000000.0)::BIGINT AS lag_seconds,
       floor(date_diff('microsecond', j.requested_at, g.first_landed_at) / 1000000.0) > 86400 AS late
FROM export_jobs j JOIN g ON g.export_id = j.export_id
WHERE j.status = 'complete'
"""

DUPLICATE_LANDINGS_SQL = """
WITH c AS (SELECT export_id, count(*) AS record_copies FROM export_records WHERE record_no = 0 GROUP BY export_id),
a AS (SELECT DISTINCT export_id AS a_id FROM export_archives)
SELECT c.export_id, c.record_copies::BIGINT AS record_copies, (a.a_id IS NOT NULL) AS in_archive
FROM c LEFT JOIN a ON a.a_id = c.export_id
WHERE c.record_copies > 1 OR (c.record_copies >= 1 AND a.a_id IS NOT NULL)
"""
