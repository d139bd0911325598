"""Structured Streaming jobs over landed tables, and the batch incremental
load that shares their state handling.

Each stream reads a landed table with a fixed schema as a file stream and
runs to the end of what has landed (``availableNow``), checkpointing its
progress under the session's checkpoint directory.  Work per micro-batch
is done in ``foreachBatch`` against written state tables, or by Spark's
own stateful aggregation, so results do not depend on how the input is cut
into batches and survive stops and restarts.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from surveyframe.functions.records import with_csv_cells
from surveyframe.operators.catalog import current_catalog, survey_catalog
from surveyframe.operators.exports import file_headers
from surveyframe.operators.landing import rollup_job_status
from surveyframe.operators.responses import header_width, read_end_date
from surveyframe.sources.exports import RECORD_COLUMNS, read_export_archives
from surveyframe.sources.shared import new_state_dir
from surveyframe.streaming.store import ResponseStore, VersionedTable, landing_batches

# ------------------------------------------------------------------ sources


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A landed parquet table (a folder of files, or a single file) as a
    stream, oldest files first.  A single file is read through its folder
    with a file-name filter, as file streams watch folders."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def run_to_end(
    stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None], output_mode: str = "append"
) -> StreamingQuery:
    """Run ``on_batch`` over everything landed so far, then stop.  Rerunning
    with the same checkpoint continues where the last run stopped."""
    q = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


# ------------------------------------------------------------ responses


def ingest_responses(
    spark: SparkSession,
    records_path: str,
    jobs: DataFrame,
    state_dir: str,
    keep_counts: bool = False,
    files_per_batch: int | None = None,
) -> ResponseStore:
    """Keep the response table current from export records read as a
    stream; archives are not read.  ``state_dir`` holds the stream
    checkpoint and the store, so a rerun resumes."""
    schema = spark.read.parquet(records_path).schema
    store = ResponseStore(spark, f"{state_dir}/store", keep_counts=keep_counts)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store.land(batch.select(*RECORD_COLUMNS))
        store.refresh(jobs, batch_id)

    run_to_end(file_stream(spark, records_path, schema, files_per_batch), f"{state_dir}/checkpoint", on_batch)
    return store


def incremental_load(
    spark: SparkSession,
    jobs: DataFrame,
    records: DataFrame,
    archives: DataFrame,
    bounds: list[_dt.datetime],
    state_dir: str,
) -> ResponseStore:
    """Load landed files batch by batch (windows of ``landed_at`` cut at
    ``bounds``), archives decoded into records.  Batches already recorded
    in the store are skipped, so a rerun after a stop resumes."""
    store = ResponseStore(spark, f"{state_dir}/store")
    done = store.loaded.latest_version()
    for i, (r, a) in enumerate(landing_batches(records, archives, bounds)):
        if done is not None and i <= done:
            continue
        decoded = read_export_archives(a, spread=False).select(*RECORD_COLUMNS)
        store.land(r.select(*RECORD_COLUMNS).unionByName(decoded))
        store.refresh(jobs, i)
    return store


def quarter_bounds(spark: SparkSession, records: DataFrame, archives: DataFrame) -> list[_dt.datetime]:
    """Quarter starts between the first and last landing, as batch bounds."""
    span = records.select("landed_at").unionByName(archives.select("landed_at")).agg(
        F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")
    ).first()
    if span is None or span["lo"] is None:
        return []
    lo, hi = span["lo"], span["hi"]
    out = []
    y, m = lo.year, ((lo.month - 1) // 3 + 1) * 3 + 1
    while True:
        if m > 12:
            y, m = y + 1, m - 12
        b = _dt.datetime(y, m, 1)
        if b > hi:
            break
        out.append(b)
        m += 3
    return out


# ------------------------------------------------------------ late arrivals

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("survey_id", T.StringType()),
        T.StructField("response_id", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("end_at", T.TimestampNTZType()),
    ]
)


def _utc_end(text: F.Column) -> F.Column:
    """EndDate text 'YYYY-MM-DD HH:MM:SS' (UTC) as a wall-clock timestamp,
    comparable with the UTC ``landed_at`` without time-zone shifts."""
    return read_end_date(text)


def late_arrivals(spark: SparkSession, records_path: str, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per survey and end day, distinct responses that first landed within
    48 hours of ending and those that landed later.

    Each micro-batch reads its files' headers (a landing arrives whole in
    one batch), takes every response record's id and EndDate, and appends
    the earliest arrival per response to the arrivals state; the report
    reduces that state to each response's first arrival."""
    schema = spark.read.parquet(records_path).schema
    arrivals = f"{state_dir}/arrivals"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        heads = file_headers(batch.select("export_id", "record_no", "record")).select(
            "export_id", "names", "rid_pos", "end_pos"
        ).persist()
        if heads.isEmpty():
            heads.unpersist()
            return
        width = header_width(heads, "key_width")
        body = batch.filter(F.col("record_no") >= 3).join(heads.select("export_id", "rid_pos", "end_pos"), "export_id")
        body = with_csv_cells(body, "record", "__key", width)
        rows = body.select(
            "survey_id",
            F.get(F.col("__key"), F.col("rid_pos")).alias("response_id"),
            "landed_at",
            _utc_end(F.get(F.col("__key"), F.col("end_pos"))).alias("end_at"),
        ).filter(F.col("response_id").isNotNull() & F.col("end_at").isNotNull())
        first = rows.groupBy("survey_id", "response_id").agg(F.min(F.struct("landed_at", "end_at")).alias("a"))
        first.select("survey_id", "response_id", "a.landed_at", "a.end_at").write.mode("overwrite").parquet(
            f"{arrivals}/batch={batch_id}"
        )
        heads.unpersist()

    run_to_end(file_stream(spark, records_path, schema, files_per_batch), f"{state_dir}/checkpoint", on_batch)
    if _has_files(spark, arrivals):
        state = spark.read.parquet(arrivals).select(*[f.name for f in ARRIVAL_SCHEMA.fields])
    else:
        state = spark.createDataFrame([], ARRIVAL_SCHEMA)
    return late_report(state)


def _has_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def late_report(arrivals: DataFrame) -> DataFrame:
    """Reduce arrivals to each response's first landing and count on-time
    and late responses per survey and end day."""
    first = arrivals.groupBy("survey_id", "response_id").agg(F.min(F.struct("landed_at", "end_at")).alias("a"))
    lag = F.expr("timestampdiff(MICROSECOND, a.end_at, a.landed_at)")
    late = lag > F.lit(48 * 3600 * 1_000_000)
    end_day = F.to_date(F.col("a.end_at"))
    return first.groupBy("survey_id", end_day.alias("end_day")).agg(
        F.count(F.when(~late, 1)).alias("on_time"), F.count(F.when(late, 1)).alias("late")
    )


# ------------------------------------------------------------ job status


def export_status_stream(spark: SparkSession, jobs_path: str, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Export job outcomes per survey, maintained by a stateful streaming
    aggregation per pull (the state store is checkpointed)."""
    schema = spark.read.parquet(jobs_path).schema
    jobs = file_stream(spark, jobs_path, schema, files_per_batch)
    per_pull = jobs.groupBy("survey_id", "pull_id").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count(F.when(F.col("status") == "complete", 1)).alias("complete"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancelled"),
        F.count(F.when(F.col("status") == "in progress", 1)).alias("in_progress"),
        F.max("requested_at").alias("last_requested_at"),
    )
    table = VersionedTable(spark, f"{state_dir}/pulls", _schema_of(per_pull))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    run_to_end(per_pull, f"{state_dir}/checkpoint", on_batch, output_mode="complete")
    return rollup_job_status(table.read())


# ------------------------------------------------------------ catalog


def catalog_upsert_stream(spark: SparkSession, pages_path: str, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Current catalog upserted from catalog pages read as a stream; the
    per-survey state keeps the newest element by (fetched_at, page_id,
    element_pos), so a late older page never overwrites a newer row."""
    schema = spark.read.parquet(pages_path).schema
    pages = file_stream(spark, pages_path, schema, files_per_batch)
    rows = survey_catalog(pages).filter(F.col("survey_id").isNotNull())
    state = rows.groupBy("survey_id").agg(
        F.max(
            F.struct(
                F.struct("fetched_at", "page_id", "element_pos").alias("k"),
                "survey_name",
                "is_active",
                "created",
                "last_modified",
            )
        ).alias("v"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    table = VersionedTable(spark, f"{state_dir}/catalog", _schema_of(state))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    run_to_end(state, f"{state_dir}/checkpoint", on_batch, output_mode="complete")
    return current_catalog(table.read())


def _schema_of(df: DataFrame) -> T.StructType:
    return df.schema


def fresh_state(spark: SparkSession, name: str) -> str:
    """A new state folder for one run of a stream."""
    return new_state_dir(spark, name)
