"""Durable state for incremental and streaming loads.

All state lives under one folder inside the cluster's shared checkpoint
directory (``spark.checkpoint.dir``, read from the session): tables are
written, never kept only in memory, so a load survives lost executors and
restarts, and each written table also cuts the lineage of the next step.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyframe.operators.exports import Landing
from surveyframe.operators.responses import RESPONSE_COLUMNS, align_answers, keyed
from surveyframe.operators.summaries import choice_counts
from surveyframe.sources.exports import RECORD_COLUMNS
from surveyframe.sources.shared import no_rows

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("survey_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("record", T.StringType()),
    ]
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions ``v=<n>`` under ``path`` (those with _SUCCESS)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(path)
    fs = base.getFileSystem(conf)
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


class VersionedTable:
    """A small table rewritten whole at each step as ``<path>/v=<n>``.

    Readers take the newest committed version, so a step that fails midway
    leaves the previous version in force, and rewriting version ``n`` again
    (a replayed batch) gives the same table."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def latest_version(self) -> int | None:
        v = _versions(self.spark, self.path)
        return v[-1] if v else None

    def read(self, before: int | None = None) -> DataFrame:
        """The newest version (older than ``before`` when given)."""
        versions = [v for v in _versions(self.spark, self.path) if before is None or v < before]
        if not versions:
            return no_rows(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={versions[-1]}")

    def write(self, df: DataFrame, version: int) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(f"{self.path}/v={version}")


LOADED_SCHEMA = T.StructType(
    [
        T.StructField("survey_id", T.StringType()),
        T.StructField("pull_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("survey_id", T.StringType()),
        T.StructField("pull_id", T.LongType()),
        T.StructField("q_recode", T.StringType()),
        T.StructField("qid", T.StringType()),
        T.StructField("response_id", T.StringType()),
        T.StructField("num_answer", T.StringType()),
        T.StructField("txt_answer", T.StringType()),
        T.StructField("cqid", T.StringType()),
    ]
)

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("survey_id", T.StringType()),
        T.StructField("pull_id", T.LongType()),
        T.StructField("qid", T.StringType()),
        T.StructField("cqid", T.StringType()),
        T.StructField("txt_answer", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


class ResponseStore:
    """The response table kept current as export files land.

    ``landed``: every landed record, appended per batch (landing copies are
    harmless: files are read as distinct records).  ``loaded``: the pull
    whose rows each survey holds.  ``responses`` (and optionally
    ``counts``): a folder per batch, with the pulls it loaded, so that files
    do not grow in number with the surveys.  A newer loadable pull is
    written beside the rows of the one before it; readers see only loaded
    pulls, so a survey changes over at once, when ``loaded`` does, also to a
    pull without answers.  A pull older than the loaded one is ignored.

    Applying a batch again (after a stop or a retried micro-batch) gives
    the same tables, so loads resume without loss or double loading."""

    def __init__(self, spark: SparkSession, path: str, keep_counts: bool = False) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.keep_counts = keep_counts
        self.loaded = VersionedTable(spark, f"{self.path}/loaded", LOADED_SCHEMA)

    @property
    def landed_path(self) -> str:
        return f"{self.path}/landed"

    @property
    def responses_path(self) -> str:
        return f"{self.path}/responses"

    @property
    def counts_path(self) -> str:
        return f"{self.path}/counts"

    def land(self, records: DataFrame) -> None:
        """Append landed records ``(export_id, survey_id, kind, record_no,
        record)``."""
        records.select(*RECORD_COLUMNS).write.mode("append").parquet(self.landed_path)

    def landed(self) -> DataFrame:
        if not _exists(self.spark, self.landed_path):
            return no_rows(self.spark, RECORD_SCHEMA)
        return self.spark.read.schema(RECORD_SCHEMA).parquet(self.landed_path)

    def refresh(self, jobs: DataFrame, version: int) -> None:
        """Load every survey whose newest loadable pull is newer than the
        loaded one, then record the loaded pulls as ``version``."""
        landing = Landing(jobs, self.landed(), None)
        latest = landing.pulls()
        before = self.loaded.read(before=version)
        cur = before.select("survey_id", F.col("pull_id").alias("have_pull"), F.col("requested_at").alias("have_at"))
        newer = latest.join(cur, "survey_id", "left").filter(
            F.col("have_at").isNull() | (F.col("requested_at") > F.col("have_at"))
        ).drop("have_pull", "have_at").persist()
        if not newer.isEmpty():
            rows = keyed(align_answers(landing, pulls=newer)).select(*RESPONSE_COLUMNS)
            fresh = f"{self.responses_path}/batch={version}"
            rows.write.mode("overwrite").parquet(fresh)
            if self.keep_counts:
                counts = choice_counts(self.spark.read.schema(RESPONSE_SCHEMA).parquet(fresh))
                counts = counts.join(newer.select("survey_id", "pull_id"), "survey_id")
                counts.write.mode("overwrite").parquet(f"{self.counts_path}/batch={version}")
        kept = before.join(newer.select("survey_id"), "survey_id", "left_anti")
        self.loaded.write(kept.unionByName(newer.select("survey_id", "pull_id", "requested_at")), version)
        newer.unpersist()
        landing.release()

    def _of_pulls(self, path: str, schema: T.StructType, pulls: DataFrame) -> DataFrame:
        if not _exists(self.spark, path):
            return no_rows(self.spark, schema)
        rows = self.spark.read.schema(schema).parquet(path)
        return rows.join(pulls.select("survey_id", "pull_id"), ["survey_id", "pull_id"], "left_semi")

    def responses(self) -> DataFrame:
        return self._of_pulls(self.responses_path, RESPONSE_SCHEMA, self.loaded.read()).select(*RESPONSE_COLUMNS)

    def counts(self) -> DataFrame:
        counts = self._of_pulls(self.counts_path, COUNT_SCHEMA, self.loaded.read())
        return counts.select("survey_id", "qid", "cqid", "txt_answer", "n")


def landing_batches(records: DataFrame, archives: DataFrame, bounds: list[_dt.datetime]) -> list[tuple[DataFrame, DataFrame]]:
    """Landed rows split into consecutive ``landed_at`` windows."""
    edges = [None, *bounds, None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond_r = F.lit(True)
        if lo is not None:
            cond_r = cond_r & (F.col("landed_at") >= F.lit(lo).cast("timestamp_ntz"))
        if hi is not None:
            cond_r = cond_r & (F.col("landed_at") < F.lit(hi).cast("timestamp_ntz"))
        out.append((records.filter(cond_r), archives.filter(cond_r)))
    return out
