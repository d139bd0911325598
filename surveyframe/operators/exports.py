"""Export files, their headers, quarantine and pull selection.

An export job asks the survey service for a labelled or a coded CSV export;
one *pull* requests both.  A landed file yields records 0 (column names),
1 (question texts), 2 (import ids) and responses from record 3 on.  This
module decides which files are usable and which pull of each survey feeds
the response table.  Every table here is small (one row per file or per
pull) except the record scans, which are filtered to header records before
they are aggregated.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyframe.functions.keys import resolve_qid
from surveyframe.functions.records import column_names, import_ids, split_record
from surveyframe.sources.exports import DECODED_SCHEMA, RECORD_COLUMNS, decode_archives, distinct_records
from surveyframe.sources.shared import no_rows

FAILED = ("failed", "cancelled")
UNFINISHED = "in progress"
COMPLETE = "complete"


def file_headers(files: DataFrame) -> DataFrame:
    """Per file: ``names`` (deduplicated column names), ``imports`` (ImportId
    per column), ``header_ok`` (records 0, 1 and 2 exist and records 0 and 2
    have as many cells), and the positions of the ResponseID and EndDate
    columns (NULL when absent).  Only records 0 to 2 are read."""
    head = (
        files.filter(F.col("record_no") <= 2)
        .groupBy("export_id")
        .agg(
            F.max(F.when(F.col("record_no") == 0, F.col("record"))).alias("h0"),
            F.max(F.when(F.col("record_no") == 2, F.col("record"))).alias("h2"),
            F.count_distinct("record_no").alias("n_head"),
        )
    )
    names = column_names(F.col("h0"))
    width = F.size(split_record(F.col("h0")))
    ok = (
        (F.col("n_head") == 3)
        & F.col("h0").isNotNull()
        & F.col("h2").isNotNull()
        & (width == F.size(split_record(F.col("h2"))))
    )
    staged = head.select(
        "export_id",
        names.alias("names"),
        F.coalesce(ok, F.lit(False)).alias("header_ok"),
        F.col("h2"),
    )
    return staged.select(
        "export_id",
        "names",
        import_ids(F.col("h2"), F.size("names")).alias("imports"),
        "header_ok",
        _position(F.col("names"), "ResponseID").alias("rid_pos"),
        _position(F.col("names"), "EndDate").alias("end_pos"),
    )


def _position(names: Column, name: str) -> Column:
    p = F.array_position(names, F.lit(name))
    return F.when(p > 0, (p - 1).cast("int"))


def landed_exports(records: DataFrame) -> DataFrame:
    """Export ids present in ``export_records`` (reads one column)."""
    return records.select("export_id").distinct().withColumn("in_records", F.lit(True))


class Landing:
    """The landed export tables of one run and the small tables derived
    from them, each built once and shared by every job of the run.

    * archives whose export never landed as records are decoded once (one
      Python pass) and kept;
    * ``headers``: one row per landed file (names, import ids, positions);
    * ``detail``: one row per export job with its quarantine reason and the
      landing form of its file.

    The per-file and per-job tables are persisted; they hold one row per
    file or job, not per record."""

    def __init__(self, jobs: DataFrame, records: DataFrame, archives: DataFrame | None) -> None:
        self.jobs = jobs
        self.records = records
        self.in_records = landed_exports(records)
        if archives is None:  # all files landed as records
            self.archives = self.decoded = no_rows(jobs.sparkSession, DECODED_SCHEMA)
        else:
            self.archives = archives
            unlanded = archives.join(self.in_records, "export_id", "left_anti")
            self.decoded = decode_archives(unlanded).persist(StorageLevel.MEMORY_AND_DISK)
        self.archive_records = self.decoded.filter(F.col("record_no").isNotNull()).select(*RECORD_COLUMNS)
        self.raw_files = records.select(*RECORD_COLUMNS).unionByName(self.archive_records)
        self._headers: DataFrame | None = None
        self._detail: DataFrame | None = None

    @property
    def headers(self) -> DataFrame:
        """Header facts of every landed file (see :func:`file_headers`)."""
        if self._headers is None:
            self._headers = file_headers(self.raw_files).persist(StorageLevel.MEMORY_AND_DISK)
        return self._headers

    def files(self) -> DataFrame:
        """Every landed file as distinct records."""
        return distinct_records(self.records).unionByName(self.archive_records)

    @property
    def detail(self) -> DataFrame:
        """Every export job with ``reason`` (NULL when usable) and
        ``source`` ('records', 'archive' or NULL)."""
        if self._detail is None:
            status = self.decoded.groupBy("export_id").agg(F.max("opened").alias("opened"))
            in_archive = self.archives.select("export_id").distinct().withColumn("has_archive", F.lit(True))
            j = (
                self.jobs.join(self.in_records, "export_id", "left")
                .join(in_archive, "export_id", "left")
                .join(status, "export_id", "left")
                .join(self.headers.select("export_id", "header_ok"), "export_id", "left")
            )
            in_records = F.coalesce(F.col("in_records"), F.lit(False))
            has_archive = F.coalesce(F.col("has_archive"), F.lit(False))
            opened = F.coalesce(F.col("opened"), F.lit(False))
            reason = (
                F.when(F.col("status").isin(*FAILED), F.lit("failed"))
                .when(F.col("status") == UNFINISHED, F.lit("unfinished"))
                .when((F.col("status") == COMPLETE) & ~in_records & ~has_archive, F.lit("not_landed"))
                .when(~in_records & ~opened, F.lit("unreadable"))
                .when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("short"))
            )
            source = F.when(in_records, F.lit("records")).when(opened, F.lit("archive"))
            self._detail = j.select(
                "export_id",
                "survey_id",
                "pull_id",
                "use_labels",
                "requested_at",
                "status",
                reason.alias("reason"),
                source.alias("source"),
            ).persist(StorageLevel.MEMORY_AND_DISK)
        return self._detail

    def release(self) -> None:
        """Drop the persisted tables of this landing."""
        for df in (self.decoded, self._headers, self._detail):
            if df is not None:
                df.unpersist()

    def usable_exports(self) -> DataFrame:
        """Jobs whose file can feed the response table."""
        return self.detail.filter(F.col("reason").isNull())

    def quarantine(self) -> DataFrame:
        """Jobs that cannot feed the response table, with the first reason."""
        return self.detail.filter(F.col("reason").isNotNull()).select(
            "export_id", "survey_id", "pull_id", "status", "reason"
        )

    def pulls(self, all_pulls: bool = False) -> DataFrame:
        """Usable pulls: every one, or each survey's latest."""
        pulls = usable_pulls(self.detail)
        return pulls if all_pulls else latest_pulls(pulls)


def export_quarantine(jobs: DataFrame, records: DataFrame, archives: DataFrame) -> DataFrame:
    """Export jobs that cannot feed the response table, with the first
    reason that applies: failed, unfinished, not_landed, unreadable, short."""
    return Landing(jobs, records, archives).quarantine()


def usable_pulls(detail: DataFrame) -> DataFrame:
    """Pulls with a labelled and a coded job, neither quarantined.

    One row per pull: ``survey_id, pull_id, requested_at`` (latest of its
    jobs), and per side the export id and where its file lives."""

    pulls = detail.groupBy("survey_id", "pull_id").agg(
        F.max("requested_at").alias("requested_at"),
        F.count(F.col("reason")).alias("n_bad"),
        F.max(F.when(F.col("use_labels"), F.struct("requested_at", "export_id", "source"))).alias("l"),
        F.max(F.when(~F.col("use_labels"), F.struct("requested_at", "export_id", "source"))).alias("c"),
    )
    return pulls.filter(
        (F.col("n_bad") == 0) & F.col("l").isNotNull() & F.col("c").isNotNull()
    ).select(
        "survey_id",
        "pull_id",
        "requested_at",
        F.col("l.export_id").alias("l_export"),
        F.col("l.source").alias("l_source"),
        F.col("c.export_id").alias("c_export"),
        F.col("c.source").alias("c_source"),
    )


def latest_pulls(pulls: DataFrame) -> DataFrame:
    """Per survey, the usable pull whose jobs were requested last."""
    best = pulls.groupBy("survey_id").agg(
        F.max(
            F.struct("requested_at", "pull_id", "l_export", "l_source", "c_export", "c_source")
        ).alias("p")
    )
    return best.select("survey_id", "p.*")


def pull_sides(pulls: DataFrame) -> DataFrame:
    """One row per file of each pull: ``survey_id, pull_id, export_id,
    side ('L' labelled or 'C' coded), source``."""
    return pulls.select(
        "survey_id",
        "pull_id",
        F.explode(
            F.array(
                F.struct(F.col("l_export").alias("export_id"), F.lit("L").alias("side"), F.col("l_source").alias("source")),
                F.struct(F.col("c_export").alias("export_id"), F.lit("C").alias("side"), F.col("c_source").alias("source")),
            )
        ).alias("s"),
    ).select("survey_id", "pull_id", "s.export_id", "s.side", "s.source")


def column_dictionary(landing: Landing) -> DataFrame:
    """Column dictionary of every usable file: ``export_id, col_no, q_recode,
    import_id, qid``."""
    heads = landing.headers.join(landing.usable_exports().select("export_id"), "export_id", "left_semi")
    return heads.select(
        "export_id",
        F.posexplode(
            F.transform(
                "names", lambda q, i: F.struct(q.alias("q"), F.get(F.col("imports"), i).alias("i"))
            )
        ).alias("col_no", "c"),
    ).select(
        "export_id",
        F.col("col_no").cast("int").alias("col_no"),
        F.col("c.q").alias("q_recode"),
        F.col("c.i").alias("import_id"),
        resolve_qid(F.col("c.i"), F.col("c.q")).alias("qid"),
    )


def question_texts(landing: Landing) -> DataFrame:
    """``survey_id, q_recode, question``: the text that each survey's latest
    labelled export gives a column; NULL where it is empty."""
    labelled = landing.pulls().select("survey_id", F.col("l_export").alias("export_id"))
    texts = landing.raw_files.filter("record_no = 1").groupBy("export_id").agg(F.max("record").alias("record"))
    heads = landing.headers.select("export_id", "names").join(labelled, "export_id").join(texts, "export_id")
    heads = heads.withColumn("texts", split_record(F.col("record")))
    text = F.get("texts", F.col("col_no"))
    return heads.select("survey_id", "texts", F.posexplode("names").alias("col_no", "q_recode")).select(
        "survey_id", "q_recode", F.when(text != "", text).alias("question")
    )
