"""The long response table: one row per response and export column.

A pull holds a labelled export (choice labels) and a coded export (choice
codes) of one survey.  Cells of the two are aligned by column *name* and
response id, and each aligned cell gets its question id and the
choice-question key that joins it to the codebook.

Plan.  Records are paired before they are melted: both files' response
records are hash-partitioned on the pull (or its survey) and the response id, copies of a
landing are dropped inside that partitioning, and the two sides are joined
there (full outer, missing ids matching each other).  Only then is each
pair exploded into cells, against a per-pull column layout that is
broadcast: it is small beside the records, which would otherwise gather by
pull, the largest survey in one task.  A response crosses the network once, as
raw CSV text, instead of once per cell.  Columns that only one file has,
the ResponseID rows and the columns of files without responses are
produced from the same partitioned records without another shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.functions import keys as K
from surveyframe.functions.keys import numeric_or_blank, resolve_qid
from surveyframe.functions.records import with_csv_cells
from surveyframe.operators.exports import Landing, pull_sides

RESPONSE_COLUMNS = [
    "survey_id",
    "pull_id",
    "q_recode",
    "qid",
    "response_id",
    "num_answer",
    "txt_answer",
    "cqid",
]
ALIGN_COLUMNS = ["survey_id", "pull_id", "q_recode", "import_id", "response_id", "coded", "txt_answer"]

END_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
_END_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def read_end_date(text: Column) -> Column:
    """An EndDate cell as a timestamp when it reads as 'YYYY-MM-DD HH:MM:SS'."""
    return F.when(text.rlike(_END_DATE_SHAPE), F.try_to_timestamp(text, F.lit(END_DATE_FORMAT)).cast("timestamp_ntz"))


def header_width(heads: DataFrame, column: str = "width") -> int:
    """Widest header among ``heads`` (a per-file table): the number of
    cells a response record parse has to keep.  ``key_width`` gives the
    cells up to the ResponseID and EndDate columns instead."""
    key = F.greatest(F.coalesce(F.col("rid_pos"), F.lit(-1)), F.coalesce(F.col("end_pos"), F.lit(-1))) + 1
    widths = {"width": F.size("names"), "key_width": key}
    width = heads.agg(F.max(widths[column])).first()[0]
    return int(width or 1)


_ENTRIES = "array<struct<q:string,lpos:int,cpos:int,imp:string,kind:string>>"


def _layout(heads: DataFrame) -> DataFrame:
    """Per pull: what each pair of labelled (L) and coded (C) records emits.

    ``entries``: columns in both files (ResponseID excluded), with their
    position in each; ``l_extra``: columns only the labelled file has, plus
    the ResponseID row; ``c_extra``: columns only the coded file has;
    ``l_all``: every labelled column, for pulls whose labelled file has no
    responses.  All four share one struct type, so a pair emits its rows
    from a single explode."""
    l = heads.filter(F.col("side") == "L").select(
        "survey_id", "pull_id",
        F.col("export_id").alias("l_export"),
        F.col("names").alias("l_names"), F.col("imports").alias("l_imports"),
        F.col("rid_pos").alias("l_rid_pos"),
    )
    c = heads.filter(F.col("side") == "C").select(
        "pull_id", F.col("export_id").alias("c_export"), F.col("names").alias("c_names")
    )
    j = l.join(c, "pull_id")

    def not_id(q: Column) -> Column:
        return F.coalesce(q != "ResponseID", F.lit(True))

    def in_c(q: Column) -> Column:
        return F.coalesce(F.array_contains(F.col("c_names"), q), F.lit(False))

    def in_l(q: Column) -> Column:
        return F.coalesce(F.array_contains(F.col("l_names"), q), F.lit(False))

    def entry(q: Column, lpos: Column, cpos: Column, imp: Column, kind: str = "cell") -> Column:
        return F.struct(
            q.alias("q"),
            lpos.cast("int").alias("lpos"),
            cpos.cast("int").alias("cpos"),
            imp.cast("string").alias("imp"),
            F.lit(kind).alias("kind"),
        )

    def labelled(q: Column, i: Column) -> Column:
        cpos = F.array_position(F.col("c_names"), F.coalesce(q, F.lit(""))) - 1
        return entry(q, i, F.when(cpos >= 0, cpos), F.get(F.col("l_imports"), i))

    l_entries = F.transform(F.col("l_names"), labelled)
    id_entry = entry(
        F.lit("ResponseID"), F.lit(None), F.lit(None), F.get(F.col("l_imports"), F.col("l_rid_pos")), "id"
    )
    c_entries = F.transform(
        F.col("c_names"), lambda q, i: entry(q, F.lit(None), i, F.lit(None))
    )
    return j.select(
        "survey_id",
        "pull_id",
        "l_export",
        "c_export",
        F.filter(l_entries, lambda e: in_c(e["q"]) & not_id(e["q"])).cast(_ENTRIES).alias("entries"),
        F.concat(
            F.filter(l_entries, lambda e: ~in_c(e["q"]) & not_id(e["q"])), F.array(id_entry)
        ).cast(_ENTRIES).alias("l_extra"),
        F.filter(c_entries, lambda e: ~in_l(e["q"]) & not_id(e["q"])).cast(_ENTRIES).alias("c_extra"),
        l_entries.cast(_ENTRIES).alias("l_all"),
        F.col("c_names"),
    )


def align_answers(
    landing: Landing,
    cutoff: _dt.datetime | None = None,
    pulls: DataFrame | None = None,
    newest_only: bool = False,
    parts: int | None = None,
) -> DataFrame:
    """Aligned cells of each survey's latest usable pull.

    Columns ``survey_id, pull_id, q_recode, import_id, response_id, coded,
    txt_answer``.  With ``cutoff``, response records whose EndDate is later
    or unreadable are dropped from both files before pairing.  ``pulls``
    overrides the pull choice (one row per pull as from
    :meth:`Landing.pulls`).  With ``newest_only``, a response that several
    pulls hold is taken from the one requested last, and records without an
    id are left out; the choice is made from ids, before any record is
    expanded.  With ``parts``, the cells of each survey's latest pull lie in as
    many partitions, by survey and response id."""
    # a survey has one latest pull, so either names it
    owner = "survey_id" if pulls is None else "pull_id"
    if pulls is None:
        pulls = landing.pulls()
    sides = pull_sides(pulls).select("export_id", "survey_id", "pull_id", "side")
    heads = landing.headers.join(sides, "export_id")
    layout = _layout(heads)

    width = header_width(heads)

    files = landing.raw_files.select("export_id", "record_no", "record")
    # a few numbers per file, so that the records of other files never cross the network
    of_file = F.broadcast(heads.select("export_id", "survey_id", "pull_id", "side", "rid_pos", "end_pos"))
    resp = files.filter(F.col("record_no") >= 3).join(of_file, "export_id")
    # only the cells up to the id (and EndDate) are kept from this parse
    resp = with_csv_cells(resp, "record", "__key", header_width(heads, "key_width"))
    resp = resp.withColumn("rid", F.get(F.col("__key"), F.col("rid_pos")))
    if cutoff is not None:
        resp = resp.withColumn("__end", read_end_date(F.get(F.col("__key"), F.col("end_pos")))).filter(
            F.col("__end").isNotNull() & (F.col("__end") <= F.lit(cutoff).cast("timestamp_ntz"))
        )
        counted = resp
    else:
        counted = files.filter(F.col("record_no") >= 3).join(F.broadcast(heads.select("export_id")), "export_id")
    chosen = None
    if newest_only:
        asked = F.struct("requested_at", "pull_id")
        ids = resp.filter(F.col("rid").isNotNull()).select("survey_id", "pull_id", "rid")
        ids = ids.join(pulls.select("pull_id", "requested_at"), "pull_id")
        newest = ids.groupBy("survey_id", "rid").agg(F.max(asked).alias("newest"))
        chosen = newest.select("newest.pull_id", F.col("rid").alias("rid_key"))
    has_rows = counted.groupBy("export_id").agg(F.lit(True).alias("has_rows"))

    def side(tag: str, prefix: str) -> DataFrame:
        """One side's response records, partitioned on the pairing key,
        landing copies dropped, and the smallest record number per key."""
        rows = resp.filter(F.col("side") == tag).select(
            "survey_id", "pull_id", "record_no", "record", "rid",
            F.coalesce(F.col("rid"), F.lit("")).alias("rid_key"),
        )
        by_key = Window.partitionBy(owner, "rid_key").orderBy("record_no")
        rows = rows.repartition(parts, owner, "rid_key") if parts else rows.repartition(owner, "rid_key")
        if chosen is not None:
            rows = rows.join(chosen, ["pull_id", "rid_key"], "left_semi")
        marked = rows.select(
            "*",
            F.lag("record_no").over(by_key).alias("__prev"),
            F.min("record_no").over(Window.partitionBy(owner, "rid_key")).alias("__min"),
        )
        return marked.filter(F.col("__prev").isNull() | (F.col("__prev") != F.col("record_no"))).select(
            owner,
            "rid_key",
            F.col("rid").alias(f"{prefix}_rid"),
            F.col("record_no").alias(f"{prefix}_no"),
            F.col("__min").alias(f"{prefix}_min"),
            F.col("record").alias(f"{prefix}_record"),
        )

    lab = side("L", "l")
    cod = side("C", "c")
    pairs = lab.join(cod, [owner, "rid_key"], "full_outer")
    has_l = F.col("l_no").isNotNull()
    has_c = F.col("c_no").isNotNull()
    # an unmatched or first pairing carries the columns only one side has
    l_first = has_l & (~has_c | (F.col("c_no") == F.col("c_min")))
    c_first = has_c & (~has_l | (F.col("l_no") == F.col("l_min")))
    plan = pairs.join(F.broadcast(layout.select("pull_id", "survey_id", "entries", "l_extra", "c_extra")), owner)
    plan = with_csv_cells(with_csv_cells(plan, "l_record", "lc", width), "c_record", "cc", width)
    to_emit = F.concat(
        F.col("entries"),
        F.when(l_first, F.col("l_extra")).otherwise(F.array().cast(_ENTRIES)),
        F.when(c_first, F.col("c_extra")).otherwise(F.array().cast(_ENTRIES)),
    )
    rows = plan.select(
        "survey_id",
        "pull_id",
        F.coalesce("l_rid", "c_rid").alias("response_id"),
        F.col("l_rid"),
        "lc",
        "cc",
        F.explode(to_emit).alias("e"),
    )
    txt = F.when(F.col("e.kind") == "id", F.col("l_rid")).otherwise(F.get(F.col("lc"), F.col("e.lpos")))
    coded = F.when(F.col("e.kind") == "id", F.lit(None).cast("string")).otherwise(F.get(F.col("cc"), F.col("e.cpos")))
    aligned = rows.select(
        "survey_id",
        "pull_id",
        F.col("e.q").alias("q_recode"),
        F.col("e.imp").alias("import_id"),
        F.when(F.col("e.kind") == "id", F.col("l_rid")).otherwise(F.col("response_id")).alias("response_id"),
        coded.alias("coded"),
        txt.alias("txt_answer"),
    )

    flags_l = has_rows.withColumnRenamed("export_id", "l_export").withColumnRenamed("has_rows", "l_has")
    flags_c = has_rows.withColumnRenamed("export_id", "c_export").withColumnRenamed("has_rows", "c_has")
    empty = (
        layout.join(flags_l, "l_export", "left")
        .join(flags_c, "c_export", "left")
        .filter(F.col("l_has").isNull())
        .select("survey_id", "pull_id", "c_has", "c_names", F.explode("l_all").alias("e"))
        .filter(
            (F.coalesce(F.col("e.q"), F.lit("")) == "ResponseID")
            | F.col("c_has").isNull()
            | ~F.coalesce(F.array_contains(F.col("c_names"), F.col("e.q")), F.lit(False))
        )
        .select(
            "survey_id",
            "pull_id",
            F.col("e.q").alias("q_recode"),
            F.col("e.imp").alias("import_id"),
            F.lit(None).cast("string").alias("response_id"),
            F.lit(None).cast("string").alias("coded"),
            F.lit(None).cast("string").alias("txt_answer"),
        )
    )
    return aligned.unionByName(empty).select(*ALIGN_COLUMNS)


def keyed(aligned: DataFrame) -> DataFrame:
    """Aligned cells with ``qid``, screened ``num_answer`` and ``cqid``."""
    qid = resolve_qid(F.col("import_id"), F.col("q_recode"))
    num = numeric_or_blank(F.col("coded"))
    return aligned.select(
        "survey_id",
        "pull_id",
        "q_recode",
        qid.alias("qid"),
        "response_id",
        num.alias("num_answer"),
        "txt_answer",
    ).withColumn("cqid", K.response_cqid(F.col("qid"), F.col("num_answer"), F.col("txt_answer")))


def survey_responses(landing: Landing, cutoff: _dt.datetime | None = None, parts: int | None = None) -> DataFrame:
    """The long response table of each survey's latest usable pull:
    ``survey_id, pull_id, q_recode, qid, response_id, num_answer,
    txt_answer, cqid``.  parts: see ``align_answers``."""
    return keyed(align_answers(landing, cutoff=cutoff, parts=parts)).select(*RESPONSE_COLUMNS)


def response_cqid(landing: Landing) -> DataFrame:
    """Question id and choice-question key of every aligned cell."""
    return keyed(align_answers(landing)).select("survey_id", "pull_id", "q_recode", "response_id", "qid", "cqid")


# ------------------------------------------------------------ melted files


def melt_export(landing: Landing) -> DataFrame:
    """Every usable file as long cells: one row per response record and
    column other than ResponseID: ``export_id, record_no, q_recode,
    response_id, value``."""
    usable = landing.usable_exports().select("export_id")
    heads = (
        landing.headers.join(usable, "export_id", "left_semi").select("export_id", "names", "rid_pos")
    )
    body = landing.files().filter(F.col("record_no") >= 3).join(heads, "export_id")
    body = with_csv_cells(body, "record", "cells", header_width(heads))
    return body.select(
        "export_id",
        "record_no",
        F.get(F.col("cells"), F.col("rid_pos")).alias("response_id"),
        "cells",
        F.posexplode("names").alias("pos", "q_recode"),
    ).filter(F.coalesce(F.col("q_recode") != "ResponseID", F.lit(True))).select(
        "export_id",
        "record_no",
        "q_recode",
        "response_id",
        F.get(F.col("cells"), F.col("pos")).alias("value"),
    )


def numeric_screen(landing: Landing) -> DataFrame:
    """Cells of coded exports with ``num_answer``: the value when it reads as
    a number, '' otherwise, NULL kept."""
    coded = landing.jobs.filter(~F.col("use_labels")).select("export_id")
    return (
        melt_export(landing)
        .join(coded, "export_id", "left_semi")
        .select("export_id", "record_no", "q_recode", "value", numeric_or_blank(F.col("value")).alias("num_answer"))
    )


def response_id_cells(landing: Landing, files: DataFrame, exports: DataFrame) -> DataFrame:
    """``(export_id, survey_id, record_no, response_id)`` of every response
    record of ``files`` whose export is listed in ``exports``."""
    heads = (
        landing.headers.join(exports.select("export_id"), "export_id", "left_semi").select(
            "export_id", "names", "rid_pos", "end_pos"
        )
    )
    # two numbers per file, so that whole records stay where they are read
    body = files.filter(F.col("record_no") >= 3).join(F.broadcast(heads.select("export_id", "rid_pos")), "export_id")
    body = with_csv_cells(body, "record", "__cells", header_width(heads, "key_width"))
    return body.select(
        "export_id",
        "survey_id",
        "record_no",
        F.get(F.col("__cells"), F.col("rid_pos")).alias("response_id"),
    )
