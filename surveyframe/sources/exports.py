"""Scans of landed response exports.

Exports land in two forms: as CSV records (``export_records``, one row per
record) and as ZIP archives (``export_archives``, one row per file whose
first member is the CSV).  Both are brought to the same record form
``(export_id, survey_id, kind, record_no, record)``; a *file* is the distinct
records of an export, taken from ``export_records`` when it landed there
and from the archive otherwise.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyframe.functions.records import split_record, strip_bom

RECORD_COLUMNS = ["export_id", "survey_id", "kind", "record_no", "record"]

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("survey_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("record", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("opened", T.BooleanType()),
    ]
)

# records handed back to Spark per pandas frame while decoding one archive
_CHUNK = 20_000


def split_csv_records(text: str) -> list[str]:
    """Split CSV text into records at line ends (CRLF or LF) outside double
    quotes.  Line breaks inside quotes stay in the record; the final empty
    record after the last line end is not returned."""
    if text == "":
        return []
    out: list[str] = []
    pending: list[str] = []
    quotes = 0
    for line in text.split("\n"):
        pending.append(line)
        quotes += line.count('"')
        if quotes % 2 == 0:
            rec = "\n".join(pending)
            out.append(rec[:-1] if rec.endswith("\r") else rec)
            pending = []
            quotes = 0
    if pending:
        out.append("\n".join(pending))
    if out and out[-1] == "" and text.endswith("\n"):
        out.pop()
    return out


# what zipfile raises for files cut short, damaged or packed by unknown methods
_UNREADABLE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    OSError,
    EOFError,
    KeyError,
    ValueError,
    RuntimeError,
    NotImplementedError,
)


def _first_member_text(blob: bytes) -> str | None:
    try:
        with zipfile.ZipFile(io.BytesIO(blob)) as zf:
            names = zf.namelist()
            if not names:
                return None
            return zf.read(names[0]).decode("utf-8")
    except _UNREADABLE:
        return None


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in DECODED_SCHEMA.fields]
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            text = _first_member_text(row.archive)
            if text is None:
                yield pd.DataFrame(
                    [[row.export_id, row.survey_id, row.kind, None, None, row.landed_at, False]],
                    columns=cols,
                )
                continue
            records = split_csv_records(text)
            if not records:
                yield pd.DataFrame(
                    [[row.export_id, row.survey_id, row.kind, None, None, row.landed_at, True]],
                    columns=cols,
                )
                continue
            for start in range(0, len(records), _CHUNK):
                part = records[start : start + _CHUNK]
                yield pd.DataFrame(
                    {
                        "export_id": row.export_id,
                        "survey_id": row.survey_id,
                        "kind": row.kind,
                        "record_no": pd.Series(range(start, start + len(part)), dtype="int32"),
                        "record": part,
                        "landed_at": row.landed_at,
                        "opened": True,
                    },
                    columns=cols,
                )


def decode_archives(archives: DataFrame) -> DataFrame:
    """Open each archive in a Python worker and emit its first member's
    records.  Archives that cannot be opened, or have no member, give one
    row with ``opened`` false and NULL ``record_no``; an opened archive with
    an empty member gives one row with ``opened`` true and NULL
    ``record_no``.  Archives are spread over tasks before they are opened, and only
    the columns the decoder needs cross to Python."""
    return archives.select(
        "export_id", "survey_id", "kind", "landed_at", "archive"
    ).repartition("export_id").mapInPandas(_decode_batches, DECODED_SCHEMA)


def read_export_archives(archives: DataFrame, spread: bool = True) -> DataFrame:
    """CSV records of every readable archive, in the form of
    ``export_records``: ``export_id, survey_id, kind, record_no, record,
    landed_at``.  A ZIP file cannot be split, so one task decodes each
    archive; with ``spread`` the decoded records are then hash-partitioned
    on ``(export_id, record_no)`` so later stages run wide even when one
    archive holds a large share of all rows."""
    out = (
        decode_archives(archives)
        .filter(F.col("record_no").isNotNull())
        .select("export_id", "survey_id", "kind", "record_no", "record", "landed_at")
    )
    return out.repartition("export_id", "record_no") if spread else out


def distinct_records(records: DataFrame) -> DataFrame:
    """Distinct ``export_records`` rows by ``(export_id, record_no)``; rows
    that agree on those are copies of one landing."""
    return records.select(*RECORD_COLUMNS).dropDuplicates(["export_id", "record_no"])


def record_cells(record: Column, record_no: Column) -> Column:
    """Cells of a record; the byte-order mark of record 0 is removed."""
    return split_record(F.when(record_no == 0, strip_bom(record)).otherwise(record))


def read_exports(records: DataFrame) -> DataFrame:
    """One row per cell of each distinct export record:
    ``export_id, record_no, cell_no, cell``."""
    return distinct_records(records).select(
        "export_id",
        "record_no",
        F.posexplode(record_cells(F.col("record"), F.col("record_no"))).alias("cell_no", "cell"),
    )
