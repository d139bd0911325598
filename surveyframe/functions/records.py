"""Splitting CSV export records into cells and reading their header rows.

A record is one CSV record of an export file (it may hold line breaks
inside quoted cells).  Splitting is a single ``regexp_extract_all`` plus a
``transform``, so it runs on executors inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "﻿"

# One cell: a double-quoted run (with "" escapes) or any text up to the next
# comma.  A cell starts at the beginning of the record or right after a comma.
# The quoted form is unrolled with possessive quantifiers so that cells of
# many kilobytes do not recurse in the Java matcher.
CELL_PATTERN = r'(?:^|(?<=,))("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def strip_bom(record: Column) -> Column:
    """Remove a byte-order mark at the very start of a record."""
    return F.regexp_replace(record, "^" + BOM, "")


def _unquote(cell: Column) -> Column:
    quoted = (F.length(cell) >= 2) & cell.startswith('"') & cell.endswith('"')
    inner = F.replace(cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(cell)


def split_record(record: Column) -> Column:
    """Cells of a CSV record as ``array<string>``.

    Commas inside double quotes do not split; a quoted cell loses its
    enclosing quotes and each doubled quote becomes one.  Empty cells,
    quoted or not, are NULL; all other text is kept exactly.  An empty
    record gives a single NULL cell.
    """
    raw = F.regexp_extract_all(record, F.lit(CELL_PATTERN), 1)
    cells = F.transform(raw, lambda c: F.nullif(_unquote(c), F.lit("")))
    return F.when(record == "", F.array(F.lit(None).cast("string"))).otherwise(cells)


def column_names(header: Column) -> Column:
    """Column names of an export from its first record: byte-order mark
    removed, ``ResponseId`` read as ``ResponseID``, and the second, third,
    ... occurrence of a name suffixed ``.1``, ``.2`` in order."""
    names = F.transform(
        split_record(strip_bom(header)),
        lambda n: F.when(n == "ResponseId", F.lit("ResponseID")).otherwise(n),
    )

    def dedupe(n: Column, i: Column) -> Column:
        earlier = F.size(F.filter(F.slice(names, 1, i), lambda m: m == n))
        return F.when((i == 0) | (earlier == 0), n).otherwise(
            F.concat(n, F.lit("."), earlier.cast("string"))
        )

    # the suffix pass is quadratic in the width, so only headers that
    # repeat a name take it
    return F.when(F.size(F.array_distinct(names)) == F.size(names), names).otherwise(F.transform(names, dedupe))


def import_ids(header: Column, width: Column) -> Column:
    """ImportId of every column from the third header record, padded or cut
    to ``width`` cells; NULL where a cell is missing or not such an object."""
    cells = split_record(header)
    return F.transform(
        F.array_repeat(F.lit(0), width),
        lambda _z, i: F.get_json_object(F.get(cells, i), "$.ImportId"),
    )


# Options of Spark's CSV reader that give the cell rules above: '"' quotes
# with '""' escapes, blanks kept, and empty cells (quoted or not) NULL.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


def _csv_ddl(width: int) -> str:
    return ", ".join(f"c{i} string" for i in range(max(width, 1)))


def with_csv_cells(df: DataFrame, record: str, out: str, width: int) -> DataFrame:
    """Add ``out``: the first ``width`` cells of ``record`` as an array.

    The record is parsed once into a struct column and the array is built
    from that column, so the parse is neither repeated per cell nor per
    exploded row.  The struct comes out of an ``explode`` of one element, as
    filters on the cells would else be moved below it with a parse for each
    cell they name."""
    tmp = f"__parsed_{out}"
    parsed = df.select("*", F.explode(F.array(F.from_csv(F.col(record), _csv_ddl(width), CSV_OPTIONS))).alias(tmp))
    fields = [F.col(tmp).getField(f"c{i}") for i in range(max(width, 1))]
    return parsed.withColumn(out, F.array(*fields)).drop(tmp)


def csv_cells(record: Column, width: int) -> Column:
    """The first ``width`` cells of a response record as ``array<string>``,
    parsed by Spark's native CSV reader; missing cells are NULL.

    Faster than :func:`split_record` on response records, whose useful
    width is known from the file header."""
    ddl = ", ".join(f"c{i} string" for i in range(max(width, 1)))
    parsed = F.from_csv(record, ddl, CSV_OPTIONS)
    return F.array(*[parsed.getField(f"c{i}") for i in range(max(width, 1))])
