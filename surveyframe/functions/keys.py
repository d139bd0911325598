"""Key rules that tie export columns and cells to codebook entries.

Every function here maps Columns to a Column and stays a JVM-side
expression, so the rules run inside whole-stage code generation with no
Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's float() grammar restricted to ASCII: digit groups may hold single
# underscores, a fraction may stand alone, an exponent is optional, and
# inf / infinity / nan are accepted in any case.  Possessive quantifiers keep
# the Java matcher iterative on long digit strings.
_DIGITS = r"\d++(?:_\d++)*+"
FLOAT_LITERAL = (
    r"^\s*+[+-]?+(?:(?:" + _DIGITS + r"(?:\.(?:" + _DIGITS + r")?+)?+|\." + _DIGITS + r")"
    r"(?:[eE][+-]?+" + _DIGITS + r")?+|(?i:infinity|inf|nan))\s*+\z"
)


def import_id(cell: Column) -> Column:
    """ImportId of a header cell holding a JSON object such as
    ``{"ImportId":"QID4-TEXT"}``; single-quoted objects are accepted.
    NULL when the cell is empty, not an object, or has no ImportId."""
    return F.get_json_object(cell, "$.ImportId")


def resolve_qid(import_id_col: Column, name: Column) -> Column:
    """Question id of an export column: the import id when it names a
    question (contains ``QID``), else the column name itself."""
    return F.when(
        import_id_col.isNotNull() & import_id_col.contains("QID"), import_id_col
    ).otherwise(name)


def numeric_or_blank(value: Column) -> Column:
    """The value unchanged when it reads as a float literal, '' otherwise;
    NULL stays NULL."""
    return F.when(value.isNull(), F.lit(None).cast("string")).when(
        value.rlike(FLOAT_LITERAL), value
    ).otherwise(F.lit(""))


def strip_loop(cqid: Column) -> Column:
    """Drop a loop prefix such as ``2_`` from a key: when the key contains
    ``_QID``, remove ``-xyValues-x`` / ``-xyValues-y`` and keep ``QID`` and
    what follows the first ``_QID``."""
    cleaned = F.replace(
        F.replace(cqid, F.lit("-xyValues-x"), F.lit("")), F.lit("-xyValues-y"), F.lit("")
    )
    pos = F.instr(cleaned, "_QID")
    return F.when(cqid.contains("_QID"), cleaned.substr(pos + 1, F.length(cleaned))).otherwise(cqid)


def response_cqid(qid: Column, num: Column, txt: Column) -> Column:
    """Choice-question key of an aligned response cell.

    First rule that holds:
    1. a labelled answer whose screened code differs from it, on a plain
       single-choice question id: ``qid-<code up to its first dot>``;
    2. a side-by-side id (contains ``#``): the id without its last ``-part``;
    3. otherwise the id with ``-Group``, ``-Rank`` and ``-TEXT`` removed.
    A loop prefix is then stripped (see :func:`strip_loop`).
    """
    differs = num.isNull() | (num != txt)
    plain = (
        qid.contains("QID")
        & ~qid.contains("TEXT")
        & ~qid.contains("#")
        & ~qid.contains("-")
    )
    code = F.coalesce(F.substring_index(num, ".", 1), F.lit("nan"))
    rule1 = F.concat(qid, F.lit("-"), code)
    rule2 = F.regexp_replace(qid, r"-[^-]*+\z", "")
    rule3 = F.replace(
        F.replace(F.replace(qid, F.lit("-Group"), F.lit("")), F.lit("-Rank"), F.lit("")),
        F.lit("-TEXT"),
        F.lit(""),
    )
    key = (
        F.when(txt.isNotNull() & differs & plain, rule1)
        .when(qid.contains("#"), rule2)
        .otherwise(rule3)
    )
    return strip_loop(key)


def codebook_cqid(cqid: Column, field: Column, qid: Column) -> Column:
    """Codebook key: the choice key when it names a question, else the
    embedded field name, else the question id, else ''."""
    return F.when(cqid.isNotNull() & cqid.contains("QID"), cqid).otherwise(
        F.coalesce(field, qid, F.lit(""))
    )
