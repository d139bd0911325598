"""Document fingerprints as Merkle trees.

A text has sections (parted by an empty line), these have paragraphs (lines),
and these have pieces of 32 characters.  Each node's digest covers the digests
below it, so two texts are equal when their roots are, and where they differ,
the branches tell which sections and paragraphs changed.  Everything here is
built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE = 32
#: Ranges of ids within which the next document is looked up.
RANGES = 64


def tree(text: Column) -> Column:
    """Sections of paragraphs of pieces, each piece as the hash of its text.

    A null text has the tree of an empty one.
    """
    sections = F.split(F.coalesce(text, F.lit("")), "\n\n")
    return F.transform(
        sections,
        lambda section: F.transform(
            F.split(section, "\n"),
            lambda paragraph: F.transform(
                F.regexp_extract_all(paragraph, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)), lambda piece: F.xxhash64(piece)
            ),
        ),
    )


def root(nodes: Column) -> Column:
    """Digest of a whole tree, as 64 hexadecimal digits."""
    return F.sha2(F.array_join(section_digests(nodes), ","), 256)


def section_digests(nodes: Column) -> Column:
    return F.transform(nodes, lambda section: F.sha2(F.array_join(paragraph_digests(section), ","), 256))


def paragraph_digests(section: Column) -> Column:
    return F.transform(section, lambda pieces: F.md5(F.array_join(pieces.cast("array<string>"), ",")))


def fingerprint(nodes: Column) -> Column:
    """The tree as text: the root, then 8 digits a piece, with / between sections and , between paragraphs."""
    paragraphs = F.transform(
        nodes,
        lambda section: F.array_join(
            F.transform(
                section,
                lambda pieces: F.array_join(F.transform(pieces, lambda h: F.right(F.lpad(F.hex(h), 16, "0"), F.lit(8))), ""),
            ),
            ",",
        ),
    )
    return F.concat_ws(":", root(nodes), F.array_join(paragraphs, "/"))


def leaves(nodes: Column) -> Column:
    """Distinct pieces of a tree."""
    return F.array_distinct(F.flatten(F.flatten(nodes)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the larger set of leaves that both hold; 1 for two without any."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """(section, paragraph) positions, from 0, whose digests differ between two trees.

    Sections with equal digests are not looked into.
    """
    missing = F.array().cast("array<array<bigint>>")
    pairs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(a), F.size(b)) - 1),
        lambda s: F.struct(s.alias("s"), F.coalesce(F.get(a, s), missing).alias("a"), F.coalesce(F.get(b, s), missing).alias("b")),
    )
    return F.flatten(
        F.transform(
            F.filter(pairs, lambda p: p["a"] != p["b"]),
            lambda p: F.transform(
                F.filter(
                    F.sequence(F.lit(0), F.greatest(F.size(p["a"]), F.size(p["b"])) - 1),
                    lambda i: ~F.get(p["a"], i).eqNullSafe(F.get(p["b"], i)),
                ),
                lambda i: F.struct(p["s"].alias("section"), i.alias("paragraph")),
            ),
        )
    )


def next_ids(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars and next_id: the next lower id, after the lowest the highest.

    Ids are ordered within ranges, so that no task orders them all; only the
    highest id of each range passes through the driver.
    """
    ids = docs.filter("doc_id is not null").select(
        F.col("doc_id").cast("bigint"), F.coalesce(F.char_length("text"), F.lit(0)).cast("bigint").alias("n_chars")
    )
    shares = [i / RANGES for i in range(1, RANGES)]
    cuts = sorted(set(ids.agg(F.percentile_approx("doc_id", shares).alias("cuts")).first()["cuts"] or []))
    part = F.size(F.filter(F.lit(cuts).cast("array<bigint>"), lambda cut: cut < F.col("doc_id"))) if cuts else F.lit(0)
    tops = {r["part"]: r["top"] for r in ids.groupBy(part.alias("part")).agg(F.max("doc_id").alias("top")).collect()}
    order, follows = sorted(tops), [0] * (len(cuts) + 1)
    for below, above in zip([order[-1], *order] if order else [], order):
        follows[above] = tops[below]
    following = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id")))
    after = F.get(F.lit(follows).cast("array<bigint>"), F.col("part"))
    return ids.withColumn("part", part).select("doc_id", "n_chars", F.coalesce(following, after).alias("next_id"))


def edit_trial(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, and of each with its second half replaced.

    The last half of a text, rounded down, gives way to as many characters
    from the start of the next document's.  Columns: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next
    (likeness to the edited text and to the next document).  doc_id must be
    unique; rows without one are left out.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    links = next_ids(docs).withColumnRenamed("doc_id", "target")
    fillers = texts.join(links, F.col("doc_id") == F.col("next_id")).select(
        F.col("target").alias("doc_id"),
        "n_chars",
        F.expr("substring(text, 1, cast(n_chars div 2 as int))").alias("filler"),
        leaves(tree(F.col("text"))).alias("next_leaves"),
    )
    kept = F.expr("substring(text, 1, cast(n_chars - n_chars div 2 as int))")
    both = texts.join(fillers, "doc_id").withColumn("edited", F.concat(kept, "filler"))
    both = both.withColumns({"own": tree(F.col("text")), "other": tree(F.col("edited"))})
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("other")).alias("edited_fingerprint"),
        likeness(leaves(F.col("own")), leaves(F.col("other"))).alias("near_edited"),
        likeness(leaves(F.col("own")), F.col("next_leaves")).alias("near_next"),
    )
