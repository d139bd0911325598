"""Similarity join of documents on their sets of word 5-grams.

The n-grams have one global order, rare ones first, which is cut vertically
into fragments.  A task per fragment counts how often its n-grams occur and
gives each document's share that other documents hold too; summed over the
fragments, these partial overlaps rule out every document too unlike all
others.  Those left, one for each distinct set, meet where the rare ends of
their sets have an n-gram in common.  Their overlaps are again counted
fragment by fragment and summed per pair.

Large groups of near copies do not make all their pairs.  Each document goes to
the cell of the neighbour it shares most with (its leader), and two documents
linked to one leader are not compared: they are in one component already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.llm.components import connected_components
from surveyframe.llm.words import SPACED, mix, ngrams, split_words, text_blocks, within_rows
from surveyframe.sources.shared import state_root

N = 5
#: Documents are linked at an intersection of 75 in 100 parts of the union.
PERCENT = 75
#: N-grams that a fragment holds, about.
FRAGMENT = 2_000_000
#: Bytes that tell a fragment's n-grams apart: of its two million, some two share them.
GRAM_BYTES = 5
#: Documents of a cell that are compared at a time.
CELL_BLOCK = 1_024


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, hashes, bounds) for blocks of rows: each row's distinct n-grams, sorted.

    A text of fewer words than N has its whole sequence as its only n-gram.
    """
    for at, data, offsets in text_blocks(column):
        words = split_words(data, offsets, SPACED)
        whole = within_rows(words, N)
        hashes, rows = [ngrams(words.hashes, N)[whole]], [words.rows()[: len(whole)][whole]]
        for n in range(1, N):
            short = np.flatnonzero(words.counts == n)
            hashes.append(ngrams(words.hashes, n)[words.bounds[short]])
            rows.append(short)
        row, gram = np.concatenate(rows), np.concatenate(hashes)
        order = np.lexsort((gram, row))
        row, gram = row[order], gram[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (gram[1:] != gram[:-1])
        yield at, gram[new], np.searchsorted(row[new], np.arange(len(offsets)))


def set_sizes(docs: DataFrame) -> DataFrame:
    """doc_id and n_shingles, the size of its set, for every row."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, bounds in shingle_sets(batch.column(1)):
                n = pa.array(np.diff(bounds), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(n)), n], ["doc_id", "n_shingles"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sizes, "doc_id bigint, n_shingles bigint")


def _segments(docs: DataFrame, fragments: int) -> DataFrame:
    """Each block of documents' n-grams, cut by fragment: one row for both.

    An n-gram takes GRAM_BYTES, the lower ones of its hash, and its document's
    place in the block 2 or 4 more.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for at, grams, bounds in shingle_sets(batch.column(1)):
                own, sizes = ids[at : at + len(bounds) - 1], np.diff(bounds)
                rows = np.repeat(np.arange(len(own), dtype=np.uint32), sizes)
                # the bits above those that are kept, so that these still tell n-grams apart
                part = (grams >> np.uint64(8 * GRAM_BYTES)) % np.uint64(fragments)
                order = np.argsort(part, kind="stable")
                ends = np.searchsorted(part[order], np.arange(fragments + 1))
                out = []
                for k in range(fragments):
                    here = order[ends[k] : ends[k + 1]]
                    held, place = np.unique(rows[here], return_inverse=True)
                    place = place.astype("<u2" if len(held) < 1 << 16 else "<u4")
                    low = grams[here].astype("<u8").view("u1").reshape(-1, 8)[:, :GRAM_BYTES]
                    out.append((k, own[held].tobytes(), sizes[held].astype("<u4").tobytes(), low.tobytes(), place.tobytes()))
                yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=names), preserve_index=False)

    names = ["fragment", "ids", "sizes", "grams", "places"]
    schema = "fragment bigint, ids binary, sizes binary, grams binary, places binary"
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").filter("doc_id is not null")
    return docs.mapInArrow(cut, schema)


def _joined(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _shared(segments: DataFrame, buckets: int) -> DataFrame:
    """Per fragment and bucket of documents: the n-grams that other documents hold too.

    An n-gram's 8 highest bits become its frequency, on a scale of powers of
    the root of two, so that sorting puts rare ones first.
    """

    def count(key: tuple, table: pa.Table) -> pa.Table:
        own, size = _joined(table, "ids", "<i8"), _joined(table, "sizes", "<u4")
        grams, documents, before = [], [], 0
        for i, g, p in zip(*(table.column(c).to_pylist() for c in ("ids", "grams", "places"))):
            low = np.frombuffer(g, "u1").reshape(-1, GRAM_BYTES)
            gram = np.zeros((len(low), 8), "u1")
            gram[:, :GRAM_BYTES] = low
            grams.append(gram.view("<u8").ravel())
            documents.append(np.frombuffer(p, "<u2" if len(p) == 2 * len(low) else "<u4").astype(np.int32) + before)
            before += len(i) // 8
        gram, document = np.concatenate(grams), np.concatenate(documents)
        order = np.argsort(gram)
        gram, document = gram[order], document[order]
        starts = np.flatnonzero(np.append(True, gram[1:] != gram[:-1])[: len(gram)])
        times = np.diff(np.append(starts, len(gram)))
        times = np.repeat(times, times)
        often = times > 1
        gram, document = gram[often], document[often]
        rank = np.minimum(2 * np.log2(times[often]), 127).astype(np.uint64)
        gram = (mix(gram | np.uint64(key[0].as_py() << 48)) >> np.uint64(8)) | (rank << np.uint64(56))
        bucket = (mix(own.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((document, bucket[document]))
        gram, document = gram[order], document[order]
        cuts = np.searchsorted(bucket[document], np.arange(buckets + 1))
        rows = []
        for k in np.flatnonzero(np.diff(cuts)).tolist():
            held, runs = np.unique(document[cuts[k] : cuts[k + 1]], return_counts=True)
            parts = own[held], size[held], runs.astype("<u4"), gram[cuts[k] : cuts[k + 1]]
            rows.append((k, *(p.tobytes() for p in parts)))
        columns = zip(*rows) if rows else [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64()] + [pa.binary()] * 4)], names)

    names = ["bucket", "ids", "sizes", "runs", "grams"]
    schema = "bucket bigint, ids binary, sizes binary, runs binary, grams binary"
    return segments.groupBy("fragment").applyInArrow(count, schema)


def _candidates(shared: DataFrame) -> DataFrame:
    """Documents of which other documents hold enough: doc_id, size of the set, and its shared n-grams in order."""

    def gather(table: pa.Table) -> pa.Table:
        ids, runs = _joined(table, "ids", "<i8"), _joined(table, "runs", "<u4")
        own, first, at = np.unique(ids, return_index=True, return_inverse=True)
        size = _joined(table, "sizes", "<u4")[first].astype(np.int64)
        # an n-gram that no other document holds is in no intersection
        enough = 100 * np.bincount(at, runs, len(own)) >= PERCENT * size
        document, gram = np.repeat(at, runs), _joined(table, "grams", "<i8")
        document, gram = document[enough[document]], gram[enough[document]]
        order = np.lexsort((gram, document))
        cuts = np.searchsorted(document[order], np.append(np.flatnonzero(enough), len(own)))
        lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(gram[order]))
        return pa.table({"doc_id": own[enough], "size": size[enough], "grams": lists})

    return shared.groupBy("bucket").applyInArrow(gather, "doc_id bigint, size bigint, grams array<bigint>")


def _similar_enough(overlap: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (overlap > 0) & (100 * overlap >= PERCENT * (a + b - overlap))


def _leader_links(sets: DataFrame, cells: DataFrame) -> DataFrame:
    """cells with linked: whether a document is similar enough to its leader."""
    own = cells.join(sets, "doc_id")
    leaders = sets.select(F.col("doc_id").alias("cell"), F.col("size").alias("m"), F.col("grams").alias("other"))
    overlap = F.size(F.array_intersect("grams", "other"))
    close = (F.col("doc_id") == F.col("cell")) | (100 * overlap >= PERCENT * (F.col("size") + F.col("m") - overlap))
    return own.join(leaders, "cell").select("doc_id", "cell", close.alias("linked"))


def _compare(members: DataFrame, visitors: DataFrame) -> DataFrame:
    """Links between visitors and members of the same square of a cell.

    For each visitor, one link to the members linked to the leader is enough;
    others are given in full.
    """

    def overlaps(x: pa.Table, y: pa.Table) -> np.ndarray:
        """Common n-grams per pair, summed over fragments of the order."""
        a, b = x.column("grams").combine_chunks(), y.column("grams").combine_chunks()
        grams = [v.flatten().to_numpy() for v in (a, b)]
        values = np.intersect1d(*grams)
        common = [np.isin(g, values) for g in grams]
        rows = [np.repeat(np.arange(len(v)), v.value_lengths())[c] for v, c in zip((a, b), common)]
        columns = [np.searchsorted(values, g[c]) for g, c in zip(grams, common)]
        total, width = np.zeros((len(a), len(b)), np.float32), 4_096
        for low in range(0, len(values), width):
            parts = []
            for row, column, n in zip(rows, columns, (len(a), len(b))):
                here = (column >= low) & (column < low + width)
                part = np.zeros((n, min(width, len(values) - low)), np.float32)
                part[row[here], column[here] - low] = 1
                parts.append(part)
            total += parts[0] @ parts[1].T
        return total.astype(np.int64)

    def links(own: pa.Table, guests: pa.Table) -> pa.Table:
        found = []
        ids, linked = own.column("doc_id").to_numpy(), own.column("linked").to_numpy()
        for at in range(0, len(guests), CELL_BLOCK) if len(own) else []:
            part = guests.slice(at, CELL_BLOCK)
            near = _similar_enough(
                overlaps(part, own), part.column("size").to_numpy()[:, None], own.column("size").to_numpy()[None]
            )
            near &= part.column("doc_id").to_numpy()[:, None] != ids[None]
            main = near & linked
            first = np.zeros_like(near)
            first[np.arange(len(part)), main.argmax(1)] = main.any(1)
            x, y = np.nonzero(first | (near & ~linked))
            found.append(np.stack([part.column("doc_id").to_numpy()[x], ids[y]], 1))
        pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    keys = "cell", "row", "column"
    visitors = visitors.toDF(*visitors.columns)  # both sides come from the same sets
    return members.groupBy(*keys).cogroup(visitors.groupBy(*keys)).applyInArrow(links, "a bigint, b bigint")


def similar_links(docs: DataFrame) -> DataFrame:
    """Links a, b that connect just the documents that the join would.

    Every component of the graph of all similar pairs is connected by these
    links, and no link joins two documents that are less similar.
    """
    state_root(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(1, -(-size // (6 * FRAGMENT)))  # a word takes some 6 bytes
    sets = _candidates(_shared(_segments(docs, fragments), fragments))
    whole = F.size("grams") == F.col("size")
    sets = sets.withColumn("same", F.when(whole, F.sha2(F.col("grams").cast("string"), 256))).checkpoint()

    whole = sets.select("doc_id", "same").filter("same is not null")
    first = whole.groupBy("same").agg(F.min("doc_id").alias("b"))
    copies = whole.join(first, "same").filter("doc_id > b").select(F.col("doc_id").alias("a"), "b").checkpoint()
    # of the rare end of each set, at least one n-gram is in every large enough intersection
    rare = F.col("size") - F.ceil(F.col("size") * PERCENT / 100) + 1 - (F.col("size") - F.size("grams"))
    ends = sets.select("doc_id", F.slice("grams", 1, F.greatest(rare, F.lit(0)).cast("int")).alias("rare"))
    ends = ends.join(copies, F.col("doc_id") == F.col("a"), "left_anti").select("doc_id", F.explode("rare").alias("gram"))
    by_gram = Window.partitionBy("gram")
    ends = ends.withColumns({"leader": F.min("doc_id").over(by_gram), "last": F.max("doc_id").over(by_gram)})
    ends = ends.filter("leader < last").drop("last").checkpoint()
    met_any = ends.select("doc_id").distinct()
    sets = sets.drop("same").join(met_any, "doc_id", "left_semi").checkpoint()
    votes = ends.groupBy("doc_id", "leader").agg(F.count("*").alias("n"))
    best = F.max_by("leader", F.struct(F.when(F.col("leader") < F.col("doc_id"), F.col("n")).otherwise(0), -F.col("leader")))
    cells = _leader_links(sets, votes.groupBy("doc_id").agg(best.alias("cell"))).checkpoint()

    # who has to visit which cell: those not linked to their leader all cells that they share an n-gram
    # with, the others cells with a lower leader
    met = ends.select("doc_id", "gram").join(cells, "doc_id")
    held = met.groupBy("gram", "cell").agg(F.max("linked").alias("any_linked"))
    held = held.select("gram", F.col("cell").alias("to"), "any_linked")
    visits = met.join(held, "gram").filter("not linked or (to < cell and any_linked)")
    visits = visits.select("doc_id", F.col("to").alias("cell")).distinct().checkpoint()

    # members and visitors meet in squares of bounded sides
    sides = visits.groupBy("cell").agg(F.ceil(F.count("*") / CELL_BLOCK / 4).cast("int").alias("across"))
    downs = cells.groupBy("cell").agg(F.ceil(F.count("*") / CELL_BLOCK).cast("int").alias("down"))
    sides = sides.join(downs, "cell")
    # both sides' keys need one type: an int and a bigint go to different tasks
    place = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    members = cells.join(sides, "cell").select(
        "cell",
        place("down").alias("row"),
        F.explode(F.sequence(F.lit(0), F.col("across") - 1)).alias("column"),
        "doc_id",
        "linked",
    )
    visitors = visits.join(sides, "cell").select(
        "cell",
        F.explode(F.sequence(F.lit(0), F.col("down") - 1)).alias("row"),
        place("across").alias("column"),
        "doc_id",
    )
    found = _compare(members.join(sets, "doc_id"), visitors.join(sets, "doc_id"))
    to_leader = cells.filter("linked and doc_id != cell").select(F.col("doc_id").alias("a"), F.col("cell").alias("b"))
    return copies.unionByName(to_leader).unionByName(found)


def similar_groups(docs: DataFrame) -> DataFrame:
    """node and component for every document that is similar to another."""
    return connected_components(similar_links(docs))


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every document.

    component_id is the smallest doc_id that links reach, the document's own
    included.  A null text, or one without words, has an empty set and no
    links.  doc_id must be unique; a row without one has no component.
    """
    groups = similar_groups(docs).withColumnRenamed("node", "doc_id")
    return set_sizes(docs).join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
