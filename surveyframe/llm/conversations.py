"""Repair of chat conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or has at most one system turn followed by user
and assistant turns that alternate, from the first user to the last assistant.
Every way to get there is a path through a lattice whose nodes are (rows
used, role of the last turn kept) and whose steps are edits.  Two searches in
order of cost, one from each end, meet at the cheapest repair.  Rows are
numbered by Spark; long conversations are searched in pieces of ``PIECE``
rows on all executors, and the pieces' paths are then joined end to end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.sources.shared import state_root

#: Rows of a conversation that are searched at a time.
PIECE = 256
#: Role initials that may follow each other; "" stands before the first turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: Costs of an edit, and of leaving a turn in that is cut off.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
SPACES = " \t\n\v\f\r"


def _lattice(rows: str) -> tuple[dict, dict]:
    """Steps from each node, and to each node: cost, edit and the node at the other end.

    rows: two letters a row, the role's initial and the fault: b blank,
    d duplicate, t truncated, or a dot.
    """
    ahead, back = defaultdict(list), defaultdict(list)

    def step(start: tuple, end: tuple, cost: int, edit: str) -> None:
        ahead[start].append((cost, edit, end))
        back[end].append((cost, edit, start))

    size = len(rows) // 2
    for at in range(size + 1):
        own, fault = rows[2 * at : 2 * at + 2] or "  "
        for last, allowed in FOLLOWS.items():
            if at < size:
                step((at, last), (at + 1, last), DELETE, "D")
            for role in allowed:
                if role in ROLES:
                    step((at, last), (at, role), INSERT, "I")
                if at < size and fault not in "bd":
                    stays = CUT_OFF if fault == "t" else 0
                    if role == own:
                        step((at, last), (at + 1, role), stays, "K")
                    elif role in ROLES:
                        step((at, last), (at + 1, role), stays + REROLE, "R")
    return ahead, back


def _cheapest(steps: tuple[dict, dict], start: tuple, end: tuple) -> tuple[int, str] | None:
    """Cost and edits of the cheapest path; of equal costs, the first edits in the alphabet."""
    labels, heaps, done = ({start: (0, "")}, {end: (0, "")}), ([(0, 0, start)], [(0, 0, end)]), (set(), set())
    best = float("inf")
    # all crossings of the best cost are found before the searches stop
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, _, node = heappop(heaps[side])
        if node in done[side]:
            continue
        done[side].add(node)
        edits = labels[side][node][1]
        for more, edit, to in steps[side][node]:
            found = cost + more, edit + edits if side else edits + edit
            if to not in labels[side] or found < labels[side][to]:
                labels[side][to] = found
                # steps that cost nothing use a row, so nodes of equal cost go in the order of rows
                heappush(heaps[side], (found[0], -to[0] if side else to[0], to))
                if to in labels[1 - side]:
                    best = min(best, found[0] + labels[1 - side][to][0])
    both = labels[0].keys() & labels[1].keys()
    return min(((labels[0][n][0] + labels[1][n][0], labels[0][n][1] + labels[1][n][1]) for n in both), default=None)


@lru_cache(1 << 14)
def piece_paths(rows: str, first: bool) -> list[dict]:
    """The cheapest path through a piece from each role before it to each role after it."""
    steps, found = _lattice(rows), []
    for before in [""] if first else FOLLOWS:
        for after in FOLLOWS:
            path = _cheapest(steps, (0, before), (len(rows) // 2, after))
            if path:
                found.append({"before": before, "after": after, "cost": path[0], "edits": path[1]})
    return found


def joined_paths(pieces: list[list[dict]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a whole conversation."""
    best = {"": (0, "")}
    for paths in pieces:
        found: dict[str, tuple[int, str]] = {}
        for p in paths:
            if p["before"] in best:
                cost, edits = best[p["before"]]
                path = cost + p["cost"], edits + p["edits"]
                found[p["after"]] = min(found.get(p["after"], path), path)
        best = found
    return min(best[end] for end in ENDS if end in best)


def _clean(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, nulls in the last two read as one space, and a digest of the text."""
    texts = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select("conv_id", "turn", *texts).withColumn("digest", F.md5("text"))


def _order() -> list[Column]:
    """Turns in order, those without a number first; equal numbers by role and text digest."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _pieces(turns: DataFrame) -> DataFrame:
    """Rows of each conversation in pieces: conv_id, piece, rows (see _lattice), and figures on turn numbers."""
    end = F.rtrim("text", F.lit(SPACES))
    rows = _clean(turns).select(
        *["conv_id", "turn", "role", "digest"],
        F.when(end == "", "b").when(F.right(end, F.lit(1)).isin(*".!?"), ".").otherwise("t").alias("fault"),
    )
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(*_order())) > 1
    rows = rows.withColumn("fault", F.when((F.col("fault") != "b") & again, "d").otherwise(F.col("fault")))
    # of equal turns, the one that is no duplicate comes first
    order = Window.partitionBy("conv_id").orderBy(*_order(), F.col("fault") == "d")
    initial = F.left("role", F.lit(1))
    rows = rows.select(
        *["conv_id", "turn"],
        F.row_number().over(order).alias("n"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).cast("bigint").alias("other"),
        F.concat(F.when(initial.isin(*"sua"), initial).otherwise("?"), "fault").alias("row"),
    )
    pieces = rows.groupBy("conv_id", F.floor((F.col("n") - 1) / PIECE).alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("n", "row")))["row"].alias("rows"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        F.sum("other").alias("numbers"),
    )
    return pieces.withColumn("rows", F.array_join("rows", "")).repartition("conv_id", "piece")


def assess(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and its cheapest repair.

    turns: conv_id, turn, role, text, in any order; other columns are ignored.
    One row per conversation: conv_id, gaps (turn numbers left out), blank,
    duplicate and truncated (rows by first fault), illegal (neighbours whose
    roles may not follow each other), cost, and audit, the edits in order:
    Delete, Insert, Keep, Rerole.  Blank and duplicate rows are always
    deleted.  Null roles and texts read as one space, so that such texts are
    blank; rows without a turn come first and count for no gap.
    """
    paths = "array<struct<before: string, after: string, cost: bigint, edits: string>>"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(c, pa.int64() if c == "cost" else pa.string()) for c in ("before", "after", "cost", "edits")]))
        for batch in batches:
            found = [piece_paths(r, n == 0) for r, n in zip(batch["rows"].to_pylist(), batch["piece"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "paths"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for pieces in batch["pieces"].to_pylist():
                rows = "".join(p["rows"] for p in pieces)
                legal = sum(b in FOLLOWS.get(a, "") for a, b in zip(rows[::2], rows[2::2]))
                cost, audit = joined_paths([p["paths"] for p in pieces])
                out.append((*map(rows.count, "bdt"), len(rows) // 2 - 1 - legal, cost, audit))
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, [pa.int64()] * 5 + [pa.string()])]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["gaps"], *columns], names)

    pieces = _pieces(turns)
    key = pieces.schema["conv_id"].dataType.simpleString()
    pieces = pieces.select("conv_id", "piece", "rows", "low", "high", "numbers")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    found = pieces.mapInArrow(search, f"{schema}, paths {paths}").groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).cast("bigint").alias("gaps"),
        F.array_sort(F.collect_list(F.struct("piece", "rows", "paths"))).alias("pieces"),
    )
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    counts = ", ".join(f"{c} bigint" for c in names[1:-1])
    return found.mapInArrow(join, f"conv_id {key}, {counts}, audit string")


def repaired(turns: DataFrame, assessed: DataFrame) -> DataFrame:
    """Turns of the repaired conversations: conv_id, place (from 0), role, text and edit.

    assessed: what ``assess`` gave for the same turns.  The turns of a
    conversation come one after another and in order, in one partition.  Each
    conversation is read as a stream, so that its length asks for no memory.
    """
    state_root(turns.sparkSession)
    rows = _clean(turns).withColumn("audit", F.lit(None).cast("string"))
    # a conversation's edits come before its turns
    rows = rows.unionByName(assessed.select("conv_id", "audit"), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, place, last = "", 0, 0, ""
        for batch in batches:
            out = []
            for conv, role, text, audit in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "audit"))):
                if audit is not None:
                    edits, at, place, last = audit, 0, 0, ""
                elif edits[at] == "D":
                    at += 1
                else:
                    last = role[:1] if edits[at] == "K" else FOLLOWS[last][-1]
                    out.append((conv, place, role if edits[at] == "K" else ROLES[last], text, edits[at]))
                    at, place = at + 1, place + 1
                while at < len(edits) and edits[at] == "I":
                    last = FOLLOWS[last][-1]
                    out.append((conv, place, ROLES[last], "", "I"))
                    at, place = at + 1, place + 1
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["conv_id", "place", "role", "text", "edit"]
    key = turns.schema["conv_id"].dataType
    types = [pa.string() if key.simpleString() == "string" else pa.int64(), pa.int64(), *[pa.string()] * 3]
    rows = rows.select("conv_id", "role", "text", "audit")
    return rows.mapInArrow(apply, f"conv_id {key.simpleString()}, place bigint, role string, text string, edit string")
