"""Search of benchmark passages in training documents.

Words are lower-cased runs of letters and digits.  Each benchmark item gives
its windows of 13 consecutive words; an item of fewer words is one window.
The windows' hashes go to the executors as a set; documents are scanned once,
in Arrow batches, without a shuffle, and every hit is verified word by word.
Benchmarks of more than ``windows_per_pass`` windows are scanned for in
several passes, so that what is broadcast stays bounded whatever their size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.llm.words import ALPHANUMERIC, Words, ngrams, split_words, text_blocks, within_rows
from surveyframe.sources.shared import state_root

WINDOW = 13
WINDOWS_PER_PASS = 200_000

SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint, words array<struct<first: int, end: int>>, "
    "spans array<struct<start: int, end: int>>, items array<string>"
)


def window_text(words: Words, first: int, end: int) -> bytes:
    """Words first to end, lower-cased and joined by spaces."""
    return b" ".join(words.data[words.starts[i] : words.ends[i]].tobytes().lower() for i in range(first, end))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """One row per item and distinct window: item, n (words), hash, window.

    Items without words, and null texts, give none.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_blocks(batch.column(1)):
                words = split_words(data, offsets, ALPHANUMERIC)
                rows = []
                for r, count in enumerate(words.counts.tolist()):
                    n = min(WINDOW, count)
                    for i in range(words.bounds[r], words.bounds[r] + (count - n + 1 if n else 0)):
                        code = int(ngrams(words.hashes[i : i + n], n).astype(np.int64)[0])
                        rows.append((batch.column(0)[at + r].as_py(), n, code, window_text(words, i, i + n)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, out_types)],
                    ["item", "n", "hash", "window"],
                )

    out_types = [pa.string(), pa.int32(), pa.int64(), pa.binary()]
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    return items.mapInArrow(windows, "item string, n int, hash bigint, window binary").distinct()


class WindowSet:
    """Windows to look for, by their number of words."""

    #: Bits of a hash that a first, cheap test looks at.
    BITS = 20

    def __init__(self, rows) -> None:
        self.items: dict[tuple[int, bytes], list[str]] = defaultdict(list)
        hashes = defaultdict(set)
        for r in rows:
            self.items[r["n"], bytes(r["window"])].append(r["item"])
            hashes[r["n"]].add(r["hash"] & (1 << 64) - 1)
        self.hashes = {n: np.array(sorted(h), np.uint64) for n, h in hashes.items()}

    def find(self, words: Words) -> Iterator[tuple[int, int, list[str]]]:
        """Yield (first word, end word, items) of each occurrence."""
        for n, known in self.hashes.items():
            here = ngrams(words.hashes, n)
            maybe = np.zeros(1 << self.BITS, bool)
            maybe[known >> np.uint64(64 - self.BITS)] = True
            at = np.flatnonzero(maybe[here >> np.uint64(64 - self.BITS)])
            at = at[np.isin(here[at], known)]
            for i in at[within_rows(words, n)[at]].tolist():
                items = self.items.get((n, window_text(words, i, i + n)))
                if items:
                    yield i, i + n, items


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _scan(docs: DataFrame, windows, again: bool, more: bool) -> DataFrame:
    """One pass over ``docs`` (doc_id, text), with what each document holds of the broadcast windows.

    again: docs come from an earlier pass, whose finds are added to.  more:
    another pass follows, so texts are passed on.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for at, data, offsets in text_blocks(batch.column(1)):
                words = split_words(data, offsets, ALPHANUMERIC)
                n = len(offsets) - 1
                found, items = defaultdict(list), defaultdict(set)
                if again:
                    earlier = (batch[c].slice(at, n).to_pylist() for c in ("words", "items"))
                    for r, (spans, names) in enumerate(zip(*earlier)):
                        if names:
                            found[r] += [(s["first"] + words.bounds[r], s["end"] + words.bounds[r]) for s in spans]
                            items[r].update(names)
                for first, end, names in windows.value.find(words):
                    r = int(np.searchsorted(words.bounds, first, "right")) - 1
                    found[r].append((first, end))
                    items[r].update(names)
                in_words, in_text = [[]] * n, [[]] * n
                for r, spans in found.items():
                    text = data[offsets[r] : offsets[r + 1]].tobytes()
                    merged = _union(spans)
                    in_words[r] = [(a - words.bounds[r], b - words.bounds[r]) for a, b in merged]
                    cuts = [(words.starts[a] - offsets[r], words.ends[b - 1] - offsets[r]) for a, b in merged]
                    in_text[r] = [(len(text[:a].decode()), len(text[:b].decode())) for a, b in cuts]
                pairs = [pa.list_(pa.struct([(a, pa.int32()), ("end", pa.int32())])) for a in ("first", "start")]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(at, n),
                        pa.array(words.counts, pa.int64()),
                        pa.array([[{"first": a, "end": b} for a, b in x] for x in in_words], pairs[0]),
                        pa.array([[{"start": a, "end": b} for a, b in x] for x in in_text], pairs[1]),
                        pa.array([sorted(items[r]) if r in items else [] for r in range(n)], pa.list_(pa.string())),
                        *([batch.column(1).slice(at, n)] if more else []),
                    ],
                    ["doc_id", "n_words", "words", "spans", "items", *(["text"] if more else [])],
                )

    found = [F.col("words"), F.col("items")] if again else []
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *found)
    return docs.mapInArrow(scan, SCAN_SCHEMA + ", text string" * more)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """What each document holds of the benchmark's windows.

    One row per document: doc_id, n_words, n_hit (words inside any occurrence
    of a window), spans (the same passages as code points of the text, end
    exclusive), items (ids of the benchmark items found, as sorted strings),
    contaminated (a twentieth of the words or more are hit).  A null or empty
    text has no words and no hits.  The result is the same for any number of
    passes, with repeated and null ids too.
    """
    sc = docs.sparkSession.sparkContext
    state_root(docs.sparkSession)
    windows = benchmark_windows(benchmark)
    total = windows.count()
    passes = max(1, -(-total // windows_per_pass))
    if passes > 1:
        windows = windows.checkpoint()
    found = docs
    for k in range(passes):
        part = windows.filter(F.pmod(F.col("hash"), F.lit(passes)) == k) if passes > 1 else windows
        more = k + 1 < passes
        found = _scan(found, sc.broadcast(WindowSet(part.toLocalIterator())), again=k > 0, more=more)
        if more:
            found = found.checkpoint()
    # length of a union of spans: each span counts from where the earlier ones end
    covered = F.aggregate(
        F.array_sort("words"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["to"], s["first"]))).alias("n"),
            F.greatest(a["to"], s["end"]).alias("to"),
        ),
        lambda a: a["n"].cast("bigint"),
    )
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        "spans",
        "items",
        ((covered > 0) & (20 * covered >= F.col("n_words"))).alias("contaminated"),
    )
