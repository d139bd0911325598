"""Credentials in texts: fixed patterns, and formats learned from what they find.

Three patterns find credentials that a name or a plain format gives away.
Their matches are labelled examples: for each kind, a prefix tree of examples
is folded into a probabilistic automaton by merging states whose symbol
frequencies are statistically compatible, and another is made from ordinary
long words.  Every other long run of credential characters is then scored by
how much likelier a credential format makes it than the ordinary one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from math import log, sqrt

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.llm.schema import widened

KINDS = ("assign", "access", "hex")
ORDINARY = "ordinary"
#: Examples of each kind that an automaton is inferred from, at most.
EXAMPLES = 1_000
#: Share of the ordinary examples that are taken for ordinary words indeed.
ORDINARY_SHARE = 0.98

_ASSIGN = re.compile(
    r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
_NAMES = re.compile(r"(?ai:passw|secret|token|api_?key)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the patterns' matches, by start and kind."""
    found = []
    if _NAMES.search(text):
        found += [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in _ACCESS.finditer(text)]
    found += [(*m.span(), 2) for m in _HEX.finditer(text)]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda x: (x[0], x[2]))]


def candidates(text: str, taken: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """Long runs of credential characters that no span in taken touches."""
    at = 0
    for m in _CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if all(b <= m.start() or a >= m.end() for a, b, _ in taken[at : at + 4]):
            yield m.span()


_SIZES = {"9": 10, "a": 6, "g": 20, "A": 6, "G": 20}
_CLASSES = str.maketrans(
    "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "9" * 10 + "a" * 6 + "g" * 20 + "A" * 6 + "G" * 20,
)
_END = ""


class Automaton:
    """Probabilistic automaton inferred from example strings.

    Characters count by class (digit, hexadecimal letter, other letter, by
    case); all others stand for themselves.
    """

    def __init__(self, examples: Iterable[str], alpha: float = 0.05) -> None:
        self.bound = sqrt(0.5 * log(2 / alpha))
        self.next: list[dict[str, int]] = [{}]
        self.counts: list[dict[str, int]] = [defaultdict(int)]
        for example in examples:
            state = 0
            for symbol in example.translate(_CLASSES):
                self.counts[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.counts.append(defaultdict(int))
                state = self.next[state][symbol]
            self.counts[state][_END] += 1
        self._merge_states()

    def _compatible(self, a: int, b: int) -> bool:
        """Whether the two states' symbol frequencies, and those of their successors, could be of one state."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            m, n = sum(self.counts[a].values()), sum(self.counts[b].values())
            most = self.bound * (1 / sqrt(m) + 1 / sqrt(n))
            for s in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a].get(s, 0) / m - self.counts[b].get(s, 0) / n) > most:
                    return False
            todo += [(self.next[a][s], t) for s, t in self.next[b].items() if s in self.next[a]]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below b to the states from a on."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            for s, n in self.counts[b].items():
                self.counts[a][s] += n
            for s, t in self.next[b].items():
                if s in self.next[a]:
                    todo.append((self.next[a][s], t))
                else:
                    self.next[a][s] = t

    def _merge_states(self) -> None:
        kept, seen = [0], {0}
        edge = [(0, s) for s in sorted(self.next[0])]
        while edge:
            state, symbol = edge.pop(0)
            new = self.next[state][symbol]
            if new in seen:
                continue
            for old in kept:
                if self._compatible(old, new):
                    self.next[state][symbol] = old
                    self._fold(old, new)
                    edge += [(old, s) for s, t in sorted(self.next[old].items()) if t not in seen]
                    break
            else:
                kept.append(new)
                seen.add(new)
                edge += [(new, s) for s in sorted(self.next[new])]

    def likelihood(self, text: str) -> float:
        """Mean natural log probability of a character; unseen ones get a small share."""
        state, total = 0, 0.0
        for symbol in text.translate(_CLASSES):
            counts = self.counts[state]
            total += log((counts.get(symbol, 0) + 0.01) / (sum(counts.values()) + 1)) - log(_SIZES.get(symbol, 1))
            state = self.next[state].get(symbol, 0)
        return total / max(1, len(text))


class Formats:
    """Automata of the credential kinds against that of ordinary words."""

    def __init__(self, examples: dict[str, list[str]]) -> None:
        ordinary = examples.get(ORDINARY, [])
        self.kinds = {k: Automaton(examples[k]) for k in KINDS if examples.get(k)}
        self.ordinary = Automaton(ordinary)
        # a few of the ordinary examples may be credentials without a digit: infer anew without the likeliest
        scores = [self.score(w)[0] for w in ordinary]
        high = sorted(scores)[int(ORDINARY_SHARE * (len(scores) - 1))] if scores else 0.0
        ordinary = [w for w, score in zip(ordinary, scores) if score <= high]
        self.ordinary = Automaton(ordinary)
        self.least = max([0.5, *(self.score(w)[0] + 0.1 for w in ordinary)]) if self.kinds else float("inf")

    def score(self, text: str) -> tuple[float, str]:
        """Log-likelihood ratio a character, with the kind that gives it."""
        base = self.ordinary.likelihood(text)
        return max(((a.likelihood(text) - base, k) for k, a in self.kinds.items()), default=(float("-inf"), ""))


def examples(docs: DataFrame, size: int = EXAMPLES) -> dict[str, list[str]]:
    """Up to ``size`` distinct matches of each pattern, and as many ordinary
    words, over all texts: those with the lowest hashes."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lowest: dict[str, dict[str, int]] = defaultdict(dict)
        for batch in batches:
            for text in batch["text"]:
                spans = pattern_spans(text or "")
                found = [(k, text[a:b] if k != "assign" else _ASSIGN.match(text, a)[2]) for a, b, k in spans]
                found += [(ORDINARY, w) for w in (text[a:b] for a, b in candidates(text or "", spans)) if w.isalpha()]
                for kind, value in found:
                    lowest[kind][value] = xxhash.xxh64_intdigest(value.encode()) >> 1
            for kind, values in lowest.items():
                lowest[kind] = dict(sorted(values.items(), key=lambda x: x[1])[:size])
        rows = [(k, v, h) for k, values in lowest.items() for v, h in values.items()]
        yield pd.DataFrame(rows, columns=["kind", "value", "hash"])

    found = docs.select("text").mapInPandas(collect, "kind string, value string, hash bigint").distinct()
    order = F.row_number().over(Window.partitionBy("kind").orderBy("hash", "value"))
    out: dict[str, list[str]] = defaultdict(list)
    for row in found.withColumn("place", order).filter(F.col("place") <= size).orderBy("kind", "place").collect():
        out[row["kind"]].append(row["value"])
    return out


SPANS = "secrets array<struct<kind: string, start: int, end: int, learned: boolean>>"


def find_secrets(docs: DataFrame, learned_from: DataFrame | None = None) -> DataFrame:
    """``docs`` with a column secrets: the spans of credentials in each text.

    Spans are in code points, end exclusive, by start and kind; learned tells
    those that only the inferred formats find.  The formats are inferred from
    ``learned_from`` (by default the texts themselves).  A null or empty text
    has none.  Other columns are kept, but for one already named secrets.
    """
    docs = docs.drop("secrets")
    known = examples(docs if learned_from is None else learned_from)
    shared = docs.sparkSession.sparkContext.broadcast(Formats(known))
    at = docs.columns.index("text")
    kind = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("learned", pa.bool_())])
    )

    def scan(text: str, formats: Formats) -> list[dict]:
        spans = pattern_spans(text)
        more = []
        for a, b in candidates(text, spans):
            score, best = formats.score(text[a:b])
            if score >= formats.least:
                more.append((a, b, best, True))
        rows = sorted([(*s, False) for s in spans] + more, key=lambda s: (s[0], KINDS.index(s[2])))
        return [{"kind": k, "start": a, "end": b, "learned": new} for a, b, k, new in rows]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([scan(t.as_py() or "", shared.value) for t in batch.column(at)], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "secrets"])

    return docs.mapInArrow(apply, widened(docs, SPANS))
