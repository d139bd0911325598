"""Encoding and decoding with a word-level BPE vocabulary.

Reads the public ``tokenizer.json`` format for vocabularies that lower-case
text, drop white space and mark word ends.  Distinct words of a batch are
encoded together: an index maps each pair of neighbouring symbols to all its
positions, the pairs that occur are merged in ascending rank, and each merge
updates the lists of the pairs that it touches.  Frequent words come from a
cache of bounded size.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from surveyframe.llm.schema import widened

#: Bytes of text encoded together.
BLOCK = 4 << 20
#: Runs of text whose ids a worker keeps.
CACHE = 200_000
#: Above every rank and every pair of symbols.
NONE = 1 << 62

_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = regex.compile(f"[^{_SPACE}]+")
# str.split() also splits on these four, which are not white space in Unicode
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def read_definition(folder: str, name: str = "word_bpe_49k.json") -> str:
    """Contents of a vocabulary file, which the encoder's tasks then get from the driver."""
    with open(f"{folder}/{name}", encoding="utf-8") as file:
        return file.read()


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary; each worker builds its own."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        vocabulary, self.suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        merges = [p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"]]
        self.parts = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        pairs = np.array([a << 32 | b for a, b, _ in self.parts] + [NONE], np.int64)
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        symbols = _byte_symbols()
        self.inner = np.array([vocabulary[s] for s in symbols], np.int32)
        self.final = np.array([vocabulary[s + self.suffix] for s in symbols], np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.is_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "|\n")
        names = vocabulary | self.special
        self.tokens = [b""] * (max(names.values()) + 1)
        for token, i in names.items():
            self.tokens[i] = token.encode()
        self.known: dict[str, bytes] = {}

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; NONE where the vocabulary has no merge for it."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at], NONE)

    def merge(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk, as little-endian 32-bit integers.

        A chunk is a run of text without white space or special tokens.
        """
        # letter by letter, a capital sigma is not final
        folded = unicodedata.normalize("NFC", "\n".join([*chunks, ""])).replace("Σ", "σ").lower()
        lengths = np.fromiter(map(len, self.pieces.findall(folded)), np.int64)
        data = np.frombuffer(folded.encode(), np.uint8)
        size = len(data)
        letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), size)
        ends = letters[np.cumsum(lengths)]
        word = np.repeat(np.arange(len(ends), dtype=np.int32), np.diff(ends, prepend=0))
        # one more symbol, which no pair has, stands before and after each word
        symbols = np.append(self.inner[data], np.int32(-1))
        symbols[ends - 1] = self.final[data[ends - 1]]
        symbols[:size][data == 10] = -1
        after, before = np.arange(1, size + 2, dtype=np.int32), np.arange(-1, size, dtype=np.int32)
        after[ends - 1], before[np.append(0, ends[:-1])] = size, size

        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            """Add the pairs that begin at these positions to the lists of their ranks."""
            ranks = self.ranks_of(symbols[at], symbols[after[at]])
            order = np.argsort(ranks, kind="stable")
            ranks, at = ranks[order], at[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for a, b in zip(cuts, cuts[1:] if len(ranks) else []):
                rank = int(ranks[a])
                if rank == NONE:
                    break
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(at[a:b])

        index(np.flatnonzero(after[:size] < size).astype(np.int32))
        while active:
            rank = heapq.heappop(active)
            lists = places.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            left, right, merged = self.parts[rank]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]  # others were merged since
            if len(at) > 1:
                # one merge a word at a time: it may make a pair of lower rank, which goes first
                again = np.append(False, word[at[1:]] == word[at[:-1]])
                if again.any():
                    places[rank] = [at[again]]
                    heapq.heappush(active, rank)
                    at = at[~again]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = merged, -2
            after[at] = after[gone]
            before[after[at]] = at
            earlier = before[at]
            index(np.concatenate([earlier[earlier < size], at[after[at] < size]]))
        left = symbols[:size] >= 0
        packed = symbols[:size][left].astype("<u4").tobytes()
        to = np.cumsum(left)[data == 10].tolist()
        return [packed[4 * a : 4 * b] for a, b in zip([0, *to], to)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit integers; none for null."""
        split = [_CHUNKS.findall(t) if _SEPARATORS.search(t) else t.split() for t in (t or "" for t in texts)]
        if len(self.known) > CACHE:
            self.known = {}
        new = set().union(*split).difference(self.known)
        marked = {c: self.is_special.split(c) for c in new if "<|" in c}
        plain = list(new.difference(marked).union(*marked.values()).difference(self.special, self.known, [""]))
        self.known.update(zip(plain, self.merge(plain)))
        part = {"": b""} | {t: i.to_bytes(4, "little") for t, i in self.special.items()}
        for chunk, parts in marked.items():
            self.known[chunk] = b"".join(part[p] if p in part else self.known[p] for p in parts)
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]

    def decode(self, ids: bytes | None) -> bytes:
        """Tokens of the ids, word-end marks included, joined by spaces."""
        return b" ".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def _small(column: pa.Array, limit: int = BLOCK) -> Iterator[pa.Array]:
    """Runs of rows with up to limit bytes, one row at least."""
    at, size = 0, 0
    lengths = pc.fill_null(pc.binary_length(column), 0).to_pylist()
    for i, n in enumerate(lengths):
        if i > at and size + n > limit:
            yield column.slice(at, i - at)
            at, size = i, 0
        size += n
    if at < len(column):
        yield column.slice(at)


def _mapped(df: DataFrame, source: str, target: str, kind: str, definition: str, method: str) -> DataFrame:
    """``df`` with target made from source, a bounded run of rows at a time."""
    df = df.drop(target) if target != source else df
    shared = df.sparkSession.sparkContext.broadcast(definition)
    at = df.columns.index(source)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(shared.value)
        for batch in batches:
            first = 0
            for part in _small(batch.column(at)):
                rows, values = batch.slice(first, len(part)), part.to_pylist()
                made = bpe.encode(values) if method == "encode" else [bpe.decode(v) for v in values]
                made = pa.array(made, pa.binary())
                made = made if kind == "binary" else made.cast(pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, made], [*rows.schema.names, target])
                first += len(part)

    return df.mapInArrow(apply, widened(df, f"`{target}` {kind}"))


def encode(df: DataFrame, definition: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the token ids of each whole text, packed as little-endian
    unsigned 32-bit integers in a binary column.

    definition: contents of the tokenizer's JSON file.  Special tokens are
    encoded where a text spells them and never added.  A null or empty text
    has no ids.  A column already named like ids is replaced.
    """
    return _mapped(df, text, ids, "binary", definition, "encode")


def decode(df: DataFrame, definition: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text that packed ids stand for; null reads as no ids."""
    return _mapped(df, ids, text, "string", definition, "decode")
