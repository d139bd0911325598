"""Interpolated modified Kneser-Ney bigram model.

Spark counts the word pairs of the training texts.  The counts are stored as
sorted arrays of hashes, in files below the shared checkpoint directory, cut
into shards by the pair's first word.  Workers map the files into memory and
look words and pairs up by binary search, so that a worker's memory does not
follow the model's size.

A text's tokens are its lower-cased words between white space and one end.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.llm.schema import widened
from surveyframe.llm.words import SPACED, mix, split_words, text_blocks
from surveyframe.sources.shared import new_state_dir

#: Bytes of text whose pairs are counted together before the shuffle.
BLOCK = 24 << 20
#: Bytes of training text a shard stands for, about.
SHARD = 8 << 20

START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)

PAIR = np.dtype([("key", "<u8"), ("count", "<u4")])
#: Of a word: its count, in how many distinct pairs it comes second, and how
#: many distinct pairs that it begins were counted once, twice and more often.
WORD = np.dtype([("key", "<u8"), ("count", "<u8"), ("before", "<u4"), ("once", "<u4"), ("twice", "<u4"), ("more", "<u4")])


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token with the one before it (START for the first), and the token bounds of the rows."""
    words = split_words(data, offsets, SPACED)
    bounds = words.bounds + np.arange(len(offsets))
    tokens = np.full(bounds[-1], END, np.uint64)
    tokens[np.arange(len(words.hashes)) + words.rows()] = words.hashes
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = START
    return tokens, before, bounds


def _pair_keys(first: np.ndarray, second: np.ndarray, shards: int) -> np.ndarray:
    """Hash of a pair; its highest bits are those of the first word, which name its shard."""
    bits = np.uint64(64 - shards.bit_length() + 1)
    if shards == 1:
        return mix(first * np.uint64(3) + second)
    return (first >> bits << bits) | (mix(first * np.uint64(3) + second) >> (np.uint64(64) - bits))


def _shard_of(words: np.ndarray, shards: int) -> np.ndarray:
    return (words >> np.uint64(64 - shards.bit_length() + 1)).astype(np.int64) if shards > 1 else np.zeros(len(words), int)


def _write(folder: str, name: str, rows: np.ndarray) -> None:
    """Write a shard whole or not at all; a repeated task writes the same bytes."""
    fs, path = pafs.FileSystem.from_uri(folder)
    part = f"{path}/{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(part) as out:
        out.write(rows.tobytes())
    fs.move(part, f"{path}/{name}")


def _map(folder: str, name: str, kind: np.dtype) -> np.ndarray:
    """A shard mapped into memory; one on a remote store is copied to a file without a name first."""
    fs, path = pafs.FileSystem.from_uri(folder)
    if isinstance(fs, pafs.LocalFileSystem):
        path = f"{path}/{name}"
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)
    with tempfile.TemporaryFile() as copy, fs.open_input_stream(f"{path}/{name}") as source:
        while piece := source.read(1 << 20):
            copy.write(piece)
        copy.flush()
        return np.memmap(copy, kind, "r") if copy.tell() else np.zeros(0, kind)


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])


def _summed(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, sorted, with the sums of each column."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = _starts(keys)
    return keys[starts], *(np.add.reduceat(c[order], starts) for c in columns)


def _count_pairs(texts: DataFrame, shards: int) -> DataFrame:
    """Per block of text and shard: its pairs as three packed columns."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0), BLOCK):
                tokens, before, _ = _tokens(data, offsets)
                keys = _pair_keys(before, tokens, shards)
                keys, place, times = np.unique(keys, return_index=True, return_counts=True)
                first, second = before[place], tokens[place]
                # sorted by shard and first word, so that a first word is sent once
                order = np.argsort(first)
                first, second, times = first[order], second[order], times[order]
                cuts = np.searchsorted(_shard_of(first, shards), np.arange(shards + 1))
                rows = []
                for k in range(shards):
                    own = slice(cuts[k], cuts[k + 1])
                    heads, runs = np.unique(first[own], return_counts=True)
                    parts = heads, runs.astype("<u4"), second[own], times[own].astype("<u4")
                    rows.append((k, *(p.tobytes() for p in parts)))
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=names), preserve_index=False)

    names = ["shard", "heads", "runs", "seconds", "times"]
    return texts.mapInArrow(count, "shard bigint, heads binary, runs binary, seconds binary, times binary")


_PARTS = "shard bigint, words binary, numbers binary, repeats array<bigint>"


def _store_pairs(pairs: DataFrame, folder: str, shards: int) -> DataFrame:
    """Write each shard's pairs.  Returns, by shard of the word, what its pairs
    say about words, and how many pairs were counted once to four times."""

    def store(key: tuple, table: pa.Table) -> pa.Table:
        columns = {c: table.column(c).to_pylist() for c in ("heads", "runs", "seconds", "times")}
        join = lambda name, kind: np.frombuffer(b"".join(columns[name]), kind)
        first = np.repeat(join("heads", "<u8"), join("runs", "<u4"))
        second, times = join("seconds", "<u8"), join("times", "<u4").astype(np.int64)
        keys = _pair_keys(first, second, shards)
        order = np.argsort(keys, kind="stable")
        keys, first, second = keys[order], first[order], second[order]
        starts = _starts(keys)
        times = np.add.reduceat(times[order], starts)
        keys, first, second = keys[starts], first[starts], second[starts]
        rows = np.empty(len(keys), PAIR)
        rows["key"], rows["count"] = keys, np.minimum(times, 0xFFFFFFFF)
        _write(folder, f"pairs-{key[0].as_py():06d}", rows)
        none = np.zeros(len(keys), np.int64)
        words, *numbers = _summed(
            np.concatenate([first, second]),
            np.concatenate([times, none]),
            np.concatenate([none, none + 1]),
            *(np.concatenate([k.astype(np.int64), none]) for k in (times == 1, times == 2, times > 2)),
        )
        numbers = np.stack(numbers, 1).astype("<u4" if times.sum() < 1 << 32 else "<u8")
        cuts = np.searchsorted(_shard_of(words, shards), np.arange(shards + 1))
        repeats = np.bincount(np.minimum(times, 5), minlength=6)[1:5]
        return pa.table(
            {
                "shard": np.arange(shards),
                "words": pa.array([words[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                "numbers": pa.array([numbers[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                "repeats": pa.array([repeats if k == 0 else [0] * 4 for k in range(shards)], pa.list_(pa.int64())),
            }
        )

    return pairs.groupBy("shard").applyInArrow(store, _PARTS)


def _store_words(parts: DataFrame, folder: str) -> DataFrame:
    """Write each shard's words; one row a shard with totals for the whole model."""

    def store(key: tuple, table: pa.Table) -> pa.Table:
        words, numbers = [], []
        for w, n in zip(table.column("words").to_pylist(), table.column("numbers").to_pylist()):
            words.append(np.frombuffer(w, "<u8"))
            kind = "<u4" if len(n) == 20 * len(words[-1]) else "<u8"
            numbers.append(np.frombuffer(n, kind).reshape(-1, 5).astype(np.int64))
        keys, *columns = _summed(np.concatenate(words), *np.concatenate(numbers).T)
        rows = np.empty(len(keys), WORD)
        for name, column in zip(WORD.names, (keys, *columns)):
            rows[name] = column
        # an end begins no pair: its count is that of the pairs it ends, which START begins as often
        _write(folder, f"words-{key[0].as_py():06d}", rows)
        real = rows[(rows["key"] != START) & (rows["key"] != END)]
        before = rows["before"][rows["key"] != START]
        out = {"tokens": int(real["count"].sum()), "words": len(real), "pairs": int(before.sum())}
        out["texts"] = int(rows["count"][rows["key"] == START].sum())
        out["preceded"] = [np.bincount(np.minimum(before, 5), minlength=6)[1:5].tolist()]
        out["repeats"] = [np.sum(table.column("repeats").to_pylist(), axis=0).astype(int).tolist()]
        return pa.table({k: v if isinstance(v, list) else [v] for k, v in out.items()})

    schema = "tokens bigint, words bigint, pairs bigint, texts bigint, preceded array<bigint>, repeats array<bigint>"
    return parts.groupBy("shard").applyInArrow(store, schema)


def _discounts(counts: list[int]) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more, from how many were 1 to 4."""
    n1, n2, n3, n4 = (max(c, 1) for c in counts)
    y = n1 / (n1 + 2 * n2)
    found = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


@dataclass
class Model:
    """Where a model's arrays lie, and its totals."""

    folder: str
    shards: int
    tokens: int  # of the training texts, ends included
    texts: int
    vocabulary: int  # distinct tokens
    pairs: int  # distinct pairs
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    spare: float  # what the word discounts leave to all tokens alike, unknown ones too


def train(texts: DataFrame, text: str = "text") -> Model:
    """Count the whole texts and store their model.  A null text is an empty one."""
    texts = texts.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 << max(0, int(np.ceil(np.log2(max(1, size / SHARD)))))
    folder = new_state_dir(texts.sparkSession, "language-model")
    folder = folder if ":" in folder.split("/")[0] else f"file://{folder}"
    path = texts.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(texts.sparkSession.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    totals = _store_words(_store_pairs(_count_pairs(texts, shards), folder, shards), folder)
    sums = [F.sum(c).alias(c) for c in ("tokens", "words", "pairs", "texts")]
    sums += [F.array(*[F.sum(F.get(c, F.lit(i))) for i in range(4)]).alias(c) for c in ("preceded", "repeats")]
    t = totals.agg(*sums).first()
    number, pairs = t["texts"] or 0, t["pairs"] or 0
    vocabulary = (t["words"] or 0) + (number > 0)
    preceded = [c or 0 for c in t["preceded"]]
    word_discounts = _discounts(preceded)
    often = vocabulary - preceded[0] - preceded[1]
    taken = word_discounts[1:] @ [preceded[0], preceded[1], often]
    return Model(
        folder,
        shards,
        (t["tokens"] or 0) + number,
        number,
        vocabulary,
        pairs,
        _discounts([c or 0 for c in t["repeats"]]),
        word_discounts,
        taken / pairs if pairs else 1.0,
    )


class _Reader:
    """Looks up words and pairs in the mapped shards."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.maps: dict[str, np.ndarray] = {}

    def find(self, kind: str, keys: np.ndarray, names: tuple[str, ...]) -> list[np.ndarray]:
        """Columns of the distinct, sorted keys; 0 for those not there."""
        out = [np.zeros(len(keys), np.int64) for _ in names]
        cuts = np.searchsorted(_shard_of(keys, self.model.shards), np.arange(self.model.shards + 1))
        for k in np.flatnonzero(np.diff(cuts)).tolist() if self.model.texts else []:
            name = f"{kind}-{k:06d}"
            if name not in self.maps:
                self.maps[name] = _map(self.model.folder, name, PAIR if kind == "pairs" else WORD)
            rows, own = self.maps[name], keys[cuts[k] : cuts[k + 1]]
            if len(rows):
                at = np.minimum(np.searchsorted(rows["key"], own), len(rows) - 1)
                hit = rows["key"][at] == own
                for column, name in zip(out, names):
                    column[cuts[k] : cuts[k + 1]] = np.where(hit, rows[name][at], 0)
        return out

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per row: tokens, known tokens, log10 of the add-one unigram and of the model's probability."""
        m = self.model
        tokens, before, bounds = _tokens(data, offsets)
        words, at = np.unique(np.concatenate([tokens, before]), return_inverse=True)
        count, preceded, once, twice, more = self.find("words", words, ("count", "before", "once", "twice", "more"))
        heads = count.astype(float)  # how often a pair begins with the word
        count[words == END] = m.texts
        own, head = at[: len(tokens)], at[len(tokens) :]
        add_one = np.log10((count + 1) / (m.tokens + m.vocabulary + 1))

        d = m.word_discounts
        lower = (preceded - d[np.minimum(preceded, 3)]) / max(m.pairs, 1) + m.spare / (m.vocabulary + 1)
        d = m.pair_discounts
        rest = np.where(heads > 0, (d[1] * once + d[2] * twice + d[3] * more) / np.maximum(heads, 1), 1.0)
        keys, pair = np.unique(_pair_keys(before, tokens, m.shards), return_inverse=True)
        (times,) = self.find("pairs", keys, ("count",))
        times = times[pair]
        upper = (times - d[np.minimum(times, 3)]) / np.maximum(heads[head], 1)
        likely = np.log10(upper + rest[head] * lower[own])
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        total = lambda values: np.bincount(rows, values, len(offsets) - 1)
        return np.diff(bounds), total(count[own] > 0).astype(np.int64), total(add_one[own]), total(likely)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with n_tokens, n_known, base_score and score.

    base_score sums the log10 probabilities of an add-one unigram model, score
    those of the bigram model.  A null or empty text is one end.  Perplexity is
    10 to the power of -score / n_tokens.  Columns already so named are replaced.
    """
    new = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}
    docs = docs.drop(*new)
    at = docs.columns.index(text)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(model)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(at), SHARD):
                rows = batch.slice(first, len(offsets) - 1)
                made = [pa.array(v, kind) for v, kind in zip(reader(data, offsets), new.values())]
                yield pa.RecordBatch.from_arrays([*rows.columns, *made], [*rows.schema.names, *new])

    columns = "n_tokens bigint, n_known bigint, base_score double, score double"
    return docs.mapInArrow(apply, widened(docs, columns))
