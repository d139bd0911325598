"""Removal of lines that repeat, exactly or nearly, across a corpus.

Lines are compared by their character shingles.  MinHash signatures, cut into
bands, propose pairs of lines; the exact Jaccard similarity decides.  Of the
lines that share a band, each is first compared with one other, then with all
that these links have not joined it to.  Linked lines form components, of which
the first line in document order stays.  Lines shorter than ``SHORTEST``
characters, such as headings, repeat only lines equal to them: in "Part 1" and
"Part 2" the one character tells them apart.  Lines of nothing but white space
always stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.llm.components import connected_components
from surveyframe.llm.words import mix, text_blocks
from surveyframe.sources.shared import new_state_dir, state_root

#: Characters of a shingle: so few that one changed character leaves a line of SHORTEST alike enough.
SHINGLE = 4
#: Characters of the shortest line that is compared by likeness.
SHORTEST = 40
SIMILARITY = 0.8
#: Lines with a similarity of 0.8 share a band with a likelihood of 0.975.  Longer
#: bands keep chance meetings, which grow with the square of the corpus, rare.
BANDS, ROWS = 20, 8
#: A signature holds the lowest shingle of each of 2^BIN_BITS ranges of a hash, for several hashes.
HASHES, BIN_BITS = 5, 5
#: Characters whose signatures are made at a time, so that they stay in cache.
_BLOCK = 1 << 18
#: Lines, and characters, on a side of the squares in which a band's lines are compared.
SIDE, SIDE_CHARS = 512, 1 << 19
#: Shingles whose overlaps are counted at a time.
_WIDTH = 4_096
#: Bits of the filter that picks lines to verify.  Its size is fixed: with more
#: lines it lets more through, which costs time but changes no result.
_FILTER_BITS = 24

#: White space by code point; the last place stands for all characters above.
_SPACES = np.zeros(0x3002, bool)
_SPACES[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = True

_BASE = np.uint64(0xD6E8FEB86659FD93)
_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(np.arange(101, HASHES + 101, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _shingles(chars: np.ndarray) -> np.ndarray:
    """Hash of the SHINGLE characters from each position on; capitals A-Z count as small letters."""
    chars = np.where((chars >= 65) & (chars <= 90), chars + np.uint32(32), chars)
    size = max(0, len(chars) - SHINGLE + 1)
    h = np.full(size, 17, np.uint32)
    for k in range(SHINGLE):
        h = (h ^ chars[k : k + size]) * np.uint32(0x01000193)
        h ^= h >> np.uint32(15)
    return h * np.uint32(0x85EBCA6B)


def _runs(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of lines of up to _BLOCK characters; a longer line comes alone."""
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK, "right")))
        yield at, to
        at = to


class Lines:
    """Lines with text of a block of texts: row, number in the text, characters and code."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        texts = offsets - np.searchsorted(np.flatnonzero((data & 0xC0) == 0x80), offsets)
        breaks = np.flatnonzero(self.chars == 10)
        starts = np.unique(np.concatenate([texts[:-1], breaks + 1]))
        starts = starts[starts < len(self.chars)]
        ends = np.append(starts[1:], len(self.chars))[: len(starts)]
        ends = ends - (self.chars[ends - 1] == 10)
        rows = np.searchsorted(texts, starts, "right") - 1
        # a line's number is that of line breaks before it in its text
        numbers = np.searchsorted(breaks, starts) - np.searchsorted(breaks, texts[rows])
        blank = lambda chars: _SPACES[np.minimum(chars, len(_SPACES) - 1)]
        some = ends > starts
        some[some] = ~blank(self.chars[starts[some]])
        for i in np.flatnonzero(~some & (ends > starts)):  # lines that begin with white space
            some[i] = not blank(self.chars[starts[i] : ends[i]]).all()
        self.rows, self.numbers, self.starts, self.ends = rows[some], numbers[some], starts[some], ends[some]
        self.long = self.ends - self.starts >= SHORTEST

    def codes(self) -> np.ndarray:
        """A 64-bit code for each line's text, odd for long lines and even for others."""
        out = np.empty(len(self.starts), np.uint64)
        for at, to in _runs(self.starts, self.ends):
            first, last = self.starts[at], self.ends[to - 1]
            widths = np.diff(np.append(self.starts[at:to], last))
            # places count from the line's start, so that equal lines have equal codes anywhere
            place = np.arange(last - first) - np.repeat(self.starts[at:to] - first, widths)
            powers = np.full(widths.max(), _BASE, np.uint64)
            powers = np.multiply.accumulate(powers)
            values = np.append(mix(self.chars[first:last].astype(np.uint64) + np.uint64(1)) * powers[place], np.uint64(0))
            cuts = np.stack([self.starts[at:to], self.ends[at:to]], 1).ravel() - first
            out[at:to] = np.add.reduceat(values, cuts)[::2]
        return (mix(out) & ~np.uint64(1)) | self.long

    def bands(self) -> tuple[np.ndarray, np.ndarray]:
        """Band keys of the long lines, equal lines once, and the code of the line for each key."""
        codes = self.codes()
        first = np.sort(np.unique(codes, return_index=True)[1])
        first = first[self.long[first]]
        codes = codes[first]
        starts, ends = self.starts[first], self.ends[first] - SHINGLE + 1
        shingles = _shingles(self.chars) if len(starts) else None
        none, bins = np.uint32(0xFFFFFFFF), 1 << BIN_BITS
        out = np.empty((len(starts), BANDS), np.uint64)
        for at, to in _runs(starts, ends):
            widths = ends[at:to] - starts[at:to]
            line = np.repeat(np.arange(to - at), widths)
            place = np.arange(len(line)) + np.repeat(starts[at:to] - np.cumsum(widths) + widths, widths)
            part = shingles[place]
            lowest = np.full((HASHES, (to - at) * bins), none, np.uint32)
            for k in range(HASHES):
                values = part * _FACTORS[k] + _SHIFTS[k]
                np.minimum.at(lowest[k], (line << BIN_BITS) + (values >> np.uint32(32 - BIN_BITS)), values)
            # neighbours in a band come from different hashes
            rows = lowest.reshape(HASHES, to - at, bins).transpose(1, 2, 0).reshape(to - at, -1)
            rows = rows[:, : BANDS * ROWS].reshape(to - at, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (to - at, BANDS))
            for k in range(ROWS):
                keys = mix(keys + rows[:, :, k])
            # ranges without a shingle tell nothing; 0 stands for a band of such
            out[at:to] = np.where((rows == none).all(2), np.uint64(0), keys)
        return out.ravel()[out.ravel() > 0], np.repeat(codes, BANDS)[out.ravel() > 0]


def _buckets(docs: DataFrame) -> DataFrame:
    """Codes of the lines in each band that several have, with the lowest of the band."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                both = [pa.array(c.view(np.int64)) for c in Lines(data, offsets).bands()]
                yield pa.RecordBatch.from_arrays(both, ["band", "code"])

    rows = docs.select("text").mapInArrow(keys, "band bigint, code bigint")
    band = Window.partitionBy("band")
    rows = rows.select(
        "band",
        "code",
        F.min("code").over(band).alias("lowest"),
        F.max("code").over(band).alias("highest"),
        F.lag("code").over(band.orderBy("code")).alias("before"),
    )
    return rows.filter("lowest < highest and (before is null or before < code)").select("band", "code", "lowest")


def _pairs(buckets: DataFrame) -> DataFrame:
    """Pairs that connect most alike lines: each with the lowest of the band."""
    return buckets.select(F.col("code").alias("a"), F.col("lowest").alias("b")).filter("a > b").distinct()


def _lines(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per document with text: doc_id, digest, numbers and codes of its lines, and in
    wanted and texts the codes and texts of the lines in pairs, and of few others."""
    shift = 64 - _FILTER_BITS
    ends = pairs.select(F.explode(F.array("a", "b")).alias("code"))
    slots = ends.select(F.shiftrightunsigned("code", shift).cast("int").alias("slot")).distinct().toArrow()
    wanted = np.zeros(1 << _FILTER_BITS, bool)
    wanted[slots.column(0).to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for at, data, offsets in text_blocks(batch.column(2)):
                lines = Lines(data, offsets)
                codes = lines.codes()
                # equal lines of a block give their text once
                first = np.sort(np.unique(codes, return_index=True)[1])
                first = first[wanted[codes[first] >> np.uint64(shift)]]
                texts = [lines.chars[a:b].tobytes().decode("utf-32-le") for a, b in zip(lines.starts[first], lines.ends[first])]
                every, some = (
                    pa.array(np.searchsorted(rows, np.arange(len(offsets))).astype(np.int32))
                    for rows in (lines.rows, lines.rows[first])
                )
                columns = [
                    *[batch.column(i).slice(at, len(offsets) - 1) for i in (0, 1)],
                    pa.ListArray.from_arrays(every, pa.array(lines.numbers.astype(np.int32))),
                    pa.ListArray.from_arrays(every, pa.array(codes.view(np.int64))),
                    pa.ListArray.from_arrays(some, pa.array(codes[first].view(np.int64))),
                    pa.ListArray.from_arrays(some, pa.array(texts, pa.string())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "numbers", "codes", "wanted", "texts"])

    schema = "doc_id bigint, digest bigint, numbers array<int>, codes array<bigint>, wanted array<bigint>, texts array<string>"
    return docs.mapInArrow(scan, schema).filter(F.size("numbers") > 0)


def _texts(scanned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Code and text of the lines in pairs."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("code")).distinct()
    found = scanned.select(F.explode(F.arrays_zip("wanted", "texts")).alias("line"))
    found = found.select(F.col("line.wanted").alias("code"), F.col("line.texts").alias("line"))
    return found.join(ends, "code", "left_semi").groupBy("code").agg(F.min("line").alias("line"))


def _grams(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The character shingles of each line, as row and 64-bit key."""
    rows, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at, data, offsets in text_blocks(lines):
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        row = np.repeat(np.arange(at, at + len(offsets) - 1), np.diff(np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]))
        chars = np.where((chars >= 65) & (chars <= 90), chars + np.uint32(32), chars).astype(np.uint64)
        size = max(0, len(chars) - SHINGLE + 1)
        key = np.zeros(size, np.uint64)
        for k in range(SHINGLE):
            key = key * _BASE + chars[k : k + size]
        inside = row[:size] == row[SHINGLE - 1 :]
        rows.append(row[:size][inside])
        keys.append(key[inside])
    return np.concatenate(rows), np.concatenate(keys)


def similarities(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Jaccard similarity of the character shingles of each line of a and the line of b beside it."""
    bits = np.uint64(64 - len(a).bit_length())
    sets = []
    for rows, keys in (_grams(a), _grams(b)):
        # the row stands above the shingle, so that one sort serves all lines
        keys = np.sort((rows.astype(np.uint64) << bits) | (mix(keys) >> (np.uint64(64) - bits)))
        sets.append(keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]])
    both = np.sort(np.concatenate(sets))
    common = both[1:][both[1:] == both[:-1]]
    total, common = (np.bincount((keys >> bits).astype(np.int64), minlength=len(a)) for keys in (both, common))
    return common / np.maximum(total - common, 1)


def _verified(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    both = pairs.join(texts.select(F.col("code").alias("a"), F.col("line").alias("x")), "a")
    both = both.join(texts.select(F.col("code").alias("b"), F.col("line").alias("y")), "b").select("a", "b", "x", "y")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SIDE):
                part = batch.slice(at, SIDE)
                like = similarities(part.column(2), part.column(3)) >= SIMILARITY
                yield part.select(["a", "b"]).filter(pa.array(like, pa.bool_()))

    return both.mapInArrow(verify, "a bigint, b bigint")


def _alike(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Which lines of a are similar enough to which of b."""
    lines = pa.concat_arrays([a, b])
    rows, keys = _grams(lines)
    distinct, columns = np.unique(keys, return_inverse=True)
    common, sizes = np.zeros((len(a), len(b)), np.float32), np.zeros(len(lines))
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for low in range(0, len(distinct), _WIDTH):
        here = slice(*np.searchsorted(columns, [low, low + _WIDTH]))
        part = np.zeros((len(lines), min(_WIDTH, len(distinct) - low)), np.float32)
        part[rows[here], columns[here] - low] = 1
        common += part[: len(a)] @ part[len(a) :].T
        sizes += part.sum(1)
    common = common.astype(float)
    return common / (sizes[: len(a), None] + sizes[None, len(a) :] - common) >= SIMILARITY


def _squares(buckets: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Lines of bands that still hold several components, in squares to compare.

    A band's lines are its members; those outside its most frequent component
    also visit.  Every visitor meets every member in one square, whose sides
    have a bounded size.
    """
    # the pair made so far is all that a band of two lines has
    band = Window.partitionBy("band")
    held = buckets.select("band", "code", F.count("*").over(band).alias("n")).filter("n > 2")
    held = held.join(groups.select(F.col("node").alias("code"), "component"), "code", "left")
    held = held.select("band", "code", F.coalesce("component", "code").alias("component"))
    held = held.withColumns({"main": F.mode("component").over(band), "low": F.min("component").over(band)})
    held = held.withColumn("high", F.max("component").over(band)).filter("low < high")
    held = held.join(texts.select("code", F.char_length("line").alias("size")), "code")
    held = held.withColumn("visits", F.col("component") != F.col("main"))
    # a line takes as much of a side as its length asks for, but no less than an even share
    part = F.greatest(F.lit(1 / SIDE), F.col("size") / SIDE_CHARS)
    held = held.withColumns(
        {
            "down": F.ceil(F.sum(part).over(band)).cast("int"),
            "across": F.ceil(F.sum(F.when(F.col("visits"), part)).over(band)).cast("int"),
        }
    ).checkpoint()
    place = lambda n: F.pmod(F.xxhash64("code"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    members = held.withColumn("row", place("down")).withColumn("column", every("across"))
    visitors = held.filter("visits").withColumn("column", place("across")).withColumn("row", every("down"))
    square = F.xxhash64("band", "row", "column").alias("square")
    columns = "code", "component", "size"
    members = members.select(square, F.lit(False).alias("visits"), *columns)
    return members.unionByName(visitors.select(square, "visits", *columns))


def _further_links(buckets: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between components that hold similar lines of one band."""
    squares = _squares(buckets, groups, texts).checkpoint()
    size = squares.agg(F.sum(F.col("size") + 100)).first()[0] or 0
    # small squares are handed over together
    squares = squares.withColumn("task", F.pmod("square", F.lit(1 + size // SIDE_CHARS))).drop("size")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("square", "ascending"), ("visits", "ascending")])
        square, visits = table.column("square").to_numpy(), table.column("visits").to_numpy()
        component, lines = table.column("component").to_numpy(), table.column("line").combine_chunks()
        starts = np.flatnonzero(np.append(True, square[1:] != square[:-1]))
        found = [np.zeros((0, 2), np.int64)]
        for at, to in zip(starts, np.append(starts[1:], len(square))):
            mid = at + int(np.searchsorted(visits[at:to], True))
            if at < mid < to:
                x, y = np.nonzero(_alike(lines[mid:to], lines[at:mid]))
                pairs = np.stack([component[mid:to][x], component[at:mid][y]], 1)
                found.append(np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0))
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return squares.join(texts, "code").groupBy("task").applyInArrow(compare, "a bigint, b bigint")


def _written(rows: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared folder, which takes less room than a checkpoint."""
    path = new_state_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id, a digest of the text, by which rows of one doc_id differ, and the text."""
    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("digest"), "text")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to remove: doc_id, digest and repeats, the numbers (from 0) of lines
    that repeat an earlier one.  Documents without any are left out.

    Earlier means a lower doc_id, or the same and a lower line.  Rows that
    share a doc_id but not the text are told apart by digest, the xxhash64 of
    the text; equal rows count as one document.  Rows without a doc_id, null
    and empty texts take no part.
    """
    state_root(docs.sparkSession)
    docs = _keyed(docs).filter("doc_id is not null and text is not null")
    buckets = _written(_buckets(docs), "line-bands")
    pairs = _pairs(buckets).checkpoint()
    coded = _written(_lines(docs, pairs), "lines")
    texts = _written(_texts(coded, pairs), "line-texts")
    groups = connected_components(_verified(texts, pairs))
    further = _further_links(buckets, groups, texts).checkpoint()
    if not further.isEmpty():
        groups = connected_components(groups.toDF("a", "b").unionByName(further))
    groups = groups.select(F.col("node").alias("code"), "component")
    place = ["doc_id", "digest", "number"]
    lines = coded.select("doc_id", "digest", F.explode(F.arrays_zip("numbers", "codes")).alias("line"))
    lines = lines.select("doc_id", "digest", F.col("line.numbers").alias("number"), F.col("line.codes").alias("code"))
    lines = lines.join(groups, "code", "left").select(*place, F.coalesce("component", "code").alias("code"))
    first = lines.groupBy("code").agg(F.min(F.struct(*place)).alias("first"), F.count("*").alias("n"))
    again = lines.join(first.filter("n > 1"), "code").filter(F.struct(*place) != F.col("first"))
    return again.groupBy("doc_id", "digest").agg(F.sort_array(F.collect_set("number")).alias("repeats"))


def _masks(found: DataFrame) -> DataFrame:
    """For each line up to the last repeat, whether it stays."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stays = []
            for repeats in batch.column(2):
                repeats = repeats.values.to_numpy()
                stays.append(np.ones(repeats[-1] + 1, bool))
                stays[-1][repeats] = False
            columns = [batch.column(0), batch.column(1), pa.array(stays, pa.list_(pa.bool_()))]
            yield pa.RecordBatch.from_arrays(columns, ["_doc_id", "_digest", "_stays"])

    return found.mapInArrow(mask, "_doc_id bigint, _digest bigint, _stays array<boolean>")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut from the texts, and a column n_removed.

    All rows and columns are kept, but for one already named n_removed.
    """
    docs = docs.drop("n_removed")
    found = _masks(repeated_lines(docs))
    same = (docs["doc_id"].cast("bigint") == F.col("_doc_id")) & (F.xxhash64(docs["text"]) == F.col("_digest"))
    kept = F.expr("array_join(filter(split(_text, '\n'), (line, i) -> coalesce(get(_stays, i), true)), '\n')")
    text = F.when(F.col("_stays").isNull(), docs["text"]).otherwise(kept)
    joined = docs.join(found, same, "left").withColumn("_text", docs["text"])
    return joined.select(
        *[text.alias("text") if c == "text" else docs[c] for c in docs.columns],
        F.coalesce(F.size(F.filter("_stays", lambda stays: ~stays)), F.lit(0)).alias("n_removed"),
    )
