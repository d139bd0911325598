"""Operators over a whole corpus, against brute force on small tables."""

import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from surveyframe.llm import components, language_model, line_dedup, shingle_join
from tests.llm.test_rows import TEXTS, docs, rows


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def test_connected_components(spark):
    random.seed(2)
    links = [(random.randrange(300), random.randrange(300)) for _ in range(200)]
    links += [(1000 + i, 1001 + i) for i in range(60)] + [(2000, 2000 + i) for i in range(50)] + [(7, 7), (9, 8), (8, 9)]
    table = spark.createDataFrame([*links, (None, 3)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in components.connected_components(table).collect()}
    real = [(a, b) for a, b in links if a != b]
    assert got == union_find({n for link in real for n in link}, real)
    assert components.connected_components(table.limit(0)).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    n = min(5, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def check_components(table, got):
    sets = {r["doc_id"]: shingles(r["text"]) for r in table.collect()}
    holders = {}
    for i, s in sets.items():
        for g in s:
            holders.setdefault(g, []).append(i)
    common = Counter((a, b) for ids in holders.values() for k, a in enumerate(ids) for b in ids[k + 1 :])
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n)]
    want = union_find(sets, links)
    assert len(got) == len(sets)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}
    return len(links)


def edited(words, share):
    return " ".join(w if random.random() > share else f"new{random.randrange(10**6)}" for w in words)


@pytest.fixture
def copies(spark):
    """Made-up groups of near copies at the edge of the threshold, with shared passages."""
    random.seed(11)
    word = lambda: f"w{random.randrange(3000)}"
    passage = [word() for _ in range(60)]
    texts = list(TEXTS)
    for size, share in ((150, 0.03), (60, 0.025), (12, 0.02), (400, 0.028)):
        base = [word() for _ in range(size)]
        texts += [edited(base, share * random.random() * 2) for _ in range(60)]
    texts += [" ".join([word() for _ in range(k)] + passage) for k in range(60)]
    texts += ["A b C", "a b c", "a b", "a b c d e", "a b c d e f", "one word " * 40, "one word " * 30]
    random.shuffle(texts)
    return docs(spark, texts)


def test_similar_documents(copies, monkeypatch):
    assert check_components(copies, shingle_join.similar_documents(copies).collect()) > 1000
    # many fragments, and cells cut into several squares
    monkeypatch.setattr(shingle_join, "FRAGMENT", 1000)
    monkeypatch.setattr(shingle_join, "CELL_BLOCK", 7)
    check_components(copies, shingle_join.similar_documents(copies).collect())
    assert shingle_join.similar_documents(copies.limit(0)).count() == 0


@pytest.mark.parametrize("block", [shingle_join.CELL_BLOCK, 7])
def test_similar_documents_over_many_tasks(spark, copies, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "CELL_BLOCK", block)
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        check_components(copies, shingle_join.similar_documents(copies).collect())
    finally:
        spark.conf.unset(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_sample_documents(spark, folder):
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{folder}/documents.parquet")
    assert check_components(table, shingle_join.similar_documents(table).collect()) > 20


def similarity(a, b):
    """Shared part of two lines' shingles, with sets."""
    n = line_dedup.SHINGLE
    x, y = ({t[i : i + n] for i in range(len(t) - n + 1)} for t in (re.sub("[A-Z]", lambda m: m[0].lower(), s) for s in (a, b)))
    return len(x & y) / len(x | y)


def test_similarity_of_lines():
    random.seed(8)
    lines = ["".join(random.choices("aAbBéß한😀 ", k=random.randrange(4, 90))) for _ in range(300)]
    others = [line[: random.randrange(4, 90)].swapcase() if random.random() < 0.7 else random.choice(lines) for line in lines]
    want = [similarity(a, b) for a, b in zip(lines, others)]
    got = line_dedup.similarities(pa.array(lines), pa.array(others))
    assert got.tolist() == pytest.approx(want)
    alike = line_dedup._alike(pa.array(lines[:50]), pa.array(others[:70]))
    assert alike.tolist() == [[similarity(a, b) >= line_dedup.SIMILARITY for b in others[:70]] for a in lines[:50]]


def test_line_dedup(spark):
    random.seed(4)
    sentence = lambda: " ".join(f"word{random.randrange(10**4)}" for _ in range(30))
    own, shared = [sentence() for _ in range(40)], [sentence() for _ in range(5)]
    near = lambda s: s.replace(s.split()[9], "edit", 1)
    texts = [f"{own[i]}\nShort.\n{near(shared[i % 5]) if i % 3 else shared[i % 5].upper()}" for i in range(40)]
    texts += [own[0], f"{own[1]}\n{own[1]}", "\n\n", "", None, "Short.\nShort.", " \r\n" + sentence()]
    got = {r["doc_id"]: r for r in line_dedup.without_repeats(docs(spark, texts)).collect()}
    assert len(got) == len(texts) and got[0]["words"] == "own"
    for i in range(40):
        lines = texts[i].split("\n")
        assert got[i]["text"] == "\n".join(lines if i == 0 else lines[::2] if i < 5 else lines[:1])
    assert [got[i]["text"] for i in range(40, 47)] == ["", "", *texts[42:45], "", texts[46]]
    assert [got[i]["n_removed"] for i in (0, 9, 40, 41, 42, 45)] == [0, 2, 1, 2, 0, 2]
    assert line_dedup.without_repeats(docs(spark, texts).limit(0)).count() == 0


def test_short_lines_repeat_only_equal_ones(spark):
    texts = ["All rights reserved.\n}\n\nPart 1\n1   2   2   1", "}\n\nPart 2\nAll rights reserved.\n2   1   1   2", " \n}"]
    got = rows(line_dedup.without_repeats(docs(spark, texts)), "doc_id", "text")
    assert got == [(0, texts[0]), (1, "\nPart 2\n2   1   1   2"), (2, " ")]


def test_one_changed_character(spark):
    texts = ["Copyright 2019 by the authors of this book", "Copyright 2020 by the authors of this book"]
    texts += ["Copyright 2018 by the authors of this book", "Written in the winter by authors of a book"]
    assert min(map(len, texts)) >= line_dedup.SHORTEST
    got = rows(line_dedup.repeated_lines(docs(spark, texts)), "doc_id", "repeats")
    assert (2, [0]) in got and 3 not in dict(got)


@pytest.mark.parametrize("side", [512, 40])
def test_near_copies_among_lines_of_one_form(spark, side, monkeypatch):
    monkeypatch.setattr(line_dedup, "SIDE", side)
    random.seed(9)
    letters = lambda n: "".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    form = "The undersigned hereby declares that the item named below was received in good order and signed for it: "
    lines = [form + letters(18) for _ in range(500)]
    texts = ["\n".join(lines), "\n".join(line + letters(20) for line in lines)]
    assert similarity(*lines[:2]) < line_dedup.SIMILARITY
    got = rows(line_dedup.repeated_lines(docs(spark, texts)), "doc_id", "repeats")
    assert got == [(1, list(range(500)))]


def test_documents_left_after_line_dedup(spark):
    notice = "This notice stands above every one of the texts below."
    texts = [notice, f"{notice}\nmilk\neggs", f"{notice}\n\u3000\n", notice, "", f"{notice}\n春眠不覺曉"]
    left = corpus_pipeline.drop_repeated_lines(spark, docs(spark, texts), "")
    assert rows(left, "doc_id", "text") == [(0, notice), (1, "milk\neggs"), (4, ""), (5, "春眠不覺曉")]


def check_recall(texts, found):
    """Of all long lines with a similar one before them, found in blocks of all pairs, most are removed."""
    lines = [(i, n, line) for i in sorted(texts) for n, line in enumerate(texts[i]) if len(line) >= line_dedup.SHORTEST]
    column, due = pa.array([line for _, _, line in lines]), set()
    for at in range(0, len(lines), 500):
        for low in range(0, at + 1, 500):
            alike = line_dedup._alike(column.slice(at, 500), column.slice(low, 500))
            due |= {at + a for a, b in zip(*alike.nonzero()) if at + a > low + b}
    assert len(due) > 100 and sum(lines[k][:2] in found for k in due) >= 0.97 * len(due)


def test_rows_with_one_id(spark):
    """Made-up rows that share an id keep what no other row has."""
    rows = [(1, "Only here.\nShared."), (1, "Shared.\nNowhere else."), (1, "Twice."), (1, "Twice."), (2, "Twice.\nShared."), (None, "Twice.")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(r["text"] for r in line_dedup.without_repeats(table).collect())
    assert got == sorted(["Only here.\nShared.", "Nowhere else.", "Twice.", "Twice.", "", "Twice."])


def test_a_text_of_many_lines(spark):
    text = "\n".join(f"Line {i // 2}" for i in range(60_000))
    (row,) = line_dedup.without_repeats(docs(spark, [text])).collect()
    assert (row["n_removed"], row["text"]) == (30_000, "\n".join(f"Line {i}" for i in range(30_000)))


def test_repeated_lines_of_sample_documents(spark, small):
    table = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    texts = {r["doc_id"]: r["text"].split("\n") for r in table.collect()}
    found = {(r["doc_id"], n) for r in line_dedup.repeated_lines(table).collect() for n in r["repeats"]}
    check_recall(texts, found)
    seen, exact = set(), set()
    for i in sorted(texts):
        for n, line in enumerate(texts[i]):
            if line.strip():
                if line in seen:
                    exact.add((i, n))
                seen.add(line)
    assert exact and exact <= found
    kept = [texts[i][n] for i in texts for n in range(len(texts[i])) if len(texts[i][n]) >= 40 and (i, n) not in found]
    for i, n in sorted(found - exact)[:40]:
        assert max(similarity(texts[i][n], k) for k in kept) > 0.6


def plain_model(train):
    """Probability of a token after another, counted in dictionaries."""
    pairs = Counter(p for t in train for p in zip(["<s>", *t], t))
    counts = Counter(w for t in train for w in t)
    before = Counter(b for _, b in pairs)
    heads = Counter()
    for (a, _), n in pairs.items():
        heads[a] += n

    def discounts(values):
        n = Counter(min(v, 5) for v in values)
        n = {k: max(n[k], 1) for k in range(1, 5)}
        y = n[1] / (n[1] + 2 * n[2])
        raw = [0] + [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
        return [0] + [min(max(raw[k], 0.05), k - 0.05) for k in (1, 2, 3)]

    d, e = discounts(pairs.values()), discounts(before.values())
    spare = sum(e[min(n, 3)] for n in before.values()) / len(pairs)
    gap = Counter()
    for (a, _), n in pairs.items():
        gap[a] += d[min(n, 3)]

    def likely(a, b):
        low = (before[b] - e[min(before[b], 3)]) / len(pairs) + spare / (len(counts) + 1)
        return (pairs[a, b] - d[min(pairs[a, b], 3)]) / heads[a] + gap[a] / heads[a] * low if heads[a] else low

    return counts, likely


@pytest.mark.parametrize("shard", [1 << 20, 500])
def test_language_model(spark, shard, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD", shard)
    random.seed(6)
    texts = TEXTS + [" ".join(f"W{int(random.expovariate(0.1))}" for _ in range(random.randrange(60))) for _ in range(200)]
    table = docs(spark, texts)
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["</s>"] for t in texts]
    counts, likely = plain_model([t for i, t in enumerate(tokens) if i % 2 == 0])
    model = language_model.train(table.filter("label = 0"))
    total = sum(counts.values())
    assert (model.tokens, model.vocabulary) == (total, len(counts))
    for r in language_model.score(table, model).collect():
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(w in counts for w in own))
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert math.isclose(r["score"], sum(math.log10(likely(*p)) for p in zip(["<s>", *own], own)), rel_tol=1e-9)
    for word in ("w1", "<s>", "nowhere"):  # probabilities of all tokens and one unknown sum to 1
        assert math.isclose(sum(likely(word, w) for w in [*counts, "unknown"]), 1, rel_tol=1e-9)


def test_language_model_of_nothing(spark):
    table = docs(spark, TEXTS)
    scored = language_model.score(table, language_model.train(table.limit(0)))
    assert all(r["n_known"] == 0 and r["score"] <= 0 for r in scored.collect())


def test_pipeline_stages_keep_columns_of_any_name(spark, tiny):
    table = spark.read.parquet(f"{tiny}/documents.parquet")
    names = ["repeats", "node", "component", "hit_id", "toxicity", "n_removed", "digest"]
    more = spark.createDataFrame([(None, None), (-1, ""), (-2, "Kept."), (-3, None)], "doc_id bigint, text string")
    table = table.unionByName(more, allowMissingColumns=True).withColumns({c: F.lit(c) for c in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, table, tiny)
        assert left.columns == table.columns
        rows = left.collect()
        assert {r["doc_id"] for r in rows} >= {None, -1, -2, -3}
        assert {tuple(r[c] for c in names) for r in rows} == {tuple(names)}
