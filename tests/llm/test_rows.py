"""Operators that work on one row at a time, against plain statements of what they give."""

import hashlib
import html
import math
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from surveyframe.llm import bpe, decontamination, fingerprints, html_text, secrets, sharding, toxicity
from tests.conftest import data_dir

# made-up texts: empty, null, repeated, without words, long, in several scripts
TEXTS = ["", None, " \n ", "One.", "One.", "É ΑΣ İ x" * 50, "a " * 20_000, "😀 naïve\n\nend", "\x1c b\x85c"]


def docs(spark, texts, **more):
    """Documents with ids from 0, and extra columns whose names the operators use too."""
    rows = [(i, t, i % 2, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, label int, words string")


def rows(df, *columns):
    return sorted(df.select(*columns).collect(), key=lambda r: r[0])


@pytest.fixture(scope="module")
def definition():
    return bpe.read_definition(os.environ["TOKENIZER_DIR"])


def test_bpe_equals_the_tokenizer_library(spark, definition):
    tokenizer = Tokenizer.from_str(definition)
    random.seed(7)
    letters = "aabbc dEFΣσİé́ñ'ſK12½<|endoftext|>\x1c\x1f\x85 ​😀한\n\t.,!!'s're"
    texts = TEXTS + ["".join(random.choices(letters, k=random.randint(0, 60))) for _ in range(500)]
    table = bpe.decode(bpe.encode(docs(spark, texts), definition), definition)
    for i, ids, text in rows(table, "doc_id", "ids", "decoded"):
        want = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert text == tokenizer.decode(want, skip_special_tokens=False)


def plain_contamination(texts, items):
    """n_words, n_hit and items of each text, word by word."""
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(fold))
    windows = {}
    for i, item in items:
        w = words(item)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(str(i))
    sizes = {len(w) for w in windows}
    for text in texts:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        yield len(w), len(hit), sorted(found)


def test_passes_give_equal_rows_for_repeated_ids(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    texts = [(1, item), (1, f"x {item[:75]} y"), (1, item), (None, item), (None, "nothing"), (2, None), (2, f"{item} and {item}")]
    table = spark.createDataFrame(texts, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "nine ten"), (9, "ten eleven")], "item_id bigint, text string")
    one, many = (decontamination.benchmark_passages(table, benchmark, n).collect() for n in (200_000, 1))
    assert len(one) == len(texts) and sorted(map(str, one)) == sorted(map(str, many))


@pytest.mark.parametrize("per_pass", [200_000, 5])
def test_benchmark_passages(spark, per_pass):
    random.seed(3)
    vocabulary = ["Ab", "cd", "é1", "x", "the", "Q"]
    some = lambda n: " ".join(random.choices(vocabulary, k=n))
    items = [(1, some(20)), (2, some(13)), (10, "zz, ZZ"), (3, ""), (4, None), (5, some(30)), (6, "x-y zz")]
    texts = TEXTS + [some(9) + " " + (items[k % 7][1] or "") + "! " + some(40 * k) for k in range(14)] + ["x y zz zz"]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.benchmark_passages(docs(spark, texts), benchmark, per_pass)
    got = rows(found, "doc_id", "n_words", "n_hit", "items", "contaminated", "spans")
    for r, (n, hit, names) in zip(got, plain_contamination(texts, items), strict=True):
        assert (r["n_words"], r["n_hit"], r["items"]) == (n, hit, names)
        assert r["contaminated"] == (hit > 0 and 20 * hit >= n)
        for start, end in r["spans"]:
            assert texts[r["doc_id"]][start:end].strip() == texts[r["doc_id"]][start:end] != ""
    none = benchmark.limit(0)
    assert decontamination.benchmark_passages(docs(spark, texts), none).filter("n_hit > 0").count() == 0


def test_patterns_and_learned_formats(spark):
    # made-up credentials
    random.seed(5)
    key = lambda k: "".join(random.choices("0123456789abcdef", k=k))
    texts = TEXTS + [f"some words token = '{key(40)}' and {key(20)}, AKIA{key(16).upper()} end" for _ in range(60)]
    texts += ["password:short secret=" + "p" * 12, "TOKEN: a.b+c/d=e_f-g", "internationalizations" * 2, key(40).upper()]
    assign = re.compile(
        r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
        r"|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    )
    table = secrets.find_secrets(docs(spark, texts))
    for i, found in rows(table, "doc_id", "secrets"):
        text = texts[i] or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        base = [(s["start"], secrets.KINDS.index(s["kind"]), s["end"]) for s in found if not s["learned"]]
        assert base == sorted(want)
    last = table.filter(f"doc_id = {len(texts) - 1}").first()["secrets"]
    assert [(s["start"], s["end"], s["learned"]) for s in last] == [(0, 40, True)]
    assert not table.filter(f"doc_id = {len(texts) - 2}").first()["secrets"]


def test_credentials_without_a_digit(spark):
    # made-up credentials
    random.seed(6)
    key = lambda k: "".join(random.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=k))
    word = lambda: "".join(random.choices(["inter", "nation", "counter", "revolu", "tion", "ally", "electro", "magnet"], k=5))
    texts = [f"token = {key(24)} {word()} and {word()}" for _ in range(150)] + ["see QzXvKpwmTrBnLdHsgfJcVtYq here"]
    found = [s for _, s in rows(secrets.find_secrets(docs(spark, texts)), "doc_id", "secrets")]
    assert [(s["start"], s["end"], s["learned"]) for s in found[-1]] == [(4, 28, True)]
    assert sum(s["learned"] for spans in found[:-1] for s in spans) <= 3


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar"><header>Top</header>
<nav><ul><li><a href="/a">menu</a></li></ul></nav><div class="cookie-notice">We use cookies on this page to serve you.</div>
{open}<h1>Title &amp; more</h1><p>{long}<br>next   line</p><p><b>Yes.<p>{long} &eacute;</p><div class="ad">Buy a thing now.</div>
<form><p>Your name</p><input></form><script>var a="</p>";</script><pre>a
 b</pre>{close}<section id="comments"><p>{long} says a reader.</p></section><footer>&copy; x</footer></body></html>"""


def test_main_text(spark):
    long = "Many words of a paragraph that goes on for a while. " * 4
    article = "\n".join(["Title & more", long + "next line", "Yes.", long + "é", "a b"])
    article = "\n".join(" ".join(x.split()) for x in article.split("\n"))
    pages = [PAGE.format(long=long, open=o, close=c) for o, c in (("<article>", "</article>"), ("<div>", "</div>"))]
    pages += ["", None, "<p>", "no tags at all", "<article><p>cut &am", "<nav>only a menu"]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id bigint, html string")
    got = [r["text"] for r in rows(html_text.extract(table), "page_id", "text")]
    assert got == [article, article, "", "", "", "no tags at all", "cut &am", ""]


def test_every_region_of_the_article():
    long = "<p>" + "Many words of a paragraph that goes on for a while. " * 4 + "</p>"
    menu = "<div><a href='/a'>a</a><a href='/b'>b</a></div>" * 4
    for tag in ("section", "article"):
        page = f"<body>{menu}<div><{tag}>{long * 12}</{tag}><h2>Between</h2><{tag}>{long}<p>Short.</p></{tag}></div>{menu}</body>"
        lines = html_text.main_text(page).split("\n")
        assert len(lines) == 15 and lines[12] == "Between" and lines[-1] == "Short."


def test_names_of_elements_around_the_article():
    long = "<p>" + "Many words of a paragraph that goes on for a while. " * 4 + "</p>"
    rest = f'<div class="comments"><article>{long}</article></div>'
    for wrapper in ('class="content has-sidebar"', 'id="page" class="header-fixed"'):
        for tag in ("article", "main", "div"):
            page = f'<body><div {wrapper}><{tag}>{long * 3}<p>Yes <b class="ad">Buy</b></p></{tag}></div>{rest * (tag != "div")}</body>'
            lines = html_text.main_text(page).split("\n")
            assert len(lines) == 4 and lines[-1] == "Yes"


def test_ids_made_from_headings():
    long = "<p>" + "Many words of a paragraph that goes on for a while. " * 4 + "</p>"
    kept = f'<h2 id="related-work">Related work</h2>{long}<section id="social-history"><h2>Social history</h2>{long}</section>'
    gone = f'<section id="related-posts">{long}</section><section id="comments">{long}</section><div id="ad-slot">Buy</div>'
    lines = html_text.main_text(f"<body><article>{long}{kept}{gone}</article></body>").split("\n")
    assert len(lines) == 5 and (lines[1], lines[3]) == ("Related work", "Social history")


def test_main_text_of_sample_pages(spark, small):
    pages = spark.read.parquet(f"{small}/pages.parquet")
    got = dict(html_text.extract(pages).select("page_id", "text").collect())
    for page in pages.collect():
        inside = re.search(r"<article>(.*?)(</article>|$)", page["html"], re.S)[1]
        blocks = [html.unescape(re.sub("<[^>]*>", " ", b)) for b in re.split(r"</?(?:p|h1)>", inside)]
        assert got[page["page_id"]].split("\n") == [" ".join(b.split()) for b in blocks if b.strip()]


def test_toxicity_on_held_out_labels(spark):
    docs_table, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    held = "crc32(cast(doc_id as string)) % 5 = 0"
    sample = toxicity.bounded_sample(labels.filter(f"not {held}"), docs_table)
    scored = toxicity.score(docs_table.join(labels, "doc_id").filter(held), toxicity.train(sample))
    ranks = scored.filter("toxic is not null").toPandas()
    order = ranks["toxicity"].rank()
    n1, n0 = (ranks["toxic"] == 1).sum(), (ranks["toxic"] == 0).sum()
    assert (order[ranks["toxic"] == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0) > 0.95
    assert ((ranks["toxicity"] >= 0.5) == (ranks["toxic"] == 1)).mean() > 0.95


def test_toxicity_of_odd_rows(spark):
    table = docs(spark, TEXTS)
    for labelled in (table, table.filter("label = 1"), table.limit(0)):
        scores = toxicity.score(table, toxicity.train(labelled, label="label")).select("toxicity").collect()
        assert len(scores) == len(TEXTS) and all(0 <= s[0] <= 1 for s in scores)


def test_fingerprints(spark):
    texts = ["".join(f"line {i} {k}\n" * 3 for k in range(20)) for i in range(30)] + [t for t in TEXTS if t != " \n "]
    table = docs(spark, texts)
    got = {r["doc_id"]: r for r in fingerprints.edit_trial(table).collect()}
    plain = [t or "" for t in texts]
    assert len(got) == len(texts)
    for i, text in enumerate(plain):
        half = len(text) // 2
        edited = text[: len(text) - half] + plain[i - 1][:half]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1
        for k, other in enumerate(plain):
            assert (text == other) == (got[i]["fingerprint"] == got[k]["fingerprint"])
            assert (edited == other) == (got[i]["edited_fingerprint"] == got[k]["fingerprint"])
    assert all(0.3 < got[i]["near_edited"] < 0.8 for i in range(1, 30))
    pair = spark.createDataFrame([("a\nb\n\nc\nd\n\ne", "a\nb\n\nc\nX\n\ne\nf")], "a string, b string")
    trees = [fingerprints.tree(pair[c]) for c in "ab"]
    assert [tuple(x) for x in pair.select(fingerprints.changed_paragraphs(*trees)).first()[0]] == [(1, 1), (2, 1)]


def test_shards(spark):
    names = [f"s{i}" for i in range(10)]
    table = sharding.lookup_table(names, 1009)
    sizes = np.bincount(table)
    assert sizes.max() - sizes.min() <= 1
    fewer = sharding.lookup_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.1 * 1009
    got = rows(sharding.place(docs(spark, ["x"] * 2000), "doc_id", names), "doc_id", "shard")
    counts = np.unique([r["shard"] for r in got], return_counts=True)[1]
    assert len(got) == 2000 and len(counts) == 10 and math.isclose(counts.mean(), 200) and counts.min() > 140
    odd = spark.createDataFrame([(None, 1), ("a", 2), ("a", 3)], "shard string, slot int")
    assert len({r["slot"] for r in sharding.place(odd.filter("shard = 'a'"), "shard", names).toDF("key", "slot", "s").collect()}) == 1
    with pytest.raises(ValueError):
        sharding.lookup_table(["a", "a"])
