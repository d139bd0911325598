"""Repair of conversations against a plain search over all edits."""

import random
import re
from functools import cache

import pytest

from surveyframe.llm import conversations

ROLES = {"u": "user", "a": "assistant"}


def plain_repair(rows):
    """Least cost, then first edits in the alphabet, then the turns left, over rows of (role, text, fault)."""

    @cache
    def best(at, last, inserted):
        found = [(0, "", ())] if at == len(rows) and last in ("", "a") else []
        after = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        options = []
        if inserted < 2:
            options += [(3, "I", at, r, inserted + 1, [(ROLES[r], "")]) for r in after if r in ROLES]
        if at < len(rows):
            role, text, fault = rows[at]
            options.append((4, "D", at + 1, last, 0, []))
            if fault not in ("blank", "duplicate"):
                late = 3 if fault == "truncated" else 0
                options += [(late, "K", at + 1, r, 0, [(role, text)]) for r in after if r == role[:1]]
                options += [(late + 3, "R", at + 1, r, 0, [(ROLES[r], text)]) for r in after if r in ROLES]
        for cost, edit, to, role, n, said in options:
            rest = best(to, role, n)
            if rest:
                found.append((cost + rest[0], edit + rest[1], (*said, *rest[2])))
        return min(found, default=None)

    return best(0, "", 0)


def plain_faults(turns):
    """Turns in order, each with its first fault."""
    seen = set()
    for role, text in turns:
        body = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        yield role, text, fault


@pytest.mark.parametrize("piece", [256, 2])
def test_repair(spark, piece, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE", piece)
    random.seed(1)
    # made-up turns: null, blank, cut off and repeated ones, and a role that no conversation may have
    texts = ["Yes.", "No!", "and then", "", " \n", None, "So? \t", "Fine. ", "Well. ok"]
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "", None]
    rows = [(c, t, random.choice(roles), random.choice(texts), t) for c in range(300) for t in range(random.randrange(1, 9))]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit bigint").filter("turn != 2")
    assessed = conversations.assess(turns).persist()
    left = {}
    for r in conversations.repaired(turns, assessed).collect():
        left.setdefault(r["conv_id"], []).append((r["place"], r["role"], r["text"]))
    for r in assessed.collect():
        own = [(t, " " if a is None else a, " " if x is None else x) for c, t, a, x, _ in rows if c == r["conv_id"] and t != 2]
        found = list(plain_faults([(a, x) for _, a, x in own]))
        faults = [f for _, _, f in found]
        assert [r[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = [t for t, _, _ in own]
        assert r["gaps"] == max(numbers) - min(numbers) + 1 - len(numbers)
        assert r["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        cost, audit, said = plain_repair(found)
        assert (r["cost"], r["audit"]) == (cost, audit)
        got = sorted(left.get(r["conv_id"], []))
        assert [p for p, _, _ in got] == list(range(len(said))) and [(a, x) for _, a, x in got] == list(said)


def test_rows_without_turn_or_repeated(spark):
    rows = [(1, None, "system", "Rules."), (1, 5, "user", "Hi."), (1, 5, "user", "Hi."), (1, 7, "assistant", "Hello."), (2, None, "user", "Hi.")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r["conv_id"]: (r["gaps"], r["duplicate"], r["cost"], r["audit"]) for r in conversations.assess(turns).collect()}
    assert got == {1: (1, 1, 4, "KKDK"), 2: (0, 0, 3, "KI")}
    assert conversations.assess(turns.limit(0)).count() == 0
    assert conversations.repaired(turns.limit(0), conversations.assess(turns.limit(0))).count() == 0


def test_a_long_conversation(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(5000) if t != 3001]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    (found,) = conversations.assess(turns).collect()
    assert (found["gaps"], found["illegal"], found["cost"]) == (1, 1, 3)
    assert found["audit"] == "K" * 3001 + "I" + "K" * 1998
