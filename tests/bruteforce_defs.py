"""Plain-Python statements of the definition tables, for comparing on small
tables: documents are walked with the json module, keeping key order."""

from __future__ import annotations

import html
import json
import re

import pandas as pd


def _load(doc):
    if doc is None:
        return None
    try:
        return json.loads(doc, object_pairs_hook=lambda kv: dict(kv))
    except Exception:
        return None


def state(doc):
    if doc is None:
        return "null"
    v = _load(doc)
    if v is None:
        return "invalid_json"
    if not isinstance(v, dict) or not isinstance(v.get("result"), dict):
        return "no_result"
    return "ok"


def latest(defs: pd.DataFrame) -> dict:
    d = defs.drop_duplicates(["survey_id", "fetched_at"])
    out = {}
    for r in d.sort_values("fetched_at").itertuples():
        if state(r.doc) == "ok":
            out[r.survey_id] = _load(r.doc)["result"]
    return out


def _leaf_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def flatten(defs):
    rows = []
    for sid, res in latest(defs).items():
        qs = res.get("Questions")
        if not isinstance(qs, dict):
            continue
        n = 0

        def walk(obj, path):
            nonlocal n
            for k, v in obj.items():
                if isinstance(v, dict):
                    walk(v, path + [k])
                else:
                    rows.append((sid, n, path + [k], _leaf_text(v)))
                    n += 1

        walk(qs, [])
    return pd.DataFrame(rows, columns=["survey_id", "leaf_no", "path", "value"])


def choices(leaves):
    out = {}
    for r in leaves.itertuples():
        p = r.path
        rest = None
        if len(p) >= 4 and p[1] == "Choices":
            key, rest = p[2], p[3:]
            cq = f"{p[0]}-{key}"
        elif len(p) >= 6 and p[1] == "AdditionalQuestions" and p[3] == "Choices":
            key, rest = f"#{p[2]}-{p[4]}", p[5:]
            cq = f"{p[0]}{key}"
        if rest is None:
            continue
        d = out.setdefault((r.survey_id, cq), {"qid": p[0], "choice_key": key})
        name = ".".join(rest)
        col = {"Display": "display", "Image.Display": "image_display", "Image.ImageLocation": "image_location"}.get(name)
        if col and col not in d:
            d[col] = r.value
    return pd.DataFrame(
        [(s, c, d["qid"], d["choice_key"], d.get("display"), d.get("image_display"), d.get("image_location")) for (s, c), d in out.items()],
        columns=["survey_id", "cqid", "qid", "choice_key", "display", "image_display", "image_location"],
    )


def settings(leaves, digits_last):
    out = {}
    for r in leaves.itertuples():
        p = r.path
        if len(p) < 3 or any(x in ("Choices", "Answers", "Language") for x in p[1:]) or p[1] == "Labels":
            continue
        last_digits = re.fullmatch(r"[0-9]+", p[-1].replace("-", "")) is not None
        if last_digits != digits_last:
            continue
        if digits_last:
            cq = f"{p[0]}-{p[-1]}" if re.fullmatch(r"[0-9]+", p[-1]) else p[0]
            key = (r.survey_id, cq, ".".join(p[1:-1]))
            out.setdefault(key, (p[0], r.value))
        else:
            rest = p[1:]
            named = [x for i, x in enumerate(rest) if not (i > 0 and rest[i - 1] == "AdditionalQuestions")]
            key = (r.survey_id, p[0], ".".join(named))
            out.setdefault(key, r.value)
    if digits_last:
        return pd.DataFrame([(s, c, st, q, v) for (s, c, st), (q, v) in out.items()],
                            columns=["survey_id", "cqid", "setting", "qid", "value"])
    return pd.DataFrame([(s, q, st, v) for (s, q, st), v in out.items()], columns=["survey_id", "qid", "setting", "value"])


def answer_scale(leaves):
    rows, count = [], {}
    for r in leaves.sort_values(["survey_id", "leaf_no"]).itertuples():
        p = r.path
        if len(p) >= 4 and p[1] == "Answers":
            key, rest = p[2], p[3:]
        elif len(p) >= 6 and p[1] == "AdditionalQuestions" and p[3] == "Answers":
            key, rest = f"#{p[2]}-{p[4]}", p[5:]
        else:
            continue
        k = (r.survey_id, p[0])
        count[k] = count.get(k, 0) + 1
        rows.append((r.survey_id, p[0], count[k], key, ".".join(rest), r.value))
    return pd.DataFrame(rows, columns=["survey_id", "qid", "answer_sort", "answer_key", "setting", "value"])


def clean_html(s):
    if s is None:
        return ""
    s = re.sub(r"<!--.*?(?:-->|\Z)", "", s, flags=re.S)
    s = re.sub(r"<(script|style|textarea|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)", "", s, flags=re.S | re.I)
    s = re.sub(r"<[A-Za-z/!?][^>]*(?:>|\Z)", "", s)
    s = re.sub(r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);", lambda m: html.unescape(m.group(0)), s)
    return s.strip()
