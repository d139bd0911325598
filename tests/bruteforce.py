"""Plain-Python statements of what the export jobs return, written from the
rules rather than from the Spark plans, for comparing on small tables."""

from __future__ import annotations

import csv
import io
import json
import re
import zipfile

import pandas as pd

FLOAT_RE = re.compile(
    r"^\s*[+-]?(?:(?:\d(?:_?\d)*(?:\.(?:\d(?:_?\d)*)?)?|\.\d(?:_?\d)*)(?:[eE][+-]?\d(?:_?\d)*)?|(?i:infinity|inf|nan))\s*$",
    re.ASCII,
)


def split_cells(record: str) -> list:
    if record == "":
        return [None]
    row = next(csv.reader([record]))
    return [c if c != "" else None for c in row] if row else [None]


def screen(v):
    if v is None:
        return None
    return v if FLOAT_RE.match(v) and "\n" not in v.strip(" \t\r\f\v") else ""


def archive_records(blob: bytes):
    try:
        zf = zipfile.ZipFile(io.BytesIO(blob))
        names = zf.namelist()
        if not names:
            return None
        text = zf.read(names[0]).decode("utf-8")
    except Exception:
        return None
    recs, cur, q = [], [], 0
    for line in text.split("\n"):
        cur.append(line)
        q += line.count('"')
        if q % 2 == 0:
            r = "\n".join(cur)
            recs.append(r[:-1] if r.endswith("\r") else r)
            cur, q = [], 0
    if cur:
        recs.append("\n".join(cur))
    if recs and recs[-1] == "" and text.endswith("\n"):
        recs.pop()
    return recs


def files(records: pd.DataFrame, archives: pd.DataFrame) -> dict:
    """export_id -> list of records (index = record_no)."""
    out = {}
    dedup = records.drop_duplicates(["export_id", "record_no"])
    for eid, g in dedup.groupby("export_id"):
        g = g.sort_values("record_no")
        out[int(eid)] = dict(zip(g.record_no.astype(int), g.record))
    for row in archives.itertuples():
        if int(row.export_id) in out:
            continue
        recs = archive_records(row.archive)
        if recs is not None:
            out[int(row.export_id)] = dict(enumerate(recs))
    return out


def header(recs: dict):
    h0 = recs.get(0)
    names = split_cells(h0[1:] if h0 and h0.startswith("﻿") else h0) if h0 is not None else []
    names = ["ResponseID" if n == "ResponseId" else n for n in names]
    seen: dict = {}
    out = []
    for n in names:
        k = seen.get(n, 0)
        out.append(n if k == 0 or n is None else f"{n}.{k}")
        if n is not None:
            seen[n] = k + 1
    h2 = recs.get(2)
    cells2 = split_cells(h2) if h2 is not None else []
    imps = []
    for i in range(len(out)):
        c = cells2[i] if i < len(cells2) else None
        imp = None
        if c:
            for text in (c, c.replace("'", '"')):
                try:
                    o = json.loads(text)
                    if isinstance(o, dict) and "ImportId" in o and o["ImportId"] is not None:
                        v = o["ImportId"]
                        imp = v if isinstance(v, str) else json.dumps(v)
                    break
                except Exception:
                    continue
        imps.append(imp)
    return out, imps


def quarantine(jobs, records, archives):
    fl = files(records, archives)
    in_rec = set(records.export_id.astype(int))
    arch = {int(r.export_id): archive_records(r.archive) is not None or _opens(r.archive) for r in archives.itertuples()}
    out = {}
    for j in jobs.itertuples():
        e = int(j.export_id)
        if j.status in ("failed", "cancelled"):
            r = "failed"
        elif j.status == "in progress":
            r = "unfinished"
        elif j.status == "complete" and e not in in_rec and e not in arch:
            r = "not_landed"
        elif e not in in_rec and not arch.get(e, False):
            r = "unreadable"
        else:
            recs = fl.get(e, {})
            ok = all(k in recs for k in (0, 1, 2)) and len(split_cells(recs[0])) == len(split_cells(recs[2]))
            r = None if ok else "short"
        out[e] = r
    return out


def _opens(blob):
    try:
        return len(zipfile.ZipFile(io.BytesIO(blob)).namelist()) > 0
    except Exception:
        return False


def latest_pulls(jobs, records, archives):
    q = quarantine(jobs, records, archives)
    best = {}
    for pid, g in jobs.groupby("pull_id"):
        if any(q[int(e)] is not None for e in g.export_id):
            continue
        lab = g[g.use_labels]
        cod = g[~g.use_labels]
        if len(lab) == 0 or len(cod) == 0:
            continue
        sid = g.survey_id.iloc[0]
        key = (g.requested_at.max(), int(pid))
        if sid not in best or key > best[sid][0]:
            best[sid] = (key, int(pid), int(lab.export_id.iloc[0]), int(cod.export_id.iloc[0]))
    return {sid: v[1:] for sid, v in best.items()}


def align(jobs, records, archives, cutoff=None):
    fl = files(records, archives)
    rows = []
    for sid, (pid, le, ce) in latest_pulls(jobs, records, archives).items():
        ln, li = header(fl[le])
        cn, _ = header(fl[ce])
        imp = dict(zip(ln, li))

        def resp(e, names):
            out = []
            rp = names.index("ResponseID") if "ResponseID" in names else None
            ep = names.index("EndDate") if "EndDate" in names else None
            for no in sorted(k for k in fl[e] if k >= 3):
                cells = split_cells(fl[e][no])

                def get(p, cells=cells):
                    return cells[p] if p is not None and p < len(cells) else None

                if cutoff is not None:
                    end = get(ep)
                    try:
                        ok = end is not None and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", end) and pd.Timestamp(end) <= cutoff
                    except Exception:
                        ok = False
                    if not ok:
                        continue
                out.append((get(rp), {n: get(i) for i, n in enumerate(names)}))
            return out

        L = resp(le, ln)
        C = resp(ce, cn)
        lcells = [(q, rid, d.get(q)) for rid, d in L for q in ln if q != "ResponseID"]
        ccells = [(q, rid, d.get(q)) for rid, d in C for q in cn if q != "ResponseID"]
        cidx: dict = {}
        for k, (q, rid, v) in enumerate(ccells):
            cidx.setdefault((q, rid), []).append(k)
        used = set()
        for q, rid, v in lcells:
            ks = cidx.get((q, rid), [])
            if ks:
                for k in ks:
                    used.add(k)
                    rows.append((sid, pid, q, imp.get(q), rid, ccells[k][2], v))
            else:
                rows.append((sid, pid, q, imp.get(q), rid, None, v))
        for k, (q, rid, v) in enumerate(ccells):
            if k not in used:
                rows.append((sid, pid, q, imp.get(q) if q in ln else None, rid, v, None))
        for rid, _ in L:
            rows.append((sid, pid, "ResponseID", imp.get("ResponseID"), rid, None, rid))
        have = {r[2] for r in rows if r[0] == sid}
        for q in ln:
            if q not in have:
                rows.append((sid, pid, q, imp.get(q), None, None, None))
    return pd.DataFrame(rows, columns=["survey_id", "pull_id", "q_recode", "import_id", "response_id", "coded", "txt_answer"])


def cqid_rule(qid, num, txt):
    if txt is not None and (num is None or num != txt) and "QID" in qid and not any(s in qid for s in ("TEXT", "#", "-")):
        c = qid + "-" + ("nan" if num is None else num.split(".")[0])
    elif "#" in qid:
        c = qid.rsplit("-", 1)[0] if "-" in qid else qid
    else:
        c = qid.replace("-Group", "").replace("-Rank", "").replace("-TEXT", "")
    if "_QID" in c:
        c = c.replace("-xyValues-x", "").replace("-xyValues-y", "")
        c = c[c.index("_QID") + 1 :]
    return c


def responses(jobs, records, archives, cutoff=None):
    a = align(jobs, records, archives, cutoff)
    qid = [i if i is not None and "QID" in i else q for i, q in zip(a.import_id, a.q_recode)]
    num = [screen(v) for v in a.coded]
    cq = [cqid_rule(q, n, t) for q, n, t in zip(qid, num, a.txt_answer)]
    return pd.DataFrame(
        {
            "survey_id": a.survey_id,
            "pull_id": a.pull_id,
            "q_recode": a.q_recode,
            "qid": qid,
            "response_id": a.response_id,
            "num_answer": num,
            "txt_answer": a.txt_answer,
            "cqid": cq,
        }
    )
