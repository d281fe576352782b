"""The upload-ingest rules restated in plain Python (csv and json modules), to check the Spark jobs."""

import csv
import json
import math

NULLS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>", "-NaN"}
SCHEMA = [
    ("customer_id", "bigint"), ("age", "double"), ("annual_income", "double"), ("spending_score", "bigint"),
    ("purchase_frequency", "bigint"), ("avg_order_value", "double"), ("membership_level", "string"),
    ("area", "string"), ("last_purchase_days", "double"),
]
import re

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def files(rows):
    """rows: (session_id, file_name, line_no, line) -> {session: (file_name, [(line_no, line)])}"""
    out = {}
    for sid, fname, no, line in rows:
        f = out.setdefault(sid, (fname, {}))
        f[1][no] = line[:-1] if line.endswith("\r") else line
    return {sid: (fn, sorted(lines.items())) for sid, (fn, lines) in out.items()}


def ext(name):
    return name.rsplit(".", 1)[1].lower() if "." in name else ""


def split(line):
    return next(csv.reader([line]))


def parse_csv(files_):
    good, bad = [], []
    for sid, (fname, lines) in files_.items():
        if ext(fname) != "csv" or not lines:
            continue
        header = split(lines[0][1][1:] if lines[0][1].startswith("\ufeff") else lines[0][1])
        for no, line in lines[1:]:
            fields = split(line) if line else [""]
            if len(fields) != len(header):
                bad.append((sid, no, "field_count"))
                continue
            rec, ok = [], True
            for name, kind in SCHEMA:
                v = fields[header.index(name)] if name in header else None
                if v is not None and v in NULLS:
                    v = None
                if v is not None and kind == "bigint":
                    if not INT_RE.match(v):
                        ok = False
                    else:
                        v = int(v)
                elif v is not None and kind == "double":
                    if not DEC_RE.match(v):
                        ok = False
                    else:
                        v = float(v)
                rec.append(v)
            if ok:
                good.append((sid, no, *rec))
            else:
                bad.append((sid, no, "bad_value"))
    return good, bad


def typed(obj, name, kind):
    """(value, ok)"""
    if name not in obj or obj[name] is None:
        return None, True
    v = obj[name]
    if kind == "string":
        return (v, True) if isinstance(v, str) else (None, False)
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None, False
    if kind == "double":
        return float(v), True
    if isinstance(v, float):
        return (int(v), True) if math.isfinite(v) and v == int(v) else (None, False)
    return v, True


def parse_jsonl(files_):
    good, bad = [], []
    for sid, (fname, lines) in files_.items():
        if ext(fname) != "jsonl":
            continue
        for no, line in lines:
            try:
                obj = json.loads(line)
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                bad.append((sid, no, "bad_json"))
                continue
            vals = [typed(obj, n, k) for n, k in SCHEMA]
            if all(ok for _, ok in vals):
                good.append((sid, no, *[v for v, _ in vals]))
            else:
                bad.append((sid, no, "bad_value"))
    return good, bad


def parse_json_arrays(files_):
    good, rejected = [], []
    for sid, (fname, lines) in files_.items():
        if ext(fname) != "json":
            continue
        text = "\n".join(line for _, line in lines)
        try:
            arr = json.loads(text)
        except ValueError:
            arr = None
        if not isinstance(arr, list) or not all(isinstance(e, dict) for e in arr):
            rejected.append(sid)
            continue
        for i, obj in enumerate(arr):
            vals = [typed(obj, n, k) for n, k in SCHEMA]
            if all(ok for _, ok in vals):
                good.append((sid, i, *[v for v, _ in vals]))
    return good, rejected


BOOL_RE = re.compile(r"^(?i:true|false)$")


def infer_csv_types(files_):
    out = []
    for sid, (fname, lines) in files_.items():
        if ext(fname) != "csv" or not lines:
            continue
        first = lines[0][1]
        header = split(first[1:] if first.startswith("\ufeff") else first)
        rows = [split(line) if line else [""] for _, line in lines[1:]]
        rows = [r for r in rows if len(r) == len(header)]
        for i, name in enumerate(header):
            vals = [r[i] for r in rows if r[i] not in NULLS]
            if not vals:
                t = "double"
            elif all(INT_RE.match(v) for v in vals):
                t = "bigint"
            elif all(DEC_RE.match(v) for v in vals):
                t = "double"
            elif all(BOOL_RE.match(v) for v in vals):
                t = "boolean"
            else:
                t = "string"
            out.append((sid, i + 1, name, t))
    return out


def flat_json(text, fields):
    try:
        obj = json.loads(text)
    except (ValueError, TypeError):
        obj = None
    out = []
    for key, kind in fields:
        v = obj.get(key) if isinstance(obj, dict) else None
        if v is None:
            out.append(None)
        elif kind == "double":
            out.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
        elif kind == "bigint":
            ok = isinstance(v, (int, float)) and not isinstance(v, bool) and float(v).is_integer()
            out.append(int(v) if ok else None)
        else:
            ok = isinstance(v, list) and all(isinstance(e, (int, float)) and not isinstance(e, bool) for e in v)
            out.append([float(e) for e in v] if ok else None)
    return out
