"""Cleaning of the whole small tables compared with a plain-Python reading of the
same rules (csv module parsing, per-file header binding and rejection)."""

from __future__ import annotations

import csv
import math
import os
import re
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from vitalake.operators.exports import FORMATS, clean_exports
from vitalake.schemas import NA_TOKENS
from vitalake.sources.raw_zone import HEALTH, WORKOUTS, read_table

TIME = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2})?)?(?: [+-][0-9]{2}:?[0-9]{2})?$")
DECIMAL = re.compile(r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$")
HEALTH_NAME = re.compile(r"^HealthAutoExport-([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$")
WORKOUT_NAME = re.compile(r"^Workouts-([0-9]{8})_000000-([0-9]{8})_235959\.csv$")


def parse_time(cell):
    m = TIME.match(cell)
    if not m:
        return None
    try:
        d = date.fromisoformat(m.group(1))
        if m.group(2) is None:
            return datetime(d.year, d.month, d.day)
        hh, mm = (int(x) for x in m.group(2).split(":"))
        ss = int(m.group(3)[1:]) if m.group(3) else 0
        return datetime(d.year, d.month, d.day, hh, mm, ss)
    except ValueError:
        return None


def name_day(key):
    name = key.rsplit("/", 1)[-1]
    for ds, rx, fmt in ((HEALTH, HEALTH_NAME, "%Y-%m-%d"), (WORKOUTS, WORKOUT_NAME, "%Y%m%d")):
        m = rx.match(name)
        if m:
            try:
                a, b = (datetime.strptime(g, fmt).date() for g in m.groups())
            except ValueError:
                return None, None
            return (ds, a) if a == b else (None, None)
    return None, None


def brute_clean(folder, dataset):
    files = pq.read_table(os.path.join(folder, "export_files.parquet")).to_pylist()
    lines = pq.read_table(os.path.join(folder, "export_lines.parquet")).to_pylist()
    current = {}
    for f in files:
        k = f["object_key"]
        if k not in current or (f["created_at"], f["file_id"]) > (current[k]["created_at"], current[k]["file_id"]):
            current[k] = f
    by_file = {}
    for ln in lines:
        by_file.setdefault(ln["file_id"], []).append(ln)
    fmt = FORMATS[dataset]
    out = Counter()
    for f in current.values():
        ds, _ = name_day(f["object_key"])
        if ds != dataset or f["file_id"] not in by_file:
            continue
        flines = sorted(by_file[f["file_id"]], key=lambda r: r["line_no"])
        header = next(csv.reader([flines[0]["line"]])) if flines[0]["line_no"] == 1 else []
        if any(header.count(h) != 1 for h in fmt.headers):
            continue
        pos = [header.index(h) for h in fmt.headers]
        rows, bad = [], False
        for ln in flines[1:]:
            cells = next(csv.reader([ln["line"]]), [])
            vals = [cells[p] if p < len(cells) else None for p in pos]
            rec = [f["account_id"]]
            for h, v in zip(fmt.headers, vals):
                blank = v is None or v == "" or v in NA_TOKENS
                if h == fmt.time_header:
                    t = None if blank else parse_time(v)
                    bad |= (not blank) and t is None
                    rec.append(t)
                elif h in fmt.text_headers:
                    rec.append(None if blank else v)
                else:
                    rec.append(float(v.strip()) if v is not None and DECIMAL.match(v) else None)
            rows.append(rec)
        if bad:
            continue
        for rec in rows:
            t = rec[1 + fmt.headers.index(fmt.time_header)]
            parts = (t.year, t.month, t.day) if t else (None, None, None)
            out[tuple(rec) + parts] += 1
    return out


def _norm(row):
    return tuple(round(x, 9) if isinstance(x, float) and not math.isnan(x) else x for x in row)


@pytest.mark.parametrize("dataset", [HEALTH, WORKOUTS])
def test_cleaning_matches_plain_python(spark, tables_small, dataset):
    files = read_table(spark, tables_small, "export_files")
    lines = read_table(spark, tables_small, "export_lines")
    got = Counter(_norm(tuple(r)) for r in clean_exports(files, lines, dataset).collect())
    want = Counter(_norm(r) for r in brute_clean(tables_small, dataset).elements())
    assert sum(got.values()) > 0
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])
