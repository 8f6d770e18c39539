"""Brute-force oracle for what follows from the verdicts: folders and curated rows.

Reads the landed objects with pandas and their records with Python's ``csv``
module. The verdicts themselves are taken from the library: their values are
stated by hand for labelled drops in ``test_fixtures``, and ``test_drops`` checks
on whole tables that each one is true of its file.
"""

from __future__ import annotations

import csv
import datetime as _dt
import io
import json
import os
import re
from collections import defaultdict

import pandas as pd

from order_lake.operators import validation
from order_lake.sources import tables

ROOT = "s3://retail-landing/"
DROP_KEY = re.compile(r"raw/feed=[0-9]{4}/dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/orders_[0-9]{8}\.csv", re.ASCII)
MDY = re.compile(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
DECIMAL = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*", re.ASCII)
TEXT_COLUMNS = {
    "order_id": "order id",
    "customer_id": "customer id",
    "product_id": "product id",
    "ship_mode": "ship mode",
    "city": "city",
    "state": "state",
    "postal_code": "postal code",
}


def parse_date(s):
    if s is None:
        return None
    for pattern, fmt in ((MDY, "%m/%d/%Y"), (ISO, "%Y-%m-%d")):
        if pattern.fullmatch(s):
            try:
                return _dt.datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


def date_key(d):
    return None if d is None else d.year * 10000 + d.month * 100 + d.day


def parse_amount(s):
    if s is None or not DECIMAL.fullmatch(s):
        return None
    return float(s.strip())


def records_of(content: bytes):
    """CSV records of a drop, or None if the bytes are not UTF-8."""
    try:
        text = bytes(content).decode("utf-8")
    except UnicodeDecodeError:
        return None
    if text.startswith("﻿"):
        text = text[1:]
    return list(csv.reader(io.StringIO(text, newline="")))


def folder_date(folder: str):
    m = re.search(r"(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})$", folder)
    if not m:
        return None
    try:
        return _dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def load_landed(spark, tables_dir: str) -> pd.DataFrame:
    """Landed objects with the library's verdict on every drop version."""
    df = pd.read_parquet(os.path.join(tables_dir, "drop_files.parquet"))
    df["modification_time"] = pd.to_datetime(df["modification_time"], utc=True).dt.tz_convert(None)
    judged = validation.judged_versions(tables.read_landed(spark, tables_dir))
    verdicts = {(r.path, r.modification_time): (r.ok, r.message, r.n_rows) for r in judged.collect()}
    df["verdict"] = [verdicts.get((p, t.to_pydatetime())) for p, t in zip(df["path"], df["modification_time"])]
    return df


def drop_versions(landed: pd.DataFrame):
    """Judged versions of drop paths: list of dicts."""
    out = []
    for row in landed.itertuples(index=False):
        if not row.path.startswith(ROOT):
            continue
        key = row.path[len(ROOT):]
        if not DROP_KEY.fullmatch(key):
            continue
        folder = key.rsplit("/", 1)[0]
        ok, message, n_rows = row.verdict
        records = records_of(row.content)
        out.append(
            dict(
                path=row.path,
                modification_time=row.modification_time.to_pydatetime(),
                key=key,
                folder=folder,
                dt=folder_date(folder),
                feed=re.match(r"raw/feed=([0-9]{4})/", key).group(1),
                ok=ok,
                message=message,
                n_rows=n_rows,
                records=records,
            )
        )
    return out


def latest(versions):
    best = {}
    for v in versions:
        cur = best.get(v["path"])
        if cur is None or v["modification_time"] > cur["modification_time"]:
            best[v["path"]] = v
    return list(best.values())


def folder_verdicts(drops):
    by_folder = defaultdict(list)
    for d in drops:
        by_folder[d["folder"]].append(d)
    out = {}
    for folder, ds in by_folder.items():
        failing = sorted((d for d in ds if not d["ok"]), key=lambda d: d["path"])
        ok = not failing
        message = failing[0]["message"] if failing else f"Validated {sum(d['n_rows'] for d in ds)} rows"
        dt = ds[0]["dt"]
        out[folder] = dict(
            partition_prefix=folder,
            dt=dt,
            ok=ok,
            message=message,
            checked_at=max(d["modification_time"] for d in ds),
            n_drops=len(ds),
            n_passed=sum(1 for d in ds if d["ok"]),
            ready=ok and dt is not None,
        )
    return out


def rows_of_drop(d):
    header = [h.strip().lower() for h in d["records"][0]]
    out = []
    for rec in d["records"][1:]:
        if not rec:
            continue

        def value(name):
            if name not in header:
                return None
            i = header.index(name)
            v = rec[i] if i < len(rec) else None
            return None if v == "" else v

        out.append(
            (
                value("order id"),
                date_key(parse_date(value("order date"))),
                date_key(parse_date(value("ship date"))),
                value("customer id"),
                value("product id"),
                value("ship mode"),
                value("city"),
                value("state"),
                value("postal code"),
                parse_amount(value("sales")),
                d["dt"],
            )
        )
    return out


def curated_rows(landed, start=None, end=None):
    drops = latest(drop_versions(landed))
    folders = folder_verdicts(drops)
    rows = []
    for d in drops:
        if not folders[d["folder"]]["ready"]:
            continue
        if start is not None and d["dt"] < start:
            continue
        if end is not None and d["dt"] > end:
            continue
        rows.extend(rows_of_drop(d))
    return rows


def marker_payload(ok, message):
    return json.dumps({"ok": ok, "message": message}, separators=(",", ":"), ensure_ascii=False)
