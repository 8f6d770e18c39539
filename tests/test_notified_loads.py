"""The fact that follows storage notifications, against a plain calculation and through restarts."""

from __future__ import annotations

import datetime as _dt

import pytest

from order_lake import jobs
from order_lake.schema import FACT_SCHEMA
from order_lake.streaming import notifications

from . import drop_oracle as ref
from .compare import assert_same_rows, rows_of
from .conftest import tables_dir
from .test_streams import _events_pd


def expected_fact(spark, root):
    versions, latest, folders = {}, {}, {}
    for v in ref.drop_versions(ref.load_landed(spark, root)):
        versions.setdefault(v["key"], []).append(v)
    for message in _events_pd(root).itertuples(index=False):
        for r in message.Records if message.Records is not None else []:
            s3 = (r or {}).get("s3") or {}
            key = (s3.get("object") or {}).get("key")
            created = ((r or {}).get("eventName") or "").startswith("ObjectCreated")
            if created and key and ref.DROP_KEY.fullmatch(key) and (s3.get("bucket") or {}).get("name") == "retail-landing":
                latest[key] = max(latest.get(key, _dt.datetime.min), message.event_time.to_pydatetime())
    for key, at in latest.items():
        known = [v for v in versions.get(key, []) if v["modification_time"] <= at]
        folders.setdefault(key.rsplit("/", 1)[0], []).append(max(known, key=lambda v: v["modification_time"]) if known else None)
    rows = []
    for folder, named in folders.items():
        day = ref.folder_date(folder)
        if day and jobs.RUN_START <= day <= jobs.RUN_END and all(v and v["ok"] for v in named):
            rows += [row for v in named for row in ref.rows_of_drop(v)]
    return rows


def test_the_fact_follows_all_notifications(spark):
    root = tables_dir("odd")
    assert_same_rows(rows_of(jobs.stream_notified_loads(spark, root)), expected_fact(spark, root), tol=1e-9)
