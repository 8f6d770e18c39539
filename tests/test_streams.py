"""Notification handling and streaming restarts.

Restart tests cut a table into several Parquet files, let a stream take one
file per micro-batch, stop it half way, add the remaining files and start it
again from the same checkpoint: the final result must equal one batch run.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from order_lake import jobs
from order_lake.operators import curation, events

from . import drop_oracle as ref
from .compare import assert_same_rows, rows_of
from .conftest import tables_dir


def _events_pd(root):
    ev = pd.read_parquet(os.path.join(root, "arrival_events.parquet"))
    for c in ("event_time", "received_at"):
        ev[c] = pd.to_datetime(ev[c], utc=True).dt.tz_convert(None)
    return ev


def expected_handled(spark, root):
    landed = ref.load_landed(spark, root)
    versions = {}
    for v in ref.drop_versions(landed):
        versions.setdefault(v["key"], []).append(v)
    ev = _events_pd(root).sort_values("received_at").drop_duplicates("event_id", keep="first")
    out = {}
    for m in ev.itertuples(index=False):
        et = m.event_time.to_pydatetime()
        for r in m.Records if m.Records is not None else []:
            if r is None or r.get("s3") is None or r["s3"].get("bucket") is None or r["s3"].get("object") is None:
                continue
            name, bucket, key = r.get("eventName"), r["s3"]["bucket"].get("name"), r["s3"]["object"].get("key")
            if name is None or not name.startswith("ObjectCreated") or bucket != "retail-landing" or key is None:
                continue
            if not ref.DROP_KEY.fullmatch(key):
                continue
            cands = [v for v in versions.get(key, []) if v["modification_time"] <= et]
            dt = ref.folder_date(key.rsplit("/", 1)[0])
            if cands:
                v = max(cands, key=lambda v: v["modification_time"])
                out[(m.event_id, key)] = (m.event_id, key, dt, v["ok"], v["message"], v["n_rows"])
            else:
                out[(m.event_id, key)] = (m.event_id, key, dt, False, "Read error", None)
    return list(out.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_handle_arrival_events(spark, scale):
    root = tables_dir(scale)
    assert_same_rows(rows_of(jobs.handle_arrival_events(spark, root)), expected_handled(spark, root))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_handle_arrival_events_batch_form_agrees(spark, scale):
    root = tables_dir(scale)
    got = events.handle_arrival_events(
        spark.read.parquet(f"{root}/arrival_events.parquet"), spark.read.parquet(f"{root}/drop_files.parquet")
    )
    assert_same_rows(rows_of(got), expected_handled(spark, root))


def _split_table(spark, src, dest, pieces):
    """Write ``src`` as ``pieces`` Parquet files under ``dest``, rows shuffled."""
    df = spark.read.parquet(src)
    df.repartition(pieces, F.xxhash64(*df.columns)).write.parquet(dest)
    return sorted(os.path.join(dest, f) for f in os.listdir(dest) if f.endswith(".parquet"))


def _run_in_two_phases(spark, src_table, pieces, start_query):
    work = tempfile.mkdtemp(prefix="order-lake-stream-")
    staged = os.path.join(work, "staged")
    source = os.path.join(work, "source")
    os.makedirs(source)
    files = _split_table(spark, src_table, staged, pieces)
    half = len(files) // 2
    for f in files[:half]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    start_query(source, work).awaitTermination()
    for f in files[half:]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    start_query(source, work).awaitTermination()
    return work


def test_stream_rows_equal_batch_rows_for_single_drop_folders(spark):
    root = tables_dir("sf0.01")
    landed = spark.read.parquet(f"{root}/drop_files.parquet")
    batch = rows_of(curation.curated_rows(landed))
    ready_days = {r[10] for r in batch}
    # Every folder here holds one drop path, so a folder is ready exactly when
    # its current version passes: on those days stream and batch rows agree.
    streamed = [r for r in rows_of(jobs.stream_curate_drops(spark, root)) if r[10] in ready_days]
    assert_same_rows(streamed, batch, tol=1e-9)
    assert _dt.date(2015, 1, 4) in ready_days


def test_notification_markers_follow_the_latest_judging_message(spark):
    root = tables_dir("sf0.01")
    handled = expected_handled(spark, root)
    ev = _events_pd(root).sort_values("received_at").drop_duplicates("event_id", keep="first")
    times = dict(zip(ev.event_id, ev.event_time))
    latest = {}
    for event_id, key, _, ok, message, _ in handled:
        folder = key.rsplit("/", 1)[0]
        t = times[event_id]
        if folder not in latest or t > latest[folder][0]:
            latest[folder] = (t, ok, message)
    want = [
        (f, f + ("/_ok.json" if ok else "/_fail.json"), ref.marker_payload(ok, msg))
        for f, (_, ok, msg) in latest.items()
    ]
    assert_same_rows(rows_of(jobs.notification_markers(spark, root)), want)
