"""Restored raw zones: exact files, markers beside drops, and reruns."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from order_lake.plans import raw_zone
from order_lake.sources import storage, tables

from . import drop_oracle as ref
from .compare import assert_same_rows, rows_of
from .conftest import tables_dir


def test_the_raw_zone_holds_exact_drops_and_markers(spark):
    source = ref.load_landed(spark, tables_dir("odd"))
    drops = ref.latest(ref.drop_versions(source))
    contents = {(r.path, r.modification_time.to_pydatetime()): bytes(r.content) for r in source.itertuples(index=False)}
    want = {d["key"]: contents[d["path"], d["modification_time"]] for d in drops}
    for folder, v in ref.folder_verdicts(drops).items():
        want[f"{folder}/{'_ok' if v['ok'] else '_fail'}.json"] = ref.marker_payload(v["ok"], v["message"]).encode()
    root = storage.new_run_dir(spark, "test_raw_zone")
    landed = tables.read_landed(spark, tables_dir("odd"))
    first = rows_of(raw_zone.restore_raw_zone(landed, root))
    assert_same_rows(first, [(key, len(data), hashlib.sha256(data).hexdigest()) for key, data in want.items()])
    on_disk = {os.path.relpath(f"{d}/{f}", root) for d, _, files in os.walk(root) for f in files}
    assert on_disk == set(want)
    assert_same_rows(rows_of(raw_zone.restore_raw_zone(landed, root)), first)

    passing = next(k for k in want if k.endswith("_ok.json")).rpartition("/")[0]
    broken = landed.withColumn("content", F.when(F.col("path").contains(passing), F.lit(b"")).otherwise(F.col("content")))
    with pytest.raises(raw_zone.StaleMarkerError, match="_ok.json"):
        raw_zone.restore_raw_zone(broken, root)
