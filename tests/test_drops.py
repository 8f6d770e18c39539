"""Drop validation, gating, curation and loading against the brute-force oracle."""

from __future__ import annotations

import datetime as _dt
from collections import Counter

import pandas as pd
import pytest

from order_lake import jobs

from . import drop_oracle as ref
from .compare import assert_same_rows, rows_of
from .conftest import tables_dir

SCALES = ["sf0.01", "odd"]
RUN_START, RUN_END = _dt.date(2015, 1, 2), _dt.date(2018, 12, 31)


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark):
    root = tables_dir(request.param)
    landed = ref.load_landed(spark, root)
    versions = ref.drop_versions(landed)
    drops = ref.latest(versions)
    return root, landed, versions, drops, ref.folder_verdicts(drops)


REQUIRED_NAMES = {"order id", "order date", "customer id", "product id", "sales"}


def test_every_verdict_is_true_of_its_file(case):
    _, _, versions, _, _ = case
    seen = Counter()
    for v in versions:
        records = v["records"]
        names = {name.strip().lower() for name in records[0]} if records else set()
        claim = v["message"].partition(" ")[0]
        seen[claim] += 1
        assert v["ok"] == (claim == "Validated")
        assert (claim == "Decode") == (records is None)
        assert (claim == "No") == (records is not None and len(records) < 2)
        if claim == "Missing":
            assert v["message"] == f"Missing columns: {sorted(REQUIRED_NAMES - names)}" != "Missing columns: []"
        if v["ok"]:
            assert names >= REQUIRED_NAMES
            assert v["message"] == f"Validated {len(records) - 1} rows" and v["n_rows"] == len(records) - 1
    assert {"Validated", "No", "Missing"} <= set(seen) <= {"Validated", "Decode", "No", "Missing"}


def test_validate_drop_files(spark, case):
    root, _, _, drops, _ = case
    want = [(d["path"], d["dt"], d["ok"], d["message"], d["n_rows"]) for d in drops]
    assert_same_rows(rows_of(jobs.validate_drop_files(spark, root)), want)


def test_gate_ready_partitions(spark, case):
    root, _, _, _, folders = case
    want = [(f["partition_prefix"], f["dt"], f["n_drops"], f["n_passed"], f["ready"]) for f in folders.values()]
    assert_same_rows(rows_of(jobs.gate_ready_partitions(spark, root)), want)


def test_validation_markers(spark, case):
    root, _, _, _, folders = case
    want = [
        (
            f["partition_prefix"],
            f["partition_prefix"] + ("/_ok.json" if f["ok"] else "/_fail.json"),
            ref.marker_payload(f["ok"], f["message"]),
        )
        for f in folders.values()
    ]
    assert_same_rows(rows_of(jobs.validation_markers(spark, root)), want)


def _recorded_status(root):
    hist = pd.read_parquet(f"{root}/partition_status.parquet")
    hist["checked_at"] = pd.to_datetime(hist["checked_at"], utc=True).dt.tz_convert(None)
    hist = hist.sort_values(["partition_prefix", "checked_at", "ok"], ascending=[True, False, True])
    cur = hist.drop_duplicates("partition_prefix", keep="first")
    return {
        r.partition_prefix: (
            ref.folder_date(r.partition_prefix),
            bool(r.ok),
            r.message,
            r.checked_at.to_pydatetime(),
        )
        for r in cur.itertuples(index=False)
    }


def test_upsert_partition_status(spark, case):
    root, _, _, _, folders = case
    merged = _recorded_status(root)
    for f in folders.values():
        merged[f["partition_prefix"]] = (f["dt"], f["ok"], f["message"], f["checked_at"])
    want = [(k, *v) for k, v in merged.items()]
    assert_same_rows(rows_of(jobs.upsert_partition_status(spark, root)), want)


def test_status_drift(spark, case):
    root, _, _, _, folders = case
    recorded = _recorded_status(root)
    want = []
    for k, (_, ok, msg, _) in recorded.items():
        f = folders.get(k)
        if f is not None and (f["ok"] != ok or f["message"] != msg):
            want.append((k, ok, msg, f["ok"], f["message"]))
    assert_same_rows(rows_of(jobs.status_drift(spark, root)), want)


def test_corrected_reuploads(spark, case):
    root, _, versions, _, _ = case
    by_path = {}
    for v in versions:
        by_path.setdefault(v["path"], []).append(v)
    want = []
    for p, vs in by_path.items():
        if len(vs) >= 2:
            vs = sorted(vs, key=lambda v: v["modification_time"])
            want.append((p, len(vs), vs[0]["ok"], vs[0]["message"], vs[-1]["ok"], vs[-1]["message"]))
    assert_same_rows(rows_of(jobs.corrected_reuploads(spark, root)), want)


def test_header_variants(spark, case):
    root, _, _, drops, _ = case
    groups = {}
    for d in drops:
        if d["records"] is None or len(d["records"]) < 1:
            continue
        header = "|".join(d["records"][0])
        g = groups.setdefault(header, [0, set(), "|".join(h.strip().lower() for h in d["records"][0])])
        g[0] += 1
        g[1].add(d["feed"])
    want = [(h, g[0], len(g[1]), g[2]) for h, g in groups.items()]
    assert_same_rows(rows_of(jobs.header_variants(spark, root)), want)


def test_feed_coverage(spark, case):
    root, _, _, _, folders = case
    feeds = {}
    for f in folders.values():
        if f["dt"] is None:
            continue
        feed = f["partition_prefix"].split("/")[1][len("feed="):]
        e = feeds.setdefault(feed, [set(), set()])
        e[0].add(f["dt"])
        if f["ready"]:
            e[1].add(f["dt"])
    want = []
    for feed, (days, ready) in feeds.items():
        lo, hi = min(days), max(days)
        want.append((feed, lo, hi, len(days), len(ready), (hi - lo).days + 1 - len(days)))
    assert_same_rows(rows_of(jobs.feed_coverage(spark, root)), want)


def test_curate_partition(spark, case):
    root, landed, *_ = case
    want = ref.curated_rows(landed, RUN_START, RUN_END)
    assert_same_rows(rows_of(jobs.curate_partition(spark, root)), want, tol=1e-9)


def test_list_curated_files(spark, case):
    root, landed, *_ = case
    per_day = Counter(r[10] for r in ref.curated_rows(landed, RUN_START, RUN_END))
    want = [(d, 1, n) for d, n in per_day.items()]
    assert_same_rows(rows_of(jobs.list_curated_files(spark, root)), want)


def test_curated_day_preview_at_a_loaded_day(spark):
    root = tables_dir("sf0.1")
    landed = ref.load_landed(spark, root)
    day = _dt.date(2016, 11, 25)
    rows = [r for r in ref.curated_rows(landed, day, day)]

    def key(r):
        return tuple((v is not None, v if v is not None else 0) for v in r)

    want = [(*r, i + 1) for i, r in enumerate(sorted(rows, key=key)[:5])]
    got = rows_of(jobs.curated_day_preview(spark, root))
    assert [g[:-1] for g in got] == [w[:-1] for w in want]
    assert [g[-1] for g in got] == list(range(1, len(want) + 1))


def _fact_rows(root):
    f = pd.read_parquet(f"{root}/fact_order_line.parquet")
    out = []
    for r in f.itertuples(index=False):
        out.append(
            tuple(
                None if (isinstance(v, float) and pd.isna(v)) or v is None or v is pd.NA else v
                for v in (
                    r.order_id,
                    None if pd.isna(r.order_date_key) else int(r.order_date_key),
                    None if pd.isna(r.ship_date_key) else int(r.ship_date_key),
                    r.customer_id, r.product_id, r.ship_mode, r.city, r.state, r.postal_code,
                    None if pd.isna(r.sales) else float(r.sales), r.dt,
                )
            )
        )
    return out


def test_load_partition_replace(spark, case):
    root, landed, *_ = case
    curated = ref.curated_rows(landed, RUN_START, RUN_END)
    days = {r[10] for r in curated}
    want = [r for r in _fact_rows(root) if r[10] not in days] + curated
    assert_same_rows(rows_of(jobs.load_partition_replace(spark, root)), want, tol=1e-9)


def test_load_partition_append(spark, case):
    root, landed, *_ = case
    want = _fact_rows(root) + ref.curated_rows(landed, RUN_START, RUN_END)
    assert_same_rows(rows_of(jobs.load_partition_append(spark, root)), want, tol=1e-9)


def test_backfill_range(spark, case):
    root, landed, _, _, folders = case
    curated = ref.curated_rows(landed, RUN_START, RUN_END)
    days = {r[10] for r in curated}
    fact = [r for r in _fact_rows(root) if r[10] not in days] + curated
    counts = Counter(r[10] for r in fact)
    ready_by_day = {}
    for f in folders.values():
        if f["dt"] is not None:
            ready_by_day[f["dt"]] = ready_by_day.get(f["dt"], False) or f["ready"]
    want = []
    d = RUN_START
    while d <= RUN_END:
        status = "skipped" if d not in ready_by_day else ("loaded" if ready_by_day[d] else "rejected")
        want.append((d, status, counts.get(d, 0)))
        d += _dt.timedelta(days=1)
    assert_same_rows(rows_of(jobs.backfill_range(spark, root)), want)


def test_reconcile_drops_to_fact(spark, case):
    root, landed, *_ = case
    cur = ref.curated_rows(landed)
    fact = _fact_rows(root)
    days = {r[10] for r in cur} | {r[10] for r in fact}
    want = []
    for d in days:
        c = [r for r in cur if r[10] == d]
        f = [r for r in fact if r[10] == d]
        cs = round(sum(r[9] for r in c if r[9] is not None), 2)
        fs = round(sum(r[9] for r in f if r[9] is not None), 2)
        want.append((d, len(c), len(f), len(f) - len(c), cs, fs))
    assert_same_rows(rows_of(jobs.reconcile_drops_to_fact(spark, root)), want)


def test_stream_validate_drops(spark, case):
    root, _, versions, _, _ = case
    want = [(v["path"], v["modification_time"], v["dt"], v["ok"], v["message"], v["n_rows"]) for v in versions]
    assert_same_rows(rows_of(jobs.stream_validate_drops(spark, root)), want)


def _stream_current_rows(versions):
    current = {}
    for v in ref.latest([v for v in versions if v["dt"] is not None]):
        current[v["path"]] = v
    rows = []
    for v in current.values():
        if v["ok"]:
            rows.extend(ref.rows_of_drop(v))
    return rows


def test_stream_curate_drops(spark, case):
    root, _, versions, _, _ = case
    assert_same_rows(rows_of(jobs.stream_curate_drops(spark, root)), _stream_current_rows(versions), tol=1e-9)


def test_stream_daily_sales(spark, case):
    root, _, versions, _, _ = case
    per_day = {}
    for r in _stream_current_rows(versions):
        e = per_day.setdefault(r[10], [0, []])
        e[0] += 1
        if r[9] is not None:
            e[1].append(r[9])
    want = [(d, n, round(sum(s), 2) if s else None) for d, (n, s) in per_day.items()]
    assert_same_rows(rows_of(jobs.stream_daily_sales(spark, root)), want)


def test_feed_lateness_summary(spark, case):
    root, _, versions, _, _ = case
    groups = {}
    for v in versions:
        if v["dt"] is None:
            continue
        delay = (v["modification_time"].date() - v["dt"]).days
        groups.setdefault((v["feed"], f"{v['dt']:%Y-%m}"), []).append(delay)
    got = {(r.feed, r.ym): r for r in jobs.feed_lateness_summary(spark, root).collect()}
    assert set(got) == set(groups)
    for key, delays in groups.items():
        r = got[key]
        assert r.drops == len(delays)
        assert r.late_drops == sum(1 for d in delays if d > 1)
        ordered = sorted(delays)
        n = len(ordered)
        ranks = [i + 1 for i, d in enumerate(ordered) if d == r.median_delay_days]
        assert ranks and min(abs(k - 0.5 * n) for k in ranks) <= 0.01 * n + 1
