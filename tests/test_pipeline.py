"""Slicing, the full extract-to-fact flow, the daily run and rerun invariants."""

from __future__ import annotations

import csv
import datetime as _dt
import glob
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from order_lake import jobs
from order_lake.operators import loading
from order_lake.plans import flows
from order_lake.schema import DROP_HEADER, EXTRACT_COLUMNS
from order_lake.sources import sinks, storage, tables

from . import drop_oracle as ref
from .compare import assert_same_rows, rows_of
from .conftest import tables_dir

RUN_START, RUN_END = _dt.date(2015, 1, 2), _dt.date(2018, 12, 31)


def _extract_pd(root):
    return pd.read_parquet(os.path.join(root, "order_extract.parquet"))


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def expected_fact_from_extract(root, start=RUN_START, end=RUN_END):
    rows = []
    for r in _extract_pd(root).itertuples(index=False):
        d = ref.parse_date(_none(r.order_date))
        if d is None or not (start <= d <= end):
            continue

        def text(v):
            v = _none(v)
            return None if v in (None, "") else v

        rows.append(
            (
                text(r.order_id),
                ref.date_key(d),
                ref.date_key(ref.parse_date(_none(r.ship_date))),
                text(r.customer_id),
                text(r.product_id),
                text(r.ship_mode),
                text(r.city),
                text(r.state),
                text(r.postal_code),
                ref.parse_amount(_none(r.sales)),
                d,
            )
        )
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_slice_master_to_drops(spark, scale):
    root = tables_dir(scale)
    layout = flows.RunLayout(storage.new_run_dir(spark, "test_slice"))
    extract = tables.read_extract(spark, root)
    got = rows_of(flows.slice_master_to_drops(spark, extract, layout.raw, RUN_START, RUN_END, layout.quarantine))
    quarantined = spark.read.parquet(layout.quarantine)
    unreadable = [r for r in _extract_pd(root).itertuples(index=False) if ref.parse_date(_none(r.order_date)) is None]
    assert quarantined.count() == len(unreadable)
    per_day = Counter(r[10] for r in expected_fact_from_extract(root))
    want = [(d, f"raw/feed=9999/dt={d:%Y-%m-%d}/orders_{d:%Y%m%d}.csv", n) for d, n in per_day.items()]
    assert_same_rows(got, want)
    # Every day is one named CSV whose records give back the extract's text.
    ext = _extract_pd(root)
    day = max(per_day, key=per_day.get)
    path = os.path.join(layout.raw, f"dt={day:%Y-%m-%d}", f"orders_{day:%Y%m%d}.csv")
    files = os.listdir(os.path.dirname(path))
    assert [f for f in files if not f.startswith((".", "_"))] == [os.path.basename(path)]
    with open(path, encoding="utf-8", newline="") as fh:
        records = list(csv.reader(fh))
    assert records[0] == DROP_HEADER
    assert len(records) - 1 == per_day[day]
    by_row = {}
    for r in ext.itertuples(index=False):
        if ref.parse_date(_none(r.order_date)) == day:
            by_row.setdefault(r.row_id, r)
    for rec in records[1:]:
        src = by_row[rec[0]]
        for col, value in zip(EXTRACT_COLUMNS, rec):
            if col in ("order_date", "ship_date"):
                continue
            assert value == (_none(getattr(src, col)) or "")
        assert rec[2] == f"{day:%Y-%m-%d}"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_master_to_fact_backfill(spark, scale):
    root = tables_dir(scale)
    got = rows_of(jobs.master_to_fact_backfill(spark, root))
    assert_same_rows(got, expected_fact_from_extract(root), tol=1e-9)


def test_the_flow_runs_from_a_master_csv_file(spark):
    root = tables_dir("odd")
    path = f"{storage.new_run_dir(spark, 'test_master_file')}/master.csv"
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8", newline="") as out:
        writer = csv.writer(out)
        writer.writerow(DROP_HEADER)
        writer.writerows([_none(v) for v in row] for row in _extract_pd(root)[EXTRACT_COLUMNS].itertuples(index=False))
    layout = flows.RunLayout(storage.new_run_dir(spark, "test_from_csv"))
    report, fact = flows.master_to_fact(spark, tables.read_master_csv(spark, path), layout, RUN_START, RUN_END)
    want = expected_fact_from_extract(root)
    assert_same_rows(rows_of(fact), want, tol=1e-9)
    per_day = Counter(r[10] for r in want)
    assert_same_rows(rows_of(report), [(day, "loaded", n) for day, n in per_day.items()])
    status = spark.read.parquet(layout.status).select("partition_prefix", "ok", "message")
    assert_same_rows(rows_of(status), [(f"raw/feed=9999/dt={day}", True, f"Validated {n} rows") for day, n in per_day.items()])


def test_a_damaged_daily_file_keeps_only_its_own_day_out(spark, monkeypatch):
    # Made-up lines of five days; the files of four are damaged after slicing.
    start = _dt.date(2016, 3, 1)
    days = [start + _dt.timedelta(days=i) for i in range(5)]
    lines = [[f"{i}-{n}"] + ["x"] * 16 for i in range(5) for n in range(3)]
    for line in lines:
        line[2] = f"{days[int(line[0][0])]:%Y-%m-%d}"
    extract = spark.createDataFrame(lines, ", ".join(f"{c} string" for c in EXTRACT_COLUMNS))
    layout = flows.RunLayout(storage.new_run_dir(spark, "test_damaged"))
    damage = {
        days[1]: lambda data: data.replace(b"x", b"\xff", 1), days[2]: lambda data: data.replace(b"Order ID", b"Order No"),
        days[3]: lambda data: data.split(b"\n")[0], days[4]: lambda data: b"",
    }
    named = sinks.name_daily_drops

    def damaged(*args):
        named(*args)
        for day, change in damage.items():
            path = f"{layout.raw}/dt={day}/orders_{day:%Y%m%d}.csv"
            with open(path, "rb") as file:
                data = change(file.read())
            with open(path, "wb") as file:
                file.write(data)
            crc = f"{layout.raw}/dt={day}/.orders_{day:%Y%m%d}.csv.crc"
            if os.path.exists(crc):
                os.remove(crc)

    monkeypatch.setattr(sinks, "name_daily_drops", damaged)
    report, fact = flows.master_to_fact(spark, extract, layout, days[0], days[-1])
    status = {r["dt"]: r["status"] for r in report.collect()}
    assert status == {day: "rejected" if day in damage else "loaded" for day in days}
    assert {r[10] for r in rows_of(fact)} == {days[0]} and fact.count() == 3
    messages = {r["dt"]: r["message"] for r in spark.read.parquet(layout.status).collect()}
    assert messages == {
        days[0]: "Validated 3 rows", days[1]: "Decode error: expected UTF-8 CSV", days[2]: "Missing columns: ['order id']",
        days[3]: "No data rows found", days[4]: "No data rows found",
    }


def test_run_daily_load_replaces_the_day_and_reruns_safely(spark):
    root = tables_dir("sf0.01")
    day = _dt.date(2016, 11, 25)
    layout = flows.RunLayout(storage.new_run_dir(spark, "test_daily"))
    extract = tables.read_extract(spark, root)
    fact = tables.read_fact(spark, root)
    want_day = expected_fact_from_extract(root, day, day)
    first = rows_of(flows.run_daily_load(spark, extract, fact, layout, day))
    assert first == [(day, "loaded", len(want_day))]
    written = sinks.read_day_partitions(spark, layout.fact)
    assert {r[10] for r in rows_of(written)} == {day}
    after_first = rows_of(loading.replace_days(fact, written))
    assert_same_rows([r for r in after_first if r[10] == day], want_day, tol=1e-9)
    others = [r for r in rows_of(fact) if r[10] != day]
    assert_same_rows([r for r in after_first if r[10] != day], others, tol=1e-9)
    again = rows_of(flows.run_daily_load(spark, extract, fact, layout, day))
    assert again == first
    assert_same_rows(rows_of(loading.replace_days(fact, sinks.read_day_partitions(spark, layout.fact))), after_first, tol=1e-9)
    standing = f"{storage.new_run_dir(spark, 'test_standing')}/fact"
    flows.seed_fact(spark, fact, standing)
    kept = {f for f in glob.glob(f"{standing}/dt=*/*.parquet") if f"dt={day}" not in f}
    assert rows_of(jobs.run_daily_load(spark, root, day, standing)) == first
    assert kept == {f for f in glob.glob(f"{standing}/dt=*/*.parquet") if f"dt={day}" not in f}
    assert_same_rows(rows_of(sinks.read_day_partitions(spark, standing)), after_first, tol=1e-9)


def test_run_daily_load_skips_an_empty_day(spark):
    root = tables_dir("sf0.001")
    day = _dt.date(2019, 6, 1)
    layout = flows.RunLayout(storage.new_run_dir(spark, "test_daily_empty"))
    fact = tables.read_fact(spark, root)
    got = rows_of(flows.run_daily_load(spark, tables.read_extract(spark, root), fact, layout, day))
    assert got == [(day, "skipped", 0)]
    assert not os.path.exists(layout.base)


def test_replace_twice_equals_once_and_append_twice_doubles(spark):
    root = tables_dir("sf0.01")
    landed = tables.read_landed(spark, root)
    layout = flows.RunLayout(storage.new_run_dir(spark, "test_invariants"))
    fact = tables.read_fact(spark, root)
    flows.seed_fact(spark, fact, layout.fact)
    curated = flows.curate(spark, landed, layout.curated, RUN_START, RUN_END)
    once = rows_of(flows.load_replace(spark, curated, layout.fact))
    twice = rows_of(flows.load_replace(spark, curated, layout.fact))
    assert_same_rows(twice, once, tol=1e-9)
    days = {r[10] for r in rows_of(curated)}
    untouched = [r for r in rows_of(fact) if r[10] not in days]
    assert_same_rows([r for r in twice if r[10] not in days], untouched, tol=1e-9)

    append_layout = flows.RunLayout(storage.new_run_dir(spark, "test_append"))
    flows.seed_fact(spark, fact, append_layout.fact)
    flows.load_append(spark, curated, append_layout.fact)
    doubled = rows_of(flows.load_append(spark, curated, append_layout.fact))
    assert len(doubled) == len(rows_of(fact)) + 2 * len(rows_of(curated))


def test_backfill_equals_its_daily_runs(spark):
    root = tables_dir("sf0.01")
    landed = tables.read_landed(spark, root)
    fact = tables.read_fact(spark, root)
    start, end = _dt.date(2015, 1, 3), _dt.date(2015, 1, 8)
    whole = flows.RunLayout(storage.new_run_dir(spark, "test_backfill_whole"))
    report = rows_of(flows.backfill_range(spark, landed, fact, whole, start, end))
    whole_fact = rows_of(loading.replace_days(fact, sinks.read_day_partitions(spark, whole.fact)))
    daily = flows.RunLayout(storage.new_run_dir(spark, "test_backfill_daily"))
    current = fact
    day_reports = []
    d = start
    while d <= end:
        day_reports += rows_of(flows.backfill_range(spark, landed, current, daily, d, d))
        if os.path.exists(daily.fact):
            current = loading.replace_days(fact, sinks.read_day_partitions(spark, daily.fact)).checkpoint(eager=True)
        d += _dt.timedelta(days=1)
    assert report == day_reports
    assert_same_rows(rows_of(current), whole_fact, tol=1e-9)


def test_status_merge_is_idempotent_and_keeps_other_folders(spark):
    from order_lake.operators import validation

    root = tables_dir("sf0.01")
    layout = flows.RunLayout(storage.new_run_dir(spark, "test_status"))
    history = validation.current_status(tables.read_status(spark, root))
    seeded = rows_of(flows.record_status(spark, history, layout.status))
    verdicts = validation.folder_verdicts(validation.latest_drops(tables.read_landed(spark, root)))
    once = rows_of(flows.record_status(spark, verdicts, layout.status))
    twice = rows_of(flows.record_status(spark, verdicts, layout.status))
    assert_same_rows(twice, once)
    judged = {r.partition_prefix for r in verdicts.collect()}
    assert_same_rows([r for r in once if r[0] not in judged], [r for r in seeded if r[0] not in judged])
    assert len({r[0] for r in once}) == len(once)


def test_master_csv_round_trip_keeps_text(spark):
    root = tables_dir("odd")
    extract = tables.read_extract(spark, root)
    folder = storage.new_run_dir(spark, "test_master_csv")
    named = extract.select(*[F.col(c).alias(h) for c, h in zip(EXTRACT_COLUMNS, DROP_HEADER)])
    writer = named.coalesce(1).write.mode("overwrite")
    for k, v in sinks.CSV_WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(folder)
    back = tables.read_master_csv(spark, folder)
    assert back.columns == EXTRACT_COLUMNS
    # Empty text and NULL are both written as an empty field and read as NULL.
    want = extract.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in EXTRACT_COLUMNS])
    assert_same_rows(rows_of(back), rows_of(want))
