"""Stored sales reports against a full recount, and the date order of feeds. All rows are made up for the test."""

from __future__ import annotations

import datetime as _dt
import glob

from order_lake import jobs
from order_lake.operators import date_orders, summaries
from order_lake.schema import FACT_SCHEMA
from order_lake.sources import storage, tables

from . import drop_oracle as ref
from .compare import assert_same_rows, rows_of
from .conftest import tables_dir

DAY = _dt.date(2016, 1, 30)


def rows(day, *lines):
    return [("O", None, None, customer, None, None, None, state, None, sales, DAY + _dt.timedelta(days=day)) for customer, state, sales in lines]


def recount(spark, lines):
    groups = {}
    for r in lines:
        for key in (("day", str(r[10])), ("month", str(r[10])[:7]), ("state", r[7]), ("customer", r[3])):
            groups.setdefault(key, []).append(r[9])
    return [(*k, len(v), round(sum(x for x in v if x is not None), 2) if any(x is not None for x in v) else None) for k, v in groups.items()]


def test_reports_equal_a_recount_after_every_kind_of_load(spark):
    store = storage.new_run_dir(spark, "test_summaries")
    days = {0: rows(0, ("a", "X", 1.5), ("a", None, None)), 1: rows(1, ("b", "Y", 2.25)), 2: rows(2, (None, "X", 4.0))}
    summaries.refresh(spark.createDataFrame(sum(days.values(), []), FACT_SCHEMA), store)
    changes = [{0: rows(0, ("c", "Y", 7.0)), 3: rows(3, ("a", "X", None))}, {1: days[1] * 2}, {2: []}, {2: []}]
    for change in changes:
        untouched = {f for i in range(5) if i not in change for f in glob.glob(f"{store}/dt={DAY + _dt.timedelta(days=i)}/*")}
        days |= change
        now = sum(days.values(), [])
        summaries.refresh(spark.createDataFrame(now, FACT_SCHEMA), store, [DAY + _dt.timedelta(days=i) for i in change])
        assert_same_rows(rows_of(summaries.reports(spark, store)), recount(spark, now))
        assert untouched <= set(glob.glob(f"{store}/dt=*/*"))


def test_each_feed_has_its_date_order(spark):
    lines = [
        ("1", "3/13/2016", "3/14/2016"), ("1", "13/3/2016", None), ("1", "3/15/2016", "TBD"), ("2", "13/4/2016", "14/4/2016"),
        ("2", "1/2/2016", "2016-01-15"), ("2", "5/3/2016", "4/4/2016"), ("3", "1/1/2016", "2/2/2016"), ("3", "2016-05-01", None),
        ("3", "31/31/2016", None), ("4", None, None),
    ]
    text = "feed string, order_date string, ship_date string"
    found = date_orders.date_orders(spark.createDataFrame(lines, text))
    assert sorted(rows_of(found)) == [("1", 3, 2, 1, "month-first"), ("2", 3, 1, 2, "day-first"), ("3", 2, 0, 0, "undecided"), ("4", 0, 0, 0, "undecided")]


def test_date_orders_of_all_lines(spark):
    root = tables_dir("odd")
    lines = [("9999", r["order_date"], r["ship_date"]) for r in tables.read_extract(spark, root).collect()]
    for drop in ref.latest(ref.drop_versions(ref.load_landed(spark, root))):
        if drop["ok"]:
            header = [name.strip().lower() for name in drop["records"][0]]
            at = [header.index(name) if name in header else 10**6 for name in ("order date", "ship date")]
            lines += [(drop["feed"], *(record[i] if i < len(record) else None for i in at)) for record in drop["records"][1:] if record]

    def read(text, day_first):
        if ref.MDY.fullmatch(text or "") and day_first:
            day, month, year = text.split("/")
            text = f"{month}/{day}/{year}"
        return ref.parse_date(text)

    want = {}
    for feed, *texts in lines:
        counts = want.setdefault(feed, [0, 0, 0])
        slashes = [bool(ref.MDY.fullmatch(t or "")) for t in texts]
        fits = []
        for day_first in (False, True):
            dates = [read(t, day_first) for t in texts]
            fits.append(all(d or not s for d, s in zip(dates, slashes)) and not (all(dates) and dates[1] < dates[0]))
        if any(slashes):
            counts[0] += 1
            counts[1] += fits == [True, False]
            counts[2] += fits == [False, True]
    got = {r[0]: list(r[1:4]) for r in rows_of(jobs.feed_date_order(spark, root))}
    assert got == want
