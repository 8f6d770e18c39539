"""Changes of the curated lines over time, against curating anew at every moment."""

from __future__ import annotations

import datetime as _dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from order_lake import jobs
from order_lake.operators import restatements
from order_lake.schema import LANDED_SCHEMA

from . import drop_oracle as ref
from .compare import assert_same_rows, rows_of
from .conftest import tables_dir

START, END = _dt.date(2015, 1, 2), _dt.date(2018, 12, 31)
HEADER = "Order ID,Order Date,Customer ID,Product ID,Sales\n"


def curated_at(versions, moment):
    """Curated lines of one folder's versions up to and including ``moment``, with their copies."""
    drops = ref.latest([v for v in versions if v["modification_time"] <= moment])
    if not all(d["ok"] for d in drops):
        return Counter()
    return Counter(row for d in drops for row in ref.rows_of_drop(d))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    root = tables_dir(request.param)
    folders = defaultdict(list)
    for version in ref.drop_versions(ref.load_landed(spark, root)):
        if version["dt"] and START <= version["dt"] <= END:
            folders[version["folder"]].append(version)
    return root, folders


def test_change_feed_follows_every_moment(spark, case):
    root, folders = case
    changes = Counter()
    for versions in folders.values():
        before = Counter()
        for moment in sorted({v["modification_time"] for v in versions}):
            now = curated_at(versions, moment)
            for line in before.keys() | now.keys():
                changes[(moment, *line)] += now[line] - before[line]
            before = now
    want = [(*change, copies) for change, copies in changes.items() if copies]
    assert any(row[-1] < 0 for row in want)
    assert_same_rows(rows_of(jobs.curated_change_feed(spark, root)), want)


def test_months_as_first_reported_and_now(spark, case):
    root, folders = case
    months = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for versions in folders.values():
        day = versions[0]["dt"]
        reported = _dt.datetime(day.year + day.month // 12, day.month % 12 + 1, 2)
        for i, moment in enumerate((reported - _dt.timedelta(microseconds=1), _dt.datetime.max)):
            for line, copies in curated_at(versions, moment).items():
                month = months[f"{day:%Y-%m}"]
                month[i] += copies
                month[2 + i] += copies * (line[9] or 0.0)
    assert any(m[0] != m[1] for m in months.values())
    assert_same_rows(rows_of(jobs.restated_monthly_sales(spark, root)), [(ym, *m) for ym, m in months.items()])


def landed(spark, uploads):
    """Drops of one folder, made up for the test: (name, day of upload, order ids); no ids make a failing drop."""
    rows = []
    for name, day, orders in uploads:
        text = HEADER + "".join(f"{order},2016-05-01,c,p,1.5\n" for order in orders)
        path = f"s3://retail-landing/raw/feed=0001/dt=2016-05-01/orders_{name:08d}.csv"
        rows.append((path, _dt.datetime(2016, 5, day), len(text), bytearray(text.encode())))
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def test_a_failing_drop_takes_its_whole_folder_along(spark):
    drops = landed(spark, [(1, 2, "AAB"), (2, 3, ""), (1, 4, "AC"), (2, 5, "D"), (1, 6, "CA"), (2, 6, "DD")])
    feed = restatements.curated_change_feed(drops)
    got = {(r["changed_at"].day, r["order_id"]): r["copies"] for r in feed.collect()}
    assert got == {
        (2, "A"): 2, (2, "B"): 1, (3, "A"): -2, (3, "B"): -1, (5, "A"): 1, (5, "C"): 1, (5, "D"): 1, (6, "D"): 1,
    }
    later = restatements.curated_change_feed(drops, after=_dt.datetime(2016, 5, 5))
    assert [(r["order_id"], r["copies"]) for r in later.collect()] == [("D", 1)]
    assert restatements.curated_change_feed(drops.limit(0)).count() == 0


def test_a_month_whose_drops_fail_later_ends_at_zero(spark):
    drops = landed(spark, [(1, 2, "AB"), (2, 3, "C")]).unionByName(
        landed(spark, [(2, 4, "")]).withColumn("modification_time", F.lit(_dt.datetime(2016, 6, 2)))
    )
    assert_same_rows(rows_of(restatements.restated_monthly_sales(drops)), [("2016-05", 3, 0, 4.5, 0.0)])
