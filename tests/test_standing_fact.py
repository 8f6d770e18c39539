"""Repairs, dimensions and naming of a standing fact, on hand-worked rows. All rows are made up for the test."""

from __future__ import annotations

import datetime as _dt
import glob
import uuid

from order_lake.operators import dimensions, repairs
from order_lake.plans import flows
from order_lake.schema import EXTRACT_COLUMNS, FACT_SCHEMA
from order_lake.sources import catalog, sinks, storage

from .compare import assert_same_rows, rows_of

DAY = _dt.date(2016, 5, 1)


def line(order="O", customer=None, product=None, mode=None, city=None, state=None, sales=1.0, day=0):
    return (order, 20160501, None, customer, product, mode, city, state, None, sales, DAY + _dt.timedelta(days=day))


def fact(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_days_are_reduced_to_one_load(spark):
    once = [line("A"), line("A"), line("B"), line(None, sales=None)]
    rows = once * 3 + [line("C", day=1), line("C", day=1), line("D", day=1)] + [line("E", day=2)] * 4 + [line("F", day=3), line("F ", day=3)]
    found = repairs.times_loaded(fact(spark, rows))
    assert {tuple(r) for r in found.collect()} == {(DAY, 3), (DAY + _dt.timedelta(days=2), 4)}
    standing = storage.new_run_dir(spark, "test_repair")
    flows.seed_fact(spark, fact(spark, rows), standing)
    others = {f for f in glob.glob(f"{standing}/dt=*/*.parquet") if f"dt={DAY}" not in f and "05-03" not in f}
    days = found.checkpoint(eager=True)
    repaired = flows.load_replace(spark, repairs.single_loads(fact(spark, rows), days), standing)
    want = once + [line("C", day=1), line("C", day=1), line("D", day=1), line("E", day=2), line("F", day=3), line("F ", day=3)]
    assert_same_rows(rows_of(repaired), want)
    assert others == {f for f in glob.glob(f"{standing}/dt=*/*.parquet") if f"dt={DAY}" not in f and "05-03" not in f}
    assert repairs.times_loaded(repaired).collect() == []


def test_one_spelling_per_value(spark):
    states = ["Ohio", "Ohio", " OHIO", "OHIO\t", "OHIO", " ohio", None, " \n", "Öst", "ÖST", "öst", "New  York", "New York"]
    got = repairs.conform_fact_text(fact(spark, [line(str(i), state=s, city="a" if i else "A") for i, s in enumerate(states)]))
    found = {int(r["order_id"]): r["state"] for r in got.collect()}
    assert [found[i] for i in range(len(states))] == ["OHIO"] * 6 + [None, ""] + ["ÖST"] * 3 + ["New  York", "New York"]
    assert {r["city"] for r in got.collect()} == {"a"}
    assert_same_rows(rows_of(repairs.conform_fact_text(got)), rows_of(got))


def test_dimensions_take_the_latest_line(spark, monkeypatch):
    def extract_line(**values):
        return tuple(values.get(c) for c in EXTRACT_COLUMNS)

    lines = [
        extract_line(row_id="1", order_date="2/3/2016", customer_id="c", segment="old", state="S", region="east"),
        extract_line(row_id="2", order_date="2016-02-04", customer_id="c", segment="new", state="S", region=None),
        extract_line(row_id="9", order_date="13/4/2017", customer_id="c", segment="unread", state="T", region="9"),
        extract_line(row_id="10", order_date=None, customer_id="d", segment="lower text", state="T", region="10"),
        extract_line(row_id="8", order_date="TBD", customer_id="d", segment="greater text", product_id="p", product_name="Name"),
    ]
    extract = spark.createDataFrame(lines * 2, ", ".join(f"{c} string" for c in EXTRACT_COLUMNS))
    built = {name: dimensions.dimension(extract, name) for name in dimensions.DIMENSIONS}
    assert {tuple(r) for r in built["customer"].collect()} == {("c", "new"), ("d", "greater text")}
    assert {tuple(r) for r in built["state"].collect()} == {("S", None), ("T", "9")}
    rows = [line("1", "c", "p", state="S")] * 2500 + [line("2", "d", None, state="T"), line("3", "C", "q"), line("4")]
    want = [(*r, {"c": "new", "d": "greater text"}.get(r[3]), {"T": "9"}.get(r[7]), None, None, "Name" if r[4] == "p" else None) for r in rows]
    assert_same_rows(rows_of(dimensions.fact_with_dimensions(fact(spark, rows), built)), want)
    # The same with dimensions that are too large to broadcast.
    monkeypatch.setattr(dimensions, "BROADCAST_KEY_ROWS", 0)
    assert_same_rows(rows_of(dimensions.fact_with_dimensions(fact(spark, rows), built)), want)


def test_the_named_table_keeps_its_rows(spark):
    name = f"test_{uuid.uuid4().hex}.fact_order_line"
    folder = storage.new_run_dir(spark, "test_named_table")
    assert catalog.set_up_fact_table(spark, folder, name).count() == 0
    rows = [line("A"), line("A"), line("B", day=1)]
    catalog.fill_fact_table(fact(spark, rows), name)
    assert_same_rows(rows_of(catalog.set_up_fact_table(spark, name=name)), rows)
    # A new catalog finds the rows that lie at the location.
    other = f"test_{uuid.uuid4().hex}.fact_order_line"
    assert_same_rows(rows_of(catalog.set_up_fact_table(spark, folder, other)), rows)
    assert_same_rows(rows_of(sinks.read_day_partitions(spark, folder)), rows)
    assert catalog.set_up_fact_table(spark, name=name, replace=True).count() == 0
    assert catalog.set_up_fact_table(spark, name=name).columns == [f.name for f in FACT_SCHEMA.fields]
