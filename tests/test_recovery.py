"""Dates found for unreadable lines, and repaired postal codes, on hand-worked rows made up for the test."""

from __future__ import annotations

import datetime as _dt

from order_lake.operators import cube, dimensions, recovery, repairs
from order_lake.schema import EXTRACT_COLUMNS, FACT_SCHEMA

from .compare import assert_same_rows, rows_of

MAY_3 = _dt.date(2016, 5, 3)


def test_order_dates_come_from_the_order_or_a_day_first_reading(spark, monkeypatch):
    lines = [
        ("A", "5/3/2016"), ("A", "2016-05-03"), ("A", "soon"), ("A", "25/12/2016"),
        ("B", "5/3/2016"), ("B", "5/4/2016"), ("B", None), ("B", "25/12/2016"),
        (None, "5/3/2016"), (None, ""), ("", "5/3/2016"), ("", "31/2/2016"), ("C", "13/1/16"), ("a", "13/13/2016"),
    ]
    rows = [tuple({"row_id": str(i), "order_id": o, "order_date": d, "sales": "2"}.get(c) for c in EXTRACT_COLUMNS) for i, (o, d) in enumerate(lines)]
    extract = spark.createDataFrame(rows * 2, ", ".join(f"{c} string" for c in EXTRACT_COLUMNS))
    want = {
        2: (MAY_3, "order"), 3: (MAY_3, "order"), 6: (None, None), 7: (_dt.date(2016, 12, 25), "day-first"),
        9: (None, None), 11: (None, None), 12: (None, None), 13: (None, None),
    }
    for limit in (dimensions.BROADCAST_KEY_ROWS, 0):
        monkeypatch.setattr(dimensions, "BROADCAST_KEY_ROWS", limit)
        found = recovery.recover_order_dates(extract)
        got = [(int(r["row_id"]), r["recovered_date"], r["source"]) for r in found.collect()]
        assert_same_rows(got, [(i, *found_as) for i, found_as in want.items()] * 2)
    facts = recovery.recovered_rows(found).select("order_id", "order_date_key", "sales", "dt")
    once = [("A", 20160503, 2.0, MAY_3)] * 2 + [("B", 20161225, 2.0, _dt.date(2016, 12, 25))]
    assert_same_rows(rows_of(facts), once * 2)


def test_postal_codes_get_their_zeros_and_their_place(spark):
    cases = [
        # state, city, code, repaired code
        ("MA", "Boston", "2108", "02108"), (" ma", "BOSTON ", None, "02108"), ("MA", "Boston", "", "02108"),
        ("MA", "Boston", "2108.0", "02108"), ("MA", "Boston", "02108-1", "02108-1"),
        ("NY", "Troy", "12180", "12180"), ("NY", "Troy", "12181", "12181"), ("NY", "Troy", None, None), ("NY", "Troy", "", ""),
        (None, "Boston", None, None), ("MA", None, "1", "00001"), ("MA", None, None, None),
        ("WA", "Kent", "123456", "123456"), ("WA", "Kent", "98030.00", "98030.00"), ("WA", "Kent", None, None), ("WA", "Kent", " 98030", " 98030"),
    ]

    def fact(codes):
        rows = [(str(i), None, None, None, None, None, c[1], c[0], code, 1.0, MAY_3) for i, (c, code) in enumerate(zip(cases, codes))]
        return spark.createDataFrame(rows * 2, FACT_SCHEMA)

    once = repairs.repair_postal_codes(fact([c[2] for c in cases]))
    assert_same_rows(rows_of(once), rows_of(fact([c[3] for c in cases])))
    assert_same_rows(rows_of(repairs.repair_postal_codes(once)), rows_of(once))


def test_cube_keeps_missing_values_apart_from_subtotals(spark):
    rows = [
        ("o1", "c1", 1.0, MAY_3, "East", "Home", None), ("o1", "c1", None, MAY_3, None, "Home", None),
        ("o2", None, 2.0, _dt.date(2017, 1, 1), "East", None, None),
    ]
    schema = "order_id string, customer_id string, sales double, dt date, region string, segment string, category string"
    got = {tuple(r)[:5]: tuple(r)[5:] for r in cube.sales_cube(spark.createDataFrame(rows, schema)).collect()}
    assert got["", None, None, None, None] == (3, 2, 1, 3.0)
    assert got["region", None, "East", None, None] == (2, 2, 1, 3.0)
    assert got["region", None, None, None, None] == (1, 1, 1, None)
    assert got["category", None, None, None, None] == (3, 2, 1, 3.0)
    assert got["year+segment", 2017, None, None, None] == (1, 1, 0, 2.0)
    assert len({key[0] for key in got}) == 16
    assert cube.sales_cube(spark.createDataFrame([], schema)).count() == 0
