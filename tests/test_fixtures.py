"""Hand-written inputs with odd rows: a small master extract and validator drops.

All rows, names and file contents are made up for these tests.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from order_lake.operators import curation, fact_reports, sales, validation
from order_lake.plans import flows
from order_lake.schema import EXTRACT_COLUMNS, LANDED_SCHEMA
from order_lake.sources import sinks, storage

# Made-up master lines: a repeated line, a quoted product with a comma and a
# doubled quote, a bad ship date and amount, a day-first date, ISO dates and a
# gap year.
MASTER = [
    ("1", "O-1", "1/4/2015", "1/8/2015", "Standard", "C-1", "North", "05401", "P-1", "10.25"),
    ("1", "O-1", "1/4/2015", "1/8/2015", "Standard", "C-1", "North", "05401", "P-1", "10.25"),
    ("2", "O-2", "01/04/2015", "", "Express", "C-2", "South", "", "P-2", "79.50"),
    ("3", "O-3", "1/5/2015", "2/30/2015", "Standard", "C-3", "East", "73301", "P-3", "abc"),
    ("4", "O-4", "13/4/2015", "1/9/2015", "Standard", "C-1", "North", "05401", "P-1", "999"),
    ("5", "O-5", "2016-01-07", "2016-01-09", "Express", "C-2", "South", "30301", "P-2", "150"),
    ("6", "O-6", "1/2/2018", "1/3/2018", "Standard", "C-4", "West", "97201", "P-4", "20.50"),
]
NAMES = {"O-1": '12" shelf, oak', "O-2": "Birch, \"tall\""}


def _extract(spark):
    rows = []
    for row_id, oid, od, sd, mode, cust, state, postal, prod, amount in MASTER:
        values = dict(
            row_id=row_id, order_id=oid, order_date=od, ship_date=sd, ship_mode=mode, customer_id=cust,
            segment="Retail", country="Testland", city=state + " City", state=state, postal_code=postal,
            region="R", product_id=prod, category="C", sub_category="S",
            product_name=NAMES.get(oid, "plain"), sales=amount,
        )
        rows.append(tuple(values[c] for c in EXTRACT_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EXTRACT_COLUMNS))


def test_master_to_fact_on_hand_written_master(spark):
    layout = flows.RunLayout(storage.new_run_dir(spark, "test_fixture_master"))
    report, fact = flows.master_to_fact(spark, _extract(spark), layout, _dt.date(2015, 1, 2), _dt.date(2018, 12, 31))
    rows = sorted(fact.collect(), key=lambda r: (r.order_id, r.dt))
    assert [r.order_id for r in rows] == ["O-1", "O-1", "O-2", "O-3", "O-5", "O-6"]
    o1 = rows[0]
    assert (o1.order_date_key, o1.ship_date_key, o1.postal_code) == (20150104, 20150108, "05401")
    by_id = {r.order_id: r for r in rows}
    assert by_id["O-2"].ship_date_key is None and by_id["O-2"].postal_code is None
    assert by_id["O-3"].ship_date_key is None and by_id["O-3"].sales is None
    daily = {r.dt: r.total_sales for r in sales.daily_sales(fact).collect()}
    assert daily == {
        _dt.date(2015, 1, 4): 100.0,
        _dt.date(2015, 1, 5): None,
        _dt.date(2016, 1, 7): 150.0,
        _dt.date(2018, 1, 2): 20.5,
    }
    growth = {r.ym: r.growth_pct for r in sales.yoy_monthly_growth(fact).collect()}
    assert growth == {"2015-01": None, "2016-01": 50.0, "2018-01": None}
    top = [(r.state, r.total_sales) for r in fact_reports.top_states(fact).collect()]
    assert top == [("South", 229.5), ("North", 20.5), ("West", 20.5), ("East", None)]
    assert {r.dt: r.status for r in report.collect()} == {d: "loaded" for d in daily}


H = "Order ID,Order Date,Customer ID,Product ID,Sales"
R = "O-1,2015-01-04,C-1,P-1,1.5"

# Made-up drop contents, including deliberately damaged ones.
DROPS = {
    "lf": (f"{H}\n{R}\n{R}\n".encode(), True, "Validated 2 rows"),
    "crlf_no_final": (f"{H}\r\n{R}\r\n{R}".encode(), True, "Validated 2 rows"),
    "bom": (("﻿" + f"{H}\n{R}\n").encode(), True, "Validated 1 rows"),
    "upper_padded": (f" ORDER ID\t, order date ,Customer ID,Product ID,SALES\n{R}\n".encode(), True, "Validated 1 rows"),
    "reordered": (f"Sales,Product ID,Customer ID,Order Date,Order ID\n1.5,P-1,C-1,2015-01-04,O-1\n".encode(), True,
                  "Validated 1 rows"),
    "quoted_newline": (f'{H}\nO-1,2015-01-04,C-1,"P-1\nlong",1.5\n'.encode(), True, "Validated 1 rows"),
    "blank_line": (f"{H}\n\n".encode(), True, "Validated 1 rows"),
    "header_only": (f"{H}\n".encode(), False, "No data rows found"),
    "zero_bytes": (b"", False, "No data rows found"),
    "wrong_header": (b"a,b,c\n", False, "No data rows found"),
    "missing": (f"Order Date,Customer ID,Product ID\n2015-01-04,C-1,P-1\n".encode(), False,
                "Missing columns: ['order id', 'sales']"),
    "bad_byte": (f"{H}\n{R}\n".encode() + b"\xe9\n", False, "Decode error: expected UTF-8 CSV"),
}


def _landed(spark, items, day="2015-01-04"):
    t = _dt.datetime(2015, 1, 5, 1, 0, 0)
    rows = []
    for i, (name, (content, _, _)) in enumerate(sorted(items.items())):
        path = f"s3://retail-landing/raw/feed={i:04d}/dt={day}/orders_{day.replace('-', '')}.csv"
        rows.append((path, t, len(content), bytearray(content)))
    return spark.createDataFrame(rows, LANDED_SCHEMA), {
        f"s3://retail-landing/raw/feed={i:04d}/dt={day}/orders_{day.replace('-', '')}.csv": name
        for i, name in enumerate(sorted(items))
    }


def test_drop_verdicts(spark):
    landed, names = _landed(spark, DROPS)
    got = {names[r.path]: (r.ok, r.message) for r in validation.validate_drop_files(landed).collect()}
    assert got == {k: (ok, msg) for k, (_, ok, msg) in DROPS.items()}


def test_reordered_and_padded_headers_bind_by_name(spark):
    items = {k: DROPS[k] for k in ("upper_padded", "reordered", "quoted_newline", "lf")}
    landed, _ = _landed(spark, items)
    rows = curation.curated_rows(landed).collect()
    assert len(rows) == 5
    assert {(r.order_id, r.order_date_key, r.customer_id, r.sales) for r in rows} == {
        ("O-1", 20150104, "C-1", 1.5)
    }
    assert {r.product_id for r in rows} == {"P-1", "P-1\nlong"}
    assert all(r.ship_mode is None and r.dt == _dt.date(2015, 1, 4) for r in rows)


def test_folder_waits_for_every_drop_and_markers(spark):
    t = _dt.datetime(2015, 1, 5, 1, 0, 0)
    folder = "s3://retail-landing/raw/feed=0007/dt=2015-01-04"
    good, bad = DROPS["lf"][0], DROPS["header_only"][0]
    landed = spark.createDataFrame(
        [
            (f"{folder}/orders_20150104.csv", t, len(good), bytearray(good)),
            (f"{folder}/orders_20150105.csv", t, len(bad), bytearray(bad)),
            (f"{folder}/_ok.json", t, 2, bytearray(b"{}")),
        ],
        LANDED_SCHEMA,
    )
    gate = validation.gate_ready_partitions(landed).collect()
    assert len(gate) == 1 and gate[0].n_drops == 2 and gate[0].n_passed == 1 and gate[0].ready is False
    m = validation.validation_markers(landed).first()
    assert m.marker == "raw/feed=0007/dt=2015-01-04/_fail.json"
    assert m.payload == '{"ok":false,"message":"No data rows found"}'
    assert curation.curated_rows(landed).count() == 0


def test_append_aborts_on_a_bad_value(spark):
    layout = flows.RunLayout(storage.new_run_dir(spark, "test_append_abort"))
    bad = spark.createDataFrame([("O-1", "not-a-number", "2015-01-04")], "ORDER_ID string, Sales string, dt string")
    sinks.ensure_fact_table(spark, layout.fact)
    try:
        flows.load_append(spark, bad, layout.fact)
        raised = False
    except Exception as e:
        raised = "cannot take" in str(e)
    assert raised
    assert sinks.read_day_partitions(spark, layout.fact).count() == 0


def test_landed_folder_keeps_zero_byte_files(spark):
    import os
    import tempfile

    from order_lake.functions import paths
    from order_lake.sources import tables

    base = tempfile.mkdtemp(prefix="order-lake-landing-")
    day = os.path.join(base, "raw", "feed=9999", "dt=2015-01-04")
    os.makedirs(day)
    # Made-up drops: one good file and one zero-byte upload.
    with open(os.path.join(day, "orders_20150104.csv"), "wb") as fh:
        fh.write(DROPS["lf"][0])
    open(os.path.join(day, "orders_20150105.csv"), "wb").close()
    landed = tables.read_landed_dir(spark, os.path.join(base, "raw"), glob="*.csv")
    zone = paths.LandingZone(root=storage.qualified(spark, base) + "/")
    got = {r.path.rsplit("/", 1)[-1]: (r.ok, r.message) for r in validation.validate_drop_files(landed, zone).collect()}
    assert got == {
        "orders_20150104.csv": (True, "Validated 2 rows"),
        "orders_20150105.csv": (False, "No data rows found"),
    }


def test_a_passing_drop_without_data_fails_the_load(spark):
    import pytest

    landed, _ = _landed(spark, {"blank_line": DROPS["blank_line"]})
    layout = flows.RunLayout(storage.new_run_dir(spark, "test_empty_load"))
    empty_fact = spark.createDataFrame([], "order_id string").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in __import__("order_lake.schema").schema.FACT_SCHEMA.fields]
    )
    day = _dt.date(2015, 1, 4)
    with pytest.raises(flows.EmptyLoadError):
        flows.backfill_range(spark, landed, empty_fact, layout, day, day)


def test_creating_the_fact_keeps_an_existing_table(spark):
    layout = flows.RunLayout(storage.new_run_dir(spark, "test_create_fact"))
    assert sinks.ensure_fact_table(spark, layout.fact).count() == 0
    rows = spark.createDataFrame(
        [("O-1", 20150104, None, "C-1", "P-1", None, None, None, None, 1.5, _dt.date(2015, 1, 4))],
        "order_id string, order_date_key int, ship_date_key int, customer_id string, product_id string, "
        "ship_mode string, city string, state string, postal_code string, sales double, dt date",
    )
    flows.load_append(spark, rows, layout.fact)
    assert sinks.ensure_fact_table(spark, layout.fact).count() == 1
