"""Catching up on missed dates from a master file. All lines are made up for the test."""

from __future__ import annotations

import csv
import datetime as _dt
import glob
import os

import pytest

from order_lake.operators import file_checks
from order_lake.plans import catch_up, flows
from order_lake.schema import DROP_HEADER, EXTRACT_COLUMNS, FACT_SCHEMA
from order_lake.sources import sinks, storage

from .compare import assert_same_rows, rows_of

FIRST = _dt.date(2017, 2, 27)


def master_file(spark, lines):
    path = f"{storage.new_run_dir(spark, 'test_master')}/master.csv"
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8", newline="") as out:
        csv.writer(out).writerows([DROP_HEADER, *([line.get(c, "") for c in EXTRACT_COLUMNS] for line in lines)])
    return path


@pytest.mark.parametrize("name", ["Lamp", "Lamp,\n\"large\""])
def test_only_missed_dates_are_loaded(spark, name):
    lines = [
        {"order_id": "A", "order_date": "2/27/2017", "sales": "1"}, {"order_id": "B", "order_date": "2017-02-28", "sales": "2.50"},
        {"order_id": "B", "order_date": "2/28/2017", "sales": "N/A"}, {"order_id": "C", "order_date": "3/2/2017", "product_name": name},
        {"order_id": "D", "order_date": "TBD"}, {"order_id": "E", "order_date": "4/1/2017"},
    ]
    standing, run = (storage.new_run_dir(spark, f"test_catch_up_{i}") for i in range(2))
    present = ("OLD", None, None, None, None, None, None, None, None, 9.0, FIRST)
    flows.seed_fact(spark, spark.createDataFrame([present, present], FACT_SCHEMA), standing)
    files = glob.glob(f"{standing}/dt={FIRST}/*")
    path = master_file(spark, lines)
    days = [FIRST + _dt.timedelta(days=i) for i in range(4)]
    report = rows_of(catch_up.catch_up_missed_runs(spark, path, standing, run, days[0], days[-1]))
    assert report == [(days[0], "present", 2, 18.0), (days[1], "loaded", 2, 2.5), (days[2], "skipped", 0, None), (days[3], "loaded", 1, None)]
    assert glob.glob(f"{standing}/dt={FIRST}/*") == files
    assert sorted(os.path.basename(f) for f in glob.glob(f"{run}/landing/raw/feed=9999/dt=*/*.csv")) == ["orders_20170228.csv", "orders_20170302.csv"]
    before = rows_of(sinks.read_day_partitions(spark, standing))
    again = rows_of(catch_up.catch_up_missed_runs(spark, path, standing, f"{run}/again", days[0], days[-1]))
    assert [r[1] for r in again] == ["present", "present", "skipped", "present"] and not os.path.exists(f"{run}/again")
    assert_same_rows(rows_of(sinks.read_day_partitions(spark, standing)), before)


def test_a_master_file_is_judged_and_profiled(spark):
    path = master_file(spark, [{"row_id": "007", "city": " "}, {"row_id": "1", "city": "Zoé\nSüd"}, {}])
    found = {r["column_name"]: tuple(r) for r in file_checks.check_master_file(spark, path).collect()}
    assert list(found) == DROP_HEADER
    assert found["Row ID"] == (1, "Row ID", True, "Validated 3 rows", 3, 2, 3)
    assert found["City"][5:] == (2, 7) and found["Sales"] == (17, "Sales", True, "Validated 3 rows", 3, 0, 0)
    with open(path, "ab") as out:
        out.write(b"\xff")
    with pytest.raises(catch_up.MasterFileError, match="Decode error"):
        catch_up.read_master(spark, path)
