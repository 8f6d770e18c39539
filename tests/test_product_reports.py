"""Product reports worked out by hand, and the curated stage's file list."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from order_lake import jobs
from order_lake.operators import approx, fact_reports

from .conftest import tables_dir


def _fact(spark, rows):
    return spark.createDataFrame(rows, "product_id string, sales double, dt date")


def test_returns_per_product_and_month(spark):
    jan, feb = _dt.date(2016, 1, 5), _dt.date(2016, 2, 5)
    rows = [
        ("A", 80.0, jan), ("A", -10.0, jan), ("A", -10.0, jan), ("A", 20.0, feb), ("A", -5.0, feb), ("A", None, feb),
        ("B", 7.0, jan), ("C", -3.0, feb), (None, 50.0, jan), (None, -25.0, feb),
    ]
    found = {tuple(r) for r in fact_reports.return_lines_by_product(_fact(spark, rows)).collect()}
    assert found == {
        ("A", "2016-01", 2, 20.0, 20.0), ("A", "2016-02", 1, 5.0, 5.0), ("C", "2016-02", 1, 3.0, None),
        (None, "2016-02", 1, 25.0, 50.0),
    }


def test_heavy_hitters_are_all_found(spark):
    counts = {"hot": 4_000, "one_percent": 200, "half": 99} | {f"rare{i}": 1 for i in range(15_701)}
    rows = spark.createDataFrame(list(counts.items()), "product_id string, n int")
    fact = rows.select("product_id", F.explode(F.sequence(F.lit(1), "n")))
    found = {r["product_id"]: r["lines_est"] for r in approx.approx_top_products(fact).collect()}
    assert set(found) == {"hot", "one_percent"}
    assert abs(found["hot"] - 4_000) <= 20 and abs(found["one_percent"] - 200) <= 20


def test_curated_files_hold_all_curated_rows(spark):
    root = tables_dir("odd")
    files = jobs.curated_file_sizes(spark, root).collect()
    assert len({r["dt"] for r in files}) == len(files)
    assert all(r["file"].endswith(".parquet") and r["bytes"] > 0 for r in files)
    assert sum(r["rows"] for r in files) == jobs.curate_partition(spark, root).count()
