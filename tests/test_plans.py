"""Physical plans: pruning, pushdown, top-k shapes and no Python evaluation."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from order_lake import jobs
from order_lake.operators import curation, landing, validation
from order_lake.plans import flows
from order_lake.sources import sinks, storage, tables

from .conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_prunes_partitions(spark):
    layout = flows.RunLayout(storage.new_run_dir(spark, "test_plan_prune"))
    flows.seed_fact(spark, tables.read_fact(spark, tables_dir("sf0.001")), layout.fact)
    day = sinks.read_day_partitions(spark, layout.fact).where(F.col("dt") == F.lit(_dt.date(2015, 1, 4)))
    text = plan(day)
    assert "PartitionFilters: [isnotnull(dt" in text and "(dt#" in text


def test_reports_read_only_the_columns_they_use(spark):
    text = plan(jobs.daily_sales(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<sales:double,dt:date>" in text


@pytest.mark.parametrize("name", ["top_states", "top_customers", "top_products"])
def test_global_top_k_is_take_ordered(spark, name):
    assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))


@pytest.mark.parametrize("name", ["top_states_per_year", "top_customers_per_state", "top_cities_per_state"])
def test_top_k_per_group_limits_before_the_shuffle(spark, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text and "Partial" in text


def test_aggregates_are_partial_then_final(spark):
    text = plan(jobs.top_customers(spark, tables_dir("sf0.001")))
    assert "partial_sum" in text


FACT_REPORTS = [
    "daily_sales", "monthly_sales", "weekly_sales", "sales_rollup_calendar", "state_sales_share",
    "yoy_monthly_growth", "rolling_7day_sales", "ytd_running_sales", "sales_anomaly_days",
    "top_customers_per_state", "order_totals", "average_order_value_monthly", "product_pairs",
    "customer_summary", "cohort_retention", "new_vs_returning_monthly", "fact_quality_profile",
    "approx_sales_quantiles_by_state", "validate_drop_files", "gate_ready_partitions", "header_variants",
    "curated_day_preview", "extract_quality_profile", "late_notifications", "missed_notifications",
]


@pytest.mark.parametrize("name", FACT_REPORTS)
def test_no_python_evaluation(spark, name):
    text = plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "name",
    ["yoy_monthly_growth", "mom_monthly_growth", "rolling_7day_sales", "sales_anomaly_days", "forecast_daily_sales"],
)
def test_trend_reports_scan_the_fact_once(spark, name):
    initial = plan(getattr(jobs, name)(spark, tables_dir("sf0.001"))).split("Initial Plan")[-1]
    assert initial.count("FileScan parquet") == 1


def test_header_report_does_not_shuffle_contents(spark):
    shuffled = landing.header_variants(spark.read.parquet(f"{tables_dir('sf0.001')}/drop_files.parquet"))
    text = shuffled._jdf.queryExecution().optimizedPlan().toString()
    latest = text.index("Aggregate [path")
    assert "content#" not in text[latest:].splitlines()[0]


def test_a_dated_curation_filters_paths_in_the_scan(spark):
    landed = spark.read.parquet(f"{tables_dir('sf0.001')}/drop_files.parquet")
    day = _dt.date(2016, 11, 25)
    text = curation.between_dates(landed, day, day)._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in text
    parsed = validation.latest_drops(curation.between_dates(landed, day, day))
    lines = parsed._jdf.queryExecution().optimizedPlan().toString().splitlines()
    # The date decides in the step just above the scan, below all parsing.
    assert "Relation" in lines[-1] and "Filter" in lines[-2] and "2016-11-25" in lines[-2]
