"""Load checks and data-quality reports over the order-line fact.

Per-day results join a calendar of the requested dates to per-day counts;
both sides hold one row per day, so they are bounded by the calendar.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from order_lake.functions.dates import date_key, key_to_date
from order_lake.schema import FACT_COLUMNS


def calendar(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("dt"))


def rows_per_day(fact: DataFrame) -> DataFrame:
    return fact.groupBy("dt").agg(F.count(F.lit(1)).alias("rows_loaded"))


def count_rows_loaded(fact: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Fact rows per date, zero for dates with nothing."""
    days = calendar(fact.sparkSession, start, end)
    return (
        days.join(rows_per_day(fact), "dt", "left")
        .select("dt", F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"))
        .orderBy("dt")
    )


def dq_partition_nonempty(fact: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Post-load check: ok = 1 when the fact holds a row for the date, else 0."""
    return count_rows_loaded(fact, start, end).select(
        "dt", F.when(F.col("rows_loaded") > 0, 1).otherwise(0).cast("int").alias("ok")
    )


def missing_load_gaps(fact: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Maximal runs of consecutive dates in [start, end] with nothing loaded.

    Missing dates are numbered in date order; consecutive dates share
    ``day number - row number``, which labels each run.
    """
    days = calendar(fact.sparkSession, start, end)
    loaded = fact.select("dt").distinct()
    missing = days.join(loaded, "dt", "left_anti")
    island = F.unix_date("dt") - F.row_number().over(Window.partitionBy().orderBy("dt"))
    return (
        missing.withColumn("island", island)
        .groupBy("island")
        .agg(F.min("dt").alias("gap_start"), F.max("dt").alias("gap_end"), F.count(F.lit(1)).alias("days"))
        .select("gap_start", "gap_end", F.col("days").cast("int"))
        .orderBy("gap_start")
    )


def _distinct_rows(fact: DataFrame) -> DataFrame:
    """One row per distinct fact row (NULLs equal) with how often it occurs."""
    return fact.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("c"))


def reloaded_days(fact: DataFrame) -> DataFrame:
    """Days where every distinct row occurs at least twice, as an append rerun leaves them."""
    return (
        _distinct_rows(fact)
        .groupBy("dt")
        .agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.min("c").alias("least"))
        .where(F.col("least") >= 2)
        .select("dt", "rows", "distinct_rows")
        .orderBy("dt")
    )


def fact_quality_profile(fact: DataFrame) -> DataFrame:
    """Per-day counts of missing values, returns, key mismatches, early
    shipments and repeated rows, from one pass over the distinct rows."""
    d = _distinct_rows(fact)
    c = F.col("c")
    order_day = key_to_date(F.col("order_date_key"))
    ship_day = key_to_date(F.col("ship_date_key"))

    def rows_where(cond):
        return F.sum(F.when(cond, c).otherwise(F.lit(0)))

    return (
        d.groupBy("dt")
        .agg(
            F.sum(c).alias("rows"),
            rows_where(F.col("order_id").isNull()).alias("null_order_id"),
            rows_where(F.col("customer_id").isNull()).alias("null_customer_id"),
            rows_where(F.col("sales").isNull()).alias("null_sales"),
            rows_where(F.col("ship_date_key").isNull()).alias("null_ship_date_key"),
            rows_where(F.col("sales") < 0).alias("negative_sales"),
            rows_where(
                F.col("order_date_key").isNotNull() & (F.col("order_date_key") != date_key(F.col("dt")))
            ).alias("order_key_mismatch"),
            rows_where(order_day.isNotNull() & ship_day.isNotNull() & (ship_day < order_day)).alias(
                "ship_before_order"
            ),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .select(
            "dt", "rows", "null_order_id", "null_customer_id", "null_sales", "null_ship_date_key",
            "negative_sales", "order_key_mismatch", "ship_before_order",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        )
        .orderBy("dt")
    )
