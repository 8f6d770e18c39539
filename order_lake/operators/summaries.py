"""Sales reports by day, month, state and customer that a load brings up to date.

What is stored are totals per report, item and day, partitioned by day. A load changes
whole days, so a refresh counts those days again and replaces their partitions; the
reports add up the stored totals and never read the fact.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_lake.functions.amounts import round2
from order_lake.sources import sinks, tables

TOTALS_SCHEMA = "report string, item string, lines bigint, amount double, dt date"


def day_totals(fact: DataFrame) -> DataFrame:
    """Lines and sales of each day, and of each state and customer on each day."""
    once = fact.groupBy("dt", "state", "customer_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("amount"))
    items = F.array(
        F.struct(F.lit("day").alias("report"), F.date_format("dt", "yyyy-MM-dd").alias("item")),
        F.struct(F.lit("state").alias("report"), F.col("state").alias("item")),
        F.struct(F.lit("customer").alias("report"), F.col("customer_id").alias("item")),
    )
    return (
        once.select("dt", "lines", "amount", F.inline(items))
        .groupBy("dt", "report", "item")
        .agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
        .select("report", "item", "lines", "amount", "dt")
    )


def refresh(fact: DataFrame, store: str, days: list[_dt.date] | None = None) -> None:
    """Bring the totals at ``store`` up to date with ``fact``, of which ``days`` have changed.

    Name every day that a load replaced, appended to or emptied; without ``days`` all are counted.
    """
    changed = fact if days is None else fact.where(F.col("dt").isin(days))
    totals = day_totals(changed).checkpoint(eager=True)
    sinks.write_day_partitions(totals, store)
    if days is not None:
        filled = {r["dt"] for r in totals.select("dt").distinct().collect()}
        sinks.empty_days(fact.sparkSession, store, [day for day in days if day not in filled], TOTALS_SCHEMA)


def reports(spark: SparkSession, store: str) -> DataFrame:
    """``report``, ``item``, ``lines`` and ``total_sales`` from the stored totals; months add up their days."""
    totals = tables.read_sink(spark, store, TOTALS_SCHEMA)
    months = totals.where("report = 'day'").withColumns({"report": F.lit("month"), "item": F.substring("item", 1, 7)})
    return totals.unionByName(months).groupBy("report", "item").agg(
        F.sum("lines").alias("lines"), round2(F.sum("amount")).alias("total_sales")
    )
