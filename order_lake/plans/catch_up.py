"""Scheduled catch-up: run the dates that a standing fact lacks, from one master CSV file."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_lake.functions.amounts import sales_total
from order_lake.functions.dates import parse_date
from order_lake.operators import file_checks, validation
from order_lake.operators.quality import calendar
from order_lake.plans import flows
from order_lake.sources import sinks


class MasterFileError(RuntimeError):
    """The master file cannot be sliced."""


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """Lines of one master CSV file; raises where the file fails validation."""
    verdict, lines = file_checks.read_judged(spark, path)
    if verdict is None or not verdict["ok"]:
        raise MasterFileError(f"{path}: {verdict['message'] if verdict else validation.NO_ROWS}")
    return lines


def missed_dates(fact: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Dates of [start, end] without a row in the fact; at most one row per day of the calendar."""
    return calendar(fact.sparkSession, start, end).join(fact.select("dt").distinct(), "dt", "left_anti")


def catch_up_missed_runs(
    spark: SparkSession, master: str, fact_root: str, run_root: str, start: _dt.date, end: _dt.date
) -> DataFrame:
    """Load every date of [start, end] that the fact at ``fact_root`` lacks from the file ``master``.

    Drops, statuses and curated rows are written below ``run_root``, for dates with lines only; of
    the fact only the partitions of loaded dates are written. Returns one row per
    date: ``dt``, ``status`` ('present', 'loaded', 'skipped' without lines, or 'rejected'), ``rows``
    and ``total_sales`` in the fact afterwards. A second run finds these dates present.
    """
    layout = flows.RunLayout(run_root, standing_fact=fact_root)
    missed = missed_dates(sinks.ensure_fact_table(spark, fact_root), start, end).checkpoint(eager=True)
    lines = read_master(spark, master).withColumn("_day", parse_date(F.col("order_date")))
    lines = lines.join(F.broadcast(missed), F.col("_day") == F.col("dt"), "left_semi").drop("_day")
    report, _ = flows.master_to_fact(spark, lines, layout, start, end)
    ran = report.select("dt", F.col("status").alias("ran")).checkpoint(eager=True)
    after = sinks.read_day_partitions(spark, fact_root).where(F.col("dt").between(F.lit(start), F.lit(end)))
    totals = after.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"), sales_total(F.col("sales")).alias("total_sales"))
    status = F.when(F.col("missed").isNull(), "present").otherwise(F.coalesce("ran", F.lit("skipped")))
    return (
        calendar(spark, start, end)
        .join(missed.withColumn("missed", F.lit(True)), "dt", "left")
        .join(ran, "dt", "left")
        .join(totals, "dt", "left")
        .select("dt", status.alias("status"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "total_sales")
        .orderBy("dt")
    )
