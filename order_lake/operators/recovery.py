"""Dates for master extract lines whose own order date cannot be read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_lake.functions.dates import format_iso, parse_date
from order_lake.operators.curation import rows_from_lines
from order_lake.operators.dimensions import attach


def recover_order_dates(extract: DataFrame) -> DataFrame:
    """Quarantined extract lines with ``recovered_date`` and its ``source``, both NULL if there is none.

    If the other lines of the order name exactly one readable date, that is the date
    ('order'). Else a date that is real when read day first is taken so ('day-first').
    Lines without an order id have no other lines.
    """
    day = parse_date(F.col("order_date"))
    quarantined = extract.where(day.isNull())
    orders = (
        extract.where(F.col("order_id") != "")
        .groupBy("order_id")
        .agg(F.min(day).alias("order_day"), F.max(day).alias("_last"), F.max(day.isNull()).alias("_needed"))
        .where(F.col("_needed") & (F.col("order_day") == F.col("_last")))
        .select("order_id", "order_day")
    )
    day_first = parse_date(F.col("order_date"), F.lit(True))
    return attach(quarantined, orders, "order_id").select(
        *extract.columns,
        F.coalesce("order_day", day_first).alias("recovered_date"),
        F.when(F.col("order_day").isNotNull(), "order").when(day_first.isNotNull(), "day-first").alias("source"),
    )


def recovered_rows(lines: DataFrame) -> DataFrame:
    """Typed fact rows of the recovered ``lines``, on their recovered date."""
    dated = lines.where(F.col("recovered_date").isNotNull())
    return rows_from_lines(dated.withColumns({"order_date": format_iso(F.col("recovered_date")), "dt": F.col("recovered_date")}))
