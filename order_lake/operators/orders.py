"""Order-level reports: order roll-ups, average order value and basket pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_lake.functions.amounts import round2
from order_lake.functions.dates import year_month


def order_totals(fact: DataFrame) -> DataFrame:
    """Lines, value and first and last load date per order id."""
    return (
        fact.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            round2(F.sum("sales")).alias("total_sales"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )


def average_order_value_monthly(fact: DataFrame) -> DataFrame:
    """Distinct orders, sales and average order value per month.

    Lines are first summed per (month, order), so the distinct count is a
    plain count of the pre-aggregated rows.
    """
    per_order = fact.groupBy(year_month(F.col("dt")).alias("ym"), "order_id").agg(
        F.sum("sales").alias("s")
    )
    return (
        per_order.groupBy("ym")
        .agg(F.count("order_id").alias("orders"), F.sum("s").alias("s"))
        .select(
            "ym",
            "orders",
            round2(F.col("s")).alias("total_sales"),
            F.when(F.col("orders") > 0, round2(F.col("s") / F.col("orders"))).alias("avg_order_value"),
        )
        .orderBy("ym")
    )


def product_pairs(fact: DataFrame, min_orders: int = 3) -> DataFrame:
    """Unordered product pairs bought in at least ``min_orders`` of the same orders.

    A basket is the set of distinct products of an order id across days. A
    pair can only reach the support if both products do, so products below it
    are pruned first (an a-priori step). Each basket is then exploded into one
    row per item and those rows are spread over tasks by (order, item), so a
    large basket is paired by many tasks rather than one; each row pairs its
    item with the later items of the sorted basket, and the pair counts are
    partial-aggregated before the shuffle.
    """
    items = (
        fact.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    frequent = (
        items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    ).select("product_id")
    baskets = (
        items.join(frequent, "product_id", "left_semi")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list("product_id")).alias("basket"))
        .where(F.size("basket") >= 2)
    )
    per_item = baskets.select("order_id", "basket", F.posexplode("basket").alias("i", "product_a"))
    width = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_item = per_item.repartition(width, "order_id", "i")
    pairs = per_item.select(
        "product_a",
        F.explode(F.slice("basket", F.col("i") + 2, F.size("basket"))).alias("product_b"),
    ).where(F.col("product_b").isNotNull())
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
