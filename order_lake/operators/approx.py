"""Approximate reports with bounded-memory sketches.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a
Greenwald-Khanna summary; both are partial-aggregated map-side and merge in
fixed memory per group, so they hold for any number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_lake.functions.dates import year_month


def approx_distinct_customers_monthly(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per month (relative standard error ``rsd``)."""
    return (
        fact.groupBy(year_month(F.col("dt")).alias("ym"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_est"),
        )
        .orderBy("ym")
    )


def approx_sales_quantiles_by_state(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of line sales per state.

    Each value is an actual sales value whose rank is within ``n / accuracy``
    of the exact quantile rank.
    """
    q = F.percentile_approx("sales", [0.5, 0.9], accuracy)
    return (
        fact.where(F.col("sales").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select("state", "lines", F.col("q")[0].alias("median_sales"), F.col("q")[1].alias("p90_sales"))
    )


#: Products that the heavy-hitter sketch tracks; its counts are off by well under 0.1% of all lines.
TRACKED_PRODUCTS = 10_000


def approx_top_products(fact: DataFrame, support: float = 0.01) -> DataFrame:
    """Products holding about ``support`` of all lines or more, with estimated line counts.

    One pass over the fact fills a sketch of bounded size per task. Estimates are
    never too low, so no product at or above ``support`` is missed.
    """
    top = F.expr(f"approx_top_k(product_id, {int(2 / support)}, {TRACKED_PRODUCTS})")
    found = fact.where(F.col("product_id").isNotNull()).agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    return (
        found.select("n", F.explode("top").alias("t"))
        .where(F.col("t.count") >= F.lit(support) * F.col("n"))
        .select(F.col("t.item").alias("product_id"), F.col("t.count").alias("lines_est"))
        .orderBy(F.desc("lines_est"), "product_id")
    )
