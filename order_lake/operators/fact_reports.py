"""Rankings, regional and shipping reports over the order-line fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from order_lake.functions.amounts import round2, sales_total
from order_lake.functions.dates import key_to_date
from order_lake.operators.ranking import ranking_order, top_k_by_sales, top_k_within
from order_lake.schema import FACT_COLUMNS


def top_states(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with the highest sales."""
    return top_k_by_sales(fact, "state", k)


def top_customers(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest sales."""
    return top_k_by_sales(fact, "customer_id", k)


def top_products(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest sales, with their line counts."""
    return top_k_by_sales(fact, "product_id", k, with_lines=True).select(
        "product_id", "lines", "total_sales"
    )


def top_states_per_year(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling states of each year of ``dt``."""
    totals = fact.groupBy(F.year("dt").cast("int").alias("year"), "state").agg(
        sales_total(F.col("sales")).alias("total_sales")
    )
    ranked = top_k_within(totals, ["year"], ranking_order("total_sales", "state"), k)
    return ranked.select("year", F.col("rank").cast("int"), "state", "total_sales")


def top_customers_per_state(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-spending customers within each state."""
    totals = (
        fact.where(F.col("state").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("state", "customer_id")
        .agg(sales_total(F.col("sales")).alias("total_sales"))
    )
    ranked = top_k_within(totals, ["state"], ranking_order("total_sales", "customer_id"), k)
    return ranked.select("state", F.col("rank").cast("int"), "customer_id", "total_sales")


def top_cities_per_state(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling cities within each state."""
    totals = (
        fact.where(F.col("state").isNotNull() & F.col("city").isNotNull())
        .groupBy("state", "city")
        .agg(F.count(F.lit(1)).alias("lines"), sales_total(F.col("sales")).alias("total_sales"))
    )
    ranked = top_k_within(totals, ["state"], ranking_order("total_sales", "city"), k)
    return ranked.select("state", F.col("rank").cast("int"), "city", "lines", "total_sales")


def sales_by_ship_mode(fact: DataFrame) -> DataFrame:
    """Lines, sales and average line value per shipping mode (as stored)."""
    return fact.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        sales_total(F.col("sales")).alias("total_sales"),
        round2(F.avg("sales")).alias("avg_line_sales"),
    )


def with_lag_days(fact: DataFrame) -> DataFrame:
    """Rows whose order and ship keys both name real dates, with the ship lag in days."""
    order_day = key_to_date(F.col("order_date_key"))
    ship_day = key_to_date(F.col("ship_date_key"))
    return fact.where(order_day.isNotNull() & ship_day.isNotNull()).withColumn(
        "lag_days", F.datediff(ship_day, order_day).cast("int")
    )


def ship_lag_by_mode(fact: DataFrame) -> DataFrame:
    """Order-to-shipment lag per shipping mode, early shipments included."""
    return (
        with_lag_days(fact)
        .groupBy("ship_mode")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("lag_days").alias("min_lag"),
            F.max("lag_days").alias("max_lag"),
            F.avg("lag_days").alias("avg_lag"),
            F.count(F.when(F.col("lag_days") < 0, F.lit(1))).alias("negative_lines"),
        )
    )


def ship_before_order_lines(fact: DataFrame) -> DataFrame:
    """Every line shipped before it was ordered, with its (negative) lag."""
    return with_lag_days(fact).where(F.col("lag_days") < 0).select(*FACT_COLUMNS, "lag_days")


def return_lines_by_product(fact: DataFrame) -> DataFrame:
    """Returned lines per product and month of ``dt``, their value as a positive number,
    and the share of all the product's positive sales that they reverse.

    One pass sums lines per product and month; a product's total is the sum of its months.
    """
    returned = F.col("sales") < 0
    months = fact.groupBy("product_id", F.date_format("dt", "yyyy-MM").alias("ym")).agg(
        F.count_if(returned).alias("return_lines"),
        F.sum(F.when(returned, -F.col("sales"))).alias("returned"),
        F.sum(F.when(F.col("sales") > 0, F.col("sales"))).alias("sold"),
    )
    total = F.sum("sold").over(Window.partitionBy("product_id"))
    return months.withColumn("total", total).where("return_lines > 0").select(
        "product_id",
        "ym",
        "return_lines",
        round2(F.col("returned")).alias("returned_sales"),
        (100 * F.col("returned") / F.col("total")).alias("share_pct"),
    )
