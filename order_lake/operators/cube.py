"""Sales by year, region, segment and category, with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_lake.functions.amounts import round2

LEVELS = {"year": "int", "region": "string", "segment": "string", "category": "string"}


def _subtotals(cell: Column) -> Column:
    """The group that ``cell`` belongs to in each subset of the levels."""
    subsets = [kept for size in range(len(LEVELS), -1, -1) for kept in combinations(LEVELS, size)]
    return F.array(*(
        F.struct(
            F.lit("+".join(kept)).alias("grouped_by"),
            *((cell[name] if name in kept else F.lit(None).cast(kind)).alias(name) for name, kind in LEVELS.items()),
        )
        for kept in subsets
    ))


def _members(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct values of ``key`` in each group, as column ``name``.

    Each value's cells are gathered once; there are no more of them than cells in the cube.
    """
    cells = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*LEVELS)).alias("cells"))
    groups = F.array_distinct(F.flatten(F.transform("cells", _subtotals)))
    return cells.select(F.inline(groups)).groupBy("grouped_by", *LEVELS).agg(F.count(F.lit(1)).alias(name))


def sales_cube(described: DataFrame) -> DataFrame:
    """Lines, orders, customers and sales of every group, from the fact joined to its dimensions.

    ``grouped_by`` names the levels of a group; the others are NULL. NULL values of a level
    are a group of their own. Sums are taken once per cell and then added up, and distinct
    orders and customers are counted from their sets of cells, so no fact row is copied
    for the subtotals.
    """
    rows = described.withColumn("year", F.year("dt"))
    cells = rows.groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("amount"))
    sums = (
        cells.select("lines", "amount", F.inline(_subtotals(F.struct(*LEVELS))))
        .groupBy("grouped_by", *LEVELS)
        .agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
    )
    parts = sums.unionByName(_members(rows, "order_id", "orders"), allowMissingColumns=True).unionByName(
        _members(rows, "customer_id", "customers"), allowMissingColumns=True
    )
    return parts.groupBy("grouped_by", *LEVELS).agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"),
        round2(F.sum("amount")).alias("total_sales"),
    )
