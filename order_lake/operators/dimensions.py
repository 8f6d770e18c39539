"""Customer, product and state dimensions from the master extract, and their join to the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_lake.functions.dates import parse_date
from order_lake.operators.curation import BROADCAST_KEY_ROWS, bounded_broadcast
from order_lake.schema import FACT_COLUMNS

#: Key and attributes of each dimension.
DIMENSIONS = {
    "customer": ("customer_id", ["segment"]),
    "state": ("state", ["region"]),
    "product": ("product_id", ["category", "sub_category", "product_name"]),
}
#: A key with more than this part of all fact rows is joined without a shuffle.
FREQUENT_PART = 1000


def dimension(extract: DataFrame, name: str) -> DataFrame:
    """One row per key with the attributes of its latest line.

    Lines are ranked by readable order date, unreadable ones lowest, then by row id as text.
    """
    key, attributes = DIMENSIONS[name]
    newest = F.max_by(F.struct(*attributes), F.struct(parse_date(F.col("order_date")).alias("day"), "row_id"))
    return extract.where(F.col(key).isNotNull()).groupBy(key).agg(newest.alias("_a")).select(key, "_a.*")


def attach(fact: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``fact`` with the attributes of its key in ``table``, one row per key; NULL where there is none.

    A dimension of bounded size is broadcast. With a larger one, rows of frequent keys and
    of none are joined to those few keys' broadcast attributes, and only the others are
    shuffled, so no task gets all rows of one customer.
    """
    table = bounded_broadcast(table, BROADCAST_KEY_ROWS)
    if table.count() <= BROADCAST_KEY_ROWS:
        return fact.join(table, key, "left")
    limit = fact.count() // FREQUENT_PART
    frequent = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where((F.col("_n") > limit) & F.col(key).isNotNull())
    frequent = frequent.select(key, F.lit(True).alias("_frequent")).checkpoint(eager=True)
    marked = fact.join(F.broadcast(frequent), key, "left")
    apart = F.col("_frequent").isNotNull() | F.col(key).isNull()
    few = table.join(F.broadcast(frequent.select(key)), key, "left_semi")
    return (
        marked.where(apart).join(F.broadcast(few), key, "left")
        .unionByName(marked.where(~apart).join(table, key, "left"))
        .drop("_frequent")
    )


def fact_with_dimensions(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Every fact row with segment, region, category, sub-category and product name; none added or lost."""
    joined, added = fact, []
    for name, (key, attributes) in DIMENSIONS.items():
        joined = attach(joined, dimensions[name], key)
        added += attributes
    return joined.select(*FACT_COLUMNS, *added)
