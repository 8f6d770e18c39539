"""Reports straight from the master extract (every column text)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_lake.functions.amounts import DECIMAL, parse_amount, round2
from order_lake.functions.dates import is_blank, parse_date
from order_lake.schema import EXTRACT_COLUMNS

POSTAL_CODE = r"^[0-9]{5}\z"


def quarantine_bad_order_dates(extract: DataFrame) -> DataFrame:
    """Lines that belong to no day: their order date is missing or unreadable."""
    reason = F.when(is_blank(F.col("order_date")), "missing").otherwise("unparseable")
    return extract.where(parse_date(F.col("order_date")).isNull()).select(
        "row_id", "order_id", "order_date", reason.alias("reason")
    )


def extract_duplicate_lines(extract: DataFrame) -> DataFrame:
    """Distinct lines (all columns equal, NULLs equal) that occur more than once."""
    return (
        extract.groupBy(*EXTRACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("row_id", "order_id", "copies")
    )


def extract_quality_profile(extract: DataFrame) -> DataFrame:
    """Missing and unreadable values of the extract's key fields, one pass."""

    def invalid(c, ok):
        return F.count(F.when(~is_blank(F.col(c)) & ~ok, F.lit(1)))

    def missing(c):
        return F.count(F.when(is_blank(F.col(c)), F.lit(1)))

    counts = extract.agg(
        F.count(F.lit(1)).alias("lines"),
        missing("order_date").alias("m_od"),
        invalid("order_date", parse_date(F.col("order_date")).isNotNull()).alias("i_od"),
        missing("ship_date").alias("m_sd"),
        invalid("ship_date", parse_date(F.col("ship_date")).isNotNull()).alias("i_sd"),
        missing("sales").alias("m_s"),
        invalid("sales", F.col("sales").rlike(DECIMAL)).alias("i_s"),
        missing("postal_code").alias("m_pc"),
        invalid("postal_code", F.col("postal_code").rlike(POSTAL_CODE)).alias("i_pc"),
    )
    return counts.select(
        F.expr(
            "stack(4, 'order_date', lines, m_od, i_od, 'ship_date', lines, m_sd, i_sd, "
            "'sales', lines, m_s, i_s, 'postal_code', lines, m_pc, i_pc) AS (field, lines, missing, invalid)"
        )
    )


def extract_sales_by_category(extract: DataFrame) -> DataFrame:
    """Lines and readable sales per category and sub-category (as stored)."""
    return extract.groupBy("category", "sub_category").agg(
        F.count(F.lit(1)).alias("lines"), round2(F.sum(parse_amount(F.col("sales")))).alias("total_sales")
    )
