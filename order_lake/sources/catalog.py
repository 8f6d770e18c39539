"""The fact as a named table in Spark's catalog, where analysts query it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_lake.schema import FACT_COLUMNS, FACT_SCHEMA
from order_lake.sources import sinks, storage

FACT_TABLE = "analytics.fact_order_line"


def set_up_fact_table(
    spark: SparkSession, location: str | None = None, name: str = FACT_TABLE, replace: bool = False
) -> DataFrame:
    """Create the namespace and the fact table where they are absent; returns the table.

    An existing table keeps its rows, and so do files that already lie at ``location``.
    Only ``replace=True`` empties it. Without a location the table lies in the warehouse.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.rpartition('.')[0]}")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields)
    place = f"LOCATION '{location}'" if location else ""
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY (dt) {place}")
        if location and storage.exists(spark, location):
            spark.catalog.recoverPartitions(name)
    if replace:
        fill_fact_table(spark.createDataFrame([], FACT_SCHEMA), name)
    return spark.table(name)


def fill_fact_table(fact: DataFrame, name: str = FACT_TABLE) -> None:
    """Make ``fact`` the whole content of the table, repeats kept."""
    rows = sinks.balanced_by_day(fact).select(*FACT_COLUMNS)
    rows.write.option("partitionOverwriteMode", "static").insertInto(name, overwrite=True)


def column_fill(table: DataFrame) -> DataFrame:
    """One row per column of ``table``: position, name, type, rows, and rows where it is not NULL."""
    counts = table.agg(F.count(F.lit(1)).alias("rows"), *(F.count(f"`{c}`").alias(f"n{i}") for i, c in enumerate(table.columns)))
    columns = F.array(*(
        F.struct(F.lit(i + 1).alias("position"), F.lit(name.lower()).alias("column_name"), F.lit(kind).alias("data_type"), F.col(f"n{i}").alias("filled"))
        for i, (name, kind) in enumerate(table.dtypes)
    ))
    return counts.select("rows", F.inline(columns)).select("position", "column_name", "data_type", "rows", "filled")
