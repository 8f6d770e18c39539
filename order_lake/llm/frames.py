"""Small helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_lake.sources.storage import new_run_dir

#: Rows of ids (a few dozen bytes each in a hash table) that every executor may hold.
BROADCAST_ROWS = 500_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: an executor that is lost later costs a re-read, not a
    recomputation, and ids or random draws cannot change between two uses.
    """
    path = f"{new_run_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Mark a saved table of a few short columns for broadcast when its row count allows it.

    Beyond the bound it is returned as it is, and Spark joins it by a shuffle.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def cells_for(rows: int, rows_per_cell: int) -> int:
    """How many cells spread ``rows`` so that each holds about ``rows_per_cell``."""
    return max(1, -(-rows // rows_per_cell))


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes | None]:
    """The UTF-8 bytes of every text of an Arrow batch.

    Memory of earlier batches is given back first, as the workers of a task live on after it.
    """
    pa.default_memory_pool().release_unused()
    for value in batch.column(column):
        buffer = value.as_buffer() if value.is_valid else None
        yield None if buffer is None else buffer.to_pybytes()
