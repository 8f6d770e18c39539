"""Curation: turn the drops of ready folders into typed order-line rows.

Columns bind by header name (trimmed, lower-cased), never by position, so
feeds that reorder, pad or upper-case their headers load the same way. A
field that is empty, or a column the drop lacks, gives NULL. Dates become
yyyyMMdd keys when readable, amounts doubles when they are plain decimal
numbers; anything else is NULL rather than an error.

The bytes of a drop are parsed in the task that reads them: only the drops
picked by the (small) ready-key set are scanned for content, and that key
set is broadcast when its checked row count allows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_lake.functions import csvtext, paths
from order_lake.functions.amounts import parse_amount
from order_lake.functions.dates import date_key, parse_date
from order_lake.operators import validation
from order_lake.schema import FACT_COLUMNS, FACT_TEXT_SOURCES

# Most ready-drop keys (path, version, day) to broadcast; beyond it the join shuffles.
BROADCAST_KEY_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and mark it for
    broadcast if it has at most ``max_rows`` rows; otherwise return it as is."""
    df = df.checkpoint(eager=True)
    return F.broadcast(df) if df.count() <= max_rows else df


def rows_from_drops(
    drops: DataFrame, content: str = "content", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Typed fact rows from drops carrying bytes and a folder date ``dt``; see :func:`lines_from_drops`."""
    return lines_from_drops(drops, content, keep).select(*_typed(F.col), "dt", *keep)


def lines_from_drops(drops: DataFrame, content: str = "content", keep: tuple[str, ...] = ()) -> DataFrame:
    """The extract columns that the fact uses, as text, from drops carrying bytes and ``dt``.

    Each data record (every record after the header that is not blank) gives
    one row; repeats stay. Columns named in ``keep`` ride along after ``dt``.
    """
    parsed = drops.withColumn("_records", csvtext.split_records(csvtext.decode_text(F.col(content))))
    parsed = parsed.withColumn("_header", validation.header_names(F.try_element_at("_records", F.lit(1))))
    names = {col: F.array_position("_header", name) for col, name in FACT_TEXT_SOURCES.items()}
    names["order_date"] = F.array_position("_header", "order date")
    names["ship_date"] = F.array_position("_header", "ship date")
    names["sales"] = F.array_position("_header", "sales")
    positioned = parsed.select(
        "dt",
        *keep,
        *[v.alias(f"_i_{k}") for k, v in names.items()],
        F.posexplode("_records").alias("_n", "_rec"),
    ).where((F.col("_n") > 0) & (F.col("_rec") != ""))
    fields = positioned.withColumn("_f", csvtext.split_fields(F.col("_rec")))

    def value(name: str) -> Column:
        i = F.col(f"_i_{name}")
        v = F.when(i > 0, F.try_element_at("_f", i.cast("int")))
        return F.when(v != "", v)

    return fields.select(*(value(name).alias(name) for name in names), "dt", *keep)


def _typed(value: Callable[[str], Column], day_first: Column | None = None) -> list[Column]:
    """The fact's columns but ``dt``, from the text that ``value`` gives for an extract column."""
    return [
        value("order_id").alias("order_id"),
        date_key(parse_date(value("order_date"), day_first)).alias("order_date_key"),
        date_key(parse_date(value("ship_date"), day_first)).alias("ship_date_key"),
        value("customer_id").alias("customer_id"),
        value("product_id").alias("product_id"),
        value("ship_mode").alias("ship_mode"),
        value("city").alias("city"),
        value("state").alias("state"),
        value("postal_code").alias("postal_code"),
        parse_amount(value("sales")).alias("sales"),
    ]


def rows_from_lines(lines: DataFrame, day_first: Column | None = None) -> DataFrame:
    """Typed fact rows from extract lines, every column text, with their run date ``dt``."""
    return lines.select(*_typed(lambda name: F.when(F.col(name) != "", F.col(name)), day_first), "dt")


def between_dates(
    landed: DataFrame, start: _dt.date | None, end: _dt.date | None, zone: paths.LandingZone = paths.LANDING
) -> DataFrame:
    """Objects whose folder names a date in [start, end]; an open end does not limit.

    A folder has one date, so this decides on whole folders, and from the path
    alone: the contents of other days are not parsed.
    """
    day = paths.folder_date(paths.folder_of(paths.key_of(F.col("path"), zone)))
    if start is not None:
        landed = landed.where(day >= F.lit(start))
    if end is not None:
        landed = landed.where(day <= F.lit(end))
    return landed


def ready_drop_keys(drops: DataFrame) -> DataFrame:
    """(path, modification_time, dt) of the judged current ``drops`` that lie in ready folders."""
    ready = validation.folder_verdicts(drops).where("ready").select(F.col("partition_prefix").alias("folder"))
    return drops.join(ready, "folder", "left_semi").select("path", "modification_time", "dt")


def curated_rows(
    landed: DataFrame,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
    zone: paths.LandingZone = paths.LANDING,
    drops: DataFrame | None = None,
) -> DataFrame:
    """Typed rows of every ready drop with folder date in [start, end].

    ``drops`` may pass judged current drops (``validation.latest_drops``) already
    computed for the same objects.
    """
    landed = between_dates(landed, start, end, zone)
    drops = validation.latest_drops(landed, zone) if drops is None else between_dates(drops, start, end, zone)
    keys = bounded_broadcast(ready_drop_keys(drops), BROADCAST_KEY_ROWS)
    chosen = landed.select("path", "modification_time", "content").join(keys, ["path", "modification_time"])
    return rows_from_drops(chosen).select(*FACT_COLUMNS)


def preview_order() -> list[Column]:
    """All fact columns ascending in declared order, NULLs first."""
    return [F.asc_nulls_first(c) for c in FACT_COLUMNS]


def curated_day_preview(curated: DataFrame, day: _dt.date, n: int = 5) -> DataFrame:
    """A repeatable ``n``-row preview of one curated day, numbered 1..n."""
    top = curated.where(F.col("dt") == F.lit(day)).orderBy(*preview_order()).limit(n)
    from pyspark.sql import Window

    return top.withColumn(
        "row_number", F.row_number().over(Window.partitionBy().orderBy(*preview_order())).cast("int")
    )
