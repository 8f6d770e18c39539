"""Whether a feed writes dates month-first or day-first, judged from all its lines.

One line rarely tells: 3/4/2016 is a date either way. But a number over 12 cannot be a
month, and nothing ships before it is ordered, so over a whole feed one reading fits more lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_lake.functions import paths
from order_lake.functions.dates import MONTH_FIRST, parse_date
from order_lake.operators import curation, validation
from order_lake.schema import FACT_TEXT_SOURCES

LINE_COLUMNS = [*FACT_TEXT_SOURCES, "order_date", "ship_date", "sales"]


def lines_by_feed(extract: DataFrame, landed: DataFrame, zone: paths.LandingZone = paths.LANDING) -> DataFrame:
    """Lines of the master extract and of every current drop that passes, as text with their ``feed``.

    ``dt`` is the date of a drop's folder, NULL for extract lines.
    """
    passed = validation.latest_drops(landed, zone).where("ok").select("path", "modification_time", "feed", "dt")
    keys = curation.bounded_broadcast(passed, curation.BROADCAST_KEY_ROWS)
    drops = landed.select("path", "modification_time", "content").join(keys, ["path", "modification_time"])
    master = extract.withColumns({"dt": F.lit(None).cast("date"), "feed": F.lit(paths.MASTER_FEED)})
    columns = [*LINE_COLUMNS, "dt", "feed"]
    return master.select(columns).unionByName(curation.lines_from_drops(drops, keep=("feed",)).select(columns))


def _fits(day_first: bool) -> Column:
    """This reading makes every date with slashes real and does not put shipping before the order."""
    order, ship = (parse_date(F.col(c), F.lit(day_first)) for c in ("order_date", "ship_date"))
    real = [~F.coalesce(F.col(c).rlike(MONTH_FIRST), F.lit(False)) | d.isNotNull() for c, d in (("order_date", order), ("ship_date", ship))]
    return real[0] & real[1] & F.coalesce(ship >= order, F.lit(True))


def date_orders(lines: DataFrame) -> DataFrame:
    """Per feed: lines with a slash date, those that only one reading fits, and the reading that fits more."""
    slashes = F.coalesce(F.col("order_date").rlike(MONTH_FIRST), F.lit(False)) | F.coalesce(
        F.col("ship_date").rlike(MONTH_FIRST), F.lit(False)
    )
    judged = lines.select("feed", slashes.alias("slashes"), _fits(False).alias("month"), _fits(True).alias("day"))
    counts = judged.groupBy("feed").agg(
        F.count_if("slashes").alias("slash_records"),
        F.count_if(F.col("slashes") & F.col("month") & ~F.col("day")).alias("month_first"),
        F.count_if(F.col("slashes") & F.col("day") & ~F.col("month")).alias("day_first"),
    )
    order = F.when(F.col("month_first") > F.col("day_first"), "month-first").when(
        F.col("day_first") > F.col("month_first"), "day-first"
    )
    return counts.withColumn("date_order", F.coalesce(order, F.lit("undecided")))


def curate_by_feed(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Typed fact rows with each feed's dates read in its own order; undecided feeds are read month-first.

    An extract line belongs to the day of its order; without a readable one it gives no row.
    """
    # A feed has four digits, so there are ten thousand at most.
    known = lines.join(F.broadcast(orders.select("feed", (F.col("date_order") == "day-first").alias("day_first"))), "feed")
    day = F.coalesce("dt", parse_date(F.col("order_date"), F.col("day_first")))
    return curation.rows_from_lines(known.withColumn("dt", day).where("dt is not null"), F.col("day_first"))
