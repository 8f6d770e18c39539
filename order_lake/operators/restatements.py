"""How the curated lines changed over time, as drops landed or were uploaded again.

Every drop version has spans of time in which its lines were curated. They follow from
the verdicts alone, so each version's bytes are parsed once, however often its folder
stopped and started to pass.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from order_lake.functions import paths
from order_lake.functions.amounts import round2
from order_lake.functions.dates import year_month
from order_lake.operators import validation
from order_lake.operators.curation import BROADCAST_KEY_ROWS, between_dates, bounded_broadcast, rows_from_drops
from order_lake.schema import FACT_COLUMNS

SECONDS_PER_DAY = 86_400


def curated_spans(versions: DataFrame) -> DataFrame:
    """(path, modification_time, dt, since, until) of the judged drop ``versions`` that were ever curated.

    A version is current from its upload to the next one of its path, and its lines are
    curated while no current drop of its folder fails. ``until`` is NULL if they still are.
    """
    by_path = Window.partitionBy("path").orderBy("modification_time")
    by_folder = Window.partitionBy("folder").orderBy("opened")
    fails = (~F.col("ok")).cast("int")
    dated = versions.where(F.col("dt").isNotNull()).select(
        "path", "folder", "dt", "modification_time", "ok",
        F.lead("modification_time").over(by_path).alias("replaced"),
        (fails - F.coalesce(F.lag(fails).over(by_path), F.lit(0))).alias("change"),
    )
    moments = dated.groupBy("folder", F.col("modification_time").alias("opened")).agg(F.sum("change").alias("change"))
    states = moments.withColumn("ready", F.sum("change").over(by_folder) == 0)
    turns = states.withColumn("before", F.lag("ready").over(by_folder)).where(~F.col("ready").eqNullSafe(F.col("before")))
    passing = turns.select("folder", "opened", "ready", F.lead("opened").over(by_folder).alias("closed")).where("ready")
    overlap = (F.col("closed").isNull() | (F.col("modification_time") < F.col("closed"))) & (
        F.col("replaced").isNull() | (F.col("opened") < F.col("replaced"))
    )
    return dated.where("ok").join(passing, "folder").where(overlap).select(
        "path", "modification_time", "dt",
        F.greatest("modification_time", "opened").alias("since"),
        F.least("replaced", "closed").alias("until"),
    )


def _spans(landed: DataFrame, start: _dt.date | None, end: _dt.date | None, zone: paths.LandingZone) -> DataFrame:
    return curated_spans(validation.judged_versions(between_dates(landed, start, end, zone), zone).checkpoint(eager=True))


def _rows_of(landed: DataFrame, chosen: DataFrame, keep: str) -> DataFrame:
    """Typed rows of the ``chosen`` versions, with their column ``keep``."""
    keys = bounded_broadcast(chosen, BROADCAST_KEY_ROWS)
    content = landed.select("path", "modification_time", "content")
    return rows_from_drops(content.join(keys, ["path", "modification_time"]), keep=(keep,))


def curated_change_feed(
    landed: DataFrame,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
    after: _dt.datetime | None = None,
    zone: paths.LandingZone = paths.LANDING,
) -> DataFrame:
    """Every change of the curated lines: ``changed_at``, the line, and the copies it gained or lost.

    Adding up ``copies`` per line over all changes up to a moment gives the lines curated
    then. A new version with the same lines changes nothing. With ``after``, only later
    changes are given, and versions without any are not parsed.
    """
    changes = _spans(landed, start, end, zone).select(
        "path", "modification_time", "dt",
        F.inline(F.array(
            F.struct(F.col("since").alias("changed_at"), F.lit(1).alias("sign")),
            F.struct(F.col("until").alias("changed_at"), F.lit(-1).alias("sign")),
        )),
    ).where(F.col("changed_at").isNotNull())
    if after is not None:
        changes = changes.where(F.col("changed_at") > F.lit(after))
    chosen = changes.groupBy("path", "modification_time", "dt").agg(
        F.collect_list(F.struct("changed_at", "sign")).alias("changes")
    )
    return (
        _rows_of(landed, chosen, "changes")
        .select(*FACT_COLUMNS, F.inline("changes"))
        .groupBy("changed_at", *FACT_COLUMNS)
        .agg(F.sum("sign").alias("copies"))
        .where(F.col("copies") != 0)
    )


def restated_monthly_sales(
    landed: DataFrame,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
    report_day: int = 2,
    zone: paths.LandingZone = paths.LANDING,
) -> DataFrame:
    """Lines and sales of each month when first reported, and as they are now.

    A month is first reported at 00:00 UTC on ``report_day`` of the next month.
    """
    reported = F.timestamp_seconds(
        F.unix_date(F.date_add(F.last_day("dt"), report_day)).cast("long") * F.lit(SECONDS_PER_DAY)
    )
    first = (F.col("since") < reported) & (F.col("until").isNull() | (F.col("until") >= reported))
    chosen = (
        _spans(landed, start, end, zone)
        .groupBy("path", "modification_time", "dt")
        .agg(F.struct(F.max(first).alias("first"), F.max(F.col("until").isNull()).alias("final")).alias("counts_in"))
        .where("counts_in.first OR counts_in.final")
    )

    def lines(report: str):
        return F.count(F.when(F.col(f"counts_in.{report}"), F.lit(1))).alias(f"{report}_lines")

    def total(report: str):
        amount = F.sum(F.when(F.col(f"counts_in.{report}"), F.col("sales")))
        return F.coalesce(round2(amount), F.lit(0.0)).alias(f"{report}_sales")

    return (
        _rows_of(landed, chosen, "counts_in")
        .groupBy(year_month(F.col("dt")).alias("ym"))
        .agg(lines("first"), lines("final"), total("first"), total("final"))
    )
