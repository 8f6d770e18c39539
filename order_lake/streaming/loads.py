"""Event-driven loads: the fact follows the drops that notifications announce.

The stream keeps one row per notified drop: the latest message that named it, and the
verdict on the version that was current then. Whether a folder may load depends on
these rows alone, so a micro-batch merges its messages into them, looks which
dates it touched, and writes those dates of the fact anew from the drops that count
now. A folder that fails later loses its rows that way, and a batch that is
repeated, reordered or delivered twice leads to the same fact.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from order_lake.functions import paths
from order_lake.operators import curation, events, validation
from order_lake.plans import flows
from order_lake.schema import FACT_COLUMNS
from order_lake.sources import sinks, tables
from order_lake.streaming import drops

DECISION_SCHEMA = (
    "key string, event_time timestamp, ok boolean, message string, n_rows bigint, "
    "version timestamp, folder string, dt date, month date"
)


def decisions(batch: DataFrame, versions: DataFrame, zone: paths.LandingZone) -> DataFrame:
    """Per drop that ``batch`` names: its latest message, and the verdict on the version current then."""
    latest = events.drop_notifications(batch, zone).groupBy("key").agg(F.max("event_time").alias("event_time"))
    notices = latest.withColumn("event_id", F.lit("latest")).checkpoint(eager=True)
    judged = events.judge_notified(notices, versions, zone).drop("event_id")
    folder = paths.folder_of(F.col("key"))
    return judged.join(notices.drop("event_id"), "key").select(
        "key", "event_time", "ok", "message", "n_rows", F.col("modification_time").alias("version"),
        folder.alias("folder"), "dt", F.trunc("dt", "month").alias("month"),
    )


def merge_decisions(spark: SparkSession, fresh: DataFrame, root: str) -> DataFrame:
    """Merge ``fresh`` into the table at ``root``, where the later message about a drop counts.

    Only the months of its folders are read and written. Returns the merged rows of these months.
    """
    known = tables.read_sink(spark, root, DECISION_SCHEMA)
    months = fresh.select("month").distinct()
    known = known.join(F.broadcast(months), known["month"].eqNullSafe(months["month"]), "left_semi")
    both = known.unionByName(fresh)
    newest = F.max_by(F.struct(*[c for c in both.columns if c != "key"]), "event_time")
    merged = both.groupBy("key").agg(newest.alias("_d")).select("key", "_d.*").checkpoint(eager=True)
    (
        merged.repartition(sinks.writer_tasks(merged), "month")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(root)
    )
    return merged


def _load_batch(
    spark: SparkSession, landed: DataFrame, verdict_log: str, layout: flows.RunLayout,
    start: _dt.date, end: _dt.date, zone: paths.LandingZone,
):
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = decisions(batch, drops.read_verdicts(spark, verdict_log), zone).checkpoint(eager=True)
        if fresh.isEmpty():
            return
        merged = merge_decisions(spark, fresh, f"{layout.base}/decisions")
        judged = merged.select(
            F.concat(F.lit(zone.root), "key").alias("path"), "folder", "dt", "ok", "message", "n_rows",
            F.col("event_time").alias("modification_time"), "version",
        )
        folders = validation.folder_verdicts(judged.join(fresh.select("folder").distinct(), "folder", "left_semi"))
        flows.record_status(spark, folders, layout.status)

        # Dates, at most one per day of the calendar, as literals that prune contents and partitions.
        within = F.col("dt").between(F.lit(start), F.lit(end))
        touched = [r["dt"] for r in fresh.where(within).select("dt").distinct().collect()]
        if not touched:
            return
        today = judged.where(F.col("dt").isin(touched))
        ready = validation.folder_verdicts(today).where("ready").select(F.col("partition_prefix").alias("folder"))
        chosen = today.join(ready, "folder", "left_semi").select("path", F.col("version").alias("modification_time"), "dt")
        keys = curation.bounded_broadcast(chosen, curation.BROADCAST_KEY_ROWS)
        contents = curation.between_dates(landed, min(touched), max(touched), zone).select("path", "modification_time", "content")
        rows = curation.rows_from_drops(contents.join(keys, ["path", "modification_time"])).select(*FACT_COLUMNS)
        rows = rows.checkpoint(eager=True)
        filled = {r["dt"] for r in rows.select("dt").distinct().collect()}
        sinks.write_fact_replace(rows, layout.fact)
        sinks.empty_days(spark, layout.fact, [day for day in touched if day not in filled])

    return handle


def stream_loads(
    spark: SparkSession, notifications: DataFrame, landed: DataFrame, verdict_log: str, layout: flows.RunLayout,
    checkpoint: str, start: _dt.date, end: _dt.date, zone: paths.LandingZone = paths.LANDING,
) -> StreamingQuery:
    """Keep the fact at ``layout.fact`` equal to the drops that ``notifications`` announce.

    A folder is loaded while its date is real and in [start, end] and every drop that was
    announced for it passes. A drop is judged and read in the version that was current at its
    latest message. ``verdict_log`` is the sink of ``drops.stream_validate`` over the same
    ``landed`` objects; bring it up to date first. The current status of each announced
    folder is kept at ``layout.status``.
    """
    handle = _load_batch(spark, landed, verdict_log, layout, start, end, zone)
    return (
        notifications.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
