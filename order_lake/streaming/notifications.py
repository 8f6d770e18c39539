"""Streaming handling of storage notifications.

Each micro-batch is merged into a message table partitioned by the UTC day
or month (``unit``) of ``event_time`` (repeated deliveries share it): only
the partitions the batch touches are read, merged and rewritten, which bounds the de-duplication state
a batch works on. The merge keeps each message's earliest delivery and the
batch it was first seen in, so a replayed batch rebuilds the same partitions
and finds the same new messages. From the merged days the batch also rewrites
the hourly counts of those partitions, so late messages are counted however late
they arrive. For messages seen for the first time it looks up the drops they name
in the log of verdicts that ``drops.stream_validate`` keeps, one row per drop
version, and writes one verdict row per (message, key) and the current marker
of each folder. Contents are thus read once per version, not once per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from order_lake.functions import paths
from order_lake.functions.dates import utc_date
from order_lake.operators import events, validation
from order_lake.schema import ARRIVAL_SCHEMA
from order_lake.sources import sinks, storage, tables
from order_lake.streaming import drops

MESSAGE_SCHEMA = (
    "event_id string, event_time timestamp, received_at timestamp, Records "
    + ARRIVAL_SCHEMA["Records"].dataType.simpleString()
    + ", first_batch bigint, part date"
)

VERDICT_SCHEMA = "event_id string, key string, dt date, ok boolean, message string, n_rows bigint"
MARKER_SCHEMA = (
    "partition_prefix string, marker string, payload string, event_time timestamp, batch bigint, ok boolean, key string"
)
HOURLY_SCHEMA = "window_start timestamp, messages bigint, records bigint, created bigint"

# Partition unit of the message and hourly tables: a micro-batch rewrites the
# partitions it touches, so a finer unit keeps that work small at high volume.
UNITS = ("day", "month")


def events_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Notification deliveries as a stream from the Parquet table at ``path``."""
    return tables.stream_table(spark, path, ARRIVAL_SCHEMA, max_files_per_trigger)


def _part(ts, unit: str):
    day = utc_date(ts)
    return day if unit == "day" else F.trunc(day, "month")


def _write_parts(df: DataFrame, root: str) -> None:
    (
        df.repartition(sinks.writer_tasks(df), "part")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part")
        .parquet(root)
    )


def _merge_messages(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, unit: str) -> DataFrame:
    """Merge a batch into the message table; returns the merged rows of the touched partitions."""
    fresh = events.first_deliveries(batch).withColumn("first_batch", F.lit(batch_id).cast("long"))
    fresh = fresh.withColumn("part", _part(F.col("event_time"), unit)).checkpoint(eager=True)
    # A batch touches few days; as literals they prune the message table's partitions.
    parts = [r["part"] for r in fresh.select("part").distinct().collect()]
    if storage.exists(spark, root):
        existing = spark.read.schema(MESSAGE_SCHEMA).parquet(root).where(F.col("part").isin(parts))
        combined = existing.unionByName(fresh)
    else:
        combined = fresh
    earliest = F.min_by(F.struct("event_time", "Records"), "received_at")
    merged = (
        combined.groupBy("event_id", "part")
        .agg(
            earliest.alias("_m"),
            F.min("received_at").alias("received_at"),
            F.min("first_batch").alias("first_batch"),
        )
        .select("event_id", "_m.event_time", "received_at", "_m.Records", "first_batch", "part")
        .checkpoint(eager=True)
    )
    _write_parts(merged, root)
    return merged


def _notification_batch(
    spark: SparkSession,
    verdict_log: str | None,
    sink: str,
    zone: paths.LandingZone,
    unit: str,
    hourly_counts: bool,
):
    def handle(batch: DataFrame, batch_id: int) -> None:
        merged = _merge_messages(spark, batch, batch_id, f"{sink}/messages", unit)
        if hourly_counts:
            _write_hourly(merged, sink, unit)
        if verdict_log is not None:
            _judge_new_messages(merged, batch_id, drops.read_verdicts(spark, verdict_log), sink, zone)

    return handle


def _write_hourly(merged: DataFrame, sink: str, unit: str) -> None:
    """Rewrite the hourly counts of the partitions a batch touched."""
    hourly = (
        events.message_counts(merged)
        .groupBy("window_start")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum("records").cast("long").alias("records"),
            F.sum("created").cast("long").alias("created"),
        )
        .withColumn("part", _part(F.col("window_start"), unit))
    )
    _write_parts(hourly, f"{sink}/hourly")


def _judge_new_messages(
    merged: DataFrame, batch_id: int, versions: DataFrame, sink: str, zone: paths.LandingZone
) -> None:
    """Report on the drops named by messages first seen in this batch, from their judged ``versions``."""
    new = merged.where(F.col("first_batch") == batch_id)
    notices = events.drop_notifications(new, zone)
    verdicts = events.judge_notified(notices, versions, zone).drop("modification_time").checkpoint(eager=True)
    verdicts.write.mode("overwrite").parquet(f"{sink}/verdicts/batch={batch_id}")
    folder = paths.folder_of(F.col("key"))
    name, payload = validation.marker_columns(F.col("ok"), F.col("message"), folder)
    markers = verdicts.join(notices, ["event_id", "key"]).select(
        folder.alias("partition_prefix"),
        name.alias("marker"),
        payload.alias("payload"),
        "event_time",
        F.lit(batch_id).cast("long").alias("batch"),
        "ok",
        "key",
    )
    markers.write.mode("overwrite").parquet(f"{sink}/markers/batch={batch_id}")


def stream_notifications(
    spark: SparkSession,
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    verdict_log: str | None = None,
    zone: paths.LandingZone = paths.LANDING,
    unit: str = "day",
    hourly_counts: bool = True,
) -> StreamingQuery:
    """Run the notification pipeline over ``stream``: it always keeps the
    de-duplicated message table; ``hourly_counts`` also keeps the hourly
    counts, and with ``verdict_log``, the sink of ``drops.stream_validate``, it also
    reports on the announced drops. Bring that log up to date first: a drop without
    a verdict counts as unreadable. ``unit`` ('day' or 'month') partitions the
    message and hourly tables."""
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")
    return (
        stream.writeStream.foreachBatch(_notification_batch(spark, verdict_log, sink, zone, unit, hourly_counts))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_messages(spark: SparkSession, sink: str) -> DataFrame:
    """Distinct messages, each as first delivered, with its record count."""
    return tables.read_sink(spark, f"{sink}/messages", MESSAGE_SCHEMA).select(
        "event_id", "event_time", "received_at", events.record_count(F.col("Records")).alias("records")
    )


def read_hourly(spark: SparkSession, sink: str) -> DataFrame:
    return (
        tables.read_sink(spark, f"{sink}/hourly", HOURLY_SCHEMA)
        .orderBy("window_start")
    )


def read_verdicts(spark: SparkSession, sink: str) -> DataFrame:
    return tables.read_sink(spark, f"{sink}/verdicts", VERDICT_SCHEMA)


def read_markers(spark: SparkSession, sink: str) -> DataFrame:
    """Current marker per folder: the one from the latest message that judged it.

    If that message names several drops of the folder, a failure counts before a
    pass, and then the smallest key.
    """
    m = tables.read_sink(spark, f"{sink}/markers", MARKER_SCHEMA)
    latest = F.min_by(
        F.struct("marker", "payload"), F.struct(-F.unix_micros("event_time"), -F.col("batch"), "ok", "key")
    )
    return m.groupBy("partition_prefix").agg(latest.alias("_m")).select("partition_prefix", "_m.*")
