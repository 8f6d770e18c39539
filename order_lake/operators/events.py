"""Storage notifications: de-duplication, hourly counts, lateness, reconciliation
and validation of the drops they announce.

A message holds ``Records``; each record names an event, a bucket and an
object key. Repeated deliveries share ``event_id`` and content and differ
only in ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_lake.functions import paths
from order_lake.functions.dates import seconds_between, utc_hour
from order_lake.operators import validation


def is_created(record: Column) -> Column:
    return F.coalesce(record["eventName"].startswith("ObjectCreated"), F.lit(False))


def record_count(records: Column) -> Column:
    """Elements of ``Records``, NULL elements included."""
    return F.coalesce(F.size(records), F.lit(0)).cast("int")


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event_id: its earliest delivery."""
    first = F.min_by(F.struct("event_time", "Records"), "received_at")
    return events.groupBy("event_id").agg(
        first.alias("_m"), F.min("received_at").alias("received_at")
    ).select("event_id", "_m.event_time", "received_at", "_m.Records")


def dedupe_arrival_events(events: DataFrame) -> DataFrame:
    """Distinct messages, each as first delivered, with its record count."""
    return first_deliveries(events.select("event_id", "event_time", "received_at", "Records")).select(
        "event_id", "event_time", "received_at", record_count(F.col("Records")).alias("records")
    )


def message_counts(messages: DataFrame) -> DataFrame:
    """Per message: its hour of event time, records and announced creations."""
    created = F.size(
        F.filter("Records", lambda r: is_created(r) & r["s3"]["object"]["key"].isNotNull())
    )
    return messages.select(
        "event_id",
        "event_time",
        utc_hour(F.col("event_time")).alias("window_start"),
        record_count(F.col("Records")).alias("records"),
        F.coalesce(created, F.lit(0)).cast("int").alias("created"),
    )


def arrival_counts_hourly(events: DataFrame) -> DataFrame:
    """Distinct messages, their records and announced creations per event hour."""
    per_message = message_counts(first_deliveries(events))
    return (
        per_message.groupBy("window_start")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum("records").cast("long").alias("records"),
            F.sum("created").cast("long").alias("created"),
        )
        .orderBy("window_start")
    )


def late_notifications(events: DataFrame, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Deliveries received more than ``max_delay_seconds`` after the write they announce."""
    delay = seconds_between(F.col("received_at"), F.col("event_time"))
    return (
        events.select("event_id", "event_time", "received_at", delay.alias("delay_seconds"))
        .where(F.col("delay_seconds") > max_delay_seconds)
    )


def announced_objects(events: DataFrame) -> DataFrame:
    """Creation records with a bucket and key: (path, event_time), one per record."""
    recs = events.select("event_time", F.explode("Records").alias("r"))
    bucket = F.col("r.s3.bucket.name")
    key = F.col("r.s3.object.key")
    return recs.where(is_created(F.col("r")) & bucket.isNotNull() & key.isNotNull()).select(
        F.concat(F.lit("s3://"), bucket, F.lit("/"), key).alias("path"), "event_time"
    )


def missed_notifications(landed: DataFrame, events: DataFrame) -> DataFrame:
    """Object versions that no creation notification announced.

    A version written at ``m`` is announced by a record for its path whose
    message time is at or after ``m``; the latest announcement per path
    decides, which turns the inequality into an equi-join on the path.
    """
    latest = announced_objects(events).groupBy("path").agg(F.max("event_time").alias("_last"))
    versions = landed.select("path", "modification_time", "length")
    return (
        versions.join(latest, "path", "left")
        .where(F.col("_last").isNull() | (F.col("_last") < F.col("modification_time")))
        .select("path", "modification_time", "length")
    )


def drop_notifications(events: DataFrame, zone: paths.LandingZone = paths.LANDING) -> DataFrame:
    """(event_id, key, event_time) of creation records for drops in the zone's
    bucket, one per message and key however often either was delivered or repeated."""
    recs = events.select("event_id", "event_time", F.explode("Records").alias("r"))
    key = F.col("r.s3.object.key")
    kept = recs.where(
        is_created(F.col("r"))
        & F.coalesce(F.col("r.s3.bucket.name") == zone.bucket, F.lit(False))
        & paths.is_drop_key(key, zone)
    ).select("event_id", key.alias("key"), "event_time")
    return kept.groupBy("event_id", "key").agg(F.min("event_time").alias("event_time"))


def judge_notified(
    notices: DataFrame, versions: DataFrame, zone: paths.LandingZone = paths.LANDING
) -> DataFrame:
    """Verdict for each notified key: the version current at the message time.

    ``versions`` are judged drop versions (path, modification_time, ok,
    message, n_rows). The as-of match joins on the path, which few versions
    share, keeps versions written at or before the message and takes the
    latest; a key with no such version is a read error. ``modification_time`` tells the
    version.
    """
    keyed = notices.withColumn("path", F.concat(F.lit(zone.root), F.col("key")))
    candidates = keyed.join(
        versions.select("path", "modification_time", "ok", "message", "n_rows"), "path", "left"
    ).where(F.col("modification_time").isNull() | (F.col("modification_time") <= F.col("event_time")))
    pick = F.max_by(F.struct("ok", "message", "n_rows", "modification_time"), "modification_time")
    chosen = candidates.groupBy("event_id", "key").agg(pick.alias("_v"))
    all_keys = keyed.select("event_id", "key")
    with_verdict = all_keys.join(chosen, ["event_id", "key"], "left")
    found = F.col("_v").isNotNull()
    return with_verdict.select(
        "event_id",
        "key",
        paths.folder_date(paths.folder_of(F.col("key"))).alias("dt"),
        F.when(found, F.col("_v.ok")).otherwise(F.lit(False)).alias("ok"),
        F.when(found, F.col("_v.message")).otherwise(F.lit(validation.READ_ERROR)).alias("message"),
        F.when(found, F.col("_v.n_rows")).alias("n_rows"),
        F.col("_v.modification_time").alias("modification_time"),
    )


def handle_arrival_events(
    events: DataFrame, landed: DataFrame, zone: paths.LandingZone = paths.LANDING
) -> DataFrame:
    """Validate the drops named by creation notifications (batch form)."""
    judged = judge_notified(drop_notifications(events, zone), validation.judged_versions(landed, zone), zone)
    return judged.drop("modification_time")
