"""Landing-zone reports: object listings, naming faults, headers, lateness, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_lake.functions import csvtext, paths
from order_lake.functions.dates import utc_date
from order_lake.operators import validation


def latest_drop_versions(landed: DataFrame) -> DataFrame:
    """Current version of every path (drops, markers and misnamed files alike)
    with its length and how many versions the path has."""
    return landed.groupBy("path").agg(
        F.max("modification_time").alias("modification_time"),
        F.max_by("length", "modification_time").alias("length"),
        F.count(F.lit(1)).cast("int").alias("versions"),
    )


def misnamed_objects(landed: DataFrame, zone: paths.LandingZone = paths.LANDING) -> DataFrame:
    """Distinct paths whose key breaks the drop naming rule, with the reason.

    Reasons, first match wins: 'marker' (file name starts with '_'), 'prefix'
    (key not under 'raw/'), 'folder' (no ``dt=YYYY-MM-DD`` segment), else
    'file_name'.
    """
    objects = landed.select("path").distinct()
    key = F.when(F.col("path").startswith(zone.root), paths.key_of(F.col("path"), zone)).otherwise(
        F.regexp_replace("path", r"^[a-zA-Z0-9]+://[^/]*/", "")
    )
    keyed = objects.withColumn("key", key).where(~paths.is_drop_key(F.col("key"), zone))
    segments = F.split(F.col("key"), "/")
    has_dt_folder = F.exists(segments, lambda s: s.rlike(paths.DT_SEGMENT))
    reason = (
        F.when(paths.file_name_of(F.col("key")).startswith("_"), "marker")
        .when(~F.col("key").startswith("raw/"), "prefix")
        .when(~has_dt_folder, "folder")
        .otherwise("file_name")
    )
    return keyed.select("path", paths.folder_of(F.col("key")).alias("folder"), reason.alias("reason"))


def header_variants(landed: DataFrame, zone: paths.LandingZone = paths.LANDING) -> DataFrame:
    """Current drops counted by the exact shape of their header record.

    The header is cut out where a version is read; contents are not shuffled.
    """
    text = F.when(csvtext.is_utf8(F.col("content")), csvtext.decode_text(F.col("content")))
    fields = csvtext.split_fields(csvtext.first_record(text))
    versions = validation.drop_versions(landed, zone)
    current = validation.latest_per_path(versions.select("path", "modification_time", "feed", fields.alias("fields")))
    shaped = current.where(F.col("fields").isNotNull()).select(
        "feed",
        F.array_join("fields", "|").alias("header"),
        F.array_join(csvtext.normalize_header(F.col("fields")), "|").alias("normalized"),
    )
    return shaped.groupBy("header").agg(
        F.count(F.lit(1)).alias("drops"),
        F.count_distinct("feed").alias("feeds"),
        F.first("normalized").alias("normalized"),
    )


def late_drops(landed: DataFrame, zone: paths.LandingZone = paths.LANDING, grace_days: int = 1) -> DataFrame:
    """Drop versions that landed more than ``grace_days`` after the day they carry."""
    v = validation.drop_versions(landed.select("path", "modification_time"), zone).where(
        F.col("dt").isNotNull()
    )
    late = F.datediff(utc_date(F.col("modification_time")), F.col("dt")).cast("int")
    return (
        v.withColumn("days_late", late)
        .where(F.col("days_late") > grace_days)
        .select("path", "modification_time", "feed", "dt", "days_late")
    )


def feed_coverage(landed: DataFrame, zone: paths.LandingZone = paths.LANDING) -> DataFrame:
    """Per feed: first and last day delivered, days delivered, days ready and
    days missing inside its span (folders with a real date only)."""
    folders = validation.folder_verdicts(validation.latest_drops(landed, zone)).where(F.col("dt").isNotNull())
    with_feed = folders.withColumn("feed", paths.feed_of(F.concat(F.col("partition_prefix"), F.lit("/"))))
    per_feed = with_feed.groupBy("feed").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count_distinct("dt").cast("int").alias("days_delivered"),
        F.count_distinct(F.when(F.col("ready"), F.col("dt"))).cast("int").alias("days_ready"),
    )
    return per_feed.select(
        "feed",
        "first_dt",
        "last_dt",
        "days_delivered",
        "days_ready",
        (F.datediff("last_dt", "first_dt") + 1 - F.col("days_delivered")).cast("int").alias("days_missing"),
    )


def feed_lateness_summary(landed: DataFrame, zone: paths.LandingZone = paths.LANDING) -> DataFrame:
    """Per feed and month of the drop date: drop versions landed, versions
    late by more than a day, and the approximate median delay in days.

    Every version of a drop path with a real folder date counts; the median is
    a bounded-memory ``percentile_approx`` per group.
    """
    v = validation.drop_versions(landed.select("path", "modification_time"), zone).where(F.col("dt").isNotNull())
    delay = F.datediff(utc_date(F.col("modification_time")), F.col("dt"))
    return (
        v.withColumn("delay_days", delay)
        .groupBy("feed", F.date_format("dt", "yyyy-MM").alias("ym"))
        .agg(
            F.count(F.lit(1)).alias("drops"),
            F.count(F.when(F.col("delay_days") > 1, F.lit(1))).alias("late_drops"),
            F.percentile_approx("delay_days", 0.5, 10_000).cast("int").alias("median_delay_days"),
        )
    )
