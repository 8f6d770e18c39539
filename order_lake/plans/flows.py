"""Multi-stage flows: slice, validate, curate, load and check.

Each stage is one Spark pass over all the days it covers, so a backfill of
four years is one slicing write, one validation pass, one curation write and
one load rather than 1,461 separate daily runs. Running a single day is the same flow over a
one-day range.

Every flow writes into a run folder it is given (see
``order_lake.sources.storage.new_run_dir``) and reports what it read back.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_lake.functions import paths
from order_lake.functions.dates import format_iso, parse_date
from order_lake.operators import curation, file_checks, loading, validation
from order_lake.operators import extract as extract_reports
from order_lake.schema import EXTRACT_COLUMNS, FACT_COLUMNS, FACT_SCHEMA
from order_lake.sources import sinks, storage, tables


STATUS_TABLE_SCHEMA = (
    "partition_prefix string, dt date, ok boolean, message string, checked_at timestamp, month date"
)


class EmptyLoadError(RuntimeError):
    """A day was loaded but the fact holds no rows for it."""


@dataclass(frozen=True)
class RunLayout:
    """Folders of one run: raw drops, status table, curated stage and fact."""

    base: str
    #: An existing fact table to load into, instead of one below ``base``.
    standing_fact: str | None = None

    @property
    def landing(self) -> str:
        return f"{self.base}/landing"

    @property
    def raw(self) -> str:
        """Drops cut from the master extract."""
        return f"{self.landing}/raw/feed={paths.MASTER_FEED}"

    @property
    def status(self) -> str:
        return f"{self.base}/status"

    @property
    def markers(self) -> str:
        return f"{self.base}/markers"

    @property
    def quarantine(self) -> str:
        return f"{self.base}/quarantine"

    @property
    def curated(self) -> str:
        return f"{self.base}/curated/fact_order_line"

    @property
    def fact(self) -> str:
        return self.standing_fact or f"{self.base}/warehouse/fact_order_line"


# Slicing ----------------------------------------------------------------------

def day_rows(extract: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Extract lines of run dates in [start, end], as their drop carries them.

    The line's day is its readable order date. Readable dates are rewritten
    ``yyyy-MM-dd``; an unreadable ship date becomes empty; every other value
    is kept exactly.
    """
    day = parse_date(F.col("order_date"))
    ship = parse_date(F.col("ship_date"))
    cols = []
    for c in EXTRACT_COLUMNS:
        if c == "order_date":
            cols.append(format_iso(day).alias(c))
        elif c == "ship_date":
            cols.append(F.coalesce(format_iso(ship), F.lit("")).alias(c))
        else:
            cols.append(F.col(c))
    return (
        extract.withColumn("_day", day)
        .where(F.col("_day").between(F.lit(start), F.lit(end)))
        .select(*cols, F.col("_day").alias("dt"))
    )


def slice_master_to_drops(
    spark: SparkSession,
    extract: DataFrame,
    raw_root: str,
    start: _dt.date,
    end: _dt.date,
    quarantine_root: str | None = None,
) -> DataFrame:
    """Write one CSV drop per run date with lines and report (dt, key, rows_written).

    Days without lines write nothing and are skipped. Lines whose order date
    is missing or unreadable belong to no day; with ``quarantine_root`` they
    are written there as Parquet (row_id, order_id, order_date, reason).
    """
    if quarantine_root is not None:
        quarantined = extract_reports.quarantine_bad_order_dates(extract)
        quarantined.write.mode("overwrite").parquet(quarantine_root)
    rows = day_rows(extract, start, end).checkpoint(eager=True)
    sinks.write_daily_drops(rows, raw_root)
    sinks.name_daily_drops(spark, raw_root)
    return sinks.drop_keys(rows)


# Validation and status --------------------------------------------------------

def record_status(spark: SparkSession, verdicts: DataFrame, status_root: str) -> DataFrame:
    """Merge folder verdicts into the status table kept at ``status_root``.

    The table holds one current row per folder and is partitioned by the
    month of the date the folder's prefix names (``month``, NULL for folders
    without a real date). Only the months holding judged folders are read,
    merged and rewritten, in place; rerunning with the same verdicts leaves
    the same table.
    """
    fresh = verdicts.select(
        "partition_prefix",
        paths.folder_date(F.col("partition_prefix")).alias("dt"),
        "ok",
        "message",
        "checked_at",
    ).withColumn("month", F.trunc("dt", "month"))
    if storage.exists(spark, status_root):
        history = spark.read.schema(STATUS_TABLE_SCHEMA).parquet(status_root)
    else:
        history = spark.createDataFrame([], STATUS_TABLE_SCHEMA)
    months = fresh.select("month").distinct()
    kept = (
        history.join(months, history["month"].eqNullSafe(months["month"]), "left_semi")
        .join(fresh.select("partition_prefix"), "partition_prefix", "left_anti")
    )
    merged = fresh.unionByName(kept.select(*fresh.columns)).checkpoint(eager=True)
    (
        merged.repartition(sinks.writer_tasks(merged), "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(status_root)
    )
    return spark.read.schema(STATUS_TABLE_SCHEMA).parquet(status_root).drop("month")


def judge_slices(spark: SparkSession, slices: DataFrame, raw_root: str) -> DataFrame:
    """Judged drops of the slicer, from the files as they lie below ``raw_root``.

    ``slices`` are the days and keys it wrote. A file of which nothing is left fails like any other empty drop.
    """
    name = paths.file_name_of(F.col("key"))
    found = file_checks.judge_files(spark, raw_root).withColumn("name", paths.file_name_of(F.col("path")))
    empty = F.col("path").isNull()
    return slices.join(found, name == F.col("name"), "left").select(
        F.coalesce("path", "key").alias("path"),
        paths.folder_of(F.col("key")).alias("folder"),
        "dt",
        F.coalesce("modification_time", F.current_timestamp()).alias("modification_time"),
        (~empty & F.col("ok")).alias("ok"),
        F.when(empty, F.lit(validation.NO_ROWS)).otherwise(F.col("message")).alias("message"),
        "n_rows",
    )


def folders_of_days(root: str, days: DataFrame) -> list[str]:
    """The ``dt=`` folders of ``days`` below ``root``; one per day, so bounded by the calendar."""
    return [f"{root}/dt={r['dt']:%Y-%m-%d}" for r in days.select("dt").distinct().orderBy("dt").collect()]


# Curation and load ------------------------------------------------------------

def curate(
    spark: SparkSession,
    landed: DataFrame,
    curated_root: str,
    start: _dt.date,
    end: _dt.date,
    zone: paths.LandingZone = paths.LANDING,
    files_per_day: int = 1,
    drops: DataFrame | None = None,
) -> DataFrame:
    """Curate ready drops with dates in [start, end] into ``curated_root``
    (one Parquet folder per day, only those days replaced) and read them back.
    ``drops`` may pass the judged current drops when they are already known."""
    rows = curation.curated_rows(landed, start, end, zone, drops)
    sinks.write_curated(rows, curated_root, files_per_day)
    return curated_days(spark, curated_root, start, end)


def curate_slices(spark: SparkSession, layout: RunLayout, days: DataFrame) -> DataFrame:
    """Curate the slicer's drops of the ready ``days``; only their files are read."""
    ready = folders_of_days(layout.raw, days)
    if not ready:
        return spark.createDataFrame([], FACT_SCHEMA)
    lines = tables.read_master_csv(spark, ready, base=layout.raw)
    sinks.write_curated(curation.rows_from_lines(lines), layout.curated)
    curated = sinks.read_day_partitions(spark, layout.curated)
    return curated.join(F.broadcast(days), "dt", "left_semi").select(*FACT_COLUMNS)


def curated_days(spark: SparkSession, curated_root: str, start: _dt.date, end: _dt.date) -> DataFrame:
    """Curated rows of [start, end]; other days in the stage are not read, so a load leaves them alone."""
    return sinks.read_day_partitions(spark, curated_root).where(F.col("dt").between(F.lit(start), F.lit(end)))


def seed_fact(spark: SparkSession, fact: DataFrame, fact_root: str) -> None:
    """Lay an existing fact out as a ``dt``-partitioned table at ``fact_root``."""
    sinks.write_fact_replace(fact.select(*FACT_COLUMNS), fact_root)


def load_replace(spark: SparkSession, curated: DataFrame, fact_root: str) -> DataFrame:
    """Replace the fact's days held by ``curated``; other days stay untouched."""
    sinks.ensure_fact_table(spark, fact_root)
    sinks.write_fact_replace(loading.align_by_name(curated), fact_root)
    return sinks.read_day_partitions(spark, fact_root)


def load_into(spark: SparkSession, curated: DataFrame, fact: DataFrame | None, layout: RunLayout) -> DataFrame:
    """Replace-load ``curated`` into the table at ``layout.fact``; returns the whole fact.

    Days that are not loaded are never written: they stay in that table, or in
    ``fact`` where it is given.
    """
    written = load_replace(spark, curated, layout.fact)
    return written if fact is None else loading.replace_days(fact, written)


def load_append(spark: SparkSession, curated: DataFrame, fact_root: str) -> DataFrame:
    """Append ``curated`` to the fact; a conversion error aborts before writing."""
    sinks.ensure_fact_table(spark, fact_root)
    sinks.write_fact_append(loading.align_by_name(curated), fact_root)
    return sinks.read_day_partitions(spark, fact_root)


def ready_days(verdicts: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Dates in [start, end] that have a ready folder: the days a load replaces."""
    return (
        verdicts.where(F.col("ready") & F.col("dt").between(F.lit(start), F.lit(end)))
        .select("dt")
        .distinct()
    )


def check_loaded(fact: DataFrame, loaded_days: DataFrame) -> DataFrame:
    """(dt, rows_loaded) for the loaded days; raises once, naming every day without rows.

    It runs after the load, so an empty day does not keep the others from loading.
    """
    counts = loaded_days.join(
        fact.groupBy("dt").agg(F.count(F.lit(1)).alias("rows_loaded")), "dt", "left"
    ).select("dt", F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"))
    empty = sorted(str(r["dt"]) for r in counts.where(F.col("rows_loaded") == 0).select("dt").collect())
    if empty:
        raise EmptyLoadError(f"no rows to load for ready days: {', '.join(empty)}; all other days are loaded")
    return counts


# Whole flows ------------------------------------------------------------------

def backfill_range(
    spark: SparkSession,
    landed: DataFrame,
    fact: DataFrame | None,
    layout: RunLayout,
    start: _dt.date,
    end: _dt.date,
    zone: paths.LandingZone = paths.LANDING,
) -> DataFrame:
    """Validate all drops, record statuses, curate and replace-load the ready
    days of [start, end] in one pass each; report per run date.

    status is 'loaded' when a ready folder carries the date, 'rejected' when
    drops carry it but none is ready, else 'skipped'. rows_loaded counts the
    fact's rows for the date afterwards (earlier rows stay on days not loaded).
    Only the loaded days are written, to the table at ``layout.fact``; with
    ``fact`` the other days are taken from there, else that table is the fact.
    """
    drops = validation.latest_drops(landed, zone).checkpoint(eager=True)
    verdicts = validation.folder_verdicts(drops).checkpoint(eager=True)
    record_status(spark, verdicts, layout.status)
    curated = curate(spark, landed, layout.curated, start, end, zone, drops=drops)
    loaded_days = ready_days(verdicts, start, end)
    after = load_into(spark, curated, fact, layout)
    check_loaded(curated, loaded_days)
    per_day = verdicts.where(F.col("dt").isNotNull()).groupBy("dt").agg(F.max("ready").alias("ready"))
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("dt"))
    counts = after.groupBy("dt").agg(F.count(F.lit(1)).alias("rows_loaded"))
    status = (
        F.when(F.col("ready"), "loaded").when(F.col("ready").isNotNull(), "rejected").otherwise("skipped")
    )
    return (
        calendar.join(per_day, "dt", "left")
        .join(counts, "dt", "left")
        .select("dt", status.alias("status"), F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"))
        .orderBy("dt")
    )


def master_to_fact(
    spark: SparkSession,
    extract: DataFrame,
    layout: RunLayout,
    start: _dt.date,
    end: _dt.date,
    fact: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Slice the extract into drops, validate them, record statuses, curate the
    ready days and replace-load them.

    Only loaded days are written, to the table at ``layout.fact``; ``fact`` may
    hold the other days. Without a line in the range nothing is written at all.
    Returns (per-day report, fact after the load).
    """
    if day_rows(extract, start, end).isEmpty():
        report = spark.createDataFrame([], "dt date, status string, rows_loaded bigint")
        return report, fact if fact is not None else tables.read_sink(spark, layout.fact, FACT_SCHEMA)
    slices = slice_master_to_drops(spark, extract, layout.raw, start, end, layout.quarantine).checkpoint(
        eager=True
    )
    verdicts = validation.folder_verdicts(judge_slices(spark, slices, layout.raw)).checkpoint(eager=True)
    record_status(spark, verdicts, layout.status)
    loaded_days = ready_days(verdicts, start, end)
    curated = curate_slices(spark, layout, loaded_days)
    after = load_into(spark, curated, fact, layout)
    check_loaded(curated, loaded_days)
    counts = after.groupBy("dt").agg(F.count(F.lit(1)).alias("rows_loaded"))
    report = (
        slices.select("dt")
        .join(verdicts.select("dt", "ready"), "dt", "left")
        .join(counts, "dt", "left")
        .select(
            "dt",
            F.when(F.col("ready"), "loaded").otherwise("rejected").alias("status"),
            F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
        )
    )
    return report, after


def run_daily_load(
    spark: SparkSession, extract: DataFrame, fact: DataFrame | None, layout: RunLayout, day: _dt.date
) -> DataFrame:
    """The scheduled run for one date: slice, validate, gate, curate,
    replace-load and check. One row: dt, status, rows_loaded.

    A date without lines writes nothing and reports 'skipped'; a rerun
    replaces the same day with the same rows.
    """
    report, after = master_to_fact(spark, extract, layout, day, day, fact=fact)
    first = report.first()
    status = first["status"] if first is not None else "skipped"
    rows = after.where(F.col("dt") == F.lit(day)).count()
    return spark.createDataFrame([(day, status, rows)], "dt date, status string, rows_loaded bigint")
