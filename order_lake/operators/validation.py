"""Drop validation: one verdict per landed drop version and per raw folder.

Verdict rules, first match wins:

1. The object could not be read: ``(false, 'Read error')``.
2. Not strict UTF-8: ``(false, 'Decode error: expected UTF-8 CSV')``.
3. Fewer than two CSV records: ``(false, 'No data rows found')``.
4. The header, trimmed and lower-cased, lacks a required name:
   ``(false, "Missing columns: ['order id', 'sales']")`` with names sorted.
5. Otherwise ``(true, 'Validated <records - 1> rows')``.

Verdicts are computed per object version with column expressions, so a bad
file never stops the others and the bytes never leave the task that read
them; later steps only move the small verdict columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_lake.functions import csvtext, paths
from order_lake.schema import REQUIRED_COLUMNS

DECODE_ERROR = "Decode error: expected UTF-8 CSV"
NO_ROWS = "No data rows found"
READ_ERROR = "Read error"


def drop_versions(landed: DataFrame, zone: paths.LandingZone = paths.LANDING) -> DataFrame:
    """Landed versions whose key follows the drop naming rule, with key,
    folder, folder date ``dt`` and feed. Other objects are left out."""
    key = paths.key_of(F.col("path"), zone)
    return (
        landed.withColumn("key", key)
        .where(paths.is_drop_key(F.col("key"), zone))
        .withColumn("folder", paths.folder_of(F.col("key")))
        .withColumn("dt", paths.folder_date(F.col("folder")))
        .withColumn("feed", paths.feed_of(F.col("key")))
    )


def missing_names_text(missing: Column) -> Column:
    """Python-style list text of names, like ``['order id', 'sales']``."""
    quoted = F.transform(missing, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def header_names(first_record: Column) -> Column:
    """Normalised column names of a header record."""
    return csvtext.normalize_header(csvtext.split_fields(first_record))


def with_verdict(df: DataFrame, utf8: Column, records: Column, missing: Column) -> DataFrame:
    """Add ``ok``, ``message`` and ``n_rows`` from what is known of each file.

    ``utf8`` is NULL for a file that could not be read, ``records`` counts the header too,
    and ``missing`` lists the required names that the header lacks.
    """
    facts = df.withColumns({"_utf8": utf8, "_n": records, "_missing": F.array_sort(missing)})
    n, absent = F.col("_n"), F.col("_missing")
    message = (
        F.when(F.col("_utf8").isNull(), F.lit(READ_ERROR))
        .when(~F.col("_utf8"), F.lit(DECODE_ERROR))
        .when(n < 2, F.lit(NO_ROWS))
        .when(F.size(absent) > 0, F.concat(F.lit("Missing columns: "), missing_names_text(absent)))
    )
    return (
        facts.withColumn("_failure", message)
        .withColumn("ok", F.col("_failure").isNull())
        .withColumn("message", F.coalesce("_failure", F.format_string("Validated %d rows", n - 1)))
        .withColumn("n_rows", F.when(F.col("ok"), (n - 1).cast("long")))
        .drop("_utf8", "_n", "_missing", "_failure")
    )


def judge(df: DataFrame, content: str = "content", required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Add ``ok``, ``message`` and ``n_rows`` to rows holding object bytes.

    Records are counted and the header is read, but no other record is taken apart.
    """
    utf8 = csvtext.is_utf8(F.col(content))
    text = F.when(utf8, csvtext.decode_text(F.col(content)))
    names = header_names(csvtext.first_record(F.col("_text")))
    missing = F.array_except(F.array(*[F.lit(r) for r in required]), names)
    return with_verdict(df.withColumn("_text", text), utf8, csvtext.count_records(F.col("_text")), missing).drop("_text")


def judged_versions(landed: DataFrame, zone: paths.LandingZone = paths.LANDING) -> DataFrame:
    """Every drop version with its verdict; the bytes are dropped."""
    return judge(drop_versions(landed, zone)).drop("content")


def latest_per_path(versions: DataFrame) -> DataFrame:
    """The version with the greatest modification time of each path, plus
    ``versions`` (how many the path has). A partial-aggregated ``max_by``."""
    cols = [c for c in versions.columns if c != "path"]
    return versions.groupBy("path").agg(
        F.max_by(F.struct(*cols), "modification_time").alias("_v"),
        F.count(F.lit(1)).cast("int").alias("versions"),
    ).select("path", "_v.*", "versions")


def latest_drops(landed: DataFrame, zone: paths.LandingZone = paths.LANDING) -> DataFrame:
    """Current version of each drop path, judged."""
    return latest_per_path(judged_versions(landed, zone))


def validate_drop_files(landed: DataFrame, zone: paths.LandingZone = paths.LANDING) -> DataFrame:
    """One verdict per drop (current version of each drop path)."""
    return latest_drops(landed, zone).select("path", "dt", "ok", "message", "n_rows")


def folder_verdicts(drops: DataFrame) -> DataFrame:
    """One verdict per raw folder over its current drops.

    ok when every drop passes; the message is the failing drop's with the
    smallest path, else 'Validated N rows' summed over the drops; checked_at
    is the latest modification time of the folder's drops.
    """
    first_failure = F.min(F.when(~F.col("ok"), F.struct("path", "message")))
    agg = drops.groupBy(F.col("folder").alias("partition_prefix"), "dt").agg(
        F.count(F.lit(1)).cast("int").alias("n_drops"),
        F.count(F.when(F.col("ok"), F.lit(1))).cast("int").alias("n_passed"),
        first_failure.alias("_fail"),
        F.sum("n_rows").alias("_rows"),
        F.max("modification_time").alias("checked_at"),
    )
    ok = F.col("_fail").isNull()
    return agg.select(
        "partition_prefix",
        "dt",
        "n_drops",
        "n_passed",
        ok.alias("ok"),
        F.when(ok, F.format_string("Validated %d rows", F.col("_rows"))).otherwise(F.col("_fail.message")).alias(
            "message"
        ),
        "checked_at",
        (ok & F.col("dt").isNotNull()).alias("ready"),
    )


def gate_ready_partitions(landed: DataFrame, zone: paths.LandingZone = paths.LANDING) -> DataFrame:
    """Per raw folder: its drops, how many pass, and whether it may be curated."""
    return folder_verdicts(latest_drops(landed, zone)).select(
        "partition_prefix", "dt", "n_drops", "n_passed", "ready"
    )


def marker_columns(ok: Column, message: Column, prefix: Column) -> tuple[Column, Column]:
    """Marker object name and its compact JSON payload for a folder verdict."""
    name = F.concat(prefix, F.when(ok, F.lit("/_ok.json")).otherwise(F.lit("/_fail.json")))
    payload = F.to_json(F.struct(ok.alias("ok"), message.alias("message")))
    return name, payload


def validation_markers(landed: DataFrame, zone: paths.LandingZone = paths.LANDING) -> DataFrame:
    """The marker each raw folder carries: its name and JSON payload."""
    v = folder_verdicts(latest_drops(landed, zone))
    marker, payload = marker_columns(F.col("ok"), F.col("message"), F.col("partition_prefix"))
    return v.select("partition_prefix", marker.alias("marker"), payload.alias("payload"))


def current_status(history: DataFrame) -> DataFrame:
    """Latest recorded status per folder; ties on checked_at prefer ok = false.
    ``dt`` is the date the prefix names."""
    latest = F.max_by(
        F.struct("ok", "message", "checked_at"),
        F.struct(F.col("checked_at"), (~F.col("ok")).alias("failed")),
    )
    return history.groupBy("partition_prefix").agg(latest.alias("_s")).select(
        "partition_prefix",
        paths.folder_date(F.col("partition_prefix")).alias("dt"),
        "_s.ok",
        "_s.message",
        "_s.checked_at",
    )


def upsert_partition_status(
    history: DataFrame, landed: DataFrame, zone: paths.LandingZone = paths.LANDING
) -> DataFrame:
    """Today's folder verdicts merged into the status history: one current row per folder.

    New verdicts replace the folder's history; other folders keep their
    latest recorded status. The folder sets are joined on the prefix.
    """
    fresh = folder_verdicts(latest_drops(landed, zone)).select(
        "partition_prefix", "dt", "ok", "message", "checked_at"
    )
    kept = current_status(history).join(fresh.select("partition_prefix"), "partition_prefix", "left_anti")
    return fresh.unionByName(kept.select(*fresh.columns))


def status_drift(history: DataFrame, landed: DataFrame, zone: paths.LandingZone = paths.LANDING) -> DataFrame:
    """Folders whose recorded status disagrees with the verdict their drops get now."""
    recorded = current_status(history).select(
        "partition_prefix", F.col("ok").alias("status_ok"), F.col("message").alias("status_message")
    )
    now = folder_verdicts(latest_drops(landed, zone)).select(
        "partition_prefix", F.col("ok").alias("current_ok"), F.col("message").alias("current_message")
    )
    return recorded.join(now, "partition_prefix").where(
        ~F.col("status_ok").eqNullSafe(F.col("current_ok"))
        | ~F.col("status_message").eqNullSafe(F.col("current_message"))
    )


def corrected_reuploads(landed: DataFrame, zone: paths.LandingZone = paths.LANDING) -> DataFrame:
    """Drop paths uploaded more than once: first and latest verdicts."""
    v = judged_versions(landed, zone)
    verdict = F.struct("ok", "message")
    return (
        v.groupBy("path")
        .agg(
            F.count(F.lit(1)).cast("int").alias("versions"),
            F.min_by(verdict, "modification_time").alias("_first"),
            F.max_by(verdict, "modification_time").alias("_latest"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "path",
            "versions",
            F.col("_first.ok").alias("first_ok"),
            F.col("_first.message").alias("first_message"),
            F.col("_latest.ok").alias("latest_ok"),
            F.col("_latest.message").alias("latest_message"),
        )
    )


def status_history_compaction(history: DataFrame) -> DataFrame:
    """The status history collapsed to one row per folder: its current verdict
    (latest check, ties prefer ok = false), how many checks it had, and its
    first and last check time."""
    latest = F.max_by(
        F.struct("ok", "message"), F.struct(F.col("checked_at"), (~F.col("ok")).alias("failed"))
    )
    return history.groupBy("partition_prefix").agg(
        latest.alias("_s"),
        F.count(F.lit(1)).alias("checks"),
        F.min("checked_at").alias("first_checked_at"),
        F.max("checked_at").alias("last_checked_at"),
    ).select("partition_prefix", "_s.ok", "_s.message", "checks", "first_checked_at", "last_checked_at")
