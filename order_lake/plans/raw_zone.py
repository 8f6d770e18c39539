"""The raw zone as files that other tools can read: drops with their folder's marker beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_lake.functions import paths
from order_lake.operators import curation, validation
from order_lake.sources import named_files


class StaleMarkerError(RuntimeError):
    """A folder already has a marker of the other verdict."""


def marker_files(markers: DataFrame) -> DataFrame:
    """Files (``key``, ``content``) for folder markers (``marker``, ``payload``)."""
    return markers.select(F.col("marker").alias("key"), F.encode("payload", "UTF-8").alias("content"))


def restore_raw_zone(landed: DataFrame, root: str, zone: paths.LandingZone = paths.LANDING) -> DataFrame:
    """Write the current version of every drop below ``root``, then one marker per folder.

    Whoever waits for a marker finds all drops of the folder complete. Drops are written whether
    they pass or not; other objects are left out. Nothing is ever deleted: where an earlier
    restore left a marker of the other verdict, this raises before writing, and a new
    ``root`` is the way out. Returns ``key``, ``bytes`` and ``sha256`` of the files that then lie there.
    """
    drops = validation.latest_drops(landed, zone).checkpoint(eager=True)
    verdicts = validation.folder_verdicts(drops)
    marker, payload = validation.marker_columns(F.col("ok"), F.col("message"), F.col("partition_prefix"))
    markers = marker_files(verdicts.select(marker.alias("marker"), payload.alias("payload")))
    folders = verdicts.select("partition_prefix").repartition(landed.sparkSession.sparkContext.defaultParallelism)

    name = paths.file_name_of(F.col("key"))
    earlier = named_files.files_in(folders, root).where(name.isin("_ok.json", "_fail.json"))
    stale = earlier.join(markers, "key", "left_anti").select("key").first()
    if stale:
        raise StaleMarkerError(f"{stale['key']} no longer holds; restore to a new folder")

    keys = curation.bounded_broadcast(drops.select("path", "modification_time", "key"), curation.BROADCAST_KEY_ROWS)
    contents = landed.select("path", "modification_time", "content").join(keys, ["path", "modification_time"])
    named_files.write_named_files(contents, root)
    named_files.write_named_files(markers, root)
    return named_files.files_in(folders, root)
