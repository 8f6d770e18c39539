"""Writers: daily CSV drops, curated Parquet days, the fact table and markers.

Every day-partitioned write uses dynamic partition overwrite, set on the
write itself, so only the days present in the written rows are replaced and
all other days stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from order_lake.functions.paths import drop_key_for
from order_lake.schema import DROP_HEADER, EXTRACT_COLUMNS, FACT_COLUMNS, FACT_SCHEMA
from order_lake.sources import storage


def writer_tasks(df: DataFrame) -> int:
    """Tasks to write a day-partitioned table with: the session's shuffle width."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def write_day_partitions(
    df: DataFrame, root: str, fmt: str = "parquet", files_per_day: int = 1, **options: str
) -> None:
    """Write ``df`` partitioned by ``dt``, replacing only the days it holds.

    ``files_per_day=1`` sends each day to one task, so each day folder holds
    one file. Larger values spread a big day over that many files via a salt.
    The shuffle gets an explicit partition count so adaptive execution keeps
    the days spread over tasks instead of coalescing a small write into one.
    """
    n = writer_tasks(df)
    if files_per_day <= 1:
        laid_out = df.repartition(n, "dt")
    else:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_day))
        laid_out = df.repartition(n, "dt", salt)
    writer = (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .format(fmt)
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(root)


def write_curated(curated: DataFrame, curated_root: str, files_per_day: int = 1) -> None:
    """Curated fact rows as Parquet, one folder per ``dt``."""
    write_day_partitions(curated.select(*FACT_COLUMNS), curated_root, "parquet", files_per_day)


def read_day_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Rows of a ``dt``-partitioned Parquet folder with the fact's declared types."""
    return spark.read.schema(FACT_SCHEMA).option("basePath", root).parquet(root).select(*FACT_COLUMNS)


def ensure_fact_table(spark: SparkSession, fact_root: str) -> DataFrame:
    """Create an empty ``dt``-partitioned fact at ``fact_root`` unless one
    exists; an existing table is kept as it is."""
    if not storage.exists(spark, fact_root):
        empty = spark.createDataFrame([], FACT_SCHEMA)
        empty.write.mode("overwrite").partitionBy("dt").parquet(fact_root)
    return read_day_partitions(spark, fact_root)


# Rows per fact file a day is split into (about 100-200 MB of Parquet).
FACT_ROWS_PER_FILE = 5_000_000


def balanced_by_day(df: DataFrame, rows_per_file: int = FACT_ROWS_PER_FILE) -> DataFrame:
    """Rows laid out for a ``dt``-partitioned fact write of any size.

    Each day's own row count sets how many files it gets, then rows are
    hash-spread over (day, slice). A small day keeps one file, and a large one is
    split over many tasks whatever the other days hold. The counts have one row
    per day, so their broadcast is bounded by the calendar.
    """
    cols = df.select(*FACT_COLUMNS)
    slices = df.groupBy("dt").agg(F.ceil(F.count(F.lit(1)) / rows_per_file).cast("int").alias("slices"))
    sizes = {r["dt"]: r["slices"] for r in slices.collect()}
    if max(sizes.values(), default=1) == 1:
        return cols.repartition(writer_tasks(df), "dt")
    sized = df.sparkSession.createDataFrame(list(sizes.items()), "dt date, slices int")
    slice_ = F.pmod(F.xxhash64(*FACT_COLUMNS), F.col("slices"))
    return (
        cols.join(F.broadcast(sized), "dt")
        .withColumn("slice", slice_)
        .repartition(max(writer_tasks(df), sum(sizes.values())), "dt", "slice")
        .select(*FACT_COLUMNS)
    )


def write_fact_replace(curated: DataFrame, fact_root: str) -> None:
    """Replace whole ``dt`` partitions of the fact with the given rows."""
    (
        balanced_by_day(curated)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(fact_root)
    )


def empty_days(spark: SparkSession, root: str, days: list, schema: StructType | str = FACT_SCHEMA) -> None:
    """Leave no row in those of the given ``dt`` partitions that exist; a replacing write only reaches days with rows."""
    rows = spark.createDataFrame([], schema).drop("dt")
    for day in days:
        if storage.exists(spark, path := f"{root}/dt={day:%Y-%m-%d}"):
            rows.write.mode("overwrite").parquet(path)


def write_fact_append(rows: DataFrame, fact_root: str) -> None:
    """Append rows to the fact, days loaded before included."""
    balanced_by_day(rows).write.mode("append").partitionBy("dt").parquet(fact_root)


CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_daily_drops(day_rows: DataFrame, raw_root: str) -> None:
    """One headered UTF-8 CSV per ``dt`` under ``raw_root/dt=YYYY-MM-DD/``,
    replacing only those days' earlier drops."""
    named = day_rows.select(
        *[F.col(c).alias(h) for c, h in zip(EXTRACT_COLUMNS, DROP_HEADER)], "dt"
    )
    write_day_partitions(named, raw_root, "csv", **CSV_WRITE_OPTIONS)


def name_daily_drops(spark: SparkSession, raw_root: str, stem: str = "orders") -> None:
    """Give each day's CSV part file its drop name ``<stem>_YYYYMMDD.csv``.

    This is a metadata rename per day folder through the Hadoop file system,
    bounded by the number of days, and it runs after the write has committed.
    The dynamic overwrite has already replaced a rewritten day's folder, so
    a day holds at most one part file and no earlier drop.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    root = Path(raw_root)
    fs = root.getFileSystem(conf)
    parts = fs.globStatus(Path(root, "dt=*/part-*")) or []
    for status in parts:
        part = status.getPath()
        day_dir = part.getParent()
        target = Path(day_dir, f"{stem}_{day_dir.getName()[3:].replace('-', '')}.csv")
        if not fs.exists(target):
            fs.rename(part, target)


def drop_keys(day_rows: DataFrame) -> DataFrame:
    """(dt, key, rows_written) for the days a slice writes."""
    return (
        day_rows.groupBy("dt")
        .agg(F.count(F.lit(1)).alias("rows_written"))
        .select("dt", drop_key_for(F.col("dt")).alias("key"), "rows_written")
    )


MARKER_SCHEMA = "partition_prefix string, marker string, payload string, dt date"


def write_markers(markers: DataFrame, marker_root: str) -> None:
    """Folder markers as a JSON table partitioned by folder date, one current
    marker per folder: a rerun replaces the folder's earlier marker and keeps
    those of other folders of the same date."""
    fresh = markers.select("partition_prefix", "marker", "payload", "dt")
    if storage.exists(markers.sparkSession, marker_root):
        days = fresh.select("dt").distinct()
        earlier = markers.sparkSession.read.schema(MARKER_SCHEMA).json(marker_root)
        kept = earlier.join(days, earlier["dt"].eqNullSafe(days["dt"]), "left_semi")
        fresh = fresh.unionByName(kept.join(fresh.select("partition_prefix"), "partition_prefix", "left_anti"))
        fresh = fresh.checkpoint(eager=True)
    (
        fresh.repartition(writer_tasks(markers), "dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .json(marker_root)
    )
