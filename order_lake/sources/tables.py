"""Readers for the engine's tables and raw inputs.

Tables are Parquet datasets named ``<root>/<name>.parquet``. Raw inputs can
also be read from storage directly: the master extract as CSV and landed
objects as a ``binaryFile`` listing, both giving the same columns as the
tables so every operator accepts either.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from order_lake.schema import DROP_HEADER, EXTRACT_COLUMNS, FACT_COLUMNS, LANDED_SCHEMA
from order_lake.sources import storage


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The order-line fact, columns in declared order."""
    return read_table(spark, root, "fact_order_line").select(*FACT_COLUMNS)


def read_extract(spark: SparkSession, root: str) -> DataFrame:
    """The master extract, every column text."""
    return read_table(spark, root, "order_extract").select(*EXTRACT_COLUMNS)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Parsing object bytes is the heaviest per-row work in the engine; a small
    table stored as one row group would otherwise be parsed by a single task.
    Large inputs already have at least that many splits and are left as they
    are, so they never pay for an extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Landed object versions: path, modification_time, length, content."""
    return spread(
        read_table(spark, root, "drop_files").select("path", "modification_time", "length", "content")
    )


def read_status(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "partition_status")


def read_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "arrival_events")


def read_master_csv(
    spark: SparkSession, path: str | list[str], multi_line: bool = True, base: str | None = None
) -> DataFrame:
    """Extract lines from a headered CSV file or a folder of such files, as text.

    Quotes are escaped by doubling, and quoted fields may hold line breaks.
    A large extract without embedded line breaks can pass ``multi_line=False``
    so the file splits across tasks. In a folder all files must have the same
    header; another one fails the read. ``dt=`` folders add their date as ``dt``,
    also where ``path`` names some of those below ``base``.
    """
    reader = spark.read.option("basePath", base) if base else spark.read
    raw = (
        reader.option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .csv(path)
    )
    names = dict(zip(DROP_HEADER, EXTRACT_COLUMNS))
    return raw.select(*[F.col(f"`{c}`").alias(names.get(c, c)) for c in raw.columns])


def stream_table(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table as a stream of its files; ``path`` is one file or a folder of files."""
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_folder(spark, path):
        return reader.load(path)
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).load(folder)


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a stream writes; empty while the stream has written nothing."""
    empty = spark.createDataFrame([], schema)
    if not storage.exists(spark, path):
        return empty
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns)


def read_landed_dir(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Landed objects straight from storage, one row per file.

    Unreadable files are skipped by the scan rather than failing it. The
    scan gives no row for a zero-byte file, so the files the source's index
    lists but whose content the scan did not return are added back: with empty
    content when their size is zero, else with NULL content, which validation
    reports as a read error. Only those anomalies are looked up one by one.
    """
    reader = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("ignoreCorruptFiles", True)
        .option("ignoreMissingFiles", True)
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.load(path)
    scanned = raw.select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )
    # The file index already holds the listing on the driver; only files the
    # scan did not return come back from the anti-join.
    listed = [(_normalise_uri(p),) for p in raw.inputFiles()]
    if not listed:
        return scanned
    index = spark.createDataFrame(listed, "path string")
    # Asking for the length makes the scan open every file, so one it cannot read is missing here.
    readable = scanned.where(F.length("content") >= 0).select("path")
    missing = [r["path"] for r in index.join(readable, "path", "left_anti").collect()]
    if not missing:
        return scanned
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    extra = []
    for p in missing:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        if not fs.exists(hp):
            continue
        st = fs.getFileStatus(hp)
        size = int(st.getLen())
        when = _dt.datetime.fromtimestamp(st.getModificationTime() / 1000, tz=_dt.timezone.utc)
        extra.append((p, when, size, bytearray() if size == 0 else None))
    added = spark.createDataFrame(extra, LANDED_SCHEMA)
    return scanned.unionByName(added)


def _normalise_uri(p: str) -> str:
    """``file:///x`` as the scan's ``path`` column writes it (``file:/x``)."""
    return "file:/" + p[len("file:///"):] if p.startswith("file:///") else p
