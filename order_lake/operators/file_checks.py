"""Verdicts on CSV files of any size, judged by many tasks.

A file is read line by line, and its chunks go to different tasks. Whether a line
break ends a record depends on the quotes before it, which a task that starts in the
middle of a file hasn't seen. So every chunk is counted for both cases, beginning outside
and inside a quoted field, together with the state it ends in. Going through the
chunks of a file in order then picks the case that holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from order_lake.functions import csvtext
from order_lake.operators import validation
from order_lake.schema import DROP_HEADER, EXTRACT_COLUMNS, REQUIRED_COLUMNS
from order_lake.sources import tables


def _states(rows: DataFrame, by: list[str], order: str) -> DataFrame:
    """Add ``if_outside`` and ``if_inside``: is a quote open behind the row, by the state before the first row.

    ``outside`` and ``inside`` say what one row does to either state: set it, flip it or leave
    it. The last row that set it decides, and the flips since then.
    """
    running = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    sets = F.col("outside") == F.col("inside")
    flips = F.sum((F.col("outside") & ~F.col("inside")).cast("int")).over(running)
    rows = rows.withColumn("flips", flips)
    rows = rows.withColumn(
        "was", F.last(F.when(sets, F.struct(F.col("outside").alias("open"), "flips")), ignorenulls=True).over(running)
    )

    def after(start: bool) -> Column:
        since = F.col("flips") - F.coalesce("was.flips", F.lit(0))
        return F.coalesce("was.open", F.lit(start)) != (since % 2 == 1)

    return rows.withColumns({"if_outside": after(False), "if_inside": after(True)}).drop("flips", "was")


def _read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of CSV files as ``value``, with ``path``, ``modification_time``, ``block`` (where the chunk begins) and ``at`` (order in it)."""
    return (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("modification_time"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("at"),
        )
    )


def _chunks(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per chunk of a file: ``open`` (it begins inside a quoted field), ``starts`` (records that
    begin in it), ``lines``, ``utf8`` and, as bits, which of ``names`` the header has (``present``)."""
    line = F.regexp_replace("value", f"^{csvtext.BOM}", "")
    likely = F.lower("value").rlike("|".join(names))
    header = validation.header_names(F.regexp_replace(line, r"\r\z", ""))
    present = sum((F.array_contains(header, name).cast("int") * (1 << i) for i, name in enumerate(names)), F.lit(0))
    quoted = F.col("value").contains('"')
    text = F.when(F.col("block") == 0, line).otherwise(F.col("value"))
    # Numbers only, so that the aggregate keeps no line.
    chunks = lines.groupBy("path", "modification_time", "block").agg(
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.min(F.is_valid_utf8("value").cast("int")).alias("utf8"),
        F.min_by(F.when((F.col("block") == 0) & likely, present).otherwise(0), "at").alias("present"),
    )
    turns = lines.where(quoted).select(
        "path", "block", "at", csvtext.opens_quote(text).alias("outside"), csvtext.stays_quoted(text).alias("inside")
    ).where(F.col("outside") | ~F.col("inside"))
    turns = _states(turns, ["path", "block"], "at")
    following = F.lead("at").over(Window.partitionBy("path", "block").orderBy("at")) - F.col("at")
    turns = turns.withColumn("following", following)

    def behind(state: str) -> Column:
        return F.coalesce(F.sum(F.when(~F.col(state), F.col("following"))), F.lit(0))

    counted = turns.groupBy("path", "block").agg(
        F.min("at").alias("turn"),
        F.max("at").alias("end"),
        behind("if_outside").alias("inner_outside"),
        behind("if_inside").alias("inner_inside"),
        F.max_by("if_outside", "at").alias("outside"),
        F.max_by("if_inside", "at").alias("inside"),
    )
    rest = F.col("last") - F.col("end")

    def starts(before: Column, state: str) -> Column:
        return before + F.col(f"inner_{state}") + F.when(F.col(state), 0).otherwise(rest)

    joined = chunks.join(counted, ["path", "block"], "left").select(
        "path", "modification_time", "block", "utf8", "present", (F.col("last") - F.col("first") + 1).alias("lines"),
        F.coalesce("outside", F.lit(False)).alias("outside"),
        F.coalesce("inside", F.lit(True)).alias("inside"),
        F.coalesce(starts(F.col("turn") - F.col("first") + 1, "outside"), F.col("last") - F.col("first") + 1).alias("n_outside"),
        F.coalesce(starts(F.lit(0), "inside"), F.lit(0)).alias("n_inside"),
    )
    open_before = F.lag("if_outside", 1, False).over(Window.partitionBy("path").orderBy("block"))
    return (
        _states(joined, ["path"], "block")
        .withColumn("open", open_before)
        .withColumn("starts", F.when(F.col("open"), F.col("n_inside")).otherwise(F.col("n_outside")))
        .select("path", "modification_time", "block", "open", "starts", "lines", "utf8", "present")
    )


def judge_files(spark: SparkSession, path: str | list[str], required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One verdict per CSV file at ``path`` (files or folders), by the rules of ``validation``.

    Returns ``path``, ``modification_time``, ``ok``, ``message``, ``n_rows`` and ``lines``, which are more
    than the records where a quoted field holds a line break. The header is the first line. No task holds more than one line of a file at once; a file without any
    byte has no line and gives no row.
    """
    names = sorted(required)
    files = _chunks(_read_lines(spark, path), names).groupBy("path", "modification_time").agg(
        F.min("utf8").alias("utf8"),
        F.sum("starts").alias("records"),
        F.min_by("present", "block").alias("present"),
        F.sum("lines").alias("lines"),
    )
    missing = F.filter(
        F.array(*(F.when(F.col("present").bitwiseAND(1 << i) == 0, F.lit(name)) for i, name in enumerate(names))),
        lambda name: name.isNotNull(),
    )
    judged = validation.with_verdict(files, F.col("utf8") == 1, F.col("records"), missing)
    return judged.select("path", "modification_time", "ok", "message", "n_rows", "lines")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The columns of one master CSV file as text, like ``tables.read_master_csv`` reads them.

    Quoted fields may hold line breaks, and yet the file is split over tasks: lines are numbered
    by the record they belong to, and those of one record are put together again.
    """
    columns = tables.read_master_csv(spark, path).columns
    lines = _read_lines(spark, path)
    first = lines.where(F.col("block") == 0).first()
    before = F.coalesce(F.sum("starts").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per chunk of the file.
    chunks = _chunks(lines, []).select("block", "open", before.alias("before"))
    text = F.when(F.col("block") == 0, F.regexp_replace("value", f"^{csvtext.BOM}", "")).otherwise(F.col("value"))
    quoted = F.col("value").contains('"')
    lines = lines.select(
        "block", "at", "value",
        (quoted & csvtext.opens_quote(text)).alias("outside"), (~quoted | csvtext.stays_quoted(text)).alias("inside"),
    )
    in_order = Window.partitionBy("block").orderBy("at")
    lines = _states(lines, ["block"], "at").join(F.broadcast(chunks), "block")
    behind = F.when(F.col("open"), F.col("if_inside")).otherwise(F.col("if_outside"))
    begins = ~F.coalesce(F.lag(behind).over(in_order), F.col("open"))
    lines = lines.withColumn("begins", begins.cast("long"))
    number = F.col("before") + F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "value")))
    records = lines.withColumn("number", number).groupBy("number").agg(F.array_join(parts["value"], "\n").alias("record"))
    record = F.col("record")
    if first["value"].endswith("\r"):
        record = F.replace(F.regexp_replace(record, r"\r\z", ""), F.lit("\r\n"), F.lit("\n"))
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in columns)
    # A null value that no text equals keeps quoted empty fields apart from missing ones.
    options = {"escape": '"', "multiLine": "true", "lineSep": "\n", "nullValue": "\0null\0"}
    fields = F.from_csv(record, schema, options)
    return records.where((F.col("number") > 1) & (record != "")).select(fields.alias("fields")).select("fields.*")


def read_judged(spark: SparkSession, path: str) -> tuple[Row | None, DataFrame]:
    """Verdict of one master CSV file, and its lines as text; both are split over tasks."""
    verdict = judge_files(spark, path).first()
    if verdict is None or (verdict["ok"] and verdict["lines"] == verdict["n_rows"] + 1):
        return verdict, tables.read_master_csv(spark, path, multi_line=verdict is None)
    return verdict, read_records(spark, path)


def check_master_file(spark: SparkSession, path: str) -> DataFrame:
    """The verdict on one master CSV file, and how well each of its columns is filled.

    One row per column: ``position``, ``column_name`` as in the header, ``ok``, ``message``, ``records``,
    ``filled`` (fields that are not empty) and ``longest`` (most characters of a field).
    """
    verdict, lines = read_judged(spark, path)
    ok, message, records = (verdict["ok"], verdict["message"], verdict["n_rows"]) if verdict else (False, validation.NO_ROWS, 0)
    sizes = {name: F.char_length(F.col(f"`{name}`")) for name in lines.columns}
    totals = lines.agg(
        F.count(F.lit(1)).alias("n"),
        *(F.count(F.when(size > 0, 1)).alias(f"filled{i}") for i, size in enumerate(sizes.values())),
        *(F.coalesce(F.max(size), F.lit(0)).alias(f"longest{i}") for i, size in enumerate(sizes.values())),
    )
    headers = dict(zip(EXTRACT_COLUMNS, DROP_HEADER))
    columns = F.array(*(
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(headers.get(name, name)).alias("column_name"),
            F.col(f"filled{i}").alias("filled"), F.col(f"longest{i}").alias("longest"),
        )
        for i, name in enumerate(lines.columns)
    ))
    return totals.select("n", F.inline(columns)).select(
        "position", "column_name", F.lit(ok).alias("ok"), F.lit(message).alias("message"),
        F.coalesce(F.lit(records).cast("long"), "n").alias("records"), "filled", "longest",
    )
