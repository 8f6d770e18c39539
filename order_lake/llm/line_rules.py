"""Document rules from words, symbols, repeats, and lines that many documents of a host share.

Everything is computed by DataFrame functions. Lines are compared by the hash of
their normalised form; a line that more distinct texts of a host hold than the limit
allows counts as boilerplate and is removed. A document is judged by what remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from order_lake.llm.frames import broadcast_if_small, saved, table

WINDOW_WORDS = 5
#: A line is boilerplate in more than this share of a host's texts, and in more than so many texts.
MAX_SHARE = 0.05
MAX_TEXTS = 10
#: Share of a document's characters that must remain without boilerplate.
MIN_REMAINING = 0.5

_SPACES = " \t\n\x0b\x0c\r"


def _line_key(line: Column) -> Column:
    """Hash of a line without regard to case, outer white space and numbers."""
    return F.xxhash64(F.regexp_replace(F.lower(F.btrim(line, F.lit(_SPACES))), "[0-9]+", "0"))


def _windows(hashes: str) -> Column:
    """One hash per run of five words."""
    starts = F.sequence(F.lit(1), F.size(hashes) - WINDOW_WORDS + 1)
    words = F.col(hashes)
    hashed = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k - 1) for k in range(WINDOW_WORDS))))
    return F.when(F.size(hashes) >= WINDOW_WORDS, hashed).otherwise(F.array().cast("array<long>"))


def _repeated_starts() -> Column:
    """Starts, in order, of the windows whose hash occurs more than once; ``ordered`` sorts hash and start."""
    ordered = F.col("ordered")
    again = F.filter(
        ordered,
        lambda w, i: F.get(ordered, i - 1)["hash"].eqNullSafe(w["hash"])
        | F.get(ordered, i + 1)["hash"].eqNullSafe(w["hash"]),
    )
    return F.array_sort(F.transform(again, lambda w: w["start"]))


def _covered(starts: Column) -> Column:
    """Words that lie in at least one of the windows."""
    zero = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW_WORDS).alias("last"))
    return F.aggregate(
        starts, zero,
        lambda seen, start: F.struct(
            (seen["words"] + F.least(F.lit(WINDOW_WORDS), start - seen["last"])).alias("words"), start.alias("last")
        ),
        lambda seen: seen["words"],
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` plus word, symbol and repeat counts of ``text``; zeros for a null or empty one."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    split = docs.withColumn("words", words)
    hashed = split.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    windows = hashed.withColumn("windows", _windows("hashes"))
    ordered = windows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("hash"), i.alias("start")))),
        ),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    return ordered.withColumn("lines", lines).select(
        *docs.columns,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(_repeated_starts()), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.transform(
            "lines",
            lambda line: F.struct(
                _line_key(line).alias("line"),
                F.length(line).alias("chars"),
            ),
        ).alias("lines"),
    )


def _failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def judge_documents(docs: DataFrame, max_share: float = MAX_SHARE, max_texts: int = MAX_TEXTS) -> DataFrame:
    """Measures, verdict and cleaned text for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source`` (the host); other columns are
    ignored. ``clean_text`` is the text without its boilerplate lines. ``base_failed``
    marks texts of under ten words or with over a fifth of their words in repeated
    five-word windows. ``kept`` is false for these, for texts whose cleaned text fails
    in the same way, and for texts of which less than half remains
    (``boilerplate_chars`` of ``line_chars`` are removed). Equal texts of a host count
    once, so a much-copied document is no boilerplate. Rows without a source form one
    host.
    """
    keys = ["id_key", "host", "text_key"]
    narrow = docs.select(
        "doc_id", "text", F.coalesce("source", F.lit("")).alias("host"),
        F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key"),
    )
    measured = saved(text_measures(narrow).drop("doc_id", "text"), "measures")
    distinct = measured.select("host", "text_key", F.array_distinct("lines.line").alias("lines")).dropDuplicates(["host", "text_key"])
    limits = distinct.groupBy("host").agg(F.greatest(F.lit(max_texts), F.count("*") * max_share).alias("limit"))
    common = saved(
        distinct.select("host", F.explode("lines").alias("line")).groupBy("host", "line").count()
        .where(F.col("count") > max_texts)
        .join(limits, "host").where("count > limit").select("host", "line"),
        "boilerplate",
    )
    removed = (
        measured.select(*keys, F.explode("lines.line").alias("line"))
        .join(broadcast_if_small(common), ["host", "line"])
        .groupBy(keys).agg(F.collect_set("line").alias("removed"))
    )

    def chars(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + line["chars"])

    boilerplate = F.filter("lines", lambda line: F.array_contains("removed", line["line"]))
    # Rows that agree in all keys have the same measures, so one of them serves all.
    measures = (
        measured.dropDuplicates(keys).join(removed, keys, "left")
        .withColumn("line_chars", chars(F.col("lines")))
        .withColumn("boilerplate_chars", F.coalesce(chars(boilerplate), F.lit(0)))
        .withColumn("base_failed", _failed())
        .drop("lines")
    )
    remaining = F.filter(
        F.split("text", "\n"),
        lambda line: (F.btrim(line, F.lit(_SPACES)) == "") | ~F.array_contains("removed", _line_key(line)),
    )
    cleaned = narrow.join(measures, keys).withColumn(
        "clean_text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(remaining, "\n"))
    )
    facts = [c for c in measures.columns if c not in (*keys, "removed")]
    changed = F.col("removed").isNotNull()
    again = text_measures(
        cleaned.select(
            F.struct("doc_id", *facts, "clean_text").alias("row"), changed.alias("changed"),
            F.when(changed, F.col("clean_text")).alias("text"),
        )
    )
    enough = F.col("row.line_chars") - F.col("row.boilerplate_chars") >= MIN_REMAINING * F.col("row.line_chars")
    kept = ~F.col("row.base_failed") & enough & ~(F.col("changed") & _failed())
    return again.select("row.*", kept.alias("kept"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures, verdict and cleaned text of every document."""
    return judge_documents(table(spark, tables_dir, "documents"))
