"""A corpus mixed to target weights: whole copies for certain, the rest by Pareto order sampling.

A source whose target is 1.3 times its size gives every document once, and three tenths
of its words a second time. Who is taken again is settled by Pareto ranks: the odds of a
random number divided by the odds of being included; the lowest ranks win. A sample ends
where its words come nearest to what is due, so totals are fixed and not only expected.

A long document could throw that off. Documents that hold over a thousandth of their
source (fewer than a thousand, so one task can order them) are sampled first, by falling
size class, and each class makes up for what the classes before it missed. The
inclusion probability of all others follows from what is then still due.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from order_lake.llm.frames import broadcast_if_small, saved, table, texts
from order_lake.llm.shingles import count_words

#: A document with more than this part of its source's words is sampled first.
LONG_PART = 1000
#: Documents that one task orders when the words before each are added up.
BIN_ROWS = 100_000

_SIZED = "doc_id long, source string, draw double, tie long, size long"


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pa.array([count_words(text) for text in texts(batch)], pa.int64())
        yield batch.select(["doc_id", "source", "draw", "tie"]).append_column("size", sizes)


def set_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with the ``target`` of each.

    Targets add up to ``share`` times all sizes and follow the weights, but none is above
    ``most`` times its source's size; what that cuts off goes to the others by weight.
    """
    limit = most * F.col("source_size")
    total, level, full = None, 0.0, -1
    while True:
        capped = F.col("weight") * F.lit(level) >= limit
        row = sources.agg(
            (F.lit(share) * F.sum("source_size")).alias("total"),
            F.count(F.when(capped, 1)).alias("full"),
            F.sum(F.when(capped, limit).otherwise(0.0)).alias("held"),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight").cast("double"))).alias("free"),
        ).first()
        total = row["total"] or 0.0
        if row["full"] == full or not row["free"]:
            return sources.withColumn("target", F.when(capped, limit).otherwise(F.col("weight") * F.lit(level)))
        full, level = row["full"], max(0.0, total - row["held"]) / row["free"]


def pareto_rank(draw, chance):
    """Random odds over inclusion odds, for numbers, arrays or columns between 0 and 1."""
    return draw * (1 - chance) / ((1 - draw) * chance)


def sample_by_class(size: np.ndarray, draw: np.ndarray, part: float) -> np.ndarray:
    """Which documents make up about ``part`` of all words; larger ones are settled first."""
    taken = np.zeros(len(size), dtype=bool)
    group = np.frexp(size.astype(np.float64))[1]
    due = 0.0
    for level in np.unique(group)[::-1]:
        own = np.flatnonzero(group == level)
        words = int(size[own].sum())
        due += part * words
        if words and due > 0:
            chance = min(max(due / words, 1e-9), 1 - 1e-9)
            own = own[np.argsort(pareto_rank(draw[own], chance), kind="stable")]
            before = np.cumsum(size[own]) - size[own]
            chosen = own[before + size[own] / 2 < due]
            taken[chosen] = True
            due -= int(size[chosen].sum())
    return taken


def _sample_long(group: pa.Table) -> pa.Table:
    group = group.sort_by([("draw", "ascending"), ("doc_id", "ascending"), ("tie", "ascending")])
    size, draw = group.column("size").to_numpy(), group.column("draw").to_numpy()
    again = sample_by_class(size, draw, group.column("part")[0].as_py())
    return group.append_column("again", pa.array(again))


def _running_total(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``rows`` with ``before``: the words of their source's documents of a lower draw."""
    counts = F.ceil(F.col("documents") / BIN_ROWS)
    rows = rows.withColumn("bin", F.floor(F.col("draw") * counts))
    bins = rows.groupBy("source_no", "bin").agg(F.sum("size").alias("words"))
    lower = F.sum("words").over(Window.partitionBy("source_no").orderBy("bin")) - F.col("words")
    bins = saved(bins.select("source_no", "bin", lower.alias("lower")), "bins")
    within = Window.partitionBy("source_no", "bin").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = F.sum("size").over(within) - F.col("size")
    return rows.withColumn("inner", inner).join(broadcast_if_small(bins), ["source_no", "bin"]).withColumn(
        "before", F.col("lower") + F.col("inner")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Say how often each document of ``docs`` (``doc_id``, ``text``, ``source``) enters the mix.

    Sources in ascending order, a null one last, weigh ``weights`` in turn. The mix has
    ``share`` times the words of ``docs``, and no source gives more than ``most`` times its
    own. Returns one row per input row: ``doc_id``, ``source``, ``size`` (words; 0 for a null
    or blank text), ``source_size``, ``target`` (words its source should give), ``copies`` and
    ``taken`` (words the mix takes, copies counted). The same rows and ``seed`` always give the
    same mix. Repeated rows are drawn one by one; other columns are ignored, and an
    empty table gives an empty result.
    """
    tie = F.xxhash64("doc_id", "text")
    draw = (F.shiftrightunsigned(F.xxhash64(tie, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    sized = saved(
        docs.select("doc_id", F.col("source").cast("string"), draw.alias("draw"), tie.alias("tie"), "text")
        .mapInArrow(_measure, _SIZED), "sizes",
    )
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    # One row per source, in one task; documents are never ordered like this.
    sources = saved(
        sources.select("*", number.alias("source_no")).withColumn(
            "weight", F.element_at(cycle, F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1)
        ), "sources",
    )
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    goals = saved(
        set_targets(sources, share, most)
        .withColumn("whole", F.floor(ratio))
        .withColumn("part", ratio - F.col("whole")), "targets",
    )
    known = sized.join(broadcast_if_small(goals.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    long = F.col("size") * LONG_PART > F.col("source_size")
    columns = ["doc_id", "source", "draw", "tie", "size", "source_size", "documents", "source_no", "target", "whole", "part"]
    known = known.select(columns)
    first = known.where(long)
    schema = first.withColumn("again", F.lit(True)).schema
    first = saved(first.groupBy("source_no").applyInArrow(_sample_long, schema), "long")

    spent = first.where("again").groupBy("source_no").agg(F.sum("size").alias("spent"))
    due = F.col("part") * F.col("source_size") - F.coalesce("spent", F.lit(0))
    dues = saved(goals.join(spent, "source_no", "left").select("source_no", due.alias("due")), "dues")
    rest = known.where(~long).join(broadcast_if_small(dues), "source_no")
    # Within a source all others have one inclusion probability, so ranks are ordered like draws.
    rest = _running_total(rest, ["draw", "doc_id", "tie"]).withColumn("again", F.col("before") + F.col("size") / 2 < F.col("due"))
    copies = (F.col("whole") + F.col("again").cast("int")).cast("int")
    return first.unionByName(rest.select(first.columns)).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed with weights 3, 1 and 2 in turn to one and a half times their words."""
    return mix_sources(table(spark, tables_dir, "documents"), (3, 1, 2)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )
