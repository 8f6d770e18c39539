"""A uniform shuffle of rows into shards of exact size, by a communication matrix.

How many rows each input partition sends to each shard is drawn from the
multivariate hypergeometric law that a uniform permutation obeys. Every partition
permutes its rows and deals them by its row of the matrix; every shard then
permutes what it received. Row data is handled by DataFrame functions only.
"""

from __future__ import annotations

from math import lgamma, log, log1p

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from order_lake.llm.frames import cells_for, saved, table

#: Rows that one task orders when a shard numbers its slots.
SLOT_ROWS = 200_000


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Counts of rows from each partition (down) to each shard (across).

    Shard totals differ by one at most and partition totals are ``rows``.
    """
    random = np.random.default_rng(seed)
    total = sum(rows)
    left = np.array([total // shards + (i < total % shards) for i in range(shards)], dtype=np.int64)
    matrix = np.zeros((len(rows), shards), dtype=np.int64)
    for i, count in enumerate(rows):
        for j in range(shards):
            rest = int(left[j + 1 :].sum())
            matrix[i, j] = draw = _hypergeometric(random, int(left[j]), rest, count)
            count -= draw
        left -= matrix[i]
    return matrix


def _rise(n: int, by: int) -> float:
    """Logarithm of ``(n + by)! / n!``, without the loss of subtracting two large logarithms."""
    a, b = n + 1, n + by + 1
    if min(a, b) < 1000:
        return lgamma(b) - lgamma(a)
    return (b - 0.5) * log1p(by / a) + by * (log(a) - 1) + (1 / b - 1 / a) / 12


def draw_good(random: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good balls among ``draws`` from an urn of any size, by rejection from a hat around the mode.

    Chances of such counts are log-concave, so with ``top`` the chance of the likeliest one, none is
    above ``top``, or above ``top * exp(1 - top * distance)``.
    """
    least, most = max(0, draws - bad), min(good, draws)
    mode = min(max((draws + 1) * (good + 1) // (good + bad + 2), least), most)

    def relative(k: int) -> float:
        step = k - mode
        return -(_rise(mode, step) + _rise(good - mode, -step) + _rise(draws - mode, -step) + _rise(bad - draws + mode, step))

    variance = draws * good / (good + bad) * bad / (good + bad) * (good + bad - draws) / max(1, good + bad - 1)
    # No distribution on the integers has a smaller highest chance; a lower one only widens the hat.
    top = (1 + 12 * variance) ** -0.5
    flat = 1 + top / 2
    while True:
        far = random.exponential() if random.random() * (1 + flat) > flat else None
        distance = (flat + far if far is not None else flat * random.random()) / top
        k = mode + round(distance) * (1 if random.random() < 0.5 else -1)
        height = log(1 - random.random()) - (far or 0.0)
        if least <= k <= most and height <= relative(k):
            return k


def _hypergeometric(random: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good balls among ``draws``; numpy draws from fewer than 10**9 balls only."""
    if not good or not draws:
        return 0
    if not bad:
        return draws
    return int(random.hypergeometric(good, bad, draws)) if good + bad < 10**9 else draw_good(random, good, bad, draws)


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0, without gaps, in shuffled order).

    Shard sizes differ by one row at most, whatever the rows hold: nulls, repeated
    rows and empty tables included. Existing columns named ``shard`` or ``slot`` are
    replaced. Keep ``rows`` narrow: they are written once and shuffled twice.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    fixed = saved(
        rows.select(
            F.struct(*kept).alias("row"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("at"),
        ),
        "rows",
    )
    sizes = {r["part"]: r["count"] for r in fixed.groupBy("part").count().collect()}
    parts = sorted(sizes)
    ends = communication_matrix([sizes[p] for p in parts], shards, seed).cumsum(axis=1)
    matrix = rows.sparkSession.createDataFrame(
        [(part, row) for part, row in zip(parts, ends.tolist())], "part int, ends array<long>"
    )
    dealt = (
        fixed.withColumn("rank", F.row_number().over(Window.partitionBy("part").orderBy(F.xxhash64("at", F.lit(seed)), "at")))
        .join(F.broadcast(matrix), "part")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("rank"))))
    )
    bins = cells_for(sum(sizes.values()), SLOT_ROWS * shards)
    mixed = F.xxhash64("at", F.lit(seed + 1))
    dealt = saved(dealt.select("row", "shard", mixed.alias("mixed"), "at"), "dealt").withColumn(
        "bin", F.pmod(F.shiftright("mixed", 20), F.lit(bins))
    )
    before = dealt.groupBy("shard", "bin").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("shard").orderBy("bin")) - F.col("count")
    )
    place = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("mixed", "at"))
    return (
        dealt.withColumn("place", place)
        .join(F.broadcast(before.drop("count")), ["shard", "bin"])
        .select("row.*", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """All documents dealt uniformly over eight shards whose row counts differ by one at most."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
    )
    return shuffle_into_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
