"""Near-duplicate documents by HyperMinHash: banded one-byte registers, then exact checks.

The distinct word shingles of a text are dealt over 512 buckets by the top bits
of their hashes. A bucket keeps its smallest hash as one byte: the number of
leading zeros and four mantissa bits. Texts that agree in all registers of a band
are candidates; the share of equal registers, corrected for registers that agree
by accident, estimates their similarity, and what the estimate does not rule out
is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_lake.llm.components import connected_components
from order_lake.llm.frames import broadcast_if_small, cells_for, saved, table, texts
from order_lake.llm.shingles import mix, shingle_set

BUCKET_BITS = 9
BUCKETS = 1 << BUCKET_BITS
BANDS = 40
BAND_REGISTERS = 8
BANDED = BANDS * BAND_REGISTERS
#: Standard errors by which an estimate may miss the true similarity.
ERRORS = 3.0
#: Members of one band key that a task compares at once; larger keys are cut into blocks.
BLOCK_ROWS = 4096
CELL_ROWS = 20_000

#: An empty bucket of a band borrows the register of the filled bucket that it ranks first.
_RANK = np.argsort(np.random.default_rng(11).random((BANDED, BUCKETS)), axis=1).astype(np.uint16)

_SIGNATURE = "doc_id long, n_shingles long, set_key binary, registers binary, filled binary, bands array<long>"


def registers(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte per bucket, and which buckets hold a shingle; ``shingles`` are sorted and distinct."""
    bucket = (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    head = (shingles[first] << np.uint64(BUCKET_BITS)) >> np.uint64(32)
    width = np.frexp(head.astype(np.float64))[1]
    mantissa = ((head << (33 - width).astype(np.uint64)) & np.uint64(0xFFFFFFFF)) >> np.uint64(28)
    values = np.zeros(BUCKETS, dtype=np.uint8)
    filled = np.zeros(BUCKETS, dtype=bool)
    values[bucket[first]] = np.minimum(32 - width, 15) * 16 + mantissa.astype(np.int64)
    filled[bucket[first]] = True
    empty = np.flatnonzero(~filled[:BANDED])
    if len(empty):
        have = bucket[first]
        values[empty] = values[have[_RANK[empty[:, None], have].argmin(axis=1)]]
    return values, filled


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of registers."""
    words = values[:BANDED].view(np.uint64)
    return mix(words + np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in texts(batch):
            shingles = shingle_set(text, words)
            if not len(shingles):
                rows.append((0, None, None, None, None))
                continue
            values, filled = registers(shingles)
            spread = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
            key = np.array([shingles.sum(), np.bitwise_xor.reduce(spread), spread.sum()], dtype=np.uint64)
            rows.append((len(shingles), key.tobytes(), values.tobytes(), np.packbits(filled).tobytes(), band_keys(values)))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
            ["doc_id", "n_shingles", "set_key", "registers", "filled", "bands"],
        )


@lru_cache(maxsize=4096)
def accidental_matches(size: int) -> float:
    """Chance that the registers of two texts of ``size`` shingles agree with different minima."""
    load = max(1.0, size / BUCKETS)
    zeros, part = np.divmod(np.arange(256), 16)
    low = 2.0 ** -(zeros + 1.0) * (1 + part / 16)
    chance = (1 - low) ** load - (1 - low - 2.0 ** -(zeros + 5.0)) ** load
    return float((chance**2).sum())


class _Rows:
    """Registers of the documents that a task compares."""

    def __init__(self, values, filled, size, similarity):
        self.values, self.filled, self.size, self.similarity = values, filled, size, similarity
        self.chance = np.array([accidental_matches(1 << int(n).bit_length()) for n in size])

    def part(self, start: int, count: int) -> _Rows:
        own = object.__new__(_Rows)
        own.similarity = self.similarity
        for name in ("values", "filled", "size", "chance"):
            setattr(own, name, getattr(self, name)[start : start + count])
        return own

    def compare(self, i, others) -> tuple[np.ndarray, np.ndarray]:
        """Estimated similarity of row ``i`` (or rows) to ``others``, less the wanted one, and its margin.

        The buckets sample the union without replacement, so the error vanishes
        when they hold nearly all of its shingles.
        """
        used = (self.filled[i] | self.filled[others]).sum(axis=-1)
        same = ((self.values[i] == self.values[others]) & self.filled[i] & self.filled[others]).sum(axis=-1)
        chance = self.chance[others]
        share = (same / used - chance) / (1 - chance)
        union = np.maximum(used, (self.size[i] + self.size[others]) / (1 + self.similarity))
        spread = self.similarity * (1 - self.similarity) / used
        return share - self.similarity, ERRORS * np.sqrt(spread * (1 - used / union + chance))

    def first_band(self, i, others) -> np.ndarray:
        """The first band in which rows agree; a doubtful pair is reported from that band only."""
        same = self.values[i][..., :BANDED] == self.values[others][..., :BANDED]
        return same.reshape(len(others), BANDS, BAND_REGISTERS).all(axis=2).argmax(axis=1)


def _group_pairs(group: _Rows, band: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of one band key to confirm, as row numbers.

    Rows surely alike are hung on a hub, one pair each. All rows outside the
    largest such star are compared with every row: one sure pair joins two stars,
    and between stars without one all doubtful pairs are reported.
    """
    rows = np.arange(len(group.size))
    star = np.full(len(rows), -1)
    for hub in rows:
        if star[hub] < 0:
            over, margin = group.compare(hub, rows)
            own = (star < 0) & (over >= margin)
            own[hub] = True
            star[own] = hub
            own[hub] = False
            yield np.full(own.sum(), hub), rows[own]
    largest = np.bincount(star).argmax()
    for row in rows[star != largest]:
        over, margin = group.compare(row, rows)
        likely = (over >= -margin) & ((star == largest) | (rows > row))
        while len(found := rows[likely & (star != star[row])]):
            best = found[over[found].argmax()]
            if over[best] < margin[best]:
                found = found[group.first_band(row, found) == band]
                yield np.full(len(found), row), found
                break
            yield np.array([row]), np.array([best])
            star[star == star[row]] = star[best]


def _compare(cell: pa.Table, similarity: float) -> pa.Table:
    """Candidate pairs of all band keys that were dealt to one cell."""
    cell = cell.sort_by([("band_key", "ascending"), ("block", "ascending"), ("node", "ascending")])
    node, size, band = (cell.column(c).to_numpy() for c in ("node", "n_shingles", "band"))
    key, block = cell.column("band_key").to_numpy(), cell.column("block").to_numpy()
    values = np.frombuffer(b"".join(cell.column("registers").to_pylist()), np.uint8).reshape(-1, BUCKETS)
    bits = np.frombuffer(b"".join(cell.column("filled").to_pylist()), np.uint8).reshape(-1, BUCKETS // 8)
    filled = np.unpackbits(bits, axis=1).astype(bool)
    rows = _Rows(values, filled, size, similarity)
    starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (block[1:] != block[:-1])])
    counts = np.diff(np.r_[starts, len(key)])
    left, right = [], []
    pairs = starts[counts == 2]
    for some in np.array_split(pairs, len(pairs) // 4096 + 1):
        if len(some):
            over, margin = rows.compare(some, some + 1)
            some = some[over >= -margin]
        if len(some):
            some = some[rows.first_band(some, some + 1) == band[some]]
            left.append(some)
            right.append(some + 1)
    for start, count in zip(starts[counts > 2], counts[counts > 2]):
        for a, b in _group_pairs(rows.part(start, count), band[start]):
            left.append(a + start)
            right.append(b + start)
    a, b = (node[np.concatenate(x)] if x else node[:0] for x in (left, right))
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _confirm(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""
    shingles = lru_cache(maxsize=1024)(lambda text: shingle_set(text, words))
    for batch in batches:
        keep = []
        for one, two in zip(map(shingles, texts(batch, "text_a")), map(shingles, texts(batch, "text_b"))):
            few, many = sorted((one, two), key=len)
            at = np.minimum(np.searchsorted(many, few), len(many) - 1)
            shared = int((many[at] == few).sum())
            keep.append(100 * shared >= percent * (len(one) + len(two) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def candidate_pairs(nodes: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs ``a < b`` of nodes that share a band and may reach ``similarity``."""
    keys = nodes.select("node", F.posexplode("bands").alias("band", "band_key"))
    shared = keys.groupBy("band_key").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    members = saved(keys.join(shared, "band_key").select("node", "band", "band_key", blocks.alias("blocks")), "bands")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    n = cells_for(members.count(), CELL_ROWS)
    dealt = (
        members.withColumn("own", own)
        .withColumn("other", other)
        .withColumn("block", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
        .join(nodes.select("node", "n_shingles", "registers", "filled"), "node")
        .withColumn("cell", F.pmod(F.xxhash64("band_key", "block"), F.lit(n)))
    )
    return (
        dealt.groupBy("cell")
        .applyInArrow(lambda cell: _compare(cell, similarity), "a long, b long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_shingles`` (distinct ``words``-word shingles; a
    shorter text is one shingle), ``component_id`` (the smallest ``doc_id`` reachable
    over links) and ``kept`` (it is that document). A text that is null or has no
    word is linked with nothing. A row without ``doc_id`` is kept and has no
    component. Rows that share a ``doc_id`` count as one document.
    """
    docs = docs.select("doc_id", "text")
    signed = saved(docs.mapInArrow(lambda rows: _sign(rows, words), _SIGNATURE), "signatures")
    known = signed.where("doc_id is not null and set_key is not null")
    sets = saved(
        known.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), "sets"
    )
    nodes = known.join(sets, (known.set_key == sets.set_key) & (known.doc_id == sets.node)).select(
        "node", "n_shingles", "registers", "filled", "bands"
    ).dropDuplicates(["node"])
    pairs = saved(candidate_pairs(nodes, percent / 100), "pairs")

    wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    found = saved(docs.join(broadcast_if_small(wanted), "doc_id"), "texts")
    links = (
        pairs.join(found.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(found.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(lambda rows: _confirm(rows, words, percent), "a long, b long")
    )
    roots = connected_components(links, "a", "b")
    component = sets.where("copies > 1").select("set_key", "node")
    linked = (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(component, "set_key", "left")
        .withColumn("node", F.coalesce("node", "doc_id"))
        .join(roots, "node", "left")
        .withColumn("component_id", F.coalesce("root", "node"))
    )
    return linked.select(
        "doc_id", "n_shingles", "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def keep_originals(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, that of the smallest ``doc_id``, of each near-duplicate group."""
    copies = saved(near_duplicates(docs, words, percent).where("not kept").select("doc_id"), "copies")
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents on three-word shingles at a similarity of 0.85."""
    return near_duplicates(table(spark, tables_dir, "documents"), words=3, percent=85)
