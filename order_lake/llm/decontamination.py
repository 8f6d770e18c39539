"""Benchmark items inside documents, by MinHash containment search in stretches of matching size.

A short item is a tiny part of a long document, so their similarity as wholes says
nothing. Items are therefore parted by size, and a document is cut into segments as
long as the largest item of a part. Any passage of that length lies in two adjacent
segments, whose minima contain those of the item often enough to find it. The exact
share of the item's shingles in the document decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_lake.llm.frames import broadcast_if_small, saved, table, texts
from order_lake.llm.shingles import ngram_hashes, word_hashes

MINIMA = 48
#: Bytes of items, minima included, that every task holds at once; more take more passes over the documents.
PASS_BYTES = 32 << 20
#: Shingles of a document that are hashed at once.
STRETCH = 1 << 15
_FILTER_BITS = 20

_FACTORS = np.random.default_rng(5).integers(0, 2**62, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_RESULT = "doc_id long, item_id long, n_shared int, containment double"


def _shingles(text: bytes | None, words: int) -> np.ndarray:
    """Shingles in text order; letters of any script are compared in lower case."""
    return ngram_hashes(word_hashes((text or b"").decode("utf-8", "replace").lower().encode()), words)


def _low(values: np.ndarray) -> np.ndarray:
    return (values & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)


class ItemIndex:
    """The minima of benchmark items by size part, and their full shingle sets."""

    def __init__(self, items: list[tuple[int, bytes | None]], words: int):
        sets = [(item, np.unique(_shingles(text, words))) for item, text in items]
        self.items = [(item, shingles) for item, shingles in sets if len(shingles)]
        parts: dict[int, list[int]] = {}
        for i, (_, shingles) in enumerate(self.items):
            parts.setdefault(int(len(shingles) - 1).bit_length(), []).append(i)
        self.parts = {}
        for size, members in sorted(parts.items()):
            minima = np.concatenate([(self.items[i][1] * _FACTORS[:, None]).min(axis=1) for i in members])
            order = np.argsort(minima)
            known = np.zeros(1 << _FILTER_BITS, dtype=bool)
            known[_low(minima)] = True
            self.parts[size] = known, minima[order], np.repeat(members, MINIMA)[order]

    def candidates(self, shingles: np.ndarray) -> set[int]:
        """Items that share a minimum with two adjacent segments of ``shingles``, given in text order."""
        found: set[int] = set()
        if not self.parts:
            return found
        step = 2 << max(self.parts)
        for start in range(0, len(shingles), max(STRETCH, step)):
            piece = shingles[start : start + max(STRETCH, step) + step]
            size = min(self.parts)
            hashes = np.full((MINIMA, -(-len(piece) >> size) << size), np.iinfo(np.uint64).max)
            np.multiply(piece, _FACTORS[:, None], out=hashes[:, : len(piece)])
            segments = hashes.reshape(MINIMA, -1, 1 << size).min(axis=2)
            for part, (known, minima, items) in self.parts.items():
                while size < part:
                    if segments.shape[1] % 2:
                        segments = np.concatenate([segments, segments[:, -1:]], axis=1)
                    segments, size = np.minimum(segments[:, ::2], segments[:, 1::2]), size + 1
                pairs = np.minimum(segments[:, :-1], segments[:, 1:]) if segments.shape[1] > 1 else segments
                likely = np.unique(pairs[known[_low(pairs)]])
                low, high = np.searchsorted(minima, likely, "left"), np.searchsorted(minima, likely, "right")
                found.update(int(i) for a, b in zip(low, high) for i in items[a:b])
        return found


def _passes(items: Iterable[tuple[int, bytes | None]]) -> Iterator[list[tuple[int, bytes | None]]]:
    """Items in lists of at most ``PASS_BYTES``; a larger item is alone in its list."""
    some, size = [], 0
    for item, text in items:
        cost = 2 * len(text or b"") + 16 * MINIMA
        if some and size + cost > PASS_BYTES:
            yield some
            some, size = [], 0
        some.append((item, text))
        size += cost
    if some:
        yield some


def _search(batches: Iterator[pa.RecordBatch], index, words: int, share: float) -> Iterator[pa.RecordBatch]:
    items = index.value
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
            shingles = _shingles(text, words)
            candidates = items.candidates(shingles)
            whole = np.unique(shingles) if candidates else shingles
            for i in sorted(candidates):
                item, wanted = items.items[i]
                shared = len(np.intersect1d(wanted, whole, assume_unique=True))
                if shared >= share * len(wanted):
                    rows.append((doc_id, item, shared, shared / len(wanted)))
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.float64()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "n_shared", "containment"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, words: int = 5, share: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``share`` of the shingles.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``;
    other columns are ignored. Rows without text or words match nothing. An item of
    fewer than ``words`` words is one shingle and is found only in a document of just
    these words. Repeated rows are each reported.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    items = benchmark.select("item_id", F.encode("text", "UTF-8")).toLocalIterator()
    found = spark.createDataFrame([], _RESULT)
    for some in _passes((item, text and bytes(text)) for item, text in items):
        index = spark.sparkContext.broadcast(ItemIndex(some, words))
        found = found.unionByName(docs.mapInArrow(lambda b, i=index: _search(b, i, words, share), _RESULT))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    matches = saved(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(broadcast_if_small(matches), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return benchmark_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
