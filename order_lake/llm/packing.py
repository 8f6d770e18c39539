"""Documents packed into training sequences: best fit that keeps like texts apart.

Open sequences are ordered by the room they have left and carry one bitmap each of
the sources and duplicate clusters they hold. A piece takes the tightest sequence
that has room and shares neither with it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_lake.llm.frames import cells_for, saved, table, texts
from order_lake.llm.near_duplicates import near_duplicates
from order_lake.llm.shingles import count_words, word_spans

#: Words of one training sequence.
CAPACITY = 2048
#: Pieces that one task packs together.
GROUP_ROWS = 4096
#: Bytes of text after which a task hands on the pieces it has cut.
BATCH_BYTES = 1 << 24

_PLACES = "doc_id long, piece int, first_word long, n_words int, text_key long, sequence_id long, place int"
_RESULT = "doc_id long, piece int, first_word long, n_words int, sequence_id long, place int, text string"


def best_fit(pieces: Iterable[tuple[int, int, int]], capacity: int) -> list[tuple[int, int]]:
    """``(bin, place)`` for every piece ``(length, source bit, cluster bit)``, in the given order.

    A piece goes to the bin with the least sufficient room among those without its
    source and cluster; ties go to the oldest bin. It opens a bin if there is none.
    """
    room: list[tuple[int, int]] = []
    sources: list[int] = []
    clusters: list[int] = []
    held: list[int] = []
    placed = []
    for length, source, cluster in pieces:
        at = bisect_left(room, (length, -1))
        while at < len(room) and (sources[room[at][1]] & source or clusters[room[at][1]] & cluster):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(held)
            sources.append(0)
            clusters.append(0)
            held.append(0)
        placed.append((chosen, held[chosen]))
        sources[chosen] |= source
        clusters[chosen] |= cluster
        held[chosen] += 1
        if left > length:
            insort(room, (left - length, chosen))
    return placed


def _pack(group: pa.Table, capacity: int) -> pa.Table:
    group = group.sort_by([("n_words", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("text_key", "ascending")])
    sources, likes = {}, {}

    def bit(seen: dict, value) -> int:
        return 1 << seen.setdefault(value, len(seen))

    source = [bit(sources, value) for value in group.column("source").to_pylist()]
    like = [bit(likes, ("text", value)) for value in group.column("text_key").to_pylist()]
    for i, clusters in enumerate(group.column("clusters").to_pylist()):
        for value in clusters or ():
            like[i] |= bit(likes, value)
    placed = best_fit(zip(group.column("n_words").to_pylist(), source, like), capacity)
    first = group.column("group")[0].as_py() << 32
    bins, places = np.array(placed, dtype=np.int64).T
    return group.select(["doc_id", "piece", "first_word", "n_words", "text_key"]).append_column(
        "sequence_id", pa.array(bins + first)
    ).append_column("place", pa.array(places.astype(np.int32)))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total = pa.array([count_words(text) for text in texts(batch)], pa.int64())
        yield batch.select(["doc_id", "source", "text_key"]).append_column("total", total)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per piece with its text; the pieces of a document in order give its text, white space included."""
    schema = pa.schema([
        ("doc_id", pa.int64()), ("piece", pa.int32()), ("first_word", pa.int64()), ("n_words", pa.int32()),
        ("sequence_id", pa.int64()), ("place", pa.int32()), ("text", pa.string()),
    ])
    for batch in batches:
        rows, size = [], 0
        for pieces, text in zip(batch.column("pieces"), texts(batch)):
            pieces = pieces.as_py()
            starts = word_spans(text)[0] if any(p["piece"] for p in pieces) else ()
            for p in pieces:
                end = p["first_word"] + p["n_words"]
                start = starts[p["first_word"]] if p["piece"] else 0
                part = text and text[start : starts[end] if end < len(starts) else len(text)]
                rows.append(p | {"text": part})
                size += len(part or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def pack(docs: DataFrame, capacity: int = CAPACITY, clusters: DataFrame | None = None) -> DataFrame:
    """Place whole documents in sequences of at most ``capacity`` words.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. A text
    longer than a sequence is cut into full pieces and a rest, and no word is lost.
    Returns one row per piece: ``text`` is what it holds, ``first_word`` and ``n_words``
    say which words of the given text these are, ``sequence_id`` and ``place`` where they
    go. No sequence holds
    two pieces of one source or two equal texts; rows without a source count as one
    source. A text without words takes a place of length 0. ``clusters`` (``doc_id``,
    ``component_id``) names groups of documents that are kept apart like equal texts.
    """
    measured = saved(
        docs.select("doc_id", F.col("source").cast("string"), F.xxhash64("text").alias("text_key"), "text")
        .mapInArrow(_measure, "doc_id long, source string, text_key long, total long"),
        "lengths",
    )
    if clusters is None:
        measured = measured.withColumn("clusters", F.lit(None).cast("array<long>"))
    else:
        own = clusters.groupBy("doc_id").agg(F.collect_set("component_id").alias("clusters"))
        measured = saved(measured.join(own, "doc_id", "left"), "clustered")
    pieces = measured.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("total") / capacity).cast("int") - 1, F.lit(0))))
    ).withColumn("first_word", F.col("piece").cast("long") * capacity)
    pieces = pieces.withColumn("n_words", F.least(F.col("total") - F.col("first_word"), F.lit(capacity)).cast("int"))
    groups = cells_for(pieces.count(), GROUP_ROWS)
    placed = (
        pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "text_key"), F.lit(groups)))
        .drop("total")
        .groupBy("group")
        .applyInArrow(lambda group: _pack(group, capacity), _PLACES)
    )
    # Rows that agree in both keys have the same text, so any of them serves all their pieces.
    keys = ["id_key", "text_key"]
    places = F.struct("doc_id", "piece", "first_word", "n_words", "sequence_id", "place")
    by_text = placed.withColumn("id_key", F.xxhash64("doc_id")).groupBy(keys).agg(F.collect_list(places).alias("pieces"))
    own = docs.select(F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key"), "text").dropDuplicates(keys)
    return own.join(by_text, keys).select("pieces", "text").mapInArrow(_cut, _RESULT)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words, near duplicates apart."""
    docs = table(spark, tables_dir, "documents")
    return pack(docs, clusters=near_duplicates(docs))
