"""Passages that occur in several documents, by a sparse suffix array.

A suffix array of all words would hold one row per word. Here only the suffixes at
minimiser positions are kept: in every run of consecutive short word n-grams, the one
with the smallest hash. Equal passages have equal minimisers, so every passage of the
least length has a kept suffix near its start, at the same place in every copy. Suffixes
whose first words (the seed) occur in several documents are sorted by the words that
follow and by those before, neighbours are compared, and each match is extended to the
left and to the right as far as another document agrees.

A seed that very many documents hold is not sorted in one task: its passages are
grouped by all their words instead, which finds the same matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_lake.llm.frames import broadcast_if_small, cells_for, saved, table, texts
from order_lake.llm.shingles import ngram_hashes, word_hashes, word_spans

MIN_WORDS = 50
#: Words of the n-grams that select positions, and n-grams of which one is selected.
GRAM = 5
REACH = 16
#: Suffixes that one task sorts, and documents up to which a seed stays in one task.
CELL_ROWS = 20_000
SEED_DOCS = 5_000

_SUFFIX = "seed long, text_key long, word int, left binary, right binary"
_PASSAGE = "passage long, text_key long, first int"
_SPAN = "text_key long, first_word int, n_words int, start int, end int"


def minimisers(words: np.ndarray) -> np.ndarray:
    """For every run of ``REACH`` n-grams, the place of the smallest hash, the first of equals."""
    grams = ngram_hashes(words, GRAM)
    if len(words) < GRAM + REACH - 1:
        return np.empty(0, dtype=np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(grams, REACH)
    return runs.argmin(axis=1) + np.arange(len(runs))


def seeds(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Kept suffixes of a text: start word, and hash of as many words as a passage surely has from there."""
    if len(words) < min_words:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    length = min_words - REACH + 1
    starts = np.unique(minimisers(words)[: len(words) - min_words + 1])
    found = ngram_hashes(words, length)[starts].view(np.int64)
    if (found[1:] != found[:-1]).all():
        return starts, found
    # Words that repeat without end give suffixes in a row that agree in all words a passage can reach.
    # One in every ``length`` words and the last of the row stand for them: their passages leave no gap.
    around = length + 2 * (REACH - 1)
    whole = ngram_hashes(words, around)
    at = starts - (REACH - 1)
    inside = (at >= 0) & (at <= len(words) - around)
    whole = whole[np.clip(at, 0, len(whole) - 1)]
    new = np.r_[True, ~inside[1:] | ~inside[:-1] | (whole[1:] != whole[:-1])]
    block = (starts - starts[new][np.cumsum(new) - 1]) // length
    kept = new | np.r_[True, block[1:] != block[:-1]] | np.r_[new[1:], True]
    return starts[kept], found[kept]


def _seed_rows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(seeds(word_hashes(text), min_words)[1], return_counts=True) for text in texts(batch)]
        keys = np.repeat(batch.column("text_key").to_numpy(), [len(hashes) for hashes, _ in found])
        hashes, times = (np.concatenate([keys[:0], *(x[i] for x in found)]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(keys), pa.array(times)], ["seed", "text_key", "times"])


def _suffixes(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Suffixes with a shared seed, and the words on both sides as 4-byte hashes, nearest first."""
    length = min_words - REACH + 1
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    for batch in batches:
        rows = []
        for key, shared, text in zip(batch.column("text_key").to_pylist(), batch.column("seeds").to_pylist(), texts(batch)):
            words = word_hashes(text)
            shared = set(shared)
            short = (words >> np.uint64(32)).astype(">u4")
            for start, seed in zip(*(x.tolist() for x in seeds(words, min_words))):
                if seed in shared:
                    left = short[max(0, start - REACH + 1) : start][::-1]
                    right = short[start + length : start + min_words]
                    rows.append((seed, key, start, left.tobytes(), right.tobytes()))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["seed", "text_key", "word", "left", "right"])


def _frequent_passages(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Every run of ``min_words`` words that belongs to one of the given seeds, as a hash with its start."""
    for batch in batches:
        hashes, firsts = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int32)]
        for wanted, text in zip(batch.column("seeds"), texts(batch)):
            words = word_hashes(text)
            seed = ngram_hashes(words, min_words - REACH + 1).view(np.int64)
            first = np.flatnonzero(np.isin(seed[minimisers(words)[: len(words) - min_words + 1]], wanted.values.to_numpy()))
            hashes.append(ngram_hashes(words, min_words).view(np.int64)[first])
            firsts.append(first.astype(np.int32))
        keys = np.repeat(batch.column("text_key").to_numpy(), [len(first) for first in firsts[1:]])
        columns = [pa.array(c) for c in (np.concatenate(hashes), keys, np.concatenate(firsts))]
        yield pa.RecordBatch.from_arrays(columns, ["passage", "text_key", "first"])


def _alike(cell: pa.Table, side: str) -> np.ndarray:
    """Groups of suffixes that agree in their seed and in the next 0, 1, ... words on one side.

    Sorted neighbours are compared word by word. Row ``n`` numbers the groups for ``n`` words;
    a suffix with fewer words on that side is alone.
    """
    order = pc.sort_indices(cell, sort_keys=[("seed", "ascending"), (side, "ascending")]).to_numpy()
    words = np.empty((len(order), REACH), dtype=np.int64)
    words[:] = -1 - np.arange(len(order))[:, None]
    for i, value in enumerate(cell.column(side).take(pa.array(order)).to_pylist()):
        found = np.frombuffer(value, dtype=">u4")
        words[i, : len(found)] = found
    common = (words[1:] != words[:-1]).argmax(axis=1)
    seed = cell.column("seed").to_numpy()[order]
    common[seed[1:] != seed[:-1]] = -1
    groups = np.zeros((REACH, len(order)), dtype=np.int64)
    groups[:, order[1:]] = np.cumsum(common < np.arange(REACH)[:, None], axis=1)
    return groups


def _match(cell: pa.Table, min_words: int) -> pa.Table:
    """Extend every suffix to the passages around it that another text holds too."""
    word, text = cell.column("word").to_numpy(), cell.column("text_key").to_numpy()
    left, right = _alike(cell, "left"), _alike(cell, "right")
    first, last = word.copy(), word.copy()
    for before in range(REACH):
        passage = left[before] * len(word) + right[REACH - 1 - before]
        order = np.argsort(passage)
        starts = np.flatnonzero(np.r_[True, np.diff(passage[order]) != 0])
        several = np.minimum.reduceat(text[order], starts) != np.maximum.reduceat(text[order], starts)
        found = order[np.repeat(several, np.diff(np.r_[starts, len(order)]))]
        first[found] = word[found] - before
        last[found] = np.maximum(last[found], word[found] - before + min_words)
    found = last > first
    return pa.table({"text_key": text[found], "first": first[found], "last": last[found]})


def _in_several_texts(passages: DataFrame) -> DataFrame:
    """The rows of a saved table of ``passage`` and ``text_key`` whose passage several texts hold.

    Passages with very many rows are found by a broadcast, so that no task gets all rows of one.
    """
    held = passages.groupBy("passage").agg(
        F.min("text_key").alias("low"), F.max("text_key").alias("high"), F.count("*").alias("times")
    )
    held = saved(held.where("low < high").select("passage", (F.col("times") > CELL_ROWS).alias("often")), "held")
    marked = passages.join(broadcast_if_small(held.where("often")), "passage", "left")
    seldom = marked.where("often is null").drop("often").join(held.where("not often"), "passage")
    return marked.where("often").unionByName(seldom).drop("often")


def _joined(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching spans as one."""
    order = np.argsort(first)
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.r_[True, first[1:] > last[:-1]][: len(first)]
    return first[new], last[np.r_[new[1:], True][: len(first)]]


def _spans(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Matches of a text joined, with their place in code points; a copied text as a whole."""
    for batch in batches:
        rows = []
        for key, copied, matches, text in zip(
            batch.column("text_key").to_pylist(), batch.column("copied").to_pylist(), batch.column("matches"), texts(batch)
        ):
            starts, ends = word_spans(text)
            if copied:
                spans = [(0, len(starts))] if len(starts) >= min_words else []
            else:
                spans = zip(*(x.tolist() for x in _joined(*(matches.values.field(i).to_numpy() for i in (0, 1)))))
            for first, last in spans:
                start = len(text[: starts[first]].decode())
                rows.append((key, first, last - first, start, start + len(text[starts[first] : ends[last - 1]].decode())))
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32()]
        arrays = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)]
        yield pa.RecordBatch.from_arrays(arrays, ["text_key", "first_word", "n_words", "start", "end"])


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that another row of ``docs`` holds too.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are compared
    without regard to white space and to the case of A-Z. Returns one row per passage
    and document: ``doc_id``, ``first_word``, ``n_words``, and ``start`` and ``end`` in
    code points. Overlapping passages are joined. What repeats only within one text is
    not reported; null, empty and shorter texts have no passage. Equal texts, also of
    repeated rows, are passages as a whole. ``min_words`` is at least 20.
    """
    keyed = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    ids = saved(keyed.select("doc_id", "text_key"), "ids")
    copies = saved(
        ids.groupBy("text_key").agg(F.min("doc_id").alias("original"), F.count("*").alias("copies")).where("copies > 1"),
        "copies",
    )
    once = (
        keyed.join(broadcast_if_small(copies), "text_key", "left")
        .where("copies is null or doc_id <=> original")
        .select("text_key", F.col("copies").isNotNull().alias("copied"), "text")
    )
    found = saved(
        once.select("text_key", "text").mapInArrow(lambda rows: _seed_rows(rows, min_words), "seed long, text_key long, times long"),
        "seeds",
    )
    shared = saved(found.groupBy("seed").agg(F.count("*").alias("texts"), F.sum("times").alias("times")).where("texts > 1"), "shared")
    frequent = F.col("texts") > SEED_DOCS
    by_text = saved(
        found.join(shared, "seed").groupBy("text_key").agg(F.collect_list(F.struct("seed", frequent.alias("frequent"))).alias("seeds")), "by_text"
    )
    wanted = saved(by_text.select("text_key").union(copies.select("text_key")).distinct(), "wanted")
    passages = saved(once.join(broadcast_if_small(wanted), "text_key").dropDuplicates(["text_key"]), "texts")

    def holding(often: bool) -> DataFrame:
        own = F.filter("seeds", lambda x: x["frequent"] == F.lit(often))["seed"]
        chosen = by_text.select("text_key", own.alias("seeds")).where("size(seeds) > 0")
        return passages.join(chosen, "text_key").select("text_key", "seeds", "text")

    cells = cells_for(shared.agg(F.sum("times")).first()[0] or 0, CELL_ROWS)
    suffixes = holding(False).mapInArrow(lambda rows: _suffixes(rows, min_words), _SUFFIX)
    matches = suffixes.groupBy(F.pmod(F.xxhash64("seed"), F.lit(cells)).alias("cell")).applyInArrow(
        lambda cell: _match(cell, min_words), "text_key long, first int, last int"
    )
    if not shared.where(frequent).isEmpty():
        often = saved(holding(True).mapInArrow(lambda rows: _frequent_passages(rows, min_words), _PASSAGE), "frequent")
        matches = matches.union(_in_several_texts(often).selectExpr("text_key", "first", f"first + {min_words} as last"))
    matches = matches.groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("matches"))
    spans = passages.join(matches, "text_key", "left").where("copied or matches is not null").mapInArrow(
        lambda rows: _spans(rows, min_words), _SPAN
    )
    return ids.join(spans, "text_key").drop("text_key")


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages of 50 words or more that several documents hold."""
    return repeated_passages(table(spark, tables_dir, "documents"))
