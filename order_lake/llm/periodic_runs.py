"""Stretches of text that repeat themselves, found by string synchronising sets.

A run is a stretch of consecutive words in which words one period apart are equal.
For periods of at least ``tau`` and less than twice that, for ``tau`` a power of two, only a
few positions are looked at: those where a hash of the next ``tau`` words is the
smallest within ``tau`` positions. Whether a position is selected depends on the
``2 * tau`` words behind it alone, so a run selects the same places in each of its
repeats, and two selected places with equal words behind them propose their distance as
a period. Regions of a much smaller period would select every position or none; they
are known from the smaller scales by then and are left out. Below ``FIRST_SCALE`` words
every period is tried at every position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_lake.llm.frames import texts
from order_lake.llm.shingles import mix

#: Repeats, and words, that a run has at least.
REPEATS = 4
LEAST_WORDS = 6
#: The smallest scale with selected positions; smaller periods are compared word by word.
FIRST_SCALE = 8
#: Words that are searched at once; a longer text is searched alone.
SLICE_WORDS = 1 << 19

_NOWHERE = np.uint64(2**64 - 1)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_RESULT = "doc_id long, text string, runs array<struct<start: long, length: long, period: long>>"


def _equal_ahead(words: np.ndarray, a: int, b: int) -> int:
    """How many words from ``b`` on equal those from ``a`` on; ``a < b``."""
    done, size = 0, 64
    while b + done < len(words):
        other = words[b + done : b + done + size]
        differ = words[a + done : a + done + len(other)] != other
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + len(other), 2 * size
    return done


def _proposals(words: np.ndarray, bounds: np.ndarray, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """``(position, period)`` from equal contexts, for periods from ``FIRST_SCALE`` words on, smaller ones first.

    ``known`` is extended by the caller with the runs that the proposals lead to.
    """
    at, scale = np.arange(len(words)), 1
    names = mix(words.view(np.uint64))
    sizes = np.repeat(np.diff(bounds), np.diff(bounds))
    while True:
        if scale >= FIRST_SCALE:
            keep = sizes[at[: len(names)]] >= REPEATS * scale
            at, names = at[: len(names)][keep], names[keep]
        if len(names) <= 2 * scale:
            return
        contexts = mix(names[:-scale] * _STEP + names[scale:])
        if scale >= FIRST_SCALE:
            edges = np.zeros(len(words) + 1, dtype=np.int32)
            small = np.array([(s, e) for s, e, q in known if 4 * q <= scale <= e - s], dtype=np.int64).reshape(-1, 2)
            np.add.at(edges, small[:, 0], 1)
            np.add.at(edges, small[:, 1] - scale + 1, -1)
            marks = np.where(np.cumsum(edges)[at] > 0, _NOWHERE, names)
            least, width = marks, 1
            while width < scale:
                least, width = np.minimum(least[:-width], least[width:]), 2 * width
            least = np.minimum(least[:-1], least[1:])
            picked = np.flatnonzero(((marks[:-scale] == least) | (marks[scale:] == least)) & (least != _NOWHERE))
            order = np.argsort(contexts[picked], kind="stable")
            context, place = contexts[picked][order], at[picked[order]]
            gap = np.diff(place)
            found = np.flatnonzero((context[1:] == context[:-1]) & (gap >= scale) & (gap < 2 * scale))
            found = found[np.lexsort((place[found], gap[found]))]
            yield from zip(place[found].tolist(), gap[found].tolist())
        names, scale = contexts, 2 * scale


def find_runs(words: np.ndarray, bounds: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, smallest period)`` of ``words`` (64-bit integers), by start and period.

    A run holds ``REPEATS`` periods and ``LEAST_WORDS`` words at least, and no word beside it
    continues it. Several texts may follow one another: each ends with a value that
    occurs nowhere else, and ``bounds`` are their first positions and the end.
    """
    known: list[tuple[int, int, int]] = []
    extents = set()

    def note(start: int, end: int, period: int) -> None:
        # A multiple of a period has the same extent and comes later.
        if end - start >= max(LEAST_WORDS, REPEATS * period) and (start, end) not in extents:
            extents.add((start, end))
            known.append((start, end, period))

    for period in range(1, min(FIRST_SCALE, len(words))):
        same = np.zeros(len(words) - period + 2, dtype=bool)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        for start, end in edges[np.diff(edges)[:, 0] >= (REPEATS - 1) * period].tolist():
            note(start, end + period, period)
    seen: dict[int, int] = {}
    backwards = words[::-1]
    for at, period in _proposals(words, np.array([0, len(words)]) if bounds is None else bounds, known):
        if at < seen.get(period, 0):
            continue
        seen[period] = at + _equal_ahead(words, at, at + period)
        start = at - _equal_ahead(backwards, len(words) - at - period, len(words) - at)
        note(start, seen[period] + period, period)
    return sorted((start, end - start, period) for start, end, period in known)


def _slices(batch: pa.RecordBatch) -> Iterator[list[list[bytes]]]:
    """The words of every text, some texts at a time."""
    some, size = [], 0
    for text in texts(batch):
        some.append((text or b"").split())
        size += len(some[-1])
        if size >= SLICE_WORDS:
            yield some
            some, size = [], 0
    yield some


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        done = 0
        for some in _slices(batch):
            bounds = np.cumsum([0, *(len(words) + 1 for words in some)])
            codes = np.empty(bounds[-1], dtype=np.int64)
            for start, words in zip(bounds.tolist(), some):
                codes[start : start + len(words)] = np.fromiter(map(hash, words), np.int64, len(words))
            codes[bounds[1:] - 1] = np.random.default_rng(len(codes)).integers(-(2**63), 2**63, len(some))
            runs: list[list[dict]] = [[] for _ in some]
            for start, length, period in find_runs(codes, bounds):
                text = int(np.searchsorted(bounds, start, side="right")) - 1
                runs[text].append({"start": start - int(bounds[text]), "length": length, "period": period})
            kept = []
            for words, own in zip(some, runs):
                if own:
                    keep = np.ones(len(words), dtype=bool)
                    for run in own:
                        keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(done, len(some)), pa.array(kept, pa.string()), pa.array(runs, kind)],
                ["doc_id", "text", "runs"],
            )
            done += len(some)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text and keep one period of each.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``text`` (the words that are left, one space between them) and
    ``runs`` (``start`` and ``length`` in words of the given text, smallest ``period``),
    by start and period. Words are runs of characters other than ASCII white space, and
    case counts. A word goes if any run holds it behind that run's first period. A null
    or blank text has no runs and becomes an empty text. A text is searched as a whole,
    however long, by one task; repeated rows and null ids are treated like any other.
    """
    return docs.select("doc_id", "text").mapInArrow(_collapse, _RESULT)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs, the longest one, and digests of all runs and of the collapsed text.

    Among runs of one length the first one counts, then the one of the smallest period.
    ``runs_sha256`` is taken over one line ``start,length,period`` per run.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[k].cast("string") for k in ("start", "length", "period"))))
    longest = F.array_min(
        F.transform("runs", lambda r: F.struct((-r["length"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period")))
    )
    found = collapse_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest.alias("top"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
    length = -F.col("top.rank")
    return found.select(
        "doc_id", "n_runs", F.col("top.start").alias("start"), length.alias("length"), F.col("top.period").alias("period"),
        F.expr("-1000 * top.rank div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
