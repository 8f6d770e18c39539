"""Words of a text and their n-grams as 64-bit hashes, computed with numpy inside a task.

Words are runs of bytes other than ASCII white space; A-Z are lower-cased. Two
words, or two runs of words, are taken as equal when their 64-bit hashes are.
"""

from __future__ import annotations

import numpy as np

PIECE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


class _Powers:
    """Powers of the odd base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up))
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = _SPACE[np.frombuffer(data, dtype=np.uint8)]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[::2], edges[1::2]


def count_words(data: bytes | None) -> int:
    """How many words ``data`` has, without a copy of them."""
    codes, total, gap_before = np.frombuffer(data or b"", dtype=np.uint8), 0, True
    for start in range(0, len(codes), PIECE_BYTES):
        gap = _SPACE[codes[start : start + PIECE_BYTES]]
        total += int(np.count_nonzero(gap[:-1] > gap[1:])) + bool(gap_before and not gap[0])
        gap_before = gap[-1]
    return total


def _pieces(data: bytes):
    """The bytes cut behind white space into pieces of about a megabyte."""
    start = 0
    while len(data) - start > PIECE_BYTES:
        tail = np.frombuffer(data, dtype=np.uint8, offset=start + PIECE_BYTES)
        ahead = next(
            (i + int(np.argmax(hit)) for i in range(0, len(tail), PIECE_BYTES)
             if (hit := _SPACE[tail[i : i + PIECE_BYTES]]).any()),
            len(tail),
        )
        end = start + PIECE_BYTES + ahead
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(data: bytes | None) -> np.ndarray:
    """One hash per word of UTF-8 ``data``, in order; none for missing or blank text."""
    found = []
    for piece in _pieces((data or b"").lower()):
        starts, ends = word_spans(piece)
        if len(starts):
            _Powers.reach(len(piece))
            sums = np.zeros(len(piece) + 1, dtype=np.uint64)
            np.cumsum(_BYTE[np.frombuffer(piece, dtype=np.uint8)] * _Powers.up[: len(piece)], out=sums[1:])
            found.append(mix((sums[ends] - sums[starts]) * _Powers.down[starts]))
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` words; with fewer words, the whole sequence as one run."""
    if not len(words):
        return words
    n = min(n, len(words))
    total, width = words, 1
    for bit in f"{n:b}"[1:]:
        total = total[:-width] * np.uint64(pow(int(_STEP), width, 2**64)) + total[width:]
        width *= 2
        if bit == "1":
            total = total[:-1] * _STEP + words[width:]
            width += 1
    return mix(total)


def shingle_set(data: bytes | None, n: int) -> np.ndarray:
    """The distinct ``n``-word shingles of a text as sorted hashes."""
    return np.unique(ngram_hashes(word_hashes(data), n))
