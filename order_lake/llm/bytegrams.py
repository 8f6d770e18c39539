"""Counts of hashed byte trigrams, the terms of the text models."""

from __future__ import annotations

import numpy as np

TERM_BITS = 11
TERMS = 1 << TERM_BITS
#: Bytes that are hashed at once, so a very long text needs no more memory.
PIECE = 1 << 20


def counts(data: bytes | None) -> np.ndarray:
    """How often each of the ``TERMS`` hashed trigrams occurs in ``data``."""
    total = np.zeros(TERMS, dtype=np.int64)
    codes = np.frombuffer(data or b"", dtype=np.uint8)
    for start in range(0, max(0, len(codes) - 2), PIECE):
        x = codes[start : start + PIECE + 2].astype(np.uint32)
        grams = (x[:-2] << np.uint32(16)) | (x[1:-1] << np.uint32(8)) | x[2:]
        hashed = (grams * np.uint32(2654435761)) >> np.uint32(32 - TERM_BITS)
        total += np.bincount(hashed, minlength=TERMS)
    return total
