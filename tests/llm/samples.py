"""Small invented tables for the text operators."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

#: Names that operators give to result columns; inputs may have them already.
CLASHING = ("component_id", "kept", "score", "shard", "slot", "spans", "row", "count", "cell", "words", "node", "text_key")

_LETTERS = str.maketrans("0123456789", "abcdefghij")


def prose(seed: int, words: int, vocabulary: int = 4000) -> str:
    """Random words that no other seed repeats in the same order."""
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}".translate(_LETTERS) for _ in range(words))


def changed(text: str, seed: int, edits: int) -> str:
    """``text`` with some words replaced."""
    pick, words = random.Random(seed), text.split(" ")
    for at in pick.sample(range(len(words)), edits):
        words[at] = f"edit{seed}x{at}"
    return " ".join(words)


def documents(spark, rows, clashing: bool = False):
    """A ``documents`` table of ``(doc_id, text)`` or ``(doc_id, text, source)``."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "host", len(r[1] or "")) for r in rows]
    df = spark.createDataFrame(full, DOCS)
    if clashing:
        from pyspark.sql import functions as F

        df = df.select("*", *(F.lit("taken").alias(name) for name in CLASHING))
    return df


def odd_rows():
    """Null ids, texts and sources, blank, tiny and very long texts, and repeated rows."""
    long = prose(1, 60_000)
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, long), (5, long), (6, long, None), (None, prose(2, 80)),
        (None, None, None), (7, prose(2, 80)), (8, "é" * 50_000), (9, "same same same " * 500), (10, "12 " * 5000),
    ]
