"""Document quality by nearest labelled neighbours in a latent-semantic space.

Texts become tf-idf vectors over hashed byte trigrams, trigrams of character kinds
and the share of word pairs that repeat. They are projected on the leading singular
directions of the labelled examples. Every document is compared
with every example, a block of documents at a time; the nearest ones vote with
their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_lake.llm.bytegrams import PIECE, TERMS, counts
from order_lake.llm.frames import table, texts
from order_lake.llm.shingles import ngram_hashes, word_hashes

#: Labelled documents that serve as neighbours; the model that every task holds grows with it.
MAX_EXAMPLES = 4096
DIMENSIONS = 96
NEIGHBOURS = 24
#: Power of the similarity that a neighbour's vote weighs.
SHARPNESS = 8
BLOCK = 512
THRESHOLD = 0.7

#: Kinds of bytes: other ASCII, white space, lower case, upper case, digits, stops, symbols, beyond ASCII.
_KIND = np.zeros(256, dtype=np.uint16)
for _kind, _bytes in enumerate((b" \t\n\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?", b"#*$%&|<>"), 1):
    _KIND[list(_bytes)] = _kind
_KIND[128:] = 7
KIND_TERMS = 8**3
REPEAT_LEVELS = 16
#: Where each group of terms ends, and its share of a vector.
GROUPS = ((0, TERMS, 1.0), (TERMS, TERMS + KIND_TERMS, 0.7), (TERMS + KIND_TERMS, TERMS + KIND_TERMS + REPEAT_LEVELS, 0.7))


def terms(text: bytes | None) -> np.ndarray:
    """Logarithms of one plus the counts of all terms of a text."""
    kinds = np.zeros(KIND_TERMS, dtype=np.int64)
    codes = np.frombuffer(text or b"", dtype=np.uint8)
    for start in range(0, max(0, len(codes) - 2), PIECE):
        x = _KIND[codes[start : start + PIECE + 2]]
        kinds += np.bincount(x[:-2] * 64 + x[1:-1] * 8 + x[2:], minlength=KIND_TERMS)
    repeats = np.zeros(REPEAT_LEVELS, dtype=np.int64)
    if len(pairs := ngram_hashes(word_hashes(text), 2)):
        repeats[int((REPEAT_LEVELS - 1) * (1 - len(np.unique(pairs)) / len(pairs)))] = 1
    return np.log1p(np.concatenate([counts(text), kinds, repeats])).astype(np.float16)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [terms(text).tobytes() for text in texts(batch)]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "counts"])


def main_axes(vectors: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` directions in which ``vectors`` reach furthest, by block power iteration.

    Only a few columns are held beside the vectors, no matrix of all pairs of terms.
    """
    basis = np.random.default_rng(0).standard_normal((vectors.shape[1], count + 32)).astype(np.float32)
    for _ in range(12):
        basis, _ = np.linalg.qr(vectors.T @ (vectors @ basis))
    reached = vectors @ basis
    _, turned = np.linalg.eigh(reached.T @ reached)
    return np.ascontiguousarray(basis @ turned[:, ::-1][:, :count])


class NeighbourModel:
    """Unit vectors of labelled examples, and the projection that makes them."""

    def __init__(self, term_counts: np.ndarray, labels: np.ndarray):
        self.labels = labels.astype(np.float32)
        self.prior = float(labels.mean()) if len(labels) else 0.5
        held = (term_counts > 0).sum(axis=0)
        self.weights = np.log((1 + len(labels)) / (1 + held)).astype(np.float32) + 1
        unit = self._unit(term_counts)
        self.axes = main_axes(unit, DIMENSIONS)
        self.examples = self._latent(unit)

    def _unit(self, term_counts: np.ndarray) -> np.ndarray:
        """Weighted unit vectors; an array of 32-bit floats is changed in place, as it may be large."""
        vectors = term_counts.astype(np.float32, copy=False)
        vectors *= self.weights
        for start, end, share in GROUPS:
            group = vectors[:, start:end]
            group *= share / np.maximum(np.linalg.norm(group, axis=1, keepdims=True), 1e-9)
        return vectors

    def project(self, term_counts: np.ndarray) -> np.ndarray:
        return self._latent(self._unit(term_counts))

    def _latent(self, unit: np.ndarray) -> np.ndarray:
        latent = unit @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, term_counts: np.ndarray) -> np.ndarray:
        """Weighted share of label 1 among the nearest examples; the overall share for a text without terms."""
        scores = np.full(len(term_counts), self.prior)
        known = term_counts.any(axis=1)
        if not len(self.labels) or not known.any():
            return scores
        cosine = self.project(term_counts[known]) @ self.examples.T
        few = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosine, few - 1, axis=1)[:, :few]
        votes = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-3) ** SHARPNESS
        scores[known] = (votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1)
        return np.clip(scores, 0, 1)


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> NeighbourModel:
    """A model from at most ``max_examples`` labelled documents, picked by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows with a null are ignored, and
    of several labels of one document the lowest counts. Only the term counts of the
    examples reach Spark's driver, 5 KB each.
    """
    chosen = (
        labels.where("doc_id is not null and label is not null")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("label", "text")
        .mapInArrow(_counts, "label int, counts binary")
        .limit(max_examples)
        .toArrow()
    )
    examples = np.empty((rows.num_rows, GROUPS[-1][1]), dtype=np.float32)
    for i, value in enumerate(rows.column("counts")):
        examples[i] = np.frombuffer(value.as_buffer(), dtype=np.float16)
    return NeighbourModel(examples, rows.column("label").to_numpy())


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            block = batch.slice(start, BLOCK)
            scores = model.value.score(np.stack([terms(text) for text in texts(block)]))
            yield block.drop_columns(["text"]).append_column("score", pa.array(scores, pa.float64()))


def quality_scores(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) for every row of ``docs``.

    Only ``text`` is judged. A null or empty text gets the share of label 1 among
    the examples, or 0.5 without examples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(lambda rows: _score(rows, shared), "doc_id long, score double")


def keep_good(docs: DataFrame, model: NeighbourModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score below ``threshold``; empty texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                scores = shared.value.score(np.stack([terms(text) for text in texts(block)]))
                empty = np.array([not text for text in texts(block)])
                yield block.filter(pa.array((scores >= threshold) | empty))

    return docs.mapInArrow(keep, docs.schema)


def _quarter() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality labels of the documents that are not held out for testing."""
    return table(spark, tables_dir, "labels").where(_quarter() != 2).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from training."""
    docs = table(spark, tables_dir, "documents")
    return quality_scores(docs, fit(docs, training_labels(spark, tables_dir))).select(
        "doc_id", F.coalesce(_quarter() == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
