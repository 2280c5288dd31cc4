"""Document quality scoring by k-nearest-neighbour voting over labelled examples.

Each text is a bag of terms from three feature groups: words, bytes, and word shapes (length, first and last
character class, and whether the word occurred recently). Latent semantic analysis of the labelled texts reduces the
term counts to low-dimensional vectors. The labelled vectors are broadcast, and documents are compared with all of
them by cosine similarity, one block at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import ragged
from wickline.llm.batches import select_id_and_text, map_texts, apply_text_udf
from wickline.llm.texts import TextBatch, WordBatch
from wickline.scratch import materialize

# Index ranges of the word, byte and word shape features in a term count vector.
WORD_TERMS = slice(0, 2048)
BYTE_TERMS = slice(2048, 2304)
FORM_TERMS = slice(2304, 2496)
NUM_TERMS = FORM_TERMS.stop
RECENT_WORDS = 4

_MAX_BLOCK_CELLS = 2**19
# Similarities within this tolerance are tied, so results do not depend on the matrix product's summation order.
_TIE_TOLERANCE = 1e-9


def _character_classes() -> np.ndarray:
    """Build a byte lookup table: 0 for lowercase and non-ASCII, 1 for uppercase, 2 for digits and 3 otherwise."""
    ascii_classes = [
        0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3
        for c in map(chr, range(128))
    ]
    return np.array(ascii_classes + [0] * 128, np.uint8)


def _word_shape_features(
    texts: TextBatch, words: WordBatch, rows: np.ndarray
) -> np.ndarray:
    recurrence = np.zeros(len(rows), np.uint8)
    for lag in range(RECENT_WORDS, 0, -1):
        is_repeat = (words.hashes[lag:] == words.hashes[:-lag]) & (
            rows[lag:] == rows[:-lag]
        )
        recurrence[lag:][is_repeat] = 1 if lag > 1 else 2
    classes = _character_classes()
    length_bucket = np.minimum((words.ends - words.starts) >> 2, 3).astype(np.uint8)
    return (
        recurrence << 6
        | length_bucket << 4
        | classes[texts.data[words.starts]] << 2
        | classes[texts.data[words.ends - 1]]
    )


def term_counts(texts: TextBatch) -> np.ndarray:
    """Return a term count matrix with one row per text. Texts are not truncated."""
    words = WordBatch.between_spaces(texts)
    rows = ragged.parent_indices(words.offsets)
    word_indices = rows * NUM_TERMS + (words.hashes & (WORD_TERMS.stop - 1)).view(
        np.int64
    )
    shape_indices = (
        rows * NUM_TERMS + FORM_TERMS.start + _word_shape_features(texts, words, rows)
    )
    counts = np.bincount(
        np.concatenate((word_indices, shape_indices)), minlength=len(texts) * NUM_TERMS
    ).reshape(len(texts), NUM_TERMS)
    for row, text in enumerate(np.split(texts.data, texts.offsets[1:])[:-1]):
        counts[row, BYTE_TERMS] = np.bincount(text, minlength=256)
    return counts.astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-30)[
        :, None
    ]
    return vectors


def _apply_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Convert counts to sublinear TF-IDF weights in place, normalising each feature group so all contribute equally."""
    np.sqrt(counts, out=counts)
    counts *= idf
    for feature_group in (WORD_TERMS, BYTE_TERMS, FORM_TERMS):
        _l2_normalize(counts[:, feature_group])
    return counts


def _randomized_svd(weights: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors by randomised subspace iteration (Halko, Martinsson and Tropp, 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (NUM_TERMS, dimensions + 16), np.float32
    )
    for _ in range(3):
        basis = np.linalg.qr(weights.T @ np.linalg.qr(weights @ basis).Q).Q
    return basis @ np.linalg.svd(weights @ basis, full_matrices=False).Vh[:dimensions].T


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the IDF weights, the LSA projection, and the training examples' unit vectors and labels."""

    rarity: np.ndarray
    directions: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int
    ) -> QualityModel:
        idf = (
            1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
        ).astype(np.float32)
        weights = _apply_tfidf(counts, idf)
        components = _randomized_svd(weights, dimensions)
        examples = _l2_normalize((weights @ components).astype(float))
        return cls(
            idf,
            components.astype(float),
            examples,
            labels.astype(float),
            min(neighbours, len(labels)),
        )

    def embed(self, texts: TextBatch) -> np.ndarray:
        return _l2_normalize(
            _apply_tfidf(term_counts(texts), self.rarity) @ self.directions
        )

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        similarities = vectors @ self.examples.T
        kth_similarity = np.partition(similarities, -self.neighbours, axis=1)[
            :, -self.neighbours
        ]
        neighbour_indices = np.flatnonzero(
            similarities
            >= np.maximum(kth_similarity - _TIE_TOLERANCE, _TIE_TOLERANCE)[:, None]
        )
        (rows, example_indices), weights = (
            np.divmod(neighbour_indices, len(self.examples)),
            similarities.ravel()[neighbour_indices],
        )
        total_weight = np.bincount(rows, weights, len(vectors))
        positive_weight = np.bincount(
            rows, weights * self.labels[example_indices], len(vectors)
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=np.full(len(vectors), self.labels.mean()),
            where=total_weight > 0,
        )

    def scores(self, texts: TextBatch) -> pa.Array:
        if not len(self.labels):
            return pa.array(np.full(len(texts), 0.5))
        vectors = self.embed(texts)
        block_size = max(_MAX_BLOCK_CELLS // len(self.labels), 1)
        block_scores = [
            self._vote(vectors[start : start + block_size])
            for start in range(0, len(vectors), block_size)
        ]
        return pa.array(np.concatenate(block_scores).round(9))

    def column(self, spark: SparkSession) -> Column:
        """Return a column expression that scores each row's `text`."""
        return apply_text_udf(spark, self.scores, "double")


def _sparse_counts(rows: pa.RecordBatch, texts: TextBatch) -> list:
    counts = term_counts(texts)
    row_indices, term_indices = np.nonzero(counts)
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    terms = ragged.to_list_array(term_indices.astype(np.int16), offsets)
    values = ragged.to_list_array(counts[row_indices, term_indices], offsets)
    return [rows["doc_id"], rows["label"], terms, values]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
    neighbours: int = 9,
) -> QualityModel:
    """Fit on the documents labelled 0 or 1 in `labels` (`doc_id`, `quality`), using only their text as features.

    At most `max_examples` documents are sampled deterministically by a hash of the id. This bounds the size of the
    model, which is all that is collected and broadcast. Labels that are null, have another value or match no document
    are ignored. Multiple labels for an id are averaged, and rows with the same id are deduplicated to one example.
    """
    texts = select_id_and_text(docs)
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("quality").cast("double")
    ).filter("quality IN (0, 1)")
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = materialize(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples),
        "examples",
    )

    schema = "doc_id long, label double, terms array<short>, counts array<float>"
    features_df = map_texts(
        texts.join(F.broadcast(sampled_labels), "doc_id"), _sparse_counts, schema
    )
    deduplicated_df = features_df.groupBy("doc_id").agg(
        F.min(F.struct("label", "terms", "counts")).alias("bag")
    )
    examples = deduplicated_df.select("doc_id", "bag.*").toArrow().sort_by("doc_id")

    terms, offsets = ragged.from_list_array(examples["terms"].combine_chunks())
    counts = np.zeros((examples.num_rows, NUM_TERMS), np.float32)
    counts[ragged.parent_indices(offsets), terms] = ragged.from_list_array(
        examples["counts"].combine_chunks()
    )[0]
    return QualityModel.from_counts(
        counts, examples["label"].to_numpy(), dimensions, neighbours
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `predicted` (1 if score >= 0.5) per row, including duplicates and null ids.

    The score is the mean label of the k nearest examples, weighted by cosine similarity and including ties with the
    k-th. A text with no similar example, such as a null or empty one, gets the mean of all labels, and a model without
    examples returns 0.5. Long texts are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    scored_df = docs.select(
        F.col("doc_id").cast("long"), model.column(docs.sparkSession).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving all columns. No shuffle is required."""
    return docs.filter(model.column(docs.sparkSession) >= threshold)
