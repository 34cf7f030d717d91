"""Document quality classifier using similarity-weighted k-nearest neighbours in a latent semantic space.

Each text is represented by three groups of term frequencies: words, character shape trigrams, and
repetition distances. The space is fitted by latent semantic analysis (Deerwester et al., 1990) of the
labelled examples. The examples are broadcast, so scoring takes a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm import texts as tx
from tidegauge.llm.rows import text_or_empty
from tidegauge.llm.tables import held_out, read_table

MIN_QUALITY_SCORE = 0.3
BLOCK_ROWS = 64

WORD_TERMS = 480
SHAPE_TERMS = 8**3
DISTANCE_TERMS = 16
N_TERMS = WORD_TERMS + SHAPE_TERMS + 2 * DISTANCE_TERMS


class QualityModel(NamedTuple):
    """The term-to-latent-space projection matrix, with the unit vectors and labels of the training examples."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int


def _char_shape(character: str) -> int:
    """Map a character to one of eight shape classes."""
    class_matches = (
        character.isupper(),
        character.isalpha(),
        character.isdigit(),
        character == "\n",
        character.isspace(),
        character in ".,;:'\"-()",
        character in "!?",
        True,
    )
    return class_matches.index(True)


def _count_terms(
    text_ids: np.ndarray, term_ids: np.ndarray, n_texts: int, n_terms: int
) -> np.ndarray:
    return np.bincount(
        text_ids * n_terms + term_ids, minlength=n_texts * n_terms
    ).reshape(n_texts, n_terms)


def _count_shape_trigrams(texts: list[str]) -> np.ndarray:
    """Count the shape trigrams in each text, with one trigram centred on every character."""
    code_points, offsets = tx.to_code_points(texts)
    shapes = tx.translate(code_points, _char_shape, np.uint8)
    is_text = np.ones(len(code_points), bool)
    is_text[offsets[:-1]] = is_text[offsets[1:] - 1] = False
    counts = np.zeros((len(texts), SHAPE_TERMS), np.int64)
    for span in tx.stretches(len(code_points) - 2):
        chunk = shapes[span.start : span.stop + 2].astype(np.uint16)
        centres = slice(span.start + 1, span.stop + 1)
        trigrams = chunk[:-2] * 64 + chunk[1:-1] * 8 + chunk[2:]
        mask = is_text[centres]
        counts += _count_terms(
            tx.owners(offsets, centres)[mask], trigrams[mask], len(texts), SHAPE_TERMS
        )
    return counts


def _sqrt_term_frequencies(counts: np.ndarray) -> np.ndarray:
    """Return the square roots of the relative term frequencies, which gives each term group unit L2 norm."""
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _repeat_distances(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each hash's previous occurrence in the same text, or 0 if none."""
    index_bits = np.uint64(len(hashes).bit_length())
    per_text_hashes = tx.splitmix64(hashes + text_ids.astype(np.uint64))
    sorted_keys = np.sort(
        (per_text_hashes << index_bits) | np.arange(len(hashes), dtype=np.uint64)
    )
    positions = (sorted_keys & ((np.uint64(1) << index_bits) - np.uint64(1))).astype(
        np.intp
    )
    distances = np.zeros(len(hashes))
    distances[positions[1:]] = np.diff(positions) * (
        np.diff(sorted_keys >> index_bits) == 0
    )
    return np.minimum(np.frexp(distances)[1], DISTANCE_TERMS - 1)


def term_vectors(texts: list[str]) -> np.ndarray:
    """Return one row of ``N_TERMS`` square-root-scaled term frequencies per text. Empty texts yield zeros."""
    shape_counts = _count_shape_trigrams(texts)
    words = tx.split_words(texts)
    shingle_hashes, shingle_offsets = tx.shingles(words, 3)
    word_text_ids = tx.owners(words.bounds)
    shingle_text_ids = tx.owners(shingle_offsets)
    term_groups = [
        shape_counts,
        _count_terms(
            word_text_ids,
            (words.hashes % np.uint64(WORD_TERMS)).astype(np.intp),
            len(texts),
            WORD_TERMS,
        ),
        _count_terms(
            word_text_ids,
            _repeat_distances(words.hashes, word_text_ids),
            len(texts),
            DISTANCE_TERMS,
        ),
        _count_terms(
            shingle_text_ids,
            _repeat_distances(shingle_hashes, shingle_text_ids),
            len(texts),
            DISTANCE_TERMS,
        ),
    ]
    return np.hstack([*map(_sqrt_term_frequencies, term_groups)]) * shape_counts.any(
        axis=1, keepdims=True
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def latent_vectors(model: QualityModel, texts: list[str]) -> np.ndarray:
    """Project texts into the model's latent space and L2-normalise the vectors."""
    return _l2_normalise(term_vectors(texts) @ model.projection)


def _iter_term_matrices(sample: pa.Table) -> Iterator[np.ndarray]:
    for batch in sample.to_batches(max_chunksize=512):
        yield np.frombuffer(b"".join(batch["terms"].to_pylist()), "<f4").reshape(
            -1, N_TERMS
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 64,
    neighbours: int = 15,
) -> QualityModel:
    """Fit a model on at most ``max_examples`` documents with ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    Examples are sampled by a hash of their id. ``max_examples`` also bounds the data collected to the driver
    (4 kB per example) and broadcast. Other label values, null ids and labels with no matching document are
    ignored. Conflicting labels for a document are averaged.
    """
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sampled_labels = (
        mean_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    packed_terms = tx.map_texts(
        lambda texts: [*map(bytes, term_vectors(texts).astype("<f4"))],
        pa.binary(),
        F.col("text"),
    )
    sample = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", packed_terms.alias("terms"))
        .groupBy("doc_id", "label")
        .agg(F.min("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    idf = 1 + np.log(
        (1 + len(sample))
        / sum(
            ((terms > 0).sum(axis=0) for terms in _iter_term_matrices(sample)),
            np.ones(N_TERMS),
        )
    )
    scatter_matrix = np.zeros((N_TERMS, N_TERMS))
    for terms in _iter_term_matrices(sample):
        tfidf = _l2_normalise(terms * idf)
        scatter_matrix += tfidf.T @ tfidf
    eigenvalues, eigenvectors = np.linalg.eigh(scatter_matrix)
    projection = (
        idf[:, None]
        * eigenvectors[:, eigenvalues > 1e-9 * eigenvalues[-1]][:, -dimensions:]
    )
    examples = np.vstack(
        [
            projection[:0],
            *(
                _l2_normalise(terms @ projection)
                for terms in _iter_term_matrices(sample)
            ),
        ]
    )
    return QualityModel(projection, examples, sample["label"].to_numpy(), neighbours)


def _predict_knn_scores(model: QualityModel, texts: list[str]) -> np.ndarray:
    if not len(model.labels):
        return np.ones(len(texts))
    scores = np.full(len(texts), model.labels.mean())
    vectors = latent_vectors(model, texts)
    kth = -min(model.neighbours, len(model.labels))
    for start in range(0, len(texts), BLOCK_ROWS):
        similarities = vectors[start : start + BLOCK_ROWS] @ model.examples.T
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth, None] - 1e-9, 1e-9
        )
        row_idx, example_idx = np.divmod(
            np.flatnonzero(similarities >= thresholds), len(model.labels)
        )
        weights = similarities[row_idx, example_idx]
        weighted_sums, total_weights = (
            np.bincount(row_idx, values, len(similarities))
            for values in (weights * model.labels[example_idx], weights)
        )
        np.divide(
            weighted_sums,
            total_weights,
            out=scores[start : start + BLOCK_ROWS],
            where=total_weights > 0,
        )
    return scores


def _build_score_column(docs: DataFrame, model: QualityModel) -> Column:
    model_bc = tx.broadcast_model(docs.sparkSession, model)
    return tx.map_texts(
        lambda texts: _predict_knn_scores(model_bc.value, texts),
        pa.float64(),
        text_or_empty(),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the mean label of the nearest neighbours weighted by exact cosine similarity.

    Examples tied with the k-th neighbour are included. A text with no similar example, such as an empty one,
    gets the mean of all labels. A model with no examples scores every document 1, so nothing is rejected.
    """
    return docs.select("doc_id", _build_score_column(docs, model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep the rows whose ``score_quality`` score is at least ``min_score``."""
    return docs.filter(_build_score_column(docs, model) >= min_score)


def fit_model_from_stored_labels(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a model on the stored documents and labels, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's held-out flag, quality score and predicted label (1 if accepted)."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"),
        fit_model_from_stored_labels(spark, data_dir),
    )
    return scored.select(
        "doc_id",
        held_out(),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )
