"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

Character n-grams of length one to three are taken from lowercased words padded with a space on each side.
Each is packed into one integer, 21 bits per character, so integer order is alphabetical and breaks ties.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.llm import texts as tx
from tidegauge.llm.rows import text_or_empty
from tidegauge.llm.tables import held_out, read_table

UNDETERMINED = "und"
MAX_PROFILE_ENTRIES = 5_000_000

_PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("distance", pa.int64())]
)


class LanguageProfiles(NamedTuple):
    """Up to ``size`` n-grams per language, in descending order of frequency."""

    ranked: dict[str, np.ndarray]
    size: int


def _encode_ngram_keys(
    symbols: np.ndarray, bounds: np.ndarray, symbol_bits: int, chunk: slice
) -> np.ndarray:
    """Pack the text index and symbols of each n-gram starting in ``chunk`` into one integer key."""
    chunk_symbols = symbols[chunk.start : chunk.stop + 2]
    is_letter = chunk_symbols > 1
    unigrams = (
        tx.owners(bounds, chunk).astype(chunk_symbols.dtype) << 3 * symbol_bits
    ) | (chunk_symbols[:-2] << 2 * symbol_bits)
    bigrams = unigrams | (chunk_symbols[1:-1] << symbol_bits)
    trigrams = bigrams | chunk_symbols[2:]
    return np.concatenate(
        [
            unigrams[is_letter[:-2]],
            bigrams[is_letter[:-2] | is_letter[1:-1]],
            trigrams[is_letter[1:-1]],
        ]
    )


def _count_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the n-grams in each text, returning arrays of text indices, n-grams and counts."""
    # Append an empty text, whose two padding spaces keep the lookahead of the final n-grams in bounds.
    code_points, bounds = tx.to_code_points([*(text.lower() for text in texts), ""])
    chunks = [*tx.stretches(len(code_points) - 2)]
    distinct_code_points = {
        code_point
        for chunk in chunks
        for code_point in np.flatnonzero(np.bincount(code_points[chunk])).tolist()
    }
    letters = sorted(
        code_point for code_point in distinct_code_points if chr(code_point).isalpha()
    )
    # Dictionary-encode the characters that occur, so a text index and an n-gram fit in one sortable integer.
    alphabet = np.array([0, ord(" "), *letters])
    symbol_bits = (len(alphabet) - 1).bit_length()
    key_bits = 3 * symbol_bits + len(texts).bit_length()
    if key_bits > 63:
        mid = len(texts) // 2
        first_half, (text_indices, *rest) = _count_ngrams(texts[:mid]), _count_ngrams(
            texts[mid:]
        )
        return tuple(map(np.concatenate, zip(first_half, (text_indices + mid, *rest))))

    dtype = np.int32 if key_bits < 32 else np.int64
    symbol_ids = {
        chr(code_point): symbol_id for symbol_id, code_point in enumerate(letters, 2)
    }
    symbols = tx.translate(
        code_points, lambda character: symbol_ids.get(character, 1), dtype
    )
    keys, counts = tx.merge_value_counts(
        [
            tx.value_counts(_encode_ngram_keys(symbols, bounds, symbol_bits, chunk))
            for chunk in chunks
        ]
    )
    keys = keys.astype(np.int64)
    ngrams = sum(
        alphabet[(keys >> i * symbol_bits) & ((1 << symbol_bits) - 1)] << i * 21
        for i in range(3)
    )
    return keys >> 3 * symbol_bits, ngrams, counts


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            chunk_counts = [
                _count_ngrams([" ".join(tx.to_strings(chunk))])[1:]
                for chunk in tx.iter_chunks(texts)
            ]
            ngrams, counts = tx.merge_value_counts(chunk_counts)
            yield pa.record_batch(
                [pa.repeat(lang, len(ngrams)), ngrams, counts],
                ["lang", "gram", "count"],
            )


def fit_profiles(labelled_df: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Rank each language's ``size`` most frequent n-grams over all rows (``text``, ``lang``) with a non-null ``lang``.

    Only the top-ranked entries are collected to the driver. Raises ``ValueError`` if there are more than
    ``MAX_PROFILE_ENTRIES``, which indicates that ``lang`` does not contain language labels.
    """
    training_df = labelled_df.select(
        text_or_empty().alias("text"), F.col("lang").cast("string")
    ).dropna()
    counts_df = training_df.mapInArrow(
        _count_ngrams_by_language, "lang STRING, gram BIGINT, count BIGINT"
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    ranked_df = (
        counts_df.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", rank)
    )
    entries = (
        ranked_df.filter(F.col("rank") <= size)
        .limit(MAX_PROFILE_ENTRIES + 1)
        .toArrow()
        .to_pandas()
    )
    if len(entries) > MAX_PROFILE_ENTRIES:
        raise ValueError(
            f"the language profiles have more than {MAX_PROFILE_ENTRIES} entries"
        )
    return LanguageProfiles(
        {
            lang: group["gram"].to_numpy()
            for lang, group in entries.sort_values("rank").groupby("lang")
        },
        size,
    )


def _build_text_profiles(
    texts: list[str], size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, n-grams and zero-based ranks of each text's ``size`` most frequent n-grams."""
    text_indices, ngrams, counts = _count_ngrams(texts)
    max_count = counts.max(initial=0)
    order = np.sort(
        (text_indices * (max_count + 1) + max_count - counts) * len(ngrams)
        + np.arange(len(ngrams))
    ) % max(len(ngrams), 1)
    ranks = (
        np.arange(len(ngrams))
        - np.searchsorted(text_indices, np.arange(len(texts)))[text_indices]
    )
    is_top_k = ranks < size
    return text_indices[is_top_k], ngrams[order[is_top_k]], ranks[is_top_k]


def _predict_languages(
    profiles: LanguageProfiles, texts: list[str], size: int
) -> list[tuple]:
    text_indices, ngrams, ranks = _build_text_profiles(texts, size)
    vocab = tx.value_counts(ngrams)[0]
    vocab_indices = np.searchsorted(vocab, ngrams)
    distances = []
    for profile in profiles.ranked.values():
        profile_ranks = np.full(len(vocab), -profiles.size)
        _, matched_indices, matched_ranks = np.intersect1d(
            vocab, profile, assume_unique=True, return_indices=True
        )
        profile_ranks[matched_indices] = matched_ranks
        out_of_place = np.minimum(
            np.abs(ranks - profile_ranks[vocab_indices]), profiles.size
        )
        distances.append(np.bincount(text_indices, out_of_place, len(texts)))
    max_distances = np.bincount(text_indices, minlength=len(texts)) * profiles.size
    distances = np.array([*distances, max_distances, max_distances], np.int64)
    languages, (best_distances, second_distances) = [
        *profiles.ranked,
        UNDETERMINED,
    ], np.sort(distances, axis=0)[:2].tolist()
    return [
        (
            (languages[lang_idx], 1 - best / second if second else 0.0, best)
            if max_distance
            else (UNDETERMINED, 0.0, None)
        )
        for lang_idx, best, second, max_distance in zip(
            distances.argmin(axis=0), best_distances, second_distances, max_distances
        )
    ]


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, size: int = 300
) -> DataFrame:
    """Predict each document's language from the ``size`` most frequent n-grams of its full text.

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``distance``. ``distance`` is the out-of-place distance
    to the nearest profile, where a missing n-gram costs the profile size. ``score`` is the relative margin
    over the second-best language, from 0 to 1. Ties are broken alphabetically. If the text has no letters
    or there are no profiles, the prediction is ``und`` with score 0.
    """
    broadcast_profiles = tx.broadcast_model(docs.sparkSession, profiles)
    prediction = tx.map_texts(
        lambda texts: _predict_languages(broadcast_profiles.value, texts, size),
        _PREDICTION_TYPE,
        text_or_empty(),
    )
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using profiles fitted on the 80% training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_language(docs, fit_profiles(docs.filter(~held_out())))
    return predictions_df.select("doc_id", held_out(), "lang_pred", "score", "distance")
