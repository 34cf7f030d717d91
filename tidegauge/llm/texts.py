"""Vectorised NumPy helpers for processing batches of text inside Spark tasks."""

from __future__ import annotations

import itertools
import pickle
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1024
STRETCH_CHARS = 1 << 20

_HASH_BASE = 0x9E3779B97F4A7C15


class _PickleByValue(NamedTuple):
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its class definition, so executors do not need the class installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split items into consecutive slices, each weighing at most ``max_weight`` excluding its first item."""
    return slices_from_start_flags(
        np.diff(np.cumsum(weights) // max_weight, prepend=-1)
    )


def slices_from_start_flags(is_start: np.ndarray) -> Iterator[slice]:
    """Return consecutive slices, starting a new one at each flagged item."""
    return itertools.starmap(
        slice, itertools.pairwise([*np.flatnonzero(is_start).tolist(), len(is_start)])
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def stretches(length: int) -> Iterator[slice]:
    """Return consecutive slices of at most ``STRETCH_CHARS`` characters, to bound temporary arrays for long texts."""
    return (
        slice(start, min(start + STRETCH_CHARS, length))
        for start in range(0, length, STRETCH_CHARS)
    )


def owners(offsets: np.ndarray, span: slice = slice(0, None)) -> np.ndarray:
    """Map each item to the index of its segment in ``offsets``, optionally only for the items within ``span``."""
    return np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.clip(offsets, span.start, span.stop))
    )


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    is_run_start = np.ones(len(sorted_values) + 1, bool)
    is_run_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return sorted_values[run_starts[:-1]], run_starts[1:] - run_starts[:-1]


def merge_value_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial ``value_counts`` results by summing the counts for each value."""
    if len(partial_counts) == 1:
        return partial_counts[0]
    values, counts = map(np.concatenate, zip(*partial_counts))
    distinct, inverse = np.unique(values, return_inverse=True)
    return distinct, np.bincount(inverse, counts).astype(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, treating nulls as empty and replacing invalid UTF-8."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [raw.decode(errors="replace") if raw else "" for raw in encoded]


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split a batch into CPU-cache-sized chunks of whole texts, so memory scales with the longest text, not the batch."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return (
        texts[span]
        for span in slices_by_weight(sizes + CHUNK_BYTES // CHUNK_ROWS, chunk_bytes)
    )


def map_texts(
    func: Callable[[list[str]], list],
    result_type: pa.DataType,
    text: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of a text column in an Arrow UDF. ``func`` must return one value per text."""

    def process_batch(texts):
        results = [
            pa.array(func(to_strings(chunk)), result_type)
            for chunk in iter_chunks(texts, chunk_bytes)
        ]
        return pa.chunked_array(results, result_type).combine_chunks()

    return F.arrow_udf(process_batch, from_arrow_type(result_type))(text)


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of the texts, each padded with a space on both sides."""
    joined = " " + "  ".join(texts) + " "
    offsets = np.cumsum([0, *(len(text) + 2 for text in texts)])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), offsets


def translate(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map every character through ``func``, calling it once per distinct character in each chunk."""
    translated = np.empty(len(code_points), dtype)
    for span in stretches(len(code_points)):
        chunk = code_points[span].astype(np.intp)
        distinct = np.flatnonzero(np.bincount(chunk))
        lookup_table = np.zeros(distinct[-1] + 1, dtype)
        lookup_table[distinct] = [
            func(chr(code_point)) for code_point in distinct.tolist()
        ]
        translated[span] = lookup_table.take(chunk)
    return translated


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    characters: np.ndarray
    edges: np.ndarray

    def spelled(self, start: int, end: int) -> list[str]:
        """Decode the words in the non-empty range ``start:end`` to strings."""
        code_points = self.characters[
            self.edges[2 * start] : self.edges[2 * end - 1]
        ].astype("<u4")
        return [
            word
            for word in code_points.tobytes().decode("utf-32-le").split("\0")
            if word
        ]


def _word_code_point(character: str) -> int:
    return ord(character) if unicodedata.category(character)[0] in "LMN" else 0


def _hash_words(characters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    powers = np.cumprod(np.full(len(characters), _HASH_BASE, np.uint64))
    inverse_powers = powers[::-1][starts] * np.uint64(
        pow(_HASH_BASE, -len(characters), 2**64)
    )
    return splitmix64(np.add.reduceat(characters * powers, starts) * inverse_powers)


def split_words(texts: list[str]) -> TokenizedTexts:
    """Tokenize texts into case-folded runs of letters, marks and digits, each with a 64-bit polynomial hash."""
    characters, offsets = to_code_points([text.casefold() for text in texts])
    characters = translate(characters, _word_code_point, np.uint32)
    edges = np.flatnonzero(np.diff(characters != 0, prepend=False))
    starts = edges[::2]
    hashes = np.empty(len(edges) // 2, np.uint64)
    for span in slices_from_start_flags(np.diff(starts // STRETCH_CHARS, prepend=-1)):
        char_start = starts[span.start]
        char_end = edges[2 * span.stop - 1]
        hashes[span] = _hash_words(
            characters[char_start:char_end], starts[span] - char_start
        )
    return TokenizedTexts(hashes, np.searchsorted(starts, offsets), characters, edges)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows]
    for shift in range(1, width):
        window_hashes = (
            window_hashes * np.uint64(_HASH_BASE) + hashes[shift : shift + n_windows]
        )
    return splitmix64(window_hashes)


def shingles(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and their per-text offsets.

    A text shorter than ``width`` yields a single shingle containing all of its words.
    """
    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + width * np.arange(len(word_counts))
    padded = np.zeros(len(words.hashes) + width * len(word_counts), np.uint64)
    padded[concat_ranges(starts, word_counts)] = words.hashes
    shingle_counts = np.maximum(word_counts - width + 1, 1)
    return rolling_hashes(padded, width)[
        concat_ranges(starts, shingle_counts)
    ], np.concatenate([[0], np.cumsum(shingle_counts)])
