"""Benchmark decontamination by fuzzy matching that tolerates word substitutions, insertions and deletions.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each step
emits the current word and advances according to a hash bit of the word and the step number. Walks over
sequences a few edits apart resynchronise, so their embeddings are close in Hamming distance. Each LSH key
samples a few positions of an embedding. Every item-sized window of a document is embedded and looked up as
many times as the target recall requires, and each collision is verified by exact word-level edit distance.
A prefilter skips only the windows that contain too few benchmark bigrams to match any item.

The benchmark index is broadcast, so documents are scanned without a shuffle. A large benchmark is split into
shards, and only the detected leaks are materialized between scans.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm import texts as tx
from tidegauge.llm.rows import row_key, filter_by_row_key, text_or_empty
from tidegauge.llm.tables import read_table
from tidegauge.operators.planning import hash_salt
from tidegauge.sinks.folders import IterationMaterializer

# Limited to 64 because each passage length takes one bit of a uint64 bitmask.
PASSAGE_WORDS = 64
SHARD_BYTES = 2_000_000
POSITIONS_PER_KEY = 3
KEYS_PER_WALK = 8
CALIBRATION_TRIALS = 1000
WINDOW_BATCH_SIZE = 256
SCAN_CHUNK_BYTES = 1 << 19

_LEAK_TYPE = pa.struct(
    dict.fromkeys(
        ["item_id", "item_word", "n_words", "first_word", "last_word", "edits"],
        pa.int64(),
    )
)


@dataclass(frozen=True)
class LeakMatchConfig:
    """Leak matching thresholds, and the target recall for matches at the maximum edit distance."""

    edit_share: float = 0.2
    min_words: int = 4
    target_recall: float = 0.99

    def edits(self, size: int) -> int:
        """Return the maximum edit distance allowed for a passage of ``size`` words."""
        return math.floor(size * self.edit_share + 1e-9)


class _Passage(NamedTuple):
    item_id: int | None
    item_word: int
    words: list[str]


class _LshTable(NamedTuple):
    """LSH table for passages of one size: sorted ``keys``, with each key's passage index in ``owners``."""

    walks: int
    keys: np.ndarray
    owners: np.ndarray
    passages: list[_Passage]


class _BenchmarkIndex(NamedTuple):
    """LSH tables by passage size, plus a bitmask per hashed bigram of the passage sizes it occurs in."""

    tables: dict[int, _LshTable]
    pair_sizes: np.ndarray


def cgk_embed(windows: np.ndarray, walks: range) -> np.ndarray:
    """Compute CGK embeddings, shaped (step, walk, window), for rows of word hashes.

    A walk takes two steps per word on average, so it is truncated at twice the window size.
    Steps past the end of the window emit 0.
    """
    n_windows, size = windows.shape
    padded = np.hstack([windows, np.zeros((n_windows, 1), np.uint64)]).ravel()
    multipliers = tx.splitmix64(
        np.add.outer(np.arange(2 * size) + 1, np.array(walks) << 32).astype(np.uint64)
    ) | np.uint64(1)
    positions = np.tile(np.arange(n_windows) * (size + 1), (len(walks), 1))
    embeddings = np.empty((2 * size, len(walks), n_windows), np.uint64)
    for step, multiplier in enumerate(multipliers):
        embeddings[step] = padded.take(positions)
        positions += (embeddings[step] * multiplier[:, None]).view(np.int64) < 0
    return embeddings


def lsh_keys(windows: np.ndarray, walks: range) -> np.ndarray:
    """Return one row of LSH keys per window. Keys sampling fewer than two distinct words are 0 and never match."""
    embeddings = cgk_embed(windows, walks)
    n_steps = 2 * windows.shape[1]
    key_ids = np.arange(walks.start * KEYS_PER_WALK, walks.stop * KEYS_PER_WALK)
    draws = tx.splitmix64(
        np.add.outer(np.arange(1, POSITIONS_PER_KEY + 1) << 56, key_ids).astype(
            np.uint64
        )
    )
    positions = np.sort(draws % np.uint64(n_steps), axis=0)
    sampled = embeddings[positions, np.arange(len(key_ids)) // KEYS_PER_WALK]
    keys = (sampled * (draws | np.uint64(1))[:, :, None]).sum(axis=0)
    has_distinct_words = ((sampled != sampled[0]) & (sampled != 0)).any(axis=0)
    # Hash the full embedding as one extra key per walk, so identical windows always collide.
    full_keys = np.einsum(
        "s,swn->wn",
        tx.splitmix64(np.arange(1, n_steps + 1, dtype=np.uint64)),
        embeddings,
    )
    return np.vstack([keys * has_distinct_words, full_keys]).T


def _apply_random_edits(
    passages: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply ``n_edits`` random substitutions, insertions or deletions to each passage and return its leading window."""
    n_passages, size = passages.shape
    windows = np.hstack(
        [passages, rng.integers(1, 2**64, (n_passages, n_edits + 1), np.uint64)]
    )
    columns = np.arange(windows.shape[1])
    lengths = np.full((n_passages, 1), size)
    for _ in range(n_edits):
        edit_pos = rng.integers(0, lengths)
        length_delta = rng.integers(-1, 2, (n_passages, 1))
        windows = np.take_along_axis(
            windows,
            np.clip(columns - length_delta * (columns >= edit_pos), 0, columns[-1]),
            axis=1,
        )
        windows = np.where(
            (columns == edit_pos) & (length_delta >= 0),
            rng.integers(1, 2**64, (n_passages, 1), np.uint64),
            windows,
        )
        lengths += length_delta
    return windows[:, :size]


def calibrate_walk_count(size: int, tolerance: LeakMatchConfig) -> int:
    """Return the number of walks needed to reach the target recall on maximally edited random passages."""
    if not (0 <= tolerance.edit_share <= 1 / 3 and 0 < tolerance.target_recall < 1):
        raise ValueError(
            "the share of edits must be at most a third, and the target recall below 1"
        )
    rng = np.random.default_rng(size)
    passages = rng.integers(1, 2**64, (CALIBRATION_TRIALS, size), np.uint64)
    windows = _apply_random_edits(passages, tolerance.edits(size), rng)
    n_walks = 0
    while len(passages) > (1 - tolerance.target_recall) * CALIBRATION_TRIALS:
        passage_keys, window_keys = np.split(
            lsh_keys(np.vstack([passages, windows]), range(n_walks, n_walks + 4)), 2
        )
        is_missed = ~((passage_keys == window_keys) & (passage_keys != 0)).any(axis=1)
        passages = passages[is_missed]
        windows = windows[is_missed]
        n_walks = n_walks + 4
    return n_walks


def _build_index(items: pa.Table, tolerance: LeakMatchConfig) -> _BenchmarkIndex:
    words = tx.split_words(tx.to_strings(items["text"]))
    size_masks = np.zeros(1 << (8 * len(words.hashes)).bit_length(), np.uint64)
    bigram_buckets = tx.rolling_hashes(words.hashes, 2) % np.uint64(len(size_masks))
    passages_by_size: dict[int, list] = {}
    for item_id, (start, end) in zip(
        items["item_id"].to_pylist(), itertools.pairwise(words.bounds.tolist())
    ):
        if end - start >= max(tolerance.min_words, 1):
            for positions in np.array_split(
                np.arange(start, end), math.ceil((end - start) / PASSAGE_WORDS)
            ):
                passage = _Passage(
                    item_id,
                    int(positions[0]) - start,
                    words.spelled(positions[0], positions[-1] + 1),
                )
                passages_by_size.setdefault(len(positions), []).append(
                    (passage, words.hashes[positions])
                )
                size_masks[bigram_buckets[positions[:-1]]] |= np.uint64(
                    1 << len(positions) - 1
                )
    tables = {}
    for size, entries in passages_by_size.items():
        (passages, hashes), n_walks = zip(*entries), calibrate_walk_count(
            size, tolerance
        )
        batch_starts = range(0, len(entries), WINDOW_BATCH_SIZE)
        keys = np.vstack(
            [
                lsh_keys(np.array(hashes[i : i + WINDOW_BATCH_SIZE]), range(n_walks))
                for i in batch_starts
            ]
        )
        order = np.argsort(keys, axis=None)[np.count_nonzero(keys == 0) :]
        tables[size] = _LshTable(
            n_walks,
            keys.ravel()[order],
            (order // keys.shape[1]).astype(np.int32),
            list(passages),
        )
    return _BenchmarkIndex(tables, size_masks)


def _find_candidate_starts(
    bigram_positions: np.ndarray, size: int, max_edits: int, n_words: int
) -> np.ndarray:
    """Return the window starts with enough benchmark bigrams to match. Each edit breaks at most two bigrams."""
    min_bigrams = size - 1 - 2 * max_edits
    if min_bigrams < 1:
        return np.arange(n_words)
    latest = bigram_positions[: max(len(bigram_positions) - min_bigrams + 1, 0)]
    earliest = np.maximum(
        bigram_positions[min_bigrams - 1 :] + 2 - size - max_edits,
        np.append(0, latest[:-1] + 1)[: len(latest)],
    )
    is_nonempty = earliest <= latest
    return tx.concat_ranges(earliest[is_nonempty], (latest - earliest + 1)[is_nonempty])


def _find_lsh_collisions(
    table: _LshTable, words: tx.TokenizedTexts, starts: np.ndarray, size: int
) -> np.ndarray:
    """Return the distinct (passage, window start) pairs that share an LSH key, each packed into one integer."""
    positions = starts[:, None] + np.arange(size)
    text_ends = words.bounds[np.searchsorted(words.bounds, starts, "right")]
    keys = lsh_keys(
        words.hashes.take(positions, mode="clip") * (positions < text_ends[:, None]),
        range(table.walks),
    )
    bucket_starts = np.searchsorted(table.keys, keys)
    window_idx, _ = hits = np.nonzero(
        table.keys.take(bucket_starts, mode="clip") == keys
    )
    counts = np.searchsorted(table.keys, keys[hits], "right") - bucket_starts[hits]
    passage_idx = table.owners[tx.concat_ranges(bucket_starts[hits], counts)].astype(
        np.int64
    )
    return tx.value_counts(
        passage_idx * len(words.hashes) + np.repeat(starts[window_idx], counts)
    )[0]


def find_best_match(pattern: list[str], text: list[str]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the end of the first such span.

    Uses the bit-parallel form of the standard dynamic programming algorithm (Myers, 1999).
    """
    word_masks: dict[str, int] = {}
    for position, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _find_leaks_in_texts(
    index: _BenchmarkIndex, tolerance: LeakMatchConfig, texts: list[str]
) -> list[list[tuple]]:
    words = tx.split_words(texts)
    leaks = [set() for _ in texts]
    size_masks = index.pair_sizes[
        (
            tx.rolling_hashes(words.hashes, 2) & np.uint64(len(index.pair_sizes) - 1)
        ).view(np.int64)
    ]
    bigram_positions = np.flatnonzero(size_masks)
    size_masks = size_masks[bigram_positions]
    for size, table in index.tables.items():
        max_edits = tolerance.edits(size)
        starts = _find_candidate_starts(
            bigram_positions[size_masks & np.uint64(1 << size - 1) != 0],
            size,
            max_edits,
            len(words.hashes),
        )
        if not len(starts):
            continue
        batches = np.array_split(starts, math.ceil(len(starts) / WINDOW_BATCH_SIZE))
        collisions = np.sort(
            np.concatenate(
                [_find_lsh_collisions(table, words, batch, size) for batch in batches]
            )
        )
        passage_indices, hit_starts = np.divmod(collisions, len(words.hashes))
        text_indices = np.searchsorted(words.bounds, hit_starts, "right") - 1
        is_run_start = np.diff([passage_indices, text_indices], prepend=-1).any(
            axis=0
        ) | (np.diff(hit_starts, prepend=0) > max_edits)
        for run in tx.slices_from_start_flags(is_run_start):
            passage = table.passages[passage_indices[run.start]]
            text_idx = text_indices[run.start]
            region_start = max(
                hit_starts[run.start] - 2 * max_edits, words.bounds[text_idx]
            )
            region = words.spelled(
                region_start,
                min(
                    hit_starts[run.stop - 1] + size + 2 * max_edits,
                    words.bounds[text_idx + 1],
                ),
            )
            distance, end = find_best_match(passage.words, region)
            if distance <= max_edits:
                last_word = int(region_start - words.bounds[text_idx]) + end - 1
                length = find_best_match(passage.words[::-1], region[end - 1 :: -1])[1]
                leaks[text_idx].add(
                    (
                        passage.item_id,
                        passage.item_word,
                        size,
                        last_word - length + 1,
                        last_word,
                        distance,
                    )
                )
    return [list(text_leaks) for text_leaks in leaks]


def _iter_benchmark_shards(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield the benchmark in shards of about ``SHARD_BYTES`` to limit how much is collected and broadcast at once."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    n_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) / SHARD_BYTES
    )
    for shard in range(n_shards):
        yield items.filter(
            hash_salt(F.struct("item_id", "text"), n_shards) == shard
        ).toArrow()


def _build_leaks_column(
    spark: SparkSession, items: pa.Table, tolerance: LeakMatchConfig
) -> Column:
    index = tx.broadcast_model(spark, _build_index(items, tolerance))
    return tx.map_texts(
        lambda texts: _find_leaks_in_texts(index.value, tolerance, texts),
        pa.list_(_LEAK_TYPE),
        text_or_empty(),
        SCAN_CHUNK_BYTES,
    )


def _materialize_leaks(
    docs: DataFrame, shards: Iterator[pa.Table], tolerance: LeakMatchConfig
) -> DataFrame | None:
    """Return ``key`` and ``leaks`` for the documents that match an item in ``shards``, or None if there are no shards.

    Each shard gets a separate scan, so a task holds only one index at a time. Document text is not materialized.
    """
    leaks_df = None
    materializer = IterationMaterializer()
    for items in shards:
        leaks_col = _build_leaks_column(docs.sparkSession, items, tolerance)
        shard_leaks_df = docs.select(
            row_key().alias("key"), F.explode(leaks_col).alias("leak")
        ).distinct()
        leaks_df = materializer.advance(
            shard_leaks_df if leaks_df is None else leaks_df.union(shard_leaks_df)
        )
    return (
        None
        if leaks_df is None
        else leaks_df.groupBy("key").agg(F.collect_list("leak").alias("leaks"))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: LeakMatchConfig = LeakMatchConfig(),
) -> DataFrame:
    """Return each ``doc_id`` with its ``leaks``: the spans that match an item of ``benchmark`` (``item_id``, ``text``).

    Words are case-folded runs of letters and digits, indexed from 0. Each leak has the ``item_id``, the
    matched part of the item (``item_word``, ``n_words``), its span in the document (``first_word``,
    ``last_word``) and the number of ``edits``. Exact matches are always found, and matches beyond the
    tolerance are never reported.

    Items longer than 64 words are split evenly into passages, and a match on any passage is a leak. Items
    that are null or shorter than ``min_words`` words would match by chance and are ignored. Duplicate items
    count once, and a null ``item_id`` is reported as null. A large benchmark requires one scan per shard.
    """
    shards = _iter_benchmark_shards(benchmark)
    first_shard_leaks = _build_leaks_column(docs.sparkSession, next(shards), tolerance)
    other_leaks_df = _materialize_leaks(docs, shards, tolerance)
    if other_leaks_df is None:
        return docs.select("doc_id", F.sort_array(first_shard_leaks).alias("leaks"))
    joined_df = docs.select(
        "doc_id", row_key().alias("key"), first_shard_leaks.alias("first")
    ).join(other_leaks_df, "key", "left")
    return joined_df.selectExpr(
        "doc_id", "sort_array(array_union(first, nvl(leaks, array()))) AS leaks"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: LeakMatchConfig = LeakMatchConfig(),
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` detects a leak."""
    shards = _iter_benchmark_shards(benchmark)
    first_shard_leaks = _build_leaks_column(docs.sparkSession, next(shards), tolerance)
    other_leaks_df = _materialize_leaks(docs, shards, tolerance)
    remaining_df = (
        docs
        if other_leaks_df is None
        else filter_by_row_key(docs, other_leaks_df, "anti")
    )
    return remaining_df.filter(F.size(first_shard_leaks) == 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which, allowing edits to 20% of an item's words."""
    leaks_df = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_leaks"),
        F.array_join(F.array_distinct("leaks.item_id"), ",").alias("items"),
        F.array_min("leaks.edits").alias("fewest_edits"),
    )
