"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

1. Each source's documents are sorted in pseudo-random order and split into blocks with a fixed word count.
   Documents are never split: each is assigned to the block that contains its last word.
2. Each source's target is converted to an exact block quota: zero or more full epochs plus a final partial epoch.
3. The shard range is bisected recursively. At each split, a multivariate hypergeometric draw divides the
   quotas between the two halves. The per-shard counts therefore match a uniform shuffle of all blocks and sum
   exactly to the quotas. A shard depends only on the draws along its own path, so any task can compute them.
4. The tree also assigns each shard a disjoint range of draw indices per source, which a permutation maps to blocks.
5. Documents are shuffled independently within each shard.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.llm import texts as tx
from tidegauge.llm.rows import row_key, text_or_empty
from tidegauge.llm.tables import read_table
from tidegauge.operators.planning import get_parallelism
from tidegauge.operators.running import running_aggregate
from tidegauge.sinks.folders import materialize

MAX_SOURCES = 1_000_000
# NumPy's hypergeometric sampler requires fewer than a billion items, so the block size grows to respect this limit.
MAX_BLOCKS = 500_000_000

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is a mapping, or a function of the sources present in the input. Unlisted sources get weight 0.
    The output targets ``scale`` times the input word count, and no document is sampled more than ``max_epochs`` times.
    """

    weights: Weights | Callable[[list[str | None]], Weights]
    scale: float = 1.0
    max_epochs: int = 3
    block_words: int = 4096
    shard_blocks: int = 1024
    seed: int = 0


def cycling_weights(sources: list[str | None]) -> Weights:
    """Assign the repeating weights 1, 2, 3 to the sources, sorted by code point with nulls last."""
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)),
            itertools.cycle((1, 2, 3)),
        )
    )


def compute_source_targets(
    source_sizes: Mapping[str | None, int], config: MixConfig
) -> dict[str | None, Fraction]:
    """Allocate the word budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    raw_weights = (
        config.weights(list(source_sizes))
        if callable(config.weights)
        else config.weights
    )
    weights = {
        source: Fraction(raw_weights[source])
        for source in source_sizes
        if raw_weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(source_sizes, Fraction(0))
    remaining_words = Fraction(config.scale) * sum(source_sizes.values())
    remaining_weight = sum(weights.values())
    for source in sorted(
        weights, key=lambda source: source_sizes[source] / weights[source]
    ):
        targets[source] = min(
            remaining_words * weights[source] / remaining_weight,
            Fraction(config.max_epochs * source_sizes[source]),
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def compute_shard_draws(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the splitting tree and return the shard's first draw index and draw count for each source."""
    total = int(quotas.sum())
    low = 0
    high = n_shards
    offsets = np.zeros_like(quotas)
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // n_shards - total * low // n_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < middle:
            high, quotas = middle, left_quotas
        else:
            low = middle
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
    return offsets, quotas


def affine_permute(
    indices: np.ndarray, lengths: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the affine permutation of ``range(length)`` determined by its key."""
    stride, shift = (
        tx.splitmix64((2 * keys + offset).astype(np.uint64)).view(np.int64) % lengths
        for offset in (1, 2)
    )
    while (has_common_factor := np.gcd(stride, lengths) > 1).any():
        stride += has_common_factor
    return (indices * stride + shift) % lengths


def _sample_blocks(
    lines: Broadcast, n_shards: int, seed: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    block_counts, quotas = lines.value
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        offsets, counts = compute_shard_draws(quotas, n_shards, shard, seed)
        source_idx = np.repeat(np.arange(len(counts)), counts)
        epoch, position = np.divmod(
            tx.concat_ranges(offsets, counts), block_counts[source_idx]
        )
        blocks_in_epoch = np.minimum(
            block_counts[source_idx],
            quotas[source_idx] - epoch * block_counts[source_idx],
        )
        block = affine_permute(
            position,
            blocks_in_epoch,
            (seed % 2**20 * 2**20 + epoch) * 2**20 + source_idx,
        )
        yield pa.record_batch(
            {
                "shard": np.full(len(source_idx), shard),
                "number": source_idx,
                "epoch": epoch,
                "block": block,
            }
        )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _assign_blocks(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle each source's documents and assign each a ``block``, valid from ``first_epoch`` to ``last_epoch``.

    The partial epoch includes the documents that end within the first ``rest`` words. Any remaining gap is
    filled by the best-fitting excluded document, which is added to that epoch's last block.
    """
    unique_docs = (
        doc_sizes.filter("size > 0")
        .groupBy("origin", "number", "epochs", "rest", "key")
        .agg(F.sum("size").alias("words"))
        .withColumns({"lot": F.xxhash64(F.lit(seed), "key"), "end": F.col("words")})
    )
    range_bucket = F.shiftright("lot", 64 - get_parallelism(doc_sizes).bit_length())
    doc_offsets = materialize(
        running_aggregate(
            unique_docs, "end", F.sum, ["number"], ["lot", "key"], range_bucket
        )
    )
    excluded_docs = doc_offsets.filter("end > rest")
    gaps = excluded_docs.filter("end - words < rest").selectExpr(
        "number", "rest - end + words AS gap"
    )
    filler_docs = (
        excluded_docs.join(F.broadcast(gaps), "number")
        .filter("words < 2 * gap")
        .groupBy("origin", "number", "epochs", "rest")
        .agg(F.expr("min(struct(abs(words - gap), lot, key)).key AS key"))
        .selectExpr(
            "key",
            "origin",
            "number",
            f"(rest - 1) div {block_words}",
            "epochs",
            "epochs",
        )
    )
    return doc_offsets.selectExpr(
        "key",
        "origin",
        "number",
        f"(end - 1) div {block_words} AS block",
        "0L AS first_epoch",
        "epochs - int(end > rest) AS last_epoch",
    ).union(filler_docs)


def _build_mix_plan(docs: DataFrame, config: MixConfig) -> tuple[DataFrame, DataFrame]:
    """Return each row's size with its source's size and target, and the ``shard`` and ``epoch`` of each sample.

    Collected and broadcast data has only one row per source, like the configured weights.
    """
    spark = docs.sparkSession
    word_count = F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )
    doc_sizes = materialize(
        docs.select(
            row_key().alias("key"), _source_join_key(), word_count.alias("size")
        )
    )
    source_totals = (
        doc_sizes.groupBy("origin.source")
        .agg(F.sum("size").alias("size"))
        .limit(MAX_SOURCES + 1)
        .toArrow()
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(f"a recipe cannot weigh more than {MAX_SOURCES} sources")
    source_sizes = dict(zip(*source_totals.sort_by("source").to_pydict().values()))
    targets = compute_source_targets(source_sizes, config)
    block_words = max(config.block_words, math.ceil(sum(targets.values()) / MAX_BLOCKS))

    source_words = np.array(list(source_sizes.values()), np.int64)
    full_epochs, remainder_words = np.divmod(
        np.array([*map(round, targets.values())], np.int64), np.maximum(source_words, 1)
    )
    block_counts = (source_words + block_words - 1) // block_words
    quotas = (
        full_epochs * block_counts + (remainder_words + block_words - 1) // block_words
    )
    source_columns = {
        "source": pa.array(list(source_sizes), pa.string()),
        "number": np.arange(len(source_sizes)),
        "source_size": source_words,
        "target": np.array(list(targets.values()), np.float64),
        "epochs": full_epochs,
        "rest": remainder_words,
    }
    sources = (
        spark.createDataFrame(pa.table(source_columns))
        .withColumn("origin", _source_join_key())
        .drop("source")
    )
    doc_sizes = doc_sizes.join(F.broadcast(sources), "origin")

    n_shards = math.ceil(quotas.sum() / config.shard_blocks)
    sample_fn = partial(
        _sample_blocks,
        tx.broadcast_model(spark, (block_counts, quotas)),
        n_shards,
        config.seed,
    )
    sampled_blocks = spark.range(n_shards).mapInArrow(
        sample_fn, "shard BIGINT, number BIGINT, epoch BIGINT, block BIGINT"
    )
    # Force a sort-merge join: Spark would estimate the sampled blocks' size from the shard range and broadcast them.
    samples = _assign_blocks(doc_sizes, block_words, config.seed).join(
        sampled_blocks.hint("merge"), ["number", "block"]
    )
    return doc_sizes, samples.filter("epoch BETWEEN first_epoch AND last_epoch").select(
        "key", "origin", "shard", "epoch"
    )


def mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Report each row's ``doc_id``, ``size``, ``source_size``, source ``target`` and words ``taken``, including repeats.

    Sizes are word counts, with words delimited by ASCII whitespace. Documents are sampled whole, so each source
    ends up within half a document of its target. A null ``source`` is treated as a regular source. Documents
    with no words are never sampled. Rows with the same id, text and source are sampled together as one document.
    The result is deterministic for the given rows and config, regardless of row order or partitioning.
    """
    doc_sizes, samples = _build_mix_plan(docs, config)
    return doc_sizes.join(
        samples.groupBy("key", "origin").count(), ["key", "origin"], "left"
    ).selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "size * nvl(count, 0) AS taken",
        "origin.source",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix described by ``mix_report``, with each row repeated as many times as it is sampled.

    Adds zero-based ``shard``, ``position`` and ``epoch`` columns, replacing any input columns with those names.
    """
    samples = _build_mix_plan(docs, config)[1].withColumn(
        "shard", F.col("shard").cast("int")
    )
    keyed_rows = docs.drop("shard", "position", "epoch").select(
        row_key().alias("key"), _source_join_key(), F.struct("*").alias("row")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("epoch", "key", F.lit(config.seed)), "key", "origin"
    )
    position = (F.row_number().over(shard_window) - 1).alias("position")
    # Shards are equal in size, so assign them to partitions round-robin rather than by hash.
    sharded_rows = keyed_rows.join(samples, ["key", "origin"]).repartitionById(
        get_parallelism(docs), "shard"
    )
    return sharded_rows.select("row.*", "shard", position, "epoch")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix with source weights cycling through 1, 2, 3."""
    return mix_report(
        read_table(spark, data_dir, "documents"), MixConfig(cycling_weights)
    )
