"""Jaccard similarity self-join on word n-grams using a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

A link is a pair of documents whose similarity is at or above the threshold.

1. Documents with identical shingle sets are deduplicated into one leaf with a copy count.
2. Each leaf has one label of MinHash digits per tree. Sorting a tree's leaves by label gives its prefix trie.
   Only branches with at least two leaves are stored, and oversized branches are split into tiles.
3. The search starts with full labels and progressively shortens the matched prefix. Each pass verifies the new
   candidate pairs by exact Jaccard similarity. The links found so far give an estimate of the recall at each
   prefix length, which determines the next length to search, or whether the target recall has been reached.
4. Each tile emits link counts and a spanning forest, so pairs are never materialized as rows.

Oversized branches are caused by groups of near duplicates and by texts that share a template. Before the search,
two linear passes over their leaves resolve most of their pairs exactly:

- Count each leaf's unique (``private``) shingles, which occur in no other leaf of an oversized branch. Outliers
  (``loners``) have too many to be linked to each other. An outlier with enough of them to rule out a link to
  any leaf of an oversized branch is isolated, and is pruned from those branches.
- Compare each leaf with its hub, the most central leaf of its oversized branches. Leaves close to the same hub
  form a cluster (``circle``), whose links can be derived without a search.

Tiles skip pairs within the same cluster and pairs of outliers.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidegauge.llm import texts as tx
from tidegauge.llm.rows import (
    apply_keep_flags,
    row_key,
    filter_by_row_key,
    text_or_empty,
)
from tidegauge.llm.tables import read_table
from tidegauge.operators.graph import connected_components
from tidegauge.operators.planning import (
    find_hot_keys,
    get_parallelism,
    hash_salt,
    salted_join,
)
from tidegauge.sinks.folders import materialize, materialized

# Number of one-byte digits per label, chosen so that a label can be compared as a single big-endian integer.
MAX_PREFIX_DEPTH = 8

# Oversized branches are split into blocks, and each leaf is replicated once per block. A few blocks give enough
# tiles for parallelism, so beyond that the block size grows instead, up to what fits in a task's memory.
BLOCK_LEAVES = 256
SMALL_BRANCH_BLOCKS = 8
MAX_BLOCK_LEAVES = 1024
SHINGLES_PER_BLOCK = 500_000
PAIR_BATCH_SIZE = 16_384
COLUMN_BATCH_SIZE = 4096
# A leaf that collides with a hub in fewer trees is too dissimilar to be worth comparing. The search still covers it.
HUB_COLLISIONS = 3
# Clusters use their hub's non-negative leaf id. Outliers share this id, and every other leaf gets a unique lower one.
UNCLUSTERED_ID = -1

_TILE_KEYS = ["tree", "branch", "low_block", "high_block"]
_SKETCH_TYPE = pa.struct(
    [("fingerprint", pa.binary()), ("size", pa.int64()), ("labels", pa.binary())]
)
_LINKS_SCHEMA = pa.schema(
    dict.fromkeys(["leaf", "doc_id", "root", "links"], pa.int64())
    | {"found": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity criteria and recall settings for the LSH forest search."""

    words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.99999
    trees: int = 32
    seed: int = 0

    def miss_chance(
        self, similarity: np.ndarray | float, depth: int
    ) -> np.ndarray | float:
        """Return the probability that two sets do not share a prefix of ``depth`` digits in any tree."""
        return (1 - similarity**depth) ** self.trees

    def depth_for(self, found: np.ndarray) -> int:
        """Return the longest prefix length that meets the target recall.

        ``found`` is a histogram of the links found so far, in 1% similarity bins. A link found with
        probability p represents 1 / p links (the Horvitz-Thompson estimator). One extra link is assumed
        exactly at the threshold, so that sparse evidence leads to a wider search.
        """
        counts = np.append(found, 1)
        similarities = np.maximum(
            np.append(np.arange(len(found)) / 100, 0), self.threshold
        )
        for depth in range(MAX_PREFIX_DEPTH, 0, -1):
            if (
                counts.sum()
                / (counts / (1 - self.miss_chance(similarities, depth))).sum()
                >= self.target_recall
            ):
                return depth
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.target_recall}"
        )

    @property
    def least_depth(self) -> int:
        """The prefix length that meets the target recall even if every link is exactly at the threshold."""
        return self.depth_for(np.zeros(0))


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text with no words is hashed as one shingle."""
    words = tx.split_words(texts)
    hashes, bounds = tx.shingles(words, width)
    for wordless_idx in np.flatnonzero(np.diff(words.bounds) == 0):
        hashes[bounds[wordless_idx]] = xxhash.xxh3_64_intdigest(
            texts[wordless_idx].strip().encode()
        )
    return [
        tx.value_counts(text_hashes)[0]
        for text_hashes in np.split(hashes, bounds[1:-1])
    ]


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    return chain.from_iterable(
        shingle_sets(tx.to_strings(chunk), width) for chunk in tx.iter_chunks(texts)
    )


def _compute_sketches(forest: LshForestConfig, texts: list[str]) -> list[tuple]:
    hash_sets = shingle_sets(texts, forest.words)
    starts = np.cumsum([0, *map(len, hash_sets)])[:-1]
    shingles = np.concatenate(hash_sets).astype(np.uint32)
    hash_seeds = np.arange(
        forest.trees * MAX_PREFIX_DEPTH, dtype=np.uint64
    ) + np.uint64((forest.seed << 32) + 1)
    multipliers = tx.splitmix64(hash_seeds).astype(np.uint32) | np.uint32(1)
    minhashes = np.array(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ],
        np.uint64,
    )
    digits = tx.splitmix64(minhashes.T).astype(np.uint8)
    return [
        (xxhash.xxh3_128_digest(hashes.tobytes()), len(hashes), row.tobytes())
        for hashes, row in zip(hash_sets, digits)
    ]


class _Branches(NamedTuple):
    """Branches with at least two leaves: their ``sizes``, ``hot`` keys, and one ``placed`` row per branch and leaf."""

    sizes: DataFrame
    hot: DataFrame
    placed: DataFrame


class _HubClusters(NamedTuple):
    """Cluster members (``circles``) with their ``hub``, and outliers (``loners``) with an ``is_isolated`` flag."""

    circles: DataFrame
    loners: DataFrame


def _is_oversized_branch() -> Column:
    return F.col("count") > BLOCK_LEAVES


def _compute_branch_sizes(placed: DataFrame) -> DataFrame:
    sizes = placed.groupBy("branch").agg(
        F.count("*").alias("count"), F.sum("size").alias("shingles")
    )
    return sizes.filter("count > 1")


@contextmanager
def _find_shared_branches(
    leaves: DataFrame, forest: LshForestConfig
) -> Iterator[_Branches]:
    prefixes = [
        F.substring("labels", tree * MAX_PREFIX_DEPTH + 1, forest.least_depth)
        for tree in range(forest.trees)
    ]
    branch_keys = F.array(
        *[F.xxhash64(F.lit(tree), prefix) for tree, prefix in enumerate(prefixes)]
    )
    placed = leaves.select(
        "leaf", "size", F.posexplode(branch_keys).alias("tree", "branch")
    )
    with materialized(_compute_branch_sizes(placed)) as branch_sizes:
        hot_keys = find_hot_keys(branch_sizes, ["branch"])
        with materialized(
            salted_join(
                placed, branch_sizes.drop("shingles"), ["branch"], hot_keys, "leaf"
            )
        ) as branch_members:
            yield _Branches(branch_sizes, hot_keys, branch_members)


@contextmanager
def _join_texts(docs: DataFrame, leaves: DataFrame) -> Iterator[DataFrame]:
    with materialized(leaves.drop("fingerprint")) as members:
        texts = (
            filter_by_row_key(docs, members)
            .select(row_key().alias("key"), text_or_empty().alias("text"))
            .distinct()
        )
        with materialized(
            members.join(texts, "key").select("*", "key.doc_id").drop("key")
        ) as contents:
            yield contents


def _assign_hubs(
    oversized_members: DataFrame, hot: DataFrame, min_similarity: float
) -> DataFrame:
    """Assign each ``leaf`` a ``hub`` to compare against. A leaf's centrality is the total size of its branches."""
    centrality = oversized_members.groupBy("leaf").agg(F.sum("count").alias("standing"))
    most_central = F.max(F.struct("standing", "leaf", "size")).alias("hub")
    hubs = (
        oversized_members.join(centrality, "leaf").groupBy("branch").agg(most_central)
    )
    return (
        salted_join(oversized_members, hubs, ["branch"], hot, "leaf")
        .filter(
            F.least("size", "hub.size") / F.greatest("size", "hub.size")
            >= min_similarity
        )
        .groupBy("leaf", "hub")
        .count()
        .filter(F.col("count") >= HUB_COLLISIONS)
        .groupBy("leaf")
        .agg(F.max("hub")["leaf"].alias("hub"))
    )


def _find_shingle_owners(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct shingles in each chunk of leaves with the leaf that contains them, or null if several do."""
    for batch in batches:
        leaf_ids = batch["leaf"].to_numpy()
        sizes = batch["size"].to_numpy()
        for chunk in tx.slices_by_weight(sizes, SHINGLES_PER_BLOCK):
            shingles = np.concatenate(
                [*_iter_shingle_sets(batch["text"][chunk], width)]
            ).view(np.int64)
            distinct_shingles, first_idx, leaf_counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            owners = pa.array(
                np.repeat(leaf_ids[chunk], sizes[chunk])[first_idx],
                mask=leaf_counts > 1,
            )
            yield pa.record_batch({"shingle": distinct_shingles, "leaf": owners})


def _count_unique_shingles(contents: DataFrame, width: int) -> DataFrame:
    """Count the shingles unique to each ``leaf`` as ``private``. Leaves with none are omitted."""
    return (
        contents.select("leaf", "size", "text")
        .mapInArrow(partial(_find_shingle_owners, width), "shingle BIGINT, leaf BIGINT")
        .groupBy("shingle")
        .agg(F.when(F.count("*") == 1, F.min("leaf")).alias("leaf"))
        .dropna()
        .groupBy("leaf")
        .agg(F.count("*").alias("private"))
    )


def _similarity_to_hub(width: int, n_excluded: Column) -> Column:
    """Compute a leaf's exact Jaccard similarity to its hub, ignoring ``n_excluded`` shingles unique to the hub."""

    def compute_similarities(texts, hub_texts, hub_sizes):
        encoded_hubs = hub_texts.dictionary_encode()
        similarities = []
        hub_sets = [*_iter_shingle_sets(encoded_hubs.dictionary, width)]
        for leaf_set, hub_idx, hub_size in zip(
            _iter_shingle_sets(texts, width),
            encoded_hubs.indices.to_pylist(),
            hub_sizes.to_pylist(),
        ):
            # The excluded shingles occur only in the hub, so the cap applies only when comparing the hub to itself.
            intersection_size = min(
                len(np.intersect1d(leaf_set, hub_sets[hub_idx], assume_unique=True)),
                hub_size,
            )
            similarities.append(
                intersection_size / (len(leaf_set) + hub_size - intersection_size)
            )
        return pa.array(similarities, pa.float64())

    return F.arrow_udf(compute_similarities, "double")(
        "text", "hub_text", F.col("hub_size") - n_excluded
    )


def _join_hubs(contents: DataFrame, unique_counts: DataFrame) -> DataFrame:
    """Return the leaves that have a hub, joined with ``hub_text``, ``hub_size`` and ``hub_private``."""
    assigned_leaves = contents.filter("hub IS NOT NULL")
    hub_counts = materialize(assigned_leaves.groupBy("hub").count())
    hubs = (
        contents.join(hub_counts.selectExpr("hub AS leaf"), "leaf", "semi")
        .join(unique_counts, "leaf", "left")
        .selectExpr(
            "leaf AS hub",
            "text AS hub_text",
            "size AS hub_size",
            "nvl(private, 0) AS hub_private",
        )
    )
    return salted_join(
        assigned_leaves, hubs, ["hub"], find_hot_keys(hub_counts, ["hub"]), "leaf"
    )


def _cluster_by_hub(
    docs: DataFrame,
    leaves: DataFrame,
    branches: _Branches,
    forest: LshForestConfig,
    count_links: bool,
) -> _HubClusters:
    """Find the clusters and outliers among the leaves of oversized branches.

    A single link to the hub puts a leaf in the hub's class. With ``count_links``, all cluster members must be
    pairwise linked, so they must be within half the maximum Jaccard distance of a common center: the hub
    without its unique shingles.
    """
    oversized_members = branches.placed.filter(_is_oversized_branch())
    if oversized_members.isEmpty():
        empty = leaves.selectExpr(
            "leaf", "key.doc_id", "copies", "leaf AS hub", "false AS is_isolated"
        ).filter("false")
        return _HubClusters(empty, empty)
    min_similarity = (1 + forest.threshold) / 2 if count_links else forest.threshold
    similarity = _similarity_to_hub(
        forest.words, F.col("hub_private") if count_links else F.lit(0)
    )
    candidates = leaves.drop("labels").join(
        oversized_members.select("leaf").distinct(), "leaf"
    )
    with _join_texts(
        docs,
        candidates.join(
            _assign_hubs(oversized_members, branches.hot, min_similarity),
            "leaf",
            "left",
        ),
    ) as contents:
        unique_counts = materialize(_count_unique_shingles(contents, forest.words))
        hub_matches = _join_hubs(contents, unique_counts).filter(
            similarity >= min_similarity
        )
        clusters = materialize(hub_matches.select("leaf", "doc_id", "copies", "hub"))
    # Unique shingles add to the union but never to the intersection. The outlier with fewer bounds a pair's similarity.
    max_intersection = F.col("size") - F.col("private")
    outliers = (
        unique_counts.join(leaves.select("leaf", "size"), "leaf")
        .filter(
            max_intersection / (F.col("size") + F.col("private")) < forest.threshold
        )
        .join(clusters, "leaf", "anti")
        .select(
            "leaf",
            (max_intersection / F.col("size") < forest.threshold).alias("is_isolated"),
        )
    )
    return _HubClusters(clusters, materialize(outliers))


def _build_intra_cluster_links(clusters: DataFrame) -> DataFrame:
    """Return each cluster member's root and link count, treating every cluster as fully connected."""
    totals = clusters.groupBy("hub").agg(
        F.count("*").alias("count"),
        F.sum("copies").alias("total"),
        F.min("doc_id").alias("root"),
    )
    members = salted_join(
        clusters, totals, ["hub"], find_hot_keys(totals, ["hub"]), "leaf"
    )
    return members.selectExpr("leaf", "doc_id", "root", "total - copies AS links")


def _prune_isolated_leaves(
    branches: _Branches, isolated_leaves: DataFrame
) -> _Branches:
    """Remove isolated leaves from oversized branches only, since they may still have links in other branches."""
    remaining = branches.placed.filter(_is_oversized_branch()).join(
        isolated_leaves, "leaf", "anti"
    )
    return branches._replace(
        sizes=branches.sizes.filter(~_is_oversized_branch()).unionByName(
            _compute_branch_sizes(remaining)
        ),
        placed=branches.placed.filter(~_is_oversized_branch()).unionByName(remaining),
    )


def _num_blocks(count: Column, n_shingles: Column, leaves_per_block: Column) -> Column:
    return F.ceil(
        F.greatest(
            count / leaves_per_block, F.least(n_shingles / SHINGLES_PER_BLOCK, count)
        )
    )


def _plan_branch_layouts(branches: _Branches, clusters: DataFrame) -> DataFrame:
    """Return each branch's largest (``main``) cluster and the block counts for that cluster and the other leaves.

    Branches that consist of a single cluster are omitted.
    """
    largest_clusters = (
        branches.placed.join(clusters.select("leaf", "hub"), "leaf")
        .groupBy("branch", "hub")
        .agg(F.count("*").alias("count"), F.sum("size").alias("shingles"))
        .groupBy("branch")
        .agg(F.max(F.struct("count", "hub", "shingles")).alias("main"))
    )
    main_count = F.zeroifnull("main.count")
    main_shingles = F.zeroifnull("main.shingles")
    # Main cluster leaves are replicated only once per block of the other leaves, so those determine the block size.
    rest_count = F.col("count") - main_count
    leaves_per_block = F.least(
        F.greatest(rest_count / SMALL_BRANCH_BLOCKS, F.lit(BLOCK_LEAVES)),
        F.lit(MAX_BLOCK_LEAVES),
    )
    layouts = branches.sizes.join(largest_clusters, "branch", "left").select(
        "branch",
        F.col("main.hub").alias("main"),
        _num_blocks(main_count, main_shingles, leaves_per_block).alias("main_blocks"),
        _num_blocks(
            rest_count, F.col("shingles") - main_shingles, leaves_per_block
        ).alias("rest_blocks"),
    )
    return layouts.filter("rest_blocks > 0")


def _build_trie_tiles(
    leaves: DataFrame, branches: _Branches, layouts: DataFrame
) -> DataFrame:
    """Split branches into tiles of one or two blocks, sorted by label. Main cluster blocks are never paired together."""
    in_main_cluster = F.expr("circle <=> main")
    main_blocks = F.col("main_blocks")
    rest_blocks = F.col("rest_blocks")
    block = F.when(
        in_main_cluster, rest_blocks + hash_salt("leaf", main_blocks)
    ).otherwise(hash_salt("leaf", rest_blocks))
    n_paired_blocks = rest_blocks + F.when(in_main_cluster, 0).otherwise(main_blocks)
    tile_rows = (
        salted_join(
            branches.placed.select("leaf", "tree", "branch"),
            layouts,
            ["branch"],
            branches.hot,
            "leaf",
        )
        .join(leaves.select("leaf", "circle", "size", "labels"), "leaf")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
    )
    return _group_into_tiles(tile_rows).filter(F.size("leaves") > 1)


def _group_into_tiles(tile_rows: DataFrame, *extra_cols: str) -> DataFrame:
    label = F.substring(
        "labels", F.col("tree") * MAX_PREFIX_DEPTH + 1, MAX_PREFIX_DEPTH
    ).alias("label")
    leaves = F.sort_array(
        F.collect_list(
            F.struct(label, "leaf", "block", "circle", "size", "labels", *extra_cols)
        )
    )
    return (
        tile_rows.repartition(get_parallelism(tile_rows), *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .agg(leaves.alias("leaves"))
    )


class _TileLeaves(NamedTuple):
    """Columnar arrays for the leaves in a batch of tiles, concatenated in tile order."""

    tile: np.ndarray
    tree: np.ndarray
    is_lone_block: np.ndarray
    block: np.ndarray
    circle: np.ndarray
    size: np.ndarray
    labels: np.ndarray


def _unpack_tiles(
    tiles: pa.RecordBatch, forest: LshForestConfig
) -> tuple[_TileLeaves, pa.StructArray]:
    leaf_structs = tiles["leaves"].flatten()
    tile_idx = np.repeat(
        np.arange(len(tiles)), tiles["leaves"].value_lengths().to_numpy()
    )
    labels = np.frombuffer(
        b"".join(leaf_structs.field("labels").to_pylist()), ">u8"
    ).astype(np.uint64)
    is_single_block = tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy()
    block, cluster, size = (
        leaf_structs.field(name).to_numpy() for name in ("block", "circle", "size")
    )
    tree = tiles["tree"].to_numpy()
    return (
        _TileLeaves(
            tile_idx,
            tree[tile_idx],
            is_single_block[tile_idx],
            block,
            cluster,
            size,
            labels.reshape(-1, forest.trees),
        ),
        leaf_structs,
    )


def _iter_candidate_pairs(
    leaves: _TileLeaves, forest: LshForestConfig, depth: int, searched: int
) -> Iterator[np.ndarray]:
    """Yield pairs that share a prefix of ``depth`` digits, only from the first tree in which they collide.

    A pair is skipped if it shares a prefix of the already ``searched`` length, lies within one cluster, has set
    sizes that rule out a link, or matches on so few digits overall that a true link would do so with
    probability below 1e-9 (by Hoeffding's inequality).
    """
    n_digits = forest.trees * MAX_PREFIX_DEPTH
    indices = np.arange(len(leaves.tile))
    min_matching_digits = n_digits * forest.threshold - np.sqrt(
        n_digits * np.log(1e9) / 2
    )
    prefix = leaves.labels[indices, leaves.tree] >> np.uint64(64 - 8 * depth)
    node_ids = np.cumsum(
        (np.diff(leaves.tile, prepend=-1) != 0)
        | (np.diff(prefix, prepend=prefix[:1]) != 0)
    )
    pair_counts = np.searchsorted(node_ids, node_ids, side="right") - indices - 1
    for chunk in tx.slices_by_weight(pair_counts, PAIR_BATCH_SIZE):
        pairs = np.array(
            [
                np.repeat(indices[chunk], pair_counts[chunk]),
                tx.concat_ranges(indices[chunk] + 1, pair_counts[chunk]),
            ]
        )
        pairs = pairs[:, leaves.circle[pairs[0]] != leaves.circle[pairs[1]]]
        sizes = leaves.size[pairs]
        blocks = leaves.block[pairs]
        in_tile = leaves.is_lone_block[pairs[0]] | (blocks[0] != blocks[1])
        pairs = pairs[
            :, in_tile & (sizes.min(axis=0) / sizes.max(axis=0) >= forest.threshold)
        ]
        label_diffs = leaves.labels[pairs[0]] ^ leaves.labels[pairs[1]]
        is_first_collision = (label_diffs < 256 ** (MAX_PREFIX_DEPTH - depth)).argmax(
            axis=1
        ) == leaves.tree[pairs[0]]
        pairs = pairs[:, is_first_collision]
        label_diffs = label_diffs[is_first_collision]
        is_new = label_diffs.min(axis=1) >= int(256 ** (MAX_PREFIX_DEPTH - searched))
        yield pairs[
            :,
            is_new
            & ((label_diffs.view(np.uint8) == 0).sum(axis=1) >= min_matching_digits),
        ]


def _filter_candidate_leaves(
    forest: LshForestConfig, depth: int, searched: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Filter each tile to the leaves that appear in a candidate pair, so that only their texts are shuffled."""
    for tiles in batches:
        leaves, leaf_structs = _unpack_tiles(tiles, forest)
        is_candidate = np.zeros(len(leaf_structs), bool)
        for pairs in _iter_candidate_pairs(leaves, forest, depth, searched):
            is_candidate[pairs] = True
        candidates = leaf_structs.filter(is_candidate)
        tile_keys = tiles.select(_TILE_KEYS).take(leaves.tile[is_candidate])
        yield tile_keys.append_column("leaf", candidates.field("leaf")).append_column(
            "block", candidates.field("block")
        )


def _compute_intersection_sizes(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by chunked incidence matrix products. The diagonal is not meaningful."""
    shingles = np.concatenate(hash_sets)
    order = np.argsort(shingles, kind="stable")
    doc_freqs = tx.value_counts(shingles[order])[1]
    row_idx = np.repeat(np.arange(len(hash_sets)), [*map(len, hash_sets)])[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    col_idx = np.repeat(
        np.arange(np.count_nonzero(doc_freqs > 1)), doc_freqs[doc_freqs > 1]
    )
    intersection_sizes = np.zeros((len(hash_sets), len(hash_sets)))
    for chunk in tx.slices_by_weight(np.diff(col_idx, prepend=0), COLUMN_BATCH_SIZE):
        incidence = np.zeros(
            (len(hash_sets), col_idx[chunk][-1] % COLUMN_BATCH_SIZE + 1), np.float32
        )
        incidence[row_idx[chunk], col_idx[chunk] % COLUMN_BATCH_SIZE] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes


def _find_component_roots(ids: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Return the smallest id in each leaf's connected component."""
    roots = ids.copy()
    while (roots[links[0]] != roots[links[1]]).any():
        np.minimum.at(roots, links.ravel(), roots[links[::-1]].ravel())
    return roots


def _verify_candidate_pairs(
    forest: LshForestConfig, depth: int, searched: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Verify candidates by exact Jaccard similarity and yield one row per tile and linked leaf.

    The first row of each tile also carries a histogram of the tile's links, in 1% similarity bins.
    """
    for tiles in batches:
        leaves, leaf_structs = _unpack_tiles(tiles, forest)
        leaf_ids, doc_ids, copies = (
            leaf_structs.field(name).to_numpy() for name in ("leaf", "doc_id", "copies")
        )
        texts, rows = leaf_structs.field("text"), []
        for tile_slice in tx.slices_from_start_flags(np.diff(leaves.tile, prepend=-1)):
            tile = _TileLeaves(*(column[tile_slice] for column in leaves))
            pairs = np.hstack([*_iter_candidate_pairs(tile, forest, depth, searched)])
            intersection_sizes = _compute_intersection_sizes(
                [*_iter_shingle_sets(texts[tile_slice], forest.words)]
            )[pairs[0], pairs[1]]
            similarity = intersection_sizes / (
                tile.size[pairs].sum(axis=0) - intersection_sizes
            )
            is_link = similarity >= forest.threshold
            links = pairs[:, is_link]
            histogram = np.bincount((similarity[is_link] * 100).astype(int))
            link_counts = np.bincount(
                links.ravel(), copies[tile_slice][links[::-1]].ravel()
            ).astype(np.int64)
            linked_idx = np.flatnonzero(link_counts)
            columns = (
                leaf_ids[tile_slice],
                doc_ids[tile_slice],
                _find_component_roots(doc_ids[tile_slice], links),
                link_counts,
            )
            rows += zip(
                *(column[linked_idx].tolist() for column in columns),
                [histogram, *[None] * len(linked_idx)],
            )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_LINKS_SCHEMA)))


def _search(
    tries: DataFrame, contents: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Search with progressively shorter prefixes until the estimated recall reaches the target."""
    candidate_schema = "tree INT, branch BIGINT, low_block BIGINT, high_block BIGINT, leaf BIGINT, block BIGINT"
    pass_results = []
    histogram = np.zeros(101)
    depth = MAX_PREFIX_DEPTH
    searched = MAX_PREFIX_DEPTH + 1
    while depth < searched:
        candidates = tries.mapInArrow(
            partial(_filter_candidate_leaves, forest, depth, searched), candidate_schema
        )
        tiles = _group_into_tiles(
            candidates.join(contents, "leaf"), "doc_id", "copies", "text"
        )
        linked_leaves = materialize(
            tiles.mapInArrow(
                partial(_verify_candidate_pairs, forest, depth, searched),
                from_arrow_schema(_LINKS_SCHEMA),
            )
        )
        pass_histogram = (
            linked_leaves.select(F.posexplode("found").alias("percent", "links"))
            .groupBy("percent")
            .sum("links")
        )
        for percent, n_links in pass_histogram.collect():
            histogram[percent] += n_links
        pass_results.append(linked_leaves)
        depth, searched = forest.depth_for(histogram), depth
    return reduce(DataFrame.union, pass_results)


def _find_links(
    docs: DataFrame, leaves: DataFrame, forest: LshForestConfig, count_links: bool
) -> DataFrame:
    """Union the intra-cluster links with those found by the search. Tries and texts are materialized temporarily."""
    with _find_shared_branches(leaves, forest) as shared_branches:
        clusters, outliers = _cluster_by_hub(
            docs, leaves, shared_branches, forest, count_links
        )
        branches = _prune_isolated_leaves(
            shared_branches, outliers.filter("is_isolated")
        )
        assignments = clusters.select("leaf", "hub").union(
            outliers.select("leaf", F.lit(UNCLUSTERED_ID))
        )
        cluster_id = F.coalesce("hub", UNCLUSTERED_ID - 1 - F.col("leaf"))
        leaves = (
            leaves.join(assignments, "leaf", "left")
            .withColumn("circle", cluster_id)
            .drop("hub")
        )
        with materialized(
            _build_trie_tiles(
                leaves, branches, _plan_branch_layouts(branches, assignments)
            )
        ) as tries:
            trie_leaf_ids = tries.select(
                F.explode("leaves.leaf").alias("leaf")
            ).distinct()
            with _join_texts(docs, leaves.join(trie_leaf_ids, "leaf")) as contents:
                return (
                    _search(tries, contents, forest)
                    .drop("found")
                    .union(_build_intra_cluster_links(clusters))
                )


def _assign_duplicate_classes(
    docs: DataFrame, forest: LshForestConfig, count_links: bool
) -> DataFrame:
    """Return each row's duplicate class and link count. The count is exact only if ``count_links`` is set."""
    sketch = tx.map_texts(
        partial(_compute_sketches, forest), _SKETCH_TYPE, text_or_empty()
    )
    sketches = materialize(
        docs.select(row_key().alias("key"), sketch.alias("sketch")).select(
            "key", "sketch.*"
        )
    )
    leaves = materialize(
        sketches.filter("key.doc_id IS NOT NULL")
        .groupBy("fingerprint", "size", "labels")
        .agg(F.min("key").alias("key"), F.count("*").alias("copies"))
        .withColumn("leaf", F.monotonically_increasing_id())
    )
    linked_leaves = materialize(_find_links(docs, leaves, forest, count_links))
    classes = (
        leaves.join(
            linked_leaves.groupBy("leaf").agg(F.sum("links").alias("links")),
            "leaf",
            "left",
        )
        .join(
            connected_components(linked_leaves, "doc_id", "root"),
            F.col("key.doc_id") == F.col("node"),
            "left",
        )
        .selectExpr(
            "fingerprint",
            "nvl(component, key.doc_id) AS class_id",
            "copies - 1 + nvl(links, 0) AS n_links",
        )
    )
    joined = salted_join(
        sketches,
        classes,
        ["fingerprint"],
        find_hot_keys(leaves, ["fingerprint"], "copies"),
        "key",
        "left",
    )
    has_id = F.isnotnull("key.doc_id")
    return joined.select(
        "key",
        "key.doc_id",
        F.when(has_id, F.col("class_id")).alias("class_id"),
        F.when(has_id, F.col("n_links")).otherwise(0).alias("n_links"),
    )


def jaccard_join(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links``, the number of other rows that meet the similarity threshold.

    A class is a connected component of linked documents, identified by its smallest id. Shingles are n-grams of
    case-folded words, compared by 64-bit hash. A text with too few words forms a single shingle; a text with no
    words, such as an empty string, is linked only to the same text. Duplicate rows are linked to each other.
    Different texts with the same id are counted separately, but their classes are merged. Rows with a null id
    are excluded from matching and get a null class and no links.

    Exact duplicates add no comparisons. Jaccard distance is a metric, so texts within half the maximum distance
    of a hub are all linked and need one comparison each. Texts that share a template but have enough unique
    content need none. Only the remaining texts are compared with every candidate in their oversized branches,
    in tiles of bounded size.
    """
    return _assign_duplicate_classes(docs, forest, count_links=True).drop("key")


def drop_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` class, once per text. Rows with a null id are kept.

    Links are not counted, so one link to a hub is enough to classify a text, and near duplicates of a single
    text are processed in linear time.
    """
    classes = _assign_duplicate_classes(docs, forest, count_links=False)
    return apply_keep_flags(
        docs, classes.selectExpr("key", "doc_id <=> class_id AS kept")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate class and link count, using five-word shingles and a 0.8 threshold."""
    return jaccard_join(read_table(spark, data_dir, "documents"))
