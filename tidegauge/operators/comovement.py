"""Cluster series by pairwise correlation.

The result is exact, but pairs are never materialized as rows. Each group is split into tiles of bounded
size, and each task compares two tiles using matrix products. A task returns one row per linked member:
its degree within that tile pair, and the smallest member of its local connected component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.arrays import chunk_slices, densify_histories
from tidegauge.operators.factors import YEAR_DAYS
from tidegauge.operators.graph import connected_components
from tidegauge.operators.planning import hash_salt, with_group_aggregate
from tidegauge.sinks.folders import materialize

MEMBERS_PER_TILE = 1000
PAIR_BATCH_SIZE = 1024


def _correlation_mask(
    left: np.ndarray, right: np.ndarray, threshold: float, min_overlap: int
) -> np.ndarray:
    """Flag the ``left``/``right`` row pairs with ``min_overlap`` common days and a correlation of at least ``threshold``."""
    has_left = (~np.isnan(left)).astype(float)
    has_right = (~np.isnan(right)).astype(float).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    overlap = has_left @ has_right
    sum_x = x @ has_right
    sum_y = has_left @ y
    raw_ss_x = overlap * (x**2 @ has_right)
    raw_ss_y = overlap * (has_left @ y**2)
    centred_ss_x = raw_ss_x - sum_x**2
    centred_ss_y = raw_ss_y - sum_y**2
    is_correlated = overlap * (x @ y) - sum_x * sum_y >= threshold * np.sqrt(
        np.abs(centred_ss_x * centred_ss_y)
    )

    # Near-constant series cause catastrophic cancellation in these sums; recompute those pairs from centred values.
    has_min_overlap = overlap >= min_overlap
    i, j = np.nonzero(
        has_min_overlap
        & ((centred_ss_x <= 1e-6 * raw_ss_x) | (centred_ss_y <= 1e-6 * raw_ss_y))
    )
    for chunk in chunk_slices(len(i), PAIR_BATCH_SIZE):
        pairs = np.stack([left[i[chunk]], right[j[chunk]]])
        in_both = ~np.isnan(pairs).any(axis=0)
        shifted = np.where(
            in_both,
            pairs - pairs[:, np.arange(len(in_both)), in_both.argmax(axis=1), None],
            0,
        )
        a, b = (
            shifted
            - shifted.sum(axis=2, keepdims=True) / in_both.sum(axis=1, keepdims=True)
        ) * in_both
        norm_product = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
        is_correlated[i[chunk], j[chunk]] = (norm_product > 0) & (
            (a * b).sum(axis=1) >= threshold * norm_product
        )
    return is_correlated & has_min_overlap


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its component, or -1 if isolated."""
    labels = np.full(len(adjacency), -1)
    for start in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def correlation_clusters(
    histories: DataFrame,
    members: DataFrame,
    key: str,
    group: str,
    threshold: float,
    min_overlap: int,
    tile_members: int = MEMBERS_PER_TILE,
) -> DataFrame:
    """Return ``cluster_id``, ``cluster_size`` and ``n_links`` for each row of ``members``.

    Two members of the same non-null ``group`` are linked if their series in ``histories`` (see
    ``standardised_histories``) overlap on at least ``min_overlap`` days and correlate at ``threshold`` or
    more on those days. A cluster is a connected component, identified by its smallest ``key``.
    """

    def compare_tiles(tiles: pa.Table) -> pa.Table:
        tiles = tiles.sort_by(key)
        series = densify_histories(
            tiles["ages"].combine_chunks(), tiles["z"].combine_chunks(), YEAR_DAYS
        )[:, :, 0]
        tile_ids = tiles["tile"].to_numpy()
        is_left = tile_ids == tiles["left_tile"][0].as_py()
        is_right = tile_ids == tiles["right_tile"][0].as_py()
        adjacency = np.zeros((len(series), len(series)), bool)
        adjacency[np.ix_(is_left, is_right)] = _correlation_mask(
            series[is_left], series[is_right], threshold, min_overlap
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        ids = tiles[key].to_numpy().astype("int64")
        degree = adjacency.sum(axis=1)
        return pa.table(
            {
                "node": ids,
                "reaches": ids[_component_labels(adjacency)],
                "n_links": degree,
            }
        ).filter(degree > 0)

    tiled_members = (
        with_group_aggregate(
            members.select(key, group),
            [group],
            hash_salt(key),
            F.sum,
            n_members=F.lit(1),
        )
        .withColumn("n_tiles", F.ceil(F.col("n_members") / tile_members))
        .withColumn("tile", hash_salt(key, F.col("n_tiles")))
    )
    edges = materialize(
        histories.filter(F.size("ages") >= min_overlap)
        .join(tiled_members, key)
        .withColumn("other", F.expr("explode(sequence(0, n_tiles - 1))"))
        .withColumns(
            {
                "left_tile": F.least("tile", "other"),
                "right_tile": F.greatest("tile", "other"),
            }
        )
        .groupBy(group, "left_tile", "right_tile")
        .applyInArrow(compare_tiles, "node BIGINT, reaches BIGINT, n_links BIGINT")
    )

    components = connected_components(edges, "node", "reaches")
    component_sizes = with_group_aggregate(
        components, ["component"], hash_salt("node"), F.sum, size=F.lit(1)
    )
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_members = component_sizes.join(degrees, "node").withColumnRenamed(
        "node", key
    )
    return members.join(linked_members, key, "left").select(
        key,
        F.coalesce("component", key).alias("cluster_id"),
        F.expr("int(coalesce(size, 1)) AS cluster_size"),
        F.expr("int(coalesce(n_links, 0)) AS n_links"),
    )
