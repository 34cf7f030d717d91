"""Exact k-nearest-neighbour search among the rows of other panels.

A k-d tree partitions the feature space into cells with similar row counts. Each query first searches its
own cell to get an upper bound on the neighbour distance, and then only the cells within that distance.
The splits are chosen from a sample, which affects the cost but not the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.arrays import chunk_slices, flatten_values, split_by_lengths
from tidegauge.sinks.folders import materialize

CELL_ROWS = 4096
SAMPLE_PER_CELL = 16

# At most 2 ** 16 cells, which limits the sample to about a million points and the tree to about 2 MB.
MAX_DEPTH = 16

# A skewed cell with more rows than this is salted and searched in parts.
ROWS_PER_TASK = 250_000

# The number of distances held in memory at a time.
MAX_DISTANCES_PER_CHUNK = 2_000_000

_NEIGHBOUR_SORT_KEYS = ("distance", "panel", "obs_date")


@dataclass(frozen=True)
class _KDTree:
    """A balanced k-d tree. Node ``i`` has the children ``2i`` and ``2i + 1``; 1 is the root."""

    axis: np.ndarray
    cut: np.ndarray
    sampled: np.ndarray

    @classmethod
    def around(cls, sample: np.ndarray, depth: int) -> _KDTree:
        """Build a tree of ``depth`` levels from a sample, splitting each node at the median of its highest-variance axis."""
        axis = np.zeros(2**depth, int)
        split_value = np.full(2**depth, np.inf)
        node_points = {1: sample}
        for node in range(1, 2**depth):
            points = node_points.pop(node)
            if len(points):
                axis[node] = points.var(axis=0).argmax()
                split_value[node] = np.median(points[:, axis[node]])
            is_above = points[:, axis[node]] > split_value[node]
            node_points[2 * node], node_points[2 * node + 1] = (
                points[~is_above],
                points[is_above],
            )
        return cls(
            axis,
            split_value,
            np.array([len(points) for points in node_points.values()]),
        )

    def near(
        self, points: np.ndarray, radius: np.ndarray, levels: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return matching point and cell indices, sorted by point.

        A point matches its own cell, all cells under its ancestor ``levels`` up, and cells closer than its radius.
        """
        point_idx = np.arange(len(points))
        node = np.ones(len(points), int)
        axis_offsets = np.zeros_like(points)
        for height in range(len(self.cut).bit_length() - 1, 0, -1):
            axis = self.axis[node]
            offset = points[point_idx, axis] - self.cut[node]
            far_offsets = axis_offsets.copy()
            far_offsets[np.arange(len(node)), axis] = offset
            visit_far = (np.linalg.norm(far_offsets, axis=1) < radius[point_idx]) | (
                height <= levels
            )
            near_child = 2 * node + (offset > 0)
            point_idx = np.concatenate([point_idx, point_idx[visit_far]])
            node = np.concatenate([near_child, near_child[visit_far] ^ 1])
            axis_offsets = np.concatenate([axis_offsets, far_offsets[visit_far]])
        order = np.argsort(point_idx, kind="stable")
        return point_idx[order], node[order] - len(self.cut)


def _to_point_matrix(table: pa.Table, n_features: int) -> np.ndarray:
    return flatten_values(table["point"].combine_chunks()).reshape(-1, n_features)


def _brute_force_knn(
    queries: pa.Table, rows: pa.Table, n_features: int, count: int
) -> pa.Table:
    """Return the ``count`` nearest ``rows`` for each query, excluding the query's own panel."""
    rows = rows.sort_by([("panel", "ascending"), ("obs_date", "ascending")])
    query_points = _to_point_matrix(queries, n_features)
    row_points = _to_point_matrix(rows, n_features).T.copy()
    query_panels = queries["asker"].to_numpy()
    row_panels = rows["panel"].to_numpy()
    query_indices = [np.empty(0, int)]
    row_indices = [np.empty(0, int)]
    distances = [np.empty(0)]
    for chunk in chunk_slices(
        len(queries) if len(rows) else 0,
        MAX_DISTANCES_PER_CHUNK // max(len(rows), 1) + 1,
    ):
        sq_distances = sum(
            (query_points[chunk, axis, None] - row_points[axis]) ** 2
            for axis in range(n_features)
        )
        sq_distances[query_panels[chunk, None] == row_panels] = np.inf
        kth = min(count, len(rows)) - 1
        cutoff = np.partition(sq_distances, kth, axis=1)[:, kth, None]
        # Break ties at the cutoff by panel, then date.
        is_tied = (sq_distances == cutoff) & (cutoff < np.inf)
        query_idx, row_idx = np.nonzero(
            (sq_distances < cutoff) | (is_tied & (is_tied.cumsum(axis=1) <= count))
        )
        query_indices.append(query_idx + chunk.start)
        row_indices.append(row_idx)
        distances.append(np.sqrt(sq_distances[query_idx, row_idx]))
    neighbours = rows.select(["panel", "obs_date"]).take(np.concatenate(row_indices))
    neighbours = neighbours.append_column(
        "asker", [query_panels[np.concatenate(query_indices)]]
    )
    return neighbours.append_column("distance", [np.concatenate(distances)])


def _drop_excess_duplicates(rows: pa.Table, n_features: int, count: int) -> pa.Table:
    """Keep the first ``count`` duplicates of a point per panel and ``2 * count`` overall; the rest can never be neighbours."""
    rows = rows.sort_by([("panel", "ascending"), ("obs_date", "ascending")])
    points_pdf = pd.DataFrame(_to_point_matrix(rows, n_features)).assign(
        panel=rows["panel"].to_numpy()
    )
    return rows.take(
        points_pdf.groupby([*range(n_features), "panel"])
        .head(count)
        .groupby([*range(n_features)])
        .head(2 * count)
        .index.values
    )


def _search(
    queries: pa.Table, rows: pa.Table, n_features: int, count: int, block_rows: int
) -> pa.Table:
    """Search one cell like ``_brute_force_knn``, but split a large cell into blocks with a local k-d tree first."""
    if len(rows) <= 4 * block_rows or not len(queries):
        return _brute_force_knn(queries, rows, n_features, count)
    rows = _drop_excess_duplicates(rows, n_features, count)
    query_points = _to_point_matrix(queries, n_features)
    row_points = _to_point_matrix(rows, n_features)
    tree = _KDTree.around(
        row_points, max(math.ceil(math.log2(len(rows) / block_rows)), 0)
    )
    _, row_blocks = tree.near(row_points, np.zeros(len(row_points)))

    def search_blocks(radius: np.ndarray) -> pa.Table:
        query_idx, block_ids = tree.near(query_points, radius)
        block_results = [
            _brute_force_knn(
                queries.take(query_idx[block_ids == b]),
                rows.filter(row_blocks == b),
                n_features,
                count,
            )
            for b in np.unique(block_ids)
        ]
        candidates = pa.concat_tables(block_results).sort_by(
            [(name, "ascending") for name in ("asker", *_NEIGHBOUR_SORT_KEYS)]
        )
        query_panels = candidates["asker"].to_numpy()
        return candidates.filter(
            np.arange(len(query_panels)) - np.searchsorted(query_panels, query_panels)
            < count
        )

    own_block_neighbours = (
        search_blocks(np.zeros(len(query_points)))
        .select(["asker", "distance"])
        .to_pandas()
    )
    kth_distances = (
        own_block_neighbours.groupby("asker")
        .nth(count - 1)
        .set_index("asker")["distance"]
    )
    return search_blocks(
        _pad_radius(
            kth_distances.reindex(
                queries["asker"].to_numpy(), fill_value=np.inf
            ).to_numpy()
        )
    )


def _pad_radius(distance):
    """Return a slightly larger radius that includes rows tied at ``distance`` despite floating-point error."""
    return distance * (1 + 1e-9) + 1e-12


def find_cross_panel_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    key: str,
    columns: list[str],
    count: int,
    cell_rows: int = CELL_ROWS,
    task_rows: int = ROWS_PER_TASK,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """For each query (one per ``key``), find the ``count`` nearest ``rows`` with a different key.

    Returns ``key``, ``rank``, the neighbour's ``panel`` and ``obs_date``, and the Euclidean
    ``distance``. Both inputs are read several times and should be materialized.
    """
    n_features = len(columns)
    point = F.array(*columns).alias("point")
    n_rows = max(rows.count(), 1)
    depth = min(max(math.ceil(math.log2(n_rows / cell_rows)), 0), max_depth)
    fraction = min(SAMPLE_PER_CELL * 2**depth / n_rows, 1.0)
    tree = _KDTree.around(
        _to_point_matrix(
            rows.sample(fraction, seed=0).select(point).toArrow(), n_features
        ),
        depth,
    )
    n_parts = np.maximum(np.ceil(tree.sampled / fraction / task_rows), 1).astype(
        "int64"
    )

    @F.arrow_udf("ARRAY<STRUCT<cell: BIGINT, n_parts: BIGINT>>")
    def find_nearby_cells(
        points: pa.Array, radius: pa.Array, levels: pa.Array
    ) -> pa.Array:
        point_idx, cell_ids = tree.near(
            flatten_values(points).reshape(-1, n_features),
            flatten_values(radius),
            levels[0].as_py(),
        )
        cells = pa.StructArray.from_arrays(
            [cell_ids, n_parts[cell_ids]], ["cell", "n_parts"]
        )
        return split_by_lengths(cells, np.bincount(point_idx, minlength=len(points)))

    indexed_rows = materialize(
        rows.select(F.col(key).cast("bigint").alias("panel"), "obs_date", point)
        .select("*", F.inline(find_nearby_cells("point", F.lit(0.0), F.lit(0))))
        .withColumn("part", F.pmod(F.xxhash64("panel", "obs_date"), "n_parts"))
        .drop("n_parts")
    )

    def search_cells(query_df: DataFrame, radius: Column, levels: int = 0) -> DataFrame:
        probes = query_df.select(
            "asker",
            "point",
            F.inline(find_nearby_cells("point", radius, F.lit(levels))),
        )
        probes = materialize(
            probes.withColumn("part", F.expr("explode(sequence(0, n_parts - 1))"))
        )
        probed_rows = indexed_rows.join(
            F.broadcast(probes.select("cell").distinct()), "cell", "left_semi"
        )
        candidates = (
            probes.groupBy("cell", "part")
            .cogroup(probed_rows.groupBy("cell", "part"))
            .applyInArrow(
                lambda query_table, row_table: _search(
                    query_table, row_table, n_features, count, cell_rows
                ),
                "panel BIGINT, obs_date DATE, asker BIGINT, distance DOUBLE",
            )
        )
        rank_window = Window.partitionBy("asker").orderBy(*_NEIGHBOUR_SORT_KEYS)
        return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= count
        )

    # If a query's cell has too few rows from other panels, widen the search one tree level at a time.
    unbounded = queries.select(F.col(key).cast("bigint").alias("asker"), point)
    bounded = []
    for levels in range(depth):
        kth_distances = (
            search_cells(unbounded, F.lit(0.0), levels)
            .filter(F.col("rank") == count)
            .select("asker", "distance")
        )
        queries_with_radius = materialize(
            unbounded.join(kth_distances, "asker", "left")
        )
        bounded.append(queries_with_radius.filter("distance IS NOT NULL"))
        unbounded = queries_with_radius.filter("distance IS NULL").drop("distance")
        if unbounded.isEmpty():
            break
    all_queries = reduce(
        DataFrame.union, bounded, unbounded.withColumn("distance", F.lit(math.inf))
    )
    return search_cells(all_queries, _pad_radius(F.col("distance"))).withColumnRenamed(
        "asker", key
    )
