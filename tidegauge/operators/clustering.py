"""K-means that needs only a few passes over a very large table.

MLlib runs a single initialisation, takes dozens of passes, and fails if there are fewer distinct rows
than clusters. Here ten initialisations are seeded and refined over all rows in shared passes, and the best
is iterated to convergence. Only centres and their aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.arrays import to_list_array
from tidegauge.functions.numbers import is_finite
from tidegauge.functions.text import quoted

N_INIT = 10
MAX_ITERATIONS = 100

# The best initialisation is selected once no cost improves by more than this fraction in a pass.
MIN_COST_IMPROVEMENT = 0.01

# K-means has converged when at most this fraction of the rows is nearer to another cluster's mean.
MAX_UNCONVERGED_SHARE = 0.02

# A squared distance below this is floating-point error between identical rows and their mean.
ZERO_DISTANCE_TOLERANCE = 1e-20


def squared_distances(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return an array column with the row's squared distance to each centre."""
    diffs = [
        [
            f"({quoted(name)} - {float(coord)!r}D)"
            for name, coord in zip(columns, centre)
        ]
        for centre in centres
    ]
    return F.array(
        *[
            F.expr(" + ".join(f"{diff} * {diff}" for diff in centre_diffs))
            for centre_diffs in diffs
        ]
    ).cast("array<double>")


def nearest_centre(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return the 1-based index of the row's nearest centre."""
    distances = squared_distances(columns, centres)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _summarise_distances(
    df: DataFrame, centres: np.ndarray, summarise: Callable, schema: str
) -> DataFrame:
    """Apply ``summarise`` to each batch, covering all initialisations in one pass.

    It receives the row hashes, the points, and their squared distances by initialisation and centre.
    """

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.column_stack(batch.columns[1:])
            sq_distances = sum(
                (centres[:, :, axis, None] - points[:, axis]) ** 2
                for axis in range(points.shape[1])
            )
            yield pa.record_batch(
                summarise(batch["lot"].to_numpy(), points, sq_distances)
            )

    return df.mapInArrow(summarise_batches, schema)


def _init_kmeans_plus_plus(df: DataFrame, n_features: int, k: int) -> np.ndarray:
    """Seed each initialisation with k-means++ (Arthur and Vassilvitskii, 2007) over all rows.

    Uses weighted sampling: each row draws an exponential key with its squared distance as the rate, and
    the smallest key is selected. Returns fewer than ``k`` centres if there are too few distinct rows.
    """

    def sample_candidates(
        row_hashes: np.ndarray, points: np.ndarray, sq_distances: np.ndarray
    ) -> dict:
        multipliers = (
            np.random.default_rng(sq_distances.shape[1]).integers(
                2**62, size=(N_INIT, 1)
            )
            * 2
            + 1
        )
        sample_keys = -np.log(
            ((row_hashes * multipliers).view(np.uint64) + 0.5) / 2**64
        )
        weights = (
            sq_distances.min(axis=1)
            if sq_distances.shape[1]
            else np.ones_like(sample_keys)
        )
        sample_keys = np.where(
            weights > ZERO_DISTANCE_TOLERANCE,
            sample_keys / np.maximum(weights, ZERO_DISTANCE_TOLERANCE),
            np.inf,
        )
        return {
            "start": np.arange(N_INIT),
            "wait": sample_keys.min(axis=1),
            "point": to_list_array(points[sample_keys.argmin(axis=1)]),
        }

    centres = np.empty((N_INIT, 0, n_features))
    for _ in range(k):
        candidates = _summarise_distances(
            df,
            centres,
            sample_candidates,
            "start BIGINT, wait DOUBLE, point ARRAY<DOUBLE>",
        )
        sampled = sorted(
            candidates.filter(is_finite("wait"))
            .groupBy("start")
            .agg(F.min_by("point", "wait"))
            .collect()
        )
        if len(sampled) < N_INIT:
            break
        centres = np.concatenate([centres, [[point] for _, point in sampled]], axis=1)
    return centres


def _fit_best_centres(df: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm for all initialisations at once until the costs plateau, and return the best centres."""
    n_init, k, _ = centres.shape

    def compute_partial_sums(
        _: np.ndarray, points: np.ndarray, sq_distances: np.ndarray
    ) -> dict:
        is_member = (
            sq_distances.argmin(axis=1)[:, None] == np.arange(k)[:, None]
        ).reshape(n_init * k, -1)
        costs = (sq_distances.reshape(is_member.shape) * is_member).sum(axis=1)
        sums = np.column_stack(
            [costs, is_member.sum(axis=1), is_member @ points]
        ).ravel()
        return {"cell": np.arange(len(sums)), "total": sums}

    costs = np.full(n_init, np.inf)
    while True:
        cell_totals = (
            _summarise_distances(
                df, centres, compute_partial_sums, "cell BIGINT, total DOUBLE"
            )
            .groupBy("cell")
            .sum("total")
            .collect()
        )
        sums = np.array([total for _, total in sorted(cell_totals)]).reshape(
            n_init, k, -1
        )
        prev_costs, costs, counts = costs, sums[:, :, 0].sum(axis=1), sums[:, :, 1:2]
        centres = np.where(counts > 0, sums[:, :, 2:] / np.maximum(counts, 1), centres)
        if (
            costs + ZERO_DISTANCE_TOLERANCE >= prev_costs * (1 - MIN_COST_IMPROVEMENT)
        ).all():
            return centres[costs.argmin()]


def kmeans(df: DataFrame, columns: Sequence[str], k: int) -> tuple[Column, np.ndarray]:
    """Group the rows into ``k`` clusters, or one per distinct row if there are fewer.

    Returns the cluster label column, numbered from 1 in lexicographic order of the cluster means,
    and those means. ``df`` is read once per pass and should be materialized.
    """
    n_rows = df.count()
    if not n_rows:
        return F.lit(1), np.empty((0, len(columns)))
    points = df.select(F.xxhash64(*df.columns).alias("lot"), *columns)
    centres = _fit_best_centres(points, _init_kmeans_plus_plus(points, len(columns), k))

    prev_cluster = None
    for _ in range(MAX_ITERATIONS):
        cluster = nearest_centre(columns, centres)
        farthest_point = F.max(
            F.struct(
                F.array_min(squared_distances(columns, centres)), F.array(*columns)
            )
        )
        n_reassigned = F.count_if(
            F.lit(True) if prev_cluster is None else cluster != prev_cluster
        )
        mean = F.array(*[F.avg(name) for name in columns])
        cluster_stats = sorted(
            df.groupBy(cluster)
            .agg(mean.alias("mean"), n_reassigned.alias("moved"))
            .collect()
        )

        if (
            len(cluster_stats) < k
            and (outlier := df.agg(farthest_point).first()[0])[0]
            > ZERO_DISTANCE_TOLERANCE
        ):
            centres = np.array([*[row.mean for row in cluster_stats], outlier[1]])
            prev_cluster = None
        elif sum(
            row.moved for row in cluster_stats
        ) > MAX_UNCONVERGED_SHARE * n_rows or len(cluster_stats) < len(centres):
            prev_cluster = cluster if len(cluster_stats) == len(centres) else None
            centres = np.array([row.mean for row in cluster_stats])
        else:
            # The centres are the exact means of the previous assignment, which has barely changed.
            order = np.lexsort(centres.T[::-1])
            return (
                F.element_at(F.lit((order.argsort() + 1).tolist()), prev_cluster),
                centres[order],
            )
    raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} passes")
