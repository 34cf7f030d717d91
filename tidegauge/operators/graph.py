"""Connected components of a graph of any size and diameter.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of edges never grows, and long paths shrink geometrically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.operators.planning import (
    get_parallelism,
    hash_salt,
    with_group_aggregate,
)
from tidegauge.sinks.folders import IterationMaterializer


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    salt = hash_salt("neighbour", get_parallelism(edges))
    edges_with_min = with_group_aggregate(
        symmetric_edges, ["node"], salt, F.min, low=F.least("node", "neighbour")
    )
    return (
        edges_with_min.filter("neighbour > node")
        .selectExpr("neighbour AS high", "low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregate(
        edges,
        ["high"],
        hash_salt("low", get_parallelism(edges)),
        F.min,
        smallest=F.col("low"),
    )
    return edges_with_min.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` with an edge to another node, and its ``component``, identified by its smallest node."""
    edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    ).filter("high != low")
    materializer = IterationMaterializer()
    while True:
        labels = (
            edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
            .groupBy("node")
            .agg(F.min("low").alias("component"), F.max("low").alias("rival"))
        )
        if labels.filter("component != rival").isEmpty():
            return labels.drop("rival")
        edges = materializer.advance(_small_star(_large_star(edges)))
