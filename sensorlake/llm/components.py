"""Distributed connected components for graphs that may not fit on one machine.

The algorithm alternates large-star and small-star operations (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, when

from sensorlake.llm.frames import Materializer, with_group_totals
from sensorlake.llm.tasks import ship_package_to_executors


def find_component_roots(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Map each node `id` in a two-column edge list to its `root`, the minimum id in its connected component.

    Roots themselves have no output row. The edge count never grows, and a path converges in about log(length)
    iterations.
    """
    ship_package_to_executors(input_edges.sparkSession)
    # Sort so that a retried task produces the same batches.
    input_edges = input_edges.sortWithinPartitions(*input_edges.columns)
    edges = materialize(
        input_edges.mapInArrow(
            _contract_batches_to_stars, "id long, root long"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node ids in a batch of edges and the minimum id reachable from each within the batch."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    parents = np.arange(len(ids))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        src, dst = parents[src], parents[dst]
    return ids, ids[parents]


def _contract_batches_to_stars(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, roots = find_local_roots(*(column.to_numpy() for column in batch.columns))
        yield pa.record_batch({"id": ids[roots < ids], "root": roots[roots < ids]})


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "id", "root", "root", "id").alias("node", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return nodes.filter("least < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbourhoods = with_group_totals(
        _symmetrize_edges(edges), ["node"], {"least": F.min("neighbour")}, "neighbour"
    )
    return neighbourhoods.filter("neighbour > node").selectExpr(
        "neighbour AS id", "least(node, least) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbourhoods = with_group_totals(edges, ["id"], {"least": F.min("root")}, "root")
    child_id = when(col("root") == col("least"), col("id")).otherwise(col("root"))
    return neighbourhoods.select(child_id.alias("id"), col("least").alias("root"))
