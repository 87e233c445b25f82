"""Connected components over integer ids, each labelled with its smallest node id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmill.operators.overlap import connected_components
from reviewmill.operators.skew import salted_join
from reviewmill.session import ship_package

LINKS_PER_TASK = 1_000_000


def label_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each ``node`` in a materialised two-column edge list.

    The edges are counted first. Up to ``links_per_task`` (16 MB) are processed in a single task,
    which avoids dozens of small stages. Larger graphs use distributed contraction.
    """
    edges = edges.toDF("left", "right")
    if edges.count() > links_per_task:
        roots = connected_components(edges)
        labels = roots.groupBy("root").agg(F.min("node").alias("component"))
        return salted_join(roots, labels, "root", ["node"]).select("node", "component")

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            endpoints = [
                column.to_numpy() for column in pa.Table.from_batches(batches).columns
            ]
            yield pa.record_batch(
                list(find_component_roots(*endpoints)), names=["node", "component"]
            )

    ship_package(edges.sparkSession)
    return edges.coalesce(1).mapInArrow(label_partition, "node long, component long")


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes and each one's smallest reachable node, by hooking and pointer jumping."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return nodes, nodes[roots]
