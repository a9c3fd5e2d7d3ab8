"""Cluster near duplicates by finding connected components in a graph of 64-bit node ids."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scanledger.llm.tasks import batch_by_size
from scanledger.operators.components import connected_components

EDGES_PER_TASK = 2_000_000


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same components, linking each one's smallest node to all its other nodes."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    root, (left, right) = np.arange(len(nodes)), endpoints.reshape(2, -1)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def find_clusters(edges: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Map each ``child`` node to ``parent``, the smallest node in its cluster.

    ``edges`` is a materialized table with two node columns. Near duplicates produce many redundant
    edges, so each task first reduces about ``links_per_task`` edges to star graphs. This leaves fewer
    edges and shorter paths for the distributed connected components step.
    """
    num_partitions = edges.count() // links_per_task + 1
    star_edges = edges.repartition(num_partitions).mapInArrow(
        partial(_reduce_edges, links_per_task), "child long, parent long"
    )
    return connected_components(star_edges)


def _reduce_edges(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edge_batches in batch_by_size(batches, limit, len):
        left, right = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        yield pa.record_batch(
            list(reduce_to_star_edges(left, right)), ["child", "parent"]
        )
