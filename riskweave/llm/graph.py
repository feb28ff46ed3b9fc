"""Connected components, each labelled with its smallest node ID."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.components import connected_components
from riskweave.operators.skew import skew_aware_join
from riskweave.storage.workspace import StagedData, stage

LINKS_PER_TASK = 500_000


def compute_local_components(
    one: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node in the component of each."""
    nodes, endpoints = np.unique(np.concatenate([one, other]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def compute_component_roots(edges: StagedData) -> DataFrame:
    """Return ``doc_id`` and its component ``root`` for every node connected to at least one other node.

    Input edges run from ``doc_id`` to ``root``. Graphs with up to ``LINKS_PER_TASK`` edges are resolved in a single
    task; larger graphs use distributed contraction.
    """
    edges_df = edges.rows.select("doc_id", "root").filter(
        F.col("doc_id") != F.col("root")
    )
    if edges.count <= LINKS_PER_TASK:
        return edges_df.coalesce(1).mapInArrow(
            _resolve_components, "doc_id long, root long"
        )
    labels_df = stage(connected_components(edges_df)).rows
    roots_df = labels_df.groupBy("component").agg(F.min("node").alias("root"))
    return skew_aware_join(labels_df, roots_df, "component").select(
        F.col("node").alias("doc_id"), "root"
    )


def _resolve_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        components = compute_local_components(
            edges["doc_id"].to_numpy(), edges["root"].to_numpy()
        )
        yield pa.record_batch(list(components), names=["doc_id", "root"])
