"""Connected components for graphs with many small cliques and a few very large ones."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    size,
)

from keyrelay.llm.tasks import Batches, map_batches
from keyrelay.operators.skew import salted_lookup_join
from keyrelay.sources.storage import materialize


def label_components(edges: DataFrame, nodes_per_task: int = 1_000_000) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node id in it.

    ``edges`` has columns ``left`` and ``right``. Each task contracts the edges in its partition
    into stars. The centres of stars that share a node are connected by new edges, and the next
    iteration processes only those edges. Node ids are 64-bit hashes and therefore randomly ordered,
    so each iteration is expected to eliminate a constant fraction of them.
    """
    leader_mappings = []
    while True:
        # Sort so that a retried task produces the same stars.
        stars = map_batches(
            edges.select("left", "right").sortWithinPartitions("left", "right"),
            lambda batches: _contract_edges(batches, nodes_per_task),
            "node long, centre long",
        )
        # A node has at most one centre per task, regardless of its degree.
        centres = stars.groupBy("node").agg(collect_set("centre").alias("centres"))
        with_leader = materialize(centres.withColumn("leader", array_min("centres")))
        leader_mappings.append(with_leader.select("node", "leader"))
        shared_nodes = with_leader.where(size("centres") > 1)
        if shared_nodes.isEmpty():
            break
        other_centre = explode(array_remove("centres", col("leader")))
        edges = shared_nodes.select(
            col("leader").alias("left"), other_centre.alias("right")
        ).distinct()

    labels = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leader_mappings):
        joined = salted_lookup_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], ["node"]
        )
        labels = materialize(
            joined.select("node", coalesce("component", "leader").alias("component"))
        )
    return labels


def _contract_edges(batches: Batches, max_nodes: int) -> Batches:
    """Incrementally contract edges into a star forest, flushing once it reaches ``max_nodes``."""
    buffer, num_pending = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["left"].to_numpy(), batch["right"].to_numpy()]))
        num_pending += len(batch)
        if 2 * num_pending >= max_nodes:
            buffer = [_build_star_forest(np.hstack(buffer))]
            num_pending = 0
            if buffer[0].shape[1] >= max_nodes:
                yield pa.record_batch(list(buffer.pop()), ["node", "centre"])
    if buffer:
        yield pa.record_batch(
            list(_build_star_forest(np.hstack(buffer))), ["node", "centre"]
        )


def _build_star_forest(edges: np.ndarray) -> np.ndarray:
    """Convert a (2, n) edge array to two rows: the nodes and each one's smallest reachable node."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return np.stack([nodes, nodes[parent]])
