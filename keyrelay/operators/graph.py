"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from keyrelay.operators.skew import salted_lookup_join
from keyrelay.sources.storage import materialize, temporary_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``left``, ``right``) with a ``component``.

    The label is an arbitrary node of the component. Each iteration contracts every node into its
    lowest-hash neighbour, which on average removes a constant fraction of the nodes of any graph
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with temporary_tables(edges.sparkSession) as checkpoint:
        contractions, edges = [], checkpoint(edges)
        while edge_count := edges.count():
            leaders = checkpoint(_lowest_neighbours(edges, seed=len(contractions)))
            contractions.append(leaders)
            left_relabelled = checkpoint(
                _relabel_endpoint(edges, leaders, "left", "right", edge_count)
            )
            relabelled = _relabel_endpoint(
                left_relabelled, leaders, "right", "left", edge_count
            )
            non_loop_edges = relabelled.where(col("left") != col("right"))
            endpoints = least("left", "right"), greatest("left", "right")
            edges = checkpoint(
                non_loop_edges.select(*endpoints).toDF("left", "right").distinct()
            )

        labels = (contractions.pop() if contractions else edges).toDF(
            "node", "component"
        )
        for leaders in reversed(contractions):
            leader_labels = checkpoint(labels).withColumnRenamed("node", "leader")
            labels = salted_lookup_join(
                leaders, leader_labels, ["leader"], ["node"]
            ).select("node", coalesce("component", "leader").alias("component"))
        return materialize(labels)


def resolve_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow ``node`` to ``successor`` edges, one per node, to a node that has no successor.

    Adds that terminal node as ``end`` and the number of ``hops`` to it, both null for a path that
    enters a cycle. Uses pointer jumping: each iteration doubles the distance covered and rewrites
    only the unfinished paths.
    """
    first_hop = {
        "end": col("successor"),
        "hops": lit(1).cast("bigint"),
        "done": lit(False),
    }
    pending = materialize(edges.withColumns(first_hop))
    pending_count = pending.count()
    finished = []
    while pending_count:
        path_lookup = reduce(DataFrame.unionByName, finished, pending).select(
            col("node").alias("end"), struct("end", "hops", "done").alias("onward")
        )
        extended_paths = materialize(
            salted_lookup_join(
                pending, path_lookup, ["end"], ["node"], row_count=pending_count
            ).selectExpr(
                "node",
                "successor",
                "coalesce(onward.`end`, `end`) AS `end`",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.done, true) AS done",
            )
        )
        finished.append(extended_paths.where("done"))
        pending = extended_paths.where("NOT done")
        # The shortest terminating path always finishes, so no progress means the rest enter cycles.
        if (remaining_count := pending.count()) == pending_count:
            break
        pending_count = remaining_count

    paths = reduce(DataFrame.unionByName, finished, pending)
    result_cols = (when(col("done"), col(name)).alias(name) for name in ("end", "hops"))
    return paths.select("node", "successor", *result_cols)


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``: the lowest-hash node among itself and its neighbours."""
    ranked = (
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("left", "right")
    )
    endpoints = edges.select(
        explode(array("left", "right")).alias("node"), least(*ranked).alias("lowest")
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["node"].alias("leader"))


def _relabel_endpoint(
    edges: DataFrame,
    leaders: DataFrame,
    endpoint: str,
    other_endpoint: str,
    edge_count: int,
) -> DataFrame:
    leader_lookup = leaders.withColumnRenamed("node", endpoint)
    joined = salted_lookup_join(
        edges, leader_lookup, [endpoint], [other_endpoint], "inner", edge_count
    )
    return joined.select(col("leader").alias(endpoint), other_endpoint)
