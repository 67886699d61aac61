"""Multi-source shortest paths."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from metrotrek.operators.graph.network import StoredLinks
from metrotrek.sources.storage import RollingTable, write_with_metrics

# Each iteration reads the state twice, so the query plan doubles with every iteration between checkpoints.
_CHECKPOINT_INTERVAL = 3


def shortest_paths(nodes: DataFrame, edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum path weight (``length``) and fewest ``hops`` to each node reachable by directed edges.

    Runs Bellman-Ford to convergence. Edges are joined only to the frontier, the nodes that ``improved`` in the
    previous iteration. Candidate distances are shuffled to match the state's partitioning, so the state itself
    is shuffled only after a checkpoint.
    """
    state = RollingTable(edges.sparkSession)
    source_distances = sources.selectExpr(
        "node", "0d AS length", "0 AS hops"
    ).distinct()
    distances = nodes.select("node").distinct().join(source_distances, "node", "left")
    distances = state.store(distances.withColumn("improved", col("length").isNotNull()))
    with closing(StoredLinks(edges.filter("node != neighbour"))) as stored_edges:
        while True:
            # Spark infers this filter for only some reads of the state. Applying it to all lets them reuse one shuffle.
            distances = distances.filter("node IS NOT NULL")
            for _ in range(_CHECKPOINT_INTERVAL):
                distances = _relax(distances, stored_edges)
            distances, metrics = write_with_metrics(
                distances, state.store, improved=count_if("improved")
            )
            if metrics["improved"] == 0:
                return distances.filter("length IS NOT NULL").drop("improved")


def _relax(distances: DataFrame, stored_edges: StoredLinks) -> DataFrame:
    """Relax the frontier's edges. ``hops`` is minimal when a node is first reached, so only ``length`` can improve."""
    candidates = (
        stored_edges.carrying(distances.filter("improved").drop("improved"))
        .filter("neighbour IS NOT NULL")
        .groupBy(col("neighbour").alias("node"))
        .agg(
            expr("min(length + weight) AS offered"),
            expr("min(hops) + 1 AS offered_hops"),
        )
    )
    return distances.join(candidates, "node", "left").selectExpr(
        "node",
        "least(length, offered) AS length",
        "coalesce(hops, offered_hops) AS hops",
        "coalesce(offered < length, offered IS NOT NULL) AS improved",
    )
