"""PageRank with a guaranteed per-node error bound.

PageRank is proportional to the solution of x = 1 + damping * (incoming contributions). Unrolling a stride of k
iterations gives x = near + (contributions from k hops away), where ``near`` is the contribution of shorter paths.

If a stride changes every value by between ``low`` and ``high`` times its ``near``, the previous values were
between 1 - high and 1 - low times the solution. The ``near`` term is exact, so that error propagates only through
the remaining term. The bound is relative, so it applies equally to the largest hub and to any other node.
"""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, transform, zip_with

from metrotrek.operators.graph.blocks import BlockPartitionedEdges
from metrotrek.operators.joins import narrow_lookup
from metrotrek.sources.storage import RollingTable, write_with_metrics

_STRIDE = 6


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each node's ``rank`` in a weighted, directed graph, with a relative error of at most ``tolerance``."""
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "The damping must be at least 0 and below 1, and the tolerance above 0"
        )
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("total"))
    transition_weight = (damping * col("weight") / col("total")).alias("share")
    transitions = narrow_lookup(edges, out_weights, ["node"], "inner").select(
        "node", "neighbour", transition_weight
    )
    with closing(
        BlockPartitionedEdges(nodes, transitions, size=nodes.count() + edges.count())
    ) as edge_blocks:
        return edge_blocks.unpacked(
            _iterate_until_converged(edge_blocks, damping, tolerance)
        ).toDF("node", "rank")


def _iterate_until_converged(
    edge_blocks: BlockPartitionedEdges, damping: float, tolerance: float
) -> DataFrame:
    """Iterate until the error bound is within ``tolerance`` and return the ranks of each ``block`` as ``values``."""
    base_ranks = edge_blocks.carried(
        edge_blocks.filled(1.0), _STRIDE - 1, added=1.0
    ).toDF("block", "near")
    state = RollingTable(base_ranks.sparkSession)
    ranks = state.store(base_ranks).withColumn(
        "values", transform("near", lambda x: x / (1 - damping**_STRIDE))
    )
    while True:
        updated_ranks = (
            edge_blocks.carried(ranks, _STRIDE)
            .join(ranks.selectExpr("block", "near", "values AS previous"), "block")
            .withColumn(
                "rank", expr("zip_with(values, near, (inflow, near) -> inflow + near)")
            )
            .withColumn(
                "change",
                expr("zip_with(rank, previous, (rank, previous) -> rank - previous)"),
            )
            .withColumn(
                "relative",
                expr("zip_with(change, near, (change, near) -> change / near)"),
            )
            .selectExpr(
                "block",
                "rank",
                "near",
                "array_min(relative) AS low",
                "array_max(relative) AS high",
                "array_min(zip_with(near, previous, (near, previous) -> near / previous)) AS near_share",
                *[
                    f"aggregate({name}, 0d, (a, b) -> a + b) AS {name}_sum"
                    for name in ("change", "near", "previous")
                ],
            )
        )
        ranks, metrics = write_with_metrics(
            updated_ranks,
            lambda df: state.store(df.select("block", "rank", "near")),
            low=F.min("low"),
            mean=F.sum("change_sum") / F.sum("near_sum"),
            high=F.max("high"),
            near_share=F.min("near_share"),
            total=F.sum("previous_sum"),
        )
        if metrics["total"] is None:
            return ranks.selectExpr("block", "rank AS values")
        lower_bound = 1 - metrics["high"]
        if (metrics["high"] - metrics["low"]) * (
            1 - lower_bound * metrics["near_share"]
        ) <= tolerance * lower_bound:
            return _apply_mean_correction(ranks, metrics["mean"], metrics["total"])
        ranks = _apply_mean_correction(ranks, metrics["mean"], 1 - metrics["mean"])


def _apply_mean_correction(
    ranks: DataFrame, mean_change: float, divisor: float
) -> DataFrame:
    """Subtract the mean change and rescale. This speeds up convergence and preserves the total and error bound."""
    values = zip_with(
        "rank",
        "near",
        lambda rank, base_rank: (rank - mean_change * base_rank) / divisor,
    )
    return ranks.select("block", "near", values.alias("values"))
