"""Connected components and community detection by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from metrotrek.functions import forests
from metrotrek.functions.forests import label_connected_components
from metrotrek.operators.graph.network import both_ways
from metrotrek.operators.joins import narrow_lookup
from metrotrek.sources.storage import RollingTable, materialize, write_with_metrics

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(forests)

# Number of Arrow batches a task processes at once (one million edges at the default batch size).
_BATCHES_PER_CHUNK = 100
_MIN_NODES = 64


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``group`` column identifying each node's connected component, ignoring edge direction.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node is relabelled with the smallest
    hash in any of its task-local components, which together include all its neighbours. Each iteration shrinks
    the graph by at least a constant fraction, even for a long chain. xxhash64 is injective on a single 64-bit
    integer, so node hashes never collide.
    """
    state = RollingTable(edges.sparkSession)
    parent_mappings = []
    while True:
        canonical_edges = _canonicalize_edges(
            edges.select("node", "neighbour").filter("node != neighbour")
        )
        edges, metrics = write_with_metrics(
            canonical_edges.distinct(), state.store, links=count("*")
        )
        if metrics["links"] == 0:
            return _resolve_group_labels(nodes, parent_mappings)
        parent_mappings.append(
            materialize(
                _find_local_parents(edges)
                .groupBy("node")
                .agg(F.min("parent").alias("parent"))
            )
        )
        edges = _contract_edges(edges, parent_mappings[-1])


def detect_communities(
    nodes: DataFrame, edges: DataFrame, *, resolution: float = 2.0
) -> DataFrame:
    """Add a ``group`` column identifying each node's community, using modularity-based merging.

    Each group selects the neighbour with the highest edge weight relative to that neighbour's weighted degree,
    which prevents hubs from absorbing the whole graph. The weight must exceed ``resolution`` times the weight
    expected from the two degrees within their connected component, so a merge increases that component's
    modularity and is independent of other components. Two groups that select each other are merged, along with
    any groups that selected either one. This repeats until no groups merge.
    """
    state = RollingTable(edges.sparkSession)
    edges = state.store(_sum_edge_weights(edges))
    groups = _with_weighted_degrees(nodes, edges)
    parent_mappings = []
    while True:
        best_neighbours = materialize(
            groups.join(
                _find_best_neighbours(edges, groups, resolution), "node", "left"
            )
        )
        parents, metrics = write_with_metrics(
            _assign_parents_from_mutual_pairs(best_neighbours),
            merged=count_if(expr("node != parent")),
        )
        if metrics["merged"] == 0:
            return _resolve_group_labels(nodes, parent_mappings)
        parent_mappings.append(parents.select("node", "parent"))
        # Drop self-loops: a group's weighted degree already includes its internal edges.
        edges = state.store(
            _sum_edge_weights(
                _contract_edges(edges, parent_mappings[-1]).filter("node != neighbour")
            )
        )
        groups = parents.groupBy(col("parent").alias("node")).agg(
            F.sum("total").alias("total"), F.max("whole").alias("whole")
        )


def _with_weighted_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each non-isolated node's weighted degree (``total``) and its component's degree sum (``whole``).

    In a component that is a single dense community, no edge is much heavier than expected. The degree sum of a
    small component is therefore scaled up as if it had ``_MIN_NODES`` nodes.
    """
    degrees = both_ways(edges).groupBy("node").agg(F.sum("weight").alias("total"))
    members = materialize(
        connected_components(nodes.select("node"), edges).join(degrees, "node")
    )
    degree_sum = avg("total") * greatest(count("*"), lit(_MIN_NODES))
    components = members.groupBy("group").agg(degree_sum.alias("whole"))
    return materialize(
        narrow_lookup(members, components, ["group"], "inner").drop("group")
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return (
        _canonicalize_edges(edges)
        .groupBy("node", "neighbour")
        .agg(F.sum("weight").alias("weight"))
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns(
        {"node": least("node", "neighbour"), "neighbour": greatest("node", "neighbour")}
    )


def _find_local_parents(edges: DataFrame) -> DataFrame:
    """Return ``parent`` candidates for each node: the smallest hash in each of its task-local components."""

    def generate_parent_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            *endpoints, node_hash, neighbour_hash = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            hashes, first_indices, inverse_indices = np.unique(
                [node_hash, neighbour_hash], return_index=True, return_inverse=True
            )
            labels = label_connected_components(
                *inverse_indices.reshape(2, -1), len(hashes)
            )
            yield pa.record_batch(
                [np.concatenate(endpoints)[first_indices], hashes[labels]],
                ["node", "parent"],
            )

    hashed_edges = edges.select(
        "node", "neighbour", xxhash64("node"), xxhash64("neighbour")
    )
    return hashed_edges.mapInArrow(
        generate_parent_candidates, "node bigint, parent bigint"
    )


def _find_best_neighbours(
    edges: DataFrame, groups: DataFrame, resolution: float
) -> DataFrame:
    """Find each node's ``partner``, if any: the neighbour with the highest ratio of weight to degree product."""
    edges = narrow_lookup(
        edges, groups.selectExpr("node", "total AS own"), ["node"], "inner"
    )
    edges = narrow_lookup(
        edges,
        groups.selectExpr("node AS neighbour", "total AS other", "whole"),
        ["neighbour"],
        "inner",
    )
    both_directions = "stack(2, node, neighbour, own, other, neighbour, node, other, own) AS (node, neighbour, own, other)"
    # Break ties symmetrically so that the best edge in a neighbourhood is always selected by both endpoints.
    tie_break = xxhash64(least("node", "neighbour"), greatest("node", "neighbour"))
    return (
        edges.selectExpr(both_directions, "weight", "whole")
        .withColumn("pull", col("weight") / col("other"))
        .filter(f"node != neighbour AND pull * whole / own > {resolution}")
        .groupBy("node")
        .agg(
            F.max(struct("pull", tie_break, "neighbour"))["neighbour"].alias("partner")
        )
    )


def _assign_parents_from_mutual_pairs(best_neighbours: DataFrame) -> DataFrame:
    """Set ``parent`` to the lower ID of the mutual pair containing the node's partner, or to the node itself."""
    mutual_pairs = (
        best_neighbours.filter("partner IS NOT NULL")
        .groupBy(
            least("node", "partner").alias("low"),
            greatest("node", "partner").alias("high"),
        )
        .count()
        .filter("count = 2")
        .selectExpr("explode(array(low, high)) AS partner", "low")
    )
    joined = narrow_lookup(best_neighbours, mutual_pairs, ["partner"])
    return joined.withColumn("parent", coalesce("low", "node")).drop("partner", "low")


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for endpoint in ("node", "neighbour"):
        joined = narrow_lookup(
            edges, parents.toDF(endpoint, "parent"), [endpoint], "inner"
        )
        edges = joined.drop(endpoint).withColumnRenamed("parent", endpoint)
    return edges


def _resolve_group_labels(
    nodes: DataFrame, parent_mappings: Sequence[DataFrame]
) -> DataFrame:
    """Resolve each node's final group by joining the parent mappings from last (smallest) to first.

    A label consists of the step after which the group stopped changing and its node ID at that step.
    """

    def assign_labels(
        df: DataFrame, step: int, next_labels: DataFrame | None
    ) -> DataFrame:
        default_label = struct(lit(step).alias("step"), "parent")
        if next_labels is None:
            return df.withColumn("group", default_label).drop("parent")
        df = narrow_lookup(df, next_labels.toDF("parent", "group"), ["parent"])
        return df.withColumn("group", coalesce("group", default_label)).drop("parent")

    labels = None
    for step in range(len(parent_mappings), 0, -1):
        labels = assign_labels(parent_mappings[step - 1], step, labels)
    return materialize(
        assign_labels(nodes.withColumn("parent", col("node")), 0, labels)
    )
