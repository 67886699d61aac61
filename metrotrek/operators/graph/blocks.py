"""Block-partitioned message passing for graph algorithms that update every node's value on every iteration.

Nodes are hash-partitioned into blocks, and each block stores its values as one array in node order. Messages
between each pair of blocks are mapped to numbered slots once, so each iteration shuffles only values, with no
edges or node ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from metrotrek.operators.graph.network import task_count
from metrotrek.operators.joins import union_all

# A block's layout (routing table) has one row listing its nodes, plus one per block it sends to or receives from.
_NODES, _SENDS, _RECEIVES = range(3)
_BLOCK_SCHEMA = "block bigint, role bigint, other bigint, nodes array<bigint>, slots array<int>, shares array<double>"


class BlockPartitionedEdges:
    """Weighted edges that each propagate a ``share`` of a ``node``'s value to its ``neighbour``. Cached until closed."""

    def __init__(self, nodes: DataFrame, links: DataFrame, size: int) -> None:
        """Build and cache the layout. ``size``, the number of nodes and edges, determines the number of blocks."""
        self._blocks = task_count(nodes.sparkSession, size)
        self._members = nodes.groupBy(self._block_of("node").alias("block")).agg(
            sort_array(collect_list(col("node").cast("bigint"))).alias("nodes")
        )
        edges_with_blocks = links.withColumns(
            {"sender": self._block_of("node"), "receiver": self._block_of("neighbour")}
        )
        slots = _slots(
            edges_with_blocks.repartition(self._blocks, "sender", "receiver")
        )
        layout = union_all([slots, self._members.withColumn("role", lit(_NODES))])
        self._layout = (
            layout.repartition(self._blocks, "block")
            .sortWithinPartitions("block")
            .persist()
        )
        # Materialize the cache, or later query plans cannot see its partitioning.
        self._layout.count()

    def filled(self, value: float) -> DataFrame:
        """Return each ``block`` with its ``values`` array set to ``value`` for every node."""
        return self._layout.filter(col("role") == _NODES).select(
            "block", array_repeat(lit(value), F.size("nodes")).alias("values")
        )

    def carried(
        self, blocks: DataFrame, num_steps: int, added: float = 0.0
    ) -> DataFrame:
        """Propagate ``values`` for ``num_steps`` steps, each setting a node to its incoming weighted sum plus ``added``."""
        messages = blocks.select("block", col("block").alias("sender"), "values")
        for step in range(num_steps + 1):
            messages = self._relayed(
                messages, added, receives=step > 0, sends=step < num_steps
            )
        return messages.drop("sender")

    def unpacked(self, blocks: DataFrame) -> DataFrame:
        """Explode the block arrays into one row per ``node`` with its ``value``."""
        pairs = inline(arrays_zip("nodes", "values"))
        return self._members.join(blocks, "block").select(pairs).toDF("node", "value")

    def close(self) -> None:
        """Unpersist the cached layout."""
        self._layout.unpersist()

    def _block_of(self, node_column: str) -> Column:
        return pmod(xxhash64(col(node_column).cast("bigint")), lit(self._blocks))

    def _relayed(
        self, messages: DataFrame, added: float, *, receives: bool, sends: bool
    ) -> DataFrame:
        """Aggregate each block's incoming messages into its values, build outgoing messages from its values, or both."""

        def process_block(layout: pa.Table, incoming: pa.Table) -> pa.Table:
            def iter_routes(role: int):
                for row in np.flatnonzero(layout["role"].to_numpy() == role):
                    endpoints, slots, weights = (
                        layout[name][row].values.to_numpy()
                        for name in ("nodes", "slots", "shares")
                    )
                    yield layout["other"][row].as_py(), np.searchsorted(
                        nodes, endpoints
                    ), slots, weights

            block = layout["owner"][0].as_py()
            nodes = layout["nodes"][
                layout["role"].index(_NODES).as_py()
            ].values.to_numpy()
            messages_by_sender = dict(
                zip(
                    incoming["sender"].to_pylist(),
                    (cell.values.to_numpy() for cell in incoming["values"]),
                )
            )
            if receives:
                values = np.full(len(nodes), added)
                for sender, node_indices, slots, weights in iter_routes(_RECEIVES):
                    np.add.at(
                        values,
                        node_indices,
                        messages_by_sender[sender][slots] * weights,
                    )
            else:
                values = messages_by_sender[block]
            # A block always sends itself a message, so it takes part in the next step even with no other input.
            outgoing = {block: values[:0] if sends else values}
            if sends:
                for receiver, node_indices, slots, weights in iter_routes(_SENDS):
                    outgoing[receiver] = np.bincount(
                        slots, values[node_indices] * weights
                    )
            payloads = pa.array(list(outgoing.values()), pa.list_(pa.float64()))
            return pa.table(
                {
                    "block": list(outgoing),
                    "sender": [block] * len(outgoing),
                    "values": payloads,
                }
            )

        # Re-alias the columns to avoid self-join ambiguity, since the layout is already in the plan of the messages.
        layout = self._layout.toDF("owner", *self._layout.columns[1:]).groupBy("owner")
        cogrouped = layout.cogroup(
            messages.repartition(self._blocks, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            process_block, "block bigint, sender bigint, values array<double>"
        )


def _slots(edges_with_blocks: DataFrame) -> DataFrame:
    """Build the routing table for each block pair: how sender nodes sum into slots and slots map to receiver nodes.

    Each edge uses the slot of its higher-degree endpoint and is stored at the other endpoint. A hub therefore has
    one slot per block in each direction, and its edges are distributed across its neighbours' blocks.
    """

    def assign_slots(edges: pa.Table) -> pa.Table:
        blocks = [edges[name][0].as_py() for name in ("sender", "receiver")]
        weights = edges["share"].to_numpy()
        endpoints = [
            edges[name].to_numpy().astype(np.int64) for name in ("node", "neighbour")
        ]
        endpoint_stats = (
            np.unique(node_ids, return_inverse=True, return_counts=True)
            for node_ids in endpoints
        )
        out_degrees, in_degrees = (
            counts[inverse] for _, inverse, counts in endpoint_stats
        )
        sides, num_slots = ([], []), 0
        for hub_side, edge_mask in enumerate(
            [out_degrees >= in_degrees, out_degrees < in_degrees]
        ):
            hub_nodes, slots = np.unique(
                endpoints[hub_side][edge_mask], return_inverse=True
            )
            sides[hub_side].append(
                (
                    hub_nodes,
                    num_slots + np.arange(len(hub_nodes)),
                    np.ones(len(hub_nodes)),
                )
            )
            sides[1 - hub_side].append(
                (
                    endpoints[1 - hub_side][edge_mask],
                    num_slots + slots,
                    weights[edge_mask],
                )
            )
            num_slots += len(hub_nodes)
        columns = {"nodes": [], "slots": [], "shares": []}
        for side in sides:
            nodes, slots, side_weights = map(np.concatenate, zip(*side))
            order = np.argsort(nodes)
            for column, values in zip(
                columns.values(), (nodes, slots.astype(np.int32), side_weights)
            ):
                column.append(values[order])
        return pa.table(
            {
                "block": blocks,
                "role": [_SENDS, _RECEIVES],
                "other": blocks[::-1],
                **columns,
            }
        )

    return edges_with_blocks.groupBy("sender", "receiver").applyInArrow(
        assign_slots, _BLOCK_SCHEMA
    )
