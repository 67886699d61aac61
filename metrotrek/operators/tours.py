"""Distributed heuristic route planning for any number of points.

Spark sorts the points along a Hilbert curve and partitions them into spatially compact blocks of bounded size.
Each block is then routed independently.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, expr, min_by

from metrotrek.functions import routing
from metrotrek.functions.geo import POINT_COLUMNS, curve_position
from metrotrek.functions.routing import (
    find_optimal_splits,
    haversine_matrix,
    solve_tsp_path,
)
from metrotrek.operators.joins import skew_safe_lookup
from metrotrek.operators.ordering import with_row_number, top_per_group, with_lead
from metrotrek.sources.storage import materialize

# Pickle the routing module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(routing)

_BLOCK_SIZE = 1000


def build_closed_tours(
    points_df: DataFrame, group_col: str, name_col: str, block_size: int = _BLOCK_SIZE
) -> DataFrame:
    """Build one closed tour per group, with ``position`` (starting at the smallest name) and ``next_miles``.

    Each block is routed from its first point to the first point of the next block, which closes the tour
    without a join between blocks. A single-block tour is at most twice as long as the minimum spanning tree.
    """
    points_df = materialize(
        points_df.select(
            group_col,
            name_col,
            *POINT_COLUMNS,
            curve_position(*POINT_COLUMNS).alias("curve"),
        )
    )
    order_cols = ["square_number", "curve", *POINT_COLUMNS, name_col]
    blocks_df = _assign_blocks(
        _with_coarse_tour_order(points_df, group_col, block_size),
        [group_col],
        order_cols,
        block_size,
    )
    # Duplicate each block's first point as the exit point of the previous block, wrapping around to the last block.
    with_exits_df = blocks_df.withColumn(
        "is_exit", expr("explode(if(opens_block, array(false, true), array(false)))")
    )
    with_exits_df = with_exits_df.withColumn(
        "block", expr("pmod(block - int(is_exit), blocks)")
    )

    def route_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["is_exit", "position"])
        distances = haversine_matrix(
            block["longitude"].to_numpy(), block["latitude"].to_numpy()
        )
        path = solve_tsp_path(distances)
        stops = block[[group_col, name_col]].iloc[path[:-1]]
        return stops.assign(
            position=block["position"].to_numpy()[:-1],
            next_miles=distances[path[:-1], path[1:]],
        )

    schema = f"{points_df.select(group_col, name_col).schema.toDDL()}, position bigint, next_miles double"
    stops_df = with_exits_df.select(
        group_col, "block", name_col, *POINT_COLUMNS, "position", "is_exit"
    )
    tours_df = materialize(
        _repartition_by_block(stops_df, [group_col, "block"]).applyInPandas(
            route_block, schema
        )
    )
    starts_df = tours_df.groupBy(group_col).agg(
        min_by("position", name_col).alias("start"), count("*").alias("stops")
    )
    rotated_position = expr("pmod(position - start, stops) + 1")
    return (
        skew_safe_lookup(tours_df, starts_df, [group_col])
        .withColumn("position", rotated_position)
        .drop("start", "stops")
    )


def plan_trips_from_home(
    points_df: DataFrame,
    id_cols: Sequence[str],
    home: tuple[float, float],
    max_stops: int,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Plan round trips from ``home`` (longitude, latitude) that together visit every point.

    Returns each point's ``trip``, its ``stop`` number, the ``leg_miles`` to reach it and the ``trip_miles``.
    Each block is routed as one tour, then split into trips at the points that minimize total distance.
    """
    id_cols = list(id_cols)

    def plan_block_trips(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        distances = haversine_matrix(
            *np.vstack([home, block[["longitude", "latitude"]], home]).T
        )
        tour = solve_tsp_path(distances)[1:-1]
        split_indices = find_optimal_splits(
            distances[tour[:-1], tour[1:]], distances[0, tour], max_stops
        )
        stops = []
        for trip, trip_points in enumerate(
            np.split(tour, split_indices[1:]), start=block["position"].iat[0]
        ):
            route = np.concatenate([[0], trip_points, [0]])
            route = route[solve_tsp_path(distances[np.ix_(route, route)])]
            legs = distances[route[:-1], route[1:]]
            stops += [
                (route[stop] - 1, trip, stop, legs[stop - 1], legs.sum())
                for stop in range(1, len(trip_points) + 1)
            ]
        row_indices, *columns = map(list, zip(*stops))
        return (
            block[id_cols]
            .iloc[row_indices]
            .assign(**dict(zip(["trip", "stop", "leg_miles", "trip_miles"], columns)))
        )

    schema = f"{points_df.select(*id_cols).schema.toDDL()}, trip bigint, stop int, leg_miles double, trip_miles double"
    points_df = points_df.select(
        *id_cols, *POINT_COLUMNS, curve_position(*POINT_COLUMNS).alias("curve")
    )
    blocks_df = _assign_blocks(
        points_df, [], ["curve", *POINT_COLUMNS, *id_cols], block_size
    ).select("block", *id_cols, *POINT_COLUMNS, "position")
    return _repartition_by_block(blocks_df, ["block"]).applyInPandas(
        plan_block_trips, schema
    )


def _with_coarse_tour_order(
    points_df: DataFrame, group_col: str, block_size: int
) -> DataFrame:
    """Add ``square_number``, the position of each point's grid cell in a tour of its group's occupied cells.

    Hilbert order alone backtracks along coastlines and between outliers, so each group is first routed on the finest
    grid where it occupies at most ``block_size`` cells. A new cell starts wherever consecutive curve positions
    differ above the grid's bit shift, so the ``block_size``-th largest XOR determines the resolution exactly.
    """
    positions_df = with_lead(
        points_df.select(group_col, "curve").distinct(),
        [group_col],
        ["curve"],
        "curve",
        "next",
    )
    jumps_df = positions_df.where("next IS NOT NULL").selectExpr(
        group_col, "curve ^ next AS jump"
    )
    cutoff_df = top_per_group(jumps_df, [group_col], [desc("jump")], block_size).where(
        col("position") == block_size
    )
    shifts_df = cutoff_df.selectExpr(
        group_col, "int(2 * ceil(length(bin(jump)) / 2)) AS shift"
    )
    cell_id = expr("shiftright(curve, zeroifnull(shift))")
    points_df = skew_safe_lookup(
        points_df, materialize(shifts_df), [group_col]
    ).withColumn("square", cell_id)
    midpoints = [
        ((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in POINT_COLUMNS
    ]
    cells_df = points_df.groupBy(group_col, "square").agg(*midpoints)

    def order_cells(cells: pd.DataFrame) -> pd.DataFrame:
        cycle = cells.sort_values("square").iloc[[*range(len(cells)), 0]]
        path = solve_tsp_path(
            haversine_matrix(
                cycle["longitude"].to_numpy(), cycle["latitude"].to_numpy()
            )
        )
        return (
            cycle[[group_col, "square"]]
            .iloc[path[:-1]]
            .assign(square_number=range(len(cells)))
        )

    schema = f"{cells_df.select(group_col, 'square').schema.toDDL()}, square_number int"
    return skew_safe_lookup(
        points_df,
        materialize(
            _repartition_by_block(cells_df, [group_col]).applyInPandas(
                order_cells, schema
            )
        ),
        [group_col, "square"],
    )


def _assign_blocks(
    points_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    block_size: int,
) -> DataFrame:
    """Number each group's points by ``order_cols`` and split them into blocks of roughly equal size."""
    ranked_df = with_row_number(points_df, group_cols, order_cols)
    return ranked_df.withColumn(
        "blocks", ceil(col("group_size") / block_size)
    ).selectExpr(
        "*",
        "(position - 1BD) * blocks div group_size AS block",
        "(position - 1BD) * blocks % group_size < blocks AS opens_block",
    )


def _repartition_by_block(df: DataFrame, block_cols: Sequence[str]) -> GroupedData:
    """Group by block with a fixed partition count so AQE does not coalesce the small but CPU-heavy partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *block_cols).groupBy(*block_cols)
