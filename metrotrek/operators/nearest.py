"""Exact k-nearest-neighbour search on a sphere, using only equi-joins.

Targets are sorted along a Hilbert curve and split into equal-count cells, which form the leaves of a shallow
spatial index. Cells adapt to point density, so dense areas do not become hot keys. Each query point gets an
initial search radius from its cell on the curve, then traverses the index top-down, pruning cells whose bounding
box is outside that radius. Bounding boxes are 3D, so the antimeridian and the poles need no special handling.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from metrotrek.functions.geo import (
    POINT_COLUMNS,
    curve_position,
    great_circle_miles,
    unit_vector,
)
from metrotrek.operators.joins import skew_safe_lookup, union_all
from metrotrek.operators.ordering import with_running_totals, top_per_group
from metrotrek.sources.storage import materialize, write_with_metrics

_CELL_SIZE = 32
# Broadcast the top index levels: they are small and have too few cells to distribute a shuffle of all queries.
_MAX_BROADCAST_BOXES = _CELL_SIZE**3
_AXES = "xyz"
# Allows for floating-point error in unit-sphere chord distances; about 0.1 mm on the ground.
_DISTANCE_TOLERANCE = 1e-11


def with_nearest(
    df: DataFrame, targets: DataFrame, id_columns: Sequence[str], k: int
) -> DataFrame:
    """Join each row to its ``k`` nearest targets, with no distance limit.

    Adds ``near`` (a struct of the target's ``id_columns``, which also break ties), ``miles`` and a 1-based
    ``position``. If there are no targets, each row is returned once with nulls in these columns.
    Both inputs must have valid longitudes and latitudes.
    """
    cell_size = max(_CELL_SIZE, k)
    points, target_count = _order_along_curve(df, targets, id_columns, k)
    # Assign the remainder to the last cell, so every cell has at least k targets unless it is the only one.
    last_cell = max(target_count // cell_size - 1, 0)
    points = points.withColumn(
        "cell",
        expr(f"least(greatest(targets_so_far - 1, 0) div {cell_size}, {last_cell})"),
    )
    cells = materialize(
        points.filter("near IS NOT NULL")
        .groupBy("cell")
        .agg(
            collect_list(struct(*POINT_COLUMNS, *_AXES, "near")).alias("sites"),
            *_bounding_box("{axis}", "{axis}"),
        )
    )
    sites = cells.select("cell", "sites")

    initial_radius = get(sort_array(transform("sites", _chord_distance_to)), k - 1)
    queries = skew_safe_lookup(
        points.filter("near IS NULL"), sites, ["cell"], "inner"
    ).select(
        *POINT_COLUMNS,
        *_AXES,
        "cell",
        coalesce(initial_radius + _DISTANCE_TOLERANCE, lit(math.inf)).alias("radius"),
    )
    candidates = (
        skew_safe_lookup(
            _cells_within_radius(queries, cells.drop("sites"), last_cell),
            sites,
            ["cell"],
            "inner",
        )
        .select(*POINT_COLUMNS, *_AXES, "radius", explode("sites").alias("site"))
        .filter(_chord_distance_to(col("site")) <= col("radius"))
        .select(
            *POINT_COLUMNS,
            "site.near",
            great_circle_miles(*POINT_COLUMNS, "site.longitude", "site.latitude").alias(
                "miles"
            ),
        )
    )
    return skew_safe_lookup(
        df,
        top_per_group(candidates, POINT_COLUMNS, ["miles", "near"], k),
        POINT_COLUMNS,
    )


def _order_along_curve(
    df: DataFrame, targets: DataFrame, id_columns: Sequence[str], k: int
) -> tuple[DataFrame, int]:
    """Return the targets and distinct query points with ``targets_so_far``, and the total target count.

    ``targets_so_far`` is a running count of targets in Hilbert order. Targets with identical coordinates tie on
    distance, so only the first ``k`` at each point are kept.
    """
    eligible_targets = top_per_group(targets, POINT_COLUMNS, id_columns, k).select(
        *POINT_COLUMNS, struct(*id_columns).alias("near")
    )
    points = union_all(
        [eligible_targets, df.select(*POINT_COLUMNS).distinct()]
    ).withColumn("curve", curve_position(*POINT_COLUMNS))
    ordered = with_running_totals(
        points,
        [],
        ["curve", *POINT_COLUMNS],
        targets_so_far=isnotnull("near").cast("long"),
    )
    materialized, metrics = write_with_metrics(
        ordered.select(*POINT_COLUMNS, "near", "targets_so_far").withColumns(
            unit_vector(*POINT_COLUMNS)
        ),
        targets=count("near"),
    )
    return materialized, metrics["targets"]


def _cells_within_radius(
    queries: DataFrame, boxes: DataFrame, last_cell: int
) -> DataFrame:
    """Pair each query with the cells at this level whose bounding box intersects its search radius."""
    if last_cell == 0:
        return queries
    parent = expr(f"cell div {_CELL_SIZE}")
    parents = boxes.groupBy(parent.alias("cell")).agg(
        collect_list(struct(*boxes.columns)).alias("boxes"),
        *_bounding_box("low_{axis}", "high_{axis}"),
    )
    parent_matches = _cells_within_radius(
        queries.withColumn("cell", parent),
        parents.drop("boxes"),
        last_cell // _CELL_SIZE,
    )
    min_distance = _norm_expr(
        "greatest(box.low_{axis} - {axis}, {axis} - box.high_{axis}, 0d)"
    )
    max_distance = _norm_expr(
        "greatest({axis} - box.low_{axis}, box.high_{axis} - {axis})"
    )
    # Every cell has at least k targets, so the radius can shrink to the smallest maximum distance to any box.
    radius = f"least(radius, array_min(transform(boxes, box -> {max_distance})) + {_DISTANCE_TOLERANCE})"
    children = parents.select("cell", "boxes")
    return (
        skew_safe_lookup(
            parent_matches,
            broadcast(children) if last_cell < _MAX_BROADCAST_BOXES else children,
            ["cell"],
            "inner",
        )
        .selectExpr(
            *POINT_COLUMNS,
            *_AXES,
            "radius",
            f"filter(boxes, box -> {min_distance} <= radius) AS boxes",
        )
        .selectExpr(*POINT_COLUMNS, *_AXES, f"{radius} AS radius", "boxes")
        .selectExpr(*POINT_COLUMNS, *_AXES, "radius", "explode_outer(boxes) AS box")
        .filter(f"box IS NOT NULL AND {min_distance} <= radius")
        .select(*POINT_COLUMNS, *_AXES, "box.cell", "radius")
    )


def _bounding_box(low_template: str, high_template: str) -> list[Column]:
    bounds = [
        f"min({low_template}) AS low_{{axis}}",
        f"max({high_template}) AS high_{{axis}}",
    ]
    return [expr(bound.format(axis=axis)) for bound in bounds for axis in _AXES]


def _norm_expr(component_template: str) -> str:
    squares = [f"pow({component_template.format(axis=axis)}, 2)" for axis in _AXES]
    return f"sqrt({' + '.join(squares)})"


def _chord_distance_to(site: Column) -> Column:
    dx, dy, dz = (F.pow(site[axis] - col(axis), 2) for axis in _AXES)
    return sqrt(dx + dy + dz)
