"""Geospatial expressions: coordinate validation, distances and Hilbert curve ordering."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    call_function,
    cos,
    expr,
    floor,
    get,
    lit,
    nanvl,
    pi,
    radians,
    shiftright,
    sin,
    sqrt,
)

from metrotrek.functions.cells import column

EARTH_RADIUS_MILES = 3958.8
POINT_COLUMNS = ["longitude", "latitude"]

# The Hilbert index is computed over nested 8x8 grids, each subdividing a cell of its parent. Nine levels give
# a resolution of about one foot.
_GRID_BITS, _GRID_LEVELS = 3, 9
_GRID_SIDE = 1 << _GRID_BITS
CURVE_BITS = 2 * _GRID_BITS * _GRID_LEVELS
# Bit flags for grid orientation.
_TRANSPOSED, _TURNED = 1, 2


def is_valid_coordinate(longitude: Column | str, latitude: Column | str) -> Column:
    """Check whether both coordinates are in range. Returns null if missing values make the result unknown."""
    return column(longitude).between(-180.0, 180.0) & column(latitude).between(
        -90.0, 90.0
    )


def great_circle_miles(
    lon_a: Column | str, lat_a: Column | str, lon_b: Column | str, lat_b: Column | str
) -> Column:
    """Return the haversine distance in miles, or null if any coordinate is null."""
    lon_a, lat_a, lon_b, lat_b = map(column, (lon_a, lat_a, lon_b, lat_b))
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    # For antipodal points, floating-point error can push the square root above 1, where asin is undefined.
    return 2 * EARTH_RADIUS_MILES * nanvl(asin(sqrt(haversine)), pi() / 2)


def unit_vector(longitude: Column | str, latitude: Column | str) -> dict[str, Column]:
    """Return x, y and z columns on the unit sphere, avoiding the discontinuity at the antimeridian."""
    lon = radians(column(longitude))
    lat = radians(column(latitude))
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def curve_position(longitude: Column | str, latitude: Column | str) -> Column:
    """Return a point's Hilbert index. Contiguous index ranges cover spatially compact regions.

    The index has ``CURVE_BITS`` bits. Dropping the lowest two gives the index of the enclosing cell twice as wide.
    """
    cells_per_degree = (_GRID_SIDE**_GRID_LEVELS - 1) / 360
    x = floor((column(longitude) + 180) * cells_per_degree)
    y = floor((column(latitude) + 90) * cells_per_degree)
    transition_keys = itertools.product(range(4), range(_GRID_SIDE), range(_GRID_SIDE))
    transitions = expr(
        f"array{tuple(itertools.starmap(_curve_transition, transition_keys))}"
    )

    def encode_level(state: Column, shift: Column) -> Column:
        """Encode one grid level. The state is packed as ``4 * partial index + next grid's orientation``."""
        orientation = state % 4
        cell_x, cell_y = (
            call_function("shiftright", axis, shift) % _GRID_SIDE for axis in (x, y)
        )
        lookup_index = (orientation * _GRID_SIDE + cell_x) * _GRID_SIDE + cell_y
        return (state - orientation) * _GRID_SIDE**2 + get(
            transitions, lookup_index.cast("int")
        )

    shifts = lit([_GRID_BITS * level for level in reversed(range(_GRID_LEVELS))])
    return shiftright(aggregate(shifts, lit(0).cast("long"), encode_level), 2)


def _curve_transition(orientation: int, x: int, y: int) -> int:
    """Return a cell's local Hilbert index and its subgrid's orientation, packed as ``4 * index + orientation``."""
    index = 0
    for bit in reversed(range(_GRID_BITS)):
        x_bit, y_bit = x >> bit & 1, y >> bit & 1
        if orientation & _TURNED:
            x_bit, y_bit = 1 - x_bit, 1 - y_bit
        if orientation & _TRANSPOSED:
            x_bit, y_bit = y_bit, x_bit
        index = 4 * index + (3 - y_bit if x_bit else y_bit)
        if not y_bit:
            orientation ^= _TRANSPOSED | _TURNED * x_bit
    return 4 * index + orientation
