"""Route heuristics for one bounded block of points. They run inside tasks, on a matrix of distances."""

from __future__ import annotations

import numpy as np

from metrotrek.functions.geo import EARTH_RADIUS_MILES

_MIN_SAVING_MILES = 1e-6


def haversine_matrix(longitudes: np.ndarray, latitudes: np.ndarray) -> np.ndarray:
    """The matrix of haversine distances."""
    lon = np.radians(longitudes)
    lat = np.radians(latitudes)
    north = np.sin((lat[:, None] - lat) / 2) ** 2
    east = np.sin((lon[:, None] - lon) / 2) ** 2
    haversine = north + np.outer(np.cos(lat), np.cos(lat)) * east
    return 2 * EARTH_RADIUS_MILES * np.arcsin(np.sqrt(np.minimum(haversine, 1.0)))


def solve_tsp_path(miles: np.ndarray) -> np.ndarray:
    """A short order of all points that begins with the first and ends with the last.

    Nearest insertion, whose closed tours are at most twice the minimum spanning tree (Rosenkrantz, Stearns
    and Lewis, 1977), followed by 2-opt, which can only shorten them.
    """
    path = np.array([0, len(miles) - 1])
    to_path = np.minimum(miles[0], miles[-1])
    for _ in range(len(miles) - 2):
        to_path[path] = np.inf
        point = to_path.argmin()
        reach = miles[point, path]
        gap = (reach[:-1] + reach[1:] - miles[path[:-1], path[1:]]).argmin() + 1
        path = np.concatenate([path[:gap], [point], path[gap:]])
        to_path = np.minimum(to_path, miles[point])
    return _apply_two_opt(path, miles)


def find_optimal_splits(
    legs: np.ndarray, from_home: np.ndarray, max_stops: int
) -> list[int]:
    """Where each trip starts if a path is cut into the shortest set of trips from home (Beasley, 1983)."""
    along = np.concatenate([[0.0], np.cumsum(legs)])
    cost = np.zeros(len(along) + 1)
    start = np.zeros(len(along) + 1, dtype=int)
    for end in range(1, len(along) + 1):
        first = max(end - max_stops, 0)
        options = cost[first:end] + from_home[first:end] - along[first:end]
        start[end] = first + options.argmin()
        cost[end] = options.min() + along[end - 1] + from_home[end - 1]
    cuts = [start[-1]]
    while cuts[-1] > 0:
        cuts.append(start[cuts[-1]])
    return cuts[::-1]


def _apply_two_opt(path: np.ndarray, miles: np.ndarray) -> np.ndarray:
    """Reverse stretches of the path for as long as that saves miles."""
    improved = True
    while improved:
        improved = False
        legs = miles[path[:-1], path[1:]]
        for at in range(len(path) - 3):
            rejoined = (
                miles[path[at], path[at + 2 : -1]] + miles[path[at + 1], path[at + 3 :]]
            )
            saving = legs[at + 2 :] - rejoined
            best = saving.argmax()
            if legs[at] + saving[best] > _MIN_SAVING_MILES:
                path[at + 1 : at + best + 3] = path[at + best + 2 : at : -1]
                legs = miles[path[:-1], path[1:]]
                improved = True
    return path
