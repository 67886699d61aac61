"""Generate small synthetic test sheets with deliberately malformed IDs, dates and numbers."""

from __future__ import annotations

import math
import random

from metrotrek.sources.schemas import GOAL_CRITERIA, HOME_METRO
from tests.support import edit, metro, year

STATES = ["ZQ", "AA", "BB", "CC", "DD", "??", "", None]
NAMES = [
    HOME_METRO,
    "A\u00f1il AA",
    "\U0001f600 AA",
    "\uff5e AA",
    "",
    None,
    *[f"Town {n} AA" for n in range(24)],
]
MISSPELLED_NAMES = [
    "An\u0303il AA",
    " town\u00a0 3 aa",
    "Twn 4 AA",
    "Towwn 5 AA",
    "Town 1x AA",
    "Otwn 6 AA",
    "x",
    "Nowhere",
]
TEXTS = [
    None,
    None,
    "x",
    "nan",
    "NaN",
    "",
    " ",
    'say "hi", \\ then\nleave\r\n',
    "\U0001f600",
]
DATES = [
    None,
    "2021?",
    "2021-03",
    "2021-13",
    "3/9/2021",
    "2/30/2021",
    "2021-02-30",
    " 2021-03-09",
    "2021-3-9",
]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_POINTS = [
    (0.0, 0.0),
    (-97.0, 40.0),
    (40.0, -97.0),
    (None, 3.0),
    (math.nan, 2.0),
    (math.inf, None),
]
DIRTY_CLIMATE_VALUES = [
    None,
    "",
    "  ",
    "T",
    "NaN",
    "3,5",
    "1e3",
    "4.",
    ".5",
    "7\n",
    "\u2212",
    "\u0663",
]
ID_COLUMNS = {
    "msa_id",
    "state_id",
    "id_city",
    "id_state",
    "capital_msa",
    "msa_start",
    "msa_end",
    "trip_id",
}


def make_edge_case_tables(
    seed: int, num_sparse_shards: int = 40
) -> dict[str, list[dict]]:
    """Generate one dense shard, plus sparse shards with namespaced IDs that yield many one- or two-row groups."""
    rng = random.Random(seed)
    tables = _make_dense_tables(rng, days=28)
    for shard_id in range(1, num_sparse_shards + 1):
        for name, rows in _make_dense_tables(rng, days=2).items():
            if name != "area_region":
                sample_fraction = rng.choice([0.05, 0.2, 0.6])
                tables[name] += [
                    _with_namespaced_ids(row, shard_id)
                    for row in rows
                    if rng.random() < sample_fraction
                ]
    return tables


def _with_namespaced_ids(row: dict, shard_id: int) -> dict:
    prefixed_ids = {
        column: f"{shard_id:02}{row[column]}"
        for column in ID_COLUMNS
        if row.get(column)
    }
    return (
        row
        | prefixed_ids
        | ({"edit_id": 1000 * shard_id + row["edit_id"]} if "edit_id" in row else {})
    )


def _make_dense_tables(rng: random.Random, days: int) -> dict[str, list[dict]]:
    pick = rng.choice
    keys = [(name, pick(STATES[:5])) for name in NAMES] + [
        (pick(NAMES), pick(STATES)) for _ in range(25)
    ]

    def maybe_replace(value, replacements, probability=0.2):
        return pick(replacements) if rng.random() < probability else value

    def make_rows(count, row_factory):
        rows = [row_factory() for _ in range(count)]
        return rng.sample(rows + rows[: count // 8], count + count // 8)

    def make_metro_row(**fields):
        name, state = pick(keys)
        return metro(maybe_replace(name, MISSPELLED_NAMES, 0.05), state, **fields)

    def make_date():
        day = (
            pick(["2020-12-", "2021-01-", "2021-03-", "2023-02-"])
            + f"{rng.randint(1, days):02}"
        )
        return maybe_replace(day + pick(["", "", " 00:00:00"]), DATES)

    def make_visit():
        return {
            "miles_walked": maybe_replace(
                pick([0.0, 1.5, 2.5, 7.0, -1.0]), NON_FINITE_VALUES
            ),
            "photo_count": pick([None, 0, 3, 9]),
            "photo_latest": make_date(),
            "is_legacy": pick([None, None, 0, 1, 2]),
        }

    def make_point():
        longitude = pick(
            [
                rng.uniform(-100, -95),
                rng.uniform(-100, -95),
                rng.uniform(179, 180),
                -179.5,
            ]
        )
        return maybe_replace((longitude, rng.uniform(38, 42)), EDGE_CASE_POINTS)

    def make_weather_row(min_temp):
        invalid_rate = pick([0, 0, 0.2, 0.6, 1])
        values = [
            pick(
                [
                    min_temp + rng.randint(0, 4000) / 100,
                    float(min_temp + 5 * rng.randint(0, 8)),
                ]
            )
            for _ in range(12)
        ]
        return make_metro_row(
            **year(
                [
                    maybe_replace(value, NON_FINITE_VALUES, invalid_rate)
                    for value in values
                ]
            )
        )

    def make_climate_row():
        name, state = pick(keys)
        invalid_rate = pick([0, 0.3, 1])
        numbers = [
            pick(["{}", " {}.0 ", "\u2212{}.5", "+{}"]).format(rng.randint(0, 9))
            for _ in range(12)
        ]
        variable = maybe_replace(
            pick(["daily_max", "daily_mean", "precipitation"]), ["Daily_Max", "", None]
        )
        monthly_values = year(
            [
                maybe_replace(number, DIRTY_CLIMATE_VALUES, invalid_rate)
                for number in numbers
            ]
        )
        return {
            "id_city": name,
            "id_state": state,
            "variable": variable,
            **monthly_values,
        }

    def make_trip_id():
        return maybe_replace(f"T{int(rng.random() ** 2 * 40)}", [None, ""], 0.05)

    def make_segment_row():
        waypoint = maybe_replace(
            (None, None, None), [(*make_point(), pick(TEXTS))], 0.3
        )
        endpoints = {
            "msa_start": maybe_replace(pick(NAMES), [HOME_METRO, None]),
            "msa_end": maybe_replace(pick(NAMES), MISSPELLED_NAMES, 0.05),
        }
        segment_id = maybe_replace(
            str(rng.randint(1, 12)), [None, "", "999", "1000", "1001", "2000", "b"]
        )
        waypoint_fields = dict(zip(["alt_lon", "alt_lat", "alt_name"], waypoint))
        return {
            "trip_id": make_trip_id(),
            "segment_id": segment_id,
            **endpoints,
            **waypoint_fields,
        }

    def make_roster_row():
        goal_flags = {name: pick(TEXTS) for name in GOAL_CRITERIA}
        population = pick([None, 0, -5, 100, 100, rng.randint(1, 10**4)])
        base_row = metro(
            *pick(keys),
            msa_name=pick(TEXTS),
            is_goal=pick([0, 1, 1, 2, None]),
            population=population,
        )
        return base_row | goal_flags

    edit_ids = iter(rng.sample(range(1000), 1000))

    def make_edit_row():
        name, state = maybe_replace(pick(keys), keys[:3], 0.5)
        minute = pick([0, 31, 31, 95]) * 1440 + pick(
            [-30, 0, 0, 15, 30, 45, 60, 90, 90.001, 121]
        )
        kind = maybe_replace("upsert", ["delete", "delete", "other"])
        delay = pick([0, 0, -1, 1440, 1440.001, 50_000])
        return {
            **edit(next(edit_ids), name, minute, kind, delay, **make_visit()),
            "state_id": state,
        }

    regions = [
        ("R1", "One", 1),
        ("R2", None, 0),
        ("R3", "Three", None),
        ("R4", "Unused", 1),
    ]
    states = [
        ("ZQ", "R1", 1800, 1, 10**5),
        ("AA", "R2", -1, 0, 0),
        ("BB", None, None, None, None),
    ]
    states += [
        ("CC", "R9", 1900, 2, 500),
        ("DD", "R3", 1850, 1, 900),
        ("EE", "R1", 1850, 1, 7),
    ]
    state_columns = [
        "state_id",
        "region_id",
        "statehood",
        "is_state",
        "metro_population",
    ]
    return {
        "area_region": [
            dict(zip(["region_id", "region_name", "is_contiguous"], row))
            for row in regions
        ],
        "area_state": [
            dict(
                zip(state_columns, row), state_name=pick(TEXTS), capital_msa=pick(NAMES)
            )
            for row in states
        ],
        "msa_roster": make_rows(90, make_roster_row),
        "msa_visit": make_rows(45, lambda: make_metro_row(**make_visit())),
        "msa_lonlat": make_rows(
            110,
            lambda: make_metro_row(
                **dict(zip(["longitude", "latitude"], make_point())),
                elevation=maybe_replace(-3.0, NON_FINITE_VALUES),
            ),
        ),
        "weather_noon": make_rows(80, lambda: make_weather_row(50)),
        "weather_dusk": make_rows(80, lambda: make_weather_row(30)),
        "city_climate": make_rows(150, make_climate_row),
        "trip_roster": make_rows(
            60,
            lambda: {
                "trip_id": make_trip_id(),
                "trip_name": pick(TEXTS),
                "trip_start": make_date(),
                "trip_end": make_date(),
            },
        ),
        "trip_route": make_rows(120, make_segment_row),
        "trip_visit": make_rows(
            330,
            lambda: {
                "trip_id": make_trip_id(),
                "msa_id": maybe_replace(pick(NAMES[:7]), NAMES + MISSPELLED_NAMES, 0.3),
            },
        ),
        "visit_edits": make_rows(160, make_edit_row),
    }
