"""Approximate nearest neighbour search, refined until a sample meets a recall target against exact results."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pandas_udf, xxhash64

from metrotrek.functions import vectors as vector_functions
from metrotrek.functions.vectors import find_k_nearest, fit_locality_key
from metrotrek.operators.joins import union_all
from metrotrek.operators.ordering import with_row_number, top_per_group
from metrotrek.sources.storage import RollingTable, run_concurrently

# Pickle the vector functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(vector_functions)

log = logging.getLogger(__name__)

_SAMPLE_ROWS = 2000
_AUDIT_ROWS = 500
_QUERY_ROWS = 256
# Block size as a multiple of ``reach``, excluding the overlap of ``reach`` rows on each side.
_BLOCK_REACHES = 4


def approximate_neighbours(
    df: DataFrame,
    k: int,
    *,
    factor: float = 1.2,
    min_recall: float = 0.95,
    reach: int = 1024,
) -> DataFrame:
    """Find ``k`` neighbours per ``id`` (bigint) and ``vector``, as ``twin``, exact ``distance`` and ``position``.

    Each pass sorts the vectors by a locality key and compares each with ``reach`` rows on either side. Ground truth
    for a random sample is computed by a full scan. Passes with new keys are added until at least ``min_recall`` of
    the sample's distances are within ``factor`` times the exact ones. The result depends only on the IDs and
    vectors, not on their partitioning.
    """
    spark = df.sparkSession
    row_count, sample = run_concurrently(spark, df.count, lambda: _collect_sample(df))
    if row_count < 2:
        return spark.createDataFrame(
            [], "id bigint, twin bigint, distance double, position int"
        )
    sample_vectors = np.stack(sample["vector"])
    audit_ids = sample["id"].iloc[:_AUDIT_ROWS].tolist()
    is_audited = expr(f"id IN ({', '.join(map(str, audit_ids))})")
    state = RollingTable(spark)

    def run_pass(seed: int, *previous_dfs: DataFrame) -> DataFrame:
        pairs_df = _compare_sorted_neighbours(
            df, fit_locality_key(sample_vectors, seed), k, max(reach, k)
        )
        if previous_dfs:
            pairs_df = (
                union_all([pairs_df, *previous_dfs])
                .groupBy("id", "twin")
                .agg(F.min("distance").alias("distance"))
            )
        return state.store(top_per_group(pairs_df, ["id"], ["distance", "twin"], k))

    neighbours_df, ground_truth = run_concurrently(
        spark,
        lambda: run_pass(0),
        lambda: _compute_exact_distances(df, audit_ids, sample_vectors, k),
    )
    for num_passes in itertools.count(1):
        distances = {
            (row.id, row.position): row.distance
            for row in neighbours_df.where(is_audited).collect()
        }
        recall = np.mean(
            [
                distances.get(key, np.inf) <= factor * exact + 1e-9
                for key, exact in ground_truth.items()
            ]
        )
        log.info(
            "After %d passes %.1f%% of the audited neighbours are close enough",
            num_passes,
            100 * recall,
        )
        if recall >= min_recall:
            return neighbours_df
        neighbours_df = run_pass(num_passes, neighbours_df)


def _collect_sample(df: DataFrame) -> pd.DataFrame:
    return (
        df.select("id", "vector").orderBy(xxhash64("id")).limit(_SAMPLE_ROWS).toPandas()
    )


def _compute_exact_distances(
    df: DataFrame, ids: list[int], vectors: np.ndarray, k: int
) -> dict[tuple[int, int], float]:
    """Return exact distances to the ``k`` nearest neighbours of a small set of rows, keyed by (id, position)."""
    queries = vectors[: len(ids)]

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top_distances = np.empty((len(ids), 0))
        for batch in batches:
            distances = find_k_nearest(queries, np.stack(batch["vector"]), k + 1)[1]
            top_distances = np.sort(np.hstack([top_distances, distances]))[:, : k + 1]
        yield pd.DataFrame(
            {
                "id": np.repeat(ids, top_distances.shape[1]),
                "distance": top_distances.ravel(),
            }
        )

    candidates_df = df.select("vector").mapInPandas(
        scan_partition, "id bigint, distance double"
    )
    # Drop the self-match at position 1.
    neighbours_df = top_per_group(candidates_df, ["id"], ["distance"], k + 1).where(
        "position > 1"
    )
    return {(row.id, row.position - 1): row.distance for row in neighbours_df.collect()}


def _compare_sorted_neighbours(
    df: DataFrame, key_func: Callable[[np.ndarray], np.ndarray], k: int, reach: int
) -> DataFrame:
    """Find candidate neighbours within blocks of sorted rows, each extended by ``reach`` rows on both sides."""
    block_size = _BLOCK_REACHES * reach

    @pandas_udf("bigint")
    def sort_key(vectors: pd.Series) -> pd.Series:
        return pd.Series(key_func(np.stack(vectors)))

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        ids = block["id"].to_numpy()
        vectors = np.stack(block["vector"])
        core_indices = np.flatnonzero(block["is_inside"])
        results = []
        for query_indices in np.split(
            core_indices, range(_QUERY_ROWS, len(core_indices), _QUERY_ROWS)
        ):
            window = slice(
                max(query_indices[0] - reach, 0), query_indices[-1] + 1 + reach
            )
            neighbour_indices, distances = find_k_nearest(
                vectors[query_indices], vectors[window], k + 1
            )
            query_ids = np.repeat(ids[query_indices], neighbour_indices.shape[1])
            results.append(
                {
                    "id": query_ids,
                    "twin": ids[window][neighbour_indices.ravel()],
                    "distance": distances.ravel(),
                }
            )
        return pd.concat(map(pd.DataFrame, results))

    window_start = f"greatest(position - {reach}, 1)"
    window_end = f"least(position + {reach}, group_size)"
    return (
        with_row_number(
            df.select("id", "vector", sort_key("vector").alias("key")),
            [],
            ["key", "id"],
        )
        .withColumn(
            "block",
            expr(
                f"explode(sequence(({window_start} - 1) div {block_size}, ({window_end} - 1) div {block_size}))"
            ),
        )
        .selectExpr(
            "block",
            "position",
            "id",
            "vector",
            f"(position - 1) div {block_size} = block AS is_inside",
        )
        .groupBy("block")
        .applyInPandas(search_block, "id bigint, twin bigint, distance double")
        .where("id != twin")
    )
