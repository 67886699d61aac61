"""Tests for the binary-quantized vector index against exact nearest-neighbour search."""

import math

import numpy as np
import pytest

from metrotrek.llm import neighbours
from metrotrek.llm.neighbours import build_index, search
from tests.support import assert_rows_equal


@pytest.fixture
def vectors(spark, with_clashes):
    return lambda rows: with_clashes(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )


def test_recall_across_tiles_with_varying_norms_nonzero_mean_and_duplicates(
    vectors, many_tasks
):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 48)) * rng.lognormal(0, 0.3, (3000, 1)) + 0.5
    matrix[::3] = matrix[0]
    df = vectors(list(enumerate(matrix.tolist())))
    results = search(
        build_index(df, block_size=700), df.filter("vec_id % 50 = 0"), 10, block_size=25
    ).collect()
    ground_truth = set()
    for query_id in range(0, 3000, 50):
        ranked_ids = np.argsort(-(matrix * matrix[query_id]).sum(axis=1), kind="stable")
        ground_truth |= {
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:10]
        }
    assert len(results) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.97 * len(ground_truth)
    assert all(
        row.score == pytest.approx(matrix[row.query_id] @ matrix[row.vec_id], rel=1e-12)
        for row in results
    )


def test_estimates_are_unbiased_and_match_reported_standard_errors(vectors):
    rng = np.random.default_rng(3)
    index = build_index(vectors(list(enumerate(rng.normal(size=(500, 256)).tolist()))))
    block = neighbours._Block(index.blocks.first().asDict(), index.min_bits, index.seed)
    queries = rng.normal(size=(40, 256))
    residuals = block.estimates(queries) - queries @ block.vectors.T
    z_scores = residuals / np.outer(np.linalg.norm(queries, axis=1), block.errors)
    assert abs(z_scores.mean()) < 0.05 and z_scores.std() == pytest.approx(1, abs=0.05)


@pytest.mark.parametrize(
    ("component", "width"), [(float(np.float32(0.1)), 4), (0.1, 8), (1e60, 8)]
)
def test_vectors_are_stored_as_float32_only_when_lossless(vectors, component, width):
    df = vectors([(1, [component, 1.0]), (2, [component, 0.0])])
    index = build_index(df)
    assert len(index.blocks.first().vectors) == 4 * width
    assert [row.score for row in search(index, df, 1).collect()] == [
        component * component
    ] * 2


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(vectors):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (3, [0.0, 9.0]),
        (4, [1.0] * 700),
    ]
    df = vectors([*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)])
    expected = [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 3, 3.0),
        (2, 2, 1, 2.0),
        (3, 1, 2, 3.0),
        (3, 2, 1, 2.0),
    ]
    assert_rows_equal(search(build_index(df), df, 5), expected)


def test_search_returns_smallest_ids_among_identical_vectors(vectors):
    df = vectors([(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(300)])
    results = search(build_index(df), df.filter("vec_id = 1"), 3)
    assert_rows_equal(results.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])


def test_empty_index_or_query_set_returns_no_rows(vectors):
    df = vectors([(1, [1.0]), (2, [2.0])])
    empty_df = vectors([])
    assert (
        search(build_index(empty_df), df, 3).collect()
        == search(build_index(df), empty_df, 3).collect()
        == []
    )
