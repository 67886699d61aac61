"""Tests for source mixing: water-filling allocation and seeded sampling."""

from collections import Counter

import pytest

from metrotrek.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from tests.llm.brute_force import split_words
from tests.support import assert_rows_equal, get_physical_plan, collect_rows


@pytest.fixture
def weights(spark):
    return lambda rows: spark.createDataFrame(rows, "source string, weight double")


def make_corpus_by_source(**doc_counts):
    """Generate the given number of ten-word documents for each source."""
    return [
        (n, "word " * 10, source)
        for n, source in enumerate(Counter(doc_counts).elements())
    ]


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(corpus):
    docs = corpus(
        [
            (n, "", source)
            for n, source in enumerate([None, "b", "\U0001f600", "\uff5a", "B", "b"])
        ]
    )
    expected = [
        ("B", 1.0),
        ("b", 2.0),
        ("\uff5a", 3.0),
        ("\U0001f600", 1.0),
        (None, 2.0),
    ]
    assert_rows_equal(assign_cyclic_weights(docs, [1, 2, 3]), expected)


def test_redistributed_budget_can_push_next_source_to_epoch_cap(
    corpus, weights, many_tasks
):
    docs = corpus(make_corpus_by_source(tiny=1, small=9, mid=20, large=65, unwanted=5))
    mix_plan = plan_mix(
        docs,
        weights([(name, 1.0) for name in ("tiny", "small", "mid", "large", "absent")]),
    )
    assert "Python" not in get_physical_plan(
        mix_plan
    ) and "Arrow" not in get_physical_plan(mix_plan)
    by_source = mix_plan.groupBy("source", "source_size", "target").agg(
        {"taken": "sum"}
    )
    expected = [
        ("tiny", 10, 30.0, 30),
        ("small", 90, 270.0, 270),
        ("mid", 200, 350.0, 350),
        ("large", 650, 350.0, 350),
    ]
    assert_rows_equal(by_source, [*expected, ("unwanted", 50, 0.0, 0)])
    expected_copies = [
        ("tiny", 3),
        ("small", 3),
        ("mid", 1),
        ("mid", 2),
        ("large", 0),
        ("large", 1),
        ("unwanted", 0),
    ]
    assert_rows_equal(mix_plan.select("source", "copies").distinct(), expected_copies)


def test_oversized_budget_is_capped_by_max_epochs(corpus, weights):
    mix_plan = plan_mix(
        corpus(make_corpus_by_source(a=1, b=2)),
        weights([("a", 1.0), ("b", 7.0)]),
        budget=9,
        max_epochs=2,
    )
    assert_rows_equal(
        mix_plan.select("source", "target", "copies"),
        [("a", 20.0, 2), *[("b", 40.0, 2)] * 2],
    )


def test_sampling_depends_on_seed_but_not_partitioning(corpus, weights, configure):
    docs = corpus(make_corpus_by_source(hot=90, cold=30))
    equal_weights = weights([("hot", 1.0), ("cold", 1.0)])
    baseline = collect_rows(plan_mix(docs, equal_weights))
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        collect_rows(plan_mix(docs.repartition(7), equal_weights))
        == baseline
        != collect_rows(plan_mix(docs, equal_weights, seed=1))
    )


def test_apply_mix_produces_planned_copies_without_shuffling_texts(corpus):
    docs = corpus(
        [
            (n, "word " * (n % 7), ["hot", "hot", "hot", "cold", None][n % 5])
            for n in range(200)
        ]
    )
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, [2, 1, 3]), seed=11)
    mixed_df = apply_mix(docs, mix_plan)
    assert_rows_equal(
        mixed_df.groupBy("doc_id").count(),
        collect_rows(mix_plan.select("doc_id", "copies").filter("copies > 0")),
    )
    assert "hashpartitioning" not in get_physical_plan(mixed_df)


def test_edge_case_rows_are_planned_once_per_id_and_upsampled_with_all_columns(
    odd, odd_texts
):
    mix_plan = plan_mix(odd, assign_cyclic_weights(odd, [1]), budget=2)
    assert_rows_equal(
        mix_plan.select("doc_id", "size", "copies"),
        [(n, len(split_words(text)), 2) for n, text in odd_texts.items()],
    )
    mixed_df = apply_mix(odd, mix_plan)
    assert mixed_df.columns == odd.columns
    assert_rows_equal(mixed_df.select("doc_id", "text"), [*odd_texts.items()] * 2)


def test_budget_of_empty_source_is_redistributed_to_null_source(corpus):
    docs = corpus([(1, None, "blank"), (2, "two words", None)])
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, [5, 1]))
    assert_rows_equal(
        mix_plan, [(1, "blank", 0, 0, 0.0, 0, 0, 0), (2, None, 2, 2, 2.0, 1, 2, 0)]
    )


def test_empty_input_returns_no_rows(corpus):
    docs = corpus([])
    assert (
        apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, [1]))).collect()
        == []
    )
