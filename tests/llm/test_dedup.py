"""Tests for passage, byte and SimHash deduplication against brute-force reference implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metrotrek.llm import simhash
from metrotrek.llm.kernels.suffix_arrays import TieredSuffixIndex
from metrotrek.llm.substrings import remove_repeated_passages
from metrotrek.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.brute_force import make_prose, split_words


def make_repetitive_texts(seed, count):
    """Generate texts from a tiny vocabulary so that repeats of every length and overlap occur."""
    rng = random.Random(seed)
    base_ids = rng.sample(range(999), count)
    return {
        3 * n: " ".join(rng.choices(["a", "b", "é"], k=rng.randint(0, 40)))
        for n in base_ids
    }


def assert_passages_removed(result, texts, window):
    rows = result.collect()
    expected = brute_force.dedup_words(texts, window)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        original = (texts[row.doc_id] or "").encode()
        assert split_words(row.text) == expected[row.doc_id]
        assert (row.n_words, row.n_removed) == (
            len(original.split()),
            row.n_words - len(expected[row.doc_id]),
        )
        assert (
            sum(len(original[start:end].split()) for start, end in row.removed)
            == row.n_removed
        )


def assert_bytes_removed(result, texts, min_length):
    rows = result.collect()
    assert len(rows) == len(texts)
    assert all(row.n_bytes == len((texts[row.doc_id] or "").encode()) for row in rows)
    actual = {row.doc_id: (row.kept, list(map(tuple, row.removed))) for row in rows}
    assert actual == brute_force.dedup_bytes(texts, min_length)


def assert_simhash_clusters(result, texts, max_distance):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    components = brute_force.find_connected_components(fingerprints, max_distance)
    actual = sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in result.collect()
    )
    assert actual == [
        (doc_id, fingerprints[doc_id], components[doc_id]) for doc_id in sorted(texts)
    ]


def test_passage_dedup_handles_edge_cases(odd, odd_texts):
    assert_passages_removed(remove_repeated_passages(odd), odd_texts, 50)


def test_byte_dedup_handles_edge_cases(odd, odd_texts):
    assert_bytes_removed(remove_repeated_bytes(odd), odd_texts, 100)


def test_simhash_clustering_handles_edge_cases(odd, odd_texts):
    assert_simhash_clusters(simhash.near_duplicate_groups(odd), odd_texts, 3)


@pytest.mark.parametrize(
    "operator",
    [remove_repeated_passages, remove_repeated_bytes, simhash.near_duplicate_groups],
)
def test_empty_input_returns_no_rows(corpus, operator):
    assert operator(corpus([])).collect() == []


@pytest.mark.parametrize(("window", "doublings"), [(1, 1), (7, 0), (9, 3)])
def test_passage_dedup_is_independent_of_doubling_count(
    corpus, many_tasks, window, doublings
):
    texts = make_repetitive_texts(window, 80)
    deduped_df = remove_repeated_passages(
        corpus(texts.items()), window=window, doublings=doublings
    )
    assert_passages_removed(deduped_df, texts, window)


@pytest.mark.parametrize("shared_words", [5, 49])
def test_passage_shorter_than_window_is_preserved_verbatim(corpus, shared_words):
    texts = {
        n: f"{make_prose(n, 40)} x{n}\n\n{make_prose(0, shared_words)}\ty{n} {make_prose(n + 9, 40)}"
        for n in (1, 2)
    }
    assert {
        row.doc_id: row.text
        for row in remove_repeated_passages(corpus(texts.items())).collect()
    } == texts


@pytest.mark.parametrize(
    ("length", "batch_size"), [(1, 4), (12, 2), (20, 16), (20, 4096)]
)
def test_byte_dedup_is_independent_of_sharding_batching_and_anchor_skew(
    corpus, many_tasks, length, batch_size
):
    texts = make_repetitive_texts(length, 80)
    deduped_df = remove_repeated_bytes(
        corpus(texts.items()), min_length=length, batch_size=batch_size
    )
    assert_bytes_removed(deduped_df, texts, length)


def test_dedup_handles_shared_boilerplate_and_large_duplicate_group(corpus, many_tasks):
    texts = {
        n: (
            f"{make_prose(n, 20)}\n{make_prose(0, 13)}\n{make_prose(n % 7, 60)}"
            if n % 3
            else make_prose(-1, 90)
        )
        for n in range(1, 150)
    }
    assert_bytes_removed(
        remove_repeated_bytes(corpus(texts.items()), batch_size=64), texts, 100
    )
    assert_passages_removed(remove_repeated_passages(corpus(texts.items())), texts, 50)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00 \xff"), min_size=4, max_size=12).map(bytes),
        max_size=20,
    )
)
def test_tiered_index_merges_levels_in_powers_of_two_and_stores_each_substring_once(
    batches,
):
    index, seen, n_indexed_batches = TieredSuffixIndex(4), set(), 0
    for text in batches:
        n_seen_before, expected = len(seen), []
        for start in range(len(text) - 3):
            expected.append(text[start : start + 4] in seen)
            seen.add(text[start : start + 4])
        n_indexed_batches += len(seen) > n_seen_before
        assert index.add(text, np.arange(len(text) - 3)).tolist() == expected
        sizes = [level.batches for level in index.levels]
        assert sizes == [
            1 << bit for bit in range(4, -1, -1) if n_indexed_batches >> bit & 1
        ]
        strings_by_level = [
            [level.text[start : start + 4] for start in level.suffixes]
            for level in index.levels
        ]
        assert all(
            strings == sorted(strings) for strings in strings_by_level
        ) and sorted(sum(strings_by_level, [])) == sorted(seen)


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(0, 512), (3, 5), (3, 512), (6, 40)]
)
def test_large_near_duplicate_clusters_match_brute_force(
    corpus, configure, max_distance, block_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    texts = {
        n: f"{make_prose(n % 3, 100)} {make_prose(n + 9, 1 + n % 9)}"
        for n in range(200)
    }
    groups = simhash.near_duplicate_groups(
        corpus(texts.items()), max_distance=max_distance, block_size=block_size
    )
    assert_simhash_clusters(groups, texts, max_distance)


def test_drop_near_duplicates_keeps_one_document_per_cluster_and_all_columns(corpus):
    docs = corpus(
        [
            (5, make_prose(1, 99)),
            (2, make_prose(1, 99).replace("k", "K")),
            (9, make_prose(2, 99)),
            (9, make_prose(2, 99)),
        ]
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [2, 9]
