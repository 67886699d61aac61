"""Tests for the production jobs on the sample tables, against brute-force results and held-out labels."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter
from itertools import cycle

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from metrotrek.llm import queries
from tests.llm import brute_force


def column(sample: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{sample}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))


def collect_by_id(df) -> dict[int, tuple]:
    rows = df.collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: tuple(row[1:]) for row in rows}


@pytest.fixture(scope="module")
def texts(sample):
    return column(sample, "documents", "text")


def test_passage_dedup(spark, sample, texts):
    expected = {}
    for doc_id, deduped_words in brute_force.dedup_words(texts, 50).items():
        n_words = len(brute_force.split_words(texts[doc_id]))
        expected[doc_id] = (
            n_words,
            n_words - len(deduped_words),
            hashlib.sha256(" ".join(deduped_words).encode()).hexdigest(),
        )
    assert collect_by_id(queries.passage_dedup(spark, sample)) == expected


def test_byte_dedup(spark, sample, texts):
    expected = {}
    for doc_id, (deduped_bytes, spans) in brute_force.dedup_bytes(texts, 100).items():
        n_bytes = len((texts[doc_id] or "").encode())
        expected[doc_id] = (
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
    assert collect_by_id(queries.byte_dedup(spark, sample)) == expected


def test_simhash_components(spark, sample, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    components = brute_force.find_connected_components(fingerprints, 3)
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", components[doc_id]) for doc_id in texts
    }
    assert collect_by_id(queries.simhash_components(spark, sample)) == expected


def test_token_files(spark, sample, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    )
    expected, offset = {}, 0
    for doc_id in sorted(texts):
        token_ids = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            2,
        ]
        expected[doc_id] = (
            offset,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4").tobytes()),
        )
        offset += len(token_ids)
    assert collect_by_id(queries.token_files(spark, sample)) == expected


def test_source_mix(spark, sample, texts):
    sources = column(sample, "documents", "source")
    doc_sizes = {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    source_sizes = Counter()
    for doc_id, size in doc_sizes.items():
        source_sizes[sources[doc_id]] += size
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([1, 2, 3]),
        )
    )
    targets = brute_force.water_fill(source_sizes, weights, source_sizes.total(), 3)
    rows = queries.source_mix(spark, sample).collect()
    assert {row.doc_id: (row.size, row.source_size) for row in rows} == {
        doc_id: (size, source_sizes[sources[doc_id]])
        for doc_id, size in doc_sizes.items()
    }
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 3 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_benchmark_contamination(spark, sample, texts):
    items = column(sample, "benchmark", "text").values()
    flags = {
        row.doc_id: row.contaminated
        for row in queries.benchmark_contamination(spark, sample).collect()
    }
    assert set(flags) == set(texts)
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in (text or "") for item in items)
    }
    assert exact_match_ids and all(flags[doc_id] for doc_id in exact_match_ids)
    for doc_id in {doc_id for doc_id in flags if flags[doc_id]} - exact_match_ids:
        assert any(
            item[start : start + 40] in texts[doc_id]
            for item in items
            for start in range(len(item) - 39)
        )


def test_nearest_embeddings(spark, sample):
    vectors = {
        vec_id: np.array(vector)
        for vec_id, vector in column(sample, "embeddings", "embedding").items()
        if vector
    }
    results = sorted(queries.nearest_embeddings(spark, sample).collect())
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 20 == 0)
    assert [(row.query_id, row.rank) for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 21)
    ]
    assert all(
        row.score
        == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], abs=1e-14)
        for row in results
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in sorted(
            set(vectors) - {query_id},
            key=lambda vec_id: -vectors[query_id] @ vectors[vec_id],
        )[:20]
    }
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.97 * len(ground_truth)


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold", "threshold"),
    [
        (queries.document_quality, "quality", 4, 2, 0.7),
        (queries.document_toxicity, "toxic", 5, 0, 0.5),
    ],
)
def test_classifiers_on_held_out_labels(
    spark, sample, texts, job, label, folds, fold, threshold
):
    labels = column(sample, "labels", label)
    rows = job(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    for true_label, min_recall in [(0, 0.8), (1, 0.8)]:
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == true_label
        ]
        assert predictions.count(true_label) >= min_recall * len(predictions) > 0
