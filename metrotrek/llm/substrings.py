"""Deduplicate long word sequences across documents by iteratively doubling the window length.

A sequence can be a duplicate only if its substrings are. The first level checks short windows across the whole
corpus. Each later level doubles the window length and checks only where the previous level found duplicates,
until no candidates remain or the full length is reached. Longer duplicates consist of overlapping full-length
windows and need no extra level. Below the full length, candidates are compared by an anchor of the level's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, min_by

from metrotrek.llm.anchors import (
    ANCHORED_RUNS_SCHEMA,
    SPANS_TYPE,
    Ranges,
    find_anchored_runs,
    remove_spans,
    flatten_runs,
    collect_runs_by_document,
)
from metrotrek.llm.corpus import eager_shuffle_cleanup, deduplicate_by_id
from metrotrek.llm.kernels.arrays import (
    merge_ranges,
    lengths_to_offsets,
    expand_ranges,
    window_hashes,
)
from metrotrek.llm.kernels.texts import WordSpans, rebatch_by_bytes
from metrotrek.operators.joins import skew_safe_lookup
from metrotrek.sources.storage import (
    RollingTable,
    materialize,
    write_with_metrics,
    temporary_table,
)

_FULL_TEXT_RUN_EXPR = "array(named_struct('start', 0L, 'count', 2147483647L))"


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 50, doublings: int = 2
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization; full-length windows are compared by
    128-bit hash. Duplicates are detected on the original input, and repeats within a single document are kept.
    The search starts ``doublings`` levels below the full length, which affects performance but not the result.

    Returns ``doc_id``, the remaining ``text`` with its formatting preserved, ``n_words`` (in the input),
    ``n_removed`` and the ``removed`` spans as UTF-8 offsets. Null texts are treated as empty, and texts are never
    truncated. Null and duplicate ids are handled by ``deduplicate_by_id``. Other columns are ignored, and empty
    input produces empty output.
    """
    if window < 1 or doublings < 0:
        raise ValueError("window must be positive and doublings must not be negative")
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("bigint"), "text"))
    candidate_docs = docs.withColumn("runs", expr(_FULL_TEXT_RUN_EXPR))
    candidate_table = RollingTable(docs.sparkSession)
    with eager_shuffle_cleanup(docs.sparkSession):
        for level in range(doublings, 0, -1):
            with temporary_table(
                _find_anchors(candidate_docs, -(-window >> level), window)
            ) as runs:
                remaining_docs = candidate_docs.drop("runs").join(
                    collect_runs_by_document(_filter_shared_runs(runs)), "doc_id"
                )
                candidate_docs, metrics = write_with_metrics(
                    remaining_docs, candidate_table.store, documents=count("*")
                )
            if metrics["documents"] == 0:
                break
        first_occurrences = materialize(_find_first_occurrences(candidate_docs, window))
    annotations = candidate_docs.drop("text").join(first_occurrences, "doc_id", "left")
    return _remove_duplicate_passages(docs.join(annotations, "doc_id", "left"), window)


class _Candidates:
    """The word ranges covered by a batch's ``runs`` of candidate windows. Only words in these ranges are hashed."""

    def __init__(self, batch: pa.RecordBatch, window: int) -> None:
        self.words = WordSpans(batch["text"])
        self.window = window
        self.rows, self.starts, stops = flatten_runs(batch["runs"])
        lengths = (
            np.minimum(stops + window - 1, self.words.counts[self.rows]) - self.starts
        )
        self.offsets = lengths_to_offsets(lengths)
        self.hashes = self.words.hashes(
            expand_ranges(self.words.first[self.rows] + self.starts, lengths)
        )

    def full_windows(self) -> tuple[np.ndarray, ...]:
        """Return the row index, start position and both 64-bit hash halves of each full-length candidate window."""
        window_counts = np.maximum(np.diff(self.offsets) - self.window + 1, 0)
        window_indices = expand_ranges(self.offsets[:-1], window_counts)
        hash_halves = [
            window_hashes(self.hashes, self.window, seed)[window_indices].view(np.int64)
            for seed in (1, 2)
        ]
        return (
            np.repeat(self.rows, window_counts),
            expand_ranges(self.starts, window_counts),
            *hash_halves,
        )


def _find_anchors(
    candidate_docs: DataFrame, anchor_length: int, window: int
) -> DataFrame:
    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            candidates = _Candidates(batch, window)
            range_indices, *runs = find_anchored_runs(
                candidates.hashes,
                candidates.offsets[:-1],
                candidates.offsets[1:],
                anchor_length,
                window,
            )
            runs[0] += candidates.starts[range_indices]
            doc_ids = batch["doc_id"].take(candidates.rows[range_indices])
            yield pa.record_batch(
                [doc_ids, *runs], ["doc_id", "start", "count", "anchor"]
            )

    return candidate_docs.mapInArrow(find_runs, ANCHORED_RUNS_SCHEMA)


def _filter_shared_runs(runs: DataFrame) -> DataFrame:
    """Keep the runs whose anchor occurs in more than one document."""
    anchors = runs.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    return skew_safe_lookup(
        runs, anchors.filter("shared").select("anchor"), ["anchor"], "semi"
    )


def _find_first_occurrences(candidate_docs: DataFrame, window: int) -> DataFrame:
    """For each document, collect one start position per candidate window that first occurs in that document.

    Finding first occurrences instead of duplicates needs only a min aggregation, so heavily duplicated passages
    are partially aggregated before the shuffle and no join back on the window hash is needed.
    """

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            rows, *window_columns = _Candidates(batch, window).full_windows()
            yield pa.record_batch(
                [batch["doc_id"].take(rows), *window_columns],
                ["doc_id", "start", "high", "low"],
            )

    return (
        candidate_docs.mapInArrow(
            hash_windows, "doc_id bigint, start bigint, high bigint, low bigint"
        )
        .groupBy("high", "low")
        .agg(
            F.min("doc_id").alias("doc_id"),
            min_by("start", "doc_id").cast("int").alias("start"),
        )
        .groupBy("doc_id")
        .agg(collect_list("start").alias("originals"))
    )


def _find_duplicate_word_ranges(
    candidates: _Candidates, first_occurrences: pa.ListArray
) -> Ranges:
    """Return the merged word ranges of candidate windows that match no first occurrence in their own document."""
    rows, starts, hashes, _ = candidates.full_windows()
    first_rows = np.repeat(
        np.arange(len(first_occurrences)),
        pc.list_value_length(first_occurrences).fill_null(0).to_numpy(),
    )
    first_indices = np.searchsorted(
        rows << 32 | starts, first_rows << 32 | first_occurrences.flatten().to_numpy()
    )
    doc_window_keys = hashes + rows
    is_duplicate = ~np.isin(doc_window_keys, doc_window_keys[first_indices])
    return merge_ranges(
        rows[is_duplicate],
        starts[is_duplicate],
        starts[is_duplicate] + candidates.window,
    )


def _remove_duplicate_passages(annotated_docs: DataFrame, window: int) -> DataFrame:
    def remove_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            candidates = _Candidates(batch, window)
            words = candidates.words
            rows, starts, stops = _find_duplicate_word_ranges(
                candidates, batch["originals"]
            )
            word_offsets = words.first[rows]
            byte_offsets = words.bytes.starts[rows]
            spans = (
                rows,
                words.starts[word_offsets + starts] - byte_offsets,
                words.ends[word_offsets + stops - 1] - byte_offsets,
            )
            remaining_text, removed_spans = remove_spans(batch["text"], spans)
            n_removed = np.bincount(rows, stops - starts, len(batch)).astype(np.int64)
            columns = [
                batch["doc_id"],
                remaining_text,
                words.counts,
                n_removed,
                removed_spans,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "text", "n_words", "n_removed", "removed"]
            )

    result = annotated_docs.mapInArrow(
        remove_passages,
        f"doc_id bigint, text binary, n_words bigint, n_removed bigint, removed {SPANS_TYPE}",
    )
    return result.withColumn("text", col("text").cast("string"))
