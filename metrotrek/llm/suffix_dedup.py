"""Exact substring deduplication using size-tiered suffix arrays.

Suffixes are sharded by anchor, so suffixes with the same prefix land in the same shard, and those whose anchor is
unique in the corpus skip the shuffle. Each shard receives its text in corpus order as *segments*: the bytes
covered by one run of suffixes. Each batch of segments is indexed with a suffix array, merge-scanned against the
shard's existing levels for long matches, and added as a new level; levels of equal size are merged.
Hashes are only used for sharding. Every match is found by exact byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from metrotrek.llm.anchors import (
    ANCHORED_RUNS_SCHEMA,
    SPANS_TYPE,
    find_anchored_runs,
    remove_spans,
    flatten_runs,
    collect_runs_by_document,
)
from metrotrek.llm.corpus import eager_shuffle_cleanup, deduplicate_by_id
from metrotrek.llm.kernels.arrays import (
    find_equal_runs,
    merge_ranges,
    chunk_slices,
    expand_ranges,
)
from metrotrek.llm.kernels.suffix_arrays import TieredSuffixIndex
from metrotrek.llm.kernels.texts import TextBuffer, rebatch_by_bytes
from metrotrek.operators.joins import skew_safe_lookup
from metrotrek.sources.storage import materialize, write_with_metrics, temporary_table

_BATCHES_PER_SHARD = 8
# Identical segments are deduplicated within this many Arrow batches (200,000 segments by default).
_ARROW_BATCHES_PER_CHUNK = 20


def remove_repeated_bytes(
    docs: DataFrame, *, min_length: int = 100, batch_size: int = 1 << 15
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Occurrences may
    overlap but never span documents, and are matched against the original input. ``batch_size`` is the number of
    suffixes sorted at a time; it bounds task memory and never affects the result.

    Returns ``doc_id``, ``n_bytes`` (the UTF-8 input size), the ``removed`` spans and the ``kept`` bytes, which are
    binary because a span may end mid-character. Null text is treated as empty, and long text is never truncated.
    Null and duplicate ids are handled by ``deduplicate_by_id``. Other columns are ignored, and empty input
    produces empty output.
    """
    if min_length < 1 or batch_size < 1:
        raise ValueError("min_length and batch_size must be positive")
    docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), col("text").cast("binary"))
    )
    shard_size = batch_size * _BATCHES_PER_SHARD
    with eager_shuffle_cleanup(docs.sparkSession):
        with temporary_table(_find_anchors(docs, min_length)) as runs:
            runs, metrics = write_with_metrics(
                _filter_repeated_runs(runs, shard_size),
                suffixes=zeroifnull(F.sum("count")),
            )
        segments = _assign_shards(
            _extract_segments(docs, runs, min_length),
            metrics["suffixes"] // shard_size + 1,
        )
        matches = materialize(_find_matches(segments, min_length, batch_size))
    return _remove_matches(
        docs.join(collect_runs_by_document(matches), "doc_id", "left"), min_length
    )


def _find_anchors(docs: DataFrame, min_length: int) -> DataFrame:
    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            text = TextBuffer(batch["text"])
            rows, *runs = find_anchored_runs(
                text.data,
                text.starts,
                text.ends,
                min(32, (min_length + 1) // 2),
                min_length,
            )
            yield pa.record_batch(
                [batch["doc_id"].take(rows), *runs],
                ["doc_id", "start", "count", "anchor"],
            )

    return docs.mapInArrow(find_runs, ANCHORED_RUNS_SCHEMA)


def _filter_repeated_runs(runs: DataFrame, shard_size: int) -> DataFrame:
    """Keep runs whose anchor occurs more than once. ``crowded`` flags hot anchors with over ``shard_size`` suffixes."""
    anchor_stats = runs.groupBy("anchor").agg(
        count("*").alias("runs"), (F.sum("count") > shard_size).alias("crowded")
    )
    return skew_safe_lookup(
        runs, anchor_stats.filter("runs > 1").drop("runs"), ["anchor"], "inner"
    )


def _extract_segments(docs: DataFrame, runs: DataFrame, min_length: int) -> DataFrame:
    """Add each run's ``text``, or null if the task saw an identical segment at an earlier corpus position."""

    def mask_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _ARROW_BATCHES_PER_CHUNK)):
            segments = pa.concat_batches(chunk)
            del chunk
            order = np.lexsort(
                [segments["start"].to_numpy(), segments["doc_id"].to_numpy()]
            )
            text_codes = segments["text"].dictionary_encode().indices.to_numpy()
            is_duplicate = np.ones(len(segments), bool)
            is_duplicate[order[np.unique(text_codes[order], return_index=True)[1]]] = (
                False
            )
            texts = segments["text"].take(
                pa.array(np.arange(len(segments)), mask=is_duplicate)
            )
            yield segments.drop_columns("text").append_column("text", texts)

    segment_text = substring(
        "text",
        (col("start") + 1).cast("int"),
        (col("count") + min_length - 1).cast("int"),
    )
    segments = docs.join(runs, "doc_id").select(
        *runs.columns, segment_text.alias("text")
    )
    return segments.mapInArrow(mask_duplicates, segments.schema.toNullable())


def _assign_shards(segments: DataFrame, num_shards: int) -> DataFrame:
    """Partition segments by ``shard`` and sort each shard in corpus order.

    A hot (``crowded``) anchor, such as one in a very common line, would overload its shard. To avoid this skew, its
    segments are split into individual suffixes, each sharded by a hash of all its bytes.
    """
    should_split = col("crowded") & col("text").isNotNull()
    suffix_offset = explode(
        sequence(lit(0), when(should_split, col("count") - 1).otherwise(0).cast("int"))
    )
    suffix_text = expr("substring(text, step + 1, length(text) - int(count) + 1)")
    shard_key = when(should_split, xxhash64(suffix_text)).when(
        col("text").isNull(), xxhash64("doc_id")
    )
    return (
        segments.withColumn("step", suffix_offset)
        .select(
            pmod(coalesce(shard_key, "anchor"), lit(num_shards)).alias("shard"),
            "doc_id",
            (col("start") + col("step")).alias("start"),
            when(should_split, 1).otherwise(col("count")).alias("count"),
            when(should_split, suffix_text).otherwise(col("text")).alias("text"),
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "doc_id", "start")
    )


def _find_matches(segments: DataFrame, min_length: int, batch_size: int) -> DataFrame:
    """Return the runs of suffixes whose first ``min_length`` bytes also occur earlier in the corpus."""

    def iter_shard_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            shards = batch["shard"].to_numpy()
            counts = batch["count"].to_numpy()
            for start, stop in zip(*find_equal_runs(shards)):
                for chunk_slice in chunk_slices(counts[start:stop], batch_size):
                    yield shards[start], batch[start:stop][chunk_slice]

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(iter_shard_batches(batches), itemgetter(0)):
            suffix_index = TieredSuffixIndex(min_length)
            for _, batch in shard_batches:
                yield batch.filter(batch["text"].is_null()).select(
                    ["doc_id", "start", "count"]
                )
                if len(batch := batch.filter(batch["text"].is_valid())):
                    yield _add_batch(suffix_index, batch)

    return segments.mapInArrow(scan_shards, "doc_id bigint, start bigint, count bigint")


def _add_batch(
    suffix_index: TieredSuffixIndex, segments: pa.RecordBatch
) -> pa.RecordBatch:
    text = TextBuffer(segments["text"])
    counts = segments["count"].to_numpy()
    suffix_starts = expand_ranges(text.starts, counts)
    match_starts = suffix_starts[suffix_index.add(text.data.tobytes(), suffix_starts)]
    run_starts, run_stops = find_equal_runs(match_starts - np.arange(len(match_starts)))
    rows = np.searchsorted(text.starts, match_starts[run_starts], "right") - 1
    doc_offsets = (
        segments["start"].to_numpy()[rows]
        + match_starts[run_starts]
        - text.starts[rows]
    )
    schema = segments.select(["doc_id", "start", "count"]).schema
    return pa.record_batch(
        [segments["doc_id"].take(rows), doc_offsets, run_stops - run_starts],
        schema=schema,
    )


def _remove_matches(docs_with_matches: DataFrame, min_length: int) -> DataFrame:
    def remove_matched_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            rows, starts, stops = flatten_runs(batch["runs"])
            kept_bytes, removed_spans = remove_spans(
                batch["text"], merge_ranges(rows, starts, stops + min_length - 1)
            )
            yield batch.select(["doc_id", "n_bytes"]).append_column(
                "removed", removed_spans
            ).append_column("kept", kept_bytes)

    docs_with_size = docs_with_matches.withColumn(
        "n_bytes", zeroifnull(length("text")).cast("bigint")
    )
    return docs_with_size.mapInArrow(
        remove_matched_spans,
        f"doc_id bigint, n_bytes bigint, removed {SPANS_TYPE}, kept binary",
    )
