"""Minimizer-based prefilter that prunes unique windows at a fraction of the cost of shuffling every window.

A window's anchor is its sub-window with the minimum hash (a minimizer: Schleimer, Wilkerson and Aiken, 2003).
It depends only on the window's content, so duplicate windows share an anchor and there are no false negatives.
Adjacent windows usually have the same anchor and are shuffled as a single *run*: ``count`` windows at offsets
``start``, ``start + 1`` and so on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from metrotrek.llm.kernels.arrays import (
    find_equal_runs,
    merge_ranges,
    rolling_reduce,
    window_hashes,
)
from metrotrek.llm.kernels.texts import to_utf8_bytes

ANCHORED_RUNS_SCHEMA = "doc_id bigint, start bigint, count bigint, anchor bigint"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

Ranges = tuple[np.ndarray, np.ndarray, np.ndarray]

_WINDOWS_PER_CHUNK = 1 << 15


def find_anchored_runs(
    items: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    anchor_size: int,
    window_size: int,
) -> tuple[np.ndarray, ...]:
    """Find runs of windows that share an anchor in each segment ``items[starts[i]:ends[i]]``.

    Returns each run's segment index, offset within the segment, window count and anchor hash.
    """

    def iter_chunk_runs() -> Iterator[np.ndarray]:
        yield np.zeros((4, 0), np.int64)
        for offset in range(0, len(items) - window_size + 1, _WINDOWS_PER_CHUNK):
            hashes = window_hashes(
                items[offset : offset + _WINDOWS_PER_CHUNK + window_size - 1],
                anchor_size,
            )
            sort_keys = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
            minimizers = rolling_reduce(
                sort_keys, window_size - anchor_size + 1, np.minimum
            )
            first, stop = find_equal_runs(minimizers)
            anchor_pos = (minimizers[first] & 0xFFFFFFFF).astype(np.int64)
            yield np.stack(
                [
                    offset + first,
                    offset + stop,
                    offset + anchor_pos,
                    hashes[anchor_pos].view(np.int64),
                ]
            )

    first, stop, anchor_pos, hashes = np.concatenate(list(iter_chunk_runs()), axis=1)
    segment = np.searchsorted(starts, anchor_pos, "right") - 1
    first, stop = np.maximum(first, starts[segment]), np.minimum(
        stop, ends[segment] - window_size + 1
    )
    return tuple(
        values[stop > first]
        for values in (segment, first - starts[segment], stop - first, hashes)
    )


def collect_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect each document's ``runs`` into an array, whose size is bounded by the text length."""
    return runs.groupBy("doc_id").agg(
        collect_list(struct("start", "count")).alias("runs")
    )


def flatten_runs(runs: pa.ListArray) -> Ranges:
    """Flatten a column of run lists into (row, start, end) ranges of window start offsets, merging adjacent runs."""
    rows = np.repeat(
        np.arange(len(runs)), pc.list_value_length(runs).fill_null(0).to_numpy()
    )
    starts, counts = (field.to_numpy() for field in runs.flatten().flatten())
    return merge_ranges(rows, starts, starts + counts)


def remove_spans(texts: pa.Array, spans: Ranges) -> tuple[pa.Array, pa.Array]:
    """Remove sorted, disjoint byte spans, returning each text's remaining bytes and its spans as ``SPANS_TYPE``."""
    rows, starts, ends = spans
    text_bytes = to_utf8_bytes(texts)
    for first, stop in zip(*find_equal_runs(rows)):
        text = text_bytes[rows[first]]
        retained_ranges = zip(
            [0, *ends[first:stop].tolist()], [*starts[first:stop].tolist(), len(text)]
        )
        text_bytes[rows[first]] = b"".join(
            text[start:end] for start, end in retained_ranges
        )
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    span_lists = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
    return pa.array(text_bytes, pa.binary()), span_lists
