"""Near-duplicate detection with SimHash (Charikar, 2002) and an inverted index on (position, byte) terms.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index keeps a
posting list of fingerprints per term. Pairs that co-occur in at least 8 - d lists are verified, and the rest are
never compared. A single byte would match 1/256 of the corpus, so the index is partitioned into *buckets*: at least
half of the matching bytes fall in the same half of the fingerprint, and each bucket holds the fingerprints that
match on one such combination of bytes. Every pair within distance d therefore shares a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, count, explode, expr, lit

from metrotrek.functions.forests import label_connected_components
from metrotrek.llm.corpus import deduplicate_by_id
from metrotrek.llm.kernels.arrays import find_equal_runs, chunk_slices, expand_ranges
from metrotrek.llm.kernels.texts import text_chunk_slices, to_utf8_bytes
from metrotrek.operators.graph.grouping import connected_components
from metrotrek.operators.joins import skew_safe_lookup
from metrotrek.sources.storage import materialize

_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15
_COUNTS_PER_CHUNK = 1 << 20


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles.

    A bit is set if it is set in the XXH64 hashes of more than half of the shingles, counting duplicates. Words are
    split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``shingle`` words forms one shingle.
    Null texts and texts with no words have fingerprint zero.
    """

    def compute_simhash(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *[
                    islice(words, offset, None)
                    for offset in range(min(shingle, len(words)))
                ]
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            compute_simhash(content)
            for chunk in text_chunk_slices(texts)
            for content in to_utf8_bytes(texts[chunk])
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return compute_fingerprints(text)


def near_duplicate_groups(
    docs: DataFrame, *, shingle: int = 3, max_distance: int = 3, block_size: int = 512
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are deduplicated before
    the search, and buckets larger than ``block_size`` are split across tasks; neither step loses any matches.

    Null and empty texts have fingerprint zero and are matched like any other. Texts are never truncated. Null and
    duplicate ids are handled by ``deduplicate_by_id``. Other columns are ignored, and empty input produces empty
    output.
    """
    if shingle < 1 or not 0 <= max_distance <= 6:
        raise ValueError("shingle must be positive and max_distance from 0 to 6")
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    fingerprints = materialize(
        docs.select("doc_id", fingerprint(col("text"), shingle).alias("node"))
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    grouped_nodes = connected_components(
        nodes,
        _find_spanning_edges(
            _assign_tiles(nodes, max_distance, block_size), max_distance
        ),
    )
    component_ids = grouped_nodes.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    components = skew_safe_lookup(
        grouped_nodes, component_ids, ["group"], "inner"
    ).select("node", "component_id")
    return skew_safe_lookup(fingerprints, components, ["node"], "inner").selectExpr(
        "doc_id", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``near_duplicate_groups``, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle=shingle, max_distance=max_distance)
    duplicates = materialize(groups.filter("doc_id != component_id").select("doc_id"))
    docs = deduplicate_by_id(docs)
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


def _bucket_key_bytes(max_distance: int) -> int:
    return (8 - max_distance + 1) // 2


def _assign_tiles(nodes: DataFrame, max_distance: int, block_size: int) -> DataFrame:
    """Partition fingerprints by ``tile``: either a whole bucket or a pair of blocks from an oversized bucket.

    The ``mask`` column selects the bytes that form the bucket key.
    """
    masks = [
        int.from_bytes(
            bytes(255 * (position in key_positions) for position in range(8)),
            "little",
            signed=True,
        )
        for half in (range(4), range(4, 8))
        for key_positions in combinations(half, _bucket_key_bytes(max_distance))
    ]
    bucketed_nodes = nodes.select(
        "node", explode(lit(masks).cast("array<bigint>")).alias("mask")
    ).withColumn("shelf", expr("xxhash64(mask, node & mask)"))
    block_counts = bucketed_nodes.groupBy("shelf").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    return (
        skew_safe_lookup(
            bucketed_nodes, materialize(block_counts.filter("blocks > 1")), ["shelf"]
        )
        .fillna({"blocks": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(node), blocks) AS own",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(shelf, least(own, other), greatest(own, other)) AS tile",
            "mask",
            "node",
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def _find_spanning_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Build a spanning forest of the near-duplicate pairs in each batch of tiles.

    Emits at most one edge per input row, regardless of graph density.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_ids, masks, nodes in _iter_complete_tiles(batches):
            roots = np.arange(len(nodes))
            for left, right in _count_filter(
                tile_ids,
                masks,
                nodes,
                8 - max_distance - _bucket_key_bytes(max_distance),
            ):
                is_match = (
                    np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
                    <= max_distance
                )
                roots = label_connected_components(
                    roots[left[is_match]], roots[right[is_match]], len(nodes)
                )[roots]
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                [nodes[is_non_root], nodes[roots][is_non_root]], ["node", "neighbour"]
            )

    return tiles.mapInArrow(find_edges, "node bigint, neighbour bigint")


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the columns of batches sorted by tile, buffering each batch's last tile until it is complete."""
    buffered = np.zeros((3, 0), np.int64)
    for batch in filter(len, batches):
        buffered = np.concatenate(
            [buffered, [column.to_numpy() for column in batch.columns]], axis=1
        )
        complete, buffered = np.split(
            buffered, [np.searchsorted(buffered[0], buffered[0, -1])], axis=1
        )
        yield complete
    yield buffered


def _count_filter(
    tile_ids: np.ndarray, masks: np.ndarray, nodes: np.ndarray, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs within a tile that match in at least ``min_matches`` byte positions outside the bucket key."""
    rows, positions = np.nonzero(masks.astype("<i8").view(np.uint8).reshape(-1, 8) == 0)
    byte_values = nodes[rows] >> 8 * positions & 255
    terms = (
        np.unique(tile_ids, return_inverse=True)[1][rows] << 11
        | positions << 8
        | byte_values
    )
    order = np.argsort(terms, kind="stable")
    postings, ranks = rows[order], np.argsort(order)
    starts, ends = find_equal_runs(terms[order])
    n_following = np.repeat(ends, ends - starts)[ranks] - ranks - 1
    for chunk in chunk_slices(
        np.bincount(rows, n_following).astype(np.int64), _COUNTS_PER_CHUNK
    ):
        term_slice = slice(*np.searchsorted(rows, [chunk.start, chunk.stop]))
        pair_keys = (
            np.repeat(rows[term_slice], n_following[term_slice]) << 32
            | postings[expand_ranges(ranks[term_slice] + 1, n_following[term_slice])]
        )
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        yield np.divmod(pairs[match_counts >= min_matches], 1 << 32)
