"""Maximum inner product search using random rotation and binary quantization (Gao and Long, 2024).

Each vector's residual from its block centroid is randomly rotated and quantized to sign bits. Two scalars are
stored with each code: a scale that makes its inner product with a query an unbiased estimate, and an error bound
for that estimate. Only vectors whose upper bound reaches the best known scores are scored exactly.

Query blocks are paired with index blocks in tiles of bounded size, so neither side is collected or broadcast.
Each side is shuffled once per block of the other, so roughly square tiles minimize the shuffle volume.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)

from metrotrek.llm.corpus import deduplicate_by_id
from metrotrek.operators.joins import skew_safe_lookup
from metrotrek.operators.ordering import top_per_group
from metrotrek.sources.storage import materialize

_PACKED_COLUMNS = ["ids", "centre", "codes", "scales", "errors", "vectors"]
_MAX_BLOCK_COMPONENTS = 1 << 21
_QUERIES_PER_CHUNK = 128


@dataclass(frozen=True)
class BinaryQuantizedIndex:
    """Materialized ``blocks`` of binary codes, with the parameters needed to reproduce their rotation."""

    blocks: DataFrame
    min_bits: int
    seed: int


def build_index(
    vectors: DataFrame, *, min_bits: int = 256, block_size: int = 16384, seed: int = 0
) -> BinaryQuantizedIndex:
    """Index each valid ``embedding`` by ``vec_id``, using one bit per dimension and at least ``min_bits`` bits.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are dropped. Vectors of
    different dimensions are indexed separately. Null and duplicate ids are handled by ``deduplicate_by_id``, and
    other columns are ignored. Blocks are assigned by hashing the id, so duplicate vectors spread across all blocks.
    """

    def encode_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        embeddings = _to_embedding_matrix(rows)
        centroid = embeddings.mean(axis=0)
        rotated = (embeddings - centroid) @ _random_rotation(
            len(centroid), min_bits, seed
        )
        n_bits = rotated.shape[1]
        squared_norms = np.einsum("ij,ij->i", rotated, rotated)
        l1_norms = np.abs(rotated).sum(axis=1)
        scales = np.divide(
            squared_norms, l1_norms, out=np.zeros_like(l1_norms), where=l1_norms > 0
        )
        errors = np.sqrt(
            np.maximum(n_bits * scales**2 - squared_norms, 0) / (n_bits - 1)
        )
        arrays = [
            rows["vec_id"].to_numpy(),
            centroid,
            np.packbits(rotated > 0),
            scales,
            errors,
            _downcast_if_lossless(embeddings),
        ]
        packed_columns = {
            name: [values.tobytes()] for name, values in zip(_PACKED_COLUMNS, arrays)
        }
        return pa.table(
            {
                "dimension": rows["dimension"][:1],
                "block": rows["block"][:1],
                **packed_columns,
            }
        )

    schema = ", ".join(
        ["dimension int, block bigint", *[f"{name} binary" for name in _PACKED_COLUMNS]]
    )
    blocks = (
        _assign_blocks(vectors, block_size)
        .groupBy("dimension", "block")
        .applyInArrow(encode_block, schema)
    )
    return BinaryQuantizedIndex(materialize(blocks), min_bits, seed)


def search(
    index: BinaryQuantizedIndex,
    queries: DataFrame,
    k: int,
    *,
    confidence: float = 2.5,
    block_size: int = 8192,
) -> DataFrame:
    """Find the approximate top ``k`` neighbours of each query by inner product.

    Queries follow the schema and validation rules of ``build_index`` and never match the vector with their own id.
    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Scores are exact, in double precision, and ties go to
    the smaller id. A true neighbour is missed only if it is underestimated by more than ``confidence`` standard
    errors, a miss rate below 1% by default. A query with fewer than ``k`` candidates returns all of them, and an
    empty index or query set produces empty output.
    """
    if k < 1:
        raise ValueError("k must be positive")
    min_bits, seed = index.min_bits, index.seed

    def search_tile(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
        block = _Block(index_table.to_pylist()[0], min_bits, seed)
        ids = query_table["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(query_table)
        results = []
        for start in range(0, len(ids), _QUERIES_PER_CHUNK):
            chunk = slice(start, start + _QUERIES_PER_CHUNK)
            for query in zip(
                ids[chunk], vectors[chunk], block.estimates(vectors[chunk])
            ):
                results.append(block.rerank(*query, k, confidence))
        neighbours, scores = zip(*results)
        query_ids = np.repeat(ids, list(map(len, neighbours)))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": np.concatenate(neighbours),
                "score": np.concatenate(scores),
            }
        )

    query_blocks = materialize(
        _assign_blocks(queries, block_size).withColumnRenamed("block", "query_block")
    )
    tile_keys = ["dimension", "block", "query_block"]
    candidates = (
        _replicate_per_block(query_blocks, index.blocks, "block")
        .groupBy(*tile_keys)
        .cogroup(
            _replicate_per_block(index.blocks, query_blocks, "query_block").groupBy(
                *tile_keys
            )
        )
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score double")
    )
    top_k = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


class _Block:
    """A deserialized index block, used to search one tile."""

    def __init__(self, row: dict, min_bits: int, seed: int) -> None:
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.centre, self.scales, self.errors = (
            np.frombuffer(row[name]) for name in ("centre", "scales", "errors")
        )
        itemsize = len(row["vectors"]) // (len(self.ids) * row["dimension"])
        self.vectors = (
            np.frombuffer(row["vectors"], f"f{itemsize}")
            .astype(float)
            .reshape(len(self.ids), -1)
        )
        self.rotation = _random_rotation(row["dimension"], min_bits, seed)
        bits = np.unpackbits(np.frombuffer(row["codes"], np.uint8)).reshape(
            len(self.ids), -1
        )
        self.signs = np.where(bits, np.float32(1), np.float32(-1))

    def estimates(self, queries: np.ndarray) -> np.ndarray:
        """Estimate the inner product of each query with each vector, using only the quantized representation."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        directions = (queries / norms @ self.rotation).astype(np.float32)
        return (
            directions @ self.signs.T * self.scales * norms
            + (queries @ self.centre)[:, None]
        )

    def rerank(
        self,
        query_id: int,
        query: np.ndarray,
        estimates: np.ndarray,
        k: int,
        confidence: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` vectors.

        Candidates are pruned if their upper bound is below the lowest exact score of the ``k`` best estimates.
        """
        is_candidate = self.ids != query_id
        if is_candidate.sum() > k:
            top_estimated = np.argpartition(
                np.where(is_candidate, estimates, -np.inf), -k
            )[-k:]
            threshold = (self.vectors[top_estimated] @ query).min()
            upper_bounds = estimates + confidence * np.linalg.norm(query) * self.errors
            # The tolerance allows for rounding when the error bound is zero, as in a block of identical vectors.
            is_candidate &= upper_bounds >= threshold - 1e-6 * abs(threshold)
            is_candidate[top_estimated] = True
        ids = self.ids[is_candidate]
        scores = (self.vectors[is_candidate] * query).sum(axis=1)
        top_k = np.lexsort([ids, -scores])[:k]
        return ids[top_k], scores[top_k]


def _random_rotation(dimension: int, min_bits: int, seed: int) -> np.ndarray:
    """Generate a random rotation matrix for vectors zero-padded to a multiple of 64 dimensions."""
    n_bits = -(-max(dimension, min_bits) // 64) * 64
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_bits, dimension))
    )
    return (q * np.sign(np.diag(r))).T


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    """Cast to float32 if no precision is lost, which is the case for most embeddings."""
    with np.errstate(over="ignore"):
        downcast = values.astype(np.float32)
    return downcast if np.array_equal(downcast, values) else values


def _assign_blocks(vectors: DataFrame, block_size: int) -> DataFrame:
    """Drop invalid vectors and add ``dimension`` and ``block`` columns.

    Blocks hold about ``block_size`` vectors, or fewer if the vectors are high-dimensional.
    """
    rows_per_block = least(
        lit(block_size), ceil(_MAX_BLOCK_COMPONENTS / col("dimension"))
    )
    typed_vectors = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    valid_vectors = (
        deduplicate_by_id(typed_vectors, "vec_id", "embedding")
        .filter(
            "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
        )
        .withColumn("dimension", size("embedding"))
    )
    block_counts = materialize(
        valid_vectors.groupBy("dimension").agg(
            ceil(count("*") / rows_per_block).alias("blocks")
        )
    )
    block_id = pmod(xxhash64("vec_id"), "blocks")
    return (
        skew_safe_lookup(valid_vectors, block_counts, ["dimension"], "inner")
        .withColumn("block", block_id)
        .drop("blocks")
    )


def _replicate_per_block(df: DataFrame, other: DataFrame, block_col: str) -> DataFrame:
    """Replicate each row of ``df`` once per distinct ``block_col`` value in ``other`` with the same dimension."""
    return skew_safe_lookup(
        df,
        materialize(other.select("dimension", block_col).distinct()),
        ["dimension"],
        "inner",
    )
