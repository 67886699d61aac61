"""Binary token storage: one concatenated array of token ids with Elias-Fano encoded document boundaries.

A token folder consists of two Parquet tables, so Spark can commit them safely on any file system:

``blocks``
    The token array, split into consecutive blocks of whole documents. Each block stores its ``ids`` (little-endian,
    ``width`` bytes each), its document ``boundaries`` and its ``doc_ids`` relative to ``first_doc_id`` (both
    Elias-Fano encoded), and its ``offset`` within its ``shard``. This avoids a 64-bit entry per document.
``shards``
    The global offset (``shard_start``) of each shard. It is written last and marks the folder as complete.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    octet_length,
    spark_partition_id,
    zeroifnull,
)

from metrotrek.llm.corpus import eager_shuffle_cleanup
from metrotrek.llm.kernels.arrays import lengths_to_offsets
from metrotrek.llm.kernels.elias_fano import EliasFano, encode_sorted
from metrotrek.llm.kernels.encoder import Encoder
from metrotrek.llm.kernels.texts import rebatch_by_bytes
from metrotrek.operators.ordering import with_running_totals

_BLOCKS_SCHEMA = (
    "shard bigint, offset bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint, width bigint, "
    "doc_ids binary, boundaries binary, ids binary"
)
_SHARDS_SCHEMA = "shard bigint, shard_start bigint"
# Blocks are large and unique, so skip dictionary encoding. Keep row groups small, since readers load them whole.
_FILE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
}
# Approximate bytes of input text per block.
_BLOCK_BYTES = 1 << 18


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    *,
    by_word: bool = False,
    shard_bytes: int = 128 << 20,
) -> None:
    """Tokenize each text in full, append ``eos_token_id``, and write the ids to a new folder in ``doc_id`` order.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. Set ``by_word`` if the tokenizer discards
    whitespace and splits on it and between letters and punctuation: the ids of recent words are then cached, which
    produces the same output several times faster. Each shard covers about ``shard_bytes`` of text.

    Null or empty text produces only the EOS token. Rows with duplicate ids, such as upsampled rows in a data mix,
    are all written, ordered by text; rows with a null id are dropped. Other columns are ignored, and empty input
    produces a folder with no documents.
    """
    if not 0 <= eos_token_id < 1 << 32:
        raise ValueError("end_id must be an unsigned 32-bit number")
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json, eos_token_id, by_word)
        offset = 0
        for batch in rebatch_by_bytes(batches, _BLOCK_BYTES):
            block = _encode_block(
                batch["doc_id"].to_numpy(),
                encoder.encode(batch["text"]).to_pylist(),
                encoder.width,
            )
            yield pa.RecordBatch.from_pylist(
                [{"shard": batch["shard"][0].as_py(), "offset": offset, **block}]
            )
            offset += block["n_tokens"]

    valid_docs = docs.select(col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    total_bytes = valid_docs.agg(
        zeroifnull(F.sum(octet_length("text"))) + 8 * count("*")
    ).first()[0]
    parallelism = spark.sparkContext.defaultParallelism
    num_shards = parallelism * max(round(total_bytes / shard_bytes / parallelism), 1)
    sorted_docs = valid_docs.repartitionByRange(
        num_shards, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    with eager_shuffle_cleanup(spark):
        blocks = sorted_docs.withColumn("shard", spark_partition_id()).mapInArrow(
            encode_partition, _BLOCKS_SCHEMA
        )
        blocks.write.options(**_FILE_OPTIONS).parquet(f"{folder}/blocks")
    shard_sizes = (
        _blocks(spark, folder).groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    running_totals = with_running_totals(
        shard_sizes, [], ["shard"], reached=col("n_tokens")
    )
    running_totals.selectExpr(
        "shard", "reached - n_tokens AS shard_start"
    ).write.parquet(f"{folder}/shards")


def read_token_files(
    spark: SparkSession,
    folder: str,
    *,
    first_id: int = -(1 << 63),
    last_id: int = (1 << 63) - 1,
) -> DataFrame:
    """Read the documents with ids from ``first_id`` to ``last_id`` inclusive, decoding only the blocks in range.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` as little-endian
    unsigned 32-bit integers. Both ``n_tokens`` and ``ids`` include the EOS token.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _decode_block(
                    batch.slice(row, 1).to_pylist()[0], first_id, last_id
                )

    blocks_in_range = _blocks(spark, folder).filter(
        (col("last_doc_id") >= first_id) & (col("first_doc_id") <= last_id)
    )
    blocks_with_offsets = blocks_in_range.join(
        spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards"), "shard"
    )
    return blocks_with_offsets.mapInArrow(
        decode_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{folder}/blocks")


def _encode_block(doc_ids: np.ndarray, encoded_docs: list[bytes], width: int) -> dict:
    boundaries = lengths_to_offsets(np.array(list(map(len, encoded_docs)))) // width
    return {
        "n_tokens": int(boundaries[-1]),
        "first_doc_id": int(doc_ids[0]),
        "last_doc_id": int(doc_ids[-1]),
        "width": width,
        "doc_ids": encode_sorted(doc_ids - doc_ids[0]),
        "boundaries": encode_sorted(boundaries),
        "ids": b"".join(encoded_docs),
    }


def _decode_block(block: dict, first_id: int, last_id: int) -> pa.RecordBatch:
    relative_ids = EliasFano(block["doc_ids"])
    base_id = block["first_doc_id"]
    start = bisect_left(relative_ids, first_id - base_id)
    stop = bisect_right(relative_ids, last_id - base_id, start)
    boundaries = EliasFano(block["boundaries"]).select(start, stop + 1).astype(np.int64)
    token_ids = np.frombuffer(block["ids"], f"<u{block['width']}")
    return pa.record_batch(
        {
            "doc_id": relative_ids.select(start, stop).astype(np.int64) + base_id,
            "start": block["shard_start"] + block["offset"] + boundaries[:-1],
            "n_tokens": np.diff(boundaries),
            "ids": pa.array(
                [
                    token_ids[a:b].astype("<u4").tobytes()
                    for a, b in zip(boundaries, boundaries[1:])
                ],
                pa.binary(),
            ),
        }
    )
