"""Round-trip tests for token files and their Elias-Fano encoding."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from metrotrek.llm.kernels.elias_fano import EliasFano, encode_sorted
from metrotrek.llm.kernels.encoder import WordCache
from metrotrek.llm.tokens import read_token_files, write_token_files
from tests.llm.brute_force import make_prose


def assert_round_trip(tokens_df, rows, tokenizer_file, eos_token_id):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    offset = 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        token_ids = [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            eos_token_id,
        ]
        expected.append(
            (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        offset += len(token_ids)
    assert sorted(map(tuple, tokens_df.collect())) == expected
    return expected


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), max_size=40).map(sorted))
def test_elias_fano_round_trips_sorted_integers(values):
    assert list(EliasFano(encode_sorted(np.array(values, np.uint64)))) == values


def test_elias_fano_supports_range_select_in_near_optimal_space():
    values = np.cumsum(np.random.default_rng(1).integers(0, 2000, 1024))
    encoded = encode_sorted(values)
    assert 8 * len(encoded) / len(values) < 2.3 + np.log2(values[-1] / len(values))
    for start, stop in [
        (0, 1024),
        (255, 257),
        (256, 512),
        (700, 700),
        (1023, 1024),
        (1024, 1024),
    ]:
        assert (
            EliasFano(encoded).select(start, stop).tolist()
            == values[start:stop].tolist()
        )
    with pytest.raises(ValueError, match="decrease"):
        encode_sorted(values[::-1])


def test_edge_case_rows_are_written_in_order_and_readable_by_id_range(
    spark, odd, tokenizer_file, output
):
    write_token_files(odd, output, tokenizer_file, 2, by_word=True)
    rows = odd.select("doc_id", "text").collect()
    expected = assert_round_trip(
        read_token_files(spark, output), rows, tokenizer_file, 2
    )
    range_df = read_token_files(spark, output, first_id=3, last_id=7)
    assert sorted(map(tuple, range_df.collect())) == [
        row for row in expected if 3 <= row[0] <= 7
    ]


def test_per_word_encoding_matches_full_text_encoding(
    spark, corpus, tokenizer_file, output
):
    # Synthetic, deliberately garbled text.
    fragments = [*" \n\u00a0\u2003\x1c\x85'.,!1ΣİJjeEs\u0301\u030c\u1100\u1161"]
    fragments += ["'ll", "<|endoftext|>", "<|ENDOFTEXT|>", "Word"]
    rng = np.random.default_rng(4)
    rows = [(doc_id, "".join(rng.choice(fragments, 12))) for doc_id in range(5000)]
    write_token_files(corpus(rows), output, tokenizer_file, 2, by_word=True)
    assert_round_trip(read_token_files(spark, output), rows, tokenizer_file, 2)


@given(
    st.lists(
        st.lists(
            st.text("a\x00é", max_size=3) | st.text("a\x00", min_size=22, max_size=25),
            max_size=9,
        )
    )
)
def test_word_cache_returns_correct_ids_despite_slot_collisions(batches):
    def encode(words):
        return pa.array(
            [word.encode()[::-1] * (1 + len(word) % 2) for word in words.to_pylist()],
            pa.binary(),
        )

    cache = WordCache(slots=3)
    for words in (pa.array(batch, pa.string()) for batch in batches):
        assert cache.ids_of(words, encode) == encode(words)


def test_round_trip_with_whitespace_preserving_tokenizer_and_ids_over_16_bits(
    spark, corpus, output
):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(doc_id, f"  {make_prose(doc_id, 30)}\n\n") for doc_id in range(40)]
    write_token_files(corpus(rows), output, tokenizer_file, 70_000, shard_bytes=500)
    assert_round_trip(read_token_files(spark, output), rows, tokenizer_file, 70_000)


def test_empty_input_writes_empty_directory_that_is_not_overwritten(
    spark, corpus, tokenizer_file, output
):
    write_token_files(corpus([]), output, tokenizer_file, 2)
    assert read_token_files(spark, output).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(corpus([(1, "word")]), output, tokenizer_file, 2)
