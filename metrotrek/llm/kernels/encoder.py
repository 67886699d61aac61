"""Batch tokenization, with a word-level cache that avoids re-tokenizing repeated words where that is safe."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from metrotrek.llm.kernels.arrays import mix64
from metrotrek.llm.kernels.texts import TextBuffer, text_chunk_slices

_BYTES_PER_CALL = 1 << 11
# The word cache takes 32 MB. To be cached, a word and its token ids must each be shorter than _FIELD_BYTES.
_SLOTS, _FIELD_BYTES = 680_000, 24
_SLOT_DTYPE = np.dtype(
    [("word", "<u8", _FIELD_BYTES // 8), ("ids", "u1", _FIELD_BYTES), ("size", "u1")]
)


class Encoder:
    """Encodes texts as little-endian token ids of ``width`` bytes, tokenizing them either whole or ``by_word``."""

    def __init__(self, tokenizer_json: str, eos_id: int, by_word: bool) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the built-in cache: it outlives the model, so a worker would leak one cache per task.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self.width = 2 if max(eos_id, *vocabulary.values()) < 1 << 16 else 4
        self._end = eos_id.to_bytes(self.width, "little")
        self._cache = WordCache() if by_word else None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids followed by the EOS id."""
        texts = texts.cast(pa.string()).fill_null("")
        ids = self._word_by_word(texts) if self._cache else self._tokenize(texts)
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(_separate_punctuation(texts))
        dict_encoded = words.flatten().dictionary_encode()
        word_ids = self._cache.ids_of(dict_encoded.dictionary, self._new_words)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                words.offsets, word_ids.take(dict_encoded.indices)
            ),
            b"",
        )

    def _new_words(self, words: pa.Array) -> pa.Array:
        can_concat = (
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
            & self._ends_word.any()
        )
        other_ids = self._tokenize(words.filter(~can_concat))
        return _interleave(
            can_concat,
            self._tokenize(words.filter(can_concat), together=True),
            other_ids,
        )

    def _tokenize(self, texts: pa.Array, together: bool = False) -> pa.Array:
        packed = [pa.array([], pa.binary())]
        for chunk in text_chunk_slices(texts, _BYTES_PER_CALL):
            ids, ends = (self._together if together else self._apart)(
                texts[chunk].to_pylist()
            )
            packed.append(
                _to_binary_array(ids.astype(f"<u{self.width}"), self.width * ends)
            )
        return pa.concat_arrays(packed)

    def _apart(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize texts separately and return the flattened token ids and each text's end offset."""
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.int64), np.cumsum(
            list(map(len, ids))
        )

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize alphabetic words as one string, which halves the cost, and split the ids at end-of-word tokens.

        Fall back to tokenizing separately if the number of end-of-word tokens differs from the number of words.
        """
        ids, _ = self._apart([" ".join(words)])
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (ids, ends) if len(ends) == len(words) else self._apart(words)


class WordCache:
    """A fixed-size, direct-mapped cache of token ids by word. On a hash collision the newer word evicts the older."""

    def __init__(self, slots: int = _SLOTS) -> None:
        self._table = np.zeros(slots, _SLOT_DTYPE)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word's token ids, passing only cache misses to ``encode``. Words must not contain spaces."""
        fields, lengths = _to_fixed_width(words)
        keys = fields.view("<u8")
        fits = lengths < _FIELD_BYTES
        hashes = mix64(reduce(lambda acc, part: mix64(acc) + part, keys.T))
        slots = (hashes % len(self._table)).astype(np.int64)
        entries = self._table.take(slots)
        is_hit = fits & (entries["word"] == keys).all(axis=1)
        new_ids = encode(words.filter(~is_hit))
        self._store(
            slots[fits & ~is_hit], keys[fits & ~is_hit], new_ids.filter(fits[~is_hit])
        )
        ids = entries["ids"][is_hit]
        sizes = entries["size"][is_hit]
        return _interleave(
            is_hit,
            _to_binary_array(
                ids[np.arange(_FIELD_BYTES) < sizes[:, None]], np.cumsum(sizes)
            ),
            new_ids,
        )

    def _store(self, slots: np.ndarray, keys: np.ndarray, ids: pa.Array) -> None:
        fields, sizes = _to_fixed_width(ids)
        fits = sizes < _FIELD_BYTES
        self._table.put(
            slots[fits],
            np.rec.fromarrays([keys[fits], fields[fits], sizes[fits]], _SLOT_DTYPE),
        )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each full stop or comma that follows a-z, which leaves far fewer distinct words."""
    buffer = TextBuffer(texts)
    positions = np.flatnonzero((buffer.data == ord(".")) | (buffer.data == ord(",")))
    positions = positions[
        (buffer.data[positions - 1] >= ord("a"))
        & (buffer.data[positions - 1] <= ord("z"))
    ]
    ends = buffer.ends + np.searchsorted(positions, buffer.ends)
    return _to_binary_array(np.insert(buffer.data, positions, ord(" ")), ends).view(
        pa.string()
    )


def _to_fixed_width(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's space-padded bytes and original length. Values that are too long become all spaces."""
    lengths = pc.binary_length(values).to_numpy()
    padded = pc.ascii_rpad(
        pc.if_else(lengths < _FIELD_BYTES, values.view(pa.string()), ""), _FIELD_BYTES
    )
    return (
        np.frombuffer(
            padded.buffers()[2], np.uint8, len(values) * _FIELD_BYTES
        ).reshape(-1, _FIELD_BYTES),
        lengths,
    )


def _to_binary_array(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.append(0, ends).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _interleave(
    mask: np.ndarray, where_true: pa.Array, where_false: pa.Array
) -> pa.Array:
    indices = np.where(mask, len(where_false) + np.cumsum(mask), np.cumsum(~mask)) - 1
    return pa.concat_arrays([where_false, where_true]).take(indices)
