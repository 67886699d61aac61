"""Text batches as flat arrays of bytes, words or normalized characters. Null texts are treated as empty."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metrotrek.llm.kernels.arrays import (
    lengths_to_offsets,
    chunk_slices,
    expand_ranges,
    mix64,
)

# Process texts in chunks of about this many bytes so that intermediate arrays fit in the CPU cache.
_BYTES_PER_CHUNK = 1 << 19
_SPACE = ord(" ")


def text_chunk_slices(
    texts: pa.Array, chunk_bytes: int = _BYTES_PER_CHUNK
) -> Iterator[slice]:
    """Return slices that group texts into chunks of about ``chunk_bytes`` bytes. No text is split."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _BYTES_PER_CHUNK
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into batches with about ``chunk_bytes`` bytes in the ``text`` column."""
    _release_memory()
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk]
    _release_memory()


def _release_memory() -> None:
    """Release unused memory, since Spark's reused Python workers would otherwise retain earlier tasks' peak allocations."""
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        # Only the current pool can be released. The system pool also holds memory freed by numpy and other libraries.
        pa.set_memory_pool(pool)
        pool.release_unused()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def code_points(text: str) -> np.ndarray:
    """Return the text's Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


class TextBuffer:
    """A contiguous byte buffer of texts, each followed by a space. Text i is ``data[starts[i]:ends[i]]``."""

    def __init__(self, texts: pa.Array) -> None:
        parts = to_utf8_bytes(texts)
        offsets = lengths_to_offsets(np.array([len(part) + 1 for part in parts]))
        self.data = np.frombuffer(b" ".join([*parts, b""]), np.uint8)
        self.starts = offsets[:-1]
        self.ends = offsets[1:] - 1


class WordSpans:
    """Byte spans of words delimited by ASCII whitespace. Text i has ``counts[i]`` words, starting at word ``first[i]``."""

    def __init__(self, texts: pa.Array) -> None:
        self.bytes = TextBuffer(texts)
        data = self.bytes.data
        is_whitespace = (data == _SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.bytes.starts)
        self.counts = np.diff(self.first, append=len(self.starts))

    def hashes(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word, computed in eight-byte blocks."""
        starts = self.starts[selection]
        lengths = self.ends[selection] - self.starts[selection]
        padded = np.append(self.bytes.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.bytes.data), "<u8", padded, strides=(1,))
        block_counts = (lengths + 7) // 8
        block_offsets = 8 * expand_ranges(0, block_counts)
        remaining = (np.repeat(lengths, block_counts) - block_offsets).astype(np.uint64)
        blocks = uint64_view[np.repeat(starts, block_counts) + block_offsets] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        return np.add.reduceat(
            mix64(mix64(blocks) + remaining), lengths_to_offsets(block_counts)[:-1]
        )


class TextNormalizer:
    """Normalizes texts character by character and collapses consecutive spaces.

    ``normalize_char`` returns a character's replacement, or "" to drop it. Its result is cached per character.
    """

    _UNKNOWN, _DROPPED = -2, -1

    def __init__(self, normalize_char: Callable[[str], str]) -> None:
        self._rule = normalize_char
        self._table = np.full(sys.maxunicode + 1, self._UNKNOWN, np.int32)

    def codes(self, text: str | None) -> np.ndarray:
        """Return the code points of the normalized text, without leading or trailing spaces."""
        original = code_points(f"{text or ''} ")
        normalized = self._table.take(original)
        if normalized.min() < 0:
            for code in np.unique(original[normalized == self._UNKNOWN]).tolist():
                self._table[code] = (
                    ord(replacement)
                    if (replacement := self._rule(chr(code)))
                    else self._DROPPED
                )
            normalized = self._table.take(original)
            normalized = normalized[normalized != self._DROPPED]
        keep_mask = normalized != _SPACE
        keep_mask[1:] |= keep_mask[:-1]
        return normalized[keep_mask][:-1]

    def text(self, text: str | None) -> str:
        """Return the normalized text."""
        return self.codes(text).astype("<i4", copy=False).tobytes().decode("utf-32-le")
