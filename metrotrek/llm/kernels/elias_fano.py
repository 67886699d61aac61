"""Elias-Fano encoding of a non-decreasing sequence, in about 2 + log2(mean gap) bits per value.

The low bits of each value are stored verbatim. For the high bits, value i sets bit ``i + (value >> low bits)``
of a bit vector, so finding the i-th set bit (*select*) recovers them. The position of every 256th set bit is
sampled, so that a select scans only a short segment of the vector.

Layout, little-endian: the count (32 bits), the number of low bits (8), the samples followed by the length of the
bit vector (32 each), the low bits, and the bit vector. The last two are padded to whole bytes.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER_FORMAT = "<IB"
_SAMPLE_INTERVAL = 256


def encode_sorted(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers."""
    values = values.astype(np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("The numbers must not decrease")
    count = len(values)
    width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    low = (values[:, None] >> np.arange(width, dtype=np.uint64) & 1).astype(bool)
    positions = (values >> width).astype(np.int64) + np.arange(count)
    high = np.zeros(positions.max(initial=-1) + 1, bool)
    high[positions] = True
    samples = np.append(positions[::_SAMPLE_INTERVAL], len(high)).astype("<u4")
    packed = [np.packbits(bits, bitorder="little").tobytes() for bits in (low, high)]
    return b"".join(
        [struct.pack(_HEADER_FORMAT, count, width), samples.tobytes(), *packed]
    )


class EliasFano:
    """A random-access reader for the bytes produced by ``encode_sorted``."""

    def __init__(self, packed: bytes) -> None:
        self._count, self._width = struct.unpack_from(_HEADER_FORMAT, packed)
        header_size = struct.calcsize(_HEADER_FORMAT)
        self._samples = np.frombuffer(
            packed, "<u4", -(-self._count // _SAMPLE_INTERVAL) + 1, header_size
        )
        bits = np.frombuffer(packed, np.uint8)[header_size + self._samples.nbytes :]
        self._low, self._high = np.split(bits, [-(-self._count * self._width // 8)])

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``start:stop`` without unpacking the rest."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"{start}:{stop} is not within {self._count} numbers")
        sample_idx, skipped = divmod(start, _SAMPLE_INTERVAL)
        start_bit = int(self._samples[sample_idx])
        end_bit = int(self._samples[-(-stop // _SAMPLE_INTERVAL)])
        positions = (
            start_bit
            + np.flatnonzero(_unpack_bits(self._high, start_bit, end_bit))[
                skipped : skipped + stop - start
            ]
        )
        high = (positions - np.arange(start, stop)).astype(np.uint64)
        low = _unpack_bits(self._low, start * self._width, stop * self._width).reshape(
            stop - start, self._width
        )
        return high << self._width | low @ (
            1 << np.arange(self._width, dtype=np.uint64)
        )


def _unpack_bits(packed: np.ndarray, start: int, end: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-end // 8)], bitorder="little")[
        start % 8 :
    ][: end - start]
