"""Approximate search for every window of a block of passages: a q-gram filter on diagonal bands, then alignment.

By the q-gram lemma, a match of m characters with at most k edits preserves m + 1 - q (k + 1) of their q-grams.
Its alignment stays on k + 1 adjacent diagonals, so it lies entirely within one of the bands of 2 (k + 1)
diagonals that overlap by half (Rasmussen, Stoye and Myers, 2006). The window slides along each band, and offsets
with fewer shared q-grams are pruned. Hash collisions can only increase a count, and the alignment verifies
candidates against the actual characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from metrotrek.llm.kernels.arrays import (
    merge_ranges,
    lengths_to_offsets,
    rolling_reduce,
    expand_ranges,
)

# Sentinel code point that delimits each text and never matches.
_SEPARATOR = np.array([-1], np.int32)
_CHARACTERS_AT_A_TIME = 1 << 16
_HITS_AT_A_TIME = 1 << 20
_BANDS_AT_A_TIME = 1 << 13
# The 32-bit golden ratio, which spreads a q-gram's hash into its upper bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class PassageIndex:
    """A q-gram index over passages, which are arrays of at least ``q`` code points each.

    A passage is matched by its sliding windows of ``window`` characters, one at every offset. If it is shorter, or no
    ``window`` is given, the whole passage is matched.
    """

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        q: int,
        max_edit_ratio: float,
        window: int | None = None,
    ) -> None:
        self._q = q
        self._lengths = np.array(list(map(len, passages)))
        self._windows = (
            self._lengths if window is None else np.minimum(self._lengths, window)
        )
        self._budgets = np.minimum(
            (self._windows * max_edit_ratio).astype(np.int64), self._windows // q - 1
        )
        self._needed = self._windows + 1 - q * (self._budgets + 1)
        self._half_band = int(self._budgets.max()) + 1
        self._characters, self._starts = (
            np.concatenate(passages),
            lengths_to_offsets(self._lengths)[:-1],
        )
        qgram_counts = self._lengths - q + 1
        self._slot_bits = min(int(qgram_counts.sum()).bit_length() + 5, 24)
        slots = self._slots(self._characters)[expand_ranges(self._starts, qgram_counts)]
        order = np.argsort(slots)
        self._owners = np.repeat(np.arange(len(passages)), qgram_counts)[order]
        self._places = expand_ranges(0, qgram_counts)[order]
        self._entries = slots[order]
        self._occupied = np.zeros(1 << self._slot_bits, bool)
        self._occupied[slots] = True

    def search(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return (text index, passage index, edits) rows for passages with a window that matches within its edit budget.

        A (text, passage) pair may have several rows, one of which has the minimum edit distance.
        """
        joined = np.concatenate(
            [_SEPARATOR, *[part for text in texts for part in (text, _SEPARATOR)]]
        )
        boundaries = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        matches = [
            self._closest(joined, boundaries, bands)
            for bands in _rebatch_bands(self._filter(joined, boundaries))
        ]
        return np.concatenate([np.zeros((0, 3), np.int64), *matches])

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = rolling_reduce(
            codes.view(np.uint32),
            self._q,
            lambda left, right: (left ^ left >> 15) * _HASH_MULTIPLIER + right,
        )
        return hashes * _HASH_MULTIPLIER >> 32 - self._slot_bits

    def _filter(self, text: np.ndarray, boundaries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the text, passage, lowest diagonal and offset range of each run of windows with enough shared q-grams.

        The text is scanned in chunks that overlap by the longest possible match; a chunk with too many hits is halved.
        """
        overlap = int(self._windows.max()) + self._half_band
        shift = int(self._lengths.max()) + self._half_band
        chunks = [
            (chunk_start, _CHARACTERS_AT_A_TIME)
            for chunk_start in range(0, len(text), _CHARACTERS_AT_A_TIME)
        ]
        while chunks:
            chunk_start, size = chunks.pop()
            slots = self._slots(text[chunk_start : chunk_start + size + overlap])
            positions = np.flatnonzero(self._occupied.take(slots))
            positions = positions[np.argsort(slots[positions])]
            start, stop = (
                np.searchsorted(self._entries, slots[positions], side)
                for side in ("left", "right")
            )
            if (stop - start).sum() > _HITS_AT_A_TIME and size > overlap:
                chunks += [
                    (chunk_start, size // 2),
                    (chunk_start + size // 2, size // 2),
                ]
                continue
            entries, positions = expand_ranges(start, stop - start), np.repeat(
                positions, stop - start
            )
            band_keys = (
                self._owners[entries] << 32
                | (positions - self._places[entries] + shift) // self._half_band
            )
            band_keys = np.concatenate([band_keys, band_keys - 1])
            bands, counts = np.unique(band_keys, return_counts=True)
            bands = bands[counts >= self._needed[bands >> 32]]
            if len(bands) == 0:
                continue
            band_ids = np.searchsorted(bands, band_keys)
            selected = np.flatnonzero(bands.take(band_ids, mode="clip") == band_keys)
            hits = selected % len(entries)
            # A band may span several texts, so count its hits separately for each.
            rows = (
                np.searchsorted(boundaries, chunk_start + positions[hits], "right") - 1
            )
            band_row_keys, band_ids = np.unique(
                band_ids[selected] << 32 | rows, return_inverse=True
            )
            passage_ids, half_band_idx = np.divmod(bands[band_row_keys >> 32], 1 << 32)
            bands = np.stack(
                [
                    band_row_keys & 0xFFFFFFFF,
                    passage_ids,
                    chunk_start + half_band_idx * self._half_band - shift,
                ]
            )
            band_ids, start, stop = self._slide(
                passage_ids, band_ids, self._places[entries[hits]]
            )
            yield np.vstack([bands[:, band_ids], start, stop])

    def _slide(
        self, passage_ids: np.ndarray, band_ids: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the band and offset range of the windows that contain enough hits.

        ``passage_ids`` has each band's passage; ``band_ids`` and ``positions`` have each hit's band and passage offset.
        """
        hits = np.sort(band_ids << 32 | positions)
        band_ids, positions = np.divmod(hits, 1 << 32)
        passage_ids = passage_ids[band_ids]
        last = np.arange(len(hits)) + self._needed[passage_ids] - 1
        slack = (
            self._windows[passage_ids] - self._q - (hits.take(last, mode="clip") - hits)
        )
        is_candidate = (last < len(hits)) & (slack >= 0)
        start = np.maximum(positions - slack, 0)
        stop = (
            np.minimum(
                positions, self._lengths[passage_ids] - self._windows[passage_ids]
            )
            + 1
        )
        return merge_ranges(
            band_ids[is_candidate], start[is_candidate], stop[is_candidate]
        )

    def _closest(
        self, text: np.ndarray, boundaries: np.ndarray, bands: np.ndarray
    ) -> np.ndarray:
        """Return (text index, passage index, minimum edits) rows over these window ranges, if within the edit budget.

        Shifting a window by one character changes its edit distance by at most one. So the middle window of each range
        is aligned, and the windows on either side that are too close to it to improve on the current best are pruned.
        """
        rows, passage_ids, diagonals, start, stop = bands
        pairs, pair_ids = np.unique(rows << 32 | passage_ids, return_inverse=True)
        budgets = self._budgets[pairs & 0xFFFFFFFF]
        min_edits = budgets + 1
        pending = np.stack([np.arange(len(rows)), start, stop])
        while pending.size:
            (batch, start, stop), pending = (
                pending[:, -_BANDS_AT_A_TIME:],
                pending[:, :-_BANDS_AT_A_TIME],
            )
            middle = (start + stop) // 2
            edits = self._align(
                text,
                boundaries[rows[batch]],
                boundaries[rows[batch] + 1],
                passage_ids[batch],
                diagonals[batch],
                middle,
            )
            np.minimum.at(min_edits, pair_ids[batch], edits)
            prune_radius = edits - min_edits[pair_ids[batch]]
            pending = np.hstack(
                [
                    pending,
                    [batch, start, middle - prune_radius],
                    [batch, middle + prune_radius + 1, stop],
                ]
            )
            pending = pending[
                :, (pending[1] < pending[2]) & (min_edits[pair_ids[pending[0]]] > 0)
            ]
        return np.stack([*np.divmod(pairs, 1 << 32), min_edits], 1)[
            min_edits <= budgets
        ]

    def _align(
        self,
        text: np.ndarray,
        left_bounds: np.ndarray,
        right_bounds: np.ndarray,
        passage_ids: np.ndarray,
        diagonals: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Compute each window's banded edit distance between the separators at ``left_bounds`` and ``right_bounds``."""
        band_offsets = np.arange(2 * self._half_band, dtype=np.int32)[:, None]
        lengths = self._windows[passage_ids]
        positions = offsets + np.arange(lengths.max() + len(band_offsets))[:, None]
        window_chars = self._characters.take(
            self._starts[passage_ids] + positions[: -len(band_offsets)], mode="clip"
        )
        text_chars = text.take(
            np.clip(diagonals + positions, left_bounds, right_bounds)
        )
        costs = np.zeros((len(band_offsets), len(passage_ids)), np.int32)
        for i, characters in enumerate(window_chars):
            next_costs = costs + (text_chars[i : i + len(band_offsets)] != characters)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.where(
                i < lengths,
                np.minimum.accumulate(next_costs - band_offsets) + band_offsets,
                costs,
            )
        return costs.min(axis=0)


def _rebatch_bands(bands: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Regroup bands into batches large enough to align efficiently and small enough to fit in memory."""
    buffer = np.zeros((5, 0), np.int64)
    for chunk in bands:
        buffer = np.concatenate([buffer, chunk], axis=1)
        while buffer.shape[1] > _BANDS_AT_A_TIME:
            batch, buffer = np.split(buffer, [_BANDS_AT_A_TIME], axis=1)
            yield batch
    if buffer.size:
        yield buffer
