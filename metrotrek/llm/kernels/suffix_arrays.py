"""Tiered suffix arrays that index one shard of a corpus, using the logarithmic method (Bentley and Saxe, 1980)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from metrotrek.llm.kernels.arrays import merge_ranges, lengths_to_offsets


@dataclass(frozen=True)
class SuffixArrayLevel:
    """A suffix array over the text of one or more batches, with suffixes sorted by their first ``depth`` bytes."""

    text: bytes
    suffixes: np.ndarray
    depth: int
    batches: int = 1

    @classmethod
    def build(cls, text: bytes, starts: np.ndarray, depth: int) -> SuffixArrayLevel:
        """Build a level by stably sorting the suffixes at ``starts`` on their first ``depth`` bytes."""
        return cls(
            text,
            starts[np.argsort(cls(text, starts, depth).prefixes(), kind="stable")],
            depth,
        )

    def prefixes(self) -> np.ndarray:
        """Return the first ``depth`` bytes of each suffix."""
        return np.ndarray(
            len(self.text) - self.depth + 1, f"S{self.depth}", self.text, strides=(1,)
        )[self.suffixes]

    def only(self, ranks: np.ndarray) -> SuffixArrayLevel:
        """Return a compacted level with only the suffixes at ``ranks``, dropping text their prefixes do not cover."""
        suffixes = self.suffixes[ranks]
        _, starts, ends = merge_ranges(
            np.zeros_like(suffixes), suffixes, suffixes + self.depth
        )
        text = b"".join(
            self.text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        shifts = np.repeat(
            starts - lengths_to_offsets(ends - starts)[:-1], np.diff(ends, prepend=0)
        )
        return SuffixArrayLevel(
            text, suffixes - shifts[suffixes], self.depth, self.batches
        )

    def merged_with(self, newer: SuffixArrayLevel) -> SuffixArrayLevel:
        """Merge this level and ``newer`` into a new level covering the batches of both."""
        suffixes = np.concatenate([self.suffixes, newer.suffixes + len(self.text)])
        order = _merge_order(self.prefixes(), newer.prefixes())
        return SuffixArrayLevel(
            self.text + newer.text,
            suffixes[order],
            self.depth,
            self.batches + newer.batches,
        )


class TieredSuffixIndex:
    """An index of every distinct string seen so far, in levels of 1, 2, 4, ... batches with at most one of each size.

    Each suffix is sorted once and merged a logarithmic number of times. Duplicates use no additional memory.
    """

    def __init__(self, depth: int) -> None:
        self.depth = depth
        self.levels: list[SuffixArrayLevel] = []

    def add(self, text: bytes, starts: np.ndarray) -> np.ndarray:
        """Index a batch and return a mask of the ascending ``starts`` whose ``depth`` bytes duplicate earlier ones."""
        batch = SuffixArrayLevel.build(text, starts, self.depth)
        prefixes = batch.prefixes()
        unseen_ranks = np.flatnonzero(np.append(True, prefixes[1:] != prefixes[:-1]))
        for level in self.levels:
            unseen_ranks = unseen_ranks[
                ~_merge_scan(level.prefixes(), prefixes[unseen_ranks])
            ]
        if len(unseen_ranks):
            self._push(batch.only(unseen_ranks))
        is_duplicate = np.ones(len(text), bool)
        is_duplicate[batch.suffixes[unseen_ranks]] = False
        return is_duplicate[starts]

    def _push(self, level: SuffixArrayLevel) -> None:
        while self.levels and self.levels[-1].batches == level.batches:
            level = self.levels.pop().merged_with(level)
        self.levels.append(level)


def _merge_order(older: np.ndarray, newer: np.ndarray) -> np.ndarray:
    """Return the indices that merge two sorted arrays. The stable sort detects both runs, so it takes linear time."""
    return np.argsort(np.concatenate([older, newer]), kind="stable")


def _merge_scan(older: np.ndarray, newer: np.ndarray) -> np.ndarray:
    """Return a mask of the ``newer`` values in ``older``, comparing each to the preceding older value in merge order."""
    num_older_before = np.flatnonzero(
        _merge_order(older, newer) >= len(older)
    ) - np.arange(len(newer))
    return older[num_older_before - 1] == newer
