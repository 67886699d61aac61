"""Exact search for short phrases that span whole lines of a text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from metrotrek.llm.kernels.texts import TextNormalizer


class LineIndex:
    """An index of phrases that have already been normalized with ``normalizer``.

    The normalizer must map whitespace, and only whitespace, to spaces, and must not drop any characters.
    """

    def __init__(self, phrases: Sequence[str], normalizer: TextNormalizer) -> None:
        self._folding = normalizer
        self._longest = max(map(len, phrases), default=0)
        self._numbers: dict[str, list[int]] = {}
        for phrase_id, phrase in enumerate(phrases):
            self._numbers.setdefault(phrase, []).append(phrase_id)

    def search(self, texts: Sequence[str | None]) -> np.ndarray:
        """Return (text index, phrase index, 0 edits) rows for phrases equal to one or more consecutive normalized lines."""
        matches = [
            (row, phrase_id, 0)
            for row, text in enumerate(texts)
            for run in set(self._runs(text or ""))
            for phrase_id in self._numbers.get(self._folding.text(run), ())
        ]
        return np.array(matches, np.int64).reshape(-1, 3)

    def _runs(self, text: str) -> Iterator[str]:
        """Yield every run of whole lines that is no longer than the longest phrase once normalized."""
        runs: list[str] = []
        for line in text.splitlines():
            # Capping the split is safe: a line with more words than the longest phrase has characters cannot match.
            if collapsed := " ".join(line.split(maxsplit=self._longest)):
                runs = [
                    run
                    for run in [
                        collapsed,
                        *(f"{prefix} {collapsed}" for prefix in runs),
                    ]
                    if len(run) <= self._longest
                ]
                yield from runs
