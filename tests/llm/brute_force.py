"""Brute-force reference implementations of the operators, for corpora that fit in memory."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash

Corpus = dict[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_prose(seed: int, n_words: int) -> str:
    """Generate deterministic synthetic text with a different word sequence for each seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "sa", "tö", "vi", "ze", "pa", "du", "fé"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def dedup_words(corpus: Corpus, ngram_size: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(corpus):
        words = split_words(corpus[doc_id])
        ngrams = [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        duplicate_mask = np.zeros(len(words), bool)
        for start, ngram in enumerate(ngrams):
            duplicate_mask[start : start + ngram_size] |= ngram in seen
        seen.update(ngrams)
        deduplicated[doc_id] = [
            word
            for word, is_duplicate in zip(words, duplicate_mask)
            if not is_duplicate
        ]
    return deduplicated


def dedup_bytes(
    corpus: Corpus, min_length: int
) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    """Remove duplicate byte sequences and return each document's remaining bytes and removed spans."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(corpus):
        text = (corpus[doc_id] or "").encode()
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if text[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(text[start : start + min_length])
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        deduplicated[doc_id] = (
            bytes(
                byte
                for byte, is_duplicate in zip(text, duplicate_mask)
                if not is_duplicate
            ),
            spans,
        )
    return deduplicated


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    hashes = [
        xxhash.xxh64(
            " ".join(words[start : start + shingle_size]).encode(), seed=42
        ).intdigest()
        for start in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for first, second in combinations(fingerprints, 2):
        if (
            labels[first] != labels[second]
            and (fingerprints[first] ^ fingerprints[second]).bit_count() <= max_distance
        ):
            min_label, max_label = sorted([labels[first], labels[second]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return labels


def water_fill(sizes: dict, weights: dict, budget: float, max_epochs: int) -> dict:
    targets = Counter()
    uncapped_sources = set(weights)
    excess = budget
    while uncapped_sources and excess > 1e-9:
        budget_per_weight = excess / sum(weights[source] for source in uncapped_sources)
        excess = 0
        for source in list(uncapped_sources):
            targets[source] += budget_per_weight * weights[source]
            if targets[source] >= max_epochs * sizes[source]:
                excess += targets[source] - max_epochs * sizes[source]
                targets[source] = max_epochs * sizes[source]
                uncapped_sources.remove(source)
    return targets


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``passage`` and any substring of ``text``."""
    current_row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        previous_row, current_row = current_row, [i]
        for j, text_char in enumerate(text):
            current_row.append(
                min(
                    previous_row[j] + (text_char != passage_char),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
    return min(current_row)
