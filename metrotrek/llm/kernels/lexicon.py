"""Lexicon term counting that handles obfuscation by homoglyphs, leetspeak and accents."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metrotrek.llm.kernels.texts import TextNormalizer

# Cyrillic and Greek homoglyphs of each Latin letter.
_HOMOGLYPHS = {
    "a": "АаΑα",
    "b": "ВвΒβ",
    "c": "Сс",
    "d": "ԁ",
    "e": "ЕеΕε",
    "h": "НнһΗ",
    "i": "ІіΙι",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥ",
    "z": "Ζ",
}
# Leetspeak digits and symbols for each letter. A 1 may be an i or an l, so both letters normalize to i.
_LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1!l",
    "o": "0",
    "s": "5$",
    "t": "7",
}
_CHAR_TO_LETTER = {
    char: letter
    for table in (_HOMOGLYPHS, _LEET_SUBSTITUTIONS)
    for letter, chars in table.items()
    for char in chars
}
# Not treated as leetspeak: standalone numbers, symbols that end a word, and exclamation marks that begin one.
_NON_LETTER_PATTERN = re.compile(
    r"[0-9!@$](?:(?<=\b[0-9])[0-9]*\b|(?<=[!@$])(?<![!@$].)[!@$]*(?![\w!@$])|(?<=!)(?<!\w!)!*)"
)

STEM_WILDCARD = "*"


def _normalize_char(character: str) -> str:
    """Map a character to its lower-case base letter.

    Combining marks and invisible characters are dropped; any remaining non-alphanumeric character becomes a space.
    """
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return ""
    base = unicodedata.normalize("NFKD", character)
    base = base[0] if all(map(unicodedata.combining, base[1:])) else character
    letter = _CHAR_TO_LETTER.get(base) or _CHAR_TO_LETTER.get(
        base.lower(), base.lower()[0]
    )
    return letter if letter.isalnum() else " "


def _normalize_char_keep_accents(character: str) -> str:
    """Normalize a character like ``_normalize_char``, but preserve its accents."""
    accents = filter(unicodedata.combining, unicodedata.normalize("NFD", character))
    return (letter := _normalize_char(character)) and unicodedata.normalize(
        "NFC", "".join([letter, *accents])
    )[0]


class Deobfuscator:
    """Normalizes a text to lower-case, space-separated words, replacing homoglyphs and leetspeak.

    An accent may be obfuscation or may distinguish two words, so an accented text yields two variants of equal length:
    first with accents, then without.
    """

    def __init__(self) -> None:
        self._accented = TextNormalizer(_normalize_char_keep_accents)
        self._plain = TextNormalizer(_normalize_char)

    def __call__(self, text: str | None) -> list[str]:
        normalized = self._accented.text(
            _NON_LETTER_PATTERN.sub(" ", unicodedata.normalize("NFC", text or ""))
        )
        return (
            [normalized]
            if normalized.isascii()
            else [normalized, self._plain.text(normalized)]
        )


class Matcher:
    """Matches terms and exception phrases in one pass with an Aho-Corasick automaton.

    Entries are words or phrases and match whole words; a trailing ``STEM_WILDCARD`` matches any suffix. Accented
    entries require the same accents, while unaccented entries are accent-insensitive.
    """

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str]) -> None:
        self._unmask = Deobfuscator()
        self._automaton = ahocorasick.Automaton()
        for term_id, entry in [
            *enumerate(terms),
            *[(None, phrase) for phrase in exceptions],
        ]:
            if normalized := self._unmask(entry)[0]:
                pattern = (
                    f" {normalized}"
                    if entry.endswith(STEM_WILDCARD)
                    else f" {normalized} "
                )
                self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def count(self, text: str | None) -> tuple[Counter[int], int]:
        """Return match counts by term index, excluding matches inside exception phrases, and the text's word count."""
        variants = self._unmask(text)
        matches = {
            match
            for variant in variants
            if len(self._automaton)
            for match in self._automaton.iter(f" {variant} ")
        }
        counts, exception_end = Counter(), -1
        # Exceptions sort before terms that start at the same position.
        for _, is_term, end, term_id in sorted(
            (end - size, n is not None, end, n) for end, (n, size) in matches
        ):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                counts[term_id] += 1
        return counts, variants[0].count(" ") + bool(variants[0])


def term_counts(
    texts: Sequence[Sequence[str]], stem_lengths: Iterable[int]
) -> pa.Table:
    """Count every word and stem in the deobfuscated texts.

    The result has the columns ``row``, ``term``, ``hits`` (occurrences in that row) and ``words`` (the row's word count).
    """
    words = pc.split_pattern(
        pa.array([variant for text in texts for variant in text], pa.string()), " "
    )
    exploded = pa.table(
        {"spelling": pc.list_parent_indices(words), "term": words.flatten()}
    )
    terms = [exploded.filter(pc.field("term") != "")]
    lengths = pc.utf8_length(exploded["term"])
    for length in stem_lengths:
        eligible = exploded.filter(pc.greater_equal(lengths, length))
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(eligible["term"], 0, length), STEM_WILDCARD, ""
        )
        terms.append(pa.table({"spelling": eligible["spelling"], "term": stems}))
    variant_counts = (
        pa.concat_tables(terms)
        .group_by(["spelling", "term"], use_threads=False)
        .aggregate([([], "count_all")])
    )
    rows = np.repeat(np.arange(len(texts)), list(map(len, texts)))[
        variant_counts["spelling"].to_numpy()
    ]
    counts = variant_counts.append_column("row", [rows]).group_by(
        ["row", "term"], use_threads=False
    )
    counts = counts.aggregate([("count_all", "max"), ("spelling", "min")])
    num_words = pc.list_value_length(words).take(counts["spelling_min"])
    return pa.table(
        {
            "row": counts["row"],
            "term": counts["term"],
            "hits": counts["count_all_max"],
            "words": num_words,
        }
    )
