"""Fixtures for small test corpora. All texts are synthetic."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.functions import lit

from metrotrek.llm.queries import TOKENIZER
from tests.llm.brute_force import make_prose

# Names that the operators use for output and intermediate columns.
_CONFLICTING_COLUMNS = (
    "score count start size row runs node group position copies target weight host path listed block shard _route "
    "contaminated item_id n_words fingerprint dimension label"
).split()


@pytest.fixture
def with_clashes():
    """Return a function that adds columns whose names conflict with operator columns or need quoting."""
    return lambda df: df.select(
        "*", *[lit("extra").alias(name) for name in [*_CONFLICTING_COLUMNS, "a.b c"]]
    )


@pytest.fixture
def corpus(spark, with_clashes):
    """Return a factory for multi-partition corpora with conflicting columns, from (id, text[, source]) tuples."""

    def make_corpus(rows):
        rows = [(*row, "web")[:3] for row in rows]
        return with_clashes(
            spark.createDataFrame(
                rows, "doc_id bigint, text string, source string"
            ).coalesce(3)
        )

    return make_corpus


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Return the expected texts of the `odd` corpus after deduplicating by id."""
    passage = make_prose(1, 70)
    return {
        -(2**63): f"{make_prose(2, 30)} {passage}",
        -1: None,
        0: "",
        1: " \t\r\n\x0b\x0c",
        2: "Word",
        3: f"\n{passage.replace(' ', '  ', 9)}\u00a0end\x00 \U0001f600\x1c{make_prose(3, 5)} ",
        4: make_prose(4, 60_000),
        5: "la " * 400,
        6: "la " * 400,
        7: f"{make_prose(5, 60)}\n{make_prose(5, 60)}",
        8: "zz the greater version",
        2**63 - 1: f"{make_prose(6, 9)} {make_prose(4, 60_000)[-900:]}",
    }


@pytest.fixture
def odd(corpus, odd_texts):
    """Return an edge-case corpus: null, empty, blank and very long texts, extreme and null ids, duplicate rows and ids."""
    return corpus(
        [
            *odd_texts.items(),
            (None, make_prose(1, 70)),
            (7, odd_texts[7]),
            (8, "a lesser version"),
            (8, None),
        ]
    )


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
