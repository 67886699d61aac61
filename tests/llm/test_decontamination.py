"""Tests that the q-gram filter has no false negatives and that alignment removes its false positives."""

import random

import pytest

from metrotrek.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from metrotrek.llm.kernels import qgrams
from metrotrek.llm.kernels.texts import code_points
from tests.llm.brute_force import min_substring_edit_distance, make_prose
from tests.support import assert_rows_equal


@pytest.fixture
def items(spark, with_clashes):
    def make_benchmark(rows):
        df = with_clashes(spark.createDataFrame(rows, "key bigint, text string"))
        return df.drop("item_id").withColumnRenamed("key", "item_id")

    return make_benchmark


def add_typos(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    ("seed", "q", "letters"), [(1, 3, "ab"), (2, 4, "abcé"), (3, 5, "abcdefgh")]
)
def test_search_matches_brute_force_within_max_edit_distance(
    monkeypatch, seed, q, letters
):
    for name, value in {
        "_CHARACTERS_AT_A_TIME": 256,
        "_HITS_AT_A_TIME": 300,
        "_BANDS_AT_A_TIME": 500,
    }.items():
        monkeypatch.setattr(qgrams, name, value)
    rng = random.Random(seed)

    def make_random_string(min_length, max_length):
        return "".join(rng.choices(letters, k=rng.randint(min_length, max_length)))

    passages = [make_random_string(q + 6, 40) for _ in range(8)]
    texts = [
        make_random_string(0, 9)
        + add_typos(rng.choice(passages), n % 8, rng)
        + make_random_string(0, 9)
        for n in range(90)
    ]
    texts += ["", passages[0][:5], passages[0][5:]]
    expected = {
        (text_idx, passage_idx): edits
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := min_substring_edit_distance(passage, text))
        <= min(int(0.15 * len(passage)), len(passage) // q - 1)
    }
    matches = qgrams.PassageIndex(list(map(code_points, passages)), q, 0.15).search(
        list(map(code_points, texts))
    )
    assert {
        (text_idx, passage_idx): edits
        for text_idx, passage_idx, edits in sorted(matches.tolist(), reverse=True)
    } == expected


@pytest.mark.parametrize("block_size", [4, 1000])
def test_finds_exact_partial_reformatted_and_fuzzy_matches(corpus, items, block_size):
    long_item = make_prose(11, 50)
    short_item = make_prose(12, 30)[:60] + "!"
    docs = [
        (1, f"{make_prose(1, 20)} {long_item} {short_item}"),
        (2, f"{make_prose(2, 20)} {long_item[77:200]} {make_prose(3, 20)}"),
        (3, short_item.upper().replace(" ", "\u00a0\n")),
        (4, short_item[:10] + "##" + short_item[10:40] + "#" + short_item[40:]),
        (5, "#".join(short_item[start : start + 10] for start in range(0, 61, 10))),
        (6, long_item[:60]),
        (7, "the answer is yes"),
    ]
    benchmark = items(
        [
            (10, long_item),
            (20, short_item),
            (20, short_item),
            (30, "the answer is yes"),
            (40, None),
            (50, ""),
        ]
    )
    matches = find_benchmark_matches(corpus(docs), benchmark, block_size=block_size)
    assert_rows_equal(
        matches,
        [(1, 10, 0), (1, 20, 0), (2, 10, 0), (3, 20, 0), (4, 20, 3), (7, 30, 0)],
    )


@pytest.mark.parametrize(
    ("seed", "q", "letters"), [(1, 3, "ab"), (2, 4, "abcé"), (3, 5, "abcdefgh")]
)
def test_search_returns_min_edit_distance_across_windows(monkeypatch, seed, q, letters):
    for name, value in {
        "_CHARACTERS_AT_A_TIME": 256,
        "_HITS_AT_A_TIME": 300,
        "_BANDS_AT_A_TIME": 50,
    }.items():
        monkeypatch.setattr(qgrams, name, value)
    # Synthetic data: random strings with injected typos.
    rng, window = random.Random(seed), 20
    passages = [
        "".join(rng.choices(letters, k=length)) for length in (12, 20, 21, 45, 70)
    ]
    texts = [
        add_typos(rng.choice(passages), n % 9, rng)[rng.randrange(8) :][: 15 + n]
        for n in range(60)
    ]
    texts += ["", passages[-1][:18], passages[-1][19:50], passages[-1][51:]]
    expected = {}
    for passage_idx, passage in enumerate(passages):
        size = min(window, len(passage))
        for text_idx, text in enumerate(texts):
            edits = min(
                min_substring_edit_distance(passage[start : start + size], text)
                for start in range(len(passage) - size + 1)
            )
            if edits <= min(int(0.15 * size), size // q - 1):
                expected[text_idx, passage_idx] = edits
    index = qgrams.PassageIndex(list(map(code_points, passages)), q, 0.15, window)
    matches = index.search(list(map(code_points, texts)))
    assert {
        (text_idx, passage_idx): edits
        for text_idx, passage_idx, edits in sorted(matches.tolist(), reverse=True)
    } == expected


@pytest.mark.parametrize("edits", [0, 6, 7])
def test_excerpt_matching_is_independent_of_offset_in_item(corpus, items, edits):
    # The item, which spans two sections, and the corruption of its excerpts are synthetic.
    item = make_prose(21, 300).replace(" ", "-")[:1200]
    edit_positions = range(10, 10 * edits + 1, 10)
    docs = []
    for start in range(len(item) - 79):
        excerpt = "".join(
            "#" if pos in edit_positions else item[start + pos] for pos in range(80)
        )
        docs.append((start, f"{make_prose(1, 10)} {excerpt} {make_prose(2, 10)}"))
    expected = [(start, 1, edits) for start, _ in docs if edits <= 6]
    assert_rows_equal(
        find_benchmark_matches(corpus(docs), items([(1, item)])), expected
    )


@pytest.mark.parametrize("block_size", [1, 1000])
def test_short_items_match_only_whole_lines_or_texts(corpus, items, caplog, block_size):
    # The questions and answers are synthetic.
    short_item = "which river is the longest on"
    min_length_item = "which lake is the deepest one?"
    benchmark = [
        (1, "The answer is yes"),
        (2, "the answer is YES"),
        (3, "É"),
        (4, "2 + 2?\n4"),
        (5, short_item),
    ]
    benchmark += [(6, min_length_item), (7, " \n"), (8, None)]
    docs = [
        (1, " THE  answer\nis\u00a0yes\n"),
        (2, f"{make_prose(1, 40)}\r\n\té \r\n{make_prose(2, 20)}"),
        (3, f"{make_prose(3, 20)}\n2 + 2?\n\n4\n{short_item}"),
        (4, f"So {short_item} and {min_length_item} Guess."),
        (5, "so the answer is yes\nthe answer is yes!\nthe answer is yet\n2 + 2?\n42"),
        (6, " \n"),
        (7, None),
    ]
    matches = find_benchmark_matches(
        corpus(docs), items(benchmark), block_size=block_size
    )
    assert_rows_equal(
        matches, [(1, 1, 0), (1, 2, 0), (2, 3, 0), (3, 4, 0), (3, 5, 0), (4, 6, 0)]
    )
    assert "5 benchmark items have under 30 characters" in caplog.text


def test_drops_contaminated_documents_when_all_items_are_short(corpus, items):
    clean_df = drop_contaminated(
        corpus([(1, "Yes"), (2, "Yes or no")]), items([(None, "yes")])
    )
    assert_rows_equal(clean_df.select("doc_id"), [(2,)])


def test_edge_case_rows_are_flagged_and_dropped_by_doc_id(odd, odd_texts, items):
    benchmark = items([(1, make_prose(1, 70)[:99]), (None, odd_texts[4][-2000:-1900])])
    contaminated_ids = {-(2**63), 3, 4, None}
    flags = flag_contaminated(odd, benchmark).select(
        "doc_id", "contaminated", "n_items"
    )
    assert_rows_equal(
        flags,
        [
            (doc_id, doc_id in contaminated_ids, int(doc_id in contaminated_ids))
            for doc_id in [*odd_texts, None]
        ],
    )
    assert_rows_equal(
        drop_contaminated(odd, benchmark),
        [row for row in odd.collect() if row.doc_id not in contaminated_ids],
    )


def test_empty_corpus_or_benchmark_has_no_contamination(corpus, items):
    assert drop_contaminated(corpus([(1, make_prose(1, 30))]), items([])).count() == 1
    assert (
        flag_contaminated(corpus([]), items([(1, make_prose(1, 30))])).collect() == []
    )


def test_match_config_rejects_min_length_below_q():
    with pytest.raises(ValueError, match="min_length"):
        MatchConfig(min_length=5, q=9)
