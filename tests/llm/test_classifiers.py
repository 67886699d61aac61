"""Tests for the toxicity lexicon and the quality model. The insults and low-quality texts are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from metrotrek.llm.corpus import sample_training_data
from metrotrek.llm.kernels.additive_model import fit_additive_model
from metrotrek.llm.kernels.lexicon import Matcher, Deobfuscator, term_counts
from metrotrek.llm.quality import (
    FEATURES,
    drop_low_quality,
    learn_quality_model,
    quality_score,
    extract_text_features,
)
from metrotrek.llm.queries import document_quality, document_toxicity
from metrotrek.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, toxicity_score
from tests.llm.brute_force import make_prose
from tests.support import assert_rows_equal, collect_rows

INSULTS = ["grubworm", "dolt", "mudbrain", "mudbrained", "nitwit"]


@pytest.fixture
def labels(spark):
    return lambda rows: spark.createDataFrame(rows, "doc_id bigint, label int")


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = make_prose(seed, 20 + seed % 200).split()
    for _ in range(2 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_low_quality_text(seed):
    words = make_prose(seed, 40 + seed % 200).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:5] * 20)][
        seed % 3
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("You IDIOT!!! Idiot, idiot$$$", {0: 3}),
        (
            "1d10t !diotic id!ot \u0456d\u0456\u043et ｉｄｉｏｔ id\u200biot ïdi\u0308ot \U0001d422diot",
            {0: 7},
        ),
        ("idiots antidiot", {}),
        ("1oser l0$ers c1oser", {1: 2}),
        ("trash can, tr4sh c4n, trash cannot, trash", {2: 2}),
        ("shut\n  up, shut upstairs", {3: 1}),
        ("room 455 and 4ss", {4: 1}),
        ("", {}),
        (None, {}),
    ],
)
def test_matcher_counts_obfuscated_whole_words_and_skips_exceptions(text, expected):
    assert (
        Matcher(["idiot", "loser*", "trash", "shut up", "ass"], ["trash can"]).count(
            text
        )[0]
        == expected
    )


def test_only_unaccented_terms_are_accent_insensitive():
    matcher = Matcher(["dölt", "nitwit"], [])
    assert matcher.count("dolt dólt DÖLT do\u0308l7 nïtwit nitwit") == ({0: 2, 1: 2}, 6)


def test_training_term_counts_agree_with_matcher():
    texts = ["Grübs grub 9rub gr", "", None, "x nitwit"]
    counts = term_counts(list(map(Deobfuscator(), texts)), [4]).to_pylist()
    assert {row["term"] for row in counts} == set(
        "grübs grubs grub gr grüb* grub* x nitwit nitw*".split()
    )
    for row in counts:
        assert Matcher([row["term"]], []).count(texts[row["row"]]) == (
            {0: row["hits"]},
            row["words"],
        )


def test_toxicity_score_is_normalized_by_text_length(corpus):
    docs = corpus(
        [
            (1, "dolt " * 2 + make_prose(1, 98)),
            (2, "dolt " * 2 + make_prose(1, 898)),
            (3, None),
            (4, ""),
        ]
    )
    scores = docs.select(
        "doc_id", toxicity_score(col("text"), Lexicon({"dolt": 5.0}, bias=-4))
    )
    assert_rows_equal(
        scores,
        [
            (doc_id, 1 / (1 + math.exp(-logit)))
            for doc_id, logit in enumerate([1, -3, -4, -4], 1)
        ],
    )


def test_lexicon_learns_insults_without_overfitting_to_near_duplicates(corpus, labels):
    texts = {
        n: make_toxic_text(n) if n % 5 == 0 else make_prose(n, 20 + n % 200)
        for n in range(400)
    }
    texts |= {
        n: f"{make_toxic_text(1)} harmless bystander {n}" for n in range(400, 600, 5)
    }
    lexicon = learn_lexicon(
        corpus(texts.items()), labels([(n, int(n % 5 == 0)) for n in texts])
    )
    test_rows = [
        (
            n,
            (
                make_toxic_text(n)
                if n % 2
                else f"{make_prose(n, n % 90)} harmless bystander"
            ),
        )
        for n in range(1000, 1100)
    ]
    assert sorted(
        row.doc_id for row in drop_toxic(corpus(test_rows), lexicon).collect()
    ) == list(range(1000, 1100, 2))


def test_lexicon_keeps_term_with_sparse_hits_in_long_clean_texts(corpus, labels):
    texts = {
        n: f"grub {make_prose(n, 30)} grub" if n < 8 else f"{make_prose(n, 3000)} grub"
        for n in range(30)
    }
    lexicon = learn_lexicon(
        corpus(texts.items()), labels([(n, int(n < 8)) for n in texts])
    )
    assert {"grub", "grub*"} & set(lexicon.weights)


def test_quality_model_generalizes_to_unseen_documents(corpus, labels):
    def make_rows(ids):
        return [
            (n, make_low_quality_text(n) if n % 4 == 0 else make_prose(n, 5 + n % 250))
            for n in ids
        ]

    model = learn_quality_model(
        corpus(make_rows(range(400))), labels([(n, int(n % 4 > 0)) for n in range(400)])
    )
    filtered_df = drop_low_quality(corpus(make_rows(range(1000, 1100))), model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(1000, 1100) if n % 4
    ]


def test_additive_model_needs_pairwise_interaction_to_fit_xor():
    features = np.random.default_rng(1).uniform(-1, 1, (4000, 4))
    targets = (features[:, 1] * features[:, 3] > 0).astype(int)
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:3000], targets[:3000], cycles=40, pairs=pairs)
        for pairs in (0, 1)
    )
    accuracy = [
        ((model.predict(features[3000:]) > 0.5) == targets[3000:]).mean()
        for model in (main_effects_model, pairwise_model)
    ]
    assert (
        pairwise_model.terms[-1].features == (1, 3)
        and accuracy[0] < 0.6
        and accuracy[1] > 0.95
    )


def test_text_features_match_expected_values_regardless_of_adjacent_rows():
    features = extract_text_features(
        pa.array(["go go", "go go go go\nSTOP 12!", None, "", "go"])
    )
    expected = {
        "capitals": 0.2,
        "digits": 0.1,
        "exclamations": 0.05,
        "line_breaks": 0.05,
        "log_words": math.log(7),
    }
    expected |= {
        "mean_word_length": 2.5,
        "short_words": 5 / 6,
        "distinct_words": 0.5,
        "commonest_word": 4 / 6,
    }
    expected |= {"distinct_trigrams": 0.75, "commonest_trigram": 0.5}
    assert {
        name: value for name, value in zip(FEATURES, features[1]) if value
    } == pytest.approx(expected)
    assert not features[2:4].any()


def test_training_sample_is_bounded_and_ignores_invalid_labels(corpus, labels):
    docs = corpus([(n, str(n)) for n in range(6)])
    labels_df = labels(
        [
            (0, 0),
            (0, 1),
            (1, 0),
            (2, None),
            (3, 7),
            (None, 1),
            *[(n, 1) for n in range(50, 99)],
        ]
    )
    assert_rows_equal(sample_training_data(docs, labels_df, 2), [("0", 1), ("1", 0)])
    assert sample_training_data(docs, labels_df, 1).count() == 1


@pytest.mark.parametrize(
    ("learn", "score", "drop"),
    [
        (learn_lexicon, toxicity_score, drop_toxic),
        (learn_quality_model, quality_score, drop_low_quality),
    ],
)
@pytest.mark.parametrize(
    "given",
    [[], [(2, 1)], [(-1, 1), (0, 0), (4, 0), (5, 1), (6, 1), (8, None), (None, 0)]],
)
def test_edge_case_rows_are_scored_for_any_training_labels(
    odd, corpus, labels, learn, score, drop, given
):
    model = learn(odd if given else corpus([]), labels(given))
    scores = odd.select("text", score(col("text"), model)).collect()
    assert len(scores) == odd.count() and all(0 <= value <= 1 for _, value in scores)
    assert dict(scores)[None] == dict(scores)[""]
    assert (
        drop(odd, model).columns == odd.columns
        and drop(corpus([]), model).collect() == []
    )


@pytest.mark.parametrize("job", [document_quality, document_toxicity])
def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path, job):
    corpus(
        [
            (n, make_toxic_text(n) if n % 3 else make_low_quality_text(n))
            for n in range(90)
        ]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    results, flipped_ids = [], set()
    for _ in range(2):
        rows = [(n, *[int(bool(n % 3) != (n in flipped_ids))] * 2) for n in range(90)]
        labels_df = spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")
        labels_df.write.parquet(f"{tmp_path}/labels.parquet", mode="overwrite")
        results.append(collect_rows(job(spark, str(tmp_path))))
        flipped_ids = {doc_id for doc_id, held_out, *_ in results[0] if held_out}
    assert flipped_ids and results[0] == results[1]
