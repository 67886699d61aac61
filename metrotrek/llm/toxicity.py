"""Toxicity scoring with a weighted lexicon, either hand-written or trained on labelled documents."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, desc, expr, xxhash64

from metrotrek.llm.corpus import sample_training_data
from metrotrek.llm.kernels.arrays import logistic
from metrotrek.llm.kernels.lexicon import Matcher, Deobfuscator, term_counts
from metrotrek.llm.kernels.texts import rebatch_by_bytes, text_chunk_slices
from metrotrek.sources.storage import write_with_metrics

# Common benign phrases that contain an otherwise insulting word.
ALLOWLIST_PHRASES = (
    "circus clown",
    "clown fish",
    "garbage collect*",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)
# Smoothing added to every word count, so a single hit cannot dominate the score of a very short text.
_PRIOR_WORDS = 100
_STEM_LENGTHS = range(4, 9)
# Counting every word and stem uses about 100 times as much memory as the text itself.
_BYTES_PER_COUNT_BATCH = 1 << 17
# Minimum z-score: a term's weighted rates in toxic documents must exceed those in clean ones by this many standard errors.
_MIN_LEAD = 1.5
_RIDGE, _FITTING_STEPS = 0.01, 1000


@dataclass(frozen=True)
class Lexicon:
    """Linear toxicity model: the log-odds are ``bias`` plus the sum of each term's weight times its hits per 100 words.

    A term is a word, a phrase, or a stem ending in ``*``. Hits inside any of the ``exceptions`` are ignored.
    Matching normalizes case, homoglyphs and leetspeak (digits or symbols used as letters). It is accent-sensitive
    only for terms that contain accents.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = ALLOWLIST_PHRASES


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Return the toxicity probability (0 to 1) of the full text. Null and empty texts are scored on the bias alone."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(list(lexicon.weights), lexicon.exceptions)
        weights = list(lexicon.weights.values())
        for texts in batches:
            weighted_sums = [
                sum(
                    weights[term] * rate
                    for term, rate in _compute_term_rates(matcher, content).items()
                )
                for chunk_slice in text_chunk_slices(texts)
                for content in texts[chunk_slice].to_pylist()
            ]
            yield pa.array(logistic(lexicon.bias + np.array(weighted_sums, float)))

    return score(text)


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Keep rows whose ``text`` scores below the threshold. Rows are scored independently and all columns are preserved."""
    return docs.filter(toxicity_score(col("text"), lexicon) < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    exceptions: Sequence[str] = ALLOWLIST_PHRASES,
    sample_size: int = 30_000,
    max_terms: int = 5_000,
    max_hits: int = 2_000_000,
) -> Lexicon:
    """Learn terms and weights from up to ``sample_size`` documents whose ``label`` is 1 (toxic) or 0 (clean).

    Spark compares the rate of every word and stem in toxic and clean documents, and selects those most strongly
    associated with toxicity: at most ``max_terms`` terms covering at most ``max_hits`` term-document pairs. Only
    these are collected to the driver. Non-negative logistic regression then fits the weights, so a word that merely
    co-occurs with toxic terms gets little weight. Toxic examples are rare and match the selected terms better than
    unseen texts will, so both steps upweight them by the square root of the clean-to-toxic ratio.

    Duplicate texts count once, null text is treated as empty, and irregular ids and labels are handled by
    ``sample_training_data``. Other columns are ignored. With no toxic examples, the lexicon is empty and flags nothing.
    """
    sample, metrics = write_with_metrics(
        sample_training_data(docs, labels, sample_size).distinct(),
        toxic_share=avg("label"),
    )
    toxic_class_weight = math.sqrt(max(1 / (metrics["toxic_share"] or 1) - 1, 1))
    terms = _select_candidate_terms(sample, toxic_class_weight, max_terms, max_hits)
    examples = _build_training_examples(sample, terms, exceptions)
    weights, bias = _fit_logistic_regression(
        examples["rates"].combine_chunks(),
        examples["label"].to_numpy(),
        len(terms),
        toxic_class_weight,
    )
    return Lexicon(
        {term: float(weight) for term, weight in zip(terms, weights) if weight > 0},
        bias,
        exceptions,
    )


def _term_rate(
    hits: np.ndarray | int, word_count: np.ndarray | int
) -> np.ndarray | float:
    return 100 * hits / (word_count + _PRIOR_WORDS)


def _compute_term_rates(matcher: Matcher, text: str | None) -> dict[int, float]:
    hit_counts, word_count = matcher.count(text)
    return {term: _term_rate(hits, word_count) for term, hits in hit_counts.items()}


def _select_candidate_terms(
    sample: DataFrame, toxic_class_weight: float, max_terms: int, max_hits: int
) -> list[str]:
    """Return the words and stems most associated with toxic documents, by descending z-score.

    Each document contributes a term's rate to that term's score, positively if toxic and negatively if clean, so an
    isolated hit in a long text has little effect. Rates are capped at 1, so repetition in a single text cannot get
    a term selected.
    """

    def aggregate_term_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        deobfuscate = Deobfuscator()
        for batch in rebatch_by_bytes(batches, _BYTES_PER_COUNT_BATCH):
            counts = term_counts(
                list(map(deobfuscate, batch["text"].to_pylist())), _STEM_LENGTHS
            )
            rows, hits, word_counts = (
                counts[name].to_numpy() for name in ("row", "hits", "words")
            )
            weighted_rates = (
                np.minimum(_term_rate(hits, word_counts), 1)
                * np.where(batch["label"].to_numpy(), toxic_class_weight, -1)[rows]
            )
            contributions = pa.table(
                {
                    "term": counts["term"],
                    "vote": weighted_rates,
                    "square": weighted_rates**2,
                }
            )
            aggregations = [("vote", "count"), ("vote", "sum"), ("square", "sum")]
            totals = contributions.group_by("term", use_threads=False).aggregate(
                aggregations
            )
            yield from totals.rename_columns(
                ["term", "seen", "votes", "squares"]
            ).to_batches()

    top_terms = (
        sample.mapInArrow(
            aggregate_term_stats,
            "term string, seen bigint, votes double, squares double",
        )
        .groupBy("term")
        .agg(
            F.sum("seen").alias("seen"),
            expr("round(sum(votes) / sqrt(sum(squares)), 9)").alias("lead"),
        )
        .filter(col("lead") > _MIN_LEAD)
        .orderBy(desc("lead"), "term")
        .limit(max_terms)
        .toArrow()
    )
    return (
        top_terms["term"]
        .filter(np.cumsum(top_terms["seen"].to_numpy()) <= max_hits)
        .to_pylist()
    )


def _build_training_examples(
    sample: DataFrame, terms: Sequence[str], exceptions: Sequence[str]
) -> pa.Table:
    """Collect each document's ``label`` and term ``rates`` in a deterministic order, independent of partitioning."""

    @arrow_udf("map<int, double>")
    def compute_rates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(terms, exceptions)
        for texts in batches:
            yield pa.array(
                [_compute_term_rates(matcher, text.as_py()) for text in texts],
                pa.map_(pa.int32(), pa.float64()),
            )

    examples = sample.select(
        xxhash64("text").alias("key"), "label", compute_rates("text").alias("rates")
    ).toArrow()
    return examples.sort_by([("key", "ascending"), ("label", "ascending")])


def _fit_logistic_regression(
    rates: pa.MapArray, labels: np.ndarray, num_terms: int, toxic_class_weight: float
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression with non-negative weights using accelerated projected gradient descent."""
    if not num_terms:
        return np.zeros(0), math.log(
            (labels.sum() + 1) / (len(labels) - labels.sum() + 2)
        )
    num_samples = len(labels)
    # Model the bias as the weight of an extra feature that is 1 for every document.
    rows = np.append(
        np.repeat(np.arange(num_samples), np.diff(rates.offsets.to_numpy())),
        np.arange(num_samples),
    )
    term_indices = np.append(rates.keys.to_numpy(), np.full(num_samples, num_terms))
    values = np.append(rates.items.to_numpy(), np.ones(num_samples))
    sample_weights = np.where(labels == 1, toxic_class_weight, 1)
    curvature = (
        np.bincount(
            term_indices, values * (sample_weights * np.bincount(rows, values))[rows]
        )
        / 4
        + _RIDGE
    )
    lower_bounds = np.append(np.zeros(num_terms), -np.inf)
    weights = lookahead = np.zeros(num_terms + 1)
    for step in range(_FITTING_STEPS):
        errors = sample_weights * (
            logistic(np.bincount(rows, values * lookahead[term_indices])) - labels
        )
        gradient = np.bincount(term_indices, values * errors[rows]) + _RIDGE * lookahead
        previous_weights = weights
        weights = np.maximum(lookahead - gradient / curvature, lower_bounds)
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return weights[:-1], float(weights[-1])
