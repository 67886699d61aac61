"""Score text quality with an additive model whose lookup tables show each feature's contribution."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from metrotrek.llm.corpus import sample_training_data
from metrotrek.llm.kernels.additive_model import AdditiveModel, fit_additive_model
from metrotrek.llm.kernels.arrays import find_equal_runs, window_hashes
from metrotrek.llm.kernels.texts import WordSpans, text_chunk_slices

# Each class defines one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@\\^_`{|}~",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
# Feature names, in the index order used by model terms. All are language-independent.
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "mean_word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "commonest_word",
    "distinct_trigrams",
    "commonest_trigram",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text, without truncation. Null and empty texts produce all zeros."""
    feature_chunks = [
        _compute_features(WordSpans(texts[chunk])) for chunk in text_chunk_slices(texts)
    ]
    return np.concatenate([np.zeros((0, len(FEATURES))), *feature_chunks])


def learn_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 50_000,
    cycles: int = 60,
    pairs: int = 6,
) -> AdditiveModel:
    """Train the model on at most ``sample_size`` documents, where ``label`` is 1 for high quality and 0 otherwise.

    Features are extracted on the executors, so no text is collected to the driver. The per-feature tables, and then
    those of the strongest ``pairs`` pairwise interactions, are boosted for ``cycles`` rounds. Null texts are treated
    as empty, and invalid ids and labels are handled by ``sample_training_data``. Other columns are ignored. With no
    training examples, every text scores 0.5.
    """

    @arrow_udf("binary")
    def extract_packed_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in extract_text_features(texts)], pa.binary()
        )

    examples = (
        sample_training_data(docs, labels, sample_size)
        .select(extract_packed_features("text").alias("values"), "label")
        .toArrow()
    )
    examples = examples.sort_by([("values", "ascending"), ("label", "ascending")])
    features = np.frombuffer(b"".join(examples["values"].to_pylist())).reshape(
        -1, len(FEATURES)
    )
    return fit_additive_model(
        features, examples["label"].to_numpy(), cycles=cycles, pairs=pairs
    )


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Predict the probability that a text is high quality. Texts are never truncated, and null is treated as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(extract_text_features(texts)))

    return score(text)


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.7
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``threshold``. Rows are scored independently and keep all columns."""
    return docs.filter(quality_score(col("text"), model) >= threshold)


def _compute_features(words: WordSpans) -> np.ndarray:
    text, n_texts = words.bytes, len(words.counts)
    byte_counts = np.array(
        [
            np.bincount(text.data[start:end], minlength=256)
            for start, end in zip(text.starts, text.ends)
        ]
    )
    n_bytes = np.maximum(text.ends - text.starts, 1)
    n_words = np.maximum(words.counts, 1)
    text_indices = np.repeat(np.arange(n_texts), words.counts)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    in_same_text = text_indices[:-2] == text_indices[2:]
    columns = [
        *[
            byte_counts[:, list(byte_class)].sum(axis=1) / n_bytes
            for byte_class in _BYTE_CLASSES.values()
        ],
        np.log1p(words.counts),
        *[
            np.bincount(text_indices, weights, n_texts) / n_words
            for weights in (lengths, lengths <= 3, lengths > 20)
        ],
        *_diversity_ratios(text_indices, hashes, n_texts),
        *_diversity_ratios(
            text_indices[2:][in_same_text],
            window_hashes(hashes, 3)[in_same_text],
            n_texts,
        ),
    ]
    return np.stack(columns, axis=1)


def _diversity_ratios(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ratio of distinct to total items and the relative frequency of its most common item."""
    keys = np.sort(text_indices << 40 | (hashes >> 24).astype(np.int64))
    starts, ends = find_equal_runs(keys)
    max_counts = np.zeros(n_texts, np.int64)
    totals = np.maximum(np.bincount(text_indices, minlength=n_texts), 1)
    np.maximum.at(max_counts, text_indices[starts], ends - starts)
    return (
        np.bincount(text_indices[starts], minlength=n_texts) / totals,
        max_counts / totals,
    )
