"""Jobs that run the operators with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from metrotrek.llm.corpus import in_fold, limit_arrow_batches
from metrotrek.llm.decontamination import flag_contaminated
from metrotrek.llm.mixing import plan_mix, assign_cyclic_weights
from metrotrek.llm.neighbours import build_index, search
from metrotrek.llm.quality import learn_quality_model, quality_score
from metrotrek.llm.simhash import near_duplicate_groups
from metrotrek.llm.substrings import remove_repeated_passages
from metrotrek.llm.suffix_dedup import remove_repeated_bytes
from metrotrek.llm.tokens import read_token_files, write_token_files
from metrotrek.llm.toxicity import Lexicon, learn_lexicon, toxicity_score
from metrotrek.llm.urls import Rule, classify_urls
from metrotrek.sources.storage import resolve_output_folder

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
TOKENIZER, END_ID = "word_bpe_49k.json", 2
# (number of folds, fold held out from training) for each classifier.
_QUALITY_FOLD, _TOXICITY_FOLD = (4, 2), (5, 0)


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """One table of the source folder, with the session made ready for rows as wide as documents."""
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{source.rstrip('/')}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, source: str, blocklist: DataFrame) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES`` and a URL blocklist."""
    return classify_urls(read_table(spark, source, "pages"), blocklist, URL_RULES)


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, source, "embeddings")
    return search(build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), 20)


def mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a corpus-sized mix with source weights cycling through 1, 2 and 3, capped at three epochs per source."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, (1, 2, 3)), budget=1.0, max_epochs=3
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    plan = mix_plan(read_table(spark, source, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality using a model trained with one of four folds held out."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(*_QUALITY_FOLD)
    model = learn_quality_model(
        docs, _read_training_labels(spark, source, "quality", held_out)
    )
    return _predict_holdout(docs, held_out, quality_score(col("text"), model), 0.7)


def toxicity_lexicon(docs: DataFrame, source: str) -> Lexicon:
    """Train a toxicity lexicon on ``docs`` and the source folder's labels, with one of five folds held out."""
    return learn_lexicon(
        docs,
        _read_training_labels(
            docs.sparkSession, source, "toxic", in_fold(*_TOXICITY_FOLD)
        ),
    )


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with one of five folds held out."""
    docs = read_table(spark, source, "documents")
    score = toxicity_score(col("text"), toxicity_lexicon(docs, source))
    return _predict_holdout(docs, in_fold(*_TOXICITY_FOLD), score, 0.5)


def passage_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, source, "documents"), window=50
    )
    # The pattern skips single spaces, which make up nearly all whitespace and need no replacement.
    normalized_text = trim(regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles are within Hamming distance 3."""
    groups = near_duplicate_groups(
        read_table(spark, source, "documents"), shingle=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_digests(
    docs: DataFrame, output: str | None = None, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write token files under ``output``, then read them back to get each document's offset, token count and CRC32."""
    spark = docs.sparkSession
    token_folder = f"{resolve_output_folder(spark, output)}/tokens"
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    write_token_files(docs, token_folder, tokenizer_path, END_ID, by_word=True)
    return read_token_files(spark, token_folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Tokenize all documents into binary token files. ``tokenizer_folder`` defaults to ``$TOKENIZER_DIR``."""
    return token_digests(
        read_table(spark, source, "documents"), output, tokenizer_folder
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each document contains benchmark text."""
    return flag_contaminated(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def byte_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 100-byte substrings that appear earlier in the corpus, and hash the remaining bytes."""
    return remove_repeated_bytes(
        read_table(spark, source, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _read_training_labels(
    spark: SparkSession, source: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, source, "labels")
        .filter(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )


def _predict_holdout(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
