"""Corpus pipeline from raw documents to token files: ``python corpus_pipeline.py SOURCE OUTPUT``.

Each stage takes a session, the previous stage's output and the source table directory. Stage results are
checkpointed to Parquet, so losing an executor never causes a completed stage to be recomputed.

All stages except the last preserve their input columns, regardless of name. Null text is treated as empty,
long text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from metrotrek.llm.corpus import eager_shuffle_cleanup
from metrotrek.llm.decontamination import drop_contaminated
from metrotrek.llm.mixing import apply_mix
from metrotrek.llm.queries import mix_plan, read_table, token_digests, toxicity_lexicon
from metrotrek.llm.simhash import drop_near_duplicates
from metrotrek.llm.toxicity import drop_toxic
from metrotrek.session import build_session
from metrotrek.sources.storage import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a lexicon learned from the labels. Rows are scored independently, regardless of id."""
    return drop_toxic(docs, toxicity_lexicon(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Null ids are dropped and repeated ids are deduplicated."""
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain benchmark text. Rows with the same id are kept or dropped together."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights with zero to three copies per id. Null counts as a source."""
    return apply_mix(docs, mix_plan(docs))


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write rows with a non-null id, including duplicates, to token files and return their locations and checksums."""
    return token_digests(docs, output)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_quotes),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's result.

    Stage tables and token files are written to ``output``, which must not already contain them.
    Scratch space is used by default.
    """
    output_dir = resolve_output_folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = (
            stage(spark, docs, sf_dir, output_dir)
            if stage is encode_tokens
            else stage(spark, docs, sf_dir)
        )
        with eager_shuffle_cleanup(spark):
            result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument(
        "source", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="a new folder for each stage's table and the token files"
    )
    folders = parser.parse_args()
    print(
        f"{run(build_session(), folders.source, folders.output).count()} documents encoded"
    )
