"""Fuzzy matching of mistyped IDs to known IDs without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    levenshtein,
    lit,
    struct,
    xxhash64,
)

from metrotrek.functions.text import fold_id, remove_char_at
from metrotrek.operators.joins import skew_safe_lookup
from metrotrek.session import limit_task_size
from metrotrek.sources.storage import materialize, write_with_metrics


def fuzzy_match_ids(ids_df: DataFrame) -> DataFrame:
    """Match each distinct ``id`` not flagged ``is_known`` to known IDs within one edit after normalization.

    Adds the minimum edit ``distance`` (0 or 1), the number of ``candidates`` at that distance and the smallest
    candidate as ``match``.
    """
    # The search generates one index key per position for known IDs and three probe keys per position for the rest.
    variant_count = expr("zeroifnull(sum((length(folded) + 2L) * if(is_known, 1, 3)))")
    ids_df, metrics = write_with_metrics(
        ids_df.withColumn("folded", fold_id("id")), variants=variant_count
    )
    known_df = (
        ids_df.filter("is_known")
        .groupBy(col("folded").alias("known"))
        .agg(count("*").alias("spellings"), F.min("id").alias("match"))
    )
    unknown_df = ids_df.filter("NOT is_known").drop("is_known")
    best_matches_df = (
        _find_single_edit_candidates(unknown_df.select("folded").distinct(), known_df)
        .withColumn("distance", levenshtein("folded", "known", 1))
        .filter("distance >= 0")
        .groupBy("folded", "distance")
        .agg(F.sum("spellings").alias("candidates"), F.min("match").alias("match"))
        .groupBy("folded")
        .agg(F.min(struct("distance", "candidates", "match")).alias("closest"))
        .select("folded", "closest.*")
    )
    with limit_task_size(ids_df.sparkSession, metrics["variants"]):
        return materialize(
            skew_safe_lookup(unknown_df, best_matches_df, ["folded"])
            .drop("folded")
            .fillna({"candidates": 0})
        )


def _find_single_edit_candidates(
    unknown_df: DataFrame, known_df: DataFrame
) -> DataFrame:
    """Pair each ``folded`` string with every ``known`` string within one edit, with rare false positives.

    Known strings are indexed unchanged (position 0) and by each single-character deletion. Strings that share a
    join key differ in only one character, which limits skew however similar the IDs are.
    """
    index_df = known_df.withColumn("place", expr("explode(sequence(0, length(known)))"))
    index_df = index_df.withColumn(
        "key", xxhash64("place", remove_char_at("known", "place"))
    ).drop("place")
    deletion_variant = remove_char_at("folded", "place")
    keys_by_edit_type = {
        "replaced": xxhash64("place", deletion_variant),
        "missing": xxhash64("place", "folded"),
        "extra": xxhash64(lit(0), deletion_variant),
    }
    probe_df = unknown_df.withColumn(
        "place", expr("explode(sequence(0, length(folded) + 1))")
    )
    probe_df = probe_df.select(
        "folded", explode(array(*keys_by_edit_type.values())).alias("key")
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode fan-out, so it would broadcast one side.
    return (
        skew_safe_lookup(probe_df, index_df.hint("merge"), ["key"], "inner")
        .drop("key")
        .distinct()
    )
