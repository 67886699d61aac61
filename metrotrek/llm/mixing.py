"""Mix sources to target weights with capped water-filling, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from metrotrek.llm.corpus import deduplicate_by_id
from metrotrek.operators.joins import skew_safe_lookup
from metrotrek.operators.ordering import with_row_number, with_running_totals
from metrotrek.sources.storage import materialize, write_with_metrics


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"\S+")).cast("bigint")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [], [col("source").asc_nulls_last()]
    )
    pattern_index = ((col("position") - 1) % len(pattern)).cast("int")
    return sources.select(
        "source", get(lit(list(map(float, pattern))), pattern_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document so that word counts per source follow ``weights``.

    The mix targets ``budget`` times the corpus word count. Each source is capped at ``max_epochs`` epochs, and its
    shortfall is redistributed to the others by weight, so the budget goes unmet only if all are exhausted. Each
    full epoch includes the entire source. The remaining fraction is sampled in a seeded order, so results are
    deterministic and each source is within half a document of its target.

    ``weights`` has the columns ``source`` and ``weight``. Null is a valid source. Multiple weights for a source are
    summed, and sources without a positive weight are not sampled. Returns ``doc_id``, ``source``, ``size`` (word
    count; 0 for null or empty text), ``source_size``, the source's ``target``, ``copies``, ``taken`` (words sampled)
    and ``seed``. Texts are never truncated. Null and duplicate ids are handled by ``deduplicate_by_id``. Other
    columns are ignored, and empty input produces empty output.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative and max_epochs must be at least 1"
        )
    docs = deduplicate_by_id(docs.select("doc_id", "source", "text"))
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    # Wrap the key in a struct, which is never null, so documents with a null source also form a group.
    ordered_docs = doc_sizes.withColumns(
        {"queue": struct("source"), "draw": _sampling_key(lit(seed))}
    )
    ordered_docs = with_running_totals(
        ordered_docs, ["queue"], ["draw", "doc_id"], reached=col("size")
    )
    full_epochs = zeroifnull(floor(try_divide("target", "source_size")))
    needs_extra_copy = col("reached") - col("size") / 2 < col(
        "target"
    ) - full_epochs * col("source_size")
    copies = (full_epochs + needs_extra_copy.cast("int")).cast("int")
    return (
        skew_safe_lookup(
            ordered_docs,
            _compute_source_targets(doc_sizes, weights, budget, max_epochs),
            ["source"],
            "inner",
            null_safe=True,
        )
        .select(
            "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
        )
        .withColumns({"taken": col("size") * col("copies"), "seed": lit(seed)})
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document ``copies`` times, preserving all columns. ``plan`` must have been built from ``docs``.

    Extra copies go to the first documents in each source's sampling order, so the plan reduces to one row per
    source. Spark broadcasts these rows if there are few enough, which avoids shuffling the text.
    """
    cutoff = F.max(struct("copies", _sampling_key(col("seed")).alias("draw"), "doc_id"))
    quotas = materialize(
        plan.groupBy("source", "seed").agg(
            F.min("copies").alias("epochs"), cutoff.alias("last")
        )
    )
    within_cutoff = struct(
        "last.copies", _sampling_key(col("seed")).alias("draw"), "doc_id"
    ) <= col("last")
    copies = when(within_cutoff, col("last.copies")).otherwise(col("epochs"))
    rows = deduplicate_by_id(docs).select("doc_id", "source", struct("*").alias("row"))
    rows_with_quotas = skew_safe_lookup(
        rows, quotas, ["source"], "inner", null_safe=True
    )
    return rows_with_quotas.select("row", explode(array_repeat(lit(0), copies))).select(
        "row.*"
    )


def _sampling_key(seed: Column) -> Column:
    return xxhash64(seed, "doc_id")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` word counts by water-filling.

    The level is the number of words per unit of weight. Each iteration clamps the sources that reach their cap and
    redistributes the remaining budget among the others, raising the level until no more sources are capped.
    """
    source_weights = (
        weights.filter("weight > 0 AND NOT isnan(weight)")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, metrics = write_with_metrics(
        skew_safe_lookup(source_sizes, source_weights, ["source"], null_safe=True),
        words=zeroifnull(F.sum("source_size")),
    )
    cap = col("source_size") * max_epochs
    weight = zeroifnull("weight").cast("double")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget * metrics["words"] - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "source", "source_size", least(cap, weight * level).alias("target")
            )
        level = next_level
