"""Benchmark decontamination: find documents with exact or approximate matches to benchmark text.

Passages are taken from every offset of a benchmark item, so partial overlaps also match. Items are grouped into
blocks of bounded size, and the corpus is scanned in place once per block. Only matches are shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from metrotrek.llm.kernels.lines import LineIndex
from metrotrek.llm.kernels.qgrams import PassageIndex
from metrotrek.llm.kernels.texts import TextNormalizer, code_points, rebatch_by_bytes
from metrotrek.operators.joins import union_all
from metrotrek.sources.storage import materialize, write_with_metrics

log = logging.getLogger(__name__)

_MATCHES_SCHEMA = "doc_id bigint, item_id bigint, edits bigint"
# Long items are indexed in sections so that a single item cannot overflow a block.
_PASSAGES_PER_SECTION = 1024


@dataclass(frozen=True)
class MatchConfig:
    """Benchmark matching thresholds, applied after lowercasing and collapsing whitespace.

    A document matches an item if it contains one of the item's passages within the allowed edit distance
    (insertions, deletions and substitutions). The distance must be at most ``edit_share`` of the passage length and
    less than the number of complete, non-overlapping q-grams in the passage.

    Passages are ``passage`` characters long and start at every offset. A shorter item is a single passage, unless it
    has fewer than ``min_length`` characters. Such items can occur by chance within a sentence, so they must exactly
    match one or more complete lines of a document, or its entire text.
    """

    passage: int = 80
    min_length: int = 30
    edit_share: float = 0.08
    q: int = 9

    def __post_init__(self) -> None:
        if (
            not 2 <= self.q <= self.min_length <= self.passage
            or not 0 <= self.edit_share <= 0.25
        ):
            raise ValueError(
                "Expected 2 <= q <= min_length <= passage and an edit_share from 0 to 0.25"
            )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    block_size: int = 20_000,
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id``, with the minimum ``edits`` across passages.

    Both inputs need a ``text`` column. The candidate filter has no false negatives, and every match is verified at
    the character level. Executors receive about ``block_size * config.passage`` benchmark characters at a time.

    Null and blank texts never match, and long texts are not truncated. Rows with the same id, including null, count
    as one document or item. Other columns are ignored. The result is empty if either input is empty.
    """
    sections, metrics = write_with_metrics(
        _split_into_sections(benchmark, config),
        characters=F.sum(length("section")),
        short=count_if("short"),
    )
    if metrics["short"]:
        log.warning(
            "%d benchmark items have under %d characters, too few for the approximate search; they must be whole lines",
            metrics["short"],
            config.min_length,
        )
    num_blocks = -(-(metrics["characters"] or 0) // (block_size * config.passage))
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    match_dfs = [docs.sparkSession.createDataFrame([], _MATCHES_SCHEMA).limit(0)]
    for block_id in range(num_blocks):
        block = sections.filter(
            pmod(xxhash64("item_id", "section"), lit(num_blocks)) == block_id
        ).toArrow()
        if len(block):
            match_dfs.append(materialize(_scan_for_matches(texts, block, config)))
    return (
        union_all(match_dfs)
        .groupBy("doc_id", "item_id")
        .agg(F.min("edits").cast("int").alias("edits"))
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the ``contaminated`` flag, matched benchmark item count and minimum edit distance per ``doc_id``."""
    match_stats = (
        find_benchmark_matches(docs, benchmark, config)
        .groupBy(col("doc_id").alias("quoting"))
        .agg(count("*").alias("n_items"), F.min("edits").alias("min_edits"))
    )
    flagged = (
        docs.select("doc_id")
        .distinct()
        .join(match_stats, expr("doc_id <=> quoting"), "left")
    )
    return flagged.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "min_edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents matched by ``find_benchmark_matches``, preserving all input columns."""
    contaminated_ids = materialize(
        find_benchmark_matches(docs, benchmark, config).select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids, docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]), "anti"
    )


def _plain(character: str) -> str:
    return " " if character.isspace() else character.lower()[0]


def _split_into_sections(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Normalize items and split them into sections that overlap so each passage is fully contained in one.

    An item too short for approximate matching becomes a single section flagged ``short``.
    """

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalizer = TextNormalizer(_plain)
        for batch in rebatch_by_bytes(batches):
            texts = pa.array(
                map(normalizer.text, batch["text"].to_pylist()), pa.string()
            )
            yield pa.record_batch([batch["item_id"], texts], ["item_id", "text"])

    section_length = _PASSAGES_PER_SECTION + config.passage - 1
    last_start = greatest(length("text") - config.passage, lit(0))
    return (
        benchmark.select(col("item_id").cast("bigint"), "text")
        .mapInArrow(normalize_batches, "item_id bigint, text string")
        .withColumn(
            "start", explode(sequence(lit(0), last_start, lit(_PASSAGES_PER_SECTION)))
        )
        .select(
            "item_id",
            substring("text", col("start") + 1, section_length).alias("section"),
        )
        .filter(length("section") > 0)
        .distinct()
        .withColumn("short", length("section") < config.min_length)
    )


def _scan_for_matches(
    docs: DataFrame, block: pa.Table, config: MatchConfig
) -> DataFrame:
    long_items = block.filter(pc.invert(block["short"]))
    short_items = block.filter(block["short"])
    long_item_ids = long_items["item_id"].combine_chunks()
    sections = long_items["section"].to_pylist()
    short_item_ids = short_items["item_id"].combine_chunks()
    phrases = short_items["section"].to_pylist()

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalizer = TextNormalizer(_plain)
        line_index = LineIndex(phrases, normalizer)
        if sections:
            passage_index = PassageIndex(
                list(map(code_points, sections)),
                config.q,
                config.edit_share,
                config.passage,
            )
        for batch in rebatch_by_bytes(batches):
            texts, matches = batch["text"].to_pylist(), []
            if sections:
                matches.append(
                    (
                        long_item_ids,
                        *passage_index.search(list(map(normalizer.codes, texts))).T,
                    )
                )
            if phrases:
                matches.append((short_item_ids, *line_index.search(texts).T))
            for item_ids, doc_indexes, item_indexes, edits in matches:
                columns = [
                    batch["doc_id"].take(doc_indexes),
                    item_ids.take(item_indexes),
                    edits,
                ]
                yield pa.record_batch(columns, ["doc_id", "item_id", "edits"])

    return docs.mapInArrow(scan_batches, _MATCHES_SCHEMA)
