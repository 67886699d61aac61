"""URL filtering with host and path rules, followed by a blocklist lookup prefiltered by a blocked Bloom filter."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from metrotrek.sources.storage import write_with_metrics

# Tracking query parameters, which do not affect which page is served.
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|$)"
# Each Bloom filter block is one cache line of eight 64-bit words. A URL sets one bit in each word.
_BLOOM_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_BLOCK_BYTES = 64
_BITS_PER_URL = 12
_MAX_HASH_TABLE_BYTES = 64 << 20


class Rule(NamedTuple):
    """An "allow" or "block" verdict for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) with A-Z lowercased; empty if missing."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or to an empty string if it is null or has no ``://``.

    Strips the scheme, user info, ``www.``, default port, trailing slash, tracking parameters and fragment, and
    sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = regexp_replace(extract_path(url), r"/(?=/|$)", "")
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    return concat(
        host,
        path,
        regexp_replace(array_join(sort_array(query_params), "&"), r"^(?=.)", "?"),
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to a blocklist lookup on its canonical URL.

    Both inputs need a ``url`` column. A Bloom filter of the blocklist (Putze, Sanders and Singler, 2007) rules out
    most pages map-side. Only candidate matches are shuffled for an exact join, which removes false positives. The
    filter is broadcast and capped at ``max_filter_bytes``; a larger blocklist just sends more pages to the join.

    Returns one row per row of ``pages``, including duplicates and null ids, with ``page_id``, ``host``, ``path``,
    ``rule`` (host and path, or null), ``verdict``, ``canonical_url`` and ``listed``. Block rules win ties in length.
    A URL that is null, empty or missing ``://`` has an empty host and path and is allowed. In the blocklist, such
    URLs and duplicates are ignored. URLs are never truncated. Other columns are ignored, empty input produces empty
    output, and an empty blocklist blocks nothing.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError('A verdict must be "allow" or "block"')
    url = col("url")
    blocked_urls = (
        blocklist.select(canonicalize_url(url).alias("canonical_url"))
        .filter("canonical_url != ''")
        .distinct()
    )
    blocked_urls, metrics = write_with_metrics(
        blocked_urls,
        urls=count("*"),
        size=zeroifnull(F.sum(octet_length("canonical_url"))),
    )
    num_blocks = max(
        1, min(metrics["urls"] * _BITS_PER_URL // 8, max_filter_bytes) // _BLOCK_BYTES
    )
    url_parts = {
        "host": extract_host(url),
        "path": extract_path(url),
        "canonical_url": canonicalize_url(url),
    }
    probed_pages = _probe_bloom_filter(
        pages.select(
            "page_id", *[part.alias(name) for name, part in url_parts.items()]
        ),
        blocked_urls,
        num_blocks,
    )
    blocklist_lookup = _hint_hash_join(
        blocked_urls.withColumn("listed", lit(True)), metrics["size"]
    )
    joined_candidates = probed_pages.filter("possible").join(
        blocklist_lookup, "canonical_url", "left"
    )
    rule = _longest_matching_rule(rules)
    is_listed = col("listed").isNotNull()
    return joined_candidates.unionByName(
        probed_pages.filter("NOT possible"), allowMissingColumns=True
    ).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], when(is_listed, "block").otherwise("allow")).alias(
            "verdict"
        ),
        "canonical_url",
        is_listed.alias("listed"),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(
        coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)\??([^#]*)", group
    )


def _probe_bloom_filter(
    pages: DataFrame, blocked_urls: DataFrame, blocks: int
) -> DataFrame:
    """Add a ``possible`` column that is false only if the canonical URL is definitely not in ``blocked_urls``."""
    block_id = pmod(xxhash64("canonical_url"), lit(blocks)).alias("block")
    bit_masks = {
        word: expr(
            f"shiftleft(1L, int(shiftright(xxhash64(1, canonical_url), {6 * index}) & 63))"
        )
        for index, word in enumerate(_BLOOM_WORD_COLUMNS)
    }
    bloom_filter = blocked_urls.groupBy(block_id).agg(
        *[bit_or(mask).alias(word) for word, mask in bit_masks.items()]
    )
    all_bits_set = least(
        *[zeroifnull(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()]
    )
    probed_pages = pages.select("*", block_id).join(
        broadcast(bloom_filter), "block", "left"
    )
    return probed_pages.select(*pages.columns, all_bits_set.alias("possible"))


def _hint_hash_join(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a shuffle hash join if the data fits the shuffle partitions.

    Hash tables cannot spill, so larger inputs are left to Spark's sort-merge join.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.hint("shuffle_hash")
        if size_bytes <= num_partitions * _MAX_HASH_TABLE_BYTES
        else df
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dot_prefixed_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dot_prefixed_host.endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict == "block"),
            reverse=True,
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
