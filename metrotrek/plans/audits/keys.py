"""Audits for duplicate keys, orphaned foreign keys and mistyped IDs."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from metrotrek.operators.joins import union_all
from metrotrek.operators.quality import find_duplicate_keys, deduplicate_with_counts
from metrotrek.operators.spelling import fuzzy_match_ids
from metrotrek.session import (
    bloom_filtered_joins,
    estimate_rows_from_size,
    limit_task_size,
)
from metrotrek.sources.schemas import (
    SHEET_KEYS,
    METRO_KEY,
    METRO_DETAIL_SHEETS,
    WORKBOOK_SHEETS,
    as_key_pair,
)
from metrotrek.sources.sheets import Sheets
from metrotrek.sources.storage import (
    run_concurrently,
    materialize,
    write_with_metrics,
    create_scratch_folder,
    write_table,
)


class Key(NamedTuple):
    """A key made up of one or two columns of a sheet."""

    sheet: str
    columns: list[str]


class ForeignKey(NamedTuple):
    """A referential constraint: values of ``source`` should exist in ``target``."""

    name: str
    source: Key
    target: Key


_METRO_KEY = Key("msa_roster", METRO_KEY)
_METRO_ID_KEY = Key("msa_roster", ["msa_id"])
_TRIP_KEY = Key("trip_roster", ["trip_id"])
_STATE_KEY = Key("area_state", ["state_id"])
_REGION_KEY = Key("area_region", ["region_id"])

FOREIGN_KEYS = [
    ForeignKey("region_id", Key("area_state", ["region_id"]), _REGION_KEY),
    ForeignKey("state_id", Key("msa_roster", ["state_id"]), _STATE_KEY),
    *[
        ForeignKey("metro", Key(sheet, METRO_KEY), _METRO_KEY)
        for sheet in METRO_DETAIL_SHEETS
    ],
    ForeignKey("trip_id", Key("trip_route", ["trip_id"]), _TRIP_KEY),
    ForeignKey("msa_start", Key("trip_route", ["msa_start"]), _METRO_ID_KEY),
    ForeignKey("msa_end", Key("trip_route", ["msa_end"]), _METRO_ID_KEY),
    ForeignKey("trip_id", Key("trip_visit", ["trip_id"]), _TRIP_KEY),
    ForeignKey("msa_id", Key("trip_visit", ["msa_id"]), _METRO_ID_KEY),
]
_AUDITED_KEYS = [
    _METRO_KEY,
    _METRO_ID_KEY,
    _TRIP_KEY,
    _STATE_KEY,
    _REGION_KEY,
    *[foreign.source for foreign in FOREIGN_KEYS],
]
# Hash buckets per sheet row: enough to make collisions rare while keeping the hashes cheap to shuffle.
_HASHES_PER_ROW = 1000


def key_uniqueness_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate keys that would cause join fan-out, distinguishing exact duplicates from conflicting rows.

    The first pass shuffles only a hash of each key. Full rows are then shuffled and compared exactly only where
    that hash may be duplicated.
    """
    sheets = Sheets(spark, source).check(SHEET_KEYS)
    row_estimates = {name: estimate_rows_from_size(sheets[name]) for name in SHEET_KEYS}
    hash_exprs = {
        name: pmod(xxhash64(*keys), _HASHES_PER_ROW * row_estimates[name])
        for name, keys in SHEET_KEYS.items()
    }
    with limit_task_size(spark, sum(row_estimates.values())):
        duplicate_hashes_df, metrics = _find_duplicate_hashes(sheets, hash_exprs)

    def audit_sheet(index: int, name: str) -> DataFrame:
        # Every duplicate key has a duplicate hash, so the join only serves to push a Bloom filter to the sheet's scan.
        # The merge hint prevents broadcasting the duplicate hashes, which grow with the sheet.
        sheet_hashes_df = duplicate_hashes_df.filter(col("number") == index).hint(
            "merge"
        )
        duplicates_df = find_duplicate_keys(
            sheets.with_nan(name), SHEET_KEYS[name]
        ).join(sheet_hashes_df, hash_exprs[name] == col("hash"), "semi")
        summary_exprs = [
            "row_count",
            "distinct_rows",
            "distinct_rows > 1 AS is_conflict",
        ]
        return materialize(
            duplicates_df.selectExpr(
                f"'{name}' AS sheet", *as_key_pair(SHEET_KEYS[name]), *summary_exprs
            )
        )

    with limit_task_size(
        spark, max(metrics["copies"], *row_estimates.values())
    ), bloom_filtered_joins(spark, metrics["hashes"]):
        return union_all(
            run_concurrently(
                spark,
                *[
                    partial(audit_sheet, index, name)
                    for index, name in enumerate(SHEET_KEYS)
                ],
            )
        )


def orphan_reference_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows with null or orphaned references for each foreign key between the sheets.

    Source and target keys are unioned and grouped by value, so all foreign keys are checked in one shuffle.
    """
    sheets = Sheets(spark, source).check(WORKBOOK_SHEETS)
    key_values_df = union_all(
        sheets[key.sheet].selectExpr(*as_key_pair(key.columns), f"{index} AS number")
        for index, key in enumerate(_AUDITED_KEYS)
    )
    key_counts_df = key_values_df.groupBy("key_1", "key_2").agg(
        *[
            expr(f"count_if(number = {index}) AS rows_{index}")
            for index in range(len(_AUDITED_KEYS))
        ]
    )
    findings = array(*map(_orphan_counts, FOREIGN_KEYS))
    return key_counts_df.agg(findings.alias("findings")).select(inline("findings"))


def metro_key_repair(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a roster ID for each metro ID missing from the roster, so unmatched rows can be recovered."""
    return match_unknown_ids_to_roster(Sheets(spark, source))


def match_unknown_ids_to_roster(sheets: Sheets) -> DataFrame:
    """Return each ``typed_id`` not in the roster, with the closest ``roster_id`` and the number of ``candidates``."""
    referencing_sheets = [*METRO_DETAIL_SHEETS, "trip_visit"]
    sheets.check(["msa_roster", *referencing_sheets])
    roster_df = sheets["msa_roster"].selectExpr("msa_id", "true AS listed")
    combined_df = union_all(
        [
            roster_df,
            *[
                sheets[name].selectExpr("msa_id", "false AS listed")
                for name in referencing_sheets
            ],
        ]
    )
    ids_df = (
        combined_df.filter("msa_id IS NOT NULL")
        .groupBy(col("msa_id").alias("id"))
        .agg(bool_or("listed").alias("is_known"), count("*").alias("row_count"))
    )
    with limit_task_size(sheets.spark, estimate_rows_from_size(combined_df)):
        matches_df = fuzzy_match_ids(ids_df)
    return matches_df.selectExpr(
        "id AS typed_id", "row_count", "match AS roster_id", "distance", "candidates"
    )


def _find_duplicate_hashes(
    sheets: Sheets, hash_exprs: dict[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Write the duplicate hashes per sheet ``number`` and return them with ``hashes`` and ``copies`` counts."""
    hashes_df = union_all(
        sheets[name].select(lit(index).alias("number"), hash_exprs[name].alias("hash"))
        for index, name in enumerate(SHEET_KEYS)
    )
    writer = partial(
        write_table,
        path=create_scratch_folder(sheets.spark, "step"),
        partition_by=["number"],
    )
    # Rebalance to avoid small files, since each file produces a full-size Bloom filter that has to be merged.
    duplicates_df = (
        deduplicate_with_counts(hashes_df)
        .filter("copies > 1")
        .hint("rebalance", "number")
    )
    return write_with_metrics(
        duplicates_df, writer, hashes=count("*"), copies=zeroifnull(F.sum("copies"))
    )


def _orphan_counts(foreign: ForeignKey) -> Column:
    """Build a struct of audit metrics for one foreign key by aggregating the row counts per key value."""
    source_count_col, target_count_col = (
        f"rows_{_AUDITED_KEYS.index(key)}" for key in (foreign.source, foreign.target)
    )
    has_null_key = " OR ".join(
        f"key_{index + 1} IS NULL" for index in range(len(foreign.source.columns))
    )
    orphan_count = (
        f"if({has_null_key} OR {target_count_col} > 0, 0, {source_count_col})"
    )
    fields = [
        f"'{foreign.source.sheet}' AS sheet",
        f"'{foreign.name}' AS reference",
        f"zeroifnull(sum({source_count_col})) AS row_count",
        f"zeroifnull(sum(if({has_null_key}, {source_count_col}, 0))) AS null_rows",
        f"zeroifnull(sum({orphan_count})) AS orphan_rows",
        f"count_if({orphan_count} > 0) AS orphan_keys",
    ]
    return expr(f"struct({', '.join(fields)})")
