"""An incrementally written Parquet table with atomic, idempotent batch commits."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, pmod, row_number, xxhash64

from metrotrek.operators.joins import skew_safe_lookup, union_all
from metrotrek.sources.folders import Folder

_SNAPSHOT = "snapshot"
_COMPACTED = "compacted"
_CHANGES = "changes"


class BatchTable:
    """A merge-on-read table made up of a snapshot and subsequent change batches.

    Each batch writes only its changed rows to its own directory and is committed by a marker file. Readers never see
    a partial batch, and a replayed batch ID is skipped. A changed row replaces all earlier rows with the same
    ``keys``; without keys, the table is append-only.

    Rows are bucketed by a hash of ``bucket_by`` (some or all of the keys), so a batch reads only the buckets it
    affects. The bucket count is the session's shuffle partition count at the first write. After ``compact_after``
    batches, the affected buckets are compacted to bound read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        compact_after: int = 16,
        *,
        bucket_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self._path = path
        self._keys = list(keys)
        self._bucket_by = list(bucket_by)
        self._compact_after = compact_after
        self._commits = Folder(spark, f"{path}/_commits")

    @property
    def last_batch(self) -> int:
        """The ID of the latest committed batch, or -1 if there is none."""
        return max(self._committed(_SNAPSHOT) + self._committed(_CHANGES), default=-1)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may contain duplicate keys."""
        self._write(df, _SNAPSHOT, self.last_batch + 1)

    def apply(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``df``, which must have at most one row per key, as ``batch_id`` (the next ID by default)."""
        last_batch_id = self.last_batch
        batch_id = last_batch_id + 1 if batch_id is None else batch_id
        if batch_id <= last_batch_id:
            return
        self._write(df, _CHANGES, batch_id)
        uncompacted_ids = self._current()[1]
        if self._keys and len(uncompacted_ids) >= self._compact_after:
            affected_buckets = set().union(
                *[
                    self._buckets_in(_CHANGES, change_id)
                    for change_id in uncompacted_ids
                ]
            )
            self._write(self._read(affected_buckets), _COMPACTED, batch_id)

    def changes(self, start_batch_id: int) -> DataFrame:
        """Return the rows written by change batches from ``start_batch_id`` onward, inclusive."""
        batch_ids = [
            batch_id
            for batch_id in self._committed(_CHANGES)
            if batch_id >= start_batch_id
        ]
        return self._load(_CHANGES, batch_ids, range(self._layout["buckets"])).drop(
            "_batch"
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching`` on its (key) columns."""
        if matching is None:
            return self._read(range(self._layout["buckets"]))
        return self._read(
            {row[0] for row in matching.select(self._bucket()).distinct().collect()},
            matching,
        )

    def _read(
        self, buckets: Collection[int], matching: DataFrame | None = None
    ) -> DataFrame:
        def load_matching(
            kind: str, batch_ids: list[int], selected_buckets: Collection[int]
        ) -> DataFrame:
            df = self._load(kind, batch_ids, selected_buckets)
            return (
                df
                if matching is None
                else skew_safe_lookup(df, matching, matching.columns, "semi")
            )

        base_commits, change_ids = self._current()
        dfs, remaining_buckets = [], set(buckets)
        for kind, batch_id in base_commits:
            found_buckets = remaining_buckets & self._buckets_in(kind, batch_id)
            if found_buckets or not dfs:
                dfs.append(load_matching(kind, [batch_id], found_buckets))
            remaining_buckets -= found_buckets
        if change_ids:
            changes_df = load_matching(_CHANGES, change_ids, buckets)
            if self._keys and dfs:
                dfs = [
                    skew_safe_lookup(
                        union_all(dfs),
                        changes_df.select(*self._keys),
                        self._keys,
                        "anti",
                    )
                ]
            if self._keys and len(change_ids) > 1:
                recency_rank = row_number().over(
                    Window.partitionBy(*self._keys).orderBy(desc("_batch"))
                )
                changes_df = (
                    changes_df.withColumn("_age", recency_rank)
                    .filter("_age = 1")
                    .drop("_age")
                )
            dfs.append(changes_df)
        return union_all(dfs).drop("_batch")

    def _current(self) -> tuple[list[tuple[str, int]], list[int]]:
        """Return the base commits and the IDs of the change batches that follow them.

        Base commits hold complete buckets. They are the latest snapshot and any later compactions, newest first.
        """
        if self.last_batch < 0:
            raise FileNotFoundError(f"No batch has been applied to {self._path}")
        snapshot_id = max(self._committed(_SNAPSHOT), default=-1)
        base_commits = [
            (kind, n)
            for kind in (_COMPACTED, _SNAPSHOT)
            for n in self._committed(kind)[::-1]
            if n >= snapshot_id
        ]
        return base_commits, [
            batch_id
            for batch_id in self._committed(_CHANGES)
            if not base_commits or batch_id > base_commits[0][1]
        ]

    def _committed(self, kind: str) -> list[int]:
        return sorted(
            int(name.split("-")[1])
            for name in self._commits.names()
            if name.startswith(f"{kind}-")
        )

    def _buckets_in(self, kind: str, batch_id: int) -> set[int]:
        names = Folder(self.spark, f"{self._path}/{kind}/_batch={batch_id}").names()
        return {
            int(name.split("=")[1]) for name in names if name.startswith("_bucket=")
        }

    @cached_property
    def _layout(self) -> dict:
        """The table's ``schema`` and number of ``buckets``, both set by the first batch."""
        if not self._commits.holds("layout.json"):
            raise FileNotFoundError(f"No batch has been applied to {self._path}")
        return json.loads(self._commits.read_text("layout.json"))

    def _bucket(self) -> Column:
        return pmod(xxhash64(lit(0), *self._bucket_by), lit(self._layout["buckets"]))

    def _write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        if self.last_batch < 0:
            num_buckets = (
                int(self.spark.conf.get("spark.sql.shuffle.partitions"))
                if self._bucket_by
                else 1
            )
            self._layout = {
                "schema": df.schema.toNullable().toDDL(),
                "buckets": num_buckets,
            }
            self._commits.write_text("layout.json", json.dumps(self._layout))
        df = df.withColumn("_bucket", self._bucket())
        writer = (
            df.hint("rebalance", "_bucket") if self._bucket_by else df
        ).write.partitionBy("_bucket")
        writer.option("partitionOverwriteMode", "static").parquet(
            f"{self._path}/{kind}/_batch={batch_id}", "overwrite"
        )
        self._commits.mark(f"{kind}-{batch_id}")

    def _load(
        self, kind: str, batch_ids: list[int], buckets: Collection[int]
    ) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self._layout['schema']}, _batch bigint, _bucket int"
        )
        batch_paths = [
            f"{self._path}/{kind}/_batch={batch_id}" for batch_id in batch_ids
        ]
        df = reader.option("basePath", f"{self._path}/{kind}").parquet(*batch_paths)
        return df.filter(f"_bucket IN ({', '.join(map(str, [-1, *buckets]))})").drop(
            "_bucket"
        )
