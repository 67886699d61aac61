"""Persist the outputs of a multi-stage job so that it can resume after an interruption."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from metrotrek.sources.folders import Folder


class UnfinishedStageError(RuntimeError):
    """Raised when a stage's output is read before any run has committed it."""


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: ``build`` computes the ``product`` dataset from the upstream datasets in ``needs``."""

    product: str
    build: Callable[..., DataFrame]
    needs: Sequence[str] = ()


class StageStore:
    """Store stage outputs in per-run folders, adding a commit marker once each dataset is fully written.

    Partial output from an interrupted run has no marker, so it is never read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._runs = Folder(spark, f"{folder}/_runs")

    def run(self, stages: Iterable[Stage]) -> list[str]:
        """Run the stages in order, skipping committed ones, and return the names of the datasets built."""
        run_id = max(map(int, self._runs.names()), default=0) + 1
        self._runs.mark(str(run_id))
        built_datasets = []
        for stage in stages:
            if self.completed_in(stage.product) is None:
                self.write(
                    stage.product, stage.build(*map(self.read, stage.needs)), run_id
                )
                self._completions(stage.product).mark(str(run_id))
                built_datasets.append(stage.product)
        return built_datasets

    def completed_in(self, dataset: str) -> int | None:
        """Return the ID of the run that committed the dataset, or None if it is uncommitted."""
        return min(map(int, self._completions(dataset).names()), default=None)

    def read(self, dataset: str) -> DataFrame:
        """Read a committed dataset."""
        run_id = self.completed_in(dataset)
        if run_id is None:
            raise UnfinishedStageError(
                f"Product {dataset} is not complete in {self._folder}"
            )
        return self._spark.read.parquet(self._path(dataset, run_id))

    def write(self, dataset: str, df: DataFrame, run_id: int) -> None:
        """Write a dataset's files without committing it."""
        df.write.parquet(self._path(dataset, run_id))

    def _path(self, dataset: str, run_id: int) -> str:
        return f"{self._folder}/{dataset}/run-{run_id}"

    def _completions(self, dataset: str) -> Folder:
        return Folder(self._spark, f"{self._folder}/{dataset}/_completed")
