"""Read the input tables and enforce their declared schemas."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from metrotrek.functions.cells import BLANK_TEXT, UNICODE_MINUS, quoted
from metrotrek.operators.joins import union_all
from metrotrek.sources.csv_files import read_csv
from metrotrek.sources.folders import Folder
from metrotrek.sources.schemas import SHEET_SCHEMAS, get_sheet_key_pair
from metrotrek.sources.storage import run_concurrently, write_table

log = logging.getLogger(__name__)

_INVALID_CELL_COLUMNS = ["sheet", "key_1", "key_2", "column_name", "text"]


class MissingColumnError(ValueError):
    """Raised when a sheet is missing a column declared in its schema."""


def conform(
    rows: DataFrame,
    sheet: str,
    *,
    without: Collection[str] = (),
    keep_nan: bool = False,
    keep_added: bool = False,
) -> DataFrame:
    """Select a sheet's declared columns by name and cast them to their declared types.

    Columns in ``without`` are dropped. Undeclared columns are also dropped, unless ``keep_added`` appends them with
    their existing types. Strings that fail to cast become null, as does NaN unless ``keep_nan`` is set.
    """
    target_types = {
        name: dtype
        for name, dtype in SHEET_SCHEMAS[sheet].items()
        if name not in without
    }
    source_types = dict(rows.dtypes)
    if missing := [name for name in target_types if name not in source_types]:
        raise MissingColumnError(f"Sheet {sheet} lacks column {', '.join(missing)}")
    if keep_added:
        target_types |= {
            name: dtype
            for name, dtype in source_types.items()
            if name not in SHEET_SCHEMAS[sheet]
        }

    def build_column_sql(name: str, dtype: str) -> str:
        cast_sql = _build_cast_sql(name, source_types[name], dtype)
        return (
            f"nanvl({cast_sql}, {dtype}(NULL))"
            if dtype in ("double", "float") and not keep_nan
            else cast_sql
        )

    return rows.selectExpr(
        *[
            f"{build_column_sql(name, dtype)} AS {quoted(name)}"
            for name, dtype in target_types.items()
        ]
    )


def find_invalid_cells(rows: DataFrame, sheet: str) -> DataFrame:
    """Return the ``sheet``, key, ``column_name`` and ``text`` of each cell that :func:`conform` cannot cast."""
    cell_exprs = [
        f"'{name}', if({_build_cast_sql(name, dtype, SHEET_SCHEMAS[sheet][name])} IS NULL, {quoted(name)}, NULL)"
        for name, dtype in rows.dtypes
        if dtype == "string" and SHEET_SCHEMAS[sheet].get(name, dtype) != dtype
    ]
    if not cell_exprs:
        return (
            rows.sparkSession.range(0)
            .selectExpr(*[f"string(NULL) AS {name}" for name in _INVALID_CELL_COLUMNS])
            .limit(0)
        )
    unpivoted_df = rows.selectExpr(
        f"'{sheet}'",
        *get_sheet_key_pair(sheet),
        f"stack({len(cell_exprs)}, {', '.join(cell_exprs)})",
    )
    return unpivoted_df.toDF(*_INVALID_CELL_COLUMNS).filter(
        f"lower(trim(text)) NOT IN ('', '{BLANK_TEXT}')"
    )


def _build_cast_sql(name: str, source_type: str, target_type: str) -> str:
    if source_type == target_type:
        return quoted(name)
    if source_type != "string":
        return f"CAST({quoted(name)} AS {target_type})"
    normalized_sql = f"replace({quoted(name)}, '{UNICODE_MINUS}', '-')"
    if target_type == "bigint":
        # Exports write integers as floats (12.0) when the column contains blanks.
        normalized_sql = rf"regexp_replace({normalized_sql}, r'\.0* *$', '')"
    return f"try_cast({normalized_sql} AS {target_type})"


class Sheets:
    """Reader for a folder of tables stored as ``NAME.parquet``, falling back to ``NAME.csv`` (a file or a folder).

    Columns in ``without`` are neither read nor required, and undeclared columns are read only with
    ``keep_added``. Disabling ``multi_line`` lets Spark split CSV files without multiline cells across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        without: Collection[str] = (),
        keep_added: bool = False,
        multi_line: bool = True,
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, folder)
        self._conform = partial(conform, without=without, keep_added=keep_added)
        self._multi_line = multi_line
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, sheet: str) -> DataFrame:
        """Lazily read a table, converting NaN to null."""
        return self._conform(self._open(sheet), sheet)

    def __contains__(self, sheet: str) -> bool:
        return self._folder.holds(f"{sheet}.parquet") or self._folder.holds(
            f"{sheet}.csv"
        )

    def with_nan(self, sheet: str) -> DataFrame:
        """Read a table, keeping NaN distinct from null."""
        return self._conform(self._open(sheet), sheet, keep_nan=True)

    def quarantine_bad_cells(self, output: str) -> None:
        """Write invalid cells from the sheets opened so far to ``quarantine/cells``, and warn if there are any."""
        path = f"{output}/quarantine/cells"
        invalid_df = union_all(
            find_invalid_cells(df, sheet) for sheet, df in list(self._opened.items())
        )
        if count := write_table(invalid_df, path).count():
            log.warning(
                "%d cells could not be read and count as blank; see %s", count, path
            )

    def check(self, sheets: Iterable[str]) -> Sheets:
        """Fail fast, before any writes, if one of the sheets or its required columns is missing."""
        run_concurrently(
            self.spark, *[partial(self.__getitem__, sheet) for sheet in sheets]
        )
        return self

    def protect_from(self, output: str) -> None:
        """Raise if writing sheets to ``output`` would overwrite the source sheets."""
        if Folder(self.spark, output).address == self._folder.address:
            raise ValueError(
                "Writing into the source folder would overwrite the sheets"
            )

    def _open(self, sheet: str) -> DataFrame:
        if sheet not in self._opened:
            stem = f"{self._folder.path}/{sheet}"
            if self._folder.holds(f"{sheet}.parquet"):
                self._opened[sheet] = self.spark.read.parquet(f"{stem}.parquet")
            elif self._folder.holds(f"{sheet}.csv"):
                self._opened[sheet] = read_csv(
                    self.spark, f"{stem}.csv", multi_line=self._multi_line
                )
            else:
                raise FileNotFoundError(f"Neither {stem}.parquet nor {stem}.csv exists")
        return self._opened[sheet]
