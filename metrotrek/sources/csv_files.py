"""Read and write spreadsheet-style CSV: a header row, quotes escaped by doubling, and multiline fields."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Multiline CSV is not splittable (one task reads each file), so keep files small.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, *, spreadsheet_style: bool = False) -> None:
    """Write CSV with text preserved exactly: nulls as empty fields, empty strings as a pair of quotes.

    ``spreadsheet_style`` starts each file with a byte order mark and ends lines with CRLF.
    """
    if spreadsheet_style:
        first_col = df.columns[0]
        df = df.withColumnRenamed(first_col, _BYTE_ORDER_MARK + first_col)
    df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        lineSep="\r\n" if spreadsheet_style else "\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    keep_empty_text: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV with all columns as strings. A mismatched header or malformed row fails the job.

    Empty fields are null; ``keep_empty_text`` reads a pair of quotes as an empty string instead. With
    ``multi_line``, each file is read by a single task; without it, files of any size can be split across tasks.
    """
    return spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=multi_line,
        mode="FAILFAST",
        # Spark reads unquoted empty fields and fields equal to nullValue as null. A random sentinel matches no data.
        nullValue=uuid.uuid4().hex if keep_empty_text else "",
    )
