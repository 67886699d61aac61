"""Parsing of manually entered spreadsheet cells: flags, markers, sentinel values and numeric strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, replace, when

# Placeholder that spreadsheet exports write for blank text cells.
BLANK_TEXT = "nan"
UNICODE_MINUS = "\N{MINUS SIGN}"
NUMBER_PATTERN = rf"\A *[-+{UNICODE_MINUS}]?[0-9]+(\.[0-9]+)? *\z"


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots, spaces or other special characters."""
    return "`" + name.replace("`", "``") + "`"


def flag(value: Column | str, *, blank: bool = True) -> Column:
    """Convert a 0/1 cell to a boolean. Nulls map to ``blank``, true by default because the sheets opt out with 0."""
    return coalesce(column(value) != 0, lit(blank))


def marker_text(value: Column | str) -> Column:
    """Return a marker cell's text, replacing null and ``BLANK_TEXT`` with an empty string."""
    return coalesce(nullif(column(value), lit(BLANK_TEXT)), lit(""))


def is_marked(value: Column | str) -> Column:
    """Check whether a marker cell is non-blank. The result is never null."""
    return marker_text(value) != ""


def nullify_sentinel(value: Column | str, sentinel: int) -> Column:
    """Replace a missing-value sentinel with null."""
    return nullif(column(value), lit(sentinel))


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = column(value)
    return when(F.abs(value) < math.inf, value)


def typed_number(text: Column | str) -> Column:
    """Parse a plain decimal string as a double, or null if invalid. Allows surrounding spaces and a Unicode minus."""
    text = column(text)
    return when(
        text.rlike(NUMBER_PATTERN),
        replace(text, lit(UNICODE_MINUS), lit("-")).try_cast("double"),
    )
