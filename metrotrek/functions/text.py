"""Normalization and single-character typo correction for manually entered ids."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, overlay, pandas_udf, regexp_replace, trim, when

from metrotrek.functions.cells import column


def fold_id(text: Column | str) -> Column:
    """Normalize an id: apply Unicode NFC, lowercase it, and collapse and trim whitespace."""

    @pandas_udf("string")
    def normalize_and_lower(ids: pd.Series) -> pd.Series:
        """Apply NFC and lowercase in pandas, since Spark SQL has no Unicode normalization."""
        return ids.str.normalize("NFC").str.lower()

    return trim(
        regexp_replace(normalize_and_lower(column(text)), r"\p{IsWhite_Space}+", " ")
    )


def remove_char_at(text: Column | str, position: Column | str) -> Column:
    """Remove the character at a 1-based position. The text is unchanged if the position is out of range."""
    text, position = column(text), column(position)
    return when(position > 0, overlay(text, lit(""), position, lit(1))).otherwise(text)
