"""Monthly comfort scores and penalties, computed from noon and dusk temperatures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, rint, try_divide, when

# Comfort thresholds in degrees Fahrenheit: minimum at dusk, maximum at noon.
SCORE_COLD, SCORE_HOT = 45.0, 79.0
PENALTY_COLD, PENALTY_HOT = 50.0, 75.0
# Below this magnitude, a double can distinguish all values with two decimal places.
_MAX_EXACT_HUNDREDTHS = 1e12


def comfort_score(
    noon: Column,
    dusk: Column,
    cold: Column | float = SCORE_COLD,
    hot: Column | float = SCORE_HOT,
) -> Column:
    """Return the fraction of the noon-to-dusk range within the thresholds, rounded half-even to two decimals.

    Returns null if either reading is missing or the two are equal. The score can exceed 1 if dusk is warmer than noon.
    """
    zero = lit(0.0)
    temp_range = noon - dusk
    penalty = least(dusk - cold, zero) + least(hot - noon, zero)
    fraction = try_divide(temp_range + penalty, temp_range)
    return when(temp_range != 0, rint(greatest(zero, fraction) * 100) / 100)


def plausible_score(
    noon: Column,
    dusk: Column,
    cold: Column | float = SCORE_COLD,
    hot: Column | float = SCORE_HOT,
) -> Column:
    """Return the comfort score if noon is warmer than dusk, which bounds it to [0, 1]; otherwise null."""
    return when(noon > dusk, comfort_score(noon, dusk, cold, hot))


def cold_penalty(dusk: Column, cold: float = PENALTY_COLD) -> Column:
    """Return degrees below the dusk threshold, negated and rounded to one decimal; 0 for a missing reading."""
    return _shortfall_in_tenths(dusk - cold)


def heat_penalty(noon: Column, hot: float = PENALTY_HOT) -> Column:
    """Return degrees above the noon threshold, negated and rounded to one decimal; 0 for a missing reading."""
    return _shortfall_in_tenths(hot - noon)


def _shortfall_in_tenths(margin: Column) -> Column:
    """Round a negative margin to one decimal, with ties away from zero; return 0 for any other value.

    ``round`` is slow because it converts through a decimal string, so it is only used for near-ties and very
    large magnitudes.
    """
    tenths = rint(margin * 10)
    use_fast_path = (F.abs(margin * 10 - tenths) < 0.4) & (
        margin > -_MAX_EXACT_HUNDREDTHS
    )
    rounded = when(use_fast_path, tenths / 10 + 0.0).otherwise(F.round(margin, 1))
    return when(margin < 0, rounded).otherwise(0.0)
