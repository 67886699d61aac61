"""Month name, date parsing and UTC helpers, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    expr,
    find_in_set,
    floor,
    get,
    lit,
    regexp_replace,
    regexp_substr,
    unix_micros,
    unix_seconds,
    when,
)

from metrotrek.functions.cells import column

# The month columns of the weather and climate sheets, in calendar order.
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_MONTH_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}\z"
_US_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def month_name(number: Column | str) -> Column:
    """Convert a month number (1 to 12) to its abbreviation ('jan' to 'dec')."""
    return get(expr(f"array{MONTHS}"), column(number).cast("int") - 1)


def month_number(name: Column | str) -> Column:
    """Convert a month abbreviation ('jan' to 'dec') to its number (1 to 12)."""
    return find_in_set(column(name), lit(",".join(MONTHS)))


def iso_date(text: Column | str) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, returning null if invalid."""
    return regexp_substr(column(text), lit(_ISO_DATE_PATTERN)).try_cast("date")


def parse_us_date(text: Column | str) -> Column:
    """Parse the entire string as an M/d/yyyy date, returning null if invalid."""
    text = column(text)
    return when(
        text.rlike(_US_DATE_PATTERN), regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2")
    ).try_cast("date")


def parse_iso_month(text: Column | str) -> Column:
    """Parse the entire string as yyyy-MM, returning the first day of the month, or null if invalid."""
    return regexp_substr(column(text), lit(_ISO_MONTH_PATTERN)).try_cast("date")


def typed_date(text: Column | str) -> Column:
    """Parse a date with :func:`iso_date`, falling back to M/d/yyyy and then yyyy-MM (first day of the month)."""
    return coalesce(iso_date(text), parse_us_date(text), parse_iso_month(text))


def time_bucket(instant: Column | str, seconds: int) -> Column:
    """Return a timestamp's bucket index, counting intervals of ``seconds`` from the Unix epoch."""
    return floor(unix_seconds(column(instant)) / seconds)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, 24 * 3600).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, unaffected by daylight saving time."""
    return (unix_micros(column(end)) - unix_micros(column(start))) / 1e6
