"""Expressions for dates and timezone-naive timestamps. All are independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    hour,
    lit,
    month,
    regexp_replace,
    to_date,
    trunc,
    unix_date,
    when,
    year,
)

from forecourt.functions.columns import ColumnOrName, as_column
from forecourt.functions.text import trim_spaces

# Accepted formats for manually entered dates, in the order they are tried.
DATE_FORMATS = ("M/d/yyyy", "yyyy-M-d")

_YEAR = "(?!0000)[0-9]{4}"
_DATE_FIELDS = {
    "yyyy": f"(?<year>{_YEAR})",
    "M": "(?<month>[0-9]{1,2})",
    "d": "(?<day>[0-9]{1,2})",
}
_TIME_OF_DAY = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_TIMESTAMP = rf"^\s*{_YEAR}-[0-9]{{2}}-[0-9]{{2}}([ T]{_TIME_OF_DAY})?\s*\z"


def _date_format_to_regex(date_format: str) -> str:
    tokens = re.split("(yyyy|M|d)", date_format)
    if sorted(tokens[1::2]) != sorted(_DATE_FIELDS):
        raise ValueError(
            f"a date format needs yyyy, M and d once each, not {date_format!r}"
        )
    return (
        "^"
        + "".join(_DATE_FIELDS.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )


def try_parse_date(text: ColumnOrName, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse the trimmed text as a date using the first matching format, or return null.

    Formats consist of yyyy, M, d and separators. They are matched as regexes because Spark's date parser throws and
    catches an exception for every value in another format, which is half the rows of a mixed-format column.
    """
    value = trim_spaces(text)
    attempts = [
        when(
            value.rlike(pattern),
            regexp_replace(value, pattern, "${year}-${month}-${day}").try_cast("date"),
        )
        for pattern in map(_date_format_to_regex, formats)
    ]
    return coalesce(*attempts)


def try_parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a full ISO date with an optional time, or return null. Bare years and time zone suffixes are rejected."""
    value = as_column(text)
    return when(value.rlike(_TIMESTAMP), value.try_cast("timestamp_ntz"))


def date_literal(day: date) -> Column:
    """Create a date literal. It is sent as a string because a Python date would be converted in the JVM's time zone."""
    return lit(day.isoformat()).cast("date")


def month_start(time_col: ColumnOrName) -> Column:
    return trunc(time_col, "month")


def month_index(time_col: ColumnOrName) -> Column:
    """Return a sequential month number, so that subtracting two gives the calendar months between them."""
    return year(time_col) * 12 + month(time_col)


def hours_since_epoch(time_col: ColumnOrName) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return unix_date(to_date(time_col)).cast("long") * 24 + hour(time_col)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact duration in seconds, as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")
