"""Expressions that normalize and parse free text. Nulls propagate unless documented otherwise."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    lower,
    nullif,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    translate,
    upper,
    when,
)

from forecourt.functions.columns import ColumnOrName, as_column, lookup_value

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACES = "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"

# Validation patterns, anchored with \z because Java's $ also matches before a trailing line break.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"
PHONE_PATTERN = r"^[0-9]{10}\z"
PART_NUMBER_PATTERN = r"^([A-Z]+)([0-9]+)\z"


def trim_spaces(text: ColumnOrName) -> Column:
    return btrim(text, lit(SPACES))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase the text."""
    return lower(trim_spaces(text))


def digits(text: ColumnOrName) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def normalize_phone(text: ColumnOrName) -> Column:
    """Strip non-digits from a phone number and drop a leading country code 1 if there are exactly 11 digits."""
    return regexp_replace(digits(text), r"^1(?=[0-9]{10}\z)", "")


def is_phone_number(text: ColumnOrName) -> Column:
    return as_column(text).rlike(PHONE_PATTERN)


def normalize_state_code(text: ColumnOrName, codes: Mapping[str, str]) -> Column:
    """Map a state name to its code using `codes`. Unmapped values are trimmed and uppercased."""
    normalized = upper(trim_spaces(text))
    return coalesce(
        lookup_value(normalized, {name.upper(): code for name, code in codes.items()}),
        normalized,
    )


def capitalize_first(text: ColumnOrName) -> Column:
    """Trim the text, uppercase the first character and lowercase the rest: 'land ROVER' becomes 'Land rover'."""
    value = trim_spaces(text)
    return concat(upper(substring(value, 1, 1)), lower(substr(value, lit(2))))


def normalize_email(text: ColumnOrName) -> Column:
    """Trim and lowercase an email address. An empty string becomes null, but a string of only spaces becomes empty."""
    return normalize_text(nullif(text, lit("")))


def is_email_address(text: ColumnOrName) -> Column:
    """Check whether the text is a well-formed email address. Returns false for null."""
    return coalesce(as_column(text).rlike(EMAIL_PATTERN), lit(False))


def part_number(text: ColumnOrName) -> Column:
    """Uppercase a part number and strip separators. If it is letters followed by digits, join them with a hyphen."""
    return regexp_replace(
        upper(translate(text, " -", "")), PART_NUMBER_PATTERN, "$1-$2"
    )


def require_parsed(column: str, parsed: Column, expected: str) -> Column:
    """Return `parsed`, failing the job if a value in `column` could not be parsed.

    Nulls and empty strings return null. The error includes the column and value and is raised regardless of ANSI mode.
    """
    text = col(column).cast("string")
    message = concat(lit(f"{column} is not {expected}: "), text)
    return when(text != "", coalesce(parsed, raise_error(message)))


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct trigrams (three consecutive code points) of the whole string."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def is_within_edit_distance(
    left: ColumnOrName, right: ColumnOrName, chars_per_edit: int
) -> Column:
    """Check whether the strings differ by at most one edit per `chars_per_edit` characters of the longer one."""
    max_edits = (greatest(length(left), length(right)) / chars_per_edit).cast("int")
    return call_function("levenshtein", left, right, max_edits) >= 0
