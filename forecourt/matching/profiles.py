"""Normalized customer profiles and per-field agreement levels. All comparisons are symmetric."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    nullif,
    regexp_replace,
    startswith,
    when,
)

from forecourt.functions.text import normalize_text, is_within_edit_distance
from forecourt.models.staging import clean_customers

COMPARISON_FIELDS = (
    "last_name",
    "first_name",
    "date_of_birth",
    "address",
    "phone",
    "email",
)

# Fields that unrelated people can share systematically, e.g. through a placeholder, a company or a care home.
CONTACT_FIELDS = ("address", "phone", "email")

# Levels of agreement on a field.
MISSING, DIFFERENT, NICKNAME, CLOSE, EQUAL = range(5)

# Two values are close if they differ by at most one edit per this many characters.
CHARS_PER_EDIT = 5

# Matches a diminutive suffix after at least three characters, as in Andy or Susie.
DIMINUTIVE_SUFFIX_PATTERN = r"(?<=...)(?:y|ie|i)\z"


def build_customer_profiles(raw_customers: DataFrame) -> DataFrame:
    """Return each raw customer's id and `COMPARISON_FIELDS`, normalized to lowercase strings with blanks as null."""
    cleaned = clean_customers(raw_customers).withColumnRenamed("email_cleaned", "email")
    normalized_cols = [
        nullif(normalize_text(col(field).cast("string")), lit("")).alias(field)
        for field in COMPARISON_FIELDS
    ]
    return cleaned.select("customer_id", *normalized_cols)


def get_agreement_levels(field: str) -> dict[str, int]:
    """Return the agreement levels that apply to a field, keyed by name."""
    nickname_level = {"nickname": NICKNAME} if field == "first_name" else {}
    return {"different": DIFFERENT, **nickname_level, "close": CLOSE, "equal": EQUAL}


def agreement(field: str) -> Column:
    """Return the agreement level of `<field>_a` and `<field>_b`."""
    left = col(f"{field}_a")
    right = col(f"{field}_b")
    level = (
        when(left.isNull() | right.isNull(), MISSING)
        .when(left == right, EQUAL)
        .when(is_within_edit_distance(left, right, CHARS_PER_EDIT), CLOSE)
    )
    if NICKNAME in get_agreement_levels(field).values():
        level = level.when(
            _is_nickname_of(left, right) | _is_nickname_of(right, left), NICKNAME
        )
    return level.otherwise(DIFFERENT)


def _is_nickname_of(nickname: Column, name: Column) -> Column:
    """Check whether `nickname` is shorter than `name` and, ignoring any diminutive suffix, a prefix of it."""
    return (length(nickname) < length(name)) & startswith(
        name, regexp_replace(nickname, DIMINUTIVE_SUFFIX_PATTERN, "")
    )
