"""Column-level cleaning transformations. They preserve every row and run in the same stage as the upstream scan."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, nullif, year

from forecourt import rules
from forecourt.functions import temporal, text
from forecourt.functions.columns import Names, as_name_list, lookup_value
from forecourt.functions.money import extended_cents, from_cents


def standardize_phones(df: DataFrame, column: str) -> DataFrame:
    """Strip non-digits and drop the leading 1 from 11-digit numbers. Other lengths are left for validation to catch."""
    return df.withColumn(column, text.normalize_phone(column))


def standardize_states(
    df: DataFrame, column: str, mapping: Mapping[str, str] = rules.STATE_CODES
) -> DataFrame:
    """Convert the state names in `mapping` to their codes, ignoring case. Trim and uppercase all other values."""
    return df.withColumn(column, text.normalize_state_code(column, mapping))


def capitalize_values(df: DataFrame, column: str) -> DataFrame:
    """Trim each value, uppercase its first character and lowercase the rest."""
    return df.withColumn(column, text.capitalize_first(column))


def standardize_names(
    df: DataFrame, column: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Replace values whose lowercase, untrimmed form is in `aliases`. Capitalize all others."""
    return df.withColumn(
        column,
        coalesce(lookup_value(lower(column), aliases), text.capitalize_first(column)),
    )


def standardize_categories(
    df: DataFrame,
    column: str,
    fixes: Mapping[str, str] | None = None,
    blank_to_null: bool = False,
) -> DataFrame:
    """Trim and lowercase values, then correct the typos in `fixes`. Unknown categories are preserved."""
    value = text.normalize_text(column)
    if fixes:
        value = coalesce(lookup_value(value, fixes), value)
    return df.withColumn(column, nullif(value, lit("")) if blank_to_null else value)


def standardize_emails(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Convert empty strings to null. Trim and lowercase all other values."""
    return df.withColumn(out or column, text.normalize_email(column))


def flag_valid_emails(
    df: DataFrame, column: str, flag: str = "is_valid_email"
) -> DataFrame:
    """Flag whether the value is a well-formed email address, without normalizing it first. The flag is never null."""
    return df.withColumn(flag, text.is_email_address(column))


def standardize_part_numbers(df: DataFrame, column: str) -> DataFrame:
    """Normalize part numbers such as 'xy 0042' and 'xy0042' to 'XY-0042'."""
    return df.withColumn(column, text.part_number(column))


def extract_integers(df: DataFrame, column: str) -> DataFrame:
    """Parse the digits of a string such as '12,345 mi' as one integer. Missing digits or overflow fail the job."""
    return df.withColumn(
        column,
        text.require_parsed(column, text.digits(column).try_cast("int"), "a number"),
    )


def standardize_dates(
    df: DataFrame, column: str, formats: Sequence[str] = temporal.DATE_FORMATS
) -> DataFrame:
    """Parse dates in any of `formats`. Unparseable strings and invalid dates become null."""
    return df.withColumn(column, temporal.try_parse_date(column, formats))


def flag_plausible_ages(
    df: DataFrame,
    column: str,
    as_of: date,
    low: int = rules.MIN_AGE,
    high: int = rules.MAX_AGE,
    flag: str = "is_valid_date_of_birth",
) -> DataFrame:
    """Flag whether the `as_of` year minus the birth year is between `low` and `high`. A null date gives a null flag."""
    return df.withColumn(flag, (as_of.year - year(column)).between(low, high))


def cast_optional_keys(df: DataFrame, columns: Names) -> DataFrame:
    """Cast string ids to long. Empty strings become null, and any other non-integer value fails the job."""
    return df.withColumns(
        {
            c: text.require_parsed(c, col(c).try_cast("long"), "an integer")
            for c in as_name_list(columns)
        }
    )


def cast_temporal(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to 'date' or 'timestamp_ntz' unless they already have that type. Unparseable values fail the job."""
    current_types = dict(df.dtypes)
    casts = {
        column: dtype
        for column, dtype in types.items()
        if current_types[column] != dtype
    }
    if not casts:
        return df
    return df.withColumns(
        {
            c: text.require_parsed(c, col(c).try_cast(dtype), f"a {dtype}")
            for c, dtype in casts.items()
        }
    )


def try_cast_timestamps(df: DataFrame, columns: Names) -> DataFrame:
    """Parse ISO timestamp strings. All other values become null."""
    return df.withColumns(
        {
            column: temporal.try_parse_timestamp(column)
            for column in as_name_list(columns)
        }
    )


def bucket_months(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Truncate a date or timestamp to the first day of its month."""
    return df.withColumn(out or column, temporal.month_start(column))


def recompute_amounts(df: DataFrame, quantity: str, price: str, out: str) -> DataFrame:
    """Set `out` to quantity times price, computed exactly in cents and preserving the sign."""
    return df.withColumn(out, from_cents(extended_cents(quantity, price)))
