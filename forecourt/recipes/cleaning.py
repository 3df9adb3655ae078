"""Jobs that each apply one cleaning step and return the row id with the cleaned column."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt import rules
from forecourt.operators import standardize
from forecourt.sources.raw import read_table


def _read_raw_columns(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    raw = read_table(spark, data_dir, table)
    return raw.select(raw.columns[0], *columns)


def customer_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize customer phone numbers to digits only."""
    return standardize.standardize_phones(
        _read_raw_columns(spark, data_dir, "raw_customers", "phone"), "phone"
    )


def customer_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize customer states to state codes."""
    return standardize.standardize_states(
        _read_raw_columns(spark, data_dir, "raw_customers", "state"), "state"
    )


def customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase customer emails."""
    return standardize.standardize_emails(
        _read_raw_columns(spark, data_dir, "raw_customers", "email"), "email"
    )


def customer_email_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw customer email has a valid format."""
    return standardize.flag_valid_emails(
        _read_raw_columns(spark, data_dir, "raw_customers", "email"), "email"
    )


def customer_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse customer birth dates from either supported format."""
    return standardize.standardize_dates(
        _read_raw_columns(spark, data_dir, "raw_customers", "date_of_birth"),
        "date_of_birth",
    )


def customer_age_validity(
    spark: SparkSession, data_dir: str, as_of: date = rules.AS_OF
) -> DataFrame:
    """Flag whether each customer's birth date gives a plausible age."""
    return standardize.flag_plausible_ages(
        customer_birth_dates(spark, data_dir), "date_of_birth", as_of
    )


def capitalized_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capitalize vehicle makes without correcting misspellings."""
    return standardize.capitalize_values(
        _read_raw_columns(spark, data_dir, "raw_vehicles", "make"), "make"
    )


def vehicle_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capitalize vehicle makes and correct known misspellings."""
    return standardize.standardize_names(
        _read_raw_columns(spark, data_dir, "raw_vehicles", "make"),
        "make",
        rules.MAKE_ALIASES,
    )


def vehicle_mileages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse vehicle mileages as integers."""
    return standardize.extract_integers(
        _read_raw_columns(spark, data_dir, "raw_vehicles", "mileage"), "mileage"
    )


def lead_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the spelling of lead source channels."""
    leads = _read_raw_columns(spark, data_dir, "raw_leads", "source_channel")
    return standardize.standardize_categories(
        leads, "source_channel", rules.CHANNEL_FIXES
    )


def lead_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each lead's creation timestamp to a date."""
    return standardize.cast_temporal(
        _read_raw_columns(spark, data_dir, "raw_leads", "created_at"),
        {"created_at": "date"},
    )


def part_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the format of part numbers."""
    return standardize.standardize_part_numbers(
        _read_raw_columns(spark, data_dir, "raw_parts", "part_number"), "part_number"
    )


def line_part_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each line item's optional `part_id` to an integer."""
    return standardize.cast_optional_keys(
        _read_raw_columns(spark, data_dir, "raw_service_line_items", "part_id"),
        "part_id",
    )


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each line item's total from its quantity and unit price."""
    lines = _read_raw_columns(
        spark, data_dir, "raw_service_line_items", "quantity", "unit_price"
    )
    return standardize.recompute_amounts(
        lines, "quantity", "unit_price", out="line_total"
    )


def order_completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse service order completion timestamps. Unparseable values become null."""
    orders = _read_raw_columns(spark, data_dir, "raw_service_orders", "completed_at")
    return standardize.try_cast_timestamps(orders, "completed_at")


def order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each service order's reporting month from its start time."""
    orders = _read_raw_columns(spark, data_dir, "raw_service_orders", "started_at")
    return standardize.bucket_months(orders, "started_at", out="service_month")
