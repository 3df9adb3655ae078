"""Staging: one view per raw table, with typed columns and standardized values.

The only rows dropped are duplicate customers and vehicles. Deduplication uses the raw values, before cleaning, so two
records that differ only in phone format are both kept and flagged downstream.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from forecourt import rules
from forecourt.operators.dedup import get_min_ids
from forecourt.operators.integrity import drop_orphans
from forecourt.operators.standardize import (
    cast_optional_keys,
    cast_temporal,
    extract_integers,
    flag_plausible_ages,
    flag_valid_emails,
    standardize_categories,
    standardize_dates,
    standardize_emails,
    standardize_names,
    standardize_part_numbers,
    standardize_phones,
    standardize_states,
    try_cast_timestamps,
)


def get_staged_ids(raw: DataFrame) -> DataFrame:
    """Return the ids that staging retains from a raw table, for callers that need no other columns."""
    id_column = raw.columns[0]
    dedup_key = {
        "customer_id": rules.CUSTOMER_DEDUP_KEY,
        "vehicle_id": rules.VEHICLE_DEDUP_KEY,
    }.get(id_column)
    return (
        get_min_ids(raw, dedup_key, id_column) if dedup_key else raw.select(id_column)
    )


def _filter_to_staged_ids(raw: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Filter `raw` to the ids from `get_staged_ids`. Pass `ids` if they are already computed."""
    return drop_orphans(
        raw,
        get_staged_ids(raw) if ids is None else ids,
        raw.columns[0],
        keys_from=raw,
        even_keys=True,
    )


def stg_dealerships(raw: DataFrame) -> DataFrame:
    return (
        raw.withColumnRenamed("name", "dealership_name")
        .transform(standardize_states, "state")
        .transform(standardize_phones, "phone")
    )


def stg_salespeople(raw: DataFrame) -> DataFrame:
    return cast_temporal(raw, {"hire_date": "date"}).transform(
        standardize_phones, "phone"
    )


def stg_technicians(raw: DataFrame) -> DataFrame:
    return cast_temporal(raw, {"hire_date": "date"})


def clean_customers(
    raw: DataFrame, as_of: date = rules.AS_OF, carry: Sequence[str] = ()
) -> DataFrame:
    """Standardize customer rows and flag invalid emails and birth dates. Email validation uses the raw value.

    `carry` lists additional columns to pass through.
    """
    return (
        cast_temporal(raw, {"created_at": "timestamp_ntz"})
        .withColumnRenamed("email", "email_raw")
        .transform(standardize_emails, "email_raw", out="email_cleaned")
        .transform(flag_valid_emails, "email_raw")
        .transform(standardize_phones, "phone")
        .transform(standardize_states, "state")
        .transform(standardize_dates, "date_of_birth")
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "email_cleaned",
            "email_raw",
            "is_valid_email",
            "phone",
            "address",
            "city",
            "state",
            "zip",
            "date_of_birth",
            "created_at",
            *carry,
        )
        .transform(flag_plausible_ages, "date_of_birth", as_of)
    )


def stg_customers(
    raw: DataFrame, ids: DataFrame | None = None, as_of: date = rules.AS_OF
) -> DataFrame:
    return clean_customers(_filter_to_staged_ids(raw, ids), as_of)


def stg_leads(raw: DataFrame) -> DataFrame:
    return (
        cast_temporal(raw, {"created_at": "timestamp_ntz"})
        .transform(cast_optional_keys, "customer_id")
        .transform(standardize_categories, "source_channel", rules.CHANNEL_FIXES)
    )


def clean_vehicles(raw: DataFrame) -> DataFrame:
    return (
        cast_temporal(raw, {"acquisition_date": "date"})
        .transform(standardize_names, "make", rules.MAKE_ALIASES)
        .transform(extract_integers, "mileage")
        .transform(standardize_categories, "title_status", blank_to_null=True)
    )


def stg_vehicles(raw: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    return clean_vehicles(_filter_to_staged_ids(raw, ids))


def stg_sales_transactions(raw: DataFrame) -> DataFrame:
    return (
        cast_temporal(raw, {"sale_date": "date"})
        .transform(cast_optional_keys, "trade_in_vehicle_id")
        .transform(standardize_categories, "financing_type", rules.FINANCING_FIXES)
    )


def stg_parts(raw: DataFrame) -> DataFrame:
    return standardize_part_numbers(raw, "part_number")


def stg_service_orders(raw: DataFrame) -> DataFrame:
    return (
        cast_temporal(raw, {"started_at": "timestamp_ntz"})
        .transform(cast_optional_keys, "vehicle_id")
        .transform(try_cast_timestamps, "completed_at")
    )


def stg_service_line_items(raw: DataFrame) -> DataFrame:
    return cast_optional_keys(raw, "part_id").transform(
        standardize_categories, "line_type"
    )


def stg_payments(raw: DataFrame) -> DataFrame:
    return cast_temporal(raw, {"payment_date": "date"})
