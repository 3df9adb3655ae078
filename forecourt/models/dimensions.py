"""Dimensions and the intermediate views that explain their corrections. Suspect rows are flagged, never dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from forecourt import rules
from forecourt.models.sales import completed_sales
from forecourt.operators.dedup import assign_canonical_id, flag_duplicates
from forecourt.operators.integrity import flag_exists
from forecourt.operators.reconcile import flag_rules, reconcile_status
from forecourt.operators.standardize import standardize_phones


def as_staged(staged: DataFrame) -> DataFrame:
    """Return the staged table unchanged. Dealerships, salespeople and technicians need no further transformation."""
    return staged


def described_customers(customers: DataFrame) -> DataFrame:
    """Select the customer dimension's attributes, without the duplicate detection columns."""
    return customers.withColumnRenamed("email_cleaned", "email").select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "is_valid_email",
        "phone",
        "address",
        "city",
        "state",
        "zip",
        "date_of_birth",
        "is_valid_date_of_birth",
        "created_at",
    )


def with_canonical_customer_id(
    customers: DataFrame,
    sample_from: DataFrame | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Assign a shared canonical id and a duplicate flag to customers with identical contact details."""
    return assign_canonical_id(
        customers,
        rules.CUSTOMER_CONTACT_KEY,
        "customer_id",
        out="canonical_customer_id",
        flag="is_likely_duplicate",
        sample_from=sample_from,
        keys_from=keys_from,
    )


def dim_customers(customers: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Build the customer dimension, with canonical ids and flags for likely duplicates.

    If `raw` is given, the contact keys are read from it, so full rows are shuffled only once, by id.
    """
    contacts = None if raw is None else standardize_phones(raw, "phone")
    return with_canonical_customer_id(
        described_customers(customers), keys_from=contacts
    )


def int_customer_dedup(customers: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    return dim_customers(customers, raw).select(
        "customer_id", "canonical_customer_id", "is_likely_duplicate"
    )


def with_sale_status(vehicles: DataFrame, sales: DataFrame) -> DataFrame:
    """Reconcile vehicle status with sales. Any completed sale counts, even one excluded from the sales fact."""
    completed = completed_sales(sales)
    recorded_as_sold = col("status") == "sold"
    flagged = flag_exists(
        vehicles,
        completed,
        "vehicle_id",
        "was_sold",
        even_keys=True,
        expected=recorded_as_sold,
    )
    return reconcile_status(
        flagged,
        "status",
        "was_sold",
        "sold",
        fallback="in_stock",
        out="actual_sale_status",
        flag="status_matches",
    )


def int_vehicle_sale_status(vehicles: DataFrame, sales: DataFrame) -> DataFrame:
    return with_sale_status(vehicles, sales).select(
        "vehicle_id",
        col("status").alias("recorded_status"),
        "actual_sale_status",
        "status_matches",
    )


def _covers_cost(price_column: str, cost_column: str) -> Column:
    return (
        (col(cost_column) > 0)
        & (col(price_column) > 0)
        & (col(price_column) >= col(cost_column))
    )


def corrected_vehicles(vehicles: DataFrame, sales: DataFrame) -> DataFrame:
    """Correct each staged vehicle's status using the staged sales, and flag whether its pricing is valid."""
    return (
        with_sale_status(vehicles, sales)
        .select(
            "vehicle_id",
            "vin",
            "make",
            "model",
            "model_year",
            "trim",
            "color",
            "mileage",
            "condition",
            "acquisition_date",
            "list_price",
            "cost",
            col("actual_sale_status").alias("status"),
            col("status").alias("recorded_status_raw"),
            "status_matches",
            "title_status",
            "dealership_id",
        )
        .transform(flag_rules, {"is_valid_pricing": _covers_cost("list_price", "cost")})
    )


def dim_vehicles(
    vehicles: DataFrame, sales: DataFrame, raw: DataFrame | None = None
) -> DataFrame:
    """Return the corrected vehicles with duplicate VINs flagged. VINs are read from `raw`, if given."""
    corrected = corrected_vehicles(vehicles, sales)
    source = vehicles if raw is None else raw
    return flag_duplicates(
        corrected, "vin", "is_duplicate_vin", sample_from=source, keys_from=raw
    )


def dim_parts(parts: DataFrame) -> DataFrame:
    return flag_rules(
        parts,
        {
            "is_valid_pricing": _covers_cost("unit_price", "unit_cost"),
            "is_valid_quantity": col("quantity_on_hand") >= 0,
        },
    )
