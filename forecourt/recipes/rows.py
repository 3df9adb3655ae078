"""Selecting, flagging, repairing and deduplicating rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from forecourt import rules
from forecourt.operators import dedup, reconcile
from forecourt.operators.shape import preview
from forecourt.operators.standardize import standardize_emails
from forecourt.plans.warehouse import Warehouse


def customer_mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, email and postal address of every staged customer."""
    customers = Warehouse(spark, data_dir)["stg_customers"].withColumnRenamed(
        "email_cleaned", "email"
    )
    return customers.select(
        "customer_id",
        "last_name",
        "first_name",
        "email",
        "address",
        "city",
        "state",
        "zip",
    )


def refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with a negative amount."""
    return Warehouse(spark, data_dir)["stg_payments"].filter("amount < 0")


def dearest_sales(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return the top `rows` sales by price."""
    return preview(
        Warehouse(spark, data_dir)["stg_sales_transactions"], rows, desc("sale_price")
    )


def flagged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each payment is a refund and whether its reference type is valid."""
    flags = {
        "is_refund": "amount < 0",
        "has_known_type": "reference_type IN ('sale', 'service')",
    }
    return reconcile.flag_rules(Warehouse(spark, data_dir)["stg_payments"], flags)


def repaired_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service order timestamps, flagging and nulling completion times that precede the start time."""
    timestamps = Warehouse(spark, data_dir)["stg_service_orders"].select(
        "service_order_id", "started_at", "completed_at"
    )
    return reconcile.repair_interval(
        timestamps, "started_at", "completed_at", flag="has_timestamp_anomaly"
    )


def order_status_by_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each service order's status with the presence of a completion timestamp."""
    orders = Warehouse(spark, data_dir)["stg_service_orders"]
    statuses = orders.selectExpr(
        "service_order_id", "status", "completed_at IS NOT NULL AS has_ended"
    )
    return reconcile.reconcile_status(
        statuses,
        "status",
        "has_ended",
        rules.COMPLETED,
        "in_progress",
        out="actual_status",
        flag="status_matches",
    )


def lines_keyed_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line items on all columns except `line_item_id`, keeping the lowest id."""
    lines = Warehouse(spark, data_dir)["stg_service_line_items"]
    return dedup.keep_first(lines, lines.drop("line_item_id").columns, "line_item_id")


def part_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one canonical id to all parts with the same part number, across dealerships."""
    parts = Warehouse(spark, data_dir)["stg_parts"].select("part_id", "part_number")
    return dedup.assign_canonical_id(parts, "part_number", "part_id", out="catalog_id")


def customers_sharing_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a non-blank email and flag duplicate emails, ignoring case and surrounding whitespace."""
    emails = standardize_emails(
        Warehouse(spark, data_dir)["raw_customers"].select("customer_id", "email"),
        "email",
    )
    return dedup.flag_duplicates(
        emails.filter(col("email").rlike(r"\S")), "email", "is_shared"
    )
