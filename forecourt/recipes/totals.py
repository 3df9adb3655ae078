"""Sums, rollups and counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt import rules
from forecourt.models.billing import BILL_KEY
from forecourt.operators import reconcile
from forecourt.operators.dedup import find_duplicate_keys
from forecourt.operators.rollup import Rollup, monthly_rollup, sum_by
from forecourt.plans.warehouse import Warehouse


def labor_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the recorded labor charges for each service order."""
    lines = Warehouse(spark, data_dir)["stg_service_line_items"]
    return sum_by(
        lines,
        "service_order_id",
        "line_total",
        where=col("line_type") == "labor",
        out="labor_total",
    )


def monthly_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count, total and average amount per month and payment method."""
    rollup = Rollup(time="payment_date", dimensions=("method",), amount="amount")
    return monthly_rollup(Warehouse(spark, data_dir)["stg_payments"], rollup)


def model_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of make, model and trim that have been in stock."""
    return (
        Warehouse(spark, data_dir)["stg_vehicles"]
        .select("make", "model", "trim")
        .distinct()
    )


def bills_paid_in_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills referenced by more than one payment row."""
    return find_duplicate_keys(Warehouse(spark, data_dir)["stg_payments"], BILL_KEY)


def _load_sales_and_payments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Warehouse(spark, data_dir)
    payments = tables["stg_payments"].filter("reference_type = 'sale'")
    return tables["stg_sales_transactions"], payments.withColumnRenamed(
        "reference_id", "transaction_id"
    )


def sale_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sale's price with the sum of its payments."""
    sales, payments = _load_sales_and_payments(spark, data_dir)
    return reconcile.reconcile_totals(
        sales, payments, "transaction_id", "sale_price", "amount"
    )


def mispaid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that are overpaid or underpaid by more than the payment tolerance."""
    sales, payments = _load_sales_and_payments(spark, data_dir)
    return reconcile.find_total_mismatches(
        sales,
        payments,
        "transaction_id",
        "sale_price",
        "amount",
        rules.PAYMENT_TOLERANCE,
        out="total_paid",
    )
