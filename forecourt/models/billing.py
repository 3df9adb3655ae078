"""Bills and payments in the common schema used by the finance jobs.

A payment references its bill by type and id. Sale and order ids overlap, so the type is always part of the join key.
"""

from pyspark.sql import Column, DataFrame

from forecourt import rules
from forecourt.functions.money import to_cents
from forecourt.models.sales import completed_sales
from forecourt.models.service import filter_completed_orders
from forecourt.operators.shape import union_labelled

BILL_KEY = ["reference_type", "reference_id"]


def get_bills_by_type(
    sales_fact: DataFrame, order_fact: DataFrame
) -> dict[str, DataFrame]:
    party_cols = ("dealership_id", "customer_id")
    bill_cols = ("reference_id", "reference_total", "status", "bill_date", *party_cols)
    sales = sales_fact.select(
        "transaction_id", "sale_price", "sale_status", "sale_date", *party_cols
    )
    orders = order_fact.selectExpr(
        "service_order_id", "total_amount", "status", "date(started_at)", *party_cols
    )
    return {"sale": sales.toDF(*bill_cols), "service": orders.toDF(*bill_cols)}


def union_bills(sales_fact: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Return one row per sale or service order, regardless of status."""
    return union_labelled(get_bills_by_type(sales_fact, order_fact), "reference_type")


def get_completed_bills(sales_fact: DataFrame, order_fact: DataFrame) -> DataFrame:
    return union_bills(completed_sales(sales_fact), filter_completed_orders(order_fact))


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Return one row per payment. Redelivered payments arrive as exact duplicates."""
    return payments.select("payment_id", *BILL_KEY, "payment_date", "amount").distinct()


def is_overpaid() -> Column:
    return to_cents("total_paid") - to_cents("reference_total") > to_cents(
        rules.PAYMENT_TOLERANCE
    )
