"""Service facts and their monthly rollup. Recorded totals are unreliable, so they are recomputed from line items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from forecourt import rules
from forecourt.operators.integrity import cascade_drop, drop_orphans, null_orphans
from forecourt.operators.reconcile import flag_rules, reconcile_totals, repair_interval
from forecourt.operators.rollup import Rollup, monthly_rollup, sum_by
from forecourt.operators.standardize import recompute_amounts

SERVICE_REVENUE = Rollup(
    time="started_at",
    dimensions=("dealership_id",),
    amount="total_amount",
    month="service_month",
    count="service_orders_count",
    total="total_service_revenue",
    average="avg_order_value",
)


def is_valid_line() -> Column:
    return (col("quantity") > 0) & (col("unit_price") > 0)


def filter_completed_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(col("status") == rules.COMPLETED)


def recompute_line_totals(lines: DataFrame) -> DataFrame:
    """Recompute each line's total and flag whether it can be billed."""
    repriced = recompute_amounts(lines, "quantity", "unit_price", out="line_total")
    return flag_rules(repriced, {"is_valid_line": is_valid_line()})


def int_service_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile each recorded order total with the sum of its recorded line totals, including invalid lines."""
    return reconcile_totals(
        orders, lines, "service_order_id", "total_amount", "line_total"
    )


def reprice_lines_for_orders(
    lines: DataFrame, orders: DataFrame, technicians: DataFrame
) -> DataFrame:
    """Return repriced lines for the `orders` retained in the order fact. Invalid lines are kept."""
    return recompute_line_totals(
        cascade_drop(
            lines, orders, technicians, keys=("service_order_id", "technician_id")
        )
    )


def standing_lines(
    lines: DataFrame, orders: DataFrame, technicians: DataFrame
) -> DataFrame:
    """Build the line item fact without the `part_id` column."""
    return reprice_lines_for_orders(lines, orders, technicians).drop("part_id")


def fct_service_line_items(
    lines: DataFrame, orders: DataFrame, technicians: DataFrame, parts: DataFrame
) -> DataFrame:
    """Return repriced lines for the retained orders, with unknown part ids set to null."""
    repriced = reprice_lines_for_orders(lines, orders, technicians)
    return null_orphans(repriced, parts, "part_id", sample_from=lines, keys_from=lines)


def fct_service_orders(
    orders: DataFrame, lines: DataFrame, technicians: DataFrame
) -> DataFrame:
    """Keep orders with a known technician, total their valid lines and repair invalid completion times.

    The totals match the line item fact but come from the staged lines: aggregating before any join shuffles one row
    per order instead of every line, and avoids hot keys.
    """
    totals = sum_by(
        recompute_line_totals(lines),
        "service_order_id",
        "line_total",
        col("is_valid_line"),
        out="total_amount",
    )
    return (
        drop_orphans(orders, technicians, "technician_id")
        .withColumnRenamed("total_amount", "recorded_total_amount_raw")
        .join(totals, "service_order_id", "left")
        .fillna({"total_amount": 0.0})
        .transform(
            repair_interval, "started_at", "completed_at", flag="has_timestamp_anomaly"
        )
        .select(
            "service_order_id",
            "vehicle_id",
            "customer_id",
            "technician_id",
            "dealership_id",
            "started_at",
            "completed_at",
            "has_timestamp_anomaly",
            "odometer_reading",
            "status",
            "total_amount",
            "recorded_total_amount_raw",
        )
    )


def mart_service_revenue(order_fact: DataFrame) -> DataFrame:
    return monthly_rollup(filter_completed_orders(order_fact), SERVICE_REVENUE)
