"""Business rule checks. Each takes the models it validates and returns the rows that violate the rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from forecourt import rules
from forecourt.functions.money import to_cents
from forecourt.models.billing import BILL_KEY, union_bills, is_overpaid
from forecourt.models.sales import completed_sales
from forecourt.models.service import filter_completed_orders
from forecourt.models.staging import stg_service_orders
from forecourt.operators.dedup import find_duplicate_keys
from forecourt.operators.integrity import drop_orphans, find_orphans
from forecourt.operators.lookup import join_compare
from forecourt.operators.reconcile import find_total_mismatches
from forecourt.operators.rollup import sum_by
from forecourt.operators.sequence import with_preceding_max
from forecourt.operators.standardize import recompute_amounts


def miscalculated_lines(lines: DataFrame) -> DataFrame:
    recorded = lines.select("line_item_id", "quantity", "unit_price", "line_total")
    expected = recompute_amounts(
        recorded, "quantity", "unit_price", out="expected_line_total"
    )
    return expected.filter(
        F.abs(to_cents("line_total") - to_cents("expected_line_total"))
        > to_cents(rules.TOTAL_TOLERANCE)
    )


def sales_without_vehicle(
    sales: DataFrame, vehicles: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    return find_orphans(
        sales.select("transaction_id", "vehicle_id"),
        vehicles,
        "vehicle_id",
        sample_from=sample_from,
    )


def sales_before_acquisition(
    sales: DataFrame, vehicles: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    acquisition_dates = vehicles.select("vehicle_id", "acquisition_date")
    violations = join_compare(
        sales,
        acquisition_dates,
        "vehicle_id",
        col("sale_date") < col("acquisition_date"),
        sample_from,
    )
    return violations.select("transaction_id", "sale_date", "acquisition_date")


def overpaid_bills(
    payments: DataFrame, sales: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return overpaid bills. Payments are not deduplicated, so a duplicate payment shows up as an overpayment."""
    payment_totals = sum_by(payments, BILL_KEY, "amount", out="total_paid")
    overpaid = payment_totals.join(union_bills(sales, orders), BILL_KEY).filter(
        is_overpaid()
    )
    return overpaid.select(*BILL_KEY, "total_paid", "reference_total")


def reversed_orders(orders: DataFrame) -> DataFrame:
    return orders.select("service_order_id", "started_at", "completed_at").filter(
        "completed_at < started_at"
    )


def find_unreconciled_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return find_total_mismatches(
        orders,
        lines,
        "service_order_id",
        "total_amount",
        "line_total",
        out="line_item_sum",
    )


def unreconciled_facts(order_fact: DataFrame, line_fact: DataFrame) -> DataFrame:
    return find_unreconciled_orders(order_fact, line_fact.filter("is_valid_line"))


def is_certified_salvage() -> Column:
    return (
        (col("title_status") == "salvage")
        & (col("condition") == "certified")
        & (col("status") == "in_stock")
    )


def certified_salvage(vehicles: DataFrame) -> DataFrame:
    return vehicles.filter(is_certified_salvage()).select(
        "vehicle_id", "title_status", "condition", "status"
    )


def vehicles_sold_twice(sales: DataFrame) -> DataFrame:
    return find_duplicate_keys(
        completed_sales(sales), "vehicle_id", count="completed_sale_count"
    )


def find_odometer_rollbacks(orders: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return orders with a lower odometer reading than a strictly earlier order for the same known vehicle."""
    vehicle_time_key = ["vehicle_id", "started_at"]
    readings = orders.select(
        "service_order_id", *vehicle_time_key, "odometer_reading"
    ).dropna()
    reading = col("odometer_reading")
    reading_ranges = readings.groupBy(vehicle_time_key).agg(
        F.min(reading).alias("low"), F.max(reading).alias("high")
    )
    candidates = (
        with_preceding_max(
            reading_ranges,
            "vehicle_id",
            "started_at",
            "high",
            out="highest_earlier_reading",
        )
        .filter("low < highest_earlier_reading")
        .drop("low", "high")
        .transform(drop_orphans, vehicles, "vehicle_id", sample_from=readings)
    )
    rollback_miles = col("highest_earlier_reading").cast("long") - reading
    return join_compare(
        readings, candidates, vehicle_time_key, rollback_miles > 0
    ).withColumn("rollback_miles", rollback_miles)


def find_invalid_completion_times(raw_orders: DataFrame) -> DataFrame:
    """Return completed orders whose completion time is missing, unparseable or before the start time."""
    staged = stg_service_orders(
        filter_completed_orders(raw_orders).withColumn(
            "completed_at_raw", col("completed_at")
        )
    )
    reason = (
        when(coalesce("completed_at_raw", lit("")) == "", "missing")
        .when(isnull("completed_at"), "unreadable")
        .when(col("completed_at") < col("started_at"), "before_start")
    )
    violations = staged.withColumn("reason", reason).dropna(subset="reason")
    return violations.select(
        "service_order_id", "dealership_id", "started_at", "completed_at_raw", "reason"
    )
