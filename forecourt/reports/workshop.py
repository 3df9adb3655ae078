"""Workshop reports: service order data quality, technician workload and parts inventory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from forecourt import rules
from forecourt.functions.money import to_cents, from_cents, sum_or_zero
from forecourt.functions.temporal import month_start, seconds_between
from forecourt.models.service import (
    filter_completed_orders,
    is_valid_line,
    reprice_lines_for_orders,
)
from forecourt.operators.integrity import flag_known
from forecourt.operators.sequence import with_preceding_max
from forecourt.plans.warehouse import Warehouse


def service_defect_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service order counts by data quality defect, and the defect-free share, per month and dealership."""
    tables = Warehouse(spark, data_dir)
    line_summary = (
        tables["stg_service_line_items"]
        .groupBy("service_order_id")
        .agg(
            F.sum(to_cents("line_total")).alias("line_sum"),
            bool_and(is_valid_line()).alias("lines_valid"),
        )
    )
    orders = flag_known(
        tables["stg_service_orders"],
        tables.ids("dim_technicians"),
        "technician_id",
        "staffed",
    )
    variance = to_cents("total_amount") - coalesce("line_sum", lit(0))
    defects = {
        "unknown_technician": ~col("staffed"),
        "reversed_interval": col("completed_at") < col("started_at"),
        "total_mismatch": F.abs(variance) > to_cents(rules.TOTAL_TOLERANCE),
        "invalid_line": ~col("lines_valid"),
    }
    return (
        orders.join(line_summary, "service_order_id", "left")
        .withColumns(defects)
        .groupBy(month_start("started_at").alias("service_month"), "dealership_id")
        .agg(
            count("*").alias("order_count"),
            *[count_if(defect).alias(defect) for defect in defects],
            (count_if(~greatest(*defects)) / count("*")).alias("clean_share"),
        )
    )


def _sum_hours(seconds: Column | str) -> Column:
    return sum_or_zero(seconds).cast("double") / 3600


def technician_workload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize completed orders, revenue and hours per technician and month.

    Booked hours are the sum of order durations. Busy hours count overlapping intervals only once: each order
    contributes only the time after the latest end of all orders that started before it.
    """
    group_keys = ["technician_id", "service_month"]
    orders_by_start = (
        filter_completed_orders(
            Warehouse(spark, data_dir, out_dir)["fct_service_orders"]
        )
        .dropna(subset="started_at")
        .groupBy(
            "technician_id",
            month_start("started_at").alias("service_month"),
            "started_at",
        )
        .agg(
            count("*").alias("orders"),
            F.sum(to_cents("total_amount")).alias("revenue"),
            count("completed_at").alias("timed"),
            F.sum(seconds_between("started_at", "completed_at")).alias("booked"),
            F.max("completed_at").alias("ended_at"),
        )
    )
    non_overlapping_seconds = seconds_between(
        greatest("started_at", "busy_until"), "ended_at"
    )
    return (
        with_preceding_max(
            orders_by_start, group_keys, "started_at", "ended_at", out="busy_until"
        )
        .groupBy(group_keys)
        .agg(
            F.sum("orders").alias("order_count"),
            from_cents(F.sum("revenue")).alias("revenue"),
            F.sum("timed").alias("timed_orders"),
            _sum_hours("booked").alias("booked_hours"),
            _sum_hours(
                when(non_overlapping_seconds > 0, non_overlapping_seconds)
            ).alias("busy_hours"),
        )
    )


def parts_stock_cover(
    spark: SparkSession, data_dir: str, year: int = rules.AS_OF.year - 1
) -> DataFrame:
    """Return each part's usage in the completed orders of `year` and its days of stock cover at that rate."""
    tables = Warehouse(spark, data_dir)
    orders = filter_completed_orders(tables["stg_service_orders"]).filter(
        f"started_at >= TIMESTAMP_NTZ '{year:04d}-01-01' AND started_at < TIMESTAMP_NTZ '{year + 1:04d}-01-01'"
    )
    part_lines = (
        tables["stg_service_line_items"]
        .filter(is_valid_line())
        .dropna(subset="part_id")
    )
    usage = (
        reprice_lines_for_orders(part_lines, orders, tables.ids("dim_technicians"))
        .groupBy("part_id")
        .agg(
            F.sum("quantity").alias("units_used"),
            from_cents(F.sum(to_cents("line_total"))).alias("revenue"),
        )
    )
    on_hand = col("quantity_on_hand").cast("long")
    days_of_cover = when(on_hand >= 0, on_hand * 365 / col("units_used"))
    return (
        tables["dim_parts"]
        .join(usage, "part_id", "left")
        .select(
            "part_id",
            "part_number",
            "units_used",
            "revenue",
            days_of_cover.alias("days_of_cover"),
        )
        .fillna(0, subset=["units_used", "revenue"])
    )
