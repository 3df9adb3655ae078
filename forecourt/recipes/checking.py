"""Data quality checks outside the warehouse suite, run individually or as a report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt import rules
from forecourt.plans.warehouse import Warehouse
from forecourt.quality.checks import (
    WARN,
    AcceptedValues,
    NoFutureDate,
    NotNull,
    Positive,
    Relationship,
    Unique,
    build_model_checks,
)
from forecourt.quality.report import build_quality_report


def repeated_part_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return part numbers shared by multiple inventory items."""
    return Unique("part_number").violations(Warehouse(spark, data_dir)["stg_parts"])


def undated_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads with a null creation timestamp."""
    return NotNull("created_at").violations(Warehouse(spark, data_dir)["stg_leads"])


def unknown_trade_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose trade-in vehicle has no match in `stg_vehicles`."""
    tables = Warehouse(spark, data_dir)
    check = Relationship("trade_in_vehicle_id", to="stg_vehicles", field="vehicle_id")
    return check.violations(tables["stg_sales_transactions"], tables[check.to])


def parts_out_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parts whose quantity on hand is zero or negative."""
    return Positive("quantity_on_hand").violations(
        Warehouse(spark, data_dir)["stg_parts"]
    )


def postdated_payments(
    spark: SparkSession, data_dir: str, as_of: date = rules.AS_OF
) -> DataFrame:
    """Return payments dated after `as_of`."""
    return NoFutureDate("payment_date", as_of).violations(
        Warehouse(spark, data_dir)["stg_payments"]
    )


def part_lines_without_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-labor line items with a null `part_id`."""
    check = NotNull("part_id", where="line_type IS DISTINCT FROM 'labor'")
    return check.violations(Warehouse(spark, data_dir)["stg_service_line_items"])


def payment_feed_report(
    spark: SparkSession, data_dir: str, as_of: date = rules.AS_OF
) -> DataFrame:
    """Build a data quality report on the payments feed for the upstream team."""
    checks = build_model_checks(
        "stg_payments",
        Unique("payment_id"),
        NotNull("reference_id"),
        AcceptedValues("reference_type", ("sale", "service")),
        Positive("amount", severity=WARN),
        NoFutureDate("payment_date", as_of, severity=WARN),
    )
    return build_quality_report(Warehouse(spark, data_dir), checks).to_frame(spark)
