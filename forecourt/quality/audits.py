"""Audit jobs that return the rows violating each business rule, for manual correction.

Rules that the marts satisfy by construction are applied to both layers. The `staging` rows show the defect in the
source data, and the absence of `mart` rows confirms that it was fixed.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.models.staging import get_staged_ids
from forecourt.operators.shape import union_labelled
from forecourt.plans.warehouse import Warehouse
from forecourt.quality import business_rules


def _union_by_layer(staging: DataFrame, mart: DataFrame) -> DataFrame:
    return union_labelled({"staging": staging, "mart": mart}, "layer")


def audit_line_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items whose recorded total differs from quantity times price by more than a cent."""
    return business_rules.miscalculated_lines(
        Warehouse(spark, data_dir)["stg_service_line_items"]
    )


def audit_orphan_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return sales with no matching vehicle, before and after cleaning."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    staged_sales = warehouse["stg_sales_transactions"]
    return _union_by_layer(
        business_rules.sales_without_vehicle(
            staged_sales, get_staged_ids(warehouse["raw_vehicles"])
        ),
        business_rules.sales_without_vehicle(
            warehouse.lean("fct_sales_transactions"),
            warehouse.ids("dim_vehicles"),
            staged_sales,
        ),
    )


def audit_sale_before_acquisition(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return sales dated before their vehicle was acquired."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return business_rules.sales_before_acquisition(
        warehouse.lean("fct_sales_transactions"),
        warehouse["stg_vehicles"],
        sample_from=warehouse["stg_sales_transactions"],
    )


def audit_overpayments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return sales and service orders overpaid by more than the tolerance, for finance review."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return business_rules.overpaid_bills(
        warehouse["stg_payments"],
        warehouse.lean("fct_sales_transactions"),
        warehouse["fct_service_orders"],
    )


def audit_service_interval(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return service orders whose end time precedes their start time, before and after cleaning."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return _union_by_layer(
        business_rules.reversed_orders(warehouse["stg_service_orders"]),
        business_rules.reversed_orders(warehouse["fct_service_orders"]),
    )


def audit_order_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return service orders whose total does not match their line items, before and after cleaning."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return _union_by_layer(
        business_rules.find_unreconciled_orders(
            warehouse["stg_service_orders"], warehouse["stg_service_line_items"]
        ),
        business_rules.unreconciled_facts(
            warehouse["fct_service_orders"], warehouse.lean("fct_service_line_items")
        ),
    )


def audit_salvage_certified(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return vehicles with a salvage title that are in stock as certified, for compliance review."""
    return business_rules.certified_salvage(
        Warehouse(spark, data_dir, out_dir).lean("dim_vehicles")
    )


def audit_sold_twice(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return vehicles that still have multiple completed sales after duplicate bookings are removed."""
    return business_rules.vehicles_sold_twice(
        Warehouse(spark, data_dir, out_dir).lean("fct_sales_transactions")
    )


def audit_odometer_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service orders whose odometer reading is below an earlier reading for the same vehicle."""
    warehouse = Warehouse(spark, data_dir)
    return business_rules.find_odometer_rollbacks(
        warehouse["stg_service_orders"], warehouse["raw_vehicles"]
    )


def audit_completed_without_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed service orders without a valid completion time, and the reason for each."""
    return business_rules.find_invalid_completion_times(
        Warehouse(spark, data_dir)["raw_service_orders"]
    )
