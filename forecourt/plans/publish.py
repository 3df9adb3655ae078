"""One job per model, for building a single view or mart without the rest of the warehouse.

Each job reads the raw tables in `data_dir` and returns the published DataFrame. Marts overwrite their previous version
in `out_dir`, and reuse the upstream marts stored there when those are up to date.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.models.catalog import MODELS
from forecourt.plans.warehouse import Warehouse
from forecourt.rules import AS_OF


def _publish_with_view(warehouse: Warehouse, dimension: str) -> DataFrame:
    warehouse.publish(MODELS[dimension].inputs[0])
    return warehouse.publish(dimension)


def stg_dealerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dealerships staging view with standardized state codes and phone numbers."""
    return Warehouse(spark, data_dir).publish("stg_dealerships")


def stg_salespeople(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the salespeople staging view with standardized phone numbers."""
    return Warehouse(spark, data_dir).publish("stg_salespeople")


def stg_technicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the technicians staging view with typed hire dates."""
    return Warehouse(spark, data_dir).publish("stg_technicians")


def stg_customers(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Publish the deduplicated customers staging view with standardized contact details and suspect values flagged."""
    return Warehouse(spark, data_dir, as_of=as_of).publish("stg_customers")


def stg_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the leads staging view with a typed customer key and a standardized channel."""
    return Warehouse(spark, data_dir).publish("stg_leads")


def stg_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the deduplicated vehicles staging view with standardized make, mileage and title."""
    return Warehouse(spark, data_dir).publish("stg_vehicles")


def stg_sales_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of all sales with a typed trade-in key and a standardized financing type."""
    return Warehouse(spark, data_dir).publish("stg_sales_transactions")


def stg_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the parts staging view with standardized part numbers."""
    return Warehouse(spark, data_dir).publish("stg_parts")


def stg_service_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the service orders staging view with a typed vehicle key and completion time."""
    return Warehouse(spark, data_dir).publish("stg_service_orders")


def stg_service_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the line items staging view with a typed part key and amounts as recorded."""
    return Warehouse(spark, data_dir).publish("stg_service_line_items")


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payments staging view, which casts types but never corrects values."""
    return Warehouse(spark, data_dir).publish("stg_payments")


def int_customer_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view that maps customers with the same contact details to one canonical id."""
    return Warehouse(spark, data_dir).publish("int_customer_dedup")


def int_service_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view that reconciles each order's recorded total with its line items."""
    return Warehouse(spark, data_dir).publish("int_service_order_totals")


def int_vehicle_sale_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view that reconciles each vehicle's recorded status with its completed sales."""
    return Warehouse(spark, data_dir).publish("int_vehicle_sale_status")


def dim_dealerships(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dealership dimension and publish its staging view."""
    return _publish_with_view(Warehouse(spark, data_dir, out_dir), "dim_dealerships")


def dim_salespeople(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the salesperson dimension and publish its staging view."""
    return _publish_with_view(Warehouse(spark, data_dir, out_dir), "dim_salespeople")


def dim_technicians(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the technician dimension and publish its staging view."""
    return _publish_with_view(Warehouse(spark, data_dir, out_dir), "dim_technicians")


def dim_parts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the parts dimension with pricing and stock flags, and publish its staging view."""
    return _publish_with_view(Warehouse(spark, data_dir, out_dir), "dim_parts")


def dim_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write the customer dimension, in which likely duplicates are flagged but not merged."""
    return Warehouse(spark, data_dir, out_dir, as_of).publish("dim_customers")


def dim_vehicles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the vehicle dimension with corrected status and flags for pricing and duplicate VINs."""
    return Warehouse(spark, data_dir, out_dir).publish("dim_vehicles")


def fct_sales_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sales fact table, excluding invalid prices, duplicate bookings and orphaned foreign keys."""
    return Warehouse(spark, data_dir, out_dir).publish("fct_sales_transactions")


def fct_service_line_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the line item fact table with recomputed amounts and invalid line items flagged."""
    return Warehouse(spark, data_dir, out_dir).publish("fct_service_line_items")


def fct_service_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the service order fact table with totals recomputed from valid line items."""
    return Warehouse(spark, data_dir, out_dir).publish("fct_service_orders")


def mart_sales_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write vehicles sold and revenue per month, dealership and salesperson."""
    return Warehouse(spark, data_dir, out_dir).publish("mart_sales_performance")


def mart_service_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corrected service revenue per month and dealership."""
    return Warehouse(spark, data_dir, out_dir).publish("mart_service_revenue")
