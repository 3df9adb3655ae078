"""Lookup joins and strategies for handling orphaned foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.operators import integrity, lookup
from forecourt.operators.skew import join_many_to_one
from forecourt.plans.warehouse import Warehouse


def sales_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the dealership name and region to sales, dropping sales with no matching dealership."""
    tables = Warehouse(spark, data_dir)
    sales = tables["stg_sales_transactions"].select(
        "transaction_id", "dealership_id", "sale_price"
    )
    dealerships = tables["stg_dealerships"].select(
        "dealership_id", "dealership_name", "region"
    )
    return join_many_to_one(sales, dealerships, "dealership_id")


def lines_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the part category to each line item, defaulting to 'none'."""
    tables = Warehouse(spark, data_dir)
    lines = tables["stg_service_line_items"].select("line_item_id", "part_id")
    categories = tables["stg_parts"].select("part_id", "category")
    return lookup.left_lookup(
        lines, categories, "part_id", defaults={"category": "none"}
    )


def orders_of_known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service orders that have a matching customer to bill."""
    tables = Warehouse(spark, data_dir)
    return integrity.drop_orphans(
        tables["raw_service_orders"], tables["raw_customers"], "customer_id"
    )


def lines_of_known_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items whose service order exists and has a matching dealership."""
    tables = Warehouse(spark, data_dir)
    lines = tables["raw_service_line_items"].select(
        "line_item_id", "service_order_id", "line_total"
    )
    join_keys = ("service_order_id", "dealership_id")
    return integrity.cascade_drop(
        lines, tables["raw_service_orders"], tables["raw_dealerships"], join_keys
    )


def sales_without_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with no matching salesperson."""
    tables = Warehouse(spark, data_dir)
    return integrity.find_orphans(
        tables["raw_sales_transactions"], tables["raw_salespeople"], "salesperson_id"
    )


def leads_with_verified_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all leads, setting `customer_id` to null where it has no match in `stg_customers`."""
    tables = Warehouse(spark, data_dir)
    return integrity.null_orphans(
        tables["stg_leads"], tables["stg_customers"], "customer_id"
    )


def customers_with_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each customer has an open or in-progress service order."""
    tables = Warehouse(spark, data_dir)
    customers = tables["raw_customers"].select("customer_id")
    orders = tables["raw_service_orders"]
    is_open = col("status").isin("open", "in_progress")
    return integrity.flag_exists(
        customers,
        orders,
        "customer_id",
        "has_open_order",
        where=is_open,
        even_keys=True,
    )


def payments_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the `dealership_id` of the referenced sale or service order to each payment."""
    tables = Warehouse(spark, data_dir)
    lookups_by_type = {
        "sale": tables["raw_sales_transactions"].selectExpr(
            "transaction_id AS reference_id", "dealership_id"
        ),
        "service": tables["raw_service_orders"].selectExpr(
            "service_order_id AS reference_id", "dealership_id"
        ),
    }
    return lookup.polymorphic_lookup(
        tables["stg_payments"], "reference_type", "reference_id", lookups_by_type
    )


def sales_below_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced below the vehicle's cost."""
    tables = Warehouse(spark, data_dir)
    sales = tables["raw_sales_transactions"].select(
        "transaction_id", "vehicle_id", "sale_price"
    )
    costs = tables["raw_vehicles"].select("vehicle_id", "cost")
    return lookup.join_compare(
        sales, costs, "vehicle_id", col("sale_price") < col("cost")
    )
