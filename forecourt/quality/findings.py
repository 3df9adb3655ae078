"""Jobs that list the violations of one check type across models. The quality report only counts them."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt import rules
from forecourt.operators.shape import union_all
from forecourt.plans.warehouse import Warehouse
from forecourt.quality.checks import (
    AcceptedValues,
    Check,
    NoFutureDate,
    NotNull,
    PhoneFormat,
    Positive,
    Relationship,
    Tables,
    Unique,
    build_model_checks,
)
from forecourt.quality.suite import STAGING_CHECKS


def list_violations(
    tables: Tables, checks: Iterable[Check], *expr_templates: str
) -> DataFrame:
    """Union the violations of column checks, labeled with their model and column names.

    `expr_templates` are SQL expressions, where `{value}` is the checked column and `{id}` is the model's first column.
    """

    def select_violations(check: Check) -> DataFrame:
        model = check.reads[0]
        column = check.on_column.column
        exprs = [
            sql.format(value=f"`{column}`", id=f"`{tables[model].columns[0]}`")
            for sql in expr_templates
        ]
        return check.violations(tables).selectExpr(
            f"'{model}' AS model_name", f"'{column}' AS column_name", *exprs
        )

    return union_all(map(select_violations, checks))


def check_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate VINs and ids."""
    checks = [
        *build_model_checks("stg_vehicles", Unique("vin")),
        *build_model_checks("stg_leads", Unique("lead_id")),
        *build_model_checks("stg_payments", Unique("payment_id")),
        *build_model_checks("stg_service_line_items", Unique("line_item_id")),
    ]
    return list_violations(
        Warehouse(spark, data_dir), checks, "string({value}) AS value", "n_records"
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with a null VIN, amount or required key."""
    checks = [
        *build_model_checks("stg_vehicles", NotNull("vin")),
        *build_model_checks("stg_payments", NotNull("amount")),
        *build_model_checks(
            "stg_sales_transactions", NotNull("vehicle_id"), NotNull("customer_id")
        ),
        *build_model_checks(
            "stg_service_orders", NotNull("customer_id"), NotNull("technician_id")
        ),
        *build_model_checks("stg_service_line_items", NotNull("service_order_id")),
    ]
    return list_violations(Warehouse(spark, data_dir), checks, "{id} AS row_id")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category values that are still invalid after cleaning, and the count of malformed emails."""
    checks = [
        *build_model_checks(
            "stg_vehicles", AcceptedValues("title_status", rules.TITLE_STATUSES)
        ),
        *build_model_checks(
            "stg_sales_transactions",
            AcceptedValues("financing_type", rules.FINANCING_TYPES),
        ),
        *build_model_checks(
            "stg_leads", AcceptedValues("source_channel", rules.LEAD_CHANNELS)
        ),
        *build_model_checks(
            "stg_service_line_items", AcceptedValues("line_type", rules.LINE_TYPES)
        ),
        *build_model_checks(
            "stg_customers",
            AcceptedValues(
                "is_valid_email", (True,), where="email_cleaned IS NOT NULL"
            ),
        ),
    ]
    return list_violations(
        Warehouse(spark, data_dir), checks, "string({value}) AS value", "n_records"
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned rows for each of the ten foreign keys covered by the staging checks."""
    checks = [
        check for check in STAGING_CHECKS if isinstance(check.on_column, Relationship)
    ]
    return list_violations(
        Warehouse(spark, data_dir), checks, "{id} AS row_id", "{value} AS missing_key"
    )


def check_positive_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows whose price, cost or quantity is zero or negative."""
    checks = [
        *build_model_checks("stg_sales_transactions", Positive("sale_price")),
        *build_model_checks("stg_vehicles", Positive("cost"), Positive("list_price")),
        *build_model_checks(
            "stg_service_line_items", Positive("quantity"), Positive("unit_price")
        ),
    ]
    return list_violations(
        Warehouse(spark, data_dir), checks, "{id} AS row_id", "double({value}) AS value"
    )


def check_phone_format(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return customers, salespeople and dealerships whose phone number is not ten digits after cleaning."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    tables = {
        model: warehouse.lean(model)
        for model in ("dim_customers", "dim_salespeople", "dim_dealerships")
    }
    checks = [
        check
        for model in tables
        for check in build_model_checks(model, PhoneFormat("phone"))
    ]
    return list_violations(tables, checks, "{id} AS row_id", "phone").drop(
        "column_name"
    )


def check_future_dates(
    spark: SparkSession, data_dir: str, as_of: date = rules.AS_OF
) -> DataFrame:
    """Return sale, payment, lead and birth dates that fall after the start of `as_of`."""
    checks = [
        *build_model_checks("stg_sales_transactions", NoFutureDate("sale_date", as_of)),
        *build_model_checks("stg_payments", NoFutureDate("payment_date", as_of)),
        *build_model_checks("stg_leads", NoFutureDate("created_at", as_of)),
        *build_model_checks("stg_customers", NoFutureDate("date_of_birth", as_of)),
    ]
    tables = Warehouse(spark, data_dir, as_of=as_of)
    return list_violations(
        tables, checks, "{id} AS row_id", "CAST({value} AS timestamp_ntz) AS value"
    )
