"""The warehouse's suite of 88 data quality checks.

An error means the data cannot be trusted and blocks downstream models. A warning marks an issue that is fixed by a
downstream model or needs manual review.
"""

from collections.abc import Collection
from dataclasses import replace

from forecourt import rules
from forecourt.quality import business_rules
from forecourt.quality.checks import (
    ERROR,
    WARN,
    AcceptedValues,
    Check,
    ColumnCheck,
    NotNull,
    PhoneFormat,
    Positive,
    Relationship,
    Unique,
    build_model_checks,
)


def _checks_with_primary_key(
    model: str, primary_key: str, *extra_checks: ColumnCheck
) -> list[Check]:
    return build_model_checks(
        model, Unique(primary_key), NotNull(primary_key), *extra_checks
    )


def _expect_flag(flag: str, expected: bool, where: str | None = None) -> ColumnCheck:
    return AcceptedValues(flag, (expected,), where=where, severity=WARN)


STAGING_CHECKS = (
    *_checks_with_primary_key("stg_dealerships", "dealership_id"),
    *_checks_with_primary_key(
        "stg_salespeople",
        "salesperson_id",
        Relationship("dealership_id", "stg_dealerships"),
    ),
    *_checks_with_primary_key(
        "stg_technicians",
        "technician_id",
        Relationship("dealership_id", "stg_dealerships"),
    ),
    *_checks_with_primary_key(
        "stg_customers",
        "customer_id",
        _expect_flag("is_valid_email", True, where="email_cleaned IS NOT NULL"),
        _expect_flag("is_valid_date_of_birth", True),
    ),
    *_checks_with_primary_key(
        "stg_leads",
        "lead_id",
        Relationship("customer_id", "stg_customers", severity=WARN),
    ),
    *_checks_with_primary_key(
        "stg_vehicles",
        "vehicle_id",
        NotNull("vin"),
        Unique("vin", severity=WARN),
        Relationship("dealership_id", "stg_dealerships"),
        AcceptedValues("title_status", rules.TITLE_STATUSES, severity=WARN),
    ),
    *_checks_with_primary_key(
        "stg_sales_transactions",
        "transaction_id",
        Relationship("customer_id", "stg_customers", severity=WARN),
        Relationship("vehicle_id", "stg_vehicles", severity=WARN),
        AcceptedValues("financing_type", rules.FINANCING_TYPES),
    ),
    *_checks_with_primary_key("stg_parts", "part_id"),
    *_checks_with_primary_key(
        "stg_service_orders",
        "service_order_id",
        Relationship("technician_id", "stg_technicians", severity=WARN),
        Relationship("vehicle_id", "stg_vehicles", severity=WARN),
    ),
    *_checks_with_primary_key(
        "stg_service_line_items",
        "line_item_id",
        Relationship("service_order_id", "stg_service_orders"),
        Relationship("part_id", "stg_parts", severity=WARN),
    ),
    *_checks_with_primary_key("stg_payments", "payment_id", NotNull("amount")),
)

MART_CHECKS = (
    *_checks_with_primary_key("int_customer_dedup", "customer_id"),
    *_checks_with_primary_key("int_service_order_totals", "service_order_id"),
    *_checks_with_primary_key("int_vehicle_sale_status", "vehicle_id"),
    *_checks_with_primary_key("dim_dealerships", "dealership_id"),
    *_checks_with_primary_key(
        "dim_salespeople", "salesperson_id", PhoneFormat("phone")
    ),
    *_checks_with_primary_key("dim_technicians", "technician_id"),
    *_checks_with_primary_key(
        "dim_customers",
        "customer_id",
        PhoneFormat("phone"),
        _expect_flag("is_valid_email", True, where="email IS NOT NULL"),
    ),
    *_checks_with_primary_key(
        "dim_vehicles",
        "vehicle_id",
        _expect_flag("status_matches", True),
        _expect_flag("is_valid_pricing", True),
        _expect_flag("is_duplicate_vin", False),
    ),
    *_checks_with_primary_key(
        "dim_parts",
        "part_id",
        _expect_flag("is_valid_pricing", True),
        _expect_flag("is_valid_quantity", True),
    ),
    *_checks_with_primary_key(
        "fct_sales_transactions",
        "transaction_id",
        Relationship("customer_id", "dim_customers"),
        Relationship("vehicle_id", "dim_vehicles"),
        Positive("sale_price"),
        AcceptedValues("financing_type", rules.FINANCING_TYPES),
    ),
    *_checks_with_primary_key(
        "fct_service_orders",
        "service_order_id",
        Relationship("technician_id", "dim_technicians"),
        _expect_flag("has_timestamp_anomaly", False),
    ),
    *_checks_with_primary_key(
        "fct_service_line_items",
        "line_item_id",
        Relationship("service_order_id", "fct_service_orders"),
        Relationship("part_id", "dim_parts"),
        _expect_flag("is_valid_line", True),
    ),
)

_SALES = "fct_sales_transactions"
_ORDERS = "fct_service_orders"

BUSINESS_RULES = (
    Check(
        "audit_orphan_sales",
        ERROR,
        (_SALES, "dim_vehicles"),
        business_rules.sales_without_vehicle,
    ),
    Check(
        "audit_sale_before_acquisition",
        ERROR,
        (_SALES, "dim_vehicles"),
        business_rules.sales_before_acquisition,
    ),
    Check("audit_sold_twice", ERROR, (_SALES,), business_rules.vehicles_sold_twice),
    Check("audit_service_interval", ERROR, (_ORDERS,), business_rules.reversed_orders),
    Check(
        "audit_order_totals",
        ERROR,
        (_ORDERS, "fct_service_line_items"),
        business_rules.unreconciled_facts,
    ),
    Check(
        "audit_line_arithmetic",
        WARN,
        ("stg_service_line_items",),
        business_rules.miscalculated_lines,
    ),
    Check(
        "audit_overpayments",
        WARN,
        ("stg_payments", _SALES, _ORDERS),
        business_rules.overpaid_bills,
    ),
    Check(
        "audit_salvage_certified",
        WARN,
        ("dim_vehicles",),
        business_rules.certified_salvage,
    ),
)

ALL_CHECKS = STAGING_CHECKS + MART_CHECKS + BUSINESS_RULES


def waive_checks(names: Collection[str]) -> list[Check]:
    """Return all checks with the named ones downgraded to warnings, so data with known issues can be published."""
    return [
        replace(check, severity=WARN) if check.name in names else check
        for check in ALL_CHECKS
    ]
