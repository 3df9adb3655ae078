"""Model tests on small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime

import pytest

from forecourt.plans.warehouse import Warehouse
from forecourt.quality import business_rules
from tests.support import rows, write_tables

MARCH = date(2024, 3, 1)


@pytest.fixture(scope="module")
def workshop(spark, tmp_path_factory):
    def make_order(order_id, technician_id, status, completed_at, total):
        return (
            order_id,
            None,
            1,
            technician_id,
            1,
            datetime(2024, 3, 31, 10),
            completed_at,
            100,
            status,
            total,
        )

    lines = [
        (1, "1", 2, 10.0, 25.0),
        (1, "", 1, 50.0, 50.0),
        (2, "9", 1, 30.0, 30.0),
        (2, "1", -2, -10.0, 20.0),
        (4, "1", 1, 10.0, 10.0),
        (5, "1", 1, 10.0, 10.0),
    ]
    payments = [(1, 60.0), (1, 60.01), (2, 80.0), (4, 500.0)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("workshop"),
        raw_technicians=[{"technician_id": 1}],
        raw_parts=[{"part_id": 1}],
        raw_service_orders=[
            make_order(1, 1, "completed", "2024-04-01 09:00:00", 75.0),
            make_order(2, 1, "completed", "2024-03-31 08:00:00", 100.0),
            make_order(3, 1, "completed", "", 40.0),
            make_order(4, 9, "completed", "2024-03-31 11:00:00", 10.0),
            make_order(5, 1, "open", "2024-03-31 10:00:00", 10.0),
        ],
        raw_service_line_items=[
            (i, *line[:2], "part", "Filter", *line[2:])
            for i, line in enumerate(lines, 1)
        ],
        raw_payments=[
            (i, "service", bill_id, MARCH, amount, "card")
            for i, (bill_id, amount) in enumerate(payments)
        ],
    )
    return Warehouse(spark, data_dir)


@pytest.fixture(scope="module")
def showroom(spark, tmp_path_factory):
    customers = [
        (1, "Robert", "212-555-0142", "a@example.com"),
        (2, "Robert", "212-555-0142", "b@example.com"),
        (3, "Bob", "212-555-0142", "a@example.com"),
        (4, "Robert", "2125550142", "a@example.com"),
        (5, "Robert", "212-555-0199", "a@example.com"),
    ]
    statuses = ["in_stock", "in_stock", "in_stock", "sold"]
    sales = [
        (1, 1, 1, 0.0, None, "completed"),
        (2, 1, 1, 100.0, "99", "completed"),
        (3, 1, 1, 150.0, None, "completed"),
        (4, 2, 2, 200.0, None, "completed"),
        (5, 3, 5, 300.0, "4", "cancelled"),
        (6, 99, 5, 400.0, None, "completed"),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("showroom"),
        raw_customers=[
            {
                "customer_id": i,
                "first_name": name,
                "phone": phone,
                "email": email,
                "date_of_birth": "2011-06-01",
            }
            for i, name, phone, email in customers
        ],
        raw_vehicles=[
            {"vehicle_id": i, "vin": f"V{i}", "status": status}
            for i, status in enumerate(statuses, 1)
        ],
        raw_sales_transactions=[
            (
                i,
                vehicle_id,
                customer_id,
                1,
                1,
                date(2024, 3, 5),
                price,
                trade_in_id,
                "cash",
                status,
            )
            for i, vehicle_id, customer_id, price, trade_in_id, status in sales
        ],
    )
    return Warehouse(spark, data_dir)


def test_order_totals_are_reconciled_against_all_line_items(workshop):
    totals_df = workshop["int_service_order_totals"].select(
        "service_order_id", "calculated_total", "total_variance"
    )
    assert rows(totals_df) == [
        (1, 75, 0),
        (2, 50, 50),
        (3, 0, 40),
        (4, 10, 0),
        (5, 10, 0),
    ]


def test_line_item_fact_recalculates_totals_and_keeps_invalid_lines(workshop):
    columns = ["line_item_id", "part_id", "line_total", "is_valid_line"]
    assert rows(workshop["fct_service_line_items"].select(columns)) == [
        (1, 1, 20, True),
        (2, None, 50, True),
        (3, None, 30, True),
        (4, 1, 20, False),
        (6, 1, 10, True),
    ]


def test_order_fact_total_sums_only_valid_lines(workshop):
    columns = [
        "service_order_id",
        "total_amount",
        "has_timestamp_anomaly",
        "completed_at",
    ]
    assert rows(workshop["fct_service_orders"].select(columns)) == [
        (1, 70, False, datetime(2024, 4, 1, 9)),
        (2, 30, True, None),
        (3, 0, None, None),
        (5, 10, False, datetime(2024, 3, 31, 10)),
    ]


def test_service_revenue_groups_completed_orders_by_start_month(workshop):
    assert rows(workshop["mart_service_revenue"]) == [(MARCH, 1, 3, 100.0, 33.33)]


def test_only_overpayments_above_tolerance_are_reported(workshop):
    models = [
        workshop[name]
        for name in ("stg_payments", "fct_sales_transactions", "fct_service_orders")
    ]
    assert rows(business_rules.overpaid_bills(*models)) == [
        ("service", 1, 120.01, 70.0)
    ]


def test_customer_dedup_drops_exact_matches_and_flags_likely_duplicates(showroom):
    assert rows(showroom["int_customer_dedup"]) == [
        (1, 1, True),
        (3, 1, True),
        (4, 1, True),
        (5, 5, False),
    ]


def test_birth_date_validation_uses_as_of_date(spark, showroom):
    next_year_warehouse = Warehouse(spark, showroom.data_dir, as_of=date(2027, 1, 1))
    assert not showroom["stg_customers"].first().is_valid_date_of_birth
    assert next_year_warehouse["stg_customers"].first().is_valid_date_of_birth


def test_sales_dedup_prefers_priced_sale_over_earlier_zero_price_sale(showroom):
    sales_df = showroom["fct_sales_transactions"].select(
        "transaction_id", "trade_in_vehicle_id"
    )
    assert rows(sales_df) == [(2, None), (5, 4)]
    assert rows(showroom["mart_sales_performance"]) == [(MARCH, 1, 1, 1, 100.0, 100.0)]


def test_dropped_sale_still_marks_vehicle_as_sold(showroom):
    assert rows(showroom["int_vehicle_sale_status"].drop("recorded_status")) == [
        (1, "sold", False),
        (2, "sold", False),
        (3, "in_stock", True),
        (4, "in_stock", False),
    ]
