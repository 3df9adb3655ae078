"""Tests for reports and review jobs on small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from forecourt.matching.reviews import CONFLICTS_TABLE, apply_match_reviews
from forecourt.matching.vehicles import vehicle_identity_clusters
from forecourt.plans.comparison import summarize_column_changes
from forecourt.plans.quarantine import quarantine_blocking_rows
from forecourt.recipes.rows import customers_sharing_email
from forecourt.reports import finance
from forecourt.reports.customers import service_retention_cohorts
from forecourt.reports.marketing import lead_enquiries
from forecourt.reports.showroom import inventory_daily_on_hand
from forecourt.reports.stewardship import rejected_rows
from forecourt.reports.workshop import technician_workload
from forecourt.rules import AS_OF
from forecourt.sources.store import TableStore
from tests.support import create_df, rows, write_tables

MARCH = date(2024, 3, 1)
DAY = date(2024, 3, 5)
NOON = datetime(2024, 3, 5, 12)


def sale(
    sale_id,
    price,
    day=DAY,
    vehicle=None,
    customer=1,
    dealership=1,
    status="completed",
    financing="cash",
):
    return (
        sale_id,
        vehicle or sale_id,
        customer,
        1,
        dealership,
        day,
        price,
        None,
        financing,
        status,
    )


def make_order(
    order_id,
    total=0.0,
    start=NOON,
    end=None,
    technician=1,
    customer=1,
    dealership=1,
    status="completed",
):
    return (
        order_id,
        None,
        customer,
        technician,
        dealership,
        start,
        end,
        0,
        status,
        total,
    )


def line(line_item_id, order_id, price, quantity=1, total=None):
    return (
        line_item_id,
        order_id,
        None,
        "labor",
        "Work",
        quantity,
        price,
        price if total is None else total,
    )


def make_payment(payment_id, bill_id, amount, bill_type="sale", day=DAY):
    return payment_id, bill_type, bill_id, day, amount, "card"


@pytest.fixture
def tables(tmp_path):
    """Return a table writer that defaults to one dealership, one technician, nine customers and nine vehicles."""
    defaults = {
        "dealerships": [{"dealership_id": 1}],
        "technicians": [{"technician_id": 1}],
        "customers": [
            {"customer_id": n, "last_name": f"Name {n}"} for n in range(1, 10)
        ],
        "vehicles": [{"vehicle_id": n, "vin": f"V{n}"} for n in range(1, 10)],
    }

    def write_dataset(match_reviews=(), **overrides):
        raw_tables = {
            f"raw_{name}": records for name, records in (defaults | overrides).items()
        }
        return write_tables(
            tmp_path / "data", match_reviews=match_reviews, **raw_tables
        )

    return write_dataset


def test_payment_reconciliation_tolerance_of_50_is_inclusive(spark, tables):
    payments = [
        make_payment(1, 1, 50.0),
        make_payment(1, 1, 50.0),
        make_payment(2, 2, 49.99),
        make_payment(3, 3, 150.0),
        make_payment(4, 4, 160.01),
    ]
    payments += [
        make_payment(5, 4, -10.0),
        make_payment(6, 1, None, "Sale"),
        make_payment(7, None, 5.0, None),
    ]
    sales = [*(sale(n, 100.0) for n in range(1, 6)), sale(6, 100.0, status="pending")]
    data_dir = tables(
        sales_transactions=sales, service_orders=[make_order(1)], payments=payments
    )
    assert rows(finance.payment_reconciliation(spark, data_dir)) == [
        ("Sale", 1, 1, 0.0, None, None, "orphan"),
        ("sale", 1, 1, 50.0, 100.0, 50.0, "settled"),
        ("sale", 2, 1, 49.99, 100.0, 50.01, "underpaid"),
        ("sale", 3, 1, 150.0, 100.0, -50.0, "settled"),
        ("sale", 4, 2, 150.01, 100.0, -50.01, "overpaid"),
        ("sale", 5, 0, 0.0, 100.0, 100.0, "unpaid"),
        ("service", 1, 0, 0.0, 0.0, 0.0, "settled"),
        (None, None, 1, 5.0, None, None, "orphan"),
    ]


def test_receivables_change_aging_bucket_after_30_60_and_90_days(spark, tables):
    sales = [
        sale(n, 100.0 * n, AS_OF - timedelta(age))
        for n, age in enumerate([30, 31, 60, 61, 90, 91, -1, 0], 1)
    ]
    payments = [
        make_payment(1, 1, 40.0),
        make_payment(1, 1, 40.0),
        make_payment(2, 2, -5.0),
        make_payment(3, 8, 800.0, day=AS_OF),
    ]
    payments += [
        make_payment(4, 6, 600.0, day=None),
        make_payment(5, 6, 600.0, day=AS_OF + timedelta(1)),
    ]
    payments += [make_payment(6, 6, 9.0, "service")]
    data_dir = tables(
        sales_transactions=[*sales, sale(9, 0.01, dealership=None)], payments=payments
    )
    assert rows(finance.receivables_aging(spark, data_dir)) == [
        (1, "sale", "0-30", 1, 60.0),
        (1, "sale", "31-60", 2, 505.0),
        (1, "sale", "61-90", 2, 900.0),
        (1, "sale", "91+", 1, 600.0),
        (None, "sale", "91+", 1, 0.01),
    ]


DIRTY_SALES = [
    sale(1, -1.0),
    sale(2, 20.0, vehicle=1, status="cancelled"),
    sale(3, 300.0, vehicle=1),
    sale(4, 4000.0, vehicle=99, customer=99),
    sale(5, 50000.0, vehicle=99),
    sale(6, 0.06),
    sale(7, None, day=None, dealership=None),
]
DIRTY_ORDERS = [
    make_order(1, 100.0),
    make_order(2, 7.0, technician=99),
    make_order(3, 5.0, start=None, dealership=None),
]
DIRTY_LINE_ITEMS = [
    line(1, 1, 30.0, 2, total=61.0),
    line(2, 1, 9.0, quantity=0),
    line(3, 2, 7.0),
    line(4, 99, 1.0),
]


def test_sales_bridge_attributes_each_sale_to_first_rejection_reason(spark, tables):
    assert rows(
        finance.sales_revenue_bridge(spark, tables(sales_transactions=DIRTY_SALES))
    ) == [
        (MARCH, 1, 54299.06, -1.0, 300.0, 4000.0, 50000.0, 0.06),
        (None, None, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]


def test_service_bridge_reconciles_recorded_to_corrected_revenue(spark, tables):
    data_dir = tables(service_orders=DIRTY_ORDERS, service_line_items=DIRTY_LINE_ITEMS)
    assert rows(finance.service_revenue_bridge(spark, data_dir)) == [
        (MARCH, 1, 107.0, -7.0, -30.0, -9.0, -1.0, 60.0),
        (None, None, 5.0, 0.0, -5.0, 0.0, 0.0, 0.0),
    ]


def test_rejected_rows_report_first_reason_and_surviving_id(spark, tables):
    data_dir = tables(
        customers=[{"customer_id": 1}, {"customer_id": 99}],
        sales_transactions=DIRTY_SALES,
        service_orders=DIRTY_ORDERS,
        service_line_items=DIRTY_LINE_ITEMS,
    )
    assert rows(rejected_rows(spark, data_dir)) == [
        ("raw_customers", 99, "re_entered", 1),
        ("raw_sales_transactions", 1, "bad_price", None),
        ("raw_sales_transactions", 3, "double_booked", 2),
        ("raw_sales_transactions", 4, "unknown_customer", None),
        ("raw_sales_transactions", 5, "unknown_vehicle", None),
        ("raw_sales_transactions", 7, "bad_price", None),
        ("raw_service_line_items", 3, "order_dropped", None),
        ("raw_service_line_items", 4, "unknown_order", None),
        ("raw_service_orders", 2, "unknown_technician", None),
    ]


def test_monthly_revenue_fills_gaps_and_resets_ytd_each_year(spark, tables):
    sales = [
        sale(1, 10.0),
        sale(2, 20.0, date(2024, 12, 31)),
        sale(3, 40.0, date(2025, 3, 1)),
    ]
    sales += [sale(4, 1.0, None), sale(5, 1.0, date(2020, 1, 1), dealership=99)]
    data_dir = tables(
        sales_transactions=sales,
        service_orders=[make_order(1)],
        service_line_items=[line(1, 1, 0.5)],
    )
    series = [
        row[1:] for row in rows(finance.dealership_monthly_revenue(spark, data_dir))
    ]
    assert len(series) == 13
    assert [series[month] for month in (0, 1, 9, 10, 12)] == [
        (MARCH, 10.0, 0.5, 10.5, 10.5, None),
        (date(2024, 4, 1), 0.0, 0.0, 0.0, 10.5, None),
        (date(2024, 12, 1), 20.0, 0.0, 20.0, 30.5, None),
        (date(2025, 1, 1), 0.0, 0.0, 0.0, 0.0, None),
        (date(2025, 3, 1), 40.0, 0.0, 40.0, 40.0, 10.5),
    ]


def test_vehicle_is_on_hand_until_first_sale_and_aged_after_90_days(spark, tables):
    base_vehicle = {"dealership_id": 1, "acquisition_date": DAY}
    prices = {1: 9.5, 2: None, 3: 7.0}
    vehicles = [
        base_vehicle | {"vehicle_id": n, "vin": str(n), "list_price": price}
        for n, price in prices.items()
    ]
    sales = [
        sale(1, -1.0, DAY + timedelta(92)),
        sale(4, 5.0, DAY + timedelta(200), vehicle=1),
        sale(3, 5.0),
    ]
    inventory_df = inventory_daily_on_hand(
        spark, tables(vehicles=vehicles, sales_transactions=sales)
    )
    metrics_by_age = {
        (day - DAY).days: metrics for _, day, *metrics in rows(inventory_df)
    }
    assert len(metrics_by_age) == 1096
    assert [metrics_by_age[age] for age in (-1, 0)] == [[0, 0, 0.0], [2, 0, 9.5]]
    assert [metrics_by_age[age] for age in (90, 91, 92)] == [
        [2, 0, 9.5],
        [2, 2, 9.5],
        [1, 1, 0.0],
    ]


def test_busy_time_merges_overlapping_order_intervals(spark, tables):
    intervals = [
        (8, "12:00"),
        (9, "10:00"),
        (11, "13:30"),
        (15, "16:00"),
        (17, "16:00"),
    ]
    orders = [
        make_order(n, start=NOON.replace(hour=hour), end=f"{DAY} {end}:00")
        for n, (hour, end) in enumerate(intervals, 1)
    ]
    orders += [
        make_order(6, start=datetime(2024, 3, 31, 23), end="2024-04-01 01:00:00"),
        make_order(7, start=None),
    ]
    data_dir = tables(
        service_orders=orders, service_line_items=[line(1, 1, 12.5), line(2, 7, 1.0)]
    )
    assert rows(technician_workload(spark, data_dir)) == [
        (1, MARCH, 6, 12.5, 5, 10.5, 8.5)
    ]


def test_retention_counts_visits_on_or_after_first_purchase_date(spark, tables):
    sales = [sale(1, 9.0), sale(2, 9.0, customer=2), sale(3, 9.0, date(2024, 8, 1))]
    visits = [
        (1, datetime(2024, 3, 5)),
        (1, NOON),
        (2, datetime(2024, 3, 4, 23)),
        (3, NOON),
    ]
    visits += [(1, datetime(2025, 1, 1)), (2, datetime(2025, 1, 31))]
    orders = [
        make_order(n, start=start, customer=customer)
        for n, (customer, start) in enumerate(visits)
    ]
    cohorts_df = service_retention_cohorts(
        spark, tables(sales_transactions=sales, service_orders=orders)
    )
    assert rows(cohorts_df) == [(MARCH, 0, 2, 1, 0.5), (MARCH, 10, 2, 2, 1.0)]


def test_leads_are_sessionized_with_one_hour_inactivity_gap(spark, tables):
    offsets = [0, 3600, 7200, 10_801]
    leads = [
        (n, "1", "web", None, NOON + timedelta(seconds=offset), n == 1)
        for n, offset in enumerate(offsets)
    ]
    leads += [
        leads[0],
        (7, "", "web", None, NOON, True),
        (8, "1", "web", None, None, True),
    ]
    enquiries_df = lead_enquiries(spark, tables(leads=leads)).drop(
        "enquiry_id", "ended_at"
    )
    single_lead_enquiries = [
        (1, NOON + timedelta(seconds=10_801), 1, False),
        (1, None, 1, True),
        (None, NOON, 1, True),
    ]
    assert rows(enquiries_df) == [(1, NOON, 3, True), *single_lead_enquiries]


def test_vehicle_clustering_is_null_safe_and_has_no_size_limit(spark, tables):
    records = [("1AAAA11111A111111", f"Model {n}", "10") for n in range(21)] + [
        ("1AAAA11111A11111X", "Typo", "10")
    ]
    records += [("2BBBB22222B222222", model, None) for model in ("Honda", "Handa")]
    records += [
        ("1AAAA11111A111111", "Reused", "99"),
        ("0" * 17, "One", "10"),
        ("0" * 17, "Other", "10"),
    ]
    vehicles = [
        {"vehicle_id": n, "vin": vin, "model": model, "mileage": miles}
        for n, (vin, model, miles) in enumerate(records)
    ]
    expected = [(n, 0, 22) for n in range(22)] + [(22, 22, 2), (23, 22, 2)]
    assert rows(vehicle_identity_clusters(spark, tables(vehicles=vehicles))) == expected


def test_shared_emails_ignore_case_whitespace_and_blanks(spark, tables):
    emails = [
        "Al@example.com ",
        "al@example.com",
        "bo@example.com",
        "",
        " ",
        "\t",
        None,
    ]
    data_dir = tables(
        customers=[{"customer_id": n, "email": email} for n, email in enumerate(emails)]
    )
    expected = [
        (0, "al@example.com", True),
        (1, "al@example.com", True),
        (2, "bo@example.com", False),
    ]
    assert rows(customers_sharing_email(spark, data_dir)) == expected


def test_latest_review_takes_precedence_and_conflicts_block_merge(
    spark, tables, tmp_path
):
    customers = [
        {"customer_id": n, "last_name": f"Name {n % 10}"} for n in (*range(1, 8), 12)
    ]
    reviews = [
        (1, 1, 12, NOON, True),
        (2, 2, 1, None, False),
        (3, 3, 4, NOON, True),
        (4, 4, 5, NOON, True),
    ]
    reviews += [(5, 5, 3, None, False), (6, 6, 7, NOON, True), (7, 7, 6, NOON, False)]
    reviews += [(8, 6, 7, datetime(2025, 1, 1), None)]
    sales = [
        sale(n, 9.0, customer=customer) for n, customer in enumerate([1, 2, 2, 4], 1)
    ]
    data_dir = tables(
        reviews,
        customers=customers,
        sales_transactions=sales,
        service_orders=[make_order(1, customer=2)],
    )
    store = TableStore(spark, f"{tmp_path}/out")
    assert rows(apply_match_reviews(spark, data_dir, store.root)) == [
        (1, 1, "merged", 1, 0, 0),
        (2, 1, "merged", 1, 2, 1),
        *[(n, 3, "conflict", n, 0, 0) for n in (3, 4, 5)],
        *[(n, n, "single", n, 0, 0) for n in (6, 7)],
    ]
    mastered_df = store.read("fct_sales_transactions_mastered").select(
        "customer_id", "master_customer_id"
    )
    assert rows(mastered_df) == [(1, 1), (2, 1), (2, 1), (4, 4)]
    assert rows(store.read(CONFLICTS_TABLE)) == [(3, 3), (3, 4), (3, 5)]


def test_quarantine_unblocks_build_without_losing_rows(spark, tables, tmp_path):
    sales = [
        sale(1, 9.0),
        sale(2, 9.0, vehicle=1, customer=2),
        sale(3, 9.0, financing="barter"),
        sale(4, 9.0),
    ]
    sales += [
        sale(5, 9.0, DAY + timedelta(1), vehicle=4),
        sale(6, 9.0, None, vehicle=4, status="cancelled"),
    ]
    data_dir = tables(
        customers=[{"customer_id": 1}, {"customer_id": 2, "phone": "555"}],
        salespeople=[{"salesperson_id": 1, "dealership_id": 9, "phone": "555"}],
        sales_transactions=sales,
        payments=[make_payment(1, 1, 9.0)] * 3 + [make_payment(2, 1, None)] * 2,
    )
    store = TableStore(spark, f"{tmp_path}/out")
    assert rows(quarantine_blocking_rows(spark, data_dir, store.root)) == [
        ("raw_customers", 2, "bad_phone", 1),
        ("raw_payments", 1, "repeated", 2),
        ("raw_payments", 2, "missing_amount", 2),
        ("raw_sales_transactions", 3, "bad_financing", 1),
        *[("raw_sales_transactions", n, "sold_twice", 1) for n in (4, 5, 6)],
        ("raw_salespeople", 1, "unknown_dealership", 1),
    ]
    assert (
        store.read("raw_payments").count(),
        store.read("blocked_raw_payments").count(),
    ) == (1, 4)
    assert rows(store.read("mart_sales_performance")) == [(MARCH, 1, 1, 1, 9.0, 9.0)]


def test_column_changes_match_null_keys_and_distinguish_null_from_empty_string(spark):
    schema = "id bigint, note string, amount double"
    before = create_df(
        spark,
        schema,
        [(None, None, 0.1), (1, "a", None), (2, "gone", 5.0), (4, "b", None)],
    )
    after = create_df(
        spark, schema, [(None, "", 0.1), (1, "a", None), (3, "new", 0.2), (4, "B", 1.0)]
    )
    expected = [
        ("amount", 1, 1, 2, 1, -3.8),
        ("id", 1, 1, 2, 0, None),
        ("note", 1, 1, 2, 2, None),
    ]
    assert rows(summarize_column_changes(before, after, ["id"])) == expected
    assert {
        row[1:5] for row in rows(summarize_column_changes(after, after, ["id"]))
    } == {(0, 0, 0, 0)}
