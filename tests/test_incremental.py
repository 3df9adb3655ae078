"""Test that incremental merges match a full rebuild regardless of batch order, replays and crashes."""

from datetime import date, datetime

import pytest

from forecourt.incremental import customers, sales, service
from forecourt.models.staging import stg_service_line_items, stg_service_orders
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.raw import read_table
from forecourt.sources.schemas import RAW_SCHEMAS
from forecourt.sources.store import TableStore
from tests.support import (
    SimulatedCrash,
    assert_tables_equal,
    run_duckdb_query,
    create_df,
    rows,
    stopping_at,
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def split_into_batches(spark, data_dir, *tables):
    """Hash-partition each table into three batches so that duplicates arrive separately and in either order."""
    raw_dfs = [read_table(spark, data_dir, table) for table in tables]
    return [
        [df.filter(f"pmod(hash({df.columns[0]}), 3) = {bucket}") for df in raw_dfs]
        for bucket in range(3)
    ]


def raw(spark, table, *records):
    return create_df(spark, RAW_SCHEMAS[table], records)


@pytest.mark.parametrize(
    "merge, mart, tables",
    [
        (customers.merge_customers, customers.DIMENSION_TABLE, ["raw_customers"]),
        (
            sales.merge_sales,
            sales.FACT_TABLE,
            ["raw_sales_transactions", "raw_customers", "raw_vehicles"],
        ),
    ],
    ids=["customers", "sales"],
)
def test_merges_match_full_rebuild_after_crash_and_replays(
    spark, store, tangled_dir, merge, mart, tables
):
    first_batch, second_batch, third_batch = split_into_batches(
        spark, tangled_dir, *tables
    )
    expected = run_duckdb_query(tangled_dir, f"SELECT * FROM {mart}")
    merge(store, "first", *first_batch)
    with stopping_at(mart), pytest.raises(SimulatedCrash):
        merge(store, "second", *second_batch)
    merge(store, "third", *third_batch)
    assert_tables_equal(store.read(mart), expected)

    receipt_before_replay = store.receipt(mart)
    merge(store, "second", *second_batch)
    assert store.receipt(mart) == receipt_before_replay
    merge(store, "second, sent again", *second_batch)
    assert_tables_equal(store.read(mart), expected)


def test_late_arriving_dimensions_insert_update_and_delete_sales(spark, store):
    def merge_batch(batch_id, new_sales=(), people=(), vins=()):
        sales.merge_sales(
            store,
            batch_id,
            raw(spark, "raw_sales_transactions", *new_sales),
            raw(
                spark,
                "raw_customers",
                *({"customer_id": i, "last_name": name} for i, name in people),
            ),
            raw(
                spark,
                "raw_vehicles",
                *({"vehicle_id": i, "vin": vin} for i, vin in vins),
            ),
        )
        return rows(
            store.read(sales.FACT_TABLE).select("transaction_id", "trade_in_vehicle_id")
        )

    transactions = [
        (
            month,
            1,
            customer_id,
            1,
            1,
            date(2024, month, 1),
            9.0,
            trade_in,
            "cash",
            "completed",
        )
        for month, (customer_id, trade_in) in enumerate(
            [(5, None), (5, "2"), (6, None), (7, None)], 1
        )
    ]
    assert merge_batch("early", transactions, [(5, "Oak"), (7, "Elm")], [(1, "A")]) == [
        (1, None),
        (2, None),
        (4, None),
    ]
    january_partition = store.receipt(sales.FACT_TABLE).parts["2024-01-01"]
    assert merge_batch("late", people=[(6, "Ash"), (3, "Elm")], vins=[(2, "B")]) == [
        (1, None),
        (2, 2),
        (3, None),
    ]
    assert store.receipt(sales.FACT_TABLE).parts["2024-01-01"] == january_partition


def test_small_batches_rewrite_few_partitions(spark, cluster, store, sample_dir):
    table_names = "raw_sales_transactions", "raw_customers", "raw_vehicles"
    tables = [read_table(spark, sample_dir, name) for name in table_names]
    partition_snapshots = []
    for batch_id, operator in (("history", "!="), ("today", "=")):
        batch = [
            df.filter(f"pmod(hash({df.columns[0]}), 1500) {operator} 0")
            for df in tables
        ]
        sales.merge_sales(store, batch_id, *batch)
        customers.merge_customers(store, batch_id, batch[1])
        partition_snapshots.append(
            {
                mart: store.receipt(mart).parts
                for mart in (sales.FACT_TABLE, customers.DIMENSION_TABLE)
            }
        )
    for mart, partitions in partition_snapshots[1].items():
        assert (
            0
            < len(partitions.items() - partition_snapshots[0][mart].items())
            < len(partitions) / 3
        )
        assert_tables_equal(
            store.read(mart), run_duckdb_query(sample_dir, f"SELECT * FROM {mart}")
        )


def test_refresh_upserts_orders_without_rewriting_other_months(spark, store):
    def refresh(batch_id, *closed_orders):
        orders = [
            (i, None, 1, 1, 1, datetime(2024, month, 9), None, 0, status, 0.0)
            for i, month, status, _ in closed_orders
        ]
        line_items = [
            (i, i, None, "labor", "Work", 1, price, price)
            for i, _, _, price in closed_orders
        ]
        service.refresh_revenue(
            store,
            batch_id,
            stg_service_orders(raw(spark, "raw_service_orders", *orders)),
            stg_service_line_items(raw(spark, "raw_service_line_items", *line_items)),
            raw(spark, "raw_technicians", {"technician_id": 1}),
        )
        return [
            (month.month, *metrics)
            for month, _, *metrics in rows(store.read(service.ROLLUP_TABLE))
        ]

    refresh(
        "monday",
        (1, 1, "completed", 10.0),
        (2, 2, "completed", 20.0),
        (3, 3, "completed", 30.0),
    )
    january_partition = store.receipt(service.ROLLUP_TABLE).parts["2024-01-01"]
    corrections = [
        (2, 2, "completed", 25.0),
        (3, 3, "cancelled", 30.0),
        (4, 2, "completed", 0.01),
    ]
    for batch_id in ("tuesday", "tuesday", "tuesday, sent again"):
        assert refresh(batch_id, *corrections) == [
            (1, 1, 10.0, 10.0),
            (2, 2, 25.01, 12.51),
        ]
    assert store.receipt(service.ROLLUP_TABLE).parts["2024-01-01"] == january_partition


def test_rejects_merge_into_mart_built_by_full_run(spark, store, tangled_dir):
    warehouse = Warehouse(spark, tangled_dir, store.root)
    warehouse.publish("dim_customers")
    with pytest.raises(ValueError, match="full run"):
        customers.merge_customers(store, "monday", warehouse["raw_customers"])
