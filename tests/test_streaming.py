"""Tests for streaming jobs, including recovery from a mid-batch failure without data loss or duplicates."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from forecourt.sources.schemas import RAW_SCHEMAS
from forecourt.sources.store import TableStore
from forecourt.streaming import leads, line_items, payments, sales
from forecourt.streaming.feeds import read_feed
from tests.support import (
    create_arrow_table,
    assert_tables_equal,
    run_duckdb_query,
    create_df,
    rows,
    settings,
    stopping_at,
    write_tables,
)

DAY = date(2024, 3, 5)


def sale(sale_id, foreign_key, day):
    return (
        sale_id,
        foreign_key,
        foreign_key,
        1,
        1,
        day,
        100.0,
        None,
        "cash",
        "completed",
    )


# Map each job to the last table it writes, so the simulated crash leaves the micro-batch partially committed.
LAST_TABLE_WRITTEN_BY_STREAM = {
    leads.stream_lead_conversion: leads.TABLE,
    line_items.stream_line_item_intake: line_items.QUARANTINE,
    sales.stream_sales_performance: sales.ROLLUP,
    payments.stream_overpayment_alerts: payments.ALERTS,
    payments.stream_order_payment_matches: payments.MATCHES,
}


@pytest.mark.parametrize("job", LAST_TABLE_WRITTEN_BY_STREAM)
def test_stream_recovers_from_mid_batch_failure(spark, tangled_dir, tmp_path, job):
    with stopping_at(LAST_TABLE_WRITTEN_BY_STREAM[job], write=2), pytest.raises(
        StreamingQueryException, match="stopped while writing"
    ):
        job(spark, tangled_dir, str(tmp_path))
    assert_tables_equal(
        job(spark, tangled_dir, str(tmp_path)),
        run_duckdb_query(tangled_dir, f"SELECT * FROM {job.__name__}"),
    )
    assert (
        TableStore(spark, str(tmp_path))
        .receipt(LAST_TABLE_WRITTEN_BY_STREAM[job])
        .version
        == 3
    )


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that adds a Parquet file to a raw table's directory and returns the data directory."""

    def append_records(table, *records):
        table_dir = tmp_path / "data" / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(RAW_SCHEMAS[table], records),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
        return str(table_dir.parent)

    append_records("raw_customers", {"customer_id": 1})
    append_records("raw_vehicles", {"vehicle_id": 1})
    return append_records


def test_late_duplicate_with_lower_id_retracts_previous_sale(spark, tmp_path, deliver):
    def process_sale(sale_id, salesperson_id, price, status):
        data_dir = deliver(
            "raw_sales_transactions",
            (sale_id, 1, 1, salesperson_id, 1, DAY, price, None, "cash", status),
        )
        rollup_df = sales.stream_sales_performance(
            spark, data_dir, str(tmp_path / "out")
        )
        return rows(rollup_df.select("salesperson_id", "total_revenue"))

    assert process_sale(9, 1, 100.0, "completed") == [(1, 100.0)]
    assert process_sale(8, 2, 90.0, "completed") == [(2, 90.0)]
    assert process_sale(7, 2, 90.0, "cancelled") == []


def test_sale_excluded_from_rollup_is_not_retracted(spark, tmp_path, deliver):
    def process_sale(sale_id, customer_id, price):
        data_dir = deliver(
            "raw_sales_transactions",
            (sale_id, 1, customer_id, 1, 1, DAY, price, "", "cash", "completed"),
        )
        rollup_df = sales.stream_sales_performance(
            spark, data_dir, str(tmp_path / "out")
        )
        return rows(rollup_df.select("vehicles_sold", "total_revenue"))

    assert process_sale(9, 2, 100.0) == []
    deliver("raw_customers", {"customer_id": 2, "last_name": "Late"})
    assert process_sale(8, 2, 90.0) == [(1, 90.0)]


def test_refund_clears_alert_and_duplicate_payment_is_ignored(spark, tmp_path, deliver):
    deliver(
        "raw_sales_transactions", (1, 1, 1, 1, 1, DAY, 100.0, None, "cash", "completed")
    )
    for table in ("raw_service_orders", "raw_service_line_items", "raw_technicians"):
        deliver(table)

    def process_payments(*records):
        data_dir = deliver(
            "raw_payments",
            *(
                (payment_id, "sale", 1, DAY, amount, "card")
                for payment_id, amount in records
            ),
        )
        return rows(
            payments.stream_overpayment_alerts(spark, data_dir, str(tmp_path / "out"))
        )

    assert process_payments((1, 150.01)) == [("sale", 1, 1, 150.01, 100.0)]
    assert process_payments((2, -0.01), (1, 150.01)) == []


def count_shuffled_rows(plan):
    """Return the input row count of each shuffle in a physical plan."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    node_counts = (
        [children[0].execute().count()] if plan.nodeName() == "Exchange" else []
    )
    return node_counts + [
        count for child in children for count in count_shuffled_rows(child)
    ]


@pytest.mark.parametrize(
    "module, job, table, record",
    [
        (
            payments,
            "stream_overpayment_alerts",
            "raw_payments",
            lambda payment_id, sale_id: (
                payment_id,
                "sale",
                sale_id,
                DAY,
                99.0,
                "card",
            ),
        ),
        (
            sales,
            "stream_sales_performance",
            "raw_sales_transactions",
            lambda sale_id, key: sale(sale_id, key, date(2024, 4, 1)),
        ),
    ],
    ids=["alerts", "sales"],
)
def test_small_batch_does_not_shuffle_historical_data(
    spark, cluster, tmp_path, deliver, monkeypatch, module, job, table, record
):
    ids = range(2, 5000)
    deliver("raw_customers", *({"customer_id": n, "last_name": str(n)} for n in ids))
    deliver("raw_vehicles", *({"vehicle_id": n, "vin": str(n)} for n in ids))
    deliver("raw_sales_transactions", *(sale(n, n, DAY) for n in ids))
    deliver("raw_payments", *((n, "sale", n, DAY, 100.0, "card") for n in ids))
    for empty_table in (
        "raw_service_orders",
        "raw_service_line_items",
        "raw_technicians",
    ):
        data_dir = deliver(empty_table)
    getattr(module, job)(spark, data_dir, f"{tmp_path}/out")

    shuffle_row_counts = []
    original_start_query = module.start_query
    original_write = DataFrameWriter.parquet

    def write_with_metrics(writer, *args, **kwargs):
        shuffle_row_counts.extend(
            count_shuffled_rows(writer._df._jdf.queryExecution().executedPlan())
        )
        original_write(writer, *args, **kwargs)

    def start_query_with_metrics(*args):
        monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
        return original_start_query(*args)

    monkeypatch.setattr(module, "start_query", start_query_with_metrics)
    deliver(table, *(record(10_000 + key, key) for key in range(0, 5000, 50)))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        getattr(module, job)(spark, data_dir, f"{tmp_path}/out")
    assert 0 < max(shuffle_row_counts) <= 300


def test_loaded_table_is_streamed_without_copying(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace(
        "raw_leads",
        create_df(
            spark, RAW_SCHEMAS["raw_leads"], [{"lead_id": i} for i in (1, 2, 1, 1)]
        ),
    )
    assert rows(leads.stream_lead_conversion(spark, store.root, store.root)) == [
        (None, None, 2, 2, 0, None)
    ]
    assert not store.exists("feed_raw_leads")


def test_stream_resumes_after_state_table_compaction(spark, tmp_path, deliver):
    store = TableStore(spark, str(tmp_path / "out"))
    for payment_id in (1, 2, 3):
        deliver("raw_payments", (payment_id, "service", 7, DAY, 5.0, "card"))
    assert (
        rows(
            payments.stream_order_payment_matches(
                spark, deliver("raw_service_orders"), store.root
            )
        )
        == []
    )

    for table in (payments.SEEN_PAYMENTS, payments.SEEN_ORDERS, payments.MATCHES):
        store.compact(table)
    data_dir = deliver(
        "raw_service_orders",
        {"service_order_id": 7, "started_at": datetime(2024, 3, 1)},
    )
    matches_df = payments.stream_order_payment_matches(spark, data_dir, store.root)
    assert rows(matches_df) == [
        (payment_id, 7, None, 5.0, 4) for payment_id in (1, 2, 3)
    ]


def test_existing_output_table_without_checkpoint_is_rejected(spark, tmp_path, deliver):
    store = TableStore(spark, str(tmp_path / "out"))
    store.append(leads.TABLE, spark.range(1), "batch 0")
    with pytest.raises(ValueError, match="no checkpoint"):
        leads.stream_lead_conversion(
            spark, deliver("raw_leads", {"lead_id": 1}), store.root
        )


def test_replaced_source_table_is_rejected(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "out"))
    read_feed(write_tables(tmp_path / "data"), "raw_leads", store)
    with pytest.raises(ValueError, match="was replaced"):
        read_feed(
            write_tables(tmp_path / "data", raw_leads=[{"lead_id": 1}]),
            "raw_leads",
            store,
        )
