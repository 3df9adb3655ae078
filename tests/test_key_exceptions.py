"""Test that joining to the few exception keys instead of a large table avoids shuffling rows and preserves results."""

import re

import pytest
from pyspark.sql.functions import expr

from forecourt.operators import integrity
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.store import TableStore
from tests.support import (
    assert_tables_equal,
    run_duckdb_query,
    create_df,
    get_physical_plan,
    rows,
    settings,
    write_tables,
)

LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "3k"}


@pytest.fixture(scope="module")
def mostly_sound_dir(tmp_path_factory):
    """Write mostly valid synthetic data with a few re-entered records, duplicates, incorrect statuses and orphans."""
    ids = range(20_000)
    return write_tables(
        tmp_path_factory.mktemp("sound"),
        raw_technicians=[{"technician_id": 1}],
        raw_customers=[
            {
                "customer_id": i,
                "first_name": str(i == 1),
                "address": f"{i % 19_998} Elm",
            }
            for i in ids
        ],
        raw_vehicles=[
            {
                "vehicle_id": i,
                "vin": f"V{i % 19_998}",
                "status": "sold" if i > 5 else None,
            }
            for i in ids
        ],
        raw_sales_transactions=[
            {"transaction_id": i, "vehicle_id": i, "sale_status": "completed"}
            for i in ids[3:-9]
        ],
        raw_parts=[{"part_id": i} for i in ids],
        raw_service_orders=[
            {"service_order_id": i, "technician_id": min(i, 1)} for i in ids
        ],
        raw_service_line_items=[
            {"line_item_id": i, "service_order_id": i, "part_id": str(i + 2)}
            for i in ids
        ],
    )


@pytest.mark.parametrize(
    "model, wide_column",
    [
        ("dim_customers", "created_at"),
        ("dim_vehicles", "color"),
        ("fct_service_line_items", "description"),
    ],
)
def test_full_rows_are_not_shuffled_when_exceptions_are_rare(
    spark, mostly_sound_dir, model, wide_column
):
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        model_df = Warehouse(spark, mostly_sound_dir)[model]
        assert not re.search(
            rf"\) Exchange\nInput .*{wide_column}#", get_physical_plan(model_df)
        )
        assert_tables_equal(
            model_df, run_duckdb_query(mostly_sound_dir, f"SELECT * FROM {model}")
        )


def test_models_in_same_warehouse_reuse_materialized_exceptions(
    spark, mostly_sound_dir
):
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        warehouse = Warehouse(spark, mostly_sound_dir)
        for view, mart in (
            ("int_customer_dedup", "dim_customers"),
            ("int_vehicle_sale_status", "dim_vehicles"),
        ):
            assert set(warehouse[view].inputFiles()) <= set(
                warehouse[mart].inputFiles()
            )


def test_null_and_duplicate_keys_follow_regular_join_semantics(spark, cluster):
    children = create_df(
        spark, "id bigint, key int", list(enumerate([None, None, 1, 1, 2, 2, 3, 3, 3]))
    )
    parents = create_df(spark, "key bigint", [(None,), (1,), (2,), (2,), (4,), (4,)])
    for operator in (integrity.drop_orphans, integrity.null_orphans):
        assert rows(operator(children, parents, "key", keys_from=children)) == rows(
            operator(children, parents, "key")
        )
    flagged_df = integrity.flag_exists(
        children, parents, "key", "found", expected=expr("nullif(id, 8) % 2 = 0")
    )
    assert rows(flagged_df) == rows(
        integrity.flag_exists(children, parents, "key", "found")
    )


def test_store_defaults_to_zstd_unless_session_sets_codec(spark, tmp_path):
    session = spark.newSession()
    store = TableStore(session, str(tmp_path))
    assert (
        store.replace("numbers", session.range(1))
        .inputFiles()[0]
        .endswith(".zstd.parquet")
    )
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    assert (
        store.replace("numbers", session.range(1))
        .inputFiles()[0]
        .endswith(".snappy.parquet")
    )
