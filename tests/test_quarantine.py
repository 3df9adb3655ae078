"""Tests for row-level validation of large raw tables."""

import re

from forecourt.plans.quarantine import validate_raw_rows
from forecourt.plans.warehouse import Warehouse
from tests.support import get_physical_plan, rows, settings, write_tables


def test_validation_does_not_shuffle_or_copy_source_table(spark, tmp_path):
    orders = [{"service_order_id": i} for i in range(20_000)]
    lines = [{"line_item_id": i, "service_order_id": i or None} for i in range(20_001)]
    data_dir = write_tables(
        tmp_path, raw_service_orders=orders, raw_service_line_items=lines
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        validated_df = validate_raw_rows(Warehouse(spark, data_dir))[
            "raw_service_line_items"
        ]
        assert any(
            file.endswith("raw_service_line_items.parquet")
            for file in validated_df.inputFiles()
        )
        assert not re.search(r"\) Exchange\n", get_physical_plan(validated_df))
        assert rows(
            validated_df.dropna(subset="reason").select("line_item_id", "reason")
        ) == [(20_000, "unknown_order")]
        assert validated_df.count() == len(lines)
