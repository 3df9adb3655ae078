"""Streaming validation and ingestion of service order line items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.money import extended_cents, from_cents, sum_or_zero
from forecourt.models.service import recompute_line_totals
from forecourt.models.staging import stg_service_line_items
from forecourt.models.verdicts import classify_lines, get_order_validity
from forecourt.operators.integrity import flag_known
from forecourt.operators.pruning import prune_by_range
from forecourt.operators.shape import union_all
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.scratch import materialize
from forecourt.streaming.feeds import read_feed, start_query

FACT = "fct_service_line_items"
QUARANTINE = "quarantine_line_intake"


def start_line_items_stream(
    raw_lines: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each line item to the fact table, or to the quarantine table with its rejection reason.

    Orders, technicians and parts are snapshotted when the query starts.
    """
    order_validity = get_order_validity(
        warehouse["raw_service_orders"], warehouse.ids("dim_technicians")
    )
    orders = materialize(order_validity.sortWithinPartitions("service_order_id"))
    part_ids = warehouse.ids("dim_parts")

    def process_batch(lines: DataFrame, batch_name: str) -> None:
        classified = classify_lines(
            lines, prune_by_range(orders, lines, "service_order_id")
        )
        flagged = flag_known(
            classified, part_ids, "part_id", "is_known_part", sample_from=lines
        ).persist()
        try:
            accepted = flagged.filter("reason IS NULL").withColumn(
                "part_id", expr("if(is_known_part, part_id, NULL)")
            )
            warehouse.store.append(
                FACT, recompute_line_totals(accepted.select(lines.columns)), batch_name
            )
            warehouse.store.append(
                QUARANTINE, flagged.dropna(subset="reason"), batch_name
            )
        finally:
            flagged.unpersist()

    return start_query(
        stg_service_line_items(raw_lines),
        warehouse.store,
        FACT,
        process_batch,
        trigger_interval,
    )


def stream_line_item_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process all available line items and aggregate the stored rows by outcome."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    start_line_items_stream(
        read_feed(data_dir, "raw_service_line_items", warehouse.store), warehouse
    ).awaitTermination()
    validity = when(col("is_valid_line"), "valid").otherwise("invalid")
    accepted = warehouse.store.read(FACT).withColumns(
        {"reason": validity, "is_known_part": isnotnull("part_id")}
    )
    return (
        union_all([accepted, warehouse.store.read(QUARANTINE)])
        .groupBy(col("reason").alias("outcome"))
        .agg(
            count("*").alias("line_count"),
            from_cents(sum_or_zero(extended_cents("quantity", "unit_price"))).alias(
                "amount"
            ),
            count_if("is_known_part").alias("known_part_lines"),
        )
    )
