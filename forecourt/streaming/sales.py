"""Streaming updates to the monthly sales rollup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from forecourt import rules
from forecourt.incremental.ledger import (
    DeduplicationLedger,
    apply_rollup_deltas,
    get_backlog,
)
from forecourt.models.sales import SALES_PERFORMANCE, completed_sales, has_price
from forecourt.operators.integrity import drop_orphans
from forecourt.operators.pruning import prune_by_ids
from forecourt.operators.sizes import materialize_if_needed
from forecourt.parallel import run_in_parallel
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.scratch import materialize
from forecourt.streaming.feeds import read_feed, start_query

ROLLUP = "mart_sales_performance"
SALES_LEDGER = DeduplicationLedger(
    "ledger_streamed_sales",
    rules.SALE_DEDUP_KEY,
    "transaction_id",
    dated_by="sale_date",
)


def start_sales_stream(
    raw_sales: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Add each sale to the rollup, and retract it if an earlier record of the same sale arrives late.

    A streaming aggregation cannot retract rows, so deduplicated sales are kept in a ledger and each batch applies the
    delta. Customers and vehicles are snapshotted when the query starts.
    """
    store = warehouse.store
    parents = {
        "customer_id": warehouse.ids("dim_customers"),
        "vehicle_id": warehouse.ids("dim_vehicles"),
    }
    parent_ids = run_in_parallel(
        store.spark,
        lambda key: materialize(parents[key].sortWithinPartitions(key)),
        parents,
    )

    def process_batch(sales: DataFrame, batch_name: str) -> None:
        # Exclude orphans from the ledger so that only sales that were counted can be retracted.
        valid_sales = sales
        for key, ids in parent_ids.items():
            valid_sales = drop_orphans(
                valid_sales, prune_by_ids(ids, sales, key), key, sample_from=sales
            )
        SALES_LEDGER.add(store, materialize_if_needed(valid_sales), batch_name)
        backlog = get_backlog(store, ROLLUP, SALES_LEDGER.table)
        if backlog is None:
            return
        inserts = backlog.entries[SALES_LEDGER.table]
        superseded_ids = SALES_LEDGER.displaced_ids(inserts)
        candidates = prune_by_ids(
            store.read(SALES_LEDGER.table), superseded_ids, "transaction_id"
        )
        retractions = candidates.join(superseded_ids, "transaction_id", "left_semi")
        deltas = inserts.withColumn("sign", lit(1)).unionByName(
            retractions.withColumn("sign", lit(-1))
        )
        apply_rollup_deltas(
            store, ROLLUP, SALES_PERFORMANCE, completed_sales(deltas), backlog.label
        )

    priced_sales = raw_sales.filter(has_price()).drop(
        "trade_in_vehicle_id", "financing_type"
    )
    return start_query(priced_sales, store, ROLLUP, process_batch, trigger_interval)


def stream_sales_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process all available sales and return the stored rollup."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    start_sales_stream(
        read_feed(data_dir, "raw_sales_transactions", warehouse.store), warehouse
    ).awaitTermination()
    return warehouse.store.read(ROLLUP)
