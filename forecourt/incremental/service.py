"""Incremental updates to monthly service revenue as repair orders are closed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from forecourt.incremental.ledger import (
    apply_rollup_deltas,
    get_backlog,
    split_at_cutoff,
)
from forecourt.models.service import (
    SERVICE_REVENUE,
    filter_completed_orders,
    fct_service_orders,
)
from forecourt.operators.changes import compare_versions
from forecourt.operators.pruning import prune_by_range
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.store import TableStore

ROLLUP_TABLE = "mart_service_revenue"
LEDGER_TABLE = "ledger_counted_orders"

_LEDGER_COLUMNS = ["service_order_id", "started_at", "dealership_id", "total_amount"]


def refresh_revenue(
    store: TableStore,
    delivery: str,
    orders: DataFrame,
    line_items: DataFrame,
    technicians: DataFrame,
) -> None:
    """Upsert staged orders, each with all its staged line items, into the rollup, rewriting only the affected months.

    The ledger records each order's contribution. Only the delta is applied for a redelivered order, so a replay is a
    no-op, and a correction or cancellation retracts the previous amounts.
    """
    committed_parts = store.receipt(LEDGER_TABLE).parts
    if delivery not in committed_parts:
        order_ids = orders.select("service_order_id")
        completed = filter_completed_orders(
            fct_service_orders(
                orders,
                prune_by_range(line_items, order_ids, "service_order_id"),
                technicians,
            )
        )
        deltas = completed.select(*_LEDGER_COLUMNS, lit(1).cast("long").alias("sign"))
        if committed_parts:
            pruned_history = prune_by_range(
                store.read(LEDGER_TABLE), order_ids, "service_order_id"
            )
            previous_entries = pruned_history.join(
                order_ids, "service_order_id", "left_semi"
            )
            with_retractions = deltas.unionByName(
                previous_entries.withColumn("sign", -col("sign"))
            )
            deltas = (
                with_retractions.groupBy(_LEDGER_COLUMNS)
                .agg(F.sum("sign").alias("sign"))
                .filter("sign != 0")
            )
        store.append(LEDGER_TABLE, deltas, delivery)
    backlog = get_backlog(store, ROLLUP_TABLE, LEDGER_TABLE)
    if backlog is not None:
        apply_rollup_deltas(
            store,
            ROLLUP_TABLE,
            SERVICE_REVENUE,
            backlog.entries[LEDGER_TABLE],
            backlog.label,
        )


def refresh_service_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2025, 12, 1),
) -> DataFrame:
    """Build the rollup from the orders closed before `cutoff`, upsert the rest, and report what changed.

    Orders without a completion time fall back to their start time.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    orders = warehouse["stg_service_orders"].withColumn(
        "closed_at", coalesce("completed_at", "started_at")
    )
    initial_batch, incremental_batch = split_at_cutoff(orders, "closed_at", cutoff)
    line_items = warehouse["stg_service_line_items"]
    technicians = warehouse.ids("dim_technicians")
    refresh_revenue(
        warehouse.store, f"before {cutoff}", initial_batch, line_items, technicians
    )
    before = warehouse.store.read(ROLLUP_TABLE)
    refresh_revenue(
        warehouse.store, f"from {cutoff}", incremental_batch, line_items, technicians
    )
    return compare_versions(
        before, warehouse.store.read(ROLLUP_TABLE), SERVICE_REVENUE.keys
    )
