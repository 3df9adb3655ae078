"""Incremental updates to the sales fact table. Sales, customers and vehicles may arrive in any order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from forecourt import rules
from forecourt.incremental.ledger import (
    Backlog,
    DeduplicationLedger,
    get_backlog,
    get_month_partitions,
    split_at_cutoff,
)
from forecourt.models.sales import fct_sales_transactions, has_price
from forecourt.models.staging import stg_sales_transactions
from forecourt.operators.changes import compare_versions
from forecourt.operators.pruning import prune_by_ids, prune_by_range, filter_by_keys
from forecourt.operators.shape import union_all
from forecourt.operators.sizes import materialize_if_needed
from forecourt.parallel import run_in_parallel
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.scratch import materialize
from forecourt.sources.store import TableStore

FACT_TABLE = "fct_sales_transactions"

# These columns identify a sale's fact row and its month partition. Both are immutable.
_ROW_LOCATOR_COLUMNS = ("transaction_id", "sale_date")

# The bookings ledger also retains sales whose customer, vehicle or trade-in record has not arrived yet.
BOOKING_LEDGER = DeduplicationLedger(
    "ledger_bookings", rules.SALE_DEDUP_KEY, "transaction_id", dated_by="sale_date"
)
BUYER_LEDGER = DeduplicationLedger(
    "ledger_buyers", rules.CUSTOMER_DEDUP_KEY, "customer_id"
)
VEHICLE_LEDGER = DeduplicationLedger(
    "ledger_vehicles",
    rules.VEHICLE_DEDUP_KEY,
    "vehicle_id",
    dated_by="acquisition_date",
)


def merge_sales(
    store: TableStore,
    delivery: str,
    raw_sales: DataFrame,
    raw_customers: DataFrame,
    raw_vehicles: DataFrame,
) -> None:
    """Merge a batch into the stored fact table, rewriting only the month partitions in which a sale changes.

    A late-arriving customer or vehicle can resolve an orphaned sale, restore its trade-in, or supersede the record it
    references. Only the affected bookings are reprocessed; the ledgers are filtered for them without a shuffle.
    """
    incoming = {
        BOOKING_LEDGER: stg_sales_transactions(raw_sales).filter(has_price()),
        BUYER_LEDGER: raw_customers.select("customer_id", *BUYER_LEDGER.keys),
        VEHICLE_LEDGER: raw_vehicles.select("vehicle_id", *VEHICLE_LEDGER.keys),
    }
    run_in_parallel(
        store.spark,
        lambda ledger: ledger.add(store, incoming[ledger], delivery),
        incoming,
    )
    backlog = get_backlog(store, FACT_TABLE, *(ledger.table for ledger in incoming))
    if backlog is None:
        return
    if not store.exists(FACT_TABLE):
        bookings = store.read(BOOKING_LEDGER.table).drop("displaces")
        resolved = fct_sales_transactions(
            bookings,
            BUYER_LEDGER.standing_ids(store),
            VEHICLE_LEDGER.standing_ids(store),
        )
        store.replace_months(FACT_TABLE, resolved, "sale_date", [], backlog.label)
        return
    affected = materialize(_find_affected_bookings(store, backlog))
    vehicle_refs = affected.select(
        explode(array("vehicle_id", "trade_in_vehicle_id")).alias("vehicle_id")
    )
    buyers = BUYER_LEDGER.standing_ids(store, affected)
    vehicles = VEHICLE_LEDGER.standing_ids(store, vehicle_refs)
    resolved = fct_sales_transactions(affected, buyers, vehicles)
    existing = prune_by_ids(
        store.read(FACT_TABLE, get_month_partitions(affected, "sale_date")),
        affected,
        "transaction_id",
    )
    before = existing.join(affected, "transaction_id", "left_semi")
    changes = materialize(
        compare_versions(before, resolved, _ROW_LOCATOR_COLUMNS).filter(
            "change_type != 'unchanged'"
        )
    )

    months = get_month_partitions(changes, "sale_date")
    unchanged = store.read(FACT_TABLE, months).join(
        changes, "transaction_id", "left_anti"
    )
    upserts = changes.filter("change_type != 'deleted'").select(unchanged.columns)
    store.replace_months(
        FACT_TABLE, unchanged.union(upserts), "sale_date", months, backlog.label
    )


def _find_affected_bookings(store: TableStore, backlog: Backlog) -> DataFrame:
    """Return new bookings and those referencing an added or superseded record, along with all their duplicates."""
    bookings = store.read(BOOKING_LEDGER.table).drop("displaces")
    buyers = BUYER_LEDGER.touched_ids(backlog.entries[BUYER_LEDGER.table])
    vehicles = VEHICLE_LEDGER.touched_ids(backlog.entries[VEHICLE_LEDGER.table])
    changed_ids = {
        "customer_id": buyers,
        "vehicle_id": vehicles,
        "trade_in_vehicle_id": vehicles,
    }
    dependents = [
        prune_by_ids(bookings.dropna(subset=key), ids.toDF(key), key)
        for key, ids in changed_ids.items()
    ]
    keys = materialize_if_needed(
        union_all([backlog.entries[BOOKING_LEDGER.table], *dependents]).select(
            *BOOKING_LEDGER.keys
        )
    )
    return filter_by_keys(
        prune_by_range(bookings, keys, "sale_date"), keys, BOOKING_LEDGER.keys
    )


def merge_sales_fact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Build the fact table from all records dated before `cutoff`, merge in the rest, and report what changed."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    initial_batch, incremental_batch = zip(
        split_at_cutoff(warehouse["raw_sales_transactions"], "sale_date", cutoff),
        split_at_cutoff(warehouse["raw_customers"], "created_at", cutoff),
        split_at_cutoff(warehouse["raw_vehicles"], "acquisition_date", cutoff),
        strict=True,
    )
    merge_sales(warehouse.store, f"before {cutoff}", *initial_batch)
    before = warehouse.store.read(FACT_TABLE)
    merge_sales(warehouse.store, f"from {cutoff}", *incremental_batch)
    return compare_versions(
        before, warehouse.store.read(FACT_TABLE), "transaction_id"
    ).select(
        "transaction_id",
        "change_type",
        "vehicle_id",
        "customer_id",
        "sale_date",
        "sale_price",
        "trade_in_vehicle_id",
    )
