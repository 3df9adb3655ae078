"""Incremental updates to the customer dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from forecourt import rules
from forecourt.incremental.ledger import (
    DeduplicationLedger,
    get_backlog,
    split_at_cutoff,
)
from forecourt.models.dimensions import described_customers, with_canonical_customer_id
from forecourt.models.staging import clean_customers
from forecourt.operators.changes import compare_versions
from forecourt.operators.pruning import KeySet
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.files import Folder
from forecourt.sources.scratch import materialize
from forecourt.sources.store import TableStore

DIMENSION_TABLE = "dim_customers"
CUSTOMER_LEDGER = DeduplicationLedger(
    "ledger_customers", rules.CUSTOMER_DEDUP_KEY, "customer_id"
)


def merge_customers(
    store: TableStore,
    delivery: str,
    raw_customers: DataFrame,
    as_of: date = rules.AS_OF,
    buckets: int = 32,
) -> None:
    """Merge raw customers into the stored dimension.

    A new record with a lower id supersedes its stored duplicate, and any new record can change its group of likely
    duplicates. Both effects are limited to one contact key, so only groups with new records are recomputed, and only
    their buckets are rewritten. The first batch fixes the number of `buckets`; aim for a few hundred megabytes per
    bucket.
    """
    CUSTOMER_LEDGER.add(store, raw_customers, delivery)
    backlog = get_backlog(store, DIMENSION_TABLE, CUSTOMER_LEDGER.table)
    if backlog is None:
        return
    entries = backlog.entries[CUSTOMER_LEDGER.table]
    new_customers = described_customers(clean_customers(entries, as_of))
    bucket = pmod(
        xxhash64(*rules.CUSTOMER_CONTACT_KEY),
        lit(_resolve_bucket_count(store, buckets)),
    ).cast("string")

    def resolve_duplicates(candidates: DataFrame) -> DataFrame:
        active = candidates.join(
            CUSTOMER_LEDGER.displaced_ids(entries), "customer_id", "left_anti"
        )
        return with_canonical_customer_id(active, sample_from=candidates)

    if not store.exists(DIMENSION_TABLE):
        store.replace_parts(
            DIMENSION_TABLE,
            resolve_duplicates(new_customers),
            bucket,
            [],
            backlog.label,
        )
        return
    affected_buckets = [
        name for (name,) in new_customers.select(bucket).distinct().collect()
    ]
    existing = store.read(DIMENSION_TABLE, affected_buckets)
    contact_keys = KeySet(new_customers, rules.CUSTOMER_CONTACT_KEY)
    candidates = materialize(
        contact_keys.select(existing).select(new_customers.columns).union(new_customers)
    )
    store.replace_parts(
        DIMENSION_TABLE,
        resolve_duplicates(candidates).union(contact_keys.reject(existing)),
        bucket,
        affected_buckets,
        backlog.label,
    )


def _resolve_bucket_count(store: TableStore, requested_count: int) -> int:
    table_folder = Folder(store.spark, f"{store.root}/{DIMENSION_TABLE}")
    if not table_folder.exists("buckets.txt"):
        table_folder.create_text("buckets.txt", str(requested_count))
    return int(table_folder.read_text("buckets.txt"))


def merge_customer_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Build the dimension from the customers created before `cutoff`, merge in the rest, and report what changed."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    initial_batch, incremental_batch = split_at_cutoff(
        warehouse["raw_customers"], "created_at", cutoff
    )
    merge_customers(warehouse.store, f"before {cutoff}", initial_batch)
    before = warehouse.store.read(DIMENSION_TABLE)
    merge_customers(warehouse.store, f"from {cutoff}", incremental_batch)
    changes = compare_versions(
        before, warehouse.store.read(DIMENSION_TABLE), "customer_id"
    )
    return changes.select(
        "customer_id", "change_type", "canonical_customer_id", "is_likely_duplicate"
    )
