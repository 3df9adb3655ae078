"""Streaming jobs that detect overpaid bills and match payments to service orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.money import to_cents, from_cents
from forecourt.incremental.ledger import get_month_partitions
from forecourt.models.billing import BILL_KEY, union_bills, is_overpaid
from forecourt.operators.lookup import join_compare
from forecourt.operators.pruning import prune_by_ids, prune_by_range
from forecourt.operators.shape import union_all
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.scratch import materialize
from forecourt.sources.store import TableStore
from forecourt.streaming.feeds import (
    deduplicate_stream,
    read_feed,
    skip_batch,
    start_query,
)

ALERTS = "overpayment_alerts"
SUBTOTALS = "ledger_paid_per_bill"
MATCHES = "order_payment_matches"
SEEN_ORDERS = "ledger_streamed_orders"
SEEN_PAYMENTS = "ledger_streamed_payments"

# A payment matches the order it references if it is made at most this many days after the order's start.
PAYMENT_TERM_DAYS = 30


def _sum_by_bill(payments: DataFrame) -> DataFrame:
    total_paid = from_cents(F.sum(to_cents("total_paid")))
    return payments.groupBy(BILL_KEY).agg(
        F.sum("payment_count").alias("payment_count"), total_paid.alias("total_paid")
    )


def start_overpayments_stream(
    raw_payments: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of overpayment alerts, removing an alert when a refund resolves it.

    Payments are deduplicated. Each batch appends one subtotal per bill to a ledger and re-aggregates only those bills.
    Alerts are partitioned by bill month, and only partitions with an inserted, updated or deleted alert are
    rewritten. Bills are snapshotted when the query starts.
    """
    store = warehouse.store
    bills = union_bills(
        warehouse.lean("fct_sales_transactions"), warehouse["fct_service_orders"]
    )
    totals = materialize(
        bills.select(*BILL_KEY, "reference_total", "bill_date").sortWithinPartitions(
            "reference_id"
        )
    )

    def process_batch(new_payments: DataFrame, batch_name: str) -> None:
        if batch_name in store.receipt(SUBTOTALS).parts:
            skip_batch(new_payments)
        deltas = new_payments.select(
            *BILL_KEY, lit(1).alias("payment_count"), col("amount").alias("total_paid")
        )
        affected_bills = store.append(SUBTOTALS, _sum_by_bill(deltas), batch_name)

        def filter_affected(df: DataFrame) -> DataFrame:
            return prune_by_ids(df, affected_bills, "reference_id").join(
                affected_bills, BILL_KEY, "left_semi"
            )

        balances = _sum_by_bill(filter_affected(store.read(SUBTOTALS))).join(
            filter_affected(totals), BILL_KEY
        )
        alerts = materialize(balances.filter(is_overpaid()))
        months = []
        if store.exists(ALERTS):
            stale_alerts = filter_affected(store.read(ALERTS))
            months = get_month_partitions(alerts.union(stale_alerts), "bill_date")
            alerts = alerts.union(
                store.read(ALERTS, months).join(stale_alerts, BILL_KEY, "left_anti")
            )
        store.replace_months(ALERTS, alerts, "bill_date", months, batch_name)

    payments = deduplicate_stream(
        raw_payments.select("payment_id", *BILL_KEY, "amount")
    )
    return start_query(payments, store, ALERTS, process_batch, trigger_interval)


def stream_overpayment_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process all available payments and return the open alerts."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    start_overpayments_stream(
        read_feed(data_dir, "raw_payments", warehouse.store), warehouse
    ).awaitTermination()
    return warehouse.store.read(ALERTS).drop("bill_date")


def _match_payments_to_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    lag_days = datediff("day", "start_day")
    matched = join_compare(
        payments,
        orders.withColumnRenamed("day", "start_day"),
        "service_order_id",
        lag_days.between(0, PAYMENT_TERM_DAYS),
    )
    return matched.select(
        "payment_id",
        "service_order_id",
        "dealership_id",
        "amount",
        lag_days.alias("days_after_start"),
    )


def start_order_payments_stream(
    raw_orders: DataFrame,
    raw_payments: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each service payment to the matches table once both the payment and its order have arrived.

    A stream-stream join would keep every payment for the standing counter order, a hot key, in one state partition
    indefinitely. Both sides are appended to ledgers instead: new payments are joined to all orders so far, and new
    orders to the payments from prior batches.
    """
    orders = raw_orders.selectExpr(
        "service_order_id", "date(started_at) AS day", "dealership_id"
    )
    payments = raw_payments.filter("reference_type = 'service'").selectExpr(
        "reference_id AS service_order_id",
        "payment_date AS day",
        "payment_id",
        "amount",
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        prior_batches = [
            partition
            for partition in store.receipt(SEEN_PAYMENTS).parts
            if partition != batch_name
        ]
        deduped_payments = (
            batch_df.dropna(subset="payment_id").select(payments.columns).distinct()
        )
        if prior_batches:
            prior_payments = prune_by_range(
                store.read(SEEN_PAYMENTS, prior_batches),
                batch_df,
                "day",
                after=PAYMENT_TERM_DAYS,
            )
            deduped_payments = deduped_payments.join(
                prior_payments, "payment_id", "left_anti"
            ).select(payments.columns)
        new_payments = store.append(SEEN_PAYMENTS, deduped_payments, batch_name)
        new_orders = store.append(
            SEEN_ORDERS,
            batch_df.filter("payment_id IS NULL").select(orders.columns),
            batch_name,
        )
        matches = _match_payments_to_orders(
            new_payments,
            prune_by_range(
                store.read(SEEN_ORDERS), new_payments, "day", before=PAYMENT_TERM_DAYS
            ),
        )
        store.append(
            MATCHES,
            (
                matches.union(_match_payments_to_orders(prior_payments, new_orders))
                if prior_batches
                else matches
            ),
            batch_name,
        )

    events = union_all([orders, payments]).dropna(subset=["service_order_id", "day"])
    return start_query(events, store, MATCHES, process_batch, trigger_interval)


def stream_order_payment_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process all available orders and payments and return the stored matches."""
    store = Warehouse(spark, data_dir, out_dir).store
    streams = [
        read_feed(data_dir, table, store)
        for table in ("raw_service_orders", "raw_payments")
    ]
    start_order_payments_stream(*streams, store).awaitTermination()
    return store.read(MATCHES)
