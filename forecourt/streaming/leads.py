"""Daily lead counts and conversion rates per channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide
from pyspark.sql.streaming import StreamingQuery

from forecourt.incremental.ledger import get_month_partitions
from forecourt.models.staging import stg_leads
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

TABLE = "lead_conversion"

_KEYS = ["lead_date", "source_channel"]
_COUNTS = {
    "lead_count": "true",
    "anonymous_count": "customer_id IS NULL",
    "converted_count": "converted_flag",
    "decided": "converted_flag IS NOT NULL",
}


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(_KEYS).agg(*[F.sum(name).alias(name) for name in _COUNTS])


def start_leads_stream(
    raw_leads: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge deduplicated leads into the stored counts, however late they arrive. Only affected months are rewritten."""
    leads = stg_leads(raw_leads).selectExpr(
        "lead_id",
        "date(created_at) AS lead_date",
        "source_channel",
        "customer_id",
        "converted_flag",
    )

    def process_batch(new_leads: DataFrame, batch_name: str) -> None:
        manifest = store.receipt(TABLE)
        if manifest.label == batch_name:
            skip_batch(new_leads)
            return
        counts = new_leads.selectExpr(
            *_KEYS, *(f"if({cond}, 1L, 0L) AS {name}" for name, cond in _COUNTS.items())
        )
        counts = materialize(_sum_counts(counts))
        months = []
        if manifest.version:
            months = get_month_partitions(counts, "lead_date")
            counts = _sum_counts(union_all([counts, store.read(TABLE, months)]))
        metrics = counts.withColumn(
            "conversion_rate", try_divide("converted_count", "decided")
        )
        store.replace_months(TABLE, metrics, "lead_date", months, batch_name)

    return start_query(
        deduplicate_stream(leads), store, TABLE, process_batch, trigger_interval
    )


def stream_lead_conversion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process all available leads and return the stored counts per day and channel."""
    store = Warehouse(spark, data_dir, out_dir).store
    start_leads_stream(
        read_feed(data_dir, "raw_leads", store), store
    ).awaitTermination()
    return store.read(TABLE).drop("decided")
