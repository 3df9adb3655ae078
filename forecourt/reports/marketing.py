"""Marketing reports: lead sessionization and last-touch sales attribution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, isnotnull, lag

from forecourt.functions.temporal import hours_since_epoch, seconds_between
from forecourt.models.sales import completed_sales
from forecourt.operators.sequence import join_latest_event
from forecourt.plans.warehouse import Warehouse


def _lead_merge_aggregates() -> list[Column]:
    return [
        F.min("enquiry_id").alias("enquiry_id"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("lead_count").alias("lead_count"),
        F.max("converted").alias("converted"),
    ]


def lead_enquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's leads into enquiries, starting a new one after a gap of more than an hour.

    Customers often resubmit quickly, so counting leads overstates demand. An enquiry takes its lowest lead id and is
    converted if any of its leads converted. A lead with a null customer id or timestamp forms its own enquiry.
    """
    leads = Warehouse(spark, data_dir)["stg_leads"].selectExpr(
        "lead_id AS enquiry_id",
        "customer_id",
        "created_at AS started_at",
        "created_at AS ended_at",
        "1L AS lead_count",
        "converted_flag AS converted",
    )
    can_merge = isnotnull("customer_id") & isnotnull("started_at")
    # Leads in the same clock hour always merge, so pre-aggregate to limit each window partition to one row per hour.
    hourly = (
        leads.filter(can_merge)
        .distinct()
        .groupBy("customer_id", hours_since_epoch("started_at"))
        .agg(*_lead_merge_aggregates())
    )
    customer_window = Window.partitionBy("customer_id").orderBy("started_at")
    enquiries = (
        hourly.withColumn(
            "pause",
            seconds_between(lag("ended_at").over(customer_window), "started_at"),
        )
        .withColumn("number", count_if(col("pause") > 3600).over(customer_window))
        .groupBy("customer_id", "number")
        .agg(*_lead_merge_aggregates())
    )
    return enquiries.select(leads.columns).union(leads.filter(~can_merge).distinct())


def sale_lead_attribution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookback_days: int = 90,
) -> DataFrame:
    """Attribute each completed sale to the buyer's latest lead on the sale date or up to `lookback_days` before it."""
    tables = Warehouse(spark, data_dir, out_dir)
    attributed = join_latest_event(
        completed_sales(tables.lean("fct_sales_transactions")),
        tables["stg_leads"].drop("converted_flag"),
        key="customer_id",
        day="sale_date",
        order_by=["created_at", "lead_id"],
        max_days=lookback_days,
        days_from=tables["stg_sales_transactions"],
    )
    days_to_sale = datediff("sale_date", "created_at").alias("days_to_sale")
    return attributed.select(
        "transaction_id",
        "sale_price",
        "lead_id",
        "source_channel",
        "campaign_name",
        days_to_sale,
    )
