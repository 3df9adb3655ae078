"""Reading, writing and publishing tables."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.warehouse import Warehouse, publish_table, publish_view
from forecourt.sources.csv_files import export_csv, load_csv
from forecourt.sources.raw import read_table
from forecourt.sources.schemas import RAW_SCHEMAS
from forecourt.sources.scratch import new_scratch_folder


def orders_as_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw service orders with their declared schema."""
    return read_table(spark, data_dir, "raw_service_orders")


def customers_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw customers through CSV. Values are preserved, except that empty strings become null."""
    path = f"{new_scratch_folder(spark)}/raw_customers.csv"
    export_csv(read_table(spark, data_dir, "raw_customers"), path)
    return load_csv(spark, path, RAW_SCHEMAS["raw_customers"])


def leads_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deduplicated leads as the view `distinct_leads` and count them per campaign in SQL."""
    publish_view(Warehouse(spark, data_dir)["stg_leads"].distinct(), "distinct_leads")
    return spark.sql(
        "SELECT campaign_name, count(*) AS lead_count FROM distinct_leads GROUP BY campaign_name"
    )


def payment_journal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish deduplicated payments as the table `payment_journal`."""
    tables = Warehouse(spark, data_dir, out_dir)
    return publish_table(
        tables["stg_payments"].distinct(), "payment_journal", tables.store
    )
