"""Low-cost data profiling with fixed-size sketches, for pre-build checks or for spotting skew and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from forecourt.models.billing import get_completed_bills
from forecourt.operators.profile import profile_approx, find_frequent_values
from forecourt.operators.shape import union_labelled
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.schemas import RAW_SCHEMAS

# Contact and key columns where staff enter a placeholder when the real value is unknown.
PLACEHOLDER_COLUMNS = {
    "raw_customers": ("phone", "email", "address"),
    "raw_vehicles": ("vin",),
    "raw_sales_transactions": ("customer_id",),
    "raw_service_orders": ("customer_id", "vehicle_id"),
    "raw_service_line_items": ("service_order_id",),
}

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null, blank and approximate distinct counts for every raw column."""
    tables = Warehouse(spark, data_dir)
    return profile_approx({table: tables[table] for table in RAW_SCHEMAS})


def approx_placeholder_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find values in contact and key columns that are frequent enough to be placeholders or catch-all accounts."""
    tables = Warehouse(spark, data_dir)
    melted = {
        table: tables[table].unpivot(
            [],
            [col(c).cast("string").alias(c) for c in columns],
            "column_name",
            "value",
        )
        for table, columns in PLACEHOLDER_COLUMNS.items()
    }
    return find_frequent_values(
        union_labelled(melted, "table_name"),
        ["table_name", "column_name"],
        "value",
        min_share,
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts of completed sales and service orders per dealership."""
    tables = Warehouse(spark, data_dir, out_dir)
    estimates = percentile_approx(
        "reference_total", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        get_completed_bills(
            tables.lean("fct_sales_transactions"), tables["fct_service_orders"]
        )
        .groupBy(col("reference_type").alias("kind"), "dealership_id")
        .agg(
            count("*").alias("amount_count"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)]
        )
    )
