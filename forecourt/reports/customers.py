"""Customer reports: lifetime value, retention and active customer counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    to_date,
    transform,
    when,
)

from forecourt.functions.money import to_cents, from_cents, sum_or_zero
from forecourt.functions.temporal import month_index, month_start
from forecourt.models.billing import get_completed_bills
from forecourt.models.sales import completed_sales
from forecourt.models.service import filter_completed_orders
from forecourt.operators.profile import SKETCH_PRECISION
from forecourt.plans.warehouse import Warehouse


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate completed sales and service per canonical customer, so duplicates do not split lifetime value."""
    tables = Warehouse(spark, data_dir, out_dir)
    is_sale = col("reference_type") == "sale"
    amount = to_cents("reference_total")
    activity = (
        get_completed_bills(
            tables.lean("fct_sales_transactions"), tables["fct_service_orders"]
        )
        .groupBy("customer_id")
        .agg(
            count_if(is_sale).alias("sales_count"),
            count_if(~is_sale).alias("service_count"),
            sum_or_zero(amount, is_sale).alias("sales"),
            sum_or_zero(amount, ~is_sale).alias("service"),
            F.max("bill_date").alias("last_activity"),
        )
    )
    sales_cents = sum_or_zero("sales")
    service_cents = sum_or_zero("service")
    return (
        tables["dim_customers"]
        .join(activity, "customer_id", "left")
        .groupBy("canonical_customer_id")
        .agg(
            count("*").alias("record_count"),
            sum_or_zero("sales_count").alias("sales_count"),
            sum_or_zero("service_count").alias("service_count"),
            from_cents(sales_cents).alias("sales_revenue"),
            from_cents(service_cents).alias("service_revenue"),
            from_cents(sales_cents + service_cents).alias("lifetime_value"),
            F.max("last_activity").alias("last_activity"),
        )
    )


def service_retention_cohorts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute monthly service retention for customer cohorts defined by the month of first purchase."""
    tables = Warehouse(spark, data_dir, out_dir)
    buyers = (
        completed_sales(tables.lean("fct_sales_transactions"))
        .dropna(subset="sale_date")
        .groupBy("customer_id")
        .agg(F.min("sale_date").alias("first_sale"))
    )
    # The last visit decides whether a month counts, so each customer's array needs at most one entry per month.
    visits = (
        filter_completed_orders(tables["fct_service_orders"])
        .groupBy("customer_id", month_start("started_at"))
        .agg(F.max(to_date("started_at")).alias("last_visit"))
        .groupBy("customer_id")
        .agg(collect_list("last_visit").alias("visits"))
    )
    first_sale = col("first_sale")
    visits_since_sale = F.filter(
        coalesce("visits", array()), lambda visit_date: visit_date >= first_sale
    )
    offsets = transform(
        visits_since_sale,
        lambda visit_date: month_index(visit_date) - month_index(first_sale),
    )
    # Append a null offset for every buyer, so that the count of the null group is the cohort size.
    counts = (
        buyers.join(visits, "customer_id", "left")
        .select(
            month_start(first_sale).alias("cohort_month"),
            explode(array_append(offsets, lit(None).cast("int"))).alias("months_since"),
        )
        .groupBy("cohort_month", "months_since")
        .count()
    )
    cohort_size = F.max(when(isnull("months_since"), col("count"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        col("count").alias("returning_customers"),
        (col("count") / cohort_size).alias("retention"),
    ).dropna(subset="months_since")


def approx_active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers per dealership for each month and for the trailing twelve months.

    The yearly estimate merges monthly HyperLogLog sketches, which avoids aggregating each row twelve times.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    monthly = (
        get_completed_bills(
            tables.lean("fct_sales_transactions"), tables["fct_service_orders"]
        )
        .dropna(subset=["bill_date", "dealership_id", "customer_id"])
        .groupBy("dealership_id", month_start("bill_date").alias("activity_month"))
        .agg(
            count("*").alias("activity_count"),
            hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    rolling_window = (
        Window.partitionBy("dealership_id")
        .orderBy(month_index("activity_month"))
        .rangeBetween(-11, 0)
    )
    return monthly.select(
        "dealership_id",
        "activity_month",
        "activity_count",
        hll_sketch_estimate("sketch").alias("month_customers"),
        hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window)).alias(
            "year_customers"
        ),
    )
