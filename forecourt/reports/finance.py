"""Finance reports: raw-to-published revenue bridges, payment reconciliation, receivables aging and monthly revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    isnull,
    lag,
    lit,
    sequence,
    when,
    year,
)

from forecourt import rules
from forecourt.functions.money import to_cents, extended_cents, from_cents, sum_or_zero
from forecourt.functions.temporal import date_literal, month_start
from forecourt.models.billing import (
    BILL_KEY,
    get_bills_by_type,
    get_completed_bills,
    deduplicate_payments,
)
from forecourt.models.sales import completed_sales
from forecourt.models.service import filter_completed_orders, is_valid_line
from forecourt.models.verdicts import classify_orders, classify_sales
from forecourt.operators.shape import union_all, union_labelled
from forecourt.operators.sizes import materialize_if_needed
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.scratch import materialize

# Maps each aging bucket to its inclusive upper bound in days. Older bills fall into OLDEST_BUCKET.
AGE_BUCKETS = {"0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BUCKET = "91+"


def sales_revenue_bridge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split raw completed sales into published revenue and the amount each rule rejected, per month and dealership."""
    tables = Warehouse(spark, data_dir, out_dir)
    sales = classify_sales(
        tables["raw_sales_transactions"],
        tables.ids("dim_customers"),
        tables.ids("dim_vehicles"),
    )
    price = to_cents("sale_price")
    rejected_amounts = [
        from_cents(sum_or_zero(price, col("reason") == reason)).alias(
            f"{reason}_amount"
        )
        for reason in (
            "bad_price",
            "double_booked",
            "unknown_customer",
            "unknown_vehicle",
        )
    ]
    return (
        completed_sales(sales)
        .groupBy(month_start("sale_date").alias("sale_month"), "dealership_id")
        .agg(
            from_cents(sum_or_zero(price)).alias("raw_revenue"),
            *rejected_amounts,
            from_cents(sum_or_zero(price, isnull("reason"))).alias("mart_revenue"),
        )
    )


def service_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the recorded totals of completed orders to published revenue, per month and dealership.

    The four adjustments are dropped orders, header/line mismatches, invalid lines and line arithmetic errors.
    """
    tables = Warehouse(spark, data_dir)
    line_sums = (
        tables["raw_service_line_items"]
        .groupBy("service_order_id")
        .agg(
            sum_or_zero(to_cents("line_total")).alias("all_lines"),
            sum_or_zero(to_cents("line_total"), is_valid_line()).alias("valid_lines"),
            sum_or_zero(
                extended_cents("quantity", "unit_price"), is_valid_line()
            ).alias("repriced"),
        )
    )
    orders = classify_orders(
        filter_completed_orders(tables["raw_service_orders"]),
        tables.ids("dim_technicians"),
    )
    recorded_total = sum_or_zero(to_cents("total_amount"))
    header_total, all_lines_total, valid_lines_total, repriced_total = (
        sum_or_zero(amount, isnull("reason"))
        for amount in (to_cents("total_amount"), "all_lines", "valid_lines", "repriced")
    )
    return (
        orders.join(line_sums, "service_order_id", "left")
        .groupBy(month_start("started_at").alias("service_month"), "dealership_id")
        .agg(
            from_cents(recorded_total).alias("recorded_revenue"),
            from_cents(header_total - recorded_total).alias("dropped_order_effect"),
            from_cents(all_lines_total - header_total).alias("header_effect"),
            from_cents(valid_lines_total - all_lines_total).alias(
                "invalid_line_effect"
            ),
            from_cents(repriced_total - valid_lines_total).alias("arithmetic_effect"),
            from_cents(repriced_total).alias("mart_revenue"),
        )
    )


def payment_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile payments with bills and classify each result as orphan, unpaid, overpaid, underpaid or settled.

    Bills and payments are unioned and aggregated once, which acts as a full outer join without hot-key skew. Each bill
    type is materialized first if needed; otherwise their joins would share a few tasks that also hold aggregate state.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    bills = get_bills_by_type(
        tables.lean("fct_sales_transactions"), tables["fct_service_orders"]
    )
    totals = {
        kind: materialize_if_needed(
            df.select("reference_id", "reference_total", "status")
        )
        for kind, df in bills.items()
    }
    all_bills = union_labelled(totals, "reference_type")
    accounts = (
        union_all([all_bills, deduplicate_payments(tables["stg_payments"])])
        .groupBy(BILL_KEY)
        .agg(
            count("payment_id").alias("payment_count"),
            from_cents(sum_or_zero(to_cents("amount"))).alias("total_paid"),
            F.max("reference_total").alias("reference_total"),
            bool_or(col("status") == rules.COMPLETED).alias("is_due"),
        )
    )
    balance = to_cents("reference_total") - to_cents("total_paid")
    tolerance = to_cents(rules.PAYMENT_TOLERANCE)
    outcome = (
        when(isnull("reference_total"), "orphan")
        .when((col("payment_count") == 0) & (col("reference_total") > 0), "unpaid")
        .when(balance < -tolerance, "overpaid")
        .when(balance > tolerance, "underpaid")
        .otherwise("settled")
    )
    paid_or_due = accounts.filter("payment_count > 0 OR is_due").drop("is_due")
    return paid_or_due.withColumns({"balance": from_cents(balance), "outcome": outcome})


def receivables_aging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = rules.AS_OF,
) -> DataFrame:
    """Summarize the completed bills outstanding on `as_of` by dealership, bill type and aging bucket."""
    tables = Warehouse(spark, data_dir, out_dir)
    as_of_date = date_literal(as_of)
    bills = get_completed_bills(
        tables.lean("fct_sales_transactions"), tables["fct_service_orders"]
    )
    payment_totals = (
        deduplicate_payments(tables["stg_payments"])
        .filter(col("payment_date") <= as_of_date)
        .groupBy(BILL_KEY)
        .agg(F.sum(to_cents("amount")).alias("paid"))
    )
    balance = to_cents("reference_total") - coalesce("paid", lit(0))
    age = datediff(as_of_date, "bill_date")
    bucket = coalesce(
        *[when(age <= days, label) for label, days in AGE_BUCKETS.items()],
        lit(OLDEST_BUCKET),
    )
    return (
        bills.filter(col("bill_date") <= as_of_date)
        .join(payment_totals, BILL_KEY, "left")
        .filter(balance > 0)
        .groupBy("dealership_id", "reference_type", bucket.alias("age_bucket"))
        .agg(
            count("*").alias("open_bills"),
            from_cents(F.sum(balance)).alias("open_amount"),
        )
    )


def _sum_by_location_and_month(revenue: DataFrame) -> DataFrame:
    sums = [sum_or_zero(column).alias(column) for column in ("sales", "service")]
    return revenue.groupBy("dealership_id", "revenue_month").agg(*sums)


def dealership_monthly_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return sales and service revenue for every dealership and month, with year-to-date and prior-year figures."""
    tables = Warehouse(spark, data_dir, out_dir)
    dealerships = tables.ids("dim_dealerships")
    rollups = union_all(
        [
            tables["mart_sales_performance"].select(
                "dealership_id",
                col("sale_month").alias("revenue_month"),
                to_cents("total_revenue").alias("sales"),
            ),
            tables["mart_service_revenue"].select(
                "dealership_id",
                col("service_month").alias("revenue_month"),
                to_cents("total_service_revenue").alias("service"),
            ),
        ]
    )
    # Materialize because this is read twice: for the calendar's date range and for the revenue figures.
    revenue = materialize(
        _sum_by_location_and_month(rollups)
        .dropna()
        .join(dealerships, "dealership_id", "left_semi")
    )
    months = revenue.agg(
        sequence(
            F.min("revenue_month"), F.max("revenue_month"), expr("INTERVAL 1 MONTH")
        )
    )
    calendar = dealerships.withColumn("months", months.scalar()).select(
        "dealership_id", explode("months").alias("revenue_month")
    )
    series = _sum_by_location_and_month(union_all([revenue, calendar]))
    total = col("sales") + col("service")
    dealership_window = Window.partitionBy("dealership_id").orderBy("revenue_month")
    ytd_window = Window.partitionBy("dealership_id", year("revenue_month")).orderBy(
        "revenue_month"
    )
    return series.withColumn(
        "prior_year", lag(total, 12).over(dealership_window)
    ).select(
        "dealership_id",
        "revenue_month",
        from_cents("sales").alias("sales_revenue"),
        from_cents("service").alias("service_revenue"),
        from_cents(total).alias("total_revenue"),
        from_cents(F.sum(total).over(ytd_window)).alias("year_to_date"),
        from_cents("prior_year").alias("prior_year_revenue"),
    )
