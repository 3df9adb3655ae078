"""The sales fact and its monthly rollup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from forecourt import rules
from forecourt.operators.dedup import keep_first
from forecourt.operators.integrity import drop_orphans, null_orphans
from forecourt.operators.rollup import Rollup, monthly_rollup

SALES_PERFORMANCE = Rollup(
    time="sale_date",
    dimensions=("dealership_id", "salesperson_id"),
    amount="sale_price",
    month="sale_month",
    count="vehicles_sold",
    total="total_revenue",
    average="avg_sale_price",
)


def has_price() -> Column:
    return col("sale_price") > 0


def completed_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(col("sale_status") == rules.COMPLETED)


def deduplicate_priced_sales(sales: DataFrame) -> DataFrame:
    """Keep one sale per vehicle, customer and day. Invalid prices are dropped first, so a corrected sale is kept."""
    return keep_first(sales.filter(has_price()), rules.SALE_DEDUP_KEY, "transaction_id")


def _filter_valid_sales(
    sales: DataFrame, customers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return deduplicated sales with a valid price, vehicle and customer.

    Duplicates share a vehicle, so checking it first gives the same result and lets deduplication reuse the shuffle.
    """
    matched = drop_orphans(
        sales.filter(has_price()), vehicles, "vehicle_id", sample_from=sales
    )
    return drop_orphans(
        deduplicate_priced_sales(matched),
        customers,
        "customer_id",
        sample_from=sales,
        keys_from=sales,
    )


def standing_sales(
    sales: DataFrame, customers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Build the sales fact without the `trade_in_vehicle_id` column."""
    return _filter_valid_sales(sales, customers, vehicles).drop("trade_in_vehicle_id")


def fct_sales_transactions(
    sales: DataFrame, customers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return deduplicated sales of any status with a valid price, customer and vehicle. Unknown trade-ins are nulled.

    Ids are not remapped, so a sale that references a duplicate customer or vehicle removed in staging is dropped.
    """
    valid_sales = _filter_valid_sales(sales, customers, vehicles)
    return null_orphans(
        valid_sales,
        vehicles,
        "trade_in_vehicle_id",
        "vehicle_id",
        sample_from=sales,
        keys_from=sales,
    )


def mart_sales_performance(sales_fact: DataFrame) -> DataFrame:
    return monthly_rollup(completed_sales(sales_fact), SALES_PERFORMANCE)
