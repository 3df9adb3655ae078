"""Showroom reports: salesperson rankings, vehicle margins, trade-in revenue and inventory on hand."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    grouping_id,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from forecourt import rules
from forecourt.functions.money import to_cents, from_cents, sum_or_zero
from forecourt.functions.temporal import date_literal
from forecourt.models.sales import completed_sales, deduplicate_priced_sales, has_price
from forecourt.operators.dedup import assign_canonical_id, keep_first
from forecourt.operators.graph import traverse_chains
from forecourt.operators.shape import union_all
from forecourt.operators.skew import join_many_to_one
from forecourt.plans.warehouse import Warehouse


def top_salespeople(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, top_n: int = 3
) -> DataFrame:
    """Return the top salespeople by revenue per dealership and year, with their revenue share. Ties share a rank."""
    tables = Warehouse(spark, data_dir, out_dir)
    group_keys = ["dealership_id", "sale_year"]
    salesperson_totals = (
        completed_sales(tables.lean("fct_sales_transactions"))
        .withColumn("sale_year", year("sale_date"))
        .dropna(subset=group_keys)
        .groupBy(*group_keys, "salesperson_id")
        .agg(
            count("*").alias("vehicles_sold"),
            F.sum(to_cents("sale_price")).alias("revenue"),
        )
        .join(tables.ids("dim_salespeople"), "salesperson_id", "left_semi")
    )
    # Filtering directly on the rank lets each task keep only its local top N before the window's shuffle.
    rank = F.rank().over(Window.partitionBy(group_keys).orderBy(desc("revenue")))
    top_ranked = salesperson_totals.withColumn("place", rank).filter(
        col("place") <= top_n
    )
    group_totals = salesperson_totals.groupBy(group_keys).agg(
        F.sum("revenue").alias("league_revenue")
    )
    return top_ranked.join(group_totals, group_keys).select(
        *group_keys,
        "salesperson_id",
        "place",
        "vehicles_sold",
        from_cents("revenue").alias("total_revenue"),
        try_divide("revenue", "league_revenue").alias("revenue_share"),
    )


def vehicle_margin_subtotals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Roll up gross margin and days to sell of validly priced vehicles by dealership and make, with a grand total."""
    tables = Warehouse(spark, data_dir, out_dir)
    vehicles = tables.lean("dim_vehicles").filter("is_valid_pricing")
    vehicle_sales = join_many_to_one(
        completed_sales(tables.lean("fct_sales_transactions")),
        vehicles.select("vehicle_id", "make", "cost", "acquisition_date"),
        "vehicle_id",
        sample_from=tables["stg_sales_transactions"],
    )
    days_to_sell = datediff("sale_date", "acquisition_date")
    level = (
        when(grouping_id() == 0, "make")
        .when(grouping_id() == 1, "dealership")
        .otherwise("total")
    )
    subtotals = vehicle_sales.rollup("dealership_id", "make").agg(
        level.alias("level"),
        count("*").alias("vehicles_sold"),
        from_cents(F.sum(to_cents("sale_price"))).alias("revenue"),
        from_cents(F.sum(to_cents("sale_price") - to_cents("cost"))).alias(
            "gross_margin"
        ),
        avg(when(days_to_sell >= 0, days_to_sell)).alias("avg_days_to_sell"),
    )
    return subtotals.select("level", *subtotals.drop("level").columns)


def trade_in_chains(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Traverse the chain of successive trade-ins from each sold vehicle and sum the revenue along it.

    Only each vehicle's first completed sale is used. Cycles caused by data entry errors are traversed once.
    """
    sales = completed_sales(
        Warehouse(spark, data_dir, out_dir)["fct_sales_transactions"]
    )
    first_sales = keep_first(sales, "vehicle_id", "transaction_id")
    chains = traverse_chains(
        first_sales.select("vehicle_id", "trade_in_vehicle_id", to_cents("sale_price"))
    )
    return chains.withColumn("weight", from_cents("weight")).toDF(
        "vehicle_id", "last_vehicle_id", "chain_sales", "chain_revenue", "has_loop"
    )


def _build_canonical_id_map(
    raw: DataFrame, dedup_key: Sequence[str], id_column: str
) -> DataFrame:
    canonical_column = f"kept_{id_column}"
    return assign_canonical_id(raw, dedup_key, id_column, out=canonical_column).select(
        id_column, canonical_column
    )


def sales_with_remapped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a variant of the sales fact with duplicate customers and vehicles remapped to their canonical ids."""
    tables = Warehouse(spark, data_dir)
    sales = tables["raw_sales_transactions"].filter(has_price())
    customer_id_map = _build_canonical_id_map(
        tables["raw_customers"], rules.CUSTOMER_DEDUP_KEY, "customer_id"
    )
    vehicle_id_map = _build_canonical_id_map(
        tables["raw_vehicles"], rules.VEHICLE_DEDUP_KEY, "vehicle_id"
    )
    remapped = (
        sales.transform(join_many_to_one, customer_id_map, "customer_id")
        .transform(join_many_to_one, vehicle_id_map, "vehicle_id", sample_from=sales)
        .selectExpr(
            "transaction_id",
            "kept_vehicle_id AS vehicle_id",
            "kept_customer_id AS customer_id",
            "sale_date",
            "sale_price",
            "sale_status",
            "kept_vehicle_id != vehicle_id OR kept_customer_id != customer_id AS was_remapped",
        )
    )
    return deduplicate_priced_sales(remapped)


def inventory_daily_on_hand(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2025, 12, 31),
    aged_after_days: int = 90,
) -> DataFrame:
    """Return each dealership's units on hand, aged units and total list value for every day in a date range.

    To avoid exploding to one row per vehicle per day, each vehicle emits three movements (acquired, aged, sold). These
    are summed per dealership and day, then accumulated as running totals over the calendar.
    """
    tables = Warehouse(spark, data_dir)
    start = date_literal(first_day)
    end = date_literal(last_day)
    sold = (
        completed_sales(tables["raw_sales_transactions"])
        .groupBy("vehicle_id")
        .agg(F.min("sale_date").alias("left"))
    )
    acquired_on = col("acquisition_date")
    sold_on = col("left")
    was_on_hand = acquired_on.isNotNull() & (sold_on.isNull() | (sold_on > acquired_on))
    stock_intervals = (
        tables["stg_vehicles"].join(sold, "vehicle_id", "left").filter(was_on_hand)
    )

    def movement(day: Column, units: int, aged: Column, value: Column) -> Column:
        return struct(
            day.alias("day"),
            lit(units).alias("units"),
            aged.alias("aged"),
            value.alias("value"),
        )

    aged_on = date_add(acquired_on, aged_after_days + 1)
    aged = (sold_on.isNull() | (sold_on > aged_on)).cast("int")
    value = to_cents("list_price")
    movements = array(
        movement(acquired_on, 1, lit(0), value),
        movement(aged_on, 0, aged, to_cents(0)),
        movement(sold_on, -1, -aged, -value),
    )
    changes = (
        stock_intervals.select("dealership_id", inline(movements))
        .filter(col("day") <= end)
        .withColumn("stock_date", greatest("day", start))
    )
    calendar = tables.ids("dim_dealerships").select(
        "dealership_id",
        explode(sequence(start, end)).alias("stock_date"),
        lit(True).alias("is_location"),
    )
    daily = (
        union_all([changes, calendar])
        .groupBy("dealership_id", "stock_date")
        .agg(
            *[sum_or_zero(c).alias(c) for c in ("units", "aged", "value")],
            F.max("is_location").alias("is_location"),
        )
        .filter("is_location")
    )
    cumulative_window = Window.partitionBy("dealership_id").orderBy("stock_date")
    return daily.select(
        "dealership_id",
        "stock_date",
        F.sum("units").over(cumulative_window).alias("units"),
        F.sum("aged").over(cumulative_window).alias("aged_units"),
        from_cents(F.sum("value").over(cumulative_window)).alias("list_value"),
    )
