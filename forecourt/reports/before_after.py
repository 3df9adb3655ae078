"""Comparisons of phone numbers, states, VINs and order totals before and after cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    posexplode,
    sort_array,
    struct,
    translate,
)

from forecourt import rules
from forecourt.functions.text import normalize_state_code
from forecourt.operators.dedup import find_duplicate_keys
from forecourt.operators.shape import preview, union_labelled
from forecourt.plans.warehouse import Warehouse
from forecourt.quality.business_rules import (
    unreconciled_facts,
    find_unreconciled_orders,
)


def _count_by_value(customers: DataFrame, column: str) -> DataFrame:
    return customers.groupBy(column).agg(count("*").alias("customer_count"))


def before_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's raw phone number."""
    return Warehouse(spark, data_dir)["raw_customers"].select("customer_id", "phone")


def after_phones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each published customer's cleaned phone number."""
    return (
        Warehouse(spark, data_dir, out_dir)
        .lean("dim_customers")
        .select("customer_id", "phone")
    )


def phones_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a count and an example of each phone format (digits masked as 9) before and after cleaning."""
    tables = Warehouse(spark, data_dir)
    layers = {
        "raw": tables["raw_customers"].select("phone"),
        "mart": tables["stg_customers"].select("phone"),
    }
    return (
        union_labelled(layers, "layer")
        .groupBy("layer", translate("phone", "012345678", "999999999").alias("shape"))
        .agg(count("*").alias("customer_count"), F.min("phone").alias("example"))
    )


def before_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by raw state value."""
    return _count_by_value(Warehouse(spark, data_dir)["raw_customers"], "state")


def after_states(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count customers by state in the customer dimension."""
    return _count_by_value(
        Warehouse(spark, data_dir, out_dir).lean("dim_customers"), "state"
    )


def states_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw state to its normalized value, with counts before and after deduplication."""
    key_counts = (
        Warehouse(spark, data_dir)["raw_customers"]
        .groupBy(*rules.CUSTOMER_DEDUP_KEY)
        .count()
    )
    by_state = key_counts.groupBy("state").agg(
        F.sum("count").alias("raw_count"), count("*").alias("mart_count")
    )
    cleaned = normalize_state_code("state", rules.STATE_CODES)
    return by_state.select(
        col("state").alias("raw_state"),
        cleaned.alias("clean_state"),
        "raw_count",
        "mart_count",
    )


def before_duplicate_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate VINs in the raw vehicles table."""
    return find_duplicate_keys(Warehouse(spark, data_dir)["raw_vehicles"], "vin")


def repeated_vins_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate VINs with their row counts before and after deduplication."""
    key_counts = (
        Warehouse(spark, data_dir)["raw_vehicles"]
        .groupBy(*rules.VEHICLE_DEDUP_KEY)
        .count()
    )
    by_vin = key_counts.groupBy("vin").agg(
        F.sum("count").alias("row_count"), count("*").alias("kept_count")
    )
    return by_vin.filter("row_count > 1")


def before_total_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw service orders whose total differs from the sum of their line items by more than a cent."""
    tables = Warehouse(spark, data_dir)
    mismatches = find_unreconciled_orders(
        tables["raw_service_orders"], tables["raw_service_line_items"]
    )
    return mismatches.withColumnRenamed("total_amount", "recorded_total")


def after_total_variance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the published service orders that do not reconcile with their valid line items. Should be empty."""
    tables = Warehouse(spark, data_dir, out_dir)
    return unreconciled_facts(
        tables["fct_service_orders"], tables.lean("fct_service_line_items")
    ).drop("variance")


def largest_total_variances(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the top raw service orders ranked by absolute variance between their total and their line items."""
    variances = before_total_variance(spark, data_dir)
    sort_key = -F.abs("variance")
    top = preview(variances, top_n, sort_key).agg(
        sort_array(collect_list(struct(sort_key, "*"))).alias("worst")
    )
    ranked = top.select(posexplode("worst")).select(
        (col("pos") + 1).alias("place"), "col.*"
    )
    return ranked.select("place", *variances.columns)
