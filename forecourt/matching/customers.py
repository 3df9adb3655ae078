"""Rule-based entity resolution for customer records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    isnotnull,
    length,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from forecourt.functions.text import is_phone_number
from forecourt.matching.placeholders import drop_placeholders
from forecourt.operators.dedup import find_duplicate_keys
from forecourt.operators.graph import connected_components
from forecourt.operators.pairs import find_similar_text_pairs
from forecourt.operators.sizes import materialize_if_needed
from forecourt.operators.skew import join_many_to_one
from forecourt.plans.warehouse import Warehouse
from forecourt.rules import MAX_GENUINE_HOLDERS


def customer_merge_proposals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propose one merged record per group of likely duplicates, for manual review.

    Each field takes its latest valid value. Groups larger than a household are caused by placeholders and are skipped.
    """
    group_key = "canonical_customer_id"
    duplicates = materialize_if_needed(
        Warehouse(spark, data_dir, out_dir)["dim_customers"].filter(
            "is_likely_duplicate"
        )
    )

    def get_latest_valid(column: str, is_valid: Column) -> Column:
        return F.max(when(is_valid, struct("created_at", "customer_id", column)))[
            column
        ].alias(column)

    return (
        drop_placeholders(duplicates, group_key)
        .groupBy(group_key)
        .agg(
            count("*").alias("record_count"),
            array_join(
                sort_array(collect_list("customer_id")).cast("array<string>"), ","
            ).alias("member_ids"),
            get_latest_valid("first_name", isnotnull("first_name")),
            get_latest_valid("last_name", isnotnull("last_name")),
            get_latest_valid("email", col("is_valid_email")),
            get_latest_valid("date_of_birth", col("is_valid_date_of_birth")),
            F.min("created_at").alias("first_created_at"),
        )
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers that are transitively linked by a shared phone, email or address, ignoring placeholders."""
    customers = Warehouse(spark, data_dir)["stg_customers"]
    has_address = isnotnull("address") & isnotnull("city") & isnotnull("zip")
    # Identifier types cannot collide: only addresses contain spaces, and emails contain an @ while phones do not.
    # The length prefixes distinguish addresses whose different parts concatenate to the same string.
    identifiers = array(
        when(is_phone_number("phone"), col("phone")),
        when(col("is_valid_email"), col("email_cleaned")),
        when(
            has_address,
            concat_ws(" ", length("address"), length("city"), "address", "city", "zip"),
        ),
    )
    contacts = materialize_if_needed(
        customers.select("customer_id", identifiers.alias("identifiers"))
    )
    customer_identifiers = contacts.select(
        "customer_id", explode("identifiers").alias("identifier")
    ).dropna()
    shared_identifiers = find_duplicate_keys(
        customer_identifiers,
        "identifier",
        F.min("customer_id").alias("first_holder"),
        count="holders",
    )
    # Linking each customer to the lowest id with the same identifier connects the group with at most one edge each.
    edges = join_many_to_one(
        customer_identifiers,
        shared_identifiers.filter(col("holders") <= MAX_GENUINE_HOLDERS),
        "identifier",
    )
    clusters = connected_components(
        edges.select("customer_id", "first_holder").filter(
            "customer_id != first_holder"
        )
    )
    return contacts.join(
        clusters.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("component", "customer_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def similar_customer_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find customer pairs with a similar name and address, regardless of phone, to catch nicknames and typos."""
    customers = Warehouse(spark, data_dir)["stg_customers"].dropna(subset="address")
    text = lower(concat_ws(" ", "first_name", "last_name", "address", "zip"))
    customer_texts = materialize_if_needed(
        customers.select("customer_id", "address", text.alias("text"))
    )
    return find_similar_text_pairs(
        drop_placeholders(customer_texts, "address"), "customer_id", "text", threshold
    )
