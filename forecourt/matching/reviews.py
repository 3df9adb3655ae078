"""Apply manual match reviews by merging the customers that reviewers confirmed as the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, greatest, least, max_by, struct

from forecourt import rules
from forecourt.models.verdicts import classify_entries
from forecourt.operators.graph import connected_components
from forecourt.operators.integrity import flag_exists
from forecourt.operators.pairs import join_pair_attributes
from forecourt.operators.skew import join_many_to_one
from forecourt.parallel import run_in_parallel
from forecourt.plans.warehouse import Warehouse, publish_table
from forecourt.sources.scratch import materialize

MASTERS_TABLE = "customer_masters"
CONFLICTS_TABLE = "customer_review_conflicts"

# Fact tables republished as `<fact>_mastered`, mapped to the column that counts each customer's reassigned rows.
REASSIGNED_COUNT_COLUMNS = {
    "fct_sales_transactions": "sales_moved",
    "fct_service_orders": "orders_moved",
}


def get_latest_verdicts(reviews: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Return the latest `same_person` for each pair of staged customers. `id_mapping` maps raw ids to `kept_id`.

    Reviews with a null timestamp sort earliest, and ties are broken by the highest review id.
    """
    reviewed_pairs = join_pair_attributes(
        reviews.dropna(subset="same_person"), id_mapping, "customer_id"
    )
    id_cols = "kept_id_a", "kept_id_b"
    return (
        reviewed_pairs.filter("kept_id_a != kept_id_b")
        .groupBy(
            least(*id_cols).alias("customer_id_a"),
            greatest(*id_cols).alias("customer_id_b"),
        )
        .agg(
            max_by("same_person", struct("reviewed_at", "review_id")).alias(
                "same_person"
            )
        )
    )


def cluster_confirmed_matches(verdicts: DataFrame) -> DataFrame:
    """Assign a `group_id` to each connected component of confirmed matches and flag groups with a rejected pair."""
    confirmed_pairs = verdicts.filter("same_person").drop("same_person")
    members = materialize(
        connected_components(confirmed_pairs).selectExpr(
            "node AS customer_id", "component AS group_id"
        )
    )
    rejected_pairs = join_pair_attributes(
        verdicts.filter("NOT same_person"), members, "customer_id"
    )
    conflicting_groups = rejected_pairs.filter("group_id_a = group_id_b").selectExpr(
        "group_id_a AS group_id"
    )
    return flag_exists(members, conflicting_groups, "group_id", "is_contradicted")


def apply_match_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each staged customer to a master record using the reviews, and count its reassigned sales and orders.

    Publishes the mapping, both fact tables with `master_customer_id`, and groups left unmerged due to review conflicts.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    classified = classify_entries(
        warehouse["raw_customers"], rules.CUSTOMER_DEDUP_KEY, "customer_id"
    )
    id_mapping = materialize(classified.select("customer_id", "kept_id"))
    groups = cluster_confirmed_matches(
        materialize(get_latest_verdicts(warehouse["match_reviews"], id_mapping))
    )
    master_mapping = (
        id_mapping.filter("customer_id = kept_id")
        .join(groups, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(group_id, customer_id) AS group_id",
            "CASE WHEN group_id IS NULL THEN 'single' WHEN is_contradicted THEN 'conflict' ELSE 'merged' END AS outcome",
            "if(NOT is_contradicted, group_id, customer_id) AS master_customer_id",
        )
    )
    masters = publish_table(master_mapping, MASTERS_TABLE, warehouse.store)
    publish_table(
        masters.filter("outcome = 'conflict'").select("group_id", "customer_id"),
        CONFLICTS_TABLE,
        warehouse.store,
    )
    merged_customers = materialize(
        masters.filter("master_customer_id != customer_id").select(
            "customer_id", "master_customer_id"
        )
    )

    def reassign_fact_rows(fact_name: str) -> DataFrame:
        staged = warehouse[fact_name.replace("fct_", "stg_")]
        joined = join_many_to_one(
            warehouse[fact_name],
            merged_customers,
            "customer_id",
            "left",
            sample_from=staged,
        )
        mastered = joined.withColumn(
            "master_customer_id", coalesce("master_customer_id", "customer_id")
        )
        reassigned = publish_table(
            mastered, f"{fact_name}_mastered", warehouse.store
        ).filter("master_customer_id != customer_id")
        return reassigned.groupBy("customer_id").agg(
            count("*").alias(REASSIGNED_COUNT_COLUMNS[fact_name])
        )

    for counts in run_in_parallel(
        spark, reassign_fact_rows, REASSIGNED_COUNT_COLUMNS
    ).values():
        masters = masters.join(counts, "customer_id", "left")
    return masters.fillna(0, list(REASSIGNED_COUNT_COLUMNS.values()))
