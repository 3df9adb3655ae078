"""Unsupervised probabilistic record linkage for customers.

Exact duplicates are collapsed, blocking generates candidate pairs, a model fitted to those pairs scores them, and
probable matches are clustered into persons. Matching relies on scores alone: no frequent value or block is dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, lit

from forecourt.matching.match_model import frequency_bucket, fit_match_model
from forecourt.matching.placeholders import effective_holder_counts
from forecourt.matching.profiles import (
    CONTACT_FIELDS,
    COMPARISON_FIELDS,
    agreement,
    build_customer_profiles,
    get_agreement_levels,
)
from forecourt.operators.dedup import assign_canonical_id
from forecourt.operators.graph import connected_components
from forecourt.operators.pairs import generate_blocked_pairs, join_pair_attributes
from forecourt.operators.sizes import materialize_if_needed
from forecourt.operators.skew import join_many_to_one
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.scratch import literal_frame, materialize

# Two records form a candidate pair if they match on every field of at least one rule.
BLOCKING_RULES = (
    ("phone",),
    ("email",),
    ("address",),
    ("last_name", "first_name"),
    ("last_name", "date_of_birth"),
    ("first_name", "date_of_birth"),
)


def _compare_customers(raw_customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each record's `profile_id` (shared by exact duplicates) and the candidate pairs' agreement levels."""
    profiles = materialize_if_needed(build_customer_profiles(raw_customers))
    records = materialize(
        assign_canonical_id(
            profiles, COMPARISON_FIELDS, "customer_id", out="profile_id"
        )
    )
    distinct_profiles = records.filter("customer_id = profile_id").drop("profile_id")
    candidates = generate_blocked_pairs(
        distinct_profiles, "customer_id", BLOCKING_RULES
    )
    # Also compare duplicated profiles with themselves: identical but mostly null records may be different people.
    self_pairs = (
        records.filter("customer_id != profile_id")
        .select("profile_id", "profile_id")
        .distinct()
    )
    pairs = join_pair_attributes(
        materialize(candidates.union(self_pairs)),
        _with_frequency_buckets(distinct_profiles),
        "customer_id",
    )
    levels = [agreement(field).alias(field) for field in COMPARISON_FIELDS]
    buckets = [
        greatest(f"{f}_dilution_a", f"{f}_dilution_b").alias(f"{f}_dilution")
        for f in CONTACT_FIELDS
    ]
    comparisons = materialize(pairs.select(*candidates.columns, *levels, *buckets))
    return records.select("customer_id", "profile_id"), comparisons


def _with_frequency_buckets(profiles: DataFrame) -> DataFrame:
    """Add a `<field>_dilution` column per contact field with the bucketed number of families that share the value."""
    bucketed = profiles
    for field in CONTACT_FIELDS:
        frequent_values = materialize_if_needed(
            effective_holder_counts(profiles, field, "last_name").filter(
                frequency_bucket(col("holders")) > 1
            )
        )
        joined = join_many_to_one(
            bucketed, frequent_values, field, "left", sample_from=profiles
        )
        bucketed = joined.withColumn(
            f"{field}_dilution", frequency_bucket(col("holders"))
        ).drop("holders")
    return materialize(bucketed)


def link_customers(raw_customers: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Assign each record a `person_id`: the lowest id in its connected component of probable matches."""
    records, comparisons = _compare_customers(raw_customers)
    scored = (
        fit_match_model(comparisons)
        .score(comparisons)
        .select("customer_id_a", "customer_id_b", "match_probability")
    )
    matches = scored.filter(col("match_probability") >= threshold)
    is_self_pair = col("customer_id_a") == col("customer_id_b")
    self_matches = matches.filter(is_self_pair).selectExpr(
        "customer_id_a AS profile_id", "match_probability"
    )
    duplicate_edges = join_many_to_one(
        records.filter("customer_id != profile_id"), self_matches, "profile_id"
    )
    edges = matches.filter(~is_self_pair).union(duplicate_edges)

    clusters = connected_components(edges.drop("match_probability")).withColumnRenamed(
        "node", "customer_id"
    )
    best_scores = (
        edges.select(
            explode(array("customer_id_a", "customer_id_b")).alias("customer_id"),
            "match_probability",
        )
        .groupBy("customer_id")
        .agg(F.max("match_probability").alias("match_probability"))
    )
    return records.join(
        clusters.join(best_scores, "customer_id"), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("component", "customer_id").alias("person_id"),
        coalesce("size", lit(1)).alias("record_count"),
        "match_probability",
    )


def probabilistic_customer_linkage(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Return each raw customer with its `person_id`, that person's record count, and its best match probability."""
    return link_customers(Warehouse(spark, data_dir)["raw_customers"], threshold)


def customer_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted m-probability and match weight (in bits) for each field and agreement level."""
    model = fit_match_model(
        _compare_customers(Warehouse(spark, data_dir)["raw_customers"])[1]
    )
    rows = [
        {
            "field": field,
            "agreement": name,
            "share_of_matches": model.share_of_matches(field, level),
            "weight": model.weight(field, level),
        }
        for field in COMPARISON_FIELDS
        for name, level in get_agreement_levels(field).items()
    ]
    return literal_frame(
        spark,
        rows,
        "field string, agreement string, share_of_matches double, weight double",
    )
