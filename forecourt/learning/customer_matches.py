"""Train a classifier on manual review labels to predict whether two customer records are the same person."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr

from forecourt.functions.temporal import date_literal
from forecourt.learning.registry import train_and_save_model, with_probability
from forecourt.matching.profiles import (
    COMPARISON_FIELDS,
    agreement,
    build_customer_profiles,
    get_agreement_levels,
)
from forecourt.operators.pairs import join_pair_attributes
from forecourt.operators.sizes import materialize_if_needed
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.scratch import materialize


def compare_pairs(pairs: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Return the pairs in which both customers exist, with an agreement level for each comparison field."""
    customer_ids = pairs.select(
        explode(array("customer_id_a", "customer_id_b")).alias("customer_id")
    ).distinct()
    profiles = materialize_if_needed(
        build_customer_profiles(
            raw_customers.join(customer_ids, "customer_id", "left_semi")
        )
    )
    paired = join_pair_attributes(pairs, profiles, "customer_id")
    return paired.select(
        *pairs.columns, *[agreement(field).alias(field) for field in COMPARISON_FIELDS]
    )


def with_features(comparisons: DataFrame) -> DataFrame:
    """Add `features`, a one-hot encoding of each field's agreement level. Missing values encode as all zeros."""
    indicators = [
        f"double({field} = {level})"
        for field in COMPARISON_FIELDS
        for level in get_agreement_levels(field).values()
    ]
    return comparisons.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(indicators)})"))
    )


def learn_customer_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: date = date(2025, 7, 1),
) -> DataFrame:
    """Train on the pairs labeled before `train_before`, and score every pair reviewed since.

    Pairs with the same agreement levels and label are aggregated into one weighted row, so fitting time does not grow
    with the number of reviews.
    """
    warehouse = Warehouse(spark, data_dir)
    pairs = materialize(
        compare_pairs(warehouse["match_reviews"], warehouse["raw_customers"])
    )
    in_train_period = col("reviewed_at") < date_literal(train_before)
    labeled = pairs.filter(in_train_period).dropna(subset="same_person")
    train_df = materialize(
        labeled.groupBy(
            *COMPARISON_FIELDS, col("same_person").cast("double").alias("label")
        ).count()
    )
    classifier = LogisticRegression(
        weightCol="count", regParam=0.005, standardization=False, tol=1e-5
    )
    model = train_and_save_model(
        [classifier], with_features(train_df), out_dir, "customer_matches"
    )
    return with_probability(
        with_features(pairs.filter(~in_train_period)), model, "match_probability"
    ).selectExpr(
        "review_id",
        "customer_id_a",
        "customer_id_b",
        "match_probability",
        "match_probability >= 0.5 AS is_match",
    )
