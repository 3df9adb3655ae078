"""Train a classifier to predict marketing lead conversion."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnull, least, lit

from forecourt.functions.temporal import date_literal
from forecourt.learning.registry import train_and_save_model, with_probability
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.scratch import materialize

FEATURE_COLUMNS = ["source_channel", "campaign_name", "is_anonymous"]

# Features are hashed into this many buckets, so new campaigns need no vocabulary and cannot increase the model size.
NUM_HASH_FEATURES = 2**13

# Clip probabilities away from 0 and 1, even if all training leads have the same label.
MIN_PROBABILITY = 1e-6


def learn_lead_conversion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: date = date(2025, 1, 1),
) -> DataFrame:
    """Train on the outcomes of leads created before `train_before`, and score each lead created since.

    Leads with the same features and label are aggregated into one weighted row, so fitting time does not grow with the
    number of leads.
    """
    leads = Warehouse(spark, data_dir)["stg_leads"].withColumn(
        "is_anonymous", isnull("customer_id")
    )
    in_train_period = col("created_at") < date_literal(train_before)
    history = leads.filter(in_train_period).select(
        "lead_id", *FEATURE_COLUMNS, col("converted_flag").cast("double").alias("label")
    )
    train_df = materialize(
        history.dropna(subset="label")
        .distinct()
        .groupBy(*FEATURE_COLUMNS, "label")
        .count()
    )
    stages = [
        FeatureHasher(
            inputCols=FEATURE_COLUMNS,
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
        ),
        LogisticRegression(
            weightCol="count", regParam=0.001, standardization=False, tol=1e-5
        ),
    ]
    model = train_and_save_model(stages, train_df, out_dir, "lead_conversion")
    scored = with_probability(
        leads.filter(~in_train_period).select("lead_id", *FEATURE_COLUMNS).distinct(),
        model,
        "estimate",
    )
    clipped = least(
        greatest("estimate", lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY)
    )
    return scored.select(
        "lead_id", "source_channel", clipped.alias("conversion_probability")
    )
