"""Train a regression model to predict sale prices from vehicle attributes rather than list price."""

from datetime import date

from pyspark.ml.feature import (
    HashingTF,
    SQLTransformer,
    VarianceThresholdSelector,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    dayofyear,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    when,
    year,
)

from forecourt.functions.temporal import date_literal
from forecourt.functions.text import normalize_text
from forecourt.learning.registry import train_and_save_model
from forecourt.models.sales import completed_sales, has_price
from forecourt.operators.skew import join_many_to_one
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.scratch import materialize

CATEGORICAL_FEATURES = ("make", "model", "trim", "condition", "title_status")
NUMERIC_FEATURES = ("age", "log_age", "wear", "log_wear")

# Categorical values are hashed into this many buckets, so the model needs no vocabulary and drops no values.
NUM_HASH_FEATURES = 2**17


def build_price_features(
    sales: DataFrame, vehicles: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Return sales of known vehicles with categorical features (`traits`) and `NUMERIC_FEATURES` at the sale date."""
    vehicle_attributes = vehicles.select(
        "vehicle_id", "model_year", "mileage", *CATEGORICAL_FEATURES
    )
    raw_age = year("sale_date") + dayofyear("sale_date") / 366 - col("model_year")
    age = greatest(raw_age, lit(0))
    scaled_mileage = greatest("mileage", lit(0)) / 10_000
    categorical_tokens = [
        *(
            concat_ws("=", lit(feature), normalize_text(feature))
            for feature in CATEGORICAL_FEATURES
        ),
        when(raw_age.isNull(), "age unknown").otherwise("age known"),
        when(isnull("mileage"), "mileage unknown").otherwise("mileage known"),
    ]
    numeric_columns = dict(
        zip(
            NUMERIC_FEATURES,
            (age, log1p(age), scaled_mileage, log1p(scaled_mileage)),
            strict=True,
        )
    )
    return (
        join_many_to_one(
            sales, vehicle_attributes, "vehicle_id", sample_from=sample_from
        )
        .withColumns({"traits": array(categorical_tokens), **numeric_columns})
        .select("transaction_id", "sale_price", "traits", *NUMERIC_FEATURES)
    )


def learn_sale_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: date = date(2025, 1, 1),
) -> DataFrame:
    """Train on completed sales before `train_before`, and score all sales since plus any without a valid price.

    The model is linear in log price, because trim, age and mileage each have a multiplicative effect on price.
    Predictions are clipped to the price range of the training data.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    sales = warehouse["raw_sales_transactions"]
    vehicles = warehouse["stg_vehicles"]
    in_train_period = col("sale_date") < date_literal(train_before)
    train_sales = completed_sales(warehouse.lean("fct_sales_transactions")).filter(
        in_train_period
    )
    train_df = materialize(
        build_price_features(train_sales, vehicles, sample_from=sales).withColumn(
            "label", log("sale_price")
        )
    )
    scoring_df = build_price_features(
        sales.filter(~in_train_period | ~has_price() | isnull("sale_price")), vehicles
    )

    min_price, max_price = train_df.agg(
        F.min("sale_price"), F.max("sale_price")
    ).first()
    if min_price is None:
        return scoring_df.selectExpr(
            "transaction_id", "sale_price", "double(NULL) AS predicted_price"
        )
    price_expr = f"least(greatest(exp(prediction), {min_price}D), {max_price}D)"
    stages = [
        HashingTF(inputCol="traits", outputCol="slots", numFeatures=NUM_HASH_FEATURES),
        # Drop unused hash buckets, which would only slow down the solver.
        VarianceThresholdSelector(featuresCol="slots", outputCol="held"),
        VectorAssembler(inputCols=["held", *NUMERIC_FEATURES], outputCol="features"),
        LinearRegression(regParam=1e-4, solver="l-bfgs", maxIter=40, tol=1e-5),
        SQLTransformer(
            statement=f"SELECT transaction_id, sale_price, {price_expr} AS predicted_price FROM __THIS__"
        ),
    ]
    return train_and_save_model(stages, train_df, out_dir, "sale_prices").transform(
        scoring_df
    )
