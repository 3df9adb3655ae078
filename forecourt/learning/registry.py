"""Model registry under `<out_dir>/models/<name>`. Like tables, models are versioned and never overwritten."""

from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.sources.files import Folder
from forecourt.sources.scratch import new_output_folder


def save_model(
    spark: SparkSession, model: PipelineModel, out_dir: str, name: str
) -> None:
    """Save a model as the latest version. If the save is interrupted, the previous version stays current."""
    folder = Folder(spark, f"{out_dir}/models/{name}")
    version_path = f"data/{uuid4().hex}"
    model.save(f"{folder.path}/{version_path}")
    folder.create_text(
        f"receipts/{folder.count('receipts/*.txt') + 1:010d}.txt", version_path
    )


def load_model(spark: SparkSession, out_dir: str, name: str) -> PipelineModel:
    folder = Folder(spark, f"{out_dir}/models/{name}")
    latest = folder.last_name("receipts/*.txt")
    if latest is None:
        raise FileNotFoundError(f"no model in {folder.path}")
    return PipelineModel.load(f"{folder.path}/{folder.read_text(f'receipts/{latest}')}")


def train_and_save_model(
    stages: list, train_df: DataFrame, out_dir: str | None, name: str
) -> PipelineModel | None:
    """Fit and save a pipeline, then return the model reloaded from storage. Return None if `train_df` is empty."""
    spark = train_df.sparkSession
    if train_df.isEmpty():
        return None
    out_dir = out_dir or new_output_folder(spark)
    save_model(spark, Pipeline(stages=stages).fit(train_df), out_dir, name)
    return load_model(spark, out_dir, name)


def with_probability(
    df: DataFrame, classifier: PipelineModel | None, out: str
) -> DataFrame:
    """Add the positive class probability as column `out`, defaulting to 0.5 if there is no classifier."""
    if classifier is None:
        return df.withColumn(out, lit(0.5))
    return classifier.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias(out)
    )
