"""Pipeline stages that turn raw documents into training shards. Each stage consumes the previous stage's output.

Stages filter rows and preserve all input columns, regardless of their names; only the last stage adds columns.
Documents are kept or dropped whole, and every stage accepts an empty table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from forecourt.llm.corpus import (
    NUM_SHARDS,
    read_table,
    fit_training_mixture,
    with_mixing_columns,
)
from forecourt.llm.decontamination import find_contamination
from forecourt.llm.mixing import sample_mixture
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.repetition import judge_repetition
from forecourt.llm.sharding import assign_shards
from forecourt.sources.scratch import new_scratch_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages on the documents in `data_dir`, materializing each result in shared scratch storage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        path = f"{new_scratch_folder(spark)}/{name}"
        with scratch_scope(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short or repetitive texts, including null and empty ones. Duplicate rows are kept or dropped together."""
    return _filter_by_operator(docs, ["text"], judge_repetition, "kept")


def keep_one_per_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Rows with a null id and documents with no words never match and are always kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that share an n-gram with the benchmark. Null texts are kept; duplicate rows get the same result."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return _filter_by_operator(
        docs,
        ["doc_id", "text"],
        lambda df: find_contamination(df, benchmark),
        "NOT contaminated",
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample to the target mixture. A null source or language is its own group; duplicate rows are sampled together."""
    columns = ["doc_id", "text", "source", "lang"]
    mixture = fit_training_mixture(with_mixing_columns(docs.select(columns)))

    def sample(df: DataFrame) -> DataFrame:
        return sample_mixture(
            with_mixing_columns(df), mixture, draw_cols=["doc_id", "text"]
        )

    return _filter_by_operator(docs, columns, sample, "selected")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add or overwrite the `shard` and `slot` columns for every row, including null and duplicate rows."""
    return assign_shards(docs, NUM_SHARDS)


def _filter_by_operator(
    docs: DataFrame,
    input_cols: list[str],
    operator: Callable[[DataFrame], DataFrame],
    condition: str,
) -> DataFrame:
    """Filter on an operator's output. Each row is packed in a struct to avoid name collisions with that output."""
    return (
        operator(docs.select(*input_cols, struct("*").alias("document")))
        .filter(condition)
        .select("document.*")
    )
