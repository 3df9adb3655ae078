"""Turn raw documents into training shards: quality filters, fuzzy dedup, decontamination, mixing and sharding."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import stages

STAGES = [
    ("quality_rules", stages.drop_repetitive),
    ("near_duplicates", stages.keep_one_per_class),
    ("decontamination", stages.drop_contaminated),
    ("mixing", stages.mix),
    ("sharding", stages.shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents in `sf_dir` selected for training, each with its shard and slot."""
    return stages.run_stages(spark, sf_dir, STAGES)
