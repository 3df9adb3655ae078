"""Corpus table loading, and the mixing and sharding settings for the training set."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    transform,
    xxhash64,
)

from forecourt.llm.expressions import null_to_empty, word_count
from forecourt.llm.mixing import Mixture, TemperatureTarget, fit_mixture

NUM_SHARDS = 8
NUM_TOPICS = 8

# Upweight underrepresented sources, languages and topics, but not to parity with the large ones.
MIXTURE_TARGETS = {
    "topic": TemperatureTarget(0.8, max_lift=1.1),
    "lang": TemperatureTarget(0.7, max_lift=1.25),
    "source": TemperatureTarget(0.5, max_lift=1.25),
}
TOKEN_SHARE = 0.8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_topic(text: Column | str) -> Column:
    """Derive a proxy topic by bucketing the MinHash of the text's long words, since documents have no topic label.

    Two texts share a MinHash with probability equal to the Jaccard similarity of their long words. Returns null for a
    text with no long words.
    """
    long_words = regexp_extract_all(null_to_empty(text), lit(r"\p{L}{8,}+"), 0)
    return pmod(
        array_min(transform(long_words, lambda word: xxhash64(lower(word)))),
        lit(NUM_TOPICS),
    )


def with_mixing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {"topic": vocabulary_topic("text"), "n_tokens": word_count("text")}
    )


def fit_training_mixture(annotated_docs: DataFrame) -> Mixture:
    return fit_mixture(annotated_docs, MIXTURE_TARGETS, TOKEN_SHARE)
