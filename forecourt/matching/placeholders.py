"""Detect placeholders: values shared by so many records that they mean "unknown" and cannot serve as identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from forecourt.operators.sizes import materialize_if_needed
from forecourt.operators.skew import join_many_to_one
from forecourt.rules import MAX_GENUINE_HOLDERS


def drop_placeholders(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose value in `column` is a placeholder."""
    placeholders = (
        df.groupBy(column)
        .count()
        .filter(col("count") > MAX_GENUINE_HOLDERS)
        .drop("count")
    )
    return join_many_to_one(
        df, materialize_if_needed(placeholders), column, "left_anti"
    )


def effective_holder_counts(df: DataFrame, column: str, holder_col: str) -> DataFrame:
    """Return the effective number of `holders` (the inverse Simpson index) for each value of `column`.

    A value with a single holder scores 1 regardless of its row count, and only slightly more if a few of its rows
    misspell the holder.
    """
    row_counts = (
        df.dropna(subset=column)
        .groupBy(column, holder_col)
        .agg(count("*").cast("double").alias("rows"))
    )
    return row_counts.groupBy(column).agg(
        (F.sum("rows") ** 2 / F.sum(col("rows") ** 2)).alias("holders")
    )
