"""Helpers for unioning and previewing DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from forecourt.functions.columns import ColumnOrName


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union named DataFrames, prepending a `label` column with the name of each row's source."""
    return union_all(df.select(lit(name).alias(label), "*") for name, df in dfs.items())


def preview(df: DataFrame, num_rows: int, *order_by: ColumnOrName) -> DataFrame:
    """Return a deterministic top N, sorted by `order_by` and then every column. Each task keeps only its own top N."""
    return df.orderBy(*order_by, *df.columns).limit(num_rows)
