"""Lookup joins that add columns from a table with one row per join key."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from forecourt.functions.columns import Names
from forecourt.operators.shape import union_labelled
from forecourt.operators.skew import join_many_to_one


def left_lookup(
    df: DataFrame,
    other: DataFrame,
    keys: Names,
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Left join `other` and fill nulls from `defaults`."""
    joined = join_many_to_one(df, other, keys, "left")
    return joined.withColumns(
        {
            column: coalesce(column, lit(value))
            for column, value in (defaults or {}).items()
        }
    )


def polymorphic_lookup(
    df: DataFrame,
    type_column: str,
    id_column: str,
    targets: Mapping[str, DataFrame],
    how: str = "left",
) -> DataFrame:
    """Look up each id in the target table selected by `type_column`. Unknown types and ids have no match.

    All targets must have the same columns, including `id_column`. They are unioned, so `df` is joined only once.
    """
    return join_many_to_one(
        df, union_labelled(targets, type_column), [type_column, id_column], how
    )


def join_compare(
    df: DataFrame,
    other: DataFrame,
    keys: Names,
    predicate: Column,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Inner join the two tables and return the rows that satisfy `predicate`."""
    return join_many_to_one(df, other, keys, sample_from=sample_from).filter(predicate)
