"""Upserts and change detection between two versions of a table. Key comparisons are null-safe."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from forecourt.functions.columns import Names, as_name_list
from forecourt.operators.dedup import keep_first


def upsert(current: DataFrame, changes: DataFrame, keys: Names) -> DataFrame:
    """Merge `changes` into `current`, replacing rows with matching keys and inserting others. Reads each side once."""
    unioned = changes.withColumn("_age", lit(0)).unionByName(
        current.withColumn("_age", lit(1))
    )
    return keep_first(unioned, keys, "_age").drop("_age")


def compare_versions(before: DataFrame, after: DataFrame, keys: Names) -> DataFrame:
    """Return one row per key in either version, with its values from `after` (null if deleted) and a `change_type`.

    The change type is 'inserted', 'deleted', 'updated' or 'unchanged'.
    """
    keys = as_name_list(keys)
    values = struct(after.drop(*keys).columns)
    old = before.select(
        *[col(key).alias(f"_old_{key}") for key in keys], values.alias("_old")
    )
    new = after.select(*keys, values.alias("_new"))
    change_type = (
        when(isnull("_old"), "inserted")
        .when(isnull("_new"), "deleted")
        .when(col("_old") == col("_new"), "unchanged")
        .otherwise("updated")
    )
    return new.join(
        old, [col(key).eqNullSafe(col(f"_old_{key}")) for key in keys], "full"
    ).select(
        *[coalesce(key, f"_old_{key}").alias(key) for key in keys],
        "_new.*",
        change_type.alias("change_type"),
    )
