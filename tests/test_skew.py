"""Tests that salted joins distribute hot keys across tasks without changing results."""

import pytest
from pyspark.sql.functions import spark_partition_id

from forecourt.operators.skew import join_many_to_one
from tests.support import get_physical_plan, rows, settings

STATIC_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def facts(spark, num_rows):
    """Create a skewed fact table where a third of the join keys are 7 and a third are null."""
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE int(id % 500) END AS key"
    )
    return spark.range(num_rows, numPartitions=32).selectExpr("id", key_expr)


def names(spark):
    """Create a lookup table with a wider key type than the fact table, one null key, and some fact keys missing."""
    return spark.range(400).selectExpr(
        "nullif(id, 0) AS key", "concat('n', id) AS name"
    )


@pytest.mark.parametrize("nulls_equal", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, cluster, how, nulls_equal):
    fact_df, dim_df = facts(spark, 900), names(spark)
    salted_df = join_many_to_one(fact_df, dim_df, "key", how, nulls_equal=nulls_equal)
    expected_df = fact_df.join(
        dim_df,
        (
            fact_df.key.eqNullSafe(dim_df.key)
            if nulls_equal
            else fact_df.key == dim_df.key
        ),
        how,
    ).drop(dim_df.key)
    assert "_salt" in get_physical_plan(salted_df)
    assert salted_df.columns == expected_df.columns
    assert rows(salted_df) == rows(expected_df)


def test_hot_keys_are_split_across_partitions(spark):
    def get_max_partition_fraction(joined_df):
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        return max(partition_sizes) / sum(partition_sizes)

    # Without the id, the rows of a hot key are identical, so no column could serve as a salt.
    duplicates_df = facts(spark, 120_000).drop("id")
    with settings(spark, STATIC_SHUFFLE_CONF):
        assert (
            get_max_partition_fraction(duplicates_df.join(names(spark), "key", "left"))
            > 1 / 3
        )
        assert (
            get_max_partition_fraction(
                join_many_to_one(duplicates_df, names(spark), "key", "left")
            )
            < 1 / 4
        )
        assert (
            get_max_partition_fraction(
                join_many_to_one(
                    facts(spark, 120_000).coalesce(1), names(spark), "key", "left"
                )
            )
            < 1 / 4
        )


def test_small_table_is_broadcast_without_salting(spark):
    plan = get_physical_plan(join_many_to_one(facts(spark, 10**9), names(spark), "key"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_uniformly_distributed_keys_are_not_salted(spark):
    with settings(spark, STATIC_SHUFFLE_CONF):
        assert "_salt" not in get_physical_plan(
            join_many_to_one(spark.range(100_000).toDF("key"), names(spark), "key")
        )


def test_full_outer_join_is_rejected(spark):
    with pytest.raises(ValueError, match="full"):
        join_many_to_one(facts(spark, 3), names(spark), "key", "full")
