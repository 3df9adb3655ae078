"""Tests for diffing two versions of a large table."""

from forecourt.plans.comparison import summarize_column_changes
from forecourt.sources.scratch import materialize
from tests.support import as_on_a_cluster, create_df, get_physical_plan, rows, settings


def test_filters_unchanged_rows_before_joining_full_rows(spark):
    before = materialize(
        spark.range(20_000).selectExpr("id", "string(id) AS note", "1.0D AS price")
    )
    after = materialize(
        spark.range(2, 20_003).selectExpr(
            "id", "string(nullif(id, 7)) AS note", "1.0D AS price"
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        changes = summarize_column_changes(before, after, ["id"])
        assert get_physical_plan(changes).count("BroadcastHashJoin LeftSemi") == 2
        assert rows(changes) == [
            ("id", 3, 2, 1, 0, None),
            ("note", 3, 2, 1, 1, None),
            ("price", 3, 2, 1, 0, 1.0),
        ]


def test_large_table_path_matches_small_table_path(spark):
    schema = "id bigint, a string, b string, price double"
    common_rows = [(1, "x", "y", 1.0), (2, "x", "y", 2.0), (2, "x", "y", 2.0)]
    old_rows = [
        (None, "x", "y", 0.1),
        (3, "x", None, None),
        (4, "", "y", 1.0),
        (5, "ab", "c", 1.0),
    ]
    old_rows += [(6, "x", "", 5.0)] * 2
    new_rows = [
        (None, "X", "y", 0.3),
        (3, None, "x", 4.0),
        (4, None, "y", 1.0),
        (5, "a", "bc", 1.0),
        (7, "x", "y", 0.07),
    ]
    before = create_df(spark, schema, common_rows + old_rows)
    after = create_df(spark, schema, common_rows + new_rows + common_rows[:1])
    expected = rows(summarize_column_changes(before, after, ["id"]))
    assert expected[0] == ("a", 1, 2, 4, 4, None)
    with as_on_a_cluster(spark):
        assert rows(summarize_column_changes(before, after, ["id"])) == expected
