"""Tests for the input to the shared aggregation used by checks on large models."""

from forecourt.quality import counting
from forecourt.quality.checks import WARN, Relationship, Unique, build_model_checks


def test_large_models_are_preaggregated_before_union(spark, cluster):
    ids = spark.range(6400)
    tables = {
        "parents": ids,
        "children": ids.join(spark.range(6400), "id").union(spark.range(3)),
    }
    checks = build_model_checks("children", Unique("id"), Relationship("id", "parents"))
    assert counting._entries(tables, checks).count() == 3 * 6400 / 64
    assert counting.count_failures(tables, checks) == {
        "children.id.unique": 3,
        "children.id.relationships": 0,
    }


def test_shared_aggregation_excludes_checks_with_one_entry_per_row(
    spark, cluster, monkeypatch
):
    parents = spark.range(6400).selectExpr("id", "string(id % 6398) AS code")
    tables = {"parents": parents, "children": spark.range(5, 6405)}
    checks = build_model_checks("parents", Unique("id"), Unique("code"))
    checks += build_model_checks(
        "children", Relationship("id", "parents", severity=WARN)
    )
    original_entries = counting._entries
    captured_dfs = []

    def entries_spy(*args):
        captured_dfs.append(original_entries(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(counting, "_entries", entries_spy)
    failures = counting.count_failures(tables, checks)
    assert [failures[check.name] for check in checks] == [0, 2, 5]
    assert sum(df.count() for df in captured_dfs) == 6400 / 64
