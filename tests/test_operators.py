"""Tests for DataFrame operators against hand-computed results or a plain Python reference implementation."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, desc

from forecourt.operators import dedup, integrity, lookup, reconcile
from forecourt.operators.changes import compare_versions, upsert
from forecourt.operators.pruning import prune_by_range, filter_by_keys
from forecourt.operators.rollup import Rollup, monthly_rollup, sum_by
from forecourt.operators.sequence import with_preceding_max, join_latest_event
from forecourt.operators.shape import preview
from tests.support import create_df, rows


@pytest.fixture
def records(spark):
    values = [
        (3, "a", "x"),
        (1, "a", None),
        (2, "b", "y"),
        (5, None, "z"),
        (4, None, "w"),
        (6, "", "v"),
    ]
    return create_df(spark, "id bigint, key string, note string", values)


@pytest.fixture
def children(spark):
    return create_df(
        spark,
        "id bigint, parent_id bigint",
        [(1, 10), (2, 10), (3, 20), (4, 99), (5, None)],
    )


@pytest.fixture
def parents(spark):
    return create_df(spark, "parent_id bigint, owner_id bigint", [(10, 7), (20, 8)])


def test_keep_first_preserves_entire_row_including_nulls(records):
    assert rows(dedup.keep_first(records, "key", "id")) == [
        (1, "a", None),
        (2, "b", "y"),
        (4, None, "w"),
        (6, "", "v"),
    ]


def test_null_keys_are_grouped_separately_from_empty_strings(records):
    canonical_df = dedup.assign_canonical_id(
        records, "key", "id", out="first", flag="twin"
    ).select("id", "first", "twin")
    assert rows(canonical_df) == [
        (1, 1, True),
        (2, 2, False),
        (3, 1, True),
        (4, 4, True),
        (5, 4, True),
        (6, 6, False),
    ]
    assert rows(
        dedup.flag_duplicates(records, "key", "twin").filter("twin").select("id")
    ) == [(1,), (3,), (4,), (5,)]
    assert rows(dedup.find_duplicate_keys(records, "key")) == [("a", 2), (None, 2)]


def test_composite_keys_distinguish_nulls_empty_strings_and_column_boundaries(spark):
    keys = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    df = create_df(
        spark,
        "first string, id bigint, second string",
        [(a, i, b) for i, (a, b) in enumerate(keys * 2)],
    )
    key_cols = ["first", "second"]
    assert rows(dedup.deduplicate_by_min_id(df, key_cols, "id")) == rows(
        dedup.keep_first(df, key_cols, "id")
    )
    canonical_df = dedup.assign_canonical_id(df, key_cols, "id", out="lowest").drop(
        *key_cols
    )
    assert rows(canonical_df) == [(i, i % len(keys)) for i in range(2 * len(keys))]


def test_orphans_are_dropped_listed_or_nulled(children, parents):
    assert rows(integrity.drop_orphans(children, parents, "parent_id")) == [
        (1, 10),
        (2, 10),
        (3, 20),
    ]
    assert rows(integrity.find_orphans(children, parents, "parent_id")) == [
        (4, 99),
        (5, None),
    ]
    assert rows(integrity.null_orphans(children, parents, "parent_id"))[2:] == [
        (3, 20),
        (4, None),
        (5, None),
    ]


def test_cascade_drop_removes_children_of_orphans(spark, children, parents):
    owners_df = create_df(spark, "owner_id bigint", [(7,)])
    assert rows(
        integrity.cascade_drop(children, parents, owners_df, ("parent_id", "owner_id"))
    ) == [(1, 10), (2, 10)]


def test_flag_exists_does_not_duplicate_rows(children, parents):
    flagged_df = integrity.flag_exists(
        parents, children, "parent_id", "has_early_child", where=col("id") < 3
    )
    assert rows(flagged_df) == [(10, 7, True), (20, 8, False)]


def test_lookup_fills_unmatched_rows_with_defaults(children, parents):
    result_df = lookup.left_lookup(children, parents, "parent_id", {"owner_id": 0})
    assert [owner_id for *_, owner_id in rows(result_df)] == [7, 7, 8, 0, 0]


def test_polymorphic_lookup_selects_table_by_type(spark):
    references_df = create_df(
        spark,
        "kind string, id bigint",
        [("a", 1), ("b", 1), ("b", 2), ("c", 1), (None, 1)],
    )
    targets = {
        kind: create_df(spark, "id bigint, total int", [(1, total)])
        for kind, total in {"a": 10, "b": 20}.items()
    }
    result_df = lookup.polymorphic_lookup(references_df, "kind", "id", targets)
    assert [total for *_, total in rows(result_df)] == [10, 20, None, None, None]


def test_reconciliation_tolerance_is_inclusive(spark):
    headers = create_df(
        spark, "id bigint, total double", [(1, 0.31), (2, 0.32), (3, 5.0), (4, None)]
    )
    details = create_df(
        spark,
        "id bigint, amount double",
        [(1, 0.1), (1, 0.2), (2, 0.3), (3, None), (4, 1.0), (9, 1.0)],
    )
    assert rows(
        reconcile.reconcile_totals(headers, details, "id", "total", "amount")
    ) == [
        (1, 0.31, 0.3, 0.01, True),
        (2, 0.32, 0.3, 0.02, False),
        (3, 5.0, 0.0, 5.0, False),
        (4, None, 1.0, None, None),
    ]
    assert rows(
        reconcile.find_total_mismatches(headers, details, "id", "total", "amount")
    ) == [(2, 0.32, 0.3, 0.02)]


def test_sums_do_not_accumulate_floating_point_error(spark):
    amounts_df = spark.range(100_000, numPartitions=7).selectExpr(
        "1 AS key", "0.1D AS amount"
    )
    assert rows(sum_by(amounts_df, "key", "amount")) == [(1, 10_000.0)]


def test_average_rounds_half_away_from_zero_and_ignores_nulls(spark):
    day, month = date(2024, 3, 31), date(2024, 3, 1)
    amounts_by_shop = {
        "up": [1.0, 1.01, None],
        "down": [-1.0, -1.01],
        "third": [0.01, 0.0, 0.0],
        "none": [None],
    }
    values = [
        (day, shop, amount)
        for shop, amounts in amounts_by_shop.items()
        for amount in amounts
    ]
    payments_df = create_df(spark, "day date, shop string, paid double", values)
    assert rows(monthly_rollup(payments_df, Rollup("day", ("shop",), "paid"))) == [
        (month, "down", 2, -2.01, -1.01),
        (month, "none", 1, None, None),
        (month, "third", 3, 0.01, 0.0),
        (month, "up", 3, 2.01, 1.01),
    ]


def test_preview_breaks_ties_deterministically(records):
    assert [
        row.id for row in preview(records.repartition(3), 2, desc("key")).collect()
    ] == [2, 1]


def test_compare_versions_and_upsert_are_null_safe(spark):
    before = create_df(
        spark, "key int, value string", [(None, None), (1, "a"), (2, None), (3, "c")]
    )
    after = create_df(
        spark, "key int, value string", [(None, None), (1, "a"), (2, "b"), (4, None)]
    )
    assert rows(compare_versions(before, after, "key")) == [
        (1, "a", "unchanged"),
        (2, "b", "updated"),
        (3, None, "deleted"),
        (4, None, "inserted"),
        (None, None, "unchanged"),
    ]
    assert rows(upsert(after, before, "key")) == [
        (1, "a"),
        (2, None),
        (3, "c"),
        (4, None),
        (None, None),
    ]


def test_pruning_skips_history_between_late_and_recent_records(spark, cluster):
    history_df = spark.range(1001).selectExpr("nullif(id, 1000) AS id")
    batch_df = create_df(spark, "id bigint", [(3,), (990,), (992,), (None,)])
    assert [
        i for (i,) in rows(prune_by_range(history_df, batch_df, "id", before=1))
    ] == [2, 3, 989, 990, 991, 992, None]
    assert [
        i for (i,) in rows(prune_by_range(history_df, batch_df.filter("id = 3"), "id"))
    ] == [3, None]
    assert [i for (i,) in rows(filter_by_keys(history_df, batch_df, "id"))] == [
        3,
        990,
        992,
        None,
    ]


def test_preceding_max_carries_across_hour_boundaries(spark):
    rng = random.Random(1)
    start = datetime(1969, 12, 31, 20)
    points = [
        (
            key,
            start + timedelta(minutes=minute),
            rng.choice([None, rng.randrange(minute + 50)]),
        )
        for key in (1, 2)
        for minute in rng.sample(range(900), 80)
    ]
    result_df = with_preceding_max(
        create_df(spark, "key int, at timestamp_ntz, value int", points),
        "key",
        "at",
        "value",
        "peak",
    )
    actual = rows(result_df)
    assert len(actual) == len(points)
    for key, ts, _, preceding_max in actual:
        assert preceding_max == max(
            (v for k, t, v in points if k == key and t < ts and v is not None),
            default=None,
        )


def test_join_latest_event_lookback_bounds_are_inclusive(spark):
    events_df = create_df(
        spark,
        "key int, at timestamp_ntz, event_id int",
        [
            (1, datetime(2024, 1, 10, 23), 1),
            (1, datetime(2024, 1, 10, 23), 2),
            (1, datetime(2024, 1, 10, 8), 3),
        ]
        + [(1, None, 4), (None, datetime(2024, 1, 10), 5)],
    )
    days = [(1, date(2024, 1, day)) for day in (9, 10, 15, 16)] + [
        (1, None),
        (None, date(2024, 1, 10)),
    ]
    result_df = join_latest_event(
        create_df(spark, "key int, day date", days),
        events_df,
        "key",
        "day",
        ["at", "event_id"],
        max_days=5,
    )
    assert [event_id for *_, event_id in rows(result_df)] == [
        None,
        2,
        2,
        None,
        None,
        None,
    ]
