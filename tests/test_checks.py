"""Test that every check type can fail and that the report's failure counts match each check's violations."""

from collections import Counter
from dataclasses import dataclass
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from forecourt.quality import business_rules
from forecourt.quality.checks import (
    ERROR,
    WARN,
    AcceptedValues,
    Check,
    ColumnCheck,
    NoFutureDate,
    NotNull,
    PhoneFormat,
    Positive,
    Relationship,
    Unique,
    build_model_checks,
)
from forecourt.quality.report import build_quality_report
from forecourt.quality.suite import ALL_CHECKS
from tests.support import create_df, rows


@dataclass(frozen=True)
class EvenCheck(ColumnCheck):
    kind = "even"

    def condition(self):
        return col(self.column) % 2 != 0


@pytest.fixture
def tables(spark):
    # The phone numbers are synthetic.
    records = [
        (1, "a", 1.0, "2125550142", datetime(2026, 1, 1), 10),
        (1, "x", 0.0, "2125550142\n", datetime(2026, 1, 1, 0, 0, 1), 99),
        (1, "x", -1.0, "", datetime(2020, 1, 1), 99),
        (2, "", 2.0, "212555014", datetime(2020, 1, 1), 10),
        (None, None, None, None, None, None),
        (None, None, None, None, None, None),
    ]
    schema = "id bigint, kind string, price double, phone string, at timestamp_ntz, owner int"
    owners = create_df(
        spark,
        "owner_id bigint, code string",
        [(10, "a"), (10, "a"), (11, "b"), (None, None)],
    )
    return {"things": create_df(spark, schema, records), "owners": owners}


def test_report_failure_counts_match_check_violations(tables):
    expected = {
        Unique("id"): 1,
        Unique("kind"): 1,
        Unique("price"): 0,
        NotNull("id"): 2,
        NotNull("kind", where="id IS NOT NULL"): 0,
        AcceptedValues("kind", ("a", "b")): 2,
        AcceptedValues("id", (2,), where="price > 0"): 1,
        Relationship("owner", "owners", "owner_id"): 2,
        Relationship("kind", "owners", "code"): 3,
        Positive("price"): 2,
        PhoneFormat("phone"): 3,
        NoFutureDate("at", date(2026, 1, 1)): 1,
        EvenCheck("id"): 3,
    }
    checks = build_model_checks("things", *expected)
    assert [
        row["failures"] for row in build_quality_report(tables, checks).rows
    ] == list(expected.values())
    assert [check.violations(tables).count() for check in checks] == list(
        expected.values()
    )


def test_bitmap_encoded_ids_are_counted_exactly(spark):
    boundary_ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    ids_by_table = {
        "once": boundary_ids,
        "twice": boundary_ids + boundary_ids[1:],
        "often": boundary_ids + [0] * 3 + [63],
        "stray": [*boundary_ids, -2, -2],
    }
    tables = {
        name: create_df(spark, "id bigint", [(i,) for i in ids])
        for name, ids in ids_by_table.items()
    }
    checks = [
        check
        for name in tables
        for check in build_model_checks(name, Unique("id"), Relationship("id", "once"))
    ]
    assert [row["failures"] for row in build_quality_report(tables, checks).rows] == [
        0,
        0,
        7,
        0,
        2,
        0,
        1,
        2,
    ]


def test_only_errors_fail_a_run(tables):
    non_failing_checks = build_model_checks(
        "things", Unique("price"), Positive("price", severity=WARN)
    )
    report = build_quality_report(tables, non_failing_checks)
    assert (report.totals, report.failed) == ({"pass": 1, "warn": 1, "error": 0}, False)
    error_check = Check(
        "nothing_is_free", ERROR, ("things",), lambda things: things.filter("price = 0")
    )
    report = build_quality_report(tables, [*non_failing_checks, error_check])
    assert (report.totals, report.failed) == ({"pass": 1, "warn": 1, "error": 1}, True)


def test_rejects_duplicate_check_names(tables):
    with pytest.raises(ValueError, match="unique"):
        build_quality_report(
            tables,
            build_model_checks(
                "things", NotNull("id"), NotNull("id", where="price > 0")
            ),
        )


def test_suite_has_expected_severity_counts():
    assert Counter(check.severity for check in ALL_CHECKS) == {ERROR: 67, WARN: 21}


def test_fact_reconciliation_detects_mismatched_total(spark):
    orders = create_df(
        spark, "service_order_id bigint, total_amount double", [(1, 10.0), (2, 30.0)]
    )
    line_items = create_df(
        spark,
        "service_order_id bigint, line_total double, is_valid_line boolean",
        [(1, 10.0, True), (1, 20.0, False), (2, 10.0, True), (2, 20.0, None)],
    )
    assert rows(business_rules.unreconciled_facts(orders, line_items)) == [
        (2, 30.0, 10.0, 20.0)
    ]
