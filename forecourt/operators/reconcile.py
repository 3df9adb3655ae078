"""Reconciliation of recorded values against their supporting data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from forecourt.functions.money import to_cents, from_cents
from forecourt.operators.rollup import sum_by
from forecourt.rules import TOTAL_TOLERANCE


def flag_rules(df: DataFrame, rules: Mapping[str, Column | str]) -> DataFrame:
    """Add one flag column per rule, given as a Column or SQL expression. The flag is null if the result is unknown."""
    return df.withColumns(
        {
            name: expr(rule) if isinstance(rule, str) else rule
            for name, rule in rules.items()
        }
    )


def repair_interval(df: DataFrame, start: str, end: str, flag: str) -> DataFrame:
    """Flag rows where `end` precedes `start`, and set their `end` to null. The flag is null if either value is null."""
    is_reversed = col(end) < col(start)
    return df.withColumns(
        {end: when(is_reversed, None).otherwise(col(end)), flag: is_reversed}
    )


def reconcile_status(
    df: DataFrame,
    status: str,
    evidence: str,
    value: str,
    fallback: str,
    out: str,
    flag: str,
) -> DataFrame:
    """Reconcile a status column against a boolean `evidence` column.

    `out` is `value` where `evidence` is true, `fallback` where the status is `value` without evidence, and otherwise
    the original status. `flag` indicates whether the status matched the evidence, and is null for a null status.
    """
    has_status = col(status) == value
    has_evidence = col(evidence)
    corrected = (
        when(has_evidence, value).when(has_status, fallback).otherwise(col(status))
    )
    return df.withColumns({out: corrected, flag: has_status == has_evidence})


def reconcile_totals(
    header: DataFrame,
    detail: DataFrame,
    key: str,
    total: str,
    amount: str,
    tolerance: float = TOTAL_TOLERANCE,
) -> DataFrame:
    """Return each header's total, its detail sum (0 if none), the variance, and whether it is within `tolerance`."""
    detail_totals = sum_by(detail, key, amount, out="calculated_total")
    variance = to_cents("recorded_total") - to_cents("calculated_total")
    return (
        header.select(key, col(total).alias("recorded_total"))
        .join(detail_totals, key, "left")
        .fillna({"calculated_total": 0.0})
        .withColumns(
            {
                "total_variance": from_cents(variance),
                "totals_reconcile": F.abs(variance) <= to_cents(tolerance),
            }
        )
    )


def find_total_mismatches(
    header: DataFrame,
    detail: DataFrame,
    key: str,
    total: str,
    amount: str,
    tolerance: float = TOTAL_TOLERANCE,
    out: str = "calculated_total",
) -> DataFrame:
    """Find headers whose total differs from the detail sum `out` by more than `tolerance`. Skip any without details."""
    detail_totals = sum_by(detail, key, amount, out=out)
    variance = to_cents(total) - to_cents(out)
    joined = header.select(key, total).join(detail_totals, key)
    return joined.filter(F.abs(variance) > to_cents(tolerance)).withColumn(
        "variance", from_cents(variance)
    )
