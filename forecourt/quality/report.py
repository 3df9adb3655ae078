"""Evaluate data quality checks and report the results of a run."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from forecourt.quality.checks import ERROR, PASS, WARN, Check, Tables
from forecourt.quality.counting import count_failures
from forecourt.sources.scratch import literal_frame

_RUN_REPORT_METADATA = {"grades_a_run": True}


@dataclass(frozen=True)
class Report:
    """The outcome of a run: one row per check or step, with its `status` and its name in `name_column`."""

    rows: list[dict[str, Any]]
    schema: str
    name_column: str = "check_name"

    @property
    def totals(self) -> dict[str, int]:
        return {
            PASS: 0,
            WARN: 0,
            ERROR: 0,
            **Counter(row["status"] for row in self.rows),
        }

    @property
    def failed(self) -> bool:
        """Whether the run has any errors. Warnings need manual review but do not fail the run."""
        return self.totals[ERROR] > 0

    def summary(self) -> str:
        counts = ", ".join(f"{count} {status}" for status, count in self.totals.items())
        errors = ", ".join(
            row[self.name_column] for row in self.rows if row["status"] == ERROR
        )
        return (
            f"run failed: {counts}; errors in {errors}"
            if self.failed
            else f"run passed: {counts}"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the rows as a DataFrame, tagged with the column metadata that `is_failed_report` checks for."""
        return literal_frame(spark, self.rows, self.schema).withMetadata(
            "status", _RUN_REPORT_METADATA
        )


def is_failed_report(result: DataFrame) -> bool:
    """Return whether a job's result is a run report with at least one error."""
    is_report = (
        "status" in result.columns
        and result.schema["status"].metadata == _RUN_REPORT_METADATA
    )
    return is_report and not result.filter(result["status"] == ERROR).isEmpty()


def build_quality_report(tables: Tables, checks: Sequence[Check]) -> Report:
    """Run all `checks` and report the failure count and status of each."""
    failure_counts = count_failures(tables, checks)
    rows = [
        {
            "check_name": check.name,
            "model_name": check.reads[0],
            "severity": check.severity,
            "failures": failure_counts[check.name],
            "status": check.status(failure_counts[check.name]),
        }
        for check in checks
    ]
    return Report(
        rows,
        "check_name string, model_name string, severity string, failures bigint, status string",
    )
