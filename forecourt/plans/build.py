"""Main pipeline: load the CSV extracts, then build and check the models, skipping those downstream of a check error."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.models.catalog import MODELS, STAGES, upstream
from forecourt.parallel import run_in_parallel
from forecourt.plans.load import export_extracts, load_extracts
from forecourt.plans.names import register_catalog_objects
from forecourt.plans.warehouse import Warehouse
from forecourt.quality.checks import ERROR, Check, ColumnCheck, build_model_checks
from forecourt.quality.counting import count_failures
from forecourt.quality.report import Report
from forecourt.quality.suite import ALL_CHECKS
from forecourt.rules import AS_OF
from forecourt.sources.schemas import RAW_SCHEMAS
from forecourt.sources.scratch import new_output_folder
from forecourt.sources.store import TableStore

log = logging.getLogger(__name__)

SUCCESS, SKIPPED = "success", "skipped"


@dataclass(frozen=True)
class _RowCountCheck(ColumnCheck):
    """A check that fails on every row, so a model's row count comes from the same scan as its other checks."""

    kind = "rows"

    def condition(self) -> Column:
        return lit(True)


def build_with_checks(
    warehouse: Warehouse, checks: Sequence[Check] = ALL_CHECKS
) -> tuple[dict[str, int], dict[str, int]]:
    """Build and check the models stage by stage. Return row counts per built model and failure counts per check.

    A check runs as soon as all its inputs are built. If its status is `error`, every model that depends on all of
    those inputs is skipped and keeps its previous version.
    """
    warehouse.guard()
    warehouse.settle_entries()
    row_counts: dict[str, int] = {}
    failures: dict[str, int] = {}
    for stage in STAGES:
        errors = [
            check
            for check in checks
            if check.status(failures.get(check.name, 0)) == ERROR
        ]
        unblocked = [
            m.name
            for m in stage
            if not any(upstream(m.name).issuperset(error.reads) for error in errors)
        ]
        warehouse.publish_all(unblocked)
        ready_checks = [
            check
            for check in checks
            if check.name not in failures
            and {*row_counts, *unblocked}.issuperset(check.reads)
        ]
        row_count_checks = {
            model: build_model_checks(model, _RowCountCheck("*"))[0]
            for model in unblocked
        }
        counts = count_failures(warehouse, [*ready_checks, *row_count_checks.values()])
        row_counts |= {
            model: counts[check.name] for model, check in row_count_checks.items()
        }
        failures |= {check.name: counts[check.name] for check in ready_checks}
    return row_counts, failures


def build_and_report(
    warehouse: Warehouse,
    checks: Sequence[Check] = ALL_CHECKS,
    catalog: str | None = None,
) -> Report:
    """Run `build_with_checks` and return a report with one row per raw table, model and check.

    With a `catalog` prefix, also refresh the catalog objects for the raw tables and the models that were built.
    """
    row_counts, failures = build_with_checks(warehouse, checks)
    if catalog:
        register_catalog_objects(warehouse, catalog, [*RAW_SCHEMAS, *row_counts])
    counts = (
        run_in_parallel(
            warehouse.spark, lambda table: warehouse[table].count(), RAW_SCHEMAS
        )
        | row_counts
        | failures
    )

    def make_row(node_type: str, name: str, status: str) -> dict:
        outcome = (
            {"status": status, "row_count": counts[name]}
            if name in counts
            else {"status": SKIPPED}
        )
        return {"node_type": node_type, "node_name": name, **outcome}

    report = Report(
        [
            *(make_row("load", table, SUCCESS) for table in RAW_SCHEMAS),
            *(make_row("model", model, SUCCESS) for model in MODELS),
            *(
                make_row("check", check.name, check.status(failures.get(check.name, 0)))
                for check in checks
            ),
        ],
        "node_type string, node_name string, status string, row_count bigint",
        name_column="node_name",
    )
    log.log(logging.ERROR if report.failed else logging.INFO, report.summary())
    return report


def build_from_csv(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str,
    as_of: date = AS_OF,
    checks: Sequence[Check] = ALL_CHECKS,
    single_line: Collection[str] = (),
    catalog: str | None = None,
) -> Report:
    """Build raw tables and validated marts in `out_dir` from CSV extracts. `Report.failed` indicates a failed run."""
    load_extracts(csv_dir, TableStore(spark, out_dir), single_line)
    return build_and_report(Warehouse(spark, out_dir, out_dir, as_of), checks, catalog)


def build_with_gates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Export the raw tables in `data_dir` as CSV and run `build_from_csv`. Any `error` row means the run failed."""
    csv_dir = export_extracts(spark, data_dir)
    return build_from_csv(
        spark, csv_dir, out_dir or new_output_folder(spark), as_of
    ).to_frame(spark)
