"""Warehouse-wide jobs: run a full rebuild, resume an interrupted rebuild, or run the data quality checks."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.models.catalog import MARTS, MODELS, STAGES
from forecourt.parallel import run_in_parallel
from forecourt.plans.names import register_catalog_objects
from forecourt.plans.warehouse import Warehouse
from forecourt.quality.checks import Check
from forecourt.quality.report import Report, build_quality_report
from forecourt.quality.suite import ALL_CHECKS, MART_CHECKS, STAGING_CHECKS
from forecourt.rules import AS_OF
from forecourt.sources.scratch import literal_frame
from forecourt.sources.store import TableStore

log = logging.getLogger(__name__)

_SIZE_COLUMNS = "row_count bigint, null_cells bigint"


def build_models(
    warehouse: Warehouse, keep_complete: bool = False, catalog: str | None = None
) -> list[str]:
    """Publish all models stage by stage, and return the names of those that were built.

    With a `catalog` prefix, also refresh the catalog objects for all raw tables and models.
    """
    warehouse.settle_entries()
    built = []
    for stage in STAGES:
        pending = [
            model.name
            for model in stage
            if not (keep_complete and warehouse.is_complete(model.name))
        ]
        warehouse.publish_all(pending)
        built += pending
    for reused_mart in set(MARTS).difference(built):
        warehouse[reused_mart].createOrReplaceTempView(reused_mart)
    if catalog:
        register_catalog_objects(warehouse, catalog)
    return built


def check_warehouse(
    warehouse: Warehouse, checks: Sequence[Check] = ALL_CHECKS
) -> Report:
    """Run every check without stopping on failures, and return a report with the totals and overall status."""
    warehouse.settle_entries()
    report = build_quality_report(warehouse, checks)
    log.info(report.summary())
    return report


def require_marts(store: TableStore) -> None:
    """Raise if any mart is unpublished, so that checks only run on data that is visible to readers."""
    missing = [mart for mart in MARTS if not store.exists(mart)]
    if missing:
        raise FileNotFoundError(f"{store.root} has no published {', '.join(missing)}")


def _sizes(warehouse: Warehouse, models: Iterable[str]) -> dict[str, dict]:
    return run_in_parallel(
        warehouse.spark,
        lambda name: {"model_name": name, **warehouse.size(name)},
        models,
    )


def run_all_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    catalog: str | None = None,
) -> DataFrame:
    """Rebuild all 14 views and 11 marts without running checks, and report the size of each published model.

    With a `catalog` prefix, also refresh the catalog objects for all raw tables and models.
    """
    warehouse = Warehouse(spark, data_dir, out_dir, as_of)
    build_models(warehouse, catalog=catalog)
    sizes = _sizes(warehouse, MODELS)
    rows = [
        {
            "layer": model.layer,
            "materialization": "table" if model.is_stored else "view",
            **sizes[name],
        }
        for name, model in MODELS.items()
    ]
    return literal_frame(
        spark,
        rows,
        f"model_name string, layer string, materialization string, {_SIZE_COLUMNS}",
    )


def resume_run(
    spark: SparkSession, data_dir: str, out_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Resume an interrupted rebuild, and report whether each mart was `kept` or `built`.

    A mart is kept only if it was fully written from the same input and for the same `as_of` date.
    """
    warehouse = Warehouse(spark, data_dir, out_dir, as_of)
    built = build_models(warehouse, keep_complete=True)
    sizes = _sizes(warehouse, MARTS)
    rows = [
        {"action": "built" if mart in built else "kept", **sizes[mart]}
        for mart in MARTS
    ]
    return literal_frame(
        spark, rows, f"model_name string, action string, {_SIZE_COLUMNS}"
    )


def check_staging_models(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the 39 checks on the staging views, which reveal quality issues in the source data."""
    return (
        check_warehouse(Warehouse(spark, data_dir, as_of=as_of), STAGING_CHECKS)
        .to_frame(spark)
        .drop("model_name")
    )


def check_mart_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Run the 41 checks on intermediate views, dimensions and facts, which show what cleaning has fixed."""
    warehouse = Warehouse(spark, data_dir, out_dir, as_of)
    if out_dir:
        require_marts(warehouse.store)
    return check_warehouse(warehouse, MART_CHECKS).to_frame(spark).drop("model_name")


def run_all_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Run all 88 checks on the marts published in `out_dir`, building a warehouse first if `out_dir` is not given.

    Raises if a mart is missing. `run_failed` repeats the overall result in every row.
    """
    warehouse = Warehouse(spark, data_dir, out_dir, as_of)
    if out_dir is None:
        build_models(warehouse)
    require_marts(warehouse.store)
    report = check_warehouse(warehouse)
    return (
        report.to_frame(spark)
        .drop("model_name")
        .withColumn("run_failed", lit(report.failed))
    )
