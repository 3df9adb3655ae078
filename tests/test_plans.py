"""Check physical plans for scalability regressions."""

import re

import pytest

from forecourt.jobs import all_jobs
from forecourt.models.catalog import MODELS, STAGES
from forecourt.operators import skew
from forecourt.operators.pruning import prune_by_ids
from forecourt.plans.warehouse import Warehouse
from forecourt.quality import counting
from forecourt.quality.suite import STAGING_CHECKS
from forecourt.reports import stewardship
from forecourt.sources.scratch import materialize
from tests.support import get_physical_plan, settings

SLOW_NODES = re.compile("CartesianProduct|NestedLoopJoin|EvalPython|InPandas")


@pytest.fixture
def warehouse(spark, sample_dir):
    return Warehouse(spark, sample_dir)


def get_scanned_columns(plan):
    return sorted(
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    )


def test_models_avoid_python_udfs_cross_joins_and_windows(warehouse):
    for model in MODELS:
        plan = get_physical_plan(warehouse[model])
        assert not SLOW_NODES.search(plan) and "Window" not in plan, model


@pytest.mark.parametrize(
    "job",
    [
        "audit_odometer_rollback",
        "dealership_monthly_revenue",
        "inventory_daily_on_hand",
        "make_spelling_repairs",
        "sale_lead_attribution",
        "vin_near_duplicates",
    ],
)
def test_range_and_similarity_jobs_avoid_cross_joins(spark, sample_dir, job):
    assert not SLOW_NODES.search(get_physical_plan(all_jobs()[job](spark, sample_dir)))


def test_service_revenue_prunes_columns_and_pushes_down_filters(warehouse):
    plan = get_physical_plan(warehouse["mart_service_revenue"])
    assert get_scanned_columns(plan) == [
        ["service_order_id", "quantity", "unit_price"],
        ["service_order_id", "technician_id", "dealership_id", "started_at", "status"],
        ["technician_id"],
    ]
    assert "EqualTo(status,completed)" in plan and "GreaterThan(quantity,0)" in plan


def test_salting_preserves_column_pruning(spark, cluster, tangled_dir):
    plan = get_physical_plan(Warehouse(spark, tangled_dir)["mart_service_revenue"])
    assert "_salt" in plan
    assert max(map(len, get_scanned_columns(plan))) == 5


def test_filters_are_pushed_down_through_salted_join(spark, cluster, tangled_dir):
    plan = get_physical_plan(
        Warehouse(spark, tangled_dir)["mart_service_revenue"].where("dealership_id = 2")
    )
    assert (
        "_salt" in plan
        and "EqualTo(status,completed)" in plan
        and "EqualTo(dealership_id,2)" in plan
    )


@pytest.mark.parametrize("job", ["audit_orphan_sales", "audit_sale_before_acquisition"])
def test_hot_keys_are_sampled_once_from_raw_tables(
    spark, cluster, tangled_dir, monkeypatch, job
):
    cached_hot_keys_fn, plans = skew._hot_keys_in, []

    def hot_keys_spy(sample):
        plans.append(get_physical_plan(sample.rows))
        return cached_hot_keys_fn(sample)

    monkeypatch.setattr(skew, "_hot_keys_in", hot_keys_spy)
    cached_hot_keys_fn.cache_clear()
    for _ in range(2):
        all_jobs()[job](spark, tangled_dir)
    assert plans and not any("Join" in plan or "Aggregate" in plan for plan in plans)
    assert cached_hot_keys_fn.cache_info().misses == len(
        {str(get_scanned_columns(plan)) for plan in plans}
    )


@pytest.mark.parametrize(
    "model, wide_column", [("dim_customers", "address"), ("dim_vehicles", "color")]
)
def test_full_dimension_rows_are_shuffled_once(
    spark, cluster, tangled_dir, model, wide_column
):
    plan = get_physical_plan(Warehouse(spark, tangled_dir)[model])
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert sum(f"{wide_column}#" in columns for columns in shuffle_inputs) == 1


def test_deduplication_is_computed_once_per_run(warehouse):
    warehouse.settle_entries()
    for df in (
        warehouse["stg_customers"],
        warehouse["stg_vehicles"],
        warehouse.ids("dim_customers"),
    ):
        assert "Aggregate" not in get_physical_plan(df)


def test_correction_log_scans_line_items_once(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(stewardship, "publish_table", lambda df, *_: df)
    scans = get_scanned_columns(
        get_physical_plan(stewardship.text_correction_log(spark, sample_dir))
    )
    assert sum("line_item_id" in columns for columns in scans) == 1


def test_pruning_by_sparse_ids_avoids_shuffle(spark, cluster):
    history_df = materialize(spark.range(100_000))
    pruned_df = prune_by_ids(history_df, spark.range(0, 100_000, 100), "id")
    assert pruned_df.count() == 1000 and "hashpartitioning" not in get_physical_plan(
        pruned_df
    )


def test_models_respect_broadcast_threshold(spark, warehouse):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for model in (
            "fct_sales_transactions",
            "fct_service_line_items",
            "dim_vehicles",
        ):
            assert "Broadcast" not in get_physical_plan(warehouse[model])


def test_all_staging_checks_share_one_scan_per_model(warehouse):
    staging_dfs = {
        model.name: materialize(warehouse[model.name]) for model in STAGES[0]
    }
    assert (
        len(
            get_scanned_columns(
                get_physical_plan(counting._entries(staging_dfs, STAGING_CHECKS))
            )
        )
        == 11
    )


def test_payment_reconciliation_aggregation_plan_has_no_joins(
    spark, cluster, tangled_dir
):
    assert "Join" not in get_physical_plan(
        all_jobs()["payment_reconciliation"](spark, tangled_dir)
    )
