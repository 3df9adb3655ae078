"""End-to-end pipeline tests: data quality gates, resumed runs, and the CLI."""

from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from forecourt import cli
from forecourt.models.catalog import MARTS, MODELS, STAGES
from forecourt.operators.profile import table_size
from forecourt.plans.build import build_with_checks, build_with_gates
from forecourt.plans.runs import build_models, resume_run
from forecourt.plans.warehouse import Warehouse
from forecourt.reports.finance import dealership_monthly_revenue
from forecourt.sources.schemas import RAW_SCHEMAS
from forecourt.sources.store import TableStore
from tests.support import (
    SimulatedCrash,
    create_arrow_table,
    assert_tables_equal,
    run_duckdb_query,
    rows,
    stopping_at,
    write_tables,
)

DAY = date(2024, 3, 5)
NOON = datetime(2024, 3, 5, 12)
PHONE = "212-555-0142"

# One valid synthetic row per table.
CLEAN = {
    "raw_dealerships": [
        (1, "North", "1 Main St", "Town", "CA", "00123", PHONE, "West")
    ],
    "raw_salespeople": [(1, 1, "Al", "Oak", "al@example.com", PHONE, DAY)],
    "raw_technicians": [(1, 1, "Bo", "Elm", "master", DAY)],
    "raw_customers": [
        (
            1,
            "Cy",
            "Ash",
            "cy@example.com",
            PHONE,
            "2 Main St",
            "Town",
            "CA",
            "00123",
            "3/4/1990",
            NOON,
        )
    ],
    "raw_leads": [(1, "1", "web", "spring", NOON, True)],
    "raw_vehicles": [
        (
            1,
            "V1",
            "Toyota",
            "Alto",
            2020,
            "Base",
            "Red",
            "10",
            "used",
            DAY,
            9.0,
            8.0,
            "sold",
            "clean",
            1,
        )
    ],
    "raw_sales_transactions": [(1, 1, 1, 1, 1, DAY, 9.0, "", "cash", "completed")],
    "raw_parts": [(1, "AB-1", "Filter", "engine", 1.0, 2.0, 5, 1)],
    "raw_service_orders": [(1, "1", 1, 1, 1, NOON, "2024-03-06", 10, "completed", 2.0)],
    "raw_service_line_items": [(1, 1, "1", "part", "Filter", 1, 2.0, 2.0)],
    "raw_payments": [(1, "sale", 1, DAY, 9.0, "cash")],
}


def get_mart_versions(store):
    return {mart: store.receipt(mart).version for mart in MARTS}


def test_models_depend_only_on_earlier_stages():
    available = set(RAW_SCHEMAS)
    for stage in STAGES:
        assert all(available.issuperset(model.parents) for model in stage)
        available.update(model.name for model in stage)


def test_check_error_skips_only_downstream_models(spark, tmp_path, capsys):
    overpaid = {"raw_payments": [(1, "sale", 1, DAY, 99.0, "cash")]}
    out_dir = str(tmp_path / "out")
    cli.main(
        [
            "export",
            write_tables(tmp_path / "warned", **CLEAN | overpaid),
            f"{tmp_path}/csv",
        ]
    )
    assert cli.main(["build", f"{tmp_path}/csv", out_dir]) == 0
    assert "run passed: 87 pass, 1 warn, 0 error, 36 success" in capsys.readouterr().out

    invalid_financing = {
        "raw_sales_transactions": [(1, 1, 1, 1, 1, DAY, 7.0, "", "barter", "completed")]
    }
    report = rows(
        build_with_gates(
            spark,
            write_tables(tmp_path / "broken", **CLEAN | invalid_financing),
            out_dir,
        )
    )
    skipped_models = {
        "int_vehicle_sale_status",
        "dim_vehicles",
        "fct_sales_transactions",
        "mart_sales_performance",
    }
    assert {
        name
        for kind, name, status, _ in report
        if (kind, status) == ("model", "skipped")
    } == skipped_models
    assert (
        "check",
        "stg_sales_transactions.financing_type.accepted_values",
        "error",
        1,
    ) in report
    assert Counter((kind, status, count) for kind, _, status, count in report) == {
        ("load", "success", 1): 11,
        ("model", "success", 1): 21,
        ("model", "skipped", None): 4,
        ("check", "pass", 0): 69,
        ("check", "error", 1): 1,
        ("check", "skipped", None): 18,
    }
    store = TableStore(spark, out_dir)
    assert get_mart_versions(store) == {
        mart: 1 if mart in skipped_models else 2 for mart in MARTS
    }
    assert store.read("mart_sales_performance").first().total_revenue == 9.0

    warehouse = Warehouse(spark, out_dir, out_dir)
    assert warehouse.lean("fct_sales_transactions").first().sale_price == 9.0
    assert (
        dealership_monthly_revenue(spark, out_dir, out_dir).first().sales_revenue == 9.0
    )
    sql_args = [
        "sql",
        "SELECT total_revenue FROM mart_sales_performance",
        out_dir,
        "--out-dir",
        out_dir,
    ]
    for options, revenue in (([], "9.0"), (["--derive"], "7.0")):
        cli.main(sql_args + options)
        assert revenue in capsys.readouterr().out


def test_mart_skipped_in_first_build_is_not_derived_on_read(spark, tmp_path):
    invalid_financing = {
        "raw_sales_transactions": [(1, 1, 1, 1, 1, DAY, 7.0, "", "barter", "completed")]
    }
    data_dir = write_tables(tmp_path / "broken", **CLEAN | invalid_financing)
    out_dir = str(tmp_path / "out")
    assert cli.main(["job", "build_with_gates", data_dir, "--out-dir", out_dir]) == 1
    warehouse = Warehouse(spark, out_dir, out_dir)
    for read in (warehouse.__getitem__, warehouse.lean, warehouse.ids):
        with pytest.raises(FileNotFoundError, match="dim_vehicles"):
            read("dim_vehicles")
    for location in (out_dir, f"{tmp_path}/nowhere"):
        assert cli.main(["job", "run_all_checks", data_dir, "--out-dir", location]) == 2


def test_checks_and_catalog_use_latest_published_tables(spark, tmp_path, capsys):
    out_dir = str(tmp_path / "out")
    two_parts = {
        "raw_parts": [
            *CLEAN["raw_parts"],
            (2, "AB-2", "Belt", "engine", 1.0, 2.0, 5, 1),
        ]
    }
    for folder, tables in (("first", CLEAN), ("second", CLEAN | two_parts)):
        data_dir = write_tables(tmp_path / folder, **tables)
        assert (
            cli.main(
                ["run", data_dir, out_dir, "--catalog", "north", "--as-of", "today"]
            )
            == 0
        )
    session = spark.newSession()
    for name in (
        "north_raw.raw_parts",
        "north_staging.stg_parts",
        "north_marts.dim_parts",
    ):
        assert session.table(name).count() == 2
    store = TableStore(spark, out_dir)
    assert store.receipt("dim_customers").label.endswith(str(date.today()))

    capsys.readouterr()
    cli.main(["superseded", out_dir])
    superseded_paths = capsys.readouterr().out.split()
    assert len(superseded_paths) == len(MODELS) and not set(superseded_paths) & {
        store.locations(model)[0] for model in MODELS
    }

    store.replace("dim_parts", store.read("dim_parts").union(store.read("dim_parts")))
    assert cli.main(["job", "run_all_checks", data_dir, "--out-dir", out_dir]) == 1


def test_read_only_job_does_not_require_shared_folder(spark, tmp_path, monkeypatch):
    monkeypatch.delattr("forecourt.sources.scratch.shared_folder")
    assert (
        Warehouse(spark, write_tables(tmp_path, **CLEAN))[
            "mart_sales_performance"
        ].count()
        == 1
    )


def test_cross_model_check_skips_only_models_depending_on_both(spark, tmp_path):
    invalid_tables = {
        "raw_technicians": [(1, 99, "Bo", "Elm", "master", DAY)],
        "raw_sales_transactions": [
            (1, 1, 1, 1, 1, date(2024, 3, 4), 9.0, "", "cash", "completed")
        ],
    }
    built_models, failure_counts = build_with_checks(
        Warehouse(spark, write_tables(tmp_path, **CLEAN | invalid_tables))
    )
    failed_checks = {name for name, count in failure_counts.items() if count}
    assert failed_checks == {
        "stg_technicians.dealership_id.relationships",
        "audit_sale_before_acquisition",
    }
    assert (set(MARTS) - set(built_models), len(failure_counts)) == (
        {"mart_sales_performance"},
        88,
    )


def test_resumed_run_builds_only_missing_models(spark, tangled_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with stopping_at("fct_service_orders"), pytest.raises(SimulatedCrash):
        build_models(Warehouse(spark, tangled_dir, store.root))
    assert store.superseded("fct_service_orders") and not store.exists(
        "fct_service_orders"
    )

    report_df = resume_run(spark, tangled_dir, store.root)
    built_models = {
        row.model_name for row in report_df.collect() if row.action == "built"
    }
    assert built_models == {
        "fct_service_orders",
        "mart_sales_performance",
        "mart_service_revenue",
    }
    assert get_mart_versions(store) == dict.fromkeys(MARTS, 1)
    for model in (*MARTS, "int_customer_dedup", "stg_leads"):
        assert_tables_equal(
            spark.sql(f"SELECT * FROM {model}"),
            run_duckdb_query(tangled_dir, f"SELECT * FROM {model}"),
        )


def test_mart_is_incomplete_when_input_or_as_of_date_changes(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **CLEAN)
    out_dir = str(tmp_path / "out")
    Warehouse(spark, data_dir, out_dir, date(2029, 1, 1)).publish_all(
        ["dim_parts", "dim_customers"]
    )
    assert Warehouse(spark, data_dir, out_dir, date(2029, 1, 1)).is_complete(
        "dim_customers"
    )
    assert not Warehouse(spark, data_dir, out_dir, date(2030, 1, 1)).is_complete(
        "dim_customers"
    )

    pq.write_table(
        create_arrow_table(RAW_SCHEMAS["raw_parts"], []),
        f"{data_dir}/raw_parts.parquet",
    )
    warehouse = Warehouse(spark, data_dir, out_dir)
    assert warehouse.is_complete("dim_customers") and not warehouse.is_complete(
        "dim_parts"
    )
    assert all(
        "/out/dim_customers/" in file
        for file in warehouse["dim_customers"].inputFiles()
    )
    assert warehouse["dim_parts"].count() == 1
    assert Warehouse(spark, data_dir, out_dir, derive=True)["dim_parts"].count() == 0
    assert warehouse.publish("fct_service_line_items").first().part_id is None


def test_catalog_views_point_to_current_table_version(spark, tmp_path):
    spark.sql(f"CREATE DATABASE showroom LOCATION '{tmp_path}/catalog'")
    for parts in (CLEAN["raw_parts"], []):
        Warehouse(
            spark, write_tables(tmp_path / "data", raw_parts=parts), f"{tmp_path}/out"
        ).publish("dim_parts")
        cli.main(["register", "showroom", f"{tmp_path}/out"])
        assert spark.newSession().table("showroom.dim_parts").count() == len(parts)


def test_cli_reports_failed_check_and_violating_rows(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, **CLEAN | {"raw_payments": [(4711, "sale", 1, DAY, None, "cash")]}
    )
    assert cli.main(["check", data_dir]) == 1
    assert "run failed: 87 pass, 0 warn, 1 error" in capsys.readouterr().out
    assert cli.main(["violations", "stg_payments.amount.not_null", data_dir]) == 0
    assert "4711" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "rebuild",
                data_dir,
                f"{tmp_path}/out",
                "--waive",
                "stg_payments.amount.not_null",
            ]
        )
        == 0
    )
    assert "run passed: 87 pass, 1 warn, 0 error" in capsys.readouterr().out


def test_cli_runs_jobs_and_sql(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", **CLEAN)
    cli.main(
        [
            "job",
            "check_future_dates",
            data_dir,
            "--as-of",
            "2024-03-05",
            "--save",
            f"{tmp_path}/late",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/late")) == [
        ("stg_leads", "created_at", 1, NOON)
    ]
    cli.main(["sql", "SELECT phone FROM dim_customers", data_dir])
    assert "2125550142" in capsys.readouterr().out
    cli.main(["list"])
    assert "mart_service_revenue" in capsys.readouterr().out


@pytest.mark.parametrize("is_empty", [False, True])
def test_mart_sizes_are_collected_during_write(
    spark, tangled_dir, tmp_path, monkeypatch, is_empty
):
    data_dir = (
        write_tables(tmp_path, **dict.fromkeys(CLEAN, [])) if is_empty else tangled_dir
    )
    warehouse = Warehouse(spark, data_dir)
    build_models(warehouse)
    monkeypatch.setattr(
        "forecourt.plans.warehouse.table_size",
        lambda _: pytest.fail("a mart was read again"),
    )
    for mart in MARTS:
        assert warehouse.size(mart) == table_size(warehouse.store.read(mart)), mart
