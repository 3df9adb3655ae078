"""Audit reports for data cleaning: rejected rows, corrected values and issues that need manual review."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, struct, when

from forecourt import rules
from forecourt.functions.money import to_cents, from_cents
from forecourt.models import staging, verdicts
from forecourt.models.dimensions import with_sale_status
from forecourt.operators.integrity import cascade_drop
from forecourt.operators.shape import union_all, union_labelled
from forecourt.parallel import run_in_parallel
from forecourt.plans.warehouse import Warehouse, publish_table
from forecourt.quality import business_rules


def _find_issues(
    df: DataFrame,
    id_col: str,
    conditions: dict[str, Column],
    amount: Column | None = None,
) -> DataFrame:
    """Return one issue row for each condition that a row of `df` matches, in a single pass."""
    matched_issue = explode(
        array([when(condition, issue) for issue, condition in conditions.items()])
    )
    amount = lit(None).cast("double") if amount is None else amount
    issues = df.select(
        matched_issue.alias("issue"),
        col(id_col).alias("entity_id"),
        amount.alias("amount"),
    )
    return issues.dropna(subset="issue")


def review_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a queue of all issues that the models flag but do not fix, with the affected amount where known."""
    tables = Warehouse(spark, data_dir, out_dir)
    overpaid = business_rules.overpaid_bills(
        tables["stg_payments"],
        tables.lean("fct_sales_transactions"),
        tables["fct_service_orders"],
    )
    issue_dfs = [
        _find_issues(
            tables["dim_customers"],
            "customer_id",
            {"likely_duplicate_customer": col("is_likely_duplicate")},
        ),
        _find_issues(
            tables["dim_vehicles"],
            "vehicle_id",
            {
                "duplicate_vin": col("is_duplicate_vin"),
                "vehicle_pricing": ~col("is_valid_pricing"),
                "salvage_certified": business_rules.is_certified_salvage(),
            },
        ),
        _find_issues(
            tables["dim_parts"], "part_id", {"part_pricing": ~col("is_valid_pricing")}
        ),
        _find_issues(
            overpaid,
            "reference_id",
            {
                f"overpaid_{kind}": col("reference_type") == kind
                for kind in ("sale", "service")
            },
            from_cents(to_cents("total_paid") - to_cents("reference_total")),
        ),
        _find_issues(
            business_rules.miscalculated_lines(tables["stg_service_line_items"]),
            "line_item_id",
            {"line_arithmetic": lit(True)},
            from_cents(to_cents("line_total") - to_cents("expected_line_total")),
        ),
    ]
    return publish_table(union_all(issue_dfs), "review_queue", tables.store)


def rejected_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and report every raw row that the marts drop.

    Full rows are written to `quarantine_<raw table>`. The result lists each row's id, its rejection reason and, for a
    duplicate, the id of the retained record.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    orders = tables["raw_service_orders"]
    technicians = tables.ids("dim_technicians")
    classified = {
        "raw_customers": verdicts.classify_entries(
            tables["raw_customers"], rules.CUSTOMER_DEDUP_KEY, "customer_id"
        ),
        "raw_vehicles": verdicts.classify_entries(
            tables["raw_vehicles"], rules.VEHICLE_DEDUP_KEY, "vehicle_id"
        ),
        "raw_sales_transactions": verdicts.classify_sales(
            tables["raw_sales_transactions"],
            tables.ids("dim_customers"),
            tables.ids("dim_vehicles"),
        ),
        "raw_service_orders": verdicts.classify_orders(orders, technicians),
        "raw_service_line_items": verdicts.classify_lines(
            tables["raw_service_line_items"],
            verdicts.get_order_validity(orders, technicians),
        ),
    }

    def quarantine(table: str) -> DataFrame:
        rejected = publish_table(
            classified[table].dropna(subset="reason"),
            f"quarantine_{table}",
            tables.store,
        )
        kept_id_expr = (
            "kept_id" if "kept_id" in rejected.columns else "bigint(NULL) AS kept_id"
        )
        return rejected.selectExpr(
            f"{rejected.columns[0]} AS row_id", "reason", kept_id_expr
        )

    return union_labelled(run_in_parallel(spark, quarantine, classified), "table_name")


def _find_corrections(
    raw: DataFrame, clean_fn: Callable[[DataFrame], DataFrame], *columns: str
) -> DataFrame:
    """Return each cleaned row once per changed column, with the column name and its raw and cleaned values."""
    cleaned = clean_fn(raw.withColumn("recorded", struct(*columns)))
    pairs = array(
        [array(lit(column), f"recorded.{column}", column) for column in columns]
    )
    return (
        cleaned.withColumns({"row_id": col(raw.columns[0]), "pair": explode(pairs)})
        .selectExpr(
            "*",
            "pair[0] AS column_name",
            "pair[1] AS raw_value",
            "pair[2] AS clean_value",
        )
        .filter("raw_value IS DISTINCT FROM clean_value")
    )


def text_correction_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the old and new values of every text field that differs between a published row and its raw row.

    Both values come from one pass over the raw table. Only changed rows are then joined to the rows the mart retains.
    """
    tables = Warehouse(spark, data_dir, out_dir)

    def clean_customers(raw: DataFrame) -> DataFrame:
        return staging.clean_customers(raw, carry=["recorded"]).withColumnRenamed(
            "email_cleaned", "email"
        )

    def clean_vehicles(raw: DataFrame) -> DataFrame:
        vehicles_with_status = with_sale_status(
            staging.clean_vehicles(raw), tables["stg_sales_transactions"]
        )
        return vehicles_with_status.withColumn("status", col("actual_sale_status"))

    customers = _find_corrections(
        tables["raw_customers"], clean_customers, "email", "phone", "state"
    )
    vehicles = _find_corrections(
        tables["raw_vehicles"], clean_vehicles, "make", "status", "title_status"
    )
    sales = _find_corrections(
        tables["raw_sales_transactions"],
        staging.stg_sales_transactions,
        "financing_type",
    )
    lines = _find_corrections(
        tables["raw_service_line_items"], staging.stg_service_line_items, "line_type"
    )
    changes = {
        "dim_customers": customers.join(
            tables.ids("dim_customers"), "customer_id", "left_semi"
        ),
        "dim_vehicles": vehicles.join(
            tables.ids("dim_vehicles"), "vehicle_id", "left_semi"
        ),
        "dim_parts": _find_corrections(
            tables["raw_parts"], staging.stg_parts, "part_number"
        ),
        "fct_sales_transactions": sales.join(
            tables.lean("fct_sales_transactions"), "transaction_id", "left_semi"
        ),
        "fct_service_line_items": cascade_drop(
            lines,
            tables["stg_service_orders"],
            tables.ids("dim_technicians"),
            ("service_order_id", "technician_id"),
        ),
    }
    logs = {
        mart: df.select("row_id", "column_name", "raw_value", "clean_value")
        for mart, df in changes.items()
    }
    return publish_table(
        union_labelled(logs, "model_name"), "text_correction_log", tables.store
    )
