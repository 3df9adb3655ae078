"""Unblock a build by quarantining the raw rows that fail strict checks for review, and publishing the rest."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from forecourt import rules
from forecourt.functions.text import is_phone_number, normalize_phone
from forecourt.models.sales import standing_sales
from forecourt.models.staging import get_staged_ids
from forecourt.operators.dedup import find_duplicate_keys
from forecourt.operators.integrity import flag_known
from forecourt.operators.shape import union_labelled
from forecourt.operators.sizes import materialize_if_needed
from forecourt.operators.skew import join_many_to_one
from forecourt.operators.standardize import standardize_categories
from forecourt.plans.build import build_and_report
from forecourt.plans.warehouse import Warehouse
from forecourt.quality.business_rules import vehicles_sold_twice
from forecourt.sources.schemas import RAW_SCHEMAS
from forecourt.sources.scratch import materialize

# Duplicates of a row are exploded in batches of this size to keep the arrays bounded.
_COPIES_PER_RUN = 100_000


def _with_reason(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Add a `reason` column naming the first matching condition. Null conditions are treated as false."""
    return df.withColumn(
        "reason",
        coalesce(
            *[when(condition, reason) for reason, condition in conditions.items()]
        ),
    )


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    return df.filter("reason IS NULL").drop("reason")


def _flag_duplicate_copies(df: DataFrame) -> DataFrame:
    """Flag all but one row per id with `is_repeat`. Assumes rows with the same id are identical."""
    id_column = df.columns[0]
    flagged = flag_known(
        df,
        materialize_if_needed(find_duplicate_keys(df, id_column)),
        id_column,
        "is_repeat",
    )
    duplicates = (
        flagged.filter("is_repeat")
        .groupBy(df.columns)
        .count()
        .withColumn(
            "run", explode(sequence(lit(0), col("count") - 1, lit(_COPIES_PER_RUN)))
        )
        .repartition(id_column, "run")
        .withColumn(
            "copy",
            explode(sequence("run", least(col("run") + _COPIES_PER_RUN, "count") - 1)),
        )
    )
    return flagged.filter("NOT is_repeat").union(
        duplicates.select(*df.columns, col("copy") > 0)
    )


def _validate_sales(
    sales: DataFrame, vehicles: DataFrame, validated: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a quarantine `reason` to sales. `sold_twice` is evaluated last, on valid sales, customers and vehicles."""
    joined = join_many_to_one(
        sales, vehicles.select("vehicle_id", "acquisition_date"), "vehicle_id", "left"
    )
    failure_conditions = {
        "bad_financing": ~col("financing").isin(*rules.FINANCING_TYPES),
        "before_acquisition": col("sale_date") < col("acquisition_date"),
    }
    with_financing = joined.withColumn("financing", col("financing_type"))
    standardized = standardize_categories(
        with_financing, "financing", rules.FINANCING_FIXES
    )
    checked_sales = materialize(
        _with_reason(standardized, failure_conditions).select(*sales.columns, "reason")
    )
    parent_ids = [
        get_staged_ids(_filter_valid_rows(validated[table]))
        for table in ("raw_customers", "raw_vehicles")
    ]
    resold_vehicles = materialize(
        vehicles_sold_twice(
            standing_sales(_filter_valid_rows(checked_sales), *parent_ids)
        )
    )
    flagged = flag_known(checked_sales, resold_vehicles, "vehicle_id", "is_resold")
    reason = coalesce("reason", when(col("is_resold"), "sold_twice"))
    return flagged.select(*sales.columns, reason.alias("reason"))


def validate_raw_rows(raw: Warehouse) -> dict[str, DataFrame]:
    """Return the raw tables that can fail a strict check, with a quarantine `reason` that is null for valid rows.

    Except for sales, only the offending keys are materialized, and rows are validated against them on read.
    """
    unknown_dealership = {
        "unknown_dealership": isnotnull("dealership_id") & ~col("is_known")
    }
    bad_phone = {"bad_phone": ~is_phone_number(normalize_phone("phone"))}
    duplicate = {"repeated": col("is_repeat")}

    def flag_known_dealership(table: str) -> DataFrame:
        return flag_known(
            raw[table], raw["raw_dealerships"], "dealership_id", "is_known"
        )

    raw_lines = raw["raw_service_line_items"]
    lines = flag_known(
        raw_lines,
        raw["raw_service_orders"],
        "service_order_id",
        "is_known",
        keys_from=raw_lines,
    )
    validations = {
        "raw_salespeople": (
            flag_known_dealership("raw_salespeople"),
            unknown_dealership | bad_phone,
        ),
        "raw_technicians": (
            flag_known_dealership("raw_technicians"),
            unknown_dealership,
        ),
        "raw_customers": (raw["raw_customers"], bad_phone),
        "raw_vehicles": (
            flag_known_dealership("raw_vehicles"),
            unknown_dealership | {"missing_vin": expr("nvl(vin, '') = ''")},
        ),
        "raw_service_line_items": (
            lines,
            {"unknown_order": isnotnull("service_order_id") & ~col("is_known")},
        ),
        "raw_leads": (_flag_duplicate_copies(raw["raw_leads"]), duplicate),
        "raw_payments": (
            _flag_duplicate_copies(raw["raw_payments"]),
            {"missing_amount": isnull("amount")} | duplicate,
        ),
    }
    validated = {
        table: _with_reason(*validations[table]).select(*raw[table].columns, "reason")
        for table in validations
    }
    return validated | {
        "raw_sales_transactions": _validate_sales(
            raw["raw_sales_transactions"], raw["raw_vehicles"], validated
        )
    }


def quarantine_blocking_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = rules.AS_OF,
) -> DataFrame:
    """Quarantine raw rows that fail strict checks, publish the warehouse from the rest, and list the quarantined rows.

    Writes the valid raw rows, the quarantined rows (as `blocked_<raw table>`) and the marts to `out_dir`. Quarantine
    does not cascade to rows that reference a quarantined row. The job fails if any check still reports an error.
    """
    raw = Warehouse(spark, data_dir, out_dir)
    store = raw.store
    validated = validate_raw_rows(raw)
    quarantine_tables = {
        f"blocked_{table}": df.dropna(subset="reason")
        for table, df in validated.items()
    }
    clean_tables = {
        table: (
            _filter_valid_rows(validated[table]) if table in validated else raw[table]
        )
        for table in RAW_SCHEMAS
    }
    stored = store.replace_all(quarantine_tables | clean_tables)
    report = build_and_report(Warehouse(spark, store.root, store.root, as_of))
    if report.failed:
        raise RuntimeError(report.summary())

    def count_by_id_and_reason(df: DataFrame) -> DataFrame:
        return df.groupBy(col(df.columns[0]).alias("row_id"), "reason").agg(
            count("*").alias("rows_set_aside")
        )

    return union_labelled(
        {
            table: count_by_id_and_reason(stored[f"blocked_{table}"])
            for table in validated
        },
        "table_name",
    )
