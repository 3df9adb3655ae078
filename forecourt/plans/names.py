"""Persistent catalog tables and views that let other sessions and BI tools query the warehouse without this library.

There is one schema per layer: `<prefix>_raw`, `_staging`, `_intermediate` and `_marts`. Tables are external, so the
catalog never manages the data files. Catalog views must be defined in SQL and the models are not, so each view reads a
snapshot written by the build. A session that has read a table before a refresh needs REFRESH TABLE to see the new
rows.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from forecourt.models.catalog import MARTS, MODELS
from forecourt.parallel import run_in_parallel
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.raw import table_location
from forecourt.sources.schemas import RAW_SCHEMAS
from forecourt.sources.scratch import literal_frame
from forecourt.sources.store import TableStore

LAYERS = dict.fromkeys(RAW_SCHEMAS, "raw") | {
    name: model.layer for name, model in MODELS.items()
}

_LISTING_SCHEMA = (
    "layer string, object_name string, materialization string, column_name string, column_position int,"
    " data_type string, row_count bigint, null_count bigint"
)


def register_catalog_objects(
    warehouse: Warehouse, prefix: str, names: Iterable[str] = tuple(LAYERS)
) -> None:
    """Create or refresh the catalog objects for the given raw tables and built models, leaving others unchanged."""
    spark, store = warehouse.spark, warehouse.store
    for layer in set(LAYERS.values()):
        schema_location = _quote_literal(f"{store.root}/schemas/{layer}")
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(f'{prefix}_{layer}')} LOCATION {schema_location}"
        )

    def register_object(name: str) -> None:
        target = _qualified_name(prefix, name)
        if name in RAW_SCHEMAS:
            _register_table(
                target, warehouse[name], table_location(spark, warehouse.data_dir, name)
            )
        elif name in MARTS:
            _register_table(target, store.read(name), *store.locations(name))
        else:
            store.replace(name, warehouse[name])
            _register_view(spark, target, store.locations(name))

    run_in_parallel(spark, register_object, names)


def register_marts(store: TableStore, database: str) -> None:
    """Register views in `database` over the current stored marts, including those maintained by merges and streams."""
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for mart in filter(store.exists, MARTS):
        _register_view(
            store.spark, f"{_quote_identifier(database)}.{mart}", store.locations(mart)
        )


def describe_catalog_objects(spark: SparkSession, prefix: str) -> DataFrame:
    """List the columns of every raw table and model in this session's catalog, with row and null counts."""

    def describe_object(name: str) -> list[dict]:
        df = spark.table(_qualified_name(prefix, name))
        table_type = spark.catalog.getTable(_qualified_name(prefix, name)).tableType
        row_count, *non_null_counts = df.select(
            count("*"), *map(count, df.columns)
        ).first()
        metadata = {
            "layer": LAYERS[name],
            "object_name": name,
            "materialization": "view" if table_type == "VIEW" else "table",
        }
        return [
            metadata
            | {
                "column_name": column,
                "column_position": position,
                "data_type": data_type,
            }
            | {"row_count": row_count, "null_count": row_count - non_null_count}
            for position, ((column, data_type), non_null_count) in enumerate(
                zip(df.dtypes, non_null_counts, strict=True), 1
            )
        ]

    descriptions = run_in_parallel(spark, describe_object, LAYERS)
    return literal_frame(
        spark,
        [column for columns in descriptions.values() for column in columns],
        _LISTING_SCHEMA,
    )


def _register_table(name: str, df: DataFrame, location: str) -> None:
    """Create an external table or atomically update its location. Recreate it only if its schema has changed."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is taken by something that no build published")
        if [
            (column.name, column.dataType) for column in spark.catalog.listColumns(name)
        ] == df.dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(location)}")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, location, "parquet", df.schema)


def _register_view(spark: SparkSession, name: str, paths: list[str]) -> None:
    query = " UNION ALL ".join(
        f"SELECT * FROM parquet.{_quote_identifier(path)}" for path in paths
    )
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _qualified_name(prefix: str, name: str) -> str:
    return f"{_quote_identifier(f'{prefix}_{LAYERS[name]}')}.{name}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
