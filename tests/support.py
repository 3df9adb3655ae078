"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import skew
from forecourt.plain_sql import build_standalone_sql
from forecourt.sources.schemas import INPUT_SCHEMAS
from forecourt.sources.store import TableStore

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(schema: str, records) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    row_dicts = [
        (
            record
            if isinstance(record, dict)
            else dict(zip(arrow_schema.names, record, strict=True))
        )
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(spark: SparkSession, schema: str, records) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def write_tables(data_dir: Path, **tables) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted in ascending order with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and the library's plain SQL definitions."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(build_standalone_sql(query)).to_arrow_table()


def to_records(table: pa.Table) -> list[tuple]:
    return list(zip(*table.to_pydict().values(), strict=True))


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. No tolerance is applied: money must be exact."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = Counter(to_records(actual))
    expected_rows = Counter(to_records(expected))
    assert (
        actual_rows == expected_rows
    ), f"unexpected {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small inputs: disable broadcast joins, and detect and salt every hot key."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), patch.object(
        skew, "SAMPLE_FRACTION", 1.0
    ):
        yield


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopping_at(table: str, write: int = 1) -> Iterator[None]:
    """Simulate a crash on the nth write to `table`, after its files are written but before its receipt is committed."""
    original_commit = TableStore._commit
    attempted_tables = []

    def failing_commit(store, name, *args):
        attempted_tables.append(name)
        if name == table and attempted_tables.count(table) == write:
            raise SimulatedCrash(f"stopped while writing {table}")
        return original_commit(store, name, *args)

    with patch.object(TableStore, "_commit", failing_commit):
        yield
