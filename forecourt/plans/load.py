"""Export the eleven raw tables as CSV extracts, and load extracts into typed, stored tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.profile import profile_exact
from forecourt.parallel import run_in_parallel
from forecourt.sources.csv_files import export_csv, load_csv
from forecourt.sources.files import Folder
from forecourt.sources.raw import read_table
from forecourt.sources.schemas import RAW_SCHEMAS
from forecourt.sources.scratch import new_output_folder, new_scratch_folder
from forecourt.sources.store import TableStore


def export_extracts(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> str:
    """Write each raw table as `<csv_dir>/<table>.csv`, by default gzipped in scratch space, and return the folder."""
    compression = None if csv_dir else "gzip"
    csv_dir = csv_dir or new_scratch_folder(spark)

    def export_table(table: str) -> None:
        export_csv(
            read_table(spark, data_dir, table), f"{csv_dir}/{table}.csv", compression
        )

    run_in_parallel(spark, export_table, RAW_SCHEMAS)
    return csv_dir


def load_extracts(
    csv_dir: str, store: TableStore, single_line: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Load each `<csv_dir>/<table>.csv` (a file or a folder) into the store, overwriting the previous load.

    A missing or malformed extract fails the load and leaves all tables unchanged. `single_line` lists the tables
    with no embedded newlines, whose large files can be split across tasks.
    """
    spark = store.spark
    extracts = Folder(store.spark, csv_dir)
    missing = [
        f"{table}.csv" for table in RAW_SCHEMAS if not extracts.exists(f"{table}.csv")
    ]
    if missing:
        raise FileNotFoundError(f"{extracts.path} lacks {', '.join(missing)}")
    return store.replace_all(
        {
            table: load_csv(
                spark, f"{extracts.path}/{table}.csv", schema, table in single_line
            )
            for table, schema in RAW_SCHEMAS.items()
        }
    )


def load_raw_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the raw tables to `out_dir` via CSV extracts, and return control totals for the stored tables."""
    store = TableStore(spark, out_dir or new_output_folder(spark))
    return profile_exact(load_extracts(export_extracts(spark, data_dir), store))
