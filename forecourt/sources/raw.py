"""Input table readers. Each table is either `<name>.parquet` or a `TableStore` table written by the CSV load."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.files import Folder
from forecourt.sources.schemas import INPUT_SCHEMAS
from forecourt.sources.store import TableStore


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    folder = Folder(spark, data_dir)
    if folder.exists(f"{name}.parquet"):
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{folder.path}/{name}.parquet"
        )
    store = TableStore(spark, data_dir)
    if not store.exists(name):
        raise FileNotFoundError(
            f"{folder.path} holds neither {name}.parquet nor a loaded {name}"
        )
    return store.read(name)


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the Parquet file or folder that `read_table` reads."""
    folder = Folder(spark, data_dir)
    if folder.exists(f"{name}.parquet"):
        return f"{folder.path}/{name}.parquet"
    (location,) = TableStore(spark, data_dir).locations(name)
    return location


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a short hash that changes when the input table changes. Uses file metadata only and scans no rows."""
    folder = Folder(spark, data_dir)
    if folder.exists(f"{name}.parquet"):
        metadata = [folder.path, folder.stamp(f"{name}.parquet")]
    else:
        metadata = TableStore(spark, data_dir).receipt(name).folders()
    return hashlib.sha256("\n".join(metadata).encode()).hexdigest()[:16]
