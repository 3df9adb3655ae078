"""Scratch storage in the cluster's shared checkpoint directory, where intermediate results survive executor loss."""

import json
import tempfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, from_json, inline, lit

from forecourt.sources.files import Folder

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in spark.checkpoint.dir. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique default output path for a job's tables. The output is retained after the job ends."""
    return f"{shared_folder(spark)}/forecourt/output-{uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the enclosing `scratch_scope` exits, or else on application exit."""
    return (_scope.get() or _scratch_root(spark)).temporary_child("scratch")


def _scratch_root(spark: SparkSession) -> Folder:
    return Folder(spark, f"{shared_folder(spark)}/forecourt")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created within the block.

    DataFrames backed by those folders cannot be read afterwards.
    """
    root = _scratch_root(spark)
    token = _scope.set(root)
    try:
        yield
    finally:
        _scope.reset(token)
        root.release_temporary()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Unlike a checkpoint, Parquet allows downstream column pruning and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{new_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_counts(
    df: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize `df` and count the rows matching each condition in the same pass. Used for convergence checks."""
    observation = Observation()
    count_exprs = [
        count_if(condition).alias(f"count_{i}")
        for i, condition in enumerate(conditions)
    ]
    materialized_df = materialize(df.observe(observation, *count_exprs))
    return materialized_df, [
        observation.get[f"count_{i}"] for i in range(len(conditions))
    ]


def literal_frame(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame of run metadata without starting Python workers, as `createDataFrame` would."""
    rows_array = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_array))
