"""DataFrame size estimates from query plan statistics, used to skip optimizations that only pay off at scale.

The estimates never affect results. "Small" means within spark.sql.autoBroadcastJoinThreshold.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

from forecourt.sources.scratch import materialize

# (original, materialized) DataFrame pairs cached by `materialize_if_needed`.
Results = list[tuple[DataFrame, DataFrame]]

_results: ContextVar[Results] = ContextVar("shared_results")


def get_shuffle_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def will_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would broadcast the DataFrame in a join."""
    return _estimated_bytes(
        df._jdf.queryExecution().optimizedPlan()
    ) <= _broadcast_threshold(df)


def input_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the tables that the DataFrame reads."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_estimated_bytes(inputs.apply(i)) for i in range(inputs.size()))


def is_small_input(df: DataFrame, growth_factor: int = 1) -> bool:
    """Return whether the total input size, multiplied by `growth_factor`, is within the broadcast threshold."""
    return input_bytes(df) * growth_factor <= _broadcast_threshold(df)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse or for accurate size statistics in joins, unless recomputing it is cheaper."""
    if is_small_input(df):
        return df
    results = _results.get([])
    for original, materialized in results:
        if original.schema == df.schema and original.sameSemantics(df):
            return materialized
    materialized = materialize(df)
    results.append((df, materialized))
    return materialized


@contextmanager
def sharing(results: Results) -> Iterator[None]:
    """Use `results` as the `materialize_if_needed` cache within this context, so equivalent plans are written once."""
    token = _results.set(results)
    try:
        yield
    finally:
        _results.reset(token)


def plan_hash(df: DataFrame) -> int:
    """Return the semantic hash of the optimized plan, which is equal for equivalent queries over the same files."""
    return df._jdf.queryExecution().optimizedPlan().semanticHash()


def _broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
