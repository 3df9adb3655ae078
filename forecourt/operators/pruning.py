"""Filters that prune a large history table to the rows relevant to an incoming batch, before the two are joined.

They may keep extra rows but never drop a required one, so the cost of a batch scales with its own size rather than
with the full history. A small history table is returned unchanged.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_from_unix_date,
    lit,
    unix_date,
    width_bucket,
    xxhash64,
)
from pyspark.sql.types import DateType

from forecourt.functions.columns import Names, as_name_list
from forecourt.operators.sizes import is_small_input
from forecourt.operators.skew import join_many_to_one
from forecourt.sources.scratch import materialize_with_counts

MAX_RANGES = 48

# 16 MB at eight bytes per key.
MAX_BROADCAST_KEYS = 2_000_000


def prune_by_range(
    history: DataFrame, batch: DataFrame, column: str, before: int = 0, after: int = 0
) -> DataFrame:
    """Keep rows whose date or id is null or falls in a range covered by `batch`, extended by `before` and `after`.

    Records arrive roughly in order, so Parquet statistics let the filter skip most files. Using multiple ranges keeps
    a single late-arriving record from forcing a scan of everything in between.
    """
    if is_small_input(history):
        return history
    value = col(column)
    is_date = isinstance(history.schema[column].dataType, DateType)
    ordinals = batch.select(
        (unix_date(value) if is_date else value).alias("at")
    ).dropna()

    def to_bound(ordinal: int):
        return date_from_unix_date(lit(ordinal)) if is_date else ordinal

    filters = [
        value.between(to_bound(low - before), to_bound(high + after))
        for low, high in _collect_ranges(ordinals)
    ]
    return history.filter(reduce(or_, filters, value.isNull()))


def _collect_ranges(ordinals: DataFrame) -> list[tuple[int, int]]:
    min_max = F.min("at"), F.max("at")
    low, high = ordinals.agg(*min_max).first()
    if low is None:
        return []
    bucket = width_bucket("at", lit(low), lit(high), MAX_RANGES - 1).alias("stretch")
    return ordinals.groupBy(bucket).agg(*min_max).drop("stretch").collect()


class KeySet:
    """The distinct keys of an incoming batch, used to filter a history table.

    Keys are compared by 64-bit hash only. Up to MAX_BROADCAST_KEYS hashes are broadcast, so the history is filtered
    without a shuffle. Larger batches fall back to a shuffle join.
    """

    def __init__(self, batch: DataFrame, keys: Names):
        self._keys = as_name_list(keys)
        digests = batch.select(xxhash64(*self._keys).alias("_digest")).distinct()
        self._digests, (self._count,) = materialize_with_counts(digests, lit(True))

    def select(self, history: DataFrame) -> DataFrame:
        return self._sift(history, "left_semi")

    def reject(self, history: DataFrame) -> DataFrame:
        """Return the rows that `select` filters out."""
        return self._sift(history, "left_anti")

    def _sift(self, history: DataFrame, how: str) -> DataFrame:
        hashed_history = history.withColumn("_digest", xxhash64(*self._keys))
        can_broadcast = self._count <= MAX_BROADCAST_KEYS
        digests = broadcast(self._digests) if can_broadcast else self._digests
        return join_many_to_one(
            hashed_history, digests, "_digest", how, even_keys=can_broadcast
        ).drop("_digest")


def filter_by_keys(history: DataFrame, batch: DataFrame, keys: Names) -> DataFrame:
    """Keep rows whose key occurs in `batch`. A small history table is returned unchanged."""
    return history if is_small_input(history) else KeySet(batch, keys).select(history)


def prune_by_ids(history: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Keep rows whose id occurs in `batch`: `prune_by_range` skips files, and `filter_by_keys` filters the rest."""
    return filter_by_keys(prune_by_range(history, batch, column), batch, column)
