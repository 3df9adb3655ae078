"""Helpers for adding results to a document DataFrame while avoiding column collisions and unnecessary text shuffles."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import wraps
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from forecourt.session import session_defaults
from forecourt.sources.scratch import materialize_with_counts

# Only 64-bit values are ever broadcast, so this is 16 MB.
MAX_BROADCAST_KEYS = 2_000_000


def releasing_shuffles(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Enable eager shuffle file cleanup for an operator that materializes each of its steps.

    Shuffle files otherwise remain until garbage collection, so the disk would have to hold every step's files at once.
    """

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs) -> DataFrame:
        with session_defaults(
            docs.sparkSession,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            return operator(docs, *args, **kwargs)

    return wrapper


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a column name that does not collide with any column of `df`, ignoring case."""
    existing = {name.lower() for name in df.columns}
    return next(
        name
        for name in (f"_{prefix}_{suffix}" for suffix in count())
        if name not in existing
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once and add each of its fields as a column."""
    tmp_col = unique_column_name(df, "record")
    tmp_df = df.withColumn(tmp_col, struct)
    return tmp_df.withColumns(
        {field: col(tmp_col)[field] for field in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def row_key(id_col: str, text_col: str) -> Column:
    """Build a join key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    return F.struct(col(id_col).alias("id"), xxhash64(text_col).alias("variant"))


@dataclass(frozen=True)
class KeyedRows:
    """A materialized lookup table with a `key` column and a known row count, for joining to a much larger table.

    Up to MAX_BROADCAST_KEYS rows, key hashes are broadcast to filter the large table without a shuffle. Above that, a
    shuffle join is used and adaptive query execution handles skewed keys. Both strategies return the same rows.
    """

    rows: DataFrame
    size: int

    @classmethod
    def store(cls, rows: DataFrame) -> "KeyedRows":
        materialized, (size,) = materialize_with_counts(rows, lit(True))
        return cls(materialized, size)

    @property
    def is_small(self) -> bool:
        return self.size <= MAX_BROADCAST_KEYS

    def matching(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows of `df` whose integer key is in this table (left semi join)."""
        return self._sift(df, key, col("key"), "left_semi")

    def others(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows of `df` whose integer key is null or not in this table (left anti join)."""
        return self._sift(df, key, col("key"), "left_anti")

    def attach(
        self, df: DataFrame, key: Column, name: str, how: str = "left"
    ) -> DataFrame:
        """Join this table to `df` on a key of any type, adding the matching row as the struct column `name`."""
        lookup = self.rows.select(F.struct("*").alias(name))
        join_condition = key == col(name)["key"]
        if not self.is_small:
            return df.join(lookup, join_condition, how)
        key_hashes = xxhash64(key), xxhash64("key")
        joined = self._sift(df, *key_hashes, "left_semi").join(
            lookup, join_condition, how
        )
        if how == "inner":
            return joined
        return joined.union(
            self._sift(df, *key_hashes, "left_anti").withColumn(name, lit(None))
        )

    def _sift(
        self, df: DataFrame, left_key: Column, right_key: Column, how: str
    ) -> DataFrame:
        key_col = unique_column_name(df, "key")
        keys = self.rows.select(right_key.alias(key_col))
        return df.join(
            broadcast(keys) if self.is_small else keys, left_key == col(key_col), how
        )
