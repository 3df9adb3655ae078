"""Operators to remove, group and flag duplicate rows by key. Key comparisons are null-safe.

Each operator uses an aggregation rather than a window function: a window sends a whole group to one task, while
partial aggregation reduces it to one row per input partition before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull

from forecourt.functions.columns import Names, as_name_list
from forecourt.operators.sizes import is_small_input, materialize_if_needed
from forecourt.operators.skew import join_many_to_one

_DIGEST_COLUMNS = ["_digest_high", "_digest_low"]


def _with_compact_key(df: DataFrame, keys: Names) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame and its grouping columns, using a 128-bit digest if the key has multiple string columns.

    Shuffling a name and address costs several times as much as a digest. The collision probability across a trillion
    distinct keys is about one in 10^15.
    """
    keys, dtypes = as_name_list(keys), dict(df.dtypes)
    if [dtypes[key] for key in keys].count("string") < 2:
        return df, keys
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"isnull(`{key}`), `{key}`" for key in keys)
    return (
        df.withColumns(
            {
                column: expr(f"xxhash64({seed}, {hash_args})")
                for seed, column in enumerate(_DIGEST_COLUMNS)
            }
        ),
        _DIGEST_COLUMNS,
    )


def keep_first(df: DataFrame, keys: Names, order_by: str) -> DataFrame:
    """Keep the row with the lowest `order_by` for each key. `order_by` must not be null. Reads `df` once."""
    keys = as_name_list(keys)
    aggregates = [
        expr(f"min_by(`{c}`, `{order_by}`) AS `{c}`")
        for c in df.columns
        if c not in keys
    ]
    return df.groupBy(keys).agg(*aggregates).select(df.columns)


def get_min_ids(df: DataFrame, keys: Names, id_column: str) -> DataFrame:
    """Return the minimum id for each key."""
    keyed, compact_key = _with_compact_key(df, keys)
    return (
        keyed.groupBy(compact_key)
        .agg(F.min(id_column).alias(id_column))
        .select(id_column)
    )


def deduplicate_by_min_id(df: DataFrame, keys: Names, id_column: str) -> DataFrame:
    """Keep the row with the minimum id per key. An alternative to `keep_first` for wide stored tables with unique ids.

    Reads the table twice, but avoids comparing wide rows and lets downstream filters be pushed down to the scan.
    """
    return join_many_to_one(
        df, get_min_ids(df, keys, id_column), id_column, "left_semi", even_keys=True
    )


def find_duplicate_keys(
    df: DataFrame, keys: Names, *aggregates: Column, count: str = "row_count"
) -> DataFrame:
    """Return the keys that occur more than once, with their row counts and any additional `aggregates`."""
    return (
        df.groupBy(as_name_list(keys))
        .agg(F.count("*").alias(count), *aggregates)
        .filter(col(count) > 1)
    )


def assign_canonical_id(
    df: DataFrame,
    match_keys: Names,
    id_column: str,
    out: str,
    flag: str | None = None,
    sample_from: DataFrame | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add the minimum id among rows with the same key, and optionally a `flag` marking rows that have duplicates.

    keys_from: the source table of `df`, with the same keys and a unique id as its first column. If given, groups are
        computed from ids and keys alone and joined back by id, which avoids shuffling wide rows by the match key.
    """
    with_min_id = _with_group_aggregate(
        df, match_keys, F.min(id_column).alias(out), sample_from, keys_from
    )
    duplicate_flag = {flag: isnotnull(out)} if flag else {}
    return with_min_id.withColumns({out: coalesce(out, id_column), **duplicate_flag})


def flag_duplicates(
    df: DataFrame,
    keys: Names,
    flag: str,
    sample_from: DataFrame | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Flag every row with a duplicate key, including the first. For `keys_from`, see `assign_canonical_id`."""
    with_count = _with_group_aggregate(
        df, keys, F.count("*").alias(flag), sample_from, keys_from
    )
    return with_count.withColumn(flag, isnotnull(flag))


def _with_group_aggregate(
    df: DataFrame,
    keys: Names,
    aggregate: Column,
    sample_from: DataFrame | None,
    keys_from: DataFrame | None,
) -> DataFrame:
    """Add an aggregate over the rows with the same key, or null if the key is unique."""
    if keys_from is not None and not is_small_input(keys_from):
        return _with_group_aggregate_by_id(df, keys, aggregate, keys_from)
    sample_from = keys_from if sample_from is None else sample_from
    keyed, compact_key = _with_compact_key(df, keys)
    sample = None if sample_from is None else _with_compact_key(sample_from, keys)[0]
    groups = find_duplicate_keys(keyed, compact_key, aggregate, count="_rows").drop(
        "_rows"
    )
    joined = join_many_to_one(
        keyed,
        groups,
        compact_key,
        "left",
        nulls_equal=compact_key != _DIGEST_COLUMNS,
        sample_from=sample,
    )
    return joined.drop(*_DIGEST_COLUMNS)


def _with_group_aggregate_by_id(
    df: DataFrame, keys: Names, aggregate: Column, source: DataFrame
) -> DataFrame:
    id_column = source.columns[0]
    keyed, compact_key = _with_compact_key(source, keys)
    source_keys = keyed.select(id_column, *compact_key)
    # Use an inner join: Spark would push a semi join below the digest projection and shuffle the full strings.
    matched = source_keys.join(df.select(id_column), id_column)
    groups = find_duplicate_keys(matched, compact_key, aggregate, count="_rows").drop(
        "_rows"
    )
    duplicates = join_many_to_one(
        matched,
        groups,
        compact_key,
        nulls_equal=compact_key != _DIGEST_COLUMNS,
        sample_from=source_keys,
    )
    return join_many_to_one(
        df,
        materialize_if_needed(duplicates.drop(*compact_key)),
        id_column,
        "left",
        even_keys=True,
    )
