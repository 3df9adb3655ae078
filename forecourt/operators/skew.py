"""The skew-tolerant many-to-one join used by the other operators.

Standing orders, walk-in accounts, placeholders and nulls make hot keys common. Adaptive query execution alone is not
enough: it only handles skew when neither side of the join was just aggregated and nothing reuses its partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from forecourt.functions.columns import Names, as_name_list
from forecourt.operators.sizes import (
    plan_hash,
    is_small_input,
    get_shuffle_partitions,
    will_broadcast,
)

SAMPLE_FRACTION = 0.01

# The hot key threshold and the target salt bucket size, both as fractions of an average shuffle partition.
HOT_KEY_LOAD = 1 / 2
SALT_BUCKET_LOAD = 1 / 8

# Very small inputs skip salting. This growth factor leaves headroom for rows added by upstream explodes.
EXPLODE_ALLOWANCE = 10

# Number of sample results to cache, so that a run samples each table and key only once.
SAMPLE_CACHE_SIZE = 256

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def join_many_to_one(
    df: DataFrame,
    other: DataFrame,
    on: Names,
    how: str = "inner",
    *,
    nulls_equal: bool = False,
    matched: str | None = None,
    sample_from: DataFrame | None = None,
    even_keys: bool = False,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `other`, which has one or a few rows per key.

    The result has the columns of `df` followed by the non-key columns of `other`. If `other` is under Spark's
    broadcast threshold, there is no shuffle and skew is harmless. Otherwise, the join keys are sampled eagerly. Rows
    with a hot key are salted on the first column of `df`, usually its id, and the matching rows of `other` are
    replicated to every salt bucket. Sampling only affects partitioning: every row is still joined.

    nulls_equal: use null-safe equality, so that null keys match each other.
    matched: name of a flag column to add, indicating whether a non-null key found a match.
    sample_from: a cheaper DataFrame with a similar key distribution, usually the table that `df` was derived from.
    even_keys: skip hot key detection because each key is known to have only a few rows in `df`.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    keys = as_name_list(on)
    if not (
        even_keys or is_small_input(df, EXPLODE_ALLOWANCE) or will_broadcast(other)
    ):
        fingerprint = _fingerprint(df, other, keys)
        hot_keys, can_salt_by_id = find_hot_keys(
            df if sample_from is None else sample_from, fingerprint, df.columns[0]
        )
        if hot_keys:
            num_buckets = _salt_bucket_count(fingerprint, hot_keys)
            # The salt is never random, so a retried task assigns each row to the same bucket. The partition id is only
            # used to separate rows that share an id, because it blocks predicate pushdown.
            salt_columns = (
                [df.columns[0]]
                if can_salt_by_id
                else [df.columns[0], spark_partition_id()]
            )
            df = df.withColumn("_salt", pmod(F.hash(*salt_columns), num_buckets))
            other = other.withColumn(
                "_salt", explode(sequence(lit(0), num_buckets - 1))
            )
            keys.append("_salt")
    right_keys = {key: f"_their_{key}" for key in keys}
    operator = "<=>" if nulls_equal else "="
    condition = expr(
        " AND ".join(
            f"`{left}` {operator} `{right}`" for left, right in right_keys.items()
        )
    )
    joined = df.join(other.withColumnsRenamed(right_keys), condition, how)
    if matched:
        joined = joined.withColumn(matched, isnotnull(right_keys[keys[0]]))
    return joined.drop("_salt", *right_keys.values())


def find_hot_keys(
    df: DataFrame, fingerprint: Column, id_column: str
) -> tuple[dict[int, int], bool]:
    """Return the salt bucket count (a power of two) per hot key fingerprint, and whether salting by id is sufficient.

    At most two keys per shuffle partition can be hot, which bounds the data collected to the driver. Sampling error, or
    a key that has become hot since the same plan was sampled, only makes the join less balanced.
    """
    id_hash = F.hash(id_column) if id_column in df.columns else lit(0)
    sampled = df.select(fingerprint.alias("key"), id_hash.alias("row")).sample(
        fraction=SAMPLE_FRACTION, seed=0
    )
    return _hot_keys_in(
        _Sample(plan_hash(sampled), get_shuffle_partitions(df), sampled)
    )


@dataclass(frozen=True)
class _Sample:
    plan_hash: int
    partitions: int
    rows: DataFrame = field(compare=False)


@lru_cache(SAMPLE_CACHE_SIZE)
def _hot_keys_in(sample: _Sample) -> tuple[dict[int, int], bool]:
    most_frequent = sample.rows.rollup("key", "row").count().orderBy(desc("count"))
    counts = most_frequent.take(2 * int(sample.partitions / HOT_KEY_LOAD) + 1)
    total = max((count for *_, count in counts), default=0)
    loads = [
        (key, id_hash, count / total * sample.partitions)
        for key, id_hash, count in counts
        if key is not None
    ]
    hot = [(key, id_hash, load) for key, id_hash, load in loads if load >= HOT_KEY_LOAD]
    buckets = {
        key: 2 ** math.ceil(math.log2(load / SALT_BUCKET_LOAD))
        for key, id_hash, load in hot
        if id_hash is None
    }
    return buckets, len(buckets) == len(hot)


def _fingerprint(df: DataFrame, other: DataFrame, keys: list[str]) -> Column:
    """Hash the join keys after casting to a common type, so both sides hash alike even if one has a narrower type."""
    common_schema = df.select(keys).union(other.select(keys)).schema
    return xxhash64(*[col(field.name).cast(field.dataType) for field in common_schema])


def _salt_bucket_count(fingerprint: Column, hot_keys: Mapping[int, int]) -> Column:
    keys_by_count = defaultdict(list)
    for key, count in hot_keys.items():
        keys_by_count[count].append(key)
    return coalesce(
        *[when(fingerprint.isin(keys), count) for count, keys in keys_by_count.items()],
        lit(1),
    )
