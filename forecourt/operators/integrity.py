"""Referential integrity operators: drop, list or flag orphan rows, or set their foreign keys to null.

A null key never matches a parent. `pk` is the parent's key column and defaults to `fk`. Every operator uses
`join_many_to_one` and forwards `sample_from` to it.

A large parent cannot be broadcast, but the orphan keys usually can. Given `keys_from`, a DataFrame that is cheap to
read and contains every key of `df`, an operator eagerly computes the orphan keys from the key columns alone and joins
only those, which avoids shuffling full rows. If there are many orphan keys, that join still needs a shuffle.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from forecourt.functions.columns import Names, as_name_list
from forecourt.operators.sizes import (
    is_small_input,
    materialize_if_needed,
    will_broadcast,
)
from forecourt.operators.skew import join_many_to_one


def _parent_keys(parent: DataFrame, fk: str, pk: str | None) -> DataFrame:
    return parent.select(pk or fk).toDF(fk)


def _find_missing_or_duplicate_keys(
    keys_from: DataFrame | None, parent_keys: DataFrame, fk: str
) -> DataFrame | None:
    """Return foreign keys whose `_parents` count is not 1, or None without `keys_from` or if a direct join is cheap."""
    if keys_from is None or is_small_input(keys_from) or will_broadcast(parent_keys):
        return None
    child_rows = keys_from.select(fk, lit(False).alias("_is_parent"))
    parent_rows = parent_keys.select(fk, lit(True))
    aggregates = count_if("_is_parent").alias("_parents"), bool_and("_is_parent").alias(
        "_is_unused"
    )
    key_counts = (
        child_rows.union(parent_rows).filter(isnotnull(fk)).groupBy(fk).agg(*aggregates)
    )
    return materialize_if_needed(
        key_counts.filter("_parents != 1 AND NOT _is_unused").drop("_is_unused")
    )


def drop_orphans(
    df: DataFrame,
    parent: DataFrame,
    fk: str,
    pk: str | None = None,
    sample_from: DataFrame | None = None,
    keys_from: DataFrame | None = None,
    even_keys: bool = False,
) -> DataFrame:
    """Keep the rows whose foreign key exists in `parent`."""
    parent_keys = _parent_keys(parent, fk, pk)
    violations = _find_missing_or_duplicate_keys(keys_from, parent_keys, fk)
    if violations is None:
        return join_many_to_one(
            df,
            parent_keys,
            fk,
            "left_semi",
            sample_from=sample_from,
            even_keys=even_keys,
        )
    non_null_rows = df.filter(isnotnull(fk))
    orphan_keys = violations.filter("_parents = 0").select(fk)
    return join_many_to_one(
        non_null_rows,
        orphan_keys,
        fk,
        "left_anti",
        sample_from=sample_from,
        even_keys=even_keys,
    )


def find_orphans(
    df: DataFrame,
    parent: DataFrame,
    fk: str,
    pk: str | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that `drop_orphans` drops, including those with a null foreign key."""
    return join_many_to_one(
        df, _parent_keys(parent, fk, pk), fk, "left_anti", sample_from=sample_from
    )


def cascade_drop(
    child: DataFrame, parent: DataFrame, grandparent: DataFrame, keys: tuple[str, str]
) -> DataFrame:
    """Drop child rows whose parent is missing or orphaned. `keys` holds the child's foreign key, then the parent's."""
    child_fk, parent_fk = keys
    return drop_orphans(
        child, drop_orphans(parent, grandparent, parent_fk), child_fk, keys_from=child
    )


def flag_known(
    df: DataFrame,
    parent: DataFrame,
    fk: str,
    flag: str,
    pk: str | None = None,
    sample_from: DataFrame | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a non-null flag for whether the foreign key exists in `parent`. Parent keys must be unique."""
    parent_keys = _parent_keys(parent, fk, pk)
    violations = _find_missing_or_duplicate_keys(keys_from, parent_keys, fk)
    if violations is None:
        return join_many_to_one(
            df, parent_keys, fk, "left", matched=flag, sample_from=sample_from
        )
    # Reproduce the direct join's fan-out for duplicate parent keys, so the result does not depend on table size.
    has_parent = expr("explode(array_repeat(_parents > 0, int(greatest(_parents, 1))))")
    joined = join_many_to_one(
        df,
        violations.select(fk, has_parent.alias(flag)),
        fk,
        "left",
        sample_from=sample_from,
    )
    return joined.withColumn(flag, coalesce(flag, isnotnull(fk)))


def null_orphans(
    df: DataFrame,
    parent: DataFrame,
    fk: str,
    pk: str | None = None,
    sample_from: DataFrame | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Set an optional foreign key to null where it has no parent, keeping all rows. Parent keys must be unique."""
    flagged = flag_known(df, parent, fk, "_known", pk, sample_from, keys_from)
    return flagged.withColumn(fk, when(col("_known"), col(fk))).drop("_known")


def flag_exists(
    df: DataFrame,
    other: DataFrame,
    join_key: Names,
    flag: str,
    where: Column | None = None,
    even_keys: bool = False,
    expected: Column | None = None,
) -> DataFrame:
    """Add a non-null flag for whether any row of `other` has the same join key and satisfies `where`.

    Set `even_keys` if the keys of `df` are unique, to skip hot key detection. `expected` predicts the flag from the
    row's own columns. It does not affect the result, but full rows are then joined only to the mispredicted keys.
    """
    keys = as_name_list(join_key)
    existing_keys = (
        (other if where is None else other.filter(where)).select(keys).distinct()
    )
    if expected is None or is_small_input(df) or will_broadcast(existing_keys):
        return join_many_to_one(
            df, existing_keys, keys, "left", matched=flag, even_keys=even_keys
        )
    prediction = reduce(and_, map(isnotnull, keys), expected.eqNullSafe(True))
    with_prediction = df.select(*keys, prediction.alias("_guess"))
    flagged = join_many_to_one(
        with_prediction, existing_keys, keys, "left", matched=flag, even_keys=even_keys
    )
    mismatches = materialize_if_needed(
        flagged.filter(col(flag) != col("_guess")).drop("_guess").distinct()
    )
    return join_many_to_one(
        df, mismatches, keys, "left", even_keys=even_keys
    ).withColumn(flag, coalesce(flag, prediction))
