"""Row-level comparison of two stored builds, used to verify that results are reproducible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from forecourt.functions.money import to_cents, from_cents, sum_or_zero
from forecourt.models.catalog import MARTS
from forecourt.models.sales import SALES_PERFORMANCE
from forecourt.models.service import SERVICE_REVENUE
from forecourt.operators.shape import union_all, union_labelled
from forecourt.operators.sizes import is_small_input
from forecourt.operators.skew import join_many_to_one
from forecourt.parallel import run_in_parallel
from forecourt.sources.scratch import materialize
from forecourt.sources.store import TableStore

# All other marts use their first column as the primary key.
_ROLLUP_KEYS = {
    "mart_sales_performance": SALES_PERFORMANCE.keys,
    "mart_service_revenue": SERVICE_REVENUE.keys,
}


def compare_builds(spark: SparkSession, old_dir: str, new_dir: str) -> DataFrame:
    """Run `summarize_column_changes` on every mart of two stored builds. Neither build is modified."""
    old_store = TableStore(spark, old_dir)
    new_store = TableStore(spark, new_dir)

    def compare_mart(mart: str) -> DataFrame:
        after = new_store.read(mart)
        return summarize_column_changes(
            old_store.read(mart), after, _ROLLUP_KEYS.get(mart, after.columns[:1])
        )

    return union_labelled(run_in_parallel(spark, compare_mart, MARTS), "model_name")


def summarize_column_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the number of changed values per column and, for monetary columns, the net change in the total.

    Rows are matched on their unique `keys`, and all comparisons are null-safe. The table-level counts of added, removed
    and changed rows are repeated in every output row.
    """
    is_small = is_small_input(before) and is_small_input(after)
    deltas = (_compute_row_deltas if is_small else _compute_deltas_by_digest)(
        before, after, keys
    )

    def summarize(column: str, data_type: str) -> Column:
        net_change = (
            from_cents(sum_or_zero(f"moved_in_{column}"))
            if data_type == "double"
            else lit(None).cast("double")
        )
        return struct(
            lit(column).alias("column_name"),
            *[
                sum_or_zero(metric).alias(metric)
                for metric in ("added_rows", "removed_rows", "changed_rows")
            ],
            sum_or_zero(f"changed_in_{column}").alias("changed_values"),
            net_change.alias("net_change"),
        )

    return deltas.agg(
        array(*[summarize(*column) for column in after.dtypes]).alias("all")
    ).select(inline("all"))


def _amount_columns(df: DataFrame) -> list[str]:
    return [column for column, data_type in df.dtypes if data_type == "double"]


def _compute_row_deltas(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute change flags and amount deltas for each row of a full outer join on `keys`."""
    old, new = col("old"), col("new")
    sides = [
        df.select(struct(*after.columns).alias(name))
        for name, df in (("old", before), ("new", after))
    ]
    joined = sides[0].join(
        sides[1], [old[key].eqNullSafe(new[key]) for key in keys], "full"
    )
    is_matched = old.isNotNull() & new.isNotNull()
    flags = {
        "added_rows": old.isNull(),
        "removed_rows": new.isNull(),
        "changed_rows": old != new,
    }
    flags |= {
        f"changed_in_{column}": is_matched & ~old[column].eqNullSafe(new[column])
        for column in after.columns
    }
    return joined.select(
        *[flag.cast("int").alias(name) for name, flag in flags.items()],
        *[
            (zeroifnull(to_cents(new[c])) - zeroifnull(to_cents(old[c]))).alias(
                f"moved_in_{c}"
            )
            for c in _amount_columns(after)
        ],
    )


def _compute_deltas_by_digest(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Produce the same totals as `_compute_row_deltas`, shuffling full rows only for matches that may differ.

    All other rows are compared by key and a 128-bit row digest. The digests of two equal rows XOR to zero.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        part for column in after.columns for part in (isnull(column), col(column))
    ]
    digest = [
        xxhash64(lit(seed), *hash_inputs).alias(name)
        for seed, name in enumerate(("_high", "_low"))
    ]
    old_digests = before.select(*keys, *digest, lit(True).alias("_is_old"))
    digests = old_digests.union(after.select(*keys, *digest, lit(False)))
    key_stats = digests.groupBy(*keys).agg(
        expr("count_if(_is_old) AS _old"),
        expr("count_if(NOT _is_old) AS _new"),
        expr("bit_xor(_high) | bit_xor(_low) AS _difference"),
    )
    diff_keys = materialize(
        key_stats.filter("_old != 1 OR _new != 1 OR _difference != 0").drop(
            "_difference"
        )
    )
    keys_to_compare = materialize(
        diff_keys.filter("_old > 0 AND _new > 0").select(*keys)
    )

    def filter_by_keys(df: DataFrame, how: str) -> DataFrame:
        return join_many_to_one(
            df, keys_to_compare, keys, how, nulls_equal=True, even_keys=True
        )

    def get_remaining_amounts(df: DataFrame, sign: int) -> DataFrame:
        return filter_by_keys(df, "left_anti").select(
            [
                (sign * to_cents(c)).alias(f"moved_in_{c}")
                for c in _amount_columns(after)
            ]
        )

    matched_deltas = _compute_row_deltas(
        filter_by_keys(before, "left_semi"), filter_by_keys(after, "left_semi"), keys
    )
    unmatched_counts = diff_keys.selectExpr(
        "if(_old = 0, _new, 0) AS added_rows", "if(_new = 0, _old, 0) AS removed_rows"
    )
    amount_deltas = (
        [get_remaining_amounts(before, -1), get_remaining_amounts(after, 1)]
        if _amount_columns(after)
        else []
    )
    return union_all([matched_deltas, unmatched_counts, *amount_deltas])
