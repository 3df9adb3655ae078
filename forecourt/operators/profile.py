"""Table and column profiling metrics, computed with a single scan of each column."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    spark_partition_id,
    when,
)

from forecourt.operators.shape import union_all
from forecourt.sources.scratch import literal_frame

# 2^14 HyperLogLog buckets give a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14

# Each task produces a sketch. Pre-merge them in this many groups so that no single task has to merge them all.
MERGE_GROUPS = 256


def size_aggregates(df: DataFrame) -> list[Column]:
    """Build aggregate expressions for `row_count` and `null_cells`, the null count across all columns."""
    null_count_sql = " + ".join(
        f"count(*) - count(`{column}`)" for column in df.columns
    )
    return [expr("count(*) AS row_count"), expr(f"{null_count_sql} AS null_cells")]


def table_size(df: DataFrame) -> dict[str, int]:
    return df.select(size_aggregates(df)).first().asDict()


def _list_columns(tables: Mapping[str, DataFrame]) -> list[dict[str, str]]:
    """List every column with a short `id` that is shuffled in place of its table and column names."""
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    return [
        {"id": str(i), "table_name": t, "column_name": c, "data_type": d}
        for i, (t, c, d) in enumerate(columns)
    ]


def _attach_column_names(columns: list[dict[str, str]], counts: DataFrame) -> DataFrame:
    """Join the counts to their column metadata. Columns of an empty table get counts of 0."""
    schema = "id string, table_name string, column_name string, data_type string"
    return (
        literal_frame(counts.sparkSession, columns, schema)
        .join(counts, "id", "left")
        .drop("id")
        .fillna(0)
    )


def _merge_group() -> Column:
    return spark_partition_id() % MERGE_GROUPS


def profile_approx(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and blank counts and an approximate distinct count per column, without shuffling rows."""
    columns = _list_columns(tables)
    summaries = defaultdict(list)
    for column in columns:
        value = f"`{column['column_name']}`"
        blank_count = (
            f"count_if(trim({value}) = '')" if column["data_type"] == "string" else "0L"
        )
        # Hash the values first, because the HLL sketch supports few types and ignores empty strings.
        sketch = f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {SKETCH_PRECISION})"
        summary = f"struct('{column['id']}', count(*), count({value}), {blank_count}, {sketch})"
        summaries[column["table_name"]].append(summary)
    partial_counts = union_all(
        tables[table]
        .withColumn("_group", _merge_group())
        .groupBy("_group")
        .agg(expr(f"array({', '.join(summary_exprs)}) AS summary"))
        for table, summary_exprs in summaries.items()
    ).select(inline("summary").alias("id", "rows", "filled", "blanks", "sketch"))
    counts = partial_counts.groupBy("id").agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("filled")).alias("null_count"),
        F.sum("blanks").alias("blank_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    )
    return _attach_column_names(columns, counts).drop("data_type")


def profile_exact(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, distinct and character counts per column, to verify that a copy is complete.

    Columns of the same type are unpivoted and counted by value. A distinct count per column would instead shuffle every
    cell padded to the full width of its table.
    """
    columns = _list_columns(tables)
    values_by_type = defaultdict(lambda: defaultdict(list))
    for column in columns:
        value = col(column["column_name"]).alias(column["id"])
        values_by_type[column["data_type"]][column["table_name"]].append(value)
    counts = union_all(
        union_all(
            tables[table].unpivot([], values, "id", "value")
            for table, values in values_by_table.items()
        )
        .groupBy("id", "value")
        .count()
        .groupBy("id")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr(
                "sum(count * length(value)) AS chars"
                if data_type == "string"
                else "0L AS chars"
            ),
        )
        for data_type, values_by_table in values_by_type.items()
    )
    total_chars = when(col("data_type") == "string", col("chars"))
    return (
        _attach_column_names(columns, counts)
        .withColumn("total_chars", total_chars)
        .drop("chars")
    )


def find_frequent_values(
    df: DataFrame, keys: Sequence[str], column: str, min_support: float
) -> DataFrame:
    """Find the non-null values that make up at least `min_support` of a key's `filled_rows`, using a fixed-size sketch.

    `count_estimate` may be too high by up to an eighth of `min_support`, so values within that margin may also appear.
    """
    top_k = int(2 / min_support)
    max_tracked = 12 * top_k
    return (
        df.dropna(subset=column)
        .withColumn("_group", _merge_group())
        .groupBy(*keys, "_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(`{column}`, {max_tracked}) AS sketch"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("filled_rows"),
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
        .select(
            *keys,
            "filled_rows",
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")),
        )
        .filter(col("count") / col("filled_rows") >= min_support)
        .select(
            *keys,
            col("item").alias(column),
            "filled_rows",
            col("count").alias("count_estimate"),
        )
    )
