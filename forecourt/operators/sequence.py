"""Per-key running aggregates and as-of joins that avoid sorting all of a hot key's rows in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, last, lit, struct, to_date

from forecourt.functions.columns import Names, as_name_list
from forecourt.functions.temporal import hours_since_epoch
from forecourt.operators.skew import join_many_to_one


def with_preceding_max(
    df: DataFrame, keys: Names, time_column: str, value_column: str, out: str
) -> DataFrame:
    """Add the maximum of `value_column` over each key's preceding rows, or null for its first row.

    `df` must have one row per key and time, both non-null. The running maximum is computed within each hour and across
    the hourly maxima, so a window partition holds either one hour of a key's rows or one row per hour.
    """
    keys = as_name_list(keys)

    def preceding_max(column: str, partition_by: list[str], order_by: str):
        return F.max(column).over(
            Window.partitionBy(partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    hourly = df.withColumn("_hour", hours_since_epoch(time_column))
    prior_hours_max = (
        hourly.groupBy(*keys, "_hour")
        .agg(F.max(value_column).alias("_peak"))
        .select(*keys, "_hour", preceding_max("_peak", keys, "_hour").alias("_carried"))
        .dropna(subset="_carried")
    )
    return (
        hourly.join(prior_hours_max, [*keys, "_hour"], "left")
        .withColumn(
            out,
            greatest(
                "_carried", preceding_max(value_column, [*keys, "_hour"], time_column)
            ),
        )
        .select(*df.columns, out)
    )


def join_latest_event(
    df: DataFrame,
    events: DataFrame,
    key: str,
    day: str,
    order_by: Names,
    max_days: int,
    days_from: DataFrame | None = None,
) -> DataFrame:
    """As-of join: add the columns of the key's latest event on `day` or up to `max_days` earlier, or nulls if none.

    The first `order_by` column is the event time; the rest break ties in descending order. Both sides are aggregated to
    one row per key and day first, so the window size is bounded by the number of days, however many rows a key has.
    `days_from` is an optional cheaper DataFrame with every key and day in `df`, which avoids computing `df` twice.
    """
    order_columns = as_name_list(order_by)
    fields = [
        *order_columns,
        *(column for column in events.columns if column not in (key, *order_columns)),
    ]
    dated_events = events.select(
        key, to_date(order_columns[0]).alias(day), struct(*fields).alias("_event")
    )
    lookup_keys = (df if days_from is None else days_from).select(
        key, day, lit(True).alias("_asked")
    )
    daily = (
        dated_events.unionByName(lookup_keys, allowMissingColumns=True)
        .dropna(subset=[key, day])
        .groupBy(key, day)
        .agg(F.max("_event").alias("_event"), F.max("_asked").alias("_asked"))
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_events = (
        daily.withColumn(
            "_event", last("_event", ignorenulls=True).over(running_window)
        )
        .filter(
            col("_asked") & (datediff(day, col("_event")[order_columns[0]]) <= max_days)
        )
        .select(key, day, "_event.*")
    )
    return join_many_to_one(
        df, latest_events, [key, day], "left", sample_from=lookup_keys
    )
