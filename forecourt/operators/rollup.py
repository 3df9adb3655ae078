"""Exact monetary aggregations by parent key and by month."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import Names, as_name_list
from forecourt.functions.money import average_cents, to_cents, from_cents
from forecourt.operators.standardize import bucket_months


def sum_by(
    df: DataFrame,
    keys: Names,
    amount: str,
    where: Column | None = None,
    out: str | None = None,
) -> DataFrame:
    """Sum `amount` per key over the rows matching `where`. The sum is null if all of a key's amounts are null."""
    filtered = df if where is None else df.filter(where)
    return filtered.groupBy(as_name_list(keys)).agg(
        from_cents(F.sum(to_cents(amount))).alias(out or amount)
    )


@dataclass(frozen=True)
class Rollup:
    """Monthly rollup definition. `time`, `dimensions` and `amount` name input columns; the rest name output columns."""

    time: str
    dimensions: tuple[str, ...]
    amount: str
    month: str = "month"
    count: str = "row_count"
    total: str = "total"
    average: str = "average"

    @property
    def keys(self) -> list[str]:
        return [self.month, *self.dimensions]


def monthly_rollup(df: DataFrame, rollup: Rollup) -> DataFrame:
    """Compute the row count, total and average (to the cent) by month and dimensions. Nulls form their own groups."""
    total_cents = F.sum(to_cents(rollup.amount))
    return (
        bucket_months(df, rollup.time, rollup.month)
        .groupBy(rollup.keys)
        .agg(
            F.count("*").alias(rollup.count),
            from_cents(total_cents).alias(rollup.total),
            from_cents(average_cents(total_cents, F.count(rollup.amount))).alias(
                rollup.average
            ),
        )
    )
