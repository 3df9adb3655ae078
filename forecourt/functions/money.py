"""Exact money arithmetic.

Tables store money as doubles with cent precision. Floating-point sums depend on row order, so every job computes in
integer cents and converts back once for its output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nullif,
    rint,
    shiftright,
    when,
)

from forecourt.functions.columns import ColumnOrName, as_column


def to_cents(amount: ColumnOrName | float) -> Column:
    """Convert a column or literal amount to integer cents."""
    if isinstance(amount, int | float):
        return lit(round(amount * 100))
    return rint(as_column(amount) * 100).cast("long")


def from_cents(amount_in_cents: ColumnOrName) -> Column:
    return as_column(amount_in_cents) / 100


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 if there are no non-null values."""
    return coalesce(
        F.sum(value if where is None else when(where, as_column(value))), lit(0)
    )


def extended_cents(quantity: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Return quantity times unit price in cents, preserving the sign."""
    return as_column(quantity) * to_cents(unit_price)


def average_cents(total_cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean in whole cents, rounding half away from zero, or null if `count` is 0."""
    total = as_column(total_cents)
    divisor = nullif(count, lit(0))
    half = shiftright(divisor, 1)
    return call_function(
        "div", when(total < 0, total - half).otherwise(total + half), divisor
    )
