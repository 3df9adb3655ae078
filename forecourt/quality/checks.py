"""Generic data quality checks. Each check returns its violations and passes if there are none.

    Positive("sale_price").violations(sales)
    AcceptedValues("is_valid_email", [True], where="email IS NOT NULL", severity=WARN).violations(customers)

Nulls pass every check except `NotNull`. `where` restricts a check to the rows that match a SQL predicate.
"""

from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import date
from typing import Any, ClassVar, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, isnull

from forecourt.functions.temporal import date_literal
from forecourt.functions.text import is_phone_number
from forecourt.operators.dedup import find_duplicate_keys
from forecourt.operators.integrity import find_orphans

PASS, WARN, ERROR = "pass", "warn", "error"


class Tables(Protocol):
    """A lookup of DataFrames by table name, such as a dict or a warehouse."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class ColumnCheck:
    """Base class for column checks. A row-level check only needs to define `kind` and `condition`."""

    kind: ClassVar[str]
    column: str
    _: KW_ONLY
    where: str | None = None
    severity: str = ERROR

    def condition(self) -> Column:
        """Return a predicate matching the violating rows, or the candidate rows if the check compares across rows."""
        raise NotImplementedError

    def suspects(self) -> Column:
        return self.condition() & expr(self.where) if self.where else self.condition()

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.suspects())


@dataclass(frozen=True)
class NotNull(ColumnCheck):
    """Reports rows whose value is null. Empty strings pass."""

    kind = "not_null"

    def condition(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class Positive(ColumnCheck):
    """Reports rows whose value is zero or negative."""

    kind = "positive_value"

    def condition(self) -> Column:
        return col(self.column) <= 0


@dataclass(frozen=True)
class PhoneFormat(ColumnCheck):
    """Reports rows whose value is not exactly ten digits."""

    kind = "valid_phone_format"

    def condition(self) -> Column:
        return ~is_phone_number(self.column)


@dataclass(frozen=True)
class NoFutureDate(ColumnCheck):
    """Reports rows dated after the start (00:00) of `as_of`."""

    kind = "no_future_date"
    as_of: date

    def condition(self) -> Column:
        return col(self.column) > date_literal(self.as_of)


@dataclass(frozen=True)
class Unique(ColumnCheck):
    """Reports each duplicate value with its row count."""

    kind = "unique"

    def condition(self) -> Column:
        return isnotnull(self.column)

    def violations(self, df: DataFrame) -> DataFrame:
        return find_duplicate_keys(
            super().violations(df), self.column, count="n_records"
        )


@dataclass(frozen=True)
class AcceptedValues(ColumnCheck):
    """Reports each value that is not in `values`, with its row count."""

    kind = "accepted_values"
    values: Sequence[Any]

    def condition(self) -> Column:
        return isnotnull(self.column) & ~col(self.column).isin(*self.values)

    def violations(self, df: DataFrame) -> DataFrame:
        return (
            super()
            .violations(df)
            .groupBy(self.column)
            .agg(count("*").alias("n_records"))
        )


@dataclass(frozen=True)
class Relationship(ColumnCheck):
    """Reports rows whose foreign key has no match in table `to`. The parent key `field` defaults to `column`."""

    kind = "relationships"
    to: str
    field: str | None = None

    def condition(self) -> Column:
        return isnotnull(self.column)

    def violations(self, df: DataFrame, parent: DataFrame) -> DataFrame:
        return find_orphans(super().violations(df), parent, self.column, self.field)


@dataclass(frozen=True)
class Check:
    """A named check with a severity. `find` takes the tables listed in `reads` and returns the violations."""

    name: str
    severity: str
    reads: tuple[str, ...]
    find: Callable[..., DataFrame]
    on_column: ColumnCheck | None = None

    def violations(self, tables: Tables) -> DataFrame:
        return self.find(*(tables[name] for name in self.reads))

    def status(self, failure_count: int) -> str:
        return self.severity if failure_count else PASS


def build_model_checks(model: str, *column_checks: ColumnCheck) -> list[Check]:
    """Attach column checks to a model, naming each `model.column.kind`."""
    return [
        Check(
            name=f"{model}.{check.column}.{check.kind}",
            severity=check.severity,
            reads=(model, check.to) if isinstance(check, Relationship) else (model,),
            find=check.violations,
            on_column=check,
        )
        for check in column_checks
    ]
