"""Column helpers shared by the expression and operator modules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, map_from_arrays, try_element_at

ColumnOrName = Column | str
Names = str | Sequence[str]


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def as_name_list(names: Names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def lookup_value(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up `key` in a small mapping, returning null if it is not found."""
    if not mapping:
        return lit(None).cast("string")
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )
