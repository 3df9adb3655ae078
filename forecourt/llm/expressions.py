"""Column expressions over per-document arrays. All run in subquadratic time in the document length."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column | str, pattern: str = WORD) -> Column:
    return regexp_count(null_to_empty(text), lit(pattern)).cast("long")


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return shiftrightunsigned(hash_value, 11) / 2.0**53


def record(**fields: Column) -> Column:
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it per element inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def index_range(size: Column) -> Column:
    """Return the indices in [0, size), or an empty array if `size` is zero or negative."""
    return when(size > 0, sequence(lit(0), size - 1)).otherwise(array())


def total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan by stride doubling. Appending one element at a time would be quadratic."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            index_range(length(F.bin(F.size(initial)))), initial, scan_step
        )

    return let(values, scan)


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap.

    Each struct must begin with `start` and `end`. Any other fields are taken from the first span in each merged group.
    """

    def merge(ordered: Column, max_ends: Column) -> Column:
        group_starts = F.filter(
            index_range(F.size(ordered)),
            lambda i: (i == 0) | (ordered[i]["start"] >= get(max_ends, i - 1)),
        )

        def merge_groups(start_indices: Column) -> Column:
            def last_index(n: Column) -> Column:
                return coalesce(get(start_indices, n + 1), F.size(ordered)) - 1

            return transform(
                start_indices,
                lambda i, n: ordered[i].withField("end", max_ends[last_index(n)]),
            )

        return let(group_starts, merge_groups)

    return let(
        sort_array(spans),
        lambda ordered: let(
            prefix_scan(ordered["end"], greatest),
            lambda max_ends: merge(ordered, max_ends),
        ),
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the text of each span.

    Slices fixed-width UTF-32 bytes, because `substring` on a string would scan from the beginning for every span.
    """

    def extract(encoded: Column, span: Column) -> Column:
        span_bytes = substring(
            encoded, span["start"] * 4 + 1, (span["end"] - span["start"]) * 4
        )
        return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda encoded: transform(spans, lambda span: extract(encoded, span)),
    )
