"""Count failures for many checks in a single pass.

One query per check would rescan each model, and recompute each view, for every check. Instead, each model is scanned
once and emits a small entry per row and applicable check. One aggregation by check and value then evaluates every check
type: a value is a duplicate if it has multiple entries, and an orphan if it has none from the parent table. Entries are
partially aggregated before the shuffle, so a hot key costs one row per task. Entries from large models are also
aggregated before the union: unioned joins share one stage's few tasks, which can put all of a table's ids in one task.

Ids make up most of the entries and gain little from partial aggregation, so they are encoded as bitmaps, with 64
consecutive ids per word. A word has no duplicates if its bit count equals its row count, and no orphans if all of its
bits are also set in the parent's word. Bitmaps can prove that a check passes but cannot always count its failures, in
which case the check falls back to a separate query. High-cardinality checks, which would need an entry for every row
of a large table, always run separately.
"""

from collections import defaultdict
from collections.abc import Sequence
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    col,
    count,
    expr,
    inline,
    isnotnull,
    when,
)
from pyspark.sql.types import IntegralType

from forecourt.operators.shape import union_all
from forecourt.operators.sizes import is_small_input
from forecourt.parallel import run_in_parallel
from forecourt.quality.checks import (
    ERROR,
    AcceptedValues,
    Check,
    Relationship,
    Tables,
    Unique,
)

_VALUE_KEY = ("check", "number", "text")
_MERGE_AGGREGATES = {"rows": F.sum, "own": bit_or, "parents": bit_or, "odd": bit_xor}


class _FailureUnit(Enum):
    """The unit in which a check's failures are counted."""

    ROWS = auto()
    VALUES = auto()
    REPEATED_VALUES = auto()
    REPEATED_IDS = auto()
    ORPHANS = auto()
    ORPHANED_IDS = auto()


def count_failures(tables: Tables, checks: Sequence[Check]) -> dict[str, int]:
    """Return the violation count per check. Column checks are batched into one job; the others run concurrently."""
    checks_by_name = {check.name: check for check in checks}
    if len(checks_by_name) < len(checks):
        raise ValueError("check names must be unique")
    if not checks:
        return {}
    frames = {name: tables[name] for check in checks for name in check.reads}
    spark = frames[checks[0].reads[0]].sparkSession

    def count_violations(name: str) -> int:
        return checks_by_name[name].violations(frames).count()

    def run_business_rules() -> dict[str, int]:
        return run_in_parallel(
            spark,
            count_violations,
            [check.name for check in checks if not check.on_column],
        )

    def run_column_checks() -> dict[str, int]:
        column_checks = [check for check in checks if check.on_column]
        batched_checks = [
            check for check in column_checks if not _is_high_cardinality(frames, check)
        ]
        batch_counts = (
            _count_in_single_pass(frames, batched_checks) if batched_checks else {}
        )
        return batch_counts | run_in_parallel(
            spark,
            count_violations,
            [check.name for check in column_checks if check.name not in batch_counts],
        )

    results = run_in_parallel(
        spark, lambda func: func(), (run_column_checks, run_business_rules)
    )
    return results[run_column_checks] | results[run_business_rules]


def _count_in_single_pass(tables: Tables, checks: Sequence[Check]) -> dict[str, int]:
    """Count column check failures in one aggregation, omitting checks whose exact count cannot be determined."""

    def has_failure_unit(unit: _FailureUnit) -> Column:
        return col("check").isin(
            [
                i
                for i, check in enumerate(checks)
                if _get_failure_unit(tables, check) is unit
            ]
        )

    row_count = col("rows")
    id_bits = col("own")
    parent_bits = col("parents")
    # An id that occurs twice cancels out in the XOR. If these ids account for all extra rows, the count is exact.
    duplicate_count = bit_count(id_bits) - bit_count("odd")
    failures = (
        when(has_failure_unit(_FailureUnit.VALUES), 1)
        .when(
            has_failure_unit(_FailureUnit.REPEATED_VALUES), (row_count > 1).cast("long")
        )
        .when(
            has_failure_unit(_FailureUnit.REPEATED_IDS),
            when(row_count == bit_count(id_bits) + duplicate_count, duplicate_count),
        )
        .when(
            has_failure_unit(_FailureUnit.ORPHANS),
            when(parent_bits == 0, row_count).otherwise(0),
        )
        .when(
            has_failure_unit(_FailureUnit.ORPHANED_IDS),
            when(id_bits.bitwiseAND(parent_bits) == id_bits, 0),
        )
        .otherwise(row_count)
    )
    failures_by_value = _combine_entries(_entries(tables, checks)).select(
        "check", failures.alias("failures")
    )
    failures_by_check = failures_by_value.filter("failures IS DISTINCT FROM 0").groupBy(
        "check"
    )
    counts = dict(
        failures_by_check.agg(
            when(count("failures") == count("*"), F.sum("failures"))
        ).collect()
    )
    return {
        check.name: counts.get(i, 0)
        for i, check in enumerate(checks)
        if counts.get(i, 0) is not None
    }


def _checked_columns(check: Check) -> list[tuple[str, str]]:
    """Return the checked (model, column) pair, followed by the parent's pair for a relationship check."""
    column_check = check.on_column
    columns = [(check.reads[0], column_check.column)]
    return (
        [*columns, (column_check.to, column_check.field or column_check.column)]
        if isinstance(column_check, Relationship)
        else columns
    )


def _has_integer_columns(tables: Tables, check: Check) -> bool:
    return all(
        isinstance(tables[model].schema[column].dataType, IntegralType)
        for model, column in _checked_columns(check)
    )


def _get_failure_unit(tables: Tables, check: Check) -> _FailureUnit:
    match check.on_column:
        case Unique():
            return (
                _FailureUnit.REPEATED_IDS
                if _has_integer_columns(tables, check)
                else _FailureUnit.REPEATED_VALUES
            )
        case AcceptedValues():
            return _FailureUnit.VALUES
        case Relationship():
            # Skip bitmaps for warnings: they are expected to have failures, which would force a second query.
            return (
                _FailureUnit.ORPHANED_IDS
                if check.severity == ERROR and _has_integer_columns(tables, check)
                else _FailureUnit.ORPHANS
            )
    return _FailureUnit.ROWS


def _is_high_cardinality(tables: Tables, check: Check) -> bool:
    """Return whether the check may have too many distinct values for a task to hold alongside those of other checks."""
    groups_by_value = _get_failure_unit(tables, check) in (
        _FailureUnit.REPEATED_VALUES,
        _FailureUnit.ORPHANS,
    )
    return groups_by_value and not all(
        is_small_input(tables[model]) for model in check.reads
    )


def _entries(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Build entries for all checks. Values go in `number` or `text`; ids become a word index (`number`) and a `bit`."""
    entries_by_model = defaultdict(list)
    for index, check in enumerate(checks):
        unit = _get_failure_unit(tables, check)
        for is_parent, (model, column) in enumerate(_checked_columns(check)):
            number, text, bit = "NULL", "NULL", "1L"
            if unit in (_FailureUnit.REPEATED_IDS, _FailureUnit.ORPHANED_IDS):
                number = f"shiftright(`{column}`, 6)"
                bit = f"shiftleft(1L, int(`{column}` & 63))"
            elif unit is not _FailureUnit.ROWS:
                number, text = (
                    (f"`{column}`", text)
                    if _has_integer_columns(tables, check)
                    else (number, f"`{column}`")
                )
            entry = expr(
                f"struct({index}, bigint({number}), string({text}), {bit}, {bool(is_parent)})"
            )
            entries_by_model[model].append(
                when(
                    isnotnull(column) if is_parent else check.on_column.suspects(),
                    entry,
                )
            )

    def build_model_entries(model: str) -> DataFrame:
        entries = (
            tables[model]
            .select(
                inline(array(entries_by_model[model])).alias(
                    *_VALUE_KEY, "bit", "is_parent"
                )
            )
            .dropna(subset="check")
            .selectExpr(
                *_VALUE_KEY,
                "1L",
                "if(is_parent, 0, bit)",
                "if(is_parent, bit, 0)",
                "bit",
            )
            .toDF(*_VALUE_KEY, *_MERGE_AGGREGATES)
        )
        return entries if is_small_input(tables[model]) else _combine_entries(entries)

    return union_all(map(build_model_entries, entries_by_model))


def _combine_entries(entries: DataFrame) -> DataFrame:
    """Aggregate to one entry per check and value. The result can safely be re-aggregated."""
    return entries.groupBy(*_VALUE_KEY).agg(
        *[agg_func(name).alias(name) for name, agg_func in _MERGE_AGGREGATES.items()]
    )
