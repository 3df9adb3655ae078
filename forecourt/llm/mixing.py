"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), assigns a factor to each category of each
dimension. A document's sampling probability is the product of its factors, capped at 1. Spark aggregates tokens per
cell (combination of categories), and only that size-checked table is collected for fitting. The factors are applied
through a literal expression or a broadcast join, so documents are never shuffled.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    greatest,
    least,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
)

from forecourt.llm.expressions import hash_to_unit_interval
from forecourt.llm.frames import unique_column_name
from forecourt.sources.scratch import materialize

# Maximum number of cells collected to the driver. This also bounds the categories broadcast per dimension.
MAX_CELLS = 2_000_000

# Lookups of up to this many values use an array literal. Larger ones use an equivalent broadcast join.
MAX_INLINE_VALUES = 100

MAX_RAKING_ITERATIONS = 200
TOLERANCE = 1e-4
BUDGET_STEP = 0.95

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TemperatureTarget:
    """Target shares proportional to token counts raised to `exponent`: 1 preserves the mix, 0 makes it uniform.

    Each category is capped at `max_lift` times its corpus share. Otherwise a rare category would be exhausted early and
    limit the size of the whole sample. If `max_values` is set, only that many of the largest categories get their own
    target and the rest are pooled.
    """

    exponent: float
    max_lift: float = 3.0
    max_values: int | None = None

    def shares(self, supply: np.ndarray) -> np.ndarray:
        weights = np.where(supply > 0, supply**self.exponent, 0.0)
        shares = _normalize_weights(weights)
        caps = max(self.max_lift, 1) * _normalize_weights(supply)
        while (shares > caps).any():
            is_capped = shares >= caps
            redistributed = _normalize_weights(np.where(is_capped, 0, weights)) * (
                1 - caps[is_capped].sum()
            )
            shares = np.where(is_capped, caps, redistributed)
        return shares


# Either a temperature rule or explicit weights per category. Unlisted categories get zero weight.
Target = TemperatureTarget | Mapping[str | None, float]


@dataclass(frozen=True)
class Margin:
    """One dimension of a fitted mixture. The numeric lists align with `values`, plus a final entry for all others."""

    column: str
    values: Sequence[str | None]
    targets: Sequence[float]
    expected_shares: Sequence[float]
    log_factors: Sequence[float]


@dataclass(frozen=True)
class Mixture:
    margins: Sequence[Margin]
    expected_tokens: float
    meets_targets: bool


def _category_index(column: str, categories: Sequence[str | None]) -> Column:
    """Return the index of each row's value in `categories`, or `len(categories)` if it is not listed."""
    value = col(column).cast("string")
    index = (
        nullif(
            array_position(lit(list(categories)).cast("array<string>"), value), lit(0)
        )
        - 1
    )
    if None in categories:
        index = when(value.isNull(), categories.index(None)).otherwise(index)
    return coalesce(index, lit(len(categories))).cast("int")


def _with_lookup_value(
    df: DataFrame,
    column: str,
    keys: Sequence[str | None],
    entries: Sequence[float],
    out: str,
) -> DataFrame:
    """Look up `column` in `keys` and write the matching entry to `out`. The last entry is the default."""
    if len(keys) <= MAX_INLINE_VALUES:
        return df.withColumn(out, lit(list(entries))[_category_index(column, keys)])
    *key_entries, default = entries
    lookup_col = unique_column_name(df, "entry")
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"value": pa.array(keys, pa.string()), "entry": key_entries})
    )
    join_condition = col(column).cast("string").eqNullSafe(col(lookup_col)["value"])
    joined = df.join(
        broadcast(lookup_df.select(struct("*").alias(lookup_col))),
        join_condition,
        "left",
    )
    return joined.withColumn(
        out, coalesce(col(lookup_col)["entry"], lit(default))
    ).drop(lookup_col)


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = 1.0,
    tokens_col: str = "n_tokens",
) -> Mixture:
    """Fit sampling factors by raking to each column's `targets`, for a sample of `token_share` of all tokens.

    Sampling is without replacement, so if a category is exhausted, the sample shrinks until the shares can be met. If
    the targets conflict, those of the last column take precedence and `meets_targets` is false.

    Values are compared as strings, and null is its own category. Null or negative token counts are treated as zero, and
    rows are not deduplicated. The weight of a category without tokens is redistributed to the others. If the input has
    no tokens at all, every probability is 1. More than MAX_CELLS non-empty cells raise an error rather than being
    truncated.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "mixing needs a target, and a token share above 0 and at most 1"
        )
    dim_cols = [f"dimension_{i}" for i in range(len(targets))]
    dimensions = [
        col(column).cast("string").alias(name)
        for column, name in zip(targets, dim_cols, strict=True)
    ]
    token_totals = docs.groupBy(dimensions).agg(
        F.sum(greatest(tokens_col, lit(0))).alias("tokens")
    )
    cells = materialize(token_totals.filter("tokens > 0"))
    categories = [
        _collect_categories(cells, name, target)
        for name, target in zip(dim_cols, targets.values(), strict=True)
    ]
    for name, values in zip(dim_cols, categories, strict=True):
        cells = _with_lookup_value(
            cells, name, values, range(len(values) + 1), out=name
        )
    pooled = _collect_checked(
        cells.groupBy(dim_cols).agg(F.sum("tokens").cast("double"))
    )
    *dim_codes, tokens = (
        column.to_numpy()
        for column in pooled.sort_by([(name, "ascending") for name in dim_cols])
    )

    supplies = [
        np.bincount(codes, tokens, len(values) + 1)
        for codes, values in zip(dim_codes, categories, strict=True)
    ]
    shares = list(map(_target_shares, targets.values(), supplies))
    log_factors, expected_tokens, meets_targets = _calibrate(
        dim_codes, tokens, shares, token_share * tokens.sum()
    )
    if not meets_targets:
        log.warning(
            "the targets for %s cannot all be met by this corpus", ", ".join(targets)
        )
    expected_shares = [
        _normalize_weights(np.bincount(codes, expected_tokens, len(share)))
        for codes, share in zip(dim_codes, shares, strict=True)
    ]
    margins = [
        Margin(column, values, *(array.tolist() for array in arrays))
        for column, values, *arrays in zip(
            targets, categories, shares, expected_shares, log_factors, strict=True
        )
    ]
    return Mixture(margins, float(expected_tokens.sum()), meets_targets)


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    seed: int = 0,
    draw_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's sampling `probability` and a `selected` flag.

    The random draw is a hash of `seed` and `draw_cols`, so reruns and task retries select the same rows. Rows with
    equal values in those columns, including nulls, get the same draw. Empty input produces empty output.
    """
    draw = hash_to_unit_interval(xxhash64(lit(seed), *draw_cols))
    log_factor_cols = [
        unique_column_name(docs, f"log_factor_{i}") for i in range(len(mixture.margins))
    ]
    for margin, name in zip(mixture.margins, log_factor_cols, strict=True):
        docs = _with_lookup_value(
            docs, margin.column, margin.values, margin.log_factors, out=name
        )
    probability = least(exp(sum(map(col, log_factor_cols))), lit(1.0))
    return docs.withColumns(
        {"probability": probability, "selected": draw < probability}
    ).drop(*log_factor_cols)


def _collect_categories(
    cells: DataFrame, name: str, target: Target
) -> list[str | None]:
    if not isinstance(target, TemperatureTarget):
        return list(target)
    ranked = (
        cells.groupBy(name)
        .agg(F.sum("tokens").alias("tokens"))
        .orderBy(desc("tokens"), name)
    )
    top_categories = (
        ranked if target.max_values is None else ranked.limit(target.max_values)
    )
    return _collect_checked(top_categories)[name].to_pylist()


def _collect_checked(token_totals: DataFrame) -> pa.Table:
    if token_totals.count() > MAX_CELLS:
        raise ValueError(
            f"more than {MAX_CELLS} combinations of values hold tokens; pool rare ones with max_values"
        )
    return token_totals.toArrow()


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / (weights.sum() or 1)


def _target_shares(target: Target, supply: np.ndarray) -> np.ndarray:
    if isinstance(target, TemperatureTarget):
        return target.shares(supply)
    weights = np.array([*target.values(), 0.0])
    if (weights < 0).any():
        raise ValueError("target weights cannot be negative")
    return _normalize_weights(np.where(supply > 0, weights, 0.0))


def _calibrate(
    dim_codes: list[np.ndarray],
    tokens: np.ndarray,
    shares: list[np.ndarray],
    budget: float,
) -> tuple[list[np.ndarray], np.ndarray, bool]:
    """Rake at the largest token budget, up to `budget`, that meets the target shares with probabilities capped at 1."""
    for codes, share in zip(dim_codes, shares, strict=True):
        has_target = share > 0
        budget = (
            np.bincount(codes, tokens, len(share))[has_target] / share[has_target]
        ).min(initial=budget)
    *_, is_feasible = _rake(dim_codes, tokens, shares, budget, ceiling=np.inf)
    while True:
        log_factors, expected_tokens, converged = _rake(
            dim_codes, tokens, shares, budget, ceiling=1.0
        )
        if converged or not is_feasible:
            return log_factors, expected_tokens, converged
        budget *= BUDGET_STEP


def _rake(
    dim_codes: list[np.ndarray],
    tokens: np.ndarray,
    shares: list[np.ndarray],
    budget: float,
    ceiling: float,
) -> tuple[list[np.ndarray], np.ndarray, bool]:
    """Run iterative proportional fitting. Return the log factors, expected tokens per cell and a convergence flag.

    Factors are stored in log space because conflicting targets make them diverge.
    """
    log_factors = [np.zeros(len(share)) for share in shares]

    def compute_expected_tokens() -> np.ndarray:
        return tokens * np.minimum(
            np.exp(
                sum(f[codes] for f, codes in zip(log_factors, dim_codes, strict=True))
            ),
            ceiling,
        )

    for _ in range(MAX_RAKING_ITERATIONS):
        max_error = 0.0
        for codes, share, log_factor in zip(
            dim_codes, shares, log_factors, strict=True
        ):
            current = np.bincount(codes, compute_expected_tokens(), len(share))
            target = budget * share
            max_error = max(max_error, np.abs(current - target).max())
            with np.errstate(divide="ignore"):
                log_factor[current > 0] += np.log(
                    target[current > 0] / current[current > 0]
                )
        if max_error <= TOLERANCE * budget:
            return log_factors, compute_expected_tokens(), True
    return log_factors, compute_expected_tokens(), False
