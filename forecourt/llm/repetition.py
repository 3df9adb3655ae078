"""Quality filters that reject short and repetitive documents, using a word-level suffix array of each document.

No shuffle is required. Each task processes one chunk of texts at a time, using memory proportional to its word count.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    split,
)

from forecourt.llm.expressions import WHITESPACE_PATTERN, WORD, let, null_to_empty
from forecourt.llm.frames import with_struct_fields
from forecourt.llm.words import GOLDEN_RATIO_64, Words, map_chunks, struct_array

SYMBOL_PATTERN = "[#*$%&|<>]"

# Minimum length, in words, for a repeated phrase to count towards `n_repeat_words`.
PHRASE_WORDS = 3

_METRICS_SCHEMA = (
    "n_words long, n_repeat_words long, n_covered_words long, longest_repeat long,"
    " repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the length and repetition filters.

    min_words, max_phrase_percent: base filters on word count and on the percentage of words in repeated phrases.
    min_repeat_words: minimum length for a repeat to count towards coverage.
    max_covered_fraction, max_repeat_words: maximum fraction of words in such repeats, and maximum repeat length.
    """

    min_words: int = 50
    max_phrase_percent: int = 50
    min_repeat_words: int = 8
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200


def judge_repetition(
    docs: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    text_col: str = "text",
) -> DataFrame:
    """Add repetition metrics and a `kept` flag for rows that pass all filters. Limits are inclusive.

    n_words, word_chars, n_symbols: counts of words, code points in words, and markup characters.
    n_dup_lines: non-blank lines that duplicate an earlier line.
    n_repeat_words: words in any three-word phrase that occurs at least twice in the text.
    repeat_spans, n_covered_words, covered_fraction: the union, in words, of all repeats of `min_repeat_words` or more.
    longest_repeat: length in words of the longest repeated sequence.
    base_failed: whether the text fails a base filter.

    Occurrences may overlap, and the first occurrence is counted too. Null or empty text scores 0 on every metric and is
    rejected as too short. Rows are evaluated independently, without truncation and regardless of other columns, so
    duplicate rows get identical results and empty input produces empty output.
    """

    @arrow_udf(_METRICS_SCHEMA)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return map_chunks(
            partial(_compute_repeat_metrics, min_repeat_words=limits.min_repeat_words),
            texts,
        )

    text = null_to_empty(text_col)
    n_words = col("n_words")
    coverage = col("n_covered_words") / greatest(n_words, lit(1))
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_phrase_percent * n_words
    )
    within_limits = (coverage <= limits.max_covered_fraction) & (
        col("longest_repeat") <= limits.max_repeat_words
    )
    return with_struct_fields(docs, compute_metrics(text)).withColumns(
        {
            "word_chars": length(regexp_replace(text, WHITESPACE_PATTERN, "")).cast(
                "long"
            ),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)).cast("long"),
            "n_dup_lines": _count_repeated_lines(text),
            "covered_fraction": coverage,
            "base_failed": base_failed,
            "kept": ~base_failed & within_limits,
        }
    )


def _count_repeated_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(array_distinct(lines))
    ).cast("long")


def _compute_repeat_metrics(texts: pa.Array, min_repeat_words: int) -> pa.StructArray:
    words = Words.of(texts)
    text_indices = words.owners()
    # Salt word hashes by text index, so one suffix array covers the chunk without matching repeats across texts.
    starts, lengths = find_maximal_repeats(
        words.hashes() + text_indices.astype(np.uint64) * GOLDEN_RATIO_64
    )
    phrases, passages = (
        words.union(
            starts[lengths >= min_length], (starts + lengths)[lengths >= min_length]
        )
        for min_length in (PHRASE_WORDS, min_repeat_words)
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices[starts], lengths)
    return struct_array(
        n_words=words.counts(),
        n_repeat_words=phrases.covered(),
        n_covered_words=passages.covered(),
        longest_repeat=longest_repeat,
        repeat_spans=passages.per_text(),
    )


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of every repeat occurrence not contained in a longer repeat, sorted by start.

    The deepest LCP interval containing a suffix gives the longest repeat starting there, which is right-maximal. It is
    also left-maximal unless a longer repeat starts at the previous position.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    tied_indices = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied_indices):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied_indices][sort_order]
        keys = keys[sort_order]
        suffix_array[tied_indices] = suffixes
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[suffixes] = np.maximum.accumulate(
            np.where(is_group_start, tied_indices + 1, 0)
        )
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            rank[suffixes] * (size + 1)
            + rank[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in `suffix_array` and its predecessor.

    A match that continues the previous position's match is one symbol shorter. Only the remaining, irreducible values
    are computed directly, which takes O(n log n) comparisons in total (Karkkainen, Manzini and Puglisi, 2009).
    """
    size = len(symbols)

    def symbols_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (np.maximum(left, right) < size) & (
            symbols.take(left, mode="clip") == symbols.take(right, mode="clip")
        )

    positions = np.arange(size)
    predecessor = np.full(size, size)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(predecessor) == 1) & symbols_match(
        positions[:-1], predecessor[:-1]
    )
    lengths = np.zeros(size, np.int64)
    active, width = positions[~is_reducible], 1
    while len(active):
        offsets = lengths[active, None] + np.arange(width)
        matches = symbols_match(
            active[:, None] + offsets, predecessor[active, None] + offsets
        )
        all_match = matches.all(axis=1)
        lengths[active] += np.where(all_match, width, matches.argmin(axis=1))
        active = active[all_match]
        width = min(2 * width, size // max(len(active), 1))
    return (np.maximum.accumulate(positions + lengths) - positions)[suffix_array]
