"""Locating pattern matches in a text, choosing among overlapping ones and blanking them out, all in built-in functions.

A finding is a struct of `kind`, `start` and `end` in code points, `score`, and `by_rule`: whether a fixed rule found it
rather than a statistical test.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    isnotnull,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from forecourt.llm.expressions import (
    extract_span_texts,
    index_range,
    let,
    merge_spans,
    record,
    prefix_scan,
)

CONTEXT_CHARS = 32


def find_regex_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches, as structs of `start`, `end`, `value`, `before` and `after`.

    The last two are the context on either side, as far as the neighbouring match.
    """

    def locate(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value))
        )
        return transform(
            ends,
            lambda end, i: record(
                start=end - length(values[i]),
                end=end,
                value=values[i],
                before=right(gaps[i], lit(CONTEXT_CHARS)),
                after=left(gaps[i + 1], lit(CONTEXT_CHARS)),
            ),
        )

    def locate_any(values: Column) -> Column:
        located = let(split(text, pattern), lambda gaps: locate(values, gaps))
        return when(size(values) > 0, located).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_any)


def prefilter_by_markers(text: Column, marks: Sequence[str], found: Column) -> Column:
    """`found`, an array that is empty unless the text has one of the `marks`, computed only for texts that do.

    Looking for a fixed string costs far less than trying a pattern at every place. Without marks, all are searched.
    """
    if not marks:
        return found
    return when(reduce(operator.or_, map(text.contains, marks)), found).otherwise(
        array()
    )


def make_finding(
    kind: Column | str, match: Column, score: Column | None = None
) -> Column:
    """A match as a finding. Without a score it counts as found by rule."""
    return record(
        kind=kind,
        start=match["start"],
        end=match["end"],
        score=lit(score).cast("double"),
        by_rule=score is None,
    )


@dataclass(frozen=True)
class RegexRule:
    """Finds the matches of `pattern` whose text `accepts` approves. A rejected match is not tried again shorter.

    If there are `marks`, every text with a match must contain one of them.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = isnotnull
    marks: tuple[str, ...] = ()

    def findings(self, text: Column) -> Column:
        accepted = F.filter(
            find_regex_matches(text, self.pattern),
            lambda match: self.accepts(match["value"]),
        )
        return prefilter_by_markers(
            text,
            self.marks,
            transform(accepted, lambda match: make_finding(self.kind, match)),
        )


def resolve_findings(findings: Column, kinds: Sequence[str]) -> Column:
    """Drop the scored findings that lie within another finding, and order the rest by start, then as in `kinds`."""

    def sort_by(items: Column, *keys: Callable[[Column], Column]) -> Column:
        keyed = transform(
            items, lambda item: struct(*[key(item) for key in keys], item.alias("item"))
        )
        return sort_array(keyed)["item"]

    def outermost(ordered: Column) -> Column:
        return let(
            prefix_scan(ordered["end"], greatest),
            lambda reach: F.filter(
                ordered,
                lambda f, i: f["by_rule"] | (i == 0) | (f["end"] > get(reach, i - 1)),
            ),
        )

    widest_first = sort_by(
        findings, lambda f: f["start"], lambda f: -f["end"], lambda f: -f["score"]
    )
    listed = lit(list(kinds))
    return sort_by(
        let(widest_first, outermost),
        lambda f: f["start"],
        lambda f: array_position(listed, f["kind"]),
    )


def redact_findings(text: Column, findings: Column) -> Column:
    """The text with each finding replaced by its kind, as in [EMAIL]. Overlapping findings go together."""

    def blank(spans: Column) -> Column:
        def gap(i: Column) -> Column:
            start = coalesce(get(spans, i - 1)["end"], lit(0))
            return record(
                start=start, end=coalesce(get(spans, i)["start"], length(text))
            )

        kept = extract_span_texts(text, transform(index_range(size(spans) + 1), gap))
        labels = transform(
            spans, lambda span: concat(lit("["), upper(span["kind"]), lit("]"))
        )
        return array_join(
            zip_with(kept, labels, lambda piece, label: concat_ws("", piece, label)), ""
        )

    spans = transform(
        findings,
        lambda found: record(
            start=found["start"], end=found["end"], kind=found["kind"]
        ),
    )
    return when(size(findings) > 0, let(merge_spans(spans), blank)).otherwise(text)
