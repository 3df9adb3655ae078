"""Tests for the repetition rules against brute-force n-gram counts. All texts are synthetic."""

from collections import Counter
from itertools import count
from os.path import commonprefix
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from forecourt.llm.repetition import (
    RepetitionLimits,
    build_lcp_array,
    judge_repetition,
    build_suffix_array,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_keeps_columns,
    collect_sorted_by_id,
    documents,
    random_words,
    make_ngrams,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import get_physical_plan


def covered(words, width):
    ngram_counts = Counter(make_ngrams(words, width))
    return {
        start + i
        for start, ngram in enumerate(make_ngrams(words, width))
        if ngram_counts[ngram] > 1
        for i in range(width)
    }


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    suffix_array = build_suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    expected_lcp = [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes, strict=False)
    ]
    assert build_lcp_array(np.array(symbols), suffix_array).tolist() == expected_lcp


def test_metrics_match_brute_force(spark):
    rng = Random(1)
    repetitive_texts = [
        "".join(
            word + rng.choice(" \n\t#")
            for word in random_words(rng, rng.randrange(150), vocab_size)
        )
        for vocab_size in (1, 2, 3, 8, 50) * 8
    ]
    texts = [*EDGE_CASE_TEXTS, *repetitive_texts, *repetitive_texts[:5]]
    for text, row in zip(
        texts,
        collect_sorted_by_id(judge_repetition(documents(spark, texts))),
        strict=True,
    ):
        words, lines = split_on_whitespace(text), [
            line for line in (text or "").split("\n") if split_on_whitespace(line)
        ]
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert (row.n_symbols, row.n_dup_lines) == (
            (text or "").count("#"),
            len(lines) - len(set(lines)),
        )
        assert row.n_repeat_words == len(covered(words, 3))
        assert {i for span in row.repeat_spans for i in range(*span)} == covered(
            words, 8
        )
        assert row.longest_repeat == next(
            width for width in count() if not covered(words, width + 1)
        )
        assert row.base_failed == (
            len(words) < 50 or 2 * row.n_repeat_words > len(words)
        )
        assert not (row.base_failed and row.kept)


def test_limits_are_inclusive(spark):
    def make_text_with_repeat(repeat_length, total_length):
        words = random_words(Random(2), total_length - repeat_length)
        return " ".join(words + words[:repeat_length])

    texts = [
        make_text_with_repeat(*case)
        for case in [(0, 50), (0, 49), (15, 100), (16, 100), (200, 2000), (201, 2000)]
    ]
    results = collect_sorted_by_id(judge_repetition(documents(spark, texts)))
    assert [row.kept for row in results] == [True, False] * 3
    assert [row.base_failed for row in results] == [
        False,
        True,
        False,
        False,
        False,
        False,
    ]
    assert (
        judge_repetition(
            documents(spark, texts[3:4]), RepetitionLimits(max_covered_fraction=0.32)
        )
        .first()
        .kept
    )


def test_long_texts_are_measured_without_truncation(spark):
    words = random_words(Random(3), 300_000, 10**12)
    results = collect_sorted_by_id(
        judge_repetition(
            documents(
                spark, [" ".join(words + words[:300]), "ha " * 200_000, "x" * 10**6]
            )
        )
    )
    assert [(row.longest_repeat, row.n_covered_words) for row in results] == [
        (300, 600),
        (199_999, 200_000),
        (0, 0),
    ]


def test_preserves_columns_and_handles_null_ids_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a b", "a b", None], [1, 1, None])
    )
    assert_keeps_columns(judge_repetition(docs), docs)
    assert (
        judge_repetition(docs.withColumn("KEPT", lit("stale")))
        .select("kept")
        .first()
        .kept
        is False
    )
    assert judge_repetition(documents(spark, [])).collect() == []
    assert "Exchange" not in get_physical_plan(judge_repetition(docs))
