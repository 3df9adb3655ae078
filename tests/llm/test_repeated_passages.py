"""Tests for passage deduplication against a brute-force n-gram reference. All texts are synthetic."""

from random import Random

import pytest

from forecourt.llm import repeated_passages, suffix_trees
from forecourt.llm.repeated_passages import remove_repeated_passages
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
from tests.support import rows


def reference_remove_repeated_passages(texts, width):
    seen = set()
    for text in texts:
        removed_positions = set()
        for start, ngram in enumerate(make_ngrams(split_on_whitespace(text), width)):
            if ngram in seen:
                removed_positions.update(range(start, start + width))
            seen.add(ngram)
        yield removed_positions


@pytest.mark.parametrize("width, group_suffixes", [(20, 100_000), (5, 10), (1, 50)])
def test_removed_passages_match_brute_force(spark, either_plan, width, group_suffixes):
    rng = Random(width)
    passages = [
        random_words(rng, length) for length in (width - 1, width, width + 1, 3 * width)
    ]
    concatenated = [
        sum(
            (
                rng.choice([*passages, random_words(rng, 9)])[rng.randrange(2) :]
                for _ in range(4)
            ),
            [],
        )
        for _ in range(60)
    ]
    repetitive = [
        random_words(rng, 90, vocab_size) for vocab_size in (1, 1, 2, 2, 3)
    ] + [passages[3][:3] * 30]
    texts = [
        "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)
        for words in concatenated + repetitive
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts[:9]]
    rng.shuffle(texts)
    results = collect_sorted_by_id(
        remove_repeated_passages(
            documents(spark, texts), width, group_suffixes=group_suffixes
        )
    )
    for text, row, removed_positions in zip(
        texts, results, reference_remove_repeated_passages(texts, width), strict=True
    ):
        assert (row.n_words, row.n_removed) == (
            len(split_on_whitespace(text)),
            len(removed_positions),
        )
        assert {
            i for span in row.removed_spans for i in range(*span)
        } == removed_positions
        assert not {span.end for span in row.removed_spans} & removed_positions
        assert split_on_whitespace(row.kept_text) == [
            word
            for i, word in enumerate(split_on_whitespace(text))
            if i not in removed_positions
        ]


def test_skewed_prefixes_and_hot_ngram_are_split_into_small_subtrees(spark):
    texts = [f"the same w{i % 400} v{i % 400}" for i in range(800)] + [
        "all of these agree"
    ] * 800
    keyed_df = documents(spark, texts).selectExpr(
        "doc_id AS id", "0L AS variant", "text"
    )
    candidates_df = repeated_passages._find_candidate_texts(keyed_df, 4)
    skewed_prefixes = repeated_passages._find_skewed_prefixes(
        candidates_df, 4, group_suffixes=50
    )
    leaf_batches = suffix_trees.iter_leaf_batches(
        4, *skewed_prefixes, candidates_df.toArrow().to_batches()
    )
    subtrees = [
        subtree for batch in leaf_batches for subtree in batch["subtree"].to_pylist()
    ]
    assert len(subtrees) == 1600 and max(map(subtrees.count, set(subtrees))) < 2 * 50


def test_long_texts_are_searched_without_truncation(spark):
    words = random_words(Random(1), 200_000, 10**12)
    texts = [
        " ".join(words),
        " ".join(["new", *words[80_000:], "end"]),
        "ha " * 100_000,
    ]
    results = collect_sorted_by_id(remove_repeated_passages(documents(spark, texts)))
    assert [row.kept_text for row in results] == [texts[0], "new end", "ha "]


def test_preserves_whitespace_and_handles_edge_case_ids(spark):
    texts = ["a b c", "a b c", " x\n\ny a b\nc z\n", "a b c", "a b c", "a b"]
    docs = with_conflicting_columns(
        documents(spark, texts, [-5, -5, 2**62, None, 7, 8])
    )
    result_df = remove_repeated_passages(docs, 3)
    assert_keeps_columns(result_df, docs)
    expected = [
        (-5, "a b c"),
        (-5, "a b c"),
        (7, ""),
        (8, "a b"),
        (2**62, " x\n\ny z\n"),
        (None, "a b c"),
    ]
    assert rows(result_df.select("doc_id", "kept_text")) == expected


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
