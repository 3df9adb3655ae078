"""Tests for winnowing against a brute-force n-gram lookup. All texts and benchmark items are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql.functions import col, lit, sequence, transform, xxhash64

from forecourt.llm.decontamination import Winnowing, find_contamination
from forecourt.llm.queries import benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PYTHON_NODES,
    assert_keeps_columns,
    collect_sorted_by_id,
    documents,
    lowercase_ascii,
    random_words,
    make_ngrams,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, rows


def benchmark(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def reference_contamination(text, items, width):
    words = reference_tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        length = min(width, len(reference_tokenize(item_text)))
        item_ngrams = set(make_ngrams(reference_tokenize(item_text), length)) - {()}
        for start, ngram in enumerate(make_ngrams(words, length)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + length))
                item_ids.add(str(item_id))
    return len(words), hit_positions, sorted(item_ids)


@pytest.mark.parametrize("width, gram_words", [(10, 5), (6, 1)])
def test_hits_match_brute_force(spark, either_plan, width, gram_words):
    rng = Random(width)
    item_words = [random_words(rng, length) for length in (*range(1, 13), 30, 40)] + [
        random_words(rng, 25, n) for n in (1, 2, 3)
    ]
    items = [
        *enumerate(map(" ".join, item_words)),
        (100, " ".join(item_words[13])),
        (101, "É ß"),
        (102, None),
        (103, "?!"),
    ]
    texts = [*EDGE_CASE_TEXTS, "x É-ß", "x é ß", "É SS"] + [
        " ".join(random_words(rng, 80, 2)) for _ in range(20)
    ]
    for _ in range(150):
        fragments = [
            rng.choice(item_words)[rng.randrange(3) : rng.randrange(2, 45)]
            for _ in range(3)
        ]
        words = [
            word
            for fragment in fragments
            for word in fragment + random_words(rng, rng.randrange(3))
        ]
        texts.append(
            "".join(
                rng.choice([word, word.upper()]) + rng.choice([" ", ", ", "_"])
                for word in words
            )
        )
    results = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts),
            benchmark(spark, items + items[:3]),
            width,
            gram_words,
        )
    )
    for text, row in zip(texts, results, strict=True):
        n_words, hit_positions, item_ids = reference_contamination(text, items, width)
        assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (
            n_words,
            len(hit_positions),
            item_ids,
            bool(hit_positions),
        )
        assert {i for span in row.hit_spans for i in range(*span)} == hit_positions


def test_winnowing_keeps_about_two_fingerprints_per_window_length(spark):
    hashes = transform(sequence(lit(1), lit(10_000)), lambda x: xxhash64(x))
    fingerprints_df = (
        spark.range(1)
        .select(hashes.alias("hashes"))
        .select(Winnowing(5, 6, (10,)).fingerprints(col("hashes")))
    )
    assert len(fingerprints_df.first()[0]) == pytest.approx(10_000 * 2 / 7, rel=0.05)


def test_long_texts_are_searched_without_truncation(spark):
    words = random_words(Random(1), 200_000, 10**12)
    items = benchmark(
        spark,
        [
            (1, " ".join(words[-10:])),
            (2, "ha " * 12),
            (3, " ".join(words[1000:21_000])),
        ],
    )
    result_df = find_contamination(
        documents(spark, [" ".join(words), "ha " * 30_000]), items
    )
    assert rows(result_df.select("doc_id", "n_hit", "items")) == [
        (0, 20_010, ["1", "3"]),
        (1, 30_000, ["2"]),
    ]


def test_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a b", "a b", "clean", "c", None], [1, 1, 1, None, None])
    )
    result_df = find_contamination(
        docs, with_conflicting_columns(benchmark(spark, [(7, "a b"), (None, "c")]))
    )
    assert_keeps_columns(result_df, docs)
    expected = [
        ("a b", True, ["7"]),
        ("a b", True, ["7"]),
        ("c", True, []),
        ("clean", False, []),
        (None, False, []),
    ]
    assert rows(result_df.select("text", "contaminated", "items")) == expected


def test_handles_empty_inputs_and_plan_has_no_python_nodes(spark, sample_dir):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert (
        not find_contamination(documents(spark, ["a"]), benchmark(spark, []))
        .first()
        .contaminated
    )
    assert not PYTHON_NODES.search(
        get_physical_plan(benchmark_overlap(spark, sample_dir))
    )
