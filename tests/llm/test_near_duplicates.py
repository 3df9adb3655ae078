"""Tests for the parity sketch join against a brute-force all-pairs comparison. All texts are synthetic."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import near_duplicates
from forecourt.llm.near_duplicates import (
    count_links,
    drop_near_duplicates,
    near_duplicate_classes,
)
from forecourt.llm.parity import Similarity, bit_sketch, segment_keys
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    random_words,
    make_ngrams,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import rows

HASH_SETS = st.sets(st.integers(0, 2**64 - 1), max_size=30)


def brute_force_similar_pairs(texts, width, threshold):
    tokenized_texts = [split_on_whitespace(lowercase_ascii(text)) for text in texts]
    shingles = [
        set(make_ngrams(words, min(width, len(words)))) if words else set()
        for words in tokenized_texts
    ]
    min_jaccard = Fraction(str(threshold))
    pairs = combinations(range(len(texts)), 2)
    return shingles, [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and len(shingles[a] & shingles[b])
        >= min_jaccard * len(shingles[a] | shingles[b])
    ]


def brute_force_clusters(texts, width, threshold):
    shingles, pairs = brute_force_similar_pairs(texts, width, threshold)
    labels = list(range(len(texts)))
    for a, b in pairs:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingles[i]), label, labels.count(label))
        for i, label in enumerate(labels)
    ]


def generate_near_duplicates(rng, length, n_texts):
    """Generate chains of near-duplicates, each editing an earlier text by replacing a word, truncating or appending."""
    texts = [random_words(rng, length)]
    for _ in range(n_texts - 1):
        words = list(rng.choice(texts))
        position = rng.randrange(len(words))
        edit_length = rng.randrange(length // 6 + 1)
        substituted = [*words[:position], *random_words(rng, 1), *words[position + 1 :]]
        texts.append(
            rng.choice(
                [
                    substituted,
                    words[: max(len(words) - edit_length, 1)],
                    words + random_words(rng, edit_length),
                ]
            )
        )
    return [" ".join(words) for words in texts]


@settings(database=None, deadline=None)
@given(HASH_SETS, HASH_SETS, HASH_SETS, st.integers(1, 20))
def test_sketch_distances_are_at_most_the_symmetric_difference(
    shared, left, right, segments
):
    a, b = (np.array(sorted(shared | hashes), np.uint64) for hashes in (left, right))
    difference = len((shared | left) ^ (shared | right))
    assert (
        np.bitwise_count(bit_sketch(a, segments) ^ bit_sketch(b, segments)).sum()
        <= difference
    )
    assert (
        segment_keys(a, 7, segments) != segment_keys(b, 7, segments)
    ).sum() <= difference


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1])
def test_compatible_sizes_share_band_of_smaller_size(threshold):
    similarity = Similarity.of(3, threshold)
    for small, large in combinations(range(1, 200), 2):
        if similarity.allows(large - small, large + small):
            assert max(similarity.bands(small)) in similarity.bands(large)


@pytest.mark.parametrize(
    "width, threshold, block_shingles", [(3, 0.9, 500_000), (5, 0.8, 3000)]
)
def test_clusters_match_brute_force(
    spark, either_plan, width, threshold, block_shingles
):
    rng = Random(width)
    boilerplate = " ".join(random_words(rng, 60))
    texts = [
        text
        for length in (2, 6, 12, 30, 45, 70, 200)
        for text in generate_near_duplicates(rng, length, 25)
    ]
    texts += generate_near_duplicates(rng, 50, 120)
    texts += [
        " ".join([*random_words(rng, rng.randrange(15)), boilerplate])
        for _ in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        boilerplate.upper().replace(" ", "\n "),
    ]
    rng.shuffle(texts)
    clusters_df = near_duplicate_classes(
        documents(spark, texts), width, threshold, block_shingles=block_shingles
    )
    assert rows(clusters_df) == brute_force_clusters(texts, width, threshold)


def test_link_counts_match_brute_force(spark):
    rng = Random(7)
    texts = [
        *generate_near_duplicates(rng, 40, 80),
        *generate_near_duplicates(rng, 150, 30),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    endpoints = [
        doc_id
        for pair in brute_force_similar_pairs(texts, 5, 0.8)[1]
        for doc_id in pair
    ]
    link_counts_df = count_links(
        documents(spark, [*texts, texts[0]], [*range(len(texts)), None]),
        block_shingles=3000,
    )
    assert rows(link_counts_df) == [
        *((i, endpoints.count(i)) for i in range(len(texts))),
        (None, 0),
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    short = random_words(Random(1), 102)
    other = random_words(Random(2), 102)
    long = random_words(Random(3), 100_000)
    texts = [
        short,
        short[:92],
        other,
        other[:91],
        long,
        long[5000:],
        long[:80_000] + random_words(Random(4), 20_000),
    ]
    clusters_df = near_duplicate_classes(
        documents(spark, [" ".join(words) for words in texts]), 3, 0.9
    )
    assert [component for _, _, component, _ in rows(clusters_df)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_large_near_duplicate_cluster_avoids_tiling(spark, monkeypatch):
    tile_row_counts = []
    link_tiles = near_duplicates._link_tiles

    def link_tiles_spy(tiles, similarity):
        tile_row_counts.append(tiles.count())
        return link_tiles(tiles, similarity)

    monkeypatch.setattr(near_duplicates, "_link_tiles", link_tiles_spy)
    base_text = " ".join(random_words(Random(5), 100))
    docs = documents(spark, [f"{base_text} own{i}" for i in range(2000)])
    assert {
        row[2:] for row in rows(near_duplicate_classes(docs, block_shingles=10_000))
    } == {(0, 2000)}
    assert len(tile_row_counts) == 1 and tile_row_counts[0] < 3 * 2000


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    texts = ["a b", "A  b", "c d", "c d", "e f", "g h", "g h", "a b", "a b", None, None]
    docs = with_conflicting_columns(
        documents(spark, texts, [2, 1, 3, 3, 4, 4, 5, None, None, 6, 7])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (1, "A  b"),
        (3, "c d"),
        (4, "e f"),
        (6, None),
        (7, None),
        (None, "a b"),
        (None, "a b"),
    ]
    assert rows(deduplicated_df.select("doc_id", "text")) == expected


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
    assert count_links(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_classes(documents(spark, []), threshold=0)
