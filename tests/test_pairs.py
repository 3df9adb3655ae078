"""Tests for blocking and similarity joins against brute-force pairwise comparison."""

import random
from itertools import combinations, product
from string import ascii_lowercase

from forecourt.matching.customers import similar_customer_pairs
from forecourt.operators import pairs
from forecourt.sources import scratch
from tests.support import (
    run_duckdb_query,
    create_df,
    get_physical_plan,
    to_records,
    rows,
)


def jaccard(text_a, text_b):
    a, b = (
        {text[i : i + 3] for i in range(len(text) - 2)} for text in (text_a, text_b)
    )
    return len(a & b) / len(a | b) if a and b else 0


def assert_high_recall_no_false_positives(actual, expected):
    assert len(actual) == len(set(actual))
    assert set(actual) <= set(expected)
    assert len(actual) >= 0.97 * len(expected) > 0
    assert {pair for pair in expected if pair[2] == 1} <= set(actual)


def test_similar_customer_pairs_has_high_recall_on_sample_data(spark, sample_dir):
    expected = to_records(
        run_duckdb_query(sample_dir, "SELECT * FROM all_similar_customer_pairs")
    )
    assert_high_recall_no_false_positives(
        rows(similar_customer_pairs(spark, sample_dir)), expected
    )


def test_splitting_oversized_blocks_preserves_recall(spark, cluster, monkeypatch):
    monkeypatch.setattr(pairs, "MAX_BLOCK_SIZE", 4)
    monkeypatch.setattr(pairs, "TILE_SIZE", 10)
    rng = random.Random(5)

    def random_word(length):
        return "".join(rng.choices(ascii_lowercase, k=length))

    # Synthetic data: many residents of one long address, many exact duplicates, and long texts with a common prefix.
    residents = [
        f"{random_word(rng.randrange(3, 16))} sunrise retirement village"
        for _ in range(150)
    ]
    prefix = random_word(300)
    edge_cases = [
        prefix + random_word(10),
        prefix + random_word(10),
        prefix + random_word(300),
        "a😀b",
        "a😀b",
        "ab",
        "ab",
        "",
    ]
    texts = list(enumerate(residents + ["walk in customer"] * 35 + edge_cases))
    expected = [
        (a, b, jaccard(x, y))
        for (a, x), (b, y) in combinations(texts, 2)
        if jaccard(x, y) >= 0.7
    ]
    pairs_df = pairs.find_similar_text_pairs(
        create_df(spark, "id bigint, text string", [*texts, (-1, None)]),
        "id",
        "text",
        0.7,
    )
    assert_high_recall_no_false_positives(rows(pairs_df), expected)


def test_one_substitution_finds_every_pair_once(spark):
    codes = sorted(map("".join, product("?A😀", repeat=4)))
    differences = {
        (a, b): [i + 1 for i in range(4) if a[i] != b[i]]
        for a, b in combinations(codes, 2)
    }
    codes_df = create_df(
        spark, "code string", [(code,) for code in [*codes, "AAA", "AAAAA", None]]
    )
    pairs_df = pairs.find_one_substitution_pairs(codes_df, "code", 4).select(
        "code_a", "code_b", "differs_at"
    )
    assert rows(pairs_df) == [
        (*pair, positions[0])
        for pair, positions in differences.items()
        if len(positions) == 1
    ]


def test_oversized_block_is_paired_with_min_id_and_split_by_other_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(pairs, "MAX_BLOCK_SIZE", 3)
    oversized_block = [
        (1, "Elm", "Al", "0"),
        (2, "Oak", "Bo", "0"),
        (3, "Oak", "Cy", "0"),
        (4, "Ash", "Di", "0"),
    ]
    other_rows = [
        (5, "Fir", "Ed", "7"),
        (6, "Yew", "Flo", "7"),
        (7, "Fir", "Gus", None),
        (8, "Fir", "Hal", None),
    ]
    people_df = create_df(
        spark,
        "id bigint, last string, first string, phone string",
        oversized_block + other_rows,
    )
    assert rows(pairs.generate_blocked_pairs(people_df, "id", [["phone"]])) == [
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 3),
        (5, 6),
    ]


def test_blocking_connects_every_pair_matching_a_rule(spark, monkeypatch):
    monkeypatch.setattr(pairs, "MAX_BLOCK_SIZE", 5)
    rng = random.Random(6)
    values = [
        rng.choices([None, "common", "usual", *"123456"], [6, 12, 6, *[1] * 6], k=4)
        for _ in range(90)
    ]

    df = create_df(
        spark,
        "id int, w string, x string, y string, z string",
        [(i, *row) for i, row in enumerate(values)],
    )
    actual = set(rows(pairs.generate_blocked_pairs(df, "id", [["x"], ["y", "z"]])))
    matching_pair_count = 0
    for a, b in combinations(range(len(values)), 2):
        matching_cols = {
            i
            for i in range(4)
            if values[a][i] is not None and values[a][i] == values[b][i]
        }
        block = [
            n
            for n, row in enumerate(values)
            if all(row[i] == values[a][i] for i in matching_cols)
        ]
        if matching_cols >= {1} or matching_cols >= {2, 3}:
            matching_pair_count += 1
            assert actual >= (
                {(a, b)}
                if len(block) <= 5
                else {(block[0], n) for n in (a, b) if n != block[0]}
            )
        else:
            assert (a, b) not in actual
    assert 0 < len(actual) < matching_pair_count / 2


def test_singleton_lsh_buckets_are_not_materialized(spark, monkeypatch):
    rng, materialized_dfs = random.Random(8), []
    texts = ["".join(rng.choices(ascii_lowercase, k=30)) for _ in range(200)]

    def materialize_spy(df, original_materialize=scratch.materialize):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    for module in (pairs, scratch):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    texts_df = create_df(
        spark, "id bigint, text string", list(enumerate([*texts, texts[0]]))
    )
    assert rows(pairs.find_similar_text_pairs(texts_df, "id", "text", 0.7)) == [
        (0, 200, 1.0)
    ]
    assert sum(df.count() for df in materialized_dfs) < 2 * len(texts)


def test_salting_skewed_blocks_preserves_pairs(spark, monkeypatch):
    monkeypatch.setattr(pairs, "MAX_BLOCK_SIZE", 4)
    monkeypatch.setattr(pairs, "CROWD_SAMPLE", 0.5)
    # Synthetic data: a heavily skewed block, an oversized block that sampling misses, and a single pair.
    texts = list(
        enumerate(
            ["walk in customer"] * 40 + ["fleet account"] * 5 + ["al oak 1 main st"] * 2
        )
    )
    texts_df = create_df(spark, "id bigint, text string", texts)
    assert "spread" in get_physical_plan(
        pairs._find_candidate_blocks(texts_df, len(texts), 4, 3)
    )
    expected = [(a, b, 1.0) for (a, x), (b, y) in combinations(texts, 2) if x == y]
    assert rows(pairs.find_similar_text_pairs(texts_df, "id", "text", 0.7)) == expected
