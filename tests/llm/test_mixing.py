"""Tests for raking to target shares on a synthetic corpus with correlated sources, languages and topics."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from forecourt.llm import mixing
from forecourt.llm.mixing import (
    TOLERANCE,
    TemperatureTarget,
    fit_mixture,
    sample_mixture,
)
from tests.llm.support import assert_keeps_columns, with_conflicting_columns
from tests.support import create_df, get_physical_plan, rows

TARGET_SHARES = {
    "source": {"web": 0.4, "books": 0.35, "code": 0.25},
    "lang": {"en": 0.5, "de": 0.3, None: 0.2},
    "topic": {"0": 0.25, "1": 0.75},
}


@pytest.fixture
def corpus(spark):
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' ELSE 'code' END AS source",
        "CASE WHEN id % 7 < 3 OR id % 10 < 3 THEN 'en' WHEN id % 7 < 6 THEN 'de' END AS lang",
        "int(id % 3 = 0 OR id % 10 = 8) AS topic",
        "10 + id % 10 * 5 + id % 13 AS n_tokens",
    )


def create_documents_df(spark, records):
    return create_df(
        spark, "doc_id bigint, source string, lang string, n_tokens bigint", records
    )


def shares(docs, column, weight_expr):
    token_totals = dict(
        docs.groupBy(col(column).cast("string"))
        .agg(F.sum(expr(f"n_tokens * {weight_expr}")))
        .collect()
    )
    return {
        value: tokens / sum(token_totals.values())
        for value, tokens in token_totals.items()
    }


@pytest.mark.parametrize("token_share", [0.2, 1.0])
def test_all_marginal_targets_are_met_simultaneously(corpus, token_share):
    mixture = fit_mixture(corpus, TARGET_SHARES, token_share)
    sampled_df = sample_mixture(corpus, mixture)
    assert (
        mixture.meets_targets
        and sampled_df.filter("probability NOT BETWEEN 0 AND 1").isEmpty()
    )
    for column, target in TARGET_SHARES.items():
        assert shares(sampled_df, column, "probability") == pytest.approx(
            target, abs=1e-3
        )
        assert shares(sampled_df, column, "int(selected)") == pytest.approx(
            target, abs=0.02
        )
    stats_df = sampled_df.selectExpr(
        "sum(n_tokens * int(selected))", "sum(n_tokens)", "max(probability)"
    )
    selected_tokens, total_tokens, max_probability = stats_df.first()
    assert selected_tokens == pytest.approx(mixture.expected_tokens, rel=0.03)
    if token_share == 1:
        assert max_probability == 1
    else:
        assert mixture.expected_tokens == pytest.approx(
            token_share * total_tokens, rel=TOLERANCE
        )


def test_sampling_is_deterministic_and_does_not_shuffle(corpus):
    mixture = fit_mixture(corpus, TARGET_SHARES, 0.05)

    def sample_ids(docs, seed):
        return rows(
            sample_mixture(docs, mixture, seed).filter("selected").select("doc_id")
        )

    assert (
        sample_ids(corpus, 1)
        == sample_ids(corpus.repartition(3), 1)
        != sample_ids(corpus, 2)
    )
    assert "Exchange" not in get_physical_plan(sample_mixture(corpus, mixture))


def test_temperature_upweights_rare_values_and_pools_long_tail(spark):
    docs = create_documents_df(
        spark,
        [
            (1, "a", "en", 900),
            (2, "b", "en", 400),
            (3, "c", "en", 50),
            (4, "d", "en", 50),
        ],
    )
    mixture = fit_mixture(docs, {"source": TemperatureTarget(0.5, max_values=2)})
    assert mixture.margins[0].targets == pytest.approx([3 / 6, 2 / 6, 1 / 6])
    assert [row[-2] for row in rows(sample_mixture(docs, mixture))] == pytest.approx(
        [1 / 3, 1 / 2, 1, 1]
    )


def test_max_lift_prevents_rare_value_from_collapsing_sample_size(spark):
    docs = create_documents_df(
        spark, [(1, "a", "en", 500_000), (2, "b", "en", 499_999), (3, "typo", "en", 1)]
    )
    mixture = fit_mixture(docs, {"source": TemperatureTarget(0, max_lift=2)})
    assert mixture.margins[0].targets == pytest.approx(
        [0.499999, 0.499999, 0.000002, 0]
    )
    assert mixture.expected_tokens == pytest.approx(500_000)


def test_excludes_values_without_targets_and_ignores_targets_without_data(spark):
    docs = create_documents_df(
        spark, [(1, "a", "en", 10), (2, "b", "en", 10), (3, None, "en", 10)]
    )
    mixture = fit_mixture(docs, {"source": {"a": 1, "absent": 5}})
    assert [row[-2:] for row in rows(sample_mixture(docs, mixture))] == [
        (1.0, True),
        (0.0, False),
        (0.0, False),
    ]


def test_conflicting_targets_are_reported_and_last_takes_precedence(spark):
    docs = create_documents_df(spark, [(1, "a", "en", 100), (2, "b", "de", 100)])
    mixture = fit_mixture(
        docs, {"source": {"a": 9, "b": 1}, "lang": {"en": 1, "de": 9}}
    )
    assert not mixture.meets_targets
    assert mixture.margins[1].expected_shares == pytest.approx([0.1, 0.9, 0])


def test_preserves_columns_and_handles_nulls_duplicates_and_empty_input(spark):
    targets = {"source": TemperatureTarget(0), "lang": TemperatureTarget(1)}
    edge_case_records = [
        (1, "a", None, 5),
        (1, "a", None, 5),
        (None, None, None, 5),
        (2, "a", None, None),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, edge_case_records))
    sampled_df = sample_mixture(docs, fit_mixture(docs, targets))
    assert_keeps_columns(sampled_df, docs)
    assert [row[-2] for row in rows(sampled_df)] == pytest.approx([0.5, 0.5, 0.5, 1])
    for records in ([], [(1, "a", "en", 0), (2, "b", "en", -3)]):
        docs = create_documents_df(spark, records)
        sampled_df = sample_mixture(docs, fit_mixture(docs, targets))
        assert [row[-2:] for row in rows(sampled_df)] == [(1.0, True)] * len(records)


def test_high_cardinality_column_gets_per_value_targets(spark):
    sizes = range(1000, 4000)
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                (size, f"host{size}" if size > 1000 else None, "en", size)
                for size in sizes
            ],
        )
    )
    sampled_df = sample_mixture(
        docs,
        fit_mixture(
            docs, {"lang": TemperatureTarget(1), "source": TemperatureTarget(0.5)}
        ),
    )
    assert_keeps_columns(sampled_df, docs)
    probabilities = [
        probability
        for _, probability in sorted(
            sampled_df.select("doc_id", "probability").collect()
        )
    ]
    assert probabilities == pytest.approx(
        [(1000 / size) ** 0.5 for size in sizes], rel=1e-3
    )
    assert "hashpartitioning" not in get_physical_plan(sampled_df)


def test_exceeding_max_cells_raises_unless_values_are_pooled(corpus, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_CELLS", 500)
    with pytest.raises(ValueError, match="max_values"):
        fit_mixture(corpus, {"doc_id": TemperatureTarget(0.5)})
    mixture = fit_mixture(corpus, {"doc_id": TemperatureTarget(1, max_values=200)}, 0.5)
    min_probability, max_probability = (
        sample_mixture(corpus, mixture)
        .agg(F.min("probability"), F.max("probability"))
        .first()
    )
    assert (min_probability, max_probability) == pytest.approx((0.5, 0.5))
