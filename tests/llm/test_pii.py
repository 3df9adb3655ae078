"""Tests for PII detection. All addresses, numbers and accounts are synthetic."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from forecourt.llm.pii import boosting
from forecourt.llm.pii.candidates import CANDIDATE_GENERATORS
from forecourt.llm.pii.examples import generate_synthetic_examples
from forecourt.llm.pii.formats import RULES
from forecourt.llm.pii.model import find_pii, fit_pii_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PYTHON_NODES,
    assert_keeps_columns,
    collect_sorted_by_id,
    documents,
    get_spans,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def digits(text):
    return [int(char) for char in re.findall("[0-9]", text)]


def passes_luhn(card_digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(digits(text)) <= 19 and passes_luhn(digits(text)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def test_rules_match_reference_patterns(spark, model):
    rng = Random(1)
    fragments = [*"..@@ -+()_\n😀é0179", "a@b.c", "x.org", "255.", "256.", "0001."]
    fragments += ["4111 1111 1111 1111", "+49 30 1234", "42424242"]
    texts = (
        EDGE_CASE_TEXTS
        + ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
        + ["1.2.3.4.5.6.7.8", "a@b.c_d@e.f"]
    )
    for text, row in zip(
        texts,
        collect_sorted_by_id(find_pii(documents(spark, texts), model)),
        strict=True,
    ):
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        assert get_spans(row.pii, by_rule=True) == sorted(
            expected, key=lambda span: span[1]
        )
        assert row.pii or row.redacted_text == text


def test_trees_are_accurate_and_calibrated_on_unseen_examples(spark, model):
    results = find_pii(
        generate_synthetic_examples(spark, 1500, seed=99), model
    ).collect()
    recalled = [
        tuple(label) in {finding[:3] for finding in row.pii}
        for row in results
        for label in row.labels
    ]
    scored_predictions = [
        (finding.score, finding[:3] in map(tuple, row.labels))
        for row in results
        for finding in row.pii
        if finding.score
    ]
    mean_score, precision = np.mean(scored_predictions, axis=0)
    assert (
        np.mean(recalled) > 0.95
        and precision > 0.95
        and abs(mean_score - precision) < 0.03
    )


def test_context_distinguishes_pii_from_false_positives(spark, model):
    expected = {
        "😀 Call me on 415-555-0132 or jo.doe [at] example [dot] org.": "😀 Call me on [PHONE] or [EMAIL].",
        "Their SSN is 078-05-1120, born 1984-03-27.": "Their SSN is [NATIONAL_ID], born [BIRTH_DATE].",
        "two cards 4111111111111111 5500005555555559": "two cards [CARD] [CARD]",
        "Pay to DE89 3704 0044 0532 0130 00 from 2001:db8:85a3::8a2e today": "Pay to [IBAN] from [IP] today",
        "\ufeffa@example.com\ufeff 10.0.0.1": "\ufeff[EMAIL]\ufeff [IP]",
    }
    non_pii_texts = [
        "Your order 415-555-0132 shipped",
        "It was released 1984-03-27 at 12:30:45",
        "ISBN 978-3-161-48410-0",
    ]
    redacted = [
        row.redacted_text
        for row in collect_sorted_by_id(
            find_pii(documents(spark, [*expected, *non_pii_texts]), model)
        )
    ]
    assert redacted == [*expected.values(), *non_pii_texts]


def test_handles_long_repetitive_texts_and_many_findings(spark, model):
    texts = [
        "a" * 500_000 + " z@example.com",
        "1 " * 50_000,
        "x@" + "y." * 50_000 + "z",
    ]
    texts += ["mail a@example.com é " * 10_000]
    results = collect_sorted_by_id(find_pii(documents(spark, texts), model))
    assert [len(get_spans(row.pii, by_rule=True)) for row in results] == [
        1,
        0,
        1,
        10_000,
    ]
    assert results[3].redacted_text == "mail [EMAIL] é " * 10_000


def test_preserves_columns_and_handles_null_ids_and_empty_input(
    spark, model, sample_dir
):
    docs = with_conflicting_columns(
        documents(spark, ["a@example.com", "a@example.com", None], [1, 1, None])
    )
    assert_keeps_columns(find_pii(docs, model), docs)
    assert find_pii(documents(spark, []), model).collect() == []
    plan = get_physical_plan(
        find_pii(spark.read.parquet(f"{sample_dir}/documents.parquet"), model)
    )
    assert not PYTHON_NODES.search(plan) and "Exchange" not in plan


def test_trees_learn_feature_interaction_and_match_generated_sql(spark):
    features = np.random.default_rng(0).integers(10, size=(600, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    trees = boosting.fit_trees(features, labels, trees=10, depth=2)
    margins = boosting.margins(trees, features)
    assert ((margins > 0) == labels).all()
    features_df = spark.createDataFrame(
        [(row,) for row in features[:20].tolist()], "f array<int>"
    )
    sql_margins = features_df.selectExpr(boosting.margin_sql(trees, "f")).collect()
    assert [margin for (margin,) in sql_margins] == pytest.approx(margins[:20])


def test_redacts_names_with_context_cues_and_street_addresses(spark, model):
    expected = {
        "Dear Zoë O'Neill, welcome to New York.": "Dear [NAME], welcome to New York.",
        "Dr. Okafor flew to Buenos Aires": "Dr. [NAME] flew to Buenos Aires",
        "My name is Robin J. McAllister and I live at 221 Maple Street.": "My name is [NAME] and I live at [ADDRESS].",
        "Frau Brandt wohnt in der Lindenstraße 14a": "Frau [NAME] wohnt in der [ADDRESS]",
        "au 12 rue de la Fontaine, puis Calle Mayor 5": "au [ADDRESS], puis [ADDRESS]",
    }
    non_pii_texts = [
        "See Chapter 12 of Modern Physics",
        "The 2019 Honda Civic",
        "United Nations",
        "on 4 July we met",
    ]
    redacted = [
        row.redacted_text
        for row in collect_sorted_by_id(
            find_pii(documents(spark, [*expected, *non_pii_texts]), model)
        )
    ]
    assert redacted == [*expected.values(), *non_pii_texts]


def test_long_runs_of_capitalised_words_are_not_flagged(spark, model):
    texts = ["Word " * 20_000, "W" + "o" * 500_000, "WORD" * 100_000]
    assert [
        row.pii
        for row in collect_sorted_by_id(find_pii(documents(spark, texts), model))
    ] == [[], [], []]


def test_detects_no_names_or_addresses_in_sample_corpus(spark, model, sample_dir):
    results = (
        find_pii(spark.read.parquet(f"{sample_dir}/documents.parquet"), model)
        .select("pii.kind")
        .collect()
    )
    assert not {"name", "address"}.intersection(
        kind for (kinds,) in results for kind in kinds
    )


@pytest.mark.parametrize(
    "searches", [CANDIDATE_GENERATORS, RULES], ids=["generators", "rules"]
)
def test_substring_prefilter_has_no_false_negatives(spark, searches):
    prefiltered_searches = [search for search in searches if search.marks]
    examples = (
        generate_synthetic_examples(spark)
        .select(*[col("text").rlike(s.pattern) for s in prefiltered_searches], "text")
        .collect()
    )
    for index, search in enumerate(prefiltered_searches):
        matched_texts = [example.text for example in examples if example[index]]
        assert matched_texts and all(
            any(marker in text for marker in search.marks) for text in matched_texts
        )
