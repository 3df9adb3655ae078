"""Tests for secret detection. All keys, passwords and digests here are fake."""

import base64
import re
from random import Random

from forecourt.llm.secret_scan import scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_keeps_columns,
    collect_sorted_by_id,
    documents,
    get_spans,
    with_conflicting_columns,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
FAKE_SECRET = "q8ZxT3vKp0LmW9sYb2RdN7cJ"


def test_rules_match_reference_regexes(spark):
    rng = Random(1)
    fragments = [*"==: \"'\n😀", "token", "token=", "PassWd:", "api_key", "ſecret"]
    fragments += ["AKIA", "ABCDEF7", "0123abcd", "beef", "x.y"]
    texts = (
        EDGE_CASE_TEXTS
        + ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
        + ["token=secret: 0123456789xyz"]
    )
    for text, row in zip(
        texts, collect_sorted_by_id(scan_secrets(documents(spark, texts))), strict=True
    ):
        expected = [
            (rule, *match.span())
            for rule, (pattern, group, min_length) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        assert get_spans(row.secrets, by_rule=True) == sorted(
            expected, key=lambda span: span[1]
        )
        assert row.secrets or row.redacted_text == text


def test_redacts_random_strings(spark):
    rng = Random(2)
    keys = [
        base64.urlsafe_b64encode(rng.randbytes(rng.randrange(18, 48))).decode()
        for _ in range(300)
    ]
    scanned = scan_secrets(
        documents(spark, [f"é use {key} here" for key in keys])
    ).collect()
    assert sum(
        row.redacted_text == "é use [RANDOM] here" for row in scanned
    ) >= 0.97 * len(keys)


def test_ignores_digests_identifiers_and_words(spark):
    texts = [
        "123e4567-e89b-12d3-a456-426614174000",
        "9E107D9D372BB6826BD81D3542A419D6",
        f"sha384-{FAKE_SECRET}",
        f"checksum: {FAKE_SECRET}",
        f"data:image/png;base64,{FAKE_SECRET}",
        "AbstractSingletonProxyFactoryBean MAX_RETRY_COUNT_PER_HOST usr/local/lib/python3/site-packages",
        "Donaudampfschifffahrtsgesellschaft getHTTPResponseCodeOrNull 2024-01-02T03-04-05-000Z "
        + "-" * 40,
    ]
    assert [
        row.secrets
        for row in collect_sorted_by_id(scan_secrets(documents(spark, texts)))
    ] == [[]] * len(texts)


def test_handles_long_tokens_and_many_matches(spark):
    blob = base64.b64encode(Random(3).randbytes(300_000)).decode()
    scanned = collect_sorted_by_id(
        scan_secrets(
            documents(
                spark,
                [
                    "z_" * 300_000 + f" {FAKE_SECRET}",
                    blob,
                    f"{FAKE_SECRET} é " * 10_000,
                ],
            )
        )
    )
    assert [len(get_spans(row.secrets, by_rule=False)) for row in scanned] == [
        1,
        1,
        10_000,
    ]


def test_handles_extra_columns_null_ids_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [FAKE_SECRET, FAKE_SECRET, None], [1, 1, None])
    )
    assert_keeps_columns(scan_secrets(docs), docs)
    assert scan_secrets(documents(spark, [])).collect() == []
