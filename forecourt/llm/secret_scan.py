"""Credential detection using regex rules and token efficiency (characters per token).

A tokenizer trained on natural language averages three or more characters per token on words and names, but under two
on random strings. Candidates are extracted and filtered with built-in functions, so only those few strings reach
Python. No shuffle is required.
"""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    length,
    regexp_extract,
    zip_with,
)

from forecourt.llm.expressions import null_to_empty
from forecourt.llm.findings import (
    RegexRule,
    make_finding,
    find_regex_matches,
    redact_findings,
    resolve_findings,
)
from forecourt.llm.frames import unique_column_name

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 32 << 20

# Pre-tokenization pattern that these vocabularies expect to be applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

RULES = (
    RegexRule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 12,
    ),
    RegexRule("access", "AKIA[A-Z0-9]{14,}+"),
    RegexRule("hex", "[0-9a-f]{16,}+"),
)
RANDOM_KIND = "random"

# Known false positives: formats that may tokenize poorly but are not secrets.
ALLOWLISTED_FORMATS = {
    "hex digest": "(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})",
    "integrity digest": "sha(?:1|256|384|512)-.++",
    "content address": "Qm[1-9A-HJ-NP-Za-km-z]{44}",
    "UUID": "(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    "ULID": "0[0-9A-HJKMNP-TV-Z]{25}",
    "number or date": "[0-9_/TZ-]++",
    "camel case name": "[a-z]*+(?:[A-Z][a-z]{2,}+)++[0-9]{0,4}",
    "word, separated name or path": "(?:(?:[A-Z]?[a-z]++|[A-Z]++)?+[0-9]{0,8}+(?:[_/-]++|$))++",
}
# Preceding text that marks a candidate as a digest or embedded file, regardless of its format.
ALLOWLISTED_LABEL_PATTERN = r"""(?i)(?:\b(?:sha-?\d*|md5|checksum|digest|etag|commit|integrity)[\s"':=]*|;base64,)\z"""


def scan_secrets(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    *,
    max_chars_per_token: float = 1.8,
    min_chars: int = 20,
    text_col: str = "text",
) -> DataFrame:
    """Add `secrets` (findings sorted by start offset) and `redacted_text`.

    Matches of RULES are always reported. A run of at least `min_chars` base64 or base64url characters is scored by its
    characters per token. It is reported as 'random' if the score is at most `max_chars_per_token`, it is not an
    allowlisted digest or identifier, and it is not contained in another finding.

    vocabulary_path: a tiktoken rank file, broadcast to executors. Defaults to VOCABULARY_FILE in $TOKENIZER_DIR.

    Null or empty text has no findings and is returned unchanged. Rows are scanned independently, without truncation and
    regardless of other columns, so duplicate rows get identical results and empty input produces empty output.
    """
    count_tokens = _make_token_counter(docs.sparkSession, vocabulary_path)
    text = null_to_empty(text_col)
    candidates_col = unique_column_name(docs, "candidates")
    candidates = F.filter(
        find_regex_matches(text, f"[A-Za-z0-9+/_-]{{{min_chars},}}+={{0,2}}"),
        lambda match: ~_is_allowlisted(match),
    )
    scored = zip_with(
        candidates_col,
        count_tokens(col(candidates_col)["value"]),
        lambda match, n_tokens: make_finding(
            RANDOM_KIND, match, (match["end"] - match["start"]) / n_tokens
        ),
    )
    random_findings = F.filter(
        scored, lambda finding: finding["score"] <= max_chars_per_token
    )
    findings = concat(*[rule.findings(text) for rule in RULES], random_findings)
    return (
        docs.withColumn(candidates_col, candidates)
        .withColumn(
            "secrets",
            resolve_findings(findings, [*(rule.kind for rule in RULES), RANDOM_KIND]),
        )
        .withColumn("redacted_text", redact_findings(col(text_col), col("secrets")))
        .drop(candidates_col)
    )


def _is_allowlisted(match: Column) -> Column:
    return match["value"].rlike(
        f"^(?:{'|'.join(ALLOWLISTED_FORMATS.values())})=*$"
    ) | match["before"].rlike(ALLOWLISTED_LABEL_PATTERN)


def _make_token_counter(spark: SparkSession, vocabulary_path: str | None):
    """Return a UDF that maps an array of strings to an array of their token counts."""
    path = Path(vocabulary_path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    lines = map(bytes.split, path.read_bytes().strip().splitlines())
    ranks = spark.sparkContext.broadcast(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )

    @arrow_udf("array<int>")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding(
            "scan",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks.value,
            special_tokens={},
        )
        for batch in batches:
            counts = [
                [len(encoding.encode_ordinary(value)) for value in values]
                for values in batch.to_pylist()
            ]
            yield pa.array(counts, pa.list_(pa.int32()))

    return count_tokens
