"""Synthetic corpus builders and reference implementations for testing the operators."""

import re
import string
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

PYTHON_NODES = re.compile("Python|Pandas|Arrow|ExistingRDD")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "a b c\x00d \x1c e",
    "É é 😀 İ ß\n\n😀 İ ß\nÉ é 😀 İ ß",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def make_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def random_words(rng: Random, count: int, vocab_size: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Create a multi-partition documents DataFrame, with IDs starting at 0 unless `ids` is given."""
    records = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_df(spark, "doc_id bigint, text string", list(records))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    names = "id key size words group piece a.b "
    names += (
        "_record_0 _KEY_0 _candidates_0 _pooled_0 _cuts_0 _shared_0 _piece_0 _place_0"
    )
    return docs.withColumns({name: lit("untouched") for name in names.split()})


def assert_keeps_columns(result: DataFrame, docs: DataFrame) -> None:
    n_columns = len(docs.columns)
    assert result.columns[:n_columns] == docs.columns
    assert sorted(repr(row[:n_columns]) for row in result.collect()) == sorted(
        repr(row[:n_columns]) for row in docs.collect()
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def get_spans(findings: list[Row], by_rule: bool) -> list[tuple[str, int, int]]:
    return [
        (finding.kind, finding.start, finding.end)
        for finding in findings
        if finding.by_rule == by_rule
    ]


def query_duckdb(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()
