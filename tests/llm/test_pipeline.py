"""Tests for pipeline stages on a synthetic corpus with injected defects, and full-table queries against reference SQL."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from forecourt.llm import plain_sql, queries
from forecourt.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    random_words,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, assert_tables_equal

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(data_dir, docs, items):
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, docs), data_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table("item_id bigint, text string", items),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_exactly_its_injected_defects(spark, tmp_path):
    rng = Random(1)
    clean_texts = [" ".join(random_words(rng, 100)) for _ in range(300)] + [
        " ".join(random_words(rng, 50_000))
    ]
    benchmark_text = " ".join(random_words(rng, 12))
    defects_by_stage = {
        "quality_rules": [*EDGE_CASE_TEXTS, "again and " * 60],
        "near_duplicates": [
            clean_texts[0],
            f"{clean_texts[1]} and more",
            clean_texts[-1].upper(),
        ],
        "decontamination": [f"{' '.join(random_words(rng, 80))} {benchmark_text}"],
    }
    texts = clean_texts + [
        text for defects in defects_by_stage.values() for text in defects
    ]
    languages = ["en", "de", None]
    sources = ["web"] * 6 + ["books", None]
    records = [
        (None if i == 5 else i, text, languages[i % 3], sources[i % 8], None)
        for i, text in enumerate(texts)
    ]
    data_dir = write_corpus(tmp_path, [*records, records[2]], [(1, benchmark_text)])
    defects_by_stage["near_duplicates"].append(clean_texts[2])

    conflicting_outputs = dict.fromkeys(
        ["kept", "n_words", "contaminated", "topic", "selected", "document"],
        lit("untouched"),
    )
    docs = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).withColumns(conflicting_outputs)
    columns, row_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        removed_texts = [row.text for row in docs.collect()]
        docs = materialize(stage(spark, docs, data_dir))
        for row in docs.collect():
            removed_texts.remove(row.text)
            assert set(row[5 : len(columns)]) == {"untouched"}
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
        assert name == "mixing" or sorted(removed_texts, key=repr) == sorted(
            defects_by_stage.get(name, []), key=repr
        )
        row_counts[name] = docs.count()
    assert 0 < row_counts["mixing"] < row_counts["decontamination"] == len(clean_texts)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.similarity_components, plain_sql.SIMILARITY_COMPONENTS),
        (queries.deduplicated_passages, plain_sql.DEDUPLICATED_PASSAGES),
        (queries.benchmark_overlap, plain_sql.BENCHMARK_OVERLAP),
    ],
    ids=["similarity_components", "deduplicated_passages", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_tables_equal(query(spark, sample_dir), query_duckdb(sample_dir, statement))
