"""Tests for CSV extracts, the table store and scratch storage."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, spark_partition_id

from forecourt.sources.csv_files import export_csv, load_csv
from forecourt.sources.scratch import (
    materialize,
    materialize_with_counts,
    scratch_scope,
    shared_folder,
)
from forecourt.sources.store import TableStore
from tests.support import create_df, rows, settings

# Synthetic strings that exercise CSV edge cases.
EDGE_CASE_STRINGS = [
    "00123",
    " padded\t",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#1",
    "é😀",
    "null",
]


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    schema = "id bigint, text string, amount double, day date, at timestamp_ntz, flag boolean"
    typed_values = (
        12345678.91,
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30, 0, 123456),
        True,
    )
    records = [
        (2**60 + i, text, *typed_values)
        for i, text in enumerate([*EDGE_CASE_STRINGS, "x" * 100_000])
    ]
    export_csv(
        create_df(spark, schema, [(1, "", None, None, None, None), *records]),
        f"{tmp_path}/t.csv",
    )
    assert rows(load_csv(spark, f"{tmp_path}/t.csv", schema)) == [
        (1, None, None, None, None, None),
        *records,
    ]


def test_reads_csv_from_external_writers(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(
        b'id,at,flag,note\r\n1,2024-01-02T03:04:05.5,True,""\r\n2,2024-01-02,False,x\r\n'
    )
    assert rows(
        load_csv(
            spark,
            f"{tmp_path}/t.csv",
            "id bigint, at timestamp_ntz, flag boolean, note string",
        )
    ) == [
        (1, datetime(2024, 1, 2, 3, 4, 5, 500000), True, None),
        (2, datetime(2024, 1, 2), False, "x"),
    ]


@pytest.mark.parametrize("end", ["\r\n", "\n"])
def test_quoted_newlines_are_preserved_with_crlf_or_lf_endings(spark, tmp_path, end):
    notes = ["a\r\nb", "a\nb", "a\rb", "a\r", "\r\n"]
    records = [
        "id,note",
        *(f'{row_id},"{note}"' for row_id, note in enumerate(notes)),
        "9,plain",
        "",
    ]
    (tmp_path / "t.csv").write_bytes(end.join(records).encode())
    assert rows(load_csv(spark, f"{tmp_path}/t.csv", "id bigint, note string")) == [
        *enumerate(notes),
        (9, "plain"),
    ]


@pytest.mark.parametrize("amount", ["12f", "12d", "NaN", "Infinity", "0x1p3", "1e999"])
def test_malformed_or_non_finite_amount_is_rejected(spark, tmp_path, amount):
    (tmp_path / "t.csv").write_text(f"id,amount\n1,{amount}\n")
    with pytest.raises(PySparkException, match="amount is not a number"):
        load_csv(spark, f"{tmp_path}/t.csv", "id bigint, amount double").collect()


def test_single_line_mode_splits_input_and_rejects_multiline_records(spark, tmp_path):
    records = [(row_id, f'a, "b" {row_id}') for row_id in range(500)]
    schema = "id bigint, note string"
    export_csv(create_df(spark, schema, records).coalesce(1), f"{tmp_path}/t.csv")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        loaded_df = load_csv(spark, f"{tmp_path}/t.csv", schema, single_line=True)
        assert (
            rows(loaded_df) == records
            and loaded_df.select(spark_partition_id()).distinct().count() > 3
        )
    (tmp_path / "broken.csv").write_text('id,note\n1,"first\n2,second"\n')
    with pytest.raises(PySparkException, match="line break"):
        load_csv(spark, f"{tmp_path}/broken.csv", schema, single_line=True).collect()


@pytest.mark.parametrize(
    "content",
    [
        "day,id\n1,2024-01-02\n",
        "id,day\n1.5,\n",
        "id,day\n1,2024\n",
        "id,day\n1\n",
        "id,day\n1,2024-01-02,x\n",
    ],
    ids=[
        "wrong header",
        "not an integer",
        "not a date",
        "too few cells",
        "too many cells",
    ],
)
def test_malformed_csv_fails_without_committing_any_table(
    spark, tmp_path, store, content
):
    (tmp_path / "t.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.replace_all(
            {
                "good": spark.range(1),
                "bad": load_csv(spark, f"{tmp_path}/t.csv", "id bigint, day date"),
            }
        )
    assert not store.exists("good") and not store.exists("bad")


def test_failed_write_preserves_previous_version(spark, store):
    store.replace("t", spark.range(3), "first")
    with pytest.raises(PySparkException, match="broken"):
        store.replace(
            "t",
            spark.range(9, numPartitions=3).selectExpr(
                "if(id = 8, raise_error('broken'), id) AS id"
            ),
        )
    assert rows(store.read("t")) == [(0,), (1,), (2,)]
    assert store.receipt("t").label == "first"


def test_overwriting_table_from_itself_retains_previous_version(spark, store):
    original_df = store.replace("t", spark.range(3))
    original_locations = store.locations("t")
    store.replace("t", original_df.filter("id > 0"))
    assert rows(store.read("t")) == [(1,), (2,)]
    assert original_df.count() == 3
    assert store.superseded("t") == original_locations


def test_append_is_idempotent_per_part(spark, store):
    for part, start in (("monday", 0), ("tuesday", 1), ("tuesday", 2)):
        store.append("t", spark.range(start, start + 1), part)
    assert rows(store.read("t")) == [(0,), (1,)]
    assert rows(store.read("t", ["sunday"])) == []


def test_compaction_preserves_rows_and_part_names(spark, store):
    for day in range(4):
        store.append("t", spark.range(day, day + 1), f"day {day}")
    store.compact("t")
    assert (len(store.locations("t")), len(store.superseded("t"))) == (2, 3)
    assert rows(store.read("t")) == [(0,), (1,), (2,), (3,)]
    assert list(store.receipt("t").parts) == ["day 0", "day 1", "day 2", "day 3"]
    with pytest.raises(ValueError, match="together"):
        store.read("t", ["day 2", "day 3"])


def test_append_to_full_refresh_table_is_rejected(spark, store):
    store.replace("t", spark.range(1))
    with pytest.raises(ValueError, match="built whole"):
        store.append("t", spark.range(1), "monday")


def test_replace_months_overwrites_only_specified_partitions(spark, store):
    def create_dates_df(*values):
        return create_df(spark, "day date", [(value,) for value in values])

    store.replace_months(
        "t",
        create_dates_df(date(2024, 1, 5), date(2024, 2, 5), date(2024, 3, 5), None),
        "day",
        [],
    )
    january_partition = store.receipt("t").parts["2024-01-01"]
    store.replace_months(
        "t", create_dates_df(date(2024, 2, 9)), "day", ["2024-02-01", "2024-03-01"]
    )
    assert rows(store.read("t")) == [(date(2024, 1, 5),), (date(2024, 2, 9),), (None,)]
    assert store.receipt("t").parts["2024-01-01"] == january_partition


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(FileNotFoundError, match="raw_leads"):
        store.read("raw_leads")


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        Path(file.removeprefix("file://")).is_relative_to(shared_dir) for file in files
    )
    assert materialize_with_counts(spark.range(5), col("id") > 2, lit(True))[1] == [
        2,
        5,
    ]


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_scope_df = materialize(spark.range(5))
    with scratch_scope(spark):
        files = materialize(spark.range(5)).inputFiles()
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )
    assert outer_scope_df.count() == 5


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
