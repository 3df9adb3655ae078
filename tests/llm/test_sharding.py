"""Tests for bin packing synthetic documents into balanced shards."""

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from forecourt.llm import sharding
from forecourt.llm.sharding import assign_shards, pack_bins, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_keeps_columns,
    documents,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import rows


def generate_skewed_texts(count):
    """Generate a mix of byte-heavy, token-heavy and short texts."""
    rng = Random(1)
    factories = [
        lambda: "x" * rng.randrange(2000),
        lambda: "a " * rng.randrange(300),
        str,
        str,
    ]
    return [f"{rng.choice(factories)()}{i}" for i in range(count)]


def collect_shard_texts(assigned_df):
    """Return the texts in each shard, asserting that its slots are contiguous."""
    shards = defaultdict(list)
    for shard, slot, text in rows(assigned_df.select("shard", "slot", "text")):
        assert slot == len(shards[shard])
        shards[shard].append(text or "")
    return list(shards.values())


def compute_shard_imbalance(shards, size_fn):
    loads = [sum(map(size_fn, texts)) for texts in shards]
    return max(loads) / np.mean(loads) - 1


def test_pack_bins_maximizes_dot_product_with_residual_capacity():
    vectors = np.array([[1, 9, 0], [1, 0, 8], [1, 0, 5], [1, 4, 0]], float)
    assert pack_bins(vectors, 2).tolist() == [0, 1, 0, 1]


@pytest.mark.parametrize("bundles", [None, 400])
def test_balances_bytes_tokens_and_rows_and_colocates_duplicates(spark, bundles):
    texts = generate_skewed_texts(4000) + ["a copied text"] * 200 + EDGE_CASE_TEXTS * 2
    shards = collect_shard_texts(
        assign_shards(documents(spark, texts), 8, bundles=bundles)
    )
    assert (len(shards), sum(map(len, shards))) == (8, len(texts))
    assert sum(len(set(shard_texts)) for shard_texts in shards) == len(
        {text or "" for text in texts}
    )
    for size_fn in (
        lambda text: len(text.encode()) + 1,
        lambda text: len(split_on_whitespace(text)),
        lambda text: 1,
    ):
        assert compute_shard_imbalance(shards, size_fn) < 0.03


def test_splits_duplicate_group_larger_than_a_shard(spark):
    shards = collect_shard_texts(
        assign_shards(
            documents(spark, generate_skewed_texts(2000) + ["copy " * 70] * 1000), 8
        )
    )
    assert compute_shard_imbalance(shards, len) < 0.02


@pytest.mark.parametrize("repeated_id", [7, None])
def test_splits_heavily_duplicated_row_across_shards(spark, monkeypatch, repeated_id):
    slice_sizes = []
    original_lay_out = sharding._lay_out

    def lay_out_spy(slices, *args):
        slice_sizes.extend(slices["rows"].to_pylist())
        return original_lay_out(slices, *args)

    monkeypatch.setattr(sharding, "_lay_out", lay_out_spy)
    texts = generate_skewed_texts(2000) + ["copy " * 70] * 1000
    ids = [*range(2000), *[repeated_id] * 1000]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    assigned_df = assign_shards(docs, 8)
    assert_keeps_columns(assigned_df, docs)
    assert compute_shard_imbalance(collect_shard_texts(assigned_df), len) < 0.02
    assert sum(slice_sizes) == 3000 and max(slice_sizes) < 30


def test_balances_bytes_with_many_null_texts(spark):
    shards = collect_shard_texts(
        assign_shards(documents(spark, generate_skewed_texts(2000) + [None] * 1000), 8)
    )
    assert compute_shard_imbalance(shards, lambda text: len(text) + 1) < 0.02


def test_oversized_text_gets_its_own_shard(spark):
    shards = collect_shard_texts(
        assign_shards(
            documents(spark, ["long " * 10**6, *generate_skewed_texts(50)]), 3
        )
    )
    assert sorted(map(len, shards))[0] == 1


def test_shards_are_independent_of_partitioning_and_written_in_slot_order(
    spark, tmp_path
):
    docs = documents(spark, generate_skewed_texts(300))
    assigned_df = assign_shards(docs, 3)
    assert rows(assigned_df) == rows(assign_shards(docs.repartition(5), 3))
    write_shards(assigned_df, f"{tmp_path}/shards")
    slots = [
        pq.read_table(f"{tmp_path}/shards/shard={shard}")["slot"].to_pylist()
        for shard in range(3)
    ]
    assert sum(map(len, slots)) == 300 and all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots
    )


def test_handles_extra_columns_duplicate_or_null_ids_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a", "a", None, None, "b"], [1, 1, None, None, 1])
    )
    assigned_df = assign_shards(docs, 8)
    assert_keeps_columns(assigned_df, docs)
    assert sum(map(len, collect_shard_texts(assigned_df))) == 5
    assert assign_shards(documents(spark, []), 8).collect() == []
