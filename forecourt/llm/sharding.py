"""Shard assignment that balances bytes, tokens and rows simultaneously, using vector bin packing.

Identical texts form a group and are co-located. Large groups are packed individually and the rest are hashed into
buckets (bundles), which bounds the number of vectors regardless of corpus size. Short and long texts are bundled
separately; otherwise all bundles would have similar loads and could not correct an imbalance. Row numbers are computed
per bundle or per slice of a large group, never over a whole shard. Heavily duplicated rows are salted with surrogate
ids so that they can be sliced too.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from forecourt.llm.expressions import null_to_empty, record, word_count
from forecourt.llm.frames import KeyedRows, unique_column_name
from forecourt.sources.scratch import materialize

LOAD_METRICS = ("bytes", "tokens", "rows")

# A single task numbers each bundle's rows, so the bundle count scales with data size. MAX_BUNDLES is reached at 130 TB.
BUNDLE_BYTES = 256 << 20
BUNDLES_PER_SHARD = 16
MIN_BUNDLES, MAX_BUNDLES = 4096, 500_000

# Packing repeats until every shard's byte size is within this fraction of the mean, or MAX_PASSES is reached.
BYTE_TOLERANCE = 0.01
MAX_PASSES = 8


def stored_size(text: Column | str) -> Column:
    """Return the size of the text in UTF-8 bytes, plus one for the trailing separator."""
    return octet_length(null_to_empty(text)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    tokens: Column | None = None,
    bundles: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each row's zero-based `shard` and `slot`, its contiguous zero-based position within that shard.

    tokens: token count per row. Defaults to the word count.
    bundles: number of hash buckets for small groups. The default scales with the shard count and corpus size.
        At most seven times this many rows are collected and broadcast.

    A group is split across shards only if its bytes exceed the target shard size. Null and empty texts form one group
    and count as one byte each. Duplicate rows and null ids get slots like any other row. The result is independent of
    input order and partitioning, except that rows with the same id and text may swap slots. Only when such duplicates
    exceed a bundle's load can repartitioning produce a different, equally balanced packing. Empty input produces empty
    output.
    """
    if shards < 1:
        raise ValueError("there must be a shard or more")
    salt_col = unique_column_name(docs, "serial")
    docs = docs.withColumn(salt_col, lit(None).cast("long"))
    group = xxhash64(null_to_empty(text_col))
    member = xxhash64(id_col, salt_col)
    tokens = (
        word_count(text_col)
        if tokens is None
        else greatest(tokens, lit(0)).cast("long")
    )
    loads = record(
        group=group, member=member, bytes=stored_size(text_col), tokens=tokens, rows=1
    )
    row_loads = materialize(_compute_loads(docs, loads))
    sum_exprs = [F.sum(metric).alias(metric) for metric in LOAD_METRICS]
    totals = np.array(
        [total or 1 for total in row_loads.agg(*sum_exprs).first()], float
    )
    target_bundles = max(
        MIN_BUNDLES, BUNDLES_PER_SHARD * shards, math.ceil(totals[0] / BUNDLE_BYTES)
    )
    bundles = bundles or min(target_bundles, MAX_BUNDLES)

    large_groups = materialize(
        _find_oversized_groups(
            row_loads.groupBy("group").agg(*sum_exprs), totals, shards, bundles
        )
    )
    hot_keys = _find_oversized_duplicate_keys(
        row_loads.join(broadcast(large_groups), "group", "left_semi"), totals, bundles
    )
    if hot_keys.size:
        salted = _with_surrogate_ids(
            hot_keys.matching(docs, xxhash64(group, member)), salt_col
        )
        docs = hot_keys.others(docs, xxhash64(group, member)).union(salted)
        row_loads = hot_keys.others(row_loads, xxhash64("group", "member")).union(
            _compute_loads(salted, loads)
        )

    with_unit = partial(
        _with_packing_unit,
        large=large_groups,
        bundles=bundles,
        mean_size=float(totals[0] / totals[2]),
    )
    units = (
        with_unit(row_loads, "piece", *map(col, ("group", "member", "bytes")))
        .groupBy("piece")
        .agg(*sum_exprs)
    )
    layout = docs.sparkSession.createDataFrame(
        _lay_out(units.select("piece.*", *LOAD_METRICS).toArrow(), totals, shards)
    )

    unit_col, placement_col, row_num_col = (
        unique_column_name(docs, prefix) for prefix in ("piece", "place", "number")
    )
    placements = layout.select(
        struct(struct("item", "slice", "loose").alias("piece"), "shard", "first").alias(
            placement_col
        )
    )
    return (
        with_unit(docs, unit_col, group, member, stored_size(text_col))
        .withColumn(
            row_num_col,
            row_number().over(Window.partitionBy(unit_col).orderBy(group, id_col)),
        )
        .join(broadcast(placements), col(unit_col) == col(placement_col)["piece"])
        .withColumns(
            {
                "shard": col(placement_col)["shard"],
                "slot": col(placement_col)["first"] + col(row_num_col) - 1,
            }
        )
        .drop(salt_col, unit_col, placement_col, row_num_col)
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _compute_loads(docs: DataFrame, loads: Column) -> DataFrame:
    return docs.select(loads.alias("loads")).select("loads.*")


def _relative_load(totals: np.ndarray, bundles: int) -> Column:
    """Return an aggregated row's load as a multiple of the average bundle load, taking the maximum across metrics."""
    return (
        greatest(
            *[
                col(metric) / float(total)
                for metric, total in zip(LOAD_METRICS, totals, strict=True)
            ]
        )
        * bundles
    )


def _find_oversized_groups(
    group_loads: DataFrame, totals: np.ndarray, shards: int, bundles: int
) -> DataFrame:
    """Return the groups that exceed the average bundle load on any metric. There are at most `bundles` per metric."""
    relative_load = _relative_load(totals, bundles)
    exceeds_shard = col("bytes") / float(totals[0]) * shards > 1
    return group_loads.filter(relative_load > 1).select(
        "group", ceil(relative_load).alias("slices"), exceeds_shard.alias("loose")
    )


def _find_oversized_duplicate_keys(
    row_loads: DataFrame, totals: np.ndarray, bundles: int
) -> KeyedRows:
    """Return the keys of duplicate rows (same id and text) whose combined load exceeds the average bundle load."""
    grouped = row_loads.groupBy(xxhash64("group", "member").alias("key"))
    key_loads = grouped.agg(*[F.sum(metric).alias(metric) for metric in LOAD_METRICS])
    return KeyedRows.store(
        key_loads.filter(
            (col("rows") > 1) & (_relative_load(totals, bundles) > 1)
        ).select("key")
    )


def _with_surrogate_ids(duplicates: DataFrame, salt_col: str) -> DataFrame:
    """Set `salt_col` to a unique id per row, materialized so that later stages and task retries see the same ids."""
    salted = duplicates.withColumn(salt_col, monotonically_increasing_id())
    materialized = materialize(
        salted.toDF(*[f"column_{i}" for i in range(len(salted.columns))])
    )
    return materialized.toDF(*salted.columns)


def _with_packing_unit(
    df: DataFrame,
    name: str,
    group: Column,
    member: Column,
    size: Column,
    large: DataFrame,
    bundles: int,
    mean_size: float,
) -> DataFrame:
    """Add each row's packing unit: a bundle (`slice` -1) or a slice of a large group.

    Slices marked `loose` may be assigned to different shards.
    """
    group_info = col(name)
    bundle_id = pmod(group, lit(math.ceil(bundles / 2))) * 2 + (size > mean_size).cast(
        "int"
    )
    bundle = record(item=bundle_id, slice=lit(-1).cast("long"), loose=True)
    group_slice = record(
        item=group, slice=pmod(member, group_info["slices"]), loose=group_info["loose"]
    )
    joined = df.join(
        broadcast(large.select(struct("*").alias(name))),
        group == group_info["group"],
        "left",
    )
    return joined.withColumn(
        name, when(group_info.isNull(), bundle).otherwise(group_slice)
    )


def _lay_out(pieces: pa.Table, totals: np.ndarray, shards: int) -> pa.Table:
    """Assign each packing unit a `shard` and its `first` slot in that shard."""
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("loose", "item", "slice")]
    )
    item_ids = pieces["item"].to_numpy()
    row_counts = pieces["rows"].to_numpy()
    is_item_start = (
        pieces["loose"].to_numpy()
        | (item_ids != np.roll(item_ids, 1))
        | (np.arange(len(item_ids)) == 0)
    )
    vectors = (
        np.column_stack([pieces[metric].to_numpy() for metric in LOAD_METRICS]) / totals
    )
    shard_ids = pack_bins(
        np.add.reduceat(vectors, np.flatnonzero(is_item_start)), shards
    )[np.cumsum(is_item_start) - 1]
    offsets = np.empty(len(row_counts), np.int64)
    next_slot = np.zeros(shards, np.int64)
    for i, (shard_id, row_count) in enumerate(zip(shard_ids, row_counts, strict=True)):
        offsets[i] = next_slot[shard_id]
        next_slot[shard_id] += row_count
    return (
        pieces.drop_columns(list(LOAD_METRICS))
        .append_column("shard", [shard_ids])
        .append_column("first", [offsets])
    )


def pack_bins(vectors: np.ndarray, n_bins: int) -> np.ndarray:
    """Assign each vector to a bin using the dot product heuristic (Panigrahy et al., 2011).

    Vectors are placed largest first, each in the bin whose residual capacity gives the highest dot product, with ties
    going to the lowest index. Later passes remove and reassign each vector given the other assignments. The first
    dimension has priority: a vector that exceeds bin capacity in that dimension gets a dedicated bin, and the
    dimension's weight increases with each pass while it remains unbalanced.
    """
    bin_ids = np.empty(len(vectors), np.int32)
    capacity = vectors.sum(axis=0) / n_bins
    oversized = vectors[:, 0] > capacity[0]
    if 0 < (n_oversized := int(oversized.sum())) < n_bins:
        bin_ids[oversized], bin_ids[~oversized] = np.arange(
            n_oversized
        ), n_oversized + pack_bins(vectors[~oversized], n_bins - n_oversized)
        return bin_ids
    residual = np.tile(capacity, (n_bins, 1))
    weights = np.ones(len(capacity))
    for pass_index in range(MAX_PASSES):
        for item in np.argsort(-vectors.sum(axis=1), kind="stable"):
            if pass_index:
                residual[bin_ids[item]] += vectors[item]
            bin_ids[item] = (residual @ (weights * vectors[item])).argmax()
            residual[bin_ids[item]] -= vectors[item]
        if pass_index:
            if np.abs(residual[:, 0]).max() <= BYTE_TOLERANCE * capacity[0]:
                break
            weights[0] *= 4
    return bin_ids
