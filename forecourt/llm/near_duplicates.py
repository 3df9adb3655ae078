"""Find near duplicates as the exact connected components of a thresholded Jaccard graph, using a parity sketch join.

1. Pigeonhole join. Similar sets differ in at most d shingles, so their sketches in a shared size band match on at least
   one of any d + 1 segments. Each document uses its d + 1 rarest segments as join keys, which avoids boilerplate. Most
   documents share none of these keys and need no further work.
2. Candidate groups. Each join key assigns a document to the group of its anchor, the lowest id with that segment. Any
   two similar documents therefore share a group, without materializing pairs. Identical sets are deduplicated first.
3. Verification. Each task processes one block of a group plus the group's pivot, its most representative member. It
   prunes pairs by the Hamming distance of their sketches and verifies the rest against the shingle sets.
4. Cross-block comparison. In a multi-block group, members not connected to the pivot are compared with all other
   members, one tile (pair of blocks) per task. A group of near duplicates has no such members and takes linear time. A
   group just below the threshold takes (unconnected members * all members) sketch comparisons, evenly distributed.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from forecourt.llm.expressions import index_range, null_to_empty
from forecourt.llm.frames import (
    KeyedRows,
    releasing_shuffles,
    unique_column_name,
    with_struct_fields,
)
from forecourt.llm.parity import Similarity, Tile, segment_keys, iter_shingle_sets
from forecourt.llm.words import iter_chunk_slices
from forecourt.operators.graph import connected_components
from forecourt.operators.skew import join_many_to_one
from forecourt.sources.scratch import materialize, materialize_with_counts

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Block size in shingles. Each document adds a fixed overhead, which also bounds the number of documents per block.
BLOCK_SHINGLES = 500_000
DOCUMENT_SHINGLES = 250

_TILE_KEY = ("anchor", "low", "high")


@releasing_shuffles
def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    *,
    block_shingles: int = BLOCK_SHINGLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer id, `n_shingles`, `component_id` (the component's lowest id) and `component_size`.

    Shingles are word n-grams of the ASCII-lowercased text; a text under `shingle_words` words is a single shingle. The
    threshold is inclusive. A text without words has no shingles and no edges. Rows sharing an id form one node with the
    edges of all their texts. A row with a null id has no edges and a null component. Texts are compared in full, other
    columns are ignored, and empty input produces empty output.
    """
    similarity = Similarity.of(shingle_words, threshold)
    texts, digests, unique_sets = _deduplicate_shingle_sets(
        docs, similarity, id_col, text_col
    )
    duplicate_edges = join_many_to_one(digests, unique_sets, "digest").select(
        "id", "root"
    )
    members = _build_candidate_groups(texts, similarity).join(
        unique_sets.selectExpr("root AS id", "weight"), "id"
    )
    edges = duplicate_edges.union(
        _find_verified_edges(materialize(members), texts, similarity, block_shingles)
    )
    components = connected_components(edges.filter("id != root")).withColumnRenamed(
        "node", "id"
    )
    return join_many_to_one(digests, components, "id", "left").select(
        col("id").alias(id_col),
        "n_shingles",
        coalesce("component", "id").alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the lowest id in each `near_duplicate_classes` component, preserving all columns.

    If that id has multiple rows, keep the first when ordered by text. Rows with a null id are always kept.
    """
    components = near_duplicate_classes(
        docs, shingle_words, threshold, id_col=id_col, text_col=text_col
    )
    id_stats = components.groupBy(col(id_col).alias("key")).agg(
        F.min("component_id").alias("first"), count("*").alias("rows")
    )
    affected_ids = KeyedRows.store(
        id_stats.filter("key != first OR (key = first AND rows > 1)")
    )
    repeated_ids = KeyedRows.store(affected_ids.rows.filter("key = first"))
    unaffected_docs = affected_ids.others(docs, col(id_col))
    if not repeated_ids.size:
        return unaffected_docs
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy(id_col).orderBy(
        asc_nulls_last(text_col), to_json(struct("*"))
    )
    ranked = repeated_ids.matching(docs, col(id_col)).withColumn(
        rank_col, row_number().over(window)
    )
    return unaffected_docs.union(ranked.filter(col(rank_col) == 1).drop(rank_col))


@releasing_shuffles
def count_links(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    *,
    block_shingles: int = BLOCK_SHINGLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and `n_links`, the exact number of other rows similar to it.

    Pairs are never materialized, but unlike in `near_duplicate_classes`, every similar pair of distinct sets must be
    verified, tile by tile. Rows with no words or a null id have no links. Empty input produces empty output.
    """
    similarity = Similarity.of(shingle_words, threshold)
    texts, digests, unique_sets = _deduplicate_shingle_sets(
        docs, similarity, id_col, text_col
    )
    anchors_by_id = _build_candidate_groups(texts, similarity).groupBy(
        col("id").alias("key")
    )
    anchors_by_id = KeyedRows.store(
        anchors_by_id.agg(collect_list("anchor").alias("anchors"))
    )
    candidates = with_struct_fields(
        anchors_by_id.attach(texts, col("id"), "home", "inner"),
        _make_set_summarizer(similarity)("text"),
    )
    deduplicated = candidates.dropDuplicates(["digest"]).join(unique_sets, "digest")
    members = (
        materialize(deduplicated)
        .select("*", "home.anchors", explode("home.anchors").alias("anchor"))
        .drop("home")
    )
    group_stats = members.groupBy("anchor").agg(
        _block_count(lit(True), block_shingles).alias("blocks")
    )
    tiles = _replicate_to_tiles(
        join_many_to_one(members, group_stats, "anchor"),
        _assign_block("blocks"),
        col("blocks"),
    )

    def count_tile_links(tile: pa.Table) -> pa.Table:
        anchor = tile["anchor"][0].as_py()
        anchors = tile["anchors"].to_pylist()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        for i, j in _read_tile(tile, similarity).similar_pairs(np.arange(len(tile))):
            # A pair can share several candidate groups, so count it only in the one with the lowest anchor.
            if min(set(anchors[i]).intersection(anchors[j])) == anchor:
                link_counts[[i, j]] += copies[[j, i]]
        return pa.table({"digest": tile["digest"], "links": link_counts})

    tile_counts = tiles.groupBy(*_TILE_KEY).applyInArrow(
        count_tile_links, "digest binary, links long"
    )
    totals = (
        tile_counts.union(unique_sets.select("digest", col("copies") - 1))
        .groupBy("digest")
        .sum("links")
    )
    links_per_row = join_many_to_one(
        digests, totals.toDF("digest", "links"), "digest", "left"
    )
    return links_per_row.select(
        col("id").alias(id_col), expr("if(id IS NULL, 0, nvl(links, 0)) AS n_links")
    )


def _deduplicate_shingle_sets(
    docs: DataFrame, similarity: Similarity, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return texts with non-null ids, each row's set `digest`, and the distinct sets with their lowest id as `root`."""
    texts = docs.select(
        col(id_col).cast("long").alias("id"), null_to_empty(text_col).alias("text")
    )
    digests = materialize(
        with_struct_fields(texts, _make_set_summarizer(similarity)("text")).drop("text")
    )
    weight = F.max("n_shingles") + DOCUMENT_SHINGLES
    unique_sets = (
        digests.filter("id IS NOT NULL AND n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("id").alias("root"),
            count("*").alias("copies"),
            weight.alias("weight"),
        )
    )
    return texts.dropna(subset="id"), digests, materialize(unique_sets)


def _make_set_summarizer(similarity: Similarity):
    @arrow_udf("n_shingles long, digest binary")
    def summarize_sets(texts: pa.Array) -> pa.Array:
        shingle_sets = iter_shingle_sets(texts, similarity.width)
        summaries = [
            (len(shingles), hashlib.blake2b(shingles, digest_size=16).digest())
            for shingles in shingle_sets
        ]
        return pa.array(
            summaries, pa.struct({"n_shingles": pa.int64(), "digest": pa.binary()})
        )

    return summarize_sets


def _iter_segment_batches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per document and band: its segment `keys` and how many can be skipped (`spare`)."""
    schema = pa.schema(
        {
            "id": pa.int64(),
            "band": pa.int64(),
            "spare": pa.int32(),
            "keys": pa.list_(pa.int64()),
        }
    )
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    ):
        sketches = []
        for doc_id, shingles in zip(
            chunk["id"].to_pylist(),
            iter_shingle_sets(chunk["text"], similarity.width),
            strict=True,
        ):
            for band in similarity.bands(len(shingles)):
                keys = segment_keys(shingles, band, similarity.segments(band))
                n_spare = max(
                    len(keys) - similarity.max_difference(min(len(shingles), band)) - 1,
                    0,
                )
                sketches.append(
                    {"id": doc_id, "band": band, "spare": n_spare, "keys": keys}
                )
        yield pa.RecordBatch.from_pylist(sketches, schema)


def _build_candidate_groups(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per group `anchor` and member `id`, with `typical` scoring how common the member's segments are.

    Sketches are computed twice because that is cheaper than storing them. Both sides of the join are plain shuffles,
    so adaptive query execution can split the partitions of skewed segment keys.
    """
    sketches = texts.mapInArrow(
        partial(_iter_segment_batches, similarity),
        "id long, band long, spare int, keys array<long>",
    )
    segments = sketches.select("id", "band", "spare", explode("keys").alias("key"))
    key_stats = segments.groupBy("key").agg(
        count("*").alias("holders"), F.min("id").alias("anchor")
    )
    rarest_first = sort_array(collect_list(struct("holders", "key", "anchor")))
    selected_anchors = F.slice(
        "anchors", 1, greatest(size("anchors") - col("spare"), lit(0))
    )
    return (
        segments.join(materialize(key_stats.filter("holders > 1")), "key")
        .groupBy("id", "band", "spare")
        .agg(rarest_first["anchor"].alias("anchors"), F.sum("holders").alias("typical"))
        .select(
            "id", "typical", explode(array_distinct(selected_anchors)).alias("anchor")
        )
        .groupBy("anchor", "id")
        .agg(F.max("typical").alias("typical"))
    )


def _find_verified_edges(
    members: DataFrame, texts: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return (`id`, `root`) edges with the same connected components as the members' full similarity graph."""
    group_stats = members.groupBy("anchor").agg(
        count("*").alias("members"),
        _block_count(lit(True), block_shingles).alias("blocks"),
        F.max(struct("typical", "id"))["id"].alias("pivot"),
    )
    candidates = join_many_to_one(members, group_stats.filter("members > 1"), "anchor")
    candidates = KeyedRows.store(candidates.withColumn("key", col("id")))
    texts = candidates.matching(texts, col("id")).distinct()

    is_pivot = col("id") == col("pivot")
    assigned_blocks = when(is_pivot, index_range(col("blocks"))).otherwise(
        array(_assign_block("blocks"))
    )
    blocks = (
        candidates.rows.join(texts, "id")
        .withColumns({"settled": is_pivot, "block": explode(assigned_blocks)})
        .withColumns({"low": col("block"), "high": col("block")})
    )
    block_edges, (n_unconnected,) = materialize_with_counts(
        _link_tiles(blocks, similarity), expr("blocks > 1 AND NOT settled")
    )
    if not n_unconnected:
        return block_edges.select("id", "root")

    reaches_pivot = col("settled")
    multi_block_members = block_edges.filter("blocks > 1").drop("root").distinct()
    group_stats = multi_block_members.groupBy("anchor").agg(
        _block_count(~reaches_pivot, block_shingles).alias("open"),
        _block_count(reaches_pivot, block_shingles).alias("closed"),
    )
    tiles = _replicate_to_tiles(
        join_many_to_one(
            multi_block_members,
            group_stats.filter("open > 0"),
            "anchor",
            sample_from=block_edges,
        ).join(texts, "id"),
        own_block=when(reaches_pivot, col("open") + _assign_block("closed")).otherwise(
            _assign_block("open")
        ),
        partners=when(reaches_pivot, col("open")).otherwise(
            col("open") + col("closed")
        ),
    )
    return block_edges.union(_link_tiles(tiles, similarity)).select("id", "root")


def _block_count(condition: Column, block_shingles: int) -> Column:
    """Return an aggregate expression for the number of blocks needed by the members matching `condition`."""
    total_weight = F.sum(when(condition, col("weight")).otherwise(0))
    return least(ceil(total_weight / block_shingles), count_if(condition))


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("id"), col(block_count_col))


def _replicate_to_tiles(
    members: DataFrame, own_block: Column, partners: Column
) -> DataFrame:
    """Replicate each member to every tile that pairs its block with one of the first `partners` blocks."""
    replicated = members.withColumns(
        {"block": own_block, "partner": explode(index_range(partners))}
    )
    return replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )


def _read_tile(tile: pa.Table, similarity: Similarity) -> Tile:
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    shingle_sets = list(
        iter_shingle_sets(tile["text"].combine_chunks(), similarity.width)
    )
    return Tile(shingle_sets, block == low, block == high, similarity)


def _link_tiles(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Link similar members of blocks `low` and `high` in each group. `settled` marks those connected to the pivot."""

    def link_tile(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        reaches_pivot = tile["settled"].to_numpy()
        labels = _read_tile(tile, similarity).connect(
            np.where(reaches_pivot, reaches_pivot.argmax(), np.arange(len(ids)))
        )
        roots = np.full(len(ids), ids.max())
        np.minimum.at(roots, labels, ids)
        result_columns = {
            "root": roots[labels],
            "settled": np.isin(labels, labels[reaches_pivot]),
        }
        return pa.table(
            {name: tile[name] for name in ("id", "anchor", "blocks", "weight")}
            | result_columns
        )

    return (
        tiles.select(*_TILE_KEY, "block", "blocks", "id", "weight", "settled", "text")
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            link_tile,
            "id long, anchor long, blocks long, weight long, root long, settled boolean",
        )
    )
