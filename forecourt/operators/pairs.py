"""Candidate pair generation using blocking, which avoids a full cross join.

Rows are assigned to blocks and paired only within a block. An oversized block is neither fully paired nor dropped: it
is split on additional attributes, and the attributes its members share are compared against one representative row.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    overlay,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forecourt.functions.text import trigrams
from forecourt.operators.dedup import find_duplicate_keys
from forecourt.operators.shape import union_all
from forecourt.operators.sizes import materialize_if_needed, get_shuffle_partitions
from forecourt.operators.skew import join_many_to_one
from forecourt.sources.scratch import materialize, materialize_with_counts

# Blocks with more rows than this are considered oversized.
MAX_BLOCK_SIZE = 50

# Rows per tile side when pairing a block that cannot be split any further.
TILE_SIZE = 1000

# Expected trigram similarity of unrelated names and addresses, used to size the MinHash signatures.
BACKGROUND_SIMILARITY = 0.1

# MinHash values computed per aggregation. The generated code for a wider aggregation runs half as fast.
MINIMA_PER_AGGREGATE = 40

# Band entries per task, low enough to sort in memory.
ENTRIES_PER_TASK = 2_000_000

# Fraction of texts sampled to detect blocks that are too large for a single task.
CROWD_SAMPLE = 0.01


def join_pair_attributes(
    pairs: DataFrame, rows: DataFrame, id_column: str, even_keys: bool = False
) -> DataFrame:
    """Join `rows` to both sides of each pair on `<id_column>_a` and `_b`, suffixing its columns to match."""
    joined = pairs
    for side in ("a", "b"):
        renamed = rows.toDF(*[f"{column}_{side}" for column in rows.columns])
        joined = join_many_to_one(
            joined,
            renamed,
            f"{id_column}_{side}",
            sample_from=pairs,
            even_keys=even_keys,
        )
    return joined


def generate_blocked_pairs(
    df: DataFrame, id_column: str, blocking_rules: Sequence[Sequence[str]]
) -> DataFrame:
    """Generate O(n) candidate pairs that connect all rows matching on every column of any blocking rule.

    Small blocks are fully paired. In an oversized block, each row is paired with the minimum id, and the block is then
    split on each remaining column until no oversized blocks are left (dynamic blocking). Two matching rows are thus
    paired either directly or through a row that has all the values they share. Nulls never match.
    """

    def build_block_entry(rule_index: int, rule: Sequence[str]) -> Column:
        hashes = [
            when(isnotnull(c), xxhash64(lit(c), c))
            for c in df.columns
            if c not in (id_column, *rule)
        ]
        block = struct(
            xxhash64(lit(rule_index), *rule).alias("block"),
            array(hashes).alias("unused"),
        )
        return when(reduce(and_, map(isnotnull, rule)), block)

    blocks = array(
        [build_block_entry(*indexed_rule) for indexed_rule in enumerate(blocking_rules)]
    )
    entries = df.select(col(id_column).alias("id"), inline(blocks)).dropna(
        subset="block"
    )
    small_blocks, star_pairs = [], []
    while True:
        small, oversized = _split_by_block_size(entries, F.min("id").alias("lowest"))
        small_blocks.append(small)
        if oversized is None:
            pairs = union_all(
                [_pairs_in_small_blocks(union_all(small_blocks)), *star_pairs]
            )
            return pairs.distinct().toDF(f"{id_column}_a", f"{id_column}_b")
        star_pairs.append(
            oversized.filter("lowest < id").selectExpr("lowest AS id_a", "id AS id_b")
        )
        # Keep only the later columns in `unused`, so that each column combination is generated once.
        entries = (
            oversized.selectExpr("*", "posexplode(unused) AS (at, value)")
            .dropna(subset="value")
            .selectExpr(
                "id",
                "xxhash64(block, value) AS block",
                "slice(unused, at + 2, size(unused)) AS unused",
            )
        )


def find_one_substitution_pairs(
    df: DataFrame, column: str, length: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Find all pairs of strings of `length` code points that differ at exactly one position, `differs_at`.

    Such strings match on all odd or all even positions, so strings that share neither half are filtered out first.
    The rest are self-joined with one position masked. This yields no false positives, and the number of distinct
    strings per mask is bounded by the alphabet size. The columns of `df` are returned with the suffixes `_a` and `_b`,
    except for the `group_by` columns, on which both rows must be equal.
    """

    def build_half_key_sql(start: int) -> str:
        other_chars = [
            f"substr(`{column}`, {pos}, 1)"
            for pos in range(1, length + 1)
            if (pos - start) % 2
        ]
        return f"struct({start} AS start, xxhash64({', '.join([str(start), *other_chars, *group_by])}) AS block)"

    texts = materialize_if_needed(df.filter(F.length(column) == length))
    halves = texts.selectExpr(
        "*", f"inline(array({', '.join(map(build_half_key_sql, (1, 2)[:length]))}))"
    )
    masked = (
        _with_block_size(halves)
        .select(
            *df.columns,
            explode(sequence("start", lit(length), lit(2))).alias("differs_at"),
        )
        .withColumn("mask", overlay(column, lit("?"), "differs_at", 1))
        .withColumn("mask_hash", xxhash64("mask"))
    )
    side_columns = df.drop(*group_by).columns
    left, right = (
        masked.withColumnsRenamed({c: f"{c}_{side}" for c in side_columns})
        for side in ("a", "b")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it could wrongly choose a broadcast.
    # The hash is the first join key because strings with a common prefix are slow to sort.
    matched = left.join(
        right.hint("merge"), ["mask_hash", "mask", "differs_at", *group_by]
    )
    return matched.filter(col(f"{column}_a") < col(f"{column}_b")).drop(
        "mask_hash", "mask"
    )


def find_similar_text_pairs(
    df: DataFrame,
    id_column: str,
    text: str,
    threshold: float,
    recall: float = 0.99,
    band_length: int | None = None,
) -> DataFrame:
    """Find pairs whose trigram sets have a Jaccard `similarity` of at least `threshold`.

    Candidates come from MinHash LSH, tuned so that a pair at the threshold is found with probability `recall` and more
    similar pairs with higher probability. Band length grows with the table to keep random collisions per row constant.
    Set `band_length` to make false negatives independent of table size. Every candidate is verified on the full texts.
    """
    eligible = (
        df.select(id_column, text).toDF("id", "text").filter(F.length("text") >= 3)
    )
    texts, (row_count,) = materialize_with_counts(eligible, lit(True))
    band_length = band_length or max(
        3, math.ceil(math.log(row_count + 1, 1 / BACKGROUND_SIMILARITY))
    )
    num_bands = (
        math.ceil(math.log(1 - recall, 1 - threshold**band_length))
        if threshold < 1
        else 1
    )

    candidate_blocks = _find_candidate_blocks(texts, row_count, num_bands, band_length)
    blocks, (oversized_count,) = materialize_with_counts(
        candidate_blocks, isnotnull("block")
    )
    candidates = _pairs_within_blocks(blocks.filter("block IS NULL"))
    if oversized_count:
        oversized = blocks.dropna(subset="block").select(
            explode("ids").alias("id"), "block"
        )
        prefixes = _rare_trigrams(
            materialize_if_needed(
                texts.join(
                    materialize_if_needed(oversized.select("id").distinct()), "id"
                )
            ),
            threshold,
        )
        refined = oversized.join(prefixes.hint("merge"), "id").select(
            "id", "block", explode("rare").alias("trigram")
        )
        tiled_pairs = _pairs_in_tiles(
            materialize(
                refined.select("id", xxhash64("block", "trigram").alias("block"))
            )
        )
        candidates = candidates.union(tiled_pairs)

    scored = _compute_jaccard(
        materialize(
            candidates.distinct().repartition(
                get_shuffle_partitions(df), "id_a", "id_b"
            )
        ),
        texts,
    )
    return scored.filter(col("similarity") >= threshold).toDF(
        f"{id_column}_a", f"{id_column}_b", "similarity"
    )


def _compute_jaccard(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute each pair's exact Jaccard similarity. The explode stops predicate pushdown from evaluating it twice."""
    return (
        join_pair_attributes(candidates, texts, "id")
        .select(
            "id_a", "id_b", trigrams("text_a").alias("a"), trigrams("text_b").alias("b")
        )
        .selectExpr(
            "id_a",
            "id_b",
            "size(array_intersect(a, b)) AS shared",
            "size(a) + size(b) AS total",
        )
        .selectExpr(
            "id_a", "id_b", "explode(array(shared / (total - shared))) AS similarity"
        )
    )


def _find_candidate_blocks(
    texts: DataFrame, rows: int, num_bands: int, band_length: int
) -> DataFrame:
    """Group `ids` that share a band: one row per small block, and one with `block` set per oversized block member.

    Most blocks are singletons, so their entries are shuffled once and dropped before materialization. Blocks that are
    oversized even in a sample need no count and are salted by id. Sampling does not affect the result.
    """
    entries = _minhash_blocks(texts, num_bands, band_length)
    partition_keys = ["block"]
    is_hot = lit(False)
    if rows * CROWD_SAMPLE > MAX_BLOCK_SIZE:
        sampled = _minhash_blocks(
            texts.sample(fraction=CROWD_SAMPLE, seed=0), num_bands, band_length
        )
        oversized = (
            sampled.groupBy("block").count().filter(col("count") > MAX_BLOCK_SIZE)
        )
        hot_blocks, (hot_block_count,) = materialize_with_counts(oversized, lit(True))
        if hot_block_count:
            salt = when(isnotnull("count"), F.hash("id")).alias("spread")
            entries = entries.join(broadcast(hot_blocks), "block", "left").select(
                "id", "block", salt
            )
            partition_keys = ["block", "spread"]
            is_hot = isnotnull("spread")
    num_partitions = max(
        get_shuffle_partitions(texts), math.ceil(rows * num_bands / ENTRIES_PER_TASK)
    )
    return (
        entries.repartition(num_partitions, *partition_keys)
        .withColumn("size", count("*").over(Window.partitionBy(partition_keys)))
        .filter(is_hot | (col("size") > 1))
        .withColumn("is_crowded", is_hot | (col("size") > MAX_BLOCK_SIZE))
        .groupBy(*partition_keys, "is_crowded", when(col("is_crowded"), col("id")))
        .agg(collect_list("id").alias("ids"))
        .select(when(col("is_crowded"), col("block")).alias("block"), "ids")
    )


def _minhash_blocks(texts: DataFrame, num_bands: int, band_length: int) -> DataFrame:
    """Assign each text one block per MinHash band, using at least `num_bands` bands.

    Repartitioning by id first lets the trigrams be aggregated without another shuffle.
    """
    num_groups = math.ceil(num_bands / (MINIMA_PER_AGGREGATE // band_length))
    minhashes = [
        f"min(xxhash64(token ^ {i}))"
        for i in range(math.ceil(num_bands / num_groups) * band_length)
    ]
    blocks = [
        f"xxhash64({', '.join(minhashes[i : i + band_length])})"
        for i in range(0, len(minhashes), band_length)
    ]
    return (
        texts.repartition(get_shuffle_partitions(texts), "id")
        .select("id", explode(trigrams("text")).alias("trigram"))
        .withColumn("group", explode(sequence(lit(1), lit(num_groups))))
        .withColumn("token", xxhash64("trigram", "group"))
        .groupBy("id", "group")
        .agg(expr(f"array({', '.join(blocks)}) AS blocks"))
        .select("id", explode("blocks").alias("block"))
    )


def _rare_trigrams(texts: DataFrame, threshold: float) -> DataFrame:
    """Return enough of each text's rarest trigrams to guarantee that similar texts share one (prefix filtering)."""
    exploded = texts.select("id", explode(trigrams("text")).alias("trigram"))
    counted = join_many_to_one(exploded, exploded.groupBy("trigram").count(), "trigram")
    ranked = counted.groupBy("id").agg(
        sort_array(collect_list(struct("count", "trigram"))).alias("ranked")
    )
    size = F.size("ranked")
    prefix_length = size - ceil(size * threshold - 1e-9).cast("int") + 1
    return ranked.select(
        "id", F.slice("ranked.trigram", 1, prefix_length).alias("rare")
    )


def _with_block_size(entries: DataFrame, *aggregates: Column) -> DataFrame:
    """Add the block `size` and any extra aggregates to each entry, dropping singleton blocks."""
    return join_many_to_one(
        entries,
        find_duplicate_keys(entries, "block", *aggregates, count="size"),
        "block",
    )


def _split_by_block_size(
    entries: DataFrame, *aggregates: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split entries into small and oversized blocks. The second result is None if no block is oversized."""
    is_oversized = col("size") > MAX_BLOCK_SIZE
    sized, (oversized_count,) = materialize_with_counts(
        _with_block_size(entries, *aggregates), is_oversized
    )
    oversized = sized.filter(is_oversized).drop("size") if oversized_count else None
    return sized.filter(~is_oversized).drop("size"), oversized


def _pairs_in_small_blocks(entries: DataFrame) -> DataFrame:
    return _pairs_within_blocks(
        entries.groupBy("block").agg(collect_list("id").alias("ids"))
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("ids", explode("ids").alias("id_a"))
    return exploded.select("id_a", explode("ids").alias("id_b")).filter("id_a < id_b")


def _pairs_in_tiles(entries: DataFrame) -> DataFrame:
    """Generate all pairs within blocks of any size, tiling large blocks to distribute them across tasks."""
    num_tiles = ceil(col("size") / TILE_SIZE)
    tile = pmod(xxhash64("id"), num_tiles)
    all_tiles = explode(sequence(lit(0), num_tiles - 1))
    sized = _with_block_size(entries)
    left = sized.select(
        "block", tile.alias("row"), all_tiles.alias("column"), col("id").alias("id_a")
    )
    right = sized.select(
        "block", all_tiles.alias("row"), tile.alias("column"), col("id").alias("id_b")
    )
    return (
        left.join(right.hint("merge"), ["block", "row", "column"])
        .filter("id_a < id_b")
        .select("id_a", "id_b")
    )
