"""Corpus-wide passage deduplication using a prefix-partitioned suffix tree. The first occurrence is kept.

1. Pruning. Later exact duplicates of a whole text skip the tree. So do suffixes whose landmark phrase is unique, since
   they branch off above the window depth. Neither filter misses a repeat, and together they drop most suffixes.
2. Partitioning (Mansour et al., 2011). A prefix whose suffix count exceeds the group limit is repeatedly extended by
   one word, so subtrees under skewed prefixes such as "the" or boilerplate end up as small as the rest. A full window
   that still exceeds the limit is split across groups.
3. Traversal. Spark sorts the leaves of each subtree. Under every node at the window depth, each leaf except the
   earliest starts a repeat. The tree is not built any deeper, because repeats at adjacent offsets merge into the
   maximal repeats.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    lit,
    row_number,
    sha2,
    struct,
    unhex,
)

from forecourt.llm import suffix_trees
from forecourt.llm.expressions import null_to_empty
from forecourt.llm.frames import (
    KeyedRows,
    releasing_shuffles,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from forecourt.llm.words import Words, map_chunks, struct_array
from forecourt.operators.skew import join_many_to_one
from forecourt.sources.scratch import materialize

# Prefix frequencies are estimated from this many sampled suffixes per full group. This only affects partitioning.
SAMPLES_PER_GROUP = 100

# At most this many prefixes (16 MB) are extended. Sorting the subtrees of any other skewed prefixes spills to disk.
MAX_SKEWED_PREFIXES = 1_000_000

_KEY_SCHEMA = "struct<id: long, variant: long>"
_POSITION_SCHEMA = "id long, variant long, start long"
_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text string"


@releasing_shuffles
def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    *,
    group_suffixes: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `n_words`, `n_removed`, `removed_spans` (maximal repeats, as word offsets) and `kept_text`.

    A word and its trailing whitespace are removed if the word is in a window of `min_words` words that also occurs
    earlier, in a document with a lower integer id or in the same document. Windows are matched on the original input.
    `group_suffixes` is the approximate suffix limit per subtree, at about 100 bytes each. A task handles many subtrees.

    Null text is treated as empty, and text shorter than a window is unchanged. Rows with the same id and text count as
    one document and get the same result; different texts sharing an id are ordered by hash. Rows with a null id are
    excluded from matching and keep their text. Texts are never truncated, and empty input produces empty output.
    """
    key = row_key(id_col, text_col).cast(_KEY_SCHEMA)
    texts = docs.select(key.alias("key"), null_to_empty(text_col).alias("text")).filter(
        "key.id IS NOT NULL"
    )
    duplicates = KeyedRows.store(_find_exact_duplicates(texts))
    originals = (
        duplicates.attach(texts, col("key"), "copy")
        .filter("copy IS NULL")
        .select("key.*", "text")
    )
    if not duplicates.is_small:
        # Materialize to avoid reshuffling the texts on each of the three downstream reads.
        originals = materialize(originals)
    starts = _find_repeat_starts(
        materialize(_find_candidate_texts(originals, min_words)),
        min_words,
        group_suffixes,
    )
    repeats = starts.groupBy(struct("id", "variant").alias("key")).agg(
        collect_list("start").alias("starts")
    )
    removals = KeyedRows.store(
        repeats.unionByName(
            duplicates.rows.withColumn("whole", lit(True)), allowMissingColumns=True
        )
    )

    @arrow_udf(_RESULT_SCHEMA)
    def remove_passages(texts: pa.Array, starts: pa.Array, whole: pa.Array) -> pa.Array:
        return map_chunks(partial(_remove_windows, min_words), texts, starts, whole)

    removals_col = unique_column_name(docs, "cuts")
    result = remove_passages(
        null_to_empty(text_col), col(removals_col)["starts"], col(removals_col)["whole"]
    )
    return with_struct_fields(removals.attach(docs, key, removals_col), result).drop(
        removals_col
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    digests = materialize(texts.select("key", unhex(sha2("text", 256)).alias("digest")))
    id_ranges = digests.groupBy("digest").agg(
        F.min("key.id").alias("first"), F.max("key.id").alias("last")
    )
    duplicated = join_many_to_one(digests, id_ranges.filter("first < last"), "digest")
    return duplicated.filter("key.id > first").select("key").distinct()


def _find_candidate_texts(texts: DataFrame, depth: int) -> DataFrame:
    """Return texts with `landmarks` that occur more than once. Adaptive query execution splits skewed landmarks."""

    @arrow_udf("array<long>")
    def find_landmarks(texts: pa.Array) -> pa.Array:
        return map_chunks(partial(suffix_trees.landmarks, depth=depth), texts)

    occurrences = texts.select("id", explode(find_landmarks("text")).alias("landmark"))
    landmark_counts = occurrences.groupBy(col("landmark").alias("key")).count()
    repeated = KeyedRows.store(
        landmark_counts.filter("count > 1").select("key")
    ).matching(occurrences, col("landmark"))
    landmarks_by_doc = repeated.groupBy(col("id").alias("key")).agg(
        collect_set("landmark").alias("landmarks")
    )
    candidates = KeyedRows.store(landmarks_by_doc).attach(
        texts, col("id"), "listed", "inner"
    )
    return candidates.select(
        "id", "variant", "text", "listed.landmarks"
    ).dropDuplicates(["id", "variant"])


def _find_skewed_prefixes(
    candidates: DataFrame, depth: int, group_suffixes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted prefixes estimated to exceed `group_suffixes`, and the number of groups each needs."""
    stride = max(group_suffixes // SAMPLES_PER_GROUP, 1)
    skewed = (
        candidates.mapInArrow(
            partial(suffix_trees.sampled_prefixes, depth, stride), "prefix long"
        )
        .groupBy("prefix")
        .agg(ceil(count("*") * stride / group_suffixes).alias("groups"))
        .filter("groups > 1")
    )
    skewed = KeyedRows.store(skewed.withColumnRenamed("prefix", "key"))
    most_skewed = skewed.rows.orderBy(desc("groups"), "key").limit(
        min(skewed.size, MAX_SKEWED_PREFIXES)
    )
    prefixes, group_counts = most_skewed.toArrow().sort_by("key").columns
    return prefixes.to_numpy(), group_counts.to_numpy()


def _find_repeat_starts(
    candidates: DataFrame, depth: int, group_suffixes: int
) -> DataFrame:
    """Return the `id`, `variant` and `start` of every window that duplicates an earlier one."""
    skewed = candidates.sparkSession.sparkContext.broadcast(
        _find_skewed_prefixes(candidates, depth, group_suffixes)
    )
    position_cols = ["id", "variant", "start"]
    leaves = candidates.mapInArrow(
        lambda batches: suffix_trees.iter_leaf_batches(depth, *skewed.value, batches),
        f"subtree long, split boolean, suffix binary, {_POSITION_SCHEMA}",
    )
    subtrees = leaves.repartition("subtree").sortWithinPartitions(
        "suffix", *position_cols
    )
    matches = materialize(
        subtrees.mapInArrow(
            suffix_trees.deep_leaves, f"{_POSITION_SCHEMA}, suffix binary"
        )
    )
    split_rank = row_number().over(Window.partitionBy("suffix").orderBy(*position_cols))
    cross_split_repeats = (
        matches.dropna(subset="suffix")
        .withColumn("piece", split_rank)
        .filter("piece > 1")
    )
    return (
        matches.filter("suffix IS NULL")
        .select(position_cols)
        .union(cross_split_repeats.select(position_cols))
    )


def _remove_windows(
    width: int, texts: pa.Array, starts: pa.Array, whole: pa.Array
) -> pa.StructArray:
    words = Words.of(texts)
    counts = words.counts()
    span_lengths = np.zeros(len(words.starts), np.int64)
    text_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(starts).fill_null(0).to_numpy()
    )
    span_lengths[text_offsets + starts.flatten().to_numpy()] = width
    is_duplicate = whole.fill_null(False).to_numpy(zero_copy_only=False) & (
        counts >= width
    )
    span_lengths[words.bounds[:-1][is_duplicate]] = counts[is_duplicate]
    span_starts = np.flatnonzero(span_lengths)
    removed = words.union(span_starts, span_starts + span_lengths[span_starts])
    return struct_array(
        n_words=counts,
        n_removed=removed.covered(),
        removed_spans=removed.per_text(),
        kept_text=removed.cut_out(),
    )
