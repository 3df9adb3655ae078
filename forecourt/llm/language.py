"""Language identification with a byte-level recurrent network.

Texts are split into consecutive fixed-size windows that are processed in batches. This bounds memory use and limits
padding, however much text lengths vary. Inference requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    desc,
    get,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from forecourt.llm import gru
from forecourt.llm.expressions import null_to_empty, hash_to_unit_interval
from forecourt.llm.frames import unique_column_name
from forecourt.llm.words import map_chunks, list_array, struct_array, text_bytes

UNDETERMINED = "und"

WINDOW_BYTES = 96
INFERENCE_BATCH_SIZE = 512
WINDOWS_PER_TRAINING_TEXT = 8
TRAINING_BATCH_SIZE = 32

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `languages` is ordered by class index; if it is empty, `weights` is None."""

    languages: tuple[str, ...]
    weights: gru.Weights | None


def _has_letter(text: Column | str) -> Column:
    return null_to_empty(text).rlike(r"\p{L}")


def fit_language_model(
    labelled: DataFrame,
    *,
    max_texts: int = 20_000,
    texts_per_language: int = 1000,
    units: int = 16,
    steps: int = 300,
    seed: int = 0,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a language classifier on a sample of the rows that have a language label and at least one letter.

    Sampling is based on a hash of the text. It selects about `texts_per_language` distinct texts per language, or fewer
    to stay within the hard limit of `max_texts`. Only a few randomly positioned windows per text (under 1 kB) are
    collected to the driver. The result is independent of row order and partitioning. Increase `units` and `steps` when
    there are many languages. Returns an empty model if no rows qualify.
    """
    texts = labelled.select(col(lang_col).alias("lang"), col(text_col).alias("text"))
    usable = texts.filter(isnotnull("lang") & _has_letter("text"))
    sample = _sample_windows(
        usable.withColumn("draw", xxhash64(lit(seed), "text")),
        texts_per_language,
        max_texts,
    )
    if not sample:
        return LanguageModel((), None)
    class_ids = {
        language: n for n, language in enumerate(sorted({row.lang for row in sample}))
    }
    windows, _ = _split_into_windows(
        pa.array([bytes(window) for row in sample for window in row.bytes])
    )
    labels = np.repeat(
        [class_ids[row.lang] for row in sample], WINDOWS_PER_TRAINING_TEXT
    )
    rng = np.random.default_rng(seed)
    weights = gru.init_weights(len(class_ids), units, rng)
    gru.train(weights, _iter_training_batches(windows, labels, rng), steps)
    return LanguageModel(tuple(class_ids), weights)


def _sample_windows(
    texts: DataFrame, texts_per_language: int, max_texts: int
) -> list[Row]:
    """Collect windows from a sample stratified by language. Filtering is map-side, so only sampled text is shuffled."""
    counts_df = texts.groupBy("lang").agg(approx_count_distinct("draw").alias("texts"))
    counts = dict(counts_df.orderBy(desc("texts"), "lang").take(max_texts))
    if not counts:
        return []
    quota = min(texts_per_language, max_texts / len(counts))
    fractions = map_from_arrays(
        lit(list(counts)), lit([quota / count for count in counts.values()])
    )
    max_start = greatest(octet_length("text") - WINDOW_BYTES, lit(0))
    starts = [
        pmod(xxhash64("draw", lit(n)), max_start + 1)
        for n in range(WINDOWS_PER_TRAINING_TEXT)
    ]
    windows = [
        substring(col("text").cast("binary"), start.cast("int") + 1, WINDOW_BYTES)
        for start in starts
    ]
    sampled_texts = texts.filter(
        hash_to_unit_interval(col("draw")) < fractions[col("lang")]
    )
    sample = sampled_texts.select(
        "draw", "lang", array(windows).alias("bytes")
    ).distinct()
    return sample.orderBy("draw", "lang").take(max_texts)


def _iter_training_batches(
    windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random batches. About one window in four is spliced with another so the model learns language boundaries."""
    positions = np.arange(WINDOW_BYTES)
    while True:
        first, second = rng.integers(len(windows), size=(2, TRAINING_BATCH_SIZE, 1))
        splice_mask = positions >= rng.integers(1, 4 * WINDOW_BYTES, size=first.shape)
        window_indices = np.where(
            splice_mask & (windows[first, -1] != gru.PADDING_ID), second, first
        )
        yield windows[window_indices, positions], labels[window_indices]


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_scores` (mean per-byte probability by language) and the top prediction as `lang_pred` and `score`.

    Texts that are null or contain no letters get 'und', a score of 0 and null `lang_scores`, as do all texts if the
    model is empty. Ties are broken alphabetically. Predictions depend only on the full text, so duplicate rows get the
    same language. Empty input produces empty output.
    """

    @arrow_udf("array<double>")
    def predict_scores(texts: pa.Array) -> pa.Array:
        return map_chunks(partial(_pooled_probabilities, model), texts)

    scores_col = unique_column_name(docs, "pooled")
    languages = lit(list(model.languages)).cast("array<string>")
    scores = (
        predict_scores(null_to_empty(text_col))
        if model.languages
        else lit(None).cast("array<double>")
    )
    top_language = get(
        languages, array_position(scores_col, array_max(scores_col)).cast("int") - 1
    )
    output_cols = {
        "lang_pred": coalesce(top_language, lit(UNDETERMINED)),
        "score": coalesce(array_max(scores_col), lit(0.0)),
        "lang_scores": map_from_arrays(languages, scores_col),
    }
    return (
        docs.withColumn(scores_col, when(_has_letter(text_col), scores))
        .withColumns(output_cols)
        .drop(scores_col)
    )


def label_language_spans(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_spans`: the `lang`, `start` and `end` of each run of bytes with the same predicted language.

    The array is empty if the text is null or empty, or if the model has no languages.
    """
    spans_type = "array<struct<lang: string, start: long, end: long>>"

    @arrow_udf(spans_type)
    def predict_spans(texts: pa.Array) -> pa.Array:
        return map_chunks(partial(_predict_language_spans, model), texts)

    return docs.withColumn(
        "lang_spans",
        (
            predict_spans(null_to_empty(text_col))
            if model.languages
            else array().cast(spans_type)
        ),
    )


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return padded, ASCII-lowercased bytes of shape (window, position), and the source text index of each window."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    padding = -sizes % WINDOW_BYTES
    valid_mask = np.repeat(
        np.tile([True, False], len(sizes)), np.column_stack([sizes, padding]).ravel()
    )
    token_ids = np.full(len(valid_mask), gru.PADDING_ID, np.int16)
    token_ids[valid_mask] = _LOWERCASE_TABLE[data]
    return token_ids.reshape(-1, WINDOW_BYTES), np.repeat(
        np.arange(len(sizes)), (sizes + padding) // WINDOW_BYTES
    )


def _predict_batches(
    model: LanguageModel, windows: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(windows), INFERENCE_BATCH_SIZE):
        batch = slice(start, start + INFERENCE_BATCH_SIZE)
        yield batch, gru.probabilities(model.weights, windows[batch])


def _pooled_probabilities(model: LanguageModel, texts: pa.Array) -> pa.ListArray:
    windows, text_indices = _split_into_windows(texts)
    sums = np.zeros((len(texts), len(model.languages)))
    for batch, probabilities in _predict_batches(model, windows):
        probabilities *= (windows[batch].T != gru.PADDING_ID)[:, None]
        np.add.at(sums, text_indices[batch], probabilities.sum(axis=0).T)
    means = sums / np.maximum(sums.sum(axis=1, keepdims=True), np.finfo(float).tiny)
    return list_array(np.arange(len(texts) + 1) * len(model.languages), means.ravel())


def _predict_language_spans(model: LanguageModel, texts: pa.Array) -> pa.ListArray:
    windows, _ = _split_into_windows(texts)
    labels = np.empty_like(windows)
    for batch, probabilities in _predict_batches(model, windows):
        labels[batch] = probabilities.argmax(axis=1).T
    labels = labels[windows != gru.PADDING_ID]
    _, text_offsets = text_bytes(texts)
    boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, text_offsets)
    starts, ends = boundaries[:-1], boundaries[1:]
    list_offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(list_offsets))
    languages = pa.array(model.languages).take(labels[starts])
    return list_array(
        list_offsets,
        struct_array(
            lang=languages, start=starts - text_starts, end=ends - text_starts
        ),
    )
