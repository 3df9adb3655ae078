"""Finding benchmark passages in training text by winnowing (Schleimer et al., 2003), in built-in functions.

The fingerprint of a window of words is the least hash among its k-grams. Equal windows have equal fingerprints, and
neighbouring windows mostly share theirs, so a text has far fewer fingerprints than words and still no shared window is
missed. Each fingerprint that the benchmark has too is extended to the windows that chose it; these are compared word
for word and merged into the longest shared spans.
"""

import string
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from forecourt.llm.expressions import (
    index_range,
    let,
    merge_spans,
    null_to_empty,
    record,
    total,
    word_count,
)
from forecourt.llm.frames import KeyedRows, row_key, unique_column_name
from forecourt.sources.scratch import materialize

# ASCII letters and digits, and everything beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints for the windows of these `lengths`: the least of the first `choices` grams of `gram_words` words."""

    gram_words: int
    choices: int
    lengths: tuple[int, ...]

    def fingerprints(self, hashes: Column) -> Column:
        """Each `fingerprint`, with the `start` of the first of at most `choices` windows in a row that have it."""

        def choose(grams: Column, start: Column) -> Column:
            def unless_known(least: Column) -> Column:
                is_new = (
                    (start == 0)
                    | (get(grams, start - 1) <= least)
                    | (grams[start + self.choices - 1] == least)
                )
                return when(is_new, record(fingerprint=least, start=start))

            if self.choices == 1:
                return record(fingerprint=grams[start], start=start)
            return let(
                F.least(*[grams[start + shift] for shift in range(self.choices)]),
                unless_known,
            )

        def winnow(grams: Column) -> Column:
            starts = index_range(size(grams) - self.choices + 1)
            return F.filter(
                transform(starts, lambda start: choose(grams, start)), isnotnull
            )

        def gram_at(start: Column) -> Column:
            return xxhash64(
                *[hashes[start + shift] for shift in range(self.gram_words)]
            )

        return let(
            transform(index_range(size(hashes) - self.gram_words + 1), gram_at), winnow
        )

    def windows(self, start: Column) -> Column:
        """The spans to which a fingerprint at this start extends."""
        shifts = [
            (shift, shift + length)
            for shift in range(self.choices)
            for length in self.lengths
        ]
        return array(
            *[record(start=start + first, end=start + last) for first, last in shifts]
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add to every row what it shares with `benchmark`, a table of `item_id` and `text`.

    Words are compared with A to Z in lower case and without ASCII punctuation. A window is any `window_words` words in
    a row of one item, or all the words of a shorter item. `gram_words` affects only the cost.

    n_words, n_hit: the document's words, and those inside an occurrence of a window.
    hit_spans: those words as merged spans.
    items: the ids of the items with such a window, as sorted strings.
    contaminated: whether any word is hit.

    A null or empty text, on either side, has no words and matches nothing. An item without an id contaminates but is
    not listed, and a repeated one is listed once. Each row's result depends on its whole text alone, so null or
    repeated ids do no harm. An empty benchmark contaminates nothing, and an empty table stays empty.
    """
    if not 1 <= gram_words <= window_words:
        raise ValueError("gram_words must be between 1 and window_words")
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    schemes = _build_winnowing_schemes(windows, window_words, gram_words)
    key = row_key(id_col, text_col)
    texts = docs.select(key.alias("key"), col(text_col).alias("text"))

    hits = _find_fingerprint_matches(
        texts, _build_benchmark_fingerprints(windows, schemes), schemes
    )
    suspects = KeyedRows.store(hits).attach(texts, col("key"), "hits", "inner")
    extended = let(
        _extract_words(col("text")),
        lambda words: _extract_phrases(words, col("hits.windows")),
    )
    shared = (
        suspects.select("key", inline(extended))
        .join(windows, "phrase")
        .groupBy("key")
        .agg(
            collect_set(struct("start", "end")).alias("spans"),
            collect_set("item").alias("items"),
        )
        .withColumns({"spans": merge_spans(col("spans")), "items": sort_array("items")})
    )

    name = unique_column_name(docs, "shared")
    spans, items = (coalesce(col(name)[field], array()) for field in ("spans", "items"))
    results = {
        "n_words": word_count(text_col, WORD),
        "n_hit": total(transform(spans, lambda span: span["end"] - span["start"])),
        "hit_spans": spans,
        "items": items,
        "contaminated": isnotnull(name),
    }
    return (
        KeyedRows.store(shared).attach(docs, key, name).withColumns(results).drop(name)
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def _hash_words(text: Column) -> Column:
    """Upper-casing is much faster than lowering A to Z alone. It equates more words, which only adds candidates."""
    return transform(_extract_words(upper(text)), lambda word: xxhash64(word))


def _extract_phrases(words: Column, spans: Column) -> Column:
    """The spans that lie within the words, each with its `phrase`."""

    def phrase(span: Column) -> Column:
        spoken = array_join(
            transform(sequence(span["start"], span["end"] - 1), lambda i: words[i]), " "
        )
        return translate(spoken, string.ascii_uppercase, string.ascii_lowercase)

    within = F.filter(
        spans, lambda span: (span["start"] < span["end"]) & (span["end"] <= size(words))
    )
    return transform(within, lambda span: span.withField("phrase", phrase(span)))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def all_windows(words: Column) -> Column:
        length = F.least(size(words), lit(window_words))
        starts = index_range(size(words) - length + 1)
        return _extract_phrases(
            words,
            transform(starts, lambda start: record(start=start, end=start + length)),
        )

    item = col("item_id").cast("string").alias("item")
    windows = benchmark.select(
        item, inline(let(_extract_words(col("text")), all_windows))
    )
    return windows.select(
        "item", "phrase", (col("end") - col("start")).alias("length")
    ).distinct()


def _build_winnowing_schemes(
    windows: DataFrame, window_words: int, gram_words: int
) -> list[Winnowing]:
    """Full windows are winnowed. Shorter items are looked up by their first 1, 2, 4, ... words, if there are any."""
    short_lengths = defaultdict(list)
    for (length,) in sorted(
        windows.filter(col("length") < window_words)
        .select("length")
        .distinct()
        .collect()
    ):
        short_lengths[1 << (min(length, gram_words).bit_length() - 1)].append(length)
    short = [
        Winnowing(words, 1, tuple(lengths)) for words, lengths in short_lengths.items()
    ]
    return [
        Winnowing(gram_words, window_words - gram_words + 1, (window_words,)),
        *short,
    ]


def _build_benchmark_fingerprints(
    windows: DataFrame, schemes: list[Winnowing]
) -> KeyedRows:
    def own(hashes: Column) -> Column:
        return coalesce(
            *[
                when(col("length").isin(*s.lengths), s.fingerprints(hashes)[0])
                for s in schemes
            ]
        )

    fingerprint = let(_hash_words(col("phrase")), own)["fingerprint"]
    return KeyedRows.store(windows.select(fingerprint.alias("key")).distinct())


def _find_fingerprint_matches(
    texts: DataFrame, wanted: KeyedRows, schemes: list[Winnowing]
) -> DataFrame:
    """For each document with a wanted fingerprint, the `windows` that may be shared."""
    by_scheme = let(
        _hash_words(col("text")),
        lambda hashes: array(*[s.fingerprints(hashes) for s in schemes]),
    )
    fingerprints = texts.select(
        "key", posexplode(by_scheme).alias("scheme", "chosen")
    ).select("key", "scheme", inline("chosen"))
    around = coalesce(
        *[
            when(col("scheme") == n, s.windows(col("start")))
            for n, s in enumerate(schemes)
        ]
    )
    return (
        wanted.matching(fingerprints, col("fingerprint"))
        .select("key", explode(around).alias("window"))
        .groupBy("key")
        .agg(collect_set("window").alias("windows"))
    )
