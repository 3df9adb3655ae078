"""Executor-side logic for `repeated_passages`: selecting, encoding and partitioning suffixes, and traversing subtrees.

A suffix is encoded only up to `depth`, the minimum repeat length: one 16-bit symbol per word, followed by a 64-bit hash
of all those words to distinguish suffixes whose symbols collide.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa

from forecourt.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    sizes_to_offsets,
    iter_chunk_slices,
    ngram_hashes,
    list_array,
    mix64,
    text_bytes,
)

# N-gram length as a fraction of the window length. A window's landmark (minimizer) is its smallest n-gram hash.
LANDMARK_SHARE = 0.6

# Maximum number of leaves encoded at once, to bound memory use on very long texts.
LEAVES_PER_BATCH = 50_000


@dataclass(frozen=True)
class Windows:
    """All sliding windows of `depth` words in a chunk, with their landmarks. Equal windows have equal landmarks."""

    words: Words
    hashes: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    landmarks: np.ndarray
    landmark_is_new: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, depth: int) -> "Windows":
        words = Words.of(texts)
        hashes = words.hashes()
        text_indices = words.owners()
        starts = np.flatnonzero(
            np.arange(len(hashes)) + depth <= words.bounds[1:][text_indices]
        )
        ngram_size = max(int(depth * LANDMARK_SHARE), 1)
        ngrams = ngram_hashes(hashes, ngram_size)
        num_windows = max(len(hashes) - depth + 1, 0)
        min_hashes = reduce(
            np.minimum,
            (
                ngrams[shift : shift + num_windows]
                for shift in range(depth - ngram_size + 1)
            ),
        )[starts]
        # The landmark counts as a new occurrence if a minimal n-gram has just left or entered the sliding window.
        is_new = (ngrams[starts - 1] <= min_hashes) | (
            ngrams[starts + depth - ngram_size] == min_hashes
        )
        text_indices = text_indices[starts]
        return cls(
            words,
            hashes,
            starts,
            text_indices,
            min_hashes.view(np.int64),
            is_new | (starts == words.bounds[text_indices]),
        )


def landmarks(texts: pa.Array, depth: int) -> pa.ListArray:
    """Return each text's landmarks, at least once per occurrence. A window with a unique landmark cannot repeat."""
    windows = Windows.of(texts, depth)
    counts = np.bincount(windows.owners[windows.landmark_is_new], minlength=len(texts))
    return list_array(
        sizes_to_offsets(counts), windows.landmarks[windows.landmark_is_new]
    )


@dataclass(frozen=True)
class Suffixes:
    """A subset of a chunk's suffixes, with their start offsets in `hashes` and their locations in the corpus."""

    hashes: np.ndarray
    starts: np.ndarray
    places: dict[str, np.ndarray]

    def draws(self) -> np.ndarray:
        """Return a deterministic pseudorandom number for each suffix."""
        return mix64(
            self.places["id"].view(np.uint64) * GOLDEN_RATIO_64
            + self.places["start"].astype(np.uint64)
        )

    def word_hashes(
        self, depth: int, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(self.hashes, depth)[
            self.starts[selection]
        ]


def _iter_candidate_suffixes(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[Suffixes]:
    """Yield the suffixes whose first window has a landmark listed in the chunk's `landmarks` column."""
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    ):
        windows = Windows.of(chunk["text"], depth)
        sorted_landmarks = np.sort(chunk["landmarks"].flatten().to_numpy())
        candidates = np.flatnonzero(
            _binary_search(sorted_landmarks, windows.landmarks) >= 0
        )
        for offset in range(0, len(candidates), LEAVES_PER_BATCH):
            selection = candidates[offset : offset + LEAVES_PER_BATCH]
            starts, text_indices = windows.starts[selection], windows.owners[selection]
            locations = {
                name: chunk[name].to_numpy()[text_indices] for name in ("id", "variant")
            }
            yield Suffixes(
                windows.hashes,
                starts,
                locations | {"start": starts - windows.words.bounds[text_indices]},
            )


def _binary_search(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_values, values)
    return np.where(sorted_values.take(indices, mode="clip") == values, indices, -1)


def _prefix_hashes(word_hashes: np.ndarray) -> np.ndarray:
    """Hash every prefix of each suffix: its first word, its first two words, and so on."""
    weights = (
        mix64(np.arange(1, word_hashes.shape[1] + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        | 1
    )
    return np.cumsum(word_hashes * weights, axis=1).view(np.int64)


def sampled_prefixes(
    depth: int, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample about one in `stride` candidate suffixes and yield all their prefix hashes."""
    for suffixes in _iter_candidate_suffixes(batches, depth):
        sample = suffixes.word_hashes(depth, suffixes.draws() % stride == 0)
        yield pa.record_batch({"prefix": _prefix_hashes(sample).ravel()})


def iter_leaf_batches(
    depth: int,
    hot_prefixes: np.ndarray,
    salt_counts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode each suffix and assign its `subtree` key: its shortest prefix that is not in the sorted `hot_prefixes`.

    If even the full window is hot, the key is salted across that prefix's `salt_counts` buckets and `split` is set.
    """
    for suffixes in _iter_candidate_suffixes(batches, depth):
        word_hashes = suffixes.word_hashes(depth)
        prefixes = _prefix_hashes(word_hashes)
        subtrees = np.empty(len(prefixes), np.int64)
        hot_indices = np.arange(len(prefixes))
        for level in range(depth):
            subtrees[hot_indices] = prefixes[hot_indices, level]
            hot_indices = hot_indices[
                _binary_search(hot_prefixes, subtrees[hot_indices]) >= 0
            ]
        suffix_salt_counts = salt_counts[
            _binary_search(hot_prefixes, subtrees[hot_indices])
        ]
        subtrees[hot_indices] ^= (
            suffixes.draws().view(np.int64)[hot_indices] % suffix_salt_counts
        )
        is_split = np.zeros(len(prefixes), bool)
        is_split[hot_indices] = True
        encoded = _encode_suffixes(word_hashes, prefixes[:, -1])
        yield pa.record_batch(
            {"subtree": subtrees, "split": is_split, "suffix": encoded}
            | suffixes.places
        )


def _encode_suffixes(word_hashes: np.ndarray, window_hashes: np.ndarray) -> pa.Array:
    symbols = np.hstack(
        [word_hashes.astype(np.uint16), window_hashes[:, None].copy().view(np.uint16)]
    )
    buffers = [None, pa.py_buffer(symbols.ravel())]
    return pa.Array.from_buffers(
        pa.binary(symbols[0].nbytes), len(symbols), buffers
    ).cast(pa.binary())


def deep_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan the sorted leaves of each subtree and yield all but the first leaf under each full-depth node.

    Adjacent leaves diverge at their lowest common ancestor, so the scan only needs the previous leaf. The first leaf
    of a split node is also emitted, with its `suffix`, because another salt bucket may hold an earlier occurrence.
    """
    last_leaf = None
    for batch in filter(len, batches):
        symbols = text_bytes(batch["suffix"])[0].view(np.uint16).reshape(len(batch), -1)
        previous_symbols = np.vstack(
            [~symbols[0] if last_leaf is None else last_leaf, symbols[:-1]]
        )
        node_depths = np.logical_and.accumulate(
            symbols == previous_symbols, axis=1
        ).sum(axis=1)
        is_repeat = node_depths == symbols.shape[1]
        last_leaf = symbols[-1]
        unresolved_suffixes = batch["suffix"].take(
            pa.array(np.arange(len(batch)), mask=is_repeat)
        )
        leaves = batch.select(["id", "variant", "start"]).append_column(
            "suffix", unresolved_suffixes
        )
        yield leaves.filter(is_repeat | batch["split"].to_numpy(zero_copy_only=False))
