"""Tokenize Arrow batches of text into NumPy arrays of words, splitting on ASCII whitespace.

Words and n-grams are compared by 64-bit hash, with a collision probability of about 1 in 10^19 per comparison.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of text bytes processed at once. Keeps a task's arrays small enough for the CPU cache.
CHUNK_BYTES = 1 << 19

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch into chunks of whole texts. A chunk exceeds CHUNK_BYTES by at most the size of its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_chunks(
    func: Callable[..., pa.Array], texts: pa.Array, *columns: pa.Array
) -> pa.Array:
    """Apply `func` to each chunk of `texts` and the matching slices of `columns`. It must return one value per text."""
    return pa.concat_arrays(
        [
            func(texts[chunk], *[column[chunk] for column in columns])
            for chunk in iter_chunk_slices(texts)
        ]
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def list_array(offsets: np.ndarray, items: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every sliding window of `ngram_size` consecutive hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngrams *= GOLDEN_RATIO_64
        ngrams += hashes[offset : offset + num_ngrams]
    return mix64(ngrams)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, with words indexed consecutively across texts. Text i has words bounds[i]:bounds[i + 1]."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, byte_bounds = text_bytes(texts)
        is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[byte_bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Hash each word by summing its eight-byte blocks, each mixed with its distance from the end of the word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        block_counts = (self.ends - self.starts + 7) >> 3
        block_offsets = sizes_to_offsets(block_counts)
        block_starts = np.repeat(
            self.starts - 8 * block_offsets[:-1], block_counts
        ) + 8 * np.arange(block_offsets[-1])
        remaining_bytes = (np.repeat(self.ends, block_counts) - block_starts).astype(
            np.uint64
        )
        blocks = uint64_view[block_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
        return np.add.reduceat(
            mix64(blocks + remaining_bytes * GOLDEN_RATIO_64), block_offsets[:-1]
        )

    def union(self, starts: np.ndarray, ends: np.ndarray) -> "WordSpans":
        """Merge overlapping or adjacent word spans within each text. Spans must be sorted by start."""
        max_ends = np.maximum.accumulate(ends)
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
            np.diff(np.searchsorted(self.bounds, starts, "right")) > 0
        )
        return WordSpans(
            self,
            starts[is_new_span],
            max_ends[np.roll(is_new_span, -1)],
            np.searchsorted(starts[is_new_span], self.bounds),
        )


@dataclass(frozen=True)
class WordSpans:
    """Disjoint word spans. Text i has spans bounds[i]:bounds[i + 1]."""

    words: Words
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def covered(self) -> np.ndarray:
        """Count the words covered by spans in each text."""
        return np.diff(sizes_to_offsets(self.ends - self.starts)[self.bounds])

    def per_text(self) -> pa.ListArray:
        """Return each text's spans, with offsets relative to its first word."""
        text_starts = np.repeat(self.words.bounds[:-1], np.diff(self.bounds))
        return list_array(
            self.bounds,
            struct_array(start=self.starts - text_starts, end=self.ends - text_starts),
        )

    def cut_out(self) -> pa.Array:
        """Return the texts with the covered words and their trailing whitespace removed."""
        words = self.words
        text_ends = np.repeat(words.byte_bounds[1:], np.diff(self.bounds))
        starts = words.starts[self.starts]
        ends = np.minimum(
            np.append(words.starts, len(words.data))[self.ends], text_ends
        )
        segment_sizes = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(words.data)
        )
        output_bytes = words.data[
            np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        ]
        offsets = (
            words.byte_bounds - sizes_to_offsets(ends - starts)[self.bounds]
        ).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(output_bytes)
        )
