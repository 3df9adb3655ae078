"""Parity sketches of shingle sets, and the bounds that guarantee a sketch join has no false negatives.

A sketch is an array of 64-bit segments. Each shingle is XORed into one segment, selected by its hash. Shared shingles
cancel out, so the number of segments in which two sketches differ is at most the size of the sets' symmetric
difference. When each shingle flips a single bit, the same bound applies to the Hamming distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.words import GOLDEN_RATIO_64, Words, iter_chunk_slices, ngram_hashes

# Growth factor between the upper bounds of consecutive size bands.
BAND_GROWTH = 1.5

# Extra segments beyond what the pigeonhole principle requires, so the most frequent ones can be skipped as join keys.
SPARE_SHARE = 0.25
SPARE_SEGMENTS = 2


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted hashes. A text with fewer than `width` words is one shingle."""
    for chunk_slice in iter_chunk_slices(texts):
        words = Words.of(pc.ascii_lower(texts[chunk_slice]))
        word_hashes = words.hashes()
        shingle_hashes = ngram_hashes(word_hashes, width)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < width:
                yield ngram_hashes(word_hashes[start:end], max(end - start, 1))
            else:
                sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
                yield sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]


def _build_parity_sketch(
    shingles: np.ndarray, bitmasks: np.ndarray, n_segments: int
) -> np.ndarray:
    sketch = np.zeros(n_segments, np.uint64)
    np.bitwise_xor.at(
        sketch, ((shingles >> 32) * n_segments >> 32).view(np.int64), bitmasks
    )
    return sketch


def bit_sketch(shingles: np.ndarray, n_segments: int) -> np.ndarray:
    """Build a sketch that flips one bit per shingle, so Hamming distance is a lower bound on symmetric difference."""
    return _build_parity_sketch(shingles, np.uint64(1) << (shingles & 63), n_segments)


def segment_keys(shingles: np.ndarray, band: int, n_segments: int) -> np.ndarray:
    """Return sketch segments as join keys that match only within the same band and position.

    Each shingle XORs in its full hash. A segment holds only a few shingles, so with one bit per shingle, unrelated
    documents would collide often enough to make the join quadratic.
    """
    segment_ids = np.arange(n_segments, dtype=np.uint64) + np.uint64(band << 32)
    return (
        _build_parity_sketch(shingles, shingles, n_segments)
        + segment_ids * GOLDEN_RATIO_64
    ).view(np.int64)


@dataclass(frozen=True)
class Similarity:
    """Sets of `width`-word shingles are similar if their Jaccard index is at least `shared` / `out_of`."""

    width: int
    shared: int
    out_of: int

    @classmethod
    def of(cls, width: int, threshold: float) -> "Similarity":
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must be above 0 and at most 1"
            )
        return cls(
            width, *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def allows(self, difference_size, total_size):
        """Return whether two sets meet the threshold, given their symmetric difference size and summed sizes."""
        return difference_size * (self.out_of + self.shared) <= total_size * (
            self.out_of - self.shared
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        return self.allows(
            len(np.setxor1d(left, right, assume_unique=True)), len(left) + len(right)
        )

    def max_difference(self, size: int) -> int:
        """Return the maximum size of the symmetric difference between a set of this size and a similar set."""
        return size * (self.out_of - self.shared) // self.shared

    def segments(self, size: int) -> int:
        return int((self.max_difference(size) + 1) * (1 + SPARE_SHARE)) + SPARE_SEGMENTS

    def bands(self, size: int) -> Iterator[int]:
        """Yield the upper bound of each size band that can contain a set of this size or a smaller similar set."""
        upper_bound = 0
        while upper_bound < size:
            upper_bound = int(upper_bound * BAND_GROWTH) + 1
            if upper_bound * self.out_of >= size * self.shared:
                yield upper_bound


class Tile:
    """Shingle sets compared in one task: each set in `query_mask` against each set in `candidate_mask`."""

    def __init__(
        self,
        sets: list[np.ndarray],
        query_mask: np.ndarray,
        candidate_mask: np.ndarray,
        similarity: Similarity,
    ):
        self._sets = sets
        self._asking = query_mask
        self._answering = candidate_mask
        self._similarity = similarity
        self._sizes = np.array([len(shingles) for shingles in sets])
        n_segments = similarity.segments(int(self._sizes.mean()))
        self._sketches = np.stack(
            [bit_sketch(shingles, n_segments) for shingles in sets]
        )

    def similar_pairs(self, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield similar pairs whose `labels` differ when visited, pruning by Hamming distance before verification."""
        pending = self._answering & (self._sizes > 0)
        for i in np.flatnonzero(self._asking):
            pending[i] = False
            candidates = np.flatnonzero(pending & (labels != labels[i]))
            distances = np.bitwise_count(
                self._sketches[candidates] ^ self._sketches[i]
            ).sum(axis=1, dtype=np.int64)
            within_bound = self._similarity.allows(
                distances, self._sizes[candidates] + self._sizes[i]
            )
            for j in candidates[within_bound][np.argsort(distances[within_bound])]:
                if labels[j] != labels[i] and self._similarity.holds(
                    self._sets[i], self._sets[j]
                ):
                    yield i, j

    def connect(self, labels: np.ndarray) -> np.ndarray:
        """Merge the labels of similar sets. A group of near duplicates needs about one verification per member."""
        labels = labels.copy()
        for i, j in self.similar_pairs(labels):
            labels[labels == labels[j]] = labels[i]
        return labels
