"""Word shingle sets and their segment signatures for the partition-based similarity join."""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barcast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64_mix,
    split_words,
)


class ShingleSets(NamedTuple):
    """Sorted sets stored in a flat array. Set ``i`` is ``items[offsets[i]:offsets[i + 1]]``."""

    items: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of items in each set."""
        return np.diff(self.offsets)


def _encode_pairs(prefixes: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (
        pa.array(prefixes << 32 | words)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.uint64)
    )


def shingle_sets(texts: pa.Array, width: int, *, numbered: bool = False) -> ShingleSets:
    """Return each text's distinct ``width``-word shingles after ASCII lowercasing. A shorter text is one shingle.

    By default, items are 64-bit hashes that are consistent across tasks. With ``numbered``, they are small,
    collision-free dictionary codes that are only comparable within this call.
    """
    words = split_words(pc.ascii_lower(texts))
    if numbered:
        word_ids = np.arange(1, len(words.vocabulary) + 1, dtype=np.uint64)
    else:
        word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_ids = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
    padded = np.insert(word_ids[words.codes], words.offsets[1:].repeat(width - 1), 0)
    ngrams = padded
    for step in range(1, width):
        ngrams = (
            _encode_pairs(ngrams[:-1], padded[step:])
            if numbered
            else splitmix64_mix(ngrams[:-1]) + padded[step:]
        )

    lengths = np.diff(words.offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    items = ngrams[
        concat_ranges(
            words.offsets[:-1] + (width - 1) * np.arange(len(lengths)), counts
        )
    ]
    items = items if numbered else splitmix64_mix(items)
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        items[start:end].sort()
    duplicate_indices = np.setdiff1d(
        np.flatnonzero(items[1:] == items[:-1]) + 1, offsets
    )
    return ShingleSets(
        np.delete(items, duplicate_indices),
        offsets - np.searchsorted(duplicate_indices, offsets),
    )


class SegmentedSets(NamedTuple):
    """Segmented views of each set: one for its own size band and one for each lower band that could hold a match.

    ``offsets`` marks where each view's segments start in ``signatures``. ``slots`` maps each entry of ``items`` to the
    index of its signature.
    """

    rows: np.ndarray
    bands: np.ndarray
    is_home: np.ndarray
    max_differences: np.ndarray
    offsets: np.ndarray
    signatures: np.ndarray
    items: np.ndarray
    slots: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Match criterion: the Jaccard similarity of ``width``-word shingles is at least ``threshold``."""

    width: int
    threshold: Fraction

    def is_met(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check the threshold with integer arithmetic, so that a pair exactly at the threshold matches."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def max_differences(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two similar sets if one has at most ``smaller_size`` items."""
        return (
            smaller_size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def views(self, sets: ShingleSets) -> SegmentedSets:
        """Hash-partition each set's items into segments.

        Band b covers set sizes of bit length b and has slightly more segments than a similar pair can differ in.
        A signature is the sum of a segment's items and a per-segment salt, so an item can be removed by subtraction.
        """
        sizes = sets.sizes
        home_bands = np.frexp(sizes)[1].astype(np.int64)
        min_bands = np.frexp(
            -(-sizes * self.threshold.numerator // self.threshold.denominator)
        )[1]
        band_counts = np.where(sizes > 0, home_bands - min_bands + 1, 0)
        rows = np.repeat(np.arange(len(sizes)), band_counts)
        bands = concat_ranges(min_bands, band_counts)
        max_sizes = (1 << bands) - 1
        segments = self.max_differences(max_sizes) * 21 // 20 + 2
        offsets = lengths_to_offsets(segments)

        items = sets.items[concat_ranges(sets.offsets[rows], sizes[rows])]
        slots = offsets[:-1].repeat(sizes[rows]) + (
            (items >> 33).astype(np.int64) * segments.repeat(sizes[rows]) >> 31
        )
        signatures = splitmix64_mix(
            concat_ranges(bands << 40, segments).astype(np.uint64)
        )
        np.add.at(signatures, slots, items)
        max_diffs = self.max_differences(np.minimum(sizes[rows], max_sizes))
        return SegmentedSets(
            rows,
            bands,
            bands == home_bands[rows],
            max_diffs,
            offsets,
            signatures,
            items,
            slots,
        )
