"""Shingle sets and their segment signatures.

Sets are grouped into size bands between consecutive powers of two. Each band hash-partitions the shingle space into
more segments than the maximum Hamming distance between two similar sets in that band. By the pigeonhole principle,
such sets match exactly on some segments. A set is indexed in its own band and in those of any possible smaller match.
"""

from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa

from flatsift.llm.arrays import (
    distinct_per_row,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from flatsift.llm.batches import bounded_slices
from flatsift.llm.words import Words, hash_shingles, shingles

# Extra segments per band, on top of 4/3 of the pigeonhole bound. They let sets avoid probing long posting lists.
_SPARE_SEGMENTS = 4


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their sets of `width`-word shingles have a Jaccard similarity of at least `percent`%."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def most_differences(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets, given the `size` of the smaller one."""
        return size * (100 - self.percent) // self.percent


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct shingle hashes of each text in a batch."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        hashes, sizes = [], []
        for row_slice in bounded_slices(texts):
            words = Words.of(texts[row_slice])
            word_shingles, shingle_offsets = shingles(
                words.hashes(), words.offsets, width
            )
            distinct_hashes, offsets, _ = distinct_per_row(
                hash_shingles(word_shingles), shingle_offsets
            )
            hashes.append(distinct_hashes)
            sizes.append(np.diff(offsets))
        return cls(np.concatenate(hashes), lengths_to_offsets(np.concatenate(sizes)))

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest that identifies each set."""
        bounds = pairwise(self.offsets.tolist())
        return [
            blake2b(self.hashes[start:stop], digest_size=16).digest()
            for start, stop in bounds
        ]


class Segments:
    """Non-empty shingle sets, each partitioned into segments once per size band it is indexed in.

    Per (set, band) pair: `set_of` (set index), `is_own_band`, `most_differences` (maximum Hamming distance to a match
    in that band) and the `offsets` of its segments. Per segment: `wholes` (signature). Per shingle of each pair:
    `segment_of` (segment index).
    """

    def __init__(self, texts: pa.Array, similarity: Similarity):
        sets = ShingleSets.of(texts, similarity.width)
        sizes = np.diff(sets.offsets)
        min_band = _size_band(-(-sizes * similarity.percent // 100))
        own_band = _size_band(sizes)
        self.set_of = offsets_to_row_indices(
            lengths_to_offsets(own_band - min_band + 1)
        )
        bands = concat_ranges(min_band, own_band - min_band + 1)
        self.is_own_band = bands == own_band[self.set_of]
        sizes = sizes[self.set_of]
        band_max_sizes = (1 << bands) - 1
        self.most_differences = similarity.most_differences(
            np.minimum(sizes, band_max_sizes)
        )

        n_segments = (
            similarity.most_differences(band_max_sizes) * 4 // 3 + _SPARE_SEGMENTS
        )
        self.offsets = lengths_to_offsets(n_segments)
        self._shingles = sets.hashes[concat_ranges(sets.offsets[self.set_of], sizes)]
        high_bits = (self._shingles >> 33).view(np.int64)
        self.segment_of = np.repeat(self.offsets[:-1], sizes) + (
            high_bits * np.repeat(n_segments, sizes) >> 31
        )
        # A signature is hash(band, segment index) plus the sum of the shingle hashes, so a deletion is a subtraction.
        self.wholes = mix64(concat_ranges(bands << 48, n_segments))
        np.add.at(self.wholes, self.segment_of, self._shingles)

    def deletions(self) -> np.ndarray:
        """For each shingle of each (set, band) pair, return its segment's signature with that shingle removed."""
        return self.wholes[self.segment_of] - self._shingles


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the bit length of each size."""
    return np.frexp(sizes)[1].astype(np.int64)
