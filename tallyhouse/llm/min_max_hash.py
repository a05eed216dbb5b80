"""Shingle sets and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang, ICDM 2013).

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard similarity, and the
same holds for the maximum. Keeping both gives two signature values per permutation. They can't come from the same
element of the union, so their collisions are negatively correlated, which slightly reduces the estimator's variance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import hash_windows, hash_words

# Number of shingles permuted at a time, chosen so that the working matrix fits in the CPU cache.
_BLOCK_SHINGLES = 1024


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    for word_hashes in hash_words(pc.ascii_lower(texts)):
        shingles = np.sort(
            hash_windows(word_hashes, min(width, max(len(word_hashes), 1))).view(
                np.int64
            )
        )
        yield np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


class MinMaxHasher:
    """Computes signatures of ``bands * rows`` values from half as many permutations.

    An LSH band holds only minima or only maxima, so its rows are independent and two sets with similarity ``s`` collide
    in it with probability ``s ** rows``. With the defaults, the false negative rate at similarity 0.75 is about 1 in
    30 million.
    """

    def __init__(self, bands: int = 64, rows: int = 5, seed: int = 0):
        if bands % 2:
            raise ValueError("Bands come in pairs, one of minima and one of maxima.")
        rng = np.random.default_rng(seed)
        shape = (bands * rows // 2, 1)
        # An odd multiplier and an offset define a permutation of the 32-bit integers.
        self._factors = rng.integers(1 << 32, size=shape, dtype=np.uint32) | 1
        self._offsets = rng.integers(1 << 32, size=shape, dtype=np.uint32)
        self._band_factors = (
            rng.integers(1 << 64, size=(bands, rows), dtype=np.uint64) | 1
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum of a non-empty shingle set under each permutation, followed by the maximum under each."""
        minima, maxima = [], []
        for start in range(0, len(shingles), _BLOCK_SHINGLES):
            permuted = self._factors * shingles[start : start + _BLOCK_SHINGLES].astype(
                np.uint32
            )
            permuted += self._offsets
            minima.append(permuted.min(axis=1))
            maxima.append(permuted.max(axis=1))
        return np.concatenate([np.min(minima, axis=0), np.max(maxima, axis=0)])

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket key for each band of the signature, or an empty array for an empty set."""
        if not len(shingles):
            return shingles
        bands = self.signature(shingles).reshape(self._band_factors.shape)
        return (bands * self._band_factors).sum(axis=1).view(np.int64)
