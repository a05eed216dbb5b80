"""A compressed set of text offsets with select-by-rank, based on Roaring bitmaps (Lemire et al., 2016).

Offsets are partitioned into chunks of 65,536. Each chunk stores the low bits of its members in the smallest
container type: an array for sparse values, run-length encoding for consecutive values, or a bitmap otherwise.
"""

from bisect import bisect_right
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

CHUNK_SIZE = 1 << 16


def _find_rank(group_sizes: np.ndarray, rank: int) -> tuple[int, int]:
    """Map a rank across consecutive groups to ``(group index, rank within the group)``."""
    cumulative_sizes = np.cumsum(group_sizes, dtype=np.int32)
    group_idx = int(cumulative_sizes.searchsorted(rank, "right"))
    return group_idx, rank - int(cumulative_sizes[group_idx]) + int(
        group_sizes[group_idx]
    )


class ArrayContainer(NamedTuple):
    """Sorted array of members, using two bytes per member."""

    members: np.ndarray

    def select(self, rank: int) -> int:
        return int(self.members[rank])


class RunContainer(NamedTuple):
    """Run-length encoding that stores the first and last member of each run, using four bytes per run."""

    firsts: np.ndarray
    lasts: np.ndarray

    def select(self, rank: int) -> int:
        run_idx, local_rank = _find_rank(
            (self.lasts - self.firsts).astype(np.int32) + 1, rank
        )
        return int(self.firsts[run_idx]) + local_rank


class BitmapContainer(NamedTuple):
    """Bitmap with one bit per offset in the chunk, packed into 64-bit words."""

    words: np.ndarray

    def select(self, rank: int) -> int:
        word_idx, local_rank = _find_rank(np.bitwise_count(self.words), rank)
        word = int(self.words[word_idx])
        for _ in range(local_rank):
            word &= word - 1
        return 64 * word_idx + (word & -word).bit_length() - 1


Container = ArrayContainer | RunContainer | BitmapContainer


def _build_smallest_container(mask: np.ndarray, cardinality: int) -> Container:
    """Build the most compact container for a chunk. A partial final chunk has a correspondingly shorter bitmap."""
    n_words = -(-len(mask) // 64)
    padded = np.zeros(64 * n_words + 2, bool)
    padded[1 : len(mask) + 1] = mask
    transitions = padded[1:] != padded[:-1]
    array_bytes = 2 * cardinality
    run_bytes = 2 * np.count_nonzero(transitions)
    bitmap_bytes = 8 * n_words
    if array_bytes <= min(run_bytes, bitmap_bytes):
        return ArrayContainer(np.flatnonzero(mask).astype(np.uint16))
    if run_bytes <= bitmap_bytes:
        bounds = np.flatnonzero(transitions)
        return RunContainer(
            bounds[::2].astype(np.uint16), (bounds[1::2] - 1).astype(np.uint16)
        )
    return BitmapContainer(np.packbits(padded[1:-1], bitorder="little").view("<u8"))


class BoundarySet:
    """Set of offsets built from consecutive boolean masks of length ``CHUNK_SIZE``. The last mask may be shorter."""

    def __init__(self, chunks: Iterable[np.ndarray]):
        self.containers: list[Container] = []
        self._bases, self._members_before = [], [0]
        for chunk_idx, mask in enumerate(chunks):
            if cardinality := int(np.count_nonzero(mask)):
                self.containers.append(_build_smallest_container(mask, cardinality))
                self._bases.append(chunk_idx * CHUNK_SIZE)
                self._members_before.append(self._members_before[-1] + cardinality)

    def __len__(self) -> int:
        return self._members_before[-1]

    def select(self, rank: int) -> int:
        """Return the member at zero-based ``rank``, finding its container by bisecting the cumulative cardinalities."""
        if not 0 <= rank < len(self):
            raise IndexError(f"There is no rank {rank} among {len(self)} members.")
        idx = bisect_right(self._members_before, rank) - 1
        return self._bases[idx] + self.containers[idx].select(
            rank - self._members_before[idx]
        )
