"""Spillable buffers and priority queues of numpy rows, for tasks whose data may not fit in memory.

Excess data is spilled to write-once files in a shared scratch directory. A file is deleted once none of its rows are
referenced, and a retried task writes its own files.
"""

import weakref
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem

from tallyhouse.llm.batches import sizes_to_offsets, stable_argsort
from tallyhouse.sources.files import resolve_location

_MAX_FAN_OUT = 256
_SAMPLES_PER_BUCKET = 16


@dataclass(frozen=True)
class SpillConfig:
    """Spill settings: a fully qualified ``folder``, the memory limit per buffer or queue, and the rows per block."""

    folder: str
    memory_bytes: int
    block_rows: int = 1 << 15


class _SpillFile:
    """A file of sequentially written arrays. Reads from a locally mounted folder are memory-mapped to avoid a copy."""

    def __init__(self, folder: str, arrays: Iterable[np.ndarray]):
        self._file_system, self._path = resolve_location(f"{folder}/{uuid4().hex}")
        with self._file_system.open_output_stream(self._path, compression=None) as file:
            for array in arrays:
                file.write(array.tobytes())
        weakref.finalize(self, self._file_system.delete_file, self._path)

    def read(self, offset: int, size: int) -> pa.Buffer:
        is_local = isinstance(self._file_system, LocalFileSystem)
        with (pa.memory_map if is_local else self._file_system.open_input_file)(
            self._path
        ) as file:
            file.seek(offset)
            return file.read_buffer(size)


class _Page:
    """A batch of rows held in memory until it is spilled."""

    def __init__(self, rows: np.ndarray):
        self._rows, self._place = rows, None
        self.shape = rows.shape
        self.dtype = rows.dtype
        self.nbytes = rows.nbytes

    def __len__(self) -> int:
        return self.shape[0]

    @property
    def held_bytes(self) -> int:
        return 0 if self._place else self.nbytes

    def rows(self) -> np.ndarray:
        if not self._place:
            return self._rows
        file, offset = self._place
        return np.frombuffer(file.read(offset, self.nbytes), self.dtype).reshape(
            self.shape
        )

    @staticmethod
    def spill(pages: Sequence["_Page"], folder: str) -> None:
        """Spill in-memory pages to a single new file."""
        file = _SpillFile(folder, (page.rows() for page in pages))
        for page, offset in zip(
            pages, sizes_to_offsets([page.nbytes for page in pages]).tolist()
        ):
            page._rows, page._place = None, (file, offset)


class SpillBuffer:
    """A write-once row buffer that supports forward scans, reverse scans and lookup by index."""

    def __init__(self, blocks: Iterable[np.ndarray], space: SpillConfig):
        self._block_rows = space.block_rows
        self._pages = []
        pending, pending_bytes = [], 0
        for block in filter(len, blocks):
            pending.append(block)
            pending_bytes += block.nbytes
            if pending_bytes > space.memory_bytes:
                self._pages.append(_Page(np.concatenate(pending)))
                pending, pending_bytes = [], 0
                _Page.spill(self._pages[-1:], space.folder)
        if pending:
            self._pages.append(_Page(np.concatenate(pending)))
        self._starts = sizes_to_offsets(list(map(len, self._pages)))

    def __len__(self) -> int:
        return int(self._starts[-1])

    def blocks(self, step: int = 1) -> Iterator[np.ndarray]:
        """Yield all rows in order, block by block. A ``step`` of -1 reverses the order."""
        for page in self._pages[::step]:
            rows = page.rows()[::step]
            yield from (
                rows[start : start + self._block_rows]
                for start in range(0, len(rows), self._block_rows)
            )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the rows at ``indices``, reading each page once. Out-of-range indices are clipped."""
        if len(self._pages) == 1:
            return self._pages[0].rows().take(indices, axis=0, mode="clip")
        result = np.empty(
            (len(indices), *self._pages[0].shape[1:]), self._pages[0].dtype
        )
        for i, positions in _group_indices(
            self._starts[1:-1].searchsorted(indices, "right")
        ):
            result[positions] = (
                self._pages[i]
                .rows()
                .take(indices[positions] - self._starts[i], axis=0, mode="clip")
            )
        return result


def _group_indices(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value with the indices where it occurs, both in ascending order."""
    order = stable_argsort(values)
    ordered = values[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    return zip(
        ordered[starts].tolist(),
        (order[start:end] for start, end in pairwise([*starts.tolist(), len(order)])),
    )


@dataclass
class _RangeBucket:
    """Queued rows with keys in ``[low, high)``, in insertion order."""

    low: int
    high: int
    pages: deque[_Page] = field(default_factory=deque)


class DiskQueue:
    """A disk-backed priority queue of integer rows, keyed on the first column, with ties in insertion order.

    Only the front of the queue is sorted. All other rows are held unsorted in key-range buckets (``_lanes``), which
    spill when they exceed the memory limit. A bucket that is too large when it reaches the front is split into
    narrower ranges, so each row is moved a logarithmic number of times. Memory stays bounded as long as no more rows
    are pushed to the front than are popped from it.
    """

    def __init__(
        self, n_keys: int, space: SpillConfig, blocks: Iterable[np.ndarray] = ()
    ):
        self._space = space
        self._lanes = deque([_RangeBucket(0, n_keys)])
        self._lows = np.array([0])
        self._front, self._horizon = np.empty((0, 0)), 0
        self._inbox = []
        self._inbox_rows = 0
        self._held_bytes = 0
        for block in blocks:
            self.push(block)

    def push(self, rows: np.ndarray) -> None:
        """Add rows with keys in ``[0, n_keys)``."""
        is_front = rows[:, 0] < self._horizon
        if is_front.any():
            front_rows = rows.compress(is_front, axis=0)
            rows = rows.compress(~is_front, axis=0)
            self._sort_into_front(
                [self._front, front_rows] if len(self._front) else [front_rows]
            )
        self._inbox.append(rows)
        self._inbox_rows += len(rows)
        if self._inbox_rows >= self._space.block_rows:
            self._deal_inbox()

    def peek(self) -> np.ndarray:
        """Return the next batch of rows in order without removing them. It is empty only if the queue is empty."""
        while not len(self._front) and self._lanes:
            self._deal_inbox()
            self._advance()
        return self._front

    def pop(self, count: int) -> np.ndarray:
        """Remove and return the first ``count`` rows of :meth:`peek`."""
        rows, self._front = self._front[:count], self._front[count:]
        return rows

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield all rows, block by block."""
        while count := len(self.peek()):
            yield self.pop(count)

    def _sort_into_front(self, blocks: list[np.ndarray]) -> None:
        rows = np.concatenate(blocks)
        self._front = rows.take(stable_argsort(rows[:, 0]), axis=0)

    def _deal_inbox(self) -> None:
        if self._inbox_rows:
            rows = np.concatenate(self._inbox)
            order = stable_argsort(rows[:, 0])
            offsets = np.append(rows[order, 0].searchsorted(self._lows), len(rows))
            for i in np.flatnonzero(np.diff(offsets)).tolist():
                self._lanes[i].pages.append(
                    _Page(rows.take(order[offsets[i] : offsets[i + 1]], axis=0))
                )
            self._held_bytes += rows.nbytes
        self._inbox, self._inbox_rows = [], 0
        if self._held_bytes > self._space.memory_bytes:
            _Page.spill(
                [
                    page
                    for bucket in self._lanes
                    for page in bucket.pages
                    if page.held_bytes
                ],
                self._space.folder,
            )
            self._held_bytes = 0

    def _next_block(self, bucket: _RangeBucket) -> list[np.ndarray]:
        """Remove and return about one block of the bucket's oldest rows."""
        arrays, n_rows = [], 0
        while bucket.pages and n_rows < self._space.block_rows:
            page = bucket.pages.popleft()
            self._held_bytes -= page.held_bytes
            arrays.append(page.rows())
            n_rows += len(page)
        return arrays

    def _advance(self) -> None:
        """Move rows from the first bucket to the front, or split the bucket if it is too large."""
        bucket = self._lanes[0]
        if bucket.pages and bucket.high == bucket.low + 1:
            self._front = np.concatenate(self._next_block(bucket))
            return
        self._lanes.popleft()
        n_rows = sum(map(len, bucket.pages))
        if n_rows <= self._space.block_rows:
            self._horizon, self._lows = bucket.high, self._lows[1:]
            if n_rows:
                self._sort_into_front(self._next_block(bucket))
            return
        bounds = self._sampled_bounds(bucket, n_rows)
        self._lanes.extendleft(
            _RangeBucket(low, high) for high, low in pairwise(reversed(bounds.tolist()))
        )
        self._lows = np.append(bounds[:-1], self._lows[1:])
        while bucket.pages:
            self.push(np.concatenate(self._next_block(bucket)))

    def _sampled_bounds(self, bucket: _RangeBucket, n_rows: int) -> np.ndarray:
        """Return the bucket's bounds and sampled key quantiles. A key spanning several quantiles gets its own range."""
        fan_out = min(8 * n_rows // self._space.block_rows, _MAX_FAN_OUT)
        stride = max(n_rows // (fan_out * _SAMPLES_PER_BUCKET), 1)
        starts = -sizes_to_offsets(list(map(len, bucket.pages))) % stride
        keys = [
            page.rows()[start::stride, 0].copy()
            for page, start in zip(bucket.pages, starts)
            if start < len(page)
        ]
        sample = np.sort(np.concatenate(keys))
        quantiles = sample[np.arange(fan_out) * len(sample) // fan_out]
        return np.unique(
            np.concatenate(
                [
                    [bucket.low, bucket.high],
                    quantiles,
                    quantiles[1:][np.diff(quantiles) == 0] + 1,
                ]
            )
        )
