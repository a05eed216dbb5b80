"""Suffix and LCP arrays by external induced sorting (Bingmann, Fischer and Osipov, ALENEX 2013), in numpy blocks.

A suffix is *L-type* if it is greater than the next one and *S-type* otherwise; an *LMS* (leftmost S-type) suffix is an
S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, one sweep through a priority queue induces the
order of all L-type suffixes: each popped suffix pushes the one that starts a symbol earlier. A second sweep, on the
reversed (``mirrored``) alphabet, induces the S-type suffixes from those. The LMS suffixes are sorted by ranking the LMS
substrings between them and recursively sorting the reduced text of these ranks, which is at most half as long. LMS
substrings are ranked by a plain sort if they fit in memory, and by the same two sweeps otherwise.

Every queued tuple stores the length of its longest common prefix (LCP) with its predecessor. The LCP of two suffixes
induced consecutively into one symbol's bucket is one plus the minimum LCP in the range between their inducers.

Tuples are only streamed through queues and spill buffers. Random access is limited to a level's text and its LMS
positions, which are read a block at a time.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import stable_argsort
from tallyhouse.llm.spill import DiskQueue, SpillConfig, SpillBuffer

# Tuple column indices. The key is twice the first symbol, plus one for a seed, so seeds are popped after the induced
# suffixes with the same symbol. _COMMON is the LCP and _RUN is the run length of the first symbol. The next key is the
# key of the suffix that this one induces, or a sentinel greater than all keys if there is none.
_KEY, _POSITION, _COMMON, _RUN, _NEXT_KEY = range(5)

Blocks = Iterator[np.ndarray]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` over each inclusive range ``[start, end]``, using a sparse table."""
    levels = np.frexp(ends - starts + 1)[1].astype(np.intp) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        shift = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-shift],
            table[level - 1, shift:],
            out=table[level, :-shift],
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << levels)),
    )


class _InducerState:
    """Tracks the latest inducer of each key during a sweep, as long as it shares a prefix with the latest suffix."""

    def __init__(self, dtype: np.dtype):
        self._keys = self._common = np.empty(0, dtype)

    def common_prefixes(self, block: np.ndarray) -> np.ndarray:
        """Return each tuple's LCP with the previous tuple that has the same next key. Blocks must arrive in order."""
        n_carried = len(self._keys)
        keys = np.concatenate([self._keys, block[:, _NEXT_KEY]])
        lcps = np.concatenate([self._common, block[:, _COMMON]])
        order = stable_argsort(keys)
        sorted_keys = keys[order]
        is_last = np.ones(len(keys), bool)
        pairs = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
        prev_indices = order[pairs]
        next_indices = order[pairs + 1]
        inducer_lcps = np.zeros_like(lcps)
        inducer_lcps[next_indices] = _range_minima(lcps, prev_indices + 1, next_indices)

        is_last[prev_indices] = False
        last_indices = np.flatnonzero(is_last)
        segment_lcps = np.minimum.reduceat(
            lcps, np.concatenate([[0], last_indices[:-1] + 1])
        )
        carry_start = np.flatnonzero(segment_lcps == 0).max(initial=0)
        self._keys, self._common = (
            keys[last_indices[carry_start:]],
            segment_lcps[carry_start:],
        )
        return inducer_lcps[n_carried:]


class _RecursionLevel:
    """Sorts the suffixes of the text at one level of the recursion."""

    def __init__(self, text: SpillBuffer, n_symbols: int, space: SpillConfig):
        self._text = text
        self._n_keys = 2 * n_symbols
        self._space = space
        self._dtype = np.dtype(
            np.int32 if max(len(text), n_symbols) < 1 << 29 else np.int64
        )
        self._valleys = SpillBuffer(self._find_valleys(), space)

    def _rows(self, *columns: np.ndarray | int) -> np.ndarray:
        rows = np.empty((len(columns[0]), len(columns)), self._dtype)
        for index, column in enumerate(columns):
            rows[:, index] = column
        return rows

    def _find_valleys(self) -> Blocks:
        """Yield ``(position, run_length)`` for each LMS suffix, i.e. each run of a symbol between greater symbols."""
        symbols = np.array([-1])
        starts = np.array([-1])
        offset = 0
        for block in self._text.blocks():
            changes = np.flatnonzero(np.diff(block, prepend=symbols[-1]))
            symbols = np.append(symbols[-2:], block[changes])
            starts = np.append(starts[-2:], changes + offset)
            lms_indices = (
                np.flatnonzero(
                    (symbols[1:-1] < symbols[:-2]) & (symbols[1:-1] < symbols[2:])
                )
                + 1
            )
            yield self._rows(
                starts[lms_indices], starts[lms_indices + 1] - starts[lms_indices]
            )
            offset += len(block)

    def _keys_at(self, positions: np.ndarray, mirrored: bool) -> np.ndarray:
        keys = 2 * self._text.take(positions).astype(self._dtype)
        return self._n_keys - 2 - keys if mirrored else keys

    def _tuples(
        self,
        keys: np.ndarray,
        positions: np.ndarray,
        common: np.ndarray | int,
        runs: np.ndarray | int,
        mirrored: bool,
    ) -> np.ndarray:
        preceding_keys = self._keys_at(positions - 1, mirrored)
        next_keys = np.where(
            (preceding_keys >= keys) & (positions > 0), preceding_keys, self._n_keys
        )
        return self._rows(keys, positions, common, runs, next_keys)

    def _seeds(
        self,
        positions: np.ndarray,
        common: np.ndarray | int,
        runs: np.ndarray | int,
        mirrored: bool = False,
    ) -> np.ndarray:
        return self._tuples(
            self._keys_at(positions, mirrored) + 1, positions, common, runs, mirrored
        )

    def _along_runs(self, block: np.ndarray, mirrored: bool) -> np.ndarray:
        """Extend a key's last tuples by several induction steps, as long as each stays within its symbol's run."""
        keys, positions, lcps, runs, _ = block.T
        steps = np.arange(
            min(4 * runs.min(), positions.min(), self._space.block_rows // len(block))
            + 1
        )[:, None]
        symbols = self._text.take((positions - steps).ravel()).reshape(len(steps), -1)
        steps = steps[np.logical_and.accumulate((symbols == symbols[0]).all(axis=1))]
        columns = np.broadcast_arrays(
            keys, positions - steps, lcps + steps, runs + steps
        )
        return self._tuples(*map(np.ravel, columns), mirrored)

    def _sweep(self, queue: DiskQueue, mirrored: bool) -> Blocks:
        """Yield the queued tuples and all tuples they induce, in sorted order and with exact LCPs."""
        inducers = _InducerState(self._dtype)
        last_row = np.full(5, -2, self._dtype)
        look_ahead = 1
        while len(head := queue.peek()[:look_ahead]):
            # Pop a batch, stopping before the first tuple that would sort after a newly induced one.
            is_deferred = head[1:, _KEY] > np.minimum.accumulate(head[:-1, _NEXT_KEY])
            block = queue.pop(len(head) - np.count_nonzero(is_deferred))
            look_ahead = 4 * len(block) + self._space.block_rows // 8

            # Within a symbol's bucket, the LCP of the last induced suffix and the first seed is the shorter run length.
            key_starts = np.flatnonzero(
                block[:, _KEY]
                != np.concatenate([last_row[_KEY, None], block[:-1, _KEY]])
            )
            current = block.take(key_starts, axis=0)
            previous = block.take(key_starts - 1, axis=0)
            previous[key_starts == 0] = last_row
            same_symbol = current[:, _KEY] >> 1 == previous[:, _KEY] >> 1
            block[key_starts, _COMMON] = same_symbol * np.minimum(
                current[:, _RUN], previous[:, _RUN]
            )
            n_pending = len(block)
            if (
                last_row[_POSITION] == block[-1, _POSITION] + 1
                and (block[:, [_KEY, _NEXT_KEY]] == last_row[_KEY]).all()
            ):
                block = self._along_runs(block, mirrored)
            last_row = block[-1]

            inducer_indices = (
                np.flatnonzero(block[-n_pending:, _NEXT_KEY] < self._n_keys) - n_pending
            )
            keys, positions, _, runs, next_keys = block.take(inducer_indices, axis=0).T
            lcps = inducers.common_prefixes(block)[inducer_indices] + 1
            queue.push(
                self._tuples(
                    next_keys,
                    positions - 1,
                    lcps,
                    runs * (keys == next_keys) + 1,
                    mirrored,
                )
            )
            yield block

    def _reversed(self, blocks: Iterable[np.ndarray]) -> Blocks:
        """Yield the rows in reverse, shifting the LCP (second column) so it still refers to the previous row."""
        carry = [0]
        for block in SpillBuffer(blocks, self._space).blocks(-1):
            shifted = block.copy()
            shifted[:, 1], carry = np.concatenate([carry, block[:-1, 1]]), block[-1:, 1]
            yield shifted

    def _induce(self, lms_seeds: Iterable[np.ndarray]) -> Blocks:
        """Return the tuples of all suffixes in descending order, as far as the order of the LMS seeds determines it."""
        queue = DiskQueue(self._n_keys, self._space, lms_seeds)
        last_position = np.array([len(self._text) - 1])
        queue.push(
            self._tuples(
                self._keys_at(last_position, False), last_position, 0, 1, False
            )
        )
        l_type_blocks = (
            block.compress(block[:, _KEY] & 1 == 0, axis=0)[
                :, _POSITION:_NEXT_KEY
            ].copy()
            for block in self._sweep(queue, mirrored=False)
        )
        seeds = (
            self._seeds(*block.T, mirrored=True)
            for block in self._reversed(l_type_blocks)
        )
        return self._sweep(DiskQueue(self._n_keys, self._space, seeds), mirrored=True)

    def _reduced_text(self) -> tuple[SpillBuffer, int]:
        """Return the rank of each LMS substring in text order, and the number of ranks."""
        fits_in_memory = (
            4 * (len(self._text) + 2 * len(self._valleys)) <= self._space.memory_bytes
        )
        return (
            self._named_by_sorting() if fits_in_memory else self._named_by_induction()
        )

    def _named_by_sorting(self) -> tuple[SpillBuffer, int]:
        symbols = np.concatenate(list(self._text.blocks()))
        starts = np.concatenate([block[:, 0] for block in self._valleys.blocks()])
        # End each substring with the next LMS symbol and the maximum unsigned word, since that suffix is S-type.
        terminators = self._rows(symbols[starts[1:]], -1).ravel()
        words = np.insert(
            symbols.astype(np.int32), np.repeat(starts[1:], 2), terminators
        ).byteswap()
        offsets = 4 * np.append(starts + 2 * np.arange(len(starts)), len(words))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        ranks = pc.rank(encoded.dictionary).to_numpy().astype(self._dtype) - 1
        return SpillBuffer([ranks[encoded.indices]], self._space), len(ranks)

    def _named_by_induction(self) -> tuple[SpillBuffer, int]:
        # Seeds with the same symbol get an effectively infinite LCP, which only equal substrings can then reach.
        infinite_lcp, n_ranks = len(self._text), 0
        by_position = DiskQueue(len(self._text), self._space)
        for block in self._induce(
            self._seeds(block[:, 0], infinite_lcp, 1)
            for block in self._valleys.blocks()
        ):
            ranks = n_ranks + np.cumsum(block[:, _COMMON] < infinite_lcp)
            is_lms = (
                (block[:, _KEY] & 1 == 0)
                & (block[:, _NEXT_KEY] == self._n_keys)
                & (block[:, _POSITION] > 0)
            )
            lms_indices = np.flatnonzero(is_lms)
            by_position.push(
                self._rows(block[lms_indices, _POSITION], ranks[lms_indices])
            )
            n_ranks = int(ranks[-1])
        return (
            SpillBuffer(
                (n_ranks - block[:, 1] for block in by_position.drain()), self._space
            ),
            n_ranks,
        )

    def _matching_symbols(
        self, left_starts: np.ndarray, right_starts: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of each pair of suffixes by direct comparison."""
        lcps = np.zeros_like(left_starts)
        active = np.flatnonzero(left_starts != right_starts)
        while len(active):
            left = left_starts[active] + lcps[active]
            right = right_starts[active] + lcps[active]
            in_bounds = np.maximum(left, right) < len(self._text)
            active = active[
                in_bounds & (self._text.take(left) == self._text.take(right))
            ]
            lcps[active] += 1
        return lcps

    def _sorted_valleys(self) -> Blocks:
        """Yield the LMS suffixes as seeds in ascending order.

        The LCP of adjacent seeds spans their equal LMS substrings plus the common prefix of the first differing pair.
        """
        last_index = None
        for block in self._reversed(
            iter_suffixes_descending(*self._reduced_text(), self._space)
        ):
            indices, reduced_lcps = block.T
            prev_indices, last_index = (
                np.append(
                    indices[0] if last_index is None else last_index, indices[:-1]
                ),
                indices[-1],
            )
            positions, runs = self._valleys.take(indices).T
            current, previous = (
                self._valleys.take(start + reduced_lcps)[:, 0]
                for start in (indices, prev_indices)
            )
            yield self._seeds(
                positions,
                current - positions + self._matching_symbols(current, previous),
                runs,
            )

    def suffixes(self) -> Blocks:
        seeds = self._sorted_valleys() if len(self._valleys) else ()
        return (block[:, _POSITION:_RUN].copy() for block in self._induce(seeds))


def iter_suffixes_descending(
    text: SpillBuffer, n_symbols: int, space: SpillConfig
) -> Blocks:
    """Return blocks of ``(position, lcp)`` rows for all suffixes of ``text``, in descending lexicographic order.

    Symbols must be in ``range(n_symbols)``. ``lcp`` is the LCP with the previous suffix, or 0 for the first row.
    """
    return _RecursionLevel(text, n_symbols, space).suffixes() if len(text) else iter(())


def find_repeat_starts(
    text: SpillBuffer, n_symbols: int, length: int, space: SpillConfig
) -> Blocks:
    """Return the ascending start positions of repeated substrings of ``length`` symbols. Positions may appear twice."""
    repeat_starts = DiskQueue(len(text), space)
    last_position = 0
    for block in iter_suffixes_descending(text, n_symbols, space):
        positions = np.append(last_position, block[:, 0])
        is_repeat = block[:, 1] >= length
        repeat_starts.push(
            positions[np.append(is_repeat, False) | np.append(False, is_repeat), None]
        )
        last_position = positions[-1]
    return (block[:, 0] for block in repeat_starts.drain())
