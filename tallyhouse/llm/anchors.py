"""Content-defined chunking of byte strings, used to find candidate duplicate windows.

A *window* is a substring of ``width`` bytes. Its *anchor* is its minimizer (Roberts et al., 2004): the minimum hash
of its n-grams of ``ngram_size`` bytes. Identical windows have the same anchor, and adjacent windows usually do too.
A *chunk* is a span of consecutive windows with the same anchor. A window can therefore be a duplicate only if its
anchor appears in at least two chunks, and those chunks contain all of its occurrences.
"""

from collections.abc import Iterator

import numpy as np

_WINDOWS_PER_SCAN = 1 << 16
_ODD_MULTIPLIERS = np.random.SeedSequence(0).generate_state(64, np.uint64) | np.uint64(
    1
)


def _doubling_steps(size: int) -> Iterator[int]:
    """Yield the shifts that grow a range from 1 to ``size`` items by repeatedly merging it with a shifted copy."""
    return (min(1 << bit, size - (1 << bit)) for bit in range((size - 1).bit_length()))


def _scan_anchors(
    data: np.ndarray, width: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor and first window index of each chunk."""
    hashes = data.astype(np.uint64)
    ngrams_per_window = width - ngram_size + 1
    for step, multiplier in zip(_doubling_steps(ngram_size), _ODD_MULTIPLIERS):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    anchors = hashes = hashes * _ODD_MULTIPLIERS[-1]
    for step in _doubling_steps(ngrams_per_window):
        anchors = np.minimum(anchors[:-step], anchors[step:])
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    # An anchor unchanged after its n-gram leaves the window occurs twice: the span is periodic and may hold duplicates.
    repeat_positions = np.flatnonzero(
        (hashes[: len(anchors)] == anchors) > is_boundary[1:]
    )
    if len(repeat_positions):
        bounds = np.flatnonzero(is_boundary)
        for end_idx in np.unique(bounds.searchsorted(repeat_positions, "right")):
            is_boundary[
                bounds[end_idx - 1] + 1 : bounds[end_idx] : ngrams_per_window
            ] = True
    starts = np.flatnonzero(is_boundary[:-1])
    return anchors[starts].view(np.int64), starts


def pieces(
    content: bytes, width: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's anchor, start offset and end offset. Chunk sizes are in ``[width, 2 * width)`` bytes."""
    data = np.frombuffer(content, np.uint8)
    n_windows = len(content) - width + 1
    anchors, bounds = [], []
    for offset in range(0, n_windows, _WINDOWS_PER_SCAN):
        batch_anchors, starts = _scan_anchors(
            data[offset : offset + _WINDOWS_PER_SCAN + width - 1], width, ngram_size
        )
        anchors.append(batch_anchors)
        bounds.append(starts + offset)
    bounds = np.concatenate([*bounds, [n_windows]])
    return np.concatenate(anchors), bounds[:-1], bounds[1:] + (width - 1)
