"""Compact windows for computing the min-hashes of all subsequences of a token sequence (Peng et al., 2023).

In the Cartesian tree of a sequence's hashes, each node is the minimum of the range spanned by its subtree. It is the
min-hash of every subsequence within that range that contains it. A *window* is a node together with its range.
Subsequences of at least ``length`` tokens need only the top of the tree: about two nodes per ``length`` tokens.
"""

import numpy as np

from demand_signals.llm.arrays import concat_ranges

_LOW_BITS = np.uint64(0xFFFFFFFF)


def cartesian_windows(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a ``left, centre, right`` row for each Cartesian tree node spanning at least ``length`` tokens.

    Builds one tree per ragged row, all together and level by level, comparing the upper 32 bits of ``hashes``.
    """
    # Break hash ties randomly. Breaking them by position would produce a degenerate tree for periodic text.
    position_by_rank = np.random.default_rng(0).permutation(len(hashes))
    sort_keys = np.append(hashes & ~_LOW_BITS, _LOW_BITS)
    sort_keys[position_by_rank] |= np.arange(len(hashes), dtype=np.uint64)

    levels = [np.empty((0, 3), np.int64)]
    spans = np.column_stack([offsets[:-1], offsets[1:]])
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= length]):
        (left, right), centre = (
            spans.T,
            position_by_rank[
                np.minimum.reduceat(sort_keys, spans.ravel())[::2] & _LOW_BITS
            ],
        )
        levels.append(np.column_stack([left, centre, right]))
        spans = np.column_stack([left, centre, centre + 1, right]).reshape(-1, 2)
    return np.concatenate(levels)


def count_shared_min_hashes(
    windows: np.ndarray,
    other_windows: np.ndarray,
    length: int,
    shape: tuple[int, int, int],
) -> np.ndarray:
    """Count min-hashes shared by subsequences of ``length`` tokens, indexed by start, other start and sequence pair.

    Windows are rows of ``pair, min_hash, left, centre, right``; different pairs must not share a min-hash. Two windows
    with the same min-hash define a rectangle of start positions. Each count is the number of rectangles covering it.
    """
    other_windows = other_windows[np.argsort(other_windows[:, 1])]
    start, stop = (
        np.searchsorted(other_windows[:, 1], windows[:, 1], side)
        for side in ("left", "right")
    )
    windows, other_windows = (
        np.repeat(windows, stop - start, axis=0),
        other_windows[concat_ranges(start, stop - start)],
    )

    # 2D difference array: mark the four corners of each rectangle, then take prefix sums along both axes.
    counts = np.zeros((shape[0] + 1, shape[1] + 1, shape[2]), np.int8)
    for sign, bound in zip((1, -1), _start_ranges(windows, length), strict=True):
        for other_sign, other_bound in zip(
            (1, -1), _start_ranges(other_windows, length), strict=True
        ):
            np.add.at(
                counts, (bound, other_bound, windows[:, 0]), np.int8(sign * other_sign)
            )
    return cumsum_in_place(cumsum_in_place(counts).swapaxes(0, 1)).swapaxes(0, 1)[
        :-1, :-1
    ]


def cumsum_in_place(values: np.ndarray) -> np.ndarray:
    """Compute the cumulative sum along the first axis in place. Much faster than ``cumsum`` for small integers."""
    for previous, current in zip(values, values[1:], strict=False):
        current += previous
    return values


def _start_ranges(windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open range of subsequence start positions for each window."""
    left, centre, right = windows[:, 2:].T
    return np.maximum(left, centre - length + 1), np.minimum(centre, right - length) + 1
