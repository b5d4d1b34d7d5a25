"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on it.

A byte window is a *trigger* if its minimum rolling hash is at its first or last position. A *phrase* runs from one
trigger to the end of the next. Triggers depend only on their own bytes, so identical strings are parsed the same way
at any position. Unlike ``hash % p == 0``, this rule also bounds the gap between triggers, even in periodic text, so
every substring of the target length contains a complete phrase.

Each suffix of the text is then a phrase suffix followed by a suffix of the parse. Their ranks among the dictionary's
suffixes and the parse's suffixes determine its sort order in the corpus without further string comparisons.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from demand_signals.llm.arrays import GOLDEN_RATIO_64, as_byte_array

_HASH_WINDOW_BYTES = 8
_POSITIONS_PER_BATCH = 2**16


class PrefixFreeParse(NamedTuple):
    """One entry per phrase occurrence, which is the first phrase of any substring starting from ``first`` to ``last``.

    Positions are byte offsets from the start of the batch, and ``text`` is the index of the row containing them.
    """

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    trigger: np.ndarray
    phrase: np.ndarray


def max_trigger_gap(length: int) -> int:
    """Return the largest trigger spacing for which any ``length`` bytes contain two complete triggers."""
    return (length - _HASH_WINDOW_BYTES + 1) // 3


def parse(texts: pa.Array, length: int) -> PrefixFreeParse:
    """Parse ``texts`` into hashed phrases, keeping those that come first in a ``length``-byte substring of one text."""
    data, offsets = as_byte_array(texts)
    gap = max_trigger_gap(length)
    triggers = _find_triggers(data, gap)
    starts = triggers[:-1]
    stops = triggers[1:] + gap + _HASH_WINDOW_BYTES
    rows = np.searchsorted(offsets, starts, "right") - 1
    first = np.maximum(np.append(-1, starts)[:-1] + 1, offsets[rows])
    last = np.minimum(starts, offsets[rows + 1] - length)

    is_used, view = first <= last, memoryview(data)
    bounds = zip(starts[is_used].tolist(), stops[is_used].tolist(), strict=True)
    phrase_hashes = np.fromiter(
        (xxhash.xxh3_64_intdigest(view[start:stop]) for start, stop in bounds),
        np.uint64,
    )
    return PrefixFreeParse(
        rows[is_used], first[is_used], last[is_used], starts[is_used], phrase_hashes
    )


def _find_triggers(data: np.ndarray, gap: int) -> np.ndarray:
    """Return the start of each window of ``gap + 1`` rolling hashes whose minimum is at either end."""
    n_windows = len(data) - _HASH_WINDOW_BYTES + 1 - gap
    if n_windows <= 0:
        return np.empty(0, np.int64)
    # Use an overlapping strided view to read the eight bytes at each position as one integer.
    byte_windows = np.ndarray(n_windows + gap, "<u8", data, strides=1)
    triggers = []
    for start in range(0, n_windows, _POSITIONS_PER_BATCH):
        hashes = (
            byte_windows[start : start + _POSITIONS_PER_BATCH + gap] * GOLDEN_RATIO_64
            >> 32
        ).astype(np.uint32)
        window_min, width = hashes, 1
        while width <= gap:
            step = min(width, gap + 1 - width)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width = width + step
        triggers.append(
            start
            + np.flatnonzero(
                (window_min == hashes[:-gap]) | (window_min == hashes[gap:])
            )
        )
    return np.concatenate(triggers)


def repeated_suffixes(
    heads: pa.Array, tails: pa.Array, match_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes around triggers and find those sharing their first ``match_lengths`` bytes with a neighbour.

    A row's head is the bytes before its trigger, reversed, and its tail is the parse from the trigger onwards, expanded
    to bytes. Tails with a common prefix must be adjacent, as in the suffix array of the parse. Returns each row's
    minimum and maximum distance from its trigger back to the start of a repeated suffix, or -1 if there is none.
    """
    # Sorting the reversed heads groups equal phrase suffixes together for all suffix lengths at once.
    dictionary_order = pc.sort_indices(heads).to_numpy()
    head_lcp = _common_prefix_lengths(heads.take(dictionary_order))
    tail_lcp = _common_prefix_lengths(tails)
    head_lengths = pc.binary_length(heads).to_numpy()

    min_distance, max_distance, dictionary_rank = np.full((3, len(heads)), -1)
    for distance in range(head_lengths.max() + 1):
        dictionary_rank[dictionary_order] = np.cumsum(head_lcp < distance)
        parse_rank = np.cumsum(tail_lcp < match_lengths - distance)
        rows = np.flatnonzero(head_lengths >= distance)
        ranks = dictionary_rank[rows] * (len(heads) + 1) + parse_rank[rows]
        corpus_order = np.argsort(ranks)
        ties = np.flatnonzero(np.diff(ranks[corpus_order]) == 0)
        repeated_rows = rows[corpus_order[np.concatenate([ties, ties + 1])]]
        min_distance[repeated_rows[min_distance[repeated_rows] < 0]] = distance
        max_distance[repeated_rows] = distance
    return min_distance, max_distance


def _common_prefix_lengths(strings: pa.Array) -> np.ndarray:
    """Return the length in bytes of the longest common prefix (LCP) of each string and its predecessor."""
    data, offsets = as_byte_array(strings)
    lengths = np.diff(offsets)
    in_bounds = np.arange(lengths.max() + 1) < lengths[:, None]
    padded = np.zeros(in_bounds.shape, np.uint8)
    padded[in_bounds] = data
    return np.append(
        0, ((padded[1:] == padded[:-1]) & in_bounds[1:] & in_bounds[:-1]).argmin(axis=1)
    )
