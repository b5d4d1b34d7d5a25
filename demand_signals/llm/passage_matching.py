"""Verification of candidate segment pairs. Each step is vectorised over pairs, along the last axis of its arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from demand_signals.llm.arrays import as_byte_array
from demand_signals.llm.compact_windows import cumsum_in_place, count_shared_min_hashes
from demand_signals.llm.passage_segments import LOCATION_TYPE, PassageRule

MATCHES_SCHEMA = f"place {LOCATION_TYPE}, start int, stop int, is_earlier boolean"

_PAIRS_PER_BATCH = 128


class Sequences(NamedTuple):
    """Token sequences stored as padded columns.

    ``enters`` and ``leaves`` flag the tokens that have no duplicate in the sliding window as they enter or leave it.
    """

    tokens: np.ndarray
    is_token: np.ndarray
    enters: np.ndarray
    leaves: np.ndarray
    length: int

    @classmethod
    def of(cls, packed: pa.Array, length: int) -> "Sequences":
        data, offsets = as_byte_array(packed)
        sizes = np.diff(offsets) // 4
        is_token = np.arange(sizes.max())[:, None] < sizes
        tokens = np.zeros(is_token.shape, np.uint32)
        tokens.T[is_token.T] = data.view(np.uint32)
        enters, leaves = np.ones((2, *tokens.shape), bool)
        for distance in range(1, length):
            differs = tokens[distance:] != tokens[:-distance]
            enters[distance:] &= differs
            leaves[:-distance] &= differs
        return cls(tokens, is_token, enters, leaves, length)

    def count_distinct(self, mask: np.ndarray) -> np.ndarray:
        """Count the distinct tokens selected by ``mask`` in each subsequence of ``length`` tokens.

        The axes of ``mask`` are token, an arbitrary middle axis, and pair.
        """
        deltas = (mask & self.enters[:, None]).view(np.uint8)
        deltas[self.length :] -= (mask & self.leaves[:, None])[: -self.length].view(
            np.uint8
        )
        return cumsum_in_place(deltas)[self.length - 1 :]


def compare_segments(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield the word spans where the segment at ``place`` and its earlier ``partner`` are near duplicates."""
    for batch in batches:
        for start in range(0, len(batch), _PAIRS_PER_BATCH):
            pairs = batch.slice(start, _PAIRS_PER_BATCH)
            later_mask, earlier_mask = _matched_shingles(pairs, rule)
            yield _word_spans(pairs["place"], later_mask, False, rule)
            yield _word_spans(pairs["partner"], earlier_mask, True, rule)


def count_overlaps(sequences: Sequences, is_equal: np.ndarray) -> np.ndarray:
    """Count the distinct tokens shared by two subsequences, given the token equality mask.

    The result is indexed by start position, partner start position and pair.
    """
    in_window, width = is_equal, 1
    while width < sequences.length:
        step = min(width, sequences.length - width)
        in_window = in_window[:, :-step] | in_window[:, step:]
        width = width + step
    return sequences.count_distinct(in_window)


def _matched_shingles(pairs: pa.RecordBatch, rule: PassageRule) -> list[np.ndarray]:
    """Return masks of the shingles in near-duplicate passages, one for the segments and one for their partners."""
    left, right = (
        Sequences.of(pairs[name], rule.length) for name in ("tokens", "partner_tokens")
    )
    is_equal = (
        (left.tokens[:, None] == right.tokens) & left.is_token[:, None] & right.is_token
    )
    overlaps = count_overlaps(left, is_equal)
    windows = _unpack_windows(pairs["windows"], left), _unpack_windows(
        pairs["partner_windows"], right
    )
    matches = (
        count_shared_min_hashes(*windows, rule.length, overlaps.shape)
        >= rule.min_shared_hashes
    )
    matches &= (overlaps >= _required_overlaps(left, rule)[:, None]) & (
        overlaps >= _required_overlaps(right, rule)
    )

    # Within the same text, the earlier passage must end before the later one begins, and no shingle matches itself.
    (*text_key, start), (*right_key, right_start) = (
        np.array(pairs[name].flatten()) for name in ("place", "partner")
    )
    if (is_same_text := np.equal(text_key, right_key).all(axis=0)).any():
        max_gap = 2 * len(right.tokens) + rule.words
        start_gap = np.where(
            is_same_text, np.clip(start - right_start, -max_gap, max_gap), max_gap
        ).astype(np.int16)
        shifts = (
            np.arange(len(right.tokens)) - np.arange(len(left.tokens))[:, None]
        ).astype(np.int16)[..., None]
        is_equal &= shifts < start_gap
        matches &= (
            shifts[: matches.shape[0], : matches.shape[1]] <= start_gap - rule.words
        )
    return [
        _trim_matches(matches.any(axis=axis).T, is_equal.any(axis=axis).T, rule.length)
        for axis in (1, 0)
    ]


def _unpack_windows(packed: pa.Array, sequences: Sequences) -> np.ndarray:
    """Return rows of ``pair, min_hash, left, centre, right``. ``min_hash`` packs the pair, hash function and token."""
    data, offsets = as_byte_array(packed)
    hash_index, left, centre, right = (
        data.view(np.int16).reshape(-1, 4).T.astype(np.int64)
    )
    pair = np.repeat(np.arange(len(packed)), np.diff(offsets) // 8)
    return np.column_stack(
        [
            pair,
            pair << 40 | hash_index << 32 | sequences.tokens[centre, pair],
            left,
            centre,
            right,
        ]
    )


def _required_overlaps(sequences: Sequences, rule: PassageRule) -> np.ndarray:
    """Return the minimum overlap for each passage, or an unreachable 255 if the passage extends into the padding."""
    n_distinct = sequences.count_distinct(sequences.is_token[:, None])[:, 0]
    return np.where(
        sequences.is_token[rule.length - 1 :], rule.least_overlap(n_distinct), 255
    ).astype(np.uint8)


def _trim_matches(
    is_match: np.ndarray, is_shared: np.ndarray, length: int
) -> np.ndarray:
    """Mark each matching passage from its first to its last shared shingle, so its unmatched edges are preserved."""
    starts = np.ravel_multi_index(np.nonzero(is_match), is_shared.shape)
    shared = np.flatnonzero(is_shared)
    first = shared[np.searchsorted(shared, starts)]
    last = shared[np.searchsorted(shared, starts + length) - 1]
    n_starts, n_stops = (
        np.bincount(bounds, minlength=is_shared.size + 1)
        for bounds in (first, last + 1)
    )
    return np.cumsum(n_starts - n_stops)[:-1].reshape(is_shared.shape) > 0


def _word_spans(
    locations: pa.Array, mask: np.ndarray, is_earlier: bool, rule: PassageRule
) -> pa.RecordBatch:
    pairs, edges = np.nonzero(np.diff(mask, prepend=False, append=False))
    edges = (edges + locations.field("start").to_numpy()[pairs]).astype(np.int32)
    spans = {
        "place": locations.take(pairs[::2]),
        "start": edges[::2],
        "stop": edges[1::2] + rule.shingle_words - 1,
    }
    return pa.record_batch(spans | {"is_earlier": np.full(len(edges) // 2, is_earlier)})
