"""Split texts into *segments*: bounded runs of passages that may have a near duplicate, with their join keys."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from demand_signals.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
)
from demand_signals.llm.compact_windows import cartesian_windows
from demand_signals.llm.corpus import CountLookup
from demand_signals.llm.rows import NULL_ID_SENTINEL
from demand_signals.llm.words import shingles

PASSAGES_PER_SEGMENT = 128

LOCATION_TYPE = "struct<doc: bigint, digest: bigint, start: int>"
SEGMENTS_SCHEMA = (
    f"place {LOCATION_TYPE}, tokens binary, windows binary, min_hashes array<struct<key: bigint, position: int>>, "
    "rare_shingles array<struct<key: bigint, first: int, last: int>>"
)

_PASSAGES_PER_BATCH = 4096


@dataclass(frozen=True)
class PassageRule:
    """Matching criteria and search settings for near-duplicate passages of ``words`` words.

    Two passages match if their shingle sets have a Jaccard similarity of at least ``similarity``. If duplicate shingles
    make one set smaller, it is treated as having the size of the larger one. Candidates must share at least
    ``min_shared_hashes`` of their ``hashes`` min-hashes.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 8
    min_shared_hashes: int = 4

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.words <= 250
            and 0 < self.similarity <= 1
            and 0 < self.hashes <= 100
        ):
            raise ValueError(
                "A passage needs from shingle_words to 250 words, a similarity, and 1 to 100 hashes."
            )

    @property
    def length(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1

    def least_overlap(self, n_distinct: np.ndarray) -> np.ndarray:
        """Return the minimum number of distinct shingles a passage must share with a near duplicate."""
        similarity = Fraction(self.similarity).limit_denominator(10**6)
        overlap_ratio = 2 * similarity / (1 + similarity)
        return -(
            -np.int64(n_distinct) * overlap_ratio.numerator // overlap_ratio.denominator
        )


def build_segments(
    block: pa.RecordBatch, count_lookup: CountLookup, rule: PassageRule
) -> pa.Table:
    """Build a block's segments, with their ``min_hashes`` and ``rare_shingles``.

    Each rare shingle records the first and last passage indexed under it. Positions are relative to the start of the
    text, except in ``windows``, where they are relative to the start of the segment.
    """
    tokens, offsets = shingles(block["text"], rule.shingle_words)
    counts = count_lookup(tokens)
    rare_keys, starts = _rare_shingles(tokens, counts, offsets, rule)
    segment_starts, n_passages = _segment_bounds(
        np.flatnonzero(np.bincount(starts)), offsets
    )
    rows = np.searchsorted(offsets, segment_starts, "right") - 1

    def group_by_segment(
        keys: np.ndarray, segments: np.ndarray, **positions: np.ndarray
    ) -> pa.Array:
        text_positions = [
            (values - offsets[rows[segments]]).astype(np.int32)
            for values in positions.values()
        ]
        entries = pa.StructArray.from_arrays(
            [keys.view(np.int64), *text_positions], ["key", *positions]
        )
        return list_array(
            entries.take(np.argsort(segments)),
            lengths_to_offsets(np.bincount(segments, minlength=len(segment_starts))),
        )

    indices = concat_ranges(segment_starts, n_passages + rule.length - 1)
    bounds = lengths_to_offsets(n_passages + rule.length - 1)
    windows = _build_windows(tokens[indices], counts[indices], bounds, rule)
    centres = indices[windows[:, 2]]
    window_segments = np.searchsorted(bounds, windows[:, 2], "right") - 1
    min_hashes = group_by_segment(
        tokens[centres] + mix64(windows[:, 0]), window_segments, position=centres
    )
    windows[:, 1:] -= bounds[window_segments, None]

    rare_segments = np.searchsorted(segment_starts, starts, "right") - 1
    runs = np.union1d(run_offsets(rare_keys), run_offsets(rare_segments))
    run_first, run_last = runs[:-1], runs[1:] - 1
    location = {
        "doc": block["first_id"].fill_null(NULL_ID_SENTINEL).take(rows),
        "digest": block["fingerprint"].field("high").take(rows),
        "start": (segment_starts - offsets[rows]).astype(np.int32),
    }
    return pa.table(
        {
            "place": pa.record_batch(location).to_struct_array(),
            # 32 bits are enough to distinguish shingles within a single pair of segments.
            "tokens": binary_array((tokens[indices] >> 32).astype(np.uint32), bounds),
            "windows": binary_array(
                windows.astype(np.int16), min_hashes.offsets.to_numpy()
            ),
            "min_hashes": min_hashes,
            "rare_shingles": group_by_segment(
                rare_keys[run_first],
                rare_segments[run_first],
                first=starts[run_first],
                last=starts[run_last],
            ),
        }
    )


def _rare_shingles(
    tokens: np.ndarray, counts: np.ndarray, offsets: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (shingle, passage start) pairs for the prefix filter of a set-similarity join.

    Pairs are sorted by shingle, rarest first, then by start. A passage's prefix holds its rarest shingles, one more
    than a near duplicate may lack, so the prefixes of two near duplicates always overlap. Shingles that occur only once
    are dropped, and a passage left with an empty prefix has no near duplicate.
    """
    is_shared = counts > 1
    n_shared = lengths_to_offsets(counts > 1)
    starts = np.flatnonzero(
        n_shared[rule.length :] - n_shared[: -rule.length]
        >= rule.least_overlap(rule.length)
    )
    starts = starts[
        starts + rule.length <= offsets[np.searchsorted(offsets, starts, "right")]
    ]

    shared_tokens, first_indices, codes = np.unique(
        tokens[is_shared], return_index=True, return_inverse=True
    )
    frequency_order = np.argsort(counts[is_shared][first_indices], kind="stable")
    ranks = ~np.arange(len(tokens), dtype=np.int32)
    ranks[is_shared] = np.argsort(frequency_order)[codes]

    entries = []
    for batch_starts in np.array_split(starts, 1 + len(starts) // _PASSAGES_PER_BATCH):
        sorted_ranks = np.sort(ranks[batch_starts[:, None] + np.arange(rule.length)])
        is_new = np.diff(sorted_ranks, prepend=sorted_ranks[:, :1] - 1) != 0
        n_distinct = np.cumsum(is_new, axis=1, dtype=np.int16)
        prefix_lengths = (
            n_distinct[:, -1:] - rule.least_overlap(n_distinct[:, -1:]) + 1
        ).astype(np.int16)
        passages, columns = np.nonzero(
            is_new & (n_distinct <= prefix_lengths) & (sorted_ranks >= 0)
        )
        entries.append(
            sorted_ranks[passages, columns].astype(np.int64) << 32
            | batch_starts[passages]
        )
    entries = np.sort(np.concatenate(entries))
    return shared_tokens[frequency_order[entries >> 32]], entries & 0xFFFFFFFF


def _segment_bounds(
    starts: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text's runs of consecutive ``starts`` evenly, and return each segment's start and passage count."""
    runs = run_offsets(
        starts - np.arange(len(starts)) + np.searchsorted(offsets, starts, "right")
    )
    n_parts = -(-np.diff(runs) // PASSAGES_PER_SEGMENT)
    run_ids = np.repeat(np.arange(len(n_parts)), n_parts)
    splits = (
        runs[run_ids]
        + concat_ranges(np.zeros_like(n_parts), n_parts)
        * np.diff(runs)[run_ids]
        // n_parts[run_ids]
    )
    return starts[splits], np.diff(splits, append=len(starts))


def _build_windows(
    tokens: np.ndarray, counts: np.ndarray, bounds: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Build compact windows as rows of ``hash_index, left, centre, right``, sorted by centre.

    Hash function 0 ranks shingles by rarity, so it favours partners that share uncommon shingles. The others rank them
    randomly. All rank shingles that occur only once last, since no partner can contain them.
    """
    windows = []
    for hash_index in range(rule.hashes):
        hashes = mix64(tokens, hash_index)
        if hash_index == 0:
            hashes = (np.log2(counts).astype(np.uint64) << 59) | (hashes >> 5)
        hashes[counts == 1] = np.iinfo(np.uint64).max
        windows.append(
            np.insert(
                cartesian_windows(hashes, bounds, rule.length), 0, hash_index, axis=1
            )
        )
    windows = np.concatenate(windows)
    return windows[np.argsort(windows[:, 2])]
