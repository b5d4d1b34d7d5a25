"""Jaccard join signatures built from token combinations in an extended prefix (Wang et al., 2016).

Tokens are sorted by ascending corpus frequency. A rare token is a signature on its own. A frequent token would produce
a long posting list, so it is combined with one or two others from its frequency class. To limit the number of
combinations, each class is hash-partitioned into buckets, and tokens are only combined within a bucket.

If the prefixes of two sets share no signature, they have fewer than ``k`` tokens in common per bucket, where ``k`` is
the combination size, so each additional token in a bucket guarantees a mismatch. The prefix is extended until it
guarantees more mismatches than the threshold allows. Two similar sets therefore always share a signature.
"""

import math
from fractions import Fraction

import numpy as np

from demand_signals.llm.arrays import concat_ranges, run_offsets, mix64

# Tokens whose document frequency exceeds the first bound are indexed in pairs; above the second, in triples.
FREQUENCY_CLASS_BOUNDS = (16, 1024)


def signatures(
    tokens: np.ndarray, counts: np.ndarray, set_size: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and, for each, the maximum overlap with a set that shares no earlier signature.

    ``set_size`` is the full token count. ``tokens`` contains only those that also occur in other sets, and ``counts``
    gives their corpus frequencies.
    """
    order = np.lexsort((tokens, counts))
    tokens, arities = tokens[order], 1 + np.searchsorted(
        FREQUENCY_CLASS_BOUNDS, counts[order]
    )
    min_overlap = math.ceil(threshold * set_size)
    # The bucket count must grow with set size but match within a pair, so use the smaller set's power-of-two band.
    bands = range(min_overlap.bit_length() - 1, set_size.bit_length())
    keys, overlaps = zip(
        *(
            _band_signatures(tokens, arities, band, min_overlap, threshold)
            for band in bands
        ),
        strict=True
    )
    return np.concatenate(keys), np.concatenate(overlaps)


def _band_signatures(
    tokens: np.ndarray,
    arities: np.ndarray,
    band: int,
    min_overlap: int,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    # A pair bucket can contain one common token without yielding a shared signature, and a triple bucket two.
    # The total across all buckets must stay below the minimum overlap of two similar sets.
    n_buckets = (math.ceil(threshold * 2**band) - 1) // 3
    if n_buckets == 0:
        n_buckets, arities = 1, np.ones_like(arities)
    buckets = arities * n_buckets + (tokens % n_buckets).astype(np.int64)
    bucket_order = np.argsort(buckets, kind="stable")
    bucket_sizes = np.diff(run_offsets(buckets[bucket_order]))
    rank_in_bucket = concat_ranges(np.zeros_like(bucket_sizes), bucket_sizes)
    tokens = tokens[bucket_order]
    arities = arities[bucket_order]

    ends_signature = np.empty(len(tokens), bool)
    ends_signature[bucket_order] = rank_in_bucket >= arities - 1
    overlaps = (len(tokens) - np.cumsum(ends_signature) + ends_signature)[bucket_order]

    # Build each combination backwards from its last token, adding one earlier token from the bucket per step.
    last_idx = first_idx = np.flatnonzero(overlaps >= min_overlap)
    sums, completed = tokens[last_idx], []
    for arity in range(1, len(FREQUENCY_CLASS_BOUNDS) + 2):
        is_complete = arities[last_idx] == arity
        completed.append((sums[is_complete], overlaps[last_idx[is_complete]]))
        n_choices = np.where(is_complete, 0, rank_in_bucket[first_idx])
        first_idx = concat_ranges(first_idx - n_choices, n_choices)
        last_idx = np.repeat(last_idx, n_choices)
        sums = np.repeat(sums, n_choices) + tokens[first_idx]
    sums, overlaps = map(np.concatenate, zip(*completed, strict=True))
    return mix64(sums, band), overlaps
