"""Name similarity scores from 0 to 100, using Ratcliff-Obershelp matching."""

import sys
from difflib import SequenceMatcher
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle these helpers by value with the UDF so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def name_similarity_scores(a: Column | str, b: Column | str, threshold: int) -> Column:
    """Score ``a`` against ``b`` and ``b`` against ``a``, or return null if neither score can reach ``threshold``.

    A score is the number of matched characters as a percentage of the mean name length. The longest common substring
    is matched first, then the segments on either side. Ties are broken by position, so the two scores can differ.
    """

    @F.arrow_udf("array<int>")
    def score_both_ways(left_names: pa.Array, right_names: pa.Array) -> pa.Array:
        is_candidate = _can_reach_threshold(left_names, right_names, threshold)
        pairs = zip(
            left_names.filter(is_candidate).to_pylist(),
            right_names.filter(is_candidate).to_pylist(),
            strict=True,
        )
        scores = pa.array(
            [[_similarity_score(x, y), _similarity_score(y, x)] for x, y in pairs],
            pa.list_(pa.int32()),
        )
        return scores.take(pa.array(np.cumsum(is_candidate) - 1, mask=~is_candidate))

    return score_both_ways(a, b)


def _similarity_score(a: str, b: str) -> int:
    n_matched = sum(
        block.size
        for block in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks()
    )
    return 100 if a == b else round(Fraction(200 * n_matched, len(a) + len(b)))


def _can_reach_threshold(
    left_names: pa.Array, right_names: pa.Array, threshold: int
) -> np.ndarray:
    """Prefilter pairs by the longest common subsequence (LCS) upper bound, batching pairs of similar length."""
    lengths = (
        pc.utf8_length(left_names).to_numpy() + pc.utf8_length(right_names).to_numpy()
    )
    lcs_lengths = np.zeros(len(lengths), int)
    length_buckets = np.frexp(lengths)[1]
    for bucket in np.unique(length_buckets):
        in_bucket = length_buckets == bucket
        padded = _code_points(left_names.filter(in_bucket), -1), _code_points(
            right_names.filter(in_bucket), -2
        )
        lcs_lengths[in_bucket] = _lcs_lengths(*padded)
    return 200 * lcs_lengths >= (threshold - 0.5) * lengths


def _code_points(names: pa.Array, pad_value: int) -> np.ndarray:
    """Return a padded matrix of Unicode code points with one column per name."""
    lengths = pc.utf8_length(names).to_numpy()
    width = max(lengths.max(), 1)
    code_points = (
        names.to_numpy(zero_copy_only=False)
        .astype(f"U{width}")
        .view(np.int32)
        .reshape(-1, width)
    )
    return np.where(
        np.arange(width) < lengths[:, None], code_points, pad_value
    ).T.copy()


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute LCS lengths with row-by-row dynamic programming, vectorized over all pairs."""
    dp_row = np.zeros((len(right) + 1, right.shape[1]), np.int32)
    for code_points in left:
        np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right == code_points)), out=dp_row[1:]
        )
    return dp_row[-1]
