"""Exact and approximate quantiles over entire columns.

Spark's ``percentile`` collects every distinct value in one task, and ``percentile_approx`` merges all sketches in one.
This module uses a histogram to locate the range containing each target rank, then refines only those ranges
with finer histograms until the value is resolved. Each pass is one scan with a small, bounded result. The first
is usually enough for an approximation, and each further pass narrows the ranges by a factor of about 4,000.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_signals.functions.numbers import nan_to_null, sql_double

_BUCKETS_PER_DOUBLING = 128
_BUCKETS_PER_RANGE = 4096


class Quantiles(NamedTuple):
    """A column's non-missing value count and its quantile at each probability (None if there are no values)."""

    value_count: int
    values: list[float | None]


class _Range(NamedTuple):
    """A column's value range from ``low`` to ``high``, covering ranks ``first`` to ``last`` inclusive."""

    column: int
    low: float
    high: float
    first: int
    last: int


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, Quantiles]:
    """Compute quantiles by linear interpolation at position ``p * (n - 1)``, ignoring null and NaN.

    Results are exact by default. A positive ``rank_error`` trades that much relative rank error for fewer passes.
    """
    value_array = F.array(*[nan_to_null(column) for column in columns])
    values_df = df.select(F.posexplode(value_array).alias("col", "value")).filter(
        "value IS NOT NULL"
    )
    log_bucket_sql = f"floor(log2(abs(value)) * {_BUCKETS_PER_DOUBLING})"
    histograms = _histograms(values_df, "col", "signum(value)", log_bucket_sql)
    ranges = {
        column: _ranges(column, 0, histogram)
        for column, histogram in histograms.items()
    }
    counts = {column: ranges[column][-1].last + 1 for column in ranges}

    # Use fractions so floating-point error cannot shift a position such as 0.3 * 10 off its integer rank.
    exact_probabilities = [Fraction(p).limit_denominator(10**9) for p in probabilities]
    positions = {
        column: [p * (count - 1) for p in exact_probabilities]
        for column, count in counts.items()
    }
    targets = {
        (rank, _find_range_for_rank(ranges[column], rank))
        for column in ranges
        for position in positions[column]
        for rank in (math.floor(position), math.ceil(position))
    }
    values_by_rank = _values_at_ranks(
        values_df,
        targets,
        {column: rank_error * count for column, count in counts.items()},
    )

    def interpolate(column: int, position: Fraction) -> float:
        lower = values_by_rank[column, math.floor(position)]
        upper = values_by_rank[column, math.ceil(position)]
        return (
            lower
            if lower == upper or math.isinf(lower)
            else lower + (upper - lower) * float(position % 1)
        )

    quantiles = dict.fromkeys(columns, Quantiles(0, [None] * len(probabilities)))
    for column, count in counts.items():
        quantiles[columns[column]] = Quantiles(
            count, [interpolate(column, position) for position in positions[column]]
        )
    return quantiles


def quantile_bins(df: DataFrame, column: str, num_bins: int = 10) -> DataFrame:
    """Add each value's equal-frequency ``bin`` and its edges. A value on an edge goes in the lower bin."""
    edges = column_quantiles(df, [column], [k / num_bins for k in range(num_bins + 1)])[
        column
    ].values
    edges = [F.lit(edge).cast("double") for edge in edges]
    value = nan_to_null(column)
    bin_index = sum(
        ((value > edge).cast("int") for edge in edges[1:-1]),
        F.when(value.isNotNull(), 0),
    )
    edge_array = F.array(*edges)
    return df.withColumn("bin", bin_index).withColumns(
        {
            "lower_edge": edge_array[F.col("bin")],
            "upper_edge": edge_array[F.col("bin") + 1],
        }
    )


def _values_at_ranks(
    values_df: DataFrame,
    targets: set[tuple[int, _Range]],
    rank_tolerance: Mapping[int, float],
) -> dict[tuple[int, int], float]:
    """Refine each target range until it has one value or an endpoint is within its column's ``rank_tolerance``."""
    resolved = {}
    while True:
        unresolved = set()
        for rank, value_range in targets:
            distance, nearest_endpoint = min(
                (rank - value_range.first, value_range.low),
                (value_range.last - rank, value_range.high),
            )
            if (
                distance <= rank_tolerance[value_range.column]
                or value_range.low == value_range.high
            ):
                resolved[value_range.column, rank] = nearest_endpoint
            else:
                unresolved.add((rank, value_range))
        if not unresolved:
            return resolved
        subranges = _subdivide(
            values_df, sorted({value_range for _, value_range in unresolved})
        )
        targets = {
            (rank, _find_range_for_rank(subranges[value_range], rank))
            for rank, value_range in unresolved
        }


def _subdivide(
    values_df: DataFrame, ranges: Sequence[_Range]
) -> dict[_Range, list[_Range]]:
    """Split each range into equal-width buckets, or into its distinct values once it has few enough rows."""
    range_cases, bucket_cases = [], []
    for index, value_range in enumerate(ranges):
        low = sql_double(value_range.low)
        high = sql_double(value_range.high)
        bucket_sql = f"floor((value - {low}) / ({high} - {low}) * {_BUCKETS_PER_RANGE})"
        range_cases.append(
            f"WHEN col = {value_range.column} AND value >= {low} AND value <= {high} THEN {index}"
        )
        bucket_cases.append(
            f"WHEN {index} THEN {'value' if value_range.last - value_range.first < _BUCKETS_PER_RANGE else bucket_sql}"
        )
    in_range_df = values_df.withColumn(
        "span", F.expr(f"CASE {' '.join(range_cases)} END")
    ).filter("span IS NOT NULL")
    histograms = _histograms(
        in_range_df, "span", f"CASE span {' '.join(bucket_cases)} END"
    )
    return {
        value_range: _ranges(value_range.column, value_range.first, histograms[index])
        for index, value_range in enumerate(ranges)
    }


def _histograms(
    values_df: DataFrame, key: str, *bucket_exprs: str
) -> dict[int, list[tuple[float, float, int]]]:
    """Collect the minimum, maximum and row count of each bucket, grouped by ``key``."""
    arrow_table = (
        values_df.groupBy(key, *map(F.expr, bucket_exprs))
        .agg(
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("count(*) AS size"),
        )
        .select(key, "low", "high", "size")
        .toArrow()
    )
    histograms = defaultdict(list)
    for index, *bucket_stats in zip(*arrow_table.to_pydict().values(), strict=True):
        histograms[index].append(tuple(bucket_stats))
    return histograms


def _ranges(
    column: int, first_rank: int, histogram: list[tuple[float, float, int]]
) -> list[_Range]:
    sorted_buckets = sorted(histogram)
    start_ranks = accumulate(
        (size for _, _, size in sorted_buckets), initial=first_rank
    )
    return [
        _Range(column, low, high, start, start + size - 1)
        for (low, high, size), start in zip(sorted_buckets, start_ranks, strict=False)
    ]


def _find_range_for_rank(ranges: Sequence[_Range], rank: int) -> _Range:
    return ranges[
        bisect_right(ranges, rank, key=lambda value_range: value_range.first) - 1
    ]
