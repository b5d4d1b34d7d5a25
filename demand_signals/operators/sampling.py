"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from demand_signals.functions.numbers import uniform_draw


def sample_rows(
    df: DataFrame,
    fraction: float = 0.1,
    seed: int = 0,
    key_columns: Sequence[Column | str] = (),
) -> DataFrame:
    """Sample each row with probability ``fraction``.

    With ``key_columns`` that uniquely identify a row, the sample is independent of partitioning. Without them,
    it is reproducible only as long as the partitioning stays the same.
    """
    return (
        df.filter(uniform_draw(*key_columns, seed=seed) < fraction)
        if key_columns
        else df.sample(fraction, seed=seed)
    )
