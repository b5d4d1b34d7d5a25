"""Outlier detection, removal and capping.

Fitting bounds and applying them are separate steps, so bounds fitted on training data can be applied to
any dataset. Missing values are never outliers, and a column with too few values gets no bounds.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_signals.functions.numbers import nan_to_null, sql_double
from demand_signals.operators.joins import Lookup
from demand_signals.operators.quantiles import column_quantiles

Bounds = Mapping[str, tuple[float, float]]


def percentile_bounds(
    df: DataFrame, columns: Sequence[str], low: float = 0.01, high: float = 0.99
) -> Bounds:
    """Return the exact ``low`` and ``high`` quantiles of each column."""
    quantiles_by_column = column_quantiles(df, columns, [low, high])
    return {
        column: tuple(quantiles.values)
        for column, quantiles in quantiles_by_column.items()
        if quantiles.value_count
    }


def stddev_bounds(
    df: DataFrame, columns: Sequence[str], num_stddevs: float = 3.0
) -> Bounds:
    """Return bounds ``num_stddevs`` sample standard deviations below and above each column's mean."""

    def build_stats_expr(column: str) -> Column:
        value = nan_to_null(column)
        # Clamp the mean to [min, max]: floating-point error can make it differ from a constant column's value.
        mean = F.least(F.greatest(F.avg(value), F.min(value)), F.max(value))
        return F.array(mean, F.stddev_samp(value) * num_stddevs)

    column_stats = zip(
        columns, df.agg(*map(build_stats_expr, columns)).first(), strict=True
    )
    return {
        column: (mean - margin, mean + margin)
        for column, (mean, margin) in column_stats
        if margin is not None
    }


def is_outlier(bounds: Bounds) -> Column:
    """Return a predicate that is true if any column is strictly outside its bounds. It is never null."""
    conditions = [
        f"(NOT isnan(`{column}`) AND (`{column}` < {sql_double(low)} OR `{column}` > {sql_double(high)})) IS TRUE"
        for column, (low, high) in bounds.items()
    ]
    return F.expr(" OR ".join(conditions) or "false")


def drop_outliers(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Drop rows in which any column is outside its bounds."""
    return df.filter(~is_outlier(bounds))


def capped_sql(value: str, low: float, high: float) -> str:
    """Build SQL that clamps a value to its bounds. Null stays null, and NaN becomes null."""
    return f"IF(nanvl({value}, NULL) IS NULL, NULL, least(greatest({value}, {sql_double(low)}), {sql_double(high)}))"


def cap_outliers(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Clamp values to their bounds and flag the affected rows in ``was_capped``."""
    capped_columns = {
        column: F.expr(capped_sql(f"`{column}`", *limits))
        for column, limits in bounds.items()
    }
    return df.withColumns({**capped_columns, "was_capped": is_outlier(bounds)})


def iqr_outliers(df: DataFrame, column: str, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return rows more than ``iqr_multiplier`` IQRs below Q1 or above Q3, along with those Tukey fences."""
    q1, q3 = column_quantiles(df, [column], [0.25, 0.75])[column].values
    with_fences_df = df.withColumns(
        _fences(_double_literal(q1), _double_literal(q3), iqr_multiplier)
    )
    return with_fences_df.filter(_is_outside_fences(column))


def box_stats(df: DataFrame, column: str, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return one row of box plot statistics. Whiskers end at the most extreme values within the fences."""
    q1, median, q3 = map(
        _double_literal,
        column_quantiles(df, [column], [0.25, 0.5, 0.75])[column].values,
    )
    value = nan_to_null(column)
    is_outside = _is_outside_fences(column)
    return df.withColumns(_fences(q1, q3, iqr_multiplier)).agg(
        F.count(value).alias("value_count"),
        q1.alias("q1"),
        median.alias("median"),
        q3.alias("q3"),
        F.least(F.min(F.when(~is_outside, value)), q1).alias("lower_whisker"),
        F.greatest(F.max(F.when(~is_outside, value)), q3).alias("upper_whisker"),
        F.count_if(is_outside).alias("outlier_count"),
    )


def approx_outlier_counts(
    df: DataFrame,
    key: str,
    column: str,
    iqr_multiplier: float = 1.5,
    rank_error: float = 0.005,
) -> DataFrame:
    """Return approximate quartiles per ``key``, their fences, and the exact count of values outside the fences."""
    values_df = df.select(key, nan_to_null(column).alias(column)).dropna()
    # Double the nominal accuracy to allow for the error introduced by merging sketches.
    approx_quartiles = F.percentile_approx(
        column, [0.25, 0.75], math.ceil(2 / rank_error)
    )
    quartiles_df = values_df.groupBy(key).agg(
        approx_quartiles[0].alias("q1"), approx_quartiles[1].alias("q3")
    )
    fences_df = quartiles_df.withColumns(
        _fences(F.col("q1"), F.col("q3"), iqr_multiplier)
    )
    return (
        Lookup.of(fences_df)
        .join(values_df, [key])
        .groupBy(key)
        .agg(
            F.count("*").alias("value_count"),
            *[
                F.first(stat).alias(stat)
                for stat in ("q1", "q3", "lower_fence", "upper_fence")
            ],
            F.count_if(_is_outside_fences(column)).alias("outlier_count"),
        )
    )


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")


def _fences(q1: Column, q3: Column, iqr_multiplier: float) -> dict[str, Column]:
    margin = (q3 - q1) * iqr_multiplier
    return {"lower_fence": q1 - margin, "upper_fence": q3 + margin}


def _is_outside_fences(column: str) -> Column:
    return F.expr(
        f"NOT isnan(`{column}`) AND (`{column}` < lower_fence OR `{column}` > upper_fence)"
    )
