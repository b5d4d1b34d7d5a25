"""Resampling, gap filling and seasonal decomposition for grouped time series.

Each series is identified by ``keys`` and has one row per period. Its length is bounded by the date range, so
window partitions stay small regardless of input volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demand_signals.functions.dates import add_periods, period_end, periods_between
from demand_signals.functions.numbers import total

# Variance below (tolerance * max absolute value of the series)^2 is treated as floating-point noise.
_RELATIVE_TOLERANCE = 1e-12


def fill_gaps(
    series: DataFrame, keys: Sequence[str], date_column: str, frequency: str
) -> DataFrame:
    """Add a zero-filled row for each missing period between the first and last dates of a series."""
    measures = [name for name in series.columns if name not in (*keys, date_column)]
    next_date = F.lead(date_column).over(Window.partitionBy(*keys).orderBy(date_column))
    spans = series.withColumn(
        "_span",
        F.coalesce(periods_between(date_column, next_date, frequency), F.lit(1)),
    )
    return spans.withColumn("_step", F.expr("explode(sequence(0, _span - 1))")).select(
        *keys,
        add_periods(date_column, F.col("_step"), frequency).alias(date_column),
        *[
            F.expr(f"IF(_step = 0, `{measure}`, 0) AS `{measure}`")
            for measure in measures
        ],
    )


def sum_and_fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    frequency: str,
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` by ``keys`` and a period-end date column, zero-filling gaps within each series."""
    sums = df.groupBy(*keys, date_column).agg(
        *[total(measure).alias(measure) for measure in measures]
    )
    return fill_gaps(sums, keys, date_column, frequency)


def resample_sum(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    frequency: str,
    measures: Sequence[str],
    label: str = "period_end",
) -> DataFrame:
    """Sum ``measures`` by calendar week, month, quarter or year, zero-filling gaps."""
    return sum_and_fill_gaps(
        df.withColumn(label, period_end(date_column, frequency)),
        keys,
        label,
        frequency,
        measures,
    )


def moving_trend(
    series: DataFrame,
    keys: Sequence[str],
    date_column: str,
    measure: str,
    period: int = 52,
) -> DataFrame:
    """Add ``trend``, a centred moving average over ``period`` rows that is null where the window is incomplete.

    For an even period, the window is centred by including one extra row and giving both endpoints half weight.
    """
    half_period = period // 2
    window = Window.partitionBy(*keys).orderBy(date_column)
    endpoint_sum = F.lag(measure, half_period).over(window) + F.lead(
        measure, half_period
    ).over(window)
    inner_sum = F.sum(measure).over(
        window.rowsBetween(1 - half_period, half_period - 1)
    )
    endpoint_weight = 1.0 if period % 2 else 0.5
    return series.withColumn(
        "trend", (inner_sum + endpoint_weight * endpoint_sum) / period
    )


def seasonal_decompose(
    series: DataFrame, keys: Sequence[str], date_column: str, period: int = 52
) -> DataFrame:
    """Decompose ``observed`` into additive ``trend``, ``seasonal`` and ``residual`` components.

    Each series must have no gaps. Components are null for series with fewer than ``2 * period`` rows.
    """
    series_window = Window.partitionBy(*keys)
    trend_df = moving_trend(series, keys, date_column, "observed", period).withColumns(
        {
            "trend": F.when(
                F.count("*").over(series_window) >= 2 * period, F.col("trend")
            ),
            "_index": F.row_number().over(series_window.orderBy(date_column)) - 1,
        }
    )
    detrended = F.col("observed") - F.col("trend")
    phase_window = Window.partitionBy(*keys, F.col("_index") % period)
    seasonal_mean = F.avg(F.when(F.col("_index") < period, F.col("_phase_mean"))).over(
        series_window
    )
    return (
        trend_df.withColumn("_phase_mean", F.avg(detrended).over(phase_window))
        .withColumn("seasonal", F.col("_phase_mean") - seasonal_mean)
        .withColumn("residual", detrended - F.col("seasonal"))
        .drop("_index", "_phase_mean")
    )


def seasonality_strength(decomposed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the trend and seasonal strength of each series, from 0 (none) to 1 (no residual)."""
    noise_floor = F.pow(_RELATIVE_TOLERANCE * F.max(F.abs("observed")), 2)

    def compute_strength(component: str) -> Column:
        variance = F.var_pop(F.col(component) + F.col("residual"))
        explained_ratio = 1 - F.try_divide(F.var_pop("residual"), variance)
        return F.when(variance > noise_floor, F.greatest(explained_ratio, F.lit(0.0)))

    return decomposed.groupBy(*keys).agg(
        F.count("*").cast("int").alias("week_count"),
        compute_strength("trend").alias("trend_strength"),
        compute_strength("seasonal").alias("seasonal_strength"),
        (F.max("seasonal") - F.min("seasonal")).alias("seasonal_range"),
    )
