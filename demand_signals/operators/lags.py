"""Lead-lag analysis of social posts, searches and sales using cross-correlation.

The input is the monthly panel. Each theme's series are collected into arrays, bounded in size by the date range,
and cross-correlated within a single row to avoid a self-join. A negative lag means that the first series of a
pair leads the second.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_signals.operators.columns import with_column_evaluated_once
from demand_signals.sources.schemas import POUNDS

SERIES = {"social": "total_post", "search": "google_search_volume", "sales": POUNDS}
PAIRS = {"social_search": ("social", "search"), "search_sales": ("search", "sales")}

_TIE_TOLERANCE = 1e-9


def cross_correlation(panel: DataFrame, centred: bool = False) -> DataFrame:
    """Compute the sum of ``a[t + lag] * b[t]`` per theme, pair and lag, optionally mean-centring the series."""
    stack_args = ", ".join(f"'{pair}', {pair}" for pair in PAIRS)
    return (
        _correlograms(panel, centred)
        .selectExpr(
            "theme_name",
            "month_count",
            f"stack({len(PAIRS)}, {stack_args}) AS (pair, by_lag)",
        )
        .selectExpr("*", "posexplode(by_lag) AS (index, value)")
        .selectExpr(
            "theme_name", "pair", "index + 1 - month_count AS lag_months", "value"
        )
    )


def best_lag(panel: DataFrame) -> DataFrame:
    """Return the peak uncentred cross-correlation and its lag per theme and pair. Ties use the smallest lag."""
    peak_exprs = []
    for pair in PAIRS:
        peak_exprs.append(
            f"int(array_position({pair}, array_max({pair})) - month_count) AS {pair}_lag"
        )
        peak_exprs.append(f"array_max({pair}) AS {pair}_value")
    return _correlograms(panel, centred=False).selectExpr(
        "theme_name", "month_count", *peak_exprs
    )


def trend_flow(panel: DataFrame) -> DataFrame:
    """Flag themes where posts lead searches and searches lead sales, and compute their total delay.

    The series are mean-centred first, because a high baseline would otherwise bias every peak towards lag 0.
    """

    def peak_lag_expr(pair: str) -> Column:
        has_variance = " AND ".join(
            f"array_min({series}) < array_max({series})" for series in PAIRS[pair]
        )
        is_peak = f"transform({pair}, value -> value >= {pair}_peak - {_TIE_TOLERANCE} * abs({pair}_peak))"
        return F.expr(
            f"IF({has_variance}, int(array_position({is_peak}, true) - month_count), NULL) AS {pair}_lag"
        )

    peaks = _correlograms(panel, centred=True).withColumns(
        {f"{p}_peak": F.array_max(p) for p in PAIRS}
    )
    return (
        peaks.select("theme_name", "month_count", *map(peak_lag_expr, PAIRS))
        .withColumn(
            "flows",
            F.expr("coalesce(social_search_lag < 0 AND search_sales_lag < 0, false)"),
        )
        .withColumn(
            "latency_months",
            F.expr("IF(flows, -(social_search_lag + search_sales_lag), NULL)"),
        )
    )


def _collect_series(panel: DataFrame) -> DataFrame:
    value_cols = [
        F.col(column).cast("double").alias(name) for name, column in SERIES.items()
    ]
    months = F.sort_array(F.collect_list(F.struct("month_end", *value_cols)))
    themes = panel.groupBy("theme_name").agg(months.alias("months"))
    return themes.selectExpr(
        "theme_name", "size(months) AS month_count", *[f"months.{s}" for s in SERIES]
    )


def _correlograms(panel: DataFrame, centred: bool) -> DataFrame:
    """Return one row per theme, with each pair's cross-correlation array over lags ``1 - n`` to ``n - 1``."""
    themes = _collect_series(panel)
    for name in SERIES if centred else ():
        mean = f"aggregate({name}, 0D, (sum, x) -> sum + x) / month_count"
        deviations = f"zip_with({name}, array_repeat({mean}, month_count), (x, mean) -> x - mean)"
        themes = with_column_evaluated_once(themes, name, F.expr(deviations))
    return themes.withColumns(
        {pair: _sliding_products(a, b) for pair, (a, b) in PAIRS.items()}
    )


def _sliding_products(a: str, b: str) -> Column:
    overlap = "sequence(greatest(0, -k), month_count - 1 - greatest(0, k))"
    dot_product = f"aggregate({overlap}, 0D, (sum, t) -> sum + {a}[t + k] * {b}[t])"
    return F.expr(
        f"transform(sequence(1 - month_count, month_count - 1), k -> {dot_product})"
    )
