"""Time-series queries: totals by period, trend and seasonality, and lags from posts to searches to sales.

Passing ``themes`` restricts a query to those theme names. The filter is applied before any join or aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_signals.functions.dates import FREQUENCIES, week_end
from demand_signals.operators import alignment, lags, latency, repair, timeseries
from demand_signals.operators.alignment import Signals
from demand_signals.operators.columns import union_with_label
from demand_signals.plans.delivery import Delivery
from demand_signals.sources.schemas import POUNDS, RAW_TABLES
from demand_signals.sources.scratch import checkpoint


def resample_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each processed source by week, month, quarter and year to help choose the grain of an analysis."""
    delivery = Delivery(spark, data_dir).check(
        "product_sales", "search_volumes", "social_posts"
    )
    sales_df = repair.repair_sales_for_daily_totals(delivery.sales)
    amounts_df = Signals(
        sales_df, delivery.weekly_search, delivery.weekly_social
    ).amounts()
    daily_df = checkpoint(
        amounts_df.groupBy("source", "date").agg(F.sum("amount").alias("total"))
    )
    totals_by_freq = {
        freq: timeseries.resample_sum(daily_df, ["source"], "date", freq, ["total"])
        for freq in FREQUENCIES
    }
    return union_with_label(totals_by_freq, "frequency").select(
        "source", "frequency", "period_end", "total"
    )


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each source by week (Monday to Sunday) over the themes present in all three sources."""
    common_df = alignment.keep_common_themes(
        Delivery(spark, data_dir).signals().theme_totals(date=F.col("date"))
    )
    return timeseries.resample_sum(common_df, ["source"], "date", "week", ["total"])


def align_signals(
    spark: SparkSession, data_dir: str, themes: Sequence[str] = ()
) -> DataFrame:
    """Join pounds sold, searches and posts for each week and theme present in all three sources."""
    return alignment.align_signals(Delivery(spark, data_dir, themes).signals())


def monthly_signal_panel(
    spark: SparkSession, data_dir: str, themes: Sequence[str] = ()
) -> DataFrame:
    """Aggregate pounds sold, searches and posts by theme and month, filling in missing months."""
    return alignment.monthly_panel(align_signals(spark, data_dir, themes))


def product_moving_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each product's weekly pounds sold with a centred one-year moving average."""
    subtotals_df = repair.repaired_totals(
        Delivery(spark, data_dir).sales, {"week_end": week_end("sale_date")}
    )
    weekly_df = timeseries.sum_and_fill_gaps(
        subtotals_df, ["product_id"], "week_end", "week", [POUNDS]
    )
    return timeseries.moving_trend(weekly_df, ["product_id"], "week_end", POUNDS)


def seasonal_decompose(
    spark: SparkSession, data_dir: str, themes: Sequence[str] = ()
) -> DataFrame:
    """Decompose each common theme's weekly pounds sold into trend, yearly seasonality and residual."""
    delivery = Delivery(spark, data_dir, themes).check(*RAW_TABLES)
    weekly_df = alignment.common_weekly_pounds(
        delivery.daily_totals(sums=[POUNDS]), *delivery.signal_themes()
    )
    return timeseries.seasonal_decompose(weekly_df, ["theme_name"], "week_end")


def seasonality_strength(
    spark: SparkSession, data_dir: str, themes: Sequence[str] = ()
) -> DataFrame:
    """Measure the strength of trend and seasonality in each common theme's sales."""
    return timeseries.seasonality_strength(
        seasonal_decompose(spark, data_dir, themes), ["theme_name"]
    )


def cross_correlation(
    spark: SparkSession,
    data_dir: str,
    centred: bool = False,
    themes: Sequence[str] = (),
) -> DataFrame:
    """Cross-correlate posts with searches, and searches with pounds sold, for each theme and monthly lag."""
    return lags.cross_correlation(
        monthly_signal_panel(spark, data_dir, themes), centred
    )


def best_lag(
    spark: SparkSession, data_dir: str, themes: Sequence[str] = ()
) -> DataFrame:
    """Return each theme's peak-correlation lag in months from posts to searches and from searches to sales."""
    return lags.best_lag(monthly_signal_panel(spark, data_dir, themes))


def trend_flow(
    spark: SparkSession, data_dir: str, themes: Sequence[str] = ()
) -> DataFrame:
    """Flag whether social leads search and search leads sales for each theme, using mean-centred series."""
    return lags.trend_flow(monthly_signal_panel(spark, data_dir, themes))


def theme_yearly_latency(
    spark: SparkSession, data_dir: str, themes: Sequence[str] = ()
) -> DataFrame:
    """Compute lags in weeks per theme and year, to show whether they are stable enough for planning."""
    return latency.yearly_delays(align_signals(spark, data_dir, themes))


def latency_significance(
    spark: SparkSession, data_dir: str, themes: Sequence[str] = ()
) -> DataFrame:
    """Test whether lags vary more between themes than from year to year within a theme."""
    return latency.delay_significance(theme_yearly_latency(spark, data_dir, themes))
