"""Rank themes by volume and yearly growth within each source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demand_signals.functions.numbers import nan_to_null, percent, percent_change
from demand_signals.operators.market import RANKING_DECIMALS
from demand_signals.operators.ranking import top_per_group

_GROWTH_DECIMALS = 6


def top_shares(totals: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` themes per source, each with its percentage of their combined total."""
    top = top_per_group(
        totals, ["source"], [F.round("total", RANKING_DECIMALS).desc(), "theme_name"], k
    )
    share = percent("total", F.sum("total").over(Window.partitionBy("source")))
    return top.select(
        "source", "position", "theme_name", "total", share.alias("share_pct")
    )


def yearly_growth(yearly_totals: DataFrame) -> DataFrame:
    """Add the percent change from each theme's previous year with data. Partial years are not annualized."""
    previous_total = F.lag("total").over(
        Window.partitionBy("source", "theme_name").orderBy("year")
    )
    return yearly_totals.withColumn("previous_total", previous_total).withColumn(
        "growth_pct", percent_change(F.col("total"), F.col("previous_total"))
    )


def mean_growth(yearly_totals: DataFrame, from_zero: bool = True) -> DataFrame:
    """Return each theme's ``mean_growth_pct`` and its ``history`` of yearly totals.

    Growth from a zero baseline is infinite, which makes the mean infinite too. Pass ``from_zero=False`` to
    exclude those years.
    """
    growth = (
        F.col("growth_pct")
        if from_zero
        else F.when(F.col("previous_total") != 0, F.col("growth_pct"))
    )
    return (
        yearly_growth(yearly_totals)
        .groupBy("source", "theme_name")
        .agg(
            nan_to_null(F.avg(growth)).alias("mean_growth_pct"),
            F.collect_list(F.struct("year", "total")).alias("history"),
        )
    )


def emerging_themes(
    yearly_totals: DataFrame, k: int = 5, from_zero: bool = True
) -> DataFrame:
    """Return the top ``k`` themes per source by mean yearly growth."""
    return _top_growing_themes(yearly_totals, k, from_zero).select(
        "source", "position", "theme_name", "mean_growth_pct"
    )


def emerging_theme_history(
    yearly_totals: DataFrame, k: int = 5, from_zero: bool = True
) -> DataFrame:
    """Return the yearly totals of the themes selected by ``emerging_themes``."""
    history = _top_growing_themes(yearly_totals, k, from_zero).select(
        "*", F.inline("history")
    )
    return history.select("source", "theme_name", "year", "position", "total")


def _top_growing_themes(yearly_totals: DataFrame, k: int, from_zero: bool) -> DataFrame:
    order_by = [
        F.round("mean_growth_pct", _GROWTH_DECIMALS).desc_nulls_last(),
        "theme_name",
    ]
    return top_per_group(mean_growth(yearly_totals, from_zero), ["source"], order_by, k)
