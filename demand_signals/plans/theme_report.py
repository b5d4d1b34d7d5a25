"""Seasonality and lag report for a selected list of themes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_signals.operators import alignment, lags, timeseries
from demand_signals.operators.alignment import SOURCES, Signals
from demand_signals.plans.delivery import Delivery
from demand_signals.sources.literals import create_literal_df
from demand_signals.sources.warehouse import Warehouse

# Default themes to include in the report.
WATCHED_THEMES = (
    "light crust",
    "no fillers/binders",
    "duskberry",
    "marsh hen",
    "stone milled",
    "sourcing - upland",
    "sourcing - orchard",
)


def theme_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    themes: Sequence[str] = WATCHED_THEMES,
) -> DataFrame:
    """Write the season and the lags of one theme or a list of them under ``theme_report/``, and summarise each.

    Names match exactly, and ids with one name pool. Every distinct name gets a row, whose ``status`` is ``unknown`` if
    it is not listed, ``common`` if it has sales, searches and posts, and otherwise ``not_common``. A figure that the
    theme has no data for is null. Other themes' rows are dropped before anything is merged, and a rerun replaces the
    whole report.
    """
    delivery = Delivery(spark, data_dir, themes)
    if not delivery.themes:
        raise ValueError("Name at least one theme.")
    merged = delivery.signals()
    warehouse = Warehouse(
        spark, (Warehouse(spark, output_dir).root / "theme_report").path
    )
    warehouse.build(
        {
            "sales": lambda: merged.sales,
            "search": lambda: merged.search,
            "social": lambda: merged.social,
        }
    )

    signals = Signals(*map(warehouse.read, SOURCES))
    weekly_df = alignment.common_weekly_pounds(
        signals.sales, signals.search, signals.social
    )
    warehouse.build(
        {
            "common_themes": lambda: alignment.common_themes(signals),
            "seasonal_decomposition": lambda: timeseries.seasonal_decompose(
                weekly_df, ["theme_name"], "week_end"
            ),
            "monthly_panel": lambda: alignment.monthly_panel(
                alignment.align_signals(signals)
            ),
        }
    )
    panel = warehouse.read("monthly_panel")
    warehouse.build(
        {
            "cross_correlations": lambda: lags.cross_correlation(panel),
            "best_lags": lambda: lags.best_lag(panel),
        }
    )
    return warehouse.write("summary", _build_summary(delivery, warehouse))


def _build_summary(delivery: Delivery, warehouse: Warehouse) -> DataFrame:
    """Build the summary from the written report tables so that it is always consistent with them."""
    requested_df = create_literal_df(
        delivery.spark, [(name,) for name in set(delivery.themes)], "theme_name string"
    )
    listed_df = delivery.theme.selectExpr("theme_name", "true AS is_listed").distinct()
    strengths_df = timeseries.seasonality_strength(
        warehouse.read("seasonal_decomposition"), ["theme_name"]
    )
    return (
        requested_df.join(listed_df, "theme_name", "left")
        .join(
            warehouse.read("common_themes").withColumn("is_common", F.lit(True)),
            "theme_name",
            "left",
        )
        .join(strengths_df, "theme_name", "left")
        .join(warehouse.read("best_lags"), "theme_name", "left")
        .selectExpr(
            "theme_name",
            "CASE WHEN is_common THEN 'common' WHEN is_listed THEN 'not_common' ELSE 'unknown' END AS status",
            "week_count",
            "trend_strength",
            "seasonal_strength",
            "month_count",
            "social_search_lag",
            "search_sales_lag",
        )
    )
