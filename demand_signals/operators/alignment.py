"""Align the merged sales, search and social data. Themes match by name, so those sharing a name are combined.

The sources are unioned and aggregated rather than joined, so each is read once and all share one shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_signals.functions.dates import week_end
from demand_signals.functions.numbers import total
from demand_signals.operators.columns import union_with_label
from demand_signals.operators.market import CLIENT
from demand_signals.operators.timeseries import sum_and_fill_gaps, resample_sum
from demand_signals.sources.schemas import DOLLARS, POUNDS, SEARCH_MEASURES, UNITS

SOURCES = ("sales", "search", "social")


@dataclass(frozen=True)
class Signals:
    """The three sources: sales dated by ``sale_date``, searches and posts by ``week_end``."""

    sales: DataFrame
    search: DataFrame
    social: DataFrame

    def amounts(self, *keys: str) -> DataFrame:
        """Union the sources into ``source``, ``keys``, ``date`` and ``amount`` (pounds, total searches or posts)."""
        sources = {
            "sales": self.sales.selectExpr(
                *keys, "sale_date AS date", f"{POUNDS} AS amount"
            ),
            "search": self.search.selectExpr(
                *keys, "week_end AS date", "double(total_search_volume) AS amount"
            ),
            "social": self.social.selectExpr(
                *keys, "week_end AS date", "double(total_post) AS amount"
            ),
        }
        return union_with_label(sources, "source")

    def theme_totals(self, **periods: Column) -> DataFrame:
        """Return the ``total`` amount grouped by source, theme name and the given ``date`` expressions."""
        keys = [
            "source",
            "theme_name",
            *[expr.alias(name) for name, expr in periods.items()],
        ]
        return (
            self.amounts("theme_name")
            .groupBy(*keys)
            .agg(total("amount").alias("total"))
        )


def keep_common_themes(totals: DataFrame) -> DataFrame:
    """Filter to themes present in all three sources.

    ``totals`` is aggregated by ``source``, ``theme_name`` and optionally a date, so the date range bounds window size.
    """
    in_all_sources = " AND ".join(
        f"bool_or(source = '{s}') OVER (PARTITION BY theme_name)" for s in SOURCES
    )
    return (
        totals.withColumn("_common", F.expr(in_all_sources))
        .filter("_common")
        .drop("_common")
    )


def common_themes(signals: Signals) -> DataFrame:
    """Return the theme names present in all three sources."""
    by_theme = signals.amounts("theme_name").groupBy("theme_name")
    return (
        by_theme.agg(_in_every_source().alias("common")).filter("common").drop("common")
    )


def with_search_and_social(
    sales: DataFrame, search: DataFrame, social: DataFrame
) -> DataFrame:
    """Filter aggregated sales to themes that also appear in both the search and social data."""
    for signal in (search, social):
        sales = sales.join(
            signal.select("theme_name").distinct(), "theme_name", "left_semi"
        )
    return sales


def common_weekly_pounds(
    sales: DataFrame, search: DataFrame, social: DataFrame
) -> DataFrame:
    """Return the ``observed`` pounds of each common theme for every week from its first sale to its last."""
    common_sales = with_search_and_social(
        sales.repartition("theme_name"), search, social
    )
    pounds = common_sales.select(
        "theme_name",
        week_end("sale_date").alias("week_end"),
        F.col(POUNDS).alias("observed"),
    )
    return sum_and_fill_gaps(pounds, ["theme_name"], "week_end", "week", ["observed"])


def align_signals(signals: Signals) -> DataFrame:
    """Return total pounds, searches and posts for each week and theme present in all three sources."""
    measures = [POUNDS, "google_search_volume", "total_search_volume", "total_post"]
    return _aligned_weeks(
        signals, [total(measure).alias(measure) for measure in measures]
    )


def monthly_panel(aligned: DataFrame) -> DataFrame:
    """Resample each theme's aligned weeks to monthly totals, filling in missing months."""
    measures = ["week_count", POUNDS, "google_search_volume", "total_post"]
    # Repartition by theme so that aggregation, gap filling and downstream per-theme steps share one shuffle.
    weeks = aligned.repartition("theme_name").withColumn("week_count", F.lit(1))
    months = resample_sum(
        weeks, ["theme_name"], "week_end", "month", measures, label="month_end"
    )
    return months.withColumn("week_count", F.col("week_count").cast("int"))


def modelling_table(signals: Signals, client: str = CLIENT) -> DataFrame:
    """Return client sales, competitor sales, posts and searches for each week and theme that has all four."""
    is_sale = F.col("source") == "sales"
    is_client = F.col("vendor").eqNullSafe(client)
    segments = {"client": is_client, "competitor": is_sale & ~is_client}
    sales_totals = [
        total(F.when(in_segment, F.col(measure))).alias(
            measure.replace("sales", segment)
        )
        for segment, in_segment in segments.items()
        for measure in (POUNDS, DOLLARS, UNITS)
    ]
    signal_totals = [
        total(measure).alias(measure) for measure in ("total_post", *SEARCH_MEASURES)
    ]
    has_both_segments = (
        F.bool_or(segments["client"]) & F.bool_or(segments["competitor"])
    ).alias("contested")
    weeks = _aligned_weeks(signals, [*sales_totals, *signal_totals, has_both_segments])
    return weeks.filter("contested").drop("contested")


def _aligned_weeks(signals: Signals, agg_exprs: Sequence[Column]) -> DataFrame:
    weekly_sales = signals.sales.withColumn("week_end", week_end("sale_date"))
    combined = union_with_label(
        {"sales": weekly_sales, "search": signals.search, "social": signals.social},
        "source",
    )
    weeks = combined.groupBy("week_end", "theme_name").agg(
        *agg_exprs, _in_every_source().alias("aligned")
    )
    return weeks.filter("aligned").drop("aligned")


def _in_every_source() -> Column:
    return F.expr(" AND ".join(f"bool_or(source = '{source}')" for source in SOURCES))
