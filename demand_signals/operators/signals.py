"""Weekly aggregations of daily search and social data. All functions support batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_signals.functions.dates import week_end
from demand_signals.operators.repeats import deduplicate
from demand_signals.sources.schemas import PLATFORMS


def drop_incomplete_search(search: DataFrame) -> DataFrame:
    """Drop search rows with a null theme ID or platform."""
    return search.filter("theme_id IS NOT NULL AND platform IS NOT NULL")


def drop_incomplete_social(social: DataFrame) -> DataFrame:
    """Drop social rows with a null theme ID or post count."""
    return social.filter("theme_id IS NOT NULL AND total_post IS NOT NULL")


def weekly_rollup(daily: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Deduplicate rows, then aggregate by week (ending Saturday) and theme."""
    return (
        deduplicate(daily)
        .groupBy(week_end("day").alias("week_end"), "theme_id")
        .agg(*agg_exprs)
    )


def platform_totals() -> list[Column]:
    """Build search volume aggregates for each known platform and their total, defaulting to 0.

    Conditional sums need a single aggregation, whereas ``pivot`` needs two and does not support streaming.
    """

    def sum_volume_sql(*platforms: str) -> str:
        return f"nvl(sum(IF(platform IN ({', '.join(map(repr, platforms))}), search_volume, NULL)), 0)"

    return [
        *[
            F.expr(f"{sum_volume_sql(platform)} AS {platform}_search_volume")
            for platform in PLATFORMS
        ],
        F.expr(f"{sum_volume_sql(*PLATFORMS)} AS total_search_volume"),
    ]


def weekly_search(search: DataFrame) -> DataFrame:
    """Sum each platform's search volume by week and theme. Unknown platforms produce a row but add no volume."""
    return weekly_rollup(drop_incomplete_search(search), *platform_totals())


def weekly_social(social: DataFrame) -> DataFrame:
    """Sum post counts by week and theme."""
    return weekly_rollup(
        drop_incomplete_social(social), F.sum("total_post").alias("total_post")
    )


def weekly_search_and_social(search: DataFrame, social: DataFrame) -> DataFrame:
    """Return search volumes and post counts for each week and theme present in both sources.

    Aggregating the union avoids a stream-stream join, so either stream can lag the other by any amount.
    """
    daily = drop_incomplete_search(search).unionByName(
        drop_incomplete_social(social), allowMissingColumns=True
    )
    weekly = weekly_rollup(
        daily,
        *platform_totals(),
        F.sum("total_post").alias("total_post"),
        F.count("platform").alias("readings"),
    )
    return weekly.filter("readings > 0 AND total_post IS NOT NULL").drop("readings")
