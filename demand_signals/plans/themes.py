"""Theme queries: source coverage, size, growth and name similarity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_signals.operators import (
    alignment,
    coverage,
    growth,
    market,
    matching,
    merging,
    repair,
)
from demand_signals.operators.signals import (
    drop_incomplete_search,
    drop_incomplete_social,
)
from demand_signals.plans.delivery import Delivery

# Default theme names for ``listed_themes_with_products``.
WATCHED_THEMES = (
    "sourcing",
    "sourcing - unstated",
    "sourcing - upland",
    "sourcing - river/lake & shore",
    "sourcing - orchard",
    "marsh hen",
)


def themes_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct themes on each search platform, by year and overall."""
    return coverage.themes_per_platform(Delivery(spark, data_dir).search)


def theme_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each theme ID appears in the product, search and social data."""
    delivery = Delivery(spark, data_dir).check(
        "themes", "product_themes", "search_volumes", "social_posts"
    )
    sources = {
        "on_products": delivery.product_theme,
        "in_search": drop_incomplete_search(delivery.search),
        "in_social": drop_incomplete_social(delivery.social),
    }
    return coverage.theme_coverage(delivery.theme, sources)


def listed_themes_with_products(
    spark: SparkSession, data_dir: str, names: Sequence[str] = WATCHED_THEMES
) -> DataFrame:
    """Return the themes in ``names`` that have at least one product."""
    delivery = Delivery(spark, data_dir)
    return coverage.themes_with_products(delivery.theme, delivery.product_theme, names)


def approx_products_per_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products sold per theme, by year and overall."""
    delivery = Delivery(spark, data_dir)
    yearly_df = repair.repaired_totals(delivery.sales, {"year": F.year("sale_date")})
    estimates_df = coverage.estimated_products_per_theme(
        merging.label_totals(yearly_df, delivery.lookups)
    )
    return estimates_df.join(delivery.theme, "theme_id", "left_semi")


def common_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the theme names present in all three sources: sales, search and social."""
    return alignment.common_themes(Delivery(spark, data_dir).yearly_signals())


def top_theme_shares(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` common themes per source, each with its share of their combined total."""
    totals_df = Delivery(spark, data_dir).yearly_signals().theme_totals()
    return growth.top_shares(alignment.keep_common_themes(totals_df), k)


def theme_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each theme's yearly totals and growth in sales, search and social."""
    return growth.yearly_growth(_yearly_totals(spark, data_dir))


def emerging_themes(
    spark: SparkSession, data_dir: str, k: int = 5, from_zero: bool = True
) -> DataFrame:
    """Return the ``k`` fastest-growing themes per source."""
    return growth.emerging_themes(_yearly_totals(spark, data_dir), k, from_zero)


def emerging_theme_history(
    spark: SparkSession, data_dir: str, k: int = 5, from_zero: bool = True
) -> DataFrame:
    """Return the yearly totals for each emerging theme."""
    return growth.emerging_theme_history(_yearly_totals(spark, data_dir), k, from_zero)


def similar_theme_pairs(
    spark: SparkSession, data_dir: str, threshold: int = 60
) -> DataFrame:
    """Return all pairs of similarly named themes with their similarity scores."""
    return matching.similar_name_pairs(Delivery(spark, data_dir).theme, threshold)


def approx_similar_theme_pairs(
    spark: SparkSession, data_dir: str, threshold: int = 80
) -> DataFrame:
    """Find near-duplicate theme names in inputs too large for an exhaustive search. May miss a few pairs."""
    pairs_df = matching.approx_similar_name_pairs(
        Delivery(spark, data_dir).theme, threshold
    )
    return pairs_df.select("later_id", "earlier_id", "score")


def group_similar_themes(
    spark: SparkSession, data_dir: str, threshold: int = 60
) -> DataFrame:
    """Assign each theme to the first group that contains a similar name."""
    return matching.group_similar_names(Delivery(spark, data_dir).theme, threshold)


def theme_group_shares(
    spark: SparkSession, data_dir: str, client: str = market.CLIENT
) -> DataFrame:
    """Compute the market size and the client's share for each group of similarly named themes."""
    delivery = Delivery(spark, data_dir)
    groups_df = matching.group_similar_names(delivery.theme).select(
        "theme_id", "group_id", "group_name"
    )
    return (
        delivery.merged_totals("vendor")
        .join(groups_df, "theme_id")
        .groupBy("group_id", "group_name")
        .agg(
            F.count_distinct("theme_id").alias("theme_count"),
            *market.share_aggregates(client)
        )
        .select(
            "group_id",
            "group_name",
            "theme_count",
            "market_lbs",
            "client_lbs",
            "share_pct",
        )
    )


def _yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Delivery(spark, data_dir).yearly_signals().theme_totals(year=F.year("date"))
