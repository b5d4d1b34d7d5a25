"""Client market share and competitive position: overall, by period and by theme."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_signals.functions.numbers import total
from demand_signals.operators import alignment, coverage, market, repair
from demand_signals.operators.market import CLIENT
from demand_signals.plans.delivery import Delivery
from demand_signals.sources.schemas import DOLLARS


def client_share(spark: SparkSession, data_dir: str, client: str = CLIENT) -> DataFrame:
    """Return the client's overall market share as a percentage of pounds sold."""
    return market.client_share(
        Delivery(spark, data_dir).merged_totals("vendor"), client
    )


def vendor_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's market share as a percentage of pounds sold."""
    return market.vendor_shares(Delivery(spark, data_dir).merged_totals("vendor"))


def vendor_shares_before_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's market share, counting each sale once (no fan-out from theme or vendor joins).

    Sales of a product with multiple vendors are allocated equally among them.
    """
    delivery = Delivery(spark, data_dir)
    subtotals_df = repair.repaired_totals(delivery.sales)
    return market.vendor_shares(
        market.allocate_to_vendors(subtotals_df, delivery.product_vendor)
    )


def client_share_by_year(
    spark: SparkSession, data_dir: str, client: str = CLIENT
) -> DataFrame:
    """Return the client's market share by year, as a fraction."""
    return _client_share_by(Delivery(spark, data_dir), client, "year")


def client_share_by_month(
    spark: SparkSession, data_dir: str, client: str = CLIENT
) -> DataFrame:
    """Return the client's market share by calendar month, aggregated across all years."""
    return _client_share_by(Delivery(spark, data_dir), client, "month")


def client_share_by_year_month(
    spark: SparkSession, data_dir: str, client: str = CLIENT
) -> DataFrame:
    """Return the client's market share by year and month."""
    return _client_share_by(Delivery(spark, data_dir), client, "year", "month")


def vendors_against_client(
    spark: SparkSession, data_dir: str, client: str = CLIENT
) -> DataFrame:
    """Compare each vendor's pounds sold with the client's, by theme."""
    return market.compare_to_client(
        Delivery(spark, data_dir).merged_totals("vendor"), client
    )


def close_competitors(
    spark: SparkSession, data_dir: str, client: str = CLIENT
) -> DataFrame:
    """Return the vendors in each theme whose pounds sold are within 30% of the client's."""
    return market.close_competitors(
        Delivery(spark, data_dir).merged_totals("vendor"), client
    )


def theme_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all themes by pounds sold."""
    return market.rank_themes(Delivery(spark, data_dir).merged_totals())


def client_theme_positioning(
    spark: SparkSession, data_dir: str, client: str = CLIENT
) -> DataFrame:
    """Return the client's share, previous share and rank, plus the market leader, by theme and year."""
    return market.client_positioning(
        Delivery(spark, data_dir).merged_totals("vendor", "year"), client
    )


def themes_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the themes in which each vendor has sales."""
    return coverage.themes_per_vendor(Delivery(spark, data_dir).merged_totals("vendor"))


def client_dollars_in_common_themes(
    spark: SparkSession, data_dir: str, client: str = CLIENT
) -> DataFrame:
    """Return the client's row count and dollar sales across the themes present in all three sources."""
    delivery = Delivery(spark, data_dir)
    client_df = delivery.merged_totals("vendor").filter(F.col("vendor") == client)
    common_themes_df = alignment.with_search_and_social(
        client_df, *delivery.signal_themes()
    )
    return common_themes_df.agg(
        total("row_count").alias("row_count"), total(DOLLARS).alias("client_dollars")
    )


def _client_share_by(delivery: Delivery, client: str, *periods: str) -> DataFrame:
    return market.client_share_by(
        delivery.merged_totals("vendor", *periods), periods, client
    )
