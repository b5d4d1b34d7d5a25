"""End-to-end market analysis job over the persisted merged tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_signals.operators import alignment, growth, lags, market
from demand_signals.operators.alignment import SOURCES, Signals
from demand_signals.operators.timeseries import seasonal_decompose
from demand_signals.plans.preparation import prepare
from demand_signals.sources.schemas import POUNDS
from demand_signals.sources.warehouse import Warehouse


def market_analysis_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    client: str = market.CLIENT,
) -> DataFrame:
    """Write all market analysis tables under ``market/`` and return a scorecard with one row per theme.

    The merged tables are built from ``data_dir`` only if any are missing from ``output_dir``.
    """
    warehouse = Warehouse(spark, output_dir)
    if not all(warehouse.exists(f"merged/{source}") for source in SOURCES):
        prepare(spark, data_dir, warehouse.root.path)
    sales_lines, search, social = (
        warehouse.read(f"merged/{source}") for source in SOURCES
    )

    # Scan the row-level sales only once: all downstream tables can use this aggregate.
    sales_totals = sales_lines.groupBy("sale_date", "theme_name", "vendor").agg(
        F.sum(POUNDS).alias(POUNDS)
    )
    sales = warehouse.write("market/theme_vendor_sales", sales_totals)
    signals = Signals(sales, search, social)
    weekly = alignment.common_weekly_pounds(sales, search, social)
    yearly = signals.theme_totals(year=F.year("date"))
    year = F.year("sale_date").alias("year")
    month = F.month("sale_date").alias("month")

    warehouse.build(
        {
            "market/monthly_panel": lambda: alignment.monthly_panel(
                alignment.align_signals(signals)
            ),
            "market/seasonal_decomposition": lambda: seasonal_decompose(
                weekly, ["theme_name"], "week_end"
            ),
            "market/yearly_totals": lambda: yearly,
            "market/common_themes": lambda: alignment.common_themes(signals),
            "market/close_competitors": lambda: market.close_competitors(sales, client),
            "market/vendor_shares": lambda: market.vendor_shares(sales),
            "market/client_share_by_theme": lambda: market.client_share_by(
                sales, ["theme_name"], client
            ),
            "market/client_share_by_year": lambda: market.client_share_by(
                sales, [year], client
            ),
            "market/client_share_by_month": lambda: market.client_share_by(
                sales, [month], client
            ),
            "market/client_share_by_year_month": lambda: market.client_share_by(
                sales, [year, month], client
            ),
        }
    )
    panel, yearly = warehouse.read("market/monthly_panel"), warehouse.read(
        "market/yearly_totals"
    )
    warehouse.build(
        {
            "market/emerging_themes": lambda: growth.emerging_themes(yearly),
            "market/emerging_theme_history": lambda: growth.emerging_theme_history(
                yearly
            ),
            "market/cross_correlations": lambda: lags.cross_correlation(panel),
            "market/best_lags": lambda: lags.best_lag(panel),
        }
    )
    return warehouse.write("market/scorecard", _build_scorecard(warehouse))


def _build_scorecard(warehouse: Warehouse) -> DataFrame:
    """Build the scorecard from the persisted market tables so that it stays consistent with them."""

    def read_market_table(name: str) -> DataFrame:
        return warehouse.read(f"market/{name}")

    return (
        read_market_table("client_share_by_theme")
        .join(read_market_table("close_competitors"), "theme_name", "left")
        .join(
            growth.mean_growth(
                read_market_table("yearly_totals").filter("source = 'sales'")
            ),
            "theme_name",
            "left",
        )
        .join(
            read_market_table("common_themes").withColumn("is_common", F.lit(True)),
            "theme_name",
            "left",
        )
        .join(read_market_table("best_lags"), "theme_name", "left")
        .selectExpr(
            "theme_name",
            "market_lbs AS total_lbs",
            "100 * share AS client_share_pct",
            "coalesce(competitors, array()) AS competitors",
            "mean_growth_pct",
            "coalesce(is_common, false) AS is_common",
            "social_search_lag",
            "search_sales_lag",
        )
    )
