"""Test every query that has a SQL equivalent against DuckDB on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from demand_signals.plans import (
    analysis,
    analysis_sql,
    distributions,
    distributions_sql,
    health,
    health_sql,
    market,
    market_sql,
    preparation,
    preparation_sql,
    revisions,
    revisions_sql,
    sales_drivers,
    sales_drivers_sql,
    theme_report,
    theme_report_sql,
    themes,
    themes_sql,
    trends,
    trends_sql,
)
from demand_signals.streaming import jobs as streams
from demand_signals.streaming import jobs_sql as streams_sql
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    preparation.data_preparation_job: preparation_sql.PREPARED_TABLE_SIZES,
    preparation.clean_sales: preparation_sql.CLEAN_SALES,
    preparation.weekly_search: preparation_sql.WEEKLY_SEARCH,
    preparation.weekly_social: preparation_sql.WEEKLY_SOCIAL,
    preparation.merge_sales: preparation_sql.MERGED_SALES,
    preparation.merge_search: preparation_sql.MERGED_SEARCH,
    preparation.merge_social: preparation_sql.MERGED_SOCIAL,
    preparation.export_merged_sales_csv: preparation_sql.MERGED_SALES_BY_THEME,
    revisions.upsert_sales_revisions: revisions_sql.REVISED_SALES,
    revisions.refresh_theme_sales: revisions_sql.THEME_SALES_BEFORE_AND_AFTER,
    health.data_health_report_job: health_sql.COLUMN_OVERVIEW,
    health.key_uniqueness: health_sql.KEY_UNIQUENESS,
    health.orphan_keys: health_sql.ORPHAN_KEYS,
    health.row_loss: health_sql.ROW_LOSS,
    health.variable_summary: health_sql.VARIABLE_SUMMARY,
    health.health_summary: health_sql.HEALTH_SUMMARY,
    health.missing_summary: health_sql.MISSING_SUMMARY,
    health.duplicate_columns: health_sql.DUPLICATE_COLUMNS,
    health.zero_counts: health_sql.ZERO_COUNTS,
    health.time_granularity: health_sql.TIME_GRANULARITY,
    health.value_distribution: health_sql.VALUE_DISTRIBUTION,
    health.imputation_audit: health_sql.IMPUTATION_AUDIT,
    health.first_zero_pound_rows: health_sql.FIRST_ZERO_POUND_ROWS,
    health.date_gaps: health_sql.DATE_GAPS,
    distributions.sales_quantiles: distributions_sql.SALES_QUANTILES,
    distributions.iqr_outliers: distributions_sql.IQR_OUTLIERS,
    distributions.large_sales_box_stats: distributions_sql.LARGE_SALES_BOX_STATS,
    distributions.trim_outliers_percentile: distributions_sql.SALES_WITHIN_PERCENTILES,
    distributions.cap_outliers_mean: distributions_sql.CAPPED_SALES,
    distributions.price_deciles: distributions_sql.PRICE_DECILES,
    market.themes_per_vendor: market_sql.THEMES_PER_VENDOR,
    market.client_share: market_sql.CLIENT_SHARE,
    market.vendor_shares: market_sql.VENDOR_SHARES,
    market.client_share_by_year: market_sql.CLIENT_SHARE_BY_YEAR,
    market.client_share_by_month: market_sql.CLIENT_SHARE_BY_MONTH,
    market.client_share_by_year_month: market_sql.CLIENT_SHARE_BY_YEAR_MONTH,
    market.vendors_against_client: market_sql.VENDORS_AGAINST_CLIENT,
    market.close_competitors: market_sql.CLOSE_COMPETITORS,
    market.theme_ranking: market_sql.THEME_RANKING,
    market.client_theme_positioning: market_sql.CLIENT_THEME_POSITIONING,
    market.client_dollars_in_common_themes: market_sql.CLIENT_DOLLARS_IN_COMMON_THEMES,
    market.vendor_shares_before_themes: market_sql.VENDOR_SHARES_BEFORE_THEMES,
    themes.themes_per_platform: themes_sql.THEMES_PER_PLATFORM,
    themes.theme_source_coverage: themes_sql.THEME_SOURCE_COVERAGE,
    themes.listed_themes_with_products: themes_sql.LISTED_THEMES_WITH_PRODUCTS,
    themes.common_themes: themes_sql.COMMON_THEMES,
    themes.top_theme_shares: themes_sql.TOP_THEME_SHARES,
    themes.theme_yearly_growth: themes_sql.THEME_YEARLY_GROWTH,
    themes.emerging_themes: themes_sql.EMERGING_THEMES,
    themes.emerging_theme_history: themes_sql.EMERGING_THEME_HISTORY,
    trends.resample_totals: trends_sql.RESAMPLED_TOTALS,
    trends.weekly_trend: trends_sql.WEEKLY_TREND,
    trends.align_signals: trends_sql.ALIGNED_SIGNALS,
    trends.monthly_signal_panel: trends_sql.MONTHLY_SIGNAL_PANEL,
    trends.product_moving_trend: trends_sql.PRODUCT_MOVING_TREND,
    trends.seasonal_decompose: trends_sql.SEASONAL_DECOMPOSITION,
    trends.seasonality_strength: trends_sql.SEASONALITY_STRENGTH,
    trends.cross_correlation: trends_sql.CROSS_CORRELATION,
    trends.best_lag: trends_sql.BEST_LAG,
    trends.trend_flow: trends_sql.TREND_FLOW,
    theme_report.theme_report_job: theme_report_sql.WATCHED_THEME_SUMMARY,
    analysis.market_analysis_job: analysis_sql.THEME_SCORECARD,
    sales_drivers.build_modelling_table: sales_drivers_sql.MODELLING_TABLE,
    sales_drivers.driver_correlations: sales_drivers_sql.FEATURE_CORRELATIONS,
    streams.stream_weekly_search: preparation_sql.WEEKLY_SEARCH,
    streams.stream_weekly_social: preparation_sql.WEEKLY_SOCIAL,
    streams.stream_client_share: streams_sql.MONTHLY_REPORTED_SHARE,
    streams.stream_signal_alignment: streams_sql.WEEKLY_SEARCHES_AND_POSTS,
    streams.stream_sales_upsert: streams_sql.LATEST_REVISIONS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, awkward_dir, empty_dir):
    """Yield futures for the selected comparisons, run concurrently because planning a small query uses one core."""

    def compare(query, data_dir: str) -> None:
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    data_dirs = {"sample": small_dir, "awkward": awkward_dir, "empty": empty_dir}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (c["query"], c["data"]): pool.submit(compare, c["query"], data_dirs[c["data"]])
        for c in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, query, data):
    comparisons[query, data].result()
