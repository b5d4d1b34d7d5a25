"""DuckDB SQL equivalents of the time-series queries, using explicit date spines and self-joins."""

from demand_signals.plans.preparation_sql import (
    CLEAN_SALES,
    MERGED_SALES,
    MERGED_SEARCH,
    MERGED_SOCIAL,
    WEEKLY_SEARCH,
    WEEKLY_SOCIAL,
    week_ending_saturday,
)
from demand_signals.plans.themes_sql import COMMON_THEMES, THEME_AMOUNTS

_PERIOD_LENGTHS = {
    "week": "7 DAY",
    "month": "1 MONTH",
    "quarter": "3 MONTH",
    "year": "1 YEAR",
}


def _resampled(frequency: str) -> str:
    """Build SQL that sums the ``amounts`` table by source and period, filling missing periods with zero."""
    interval = f"INTERVAL {_PERIOD_LENGTHS[frequency]}"
    return f"""
WITH sums AS (
    SELECT source, date_trunc('{frequency}', dated)::TIMESTAMP AS opens, sum(amount) AS total FROM amounts GROUP BY 1, 2
), calendar AS (SELECT source, unnest(generate_series(min(opens), max(opens), {interval})) AS opens FROM sums GROUP BY 1)
SELECT source, '{frequency}' AS frequency, (opens + {interval})::DATE - 1 AS period_end, coalesce(total, 0) AS total
FROM calendar LEFT JOIN sums USING (source, opens)"""


def _weekly_trend(sales_table: str, key: str) -> str:
    """Build SQL for gap-filled weekly pounds sold per ``key``, with a week index and centred moving average."""
    return f"""
WITH sums AS (
    SELECT {key}, {week_ending_saturday("sale_date")} AS week_end, sum(sales_lbs_value) AS lbs FROM {sales_table} GROUP BY 1, 2
), calendar AS (
    SELECT {key}, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM sums GROUP BY 1
), spans AS (
    SELECT {key}, week_end, coalesce(lbs, 0) AS observed, row_number() OVER series - 1 AS week_no,
           count(*) OVER (PARTITION BY {key}) AS week_count,
           list(coalesce(lbs, 0)) OVER (series ROWS BETWEEN 26 PRECEDING AND 26 FOLLOWING) AS span
    FROM calendar LEFT JOIN sums USING ({key}, week_end) WINDOW series AS (PARTITION BY {key} ORDER BY week_end)
)
SELECT * EXCLUDE (span), (list_sum(span[2:52]) + (span[1] + span[53]) / 2) / 52 AS trend FROM spans"""


def _correlogram(centred: bool) -> str:
    def build_series_expr(column: str) -> str:
        return (
            f"{column} - avg({column}) OVER theme" if centred else f"{column}::DOUBLE"
        )

    def build_non_constant_check(column: str) -> str:
        return f"min({column}) OVER theme < max({column}) OVER theme"

    def build_pair_query(pair_name: str, left_col: str, right_col: str) -> str:
        return f"""
SELECT theme_name, '{pair_name}' AS pair, month_end, {build_series_expr(left_col)} AS a, {build_series_expr(right_col)} AS b,
       {build_non_constant_check(left_col)} AND {build_non_constant_check(right_col)} AS varies
FROM panel WINDOW theme AS (PARTITION BY theme_name)"""

    return f"""
WITH panel AS ({MONTHLY_SIGNAL_PANEL}), pairs AS (
    ({build_pair_query("social_search", "total_post", "google_search_volume")})
    UNION ALL ({build_pair_query("search_sales", "google_search_volume", "sales_lbs_value")})
)
SELECT theme_name, pair, date_diff('month', y.month_end, x.month_end)::INT AS lag_months, sum(x.a * y.b) AS value,
       bool_and(x.varies) AS varies, max(sum(x.a * y.b)) OVER (PARTITION BY theme_name, pair) AS peak
FROM pairs x JOIN pairs y USING (theme_name, pair) GROUP BY 1, 2, 3"""


RESAMPLED_TOTALS = f"""
WITH amounts AS (
    SELECT 'sales' AS source, sale_date AS dated, sales_lbs_value AS amount FROM ({CLEAN_SALES})
    UNION ALL SELECT 'search', week_end, total_search_volume FROM ({WEEKLY_SEARCH})
    UNION ALL SELECT 'social', week_end, total_post FROM ({WEEKLY_SOCIAL})
)
{" UNION ALL ".join(f"FROM ({_resampled(frequency)})" for frequency in _PERIOD_LENGTHS)}"""

WEEKLY_TREND = f"""
WITH amounts AS (FROM ({THEME_AMOUNTS}) WHERE theme_name IN ({COMMON_THEMES}))
SELECT source, period_end, total FROM ({_resampled("week")})"""

SEARCHES_AND_POSTS_BY_NAME = f"""
SELECT * FROM (SELECT week_end, theme_name, sum(total_post)::BIGINT AS total_post FROM ({MERGED_SOCIAL}) GROUP BY 1, 2)
JOIN (SELECT week_end, theme_name, sum(COLUMNS('search_volume'))::BIGINT FROM ({MERGED_SEARCH}) GROUP BY 1, 2)
USING (week_end, theme_name)"""

ALIGNED_SIGNALS = f"""
SELECT sales.*, google_search_volume, total_search_volume, total_post
FROM (
    SELECT {week_ending_saturday("sale_date")} AS week_end, theme_name, coalesce(sum(sales_lbs_value), 0) AS sales_lbs_value
    FROM ({MERGED_SALES}) GROUP BY 1, 2
) sales JOIN ({SEARCHES_AND_POSTS_BY_NAME}) USING (week_end, theme_name)"""

MONTHLY_SIGNAL_PANEL = f"""
WITH aligned AS (SELECT *, date_trunc('month', week_end)::TIMESTAMP AS opens FROM ({ALIGNED_SIGNALS})),
calendar AS (
    SELECT theme_name, unnest(generate_series(min(opens), max(opens), INTERVAL 1 MONTH)) AS opens
    FROM aligned GROUP BY 1
)
SELECT theme_name, last_day(opens) AS month_end, count(week_end)::INT AS week_count,
       coalesce(sum(sales_lbs_value), 0) AS sales_lbs_value,
       coalesce(sum(google_search_volume), 0)::BIGINT AS google_search_volume,
       coalesce(sum(total_post), 0)::BIGINT AS total_post
FROM calendar LEFT JOIN aligned USING (theme_name, opens) GROUP BY 1, 2"""

PRODUCT_MOVING_TREND = f"""
SELECT product_id, week_end, observed AS sales_lbs_value, trend
FROM ({_weekly_trend(f"({CLEAN_SALES})", "product_id")})"""

SEASONAL_DECOMPOSITION = f"""
WITH common_sales AS (FROM ({MERGED_SALES}) WHERE theme_name IN ({COMMON_THEMES})),
trended AS (
    SELECT * REPLACE (if(week_count >= 104, trend, NULL) AS trend), week_no % 52 AS phase
    FROM ({_weekly_trend("common_sales", "theme_name")})
), seasons AS (
    SELECT theme_name, phase,
           avg(observed - trend) - avg(avg(observed - trend)) OVER (PARTITION BY theme_name) AS seasonal
    FROM trended GROUP BY 1, 2
)
SELECT theme_name, week_end, observed, trend, seasonal, observed - trend - seasonal AS residual
FROM trended JOIN seasons USING (theme_name, phase)"""

SEASONALITY_STRENGTH = f"""
SELECT theme_name, count(*)::INT AS week_count,
       if(var_pop(trend + residual) > 0, greatest(0, 1 - var_pop(residual) / var_pop(trend + residual)), NULL)
           AS trend_strength,
       if(var_pop(seasonal + residual) > 0, greatest(0, 1 - var_pop(residual) / var_pop(seasonal + residual)), NULL)
           AS seasonal_strength,
       max(seasonal) - min(seasonal) AS seasonal_range
FROM ({SEASONAL_DECOMPOSITION}) GROUP BY 1"""

CROSS_CORRELATION = (
    f"SELECT theme_name, pair, lag_months, value FROM ({_correlogram(centred=False)})"
)

BEST_LAG = f"""
SELECT theme_name, max(lag_months) + 1 AS month_count,
       min(lag_months) FILTER (pair = 'social_search' AND value = peak) AS social_search_lag,
       max(value) FILTER (pair = 'social_search') AS social_search_value,
       min(lag_months) FILTER (pair = 'search_sales' AND value = peak) AS search_sales_lag,
       max(value) FILTER (pair = 'search_sales') AS search_sales_value
FROM ({_correlogram(centred=False)}) GROUP BY 1"""

TREND_FLOW = f"""
SELECT theme_name, max(lag_months) + 1 AS month_count,
       min(lag_months) FILTER (pair = 'social_search' AND at_peak) AS social_search_lag,
       min(lag_months) FILTER (pair = 'search_sales' AND at_peak) AS search_sales_lag,
       coalesce(social_search_lag < 0 AND search_sales_lag < 0, false) AS flows,
       if(flows, -(social_search_lag + search_sales_lag), NULL) AS latency_months
FROM (SELECT *, varies AND peak - value <= 1e-9 * abs(peak) AS at_peak FROM ({_correlogram(centred=True)}))
GROUP BY 1"""
