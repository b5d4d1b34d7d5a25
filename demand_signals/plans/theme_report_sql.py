"""DuckDB SQL for the default theme report summary, selected from the results for all themes."""

from demand_signals.plans.theme_report import WATCHED_THEMES
from demand_signals.plans.themes_sql import COMMON_THEMES
from demand_signals.plans.trends_sql import BEST_LAG, SEASONALITY_STRENGTH

WATCHED_THEME_SUMMARY = f"""
SELECT theme_name,
       CASE WHEN theme_name IN ({COMMON_THEMES}) THEN 'common'
            WHEN theme_name IN (SELECT claim_name FROM themes) THEN 'not_common' ELSE 'unknown' END AS status,
       week_count, trend_strength, seasonal_strength, month_count, social_search_lag, search_sales_lag
FROM (SELECT unnest({list(WATCHED_THEMES)}) AS theme_name)
LEFT JOIN ({SEASONALITY_STRENGTH}) USING (theme_name)
LEFT JOIN ({BEST_LAG}) USING (theme_name)"""
