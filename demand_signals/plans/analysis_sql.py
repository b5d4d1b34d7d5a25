"""DuckDB reference query for the theme scorecard."""

from demand_signals.plans.market_sql import CLOSE_COMPETITORS
from demand_signals.plans.preparation_sql import MERGED_SALES
from demand_signals.plans.themes_sql import COMMON_THEMES, MEAN_GROWTH
from demand_signals.plans.trends_sql import BEST_LAG

THEME_SCORECARD = f"""
SELECT theme_name, total_lbs, 100 * client_lbs / nullif(total_lbs, 0) AS client_share_pct,
       coalesce(competitors, []) AS competitors, mean_growth_pct, theme_name IN ({COMMON_THEMES}) AS is_common,
       social_search_lag, search_sales_lag
FROM (
    SELECT theme_name, coalesce(sum(sales_lbs_value), 0) AS total_lbs,
           sum(coalesce(sales_lbs_value, 0)) FILTER (vendor = 'A') AS client_lbs
    FROM ({MERGED_SALES}) GROUP BY 1
)
LEFT JOIN ({CLOSE_COMPETITORS}) USING (theme_name)
LEFT JOIN (FROM ({MEAN_GROWTH}) WHERE source = 'sales') USING (theme_name)
LEFT JOIN ({BEST_LAG}) USING (theme_name)"""
