"""DuckDB batch queries that define the expected results of the streaming jobs."""

from demand_signals.plans.preparation_sql import (
    SALE_DATE,
    WEEKLY_SEARCH,
    WEEKLY_SOCIAL,
    number,
)
from demand_signals.plans.revisions_sql import LATEST_REVISIONS_PER_KEY

WEEKLY_SEARCHES_AND_POSTS = f"""
SELECT week_end, theme_id, google_search_volume, total_search_volume, total_post
FROM ({WEEKLY_SEARCH}) JOIN ({WEEKLY_SOCIAL}) USING (week_end, theme_id)"""

MONTHLY_REPORTED_SHARE = f"""
SELECT last_day({SALE_DATE}) AS month_end, claim_id AS theme_id, claim_name AS theme_name,
       coalesce(sum({number("sales_lbs_value")}) FILTER (vendor = 'A'), 0) AS client_lbs,
       coalesce(sum({number("sales_lbs_value")}), 0) AS market_lbs,
       100 * client_lbs / nullif(market_lbs, 0) AS share_pct
FROM product_sales
JOIN product_vendors USING (product_id) JOIN product_themes USING (product_id) JOIN themes USING (claim_id)
WHERE month_end IS NOT NULL GROUP BY 1, 2, 3"""

LATEST_REVISIONS = f"""
SELECT {SALE_DATE} AS sale_date, product_id, revision_id, revised_at, sales_dollars_value, sales_units_value,
       sales_lbs_value, revision_count
FROM ({LATEST_REVISIONS_PER_KEY})"""
