"""DuckDB SQL queries for the market metrics, computed from row-level merged sales."""

from demand_signals.plans.preparation_sql import CLEAN_SALES, MERGED_SALES
from demand_signals.plans.themes_sql import COMMON_THEMES

_SALES = (
    f"sales AS (SELECT *, coalesce(sales_lbs_value, 0) AS lbs FROM ({MERGED_SALES}))"
)


def _vendor_shares(sales_query: str) -> str:
    return f"""
WITH sales AS ({sales_query})
SELECT vendor, coalesce(sum(sales_lbs_value), 0) AS vendor_lbs,
       100 * vendor_lbs / nullif((SELECT sum(sales_lbs_value) FROM sales), 0) AS share_pct
FROM sales WHERE vendor IS NOT NULL GROUP BY vendor"""


def _client_share_by(*periods: str) -> str:
    return f"""
WITH {_SALES}
SELECT {", ".join(f"{period}(sale_date)::INT AS {period}" for period in periods)},
       sum(lbs) FILTER (vendor = 'A') AS client_lbs, sum(lbs) AS market_lbs,
       client_lbs / nullif(market_lbs, 0) AS share
FROM sales GROUP BY {", ".join(periods)}"""


CLIENT_SHARE = f"""
WITH {_SALES}
SELECT coalesce(sum(lbs) FILTER (vendor = 'A'), 0) AS client_lbs, coalesce(sum(lbs), 0) AS market_lbs,
       100 * client_lbs / nullif(market_lbs, 0) AS share_pct
FROM sales"""

VENDOR_SHARES = _vendor_shares(MERGED_SALES)
VENDOR_SHARES_BEFORE_THEMES = _vendor_shares(f"""
SELECT vendor, sales_lbs_value / greatest(vendor_count, 1) AS sales_lbs_value
FROM ({CLEAN_SALES}) JOIN (
    SELECT DISTINCT product_id, vendor, count(DISTINCT vendor) OVER (PARTITION BY product_id) AS vendor_count
    FROM product_vendors QUALIFY vendor IS NOT NULL OR vendor_count = 0
) USING (product_id)""")
CLIENT_SHARE_BY_YEAR = _client_share_by("year")
CLIENT_SHARE_BY_MONTH = _client_share_by("month")
CLIENT_SHARE_BY_YEAR_MONTH = _client_share_by("year", "month")

VENDORS_AGAINST_CLIENT = f"""
WITH {_SALES}, totals AS (SELECT theme_name, vendor, sum(lbs) AS lbs FROM sales GROUP BY 1, 2)
SELECT theme_name, other.vendor, other.lbs AS vendor_lbs, client.lbs AS client_lbs,
       other.lbs / nullif(client.lbs, 0) AS ratio
FROM totals other JOIN totals client USING (theme_name)
WHERE client.vendor = 'A' AND other.vendor IS NOT NULL"""

CLOSE_COMPETITORS = f"""
SELECT theme_name, list(vendor ORDER BY vendor) AS competitors FROM ({VENDORS_AGAINST_CLIENT})
WHERE vendor != 'A' AND vendor_lbs BETWEEN 0.7 * client_lbs AND 1.3 * client_lbs GROUP BY theme_name"""

THEME_RANKING = f"""
WITH {_SALES}
SELECT theme_name, sum(lbs) AS total_lbs,
       (row_number() OVER (ORDER BY round(sum(lbs), 3) DESC, theme_name))::INT AS position
FROM sales GROUP BY theme_name"""

CLIENT_THEME_POSITIONING = f"""
WITH {_SALES}, ranked AS (
    SELECT theme_name, year(sale_date)::INT AS year, vendor, sum(lbs) AS pounds,
           rank() OVER (PARTITION BY theme_name, year ORDER BY vendor IS NULL, round(pounds, 3) DESC) AS place
    FROM sales GROUP BY 1, 2, 3
), standing AS (
    SELECT theme_name, year, sum(pounds) AS market_lbs, coalesce(sum(pounds) FILTER (vendor = 'A'), 0) AS client_lbs,
           100 * client_lbs / nullif(market_lbs, 0) AS share_pct,
           (min(place) FILTER (vendor = 'A'))::INT AS client_rank, min(vendor) FILTER (place = 1) AS leader
    FROM ranked GROUP BY 1, 2
)
SELECT * EXCLUDE (client_rank, leader),
       lag(share_pct) OVER (PARTITION BY theme_name ORDER BY year) AS previous_share_pct, client_rank, leader
FROM standing"""

THEMES_PER_VENDOR = f"""
WITH {_SALES}
SELECT vendor, count(DISTINCT theme_id) AS theme_count,
       (SELECT count(DISTINCT theme_id) FROM sales) AS market_theme_count
FROM sales WHERE vendor IS NOT NULL GROUP BY vendor"""

CLIENT_DOLLARS_IN_COMMON_THEMES = f"""
SELECT count(*) AS row_count, coalesce(sum(sales_dollars_value), 0) AS client_dollars
FROM ({MERGED_SALES}) WHERE vendor = 'A' AND theme_name IN ({COMMON_THEMES})"""
