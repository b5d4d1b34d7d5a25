"""DuckDB SQL equivalents of the theme queries. Name similarity has no SQL equivalent."""

from demand_signals.plans.preparation_sql import (
    MERGED_SALES,
    MERGED_SEARCH,
    MERGED_SOCIAL,
    SEARCH_DATE,
    WEEKLY_SEARCH,
    WEEKLY_SOCIAL,
    number,
)
from demand_signals.plans.themes import WATCHED_THEMES

THEME_AMOUNTS = f"""
SELECT 'sales' AS source, theme_name, sale_date AS dated, coalesce(sales_lbs_value, 0) AS amount
FROM ({MERGED_SALES})
UNION ALL SELECT 'search', theme_name, week_end, total_search_volume FROM ({MERGED_SEARCH})
UNION ALL SELECT 'social', theme_name, week_end, total_post FROM ({MERGED_SOCIAL})"""

THEMES_PER_PLATFORM = f"""
WITH readings AS (
    SELECT platform, year({SEARCH_DATE})::INT AS year, claim_id FROM search_volumes WHERE year IS NOT NULL
)
SELECT * FROM (SELECT platform, year, count(DISTINCT claim_id) AS theme_count FROM readings GROUP BY 1, 2)
JOIN (SELECT platform, count(DISTINCT claim_id) AS platform_theme_count FROM readings GROUP BY 1) USING (platform)"""

THEME_SOURCE_COVERAGE = f"""
WITH searched AS (SELECT theme_id FROM ({WEEKLY_SEARCH})), posted AS (SELECT theme_id FROM ({WEEKLY_SOCIAL})),
ids AS (
    SELECT claim_id FROM themes UNION SELECT claim_id FROM product_themes UNION FROM searched UNION FROM posted
)
SELECT claim_id AS theme_id, claim_name AS theme_name,
       claim_id IN (SELECT claim_id FROM product_themes) AS on_products,
       claim_id IN (FROM searched) AS in_search, claim_id IN (FROM posted) AS in_social
FROM ids LEFT JOIN themes USING (claim_id)"""

LISTED_THEMES_WITH_PRODUCTS = f"""
SELECT claim_id AS theme_id, claim_name AS theme_name FROM themes
WHERE claim_name IN {WATCHED_THEMES} AND claim_id IN (SELECT claim_id FROM product_themes)"""

COMMON_THEMES = f"""
SELECT theme_name FROM ({MERGED_SALES})
INTERSECT SELECT theme_name FROM ({MERGED_SEARCH})
INTERSECT SELECT theme_name FROM ({MERGED_SOCIAL})"""

TOP_THEME_SHARES = f"""
WITH ranked AS (
    SELECT source, (row_number() OVER (PARTITION BY source ORDER BY round(sum(amount), 3) DESC, theme_name))::INT
               AS position,
           theme_name, sum(amount) AS total
    FROM ({THEME_AMOUNTS}) WHERE theme_name IN ({COMMON_THEMES}) GROUP BY source, theme_name
)
SELECT *, 100 * total / nullif(sum(total) OVER (PARTITION BY source), 0) AS share_pct
FROM ranked WHERE position <= 5"""

THEME_YEARLY_GROWTH = f"""
WITH years AS (
    SELECT source, theme_name, year(dated)::INT AS year, sum(amount) AS total,
           lag(total) OVER (PARTITION BY source, theme_name ORDER BY year) AS previous_total
    FROM ({THEME_AMOUNTS}) GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN previous_total != 0 THEN 100 * (total / previous_total - 1)
               WHEN previous_total = 0 AND total > 0 THEN 'Infinity'::DOUBLE
               WHEN previous_total = 0 AND total < 0 THEN '-Infinity'::DOUBLE END AS growth_pct
FROM years"""

MEAN_GROWTH = f"""
SELECT source, theme_name, {number("sum(growth_pct) / count(growth_pct)")} AS mean_growth_pct
FROM ({THEME_YEARLY_GROWTH}) GROUP BY 1, 2"""

EMERGING_THEMES = f"""
SELECT source,
       (row_number() OVER (PARTITION BY source ORDER BY round(mean_growth_pct, 6) DESC NULLS LAST, theme_name))::INT
           AS position,
       theme_name, mean_growth_pct
FROM ({MEAN_GROWTH}) QUALIFY position <= 5"""

EMERGING_THEME_HISTORY = f"""
SELECT source, theme_name, year, position, total
FROM ({EMERGING_THEMES}) JOIN ({THEME_YEARLY_GROWTH}) USING (source, theme_name)"""
