"""DuckDB SQL queries for the modelling table and feature correlations."""

from demand_signals.plans.preparation_sql import MERGED_SALES, week_ending_saturday
from demand_signals.plans.trends_sql import SEARCHES_AND_POSTS_BY_NAME


def _weekly_sales(prefix: str, condition: str) -> str:
    return f"""
SELECT {week_ending_saturday("sale_date")} AS week_end, theme_name, coalesce(sum(sales_lbs_value), 0) AS {prefix}_lbs_value,
       coalesce(sum(sales_dollars_value), 0) AS {prefix}_dollars_value,
       coalesce(sum(sales_units_value), 0)::BIGINT AS {prefix}_units_value
FROM merged WHERE {condition} GROUP BY 1, 2"""


MODELLING_TABLE = f"""
WITH merged AS ({MERGED_SALES})
SELECT * FROM ({_weekly_sales("client", "vendor = 'A'")})
JOIN ({_weekly_sales("competitor", "vendor IS DISTINCT FROM 'A'")}) USING (week_end, theme_name)
JOIN ({SEARCHES_AND_POSTS_BY_NAME}) USING (week_end, theme_name)"""

FEATURE_CORRELATIONS = """
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (row_id, week_end, theme_name))::DOUBLE,
           client_dollars_value / nullif(client_units_value, 0) AS client_unit_price,
           competitor_dollars_value / nullif(competitor_units_value, 0) AS competitor_unit_price
    FROM model_panel
)
SELECT feature, count(*) AS pair_count, corr(x, client_lbs_value) AS correlation
FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE (client_lbs_value)) INTO NAME feature VALUE x)
WHERE NOT isnan(x) AND NOT isnan(client_lbs_value)
GROUP BY feature HAVING count(DISTINCT x) > 1 AND count(DISTINCT client_lbs_value) > 1"""
