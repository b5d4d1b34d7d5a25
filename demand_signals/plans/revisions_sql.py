"""DuckDB SQL queries that fully rebuild the revised sales and their theme totals."""

from demand_signals.plans.preparation_sql import (
    SALE_DATE,
    merged_sales,
    week_ending_saturday,
)

LATEST_REVISIONS_PER_KEY = f"""
SELECT *, count(*) OVER (PARTITION BY system_calendar_key_n, product_id) AS revision_count
FROM (SELECT DISTINCT * FROM sales_revisions WHERE {SALE_DATE} IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY system_calendar_key_n, product_id ORDER BY revised_at DESC, revision_id DESC) = 1"""

REVISED_SALES = f"""
WITH winners AS ({LATEST_REVISIONS_PER_KEY})
SELECT system_calendar_key_n, product_id, sales_dollars_value, sales_units_value, sales_lbs_value, revision_id
FROM winners
UNION ALL
SELECT *, NULL FROM product_sales ANTI JOIN winners USING (system_calendar_key_n, product_id)"""


def _weekly_totals(table: str) -> str:
    return f"""
SELECT {week_ending_saturday("sale_date")} AS week_end, theme_id, count(*) AS n, coalesce(sum(sales_lbs_value), 0) AS lbs
FROM ({merged_sales(table)}) GROUP BY 1, 2"""


THEME_SALES_BEFORE_AND_AFTER = f"""
WITH revised AS ({REVISED_SALES})
SELECT week_end, theme_id, coalesce(earlier.n, 0) AS rows_before, coalesce(later.n, 0) AS rows_after,
       earlier.lbs AS lbs_before, later.lbs AS lbs_after
FROM ({_weekly_totals("product_sales")}) earlier
FULL JOIN ({_weekly_totals("revised")}) later USING (week_end, theme_id)"""
