"""DuckDB SQL queries for the prepared tables, over views named after the inputs. Written for clarity, not speed."""


def _parse_text_date(column: str, pattern: str, date_format: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, '{pattern}') AND NOT contains({column}, '0000') "
        f"THEN try_strptime({column}, '{date_format}')::DATE END"
    )


SALE_DATE = """CASE WHEN system_calendar_key_n BETWEEN 10000000 AND 99999999
    THEN try_strptime(system_calendar_key_n::VARCHAR, '%Y%m%d')::DATE END"""
SEARCH_DATE = _parse_text_date("search_date", r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y")
SOCIAL_DATE = "coalesce({}, {}, {})".format(
    _parse_text_date("published_date", r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    _parse_text_date("published_date", r"\d\d?-\d\d?-\d{4}", "%m-%d-%Y"),
    _parse_text_date("published_date", r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
)


def number(expr: str) -> str:
    """Return a SQL expression that replaces NaN with null."""
    return f"if(isnan({expr}), NULL, {expr})"


def week_ending_saturday(date_expr: str) -> str:
    return f"({date_expr} + (6 - dayofweek({date_expr}))::INT)"


def sales_with_rates(table: str = "product_sales") -> str:
    """Return a query joining sales with valid dates to each product's dollars-per-unit and pounds-per-unit rates."""
    return f"""
WITH dated AS (
    SELECT {SALE_DATE} AS sale_date, product_id, {number("sales_dollars_value")} AS dollars,
           sales_units_value AS units, {number("sales_lbs_value")} AS lbs
    FROM {table} WHERE sale_date IS NOT NULL
), rates AS (
    SELECT product_id,
           coalesce(sum(dollars) / nullif(sum(units) FILTER (dollars IS DISTINCT FROM 0), 0), 0) AS dollar_rate,
           coalesce(sum(lbs) / nullif(sum(units) FILTER (lbs IS DISTINCT FROM 0), 0), 0) AS lbs_rate
    FROM dated GROUP BY product_id
)
SELECT * FROM dated JOIN rates USING (product_id)"""


def imputed_sales(table: str = "product_sales") -> str:
    return f"""
SELECT sale_date, product_id, if(dollars = 0, dollar_rate * units, dollars) AS sales_dollars_value,
       units AS sales_units_value, if(lbs = 0, lbs_rate * units, lbs) AS sales_lbs_value
FROM ({sales_with_rates(table)})"""


def clean_sales(table: str = "product_sales") -> str:
    return f"""
SELECT * FROM ({imputed_sales(table)})
WHERE sales_dollars_value IS DISTINCT FROM 0 AND sales_lbs_value IS DISTINCT FROM 0"""


def merged_sales(table: str = "product_sales") -> str:
    return f"""
SELECT sales.*, vendor, claim_id AS theme_id, claim_name AS theme_name
FROM ({clean_sales(table)}) sales
JOIN product_vendors USING (product_id) JOIN product_themes USING (product_id) JOIN themes USING (claim_id)"""


CLEAN_SALES = clean_sales()
MERGED_SALES = merged_sales()

COMPLETE_SEARCH = f"""
SELECT {SEARCH_DATE} AS seen_on, claim_id AS theme_id, platform, search_volume FROM search_volumes
WHERE seen_on IS NOT NULL AND claim_id IS NOT NULL AND platform IS NOT NULL"""

COMPLETE_SOCIAL = f"""
SELECT {SOCIAL_DATE} AS seen_on, theme_id, total_post FROM social_posts
WHERE seen_on IS NOT NULL AND theme_id IS NOT NULL AND total_post IS NOT NULL"""

WEEKLY_SEARCH = f"""
SELECT {week_ending_saturday("seen_on")} AS week_end, theme_id,
       coalesce(sum(search_volume) FILTER (platform = 'google'), 0)::BIGINT AS google_search_volume,
       coalesce(sum(search_volume) FILTER (platform = 'chewy'), 0)::BIGINT AS chewy_search_volume,
       coalesce(sum(search_volume) FILTER (platform = 'amazon'), 0)::BIGINT AS amazon_search_volume,
       coalesce(sum(search_volume) FILTER (platform = 'walmart'), 0)::BIGINT AS walmart_search_volume,
       google_search_volume + chewy_search_volume + amazon_search_volume + walmart_search_volume
           AS total_search_volume
FROM (SELECT DISTINCT * FROM ({COMPLETE_SEARCH})) GROUP BY 1, 2"""

WEEKLY_SOCIAL = f"""
SELECT {week_ending_saturday("seen_on")} AS week_end, theme_id, sum(total_post)::BIGINT AS total_post
FROM (SELECT DISTINCT * FROM ({COMPLETE_SOCIAL})) GROUP BY 1, 2"""

MERGED_SEARCH = f"""
SELECT week_end, theme_id, claim_name AS theme_name, weekly.* EXCLUDE (week_end, theme_id)
FROM ({WEEKLY_SEARCH}) weekly JOIN themes ON claim_id = theme_id"""

MERGED_SOCIAL = f"""
SELECT week_end, theme_id, claim_name AS theme_name, total_post
FROM ({WEEKLY_SOCIAL}) JOIN themes ON claim_id = theme_id"""

PREPARED_TABLE_SIZES = f"""
SELECT 'processed' AS zone, 'sales' AS dataset, count(*) AS row_count,
       coalesce(sum(sales_lbs_value), 0) AS measure_total FROM ({CLEAN_SALES})
UNION ALL SELECT 'processed', 'search', count(*), coalesce(sum(total_search_volume), 0) FROM ({WEEKLY_SEARCH})
UNION ALL SELECT 'processed', 'social', count(*), coalesce(sum(total_post), 0) FROM ({WEEKLY_SOCIAL})
UNION ALL SELECT 'processed', 'product_vendor', count(*), NULL FROM product_vendors
UNION ALL SELECT 'processed', 'product_theme', count(*), NULL FROM product_themes
UNION ALL SELECT 'processed', 'theme', count(*), NULL FROM themes
UNION ALL SELECT 'merged', 'sales', count(*), coalesce(sum(sales_lbs_value), 0) FROM ({MERGED_SALES})
UNION ALL SELECT 'merged', 'search', count(*), coalesce(sum(total_search_volume), 0) FROM ({MERGED_SEARCH})
UNION ALL SELECT 'merged', 'social', count(*), coalesce(sum(total_post), 0) FROM ({MERGED_SOCIAL})"""

MERGED_SALES_BY_THEME = f"""
SELECT theme_id, theme_name, count(*) AS row_count, count(*) - count(vendor) AS null_vendor_rows,
       count(*) - count(sales_lbs_value) AS null_lbs_rows, min(sale_date) AS first_date,
       max(sale_date) AS last_date, coalesce(sum(sales_dollars_value), 0) AS total_dollars,
       coalesce(sum(sales_units_value), 0)::BIGINT AS total_units, coalesce(sum(sales_lbs_value), 0) AS total_lbs
FROM ({MERGED_SALES}) GROUP BY 1, 2"""
