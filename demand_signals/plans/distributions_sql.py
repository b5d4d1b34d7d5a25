"""DuckDB reference queries for exact quantiles and outliers."""

from demand_signals.plans.distributions import PERCENTILES
from demand_signals.plans.preparation_sql import number
from demand_signals.sources.schemas import DOLLARS, SALES_MEASURES


def _as_double(column: str) -> str:
    return number(f"{column}::DOUBLE")


def _sales_subquery(agg_expr: str) -> str:
    return f"(SELECT {agg_expr} FROM product_sales)"


def _quantile(column: str, probability: float) -> str:
    return _sales_subquery(f"quantile_cont({_as_double(column)}, {probability})")


def _stddev_bound(column: str, sign: str) -> str:
    return _sales_subquery(
        f"avg({_as_double(column)}) {sign} 3 * stddev_samp({_as_double(column)})"
    )


def _capped(column: str) -> str:
    value = _as_double(column)
    lower = _stddev_bound(column, "-")
    upper = _stddev_bound(column, "+")
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def _fences(table: str) -> str:
    return f"""
SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM {table}"""


SALES_QUANTILES = " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, {percent} AS percent, count({_as_double(measure)}) AS value_count,
               quantile_cont({_as_double(measure)}, {percent / 100}) AS value FROM product_sales"""
    for measure in SALES_MEASURES
    for percent in PERCENTILES
)

IQR_OUTLIERS = f"""
WITH dollars AS (SELECT *, {_as_double(DOLLARS)} AS x FROM product_sales)
SELECT dollars.* EXCLUDE (x), lower_fence, upper_fence
FROM dollars JOIN ({_fences("dollars")}) ON x < lower_fence OR x > upper_fence"""

LARGE_SALES_BOX_STATS = f"""
WITH large AS (SELECT {_as_double(DOLLARS)} AS x FROM product_sales WHERE x > 1000000)
SELECT count(x) AS value_count, q1, median, q3,
       least(min(x) FILTER (x >= lower_fence), q1) AS lower_whisker,
       greatest(max(x) FILTER (x <= upper_fence), q3) AS upper_whisker,
       count(*) FILTER (x < lower_fence OR x > upper_fence) AS outlier_count
FROM ({_fences("large")}) LEFT JOIN large ON true GROUP BY q1, median, q3"""

SALES_WITHIN_PERCENTILES = "SELECT * FROM product_sales WHERE " + " AND ".join(
    f"coalesce({_as_double(measure)} BETWEEN {_quantile(measure, 0.01)} AND {_quantile(measure, 0.99)}, true)"
    for measure in SALES_MEASURES
)

CAPPED_SALES = f"""
SELECT system_calendar_key_n, product_id, {", ".join(f"{_capped(m)} AS {m}" for m in SALES_MEASURES)},
       {" OR ".join(f"coalesce({_capped(m)} != {_as_double(m)}, false)" for m in SALES_MEASURES)} AS was_capped
FROM product_sales"""

PRICE_DECILES = f"""
WITH priced AS (
    SELECT system_calendar_key_n, product_id, {_as_double(DOLLARS)} / nullif(sales_units_value, 0) AS unit_price
    FROM product_sales WHERE unit_price IS NOT NULL
), ordered AS (
    SELECT unit_price AS price, lead(unit_price, 1, unit_price) OVER rising AS following,
           row_number() OVER rising - 1 AS place, count(*) OVER () - 1 AS last_place
    FROM priced WINDOW rising AS (ORDER BY unit_price)
), cuts AS (
    SELECT list(price + (following - price) * (k * last_place % 10 / 10) ORDER BY k) AS edges
    FROM range(11) tenths(k) JOIN ordered ON place = k * last_place // 10
), binned AS (SELECT *, len([edge FOR edge IN edges[2:10] IF edge < unit_price])::INT AS bin FROM priced, cuts)
SELECT * EXCLUDE (edges), edges[bin + 1] AS lower_edge, edges[bin + 2] AS upper_edge FROM binned"""
