"""DuckDB reference queries for profiling and data quality checks, with one simple statement per table or column."""

from collections.abc import Iterable
from itertools import combinations, pairwise

from demand_signals.plans import preparation_sql as prepared
from demand_signals.plans.health import EXPECTED_KEYS, MEASURES
from demand_signals.sources import schemas
from demand_signals.sources.schemas import (
    INPUTS,
    RAW_TABLES,
    SALES_MEASURES,
    SEARCH_MEASURES,
    TEXT,
)

_PARSED_DATES = {
    "system_calendar_key_n": prepared.SALE_DATE,
    "search_date": prepared.SEARCH_DATE,
    "published_date": prepared.SOCIAL_DATE,
}
_RAW_COLUMNS = [(table, field) for table in RAW_TABLES for field in INPUTS[table]]


def _union(statements: Iterable[str]) -> str:
    return "\nUNION ALL ".join(f"({statement})" for statement in statements)


def _table_subquery(table: str, parse_dates: bool = False) -> str:
    """Build a subquery that replaces NaN with null, and optionally parses dates and drops ignored columns."""
    column_exprs = {
        field.name: (
            prepared.number(field.name)
            if field.dataType == schemas.DOUBLE
            else field.name
        )
        for field in INPUTS[table]
    }
    if parse_dates:
        selected_columns = [
            name for name in column_exprs if name not in schemas.IGNORED_COLUMNS
        ]
        column_exprs = {
            name: _PARSED_DATES.get(name, column_exprs[name])
            for name in selected_columns
        }
    return f"(SELECT {', '.join(f'{sql} AS {name}' for name, sql in column_exprs.items())} FROM {table})"


def _is_missing(column: str) -> str:
    return f"({column} IS NULL OR {column}::VARCHAR = 'NA')"


def _min_max_stats(field) -> str:
    numeric_expr, text_expr = (
        ("NULL", field.name) if field.dataType == TEXT else (field.name, "NULL")
    )
    return f"""min({numeric_expr})::DOUBLE AS min_number, max({numeric_expr})::DOUBLE AS max_number,
               min({text_expr})::VARCHAR AS min_text, max({text_expr})::VARCHAR AS max_text"""


def _shape_stats(column: str) -> str:
    if column not in MEASURES:
        return "NULL::DOUBLE AS zero_pct, NULL::DOUBLE AS skewness, NULL::DOUBLE AS kurtosis"
    return f"""100 * count(*) FILTER ({column} = 0) / nullif(count(*), 0) AS zero_pct,
               if(count(DISTINCT {column}) > 1, skewness({column}), NULL) AS skewness,
               if(count(DISTINCT {column}) > 1, kurtosis({column}), NULL) AS kurtosis"""


VARIABLE_SUMMARY = _union(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name,
               '{"text" if field.dataType == TEXT else "numeric"}' AS kind, count({field.name}) AS filled_count,
               count(DISTINCT {field.name}) AS distinct_count, {_min_max_stats(field)}
        FROM {_table_subquery(table)}""" for table, field in _RAW_COLUMNS
)

MISSING_SUMMARY = _union(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) - count({field.name}) AS null_count,
               count(*) FILTER ({field.name}::VARCHAR IN ('NA', '')) AS token_count,
               100 * (null_count + token_count) / nullif(count(*), 0) AS missing_pct
        FROM {_table_subquery(table)}"""
    for table, field in _RAW_COLUMNS
)

DUPLICATE_COLUMNS = _union(
    f"""SELECT '{table}' AS table_name, '{first.name}' AS first_column, '{second.name}' AS second_column,
               count(*) AS differing_rows, count(*) = 0 AS is_duplicate
        FROM {_table_subquery(table)} WHERE {first.name} IS DISTINCT FROM {second.name}"""
    for table in (*RAW_TABLES, "model_panel")
    for first, second in combinations(INPUTS[table], 2)
    if first.dataType == second.dataType
)

HEALTH_SUMMARY = f"WITH pairs AS ({DUPLICATE_COLUMNS})" + _union(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, {len(INPUTS[table])} AS column_count,
               100 * {sum(f.dataType != TEXT or "date" in f.name for f in INPUTS[table])} / column_count
                   AS numeric_column_pct,
               100 * sum({" + ".join(f"{_is_missing(name)}::INT" for name in INPUTS[table].names)})
                   / (row_count * column_count) AS missing_cell_pct,
               100 * (row_count - (SELECT count(*) FROM (SELECT DISTINCT * FROM {_table_subquery(table)})))
                   / nullif(row_count, 0) AS duplicate_row_pct,
               100 * (SELECT count(DISTINCT second_column) FROM pairs
                      WHERE is_duplicate AND pairs.table_name = '{table}')
                   / if(row_count > 0, column_count, NULL) AS duplicate_column_pct
        FROM {_table_subquery(table)}"""
    for table in RAW_TABLES
)

COLUMN_OVERVIEW = _union(
    f"""WITH parsed AS {_table_subquery(table, parse_dates=True)}
        SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM parsed)) AS duplicate_rows,
               count(*) FILTER ({_is_missing(field.name)}) AS missing_count,
               count(DISTINCT {field.name}) FILTER (NOT {_is_missing(field.name)}) AS distinct_count,
               {_shape_stats(field.name)}
        FROM parsed"""
    for table, field in _RAW_COLUMNS
    if field.name not in schemas.IGNORED_COLUMNS
)

KEY_UNIQUENESS = _union(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
               ((SELECT count(*) FROM {table}) - coalesce(sum(n), 0))::BIGINT AS null_key_rows, count(*) AS key_count,
               count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS largest_group,
               count(*) = (SELECT count(*) FROM {table}) AS is_unique
        FROM (SELECT count(*) AS n FROM {table} WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)}
              GROUP BY {", ".join(keys)})""" for table, keys in EXPECTED_KEYS.items()
)

ORPHAN_KEYS = _union(
    f"""SELECT '{table}' AS table_name, '{lookup}' AS lookup_name, {column} AS missing_id, count(*) AS row_count
        FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {lookup}) GROUP BY {column}"""
    for table, column, lookup, key in (
        ("product_sales", "product_id", "product_vendors", "product_id"),
        ("product_sales", "product_id", "product_themes", "product_id"),
        ("product_themes", "claim_id", "themes", "claim_id"),
        ("search_volumes", "claim_id", "themes", "claim_id"),
        ("social_posts", "theme_id", "themes", "claim_id"),
    )
)

_WITH_VENDORS = f"({prepared.CLEAN_SALES}) JOIN product_vendors USING (product_id)"
_CLEANING_STEPS = {
    "sales": {
        "stored": "product_sales",
        "dates": f"({prepared.imputed_sales()})",
        "zeros": f"({prepared.CLEAN_SALES})",
        "vendors": _WITH_VENDORS,
        "themes": f"{_WITH_VENDORS} JOIN product_themes USING (product_id)",
        "names": f"({prepared.MERGED_SALES})",
    },
    "search": {
        "stored": "search_volumes",
        "incomplete": f"({prepared.COMPLETE_SEARCH})",
        "repeats": f"(SELECT DISTINCT * FROM ({prepared.COMPLETE_SEARCH}))",
    },
    "social": {
        "stored": "social_posts",
        "incomplete": f"({prepared.COMPLETE_SOCIAL})",
        "repeats": f"(SELECT DISTINCT * FROM ({prepared.COMPLETE_SOCIAL}))",
    },
}

ROW_LOSS = "SELECT *, 100 * (rows_before - rows_after) / nullif(rows_before, 0) AS lost_pct FROM ({})".format(
    _union(
        f"""SELECT '{source}' AS source, '{step}' AS step, (SELECT count(*) FROM {steps[prev_step]}) AS rows_before,
                   (SELECT count(*) FROM {steps[step]}) AS rows_after"""
        for source, steps in _CLEANING_STEPS.items()
        for prev_step, step in pairwise(steps)
    )
)

ZERO_COUNTS = _union(
    f"""SELECT '{stage}' AS stage, '{column}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({column} = 0) AS zero_count, 100 * zero_count / nullif(row_count, 0) AS zero_pct
        FROM ({query})"""
    for stage, query, columns in (
        ("sales_raw", "FROM product_sales", SALES_MEASURES),
        ("sales_repaired", prepared.imputed_sales(), SALES_MEASURES),
        ("weekly_search", prepared.WEEKLY_SEARCH, SEARCH_MEASURES),
    )
    for column in columns
)

IMPUTATION_AUDIT = _union(
    f"""SELECT product_id, '{measure}' AS measure, any_value({rate}) AS rate, count(*) AS zero_rows,
               count(*) FILTER ({rate} * units != 0) AS repaired_rows,
               count(*) FILTER ({rate} * units = 0) AS still_zero_rows, count(*) - count(units) AS unknown_rows,
               coalesce(sum({rate} * units), 0) AS added_total
        FROM ({prepared.sales_with_rates()}) WHERE {column} = 0 GROUP BY product_id"""
    for measure, column, rate in (
        (schemas.DOLLARS, "dollars", "dollar_rate"),
        (schemas.POUNDS, "lbs", "lbs_rate"),
    )
)

FIRST_ZERO_POUND_ROWS = """
SELECT (row_number() OVER (
           ORDER BY system_calendar_key_n, product_id, sales_units_value NULLS LAST, sales_dollars_value NULLS LAST
       ))::INT AS position, *
FROM product_sales WHERE sales_lbs_value = 0 QUALIFY position <= 5"""

_DATE_SERIES = {
    "sales": f"SELECT DISTINCT {prepared.SALE_DATE} AS dated FROM product_sales",
    "search": f"SELECT DISTINCT {prepared.SEARCH_DATE} AS dated FROM search_volumes",
    "social": f"SELECT DISTINCT {prepared.SOCIAL_DATE} AS dated FROM social_posts",
    "weekly_search": f"SELECT DISTINCT week_end AS dated FROM ({prepared.WEEKLY_SEARCH})",
    "weekly_social": f"SELECT DISTINCT week_end AS dated FROM ({prepared.WEEKLY_SOCIAL})",
}


def _gaps(dates_query: str) -> str:
    return f"""SELECT dated, (dated - lag(dated) OVER (ORDER BY dated))::INT AS gap
               FROM ({dates_query}) WHERE dated IS NOT NULL"""


TIME_GRANULARITY = _union(
    f"""SELECT '{series}' AS series, count(*) AS date_count, min(dated) AS first_date, max(dated) AS last_date,
               avg(gap) AS mean_gap_days, stddev_samp(gap) AS stddev_gap_days,
               CASE WHEN avg(gap) = 1 THEN 'daily' WHEN avg(gap) = 7 THEN 'weekly'
                    WHEN avg(gap) BETWEEN 28 AND 31 THEN 'monthly' WHEN avg(gap) BETWEEN 90 AND 92 THEN 'quarterly'
                    WHEN avg(gap) >= 365 THEN 'yearly' ELSE 'unknown' END AS granularity
        FROM ({_gaps(dates_query)})"""
    for series, dates_query in _DATE_SERIES.items()
)

DATE_GAPS = _union(
    f"""SELECT '{series}' AS series, gap AS gap_days, count(*) AS gap_count, min(dated) AS first_gap_end,
               max(dated) AS last_gap_end
        FROM ({_gaps(dates_query)}) WHERE gap IS NOT NULL GROUP BY gap"""
    for series, dates_query in _DATE_SERIES.items()
)

VALUE_DISTRIBUTION = _union(
    f"""SELECT '{column}' AS column_name, {column} AS value, count(*) AS row_count,
               100 * count(*) / sum(count(*)) OVER () AS share_pct
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column in (("search_volumes", "platform"), ("product_vendors", "vendor"))
)
