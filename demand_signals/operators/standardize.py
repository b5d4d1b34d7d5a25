"""Parse dates and standardize column names in the raw input tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_signals.functions.dates import date_from_key, date_from_text
from demand_signals.operators.columns import (
    with_column_evaluated_once,
    replace_nan_with_null,
)
from demand_signals.sources.schemas import (
    CALENDAR_KEY,
    SALES_MEASURES,
    SEARCH_DATE_FORMATS,
    SOCIAL_DATE_FORMATS,
    IGNORED_COLUMNS,
)

_TEXT_DATE_FORMATS = {
    "search_date": SEARCH_DATE_FORMATS,
    "published_date": SOCIAL_DATE_FORMATS,
}
DATE_COLUMNS = (CALENDAR_KEY, *_TEXT_DATE_FORMATS)


def parsed_date(column: str) -> Column:
    """Parse one of the ``DATE_COLUMNS`` using its source's date format."""
    return (
        date_from_key(column)
        if column == CALENDAR_KEY
        else date_from_text(column, _TEXT_DATE_FORMATS[column])
    )


def with_parsed_dates(raw_df: DataFrame) -> DataFrame:
    """Drop ``IGNORED_COLUMNS`` from a raw table and replace its date columns with parsed dates."""
    df = raw_df.drop(*IGNORED_COLUMNS)
    for column in set(raw_df.columns).intersection(DATE_COLUMNS):
        df = with_column_evaluated_once(df, column, parsed_date(column))
    return df


def invalid_date_rows(raw_df: DataFrame, date_column: str) -> DataFrame:
    """Return raw rows with a missing or invalid date, tagged with a quarantine ``reason``."""
    invalid_df = raw_df.filter(parsed_date(date_column).isNull()).withColumn(
        "reason", F.lit("no_real_date")
    )
    # Invalid rows are sparse, so rebalance to avoid writing one small file per input split.
    return invalid_df if raw_df.isStreaming else invalid_df.hint("rebalance")


def dated_sales(product_sales: DataFrame) -> DataFrame:
    """Return standardized sales rows with a valid date."""
    return replace_nan_with_null(
        _select_valid_dates(
            product_sales, CALENDAR_KEY, "sale_date", "product_id", *SALES_MEASURES
        )
    )


def dated_search(search_volumes: DataFrame) -> DataFrame:
    """Return standardized search rows with a valid date."""
    return _select_valid_dates(
        search_volumes,
        "search_date",
        "day",
        "claim_id AS theme_id",
        "platform",
        "search_volume",
    )


def dated_social(social_posts: DataFrame) -> DataFrame:
    """Return standardized social rows with a valid date."""
    return _select_valid_dates(
        social_posts, "published_date", "day", "theme_id", "total_post"
    )


def product_vendor(product_vendors: DataFrame) -> DataFrame:
    return product_vendors.select("product_id", "vendor")


def product_theme(product_themes: DataFrame) -> DataFrame:
    return product_themes.selectExpr("product_id", "claim_id AS theme_id")


def theme(themes: DataFrame) -> DataFrame:
    return themes.selectExpr("claim_id AS theme_id", "claim_name AS theme_name")


def _select_valid_dates(
    raw_df: DataFrame, source_column: str, date_column: str, *columns: str
) -> DataFrame:
    parsed_df = with_column_evaluated_once(
        raw_df, date_column, parsed_date(source_column)
    )
    return parsed_df.filter(f"{date_column} IS NOT NULL").selectExpr(
        date_column, *columns
    )
