"""Distribution queries for the sales measures: quantiles, outliers, price bins and samples.

Unless noted otherwise, queries use the raw sales, including zero values and invalid dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_signals.functions.numbers import nan_to_null
from demand_signals.operators import outliers, quantiles, sampling
from demand_signals.plans.delivery import Delivery
from demand_signals.sources.inputs import read_input, row_position_columns
from demand_signals.sources.literals import create_literal_df
from demand_signals.sources.schemas import CALENDAR_KEY, DOLLARS, SALES_MEASURES, UNITS
from demand_signals.sources.scratch import checkpoint_to_parquet

PERCENTILES = (1, 25, 50, 75, 99)


def sales_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0
) -> DataFrame:
    """Compute the quartiles and 1st and 99th percentiles of dollars, units and pounds (exact by default)."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    results = quantiles.column_quantiles(
        _read_sales(spark, data_dir), SALES_MEASURES, probabilities, rank_error
    )
    rows = [
        (measure, percent, value_count, value)
        for measure, (value_count, values) in results.items()
        for percent, value in zip(PERCENTILES, values, strict=True)
    ]
    return create_literal_df(
        spark, rows, "measure string, percent int, value_count bigint, value double"
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``sales_quantiles`` within a relative rank error of 0.001, usually in a single scan."""
    return sales_quantiles(spark, data_dir, rank_error=0.001)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales rows whose dollar value is outside the IQR fences."""
    return outliers.iqr_outliers(_read_sales(spark, data_dir), DOLLARS)


def large_sales_box_stats(
    spark: SparkSession, data_dir: str, above: float = 1_000_000.0
) -> DataFrame:
    """Compute box plot statistics for sales rows whose dollar value exceeds ``above``."""
    return outliers.box_stats(
        _read_sales(spark, data_dir).filter(F.col(DOLLARS) > above), DOLLARS
    )


def trim_outliers_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sales rows where any measure is outside its 1st to 99th percentile range."""
    sales = _read_sales(spark, data_dir)
    return outliers.drop_outliers(
        sales, outliers.percentile_bounds(sales, SALES_MEASURES)
    )


def cap_outliers_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each sales measure at three standard deviations from its mean, keeping all rows."""
    sales = _read_sales(spark, data_dir).withColumns(
        {measure: nan_to_null(measure) for measure in SALES_MEASURES}
    )
    return outliers.cap_outliers(sales, outliers.stddev_bounds(sales, SALES_MEASURES))


def approx_theme_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dollar outliers per theme in the merged sales, using IQR fences from approximate quartiles."""
    # Quartiles and counts each need a pass, and reading a two-column checkpoint is cheaper than repeating the joins.
    dollars = checkpoint_to_parquet(
        Delivery(spark, data_dir).merged_sales().select("theme_id", DOLLARS)
    )
    return outliers.approx_outlier_counts(dollars, "theme_id", DOLLARS)


def price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sales row with a non-null unit price to one of ten equal-frequency price bins."""
    price = F.try_divide(nan_to_null(DOLLARS), UNITS).alias("unit_price")
    prices_df = (
        _read_sales(spark, data_dir)
        .select(CALENDAR_KEY, "product_id", price)
        .filter("unit_price IS NOT NULL")
    )
    return quantiles.quantile_bins(prices_df, "unit_price", 10)


def sample_sales(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of sales rows. Duplicate rows are sampled independently."""
    sales = _read_sales(spark, data_dir)
    return sampling.sample_rows(sales, fraction, seed, row_position_columns(sales))


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "product_sales")
