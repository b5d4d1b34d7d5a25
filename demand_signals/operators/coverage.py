"""Theme coverage by source, search platform, vendor and product."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demand_signals.operators.columns import union_with_label, union_all
from demand_signals.sources.scratch import checkpoint

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def themes_with_products(
    theme: DataFrame, product_theme: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return the themes that exactly match one of ``names`` and have at least one product."""
    product_theme_ids = product_theme.select("theme_id").distinct()
    return theme.filter(F.col("theme_name").isin(*names)).join(
        product_theme_ids, "theme_id", "left_semi"
    )


def theme_coverage(theme: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return every theme id in the lookup table or any source, with its name and a presence flag per source."""
    source_themes = union_with_label(
        {flag: df.select("theme_id").distinct() for flag, df in sources.items()}, "flag"
    )
    flags = [F.bool_or(F.col("flag").eqNullSafe(flag)).alias(flag) for flag in sources]
    return (
        union_all([theme, source_themes])
        .groupBy("theme_id")
        .agg(F.max("theme_name").alias("theme_name"), *flags)
    )


def themes_per_platform(search: DataFrame) -> DataFrame:
    """Count distinct themes per search platform, by year and across all years.

    The all-years count sums the themes first seen in each year, which avoids a second scan.
    """
    themes = (
        search.filter("platform IS NOT NULL")
        .selectExpr("platform", "year(day) AS year", "theme_id")
        .distinct()
    )
    first_year = F.min("year").over(Window.partitionBy("platform", "theme_id"))
    return (
        themes.withColumn(
            "new_theme", F.when(F.col("year") == first_year, F.col("theme_id"))
        )
        .groupBy("platform", "year")
        .agg(
            F.count("theme_id").alias("theme_count"),
            F.count("new_theme").alias("new_themes"),
        )
        .withColumn(
            "platform_theme_count",
            F.sum("new_themes").over(Window.partitionBy("platform")),
        )
        .drop("new_themes")
    )


def themes_per_vendor(sales: DataFrame) -> DataFrame:
    """Count distinct themes with sales for each vendor and for the whole market."""
    vendor_themes = checkpoint(sales.select("vendor", "theme_id").distinct())
    counts = (
        vendor_themes.filter("vendor IS NOT NULL")
        .groupBy("vendor")
        .agg(F.count("*").alias("theme_count"))
    )
    return counts.withColumn(
        "market_theme_count", vendor_themes.agg(F.count_distinct("theme_id")).scalar()
    )


def estimated_products_per_theme(labelled_totals: DataFrame) -> DataFrame:
    """Return sales row counts and approximate distinct product counts (yearly and all-years) per theme and year.

    The all-years estimate merges the yearly HyperLogLog sketches, so sales are scanned only once.
    """
    yearly = labelled_totals.groupBy("theme_id", "year").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_agg("product_id", _SKETCH_BITS).alias("sketch"),
    )
    merged_sketch = F.hll_union_agg("sketch").over(Window.partitionBy("theme_id"))
    return yearly.withColumns(
        {
            "product_estimate": F.hll_sketch_estimate("sketch"),
            "all_years_estimate": F.hll_sketch_estimate(merged_sketch),
        }
    ).drop("sketch")
