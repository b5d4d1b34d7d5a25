"""Data quality checks for key uniqueness, referential integrity, row counts and date granularity."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demand_signals.functions.numbers import percent, total
from demand_signals.operators.columns import union_with_label, union_all
from demand_signals.operators.joins import Lookup
from demand_signals.operators.merging import ProductLookups
from demand_signals.operators.repair import has_zero, imputed_totals
from demand_signals.sources.literals import create_literal_df


class DuplicateKeyError(ValueError):
    """Raised when key columns do not uniquely identify every row."""


def key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of uniqueness metrics for ``keys``. A null in any key column fails the uniqueness check."""
    not_null_sql = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    key_counts_df = df.groupBy(*keys).agg(
        F.expr("count(*) AS _rows"), F.expr(f"{not_null_sql} AS _whole")
    )
    return key_counts_df.selectExpr(
        "coalesce(sum(_rows), 0) AS row_count",
        "coalesce(sum(IF(_whole, 0, _rows)), 0) AS null_key_rows",
        "count_if(_whole) AS key_count",
        "count_if(_whole AND _rows > 1) AS repeated_keys",
        "coalesce(max(IF(_whole, _rows, 0)), 0) AS largest_group",
    ).withColumn("is_unique", F.expr("key_count = row_count"))


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` unless ``keys`` uniquely identify every row."""
    metrics = key_uniqueness(df, keys).first()
    if not metrics.is_unique:
        raise DuplicateKeyError(
            f"{metrics.row_count} rows have only {metrics.key_count} values of {', '.join(keys)}"
        )


def orphan_keys(
    df: DataFrame, foreign_key: str, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``foreign_key`` values missing from each lookup, with their row counts.

    Each lookup is a single column of IDs. Rows are aggregated before the join, so a hot key is joined only once.
    """
    id_counts_df = (
        df.groupBy(F.col(foreign_key).alias("missing_id"))
        .agg(F.count("*").alias("row_count"))
        .dropna()
    )
    lookup_ids = {
        name: lookup.toDF("missing_id").distinct() for name, lookup in lookups.items()
    }
    return union_with_label(
        {
            name: id_counts_df.join(lookup_ids[name], "missing_id", "left_anti")
            for name in lookup_ids
        },
        "lookup_name",
    )


def row_loss(counts_df: DataFrame) -> DataFrame:
    """Unpivot a row of successive counts, each named after the step that produced it, into row loss per step."""
    steps = [
        f"'{after}', `{before}`, `{after}`"
        for before, after in pairwise(counts_df.columns)
    ]
    steps_df = counts_df.selectExpr(
        f"stack({len(steps)}, {', '.join(steps)}) AS (step, rows_before, rows_after)"
    )
    return steps_df.withColumn(
        "lost_pct", percent(F.expr("rows_before - rows_after"), "rows_before")
    )


def sales_row_counts(
    stored_df: DataFrame, dated_df: DataFrame, lookups: ProductLookups
) -> DataFrame:
    """Count the sales rows left after each step, multiplying per-key counts instead of joining the sales."""
    matched_themes_df = Lookup.of(lookups.theme.select("theme_id")).join(
        lookups.product_theme, ["theme_id"]
    )
    counts_df = union_all(
        [
            imputed_totals(dated_df).select(
                "product_id",
                F.col("row_count").alias("dated"),
                F.when(~has_zero(), F.col("row_count")).alias("kept"),
            ),
            lookups.product_vendor.selectExpr("product_id", "1 AS vendor_rows"),
            lookups.product_theme.selectExpr("product_id", "1 AS theme_rows"),
            matched_themes_df.selectExpr("product_id", "1 AS listed_rows"),
        ]
    )
    product_counts_df = counts_df.groupBy("product_id").agg(
        *[F.sum(name).alias(name) for name in counts_df.columns[1:]]
    )
    steps = {
        "dates": "dated",
        "zeros": "kept",
        "vendors": "kept * vendor_rows",
        "themes": "kept * vendor_rows * theme_rows",
        "names": "kept * vendor_rows * listed_rows",
    }
    return _with_stored_count(
        stored_df,
        product_counts_df.agg(
            *[total(F.expr(count_sql)).alias(step) for step, count_sql in steps.items()]
        ),
    )


def signal_row_counts(stored_df: DataFrame, complete_df: DataFrame) -> DataFrame:
    """Count the search or social rows left after dropping incomplete rows, and then after deduplication."""
    distinct_df = complete_df.groupBy(*complete_df.columns).count()
    return _with_stored_count(
        stored_df,
        distinct_df.agg(
            total("count").alias("incomplete"), F.count("*").alias("repeats")
        ),
    )


def date_gaps(series: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct dates of each named single-column DataFrame, with the days since the previous date."""
    dates_df = (
        union_with_label(
            {name: df.toDF("date") for name, df in series.items()}, "series"
        )
        .dropna()
        .distinct()
    )
    previous_date = F.lag("date").over(Window.partitionBy("series").orderBy("date"))
    return dates_df.withColumn("gap_days", F.datediff("date", previous_date))


def detect_granularity(series: Mapping[str, DataFrame]) -> DataFrame:
    """Infer each series' granularity from its mean date gap. One missing week makes a weekly series ``unknown``."""
    gaps_df = date_gaps(series)
    series_names_df = create_literal_df(
        gaps_df.sparkSession, [(name,) for name in series], "series string"
    )
    granularity_sql = """CASE
        WHEN mean_gap_days = 1 THEN 'daily'
        WHEN mean_gap_days = 7 THEN 'weekly'
        WHEN mean_gap_days BETWEEN 28 AND 31 THEN 'monthly'
        WHEN mean_gap_days BETWEEN 90 AND 92 THEN 'quarterly'
        WHEN mean_gap_days >= 365 THEN 'yearly'
        ELSE 'unknown' END"""
    return (
        union_all([gaps_df, series_names_df])
        .groupBy("series")
        .agg(
            F.count("date").alias("date_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.avg("gap_days").alias("mean_gap_days"),
            F.stddev_samp("gap_days").alias("stddev_gap_days"),
        )
        .withColumn("granularity", F.expr(granularity_sql))
    )


def _with_stored_count(stored_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    return counts_df.select(stored_df.agg(F.count("*")).scalar().alias("stored"), "*")
