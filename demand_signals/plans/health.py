"""Data quality checks for input tables: profiling, key uniqueness, referential integrity and date coverage."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_signals.functions.dates import week_end
from demand_signals.operators import profiling, quality, repair
from demand_signals.operators.columns import union_with_label
from demand_signals.operators.ranking import top_n_rows
from demand_signals.operators.signals import (
    drop_incomplete_search,
    drop_incomplete_social,
)
from demand_signals.operators.standardize import with_parsed_dates
from demand_signals.plans.delivery import Delivery
from demand_signals.session import run_concurrently
from demand_signals.sources.inputs import read_as_stored
from demand_signals.sources.schemas import (
    CALENDAR_KEY,
    DOLLARS,
    POUNDS,
    RAW_TABLES,
    SALES_MEASURES,
    SEARCH_MEASURES,
    UNITS,
)
from demand_signals.sources.warehouse import Dataset, Warehouse

# Expected unique key columns for each table.
EXPECTED_KEYS = {
    "product_sales": (CALENDAR_KEY, "product_id"),
    "search_volumes": ("search_date", "claim_id", "platform"),
    "social_posts": ("published_date", "theme_id"),
    "product_vendors": ("product_id",),
    "product_themes": ("product_id", "claim_id"),
    "themes": ("claim_name",),
    "model_panel": ("week_end", "theme_name"),
}
MEASURES = (*SALES_MEASURES, "search_volume", "total_post")


def data_health_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON health report for each of the six input tables and return summary statistics per column."""

    def build_report(raw_df: DataFrame) -> DataFrame:
        return profiling.profile_report(
            with_parsed_dates(raw_df),
            [name for name in MEASURES if name in raw_df.columns],
        )

    report_dataset = Dataset(
        "json", write_options={"ignoreNullFields": False}, partition_by=("table_name",)
    )
    warehouse = Warehouse(
        spark, output_dir, datasets={"reports/health": report_dataset}
    )
    return profiling.column_overview(
        warehouse.write(
            "reports/health", _summarize_tables(spark, data_dir, build_report)
        )
    )


def variable_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type category, non-null count, distinct count, min and max of each input column."""
    return _summarize_tables(spark, data_dir, profiling.variable_summary)


def health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input's shape and percentages of numeric columns, missing cells and duplicate rows and columns."""
    return _summarize_tables(spark, data_dir, profiling.health_summary).drop(
        "duplicate_rows"
    )


def missing_summary(
    spark: SparkSession, data_dir: str, extra_tokens: Sequence[str] = ("",)
) -> DataFrame:
    """Count missing values in each input column, also treating ``NA`` and ``extra_tokens`` as missing."""
    return _summarize_tables(
        spark, data_dir, lambda df: profiling.missing_summary(df, extra_tokens)
    )


def duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate columns within each table and count the differing rows for the other column pairs."""
    return _summarize_tables(
        spark, data_dir, profiling.duplicate_columns, (*RAW_TABLES, "model_panel")
    )


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table is unique on its expected key."""
    delivery = Delivery(spark, data_dir).check(*EXPECTED_KEYS)
    checks = {
        table: quality.key_uniqueness(delivery[table], keys)
        for table, keys in EXPECTED_KEYS.items()
    }
    return union_with_label(checks, "table_name")


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and theme IDs missing from a lookup table, which the joins would silently drop."""
    delivery = Delivery(spark, data_dir).check(*RAW_TABLES)
    products = {
        table: delivery[table].select("product_id")
        for table in ("product_vendors", "product_themes")
    }
    themes = {"themes": delivery["themes"].select("claim_id")}
    foreign_keys = {
        "product_sales": ("product_id", products),
        "product_themes": ("claim_id", themes),
        "search_volumes": ("claim_id", themes),
        "social_posts": ("theme_id", themes),
    }
    return union_with_label(
        {
            table: quality.orphan_keys(delivery[table], *fk)
            for table, fk in foreign_keys.items()
        },
        "table_name",
    )


def row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the change in row count at each cleaning step and join."""
    delivery = Delivery(spark, data_dir).check(*RAW_TABLES)
    counts = {
        "sales": quality.sales_row_counts(
            delivery["product_sales"], delivery.sales, delivery.lookups
        ),
        "search": quality.signal_row_counts(
            delivery["search_volumes"], drop_incomplete_search(delivery.search)
        ),
        "social": quality.signal_row_counts(
            delivery["social_posts"], drop_incomplete_social(delivery.social)
        ),
    }
    return union_with_label(
        {source: quality.row_loss(steps) for source, steps in counts.items()}, "source"
    )


def zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero values in sales before and after imputation, and in each platform's weekly search volume."""
    delivery = Delivery(spark, data_dir)
    stages = {
        "sales_raw": profiling.zero_counts(delivery["product_sales"], SALES_MEASURES),
        "sales_repaired": profiling.zero_counts(
            repair.imputed_totals(delivery.sales), SALES_MEASURES, "row_count"
        ),
        "weekly_search": profiling.zero_counts(delivery.weekly_search, SEARCH_MEASURES),
    }
    return union_with_label(stages, "stage")


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the imputation of zeros per product: the rate used and the repaired and unrepaired row counts."""
    return repair.audit_repair(Delivery(spark, data_dir).sales)


def first_zero_pound_rows(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the earliest ``count`` sales rows with a weight of zero."""
    sort_order = [
        F.asc_nulls_last(name) for name in (CALENDAR_KEY, "product_id", UNITS, DOLLARS)
    ]
    return top_n_rows(
        Delivery(spark, data_dir)["product_sales"].filter(f"{POUNDS} = 0"),
        sort_order,
        count,
    )


def time_granularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each source is daily, weekly or coarser, before and after weekly aggregation."""
    return quality.detect_granularity(_date_series(Delivery(spark, data_dir)))


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count date gaps by source and length, with their first and last occurrence, to reveal missed deliveries."""
    gaps = quality.date_gaps(_date_series(Delivery(spark, data_dir))).dropna()
    return gaps.groupBy("series", "gap_days").agg(
        F.count("*").alias("gap_count"),
        F.min("date").alias("first_gap_end"),
        F.max("date").alias("last_gap_end"),
    )


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of search rows by platform and of products by vendor."""
    delivery = Delivery(spark, data_dir)
    tables = {
        "platform": delivery["search_volumes"],
        "vendor": delivery["product_vendors"],
    }
    return union_with_label(
        {name: profiling.value_distribution(df, name) for name, df in tables.items()},
        "column_name",
    )


def _summarize_tables(
    spark: SparkSession,
    data_dir: str,
    summary_fn: Callable[[DataFrame], DataFrame],
    tables: Sequence[str] = RAW_TABLES,
) -> DataFrame:
    def summarize_table(table: str) -> DataFrame:
        return summary_fn(read_as_stored(spark, data_dir, table))

    summaries = run_concurrently(
        spark, [partial(summarize_table, table) for table in tables]
    )
    return union_with_label(dict(zip(tables, summaries, strict=True)), "table_name")


def _date_series(delivery: Delivery) -> dict[str, DataFrame]:
    """Return the dates in each source, parsing only the distinct raw values."""
    delivery.check("product_sales", "search_volumes", "social_posts")
    search = delivery["search_volumes"].withColumnRenamed("claim_id", "theme_id")
    social = delivery["social_posts"]

    def extract_dates(raw_df: DataFrame, column: str) -> DataFrame:
        return with_parsed_dates(raw_df.select(column).distinct()).toDF("date")

    return {
        "sales": extract_dates(delivery["product_sales"], CALENDAR_KEY),
        "search": extract_dates(search, "search_date"),
        "social": extract_dates(social, "published_date"),
        "weekly_search": extract_dates(
            drop_incomplete_search(search), "search_date"
        ).select(week_end("date")),
        "weekly_social": extract_dates(
            drop_incomplete_social(social), "published_date"
        ).select(week_end("date")),
    }
