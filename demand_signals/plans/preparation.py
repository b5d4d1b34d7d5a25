"""Transform the six raw inputs into the processed and merged tables used by all downstream analysis."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_signals.functions.numbers import total
from demand_signals.operators import merging, repair
from demand_signals.operators.columns import union_all
from demand_signals.operators.standardize import invalid_date_rows
from demand_signals.plans.delivery import Delivery
from demand_signals.sources.inputs import input_fingerprint
from demand_signals.sources.schemas import (
    CALENDAR_KEY,
    DOLLARS,
    MERGED_SALES,
    POUNDS,
    RAW_TABLES,
    UNITS,
)
from demand_signals.sources.warehouse import Dataset, Warehouse

_MEASURES = {"sales": POUNDS, "search": "total_search_volume", "social": "total_post"}
_LOOKUPS = ("product_vendor", "product_theme", "theme")

# Standard CSV with whitespace preserved. An unquoted empty field is null; a quoted one is an empty string.
_MERGED_SALES_CSV = Dataset(
    "csv",
    MERGED_SALES,
    write_options={
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    read_options={
        "header": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": "\0",
        "mode": "FAILFAST",
    },
)


def clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales with dates parsed and zero pounds and dollars imputed; quarantine rows with invalid dates."""
    return _write_result(
        Delivery(spark, data_dir), output_dir, "processed/sales", "quarantine/sales"
    )


def weekly_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write weekly search volume per theme, pivoted by platform; quarantine rows with invalid dates."""
    return _write_result(
        Delivery(spark, data_dir), output_dir, "processed/search", "quarantine/search"
    )


def weekly_social(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write weekly post counts per theme."""
    return _write_result(Delivery(spark, data_dir), output_dir, "processed/social")


def merge_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join cleaned sales to each product's vendors and themes, and write the result."""
    return _write_result(Delivery(spark, data_dir), output_dir, "merged/sales")


def merge_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inner join weekly search volume to the theme name lookup and write the result."""
    return _write_result(Delivery(spark, data_dir), output_dir, "merged/search")


def merge_social(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inner join weekly post counts to the theme name lookup and write the result."""
    return _write_result(Delivery(spark, data_dir), output_dir, "merged/social")


def prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Warehouse:
    """Write any processed, quarantine and merged tables that are missing or stale for these inputs."""
    delivery = Delivery(spark, data_dir).check(*RAW_TABLES)
    warehouse = Warehouse(
        spark, output_dir, input_fingerprint(spark, data_dir, RAW_TABLES)
    )
    write_prepared(delivery, warehouse)
    return warehouse


def write_prepared(delivery: Delivery, warehouse: Warehouse) -> None:
    """Write the processed and quarantine tables, then the downstream merged tables. Skip up-to-date tables."""
    warehouse.build(
        _first_stage_builders(delivery) | _csv_quarantine_builders(delivery)
    )

    def read_processed(dataset: str) -> DataFrame:
        return warehouse.read(f"processed/{dataset}")

    lookups = merging.ProductLookups(*map(read_processed, _LOOKUPS))
    warehouse.build(
        {
            "merged/sales": partial(
                merging.merge_sales, read_processed("sales"), lookups
            ),
            "merged/search": partial(
                merging.attach_theme_names, read_processed("search"), lookups.theme
            ),
            "merged/social": partial(
                merging.attach_theme_names, read_processed("social"), lookups.theme
            ),
        }
    )


def data_preparation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run or resume data preparation and return row counts and measure totals read from the written tables."""
    warehouse = prepare(spark, data_dir, output_dir)

    def summarize_table(zone: str, dataset: str) -> DataFrame:
        measure_expr = (
            f"coalesce(sum({_MEASURES[dataset]}), 0)"
            if dataset in _MEASURES
            else "NULL"
        )
        return warehouse.read(f"{zone}/{dataset}").selectExpr(
            f"'{zone}' AS zone",
            f"'{dataset}' AS dataset",
            "count(*) AS row_count",
            f"double({measure_expr}) AS measure_total",
        )

    zones = {"processed": (*_MEASURES, *_LOOKUPS), "merged": _MEASURES}
    return union_all(
        summarize_table(zone, dataset)
        for zone, datasets in zones.items()
        for dataset in datasets
    )


def export_merged_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export merged sales as CSV files with headers and return per-theme totals of the exported data."""
    warehouse = Warehouse(
        spark, output_dir, datasets={"export/merged_sales": _MERGED_SALES_CSV}
    )
    exported_df = warehouse.write(
        "export/merged_sales", Delivery(spark, data_dir).merged_sales()
    )
    return exported_df.groupBy("theme_id", "theme_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("vendor")).alias("null_vendor_rows"),
        F.count_if(F.isnull(POUNDS)).alias("null_lbs_rows"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        total(DOLLARS).alias("total_dollars"),
        total(UNITS).alias("total_units"),
        total(POUNDS).alias("total_lbs"),
    )


def _first_stage_builders(delivery: Delivery) -> dict:
    """Return a builder for each table derived directly from a single input."""
    return {
        "processed/sales": lambda: repair.repair_sales(delivery.sales),
        "processed/search": lambda: delivery.weekly_search,
        "processed/social": lambda: delivery.weekly_social,
        "processed/product_vendor": lambda: delivery.lookups.product_vendor,
        "processed/product_theme": lambda: delivery.product_theme,
        "processed/theme": lambda: delivery.theme,
        "quarantine/sales": lambda: invalid_date_rows(
            delivery["product_sales"], CALENDAR_KEY
        ),
        "quarantine/search": lambda: invalid_date_rows(
            delivery["search_volumes"], "search_date"
        ),
    }


def _csv_quarantine_builders(delivery: Delivery) -> dict:
    """Return a quarantine table builder for each CSV input opened so far."""
    malformed_dfs = delivery.malformed_lines()
    return {
        f"quarantine/malformed/{table}": partial(df.hint, "rebalance")
        for table, df in malformed_dfs.items()
    }


def _write_result(
    delivery: Delivery, output_dir: str | None, result_table: str, *extra_tables: str
) -> DataFrame:
    builders = _first_stage_builders(delivery) | {
        "merged/sales": delivery.merged_sales,
        "merged/search": lambda: delivery.merged_search,
        "merged/social": lambda: delivery.merged_social,
    }
    warehouse = Warehouse(delivery.spark, output_dir)
    warehouse.build({name: builders[name] for name in (result_table, *extra_tables)})
    warehouse.build(_csv_quarantine_builders(delivery))
    return warehouse.read(result_table)
