"""Incremental ingestion and pre-load validation reports for incoming CSV files."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_signals.operators import csv_drops
from demand_signals.operators.columns import union_with_label
from demand_signals.session import run_concurrently
from demand_signals.sources.files import Location
from demand_signals.sources.inputs import read_input
from demand_signals.sources.scratch import checkpoint_to_parquet
from demand_signals.sources.versions import VersionedFolder
from demand_signals.sources.warehouse import Warehouse

LOADS_FOLDER = "ingested"
MAX_LOADS = 32


def load_drops(
    drops: DataFrame,
    datasets: Sequence[str],
    warehouse: Warehouse,
    with_unknown: bool = False,
) -> dict[str, DataFrame]:
    """Ingest new files for ``datasets`` and return the stored tables, including rows from earlier loads.

    Each load contains a typed table per dataset, a ``quarantine`` table and a ``ledger`` of ingested files. These
    are published atomically, so a partial load is never visible and no file is ingested twice.
    Active loads are compacted into one when their count reaches ``MAX_LOADS``. If ``with_unknown`` is set, files
    for datasets with no defined layout are also picked up and quarantined.
    """
    spark = warehouse.spark
    loads = warehouse.versions(LOADS_FOLDER)
    is_requested = F.col("dataset").isin(*datasets)
    is_known = F.col("dataset").isin(*csv_drops.LAYOUTS)
    new_drops = drops.filter(is_requested | ~is_known if with_unknown else is_requested)
    table_paths = _active_folders_by_table(loads)
    if "ledger" in table_paths:
        new_drops = new_drops.join(
            spark.read.parquet(*table_paths["ledger"]).select("drop_id"),
            "drop_id",
            "left_anti",
        )

    parsed_df = checkpoint_to_parquet(
        csv_drops.parse_drops(csv_drops.with_digest(new_drops), datasets)
    )
    tables = {
        **{
            dataset: csv_drops.accepted_rows(parsed_df, dataset) for dataset in datasets
        },
        "quarantine": csv_drops.rejected_rows(parsed_df),
        "ledger": parsed_df.filter("line_no = 1").select(
            "drop_id", "dataset", "received_at", "status", "digest"
        ),
    }
    if not tables.keys() <= table_paths.keys() or not parsed_df.isEmpty():
        loads.publish(partial(_write_tables, tables), delta=True)
    if len(loads.live()) >= MAX_LOADS:
        all_tables = {
            name: spark.read.parquet(*folders)
            for name, folders in _active_folders_by_table(loads).items()
        }
        loads.publish(partial(_write_tables, all_tables))
    table_paths = _active_folders_by_table(loads)
    return {
        name: spark.read.schema(df.schema).parquet(*table_paths[name])
        for name, df in tables.items()
    }


def ingest_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new sales files into a typed table and quarantine malformed records."""
    return _load(spark, data_dir, output_dir, "sales").drop("dataset")


def ingest_signal_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new search and social files into typed tables and quarantine malformed records."""
    df = _load(spark, data_dir, output_dir, "search", "social")
    return df.select(
        "drop_id", "line_no", "dataset", "signal_date", "theme_id", "platform", "amount"
    )


def ingest_lookup_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new vendor, product-theme and theme files into typed tables and quarantine malformed records."""
    df = _load(spark, data_dir, output_dir, "product_vendor", "product_theme", "theme")
    return df.select(
        "drop_id",
        "line_no",
        "dataset",
        "product_id",
        "vendor",
        "theme_id",
        "theme_name",
    )


def validate_csv_drops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a validation report showing what each file would load and which files are duplicates."""
    report_df = csv_drops.validate_drops(read_input(spark, data_dir, "csv_drops"))
    return Warehouse(spark, output_dir).write("reports/csv_validation", report_df)


def csv_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines and affected files by dataset and reason, so senders can prioritize fixes."""
    rejected_df = csv_drops.rejected_rows(
        csv_drops.parse_drops(read_input(spark, data_dir, "csv_drops"))
    )
    return rejected_df.groupBy("dataset", "reason").agg(
        F.count_distinct("drop_id").alias("file_count"),
        F.count_if(F.col("line_no") > 1).alias("line_count"),
    )


def _load(
    spark: SparkSession, data_dir: str, output_dir: str | None, *datasets: str
) -> DataFrame:
    tables = load_drops(
        read_input(spark, data_dir, "csv_drops"), datasets, Warehouse(spark, output_dir)
    )
    return union_with_label(
        {dataset: tables[dataset] for dataset in datasets}, "dataset"
    )


def _active_folders_by_table(loads: VersionedFolder) -> dict[str, list[str]]:
    """Map each table name to its folder paths across the active loads."""
    folders = defaultdict(list)
    for load in loads.live():
        for table in load.folder.subfolders():
            folders[table].append((load.folder / table).path)
    return dict(folders)


def _write_tables(tables: Mapping[str, DataFrame], folder: Location) -> None:
    run_concurrently(
        folder.spark,
        [
            partial(df.write.parquet, (folder / name).path)
            for name, df in tables.items()
        ],
    )
