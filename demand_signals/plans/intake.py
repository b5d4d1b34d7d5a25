"""Combine incoming CSV files with the raw inputs and refresh the processed and merged tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_signals.functions.numbers import total
from demand_signals.operators.additions import deduplicate_drops, insert_new_keys
from demand_signals.operators.alignment import SOURCES, Signals
from demand_signals.operators.csv_drops import LAYOUTS
from demand_signals.operators.joins import Lookup
from demand_signals.plans.delivery import Delivery
from demand_signals.plans.ingestion import LOADS_FOLDER, load_drops
from demand_signals.plans.preparation import write_prepared
from demand_signals.sources.inputs import input_fingerprint
from demand_signals.sources.schemas import RAW_TABLES
from demand_signals.sources.warehouse import Warehouse


class ExtendedDelivery(Delivery):
    """A delivery that extends the views of ``stored`` with the rows in ``ingested_tables``."""

    def __init__(self, stored: Delivery, ingested_tables: Mapping[str, DataFrame]):
        super().__init__(stored.spark, stored.data_dir)
        self._tables = stored._tables
        unique_drops = Lookup.of(deduplicate_drops(ingested_tables["ledger"]))
        csv_dfs = {
            dataset: unique_drops.join(ingested_tables[dataset], ["drop_id"])
            for dataset in LAYOUTS
        }
        searches = csv_dfs["search"].selectExpr(
            "signal_date AS day", "theme_id", "platform", "amount AS search_volume"
        )
        posts = csv_dfs["social"].selectExpr(
            "signal_date AS day", "theme_id", "amount AS total_post"
        )

        self.sales = stored.sales.unionByName(
            csv_dfs["sales"].select(*stored.sales.columns)
        )
        self.search = stored.search.unionByName(searches)
        self.social = stored.social.unionByName(posts.filter("day IS NOT NULL"))
        self.product_vendor = insert_new_keys(
            stored.product_vendor, csv_dfs["product_vendor"], ["product_id"]
        )
        self.product_theme = insert_new_keys(
            stored.product_theme, csv_dfs["product_theme"], ["product_id", "theme_id"]
        )
        self.theme = insert_new_keys(stored.theme, csv_dfs["theme"], ["theme_id"])


def apply_deliveries_job(
    spark: SparkSession, data_dir: str | Mapping, output_dir: str | None = None
) -> DataFrame:
    """Combine ``csv_drops`` with the six raw inputs, run data preparation, and aggregate the merged tables by theme.

    Sales, search and social rows are appended. Lookups are insert-only, using the latest complete row for each new
    key. Resent files are deduplicated. Rejected files and lines are written to their load's quarantine table, and the
    raw inputs are never modified.

    Each file is parsed once and its rows persist after it is removed from ``csv_drops``, so batching and arrival order
    do not affect the result. A rerun on the same inputs writes only the tables the previous run did not complete.
    """
    base_delivery = Delivery(spark, data_dir).check(*RAW_TABLES, "csv_drops")
    warehouse = Warehouse(spark, output_dir)
    ingested_tables = load_drops(
        base_delivery["csv_drops"], tuple(LAYOUTS), warehouse, with_unknown=True
    )
    warehouse.stamp = input_fingerprint(
        spark, data_dir, (*RAW_TABLES, "csv_drops"), warehouse.folder(LOADS_FOLDER).name
    )
    write_prepared(ExtendedDelivery(base_delivery, ingested_tables), warehouse)

    signals = Signals(*(warehouse.read(f"merged/{source}") for source in SOURCES))
    grouped_by_theme = signals.amounts("theme_id", "theme_name").groupBy(
        "source", "theme_id", "theme_name"
    )
    return grouped_by_theme.agg(
        F.count("*").alias("row_count"), total("amount").alias("total")
    )
