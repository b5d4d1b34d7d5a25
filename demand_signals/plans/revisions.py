"""Upsert sales revisions and incrementally refresh the downstream theme totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demand_signals.operators import revisions
from demand_signals.operators.merging import ProductLookups
from demand_signals.operators.standardize import invalid_date_rows
from demand_signals.plans.delivery import Delivery
from demand_signals.session import run_concurrently
from demand_signals.sources import schemas
from demand_signals.sources.inputs import input_fingerprint
from demand_signals.sources.keyed_table import KeyedTable
from demand_signals.sources.warehouse import Warehouse

_STORED_SALES_SCHEMA = StructType(
    [
        *schemas.INPUTS["product_sales"],
        *schemas.schema_of(revision_id=schemas.LONG, revised_at=schemas.TIMESTAMP),
    ]
)


def stored_sales(delivery: Delivery, warehouse: Warehouse) -> KeyedTable:
    """Return the target sales table for revision upserts.

    The table is reloaded whenever the source sales fingerprint changes. Previously applied revisions are preserved.
    """
    table = KeyedTable(
        warehouse.root / "stored/sales", revisions.SALES_KEY, _STORED_SALES_SCHEMA
    )
    load_log = warehouse.versions("stored/sales_receipts")
    fingerprint = input_fingerprint(
        delivery.spark, delivery.data_dir, ("product_sales",)
    )
    last_load = load_log.current()
    if last_load is None or last_load.label != fingerprint:
        null_revision_cols = (
            "bigint(NULL) AS revision_id",
            "timestamp(NULL) AS revised_at",
        )
        sales_df = delivery["product_sales"].selectExpr("*", *null_revision_cols)
        if table.version():
            sales_df = table.overlay(
                sales_df, table.read().filter("revision_id IS NOT NULL")
            )
        table.replace(sales_df)
        load_log.publish(
            lambda folder: (folder / "source.txt").write_text(str(delivery.data_dir)),
            fingerprint,
        )
    return table


def apply_revisions(
    sales: KeyedTable, batch_df: DataFrame, warehouse: Warehouse
) -> None:
    """Upsert revisions into the sales table. Idempotent and independent of batching or arrival order."""
    run_concurrently(
        warehouse.spark,
        [
            lambda: sales.upsert(revisions.unapplied_revisions(batch_df, sales.read())),
            lambda: warehouse.write(
                "quarantine/sales_revisions",
                invalid_date_rows(batch_df, schemas.CALENDAR_KEY),
            ),
        ],
    )


def update_theme_totals(
    sales: KeyedTable, lookups: ProductLookups, warehouse: Warehouse
) -> DataFrame:
    """Refresh the stored weekly theme totals to match the current sales version and return them.

    The totals record the sales version they were built from, so no revision is applied twice and only products
    revised since that version are recomputed. ``warehouse.stamp`` is the fingerprint of the lookup tables; a change
    triggers a full rebuild.
    """
    totals_versions = warehouse.versions("stored/theme_sales")
    target_version = sales.version()
    current = totals_versions.current()
    prefix = f"lookups-{warehouse.stamp}-sales-"
    applied_version = (
        int(current.label.removeprefix(prefix))
        if current and current.label.startswith(prefix)
        else None
    )
    if applied_version == target_version:
        return warehouse.read("stored/theme_sales")

    if (
        applied_version is None
        or (changes := sales.changes_since(applied_version)) is None
    ):
        totals_df = revisions.weekly_theme_totals(sales.read(target_version), lookups)
    else:
        stale_totals_df = warehouse.read("stored/theme_sales")
        totals_df = revisions.refresh_theme_totals(
            stale_totals_df, sales.read(applied_version), changes, lookups
        )

    published = totals_versions.publish(
        lambda folder: totals_df.write.parquet(folder.path), f"{prefix}{target_version}"
    )
    return warehouse.spark.read.schema(totals_df.schema).parquet(published.folder.path)


def upsert_sales_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected records into the sales table and return the full table."""
    delivery = Delivery(spark, data_dir).check("product_sales", "sales_revisions")
    warehouse = Warehouse(spark, output_dir)
    sales = stored_sales(delivery, warehouse)
    apply_revisions(sales, delivery["sales_revisions"], warehouse)
    return sales.read().drop("revised_at")


def refresh_theme_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply revisions, refresh the stored weekly theme totals, and compare them with the unrevised baseline."""
    delivery = Delivery(spark, data_dir).check(
        "product_sales", "sales_revisions", *schemas.LOOKUP_TABLES
    )
    warehouse = Warehouse(
        spark, output_dir, input_fingerprint(spark, data_dir, schemas.LOOKUP_TABLES)
    )
    sales = stored_sales(delivery, warehouse)
    baseline_df = _unrevised_theme_totals(delivery, sales, warehouse)
    apply_revisions(sales, delivery["sales_revisions"], warehouse)
    return revisions.compare_totals(
        baseline_df, update_theme_totals(sales, delivery.lookups, warehouse)
    )


def _unrevised_theme_totals(
    delivery: Delivery, sales: KeyedTable, warehouse: Warehouse
) -> DataFrame:
    """Return weekly theme totals before revisions, persisted so reruns and restarts report the same baseline."""

    def build_totals() -> DataFrame:
        if sales.read().filter("revision_id IS NOT NULL").isEmpty():
            return update_theme_totals(sales, delivery.lookups, warehouse)
        return revisions.weekly_theme_totals(
            delivery["product_sales"], delivery.lookups
        )

    fingerprint = input_fingerprint(
        delivery.spark, delivery.data_dir, ("product_sales", *schemas.LOOKUP_TABLES)
    )
    baseline_warehouse = Warehouse(delivery.spark, warehouse.root.path, fingerprint)
    baseline_warehouse.build({"stored/unrevised_theme_sales": build_totals})
    return baseline_warehouse.read("stored/unrevised_theme_sales")
