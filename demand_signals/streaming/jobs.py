"""Streaming jobs. Each maintains a table under ``streams/`` and returns it when the stream terminates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_signals.functions.dates import date_from_key
from demand_signals.functions.numbers import percent, total
from demand_signals.modelling.metrics import mape, rmse
from demand_signals.modelling.store import load_model
from demand_signals.operators import revisions, signals
from demand_signals.operators.market import CLIENT, share_aggregates
from demand_signals.operators.merging import ProductLookups, merge_totals
from demand_signals.operators.repeats import deduplicate
from demand_signals.operators.revisions import THEME_WEEK_KEY
from demand_signals.operators.standardize import (
    dated_sales,
    dated_search,
    dated_social,
    invalid_date_rows,
)
from demand_signals.plans.delivery import Delivery
from demand_signals.plans.scoring import (
    KEY_DRIVER_MODEL,
    ensure_key_driver_model,
    scored_rows,
)
from demand_signals.sources.schemas import (
    CALENDAR_KEY,
    DATE,
    DOUBLE,
    LONG,
    POUNDS,
    SALES_MEASURES,
    TEXT,
    schema_of,
)
from demand_signals.sources.warehouse import Warehouse
from demand_signals.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

_THEME_MONTH_KEY = ("month_end", "theme_id")
_SHARES_SCHEMA = schema_of(
    month_end=DATE,
    theme_id=LONG,
    theme_name=TEXT,
    client_lbs=DOUBLE,
    market_lbs=DOUBLE,
    share_pct=DOUBLE,
)


def stream_weekly_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain weekly search volumes from daily records, handling late and duplicate data."""
    job = StreamJob("weekly_search", data_dir, Warehouse(spark, output_dir), pace)
    return job.keep_current(
        signals.weekly_search(dated_search(job.arriving("search_volumes"))),
        THEME_WEEK_KEY,
    )


def stream_weekly_social(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain weekly post counts from daily records, handling late and duplicate data."""
    job = StreamJob("weekly_social", data_dir, Warehouse(spark, output_dir), pace)
    return job.keep_current(
        signals.weekly_social(dated_social(job.arriving("social_posts"))),
        THEME_WEEK_KEY,
    )


def stream_signal_alignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Align the search and social streams by week and theme, regardless of the lag between them."""
    job = StreamJob("aligned_signals", data_dir, Warehouse(spark, output_dir), pace)
    search_df = dated_search(job.arriving("search_volumes"))
    social_df = dated_social(job.arriving("social_posts"))
    aligned_df = signals.weekly_search_and_social(search_df, social_df)
    measures = ("google_search_volume", "total_search_volume", "total_post")
    return job.keep_current(
        aligned_df.select(*THEME_WEEK_KEY, *measures), THEME_WEEK_KEY
    )


def stream_client_share(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    client: str = CLIENT,
) -> DataFrame:
    """Maintain the client's monthly market share per theme, using reported pounds without imputation.

    Each micro-batch is pre-aggregated by product before the lookup joins, which a stream-static join cannot do,
    and is then added to the stored totals.
    """
    job = StreamJob("client_share", data_dir, Warehouse(spark, output_dir), pace)
    lookups = Delivery(spark, data_dir).lookups
    share_table = job.table(_THEME_MONTH_KEY, _SHARES_SCHEMA)

    def upsert_batch(sales_df: DataFrame, batch_id: int) -> None:
        share_table.upsert(
            _add_stored_totals(
                share_table.read(), _monthly_shares(sales_df, lookups, client)
            ),
            batch_id,
        )

    job.on_each_batch(dated_sales(job.arriving("product_sales")), upsert_batch)
    job.run()
    return share_table.read()


def stream_sales_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest revision for each product and week, and quarantine revisions without a valid date."""
    job = StreamJob("latest_revisions", data_dir, Warehouse(spark, output_dir), pace)
    revisions_df = job.arriving("sales_revisions")
    job.append("quarantine", invalid_date_rows(revisions_df, CALENDAR_KEY))

    deduplicated_df = deduplicate(
        revisions.dated_revisions(revisions_df), ["revision_id"]
    )
    latest_df = revisions.latest_revisions(
        deduplicated_df, [F.count("*").alias("revision_count")]
    ).select(
        date_from_key(CALENDAR_KEY).alias("sale_date"),
        "product_id",
        "revision_id",
        "revised_at",
        *SALES_MEASURES,
        "revision_count",
    )
    return job.keep_current(latest_df, ("sale_date", "product_id"))


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score incoming panel rows with the saved key-driver model and track weekly error metrics.

    If ``output_dir`` has no saved model, one is trained on the rows available before the stream starts.
    """
    warehouse = Warehouse(spark, output_dir)
    ensure_key_driver_model(warehouse, data_dir)
    job = StreamJob("scoring", data_dir, warehouse, pace)
    scored_df = scored_rows(
        load_model(warehouse, KEY_DRIVER_MODEL), job.arriving("model_panel")
    )
    job.append("rows", scored_df)

    weekly_metrics_df = scored_df.groupBy("week_end").agg(
        F.count("*").alias("row_count"),
        F.count("prediction").alias("scored_rows"),
        total("prediction").alias("predicted_lbs"),
        rmse(),
        mape(),
    )
    return job.keep_current(weekly_metrics_df, ("week_end",))


def _monthly_shares(
    sales_df: DataFrame, lookups: ProductLookups, client: str
) -> DataFrame:
    grouped = sales_df.groupBy("product_id", F.last_day("sale_date").alias("month_end"))
    theme_totals_df = merge_totals(
        grouped.agg(F.sum(POUNDS).alias(POUNDS)),
        lookups,
        ["month_end", "vendor"],
        [POUNDS],
    )
    return theme_totals_df.groupBy(*_THEME_MONTH_KEY, "theme_name").agg(
        *share_aggregates(client)
    )


def _add_stored_totals(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Add the stored pounds to each month and theme in ``batch_df`` and recompute its share."""
    combined_df = batch_df.withColumn("changed", F.lit(True)).unionByName(
        stored_df.withColumn("changed", F.lit(False))
    )
    totals_df = combined_df.groupBy(*_THEME_MONTH_KEY).agg(
        F.bool_or("changed").alias("changed"),
        F.max_by("theme_name", "changed").alias("theme_name"),
        F.sum("client_lbs").alias("client_lbs"),
        F.sum("market_lbs").alias("market_lbs"),
    )
    return totals_df.filter("changed").withColumn(
        "share_pct", percent("client_lbs", "market_lbs")
    )
