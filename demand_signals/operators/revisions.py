"""Late-arriving sales corrections. Each revision is the full replacement total for one product and week."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_signals.functions.dates import date_from_key, week_end
from demand_signals.operators import repair
from demand_signals.operators.columns import union_with_label
from demand_signals.operators.joins import Lookup
from demand_signals.operators.merging import ProductLookups, label_totals
from demand_signals.operators.standardize import dated_sales
from demand_signals.sources.schemas import CALENDAR_KEY, POUNDS, SALES_MEASURES

SALES_KEY = (CALENDAR_KEY, "product_id")
THEME_WEEK_KEY = ("week_end", "theme_id")

_TOTAL_COLUMNS = ("row_count", "weighed_rows", "pounds")

# Stored pounds are incrementally updated indefinitely, so use a decimal to avoid accumulating floating-point error.
_POUNDS_DECIMAL_TYPE = "decimal(38, 12)"


def dated_revisions(revisions_df: DataFrame) -> DataFrame:
    """Keep the revisions whose calendar key is a valid date."""
    return revisions_df.filter(date_from_key(CALENDAR_KEY).isNotNull())


def latest_revisions(
    revisions_df: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return the latest revision for each product and week, breaking ties by highest ``revision_id``."""
    latest = F.max(F.struct("revised_at", "revision_id", *SALES_MEASURES)).alias(
        "latest"
    )
    return (
        revisions_df.groupBy(*SALES_KEY)
        .agg(latest, *extra_aggs)
        .select("*", "latest.*")
        .drop("latest")
    )


def unapplied_revisions(
    revisions_df: DataFrame, stored_sales_df: DataFrame
) -> DataFrame:
    """Return the latest revision for each product and week, if newer than any applied to the stored sales."""
    applied_df = stored_sales_df.filter("revision_id IS NOT NULL")
    applied_df = applied_df.selectExpr(
        *SALES_KEY, "struct(revised_at, revision_id) AS applied"
    )
    latest_df = latest_revisions(dated_revisions(revisions_df)).join(
        applied_df, list(SALES_KEY), "left"
    )
    return latest_df.filter(
        "applied IS NULL OR struct(revised_at, revision_id) > applied"
    ).drop("applied")


def weekly_theme_totals(sales_df: DataFrame, lookups: ProductLookups) -> DataFrame:
    """Return the joined sales row count, count of rows with a weight, and total pounds per week and theme."""
    return _aggregate_by_theme_week(
        repair.repaired_totals(dated_sales(sales_df), {"day": F.col("sale_date")}),
        lookups,
    )


def refresh_theme_totals(
    totals_df: DataFrame,
    sales_df: DataFrame,
    changes_df: DataFrame,
    lookups: ProductLookups,
) -> DataFrame:
    """Incrementally update the ``weekly_theme_totals`` of ``sales_df`` with the revised rows in ``changes_df``.

    A revision replaces rows and changes their product's imputation rate, so only the replaced rows and that
    product's rows with a zero are retracted and reapplied. Its other rows only contribute to the rate and are
    aggregated without a date. The ``only`` column marks rows that exist only before or only after the changes.
    """
    revised_df = dated_sales(changes_df)
    replaced_keys = Lookup.of(
        revised_df.selectExpr("sale_date", "product_id", "'before' AS only")
    )
    affected_df = replaced_keys.join(
        filter_sales_by_products(sales_df, replaced_keys.rows),
        ["sale_date", "product_id"],
        "left",
    )
    affected_df = affected_df.unionByName(revised_df.withColumn("only", F.lit("after")))

    day_if_affected = F.when(
        F.col("only").isNotNull() | repair.has_zero(), F.col("sale_date")
    )
    subtotals_df = repair.subtotals(
        affected_df, {"day": day_if_affected, "only": F.col("only")}
    )
    states_df = subtotals_df.withColumn(
        "state", F.expr("explode(array('before', 'after'))")
    ).filter("nvl(only, state) = state")
    repaired_df = repair.drop_zero_rows(
        repair.impute_zero_by_rate(
            repair.with_rates(states_df, ["product_id", "state"])
        )
    )

    signed_columns = {
        name: F.expr(f"IF(state = 'before', -{name}, {name})")
        for name in ("row_count", POUNDS)
    }
    deltas_df = _aggregate_by_theme_week(
        repaired_df.filter("day IS NOT NULL").withColumns(signed_columns), lookups
    )
    grouped_totals = totals_df.unionByName(deltas_df).groupBy(*THEME_WEEK_KEY)
    return grouped_totals.agg(
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    ).filter("row_count > 0")


def filter_sales_by_products(sales_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return the dated sales rows whose ``product_id`` is in ``products_df``, which can be of any size."""
    product_lookup = Lookup.of(products_df.select("product_id").distinct())
    return dated_sales(product_lookup.join(sales_df, ["product_id"], "left_semi"))


def compare_totals(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two snapshots of ``weekly_theme_totals``. Pounds are null where a snapshot has no rows."""
    states = {"before": before_df, "after": after_df}
    pounds_sql = "IF(weighed_rows > 0, double(pounds), 0D)"
    return (
        union_with_label(states, "state")
        .groupBy(*THEME_WEEK_KEY)
        .agg(
            *[
                F.expr(f"sum(IF(state = '{state}', row_count, 0)) AS rows_{state}")
                for state in states
            ],
            *[
                F.expr(f"sum(IF(state = '{state}', {pounds_sql}, NULL)) AS lbs_{state}")
                for state in states
            ],
        )
    )


def _aggregate_by_theme_week(
    subtotals_df: DataFrame, lookups: ProductLookups
) -> DataFrame:
    return (
        label_totals(subtotals_df, lookups)
        .groupBy(week_end("day").alias("week_end"), "theme_id")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr(f"sum(IF({POUNDS} IS NULL, 0, row_count)) AS weighed_rows"),
            F.expr(f"sum(CAST(nvl({POUNDS}, 0) AS {_POUNDS_DECIMAL_TYPE})) AS pounds"),
        )
        .join(lookups.theme, "theme_id", "left_semi")
    )
