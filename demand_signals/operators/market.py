"""Market share and competitor metrics, measured in pounds (lbs).

The input is the merged sales, either at line level or pre-aggregated to any grain that retains a function's
grouping columns. Rows with a null vendor count towards the market total but are not attributed to a vendor.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demand_signals.functions.numbers import percent, total
from demand_signals.operators.ranking import with_position
from demand_signals.sources.schemas import POUNDS
from demand_signals.sources.scratch import checkpoint

CLIENT = "A"

# Round totals to this precision before ranking, so floating-point summation order cannot break ties.
RANKING_DECIMALS = 3


def client_pounds_expr(client: str = CLIENT) -> Column:
    """Return an expression for the pounds on client rows, and null on all other rows."""
    return F.when(F.col("vendor") == client, F.coalesce(POUNDS, F.lit(0.0)))


def share_aggregates(client: str = CLIENT) -> list[Column]:
    """Return the ``client_lbs``, ``market_lbs`` and ``share_pct`` aggregates. A client with no rows has 0 pounds."""
    client_lbs = total(client_pounds_expr(client))
    market_lbs = total(POUNDS)
    return [
        client_lbs.alias("client_lbs"),
        market_lbs.alias("market_lbs"),
        percent(client_lbs, market_lbs).alias("share_pct"),
    ]


def client_share(sales: DataFrame, client: str = CLIENT) -> DataFrame:
    """Return a single row with the client total, market total and percentage share."""
    return sales.agg(*share_aggregates(client))


def client_share_by(
    sales: DataFrame, periods: Sequence[Column | str], client: str = CLIENT
) -> DataFrame:
    """Return the client's share per period as a fraction. It is null, not 0, where the client has no rows."""
    totals = sales.groupBy(*periods).agg(
        F.sum(client_pounds_expr(client)).alias("client_lbs"),
        total(POUNDS).alias("market_lbs"),
    )
    return totals.withColumn("share", F.try_divide("client_lbs", "market_lbs"))


def vendor_shares(sales: DataFrame) -> DataFrame:
    """Return each vendor's total pounds and percentage of the overall market."""
    totals = checkpoint(_vendor_totals(sales))
    market_lbs = totals.agg(F.sum("vendor_lbs")).scalar()
    return totals.filter("vendor IS NOT NULL").withColumn(
        "share_pct", percent("vendor_lbs", market_lbs)
    )


def allocate_to_vendors(subtotals: DataFrame, product_vendor: DataFrame) -> DataFrame:
    """Allocate each product's pounds evenly to its distinct vendors, or to a null vendor if all are null."""
    vendors = product_vendor.groupBy("product_id").agg(
        F.collect_set("vendor").alias("vendors")
    )
    allocated_lbs = F.col(POUNDS) / F.greatest(F.size("vendors"), F.lit(1))
    return subtotals.join(vendors, "product_id").select(
        allocated_lbs.alias(POUNDS), F.explode_outer("vendors").alias("vendor")
    )


def compare_to_client(sales: DataFrame, client: str = CLIENT) -> DataFrame:
    """Compare each vendor's pounds with the client's, for themes where the client has sales."""
    totals = _vendor_totals(sales.filter("vendor IS NOT NULL"), "theme_name")
    comparison = _with_client_total(totals, ["theme_name"], client).filter(
        "client_lbs IS NOT NULL"
    )
    return comparison.withColumn("ratio", F.try_divide("vendor_lbs", "client_lbs"))


def close_competitors(
    sales: DataFrame, client: str = CLIENT, low: float = 0.7, high: float = 1.3
) -> DataFrame:
    """List the competitors per theme that sell between ``low`` and ``high`` times the client's pounds."""
    client_lbs = F.col("client_lbs")
    is_close = (F.col("vendor") != client) & F.col("vendor_lbs").between(
        low * client_lbs, high * client_lbs
    )
    competitors = compare_to_client(sales, client).filter(is_close)
    return competitors.groupBy("theme_name").agg(
        F.sort_array(F.collect_list("vendor")).alias("competitors")
    )


def rank_themes(sales: DataFrame) -> DataFrame:
    """Rank all themes by total pounds in descending order."""
    totals = sales.groupBy("theme_name").agg(total(POUNDS).alias("total_lbs"))
    ranked = with_position(
        totals, [F.round("total_lbs", RANKING_DECIMALS).desc(), "theme_name"]
    )
    return ranked.withColumn("position", F.col("position").cast("int"))


def client_positioning(sales: DataFrame, client: str = CLIENT) -> DataFrame:
    """Return the client's current and previous share, its rank and the top vendor per theme and ``year``."""
    keys = ["theme_name", "year"]
    vendors = _with_client_total(_vendor_totals(sales, *keys), keys, client)
    has_vendor = F.col("vendor").isNotNull()
    vendor_lbs = F.round("vendor_lbs", RANKING_DECIMALS)
    client_lbs = F.round("client_lbs", RANKING_DECIMALS)
    summary = vendors.groupBy(*keys).agg(
        F.sum("vendor_lbs").alias("market_lbs"),
        F.coalesce(F.max("client_lbs"), F.lit(0.0)).alias("client_lbs"),
        F.when(
            F.count("client_lbs") > 0,
            1 + F.count_if(has_vendor & (vendor_lbs > client_lbs)),
        ).alias("client_rank"),
        F.min(F.when(has_vendor, F.struct((-vendor_lbs).alias("behind"), "vendor")))[
            "vendor"
        ].alias("leader"),
    )
    share = percent("client_lbs", "market_lbs")
    return summary.select(
        *keys,
        "market_lbs",
        "client_lbs",
        share.alias("share_pct"),
        F.lag(share)
        .over(Window.partitionBy("theme_name").orderBy("year"))
        .alias("previous_share_pct"),
        F.col("client_rank").cast("int"),
        "leader",
    )


def _vendor_totals(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy(*keys, "vendor").agg(total(POUNDS).alias("vendor_lbs"))


def _with_client_total(
    vendor_totals: DataFrame, keys: Sequence[str], client: str
) -> DataFrame:
    client_lbs = F.max(F.when(F.col("vendor") == client, F.col("vendor_lbs")))
    return vendor_totals.withColumn(
        "client_lbs", client_lbs.over(Window.partitionBy(*keys))
    )
