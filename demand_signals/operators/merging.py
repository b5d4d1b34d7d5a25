"""Enrich sales with vendors, theme IDs and theme names (collectively, "labels").

The joins fan out: a sale is counted in full for every vendor row and theme row of its product, so a product with three
themes is counted three times. Inner joins drop sales of products with no vendor row or no match in the theme lookup.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_signals.operators import repair
from demand_signals.operators.joins import Lookup
from demand_signals.sources.schemas import SALES_MEASURES
from demand_signals.sources.scratch import checkpoint

_LABELS = ("vendor", "theme_id", "theme_name")
SUM_COLUMNS = ("row_count", *SALES_MEASURES)


@dataclass(frozen=True)
class ProductLookups:
    """The product-vendor, product-theme and theme lookup tables, with standardized column names."""

    product_vendor: DataFrame
    product_theme: DataFrame
    theme: DataFrame

    def labels(self) -> DataFrame:
        """Return each product's vendor and theme row combinations, excluding themes missing from the theme lookup."""
        named_themes = self.product_theme.join(self.theme, "theme_id")
        return self.product_vendor.join(named_themes, "product_id")

    def counted_vendors(self) -> DataFrame:
        return self.product_vendor.groupBy("product_id", "vendor").agg(
            F.expr("count(*) AS vendor_rows")
        )

    def counted_themes(self) -> DataFrame:
        return self.product_theme.groupBy("product_id", "theme_id").agg(
            F.expr("count(*) AS theme_rows")
        )


def attach_theme_names(weekly: DataFrame, theme: DataFrame) -> DataFrame:
    """Inner-join an aggregated table to the theme lookup, inserting ``theme_name`` after ``theme_id``."""
    columns = list(weekly.columns)
    columns.insert(columns.index("theme_id") + 1, "theme_name")
    return weekly.join(theme, "theme_id").select(*columns)


def merge_sales(repaired: DataFrame, lookups: ProductLookups) -> DataFrame:
    """Join each sales row to all of its labels. The lookups are combined first, so sales are joined only once."""
    enriched = Lookup.of(lookups.labels()).join(repaired, ["product_id"])
    return enriched.select(*repaired.columns, *_LABELS)


def repair_and_merge_sales(sales: DataFrame, lookups: ProductLookups) -> DataFrame:
    """Combine ``repair_sales`` and ``merge_sales``, pre-joining the rates to the labels to save a scan and a join."""
    labels_with_rates = lookups.labels().join(
        repair.product_rates(sales), "product_id", "left"
    )
    imputed = repair.impute_zero_by_rate(
        Lookup.of(labels_with_rates).join(sales, ["product_id"])
    )
    return repair.drop_zero_rows(imputed).select(*sales.columns, *_LABELS)


def label_totals(
    subtotals: DataFrame, lookups: ProductLookups, sums: Sequence[str] = SUM_COLUMNS
) -> DataFrame:
    """Return product subtotals per distinct vendor and theme ID, including IDs missing from the theme lookup."""
    enriched = subtotals.join(lookups.counted_vendors(), "product_id").join(
        lookups.counted_themes(), "product_id"
    )
    return _apply_lookup_weights(
        enriched.withColumn("copies", _copies()).drop("vendor_rows", "theme_rows"), sums
    )


def merge_totals(
    subtotals: DataFrame,
    lookups: ProductLookups,
    by: Sequence[str],
    sums: Sequence[str] = SUM_COLUMNS,
) -> DataFrame:
    """Roll up product subtotals per theme and ``by``, equivalent to aggregating the output of ``merge_sales``.

    Pre-aggregating before each join avoids skew from hot product or theme keys.
    """
    return _theme_totals(
        label_totals(subtotals, lookups, sums), lookups.theme, by, sums
    )


def repair_and_merge_daily_totals(
    sales: DataFrame,
    lookups: ProductLookups,
    by: Sequence[str] = (),
    sums: Sequence[str] = SUM_COLUMNS,
) -> DataFrame:
    """Repair and enrich ``sales``, and total the ``sums`` columns per theme, ``sale_date`` and ``by``.

    Most products have one row per date, so daily pre-aggregation saves little and sales are joined directly to labels.
    """
    lookup_counts = lookups.counted_vendors().join(
        lookups.counted_themes().filter("theme_id IS NOT NULL"), "product_id"
    )
    labels = Lookup.of(
        lookup_counts.groupBy("product_id", "theme_id", *by).agg(
            F.sum(_copies()).alias("copies")
        )
    )
    aggregate_fn = (
        _aggregate_with_broadcast_join
        if labels.is_small
        else _aggregate_with_shuffle_join
    )
    return _theme_totals(
        _apply_lookup_weights(aggregate_fn(sales, labels.rows, by, sums), sums),
        lookups.theme,
        ["sale_date", *by],
        sums,
    )


def _aggregate_with_broadcast_join(
    sales: DataFrame, labels: DataFrame, by: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Compute repaired subtotals per date, theme and ``by`` in a single scan, broadcasting the small label lookup.

    Rows that need no repair are aggregated per label. Every row is also aggregated per product with a null label;
    those subtotals provide the imputation rates and retain the few rows that need imputing.
    """
    product_ids = labels.select("product_id").distinct()
    expanded = sales.join(
        F.broadcast(labels.unionByName(product_ids, allowMissingColumns=True)),
        "product_id",
    )

    is_rate_row = F.isnull("theme_id")
    label_columns = ["theme_id", *by, "copies"]
    subtotals = checkpoint(
        _aggregate_by_date_or_product(expanded, is_rate_row, label_columns, sums)
    )

    imputed = repair.impute_zero_by_rate(
        repair.with_rates(subtotals.filter(is_rate_row).drop(*label_columns))
    )
    repaired = (
        repair.drop_zero_rows(imputed)
        .filter("sale_date IS NOT NULL")
        .join(F.broadcast(labels), "product_id")
    )
    return subtotals.filter(~is_rate_row).unionByName(
        repaired.select(*subtotals.columns)
    )


def _aggregate_with_shuffle_join(
    sales: DataFrame, labels: DataFrame, by: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Compute repaired subtotals when ``labels`` is too large to broadcast. AQE handles product skew in the join.

    Each row is aggregated twice per label, by date and by product, so only partial sums are shuffled after the join.
    The shuffle hash join uses the labels as its build side, so the much larger sales side is not sorted or spilled.
    """
    enriched = sales.join(labels.hint("shuffle_hash"), "product_id")
    expanded = enriched.withColumn("for_rate", F.expr("explode(array(true, false))"))
    subtotals = _aggregate_by_date_or_product(
        expanded, F.col("for_rate"), ["theme_id", *by, "copies"], sums
    )
    imputed = repair.impute_zero_by_rate(
        repair.with_rates(subtotals, ["product_id", "theme_id", *by])
    )
    return repair.drop_zero_rows(imputed).filter("sale_date IS NOT NULL")


def _aggregate_by_date_or_product(
    df: DataFrame, is_rate_row: Column, label: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Within each ``label`` group, aggregate rate rows by product and the ``sums`` of other non-zero rows by date.

    Rows matching ``is_rate_row`` are used to compute imputation rates, and keep their date only if they need repair.
    """
    group_keys = {
        "sale_date": F.when(~is_rate_row | repair.has_zero(), F.col("sale_date"))
    } | {c: F.col(c) for c in label}
    rate_only_columns = [
        "product_id",
        *(name for name in SALES_MEASURES if name not in sums),
    ]
    filtered = df.filter(is_rate_row | ~repair.has_zero())
    return repair.subtotals(
        filtered.withColumns(
            {c: F.when(is_rate_row, F.col(c)) for c in rate_only_columns}
        ),
        group_keys,
    )


def _copies() -> Column:
    return F.expr("vendor_rows * theme_rows")


def _apply_lookup_weights(enriched: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Multiply the ``sums`` columns by ``copies`` to account for duplicate lookup rows without join fan-out."""
    return enriched.withColumns(
        {name: F.expr(f"{name} * copies") for name in sums}
    ).drop("copies")


def _theme_totals(
    enriched: DataFrame, theme: DataFrame, by: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    totals = enriched.groupBy(*by, "theme_id").agg(
        *[F.expr(f"sum({name}) AS {name}") for name in sums]
    )
    return attach_theme_names(totals, theme)
