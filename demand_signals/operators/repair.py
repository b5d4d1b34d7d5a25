"""Imputation of unreported sales pounds and dollars, which arrive as zero.

A product's per-unit rate is the measure's total divided by total units, both computed over rows where the measure
is not zero. Each zero is replaced by that rate times the row's units, and rows that remain zero are dropped.

``repair_sales`` returns the repaired rows. ``repaired_totals`` computes their sums in one scan without
materializing them, and is used by the aggregate queries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_signals.operators.joins import Lookup
from demand_signals.sources.schemas import DOLLARS, POUNDS, SALES_MEASURES, UNITS

REPAIRED_MEASURES = (DOLLARS, POUNDS)


def has_zero() -> Column:
    """Return a predicate that is true if a row's dollars or pounds are zero. Null does not count as zero."""
    return F.expr(" OR ".join(f"{measure} <=> 0" for measure in REPAIRED_MEASURES))


def product_rates(sales: DataFrame) -> DataFrame:
    """Compute dollars and pounds per unit for the products that have a zero to impute."""
    rates_df = sales.groupBy("product_id").agg(
        F.bool_or(has_zero()).alias("needed"), *_rates()
    )
    return rates_df.filter("needed").drop("needed")


def impute_zero_by_rate(with_rates_df: DataFrame) -> DataFrame:
    """Replace zero measures with the product's rate times units, then drop the rate columns."""
    imputed_columns = {
        m: F.expr(f"IF({m} = 0, nvl({m}_rate, 0) * {UNITS}, {m})")
        for m in REPAIRED_MEASURES
    }
    return with_rates_df.withColumns(imputed_columns).drop(
        *[f"{measure}_rate" for measure in REPAIRED_MEASURES]
    )


def drop_zero_rows(imputed_df: DataFrame) -> DataFrame:
    """Drop rows whose dollars or pounds are still zero after imputation."""
    return imputed_df.filter(~has_zero())


def repair_sales(sales: DataFrame) -> DataFrame:
    """Return the repaired sales rows. Only the few with a zero are joined to the rates; the rest avoid a shuffle."""
    with_rates_df = Lookup.of(product_rates(sales)).join(
        sales.filter(has_zero()), ["product_id"]
    )
    return sales.filter(~has_zero()).unionByName(
        drop_zero_rows(impute_zero_by_rate(with_rates_df))
    )


def subtotals(sales: DataFrame, by: Mapping[str, Column] | None = None) -> DataFrame:
    """Sum and count (``row_count``) sales rows, grouped by product, ``by`` and the sign of each measure.

    A subtotal is zero or null only if all its rows are, and imputation is linear in units, so imputing a
    subtotal equals summing its imputed rows. ``by`` should be a calendar period, which reduces each product to
    a few rows per period regardless of its input row count.
    """
    periods = [value.alias(name) for name, value in (by or {}).items()]
    signs_sql = " + ".join(
        f"{4**n} * nvl(int(signum({measure})), 2)"
        for n, measure in enumerate(SALES_MEASURES)
    )
    return (
        sales.groupBy("product_id", *periods, F.expr(f"{signs_sql} AS signs"))
        .agg(
            F.expr("count(*) AS row_count"),
            *[F.expr(f"sum({m}) AS {m}") for m in SALES_MEASURES],
        )
        .drop("signs")
    )


def with_rates(
    subtotals_df: DataFrame, keys: Sequence[str] = ("product_id",)
) -> DataFrame:
    """Add per-unit rates to ``subtotals`` output, computed over a window partitioned by ``keys``."""
    return subtotals_df.select("*", *_rates(f"OVER (PARTITION BY {', '.join(keys)})"))


def imputed_totals(
    sales: DataFrame, by: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the ``subtotals`` after imputation, including those that remain zero."""
    return impute_zero_by_rate(with_rates(subtotals(sales, by)))


def repaired_totals(
    sales: DataFrame, by: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the ``subtotals`` after imputation, excluding those that remain zero."""
    return drop_zero_rows(imputed_totals(sales, by))


def repair_sales_for_daily_totals(sales: DataFrame) -> DataFrame:
    """Union non-zero rows, unshuffled, with repaired subtotals of the rest. Daily sums match ``repair_sales``."""
    subtotals_df = repaired_totals(
        sales, {"sale_date": F.when(has_zero(), F.col("sale_date"))}
    )
    nonzero_df = sales.filter(~has_zero()).withColumn("row_count", F.lit(1))
    return nonzero_df.unionByName(subtotals_df.filter("sale_date IS NOT NULL"))


def audit_repair(sales: DataFrame) -> DataFrame:
    """Report the rate and the imputed, still-zero and null row counts for each product and measure with zeros."""
    stack_args = ", ".join(
        f"'{measure}', {measure}, {measure}_rate" for measure in REPAIRED_MEASURES
    )
    zeros_df = (
        with_rates(subtotals(sales))
        .selectExpr(
            "*",
            f"stack({len(REPAIRED_MEASURES)}, {stack_args}) AS (measure, reported, rate)",
        )
        .filter("reported = 0")
        .withColumn("added", F.expr(f"rate * {UNITS}"))
    )
    return zeros_df.groupBy("product_id", "measure", "rate").agg(
        F.expr("sum(row_count) AS zero_rows"),
        F.expr("sum(IF(added != 0, row_count, 0)) AS repaired_rows"),
        F.expr("sum(IF(added = 0, row_count, 0)) AS still_zero_rows"),
        F.expr("sum(IF(added IS NULL, row_count, 0)) AS unknown_rows"),
        F.expr("coalesce(sum(added), 0) AS added_total"),
    )


def _rates(over_clause: str = "") -> list[Column]:
    def build_rate_expr(measure: str) -> Column:
        reported_units = f"sum(IF({measure} <=> 0, NULL, {UNITS})) {over_clause}"
        return F.expr(
            f"nvl(try_divide(sum({measure}) {over_clause}, {reported_units}), 0) AS {measure}_rate"
        )

    return [build_rate_expr(measure) for measure in REPAIRED_MEASURES]
