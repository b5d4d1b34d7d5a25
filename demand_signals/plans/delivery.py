"""Access to one delivery of input tables and the standardized views used by downstream queries."""

from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_signals.operators import merging, repair, signals, standardize
from demand_signals.operators.alignment import Signals
from demand_signals.operators.joins import Lookup
from demand_signals.session import run_concurrently
from demand_signals.sources.inputs import malformed_lines, read_input
from demand_signals.sources.schemas import LOOKUP_TABLES, RAW_TABLES


class Delivery:
    """Lazy views of the tables in ``data_dir``. Each table is loaded and validated on first access.

    If ``themes`` is given, the views are filtered to those theme names, and sales to those themes' products.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | Mapping, themes: Sequence[str] = ()
    ):
        self.spark, self.data_dir = spark, data_dir
        self.themes = [themes] if isinstance(themes, str) else list(themes)
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        """Return the raw input table."""
        if table not in self._tables:
            self._tables[table] = read_input(self.spark, self.data_dir, table)
        return self._tables[table]

    def check(self, *tables: str) -> "Delivery":
        """Load and validate ``tables`` concurrently, so that invalid input fails a job before it writes output."""
        run_concurrently(
            self.spark,
            [
                partial(self.__getitem__, table)
                for table in tables
                if table not in self._tables
            ],
        )
        return self

    def malformed_lines(self) -> dict[str, DataFrame]:
        """Return the malformed lines dropped from each CSV table loaded so far."""
        rejected = {
            table: malformed_lines(self.spark, self.data_dir, table)
            for table in self._tables
        }
        return {table: lines for table, lines in rejected.items() if lines is not None}

    @cached_property
    def sales(self) -> DataFrame:
        raw_sales = self["product_sales"]
        if self.themes:
            product_lookup = Lookup.of(
                self.product_theme.select("product_id").distinct()
            )
            raw_sales = product_lookup.join(raw_sales, ["product_id"], "left_semi")
        return standardize.dated_sales(raw_sales)

    @cached_property
    def search(self) -> DataFrame:
        return self._of_chosen_themes(standardize.dated_search(self["search_volumes"]))

    @cached_property
    def social(self) -> DataFrame:
        return self._of_chosen_themes(standardize.dated_social(self["social_posts"]))

    @cached_property
    def theme(self) -> DataFrame:
        all_themes = standardize.theme(self["themes"])
        return (
            all_themes.filter(F.col("theme_name").isin(self.themes))
            if self.themes
            else all_themes
        )

    @cached_property
    def product_vendor(self) -> DataFrame:
        return standardize.product_vendor(self["product_vendors"])

    @cached_property
    def product_theme(self) -> DataFrame:
        return self._of_chosen_themes(standardize.product_theme(self["product_themes"]))

    @cached_property
    def lookups(self) -> merging.ProductLookups:
        self.check(*LOOKUP_TABLES)
        return merging.ProductLookups(
            self.product_vendor, self.product_theme, self.theme
        )

    @cached_property
    def weekly_search(self) -> DataFrame:
        return signals.weekly_search(self.search)

    @cached_property
    def weekly_social(self) -> DataFrame:
        return signals.weekly_social(self.social)

    @cached_property
    def merged_search(self) -> DataFrame:
        return merging.attach_theme_names(self.weekly_search, self.theme)

    @cached_property
    def merged_social(self) -> DataFrame:
        return merging.attach_theme_names(self.weekly_social, self.theme)

    def signal_themes(self) -> list[DataFrame]:
        """Return the known themes in the search data and in the social data, skipping the weekly aggregation."""
        signal_dfs = signals.drop_incomplete_search(
            self.search
        ), signals.drop_incomplete_social(self.social)
        return [
            merging.attach_theme_names(df.select("theme_id").distinct(), self.theme)
            for df in signal_dfs
        ]

    def merged_sales(self) -> DataFrame:
        """Return repaired row-level sales joined to each of their vendors and themes."""
        self.check("product_sales", *LOOKUP_TABLES)
        return merging.repair_and_merge_sales(self.sales, self.lookups)

    def merged_totals(self, *group_by: str) -> DataFrame:
        """Sum sales by theme and any of ``vendor``, ``year`` and ``month``; much cheaper than via ``merged_sales``."""
        self.check("product_sales", *LOOKUP_TABLES)
        periods = {
            name: F.expr(f"{name}(sale_date)")
            for name in group_by
            if name in ("year", "month")
        }
        return merging.merge_totals(
            repair.repaired_totals(self.sales, periods), self.lookups, group_by
        )

    def daily_totals(
        self, *group_by: str, sums: Sequence[str] = merging.SUM_COLUMNS
    ) -> DataFrame:
        """Aggregate the ``sums`` columns of ``merged_sales`` by theme, date and optionally ``vendor``."""
        return merging.repair_and_merge_daily_totals(
            self.sales, self.lookups, group_by, sums
        )

    def signals(self, *group_by: str) -> Signals:
        """Return the three merged sources, with sales summed by theme, date and optionally ``vendor``."""
        self.check(*RAW_TABLES)
        return Signals(
            self.daily_totals(*group_by), self.merged_search, self.merged_social
        )

    def yearly_signals(self) -> Signals:
        """Return a cheaper ``signals`` for yearly analysis, with sales summed by year and dated January 1."""
        self.check(*RAW_TABLES)
        sales = self.merged_totals("year").withColumn(
            "sale_date", F.expr("make_date(year, 1, 1)")
        )
        return Signals(sales, self.merged_search, self.merged_social)

    @cached_property
    def _chosen_ids(self) -> Lookup:
        return Lookup.of(self.theme.select("theme_id"))

    def _of_chosen_themes(self, df: DataFrame) -> DataFrame:
        return (
            self._chosen_ids.join(df, ["theme_id"], "left_semi").select(*df.columns)
            if self.themes
            else df
        )
