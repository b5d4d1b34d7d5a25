import math

from demand_signals.operators import growth, market, ranking
from demand_signals.plans import (
    analysis,
    analysis_sql,
    market_sql,
    preparation,
    themes_sql,
    trends_sql,
)
from demand_signals.plans.market import vendor_shares_before_themes
from demand_signals.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, assert_rows, append_parquet_files

SALES_SCHEMA = "theme_name string, vendor string, sales_lbs_value double"


def test_close_competitor_bounds_are_inclusive(table):
    lbs_by_vendor = {
        "A": 100.0,
        "C": 130.0,
        "B": 70.0,
        "D": 69.0,
        "E": 131.0,
        None: 100.0,
    }
    oat_rows = [("oat", vendor, lbs) for vendor, lbs in lbs_by_vendor.items()]
    sales = table(SALES_SCHEMA, *oat_rows, ("rye", "B", 5.0), ("rye", "C", 5.0))
    assert_rows(market.close_competitors(sales), [("oat", ["B", "C"])])
    assert_rows(
        market.close_competitors(sales, client="B"), [("oat", ["D"]), ("rye", ["C"])]
    )


def test_client_share_is_null_for_group_without_client_rows(table):
    sales = table(
        SALES_SCHEMA, ("oat", "A", None), ("oat", "B", 4.0), ("rye", "B", 5.0)
    )
    assert_rows(
        market.client_share_by(sales, ["theme_name"]),
        [("oat", 0.0, 4.0, 0.0), ("rye", None, 5.0, None)],
    )


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = ranking.with_position(
        spark.range(500).selectExpr("id * 37 % 500 AS value"), ["value"]
    )
    assert_rows(numbered_df, [(value, value + 1) for value in range(500)])


def test_top_shares_are_relative_to_top_k_total(table):
    totals = table(
        "source string, theme_name string, total double",
        *zip("ssss", "abcd", [20.0, 60.0, 20.0, 5.0]),
    )
    assert_rows(
        growth.top_shares(totals, k=2),
        [("s", 1, "b", 60.0, 75.0), ("s", 2, "a", 20.0, 25.0)],
    )


def test_growth_from_zero_ranks_first_unless_excluded(table):
    totals_by_theme = {
        "flat": [100, 150, 75],
        "fast": [10, 20, 60],
        "new": [0, 10, 20],
        "dead": [0, 0],
        "wild": [0, 5, 0, -5],
    }
    yearly_df = table(
        "source string, theme_name string, year int, total double",
        *[
            ("s", name, 2020 + 2 * i, float(x))
            for name, totals in totals_by_theme.items()
            for i, x in enumerate(totals)
        ],
    )
    expected = [
        (1, "new", math.inf),
        (2, "fast", 150.0),
        (3, "flat", 0.0),
        (4, "dead", None),
        (5, "wild", None),
    ]
    assert_rows(growth.emerging_themes(yearly_df).drop("source"), expected)
    finite_growth_df = growth.emerging_themes(yearly_df, k=2, from_zero=False).drop(
        "source"
    )
    assert_rows(finite_growth_df, [(1, "fast", 150.0), (2, "new", 100.0)])


def test_analysis_job_writes_all_outputs_from_stored_merged_tables(
    spark, awkward_dir, tmp_path
):
    preparation.prepare(spark, awkward_dir, str(tmp_path))
    scorecard = analysis.market_analysis_job(
        spark, str(tmp_path / "no raw inputs here"), str(tmp_path)
    )
    assert_matches_sql(scorecard, analysis_sql.THEME_SCORECARD, awkward_dir)
    sql_by_table = {
        "vendor_shares": market_sql.VENDOR_SHARES,
        "client_share_by_year": market_sql.CLIENT_SHARE_BY_YEAR,
        "client_share_by_month": market_sql.CLIENT_SHARE_BY_MONTH,
        "client_share_by_year_month": market_sql.CLIENT_SHARE_BY_YEAR_MONTH,
        "close_competitors": market_sql.CLOSE_COMPETITORS,
        "emerging_themes": themes_sql.EMERGING_THEMES,
        "emerging_theme_history": themes_sql.EMERGING_THEME_HISTORY,
        "seasonal_decomposition": trends_sql.SEASONAL_DECOMPOSITION,
        "monthly_panel": trends_sql.MONTHLY_SIGNAL_PANEL,
        "cross_correlations": trends_sql.CROSS_CORRELATION,
        "best_lags": trends_sql.BEST_LAG,
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(
            Warehouse(spark, str(tmp_path)).read(f"market/{name}"), sql, awkward_dir
        )


def test_vendor_shares_before_themes_do_not_double_count_sales(spark, tmp_path):
    data_dir = append_parquet_files(
        tmp_path,
        product_sales=[
            (20240106, product, 1.0, 1, 10.0) for product in (1, 2, 3, 4, 5)
        ],
        product_vendors=[
            (1, "A"),
            (1, "A"),
            (2, "B"),
            (2, None),
            (3, "A"),
            (3, "C"),
            (3, "C"),
            (4, None),
            (5, "B"),
        ],
    )
    assert_rows(
        vendor_shares_before_themes(spark, data_dir),
        [("A", 15.0, 30.0), ("B", 20.0, 40.0), ("C", 5.0, 10.0)],
    )
