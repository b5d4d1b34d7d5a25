"""Tests that compare the report for selected themes with the reference SQL results for all themes."""

import pyarrow.compute as pc
import pytest

from demand_signals.plans import trends_sql
from demand_signals.plans.theme_report import theme_report_job
from demand_signals.sources.warehouse import Warehouse
from tests.support import assert_rows, collect_rows, run_sql

SQL_BY_TABLE = {
    "seasonal_decomposition": trends_sql.SEASONAL_DECOMPOSITION,
    "monthly_panel": trends_sql.MONTHLY_SIGNAL_PANEL,
    "cross_correlations": trends_sql.CROSS_CORRELATION,
    "best_lags": trends_sql.BEST_LAG,
}


def test_each_run_overwrites_report_with_requested_themes(spark, awkward_dir, tmp_path):
    def run_and_verify_report(themes) -> dict[str, tuple]:
        summary = {
            row[0]: row
            for row in collect_rows(
                theme_report_job(spark, awkward_dir, str(tmp_path), themes)
            )
        }
        for name, sql in SQL_BY_TABLE.items():
            expected = run_sql(sql, awkward_dir).filter(
                pc.field("theme_name").isin(list(summary))
            )
            assert expected.num_rows
            assert_rows(
                Warehouse(spark, str(tmp_path)).read(f"theme_report/{name}"),
                collect_rows(expected),
            )
        return summary

    summary_by_theme = run_and_verify_report(
        ["oat crunch", "crème 🌿", "oat crunch", "Oat crunch", "never sold"]
    )
    expected_statuses = {
        "oat crunch": "common",
        "crème 🌿": "common",
        "Oat crunch": "unknown",
        "never sold": "not_common",
    }
    assert {name: row[1] for name, row in summary_by_theme.items()} == expected_statuses
    assert (
        set(summary_by_theme["never sold"][2:])
        == set(summary_by_theme["Oat crunch"][2:])
        == {None}
    )
    assert_rows(
        run_and_verify_report("oat crunch").values(), [summary_by_theme["oat crunch"]]
    )


def test_report_requires_at_least_one_theme(spark, awkward_dir):
    with pytest.raises(ValueError, match="at least one theme"):
        theme_report_job(spark, awkward_dir, themes=[])
