import json
import math
from datetime import date, timedelta
from pathlib import Path

import pytest

from demand_signals.operators import columns, profiling, quality
from demand_signals.plans import health
from demand_signals.sources.schemas import RAW_TABLES
from tests.support import assert_rows


@pytest.fixture(scope="module")
def oddities(table):
    return table(
        "`it's id` bigint, x double, same double, note string, day date",
        (2**62, 1.0, 1.0, "NA", date(2024, 1, 2)),
        (2**62, 1.0, 1.0, "NA", date(2024, 1, 2)),
        (2**62 + 1, math.nan, None, "?", None),
        (None, 3.0, 3.0, "", date(2023, 5, 6)),
    )


def test_variable_summary_counts_distinct_large_ids_without_precision_loss(oddities):
    summary = {
        row.column_name: tuple(row)[1:]
        for row in profiling.variable_summary(oddities).collect()
    }
    assert summary["it's id"][:3] == ("numeric", 3, 2)
    assert summary["x"] == ("numeric", 3, 2, 1.0, 3.0, None, None)
    assert summary["note"] == ("text", 4, 3, None, None, "", "NA")
    assert summary["day"] == ("date", 3, 2, None, None, "2023-05-06", "2024-01-02")


def test_missing_summary_accepts_extra_tokens(oddities):
    summary = profiling.missing_summary(
        oddities.select("x", "note"), extra_tokens=["?", "can't \\ say"]
    )
    assert_rows(summary, [("x", 1, 0, 25.0), ("note", 0, 3, 75.0)])


def test_health_and_duplicate_columns_treat_nan_as_null(oddities):
    assert_rows(profiling.duplicate_columns(oddities), [("x", "same", 0, True)])
    assert_rows(profiling.health_summary(oddities), [(4, 5, 80.0, 30.0, 1, 25.0, 20.0)])


def test_skewness_and_kurtosis_are_bias_corrected(table):
    df = table(
        "x bigint, few bigint, flat double",
        *zip([1, 2, 3, 4, 100], [0, 1, 5, None, None], [0.1] * 5),
    )
    stats_df = profiling.profile_report(df, df.columns).selectExpr("inline(shapes)")
    expected = [
        ("x", 0.0, 2.232396, 4.986866),
        ("few", 20.0, 1.457863, None),
        ("flat", 0.0, None, None),
    ]
    assert_rows(stats_df, expected, tolerance=1e-6)


def test_granularity_is_inferred_from_mean_date_interval(table):
    offsets = {
        "daily": [0, 1, 1, 2],
        "weekly": [0, 7, 14, 21],
        "unknown": [0, 7, 14, 28],
        "monthly": [0, 31, 59],
        "quarterly": [0, 90, 181],
        "yearly": [0, 365, 1000],
    }
    series = {
        name: table("day date", *[(date(2021, 1, 1) + timedelta(n),) for n in days])
        for name, days in offsets.items()
    }
    assert_rows(
        quality.detect_granularity(series).select("series", "granularity"),
        zip(offsets, offsets, strict=True),
    )


def test_selects_columns_by_type_or_name(oddities):
    assert columns.columns_of_kind(oddities, "numeric") == ["it's id", "x", "same"]
    assert columns.columns_of_kind(oddities, "text") == ["note"]
    assert columns.keep_columns(oddities, ["note"]).columns == ["note"]
    assert columns.keep_columns(oddities, []).columns == oddities.columns


def test_health_job_writes_one_json_report_per_table(spark, small_dir, tmp_path):
    health.data_health_report_job(spark, small_dir, str(tmp_path))
    for name in RAW_TABLES:
        (report,) = Path(tmp_path).glob(f"reports/health/*/table_name={name}/*.json")
        assert {"variables", "health", "missing_values", "duplicate_columns"} <= set(
            json.loads(report.read_text())
        )
