from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from demand_signals.operators import lags, timeseries
from tests.support import assert_rows

PANEL_SCHEMA = (
    "theme_name string, month_end date, week_count int, "
    "total_post double, google_search_volume double, sales_lbs_value double"
)


def make_weekly_rows(values) -> list[tuple]:
    return [
        ("oat", date(2021, 1, 2) + timedelta(weeks=n), float(value))
        for n, value in enumerate(values)
    ]


def months(theme: str, posts, searches, sales) -> list[tuple]:
    month_ends = pd.date_range("2021-01-31", periods=len(posts), freq="ME").date
    return [
        (theme, end, 4, *map(float, values))
        for end, *values in zip(month_ends, posts, searches, sales, strict=True)
    ]


def make_lagged_monthly_rows(
    theme: str,
    search_lag: int,
    sales_lag: int,
    rng: np.random.Generator,
    noise: float = 0.1,
) -> list:
    """Generate four years of monthly rows with a high baseline, where searches lag posts and sales lag searches."""
    signal = rng.normal(100, 1, 70)
    offsets = (0, search_lag, search_lag + sales_lag)
    return months(
        theme,
        *[
            signal[20 - offset : 68 - offset] + rng.normal(0, noise, 48)
            for offset in offsets
        ]
    )


def test_resampling_fills_inner_gaps_with_zero(table):
    daily_df = table(
        "key string, day date, x bigint",
        *[("a", date(2019, 1, d), x) for d, x in ((5, 1), (6, 2), (26, 4))]
    )
    weekly_df = timeseries.resample_sum(daily_df, ["key"], "day", "week", ["x"])
    assert_rows(
        weekly_df,
        [("a", date(2019, 1, d), x) for d, x in ((6, 3), (13, 0), (20, 0), (27, 4))],
    )


@pytest.mark.parametrize(
    "season", [[1, -1], [2, -5, 3], [3, -1, -4, 2], list(range(-6, 7))]
)
def test_decomposition_recovers_known_trend_and_seasonality(table, season):
    period, length = len(season), 3 * len(season)
    df = table(
        "key string, week date, observed double",
        *make_weekly_rows(10 + t + season[t % period] for t in range(length))
    )
    components_df = timeseries.seasonal_decompose(df, ["key"], "week", period)
    interior = range(period // 2, length - period // 2)
    expected = [
        (
            week,
            10.0 + t if t in interior else None,
            float(season[t % period]),
            0.0 if t in interior else None,
        )
        for t, (_, week, _) in enumerate(make_weekly_rows(range(length)))
    ]
    assert_rows(components_df.drop("key", "observed"), expected)
    strength_df = timeseries.seasonality_strength(components_df, ["key"])
    assert_rows(
        strength_df, [("oat", length, 1.0, 1.0, float(max(season) - min(season)))]
    )


def test_moving_trend_keeps_precision_after_outlier_leaves_window(table):
    df = table(
        "key string, week date, x double",
        *make_weekly_rows([1e18, *[0.1] * 60, *[0] * 60])
    )
    trend = [
        row.trend
        for row in timeseries.moving_trend(df, ["key"], "week", "x")
        .orderBy("week")
        .collect()
    ]
    assert trend[30] == pytest.approx(0.1, rel=1e-12)
    assert trend[90] == 0


def test_cross_correlation_matches_numpy(table):
    posts = [0, 5, 1, 0, 0]
    searches = [0, 0, 0, 5, 1]
    sales = [0, 0, 0, 0, 0]
    panel_df = table(PANEL_SCHEMA, *months("oat", posts, searches, sales))
    correlations_df = (
        lags.cross_correlation(panel_df)
        .where("pair = 'social_search'")
        .select("lag_months", "value")
    )
    assert_rows(
        correlations_df,
        zip(
            range(-4, 5),
            np.correlate(posts, searches, "full").astype(float),
            strict=True,
        ),
    )
    assert_rows(lags.best_lag(panel_df), [("oat", 5, -2, 26.0, -4, 0.0)])


def test_lag_detection_requires_mean_centring_with_high_baseline(table):
    oat_rows = make_lagged_monthly_rows("oat", 2, 1, np.random.default_rng(1))
    panel_df = table(PANEL_SCHEMA, *oat_rows, *months("flat", [1, 2], [4, 3], [5, 5]))
    assert (
        lags.best_lag(panel_df).where("theme_name = 'oat'").first().social_search_lag
        == 0
    )
    assert_rows(
        lags.trend_flow(panel_df),
        [("oat", 48, -2, -1, True, 3), ("flat", 2, -1, None, False, None)],
    )
