from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from demand_signals.operators import latency
from demand_signals.plans import trends
from tests.support import assert_rows

ALIGNED_SCHEMA = "theme_name string, week_end date, total_post double, google_search_volume double, sales_lbs_value double"
NUM_WEEKS = 208


def make_aligned_weeks(
    theme: int, series: list[np.ndarray], rng: np.random.Generator
) -> list[tuple]:
    """Build four years of weekly rows for a theme, randomly dropping about 10% of the weeks."""
    week_indices = np.flatnonzero(rng.random(NUM_WEEKS) > 0.1).tolist()
    return [
        (
            f"theme {theme}",
            date(2021, 1, 2) + timedelta(weeks=t),
            *(x[t] for x in series),
        )
        for t in week_indices
    ]


def make_lagged_series(
    social_search_lag: int,
    search_sales_lag: int,
    noise_std: float,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Generate post, search and sales series as lagged copies of one signal, with a linear trend and noise."""
    signal = 100 + np.convolve(rng.normal(0, 3, NUM_WEEKS + 100), np.ones(6), "same")
    trend = np.linspace(1, 1.5, NUM_WEEKS)
    starts = (90, 90 - social_search_lag, 90 - social_search_lag - search_sales_lag)
    return [
        trend * signal[start : start + NUM_WEEKS] + rng.normal(0, noise_std, NUM_WEEKS)
        for start in starts
    ]


def test_delay_difference_is_significant_only_where_injected(table):
    rng = np.random.default_rng(4)
    rows = [
        row
        for n in range(18)
        for row in make_aligned_weeks(
            n, make_lagged_series(2 + 3 * (n % 3), 4, 3.0, rng), rng
        )
    ]
    delays = latency.yearly_delays(table(ALIGNED_SCHEMA, *rows)).checkpoint()

    median_delays = delays.toPandas().groupby("theme_name").median()
    for n in range(18):
        assert (
            abs(median_delays.social_search_weeks[f"theme {n}"] - (2 + 3 * (n % 3)))
            <= 1
        )
        assert abs(median_delays.search_sales_weeks[f"theme {n}"] - 4) <= 1
    significance = latency.delay_significance(delays).select("leg", "differs")
    assert_rows(
        significance,
        [("social_search", True), ("search_sales", False), ("social_sales", True)],
    )


def test_recovers_short_long_and_negative_delays(table):
    rng = np.random.default_rng(5)
    true_delays = [(2, 16), (16, 24), (24, 2), (45, -9)]
    rows = [
        row
        for n, lags in enumerate(true_delays)
        for row in make_aligned_weeks(n, make_lagged_series(*lags, 3.0, rng), rng)
    ]
    median_delays = (
        latency.yearly_delays(table(ALIGNED_SCHEMA, *rows))
        .toPandas()
        .groupby("theme_name")
        .median()
    )
    np.testing.assert_allclose(
        median_delays[["social_search_weeks", "search_sales_weeks"]],
        true_delays,
        atol=1,
    )


def test_same_long_delay_across_themes_has_no_significant_difference(table):
    rng = np.random.default_rng(6)
    rows = [
        row
        for n in range(15)
        for row in make_aligned_weeks(n, make_lagged_series(20, 17, 3.0, rng), rng)
    ]
    significance = latency.delay_significance(
        latency.yearly_delays(table(ALIGNED_SCHEMA, *rows))
    )
    expected = [
        (leg, 15, delay, False)
        for leg, delay in zip(latency.LEGS, (20.0, 17.0, 37.0), strict=True)
    ]
    assert_rows(
        significance.select("leg", "theme_count", "mean_delay_weeks", "differs"),
        expected,
        tolerance=0.1,
    )


def test_uncorrelated_series_yield_few_delays_and_no_significant_difference(table):
    rng = np.random.default_rng(8)
    rows = [
        row
        for n in range(40)
        for row in make_aligned_weeks(n, list(rng.normal(100, 9, (3, NUM_WEEKS))), rng)
    ]
    significance = latency.delay_significance(
        latency.yearly_delays(table(ALIGNED_SCHEMA, *rows))
    ).collect()
    assert len(significance) == 3
    assert all(
        row.measurement_count < 0.1 * 40 * 4 and not row.differs for row in significance
    )


def test_short_or_constant_series_return_null_delays(table):
    constant_rows = [
        ("flat", date(2021, 1, 2) + timedelta(weeks=t), 0.0, 5.0, 5.0)
        for t in range(60)
    ]
    short_rows = [
        ("short", date(2022, 1, 1) + timedelta(weeks=t), t + 1.0, t + 1.0, t + 1.0)
        for t in range(5)
    ]
    delays = latency.yearly_delays(
        table(
            ALIGNED_SCHEMA,
            *constant_rows,
            *short_rows,
            ("once", date(2023, 1, 7), 1.0, 1.0, 1.0),
        )
    )
    theme_years = [("flat", 2021), ("flat", 2022), ("short", 2022), ("once", 2023)]
    assert_rows(delays, [(*theme_year, None, None, None) for theme_year in theme_years])


@pytest.mark.parametrize("longest", [13, 121])
def test_significance_matches_rank_anova_and_is_robust_to_outliers(table, longest):
    groups = {
        "a": [6, 8, 4, 5, 3, 4],
        "b": [8, 12, 9, 11, 6, 8],
        "c": [longest, 9, 11, 8, 7, 12],
    }
    delays = table(
        "theme_name string, social_search_weeks int, search_sales_weeks int, social_sales_weeks int",
        *[
            (name, delay, delay if name == "a" else None, None)
            for name, values in groups.items()
            for delay in values
        ],
    )
    weeks = np.array(list(groups.values()))
    ranks = pd.Series(weeks.ravel()).rank().to_numpy().reshape(3, 6)
    f_stat = 6 * ranks.mean(axis=1).var(ddof=1) / ranks.var(axis=1, ddof=1).mean()
    # With 2 and 15 degrees of freedom, the tail of the F distribution has this closed form.
    expected_stats = np.array(
        [weeks.mean(), 5, weeks[2].mean(), f_stat, (1 + 2 * f_stat / 15) ** -7.5]
    ).tolist()
    expected = [
        ("social_search", 3, 18, *expected_stats, True),
        ("search_sales", 1, 6, 5.0, 5.0, 5.0, None, None, None),
        ("social_sales", 0, 0, None, None, None, None, None, None),
    ]
    assert_rows(latency.delay_significance(delays), expected, tolerance=1e-6)


def test_handles_edge_case_and_empty_inputs(spark, awkward_dir, empty_dir):
    significance = trends.latency_significance(spark, awkward_dir).collect()
    assert {row.leg for row in significance} == set(latency.LEGS)
    assert all(
        0 <= row.p_value <= 1
        for row in significance
        if row.measurement_count > row.theme_count > 1
    )
    empty_input_result = trends.latency_significance(spark, empty_dir).select(
        "leg", "measurement_count", "differs"
    )
    assert_rows(empty_input_result, [(leg, 0, None) for leg in latency.LEGS])
