"""Test the backtest against an independent NumPy fit for each quarter."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from demand_signals.modelling.features import LABEL
from demand_signals.plans.backtesting import model_backtest_job
from demand_signals.plans.training import train_test_split
from demand_signals.sources.warehouse import Warehouse
from tests.support import assert_rows, append_parquet_files, collect_rows, read_table


def load_complete_rows(data_dir: str) -> pd.DataFrame:
    panel = (
        read_table(data_dir, "model_panel").to_pandas().set_index("row_id").sort_index()
    )
    for prefix in ("client", "competitor"):
        panel[prefix] = panel[f"{prefix}_dollars_value"] / panel[
            f"{prefix}_units_value"
        ].replace(0, np.nan)
    return panel.assign(one=1.0)[
        ["one", "client", "competitor", "total_post", "google_search_volume", LABEL]
    ].dropna()


def predicted(train_df: pd.DataFrame, scoring_df: pd.DataFrame) -> np.ndarray:
    weights, _, rank, _ = np.linalg.lstsq(train_df.drop(columns=LABEL), train_df[LABEL])
    return scoring_df.drop(columns=LABEL).to_numpy() @ (
        weights if rank == len(weights) else weights * np.nan
    )


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_predictions_and_errors_match_numpy(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    result = (
        model_backtest_job(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
        .set_index("row_id")
        .sort_index()
    )
    errors = {
        row.quarter_start: row
        for row in Warehouse(spark, str(tmp_path)).read("backtest/errors").collect()
    }
    panel = load_complete_rows(data_dir)
    quarters = pd.PeriodIndex(result.week_end, freq="Q")

    assert list(result.index) == list(panel.index)
    assert result.holdout_prediction.to_numpy() == pytest.approx(
        predicted(panel[result.split == "train"], panel)
    )
    residuals = (result.actual - result.holdout_prediction)[result.split == "test"]
    assert errors[None].holdout_rmse == pytest.approx(np.sqrt(np.mean(residuals**2)))
    for quarter in quarters.unique():
        forecast = predicted(panel[quarters < quarter], panel[quarters == quarter])
        quarter_df = result[quarters == quarter]
        metrics = errors[quarter.start_time.date()]
        assert set(quarter_df.history_rows) == {(quarters < quarter).sum()}
        assert quarter_df.forward_prediction.to_numpy() == pytest.approx(
            forecast, nan_ok=True
        )
        residuals = quarter_df.actual - forecast
        expected = (
            np.sqrt((residuals**2).mean()),
            (residuals / quarter_df.actual.replace(0, np.nan)).abs().mean(),
        )
        assert np.array(
            [metrics.forward_rmse, metrics.forward_mape], float
        ) == pytest.approx(expected, nan_ok=True)


def test_forward_predictions_start_once_history_is_full_rank(spark, tmp_path):
    features = [
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (1, 2, 1, 1),
        (1, 1, 2, 1),
        (1, 1, 1, 2),
        (5, 6, 7, 8),
    ]
    days = [date(2021, 3, 31)] * 4 + [date(2021, 4, 1), date(2023, 1, 1)]
    panel = [
        (
            n,
            days[n],
            "oat",
            10.0 + price + 2 * competitor_price + 3 * posts + 4 * searches,
            price,
            1,
            1.0,
            competitor_price,
            1,
            posts,
            searches,
        )
        for n, (price, competitor_price, posts, searches) in enumerate(features)
    ]
    result = model_backtest_job(
        spark, append_parquet_files(tmp_path, model_panel=panel), test_share=1.0
    )
    expected = [(0, None, None)] * 4 + [(4, None, None), (5, 80.0, None)]
    assert_rows(
        result.select("history_rows", "forward_prediction", "holdout_prediction"),
        expected,
    )


def test_split_matches_training_split_with_same_settings(spark, small_dir):
    backtest_split = collect_rows(
        model_backtest_job(spark, small_dir, test_share=0.3, seed=42).select(
            "row_id", "split"
        )
    )
    assert backtest_split and set(backtest_split) <= set(
        collect_rows(train_test_split(spark, small_dir).select("row_id", "split"))
    )


def test_empty_panel_returns_no_predictions(spark, empty_dir):
    assert model_backtest_job(spark, empty_dir).isEmpty()
