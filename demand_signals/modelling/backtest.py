"""Expanding-window backtest by calendar quarter, compared with a random holdout.

A single pass aggregates the rows into means and centred cross-products per quarter and split. The group count is
bounded by the date range, and every model is fitted from pooled statistics, so a longer history needs no extra scans.
"""

from collections import defaultdict
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_signals.functions.numbers import nan_to_null
from demand_signals.modelling import metrics, normal_equations
from demand_signals.modelling.features import LABEL, Features
from demand_signals.modelling.linear import group_moments
from demand_signals.sources.literals import create_literal_df

_QUARTER_NUMBER = "4 * year(week_end) + quarter(week_end)"


class Moments(NamedTuple):
    """Sufficient statistics for a least-squares fit. The label is the last variable."""

    n: int
    means: np.ndarray
    products: np.ndarray

    def pooled_with(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows. Cross-products stay centred to avoid precision loss with large means."""
        n = self.n + other.n
        mean_delta = other.means - self.means
        between_scatter = np.outer(mean_delta, mean_delta) * (self.n * other.n / n)
        return Moments(
            n,
            self.means + mean_delta * (other.n / n),
            self.products + other.products + between_scatter,
        )

    def coefficients(self) -> list[float] | None:
        """Return the intercept followed by the slopes, or None if there is no unique solution."""
        fit = normal_equations.solve(self.products, self.n * self.means**2)
        if self.n <= len(fit.slopes) or fit.rank < len(fit.slopes):
            return None
        return [
            float(self.means[-1] - fit.slopes @ self.means[:-1]),
            *fit.slopes.tolist(),
        ]


def backtest(panel: DataFrame, features: Features) -> DataFrame:
    """Compute two least-squares predictions for each row of a train/test-split ``panel`` with no missing label or feature.

    ``forward_prediction`` uses a model fitted on the ``history_rows`` rows before the row's quarter, and
    ``holdout_prediction`` uses one fitted on all ``train`` rows. Models with no data or no unique solution predict null.
    """
    df = panel.withColumn("quarter_number", F.expr(_QUARTER_NUMBER))
    for expr in (LABEL, *features.values()):
        df = df.filter(f"nanvl(double({expr}), NULL) IS NOT NULL")

    n_variables = len(features) + 1
    moments_by_quarter = defaultdict(dict)
    for group in sorted(
        group_moments(df, features, LABEL, ["quarter_number", "split"])
        .dropna()
        .collect()
    ):
        products = np.reshape(group.products, (n_variables, n_variables))
        moments_by_quarter[group.quarter_number][group.split] = Moments(
            group.n, np.array(group.means), products
        )

    history_moments = train_moments = Moments(
        0, np.zeros(n_variables), np.zeros((n_variables, n_variables))
    )
    fits = []
    for quarter, moments_by_split in moments_by_quarter.items():
        fits.append((quarter, history_moments.n, history_moments.coefficients()))
        history_moments = reduce(
            Moments.pooled_with, moments_by_split.values(), history_moments
        )
        if "train" in moments_by_split:
            train_moments = train_moments.pooled_with(moments_by_split["train"])

    forward_fits = create_literal_df(
        panel.sparkSession,
        fits,
        "quarter_number int, history_rows bigint, fit array<double>",
    )
    return df.join(F.broadcast(forward_fits), "quarter_number").select(
        "row_id",
        "week_end",
        F.col(LABEL).alias("actual"),
        "history_rows",
        _linear_prediction(F.col("fit"), features).alias("forward_prediction"),
        "split",
        _linear_prediction(
            F.lit(train_moments.coefficients()).cast("array<double>"), features
        ).alias("holdout_prediction"),
    )


def quarterly_errors(predictions: DataFrame) -> DataFrame:
    """Compute error metrics per ``quarter_start`` for forward predictions and for holdout predictions on ``test`` rows.

    The row with a null quarter is the rollup across all quarters.
    """
    prediction_exprs = {
        "forward": "forward_prediction",
        "holdout": "IF(split = 'test', holdout_prediction, NULL)",
    }
    aggregations = []
    for name, prediction in prediction_exprs.items():
        aggregations.append(F.count(F.expr(prediction)).alias(f"{name}_rows"))
        aggregations += [
            metrics.rmse(prediction).alias(f"{name}_rmse"),
            metrics.mape(prediction).alias(f"{name}_mape"),
        ]
    return (
        predictions.withColumn("quarter_start", F.trunc("week_end", "quarter"))
        .rollup("quarter_start")
        .agg(*aggregations)
    )


def _linear_prediction(coefficients: Column, features: Features) -> Column:
    terms = [
        coefficients[index] * F.expr(sql)
        for index, sql in enumerate(features.values(), 1)
    ]
    return nan_to_null(sum(terms, coefficients[0]))
