"""Regression metrics over the ``actual`` and ``prediction`` columns. Undefined metrics are null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_signals.modelling.features import SPLITS
from demand_signals.operators.columns import union_all
from demand_signals.sources.literals import create_literal_df


def rmse(prediction_col: str = "prediction") -> Column:
    return F.expr(f"sqrt({_mean_squared_error(prediction_col)}) AS rmse")


def mae() -> Column:
    return F.expr("avg(abs(actual - prediction)) AS mae")


def mape(prediction_col: str = "prediction") -> Column:
    """Return the mean absolute percentage error as a fraction, ignoring rows where ``actual`` is zero."""
    return F.expr(f"avg(abs(try_divide(actual - {prediction_col}, actual))) AS mape")


def r_squared() -> Column:
    """Return R-squared, computed as ``1 - MSE / var_pop(actual)``."""
    unexplained_ratio = (
        f"try_divide({_mean_squared_error('prediction')}, var_pop(actual))"
    )
    return F.expr(f"IF(min(actual) < max(actual), 1 - {unexplained_ratio}, NULL) AS r2")


def regression_report(predictions: DataFrame) -> DataFrame:
    """Return the row count and all metrics for the train and test splits, even if a split is empty."""
    splits_df = create_literal_df(
        predictions.sparkSession, [(split,) for split in SPLITS], "split string"
    )
    by_split = union_all([predictions, splits_df]).groupBy("split")
    return by_split.agg(
        F.count("actual").alias("row_count"), rmse(), mae(), mape(), r_squared()
    )


def _mean_squared_error(prediction_col: str) -> str:
    return f"avg(pow(actual - {prediction_col}, 2))"
