"""Out-of-sample backtesting of the sales model."""

from pyspark.sql import DataFrame, SparkSession

from demand_signals.modelling.backtest import backtest, quarterly_errors
from demand_signals.modelling.features import KEY_DRIVERS, with_split
from demand_signals.sources.inputs import read_input
from demand_signals.sources.warehouse import Warehouse


def model_backtest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Write quarterly walk-forward and random holdout predictions of the client's sales in pounds.

    The model is a least squares regression on the four key drivers, pooled across themes. A random holdout leaks
    future weeks into training; ``backtest/errors`` shows how much this understates the error in each quarter.
    """
    panel = with_split(read_input(spark, data_dir, "model_panel"), test_share, seed)
    warehouse = Warehouse(spark, output_dir)
    predictions = warehouse.write("backtest/predictions", backtest(panel, KEY_DRIVERS))
    warehouse.write("backtest/errors", quarterly_errors(predictions))
    return predictions
