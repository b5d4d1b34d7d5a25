"""Batch scoring with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from demand_signals.modelling.features import KEY_DRIVERS, LABEL
from demand_signals.modelling.linear import fit_least_squares
from demand_signals.modelling.store import SalesModel, load_model, save_model
from demand_signals.sources.inputs import read_input
from demand_signals.sources.warehouse import Warehouse

KEY_DRIVER_MODEL = "key_drivers"


def ensure_key_driver_model(warehouse: Warehouse, data_dir: str) -> None:
    """Fit the key-driver OLS model on all complete rows and save it, unless it already exists."""
    if not warehouse.exists(f"models/{KEY_DRIVER_MODEL}"):
        fit = fit_least_squares(
            read_input(warehouse.spark, data_dir, "model_panel"), KEY_DRIVERS
        )
        save_model(warehouse, KEY_DRIVER_MODEL, fit.model(only_if_unique=True))


def scored_rows(model: SalesModel, df: DataFrame) -> DataFrame:
    """Return each row's ID columns, label (null if unavailable) and prediction."""
    id_cols = [
        name for name in ("row_id", "week_end", "theme_name") if name in df.columns
    ]
    label_expr = f"nanvl({LABEL}, NULL)" if LABEL in df.columns else "double(NULL)"
    return model.predict(df).selectExpr(
        *id_cols, f"{label_expr} AS actual", "prediction"
    )


def score_table(
    df: DataFrame, warehouse: Warehouse, model: str = KEY_DRIVER_MODEL
) -> DataFrame:
    """Load the named model and write its predictions for ``df`` without refitting."""
    return warehouse.write(
        f"scored/{model}", scored_rows(load_model(warehouse, model), df)
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str, model: str = KEY_DRIVER_MODEL
) -> DataFrame:
    """Score the input modelling table with a model previously saved in ``output_dir``."""
    return score_table(
        read_input(spark, data_dir, "model_panel"), Warehouse(spark, output_dir), model
    )


def score_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all modelling rows, labelled or not, with the key-driver model, fitting and saving it first if missing."""
    warehouse = Warehouse(spark, output_dir)
    ensure_key_driver_model(warehouse, data_dir)
    return score_with_saved_model(spark, data_dir, warehouse.root.path)
