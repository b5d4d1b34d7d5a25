"""Train regression models of the client's sales in pounds: splitting, feature engineering, fitting and evaluation."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_signals.modelling import features, tuning
from demand_signals.modelling.features import (
    ALL_FEATURES,
    LABEL,
    SPLIT_SEED,
    SPLITS,
    TEST_SHARE,
    UNIT_PRICES,
)
from demand_signals.modelling.linear import fit_least_squares
from demand_signals.modelling.metrics import regression_report
from demand_signals.modelling.store import load_model, save_model
from demand_signals.modelling.trees import TreeSettings
from demand_signals.operators.columns import union_with_label
from demand_signals.operators.quality import require_unique
from demand_signals.operators.ranking import with_position
from demand_signals.plans.sales_drivers import build_modelling_table
from demand_signals.session import run_concurrently
from demand_signals.sources.inputs import input_fingerprint, read_input
from demand_signals.sources.schemas import INPUTS, RAW_TABLES, conform_to_schema
from demand_signals.sources.warehouse import Warehouse

MODELS = ("linear", *tuning.PARAM_GRIDS)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Randomly split the modelling table (70/30 by default) and write the features and target of each split."""
    panel = _split_panel(spark, data_dir, test_share, seed)
    _write_split(panel, Warehouse(spark, output_dir))
    price_exprs = [f"{sql} AS {name}" for name, sql in UNIT_PRICES.items()]
    return panel.selectExpr(
        "row_id", "split", *price_exprs, f"nanvl({LABEL}, NULL) AS target"
    )


def feature_engineering_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stages: Sequence[Callable[[DataFrame], DataFrame]] = (),
    keep: Sequence[str] = (),
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Write numeric features for both splits, using a theme encoding fitted on the training set.

    ``stages`` are additional DataFrame transformations, and ``keep`` lists the columns to retain (all if empty).
    The written tables contain the indicator vectors; the returned DataFrame contains their length instead.
    """
    warehouse = Warehouse(spark, output_dir)
    complete_df = features.filter_complete_rows(
        _split_panel(spark, data_dir, test_share, seed)
    )
    pipeline_model = features.build_feature_pipeline(stages, keep).fit(
        _select_split(complete_df, "train")
    )
    encoder = pipeline_model.stages[0]
    features_df = pipeline_model.transform(complete_df)
    table_builders = {
        f"{split}/engineered": partial(_select_split, features_df, split)
        for split in SPLITS
    }
    warehouse.build({**table_builders, "models/theme_encoding": lambda: encoder.slots})

    stored_df = union_with_label(
        {split: warehouse.read(f"{split}/engineered") for split in SPLITS}, "split"
    )
    columns = [name for name in features_df.columns if name != "theme_indicators"]
    return stored_df.select(
        *columns, F.lit(encoder.indicator_count).alias("indicator_count")
    )


def tree_grid_search(
    spark: SparkSession,
    data_dir: str,
    model: str = "decision_tree",
    candidates: Sequence[TreeSettings] = (),
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Compare tree hyperparameters by two-fold cross-validation on the training set and flag the best candidate.

    ``candidates`` defaults to the grid for ``model`` (``decision_tree``, ``random_forest`` or ``boosted_trees``).
    Use ``tuning.build_param_grid`` for a custom grid. The result always includes ``max_depth``, ``min_split`` and
    ``pruning``; other hyperparameters are included only if they vary across candidates.
    """
    candidates = candidates or tuning.PARAM_GRIDS[model]
    train_df = _select_split(
        features.filter_complete_rows(_split_panel(spark, data_dir, test_share, seed)),
        "train",
    )
    optional_params = ("trees", "bootstrap", "features_per_split", "step_size")
    varying_params = [
        name
        for name in optional_params
        if len({getattr(candidate, name) for candidate in candidates}) > 1
    ]
    scores_df = tuning.grid_search(train_df, candidates).table(spark)
    return scores_df.select(
        "max_depth",
        "min_split",
        "pruning",
        *varying_params,
        "fold1_r2",
        "fold2_r2",
        "mean_r2",
        "is_best",
    )


def fit_linear_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Fit a linear model on all features and themes, save it, and return train and test predictions."""
    return _fit_single_model(spark, data_dir, output_dir, "linear", test_share, seed)


def fit_decision_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Tune a regression tree, refit it on the key drivers, save it, and return train and test predictions."""
    return _fit_single_model(
        spark, data_dir, output_dir, "decision_tree", test_share, seed
    )


def fit_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Tune a random forest, refit it on the key drivers, save it, and return train and test predictions."""
    return _fit_single_model(
        spark, data_dir, output_dir, "random_forest", test_share, seed
    )


def fit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Cross-validate boosted trees, refit on the key drivers, save the model, and return train and test predictions."""
    return _fit_single_model(
        spark, data_dir, output_dir, "boosted_trees", test_share, seed
    )


def model_training_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[str] = MODELS,
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Split the modelling table, train and save the models concurrently, and return their train and test errors.

    Rerunning an interrupted job reuses the models that already finished training on the same input.
    """
    warehouse = _open_warehouse(
        spark, data_dir, output_dir, ("model_panel",), test_share, seed
    )
    return train_models(
        read_input(spark, data_dir, "model_panel"), warehouse, models, test_share, seed
    )


def model_training_from_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[str] = MODELS,
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Build the modelling table from the six raw inputs, then train the models on it."""
    warehouse = _open_warehouse(
        spark, data_dir, output_dir, RAW_TABLES, test_share, seed
    )
    panel = build_modelling_table(spark, data_dir, warehouse.root.path)
    panel_with_ids = with_position(panel, ["week_end", "theme_name"], "row_id")
    return train_models(panel_with_ids, warehouse, models, test_share, seed)


def train_models(
    panel: DataFrame,
    warehouse: Warehouse,
    models: Sequence[str] = MODELS,
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Validate and split a modelling table, train the given models, and return their error metrics."""
    if unknown := set(models) - set(MODELS):
        raise ValueError(
            f"There is no model {', '.join(sorted(unknown))}; the models are {', '.join(MODELS)}."
        )
    panel = features.with_split(
        conform_to_schema(panel, INPUTS["model_panel"], "the modelling table"),
        test_share,
        seed,
    )
    require_unique(panel, ["row_id"])
    training_actions = [
        partial(_train, name, features.filter_complete_rows(panel), warehouse)
        for name in models
    ]
    run_concurrently(
        warehouse.spark, [*training_actions, partial(_write_split, panel, warehouse)]
    )
    return union_with_label(
        {name: warehouse.read(f"reports/{name}/errors").drop("mae") for name in models},
        "model",
    )


def _fit_single_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    test_share: float,
    seed: int,
) -> DataFrame:
    warehouse = _open_warehouse(
        spark, data_dir, output_dir, ("model_panel",), test_share, seed
    )
    _train(
        name,
        features.filter_complete_rows(_split_panel(spark, data_dir, test_share, seed)),
        warehouse,
    )
    return warehouse.read(f"predictions/{name}")


def _train(name: str, rows: DataFrame, warehouse: Warehouse) -> None:
    """Train and save a model with its fit report, predictions and error metrics. An up-to-date model is reused."""
    if warehouse.is_up_to_date(f"models/{name}"):
        model = load_model(warehouse, name)
    else:
        if name == "linear":
            fit = fit_least_squares(
                _select_split(rows, "train"), ALL_FEATURES, by_theme=True
            )
            model = fit.model()
            warehouse.write("reports/linear/summary", fit.summary())
        else:
            search_result, model = tuning.tune_and_refit(
                _select_split(rows, "train"), tuning.PARAM_GRIDS[name]
            )
            warehouse.write(
                f"reports/{name}/search",
                search_result.table(warehouse.spark).coalesce(1),
            )
        save_model(warehouse, name, model)

    columns = ("row_id", "split", f"{LABEL} AS actual", "prediction")
    warehouse.build(
        {f"predictions/{name}": lambda: model.predict(rows).selectExpr(*columns)}
    )
    warehouse.build(
        {
            f"reports/{name}/errors": lambda: regression_report(
                warehouse.read(f"predictions/{name}")
            )
        }
    )


def _write_split(panel: DataFrame, warehouse: Warehouse) -> None:
    selectors = {"features": features.without_target, "target": features.target}
    warehouse.build(
        {
            f"{split}/{name}": partial(select, _select_split(panel, split))
            for split in SPLITS
            for name, select in selectors.items()
        }
    )


def _open_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    input_tables: tuple[str, ...],
    *split_params: object,
) -> Warehouse:
    return Warehouse(
        spark,
        output_dir,
        input_fingerprint(
            spark,
            data_dir,
            input_tables,
            ALL_FEATURES,
            tuning.PARAM_GRIDS,
            *split_params,
        ),
    )


def _split_panel(
    spark: SparkSession, data_dir: str, test_share: float, seed: int
) -> DataFrame:
    return features.with_split(
        read_input(spark, data_dir, "model_panel"), test_share, seed
    )


def _select_split(rows: DataFrame, split: str) -> DataFrame:
    return rows.filter(F.col("split") == split).drop("split")
