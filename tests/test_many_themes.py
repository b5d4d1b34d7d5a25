"""Test tuning and training on a modelling table whose theme cardinality is too high for MLlib."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from demand_signals.modelling import features, store, trees, tuning
from demand_signals.modelling.features import KEY_DRIVERS
from demand_signals.modelling.trees import TreeSettings
from demand_signals.plans import training
from demand_signals.sources.inputs import read_input
from demand_signals.sources.warehouse import Warehouse
from tests.support import assert_rows, collect_rows


@pytest.fixture(scope="module")
def panel(spark, awkward_dir):
    df = (
        features.filter_complete_rows(read_input(spark, awkward_dir, "model_panel"))
        .orderBy("row_id")
        .limit(30)
    )
    exploded_df = df.withColumn(
        "row_id",
        F.expr("explode(sequence(row_id % 1000 * 10, row_id % 1000 * 10 + 9))"),
    )
    return exploded_df.withColumn("theme_name", F.expr("string(row_id div 2)"))


@pytest.fixture
def mllib_widths(monkeypatch):
    """Record the feature count of each random forest fitted by MLlib."""
    feature_counts = []
    original_fit = trees.RandomForestRegressor.fit

    def spy_fit(regressor, train_df):
        forest = original_fit(regressor, train_df)
        feature_counts.append(forest.numFeatures)
        return forest

    monkeypatch.setattr(trees.RandomForestRegressor, "fit", spy_fit)
    return feature_counts


def test_training_evaluates_full_forest_grid_without_passing_themes_to_mllib(
    spark, panel, mllib_widths
):
    warehouse = Warehouse(spark)
    metrics = training.train_models(panel, warehouse, ["random_forest"]).toPandas()
    assert mllib_widths == [len(KEY_DRIVERS)]
    assert metrics.row_count.sum() == panel.count()
    assert (
        warehouse.read("reports/random_forest/search").where("mean_r2 > 0").count()
        == 48
    )


def test_large_gbt_model_matches_mllib_after_save_and_load(spark, monkeypatch):
    df = spark.range(500).selectExpr(
        "id AS row_id", "hash(id) AS x", "sin(hash(id) / 1e9) AS client_lbs_value"
    )
    gbt_settings = TreeSettings(trees=3, max_depth=2, step_size=0.3)
    warehouse = Warehouse(spark)
    expected = collect_rows(tuning.fit_trees(df, gbt_settings, {"x": "x"}).predict(df))
    monkeypatch.delattr(trees, "GBTRegressor")
    monkeypatch.setattr(tuning, "_BOOSTED_ROWS_PER_CORE", 200)
    store.save_model(
        warehouse, "boosted", tuning.fit_trees(df, gbt_settings, {"x": "x"})
    )
    assert_rows(store.load_model(warehouse, "boosted").predict(df), expected)


def test_tuned_tree_passes_only_key_drivers_to_mllib_and_predicts_leaf_means(
    panel, mllib_widths
):
    search, model = tuning.tune_and_refit(panel, tuning.PARAM_GRIDS["decision_tree"])
    assert mllib_widths == [len(KEY_DRIVERS)]
    assert model.settings == search.best
    leaf_means = (
        model.predict(panel).toPandas().groupby("prediction").client_lbs_value.mean()
    )
    np.testing.assert_allclose(leaf_means.index, leaf_means)
