from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from demand_signals.modelling import features, store, trees, tuning
from demand_signals.modelling.features import KEY_DRIVERS
from demand_signals.modelling.trees import TreeSettings
from demand_signals.plans import scoring, training
from demand_signals.sources.inputs import read_input
from demand_signals.sources.warehouse import Warehouse
from tests.awkward import edge_case_tables
from tests.support import (
    assert_rows,
    append_parquet_files,
    collect_rows,
    count_versions,
)


@pytest.fixture(scope="module")
def usable(spark, awkward_dir):
    return features.filter_complete_rows(read_input(spark, awkward_dir, "model_panel"))


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory):
    """Run the full training job with the production parameter grids and return its output directory and metrics."""
    output_dir = tmp_path_factory.mktemp("trained")
    return output_dir, training.model_training_job(
        spark, medium_dir, str(output_dir)
    ).toPandas().set_index(["model", "split"])


def test_all_models_meet_r2_threshold_on_train_and_test_splits(trained):
    metrics = trained[1]
    assert len(metrics) == 8
    assert (metrics.r2 >= 0.6).all()
    assert (metrics.groupby("split").row_count.nunique() == 1).all()


@pytest.mark.parametrize("model", training.MODELS)
def test_reported_metrics_match_saved_model(spark, medium_dir, trained, model):
    output_dir, metrics = trained
    splits_df = (
        Warehouse(spark, str(output_dir))
        .read(f"predictions/{model}")
        .select("row_id", "split")
    )
    scored = (
        scoring.score_with_saved_model(spark, medium_dir, str(output_dir), model)
        .join(splits_df, "row_id")
        .toPandas()
    )
    for split, rows in scored.groupby("split"):
        error = rows.actual - rows.prediction
        mse = (error**2).mean()
        mape = (error / rows.actual)[rows.actual != 0].abs().mean()
        expected = [len(rows), mse**0.5, mape, 1 - mse / rows.actual.var(ddof=0)]
        assert list(metrics.loc[model, split]) == pytest.approx(expected)


def test_grid_search_report_includes_all_candidates(spark, trained):
    for model, candidate_count in {
        "decision_tree": 8,
        "random_forest": 48,
        "boosted_trees": 1,
    }.items():
        search_results = (
            Warehouse(spark, str(trained[0])).read(f"reports/{model}/search").toPandas()
        )
        assert len(search_results) == candidate_count
        assert list(search_results.mean_r2[search_results.is_best]) == [
            search_results.mean_r2.max()
        ]
        assert search_results.mean_r2.max() > 0


def test_saved_models_are_not_refitted(spark, medium_dir, trained):
    output_dir = trained[0]
    tree_predictions = training.fit_decision_tree(
        spark, medium_dir, str(output_dir)
    ).toPandas()
    forest_predictions = training.fit_random_forest(
        spark, medium_dir, str(output_dir)
    ).toPandas()
    gbt_predictions = training.fit_boosted_trees(
        spark, medium_dir, str(output_dir)
    ).toPandas()
    assert [
        count_versions(output_dir / "models" / model) for model in training.MODELS
    ] == [1, 1, 1, 1]

    train_rows = tree_predictions[tree_predictions.split == "train"]
    leaf_means = train_rows.groupby("prediction").actual.mean()
    assert tree_predictions.prediction.nunique() <= 32
    np.testing.assert_allclose(leaf_means.index, leaf_means)
    assert forest_predictions.prediction.between(
        train_rows.actual.min(), train_rows.actual.max()
    ).all()
    assert np.isfinite(gbt_predictions.prediction).all()


def test_predictions_are_independent_of_test_labels_and_row_order(
    spark, awkward_dir, tmp_path
):
    original_df = training.fit_decision_tree(spark, awkward_dir)
    test_ids = {row.row_id for row in original_df.where("split = 'test'").collect()}
    rows = [
        (*row[:3], -1e6, *row[4:]) if row[0] in test_ids else row
        for row in edge_case_tables()["model_panel"]
    ]
    reordered_dir = append_parquet_files(
        append_parquet_files(tmp_path, model_panel=rows[::-2]), model_panel=rows[-2::-2]
    )
    altered_df = training.fit_decision_tree(spark, reordered_dir)
    assert_rows(altered_df.drop("actual"), collect_rows(original_df.drop("actual")))


def test_pruned_tree_matches_tree_trained_with_same_settings(usable):
    train_df = trees.training_set(
        features.with_features(usable, KEY_DRIVERS), list(KEY_DRIVERS), 2
    )
    variants = tuning.build_param_grid(max_depth=(2, 5), pruning=(0.0, 9000.0))
    pruned = trees.predict_variants(
        trees.grow(train_df, TreeSettings(max_depth=5)), train_df, variants
    ).toPandas()
    assert len({tuple(column) for column in np.stack(pruned.predictions).T}) > 2
    for index, variant in enumerate(variants):
        retrained_df = (
            trees.grow(train_df, variant)
            .transform(train_df)
            .select("row_id", "prediction")
        )
        assert_rows(
            retrained_df,
            [(row.row_id, row.predictions[index]) for row in pruned.itertuples()],
        )


def test_smaller_forest_is_prefix_of_larger_forest(usable):
    train_df = trees.training_set(
        features.with_features(usable, KEY_DRIVERS), list(KEY_DRIVERS), 2
    )
    base_settings = TreeSettings(trees=5, bootstrap=True)
    forest = trees.grow(train_df, base_settings)
    for row in trees.predict_variants(
        forest, train_df, [replace(base_settings, trees=2), base_settings]
    ).take(5):
        tree_predictions = [tree.predict(row.features) for tree in forest.trees]
        assert row.predictions == pytest.approx(
            [np.mean(tree_predictions[:2]), np.mean(tree_predictions)]
        )


def test_min_split_applies_to_parent_node_not_children(table):
    train_df = table(
        "row_id bigint, x double, client_lbs_value double",
        *zip(range(5), range(5), [1, 2, 3, 4, 100]),
    )
    model = tuning.fit_trees(train_df, TreeSettings(min_split=5), {"x": "x"})
    test_df = table("x double", (0.0,), (3.0,), (4.0,), (None,))
    assert_rows(
        model.predict(test_df), [(0.0, 2.5), (3.0, 2.5), (4.0, 100.0), (None, None)]
    )


def test_grid_search_accepts_mixed_tree_model_types(spark, awkward_dir):
    candidates = [
        TreeSettings(),
        TreeSettings(trees=5, bootstrap=True),
        TreeSettings(trees=3, step_size=0.3),
    ]
    search_results = training.tree_grid_search(
        spark, awkward_dir, candidates=candidates
    ).toPandas()
    assert {"trees", "bootstrap", "step_size"} < set(search_results.columns)
    assert search_results.is_best.sum() == 1
    np.testing.assert_allclose(
        search_results.mean_r2, (search_results.fold1_r2 + search_results.fold2_r2) / 2
    )


@pytest.mark.parametrize(
    ("theme_count", "candidate"),
    [
        (1100, TreeSettings()),
        (120, TreeSettings(max_depth=2, trees=300, bootstrap=True)),
    ],
)
def test_grid_search_one_hot_encodes_high_cardinality_themes(
    usable, monkeypatch, theme_count, candidate
):
    feature_counts, grow = [], trees.grow

    def grow_and_record_feature_count(train_df, settings):
        ensemble = grow(train_df, settings)
        feature_counts.append(ensemble.numFeatures)
        return ensemble

    monkeypatch.setattr(trees, "grow", grow_and_record_feature_count)
    df = usable.limit(1).withColumn(
        "row_id", F.explode(F.sequence(F.lit(1), F.lit(theme_count)))
    )
    tuning.grid_search(
        df.withColumn("theme_name", F.expr("string(row_id)")), [candidate]
    )
    assert feature_counts == [14 + theme_count - 1] * 2


def test_partition_count_scales_with_feature_count(spark):
    narrow, wide = (
        tuning._choose_partition_count(spark, 10**8, width, TreeSettings())
        for width in (14, 24_000)
    )
    assert wide >= 1000 * narrow


def test_predict_does_not_resave_trees(table, monkeypatch):
    train_df = table(
        "row_id bigint, x double, client_lbs_value double",
        *zip(range(5), range(5), [1, 2, 3, 4, 100]),
    )
    model = tuning.fit_trees(train_df, TreeSettings(min_split=5), {"x": "x"})
    warehouse = Warehouse(train_df.sparkSession)
    store.save_model(warehouse, "tree", model)
    monkeypatch.delattr(trees, "scratch_folder")
    assert_rows(
        store.load_model(warehouse, "tree").predict(train_df),
        collect_rows(model.predict(train_df)),
    )


def test_split_size_and_seed_propagate_to_model_training(spark, awkward_dir, tmp_path):
    def get_test_ids(df) -> set[int]:
        return {row.row_id for row in df.where("split = 'test'").collect()}

    default_test_ids = get_test_ids(
        training.fit_linear_model(spark, awkward_dir, str(tmp_path))
    )
    custom_split_df = training.fit_linear_model(
        spark, awkward_dir, str(tmp_path), test_share=0.6, seed=1
    )
    assert default_test_ids <= get_test_ids(
        training.train_test_split(spark, awkward_dir, test_share=0.3, seed=42)
    )
    assert get_test_ids(custom_split_df) <= get_test_ids(
        training.train_test_split(spark, awkward_dir, test_share=0.6, seed=1)
    )
    assert len(
        get_test_ids(custom_split_df)
    ) / custom_split_df.count() == pytest.approx(0.6, abs=0.1)
    assert not default_test_ids <= get_test_ids(custom_split_df)


def test_grid_search_breaks_ties_by_lowest_pruning_then_depth_then_min_split():
    scores = {
        candidate: [0.5, 0.7]
        for candidate in reversed(tuning.PARAM_GRIDS["decision_tree"])
    }
    assert tuning.GridSearchResult(scores).best == TreeSettings(
        pruning=0.3, max_depth=3, min_split=2, features_per_split=5
    )


def test_insufficient_rows_return_null_metrics_without_raising(
    spark, empty_dir, usable
):
    metrics_df = training.model_training_job(spark, empty_dir).drop("model", "split")
    assert_rows(metrics_df, [(0, None, None, None)] * 8)
    single_row_df = usable.orderBy("row_id").limit(1)
    search_results, model = tuning.tune_and_refit(
        single_row_df, tuning.PARAM_GRIDS["decision_tree"]
    )
    assert search_results.mean(search_results.best) is None
    assert (
        model.predict(single_row_df).first().prediction
        == single_row_df.first().client_lbs_value
    )
