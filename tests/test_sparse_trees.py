"""Tests for sparse tree training, which matches MLlib at a cost independent of the number of one-hot themes."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import OneHotEncoder

from demand_signals.modelling import binned, sparse_trees, store, trees, tuning
from demand_signals.modelling.trees import FeatureLayout, TreeSettings
from demand_signals.sources.warehouse import Warehouse
from tests.support import assert_rows, collect_rows

ROWS, THEMES = 3000, 80


def make_training_set(
    spark, num_indicators: int, partitions: int = 3, sparse: bool = True
):
    """Build a synthetic sales training set with one-hot encoded themes.

    One theme has a third of the rows, one is the all-zero reference category, and some have much higher sales.
    """
    themes_df = spark.range(ROWS, numPartitions=2).selectExpr(
        "id AS row_id",
        f"IF(id % 3 = 0, 7, IF(id % 50 = 1, {num_indicators}, pmod(hash(id), {THEMES}))) AS theme",
        "hash(id, 1) / 2e9 AS price",
        "pmod(hash(id, 2), 12) AS month",
    )
    uplift_sql = f"IF(theme % 7 = 0 AND theme < {THEMES}, 40 + 3 * theme, 0)"
    df = themes_df.selectExpr(
        "*",
        f"30 * price + month + {uplift_sql} + hash(row_id, 3) / 1e8 AS client_lbs_value",
    )
    encoded_df = (
        OneHotEncoder(inputCol="theme", outputCol="themes").fit(df).transform(df)
    )
    layout = FeatureLayout(2, 2 + num_indicators) if sparse else None
    return trees.training_set(
        encoded_df, ["price", "month", "themes"], partitions, layout
    )


def predictions(train_df, base_settings: TreeSettings, variants=()) -> np.ndarray:
    scored_df = trees.predict_variants(
        trees.grow(train_df, base_settings), train_df, variants or [base_settings]
    )
    return np.array(
        [
            row.predictions
            for row in sorted(scored_df.select("row_id", "predictions").collect())
        ]
    )


@pytest.fixture(scope="module")
def sparse(spark):
    return make_training_set(spark, THEMES)


@pytest.fixture(scope="module")
def dense(spark):
    return make_training_set(spark, THEMES, sparse=False)


@pytest.mark.parametrize("rows_together", [ROWS, 30])
def test_boosting_matches_mllib_with_and_without_splitting_skewed_themes(
    sparse, dense, monkeypatch, rows_together
):
    gbt_settings = TreeSettings(
        trees=4, max_depth=3, min_split=40, pruning=0.5, step_size=0.3
    )
    expected = predictions(dense, gbt_settings)
    monkeypatch.delattr(trees, "GBTRegressor")
    monkeypatch.setattr(sparse_trees, "_MAX_ROWS_TOGETHER", rows_together)
    monkeypatch.setattr(sparse_trees, "_ROUNDS_PER_CHECKPOINT", 2)
    np.testing.assert_allclose(predictions(sparse, gbt_settings), expected)


def test_pruned_tree_matches_mllib(sparse, dense, monkeypatch):
    variants = tuning.build_param_grid(
        max_depth=(3, 5), min_split=(2, 500), pruning=(0.3, 50.0)
    )
    expected = predictions(dense, TreeSettings(pruning=0.3), variants)
    monkeypatch.delattr(trees, "RandomForestRegressor")
    np.testing.assert_allclose(
        predictions(sparse, TreeSettings(pruning=0.3), variants), expected
    )


def test_forest_bootstraps_each_tree_independently_of_partitioning(
    spark, sparse, dense, monkeypatch
):
    forest_settings = TreeSettings(trees=30, max_depth=3, bootstrap=True)
    expected = predictions(dense, forest_settings)
    monkeypatch.delattr(trees, "RandomForestRegressor")
    sample_sizes = [
        tree[0].rows
        for tree in trees.grow(
            sparse, replace(forest_settings, trees=300, max_depth=0)
        ).trees
    ]
    assert np.mean(sample_sizes) == pytest.approx(ROWS, rel=0.01)
    assert np.std(sample_sizes) == pytest.approx(ROWS**0.5, rel=0.2)

    actual = predictions(sparse, forest_settings)
    np.testing.assert_allclose(
        predictions(make_training_set(spark, THEMES, partitions=1), forest_settings),
        actual,
    )
    assert np.corrcoef(actual.ravel(), expected.ravel())[0, 1] > 0.95


def test_indicators_are_detected_in_dense_vectors(spark):
    columns = {
        "price": "id % 5 + 1",
        "first": "int(id % 3 = 1)",
        "second": "int(id % 3 = 2)",
    }
    feature_exprs = [f"{sql} AS {name}" for name, sql in columns.items()]
    df = spark.range(30).selectExpr(
        "id AS row_id", "double(id % 3) AS client_lbs_value", *feature_exprs
    )
    train_df = trees.training_set(df, list(columns), 2, FeatureLayout(1, 3))
    np.testing.assert_allclose(
        predictions(train_df, TreeSettings(max_depth=2)).ravel(), np.arange(30) % 3
    )


def test_large_forest_refits_saves_and_loads_without_materializing_bootstrap_counts(
    spark, table, monkeypatch
):
    monkeypatch.delattr(trees, "RandomForestRegressor")
    train_df = spark.range(40_000).selectExpr(
        "id AS row_id", "id % 4 AS x", "10D * (id % 4) AS client_lbs_value"
    )
    model = tuning.fit_trees(
        train_df, TreeSettings(trees=300, max_depth=3, bootstrap=True), {"x": "x"}
    )
    test_df = table("x double", (0.0,), (1.0,), (9.0,), (None,))
    assert_rows(
        model.predict(test_df), [(0.0, 0.0), (1.0, 10.0), (9.0, 30.0), (None, None)]
    )
    warehouse = Warehouse(spark)
    store.save_model(warehouse, "forest", model)
    assert_rows(
        store.load_model(warehouse, "forest").predict(test_df),
        collect_rows(model.predict(test_df)),
    )


def test_feature_subsampling_matches_mllib(sparse, dense, monkeypatch):
    candidates = tuning.PARAM_GRIDS["decision_tree"]
    (base_settings,) = tuning._group_by_base_settings(candidates)
    expected = predictions(dense, base_settings, candidates)
    monkeypatch.delattr(trees, "RandomForestRegressor")
    np.testing.assert_allclose(predictions(sparse, base_settings, candidates), expected)


@pytest.mark.parametrize("rows_together", [ROWS, 30])
def test_block_size_does_not_affect_forest_predictions(
    sparse, monkeypatch, rows_together
):
    def build_small_blocks(*args):
        return build_blocks(*args).flatMap(lambda block: block.pieces(70))

    forest_settings = TreeSettings(trees=3, max_depth=4, bootstrap=True)
    build_blocks = sparse_trees._blocks
    expected = predictions(sparse, forest_settings)
    monkeypatch.setattr(sparse_trees, "_MAX_ROWS_TOGETHER", rows_together)
    monkeypatch.setattr(sparse_trees, "_blocks", build_small_blocks)
    np.testing.assert_allclose(predictions(sparse, forest_settings), expected)


def test_largest_node_histogram_is_derived_from_root_by_subtraction():
    bins = np.array([[0, 1, 1, 2]], np.uint8)
    labels = np.array([1.0, 2.0, 4.0, 8.0])
    block = binned.Block(
        np.zeros(4, np.uint64), labels, bins, np.full(4, binned.NO_SLOT), np.array([])
    )
    root_level = sparse_trees._build_level([binned.Node(4, 15)], [0], 1)
    child_level = sparse_trees._build_level(
        [binned.Node(4, 15, left=1, cut=0), binned.Node(1, 1), binned.Node(3, 14)],
        [1, 2],
        1,
    )
    root_histogram = binned.block_sums(block, root_level, None, None).bins_of_nodes(
        root_level, None
    )[:, 0]
    sums = binned.block_sums(block, child_level, None, None)
    assert sums.by_bin.real.sum() == 1
    assert sums.bins_of_nodes(child_level, root_histogram)[0, :, :3].tolist() == [
        [1 + 1j, 0, 0],
        [0, 2 + 6j, 1 + 8j],
    ]


@pytest.mark.parametrize("splits", [0, 127, 128])
def test_rows_are_routed_to_correct_leaves_in_small_and_large_trees(splits):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 64, (8, 500), np.uint8)
    slots = rng.integers(binned.NO_SLOT, 2, 500)
    split_rules = [
        {"measure": node % 8, "cut": 31} if node % 5 else {"slot": node % 2}
        for node in range(splits)
    ]
    tree = [
        binned.Node(0, 0, left=2 * node + 1, **rule)
        for node, rule in enumerate(split_rules)
    ]
    tree += [binned.Node(0, 0)] * (splits + 1)

    def find_leaf(row: int, node_index: int = 0) -> int:
        while (node := tree[node_index]).left >= 0:
            node_index = node.left + int(
                bins[node.measure, row] > node.cut or slots[row] == node.slot
            )
        return node_index

    assert binned.Routes.of(tree).leaves(bins, slots).tolist() == list(
        map(find_leaf, range(500))
    )


def test_dense_vectors_convert_to_arrow_without_null_arrays(spark):
    df = spark.range(30).selectExpr(
        "id AS row_id", "double(id % 3) AS client_lbs_value", "id % 3 + 1 AS price"
    )
    train_df = trees.training_set(df, ["price"], 2, FeatureLayout(1, 1))
    entries = (
        train_df.orderBy("row_id")
        .select(sparse_trees._vector_entries("features"))
        .toArrow()[0]
        .combine_chunks()
    )
    assert entries.field("indices").to_pylist() == [[]] * 30
    assert sparse_trees._unpack_vectors(entries, 1)[0].tolist() == [[1, 2, 3] * 10]
    np.testing.assert_allclose(
        predictions(train_df, TreeSettings(max_depth=2)).ravel(), np.arange(30) % 3
    )
