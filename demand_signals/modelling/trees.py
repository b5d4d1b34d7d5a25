"""Regression trees, random forests and boosted trees, fitted with MLlib or, for large or wide data, ``sparse_trees``.

A shallower or more heavily pruned tree is a truncated version of a larger one, and a smaller forest is a prefix
of a larger one. A single fitted forest can therefore evaluate many settings: each row is routed to its leaves,
and a lookup table gives each leaf's value after pruning. Post-pruning also implements ``min_split``,
which MLlib does not support.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_signals.modelling import sparse_trees
from demand_signals.modelling.binned import MAX_BINS
from demand_signals.modelling.features import LABEL, Features, require_inputs
from demand_signals.modelling.sparse_trees import SparseEnsemble
from demand_signals.sources.files import Location
from demand_signals.sources.scratch import checkpoint, scratch_folder

Ensemble = RandomForestRegressionModel | GBTRegressionModel | SparseEnsemble

_SEED = 42


@dataclass(frozen=True, order=True)
class TreeSettings:
    """Tree hyperparameters. Instances sort by their fields in declaration order, which breaks grid search ties.

    Attributes:
        pruning: Minimum reduction in a node's mean squared error required to split it.
        min_split: Minimum number of rows required to split a node.
        features_per_split: Number of randomly sampled features considered per split; 0 means all.
        step_size: Learning rate. If positive, the trees are boosted instead of averaged.
    """

    pruning: float = 0.0
    max_depth: int = 5
    min_split: int = 2
    trees: int = 1
    bootstrap: bool = False
    features_per_split: int = 0
    step_size: float = 0.0

    @property
    def distinct_trees(self) -> int:
        """The number of trees to fit. Without randomness, averaged trees are identical, so one is enough."""
        return (
            self.trees
            if self.bootstrap or self.features_per_split or self.step_size
            else 1
        )


@dataclass(frozen=True)
class FeatureLayout:
    """Layout of a vector of size ``width``: ``measures`` numeric features, then indicators with at most one set."""

    measures: int
    width: int


def training_set(
    df: DataFrame,
    columns: Sequence[str],
    partitions: int,
    sparse: FeatureLayout | None = None,
) -> DataFrame:
    """Return ``row_id``, ``actual`` and a ``features`` vector, partitioned and sorted by id.

    This makes fits independent of storage order. Passing a ``sparse`` layout selects ``sparse_trees`` over MLlib.
    """
    assembled = VectorAssembler(
        inputCols=list(columns), outputCol="features"
    ).transform(df)
    examples = assembled.select("row_id", F.col(LABEL).alias("actual"), "features")
    if sparse:
        examples = examples.withMetadata("features", {"layout": asdict(sparse)})
    return checkpoint(
        examples.repartition(partitions, "row_id").sortWithinPartitions("row_id")
    )


def grow(examples: DataFrame, settings: TreeSettings) -> Ensemble:
    """Fit trees to a non-empty ``training_set``."""
    if layout := examples.schema["features"].metadata.get("layout"):
        return sparse_trees.grow(examples, settings, seed=_SEED, **layout)
    common_params = {
        "labelCol": "actual",
        "maxDepth": settings.max_depth,
        "minInfoGain": settings.pruning,
        "featureSubsetStrategy": str(settings.features_per_split or "all"),
        "maxBins": MAX_BINS,
        "seed": _SEED,
    }
    if not settings.step_size:
        forest = RandomForestRegressor(
            numTrees=settings.distinct_trees,
            bootstrap=settings.bootstrap,
            **common_params,
        )
        return forest.fit(examples)
    # Boosted trees cannot be post-pruned, so require half of min_split in each child instead.
    # MLlib fits each tree to twice the residual, so halve the step size to get the requested learning rate.
    return GBTRegressor(
        maxIter=settings.trees,
        stepSize=settings.step_size / 2,
        minInstancesPerNode=math.ceil(settings.min_split / 2),
        **common_params,
    ).fit(examples)


def predict_variants(
    ensemble: Ensemble, examples: DataFrame, variants: Sequence[TreeSettings]
) -> DataFrame:
    """Add a ``predictions`` array with one entry per variant. No variant may be larger than the fitted ensemble."""
    return _with_predictions(
        ensemble, examples, _leaf_values(ensemble, variants, examples.sparkSession)
    )


def _with_predictions(
    ensemble: Ensemble, examples: DataFrame, leaf_values: Sequence[np.ndarray]
) -> DataFrame:
    """Add ``predictions`` by summing each row's ``leaf_values``, or use MLlib's prediction if there are none."""
    if isinstance(ensemble, SparseEnsemble):
        return examples.withColumn(
            "predictions", ensemble.sum_of_leaves("features", leaf_values)
        )
    if not leaf_values:
        return (
            ensemble.transform(examples)
            .withColumn("predictions", F.array("prediction"))
            .drop("prediction")
        )

    @F.arrow_udf("array<double>")
    def sum_leaf_values(leaf_lists: pa.Array) -> pa.Array:
        leaves = (
            leaf_lists.flatten()
            .to_numpy()
            .reshape(len(leaf_lists), len(leaf_values))
            .astype(np.intp)
        )
        sums = sum(values[leaves[:, tree]] for tree, values in enumerate(leaf_values))
        return pa.ListArray.from_arrays(
            np.arange(len(sums) + 1, dtype=np.int32) * sums.shape[1], sums.ravel()
        )

    with_leaves = ensemble.transform(
        examples, {ensemble.leafCol: "leaves", ensemble.predictionCol: ""}
    )
    return with_leaves.withColumn(
        "predictions", sum_leaf_values(vector_to_array("leaves", "float32"))
    ).drop("leaves")


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble with its features and settings. With no training rows, it has no ensemble and predicts null."""

    features: Features
    settings: TreeSettings
    ensemble: Ensemble | None
    leaf_values: Sequence[np.ndarray] = ()

    @classmethod
    def of(
        cls,
        features: Features,
        settings: TreeSettings,
        ensemble: Ensemble,
        spark: SparkSession,
    ) -> "TreeModel":
        """Create a model from a fitted ensemble. Leaf values are computed once here and saved with the model."""
        return cls(
            features, settings, ensemble, _leaf_values(ensemble, [settings], spark)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is null for rows with a missing feature."""
        require_inputs(df, self.features)
        if self.ensemble is None:
            return df.withColumn("prediction", F.lit(None).cast("double"))
        inputs = {
            f"_{name}": F.expr(f"nanvl(double({sql}), NULL)")
            for name, sql in self.features.items()
        }
        assembler = VectorAssembler(
            inputCols=list(inputs), outputCol="features", handleInvalid="keep"
        )
        predicted = _with_predictions(
            self.ensemble, assembler.transform(df.withColumns(inputs)), self.leaf_values
        )
        is_complete = " AND ".join(f"{name} IS NOT NULL" for name in inputs)
        return predicted.select(
            *df.columns,
            F.expr(f"IF({is_complete}, predictions[0], NULL) AS prediction"),
        )

    def save(self, folder: Location) -> None:
        if isinstance(self.ensemble, SparseEnsemble):
            (folder / "ensemble.json").write_text(self.ensemble.to_json())
        elif self.ensemble is not None:
            self.ensemble.save((folder / "ensemble").path)
        leaf_values = [values.tolist() for values in self.leaf_values]
        metadata = {
            "features": self.features,
            "settings": asdict(self.settings),
            "leaf_values": leaf_values,
        }
        (folder / "trees.json").write_text(json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, folder: Location) -> "TreeModel":
        metadata = json.loads((folder / "trees.json").read_text())
        settings = TreeSettings(**metadata["settings"])
        ensemble_dir = folder / "ensemble"
        model_class = (
            GBTRegressionModel if settings.step_size else RandomForestRegressionModel
        )
        ensemble = (
            model_class.load(ensemble_dir.path) if ensemble_dir.exists() else None
        )
        if (folder / "ensemble.json").exists():
            ensemble = SparseEnsemble.from_json((folder / "ensemble.json").read_text())
        if ensemble is not None and "leaf_values" not in metadata:
            return cls.of(metadata["features"], settings, ensemble, folder.spark)
        return cls(
            metadata["features"],
            settings,
            ensemble,
            list(map(np.array, metadata.get("leaf_values", ()))),
        )


def _leaf_values(
    forest: Ensemble, variants: Sequence[TreeSettings], spark: SparkSession
) -> list[np.ndarray]:
    """Return each tree's leaf contributions (left to right) per variant; empty if an MLlib model needs no pruning.

    PySpark exposes a forest's nodes only through the saved model. The node count is bounded by the settings.
    """
    if isinstance(forest, SparseEnsemble):
        return _node_values(forest, variants)
    if isinstance(forest, GBTRegressionModel) or (
        len(variants) == 1 and variants[0].min_split <= 2
    ):
        return []
    folder = scratch_folder(spark, "forest")
    forest.save(folder.path)
    fields = [
        f"nodeData.{field}"
        for field in ("id", "prediction", "rawCount", "gain", "leftChild", "rightChild")
    ]
    table = (
        spark.read.parquet((folder / "data").path).select("treeID", *fields).toArrow()
    )
    nodes = {
        (tree, node): rest
        for tree, node, *rest in zip(*table.to_pydict().values(), strict=True)
    }
    return [
        np.array(list(leaves.values()))
        for leaves in _prune_trees(nodes, forest.getNumTrees, variants)
    ]


def _node_values(
    ensemble: SparseEnsemble, variants: Sequence[TreeSettings]
) -> list[np.ndarray]:
    """Return each tree's contribution to each variant's prediction, indexed by the node where a row ends."""
    trees = list(enumerate(ensemble.trees))
    if step := variants[0].step_size:
        return [
            np.array([[node.mean] for node in tree]) * (step / 2 if tree_id else 1)
            for tree_id, tree in trees
        ]
    nodes = {
        (tree_id, index): (node.mean, node.rows, node.gain, node.left, node.left + 1)
        for tree_id, tree in trees
        for index, node in enumerate(tree)
    }
    leaves = _prune_trees(nodes, len(trees), variants)
    zeros = np.zeros(len(variants))
    return [
        np.array([leaves[tree_id].get(index, zeros) for index in range(len(tree))])
        for tree_id, tree in trees
    ]


def _prune_trees(
    nodes: Mapping, tree_count: int, variants: Sequence[TreeSettings]
) -> list[dict[int, np.ndarray]]:
    """Map each tree's leaves, left to right, to their contribution to each variant's prediction after pruning."""
    max_depths, min_splits, min_gains, forest_sizes = np.array(
        [(v.max_depth, v.min_split, v.pruning, v.distinct_trees) for v in variants]
    ).T

    def traverse(
        tree: int, node: int, depth: int, reached: np.ndarray, inherited: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Collect a subtree's leaf values. Variants pruned above this node keep the last reached ancestor's value."""
        prediction, rows, gain, left, right = nodes[tree, node]
        values = np.where(reached, prediction, inherited)
        if left < 0:
            return {node: values / forest_sizes}
        is_split = (
            reached & (depth < max_depths) & (rows >= min_splits) & (gain >= min_gains)
        )
        return traverse(tree, left, depth + 1, is_split, values) | traverse(
            tree, right, depth + 1, is_split, values
        )

    zeros = np.zeros(len(variants))
    return [
        traverse(tree, 0, 0, tree < forest_sizes, zeros) for tree in range(tree_count)
    ]
