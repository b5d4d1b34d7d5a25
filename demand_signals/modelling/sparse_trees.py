"""Train trees on a few numeric features and any number of one-hot indicators, in time linear in the row count.

MLlib scans every indicator of every row, although at most one is set per row. Here rows are partitioned by their
active indicator (slot), and each level of all trees takes one aggregation: labels are summed by node and bin, and
by node and indicator. Every indicator remains a candidate for every split, and split selection follows MLlib.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial, reduce
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_signals.functions.numbers import uniform_draw
from demand_signals.modelling import binned
from demand_signals.modelling.binned import (
    MAX_BINS,
    NO_SLOT,
    Block,
    Level,
    Node,
    Routes,
    Sums,
    take_unchecked,
)
from demand_signals.operators.columns import union_all

if TYPE_CHECKING:
    from demand_signals.modelling.trees import TreeSettings

_ByTree = dict[int, np.ndarray]

# As in MLlib, bin thresholds are computed from a sample of this size. All rows are then binned and aggregated.
_THRESHOLD_SAMPLE_SIZE = 10_000

# An indicator with more rows than this is treated as a skewed key and salted across all partitions.
_MAX_ROWS_TOGETHER = 20_000

# Up to this many partial aggregates are merged on the driver to avoid a shuffle.
_MAX_COLLECTED_SUMS = 32

_ROUNDS_PER_CHECKPOINT = 20

# Inverse CDF lookup table that maps a uniform 16-bit integer to a Poisson count with mean 1.
_POISSON_QUANTILES = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


@dataclass(frozen=True)
class SparseEnsemble:
    """Fitted trees, with the upper bin edges of each numeric feature and the feature vector size."""

    trees: Sequence[Sequence[Node]]
    thresholds: Sequence[np.ndarray]
    numFeatures: int

    def to_json(self) -> str:
        trees = [[astuple(node) for node in tree] for tree in self.trees]
        thresholds = [edges.tolist() for edges in self.thresholds]
        return json.dumps(
            {"trees": trees, "thresholds": thresholds, "width": self.numFeatures}
        )

    @classmethod
    def from_json(cls, text: str) -> "SparseEnsemble":
        payload = json.loads(text)
        trees = [[Node(*node) for node in tree] for tree in payload["trees"]]
        return cls(trees, list(map(np.array, payload["thresholds"])), payload["width"])

    def sum_of_leaves(self, features: str, node_values: Sequence[np.ndarray]) -> Column:
        """Sum each row's leaf values across trees. ``node_values`` has one array per tree, with one row per node."""
        routes = [Routes.of(tree) for tree in self.trees]
        thresholds = self.thresholds
        # Settings that prune nothing produce identical value columns, so deduplicate them before summing.
        columns = [column.tobytes() for column in np.vstack(node_values).T]
        distinct, inverse = np.unique(
            [columns.index(column) for column in columns], return_inverse=True
        )
        node_values = [values.take(distinct, axis=1) for values in node_values]

        @F.arrow_udf("array<double>")
        def sum_leaf_values(vectors: pa.Array) -> pa.Array:
            measures, slots = _unpack_vectors(vectors, len(thresholds))
            bins = binned.to_bins(measures, thresholds)
            sums = np.zeros((len(slots), node_values[0].shape[1]))
            for tree, values in zip(routes, node_values, strict=True):
                sums += take_unchecked(values, tree.leaves(bins, slots))
            sums = sums.take(inverse, axis=1)
            return pa.ListArray.from_arrays(
                np.arange(len(sums) + 1, dtype=np.int32) * sums.shape[1], sums.ravel()
            )

        return sum_leaf_values(_vector_entries(features))


def grow(
    examples: DataFrame, settings: "TreeSettings", measures: int, width: int, seed: int
) -> SparseEnsemble:
    """Fit trees to vectors of size ``width``: ``measures`` numeric features followed by one-hot indicators."""
    row_count = examples.count()
    rows = examples.select(
        "row_id", "actual", _vector_entries("features").alias("vector")
    )
    sample_df = rows.filter(
        uniform_draw("row_id", F.lit("bins"), seed=seed)
        < _THRESHOLD_SAMPLE_SIZE / row_count
    )
    sample_values, _ = _unpack_vectors(
        sample_df.select("vector").toArrow()["vector"].combine_chunks(), measures
    )
    thresholds = [
        _compute_bin_thresholds(values, min(MAX_BINS, row_count))
        for values in sample_values
    ]
    blocks = _blocks(rows, thresholds, examples.rdd.getNumPartitions(), seed).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    grower = _TreeGrower(examples.sparkSession, settings, measures, width)
    try:
        trees = (
            grower.boost(blocks, seed)
            if settings.step_size
            else grower.average(blocks, seed)
        )
    finally:
        blocks.unpersist()
    return SparseEnsemble(trees, thresholds, width)


@dataclass(frozen=True)
class _TreeGrower:
    spark: SparkSession
    settings: "TreeSettings"
    measures: int
    width: int

    def average(self, blocks: RDD, seed: int) -> list[list[Node]]:
        """Fit all trees of a random forest simultaneously."""
        bootstrap = self.settings.bootstrap
        return self._grow(
            blocks,
            _build_root_nodes(blocks, self.settings.distinct_trees, bootstrap),
            seed,
            bootstrap,
        )

    def boost(self, blocks: RDD, seed: int) -> list[list[Node]]:
        """Fit boosted trees as MLlib does: the first to the labels, the rest to twice the residuals at half step."""
        min_rows = math.ceil(self.settings.min_split / 2)
        trees = self._grow(
            blocks,
            _build_root_nodes(blocks, 1, bootstrap=False),
            seed,
            min_rows=min_rows,
        )
        try:
            for iteration in range(1, self.settings.trees):
                means = np.array([node.mean for node in trees[-1]])
                scale, step = (2, 1) if iteration == 1 else (1, self.settings.step_size)
                prev_blocks, blocks = blocks, blocks.map(
                    partial(
                        _with_residual_labels, Routes.of(trees[-1]), step * means, scale
                    )
                )
                blocks.persist(StorageLevel.MEMORY_AND_DISK)
                if iteration % _ROUNDS_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                # Each leaf predicts the mean of its rows, so the residuals sum to zero.
                trees += self._grow(
                    blocks,
                    [Node(trees[0][0].rows, 0.0)],
                    seed + iteration,
                    min_rows=min_rows,
                )
                prev_blocks.unpersist()
        finally:
            blocks.unpersist()
        return trees

    def _grow(
        self,
        blocks: RDD,
        roots: Sequence[Node],
        seed: int,
        bootstrap: bool = False,
        min_rows: int = 1,
    ) -> list[list[Node]]:
        trees, active = [[root] for root in roots], {
            tree_id: [0] for tree_id in range(len(roots))
        }
        rng = (
            self.spark._jvm.java.util.Random(seed)
            if 0 < self.settings.features_per_split < self.width
            else None
        )
        root_bins = {}
        for _ in range(self.settings.max_depth):
            levels = {
                tree_id: _build_level(trees[tree_id], nodes, max(min_rows, 1))
                for tree_id, nodes in active.items()
            }
            subsets = (
                {
                    tree_id: self._draw(rng, len(nodes))
                    for tree_id, nodes in active.items()
                }
                if rng
                else {}
            )
            splits, root_bins = _find_splits(
                blocks, levels, subsets, root_bins, bootstrap
            )
            children = {
                tree_id: self._split(trees[tree_id], nodes, splits[tree_id])
                for tree_id, nodes in active.items()
            }
            if not (
                active := {
                    tree_id: nodes for tree_id, nodes in children.items() if nodes
                }
            ):
                break
        return trees

    def _split(
        self, tree: list[Node], nodes: Sequence[int], splits: np.ndarray
    ) -> list[int]:
        """Apply splits that meet the minimum gain. Return the splittable children in MLlib's feature sampling order."""
        children = []
        for index, (gain, feature, split_bin, rows, total) in zip(
            nodes, splits.tolist(), strict=True
        ):
            if gain <= 0 or gain < self.settings.pruning:
                continue
            node, child_ids = tree[index], [len(tree), len(tree) + 1]
            node.gain, node.left = gain, len(tree)
            tree += [Node(node.rows - rows, node.total - total), Node(rows, total)]
            if feature < self.measures:
                node.measure, node.cut = int(feature), int(split_bin)
            else:
                node.slot = int(feature)
                child_ids.sort(key=lambda child: tree[child].mean)
            children += [child for child in child_ids if tree[child].rows > 1]
        return children[::-1]

    def _draw(self, rng: object, num_nodes: int) -> np.ndarray:
        """Reservoir-sample a feature subset for each node, matching MLlib's sample for the same seed."""
        size = self.settings.features_per_split
        remaining = self.spark.range(size, self.width, numPartitions=1)
        positions = [
            F.floor(F.rand(rng.nextLong()) * (F.col("id") + 1)).alias("place")
            for _ in range(num_nodes)
        ]
        candidates = union_all(
            remaining.select("id", F.lit(node).alias("node"), pos)
            for node, pos in enumerate(positions)
        )
        subsets = np.tile(np.arange(size), (num_nodes, 1))
        for feature, node, pos in sorted(
            candidates.filter(F.col("place") < size).collect()
        ):
            subsets[node, pos] = feature
        return subsets


def _find_splits(
    blocks: RDD,
    levels: dict[int, Level],
    subsets: _ByTree,
    root_bins: _ByTree,
    bootstrap: bool,
) -> tuple[_ByTree, _ByTree]:
    """Compute ``_best_splits`` for every active tree in a single pass over the data.

    Also return the root histograms, ``root_bins``, which the first pass computes and later passes reuse.
    """

    def aggregate_partition(partition: Iterator[Block]) -> Iterator[tuple[int, Sums]]:
        if partition_blocks := list(partition):
            for tree in levels:
                yield tree, reduce(
                    Sums.plus,
                    (aggregate_block(block, tree) for block in partition_blocks),
                )

    def aggregate_block(block: Block, tree: int) -> Sums:
        return binned.block_sums(
            block,
            levels[tree],
            _bootstrap_counts(block, tree) if bootstrap else None,
            subsets.get(tree),
        )

    def select_splits(
        tree: int, sums: Sums
    ) -> tuple[int, np.ndarray, np.ndarray | None]:
        by_bin = sums.bins_of_nodes(levels[tree], root_bins.get(tree))
        splits = _best_splits(by_bin, sums.by_slot, levels[tree], subsets.get(tree))
        return tree, splits, None if root_bins else by_bin[:, 0]

    partials = blocks.mapPartitions(aggregate_partition)
    tasks = blocks.getNumPartitions()
    if len(levels) * tasks > _MAX_COLLECTED_SUMS:
        best = (
            partials.reduceByKey(Sums.plus, min(tasks, len(levels)))
            .map(lambda kv: select_splits(*kv))
            .collect()
        )
    else:
        collected = partials.collect()
        best = [
            select_splits(
                tree,
                reduce(Sums.plus, (sums for key, sums in collected if key == tree)),
            )
            for tree in levels
        ]
    return {tree: splits for tree, splits, _ in best}, root_bins or {
        tree: bins for tree, _, bins in best
    }


def _best_splits(
    by_bin: np.ndarray, by_slot: np.ndarray, level: Level, subsets: np.ndarray | None
) -> np.ndarray:
    """Return each node's best split: gain, feature, last left bin, and the right child's row count and label sum."""
    right = by_bin.sum(axis=2, keepdims=True) - by_bin.cumsum(axis=2)
    rows = right.real.swapaxes(0, 1)
    totals = right.imag.swapaxes(0, 1)
    gain = binned.split_gains(
        rows,
        totals,
        level.rows[:, None, None],
        level.totals[:, None, None],
        level.min_rows,
    )
    if subsets is not None:
        gain[(subsets[:, :, None] != np.arange(gain.shape[1])).all(axis=1)] = 0
    measure, split_bin = np.divmod(gain.reshape(len(gain), -1).argmax(axis=1), MAX_BINS)
    best = np.arange(len(gain)), measure, split_bin
    splits = np.column_stack([gain[best], measure, split_bin, rows[best], totals[best]])

    group_keys, group_ids = np.unique(by_slot[:2], axis=1, return_inverse=True)
    slot_sums = np.vstack(
        [
            group_keys,
            *[np.bincount(group_ids.ravel(), values) for values in by_slot[2:]],
        ]
    )
    node, slot, rows, totals = binned.best_slots(slot_sums, level)
    node = node.astype(np.intp)
    gain = binned.split_gains(
        rows, totals, level.rows[node], level.totals[node], level.min_rows
    )
    is_better = gain > splits[node, 0]
    splits[node[is_better]] = np.column_stack(
        [gain, slot, np.zeros_like(slot), rows, totals]
    )[is_better]
    return splits


def _build_level(tree: Sequence[Node], nodes: Sequence[int], min_rows: int) -> Level:
    rows, totals = np.array([(tree[node].rows, tree[node].total) for node in nodes]).T
    return Level(Routes.of(tree), np.array(nodes), rows, totals, min_rows)


def _build_root_nodes(blocks: RDD, trees: int, bootstrap: bool) -> list[Node]:
    def aggregate_block(block: Block) -> np.ndarray:
        counts = (
            _bootstrap_counts(block, tree) if bootstrap else np.ones(len(block.keys))
            for tree in range(trees)
        )
        return np.array(
            [(weights.sum(), (weights * block.labels).sum()) for weights in counts],
            float,
        )

    return [
        Node(rows, total) for rows, total in blocks.map(aggregate_block).sum().tolist()
    ]


def _bootstrap_counts(block: Block, tree: int) -> np.ndarray:
    """Return each row's count in the tree's bootstrap sample. For a given tree, it depends only on the row key."""
    hashes = block.keys + np.uint64(tree * 0x9E3779B97F4A7C15 % 2**64)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes >>= np.uint64(48)
    return take_unchecked(_POISSON_QUANTILES, hashes.view(np.int64))


def _with_residual_labels(
    routes: Routes, fitted: np.ndarray, scale: float, block: Block
) -> Block:
    return block._replace(
        labels=scale
        * (
            block.labels
            - take_unchecked(fitted, routes.leaves(block.bins, block.slots))
        )
    )


def _blocks(
    rows: DataFrame, thresholds: Sequence[np.ndarray], tasks: int, seed: int
) -> RDD:
    """Partition rows by indicator, salting skewed indicators, and pack them into small blocks."""
    last_dense_index = F.expr(
        "size(vector.values) - int(nullif(array_position(reverse(vector.values), 1D), 0))"
    )
    last_index = F.coalesce(
        F.try_element_at("vector.indices", F.lit(-1)), last_dense_index
    )
    with_slot = rows.withColumn(
        "slot", F.when(last_index >= len(thresholds), last_index).otherwise(NO_SLOT)
    )
    skewed_counts = (
        with_slot.groupBy("slot").count().filter(F.col("count") > _MAX_ROWS_TOGETHER)
    )
    skewed_slots = [row.slot for row in skewed_counts.collect()]
    partitioned = with_slot.repartition(
        tasks, "slot", F.when(F.col("slot").isin(skewed_slots), F.col("row_id"))
    )
    ordered = partitioned.sortWithinPartitions("slot", "row_id")
    keyed = ordered.select(
        F.xxhash64(F.lit(seed), "row_id", F.lit("draws")).alias("key"),
        "actual",
        "vector",
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures, slots = _unpack_vectors(batch["vector"], len(thresholds))
            labels = batch["actual"].to_numpy().astype(float)
            arrays = (
                batch["key"].to_numpy(),
                labels,
                binned.to_bins(measures, thresholds).T,
                slots,
            )
            yield pa.record_batch({"arrays": [[array.tobytes() for array in arrays]]})

    def deserialize_blocks(partition: Iterator) -> Iterator[Block]:
        if arrays := [
            b"".join(chunks)
            for chunks in zip(*(row.arrays for row in partition), strict=True)
        ]:
            keys, labels, bins, slots = map(
                np.frombuffer, arrays, (np.uint64, float, np.uint8, np.int32)
            )
            yield from Block(
                keys,
                labels,
                bins.reshape(len(keys), -1).T,
                slots,
                np.array(skewed_slots),
            ).pieces()

    return keyed.mapInArrow(
        serialize_batches, "arrays array<binary>"
    ).rdd.mapPartitions(deserialize_blocks)


def _vector_entries(features: str) -> Column:
    """Return a vector's ``indices`` and ``values`` as a struct. Dense vectors get empty indices rather than null.

    Transferring a column of null arrays from Spark to Python takes time quadratic in the batch size.
    """
    vector = F.unwrap_udt(features)
    indices = F.coalesce(vector["indices"], F.array().cast("array<int>"))
    return F.struct(indices.alias("indices"), vector["values"].alias("values"))


def _unpack_vectors(
    vectors: pa.StructArray, measures: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``_vector_entries`` into a matrix with one row per numeric feature, and each vector's indicator index."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    lengths = values.value_lengths().to_numpy()
    flat_values = values.flatten().to_numpy()
    row = np.repeat(np.arange(len(vectors)), lengths)
    feature = np.arange(len(row)) - (lengths.cumsum() - lengths)[row]
    feature[(indices.value_lengths().to_numpy() > 0)[row]] = (
        indices.flatten().to_numpy()
    )
    matrix = np.zeros((measures, len(vectors)))
    slots = np.full(len(vectors), NO_SLOT, np.int32)
    is_measure = feature < measures
    is_set = (feature >= measures) & (flat_values != 0)
    matrix[feature[is_measure], row[is_measure]] = flat_values[is_measure]
    slots[row[is_set]] = feature[is_set]
    return matrix, slots


def _compute_bin_thresholds(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the midpoints between adjacent distinct values that give approximately equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= num_bins:
        return midpoints
    selected = []
    cumulative_counts = counts.cumsum().tolist()
    for index in range(len(midpoints)):
        target = (len(selected) + 1) * len(values) / num_bins
        if abs(cumulative_counts[index] - target) < abs(
            cumulative_counts[index + 1] - target
        ):
            selected.append(index)
    return midpoints[selected]
