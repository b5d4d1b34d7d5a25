"""Tune tree hyperparameters by cross-validation, then refit the best candidate on the key drivers."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_signals.functions.numbers import uniform_draw
from demand_signals.modelling import trees
from demand_signals.modelling.features import (
    ALL_FEATURES,
    KEY_DRIVERS,
    Features,
    ThemeEncoder,
    with_features,
)
from demand_signals.modelling.metrics import r_squared
from demand_signals.modelling.trees import FeatureLayout, TreeModel, TreeSettings
from demand_signals.session import run_concurrently
from demand_signals.sources.literals import create_literal_df

_FOLD_SEED = 7

# Round scores so that floating-point summation order cannot break a tie between equal candidates.
_SCORE_DECIMALS = 12

# Target number of feature values scanned per task and tree level; fewer do not justify the task overhead.
# Routing a row to its node costs about as much as scanning ten values.
_VISITS_PER_TASK = 20_000_000
_VISITS_PER_ROW = 10

# Boosting waits on straggler tasks hundreds of times, so limit MLlib to the rows one core can scan quickly.
_BOOSTED_ROWS_PER_CORE = 250_000

# MLlib stores a four-byte bin index for every feature of every row, regardless of sparsity.
_MAX_VALUES_PER_TASK = 16_000_000

# MLlib scans every indicator of every row, and stores a count for every row and tree of a forest.
# Above these limits, training uses sparse_trees, which does neither.
_MAX_MLLIB_INDICATORS = 64
_MAX_MLLIB_COUNTS = 10_000_000


def build_param_grid(**choices: Sequence) -> list[TreeSettings]:
    """Return every combination of the given ``TreeSettings`` field values."""
    return [
        TreeSettings(**dict(zip(choices, values, strict=True)))
        for values in product(*choices.values())
    ]


PARAM_GRIDS = {
    "decision_tree": build_param_grid(
        max_depth=(3, 5), min_split=(2, 5), pruning=(0.3, 0.5), features_per_split=(5,)
    ),
    "random_forest": build_param_grid(
        trees=(100, 200, 300),
        max_depth=(3, 5),
        min_split=(2, 5),
        pruning=(0.3, 0.5),
        bootstrap=(True, False),
    ),
    "boosted_trees": build_param_grid(trees=(100,), max_depth=(6,), step_size=(0.3,)),
}


@dataclass(frozen=True)
class GridSearchResult:
    """Each candidate's R-squared on each validation fold; None where a fold is too small to score."""

    scores: dict[TreeSettings, list[float | None]]

    def mean(self, candidate: TreeSettings) -> float | None:
        fold_scores = self.scores[candidate]
        return None if None in fold_scores else sum(fold_scores) / len(fold_scores)

    @property
    def best(self) -> TreeSettings:
        scored = [
            (-self.mean(candidate), candidate)
            for candidate in self.scores
            if self.mean(candidate) is not None
        ]
        return min(scored)[1] if scored else min(self.scores)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate, with its settings, its scores and an ``is_best`` flag."""
        best = self.best
        rows = [
            (*asdict(c).values(), *scores, self.mean(c), c == best)
            for c, scores in sorted(self.scores.items())
        ]
        folds_ddl = ", ".join(
            f"fold{fold + 1}_r2 double" for fold in range(len(self.scores[best]))
        )
        settings_ddl = (
            "pruning double, max_depth int, min_split int, trees int, bootstrap boolean, "
            "features_per_split int, step_size double"
        )
        return create_literal_df(
            spark, rows, f"{settings_ddl}, {folds_ddl}, mean_r2 double, is_best boolean"
        )


def grid_search(
    train: DataFrame, candidates: Sequence[TreeSettings], folds: int = 2
) -> GridSearchResult:
    """Cross-validate the candidates on valid training rows, using all features and one-hot encoded themes.

    Candidates that can be derived by pruning the same forest share a single fit per fold.
    """
    spark = train.sparkSession
    groups = _group_by_base_settings(candidates)
    scores = {candidate: [None] * folds for candidate in candidates}
    fold_col = F.floor(uniform_draw("row_id", seed=_FOLD_SEED) * folds)
    row_count, non_empty_folds = train.agg(
        F.count("*"), F.collect_set(fold_col)
    ).first()
    if len(non_empty_folds) < 2:
        return GridSearchResult(scores)

    encoder = ThemeEncoder().fit(train)
    num_measures = len(ALL_FEATURES)
    num_indicators = encoder.indicator_count
    rows_per_fit = row_count - row_count // folds
    use_mllib = all(
        _should_use_mllib(rows_per_fit, num_indicators, base) for base in groups
    )
    sparse = (
        None
        if use_mllib
        else FeatureLayout(num_measures, num_measures + num_indicators)
    )
    width = num_measures + (1 if sparse else num_indicators)
    partitions = max(
        _choose_partition_count(spark, rows_per_fit, width, base) for base in groups
    )
    encoded = with_features(encoder.transform(train), ALL_FEATURES)
    examples = trees.training_set(
        encoded, [*ALL_FEATURES, "theme_indicators"], partitions, sparse
    )

    def score_fold(base: TreeSettings, fold: int) -> None:
        ensemble = trees.grow(examples.filter(fold_col != fold), base)
        held_out = trees.predict_variants(
            ensemble, examples.filter(fold_col == fold), groups[base]
        )
        by_variant = held_out.select(
            "actual", F.posexplode("predictions").alias("variant", "prediction")
        )
        for variant, r2 in (
            by_variant.groupBy("variant")
            .agg(F.round(r_squared(), _SCORE_DECIMALS))
            .collect()
        ):
            scores[groups[base][variant]][fold] = r2

    run_concurrently(
        spark,
        [
            partial(score_fold, base, fold)
            for base in groups
            for fold in non_empty_folds
        ],
    )
    return GridSearchResult(scores)


def fit_trees(
    train: DataFrame, settings: TreeSettings, features: Features = KEY_DRIVERS
) -> TreeModel:
    """Fit a tree model with the given settings on valid training rows."""
    row_count = train.count()
    if not row_count:
        return TreeModel(features, settings, None)
    partitions = _choose_partition_count(
        train.sparkSession, row_count, len(features), settings
    )
    sparse = (
        None
        if _should_use_mllib(row_count, 0, settings)
        else FeatureLayout(len(features), len(features))
    )
    examples = trees.training_set(
        with_features(train, features), list(features), partitions, sparse
    )
    return TreeModel.of(
        features, settings, trees.grow(examples, settings), train.sparkSession
    )


def tune_and_refit(
    train: DataFrame, candidates: Sequence[TreeSettings]
) -> tuple[GridSearchResult, TreeModel]:
    """Run a grid search and refit the best candidate on all training rows, using only the key drivers."""
    if len(candidates) == 1:
        jobs = [
            partial(grid_search, train, candidates),
            partial(fit_trees, train, candidates[0]),
        ]
        return tuple(run_concurrently(train.sparkSession, jobs))
    search = grid_search(train, candidates)
    return search, fit_trees(train, search.best)


def _group_by_base_settings(
    candidates: Sequence[TreeSettings],
) -> dict[TreeSettings, list[TreeSettings]]:
    """Map the base settings of each fit to the candidates that can be derived from it by pruning."""
    groups = defaultdict(list)
    for candidate in dict.fromkeys(candidates):
        sampling_key = (candidate.bootstrap, candidate.features_per_split)
        groups[candidate if candidate.step_size else sampling_key].append(candidate)
    return {
        replace(
            members[0],
            pruning=min(member.pruning for member in members),
            max_depth=max(member.max_depth for member in members),
            min_split=min(member.min_split for member in members),
            trees=max(member.trees for member in members),
        ): members
        for members in groups.values()
    }


def _should_use_mllib(
    row_count: int, num_indicators: int, settings: TreeSettings
) -> bool:
    max_rows = (
        _BOOSTED_ROWS_PER_CORE
        if settings.step_size
        else _MAX_MLLIB_COUNTS / settings.distinct_trees
    )
    return num_indicators <= _MAX_MLLIB_INDICATORS and row_count <= max_rows


def _choose_partition_count(
    spark: SparkSession, row_count: int, width: int, settings: TreeSettings
) -> int:
    """Return the number of partitions for rows stored as ``width`` values each.

    Boosting runs hundreds of short jobs and benefits from fewer tasks; a forest fits all its trees at once.
    """
    value_count = row_count * (width + _VISITS_PER_ROW)
    visits = value_count * (1 if settings.step_size else settings.distinct_trees)
    parallelism = min(
        math.ceil(visits / _VISITS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return max(parallelism, math.ceil(value_count / _MAX_VALUES_PER_TASK))
