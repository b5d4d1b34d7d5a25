"""Ordinary least squares with a single intercept or per-theme intercepts (fixed effects).

Spark aggregates the rows into per-theme means and centred cross-products in one pass. Pooled across themes,
these give the same slopes as a regression with an indicator per theme (the Frisch-Waugh-Lovell theorem), while
the linear system has only one equation per feature. The theme intercepts stay in a distributed DataFrame.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_signals.functions.numbers import correlation, nan_to_null, sql_double
from demand_signals.functions.probability import t_test_p_value
from demand_signals.modelling import normal_equations
from demand_signals.modelling.features import LABEL, Features, require_inputs
from demand_signals.operators.joins import Lookup
from demand_signals.sources.files import Location
from demand_signals.sources.literals import create_literal_df
from demand_signals.sources.scratch import checkpoint

_OFFSET_SCHEMA = "theme_name string, theme_offset double"
_MIN_P_VALUE = 1e-9


@dataclass(frozen=True)
class LinearModel:
    """Predicts ``intercept`` plus the weighted features plus the theme offset, which is 0 for unseen themes.

    If ``intercept`` is None, the model could not be fitted and predicts null.
    """

    features: Features
    slopes: Sequence[float] = ()
    intercept: float | None = None
    theme_offsets: DataFrame | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is null where a feature is missing."""
        require_inputs(
            df, self.features, *([] if self.theme_offsets is None else ["theme_name"])
        )
        if self.intercept is None:
            return df.withColumn("prediction", F.lit(None).cast("double"))
        prediction = nan_to_null(
            F.expr(
                f"{sql_double(self.intercept)} + {_dot_product_sql(self.slopes, self.features.values())}"
            )
        )
        if self.theme_offsets is None:
            return df.withColumn("prediction", prediction)
        joined_df = Lookup.of(self.theme_offsets).join(df, ["theme_name"], "left")
        return joined_df.select(
            *df.columns,
            (prediction + F.expr("nvl(theme_offset, 0)")).alias("prediction"),
        )

    def save(self, model_dir: Location) -> None:
        if self.theme_offsets is not None:
            self.theme_offsets.write.parquet((model_dir / "theme_offsets").path)
        params = {
            "features": self.features,
            "slopes": list(self.slopes),
            "intercept": self.intercept,
        }
        (model_dir / "linear.json").write_text(json.dumps(params, indent=2))

    @classmethod
    def load(cls, model_dir: Location) -> "LinearModel":
        offsets_dir = model_dir / "theme_offsets"
        offsets_df = (
            model_dir.spark.read.schema(_OFFSET_SCHEMA).parquet(offsets_dir.path)
            if offsets_dir.exists()
            else None
        )
        return cls(
            **json.loads((model_dir / "linear.json").read_text()),
            theme_offsets=offsets_df,
        )


class Baseline(NamedTuple):
    """The reference theme for the intercept (the first by name), with its feature and label means."""

    theme_name: str | None
    row_count: int
    means: np.ndarray


@dataclass(frozen=True)
class LinearFit:
    """A least-squares solution and the statistics needed for regression diagnostics.

    ``varying`` flags which variables are non-constant: one entry per feature, then one for the label.
    ``theme_means`` is set only for fits with per-theme intercepts.
    """

    features: Features
    row_count: int
    theme_count: int
    solution: normal_equations.Solution
    varying: np.ndarray
    label_squares: float
    baseline: Baseline
    theme_means: DataFrame | None

    @property
    def is_unique(self) -> bool:
        return self.row_count > 0 and self.solution.rank == len(self.features)

    @property
    def degrees_of_freedom(self) -> int:
        return self.row_count - self.theme_count - int(self.solution.rank)

    @property
    def error_variance(self) -> float:
        """The estimated error variance, or NaN if there are no residual degrees of freedom."""
        return (
            self.solution.residual_squares / self.degrees_of_freedom
            if self.degrees_of_freedom > 0
            else np.nan
        )

    @property
    def std_errors(self) -> np.ndarray:
        return np.sqrt(self.error_variance * np.diagonal(self.solution.inverse))

    def model(self, only_if_unique: bool = False) -> LinearModel:
        if not self.row_count or (only_if_unique and not self.is_unique):
            return LinearModel(self.features)
        offsets_df = (
            None
            if self.theme_means is None
            else self._theme_offsets().select("theme_name", "theme_offset")
        )
        return LinearModel(
            self.features, self.solution.slopes.tolist(), self._intercept(), offsets_df
        )

    def summary(self) -> DataFrame:
        """Return each term's coefficient, standard error and significance, plus R-squared, for a ``by_theme`` fit."""
        total_ss = self.label_squares if self.varying[-1] else np.nan
        r2 = 1 - self.solution.residual_squares / total_ss
        adjusted_r2 = 1 - self.error_variance * (self.row_count - 1) / total_ss
        p_value = t_test_p_value(F.col("t_value"), F.lit(self.degrees_of_freedom))
        return (
            self._shared_terms()
            .unionByName(self._theme_terms())
            .withColumn("std_error", nan_to_null("std_error"))
            .withColumn("t_value", F.try_divide("coefficient", "std_error"))
            .withColumns(
                {
                    "p_value": F.when(p_value < _MIN_P_VALUE, 0.0).otherwise(p_value),
                    "row_count": F.lit(self.row_count).cast("bigint"),
                    "r2": nan_to_null(F.lit(float(r2))),
                    "adjusted_r2": nan_to_null(F.lit(float(adjusted_r2))),
                }
            )
        )

    def _intercept(self) -> float:
        return float(
            self.baseline.means[-1] - self.solution.slopes @ self.baseline.means[:-1]
        )

    def _shared_terms(self) -> DataFrame:
        """Return coefficients and standard errors for the intercept and the non-constant features."""
        terms = []
        if self.row_count:
            feature_means = self.baseline.means[:-1]
            leverage = (
                1 / self.baseline.row_count
                + feature_means @ self.solution.inverse @ feature_means
            )
            terms.append(
                (
                    "intercept",
                    self._intercept(),
                    np.sqrt(self.error_variance * leverage),
                )
            )
            terms += compress(
                zip(self.features, self.solution.slopes, self.std_errors, strict=True),
                self.varying,
            )
        return create_literal_df(
            self.theme_means.sparkSession,
            terms,
            "term string, coefficient double, std_error double",
        )

    def _theme_terms(self) -> DataFrame:
        """Return theme offsets with standard errors that combine the variance of both themes' means and the slopes."""
        diffs = self._gap_columns()[:-1]
        slope_terms = [
            f"{diff} * ({_dot_product_sql(row, diffs)})"
            for diff, row in zip(diffs, self.solution.inverse, strict=True)
        ]
        leverage = " + ".join(
            [f"1 / n + 1 / {max(self.baseline.row_count, 1)}", *slope_terms]
        )
        return self._theme_offsets().selectExpr(
            "'theme=' || theme_name AS term",
            "theme_offset AS coefficient",
            f"sqrt({sql_double(self.error_variance)} * ({leverage})) AS std_error",
        )

    def _theme_offsets(self) -> DataFrame:
        """Return each non-baseline theme with its mean differences from the baseline and its ``theme_offset``."""
        diffs = self._gap_columns()
        diff_exprs = [
            f"means[{i}] - {sql_double(mean)} AS {diffs[i]}"
            for i, mean in enumerate(self.baseline.means)
        ]
        return (
            self.theme_means.filter(
                F.col("theme_name") != F.lit(self.baseline.theme_name)
            )
            .selectExpr("*", *diff_exprs)
            .withColumn(
                "theme_offset",
                F.expr(
                    f"{diffs[-1]} - ({_dot_product_sql(self.solution.slopes, diffs[:-1])})"
                ),
            )
        )

    def _gap_columns(self) -> list[str]:
        return [f"gap_{index}" for index in range(len(self.baseline.means))]


def fit_least_squares(
    df: DataFrame, features: Features, by_theme: bool = False, label: str = LABEL
) -> LinearFit:
    """Regress ``label`` on the features using complete rows only. ``by_theme`` fits one intercept per theme."""
    n_vars = len(features) + 1
    if by_theme:
        moments = checkpoint(
            group_moments(df, features, label, ["theme_name"]).filter("n > 0")
        )
    else:
        moments = (
            group_moments(df, features, label, [])
            .filter("n > 0")
            .withColumn("theme_name", F.lit(""))
        )
    pooled = moments.selectExpr(
        "nvl(sum(n), 0) AS row_count",
        "count(*) AS theme_count",
        f"{_array_sql(f'sum(products[{cell}])' for cell in _upper_triangle(n_vars))} AS products",
        f"{_array_sql(f'sum(n * means[{index}]) / sum(n)' for index in range(n_vars))} AS means",
        f"{_array_sql(f'max(means[{index}]) - min(means[{index}])' for index in range(n_vars))} AS mean_ranges",
        "min(struct(theme_name, n, means)) AS baseline",
    ).first()

    means = np.array(pooled.means, dtype=float)
    within_products = np.array(pooled.products, dtype=float).reshape(n_vars, n_vars)
    total_ss = within_products[-1, -1]
    if pooled.theme_count > 1:
        total_ss += moments.selectExpr(
            f"sum(n * pow(means[{n_vars - 1}] - {sql_double(means[-1])}, 2))"
        ).first()[0]
    variation = (
        np.diagonal(within_products) + np.array(pooled.mean_ranges, dtype=float) ** 2
    )
    uncentred_ss = variation + pooled.row_count * means**2
    baseline_name, baseline_count, baseline_means = pooled.baseline or (None, 0, means)
    return LinearFit(
        features=dict(features),
        row_count=pooled.row_count,
        theme_count=pooled.theme_count,
        solution=normal_equations.solve(within_products, uncentred_ss),
        varying=normal_equations.has_variance(variation, uncentred_ss),
        label_squares=total_ss,
        baseline=Baseline(
            baseline_name, baseline_count, np.array(baseline_means, dtype=float)
        ),
        theme_means=moments.drop("products") if by_theme else None,
    )


def fit_per_theme(
    df: DataFrame, features: Mapping[str, str], label: str = LABEL
) -> DataFrame:
    """Fit a separate regression per theme. ``features`` maps each coefficient column to its feature's SQL.

    Themes with no unique solution, or too few complete rows to leave a residual degree of freedom, get nulls.
    """
    fit = normal_equations.solve_per_row("n", "means", "products", len(features) + 1)
    fit_exprs = [
        f"nanvl(fit[{index}], NULL) AS {name}"
        for index, name in enumerate(["intercept", *features, "r2"])
    ]
    fitted_df = group_moments(df, features, label, ["theme_name"]).withColumn(
        "fit", fit
    )
    return fitted_df.selectExpr("theme_name", "n AS row_count", *fit_exprs)


def label_correlations(
    df: DataFrame, features: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Return each feature's Pearson correlation with the label over pairwise-complete rows; null if undefined."""
    values_df = df.select(
        *[nan_to_null(name).alias(name) for name in (label, *features)]
    )
    pairs = values_df.unpivot(label, list(features), "feature", "x").dropna()
    return pairs.groupBy("feature").agg(
        F.count("*").alias("pair_count"), correlation("x", label).alias("correlation")
    )


def group_moments(
    df: DataFrame, features: Features, label: str, keys: Sequence[str]
) -> DataFrame:
    """Aggregate each group's complete rows into a count ``n``, ``means`` and centred cross-products ``products``.

    Each row of the cross-product matrix is aggregated as its own group. Computing all cells in one aggregation
    would generate a method too large for the JVM to compile.
    """
    variables = [*features.values(), label]
    names = [f"v{index}" for index in range(len(variables))]
    matrix_rows = (
        df.selectExpr(
            *keys,
            *[
                f"nanvl(double({sql}), NULL) AS {v}"
                for v, sql in zip(names, variables, strict=True)
            ],
        )
        .selectExpr("*", f"{' + '.join(names)} IS NOT NULL AS complete")
        .selectExpr("*", f"posexplode({_array_sql(names)}) AS (index, x)")
        .withColumn("x", F.expr("IF(complete, x, NULL)"))
        .groupBy(*keys, "index")
        .agg(
            F.expr("count(x) AS n"),
            F.expr("avg(x) AS mean"),
            F.expr(
                f"{_array_sql(f'count(x) * covar_pop(x, {name})' for name in names)} AS products"
            ),
        )
    )
    matrix = F.expr("sort_array(collect_list(struct(index, mean, products))) AS matrix")
    matrices = matrix_rows.groupBy(*keys, "n").agg(matrix)
    return matrices.selectExpr(
        *keys, "n", "matrix.mean AS means", "flatten(matrix.products) AS products"
    )


def _upper_triangle(size: int) -> list[int]:
    """Map each cell of a flattened symmetric matrix to its equivalent index on or above the diagonal."""
    return [
        min(row, column) * size + max(row, column)
        for row in range(size)
        for column in range(size)
    ]


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _dot_product_sql(weights: Iterable[float], terms: Iterable[str]) -> str:
    return " + ".join(
        f"{sql_double(weight)} * ({term})"
        for weight, term in zip(weights, terms, strict=True)
    )
