"""Solve least squares from cross-product matrices, for a single fit or one fit per DataFrame row."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Serialise these helpers with the UDF so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Variation below this fraction of a variable's magnitude is treated as rounding error.
_VARIANCE_TOLERANCE = 1e-13
# Standardised features with an eigenvalue below this are linearly dependent.
_MIN_EIGENVALUE = 1e-11


class Solution(NamedTuple):
    slopes: np.ndarray
    inverse: np.ndarray
    rank: np.ndarray
    residual_squares: np.ndarray


def has_variance(centred_ss: np.ndarray, uncentred_ss: np.ndarray) -> np.ndarray:
    """Return whether each variable varies by more than rounding error, given its sums of squares."""
    return centred_ss > _VARIANCE_TOLERANCE**2 * uncentred_ss


def solve(products: np.ndarray, uncentred_ss: np.ndarray) -> Solution:
    """Regress the last variable on the others, given their centred cross-products. Leading axes are batch dimensions.

    Collinear features get the minimum-norm solution, and ``rank`` is then less than the number of features.
    """
    products = np.where(
        np.isfinite(products).all(axis=(-2, -1), keepdims=True), products, 0.0
    )
    xx = products[..., :-1, :-1]
    xy = products[..., :-1, -1]
    yy = products[..., -1, -1]
    centred_ss = np.diagonal(xx, axis1=-2, axis2=-1)
    scale = 1 / np.sqrt(
        np.where(has_variance(centred_ss, uncentred_ss[..., :-1]), centred_ss, np.inf)
    )
    scales = scale[..., :, None] * scale[..., None, :]

    eigenvalues, vectors = np.linalg.eigh(xx * scales)
    nonzero = eigenvalues > _MIN_EIGENVALUE
    inverse = (
        (vectors / np.where(nonzero, eigenvalues, np.inf)[..., None, :])
        @ vectors.swapaxes(-1, -2)
        * scales
    )
    slopes = (inverse @ xy[..., None])[..., 0]
    return Solution(
        slopes,
        inverse,
        nonzero.sum(axis=-1),
        np.maximum(yy - (slopes * xy).sum(axis=-1), 0.0),
    )


def solve_per_row(
    count_col: str, means_col: str, products_col: str, n_vars: int
) -> Column:
    """Return an array of the intercept, slopes and R-squared for each row of moments, with NaN where undefined."""

    @F.arrow_udf("array<double>")
    def least_squares(
        counts: pa.Array, mean_lists: pa.Array, product_lists: pa.Array
    ) -> pa.Array:
        n = counts.to_numpy(zero_copy_only=False)
        means = mean_lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_vars)
        products = (
            product_lists.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, n_vars, n_vars)
        )
        uncentred_ss = n[:, None] * means**2
        fit = solve(products, uncentred_ss)
        total_ss = np.where(
            has_variance(products[:, -1, -1], uncentred_ss[:, -1]),
            products[:, -1, -1],
            np.nan,
        )
        intercept = means[:, -1] - (fit.slopes * means[:, :-1]).sum(axis=1)
        results = np.column_stack(
            [intercept, fit.slopes, 1 - fit.residual_squares / total_ss]
        )
        results[(fit.rank < n_vars - 1) | (n <= n_vars)] = np.nan
        return pa.ListArray.from_arrays(
            np.arange(len(n) + 1, dtype=np.int32) * (n_vars + 1), results.ravel()
        )

    return least_squares(count_col, means_col, products_col)
