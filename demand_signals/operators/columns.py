"""Helpers for selecting and normalising columns and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from demand_signals.functions.numbers import nan_to_null

_TYPES_BY_KIND = {"numeric": NumericType, "text": StringType}


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Return the names of the columns of the given kind: ``numeric`` or ``text``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _TYPES_BY_KIND[kind])
    ]


def keep_columns(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Select the given columns, or all columns if none are given."""
    return df.select(*columns) if columns else df


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return (
        df.withColumns({name: nan_to_null(f"`{name}`") for name in float_cols})
        if float_cols
        else df
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Catalyst inlines a projected expression into every filter that references it. Using a generator prevents this.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding a leading ``label_col`` column with each one's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
