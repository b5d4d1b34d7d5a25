"""Data profiling for any table: column statistics, missing values and duplicates.

Each summary scans the table once, regardless of the number of columns. NaN is treated as null throughout.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, NumericType, StructField

from demand_signals.functions.numbers import percent
from demand_signals.operators.columns import (
    columns_of_kind,
    union_all,
    replace_nan_with_null,
)
from demand_signals.sources.literals import create_literal_df

MISSING_TOKEN = "NA"

_DATE_TYPES = ("date", "timestamp", "timestamp_ntz")

# All columns are unpivoted and counted together. One slot per type avoids precision loss and casts to string.
_SLOT_TYPES = {"whole": "BIGINT", "fraction": "DOUBLE", "day": "DATE", "text": "STRING"}


def variable_summary(df: DataFrame) -> DataFrame:
    """Return each column's kind, non-null count, exact distinct count, minimum and maximum."""
    cells = _struct_array(
        _cell_sql(index, field) for index, field in enumerate(df.schema)
    )
    unpivoted_df = (
        replace_nan_with_null(df)
        .select(F.inline(cells))
        .dropna(how="all", subset=list(_SLOT_TYPES))
    )
    kind_by_slot = {
        "whole": "numeric",
        "fraction": "numeric",
        "day": "date",
        "text": "text",
    }
    metadata_df = create_literal_df(
        df.sparkSession,
        [
            (index, field.name, kind_by_slot[_slot_for_field(field)])
            for index, field in enumerate(df.schema)
        ],
        "index int, column_name string, kind string",
    )
    return (
        union_all([unpivoted_df.groupBy("index", *_SLOT_TYPES).count(), metadata_df])
        .groupBy("index")
        .agg(
            F.expr("max(column_name) AS column_name"),
            F.expr("max(kind) AS kind"),
            F.expr("nvl(sum(count), 0) AS filled_count"),
            F.expr("count(count) AS distinct_count"),
            F.expr("min(nvl(fraction, double(whole))) AS min_number"),
            F.expr("max(nvl(fraction, double(whole))) AS max_number"),
            F.expr("min(nvl(text, string(day))) AS min_text"),
            F.expr("max(nvl(text, string(day))) AS max_text"),
        )
        .drop("index")
    )


def missing_summary(df: DataFrame, extra_tokens: Sequence[str] = ()) -> DataFrame:
    """Count nulls and missing-value tokens per column, with their combined percentage of rows."""
    return _aggregate_and_explode(
        df, _missing_stats(df, (MISSING_TOKEN, *extra_tokens))
    )


def duplicate_columns(df: DataFrame) -> DataFrame:
    """Count differing rows for each pair of same-type columns, and flag identical pairs as duplicates."""
    return _aggregate_and_explode(df, _column_pair_stats(df))


def zero_counts(df: DataFrame, columns: Sequence[str], weight: str = "1") -> DataFrame:
    """Return the count and percentage of zeros per column. ``weight`` is SQL for each row's frequency weight."""
    row_count_sql = f"coalesce(sum({weight}), 0)"
    stats = _struct_array(
        f"{_sql_string_literal(name)} AS column_name, {row_count_sql} AS row_count, "
        f"coalesce(sum(IF(`{name}` = 0, {weight}, 0)), 0) AS zero_count"
        for name in columns
    )
    return _aggregate_and_explode(df, stats).withColumn(
        "zero_pct", percent("zero_count", "row_count")
    )


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Return the row count of each distinct non-null value and its percentage of all non-null rows."""
    values_df = df.select(F.col(column).alias("value")).dropna()
    counts_df = values_df.groupBy("value").agg(F.count("*").alias("row_count"))
    return counts_df.withColumn(
        "share_pct", percent("row_count", counts_df.agg(F.sum("row_count")).scalar())
    )


def health_summary(df: DataFrame) -> DataFrame:
    """Return one row with the table's shape and its percentages of numeric columns, missing cells and duplicates.

    Dates, and columns with ``date`` in their name, count as numeric. The first occurrence is not a duplicate.
    """
    column_count = len(df.columns)
    numeric_columns = columns_of_kind(df, "numeric")
    text_columns = columns_of_kind(df, "text")
    numeric_count = sum(
        name in numeric_columns or "date" in name or dtype in _DATE_TYPES
        for name, dtype in df.dtypes
    )
    missing_flags = [f"int(`{name}` IS NULL)" for name in df.columns]
    missing_flags += [
        f"int(`{name}` <=> {_sql_string_literal(MISSING_TOKEN)})"
        for name in text_columns
    ]
    equality_checks = {}
    for first, second in _comparable_pairs(df):
        equality_checks.setdefault(second, []).append(
            f"bool_and(`{first}` <=> `{second}`)"
        )
    duplicate_column_flags = [
        "0",
        *[f"int({' OR '.join(checks)})" for checks in equality_checks.values()],
    ]

    grouped_rows = replace_nan_with_null(df).groupBy(
        *[f"`{name}`" for name in df.columns]
    )
    return grouped_rows.agg(F.count("*").alias("_copies")).selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        f"{column_count} AS column_count",
        f"100D * {numeric_count} / {column_count} AS numeric_column_pct",
        f"100D * sum(_copies * ({' + '.join(missing_flags)})) / (sum(_copies) * {column_count}) AS missing_cell_pct",
        "coalesce(sum(_copies - 1), 0) AS duplicate_rows",
        "100D * sum(_copies - 1) / sum(_copies) AS duplicate_row_pct",
        f"IF(count(*) > 0, 100D * ({' + '.join(duplicate_column_flags)}) / {column_count}, NULL) AS duplicate_column_pct",
    )


def profile_report(df: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Return all summaries as one nested row, with distribution statistics for ``measures`` in ``shapes``."""
    column_stats_df = replace_nan_with_null(df).agg(
        _missing_stats(df, (MISSING_TOKEN,)).alias("missing_values"),
        _column_pair_stats(df).alias("duplicate_columns"),
        _shape_stats(measures).alias("shapes"),
    )
    sections_df = union_all(
        [
            health_summary(df).selectExpr("struct(*) AS health"),
            variable_summary(df).selectExpr(
                "sort_array(collect_list(struct(*))) AS variables"
            ),
            column_stats_df,
        ]
    )
    return sections_df.agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in sections_df.columns]
    )


def column_overview(reports_df: DataFrame) -> DataFrame:
    """Flatten the key statistics of ``profile_report`` rows into one row per ``table_name`` and column."""

    def build_entry_sql(section: str) -> str:
        return f"get(filter({section}, entry -> entry.column_name = variable.column_name), 0)"

    return (
        reports_df.withColumn("variable", F.explode("variables"))
        .selectExpr(
            "*",
            f"{build_entry_sql('missing_values')} AS missing",
            f"{build_entry_sql('shapes')} AS shape",
        )
        .selectExpr(
            "table_name",
            "variable.column_name",
            "health.row_count",
            "health.duplicate_rows",
            "missing.null_count + missing.token_count AS missing_count",
            "variable.distinct_count - int(missing.token_count > 0) AS distinct_count",
            "shape.zero_pct",
            "shape.skewness",
            "shape.kurtosis",
        )
    )


def _slot_for_field(field: StructField) -> str:
    for data_type, slot in (
        (IntegralType, "whole"),
        (NumericType, "fraction"),
        (DateType, "day"),
    ):
        if isinstance(field.dataType, data_type):
            return slot
    return "text"


def _cell_sql(index: int, field: StructField) -> str:
    values = dict.fromkeys(_SLOT_TYPES, "NULL") | {
        _slot_for_field(field): f"`{field.name}`"
    }
    return ", ".join(
        [
            f"{index} AS index",
            *[
                f"CAST({values[slot]} AS {_SLOT_TYPES[slot]}) AS {slot}"
                for slot in _SLOT_TYPES
            ],
        ]
    )


def _missing_stats(df: DataFrame, tokens: Sequence[str]) -> Column:
    text_columns = columns_of_kind(df, "text")
    tokens_sql = ", ".join(map(_sql_string_literal, tokens))

    def build_stats_sql(name: str) -> str:
        null_count = f"count_if(`{name}` IS NULL)"
        token_count = (
            f"count_if(`{name}` IN ({tokens_sql}))" if name in text_columns else "0L"
        )
        return (
            f"{_sql_string_literal(name)} AS column_name, {null_count} AS null_count, {token_count} AS token_count, "
            f"try_divide(100D * ({null_count} + {token_count}), count(*)) AS missing_pct"
        )

    return _struct_array(map(build_stats_sql, df.columns))


def _column_pair_stats(df: DataFrame) -> Column:
    def build_stats_sql(first: str, second: str) -> str:
        mismatch_count = f"count_if(NOT `{first}` <=> `{second}`)"
        return f"{_sql_string_literal(first)}, {_sql_string_literal(second)}, {mismatch_count}, {mismatch_count} = 0"

    fields = "first_column string, second_column string, differing_rows bigint, is_duplicate boolean"
    return _struct_array(build_stats_sql(*pair) for pair in _comparable_pairs(df)).cast(
        f"array<struct<{fields}>>"
    )


def _shape_stats(measures: Sequence[str]) -> Column:
    """Compute zero percentage, skewness and kurtosis, applying sample bias correction to Spark's population moments."""

    def build_stats_sql(name: str) -> str:
        x = f"`{name}`"
        n = f"double(count({x}))"
        has_variance = f"min({x}) < max({x})"
        return (
            f"{_sql_string_literal(name)}, try_divide(100D * count_if({x} = 0), count(*)), "
            f"IF({n} > 2 AND {has_variance}, skewness({x}) * sqrt({n} * ({n} - 1)) / ({n} - 2), NULL), "
            f"IF({n} > 3 AND {has_variance}, (({n} + 1) * kurtosis({x}) + 6) * ({n} - 1) / (({n} - 2) * ({n} - 3)), NULL)"
        )

    fields = "column_name string, zero_pct double, skewness double, kurtosis double"
    return _struct_array(map(build_stats_sql, measures)).cast(
        f"array<struct<{fields}>>"
    )


def _comparable_pairs(df: DataFrame) -> list[tuple[str, str]]:
    return [
        (first[0], second[0])
        for first, second in combinations(df.dtypes, 2)
        if first[1] == second[1]
    ]


def _struct_array(struct_fields: Iterable[str]) -> Column:
    return F.expr(
        f"array({', '.join(f'struct({fields})' for fields in struct_fields)})"
    )


def _aggregate_and_explode(df: DataFrame, stats: Column) -> DataFrame:
    return (
        replace_nan_with_null(df)
        .agg(stats.alias("figures"))
        .select(F.inline("figures"))
    )


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
