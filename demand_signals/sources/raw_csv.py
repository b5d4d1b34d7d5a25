"""Read input tables from CSV files whose headers use either the source or the declared column names.

Columns are matched by header, so column order, an exported row index and blank headers do not matter. A line with the
wrong field count or a malformed value is rejected entirely, because a partially parsed row would corrupt the totals.
All files of a table must have the same header; a mismatch fails the job.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from demand_signals.functions import csv_fields
from demand_signals.sources import schemas

# Disable column pruning: it stops parsing at the last required field, so a wrong field count would go undetected.
_PERMISSIVE_READ_OPTIONS = {
    "header": False,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_misshapen",
    "columnPruning": False,
}


def read_valid_rows(
    spark: SparkSession, path: str, options: Mapping[str, object], table: str
) -> DataFrame:
    """Read the valid rows, renaming and casting declared columns and leaving any others as strings."""
    return (
        _read_and_validate_lines(spark, path, options, table)
        .filter("reason IS NULL")
        .select("row.*")
    )


def rejected_lines(
    spark: SparkSession, path: str, options: Mapping[str, object], table: str
) -> DataFrame:
    """Return the ``file``, ``reason`` and ``text`` of each rejected line."""
    return (
        _read_and_validate_lines(spark, path, options, table)
        .filter("reason != 'header'")
        .drop("row")
    )


def _read_and_validate_lines(
    spark: SparkSession, path: str, options: Mapping[str, object], table: str
) -> DataFrame:
    options = {"escape": '"', **options}
    csv_schema = spark.read.options(**options).csv(path, header=True).schema
    raw_df = spark.read.options(**options | _PERMISSIVE_READ_OPTIONS).csv(
        path, StructType([*csv_schema]).add("_misshapen", "string")
    )

    source_headers = schemas.CSV_HEADERS.get(table, {})
    fields_by_header = {
        name: field
        for field in schemas.INPUTS[table]
        for name in (source_headers.get(field.name), field.name)
    }
    quoted_names = {
        header: "`" + header.replace("`", "``") + "`" for header in csv_schema.names
    }
    select_exprs = []
    checks = ["WHEN _misshapen IS NOT NULL THEN 'wrong_field_count'"]
    for header in csv_schema.names:
        cell, field = csv_fields.missing_to_null(
            quoted_names[header]
        ), fields_by_header.get(header)
        select_exprs.append(
            f"{_cast_cell_sql(cell, field)} AS {field.name}"
            if field
            else f"{cell} AS {quoted_names[header]}"
        )
        if field and field.name not in schemas.IGNORED_COLUMNS:
            checks.append(
                f"WHEN {cell} IS NOT NULL AND {_cast_cell_sql(cell, field)} IS NULL THEN 'malformed_{field.name}'"
            )

    # Spark cannot validate headers that contain blank names, so header lines are read as data and detected here.
    validation_error = F.expr(f"CASE {' '.join(checks)} END")
    cells = F.array(*quoted_names.values())
    known_headers = [
        header for header in csv_schema.names if header in fields_by_header
    ]
    header_mismatch_error = F.raise_error(
        F.concat(F.lit(f"{table}: another header in "), "_metadata.file_path")
    )
    reason = (
        F.when(validation_error.isNull(), None)
        .when(
            F.array(*[quoted_names[header] for header in known_headers])
            == F.lit(known_headers),
            "header",
        )
        .when(
            F.size(F.array_intersect(cells, F.lit(known_headers))) > 1,
            header_mismatch_error,
        )
        .otherwise(validation_error)
    )
    return raw_df.select(
        F.expr(f"struct({', '.join(select_exprs)}) AS row"),
        F.col("_metadata.file_path").alias("file"),
        reason.alias("reason"),
        F.coalesce(
            "_misshapen", F.to_csv(F.struct(*quoted_names.values()), {"escape": '"'})
        ).alias("text"),
    )


def _cast_cell_sql(cell: str, field: StructField) -> str:
    # Exports use scientific notation for very large and very small measures, which a plain cast can parse.
    is_measure = field.dataType == schemas.DOUBLE
    return (
        f"TRY_CAST({cell} AS DOUBLE)"
        if is_measure
        else csv_fields.try_cast_field(cell, field.dataType)
    )
