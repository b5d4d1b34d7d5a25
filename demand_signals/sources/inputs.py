"""Read input tables by name.

Throughout the library, ``data_dir`` can be:

- a directory containing ``<table>.parquet`` or ``<table>.csv``, each a file or a directory;
- a mapping from table names to a path, or to ``{"path": ..., "format": ..., "options": {...}}``;
- a JSON file containing such a mapping.
"""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from demand_signals.sources import raw_csv, schemas
from demand_signals.sources.files import Location

# One sentinel per data type, assumed never to occur in real data. Used to detect columns missing from a streamed file.
_MISSING_COLUMN_SENTINELS = {
    schemas.LONG: "-9223372036854775807L",
    schemas.DOUBLE: "-1.7976931348623157E308D",
    schemas.TEXT: "'<the file lacks this column>'",
    schemas.DATE: "DATE'1583-01-01'",
    schemas.TIMESTAMP: "TIMESTAMP'1583-01-01 00:00:00Z'",
}


@dataclass(frozen=True)
class Source:
    """The path, Spark data source format and reader options of an input table."""

    path: str
    format: str
    options: Mapping[str, object] = field(default_factory=dict)


def locate_input(spark: SparkSession, data_dir: str | Mapping, table: str) -> Source:
    """Resolve a table's source. An unspecified format is inferred from the extension, defaulting to Parquet."""
    if not isinstance(data_dir, Mapping) and str(data_dir).endswith(".json"):
        data_dir = json.loads(Location(spark, data_dir).read_text())
    if isinstance(data_dir, Mapping):
        if table not in data_dir:
            raise FileNotFoundError(f"The inputs name no location for {table}")
        config = (
            data_dir[table]
            if isinstance(data_dir[table], Mapping)
            else {"path": str(data_dir[table])}
        )
        extension = config["path"].rstrip("/").removesuffix(".gz").rpartition(".")[2]
        return Source(
            **{
                "format": (
                    extension if extension in ("csv", "json", "orc") else "parquet"
                ),
                **config,
            }
        )
    for extension in ("parquet", "csv"):
        location = Location(spark, data_dir) / f"{table}.{extension}"
        if location.exists():
            return Source(location.path, extension)
    raise FileNotFoundError(f"{data_dir} holds neither {table}.parquet nor {table}.csv")


def read_input(spark: SparkSession, data_dir: str | Mapping, table: str) -> DataFrame:
    """Read a table and conform it to its declared schema. Raises ``SchemaError`` for a missing or mistyped column."""
    return schemas.conform_to_schema(
        _read(spark, data_dir, table), schemas.INPUTS[table], table
    )


def read_as_stored(
    spark: SparkSession, data_dir: str | Mapping, table: str
) -> DataFrame:
    """Read and validate a table like ``read_input``, without adding or dropping columns."""
    raw_df = _read(spark, data_dir, table)
    schema = schemas.INPUTS[table]
    schemas.conform_to_schema(raw_df, schema, table)
    return raw_df.toDF(
        *[
            name.lower() if name.lower() in schema.names else name
            for name in raw_df.columns
        ]
    )


def malformed_lines(
    spark: SparkSession, data_dir: str | Mapping, table: str
) -> DataFrame | None:
    """Return a CSV table's rejected lines with their rejection reasons, or None for other formats."""
    source = locate_input(spark, data_dir, table)
    return (
        raw_csv.rejected_lines(spark, source.path, source.options, table)
        if source.format == "csv"
        else None
    )


def read_stream(
    spark: SparkSession, data_dir: str | Mapping, table: str, files_per_batch: int
) -> DataFrame:
    """Stream a table's Parquet files using its declared schema.

    A file with a missing or mistyped column fails its micro-batch before any of that batch is committed.
    """
    source = locate_input(spark, data_dir, table)
    if source.format != "parquet":
        raise FileNotFoundError(
            f"Only Parquet can be streamed, and {table} is {source.format}"
        )
    # Spark reads a missing column as null unless the schema defines a default, so default to a sentinel.
    schema = schemas.INPUTS[table]
    sentinels = {
        column.name: _MISSING_COLUMN_SENTINELS[column.dataType]
        for column in schema
        if column.name not in schemas.IGNORED_COLUMNS
    }
    defaults = {name: {"EXISTS_DEFAULT": value} for name, value in sentinels.items()}
    read_schema = StructType(
        [StructField(c.name, c.dataType, metadata=defaults.get(c.name)) for c in schema]
    )

    # Use a glob pattern so the source can be a single file; a plain path must be a directory.
    parent_dir, separator, basename = source.path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(read_schema).options(
        maxFilesPerTrigger=files_per_batch, **source.options
    )
    stream_df = reader.parquet(f"{parent_dir}{separator}{{{basename}}}")
    missing_column = F.coalesce(
        *[
            F.when(F.col(name) == F.expr(value), name)
            for name, value in sentinels.items()
        ]
    )
    error_expr = F.raise_error(
        F.format_string(f"{table}: column %s is missing", missing_column)
    )
    validated_df = stream_df.filter(
        F.when(missing_column.isNull(), True).otherwise(error_expr)
    )
    return validated_df.select(
        *[F.col(name).alias(name, metadata={"checked": True}) for name in schema.names]
    )


def row_position_columns(df: DataFrame) -> list[Column]:
    """Return metadata columns identifying each row's source file and index, or an empty list if unsupported."""
    metadata = df.metadataColumn("_metadata")
    field_names = df.select(metadata).schema[0].dataType.names
    return (
        [metadata[name] for name in ("file_name", "file_size", "row_index")]
        if "row_index" in field_names
        else []
    )


def input_fingerprint(
    spark: SparkSession,
    data_dir: str | Mapping,
    tables: tuple[str, ...],
    *settings: object,
) -> str:
    """Hash the input file listing, reader options and job settings so that a rerun can detect reusable outputs."""
    sources = [locate_input(spark, data_dir, table) for table in tables]
    files_df = spark.read.load(
        [source.path for source in sources], "binaryFile", recursiveFileLookup=True
    )
    listing_hash = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return hashlib.sha256(
        repr((listing_hash, [source.options for source in sources], settings)).encode()
    ).hexdigest()[:12]


def _read(spark: SparkSession, data_dir: str | Mapping, table: str) -> DataFrame:
    source = locate_input(spark, data_dir, table)
    if source.format == "csv":
        return raw_csv.read_valid_rows(spark, source.path, source.options, table)
    return spark.read.load(source.path, source.format, **source.options)
