"""Helpers for preserving input columns through an operator and identifying rows with null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_ID_SENTINEL = 2**63 - 1
FINGERPRINT_TYPE = "struct<high: bigint, low: bigint>"


def wrap(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns of ``df`` in a ``row`` struct to avoid name collisions with the added ``extra_columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items())
    )


def field(name: str) -> Column:
    """Return an input column from the ``row`` struct."""
    return F.col("row").getField(name)


def unwrap_rows(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Restore the input columns and append ``results``, replacing any input column with the same name."""
    input_columns = {
        name.lower(): field(name).alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            input_columns
            | {name.lower(): column.alias(name) for name, column in results.items()}
        ).values()
    )


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def is_not_blank(text: Column) -> Column:
    """Check for any character other than ASCII whitespace. The first byte usually suffices, which avoids decoding."""
    return (text >= "!") | text.rlike(r"\S")


def id_or_sentinel(identifier: Column | str) -> Column:
    """Replace a null id with a sentinel that works as a join key and sorts last."""
    return F.coalesce(identifier, F.lit(NULL_ID_SENTINEL))


def fingerprint(*values: Column | str) -> Column:
    """Hash ``values`` into a 128-bit join key. A 64-bit hash would have collisions at ten billion texts."""
    return F.struct(
        F.xxhash64(*values).alias("high"), F.xxhash64(F.lit(1), *values).alias("low")
    )
