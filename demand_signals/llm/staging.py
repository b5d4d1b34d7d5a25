"""Materialize intermediate tables in shared storage to truncate lineage and survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from demand_signals.sources.files import Location
from demand_signals.sources.scratch import scratch_root

Stage = Callable[[DataFrame], DataFrame]

_STAGING_CONF = {
    # Split skewed join keys across tasks. AQE can only do this when both sides come directly from a
    # shuffle, so operators materialize an aggregate before joining it back to its source rows.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialize(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back. The files are retained while lazy results may need them."""
    spark = df.sparkSession
    path = ((folder or scratch_root(spark)) / f"table-{uuid.uuid4().hex}").path
    with _override_conf(spark, _STAGING_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``materialize`` whose tables are deleted when the ``with`` block exits."""
    with scratch_root(spark).temporary_subfolder("work") as folder:
        yield lambda df: materialize(df, folder)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _override_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
