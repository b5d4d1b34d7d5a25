"""Run streaming queries that load input files into tables.

Late data is always accepted, so there are no watermarks and state is retained indefinitely. State is stored off-heap
in RocksDB and checkpointed alongside the job's tables, so a restart resumes exactly where the last run ended.
"""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from demand_signals.sources.inputs import read_stream
from demand_signals.sources.keyed_table import KeyedTable
from demand_signals.sources.warehouse import Warehouse

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a file stream.

    With an ``interval`` such as ``"5 minutes"``, the stream keeps running and polls for new files at that interval.
    Without one, it processes all available files and then stops.
    """

    interval: str | None = None
    files_per_batch: int = 200


AVAILABLE_NOW = Pace()


class StreamJob:
    """The streaming queries of one job, with their tables and checkpoints under ``streams/<name>``."""

    def __init__(
        self, name: str, data_dir: str, warehouse: Warehouse, trigger_config: Pace
    ):
        self._spark = warehouse.spark
        self._data_dir = data_dir
        self._folder = warehouse.root / "streams" / name
        self._pace = trigger_config
        self._writers: dict[str, DataStreamWriter] = {}

    def arriving(self, table: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return read_stream(
            self._spark, self._data_dir, table, self._pace.files_per_batch
        )

    def table(self, keys: Sequence[str], schema: StructType) -> KeyedTable:
        """Return the job's target table."""
        return KeyedTable(self._folder / "table", keys, schema)

    def on_each_batch(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Register ``write_batch`` to receive the new or updated rows and the ID of each micro-batch."""
        self._writers["table"] = stream_df.writeStream.outputMode(
            "update"
        ).foreachBatch(write_batch)

    def append(self, name: str, stream_df: DataFrame) -> None:
        """Register a Parquet append sink. The file sink logs committed batches, so readers never see one twice."""
        self._writers[name] = stream_df.writeStream.format("parquet").option(
            "path", (self._folder / name).path
        )

    def keep_current(self, aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Run the job, upserting the updated rows of a streaming aggregation, and return the target table."""
        table = self.table(keys, aggregated_df.schema)
        self.on_each_batch(aggregated_df, table.upsert)
        self.run()
        return table.read()

    def run(self) -> None:
        """Run the job's queries concurrently until all have finished or one fails."""
        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        active_queries = []
        try:
            with _start_lock, _with_default_settings(
                self._spark, _state_settings(self._spark)
            ):
                for name, writer in self._writers.items():
                    checkpoint_dir = self._folder / "progress" / name
                    active_queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=checkpoint_dir.path
                        )
                    )
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, with one shuffle partition per core in local mode.

    Spark never coalesces state partitions, and the default of 200 stores would overload a single machine.
    """
    sc = spark.sparkContext
    local_settings = {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
    return _STATE_SETTINGS | (local_settings if sc.master.startswith("local") else {})


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings not already set on the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
