"""The outputs of the jobs, addressed by logical names such as ``processed/sales``."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demand_signals.session import run_concurrently
from demand_signals.sources import schemas
from demand_signals.sources.files import Location
from demand_signals.sources.scratch import scratch_folder
from demand_signals.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dataset:
    """Storage configuration for a named table."""

    format: str = "parquet"
    schema: StructType | None = None
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    def write(self, df: DataFrame, folder: Location) -> None:
        if self.schema is not None:
            df = schemas.conform_to_schema(df, self.schema, folder.path)
        df.write.save(
            folder.path,
            self.format,
            partitionBy=list(self.partition_by) or None,
            **self.write_options,
        )

    def read(self, folder: Location, schema: StructType | None = None) -> DataFrame:
        return folder.spark.read.load(
            folder.path, self.format, self.schema or schema, **self.read_options
        )


class Warehouse:
    """Named tables and models under one root folder.

    ``stamp`` is a fingerprint of the run's inputs and settings. ``build`` skips outputs already committed with
    the same fingerprint, which lets every job resume after an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        fingerprint: str = "",
        datasets: Mapping[str, Dataset] | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root) if root else scratch_folder(spark, "output")
        self.stamp = fingerprint
        self._datasets = datasets or {}
        self._written_schemas: dict[str, StructType] = {}

    def versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.root / name)

    def exists(self, name: str) -> bool:
        return self.versions(name).current() is not None

    def is_up_to_date(self, name: str) -> bool:
        current = self.versions(name).current()
        return bool(self.stamp) and current is not None and current.label == self.stamp

    def folder(self, name: str) -> Location:
        """Return the folder of the current version of ``name``."""
        current = self.versions(name).current()
        if current is None:
            raise FileNotFoundError(f"{name} has not been written under {self.root}")
        return current.folder

    def publish(self, name: str, write_fn: Callable[[Location], object]) -> Location:
        """Call ``write_fn`` on a new folder and commit it as the current version of ``name``."""
        folder = self.versions(name).publish(write_fn, self.stamp).folder
        log.info("Wrote %s to %s", name, folder)
        return folder

    def read(self, name: str) -> DataFrame:
        folder = self.folder(name)
        return self._dataset(name).read(folder, self._written_schemas.get(folder.path))

    def write(
        self, name: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the data read back from storage.

        ``check`` validates the written rows before the commit. If it raises, the previous version stays current.
        """
        dataset = self._dataset(name)

        def write_and_validate(folder: Location) -> None:
            dataset.write(df, folder)
            if check:
                check(dataset.read(folder, df.schema))

        folder = self.publish(name, write_and_validate)
        self._written_schemas[folder.path] = df.schema
        return dataset.read(folder, df.schema)

    def build(self, table_builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Compute and write the given tables concurrently, skipping any that are up to date."""

        def build_table(name: str) -> None:
            if self.is_up_to_date(name):
                log.info("Kept %s, which is up to date", name)
            else:
                self.write(name, table_builders[name]())

        run_concurrently(
            self.spark, [partial(build_table, name) for name in table_builders]
        )

    def _dataset(self, name: str) -> Dataset:
        return self._datasets.get(name.strip("/"), Dataset())
