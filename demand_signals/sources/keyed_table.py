"""A merge-on-read Parquet table that supports upserts without a full rewrite each time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demand_signals.operators.columns import union_all
from demand_signals.operators.joins import Lookup
from demand_signals.sources.files import Location
from demand_signals.sources.literals import create_literal_df
from demand_signals.sources.versions import Version, VersionedFolder


class KeyedTable:
    """A full snapshot plus subsequent delta batches. Reads apply the latest change for each key.

    An upsert writes only its own rows and is atomic: an interruption leaves either the old or the new state.
    Once ``max_batches`` deltas have accumulated, they are compacted into a new snapshot.
    """

    def __init__(
        self,
        root: Location,
        keys: Sequence[str],
        schema: StructType,
        max_batches: int = 16,
    ):
        self.keys = list(keys)
        self.schema = schema
        self.max_batches = max_batches
        self._spark = root.spark
        self._versions = VersionedFolder(root)

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been written."""
        current = self._versions.current()
        return current.number if current else 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current table, or the table as of an earlier ``version``."""
        live_versions = self._versions.live(version)
        deltas = [v for v in live_versions if v.is_delta]
        if deltas == live_versions:
            return self._newest_per_key(deltas)
        if not deltas:
            return self._load(live_versions[-1])
        return self.overlay(self._load(live_versions[-1]), self._newest_per_key(deltas))

    def overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return ``updates_df`` plus the rows of ``base_df`` whose keys have no update."""
        return updates_df.unionByName(
            Lookup.of(updates_df.select(*self.keys)).join(
                base_df, self.keys, "left_anti"
            )
        )

    def changes_since(self, version: int) -> DataFrame | None:
        """Return the rows upserted after ``version``, or None if a full snapshot has been written since."""
        newer_versions = [v for v in self._versions.live() if v.number > version]
        return (
            self._newest_per_key(newer_versions)
            if all(v.is_delta for v in newer_versions)
            else None
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Duplicate keys are allowed."""
        self._publish(df, "", delta=False)

    def upsert(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``updates_df``, which must have one row per key, replacing all stored rows with those keys.

        Streaming callers pass ``batch_id`` so that a batch replayed after a restart is detected and skipped.
        """
        label = "" if batch_id is None else f"batch-{batch_id}"
        live_versions = self._versions.live()
        if label and live_versions and live_versions[0].label == label:
            # A stateful stream commits its state only if the batch is fully consumed.
            updates_df.write.format("noop").mode("append").save()
            return
        self._publish(updates_df, label, delta=True)
        if sum(v.is_delta for v in live_versions) + 1 >= self.max_batches:
            self._publish(self.read(), label, delta=False)

    def _newest_per_key(self, deltas: Sequence[Version]) -> DataFrame:
        if not deltas:
            return create_literal_df(self._spark, [], self.schema)
        if len(deltas) == 1:
            return self._load(deltas[0])
        changes_df = union_all(
            self._load(delta).withColumn("_version", F.lit(delta.number))
            for delta in deltas
        )
        agg_exprs = [
            F.max_by(name, "_version").alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        return changes_df.groupBy(*self.keys).agg(*agg_exprs).select(*self.schema.names)

    def _load(self, version: Version) -> DataFrame:
        return self._spark.read.schema(self.schema).parquet(version.folder.path)

    def _publish(self, df: DataFrame, label: str, delta: bool) -> None:
        self._versions.publish(
            lambda folder: df.select(*self.schema.names).write.parquet(folder.path),
            label,
            delta,
        )
