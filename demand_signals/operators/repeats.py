"""Deduplication for batch and streaming DataFrames."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Drop duplicate rows by ``keys``, or by all columns if ``keys`` is omitted.

    Spark partially deduplicates batch data before the shuffle, but not streams. Each Arrow batch of a stream is
    therefore deduplicated first, to avoid the skew of sending every copy of a frequent row to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    pre_shuffle_df = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return pre_shuffle_df.dropDuplicates(keys and list(keys))
