"""Row numbering and top-N selection without shuffling the whole table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demand_signals.sources.scratch import checkpoint

# monotonically_increasing_id stores the row number in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str = "position"
) -> DataFrame:
    """Add a global 1-based row number, using a range-partitioned sort and per-partition offsets."""
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return sorted_df.withColumn(
        output_column, partition_offset + F.col("_id") % 2**_ROW_BITS
    ).drop("_id")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``position``. Spark applies a partial limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows in the given order, with ``position`` as the first column."""
    # The limit produces a single partition, so the generated IDs are consecutive from 0.
    return (
        df.orderBy(*order_by)
        .limit(n)
        .selectExpr("int(monotonically_increasing_id() + 1) AS position", "*")
    )
