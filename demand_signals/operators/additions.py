"""Merge accepted records from delivered files into the stored input tables.

The result depends only on the set of loaded files, not on how they were batched or their load order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ARRIVAL_ORDER = ("received_at", "drop_id", "line_no")


def deduplicate_drops(ledger: DataFrame) -> DataFrame:
    """Return the ``received_at`` and ``drop_id`` of the earliest readable file for each dataset and content digest."""
    by_digest = ledger.filter("status = 'ok'").groupBy(
        "dataset", F.expr("nvl(digest, string(drop_id))")
    )
    return by_digest.agg(
        F.expr("min(struct(received_at, drop_id)) AS earliest")
    ).select("earliest.*")


def insert_new_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the latest complete record for each new key to a lookup table, leaving existing rows unchanged."""
    complete = incoming.dropna(subset=existing.columns)
    latest = complete.groupBy(*keys).agg(
        F.max(F.struct(*_ARRIVAL_ORDER, *existing.columns)).alias("line")
    )
    new_rows = latest.join(existing.select(*keys).distinct(), list(keys), "left_anti")
    return existing.unionByName(
        new_rows.select(*[f"line.{name}" for name in existing.columns])
    )
