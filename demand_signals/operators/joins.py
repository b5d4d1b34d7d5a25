"""Skew-aware joins between a large fact table and a lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from demand_signals.sources.scratch import checkpoint

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_TASK = 500_000
MAX_SPLIT_KEYS = 100_000

_SAMPLED_ROWS_PER_TASK = 200


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with size statistics for choosing a safe join strategy."""

    rows: DataFrame
    row_count: int
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint a DataFrame with a flat schema, estimating its size in the same pass."""
        string_sizes = [
            f"coalesce(octet_length(`{name}`), 0)"
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        row_bytes = " + ".join([f"{16 * len(df.columns)}L", *string_sizes])
        observation = Observation()
        metrics = F.expr("count(*) AS row_count"), F.expr(
            f"nvl(sum({row_bytes}), 0) AS size_bytes"
        )
        return cls(checkpoint(df.observe(observation, *metrics)), **observation.get)

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= BROADCAST_BYTES

    def join(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` to this lookup, using a broadcast join if the lookup is small and a salted join otherwise."""
        if self.is_small:
            return facts.join(F.broadcast(self.rows), list(keys), how)
        return salted_join(facts, self.rows, keys, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys in ``facts`` to spread them across tasks.

    The salt count per key is estimated from a sample. Only lookup rows for hot keys are replicated, once per salt.
    Sampling and the ``MAX_SPLIT_KEYS`` limit affect only partitioning, never the join result.
    """
    keys = list(keys)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    hot_keys = checkpoint(
        facts.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(
            F.ceil(F.count("*") / (fraction * rows_per_task))
            .cast("int")
            .alias("_tasks")
        )
        .filter("_tasks > 1")
        .orderBy(F.desc("_tasks"))
        .limit(MAX_SPLIT_KEYS)
    )
    num_salts = F.coalesce("_tasks", F.lit(1))
    # Hashing the partition ID spreads out duplicate rows and, unlike a random salt, is deterministic across retries.
    hashable_cols = [
        name
        for name, dtype in facts.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    fact_salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), num_salts)
    lookup_salt = F.explode(F.sequence(F.lit(0), num_salts - 1))

    salted_facts = facts.join(F.broadcast(hot_keys), keys, "left").withColumn(
        "_salt", fact_salt
    )
    salted_lookup = lookup.join(F.broadcast(hot_keys), keys, "left").withColumn(
        "_salt", lookup_salt
    )
    return (
        salted_facts.drop("_tasks")
        .join(salted_lookup.drop("_tasks"), [*keys, "_salt"], how)
        .drop("_salt")
    )
