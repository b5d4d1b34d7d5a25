"""Source mixing to target weights by Poisson resampling, using only the DataFrame API."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_signals.llm.rows import text_or_empty, unwrap_rows, wrap
from demand_signals.operators.joins import Lookup
from demand_signals.sources.scratch import checkpoint


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Upsample or downsample each source to its target share of the text, then shuffle the documents globally.

    ``weights`` maps each source to its relative weight. Unlisted sources are dropped, and the weight of a source with
    no documents is redistributed to the others. By default, a source's weight is its size raised to the power
    ``1 / temperature``, which upweights small sources. The expected output size is ``epochs`` times that of ``docs``.

    Each document's copy count follows a Poisson distribution whose mean is its source's ``repeat_rate``. Sampling and
    ordering use hashes of the id, text and ``seed``, so they are deterministic across reruns and task retries. Returns
    the input columns plus ``repeat_rate``, ``copy`` (zero-based) and ``shuffle_key``, sorted by ``shuffle_key``.
    Existing columns with these names are overwritten.

    A document's size is its byte length plus one, so null and empty texts also count. Rows with a null source form a
    separate source, keyed by ``None`` in ``weights``. Rows with the same id (including null) and text get the same
    random draw. Empty input returns an empty DataFrame.
    """
    if (
        not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values()))
        or temperature <= 0
    ):
        raise ValueError(
            "Weights and epochs must be finite and not negative, and the temperature positive."
        )
    rows = wrap(
        docs,
        source=_source_key(F.col(source_column)),
        size=F.octet_length(text_or_empty(text_column)) + 1,
        draw=F.xxhash64(F.lit(seed), id_column, text_column),
    )
    rows_with_rates = Lookup.of(
        _compute_sampling_rates(rows, weights, temperature, epochs)
    ).join(rows, ["source"])
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    resampled = (
        rows_with_rates.withColumn(
            "copies", poisson_quantile(uniform, F.col("repeat_rate"))
        )
        .withColumn(
            "copy",
            F.explode(
                F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
            ),
        )
        .withColumn("shuffle_key", F.xxhash64("draw", "copy"))
        # Duplicate rows share a shuffle key. Break ties by input partition id so the sort can still distribute them.
        .withColumn("origin", F.spark_partition_id())
        .orderBy("shuffle_key", "origin")
    )
    return unwrap_rows(
        resampled,
        {name: F.col(name) for name in ("repeat_rate", "copy", "shuffle_key")},
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``. ``mean`` must be positive.

    Probability masses are computed in log space because ``exp(-mean)`` underflows for a mean above 745.
    """

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        cdf = acc["total"] + F.exp(acc["log_mass"])
        return F.struct(
            (acc["log_mass"] + F.log(mean / count)).alias("log_mass"),
            cdf.alias("total"),
            F.when(cdf < probability, count).otherwise(acc["count"]).alias("count"),
        )

    # The tail probability beyond this count is negligible at double precision.
    max_count = F.ceil(mean + 9 * F.sqrt(mean) + 10).cast("int")
    initial_state = F.struct(
        (-mean).alias("log_mass"), F.lit(0.0).alias("total"), F.lit(0).alias("count")
    )
    return F.aggregate(
        F.sequence(F.lit(1), max_count),
        initial_state,
        accumulate_cdf,
        lambda acc: acc["count"],
    )


def _source_key(source: Column) -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _compute_sampling_rates(
    rows: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    """Compute the sampling rate (target size / current size) for each source with a positive target."""
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        source_keys = F.array(*(_source_key(F.lit(name)) for name in weights)).cast(
            "array<string>"
        )
        values = F.lit([float(value) for value in weights.values()]).cast(
            "array<double>"
        )
        weight = F.try_element_at(
            F.map_from_arrays(source_keys, values), F.col("source")
        )
    sources = checkpoint(
        rows.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .withColumn("weight", weight)
    )
    size_per_weight = (
        sources.select(F.try_divide(F.sum("size"), F.sum("weight"))).first()[0] or 0.0
    )
    rate = epochs * size_per_weight * F.col("weight") / F.col("size")
    return sources.select("source", rate.alias("repeat_rate")).filter("repeat_rate > 0")
