"""Helpers for half-open text spans ``[start, stop)``, measured in bytes or words."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent ``start, stop`` intervals into one sorted ``spans`` array per key."""
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > F.coalesce(prev_max_stop, F.lit(-1)))
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def whole_span(size: Column) -> Column:
    return F.array(F.struct(F.lit(0), size)).cast(SPANS_TYPE)


def spans_or_empty(spans: Column | str) -> Column:
    """Replace a null span array with an empty array."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def gaps(spans: Column, size: Column) -> Column:
    """Return the ranges of ``[0, size)`` not covered by the sorted ``spans``, as ``start, length`` structs."""
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], size)
    return F.zip_with(
        starts,
        stops,
        lambda start, stop: F.struct(
            start.alias("start"), (stop - start).alias("length")
        ),
    )


def total_length(spans: Column | str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
