"""Best-fit packing of pieces into training sequences, using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the whole corpus is packed at once from its length histogram, which has
at most ``capacity`` entries. The packing plan is similarly small, and a broadcast join assigns pieces to its slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demand_signals.llm.rows import field, unwrap_rows, wrap
from demand_signals.llm.staging import shuffle_partitions, materialize
from demand_signals.sources.literals import create_literal_df

_SLOTS_SCHEMA = "length long, first_rank long, n_ranks long, per_sequence long, first_sequence long, first_offset long"


def pack_pieces(
    pieces: DataFrame, *, capacity: int = 2048, id_column: str = "doc_id"
) -> DataFrame:
    """Assign each piece to a sequence of at most ``capacity`` tokens, keeping the number of sequences low.

    ``pieces`` needs an id column and a ``length`` from 1 to ``capacity``; a null or out-of-range length raises
    ``ValueError``. Returns the input columns plus ``sequence_id`` (0-based) and ``offset`` (0-based, with no gaps
    between pieces), which overwrite columns of the same name. Rows with null or duplicate ids are packed like any
    other. Empty input returns an empty DataFrame.
    """
    salt = F.pmod(
        F.xxhash64(id_column, F.spark_partition_id()),
        F.lit(shuffle_partitions(pieces.sparkSession)),
    )
    rows = materialize(wrap(pieces, lane=salt)).withColumn(
        "length", field("length").cast("long")
    )

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    slots = create_literal_df(
        pieces.sparkSession, _plan_slots(histogram, capacity), _SLOTS_SCHEMA
    )

    assigned = (
        _rank_within_length(rows)
        .join(F.broadcast(slots), "length")
        .withColumn("turn", F.col("rank") - F.col("first_rank"))
        .filter("turn >= 0 AND turn < n_ranks")
    )
    return unwrap_rows(
        assigned,
        {
            "sequence_id": F.expr("first_sequence + turn DIV per_sequence"),
            "offset": F.expr("first_offset + turn % per_sequence * length"),
        },
    )


def assemble_sequences(
    packed_pieces: DataFrame, *, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per sequence, with its concatenated ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    part = F.struct("offset", F.col(id_column).alias("id"), "token_ids")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum("length").alias("length"),
        )
        .select(
            "sequence_id",
            "length",
            F.col("parts.id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate(
                "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
        )
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern, as piece counts by length, with the number of bins that use it.

    A pattern starts with the longest remaining piece (Fleszar and Hindi, 2002) and adds the combination that leaves the
    least slack. That combination stays optimal while its pieces are available, so it is reused as often as possible.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = _solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        n_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * n_bins
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_bins


def _solve_subset_sum(histogram: Mapping[int, int], target: int) -> Counter:
    """Select the pieces with the largest total length up to ``target``, as counts by length.

    Uses a bitset in which bit ``n`` is set if some subset sums to ``n``. Lengths are tried from longest to shortest,
    stopping once ``target`` is reachable exactly, which saves short pieces for the bins that need them.
    """
    reachable, mask, steps = 1, (2 << target) - 1, []
    for length, count in histogram.items():
        if reachable >> target:
            break
        # Binary splitting: groups of 1, 2, 4, ... pieces can be combined to form any count.
        remaining = min(count, target // length)
        group_size = 1
        while remaining:
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            remaining -= group_size
            group_size = min(2 * group_size, remaining)

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield one row per pattern and length, with the range of piece ranks and the first sequence id and offset."""
    n_assigned, first_sequence = Counter(), 0
    for pattern, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, n_assigned[
                length
            ], count * n_bins, count, first_sequence, offset
            n_assigned[length] += count * n_bins
            offset += count * length
        first_sequence += n_bins


def _rank_within_length(rows: DataFrame) -> DataFrame:
    """Add a 0-based ``rank`` within each length, salted by ``lane`` so that frequent lengths do not cause skew."""
    salt_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    offsets = (
        rows.groupBy("length", "lane")
        .count()
        .select("length", "lane", salt_offset.alias("before"))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("lane")) - 1
    )
    return rows.join(offsets, ["length", "lane"]).withColumn(
        "rank", F.col("before") + local_rank
    )
