"""Candidate pair generation (blocking) for fuzzy name matching.

Names are equi-joined on blocking keys, and a similarity upper bound in the join condition prunes most pairs.
The bound is based on tokens: a token is a character plus its occurrence number, such as "the second e", so the
number of tokens two names share is an upper bound on their matching characters.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_signals.operators.columns import with_column_evaluated_once
from demand_signals.operators.joins import salted_join
from demand_signals.sources.scratch import checkpoint

NAMES_PER_TASK = 500

_BITMAP_WORDS = 4
_BITMAP_BITS = 64 * _BITMAP_WORDS
_MIN_TILES = 4
_PAIR_COLUMNS = [
    f"{side}_{column}" for side in "ab" for column in ("name", "first_id", "last_id")
]


@dataclass(frozen=True)
class NameIndex:
    """Index of distinct theme names, with their ``count`` and the size of the largest same-length group.

    Each row holds a ``name``, its minimum and maximum theme ID (``first_id``, ``last_id``), its ``length``, and a
    bitmap built by XOR-ing one bit per token.
    """

    names: DataFrame
    count: int
    most_of_one_length: int

    @classmethod
    def of(cls, theme: DataFrame) -> "NameIndex":
        tokens_sql = "transform(characters, (c, i) -> xxhash64(c, i - array_position(characters, c)))"
        tokenized_df = checkpoint(
            theme.groupBy(F.col("theme_name").alias("name"))
            .agg(
                F.min("theme_id").alias("first_id"), F.max("theme_id").alias("last_id")
            )
            .withColumn("characters", F.expr("sort_array(split(name, ''))"))
            .selectExpr(
                "name",
                "first_id",
                "last_id",
                "length(name) AS length",
                f"{tokens_sql} AS tokens",
            )
        )
        token_counts_df = (
            tokenized_df.select(F.explode("tokens").alias("token"))
            .groupBy("token")
            .count()
        )
        frequent_tokens = [
            row.token
            for row in token_counts_df.orderBy(F.desc("count"), "token").take(
                _BITMAP_BITS
            )
        ]
        size_stats = (
            tokenized_df.groupBy("length")
            .count()
            .selectExpr("nvl(sum(count), 0)", "nvl(max(count), 0)")
            .first()
        )
        return cls(_with_bitmaps(tokenized_df, frequent_tokens), *size_stats)

    def meetings_by_length(self, threshold: int) -> DataFrame:
        """Return the name pairs whose lengths allow them to reach the threshold, with no false negatives.

        At low thresholds most such pairs share even their rarest characters, so blocking on characters would only
        produce duplicate pairs. Names of equal length are hashed into tiles so that each join key fits in one task.
        """
        num_tiles = max(_MIN_TILES, math.ceil(self.most_of_one_length / NAMES_PER_TASK))
        min_length_sql = f"int(length * {threshold - 0.5}D / {200 - threshold + 0.5}D)"
        tiled_df = checkpoint(
            self.names.withColumn("tile", F.pmod(F.hash("name"), F.lit(num_tiles)))
        )
        shorter_df = tiled_df.withColumn(
            "key", F.expr(f"bigint(length) * {num_tiles} + tile")
        )
        longer_df = (
            tiled_df.withColumn(
                "other", F.explode(F.expr(f"sequence({min_length_sql}, length)"))
            )
            .filter(
                _meets_threshold_sql(
                    threshold, matched="other", lengths="other + length"
                )
            )
            .withColumn(
                "other_tile",
                F.explode(
                    F.expr(f"sequence(0, IF(other = length, tile, {num_tiles - 1}))")
                ),
            )
            .select(
                *tiled_df.columns,
                F.expr(f"bigint(other) * {num_tiles} + other_tile AS key"),
            )
        )
        # Pairs are scored in the join tasks, so size the partitions by pair count rather than name count.
        num_partitions = max(
            1, min(self.count**2 // (4 * NAMES_PER_TASK**2), 64 * num_tiles)
        )
        a, b = (
            side.repartition(num_partitions, "key")
            for side in _sides(shorter_df, longer_df)
        )
        return a.join(b, "key").filter(
            "(a_length, a_tile, a_first_id) < (b_length, b_tile, b_first_id)"
        )

    def meetings_by_minhash(self, num_bands: int, band_size: int) -> DataFrame:
        """Return the name pairs found by MinHash LSH on character bigrams, with one row per matching band."""
        bigrams_sql = "transform(sequence(1, length + 1), i -> hash(substr(concat(' ', name, ' '), i, 2)))"
        minhashes = [
            f"array_min(transform(grams, g -> hash(g, band * {band_size} + {n})))"
            for n in range(band_size)
        ]
        band_keys_sql = f"transform(sequence(1, {num_bands}), band -> xxhash64(band, {', '.join(minhashes)}))"
        names_df = self.names.repartition(self.tasks, "name")
        keyed_df = with_column_evaluated_once(
            names_df, "grams", F.expr(bigrams_sql)
        ).withColumn("key", F.explode(F.expr(band_keys_sql)))
        keyed_df = checkpoint(keyed_df.drop("grams"))
        a, b = _sides(keyed_df, keyed_df)
        pairs_df = (
            a.join(b, "key")
            if self.tasks == 1
            else salted_join(a, b, ["key"], rows_per_task=NAMES_PER_TASK)
        )
        return pairs_df.filter("(a_length, a_first_id) < (b_length, b_first_id)")

    @property
    def tasks(self) -> int:
        """Number of tasks to use for work that is linear in the number of names."""
        return 1 + self.count // NAMES_PER_TASK


def filter_candidate_pairs(pairs_df: DataFrame, threshold: int) -> DataFrame:
    """Keep pairs that may share enough tokens to match. Each differing bitmap bit implies an unshared token."""
    hamming_distance = " + ".join(
        f"bit_count(a_bits{word} ^ b_bits{word})" for word in range(_BITMAP_WORDS)
    )
    return pairs_df.filter(
        _meets_threshold_sql(
            threshold, matched=f"(a_length + b_length - ({hamming_distance})) / 2"
        )
    ).select(*_PAIR_COLUMNS)


def _sides(shorter: DataFrame, longer: DataFrame) -> list[DataFrame]:
    """Prefix every column except ``key`` with ``a_`` in ``shorter`` and ``b_`` in ``longer``."""
    return [
        side.withColumnsRenamed(
            {column: f"{prefix}_{column}" for column in side.columns if column != "key"}
        )
        for prefix, side in (("a", shorter), ("b", longer))
    ]


def _meets_threshold_sql(
    threshold: int, matched: str, lengths: str = "a_length + b_length"
) -> str:
    """Build a SQL predicate for whether the rounded similarity, ``200 * matched / lengths``, meets the threshold."""
    return f"200D * ({matched}) >= {threshold - 0.5}D * ({lengths})"


def _with_bitmaps(tokenized_df: DataFrame, frequent_tokens: list[int]) -> DataFrame:
    """Encode tokens as bitmaps. The ``frequent_tokens`` get distinct bits; the rest are rare and seldom collide."""
    token_array_sql = f"CAST(array({', '.join(f'{token}L' for token in frequent_tokens)}) AS array<bigint>)"
    bit_positions_sql = f"transform(tokens, t -> int(pmod(nvl(nullif(array_position({token_array_sql}, t), 0), t), {_BITMAP_BITS})))"

    def build_word_sql(word: int) -> str:
        mask_sql = f"IF(place div 64 = {word}, shiftleft(1L, place % 64), 0L)"
        return (
            f"aggregate(places, 0L, (bits, place) -> bits ^ {mask_sql}) AS bits{word}"
        )

    return tokenized_df.withColumn("places", F.expr(bit_positions_sql)).selectExpr(
        "name",
        "first_id",
        "last_id",
        "length",
        *map(build_word_sql, range(_BITMAP_WORDS)),
    )
