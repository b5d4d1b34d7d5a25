"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Each task processes tiles (a query block paired with a candidate block) by multiplying their quantised codes. By the
triangle inequality, the true distance differs from the quantised distance by at most the sum of the two vectors'
quantisation errors. Pairs that these bounds cannot prune are re-ranked in double precision, so no neighbour is missed.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_signals.llm.vectors import is_valid_vector, to_matrix
from demand_signals.sources.scratch import checkpoint

VALUES_PER_BLOCK = 2**20

_MAX_QUANTISED_CODE = 127
_PAIRS_PER_BATCH = 2**20
_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "id": pa.int64(),
        "distance": pa.float64(),
    }
)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    k: int = 10,
    values_per_block: int = VALUES_PER_BLOCK,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` nearest candidates for each query, by Euclidean distance.

    Returns ``query_id``, ``rank`` (1-based, ties broken by smaller id), the candidate id and ``distance``; other input
    columns are dropped. Each block holds about ``values_per_block`` vector components, and neither side is broadcast.

    A query is only compared with candidates that have a different id and the same dimension. Rows with a null id, and
    vectors that are null, zero or have a null or non-finite component, are ignored. Queries are deduplicated, but
    duplicate candidates are returned once per occurrence. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    valid_queries, valid_candidates = (
        df.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).alias("vector"),
        )
        .filter(F.isnotnull("id") & is_valid_vector("vector"))
        .withColumn("dimensions", F.size("vector"))
        for df in (queries, candidates)
    )
    valid_queries = checkpoint(
        valid_queries.distinct().withColumn("digest", F.xxhash64("id", "vector"))
    )
    n_query_blocks, n_blocks = (
        _count_blocks(df, values_per_block) for df in (valid_queries, valid_candidates)
    )
    n_blocks = max(
        n_blocks,
        candidates.sparkSession.sparkContext.defaultParallelism // n_query_blocks,
    )

    tile_keys = ["dimensions", "query_block", "block"]
    query_tiles = valid_queries.withColumn(
        "query_block", F.pmod(F.hash("digest"), F.lit(n_query_blocks))
    )
    query_tiles = query_tiles.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    # Salt the hash with the partition id to spread duplicate rows across blocks.
    tiles = valid_candidates.withColumn(
        "block", F.pmod(F.hash("id", "vector", F.spark_partition_id()), F.lit(n_blocks))
    )
    tiles = tiles.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1)))
    )
    return (
        query_tiles.groupBy(*tile_keys)
        .cogroup(tiles.groupBy(*tile_keys))
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k),
            "query_id long, digest long, distances array<double>, ids array<long>",
        )
        .repartition("query_id", "digest")
        .sortWithinPartitions("query_id", "digest")
        .mapInArrow(
            lambda batches: _merge_tiles(batches, k),
            "query_id long, rank int, id long, distance double",
        )
        .withColumnRenamed("id", id_column)
    )


def _count_blocks(vectors: DataFrame, values_per_block: int) -> int:
    return max(
        1,
        math.ceil(
            (vectors.agg(F.sum("dimensions")).first()[0] or 0) / values_per_block
        ),
    )


class QuantisedVectors(NamedTuple):
    """Vectors approximated as int8 ``codes`` times ``scales``, with each approximation's squared norm and error."""

    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    codes = np.rint(vectors / max_abs * _MAX_QUANTISED_CODE).astype(np.int8)
    dequantised = codes * (max_abs / _MAX_QUANTISED_CODE)
    squared_norms = np.square(dequantised).sum(axis=1)
    # The second term allows for rounding error when distances are computed from squared norms and a dot product.
    errors = np.linalg.norm(vectors - dequantised, axis=1) + 1e-6 * np.sqrt(
        squared_norms
    )
    return QuantisedVectors(
        codes, max_abs[:, 0] / _MAX_QUANTISED_CODE, squared_norms, errors
    )


def distance_bounds(
    queries: QuantisedVectors, candidates: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the true distance for every query-candidate pair."""
    # NumPy has no fast integer matmul. Floating-point matmul is exact as long as the sums fit in the mantissa.
    dtype = (
        np.float32
        if queries.codes.shape[1] * _MAX_QUANTISED_CODE**2 < 2**24
        else np.float64
    )
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    squared = (
        queries.squares[:, None]
        + candidates.squares
        - 2 * np.outer(queries.scales, candidates.scales) * products
    )
    distances = np.sqrt(np.maximum(squared, 0))
    errors = queries.errors[:, None] + candidates.errors
    return distances - errors, distances + errors


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the distances and ids of each query's ``k`` nearest candidates within one tile."""
    results = (
        list(_nearest_in_tile(queries, candidates, k))
        if len(queries) and len(candidates)
        else []
    )
    return pa.table(
        {
            "query_id": queries["id"][: len(results)],
            "digest": queries["digest"][: len(results)],
            "distances": pa.array(
                [distances for distances, _ in results], pa.list_(pa.float64())
            ),
            "ids": pa.array([ids for _, ids in results], pa.list_(pa.int64())),
        }
    )


def _nearest_in_tile(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids = candidates["id"].to_numpy()
    vectors = to_matrix(candidates["vector"])
    quantised = quantise(vectors)
    kth = min(k, len(ids)) - 1
    for batch in queries.to_batches(max(1, _PAIRS_PER_BATCH // len(ids))):
        query_vectors = to_matrix(batch["vector"])
        is_self_match = batch["id"].to_numpy()[:, None] == ids
        lower, upper = distance_bounds(quantise(query_vectors), quantised)
        upper[is_self_match] = np.inf
        is_pruned = is_self_match | (lower > np.partition(upper, kth, axis=1)[:, [kth]])
        for query, is_candidate in zip(query_vectors, ~is_pruned, strict=True):
            distances = np.sqrt(np.square(vectors[is_candidate] - query).sum(axis=1))
            nearest = np.lexsort((ids[is_candidate], distances))[:k]
            yield distances[nearest], ids[is_candidate][nearest]


def _merge_tiles(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge the per-tile results into each query's overall top ``k``, streaming them through a bounded heap."""

    def iter_neighbours() -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (query_id, _), tiles in groupby(rows, itemgetter("query_id", "digest")):
            candidates = (
                pair
                for tile in tiles
                for pair in zip(tile["distances"], tile["ids"], strict=True)
            )
            for rank, (distance, candidate_id) in enumerate(
                heapq.nsmallest(k, candidates), 1
            ):
                yield query_id, rank, candidate_id, distance

    for rows in batched(iter_neighbours(), 10_000):
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=_NEIGHBOURS_SCHEMA)
