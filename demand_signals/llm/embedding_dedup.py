"""Near-duplicate embedding clustering: cross-polytope LSH generates candidates, exact cosine similarity verifies them.

Candidate pairs are never shuffled. Each verification task emits only a link count per vector and the minimum set of
edges needed to preserve its local connected components.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_signals.llm.arrays import list_array, run_offsets, rebatch_by_key
from demand_signals.llm.components import connected_components, find_component_roots
from demand_signals.llm.cross_polytope import CrossPolytopeHash
from demand_signals.llm.rows import field, fingerprint, unwrap_rows, wrap
from demand_signals.llm.staging import Stage, shuffle_partitions, materialize, workspace
from demand_signals.llm.vectors import is_valid_vector, to_matrix, normalize_rows
from demand_signals.operators.joins import salted_join

TILE_ROWS = 512

_HASH_BATCH_SIZE = 1024


def dedup_embeddings(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.93,
    hashing: CrossPolytopeHash | None = None,
    tile_rows: int = TILE_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Link vectors with the same label whose double-precision cosine similarity is at least ``min_cosine``.

    There are no false positives; ``hashing`` controls the small false-negative rate. Without a ``label_column``, all
    rows are compared. Large buckets are split into tiles of about ``tile_rows`` vectors per side, and every tile is
    verified.

    Returns every input row with ``n_links`` (the number of other rows linked directly), ``component_id`` (the minimum
    id in its connected component, including its own) and ``kept`` (whether the row has that id). Existing columns with
    these names are overwritten.

    A row has no links if its label is null or its vector is null, zero or contains a null or non-finite element.
    Vectors of different dimensions are never linked. Duplicate rows are linked to each other and get the same result.
    A row with a null id is linked normally, but is kept only if all ids in its component are null. Empty input returns
    an empty DataFrame.
    """
    label = F.col(label_column) if label_column else F.lit(0)
    rows = wrap(
        embeddings,
        id=F.col(id_column).cast("long"),
        usable=F.isnotnull(label) & is_valid_vector(vector_column),
        group=F.xxhash64(label, F.array_size(vector_column)),
    ).withColumn("fingerprint", fingerprint("usable", "group", field(vector_column)))

    with workspace(embeddings.sparkSession) as stage:
        vectors = stage(
            rows.filter("usable")
            .groupBy("fingerprint", "group", field(vector_column).alias("vector"))
            .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("buckets", _buckets_column(hashing or CrossPolytopeHash()))
            .withColumn("node", F.monotonically_increasing_id())
        )
        edges = stage(
            _assign_tiles(vectors, tile_rows, stage)
            .join(vectors.select("node", "copies", "vector", "buckets"), "node")
            .repartition(shuffle_partitions(embeddings.sparkSession), "tile")
            .sortWithinPartitions("tile")
            .mapInArrow(
                lambda batches: _verify_candidates(batches, min_cosine),
                "node long, linked_to long, n_links long",
            )
        )
        components = connected_components(
            edges.filter("node != linked_to").select("node", "linked_to"), stage
        )
        members = stage(
            vectors.join(
                edges.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .join(components, "node", "left")
            .withColumn("links", F.expr("nvl(n_links, 0) + copies - 1"))
            .selectExpr(
                "fingerprint", "first_id", "links", "nvl(component, node) AS root"
            )
        )
        min_ids = stage(
            members.groupBy("root").agg(F.min("first_id").alias("smallest"))
        )
        results = materialize(
            members.join(min_ids, "root").select("fingerprint", "links", "smallest")
        )

    component_id = F.coalesce("smallest", "id")
    return unwrap_rows(
        salted_join(rows, results, ["fingerprint"], "left"),
        {
            "n_links": F.coalesce("links", F.lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("id")),
        },
    )


def _buckets_column(hashing: CrossPolytopeHash) -> Column:
    """Compute the primary bucket of ``vector``, followed by its probe buckets, for each hash table."""

    def compute_buckets(vectors: pa.Array, groups: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        length_order = np.argsort(lengths, kind="stable")
        chunk_offsets = np.union1d(
            run_offsets(lengths[length_order]),
            np.arange(0, len(vectors), _HASH_BATCH_SIZE),
        )
        keys = [
            hashing.buckets(
                normalize_rows(to_matrix(vectors.take(indices))),
                groups.take(indices).to_numpy(),
            )
            for indices in np.split(length_order, chunk_offsets[1:-1])
        ]
        keys = np.concatenate(keys)[np.argsort(length_order)]
        tables = list_array(keys.ravel(), np.arange(0, keys.size + 1, keys.shape[2]))
        return list_array(tables, np.arange(0, len(tables) + 1, keys.shape[1]))

    return F.arrow_udf(compute_buckets, "array<array<long>>")("vector", "group")


def _assign_tiles(vectors: DataFrame, tile_rows: int, stage: Stage) -> DataFrame:
    """Assign vectors in buckets with collisions to tiles, flagged as probe side (``seeks``) or indexed (``filed``)."""
    probes = (
        vectors.select("node", F.posexplode("buckets").alias("table", "probes"))
        .select("node", "table", F.posexplode("probes").alias("probe", "bucket"))
        .withColumn("at_home", F.col("probe") == 0)
    )
    grid_shapes = stage(
        probes.groupBy("bucket")
        .agg(F.count("*").alias("n_seeking"), F.count_if("at_home").alias("n_filed"))
        .filter("n_seeking > 1 AND n_filed > 0")
        .selectExpr(
            "bucket",
            f"ceil(n_seeking / {tile_rows}) AS height",
            f"ceil(n_filed / {tile_rows}) AS width",
        )
    )
    row_cells = "transform(sequence(0, width - 1), x -> own_y * width + x)"
    column_cells = "transform(sequence(0, height - 1), y -> y * width + own_x)"
    return (
        probes.join(grid_shapes, "bucket")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), height) AS own_y",
            "pmod(xxhash64(node), width) AS own_x",
        )
        .withColumn(
            "cell",
            F.explode(
                F.expr(
                    f"array_union({row_cells}, if(at_home, {column_cells}, array()))"
                )
            ),
        )
        .selectExpr(
            "xxhash64(bucket, cell) AS tile",
            "table",
            "node",
            "cell DIV width = own_y AS seeks",
            "at_home AND cell % width = own_x AS filed",
        )
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's pairs and yield every linked node with its tile-local root (minimum node) and link count."""
    for batch in rebatch_by_key(batches, "tile"):
        names = ("node", "copies", "table", "seeks", "filed")
        nodes, copies, tables, is_probe, is_indexed = (
            batch[name].to_numpy(zero_copy_only=False) for name in names
        )
        probes = batch["buckets"].flatten()
        buckets = to_matrix(probes, np.int64).reshape(
            len(batch), len(probes) // len(batch), -1
        )
        tile_results = []
        for start, stop in pairwise(run_offsets(batch["tile"].to_numpy())):
            vectors = normalize_rows(to_matrix(batch["vector"][start:stop]))
            left = np.flatnonzero(is_probe[start:stop])
            right = np.flatnonzero(is_indexed[start:stop])
            matched_left, matched_right = np.nonzero(
                vectors[left] @ vectors[right].T >= min_cosine
            )
            pairs = start + np.stack([left[matched_left], right[matched_right]])
            pairs = _filter_first_collisions(
                pairs[:, pairs[0] != pairs[1]], buckets, nodes, tables[start]
            )
            if pairs.size:
                linked_nodes, roots = find_component_roots(*nodes[pairs])
                n_links = np.bincount(
                    np.searchsorted(linked_nodes, nodes[pairs.ravel()]),
                    copies[pairs[::-1].ravel()],
                )
                tile_results.append(
                    np.stack([linked_nodes, roots, n_links.astype(np.int64)])
                )
        if tile_results:
            yield pa.record_batch(
                list(np.concatenate(tile_results, axis=1)),
                names=["node", "linked_to", "n_links"],
            )


def _filter_first_collisions(
    pairs: np.ndarray, buckets: np.ndarray, nodes: np.ndarray, table: int
) -> np.ndarray:
    """Keep one direction of each pair with no collision in an earlier table, so only one tile counts each link."""

    def collides(
        probe_rows: np.ndarray, indexed_rows: np.ndarray, table_index: int
    ) -> np.ndarray:
        return (
            buckets[probe_rows, table_index] == buckets[indexed_rows, table_index, :1]
        ).any(axis=1)

    for earlier_table in range(table):
        if pairs.size:
            pairs = pairs[
                :,
                ~collides(*pairs, earlier_table)
                & ~collides(*pairs[::-1], earlier_table),
            ]
    return pairs[
        :, (nodes[pairs[0]] < nodes[pairs[1]]) | ~collides(*pairs[::-1], table)
    ]
