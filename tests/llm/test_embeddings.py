import numpy as np
import pytest

from demand_signals.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from demand_signals.llm.embedding_dedup import dedup_embeddings
from demand_signals.llm.neighbours import distance_bounds, nearest_neighbours, quantise
from demand_signals.llm.vectors import normalize_rows
from tests.llm.corpora import (
    VECTORS_SCHEMA,
    assert_extra_columns_preserved,
    components,
    with_clashing_columns,
)
from tests.support import assert_rows, get_executed_plan

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def make_clustered_vectors(
    seed: int, n_rows: int, dimensions: int, spread: float
) -> np.ndarray:
    """Generate clustered vectors, with about a third in a single cluster and some exact duplicates."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((40, dimensions))
    cluster_ids = np.where(rng.random(n_rows) < 1 / 3, 0, rng.integers(0, 40, n_rows))
    vectors = centres[cluster_ids] + spread * rng.standard_normal((n_rows, dimensions))
    vectors[::17] = vectors[0]
    return vectors.astype(np.float32).astype(np.float64)


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_exact_distances_are_within_quantised_bounds(dimensions):
    vectors = (
        make_clustered_vectors(1, 60, dimensions, 1e-3)
        * np.logspace(-6, 6, 3).repeat(20)[:, None]
    )
    lower, upper = distance_bounds(quantise(vectors), quantise(vectors))
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (lower <= distances).all() and (distances <= upper).all()
    assert np.median((upper - lower)[distances > 0] / distances[distances > 0]) < 0.05


@pytest.mark.parametrize("values_per_block", [400, 2**20])
def test_nearest_neighbours_matches_brute_force(table, values_per_block):
    vectors = make_clustered_vectors(2, 500, 16, 0.01)
    vectors_df = table(
        VECTORS_SCHEMA,
        *((vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors))
    )
    expected = []
    for query_id in range(0, 500, 10):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        ][:10]
        expected += [
            (query_id, rank, vec_id, float(distances[vec_id]))
            for rank, vec_id in enumerate(nearest, 1)
        ]
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        values_per_block=values_per_block,
    )
    assert_rows(result_df, expected, 1e-12)


def test_nearest_neighbours_handles_edge_case_rows(table):
    valid_rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (2, [1.0, 2.0]), (1, [1.0, -2.0])]
    valid_rows += [(3, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    df = table(
        VECTORS_SCHEMA,
        *(
            (vec_id, vector, None)
            for vec_id, vector in [*valid_rows, *enumerate(INVALID_VECTORS, 10)]
        )
    )
    df = with_clashing_columns(df, "vector", "distance", "rank")
    result_df = nearest_neighbours(df.filter("NOT vec_id <=> 2"), df)
    assert_rows(
        result_df,
        [
            (0, 1, 1, 2.0),
            (0, 2, 2, 2.0),
            (1, 1, 0, 2.0),
            (1, 2, 0, 2.0),
            (1, 3, 2, 4.0),
        ],
    )
    assert "Join" not in get_executed_plan(result_df)
    assert (
        nearest_neighbours(df, table(VECTORS_SCHEMA)).count()
        == nearest_neighbours(table(VECTORS_SCHEMA), df).count()
        == 0
    )


def test_hadamard_transform_matches_explicit_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    assert np.allclose(hadamard_transform(np.eye(16)), matrix)


@pytest.mark.parametrize("dimensions", [5, 64, 300])
def test_lsh_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs(
    dimensions,
):
    rng = np.random.default_rng(3)
    vectors, orthogonal = (
        normalize_rows(rng.standard_normal((5000, dimensions))) for _ in range(2)
    )
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )

    def collision_rate(other_vectors: np.ndarray) -> float:
        left, right = (
            CrossPolytopeHash().buckets(side, np.zeros(5000, np.int64))
            for side in (vectors, other_vectors)
        )
        return (
            ((left == right[..., :1]) | (right == left[..., :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert collision_rate(0.93 * vectors + (1 - 0.93**2) ** 0.5 * orthogonal) > 0.999
    assert collision_rate(orthogonal) < 0.001


@pytest.mark.parametrize("tile_rows", [16, 512])
def test_dedup_embeddings_matches_brute_force(table, tile_rows):
    vectors = make_clustered_vectors(4, 400, 48, 0.26)
    labels = np.arange(400) % 2
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    groups = components(range(400), np.argwhere(adjacency).tolist())
    rows = [
        (vec_id, (vectors[vec_id] * 2 ** (vec_id % 3)).tolist(), vec_id % 2)
        for vec_id in range(400)
    ]
    result_df = dedup_embeddings(
        table(VECTORS_SCHEMA, *rows),
        hashing=CrossPolytopeHash(tables=24),
        tile_rows=tile_rows,
    )
    assert_rows(
        result_df.drop("embedding", "label"),
        [
            (vec_id, int(adjacency[vec_id].sum()) - 1, min(group), vec_id == min(group))
            for vec_id, group in groups.items()
        ],
    )


def test_dedup_embeddings_handles_edge_case_rows(table):
    embedding = [3.0, 4.0]
    rows = [
        (5, embedding, 1),
        (5, embedding, 1),
        (None, embedding, 1),
        (6, embedding, 2),
        (7, embedding, None),
        (8, embedding, None),
    ]
    rows += [(None, embedding, 3), (9, [3.0, 4.0, 0.0], 1)]
    rows += [
        (vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_VECTORS * 2, 10)
    ]
    result_df = dedup_embeddings(
        with_clashing_columns(table(VECTORS_SCHEMA, *rows), "group", "Kept")
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (None, *range(6, 22))]
    expected = [(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), *singletons]
    assert_rows(result_df.select("vec_id", "n_links", "component_id", "kept"), expected)
    assert_extra_columns_preserved(result_df)


def test_dedup_embeddings_compares_all_rows_without_label_column(table):
    vectors_df = table(VECTORS_SCHEMA, (1, [3.0, 4.0], 1), (2, [3.0, 4.1], None))
    assert [
        row.component_id
        for row in dedup_embeddings(vectors_df, label_column=None).collect()
    ] == [1, 1]
    assert dedup_embeddings(table(VECTORS_SCHEMA)).count() == 0
