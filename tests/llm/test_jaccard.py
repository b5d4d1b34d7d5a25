import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from demand_signals.llm import jaccard
from demand_signals.llm.combination_prefixes import signatures
from demand_signals.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    components,
    apply_random_edits,
    random_text,
    word_shingles,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows, get_executed_plan

LONG_TEXT = random_text(9, 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two Words"),
    (5, "two\r\n\x0bwords "),
    (6, "two\xa0words"),
    (7, "sent twice"),
    (7, "sent twice"),
    (7, "two words"),
    (None, "sent twice"),
    (None, "no id at all"),
    (8, LONG_TEXT),
    (9, apply_random_edits(LONG_TEXT, 1, 300)),
]


def brute_force(
    rows: list[tuple], threshold: str = "0.8", width: int = 5
) -> list[tuple]:
    shingles = {doc_id: set(word_shingles(text, width)) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and len(shingles[a] & shingles[b])
        >= Fraction(threshold) * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), min(group))
        for doc_id, group in components(shingles, edges).items()
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(threshold):
    rng = np.random.default_rng(0)
    for _ in range(600):
        overlap = int(rng.choice([rng.integers(1, 20), rng.integers(1, 300)]))
        union_size = int(overlap / threshold)
        left_size = rng.integers(overlap, union_size + 1)
        tokens = rng.integers(0, 2**64, union_size, np.uint64)
        counts = rng.choice(
            [2, 9, 40, 500, 5000], union_size, p=rng.dirichlet([0.3] * 5)
        )
        left_bounds, right_bounds = (
            dict(
                zip(
                    *signatures(
                        tokens[indices], counts[indices], len(indices), threshold
                    ),
                    strict=True,
                )
            )
            for indices in (np.r_[:left_size], np.r_[:overlap, left_size:union_size])
        )
        assert any(
            min(left_bounds[key], right_bounds[key]) >= overlap
            for key in left_bounds.keys() & right_bounds.keys()
        )


def test_groups_match_brute_force_for_duplicates_chains_and_shared_passages(
    table, small_blocks
):
    rng = random.Random(6)
    texts = [
        apply_random_edits(
            random_text(seed % 12, 20 + 15 * (seed % 12)), seed, rng.randint(0, 5)
        )
        for seed in range(200)
    ]
    texts += [
        " ".join(words(20, 300)[start : start + 100]) for start in range(0, 200, 8)
    ]
    texts += [
        random_text(21, 80) + " " + random_text(100 + seed, seed)
        for seed in range(1, 40)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    assert_rows(
        near_duplicate_groups(table(DOCS_SCHEMA, *rows)).drop("text"), brute_force(rows)
    )


@pytest.mark.parametrize("threshold", ["0.5", "0.7"])
def test_groups_frequent_word_sets_not_connected_by_a_representative(
    table, monkeypatch, threshold
):
    monkeypatch.setattr(jaccard, "HOLDERS_PER_TASK", 7)
    rng = random.Random(7)
    vocabulary = words(1, 40 if threshold == "0.5" else 22)
    rows = [
        (doc_id, " ".join(rng.sample(vocabulary, rng.randint(1, 14))))
        for doc_id in range(300)
    ]
    expected = brute_force(rows, threshold, 1)
    assert 100 < len({component for *_, component in expected}) < 290
    result_df = near_duplicate_groups(
        table(DOCS_SCHEMA, *rows), threshold=float(threshold), shingle_words=1
    )
    assert_rows(result_df.drop("text"), expected)


def test_similar_pairs_returns_all_matches_between_distinct_texts(table):
    texts = list(
        dict.fromkeys(
            apply_random_edits(random_text(seed % 2, 90), seed, seed % 3)
            for seed in range(70)
        )
    )
    sets = [set(word_shingles(text)) for text in texts]
    scored = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    ]
    result_df = similar_pairs(
        table(DOCS_SCHEMA, *enumerate([*texts, *texts[:9], None]), (None, texts[0]))
    )
    assert_rows(result_df, [pair for pair in scored if pair[2] >= 0.8])


def test_threshold_is_inclusive(table):
    rows = [
        (1, random_text(1, 104)),
        (2, random_text(1, 84)),
        (3, random_text(2, 104)),
        (4, random_text(2, 83)),
    ]
    result_df = near_duplicate_groups(table(DOCS_SCHEMA, *rows))
    assert_rows(
        result_df.drop("text"), [(1, 100, 1), (2, 80, 1), (3, 100, 3), (4, 79, 4)]
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(table, monkeypatch):
    pair_counts = []
    original_similar = jaccard._similar

    def spy_similar(pairs, *args):
        pair_counts.append(pairs.count())
        return original_similar(pairs, *args)

    monkeypatch.setattr(jaccard, "_similar", spy_similar)
    rows = [
        (seed, apply_random_edits(random_text(1, 200), seed, 1)) for seed in range(2000)
    ]
    assert_rows(
        near_duplicate_groups(table(DOCS_SCHEMA, *rows))
        .groupBy("component_id")
        .count(),
        [(0, 2000)],
    )
    assert sum(pair_counts) < 10 * 2000


def test_handles_edge_case_rows(table):
    result_df = near_duplicate_groups(
        with_clashing_columns(
            table(DOCS_SCHEMA, *EDGE_CASE_ROWS), "Component_Id", "keeper"
        )
    )
    component_ids = [1, 2, 3, 4, 4, 6, 7, 7, 4, 7, None, 8, 8]
    expected = [
        (doc_id, len(set(word_shingles(text))), component_id)
        for (doc_id, text), component_id in zip(EDGE_CASE_ROWS, component_ids)
    ]
    assert_rows(result_df.select("doc_id", "n_shingles", "component_id"), expected)
    assert_extra_columns_preserved(result_df)
    assert near_duplicate_groups(table(DOCS_SCHEMA)).count() == 0


def test_drop_near_duplicates_keeps_one_row_per_group_with_one_shuffle_per_join_side(
    table, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(table(DOCS_SCHEMA, *EDGE_CASE_ROWS))
    )
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [EDGE_CASE_ROWS[index] for index in (0, 1, 2, 3, 5, 6, 10, 11)],
    )
    assert_extra_columns_preserved(deduplicated_df)
    assert get_executed_plan(deduplicated_df).count("Exchange hashpartitioning") == 2
