import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demand_signals.llm.arrays import rebatch_by_key
from demand_signals.llm.components import connected_components, find_component_roots
from demand_signals.llm.corpus import DistinctTexts
from demand_signals.llm.staging import materialize, workspace
from demand_signals.llm.words import shingle_sets, shingles
from demand_signals.sources.scratch import scratch_root
from tests.llm.corpora import DOCS_SCHEMA, components, random_text, word_shingles
from tests.support import assert_rows, collect_rows


@settings(deadline=None)
@given(
    st.lists(st.text("abAÉé \t\n\x0b\xa0", max_size=30), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    expected = [word_shingles(text, width) for text in texts]
    batch = pa.array(["cut off", *texts]).slice(1)
    hashes, offsets = shingles(batch, width)
    flattened = [shingle for doc_shingles in expected for shingle in doc_shingles]
    assert np.diff(offsets).tolist() == [len(doc_shingles) for doc_shingles in expected]
    assert (
        len(set(zip(hashes.tolist(), flattened, strict=True)))
        == len(set(flattened))
        == len(set(hashes.tolist()))
    )
    assert np.diff(shingle_sets(batch, width)[1]).tolist() == [
        len(set(doc_shingles)) for doc_shingles in expected
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 6), max_size=30), st.integers(1, 7))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(batch_size), "key")
    ]
    assert [key for batch in batches for key in batch] == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-9, 30), st.integers(-9, 30)), min_size=1, max_size=40
    )
)
def test_component_root_is_smallest_node(edges):
    nodes, roots = find_component_roots(*np.transpose(edges))
    groups = components(nodes.tolist(), edges)
    assert roots.tolist() == [min(groups[node]) for node in nodes.tolist()]


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_of_chain_star_and_isolated_edges(
    spark, table, links_per_task
):
    chain = random.Random(1).sample(range(80), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 160)),
        (500, 501),
        (501, 500),
        (700, 700),
    ]
    groups = components({node for edge in edges for node in edge}, edges)
    with workspace(spark) as stage:
        result_df = connected_components(
            table("a long, b long", *edges), stage, links_per_task
        )
        assert_rows(
            result_df,
            [
                (node, min(group))
                for node, group in groups.items()
                if node != min(group)
            ],
        )


def test_scan_with_counts_gives_each_block_global_key_counts(
    spark, table, small_blocks
):
    texts = [random_text(seed, 60) + " everywhere" for seed in range(40)]

    def process_block(block, get_counts):
        return pa.table({"n": get_counts(shingles(block["text"], 1)[0])})

    with workspace(spark) as stage:
        distinct = DistinctTexts.of(
            table(DOCS_SCHEMA, *enumerate([*texts, *texts[:5], None])),
            "doc_id",
            "text",
            stage,
        )
        assert distinct.table.select("block").distinct().count() > 3
        actual = collect_rows(
            distinct.scan_with_counts(
                lambda batch: shingles(batch, 1)[0], process_block, "n int", 6, stage
            )
        )
    counts = Counter(" ".join(texts).split())
    assert sorted(actual) == sorted((counts[word],) for word in counts.elements())


def test_workspace_removes_staged_tables_and_restores_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_folders = set(scratch_root(spark).subfolders())
    original_value = spark.conf.get(config_key)
    with workspace(spark) as stage:
        materialized_df = materialize(stage(spark.range(5)))
    assert materialized_df.count() == 5
    assert len(set(scratch_root(spark).subfolders()) ^ original_folders) == 1
    assert spark.conf.get(config_key) == original_value
