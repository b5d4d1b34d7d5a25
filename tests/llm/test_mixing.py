import math
from collections import Counter
from itertools import count

import pytest
from pyspark.sql import functions as F

from demand_signals.llm.mixing import mix_sources, poisson_quantile
from demand_signals.operators import joins
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows, get_executed_plan, collect_rows

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def docs(spark):
    """Create 6,000 equal-length documents: 4,500 from the web, 1,200 from books and 300 with a null source."""
    source_expr = (
        "CASE WHEN id % 20 < 15 THEN 'web' WHEN id % 20 < 19 THEN 'books' END AS source"
    )
    return spark.range(6000).selectExpr(
        "id AS doc_id", "lpad(id, 9, 'x') AS text", source_expr
    )


def quantile(probability: float, mean: float) -> int:
    cdf = 0.0
    for k in count():
        cdf += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        if cdf >= probability:
            return k


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(table):
    cases = [
        (p, mean)
        for p in (1e-9, 0.01, 0.3, 0.5, 0.77, 0.999999)
        for mean in (1e-6, 0.2, 1.0, 7.5, 3000.0)
    ]
    result_df = table("p double, mean double", *cases).withColumn(
        "k", poisson_quantile(F.col("p"), F.col("mean"))
    )
    assert_rows(result_df, [(*case, quantile(*case)) for case in cases])


def test_source_proportions_match_target_weights(docs):
    mixed_df = mix_sources(
        docs, {"web": 2, "books": 5, None: 3, "absent": 90}, epochs=2
    )
    source_counts = dict(collect_rows(mixed_df.groupBy("source").count()))
    assert source_counts == pytest.approx(
        {"web": 2400, "books": 6000, None: 3600}, rel=0.06
    )
    assert_rows(
        mixed_df.select("source", "repeat_rate").distinct(),
        [("web", 2400 / 4500), ("books", 5.0), (None, 12.0)],
    )


def test_repeat_counts_are_poisson_and_copies_are_numbered(docs):
    rows = collect_rows(
        mix_sources(docs, {"web": 1, "books": 0}, epochs=1.5).select("doc_id", "copy")
    )
    counts = Counter(doc_id for doc_id, _ in rows)
    assert sorted(rows) == sorted(
        (doc_id, copy) for doc_id, n in counts.items() for copy in range(n)
    )
    assert all(doc_id % 20 < 15 for doc_id in counts)
    for n, frequency in Counter(counts.values()).most_common(4):
        assert frequency / 4500 == pytest.approx(
            2**n * math.exp(-2) / math.factorial(n), abs=0.02
        )


def test_default_weights_are_proportional_to_sqrt_of_source_size(docs):
    rates = dict(
        collect_rows(mix_sources(docs).select("source", "repeat_rate").distinct())
    )
    assert rates[None] / rates["books"] == pytest.approx(2)
    assert 4500 * rates["web"] + 1200 * rates["books"] + 300 * rates[
        None
    ] == pytest.approx(6000)


def test_output_order_is_shuffled_and_depends_only_on_seed(docs, monkeypatch):
    mixed_rows = mix_sources(docs).collect()
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    assert sum(row.doc_id for row in mixed_rows[:500]) / 500 == pytest.approx(
        3000, rel=0.1
    )
    assert mix_sources(docs, seed=1).collect() != mixed_rows
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    assert mix_sources(docs.repartition(5)).collect() == mixed_rows


def test_handles_edge_case_rows(table):
    long_text = random_text(1, 200_000)
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "x", None),
        (3, "twice", ""),
        (3, "twice", ""),
        (4, long_text, "b"),
    ]
    mixed_df = mix_sources(
        table(DOCS_WITH_SOURCE_SCHEMA, *rows), temperature=1, epochs=12
    )
    assert set(collect_rows(mixed_df.select("doc_id", "text", "source"))) == set(rows)
    assert collect_rows(
        mixed_df.filter("doc_id = 3").groupBy("copy").count().select("count").distinct()
    ) == [(2,)]
    assert (
        mix_sources(table(DOCS_WITH_SOURCE_SCHEMA)).count()
        == mix_sources(table(DOCS_WITH_SOURCE_SCHEMA, *rows[:2]), {}).count()
        == 0
    )
    assert_extra_columns_preserved(
        mix_sources(
            with_clashing_columns(
                table(DOCS_WITH_SOURCE_SCHEMA, *rows[:4]), "Copy", "draw"
            ),
            epochs=5,
        )
    )


def test_plan_has_no_python_udfs(docs):
    assert "Python" not in get_executed_plan(mix_sources(docs))


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError):
        mix_sources(docs, {"web": -1})
