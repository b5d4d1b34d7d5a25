import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from demand_signals import cli, llm
from demand_signals.llm import queries, queries_sql
from demand_signals.llm.staging import materialize
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    apply_random_edits,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_parquet_files,
    collect_rows,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text by joining random words with symbols."""
    return "### ".join(words(seed, 60))


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    texts = [
        random_text(doc_id, 60) if doc_id % 3 else make_low_quality_text(doc_id)
        for doc_id in range(120)
    ]
    sources = ["web", "web", "books", None] * 30
    documents = {
        "doc_id": range(120),
        "text": texts,
        "lang": ["xx"] * 120,
        "source": sources,
    }
    return append_parquet_files(
        tmp_path_factory.mktemp("corpus"),
        documents=pa.table(documents | {"n_chars": [len(text) for text in texts]}),
        labels=pa.table(
            {
                "doc_id": range(120),
                "quality": [int(doc_id % 3 > 0) for doc_id in range(120)],
            }
        ),
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.embedding_neighbours, queries_sql.TOP_10_NEIGHBOURS),
        (queries.jaccard_groups, queries_sql.JACCARD_COMPONENTS),
    ],
    ids=["neighbours", "jaccard"],
)
def test_results_match_reference_sql(spark, medium_dir, query, sql):
    assert_matches_sql(query(spark, medium_dir), sql, medium_dir)


def test_operators_are_exposed_as_cli_commands(spark, corpus_dir, tmp_path):
    assert len(cli.discover_commands([llm])) == 10
    cli.main(["license_scan", corpus_dir, "--save", str(tmp_path / "scan")], [llm])
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "scan")).groupBy("labels").count()
    ) == [("", 120)]


def test_quality_classifier_holdout_accuracy(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir).join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    rows = scores.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.95
    )


def test_digests_match_operator_outputs(spark, tmp_path):
    shared_text = "0123456789".join(words(1, 40))
    texts = [f"é {shared_text}", f"{shared_text}!", None]
    data_dir = append_parquet_files(
        tmp_path, documents=pa.table({"doc_id": [1, 2, 3], "text": texts})
    )
    size = len(shared_text.encode())
    digests = [
        hashlib.sha256(kept_text.encode()).hexdigest() for kept_text in ("é ", "!", "")
    ]
    expected = [
        (1, size + 3, size, 1, digests[0]),
        (2, size + 1, size, 1, digests[1]),
        (3, 0, 0, 0, digests[2]),
    ]
    assert_rows(queries.repeated_strings(spark, data_dir), expected)

    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    encoded = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for text in texts
    ]
    assert_rows(
        queries.packed_pieces(spark, data_dir).drop("offset"),
        [
            (doc_id, 0, 0, len(ids), zlib.crc32(ids), 0)
            for doc_id, ids in enumerate(encoded, 1)
        ],
    )


def test_pipeline_stages_produce_expected_output(spark, table, corpus_dir):
    footer = random_text(500, 8)
    original = random_text(501, 300)
    long_text = random_text(502, 40_000)
    texts = [
        (1, f"{random_text(503, 60)}\n{footer}"),
        (2, f"{random_text(504, 60)}\n{footer}!"),
        (3, make_low_quality_text(505)),
        (4, original),
        (5, original),
        (6, apply_random_edits(original, 1, 2)),
        (7, long_text),
        (7, long_text),
        (None, random_text(506, 60)),
        (8, None),
        (9, ""),
    ]
    rows = [
        (doc_id, text, None, "web" if doc_id == 1 else None, None)
        for doc_id, text in texts
    ]
    results = [
        with_clashing_columns(
            table(DOCUMENTS_SCHEMA, *rows), "score", "n_lines", "copy", "length"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    input_df, filtered_df, trimmed_df, deduped_df, mixed_df, packed_df = results

    def collect_nonempty_doc_ids(docs) -> list:
        return sorted(
            row.doc_id or 0
            for row in docs.filter("text != ''").select("doc_id").collect()
        )

    assert collect_nonempty_doc_ids(filtered_df) == [0, 1, 2, 4, 5, 6, 7, 7]
    assert collect_nonempty_doc_ids(trimmed_df) == [0, 1, 2, 4, 6, 7, 7]
    assert collect_rows(trimmed_df.filter("doc_id = 2").select("text", "n_chars")) == [
        (random_text(504, 60), len(random_text(504, 60)))
    ]
    assert collect_nonempty_doc_ids(deduped_df) == [0, 1, 2, 4, 7]
    assert_rows(
        packed_df.filter("piece = 0").select("doc_id"),
        collect_rows(mixed_df.select("doc_id")),
    )
    for result in (filtered_df, trimmed_df, deduped_df, mixed_df):
        assert result.dtypes == input_df.dtypes
        assert_extra_columns_preserved(result.drop("text"))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
@pytest.mark.parametrize("n_rows", [0, 3])
def test_pipeline_stages_handle_empty_input_and_null_rows(
    spark, table, corpus_dir, name, n_rows
):
    result = dict(corpus_pipeline.STAGES)[name](
        spark, table(DOCUMENTS_SCHEMA, *[(None,) * 5] * n_rows), corpus_dir
    )
    assert {row.doc_id for row in result.collect()} <= ({None} if n_rows else set())


def test_pipeline_packs_only_high_quality_documents(spark, corpus_dir):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert packed_df.count() > 40 and packed_df.filter("doc_id % 3 = 0").isEmpty()
    assert packed_df.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048
