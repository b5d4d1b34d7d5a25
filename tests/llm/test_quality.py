import random

import numpy as np
import pytest

from demand_signals.llm.quality import train_quality_model
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def make_document_text(doc_id: int) -> str:
    """Return plain prose, or one of three kinds of synthetic low-quality text for every fourth ID."""
    doc_words = words(doc_id, random.Random(doc_id).randint(30, 120))
    if doc_id % 4:
        return " ".join(doc_words)
    return (
        "$$$ ".join(doc_words),
        " | ".join(doc_words).upper(),
        " ".join(doc_words[:3] * 25),
    )[doc_id % 3]


@pytest.fixture(scope="module")
def docs(table):
    return table(
        DOCS_SCHEMA, *((doc_id, make_document_text(doc_id)) for doc_id in range(500))
    )


@pytest.fixture(scope="module")
def labels(table):
    return table(
        LABELS_SCHEMA, *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(250))
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return train_quality_model(docs, labels)


def test_classifies_held_out_documents(docs, model):
    scores = collect_rows(
        model.score(docs.filter("doc_id >= 250")).select("doc_id", "score")
    )
    assert (
        np.mean([(score >= 0.3) == (doc_id % 4 > 0) for doc_id, score in scores])
        >= 0.98
    )


def test_model_is_unaffected_by_partitioning_and_invalid_labels(
    table, docs, labels, model
):
    invalid_labels_df = table(
        LABELS_SCHEMA, (None, 0), (300, None), (301, 7), (9999, 0), (1, 1)
    )
    retrained_model = train_quality_model(
        docs.union(docs.limit(9)).repartition(5), labels.union(invalid_labels_df)
    )
    assert np.array_equal(retrained_model.margins, model.margins)


def test_training_sample_respects_row_and_byte_limits(docs, labels, model):
    def count_nonzero_margins(fitted_model) -> int:
        return np.count_nonzero(fitted_model.margins)

    assert (
        0
        < count_nonzero_margins(train_quality_model(docs, labels, max_rows=3))
        < count_nonzero_margins(model) / 5
    )
    assert (
        0
        < count_nonzero_margins(train_quality_model(docs, labels, max_bytes=2000))
        < count_nonzero_margins(model) / 5
    )


def test_handles_edge_case_rows(table, model):
    text_with_junk_suffix = random_text(1, 5000) + " " + "$$$ ".join(words(2, 700_000))
    rows = [(1, None), (2, ""), (3, " \n")]
    rows += [
        (None, random_text(7, 50)),
        (4, random_text(7, 50)),
        (4, random_text(7, 50)),
        (5, text_with_junk_suffix),
    ]
    result_df = model.score(
        with_clashing_columns(table(DOCS_SCHEMA, *rows, (6, "🙂")), "SCORE")
    )
    scores = [row.score for row in result_df.select("score").collect()]
    assert len(scores) == 8 and all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == scores[1] == scores[2]
        and scores[3] == scores[4] == scores[5] > 0.7
        and scores[6] < 0.3
    )
    assert_extra_columns_preserved(result_df.drop("text", "score"))
    assert model.score(table(DOCS_SCHEMA)).count() == 0


def test_training_handles_empty_input_and_empty_texts(table, docs):
    untrained_model = train_quality_model(table(DOCS_SCHEMA), table(LABELS_SCHEMA))
    assert collect_rows(untrained_model.score(docs).select("score").distinct()) == [
        (0.5,)
    ]
    blank_df = table(DOCS_SCHEMA, (1, None), (2, ""))
    assert (
        train_quality_model(blank_df, table(LABELS_SCHEMA, (1, 0), (2, 0)))
        .score(blank_df)
        .first()
        .score
        < 0.5
    )
