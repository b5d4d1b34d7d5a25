import random
import re
from fractions import Fraction

import pytest

from demand_signals.llm.license_texts import PHRASES, TEMPLATES
from demand_signals.llm.licenses import WORD_PATTERN
from tests.llm.corpora import (
    DOCS_SCHEMA,
    apply_random_edits,
    ascii_lower,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows, get_executed_plan

# The documents and their license notices are synthetic test data and do not grant any license.


def split(text: str | None) -> list[str]:
    return re.findall(r"(?:[0-9a-z]|[^\x00-\x7f])+", ascii_lower(text))


def brute_force(
    doc_id: int | None, text: str | None, containment: str = "0.9"
) -> tuple:
    words = split(text)
    phrases = [(split(phrase), label) for phrase, label in PHRASES.items()]
    phrase_matches = [
        (i, label)
        for phrase, label in phrases
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]
    templates = [(set(split(template)), label) for template, label in TEMPLATES.items()]
    template_matches = {
        (start, label, float(score))
        for start in range(0, max(1, len(words) - 32), 32)
        for tokens, label in templates
        if (
            score := Fraction(len(tokens & set(words[start : start + 64])), len(tokens))
        )
        >= Fraction(containment)
    }
    starts = [start for start, _ in phrase_matches]
    base_labels = {label for _, label in phrase_matches}
    return (
        doc_id,
        len(words),
        len(phrase_matches),
        min(starts, default=None),
        max(starts, default=None),
        sorted(base_labels),
        sorted(base_labels | {label for _, label, _ in template_matches}),
        (
            1.0
            if phrase_matches
            else max((score for *_, score in template_matches), default=0.0)
        ),
        [
            dict(zip(("first_word", "label", "containment"), match))
            for match in sorted(template_matches)
        ],
    )


@pytest.mark.parametrize("containment", ["0.5", "0.9"])
def test_license_detection_matches_brute_force(table, containment):
    rng = random.Random(4)

    def make_document(seed: int) -> str:
        originals = rng.sample([*TEMPLATES, *PHRASES], 2)
        notices = [
            apply_random_edits(notice, seed, rng.choice((0, 1, 1)))
            for notice in originals
        ]
        prefix = random_text(seed, rng.randint(0, 90))
        suffix = random_text(-seed, rng.randint(0, 90))
        return "\n".join([prefix, *notices[: seed % 3], suffix])

    rows = [(seed, make_document(seed)) for seed in range(150)]
    expected = [brute_force(*row, containment) for row in rows]
    assert sum(bool(row[-1]) for row in expected) > 50
    assert_rows(
        WORD_PATTERN(table(DOCS_SCHEMA, *rows), containment=float(containment)),
        expected,
    )


def test_line_wrapped_notice_is_labelled_alongside_base_labels(table):
    text = (
        random_text(1, 60)
        + " // Released under\n// the MIT License.\nALL RIGHTS-reserved, cc_by"
    )
    row = WORD_PATTERN(table(DOCS_SCHEMA, (1, text))).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (70, 2, 65, 68)
    assert (row.base_labels, row.labels) == (
        ["cc-by", "reserved"],
        ["cc-by", "mit", "reserved"],
    )


def test_handles_edge_case_rows(table, plans):
    rows = [
        (1, None),
        (2, ""),
        (None, "cc cc by by cc"),
        (3, "cc by"),
        (3, "cc by"),
        (3, "CC\xa0BY, ÀLL rights reserved, general public licenses"),
        (4, random_text(2, 50_000) + " Licensed under the Apache License, Version 2.0"),
    ]
    result_df = WORD_PATTERN(
        with_clashing_columns(table(DOCS_SCHEMA, *rows), "words", "score", "labels")
    )
    assert_rows(result_df, [brute_force(*row) for row in rows])
    assert not any(
        "Python" in plan or "Cartesian" in plan
        for plan in [*plans, get_executed_plan(result_df)]
    )
    assert WORD_PATTERN(table(DOCS_SCHEMA)).count() == 0
