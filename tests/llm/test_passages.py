import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demand_signals.llm import passages
from demand_signals.llm.compact_windows import (
    cartesian_windows,
    count_shared_min_hashes,
)
from demand_signals.llm.passage_matching import Sequences, count_overlaps
from demand_signals.llm.passage_segments import PassageRule
from demand_signals.llm.passages import remove_repeated_passages
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    apply_random_edits,
    random_text,
    word_shingles,
    with_clashing_columns,
    tokenize,
)
from tests.support import assert_rows

TOKENS = st.lists(st.integers(0, 7), min_size=4, max_size=25)


def subsequences(tokens: list, length: int = 4) -> list[list]:
    return [tokens[start : start + length] for start in range(len(tokens) - length + 1)]


def are_similar(left: set, right: set) -> bool:
    overlap = len(left & right)
    return 5 * overlap >= 4 * (2 * max(len(left), len(right)) - overlap)


def spans(*bounds: tuple[int, int]) -> list[dict]:
    return [{"start": start, "stop": stop} for start, stop in bounds]


@settings(deadline=None)
@given(TOKENS, TOKENS)
def test_shared_min_hash_and_overlap_counts_match_brute_force(tokens_a, tokens_b):
    def build_windows(tokens: list[int]) -> np.ndarray:
        nodes = cartesian_windows(
            np.array(tokens, np.uint64) << 32, np.array([0, len(tokens)]), 4
        )
        return np.array(
            [(0, tokens[centre], left, centre, right) for left, centre, right in nodes]
        )

    shared = count_shared_min_hashes(
        build_windows(tokens_a),
        build_windows(tokens_b),
        4,
        (len(tokens_a) - 3, len(tokens_b) - 3, 1),
    )[..., 0]
    assert shared.tolist() == [
        [min(a) == min(b) for b in subsequences(tokens_b)]
        for a in subsequences(tokens_a)
    ]
    sequences = Sequences.of(pa.array([np.array(tokens_a, np.uint32).tobytes()]), 4)
    overlaps = count_overlaps(sequences, np.equal.outer(tokens_a, tokens_b)[..., None])[
        ..., 0
    ]
    assert overlaps.tolist() == [
        [len(set(a) & set(b)) for b in subsequences(tokens_b)]
        for a in subsequences(tokens_a)
    ]


def test_identical_hashes_yield_about_two_windows_per_passage_length():
    assert (
        len(cartesian_windows(np.zeros(46_000, np.uint64), np.array([0, 46_000]), 46))
        < 2200
    )


def test_removes_exact_and_near_duplicate_passages_and_keeps_first_occurrence(table):
    passage = random_text(1, 50)
    short_passage = random_text(2, 44)
    edited_words = random_text(3, 300).split()
    edited_words[20::45] = ["changed"] * 7
    rows = [
        (1, f"{random_text(10, 30)} {passage} {random_text(11, 30)} {short_passage}"),
        (
            2,
            f"  {random_text(12, 7)}\n{passage.replace('k', 'K')}\n{random_text(13, 9)} {short_passage}",
        ),
        (3, random_text(3, 300)),
        (4, f"{random_text(14, 10)} {' '.join(edited_words)}"),
        (5, f"{random_text(4, 60)} between {random_text(4, 60)}"),
        (6, random_text(15, 200)),
    ]
    assert_rows(
        remove_repeated_passages(table(DOCS_SCHEMA, *rows)),
        [
            (*rows[0], [], spans((30, 80))),
            (
                2,
                f"  {random_text(12, 7)}\n{random_text(13, 9)} {short_passage}",
                spans((7, 57)),
                spans((7, 57)),
            ),
            (*rows[2], [], spans((0, 300))),
            (4, f"{random_text(14, 10)} ", spans((10, 310)), spans((10, 310))),
            (
                5,
                f"{random_text(4, 60)} between ",
                spans((61, 121)),
                spans((0, 60), (61, 121)),
            ),
            (*rows[5], [], []),
        ],
    )


def test_passage_removal_agrees_with_brute_force(table, small_blocks, monkeypatch):
    monkeypatch.setattr(passages, "FIRST_HOLDERS", 1)
    rule = PassageRule(words=16, shingle_words=2)
    rng = random.Random(9)
    fragments = [random_text(seed, rng.randint(3, 20)) for seed in range(9)]
    fragments += [" ".join(["over"] * 9), " ".join(["and", "again"] * 7)]
    rows = [
        (seed, apply_random_edits(" ".join(rng.choices(fragments, k=4)), seed, 2))
        for seed in range(40)
    ]
    all_passages = [
        (doc_id, start, set(passage))
        for doc_id, text in rows
        for start, passage in enumerate(
            subsequences(word_shingles(text, 2), rule.length)
        )
    ]
    duplicates = [
        (doc_id, set(range(start, start + rule.words)))
        for doc_id, start, passage in all_passages
        if any(
            (other_id, other_start + rule.words) <= (doc_id, start)
            and are_similar(passage, other_passage)
            for other_id, other_start, other_passage in all_passages
        )
    ]
    assert len(duplicates) > 100

    for row in remove_repeated_passages(table(DOCS_SCHEMA, *rows), rule).collect():
        removed = {pos for span in row.removed_spans for pos in range(*span)}
        doc_duplicates = [
            positions for doc_id, positions in duplicates if doc_id == row.doc_id
        ]
        assert removed <= set().union(*doc_duplicates)
        assert all(
            len(positions & removed) >= 0.8 * rule.words for positions in doc_duplicates
        )
        assert tokenize(row.text) == [
            w
            for pos, w in enumerate(tokenize(rows[row.doc_id][1]))
            if pos not in removed
        ]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of segment pairs verified in each round."""
    pair_counts = []
    original_compare = passages._compare

    def spy_compare(occurrences, pairs, *args):
        pair_counts.append(pairs.count())
        return original_compare(occurrences, pairs, *args)

    monkeypatch.setattr(passages, "_compare", spy_compare)
    return pair_counts


def test_frequent_line_in_frequent_text_is_not_compared_with_every_copy(
    table, compared
):
    shared_words = random_text(1, 400).split()
    line = random_text(2, 12)
    rows = [(n, " ".join([*shared_words, f"a{n}"])) for n in range(300)]
    rows += [
        (300 + n, " ".join([*shared_words[: 60 + n], line, random_text(10 + n, 20)]))
        for n in range(300)
    ]
    result_df = remove_repeated_passages(table(DOCS_SCHEMA, *rows))
    assert result_df.filter("get(removed_spans, 0).start = 0").count() == 599
    assert sum(compared) < 20 * 600


def test_passage_in_every_document_avoids_all_pairs_comparison(table, compared):
    # The short passage is one word below the match threshold, so it only matches when the next word is also equal.
    long_passage = random_text(1, 70)
    short_passage = random_text(2, 44)
    rows = [
        (
            n,
            f"a{n} {long_passage} {random_text(10 + n, 20)} b{n} {short_passage} c{n % 50} {random_text(999 + n, 9)}",
        )
        for n in range(600)
    ]
    result_df = remove_repeated_passages(table(DOCS_SCHEMA, *rows))
    assert_rows(
        result_df.selectExpr("doc_id", "size(removed_spans)"),
        [(n, (n > 0) + (n >= 50)) for n in range(600)],
    )
    assert sum(compared) < 10 * 600


def test_handles_edge_case_rows(table):
    shared_text = random_text(1, 60)
    long_text = random_text(2, 30_000)
    unchanged = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "too short"),
        (5, "too short"),
        (6, shared_text),
        (6, shared_text),
    ]
    rows = [
        *unchanged,
        (7, long_text),
        (None, shared_text),
        (8, shared_text),
        (8, f"new {long_text}"),
        (9, "again " * 500),
    ]
    result_df = remove_repeated_passages(
        with_clashing_columns(
            table(DOCS_SCHEMA, *rows), "words", "removed", "Removed_Spans"
        )
    )
    expected = [
        *unchanged,
        (7, long_text),
        (None, ""),
        (8, ""),
        (8, "new "),
        (9, "again " * 50),
    ]
    assert_rows(result_df.select("doc_id", "text"), expected)
    assert_extra_columns_preserved(result_df)
    assert remove_repeated_passages(table(DOCS_SCHEMA)).count() == 0
