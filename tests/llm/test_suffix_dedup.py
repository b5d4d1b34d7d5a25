import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demand_signals.llm import prefix_free
from demand_signals.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows

PERIODIC_TEXT = st.text("ab", max_size=9).map(lambda pattern: pattern * 12)


def deduplicate_brute_force(rows: list[tuple], min_bytes: int = 400) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + min_bytes]
        for text in texts
        for start in range(len(text) - min_bytes + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if counts[text[start : start + min_bytes]] > 1:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
                    if not is_duplicate
                ),
            )
        )
    return results


def assert_matches_brute_force(
    docs, rows: list[tuple], min_bytes: int = 400, **options
) -> None:
    result = remove_repeated_strings(docs, min_bytes=min_bytes, **options)
    assert_rows(
        result.select("doc_id", "removed_spans", "kept_bytes"),
        deduplicate_brute_force(rows, min_bytes),
    )


@settings(deadline=None)
@given(st.lists(PERIODIC_TEXT | st.text("ab\0", max_size=90)), st.integers(16, 40))
def test_parse_maps_each_substring_to_one_consistent_phrase(texts, length):
    corpus = "".join(texts)
    parsed = prefix_free.parse(pa.array(texts, pa.string()), length)
    assignments = [
        (corpus[start : start + length], trigger - start, phrase)
        for _, first, last, trigger, phrase in zip(*parsed, strict=True)
        for start in range(first, last + 1)
    ]
    substrings = [
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    ]
    assert [substring for substring, *_ in assignments] == substrings
    assert len(set(assignments)) == len(set(substrings))


@pytest.mark.parametrize("occurrences_per_task", [3, 50_000])
def test_near_duplicates_shared_passages_and_periodic_texts(
    table, small_blocks, occurrences_per_task
):
    rng = random.Random(8)
    passage = random_text(50, 300)
    texts = [
        apply_random_edits(random_text(seed % 5, 400), seed, rng.randint(0, 9))
        for seed in range(25)
    ]
    for seed in range(40):
        start = rng.randrange(1200)
        excerpt = passage[start : start + rng.randint(330, 460)]
        texts.append(
            random_text(100 + seed, seed) + excerpt + random_text(200 + seed, seed)
        )
    texts += [
        "x" * 400,
        "y" * 401,
        "z" * 3000,
        "ab " * 134,
        "cd " * 135,
        (random_text(60, 30) + " ") * 3,
        random_text(61, 70) * 2,
    ]
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        table(DOCS_SCHEMA, *rows), rows, occurrences_per_task=occurrences_per_task
    )


@pytest.mark.parametrize("min_bytes", [16, 21])
def test_matches_brute_force_on_binary_alphabet(table, min_bytes):
    rng = random.Random(min_bytes)
    rows = [
        (doc_id, "".join(rng.choices("a\0", (3, 1), k=rng.randint(0, 150))))
        for doc_id in range(150)
    ]
    assert_matches_brute_force(table(DOCS_SCHEMA, *rows), rows, min_bytes)


def test_handles_edge_case_rows(table):
    shared = random_text(1, 100).encode("ascii", "ignore").decode()
    long_text = random_text(2, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (5, random_text(3, 80)),
        (5, random_text(3, 80)),
        (5, long_text),
    ]
    rows += [
        (None, f"<{shared[:400]}>"),
        (6, f"[{shared[:400]}]"),
        (7, long_text[-700:-200]),
    ]
    rows += [
        (8, f"<{shared[:400:-1] + shared[:200]}>"[:400]),
        (9, f"[{shared[:400:-1] + shared[:200]}]"[:400]),
    ]
    assert_matches_brute_force(table(DOCS_SCHEMA, *rows), rows)
    assert remove_repeated_strings(table(DOCS_SCHEMA)).count() == 0


def test_split_multibyte_character_decodes_to_replacement_character(table):
    rows = [(1, random_text(1, 80) + "é!"), (2, random_text(1, 80) + "è?")]
    result = remove_repeated_strings(
        with_clashing_columns(table(DOCS_SCHEMA, *rows), "bytes", "kept", "Kept_Text")
    )
    assert_rows(
        result.select("kept_bytes", "kept_text"), [(b"\xa9!", "�!"), (b"\xa8?", "�?")]
    )
    assert_extra_columns_preserved(result)
