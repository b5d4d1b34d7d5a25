import random
from os.path import commonprefix

import pytest

from demand_signals.llm.lines import dedup_lines
from demand_signals.operators import joins
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows, get_executed_plan, collect_rows


def within_one_edit(one: str, other: str) -> bool:
    prefix_length = len(commonprefix([one, other]))
    one = one[prefix_length:]
    other = other[prefix_length:]
    return one[1:] == other[1:] or one[1:] == other or one == other[1:]


def brute_force(rows: list[tuple], is_duplicate=within_one_edit) -> list[tuple]:
    seen_lines, results = [], []
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            if not line.strip() or not any(
                is_duplicate(line, seen_line) for seen_line in seen_lines
            ):
                retained_lines.append(line)
            seen_lines += [line] if line.strip() else []
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def add_typos(line: str, rng: random.Random) -> str:
    """Return ``line`` with up to three random typos, biased towards its start, middle and end."""
    for _ in range(rng.choice((0, 1, 1, 2, 3))):
        pos = rng.choice((0, len(line), len(line) // 2, 32, rng.randint(0, len(line))))
        line = (
            line[:pos]
            + rng.choice(("", "x", "é", "🙂"))
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("max_edits", [0, 1])
def test_dedup_lines_matches_brute_force(table, max_edits):
    rng = random.Random(max_edits)
    originals = [
        random_text(size, 300)[:size]
        for size in (*range(1, 70), 95, 96, 97, 500, 1088, 1089, 1090)
    ]
    rows = [
        (
            doc_id,
            "\n".join(add_typos(line, rng) for line in rng.choices(originals, k=8)),
        )
        for doc_id in rng.sample(range(1000), 120)
    ]
    expected = brute_force(rows, within_one_edit if max_edits else str.__eq__)
    assert_rows(
        dedup_lines(table(DOCS_SCHEMA, *rows).repartition(4), max_edits=max_edits),
        expected,
    )


def test_short_lines_with_frequent_variant_collisions_match_brute_force(table):
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(1, 12))))
        for doc_id in range(300)
    ]
    assert_rows(dedup_lines(table(DOCS_SCHEMA, *rows)), brute_force(rows))


def test_handles_edge_case_rows(table, plans):
    long_line = random_text(3, 20_000)
    rows = [
        (1, "first line\n\n  \nabcd"),
        (2, "\n\nfirst lime\n  \nabdc"),
        (3, None),
        (4, ""),
        (5, "sent twice\nsent twice"),
        (5, "sent twice\nsent twice"),
        (None, "no id\nthe last word"),
        (9, "the last word"),
        (6, long_line),
        (7, long_line[:70_000] + long_line[70_001:]),
    ]
    result_df = dedup_lines(table(DOCS_SCHEMA, *rows))
    assert_rows(
        result_df,
        [
            (1, "first line\n\n  \nabcd", 4, 0),
            (2, "\n\n  \nabdc", 5, 1),
            (3, None, 0, 0),
            (4, "", 1, 0),
            *[(5, "sent twice", 2, 1)] * 2,
            (None, "no id", 2, 1),
            (9, "the last word", 1, 0),
            (6, long_line, 1, 0),
            (7, "", 1, 1),
        ],
    )
    assert not any(
        "Python" in plan or "Cartesian" in plan
        for plan in [*plans, get_executed_plan(result_df)]
    )


def test_line_shared_by_texts_with_same_id_is_kept_once_without_broadcast(
    table, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    result_df = dedup_lines(
        with_clashing_columns(
            table(DOCS_SCHEMA, (1, "shared\nleft"), (1, "shared\nright")), "N_Lines"
        )
    )
    assert sorted(collect_rows(result_df.select("n_removed_lines"))) == [(0,), (1,)]
    assert_extra_columns_preserved(result_df)


def test_handles_empty_input(table):
    assert dedup_lines(table(DOCS_SCHEMA)).count() == 0
