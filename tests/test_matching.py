"""Test fuzzy name matching against a brute-force pairwise comparison."""

import random
from collections import Counter
from difflib import SequenceMatcher
from fractions import Fraction
from itertools import combinations

import pytest

from demand_signals.operators import joins, matching, name_index
from demand_signals.plans import preparation_sql, themes
from tests.support import assert_rows, collect_rows, run_sql, read_table

THEME_SCHEMA = "theme_id bigint, theme_name string"


def find_similar_pairs_brute_force(rows: list[tuple], threshold: int) -> list[tuple]:
    pairs = []
    for (earlier_id, earlier), (later_id, later) in combinations(sorted(rows), 2):
        matched_chars = sum(
            block.size
            for block in SequenceMatcher(
                None, later, earlier, False
            ).get_matching_blocks()
        )
        score = (
            100
            if later == earlier
            else round(Fraction(200 * matched_chars, len(later) + len(earlier)))
        )
        if score >= threshold:
            pairs.append((later_id, earlier_id, later, earlier, score))
    return pairs


def assign_first_fit_groups(rows: list[tuple]) -> list[tuple]:
    similar_ids = {pair[:2] for pair in find_similar_pairs_brute_force(rows, 60)}
    groups = []
    for theme in sorted(rows):
        matched_group = next(
            (
                g
                for g in groups
                if any((theme[0], member[0]) in similar_ids for member in g)
            ),
            None,
        )
        if matched_group is None:
            groups.append([theme])
        else:
            matched_group.append(theme)
    return [(*theme, *group[0], len(group)) for group in groups for theme in group]


@pytest.fixture(scope="module")
def jumbled_names() -> list[tuple]:
    """Generate random names from a small alphabet so that many pairs score near any threshold."""
    rng = random.Random(2)
    names = [
        "".join(rng.choices("abcdeA é🌿", k=rng.randrange(13))) for _ in range(220)
    ]
    long_cjk_name = "".join(map(chr, range(0x4E00, 0x4E00 + 300)))
    names += [
        "",
        "",
        "a" * 250,
        "a" * 110,
        long_cjk_name,
        long_cjk_name[60:],
        *["abcde"] * 25,
    ]
    return list(zip(rng.sample(range(-500, 500), len(names)), names, strict=True))


@pytest.mark.parametrize("threshold", [35, 60, 100])
def test_similar_pairs_match_brute_force(table, jumbled_names, threshold, monkeypatch):
    monkeypatch.setattr(name_index, "NAMES_PER_TASK", 40)
    pairs = matching.similar_name_pairs(table(THEME_SCHEMA, *jumbled_names), threshold)
    assert_rows(pairs, find_similar_pairs_brute_force(jumbled_names, threshold))


def test_groups_match_first_fit_reference(table, jumbled_names):
    assert_rows(
        matching.group_similar_names(table(THEME_SCHEMA, *jumbled_names)),
        assign_first_fit_groups(jumbled_names),
    )


def test_groups_are_unchanged_with_salted_joins(table, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    rows = list(enumerate(["oat bran", "rye", *["oat brand"] * 30, "a brand"]))
    assert_rows(
        matching.group_similar_names(table(THEME_SCHEMA, *rows)),
        assign_first_fit_groups(rows),
    )


def test_blocking_keys_produce_fewer_join_rows_than_all_pairs(table, monkeypatch):
    rng = random.Random(3)
    words = [
        "".join(rng.choices("aeioubcdfglmnrst", k=rng.randint(3, 9)))
        for _ in range(300)
    ]
    names = list(
        {" ".join(rng.sample(words, rng.randint(1, 3))): None for _ in range(3000)}
    )[:2000]
    join_counts = []
    original_sides = name_index._sides

    def spy_sides(shorter_df, longer_df):
        join_counts.append(
            shorter_df.select("key").join(longer_df.select("key"), "key").count()
        )
        return original_sides(shorter_df, longer_df)

    monkeypatch.setattr(name_index, "_sides", spy_sides)
    index = name_index.NameIndex.of(table(THEME_SCHEMA, *enumerate(names)))
    index.meetings_by_length(60)
    index.meetings_by_minhash(64, 4)
    pair_count = 2000 * 1999 / 2
    self_match_count = 64 * 2000
    assert (
        join_counts[0] < pair_count
        and join_counts[1] - self_match_count < pair_count / 20
    )


def test_name_matching_two_groups_is_assigned_to_first_without_merging(table):
    names = ["light crust", "no brine", "light brine", "marsh hen", "no brine"]
    groups = matching.group_similar_names(table(THEME_SCHEMA, *enumerate(names)))
    assert_rows(
        groups.select("theme_id", "group_id"), [(0, 0), (1, 1), (2, 0), (3, 3), (4, 0)]
    )


def test_long_chain_of_transitive_matches_forms_one_group(table):
    alphabet = "".join(map(chr, range(0x400, 0x400 + 140)))
    themes_df = table(
        THEME_SCHEMA, *[(i, alphabet[2 * i : 2 * i + 6]) for i in range(60)]
    )
    assert_rows(
        matching.group_similar_names(themes_df).select("group_id", "group_size"),
        [(0, 60)] * 60,
    )


def test_approximate_matching_has_high_recall_and_no_false_positives(
    spark, medium_dir, table, jumbled_names
):
    theme_rows = collect_rows(read_table(medium_dir, "themes"))
    cases = [
        (theme_rows, themes.approx_similar_theme_pairs(spark, medium_dir)),
        (
            jumbled_names,
            matching.approx_similar_name_pairs(
                table(THEME_SCHEMA, *jumbled_names)
            ).drop("later_name", "earlier_name"),
        ),
    ]
    for rows, result in cases:
        expected = Counter(
            (later, earlier, score)
            for later, earlier, _, _, score in find_similar_pairs_brute_force(rows, 80)
        )
        actual = Counter(collect_rows(result))
        assert actual <= expected
        assert actual.total() >= 0.9 * expected.total()
        assert not [pair for pair in expected - actual if pair[2] == 100]


def test_group_shares_match_aggregated_merged_sales(spark, awkward_dir):
    group_by_theme_id = {
        row[0]: row[2:4]
        for row in assign_first_fit_groups(
            collect_rows(read_table(awkward_dir, "themes"))
        )
    }
    merged_pdf = run_sql(preparation_sql.MERGED_SALES, awkward_dir).to_pandas()
    expected = []
    for group, pdf in merged_pdf.groupby(merged_pdf.theme_id.map(group_by_theme_id)):
        market_lbs = pdf.sales_lbs_value.sum()
        client_lbs = pdf.sales_lbs_value[pdf.vendor == "A"].sum()
        expected.append(
            (
                *group,
                pdf.theme_id.nunique(),
                market_lbs,
                client_lbs,
                100 * client_lbs / market_lbs,
            )
        )
    assert_rows(themes.theme_group_shares(spark, awkward_dir), expected)


def test_empty_input_returns_no_pairs_or_groups(spark, empty_dir):
    for query in (
        themes.similar_theme_pairs,
        themes.approx_similar_theme_pairs,
        themes.group_similar_themes,
    ):
        assert query(spark, empty_dir).count() == 0
