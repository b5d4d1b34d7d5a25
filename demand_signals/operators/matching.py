"""Fuzzy matching and grouping of themes by name.

Matching runs on distinct names, so duplicates add no cost until matches are expanded back to themes.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from demand_signals.functions.similarity import name_similarity_scores
from demand_signals.operators.columns import union_all, with_column_evaluated_once
from demand_signals.operators.joins import Lookup
from demand_signals.operators.name_index import NameIndex, filter_candidate_pairs
from demand_signals.sources.scratch import checkpoint_to_parquet


def similar_name_pairs(theme: DataFrame, threshold: int = 60) -> DataFrame:
    """Return all theme pairs with a name similarity of at least ``threshold``. The later theme has the larger ID."""
    return _theme_pairs(theme, _exact_links(theme, threshold))


def approx_similar_name_pairs(
    theme: DataFrame, threshold: int = 80, bands: int = 64, band_size: int = 4
) -> DataFrame:
    """Approximate ``similar_name_pairs`` with MinHash LSH, using far fewer comparisons.

    Nearly all pairs are found at high thresholds. Scores are exact and identical names always match. More ``bands``
    improve recall; a larger ``band_size`` produces fewer false-positive candidates.
    """
    index = NameIndex.of(theme)
    lsh_pairs = filter_candidate_pairs(
        index.meetings_by_minhash(bands, band_size), threshold
    )
    candidates = lsh_pairs.repartition(
        index.tasks, "a_first_id", "b_first_id"
    ).distinct()
    return _theme_pairs(theme, _scored_links(index, candidates, threshold))


def group_similar_names(theme: DataFrame, threshold: int = 60) -> DataFrame:
    """Assign each theme, in ID order, to the first group containing a similar name, or to a new group.

    Groups never merge, so these are not connected components. A theme's group ID is the smallest ID that reaches it
    through a path of similar themes with increasing IDs. That minimum is propagated until convergence.
    """
    edges = Lookup.of(_exact_links(theme, threshold).drop("score"))
    members = theme.withColumns({"group_id": F.col("theme_id"), "moved": F.lit(True)})
    while True:
        observation = Observation()
        members = checkpoint_to_parquet(
            _propagate_group_ids(members, edges).observe(
                observation, F.bool_or("moved").alias("moved")
            )
        )
        if not observation.get["moved"]:
            break

    root_name = F.when(F.col("theme_id") == F.col("group_id"), F.col("theme_name"))
    groups = members.groupBy("group_id").agg(
        F.max(root_name).alias("group_name"), F.count("*").alias("group_size")
    )
    grouped = Lookup.of(groups).join(members, ["group_id"])
    return grouped.select(
        "theme_id", "theme_name", "group_id", "group_name", "group_size"
    )


def _exact_links(theme: DataFrame, threshold: int) -> DataFrame:
    if not 0 < threshold <= 100:
        raise ValueError("The threshold must lie between 1 and 100.")
    index = NameIndex.of(theme)
    return _scored_links(
        index,
        filter_candidate_pairs(index.meetings_by_length(threshold), threshold),
        threshold,
    )


def _scored_links(index: NameIndex, candidates: DataFrame, threshold: int) -> DataFrame:
    """Return scored (``later_name``, ``earlier_name``) matches that occur in that ID order for some theme pair."""
    directed_pairs_sql = """stack(2,
        a_name, b_name, scores[0], a_last_id > b_first_id,
        b_name, a_name, scores[1], b_last_id > a_first_id) AS (later_name, earlier_name, score, occurs)"""
    scored = with_column_evaluated_once(
        candidates, "scores", name_similarity_scores("a_name", "b_name", threshold)
    )
    fuzzy_matches = (
        scored.selectExpr(directed_pairs_sql)
        .filter(f"occurs AND score >= {threshold}")
        .drop("occurs")
    )
    exact_matches = index.names.filter("last_id > first_id").selectExpr(
        "name", "name", "100"
    )
    return fuzzy_matches.union(exact_matches)


def _theme_pairs(theme: DataFrame, edges: DataFrame) -> DataFrame:
    """Expand matched name pairs into the corresponding theme pairs."""
    later_themes = theme.selectExpr("theme_id AS later_id", "theme_name AS later_name")
    earlier_themes = theme.selectExpr(
        "theme_id AS earlier_id", "theme_name AS earlier_name"
    )
    with_later_ids = Lookup.of(edges).join(later_themes, ["later_name"])
    pairs = (
        Lookup.of(earlier_themes)
        .join(with_later_ids, ["earlier_name"])
        .filter("later_id > earlier_id")
    )
    return pairs.select("later_id", "earlier_id", "later_name", "earlier_name", "score")


def _propagate_group_ids(members: DataFrame, edges: Lookup) -> DataFrame:
    """Update each theme to the smallest group ID among its earlier neighbours and its parent.

    The parent is the theme that ``group_id`` points to; this pointer jumping halves long paths. Only themes updated
    in the previous iteration send messages to neighbours, deduplicated to the smallest theme ID per name and group.
    """
    updated = members.filter("moved").groupBy(
        F.col("theme_name").alias("earlier_name"), "group_id"
    )
    messages = (
        edges.join(updated.agg(F.min("theme_id").alias("since")), ["earlier_name"])
        .groupBy(
            F.col("later_name").alias("theme_name"), F.col("group_id").alias("offer")
        )
        .agg(F.min("since").alias("since"))
    )
    from_neighbours = (
        Lookup.of(messages)
        .join(members, ["theme_name"])
        .filter("since < theme_id AND offer < group_id")
    )
    parents = Lookup.of(members.selectExpr("theme_id AS group_id", "group_id AS offer"))
    from_parent = parents.join(members, ["group_id"])
    return (
        union_all([from_neighbours, from_parent])
        .groupBy("theme_id", "theme_name", F.col("group_id").alias("before"))
        .agg(F.min("offer").alias("group_id"))
        .selectExpr("theme_id", "theme_name", "group_id", "group_id < before AS moved")
    )
