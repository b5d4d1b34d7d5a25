"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Texts that share a signature (see ``combination_prefixes``) are candidates. Thousands of near-duplicates would produce
millions of pairs, although far fewer links are needed to connect them. Texts sharing a signature are therefore first
compared with a single leader, and only pairs still in different components are enumerated. No link that could change
a component is skipped.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_signals.llm.arrays import lengths_to_offsets
from demand_signals.llm.combination_prefixes import signatures
from demand_signals.llm.components import connected_components
from demand_signals.llm.corpus import CountLookup, DistinctTexts
from demand_signals.llm.rows import (
    FINGERPRINT_TYPE,
    field,
    fingerprint,
    id_or_sentinel,
    is_not_blank,
    text_or_empty,
    unwrap_rows,
    wrap,
)
from demand_signals.llm.staging import Stage, materialize, workspace
from demand_signals.llm.words import BYTES_PER_WORD, shingle_sets
from demand_signals.operators.joins import salted_join

HOLDERS_PER_TASK = 10_000

# Below this many unresolved pairs per posting, enumerating them is cheaper than another round of leader comparisons.
_SMALL_PAIR_COUNT = 4
_SHINGLE_SETS_SCHEMA = (
    f"text_id long, fingerprint {FINGERPRINT_TYPE}, first_id long, size long, "
    "commonness double, shared array<long>, signatures array<long>, limits array<long>"
)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold`` (0.5 to 1).

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle. Shingles are compared by their 64-bit hashes.

    Returns every input row with ``n_shingles`` and ``component_id`` (the minimum id in its connected component,
    including its own). Existing columns with these names are overwritten. Null texts and texts without words have no
    links. Each row is matched on its own text, even if its id is null or duplicated, and a group with only null ids
    has a null ``component_id``. Empty input returns an empty DataFrame.
    """
    rows = wrap(
        docs,
        id=F.col(id_column).cast("long"),
        fingerprint=fingerprint(text_or_empty(text_column)),
    )
    grouped = salted_join(
        rows,
        _build_duplicate_groups(docs, threshold, shingle_words, id_column, text_column),
        ["fingerprint"],
    )
    component_id = F.when(F.col("size") > 0, F.col("keeper.first_id")).otherwise(
        F.col("id")
    )
    return unwrap_rows(
        grouped, {"n_shingles": F.col("size"), "component_id": component_id}
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``: the one with the minimum id, nulls last.

    Ties are broken by a hash of the text, then arbitrarily among rows with the same id and text. All rows without
    words are kept.
    """
    groups = _build_duplicate_groups(
        docs, threshold, shingle_words, id_column, text_column
    )
    canonical_keys = groups.filter("fingerprint = keeper.fingerprint").select(
        "fingerprint.*", "keeper.order"
    )
    has_words = is_not_blank(text_or_empty(field(text_column)))
    rows = wrap(
        docs,
        fingerprint=fingerprint(text_or_empty(text_column)),
        order=id_or_sentinel(id_column),
    )
    # Flat join keys let the join reuse the preceding shuffle. A struct key would be cast, shuffling the texts again.
    keyed_rows = rows.filter(has_words).select("row", "fingerprint.*", "order")
    deduplicated = keyed_rows.dropDuplicates(canonical_keys.columns).join(
        canonical_keys, canonical_keys.columns
    )
    return unwrap_rows(
        deduplicated.select("row").union(rows.filter(~has_words).select("row")), {}
    )


def similar_pairs(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``first_id, second_id, similarity`` for every ``near_duplicate_groups`` link between distinct texts.

    Each text is identified by the minimum id of its exact duplicates, which is null only if all their ids are null.
    This includes the pairs that clustering skips, so the output is quadratic in the size of a near-duplicate group.
    """
    exact_threshold = _as_fraction(threshold)
    with workspace(docs.sparkSession) as stage:
        sets = _build_shingle_sets(
            docs, exact_threshold, shingle_words, id_column, text_column, stage
        )
        links = _similar(
            _pairs_across_components(
                stage(_unresolved_postings(_build_postings(sets), stage))
            ),
            sets,
            exact_threshold,
        )
        ids = F.array_sort(F.array("first_id", "other_first_id"))
        return materialize(
            links.select(
                ids[0].alias("first_id"), ids[1].alias("second_id"), "similarity"
            )
        )


def _build_duplicate_groups(
    docs: DataFrame, threshold: float, width: int, id_column: str, text_column: str
) -> DataFrame:
    """Return each distinct text's ``fingerprint`` and ``size``, with its group's canonical record (``keeper``)."""
    exact_threshold = _as_fraction(threshold)
    with workspace(docs.sparkSession) as stage:
        sets = _build_shingle_sets(
            docs, exact_threshold, width, id_column, text_column, stage
        )
        components = _cluster_similar_sets(sets, exact_threshold, stage)
        members = stage(
            _assign_components(
                sets.select("text_id", "fingerprint", "first_id", "size"), components
            )
        )
        canonical_expr = F.min(
            F.struct(
                id_or_sentinel("first_id").alias("order"), "fingerprint", "first_id"
            )
        )
        canonical_records = stage(
            members.groupBy("component").agg(canonical_expr.alias("keeper"))
        )
        return materialize(
            members.join(canonical_records, "component").select(
                "fingerprint", "size", "keeper"
            )
        )


def _as_fraction(threshold: float) -> Fraction:
    """Validate the threshold and convert it to a fraction, avoiding rounding errors for pairs exactly on it."""
    if not 0.5 <= threshold <= 1:
        raise ValueError("The threshold must lie between 0.5 and 1.")
    return Fraction(threshold).limit_denominator(10**6)


def _build_shingle_sets(
    docs: DataFrame,
    threshold: Fraction,
    width: int,
    id_column: str,
    text_column: str,
    stage: Stage,
) -> DataFrame:
    """Build the shingle set of each distinct text, in the format returned by ``_compute_set_signatures``."""
    with workspace(docs.sparkSession) as temp_stage:
        return stage(
            DistinctTexts.of(docs, id_column, text_column, temp_stage).scan_with_counts(
                lambda batch: shingle_sets(batch, width)[0],
                lambda block, count_lookup: _compute_set_signatures(
                    block, count_lookup, width, threshold
                ),
                _SHINGLE_SETS_SCHEMA,
                BYTES_PER_WORD,
                temp_stage,
            )
        )


def _compute_set_signatures(
    block: pa.RecordBatch, count_lookup: CountLookup, width: int, threshold: Fraction
) -> pa.Table:
    """Compute each text's set size, plus the join columns for texts with enough shared shingles to match another.

    A signature's *limit* is the maximum size of a matching set when that signature is the first one they share.
    """
    tokens, offsets = shingle_sets(block["text"], width)
    counts = count_lookup(tokens)
    sizes = np.diff(offsets)
    tokens = tokens[counts > 1]
    offsets = lengths_to_offsets(counts > 1)[offsets]
    counts = counts[counts > 1]
    can_match = (sizes > 0) & (
        np.diff(offsets) * threshold.denominator >= sizes * threshold.numerator
    )

    mean_log_frequency = np.zeros(len(block))
    list_columns = {
        name: [None] * len(block) for name in ("shared", "signatures", "limits")
    }
    for row in np.flatnonzero(can_match):
        span = slice(offsets[row], offsets[row + 1])
        keys, overlaps = signatures(
            tokens[span], counts[span], int(sizes[row]), threshold
        )
        mean_log_frequency[row] = np.log(counts[span]).sum() / sizes[row]
        list_columns["shared"][row], list_columns["signatures"][row] = tokens[
            span
        ].view(np.int64), keys.view(np.int64)
        list_columns["limits"][row] = (
            overlaps
            + overlaps * threshold.denominator // threshold.numerator
            - sizes[row]
        )
    columns = {name: block[name] for name in ("text_id", "fingerprint", "first_id")}
    columns |= {"size": sizes, "commonness": mean_log_frequency}
    return pa.table(
        columns
        | {
            name: pa.array(rows, pa.list_(pa.int64()))
            for name, rows in list_columns.items()
        }
    )


def _assign_components(texts: DataFrame, components: DataFrame) -> DataFrame:
    labelled = texts.join(
        components.withColumnRenamed("node", "text_id"), "text_id", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "text_id"))


def _build_postings(sets: DataFrame) -> DataFrame:
    """Explode each set into one row per signature, initializing every set as its own component."""
    posting = F.inline(F.arrays_zip("signatures", "limits")).alias("signature", "limit")
    return sets.select(
        "text_id", "size", "commonness", posting, F.col("text_id").alias("component")
    )


def _cluster_similar_sets(
    sets: DataFrame, threshold: Fraction, stage: Stage
) -> DataFrame:
    """Compute the connected components of the set similarity graph."""
    postings = _build_postings(sets)
    components = sets.selectExpr("text_id AS node", "text_id AS component").limit(0)
    prev_n_pairs = math.inf
    while True:
        unresolved = stage(_unresolved_postings(postings, stage))
        n_postings, n_pairs = unresolved.selectExpr(
            "count(*)", "sum(double(n_holders - largest.n_holders))"
        ).first()
        if not n_postings:
            return components
        is_last_round = (
            n_pairs <= _SMALL_PAIR_COUNT * n_postings or n_pairs > 0.75 * prev_n_pairs
        )
        candidates = (
            _pairs_across_components(unresolved)
            if is_last_round
            else _pairs_with_leaders(unresolved)
        )
        links = _similar(candidates, sets, threshold).select("text_id", "other_id")
        components = connected_components(components.union(links), stage)
        if is_last_round:
            return components
        non_leaders = (
            unresolved.filter("text_id != leader.text_id")
            .select(*postings.columns)
            .drop("component")
        )
        postings = stage(_assign_components(non_leaders, components))
        prev_n_pairs = n_pairs


def _unresolved_postings(postings: DataFrame, stage: Stage) -> DataFrame:
    """Return postings whose signature spans multiple components, joined with per-signature statistics.

    The ``leader`` is the text with the most frequent shingles: among near-duplicates, the one closest to the original.
    """
    component_stats = postings.groupBy("signature", "component").agg(
        F.count("*").alias("n_holders"),
        F.min("size").alias("least_size"),
        F.max("limit").alias("widest_limit"),
        F.max(F.struct("commonness", "text_id", "component", "size", "limit")).alias(
            "leader"
        ),
    )
    signature_stats = component_stats.groupBy("signature").agg(
        F.sum("n_holders").alias("n_holders"),
        F.max(F.struct("n_holders", "component")).alias("largest"),
        F.min("least_size").alias("least_size"),
        F.max("widest_limit").alias("widest_limit"),
        F.max("leader").alias("leader"),
    )
    unresolved_signatures = stage(
        signature_stats.filter(
            "n_holders > largest.n_holders AND least_size <= widest_limit"
        )
    )
    return postings.join(unresolved_signatures, "signature").filter(
        "least_size <= limit AND size <= widest_limit"
    )


def _filter_candidates(postings: DataFrame, other: str) -> DataFrame:
    """Keep postings that differ in component from the struct ``other`` and pass the length and positional filters."""
    return postings.filter(
        f"component != {other}.component AND size <= {other}.limit AND {other}.size <= limit"
    )


def _pairs_with_leaders(unresolved: DataFrame) -> DataFrame:
    return (
        _filter_candidates(unresolved, "leader")
        .selectExpr("text_id", "leader.text_id AS other_id")
        .distinct()
    )


def _pairs_across_components(unresolved: DataFrame) -> DataFrame:
    """Generate all unresolved pairs. One join side excludes each signature's largest component to skip its self-join."""
    n_salts = F.ceil(F.col("n_holders") / HOLDERS_PER_TASK)
    salted_postings = unresolved.withColumn(
        "salt", F.pmod(F.xxhash64("text_id"), n_salts)
    )
    replicated_postings = unresolved.filter("component != largest.component").select(
        "signature",
        F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt"),
        F.struct("text_id", "component", "size", "limit").alias("outsider"),
    )
    id_columns = ["text_id", "outsider.text_id"]
    pairs = _filter_candidates(
        salted_postings.join(replicated_postings, ["signature", "salt"]), "outsider"
    )
    return pairs.select(
        F.least(*id_columns).alias("text_id"), F.greatest(*id_columns).alias("other_id")
    ).distinct()


def _similar(candidates: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep candidates that meet the threshold. Only shingles that occur at least twice can be in an intersection."""
    shared_sets = sets.filter("shared IS NOT NULL").select(
        "text_id", "first_id", "size", "shared"
    )
    overlap = F.size(F.array_intersect("shared", "other_shared")).cast("long")
    total_size = F.col("size") + F.col("other_size")
    return (
        candidates.join(shared_sets, "text_id")
        .join(
            shared_sets.toDF(
                "other_id", "other_first_id", "other_size", "other_shared"
            ),
            "other_id",
        )
        .filter(
            overlap * (threshold.numerator + threshold.denominator)
            >= total_size * threshold.numerator
        )
        .withColumn("similarity", overlap / (total_size - overlap))
    )
