"""Near-duplicate passage removal using compact windows.

Texts are split into segments, and each segment is indexed by the min-hashes of its windows. It is paired only with the
first occurrence of each min-hash, so the number of pairs grows linearly rather than quadratically with the number of
documents sharing a passage. A task joins the two segments' windows and verifies passages that share enough min-hashes.

The first occurrence is not always a near duplicate. Unmatched passages therefore fall back to earlier segments indexed
under one of their rarest shingles: first the earliest few, then all those that could still add a match.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demand_signals.llm.corpus import DistinctTexts
from demand_signals.llm.passage_matching import MATCHES_SCHEMA, compare_segments
from demand_signals.llm.passage_segments import (
    SEGMENTS_SCHEMA,
    PassageRule,
    build_segments,
)
from demand_signals.llm.rows import (
    field,
    fingerprint,
    id_or_sentinel,
    text_or_empty,
    unwrap_rows,
    wrap,
)
from demand_signals.llm.spans import gaps, merge_spans, spans_or_empty, whole_span
from demand_signals.llm.staging import Stage, materialize, workspace
from demand_signals.llm.words import BYTES_PER_WORD, shingles
from demand_signals.operators.joins import salted_join

# Number of earliest segments per shingle to compare with an unmatched passage before falling back to all of them.
FIRST_HOLDERS = 8


def remove_repeated_passages(
    docs: DataFrame,
    rule: PassageRule | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove passages that have an earlier near duplicate under ``rule``, within or across documents.

    Words are split on ASCII whitespace and compared with A-Z lower-cased. Passages are ordered by document id, then by
    position, and are matched against the original input. Every removed word is part of a verified near duplicate, and a
    passage that shares a min-hash with an earlier near duplicate has at least ``rule.similarity`` of its words removed.

    Returns every input row with its deduplicated text, ``removed_spans`` (0-based word offsets) and ``repeated_spans``
    (which also include the earlier matched passages). These overwrite columns of the same name.

    Null texts and texts shorter than a passage are unchanged. Null ids sort last, and different texts with the same id
    are ordered by hash. Rows with identical id and text all get the same result as the first.
    Empty input returns an empty DataFrame.
    """
    rule = rule or PassageRule()
    with workspace(docs.sparkSession) as stage:
        with workspace(docs.sparkSession) as temp_stage:
            distinct = DistinctTexts.of(docs, id_column, text_column, temp_stage)
            texts = stage(
                distinct.table.select(
                    "fingerprint", id_or_sentinel("first_id").alias("doc"), "copies"
                )
            )
            segments = stage(
                distinct.scan_with_counts(
                    lambda batch: shingles(batch, rule.shingle_words)[0],
                    lambda block, count_lookup: build_segments(
                        block, count_lookup, rule
                    ),
                    SEGMENTS_SCHEMA,
                    BYTES_PER_WORD,
                    temp_stage,
                )
            )
        spans = _find_matches(segments, rule, stage).select(
            "place.doc", "place.digest", "start", "stop", "is_earlier"
        )
        removed, repeated = (
            merge_spans(
                df.drop("is_earlier").distinct(), "doc", "digest"
            ).withColumnRenamed("spans", name)
            for name, df in (
                ("removed", spans.filter("NOT is_earlier")),
                ("repeated", spans),
            )
        )
        results = materialize(
            texts.withColumn("digest", F.col("fingerprint.high"))
            .join(
                repeated.join(removed, ["doc", "digest"], "left"),
                ["doc", "digest"],
                "left",
            )
            .filter("copies > 1 OR repeated IS NOT NULL")
            .drop("digest")
        )

    rows = wrap(
        docs,
        id=id_or_sentinel(id_column),
        fingerprint=fingerprint(text_or_empty(text_column)),
    )
    return _remove_marked_spans(
        salted_join(rows, results, ["fingerprint"], "left"), text_column, rule
    )


def _find_matches(segments: DataFrame, rule: PassageRule, stage: Stage) -> DataFrame:
    """Return the matched spans from up to three rounds of candidate generation and verification."""
    pairs = stage(_earliest_partners(segments, stage))
    matches = stage(_compare(pairs, segments, rule))
    fallback_rule = replace(rule, min_shared_hashes=0)
    is_earlier = f"array(partner.doc, partner.digest, since + {rule.words}) <= array(place.doc, place.digest, last)"

    prefixes = segments.select("place", "rare_shingles")
    unmatched = stage(
        _remaining_segments(prefixes.join(pairs, "place", "left_semi"), matches, rule)
    )
    probes = unmatched.select("place", F.inline("rare_shingles"))
    postings = prefixes.select("place", F.inline("rare_shingles")).selectExpr(
        "key", "place AS partner", "first AS since"
    )
    postings = stage(
        postings.join(stage(probes.select("key").distinct()), "key", "left_semi")
    )
    posting_rank = F.row_number().over(Window.partitionBy("key").orderBy("partner"))
    first_postings = stage(
        postings.withColumn("turn", posting_rank).filter(f"turn <= {FIRST_HOLDERS}")
    )
    candidates = probes.join(first_postings, "key").filter(is_earlier)
    matches = matches.union(
        stage(
            _compare(
                candidates.select("place", "partner").distinct(),
                segments,
                fallback_rule,
            )
        )
    )

    # A shingle can only have more earlier postings if all those checked so far were earlier.
    entries = F.collect_list(F.struct("key", "first", "last")).alias("rare_shingles")
    unmatched = stage(
        _remaining_segments(
            candidates.filter(f"turn = {FIRST_HOLDERS}").groupBy("place").agg(entries),
            matches,
            rule,
        )
    )
    if unmatched.isEmpty():
        return matches
    keys = stage(
        unmatched.select(F.explode("rare_shingles.key").alias("key")).distinct()
    )
    postings = stage(postings.join(keys, "key", "left_semi"))
    # Unmatched segments appear in their own shingles' postings, so this covers every segment still needed.
    required_locations = postings.selectExpr("partner AS place")
    segments = stage(
        segments.select("place", "tokens", "windows").join(
            required_locations, "place", "left_semi"
        )
    )
    pairs = (
        unmatched.join(segments, "place")
        .select("place", _remaining_shingles(rule), F.inline("rare_shingles"))
        .join(
            postings.join(segments.selectExpr("place AS partner", "tokens"), "partner"),
            "key",
        )
        .filter(
            f"{is_earlier} AND exists(standing, shingle -> contains(tokens, shingle))"
        )
        .select("place", "partner")
        .distinct()
    )
    return matches.union(stage(_compare(pairs, segments, fallback_rule)))


def _earliest_partners(segments: DataFrame, stage: Stage) -> DataFrame:
    """Pair each segment with the segments in which its min-hashes first occur."""
    windows = segments.select("place", F.inline("min_hashes")).selectExpr(
        "key", "struct(place.doc, place.digest, position, place.start) AS seen"
    )
    earliest = stage(
        windows.groupBy("key")
        .agg(F.min("seen").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        windows.join(earliest, "key")
        .filter(
            "seen.doc != first.doc OR seen.digest != first.digest OR seen.position != first.position"
        )
        .select(
            F.col("seen").dropFields("position"), F.col("first").dropFields("position")
        )
        .toDF("place", "partner")
        .distinct()
    )


def _compare(pairs: DataFrame, segments: DataFrame, rule: PassageRule) -> DataFrame:
    segment_data = segments.select("place", "tokens", "windows")
    return (
        pairs.join(
            segment_data.toDF("partner", "partner_tokens", "partner_windows"), "partner"
        )
        .join(segment_data, "place")
        .mapInArrow(lambda batches: compare_segments(batches, rule), MATCHES_SCHEMA)
    )


def _remaining_segments(
    segments: DataFrame, matches: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the segments that still need matching, with their removed ``spans``.

    ``rare_shingles`` is filtered to the passages that are not yet sufficiently covered by a removed span.
    """
    margin = int(round((1 - rule.similarity) * rule.words, 6) / 2)
    removed = merge_spans(matches.filter("NOT is_earlier"), "place")
    covered = f"exists(spans, s -> s.start - {margin} <= rare.first AND rare.last + {rule.words} <= s.stop + {margin})"
    return (
        segments.join(removed, "place", "left")
        .selectExpr(
            "place",
            "spans",
            f"filter(rare_shingles, rare -> NOT nvl({covered}, false)) AS rare_shingles",
        )
        .filter("size(rare_shingles) > 0")
    )


def _remaining_shingles(rule: PassageRule) -> Column:
    """Return a segment's ``tokens`` outside its removed ``spans``. Partners containing none of them can be skipped."""
    position = "place.start + index"
    is_removed = f"exists(spans, s -> s.start <= {position} AND {position} + {rule.shingle_words} <= s.stop)"
    remaining_indices = f"filter(sequence(0, length(tokens) DIV 4 - 1), index -> NOT nvl({is_removed}, false))"
    return F.expr(
        f"transform({remaining_indices}, index -> substr(tokens, 4 * index + 1, 4)) AS standing"
    )


def _remove_marked_spans(
    marked_rows: DataFrame, text_column: str, rule: PassageRule
) -> DataFrame:
    """Remove the marked word spans and unwrap the rows.

    Later exact duplicates of a text are emptied, provided the text is at least one passage long.
    """
    words = F.when(
        F.isnotnull("copies"),
        F.regexp_extract_all(field(text_column), F.lit(r"\G\s*\S+\s*"), 0),
    )
    has_duplicates = (F.col("copies") > 1) & (F.size("words") >= rule.words)
    full_span = whole_span(F.size("words"))
    spans = {
        "removed": spans_or_empty(
            F.when(has_duplicates & F.expr("id != doc"), full_span).otherwise(
                F.col("removed")
            )
        ),
        "repeated": spans_or_empty(
            F.when(has_duplicates, full_span).otherwise(F.col("repeated"))
        ),
    }
    retained_words = F.transform(
        gaps(F.col("removed"), F.size("words")),
        lambda gap: F.slice("words", gap["start"] + 1, gap["length"]),
    )
    text = F.when(
        F.size("removed") > 0, F.array_join(F.flatten(retained_words), "")
    ).otherwise(field(text_column))
    return unwrap_rows(
        marked_rows.withColumn("words", words).withColumns(spans),
        {
            text_column: text,
            "removed_spans": F.col("removed"),
            "repeated_spans": F.col("repeated"),
        },
    )
