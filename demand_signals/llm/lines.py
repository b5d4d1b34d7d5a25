"""Line deduplication within edit distance 1, using a deletion-neighbourhood join in the DataFrame API.

Two distinct lines are one edit apart if and only if deleting a character from one gives the other, or deleting the
same position from both makes them equal (Bocek et al., 2007). A line's *variants* are the line itself and its
single-character deletions.

Hashing each full variant would be quadratic in line length and would shuffle one row per character in the corpus.
Instead, each variant has a two-part key: the *zone* (the segment containing the deletion) and its *context* (a hash of
everything outside that zone). Equal variants must have equal contexts, so contexts are compared first and only zones
whose context occurs more than once are expanded. This filter has no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_signals.llm.rows import (
    field,
    fingerprint,
    id_or_sentinel,
    is_not_blank,
    unwrap_rows,
    wrap,
)
from demand_signals.llm.staging import Stage, materialize, workspace
from demand_signals.operators.joins import Lookup

_MIN_ZONE_LENGTH = 32
_NO_POSITION, _ANY_POSITION = -1, -2


def dedup_lines(
    docs: DataFrame,
    *,
    max_edits: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line within edit distance ``max_edits`` (0 or 1) of an earlier line anywhere in ``docs``.

    Lines are split on line feeds. An edit inserts, deletes or replaces one code point. Lines are ordered by document
    id, then position, and compared against the original input: a line is removed even if its earlier match is also
    removed. Blank lines are kept.

    Returns every input row with its text rebuilt from the remaining lines, plus ``n_lines`` (the original count) and
    ``n_removed_lines``. Existing columns with these names are overwritten. A null text stays null and has no lines.
    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and text are
    treated as one document and get the same result. Empty input returns an empty DataFrame.
    """
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1.")
    rows = wrap(docs, doc=id_or_sentinel(id_column), digest=F.xxhash64(text_column))
    texts = rows.select("doc", "digest", field(text_column).alias("text"))

    with workspace(docs.sparkSession) as stage:
        lines = stage(_hash_lines(texts))
        distinct_lines = stage(
            lines.groupBy("fingerprint").agg(
                F.min("place").alias("place"),
                F.count("*").alias("copies"),
                F.first("halves").alias("halves"),
            )
        )
        duplicates = stage(
            distinct_lines.filter("copies > 1").select(
                "fingerprint", F.col("place").alias("earliest")
            )
        )
        occurrences = _build_sized_lookup(duplicates, "128").join(
            lines.select("fingerprint", "place"), ["fingerprint"]
        )
        duplicate_locations = occurrences.filter("place != earliest").select("place")
        if max_edits:
            zones = _find_edit_zones(
                _find_candidate_lines(distinct_lines, texts, stage), stage
            )
            duplicate_locations = duplicate_locations.union(
                _find_one_edit_duplicates(zones, stage)
            )
        removals = materialize(
            duplicate_locations.select("place.*")
            .groupBy("doc", "digest")
            .agg(F.collect_set("number").alias("gone"))
        )

    text = field(text_column)
    has_removals = F.isnotnull("gone")
    removal_lookup = _build_sized_lookup(removals, "64 + 4 * size(gone)")
    joined = removal_lookup.join(rows, ["doc", "digest"], "left").withColumn(
        "lines", F.when(has_removals, F.split(text, "\n"))
    )
    remaining_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), gone), number -> lines[number])"
    )
    n_line_feeds = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return unwrap_rows(
        joined,
        {
            text_column: F.when(
                has_removals, F.array_join(remaining_lines, "\n")
            ).otherwise(text),
            "n_lines": F.coalesce(n_line_feeds + 1, F.lit(0)),
            "n_removed_lines": F.coalesce(F.array_size("gone"), F.lit(0)),
        },
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank line's location, fingerprint and context hashes for both halves of its variants.

    A half of n characters is hashed using only n bytes. These always fall within the half and can be sliced without
    decoding.
    """
    half_hashes = [
        F.expr(
            f"xxhash64({size}, '{side}', substr(binary(line), {start}, ({size}) DIV 2))"
        )
        for size in ("length", "length - 1")
        for side, start in (("left", "1"), ("right", f"-(({size}) DIV 2)"))
    ]
    return (
        texts.select(
            "doc", "digest", F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .filter(is_not_blank(F.col("line")))
        .withColumn("length", F.length("line"))
        .select(
            _line_location(),
            fingerprint("line").alias("fingerprint"),
            F.array(*half_hashes).alias("halves"),
        )
    )


def _line_location() -> Column:
    return F.struct("doc", "digest", "number").alias("place")


def _build_sized_lookup(df: DataFrame, row_bytes: str) -> Lookup:
    """Wrap a staged DataFrame in a lookup that uses a broadcast join if it is small and a salted join otherwise."""
    return Lookup(df, *df.selectExpr("count(*)", f"nvl(sum({row_bytes}), 0)").first())


def _filter_shared_contexts(df: DataFrame, stage: Stage) -> DataFrame:
    shared_contexts = stage(
        df.groupBy("context").count().filter("count > 1").select("context")
    )
    return _build_sized_lookup(shared_contexts, "64").join(df, ["context"], "left_semi")


def _find_candidate_lines(
    distinct_lines: DataFrame, texts: DataFrame, stage: Stage
) -> DataFrame:
    """Return the location and text of lines that share a half hash, since a single edit leaves one half unchanged."""
    shared_halves = _filter_shared_contexts(
        distinct_lines.select("place", F.explode("halves").alias("context")), stage
    )
    candidates = (
        shared_halves.select("place.*")
        .groupBy("doc", "digest")
        .agg(F.collect_set("number").alias("numbers"))
    )
    # The one-element array binds the split text to a lambda variable, so it is split once rather than once per line.
    extract_lines_sql = "transform(array(split(text, '\\n')), lines -> transform(numbers, n -> struct(n, lines[n])))[0]"
    return (
        _build_sized_lookup(stage(candidates), "64 + 4 * size(numbers)")
        .join(texts, ["doc", "digest"])
        .select(
            "doc", "digest", F.inline(F.expr(extract_lines_sql)).alias("number", "line")
        )
        .select(_line_location(), "line")
    )


def _find_edit_zones(lines: DataFrame, stage: Stage) -> DataFrame:
    """Find the line segments where a near-duplicate may differ. Zones marked ``deleted`` have one extra character."""
    prefix = F.left("line", "start")
    suffix = F.right("line", "n_after")
    zones = (
        lines.withColumn("deleted", F.explode(F.lit([0, 1])))
        .withColumn("size", F.length("line") - F.col("deleted"))
        .withColumn(
            "width", F.greatest(F.sqrt("size").cast("int"), F.lit(_MIN_ZONE_LENGTH))
        )
        .withColumn("start", F.explode(F.expr("sequence(0, size, width)")))
        .withColumn("n_after", F.expr("greatest(size - start - width, 0)"))
        .select(
            "place",
            "deleted",
            fingerprint("size", prefix, suffix).alias("context"),
            F.expr("substr(line, start + 1, width + deleted) AS zone"),
        )
    )
    return stage(_filter_shared_contexts(stage(zones), stage))


def _find_one_edit_duplicates(zones: DataFrame, stage: Stage) -> DataFrame:
    """Return the locations of lines that share a variant with an earlier line and are verified to be one edit from it.

    A deletion variant matches deletions at the same position and unmodified lines; an unmodified line matches
    deletions at any position. Every line indexed under a key is therefore within one edit of every line that probes
    it, so comparing with the earliest is sufficient and groups are never expanded into pairs.
    """
    variants = zones.withColumn(
        "position",
        F.explode(
            F.expr(
                f"if(deleted = 1, sequence(0, length(zone) - 1), array({_NO_POSITION}))"
            )
        ),
    ).withColumn(
        "variant",
        F.expr(
            "if(deleted = 1, left(zone, position) || substr(zone, position + 2), zone)"
        ),
    )

    def build_keys(deletion_sentinel: int, line_sentinel: int) -> DataFrame:
        positions = F.expr(
            f"if(deleted = 1, array(position, {deletion_sentinel}), array({line_sentinel}))"
        )
        keys = variants.withColumn("match", F.explode(positions)).withColumn(
            "key", F.xxhash64("variant", "match")
        )
        return keys.select("context", "key", "place", "zone")

    index_keys = build_keys(_ANY_POSITION, _NO_POSITION)
    probe_keys = build_keys(_NO_POSITION, _ANY_POSITION)
    earliest = stage(
        index_keys.groupBy("context", "key").agg(
            F.min(F.struct("place", "zone")).alias("earliest")
        )
    )
    return (
        probe_keys.join(earliest, ["context", "key"])
        .filter("earliest.place < place AND levenshtein(zone, earliest.zone, 1) >= 0")
        .select("place")
    )
