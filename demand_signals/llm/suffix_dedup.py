"""Exact substring deduplication using a suffix array built from a prefix-free parse.

Every long duplicate substring contains a complete phrase, so phrase counts prune most of the corpus before sorting.
The remaining suffixes are partitioned by their first complete phrase and sorted within partitions (see ``prefix_free``).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from demand_signals.llm import prefix_free
from demand_signals.llm.arrays import as_byte_array, rebatch_by_key
from demand_signals.llm.corpus import CountLookup, DistinctTexts
from demand_signals.llm.rows import field, fingerprint, text_or_empty, unwrap_rows, wrap
from demand_signals.llm.spans import gaps, merge_spans, spans_or_empty
from demand_signals.llm.staging import materialize, workspace
from demand_signals.operators.joins import salted_join

OCCURRENCES_PER_TASK = 50_000

# Each row holds either the bytes before and after ``position``, or a known duplicate ``span`` starting there.
_CONTEXTS_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "position": pa.int32(),
        "span": pa.int32(),
        "phrase": pa.int64(),
        "head": pa.binary(),
        "tail": pa.binary(),
    }
)


def remove_repeated_strings(
    docs: DataFrame,
    *,
    min_bytes: int = 400,
    occurrences_per_task: int = OCCURRENCES_PER_TASK,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` (at least 16) that occurs more than once.

    All occurrences are removed, including the first. Matches are found in the original input and may overlap or share a
    document, but never cross document boundaries. To avoid skew, suffixes of a phrase with more than
    ``occurrences_per_task`` occurrences are partitioned individually by 128-bit digest, which gives the same result.

    Returns every input row with ``removed_spans`` (merged byte ranges), ``kept_bytes`` and ``kept_text``, replacing
    columns of the same name. Partially removed characters become U+FFFD in ``kept_text``. Null texts are treated as
    empty. Ids are ignored, so a duplicate row counts as a full-text duplicate. Empty input returns an empty DataFrame.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be 16 or more.")
    with workspace(docs.sparkSession) as stage:
        texts = DistinctTexts.of(docs, id_column, text_column, stage)
        contexts = stage(
            texts.scan_with_counts(
                lambda batch: prefix_free.parse(batch, min_bytes).phrase,
                lambda block, lookup_counts: _extract_shared_phrase_contexts(
                    block, lookup_counts, min_bytes, occurrences_per_task
                ),
                from_arrow_schema(_CONTEXTS_SCHEMA).toDDL(),
                prefix_free.max_trigger_gap(min_bytes) / 2,
                stage,
            )
        )
        full_text_spans = texts.table.where(
            f"copies > 1 AND n_bytes >= {min_bytes}"
        ).selectExpr("text_id", "0", "n_bytes")
        spans = merge_spans(
            _repeated_spans(contexts, min_bytes).union(full_text_spans), "text_id"
        )
        removed_spans = materialize(
            spans.join(texts.table, "text_id").select("fingerprint", "spans")
        )

    wrapped = wrap(docs, fingerprint=fingerprint(text_or_empty(text_column)))
    docs_with_spans = salted_join(
        wrapped, removed_spans, ["fingerprint"], "left"
    ).withColumns(
        {
            "spans": spans_or_empty("spans"),
            "bytes": text_or_empty(field(text_column)).cast("binary"),
        }
    )
    kept_segments = F.transform(
        gaps(F.col("spans"), F.length("bytes")),
        lambda gap: F.substring("bytes", gap["start"] + 1, gap["length"]).cast(
            "string"
        ),
    )
    deduplicated = docs_with_spans.withColumn("kept", F.array_join(kept_segments, ""))
    return unwrap_rows(
        deduplicated,
        {
            "removed_spans": F.col("spans"),
            "kept_bytes": F.col("kept").cast("binary"),
            "kept_text": F.make_valid_utf8("kept"),
        },
    )


def _extract_shared_phrase_contexts(
    block: pa.RecordBatch, lookup_counts: CountLookup, length: int, max_occurrences: int
) -> pa.Table:
    """Extract the context around each occurrence of a repeated phrase, wide enough for substrings of ``length`` bytes.

    Identical contexts are recorded as duplicate spans and emitted only once, so repetitive blocks shuffle less data.
    If a phrase exceeds ``max_occurrences``, its entire context is stored in ``tail`` and ``phrase`` is null.
    """
    data, offsets = as_byte_array(block["text"])
    data = data.tobytes()
    offsets = offsets.tolist()
    text_ids = block["text_id"].to_pylist()
    parse = prefix_free.parse(block["text"], length)
    counts = lookup_counts(parse.phrase)
    shared = np.flatnonzero(counts > 1)

    rows = []
    seen = {}
    is_duplicate = np.zeros(len(counts), bool)
    columns = (
        parse.text,
        parse.first,
        parse.last,
        parse.trigger,
        parse.phrase.view(np.int64),
    )
    for index, (text_index, first, last, trigger, phrase) in zip(
        shared, np.transpose(columns)[shared].tolist(), strict=True
    ):
        context = data[first : last + length]
        if (seen_index := seen.setdefault(context, index)) != index:
            is_duplicate[seen_index] = is_duplicate[index] = True
        elif counts[index] > max_occurrences:
            rows.append(
                (
                    text_ids[text_index],
                    first - offsets[text_index],
                    None,
                    None,
                    b"",
                    context,
                )
            )
        else:
            head = context[: trigger - first][::-1]
            tail = context[trigger - first :]
            rows.append(
                (
                    text_ids[text_index],
                    trigger - offsets[text_index],
                    None,
                    phrase,
                    head,
                    tail,
                )
            )

    text_indices = parse.text[is_duplicate]
    first_positions = parse.first[is_duplicate]
    last_positions = parse.last[is_duplicate]
    for run in np.split(
        np.arange(len(text_indices)),
        1 + np.flatnonzero(first_positions[1:] != last_positions[:-1] + 1),
    ):
        if len(run):
            text_index = text_indices[run[0]]
            start = first_positions[run[0]]
            stop = last_positions[run[-1]] + length
            rows.append(
                (
                    text_ids[text_index],
                    start - offsets[text_index],
                    stop - start,
                    None,
                    None,
                    None,
                )
            )
    return (
        pa.table(list(zip(*rows, strict=True)), schema=_CONTEXTS_SCHEMA)
        if rows
        else _CONTEXTS_SCHEMA.empty_table()
    )


def _repeated_spans(contexts: DataFrame, length: int) -> DataFrame:
    """Return ``text_id, start, stop`` spans that cover all duplicate substrings in ``contexts``."""
    # Contexts are deduplicated per block, so each window partition has at most one row per block.
    tail_window = Window.partitionBy("tail")
    skewed_contexts = contexts.where("span IS NULL AND phrase IS NULL").withColumns(
        {
            "copies": F.count("*").over(tail_window),
            "turn": F.row_number().over(tail_window.orderBy("text_id", "position")),
        }
    )
    substring_digests = (
        skewed_contexts.where("turn = 1")
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.length("tail") - length)))
        .withColumn("digest", F.expr(f"unhex(md5(substr(tail, shift + 1, {length})))"))
        .selectExpr(
            "text_id",
            "position + shift",
            "xxhash64(digest)",
            "head",
            "digest",
            "length(digest)",
        )
    )
    return (
        contexts.where("phrase IS NOT NULL")
        .selectExpr(
            "text_id", "position", "phrase", "head", "tail", f"{length} AS depth"
        )
        .union(substring_digests)
        .repartition("phrase")
        .sortWithinPartitions("phrase", "tail")
        .mapInArrow(
            lambda batches: _spans_by_suffix_order(batches, length),
            "text_id long, start int, stop int",
        )
        .union(
            contexts.where("span IS NOT NULL").selectExpr(
                "text_id", "position", "position + span"
            )
        )
        .union(
            skewed_contexts.where("copies > 1").selectExpr(
                "text_id", "position", "position + length(tail)"
            )
        )
    )


def _spans_by_suffix_order(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "phrase"):
        nearest, farthest = prefix_free.repeated_suffixes(
            batch["head"], batch["tail"], batch["depth"].to_numpy()
        )
        positions = batch["position"].to_numpy()
        starts = (positions - farthest).astype(np.int32)
        stops = (positions - nearest + length).astype(np.int32)
        yield pa.record_batch(
            {"text_id": batch["text_id"], "start": starts, "stop": stops}
        ).filter(nearest >= 0)
