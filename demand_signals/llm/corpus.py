"""Distinct texts of a corpus and corpus-wide counts of the keys (shingles, phrases) extracted from them.

This is the first step of deduplication. Exact duplicates collapse into a single text, and keys that occur only once
(the majority) do not need to be indexed.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_signals.llm.arrays import (
    TEXT_BYTES_AT_ONCE,
    binary_array,
    as_byte_array,
    lengths_to_offsets,
    run_offsets,
)
from demand_signals.llm.rows import fingerprint, text_or_empty
from demand_signals.llm.staging import Stage, shuffle_partitions

KEYS_PER_BUCKET = 2_000_000

CountLookup = Callable[[np.ndarray], np.ndarray]

_PACKED_COUNTS_SCHEMA = "bucket long, block long, keys binary, counts binary"
_MAX_COUNT = 2**31 - 1


@dataclass(frozen=True)
class DistinctTexts:
    """A staged table of ``text_id, block, fingerprint, text, first_id, copies``.

    ``copies`` counts the rows with the text and ``first_id`` is their minimum id. A block is a few megabytes of text.
    """

    table: DataFrame
    n_bytes: int

    @classmethod
    def of(
        cls, docs: DataFrame, id_column: str, text_column: str, stage: Stage
    ) -> "DistinctTexts":
        distinct_df = stage(
            docs.select(
                F.col(id_column).cast("long").alias("id"),
                text_or_empty(text_column).alias("text"),
            )
            .groupBy("text")
            .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
            .withColumns(
                {"fingerprint": fingerprint("text"), "n_bytes": F.octet_length("text")}
            )
            # Assign ids as part of the staged write so task retries cannot change them.
            .withColumn("text_id", F.monotonically_increasing_id())
        )
        n_texts, n_bytes = distinct_df.selectExpr(
            "count(*)", "nvl(sum(n_bytes), 0)"
        ).first()
        texts_per_block = max(
            1, TEXT_BYTES_AT_ONCE * n_texts // (n_bytes + 64 * n_texts + 1)
        )
        return cls(
            distinct_df.withColumn("block", F.expr(f"text_id DIV {texts_per_block}")),
            n_bytes,
        )

    def scan_with_counts(
        self,
        extract_keys: Callable[[pa.Array], np.ndarray],
        process_batch: Callable[[pa.RecordBatch, CountLookup], pa.Table],
        schema: str,
        bytes_per_key: float,
        stage: Stage,
    ) -> DataFrame:
        """Count 64-bit keys across all texts, then call ``process_batch`` on each block with a count lookup.

        Keys are pre-aggregated per block and shuffled in packed form, 4 bytes each alongside their bucket id. Even a
        hot key is therefore sent to its bucket only once per block, and only repeated keys are shuffled back.
        Counts are consistent across blocks and never underestimated. About one in 2,000 is overestimated because
        truncated keys collide, so callers may use counts for pruning and ordering but not for final decisions.
        """
        min_buckets = math.ceil(self.n_bytes / bytes_per_key / KEYS_PER_BUCKET)
        n_buckets = max(min_buckets, 4 * shuffle_partitions(self.table.sparkSession))

        def count_keys_per_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = batch["block"].to_numpy()
                for start, stop in pairwise(run_offsets(blocks)):
                    yield _count_block(
                        blocks[start],
                        _to_bucketed_keys(
                            extract_keys(batch["text"][start:stop]), n_buckets
                        ),
                    )

        def process_block(texts: pa.Table, totals: pa.Table) -> pa.Table:
            low_bits, counts, offsets = _unpack_counts(totals)
            known_keys = (
                np.repeat(
                    totals["bucket"].to_numpy().astype(np.uint64) << 32,
                    np.diff(offsets),
                )
                | low_bits
            )
            batch = pa.concat_batches(texts.to_batches())
            return process_batch(
                batch,
                lambda keys: _lookup_counts(
                    _to_bucketed_keys(keys, n_buckets), known_keys, counts
                ),
            )

        block_counts_df = self.table.select("block", "text").mapInArrow(
            count_keys_per_block, _PACKED_COUNTS_SCHEMA
        )
        totals_df = stage(
            block_counts_df.groupBy("bucket").applyInArrow(
                _sum_bucket_counts, _PACKED_COUNTS_SCHEMA
            )
        )
        return (
            self.table.groupBy("block")
            .cogroup(totals_df.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def _to_bucketed_keys(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each key with its bucket id."""
    return ((keys >> 32) * np.uint64(n_buckets) >> 32 << 32) | (keys & 0xFFFFFFFF)


def _count_block(block: int, keys: np.ndarray) -> pa.RecordBatch:
    keys, counts = np.unique(keys, return_counts=True)
    offsets = run_offsets(keys >> 32)
    buckets = (keys[offsets[:-1]] >> 32).astype(np.int64)
    return _pack_counts(buckets, np.full(len(buckets), block), keys, counts, offsets)


def _sum_bucket_counts(rows: pa.Table) -> pa.Table:
    """Replace one bucket's per-block counts with corpus totals, dropping keys that occur only once."""
    keys, counts, offsets = _unpack_counts(rows)
    sorted_entries = np.sort(keys.astype(np.uint64) << 32 | counts)
    starts = run_offsets(sorted_entries >> 32)[:-1]
    totals = np.minimum(
        np.add.reduceat(sorted_entries & 0xFFFFFFFF, starts), _MAX_COUNT
    )
    totals = _lookup_counts(
        keys,
        (sorted_entries[starts[totals > 1]] >> 32).astype(np.uint32),
        totals[totals > 1],
    )

    is_repeated = totals > 1
    offsets = lengths_to_offsets(is_repeated)[offsets]
    packed_totals = _pack_counts(
        rows["bucket"].to_numpy(),
        rows["block"].to_numpy(),
        keys[is_repeated],
        totals[is_repeated],
        offsets,
    )
    return pa.table(packed_totals.filter(np.diff(offsets) > 0))


def _lookup_counts(
    keys: np.ndarray, known_keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Look up the count of each key, defaulting to 1 for keys not in ``known_keys``."""
    indices = (
        pc.index_in(keys, pa.array(known_keys)).fill_null(len(known_keys)).to_numpy()
    )
    return np.append(counts.astype(np.int32), np.int32(1))[indices]


def _pack_counts(
    buckets: np.ndarray,
    blocks: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.RecordBatch:
    keys, counts = (
        binary_array(values.astype(np.uint32), offsets) for values in (keys, counts)
    )
    return pa.record_batch(
        {"bucket": buckets, "block": blocks, "keys": keys, "counts": counts}
    )


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (keys, offsets), (counts, _) = (
        as_byte_array(rows[name].combine_chunks()) for name in ("keys", "counts")
    )
    return keys.view(np.uint32), counts.view(np.uint32), offsets // 4
