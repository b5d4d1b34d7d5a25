"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demand_signals.llm.arrays import (
    binary_array,
    as_byte_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_size,
)
from demand_signals.llm.rows import text_or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")
REMEMBERED_CHUNKS = 1_500_000
MAX_CACHE_BYTES = 64 * 2**20

_CHUNKS_PER_CALL = 512

# Byte classes for finding chunk boundaries. _MARK is punctuation that never continues a word or special token.
_SPACE, _VISIBLE, _MARK, _LETTER = 1, 2, 3, 4
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(b" \n")] = _SPACE
_BYTE_CLASSES[0x21:0x7F] = _VISIBLE
_BYTE_CLASSES[list(b'!"#$%&()*+,./:;=?@')] = _MARK
_BYTE_CLASSES[list(ascii_letters.encode())] = _LETTER

# Synthetic text covering every type of chunk boundary, used to check whether a tokenizer supports chunking.
_PROBE_TEXT = " It's 10.5 km, I'd say.  Été ends... here,\n\n\tor\r\nthere (a,b). é ́x   !! Done. "


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``max_tokens``; only the last may be shorter.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver. Returns the id, ``piece`` (zero-based index),
    ``start`` (token offset in the document), ``length`` and ``token_ids`` (little-endian unsigned 32-bit integers).
    Other input columns are dropped. A null or empty text produces one piece containing only ``end_id``. Every row is
    tokenized, including those with null or duplicate ids. Empty input returns an empty DataFrame.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive.")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its chunk cache.
        encoder = broadcast_state.value.setdefault(
            "encoder", ChunkEncoder(broadcast_state.value["definition"])
        )
        for batch in split_batches_by_size(batches):
            ids, offsets = encoder.encode(batch["text"])
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // max_tokens)
            text_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(
                n_tokens[text_indices] - piece_indices * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "id": batch["id"].take(text_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": lengths,
                    "token_ids": binary_array(
                        np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
                    ),
                }
            )

    text = F.make_valid_utf8(text_or_empty(text_column))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"))
    pieces = texts.mapInArrow(
        tokenize_batches,
        "id long, piece int, start long, length long, token_ids binary",
    )
    return pieces.withColumnRenamed("id", id_column)


class ChunkEncoder:
    """A tokenizer wrapper that caches token ids per word, producing the same output several times faster.

    Texts are split into *chunks* at boundaries where a word-level pre-tokenizer would split them anyway. If chunking
    changes the token ids of a probe text, the encoder falls back to tokenizing full texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``texts`` as a ragged array of values and offsets."""
        chunks, chunk_offsets = (
            _split_into_chunks(texts)
            if self._may_cut
            else (texts, np.arange(len(texts) + 1))
        )
        encoded_chunks = chunks.cast(pa.string()).dictionary_encode()
        ids, offsets = as_byte_array(
            self._ids_of(encoded_chunks.dictionary).take(encoded_chunks.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            offsets[chunk_offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _may_cut(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        sample = pa.array([" ".join([_PROBE_TEXT, *added_tokens])])
        return np.array_equal(
            *(
                as_byte_array(self._tokenize(chunks))[0]
                for chunks in (sample, _split_into_chunks(sample)[0])
            )
        )

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct ``chunks``, tokenizing and caching any cache misses."""
        if (
            len(self._chunks) > REMEMBERED_CHUNKS
            or self._chunks.nbytes + self._ids.nbytes > MAX_CACHE_BYTES
        ):
            self._forget()
        # Build the hash table on the input chunks rather than on the cache to keep it small.
        matches = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        cache_misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(cache_misses)
        )
        batches = (
            cache_misses.slice(start, _CHUNKS_PER_CALL)
            for start in range(0, len(cache_misses), _CHUNKS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._tokenize, batches)])
        self._chunks = pa.concat_arrays([self._chunks, cache_misses])
        # The allocator would otherwise retain the old buffers, which are too small to reuse as the cache grows.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        chunk_strings = chunks.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            chunk_strings, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(np.array(encoding.word_ids, int), minlength=len(chunks))
        return binary_array(
            np.array(encoding.ids, TOKEN_ID_DTYPE), lengths_to_offsets(lengths)
        )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before whitespace runs and between a letter and punctuation. Return the chunks and per-text chunk offsets."""
    data, offsets = as_byte_array(texts)
    classes = _BYTE_CLASSES.take(data)
    # U+00C0 to U+00FF (UTF-8 lead byte 0xC3) are all letters except the multiplication and division signs.
    accented = np.flatnonzero(data == 0xC3) + 1
    classes[accented[data[accented] | 0x20 != 0xB7]] = _LETTER

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (classes[:-1] >= _VISIBLE) & (classes[1:] == _SPACE) | (
        classes[:-1] == _LETTER
    ) & (classes[1:] == _MARK)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )
