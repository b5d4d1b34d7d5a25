"""Split batches of texts into words and hashed word shingles. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from demand_signals.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, concat_ranges

# Typical size of a word plus its separator. Used only to estimate workload size.
BYTES_PER_WORD = 6


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the text index for each entry in ``codes``."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array) -> EncodedWords:
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.offsets.to_numpy().astype(np.int64),
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(vocabulary)
    )


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of each text's ``width``-word shingles in order, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    if width < 1:
        raise ValueError("A shingle needs at least one word.")
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + (width - 1) * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, n_words)] = hash_words(words.vocabulary)[words.codes]

    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[shift : shift + len(hashes)]
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    return hashes[concat_ranges(starts, n_shingles)], lengths_to_offsets(n_shingles)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes."""
    hashes, offsets = shingles(texts, width)
    for text_shingles in np.split(hashes, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[offsets < len(hashes)]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
