import os
import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from demand_signals.llm import tokenizing
from demand_signals.llm.packing import assemble_sequences, pack_pieces, plan_bins
from demand_signals.llm.queries import default_tokenizer
from demand_signals.llm.tokenizing import ChunkEncoder, tokenize_pieces
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    *"aZé İΣ.,!'1\n\t\r\x1c\x85\xa0́ 中🙂",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=4,
)


def assert_token_ids_match(
    encoder: ChunkEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def count_gapless_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_chunk_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_CHUNKS", 100)
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text("utf-8")
    encoder = ChunkEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(TEXTS)
    def check(texts):
        assert_token_ids_match(encoder, tokenizer, texts)

    check()


def test_context_dependent_tokenizer_encodes_full_texts():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.normalizer = normalizers.Prepend("start ")
    assert_token_ids_match(
        ChunkEncoder(tokenizer.to_str()),
        tokenizer,
        ["one two, three", "", "one two, three", "four"],
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=11))
def test_each_bin_has_maximum_fill_given_longest_remaining_piece(lengths):
    remaining = Counter(lengths)
    for contents, n_bins in plan_bins(Counter(lengths), 30):
        for _ in range(n_bins):
            *others, longest = sorted(remaining.elements())
            fills = {
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            }
            assert contents <= remaining and sum(contents.elements()) == max(
                fill for fill in fills if fill <= 30
            )
            remaining -= contents
    assert not remaining


def test_bin_plan_for_ten_billion_pieces_is_compact_with_high_fill_rate():
    histogram = {length: int(2e7 * 0.998**length) + length for length in range(1, 2049)}
    plan = list(plan_bins(histogram, 2048))
    n_tokens = sum(length * count for length, count in histogram.items())
    assert len(plan) < 4 * 2048
    assert n_tokens / (2048 * sum(n_bins for _, n_bins in plan)) > 0.999


def test_documents_round_trip_through_packed_sequences(table):
    rng = random.Random(5)
    rows = [(seed, random_text(seed, rng.randint(1, 90))) for seed in range(300)]
    rows += [
        (300, None),
        (301, ""),
        (None, "no id"),
        rows[0],
        (1, "another text"),
        (302, random_text(1, 30_000)),
    ]
    docs_df = with_clashing_columns(
        table(DOCS_SCHEMA, *rows), "piece", "length"
    ).repartition(3)
    packed_df = pack_pieces(
        tokenize_pieces(docs_df, default_tokenizer(), max_tokens=128), capacity=128
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }

    tokenizer = Tokenizer.from_file(default_tokenizer())
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    packed_ids = [
        sequences[piece.sequence_id][piece.offset :][: piece.length].tolist()
        for piece in pieces
    ]
    assert_rows(
        [
            (piece.doc_id, piece.piece, piece.start, ids)
            for piece, ids in zip(pieces, packed_ids, strict=True)
        ],
        [
            (doc_id, pos // 128, pos, ids[pos : pos + 128])
            for doc_id, ids in encoded
            for pos in range(0, len(ids), 128)
        ],
    )
    min_sequences = -(-sum(piece.length for piece in pieces) // 128)
    assert count_gapless_sequences(pieces, 128) <= 1.005 * min_sequences


def test_packs_many_equal_length_pieces_and_preserves_extra_columns(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id % 7 AS doc_id", "if(id % 3 = 0, 4, 3) AS length"
    )
    packed_df = pack_pieces(
        with_clashing_columns(pieces_df, "Offset", "rank"), capacity=10
    )
    assert count_gapless_sequences(packed_df.collect(), 10) == 1000
    assert_extra_columns_preserved(packed_df)


def test_handles_empty_input_and_rejects_invalid_lengths(table):
    assert (
        pack_pieces(tokenize_pieces(table(DOCS_SCHEMA), default_tokenizer())).count()
        == 0
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table("doc_id long, length int", (1, 0), (2, None), (3, 2049), (4, 2048))
        )
