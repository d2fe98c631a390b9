"""Tests for harmonic bin packing: lossless round trip of token IDs and low padding overhead."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barcast.cluster.results import create_small_df
from barcast.llm import tokens
from barcast.llm.packing import (
    build_sequences,
    cut_documents,
    piece_lengths,
    place_pieces,
)
from tests.llm.corpus import documents, generate_text, with_clashing_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It'S 12.5%!'s",
    "é ́x ΟΔΟΣ İ",
    "a\xa0b\x1cc\x85d\x00",
    "x<|endoftext|>y",
    "😀" * 50,
]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoder_matches_tokenizer_ids(file, monkeypatch):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = tokens.TextEncoder(tokenizer_json)
    monkeypatch.setattr(tokens, "MEMO_BYTES", 2000)

    @settings(max_examples=60, deadline=None, database=None)
    @given(st.lists(st.text() | st.sampled_from(EDGE_CASE_TEXTS), min_size=1))
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]

    assert_matches_tokenizer()


def test_sequences_contain_every_document_token_exactly_once(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(20_000, "long"),
                *(generate_text(key, key, "él") for key in range(150)),
            ]
        )
    )
    texts[None] = "no id"
    docs = with_clashing_columns(
        documents(spark, texts.items()), "start", "length", "ids"
    )
    packed_df = place_pieces(
        cut_documents(docs, capacity=256), capacity=256, lane_sequences=100
    )
    rows = build_sequences(packed_df, capacity=256, pad_id=7).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in rows
    }

    reconstructed = defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.start):
        assert piece.start == len(reconstructed[piece.doc_id])
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_path())
    encoded = {
        key: tokenizer.encode(text or "", add_special_tokens=False).ids
        for key, text in texts.items()
    }
    assert reconstructed == {key: [*ids, 2] for key, ids in encoded.items()}
    for row in rows:
        num_tokens = sum(row.lengths)
        assert sequences[row.sequence_id][num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [7] * (256 - num_tokens)
        )


def test_size_classes_pack_fixed_piece_count_with_low_padding(spark):
    rng = random.Random(0)
    doc_lengths = [int(rng.lognormvariate(6.5, 1.2)) + 1 for _ in range(4000)]
    lengths = [
        length
        for doc_length in doc_lengths
        for length in piece_lengths(doc_length, 4096, 0.03)
    ]
    pieces = create_small_df(
        spark,
        [(key, 0, n) for key, n in enumerate(lengths)],
        "doc_id long, start long, length long",
    )
    sequences = defaultdict(list)
    for piece in (
        place_pieces(with_clashing_columns(pieces, "offset"))
        .orderBy("offset")
        .collect()
    ):
        assert piece.offset == sum(sequences[piece.sequence_id])
        sequences[piece.sequence_id].append(piece.length)
    harmonic_sequences = [
        seq
        for seq in sequences.values()
        if {4096 // length for length in seq} == {len(seq)}
    ]
    assert max(map(sum, sequences.values())) <= 4096 and len(
        harmonic_sequences
    ) > 0.95 * len(sequences)
    assert sum(lengths) > 0.985 * 4096 * len(sequences)


def test_splits_only_oversized_documents_when_slack_is_unlimited():
    assert piece_lengths(2100, 4096, 1) == [2100] and piece_lengths(9000, 4096, 1) == [
        4096,
        4096,
        808,
    ]
    assert piece_lengths(2100, 4096, 0.03) == [2048, 52]


def test_duplicate_rows_are_each_packed_and_empty_input_returns_no_rows(spark):
    packed_df = place_pieces(cut_documents(documents(spark, [(1, "a")] * 3)))
    assert [piece.offset for piece in packed_df.collect()] == [0, 2, 4]
    assert place_pieces(cut_documents(documents(spark, []))).count() == 0


def test_caches_new_words_without_copying_existing_entries():
    encoder = tokens.TextEncoder(
        Path(tokens.default_tokenizer_path()).read_text(encoding="utf-8")
    )
    encoder.encode(pa.array([f"w{i}" for i in range(20_000)]))
    cached_arrays = (encoder._words, encoder._ids)
    bytes_before = pa.total_allocated_bytes()
    encoder.encode(pa.array(["w1 another"]))
    assert (
        pa.total_allocated_bytes() - bytes_before
        < sum(array.nbytes for array in cached_arrays) / 10
    )
