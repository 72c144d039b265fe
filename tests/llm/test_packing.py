"""Tests for per-word tokenization and first-fit packing against reference implementations, and the round trip."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastetrail.llm import packing, queries, tokenizing
from tastetrail.llm.tables import read_corpus_table
from tastetrail.llm.tokenizing import Encoder, Vocabulary
from tests.brute_force import group_by_key
from tests.llm.corpus import make_dataframe, make_prose

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x1c",
    "a",
    "é",
    "語",
    "'s",
    "'",
    "1",
    "!",
    "<|endoftext|>",
]
FRAGMENTS += ["\n\n", ".", "..", ",", " a"]


def make_reference_tokenizer(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = vocabulary.specials_as_text
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=[True, False])
def encoders(request):
    vocabulary = Vocabulary.load(specials_as_text=request.param)
    return Encoder(vocabulary), make_reference_tokenizer(vocabulary)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_full_text_tokenization(encoders, texts):
    encoder, reference_encode = encoders
    ids, sizes = encoder.encode(pa.array(texts), 0)
    assert [part.tolist() for part in np.split(ids, sizes.cumsum()[:-1])] == list(
        map(reference_encode, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    vocabulary = Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    texts = [make_prose(1), "", " ", make_prose(2, lang="bb")]
    ids, sizes = Encoder(vocabulary).encode(pa.array(texts), 0)
    assert [part.tolist() for part in np.split(ids, sizes.cumsum()[:-1])] == [
        *map(make_reference_tokenizer(vocabulary), texts)
    ]


def test_word_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 500)
    for seed in range(5):
        assert encoders[0].encode(pa.array([make_prose(seed)]), 0)[
            0
        ].tolist() == encoders[1](make_prose(seed))


@given(st.lists(st.integers(1, 20), max_size=80))
def test_packer_selects_first_bin_that_fits(lengths):
    packer = packing.FirstFitPacker(20)
    bin_loads = [0] * len(lengths)
    for length in lengths:
        expected_bin = next(
            index for index, used in enumerate(bin_loads) if used + length <= 20
        )
        assert packer.place(length) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length


def test_sequences_contain_each_token_exactly_once_with_edge_case_rows(spark):
    rows = [(n, make_prose(n, n)) for n in range(60)]
    rows += [
        (None, "no id"),
        (7, make_prose(7, 7)),
        (70, None),
        (71, make_prose(0, 20_000)),
    ]
    pieces_df = packing.chunk_documents(
        make_dataframe(spark, "documents", rows), Vocabulary.load(), capacity=64
    )
    packed_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "'x' AS group", "'x' AS offset", "'x' AS row"),
        3,
        capacity=64,
    )
    actual = []
    for sequence in packing.assemble_sequences(
        packed_df, capacity=64, pad_id=9
    ).collect():
        ids, n = np.frombuffer(sequence.ids, "<u4").tolist(), sequence.n_tokens
        assert ids[n:] == ([] if n.bit_count() == 1 else [9] * (64 - n)) and n <= 64
        actual += [
            (piece.doc_id, piece.start, ids[piece.offset : piece.offset + piece.length])
            for piece in sequence.pieces
        ]
    reference_encode = make_reference_tokenizer(Vocabulary.load())
    documents = [(doc_id, reference_encode(text)) for doc_id, text in rows]
    expected = [
        (doc_id, start, ids[start : start + 64])
        for doc_id, ids in documents
        for start in range(0, len(ids), 64)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_sample_data_packs_efficiently_with_valid_checksums(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    reference_encode = make_reference_tokenizer(Vocabulary.load())
    ids = {
        row.doc_id: reference_encode(row.text)
        for row in read_corpus_table(spark, data_dir, "documents").collect()
    }
    pieces = queries.packed_pieces(spark, data_dir).orderBy("offset").collect()
    for piece in pieces:
        piece_token_ids = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_token_ids),
            len(ids[piece.doc_id]),
        )
    sequences = group_by_key((piece.sequence_id, piece) for piece in pieces).values()
    for sequence_pieces in sequences:
        end_offsets = [piece.offset + piece.length for piece in sequence_pieces]
        assert [piece.offset for piece in sequence_pieces] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= 1024
    assert (
        sum(piece.length for piece in pieces)
        == sum(map(len, ids.values()))
        > 0.97 * 1024 * len(sequences)
    )


def test_handles_empty_input(spark):
    docs_df = make_dataframe(spark, "documents", [])
    packed_df = packing.pack_pieces(
        packing.chunk_documents(docs_df, Vocabulary.load()),
        packing.compute_group_count(docs_df),
    )
    assert packing.assemble_sequences(packed_df).collect() == []
