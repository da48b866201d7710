import os
import zlib
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paytally.llm import queries
from paytally.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from paytally.llm.tokens import Vocabulary, document_encoder, serialize_token_ids
from tests.llm.helpers import make_documents_df, random_text, with_conflicting_columns

LATIN_TEXT = st.text(st.characters(max_codepoint=0x17F), max_size=8)
EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "'s",
    "\N{COMBINING ACUTE ACCENT}",
    "Σ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def group_pieces(pieces, key, sort_field):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_field]):
        groups[key(piece)].append(piece)
    return groups


def assert_contiguous(pieces, position_field):
    """Assert that the pieces are contiguous from position 0 and return their total length."""
    *starts, end = accumulate((piece.length for piece in pieces), initial=0)
    assert [piece[position_field] for piece in pieces] == starts
    return end


def sequence_lengths(pieces):
    return [
        assert_contiguous(group, "offset")
        for group in group_pieces(pieces, lambda p: p.sequence_id, "offset").values()
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    bin_loads, expected = [], {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_loads.append(0)
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + sizes[item] <= 20
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += sizes[item]

    assert dict(enumerate(first_fit_decreasing(sizes, 20))) == expected


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.text(max_size=5) | LATIN_TEXT | st.sampled_from(EDGE_CASE_STRINGS)))
def test_per_word_encoding_matches_full_text_encoding(vocabulary, ids_of, parts):
    texts = ["".join(parts), "".join(parts).replace("<", ""), *parts]

    assert document_encoder(vocabulary)(pa.array(texts)) == [
        serialize_token_ids(ids_of(text)) for text in texts
    ]


def test_encoding_matches_tokenizer_for_latin_characters_and_accents(
    vocabulary, ids_of
):
    texts = [
        f"{char} a{char}B J{char} {char}{char}'S 1{char}.x"
        for char in map(chr, range(0x370))
    ]

    assert document_encoder(vocabulary)(pa.array(texts)) == [
        serialize_token_ids(ids_of(text)) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    text = "Two  Words\n"

    encode = document_encoder(Vocabulary.from_file(path, end_id=50256))

    assert encode(pa.array([text])) == [
        serialize_token_ids([*Tokenizer.from_file(path).encode(text).ids, 50256])
    ]


def test_sample_packing_is_lossless_with_high_utilization(
    spark, sample_dir, sample_texts, ids_of
):
    pieces = queries.packed_pieces(spark, sample_dir).collect()

    by_document = group_pieces(pieces, lambda piece: piece.doc_id, "start")
    assert by_document.keys() == sample_texts.keys()
    for doc_id, doc_pieces in by_document.items():
        ids = ids_of(sample_texts[doc_id])
        assert (
            assert_contiguous(doc_pieces, "start")
            == len(ids)
            == doc_pieces[0].doc_tokens
        )
        assert all(
            p.ids_crc32
            == zlib.crc32(serialize_token_ids(ids[p.start : p.start + p.length]))
            for p in doc_pieces
        )
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048
    assert sum(lengths) > 0.99 * 2048 * len(lengths)


def test_edge_case_rows_round_trip_regardless_of_partitioning(
    spark, vocabulary, ids_of
):
    texts = {
        None: "no id",
        1: None,
        2: "",
        3: random_text(3, 30_000),
        4: "Ünï 😀 it's",
        5: "again",
    }
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*texts.items(), *[(5, "again")] * 299])
    )

    pieces = pack_documents(
        docs_df, vocabulary, sequence_length=64, group_bytes=500
    ).collect()

    restored = {
        key: b"".join(piece.ids for piece in doc_pieces)
        for key, doc_pieces in group_pieces(
            pieces, lambda piece: (piece.doc_id, piece.copy), "start"
        ).items()
    }
    copies = [*((doc_id, 0) for doc_id in texts), *((5, copy) for copy in range(300))]
    assert restored == {
        (doc_id, copy): serialize_token_ids(ids_of(texts[doc_id]))
        for doc_id, copy in copies
    }
    assert max(sequence_lengths(pieces)) <= 64
    repacked_df = pack_documents(
        docs_df.repartition(5), vocabulary, sequence_length=64, group_bytes=500
    )
    assert sorted(repacked_df.collect(), key=repr) == sorted(pieces, key=repr)


def test_sequences_are_padded_unless_length_is_power_of_two(spark, vocabulary, ids_of):
    texts = {1: "a " * 9, 2: "b b b b", 3: "c " * 7}

    sequences = assemble_sequences(
        pack_documents(make_documents_df(spark, texts), vocabulary, 16), 16, pad_id=7
    ).collect()

    assert sorted(
        (row.doc_ids, row.offsets, row.n_tokens, row.ids) for row in sequences
    ) == [
        (
            [1, 2],
            [0, 10],
            15,
            serialize_token_ids([*ids_of(texts[1]), *ids_of(texts[2]), 7]),
        ),
        ([3], [0], 8, serialize_token_ids(ids_of(texts[3]))),
    ]


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(make_documents_df(spark, []), vocabulary).isEmpty()
