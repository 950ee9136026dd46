import random
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from lowrank.llm import queries
from lowrank.llm.piece_models import Algorithm, PieceType, build_tokenizer, parse_model
from lowrank.llm.pieces import PieceDecoder, PieceEncoder, decode_pieces, encode_pieces
from tests.llm.samples import (
    TextGenerator,
    sort_rows,
    documents,
    read_table_rows,
    with_columns,
    with_edge_case_rows,
)

MODEL_FILE = queries.tokenizer_file(queries.PIECE_MODEL)
FRAGMENTS = [*" \n\t\0abcéﬁ漢😀1.▁", "  ", " " * 13, "the", "abc", "ing"]


def encode_protobuf_field(field_number, value):
    """Encode a single field in the protobuf wire format."""

    def encode_varint(n):
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(field_number * 8) + encode_varint(value)
    return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value


def make_unigram_model(byte_fallback, normalizer):
    """Build a serialized unigram model with synthetic pieces and scores."""
    rng = random.Random(10)
    texts = [
        *"▁abcthefing.1é",
        "▁a",
        "▁the",
        "ab",
        "bc",
        "abc",
        "▁ab",
        "ing",
        "in",
        "he",
        "ca",
        "a.",
    ]
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("</s>", 0.0, PieceType.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, rng.uniform(-9, -2), PieceType.NORMAL) for text in texts]
    serialized_pieces = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + encode_protobuf_field(2, score)
            + encode_protobuf_field(3, piece_type),
        )
        for text, score, piece_type in pieces
    )
    return (
        b"".join(serialized_pieces)
        + encode_protobuf_field(
            2,
            encode_protobuf_field(3, Algorithm.UNIGRAM)
            + encode_protobuf_field(35, byte_fallback),
        )
        + normalizer
    )


MODELS = {
    "bpe": lambda: Path(MODEL_FILE).read_bytes(),
    "unigram": lambda: make_unigram_model(
        True, encode_protobuf_field(3, encode_protobuf_field(4, False))
    ),
    "unigram without prefix": lambda: make_unigram_model(
        True,
        encode_protobuf_field(
            3, encode_protobuf_field(3, False) + encode_protobuf_field(4, False)
        ),
    ),
    "unigram without bytes": lambda: make_unigram_model(
        False, encode_protobuf_field(3, encode_protobuf_field(4, True))
    ),
    "unigram with NFKC": lambda: make_unigram_model(True, b"")
    + SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    + encode_protobuf_field(
        3,
        encode_protobuf_field(3, True)
        + encode_protobuf_field(4, True)
        + encode_protobuf_field(5, True),
    ),
}


@cache
def backends(name):
    content = MODELS[name]()
    model = parse_model(content)
    reference = SentencePieceProcessor(model_proto=content)
    return reference, build_tokenizer(model), PieceEncoder(content), PieceDecoder(model)


@pytest.mark.parametrize("name", MODELS)
@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_rebuilt_models_match_sentencepiece(name, texts):
    reference, tokenizer, encoder, decoder = backends(name)
    expected = [reference.encode(text) for text in texts]
    assert [tokenizer.encode(text).ids for text in texts] == expected
    ids, parity = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == expected and parity.false_count == 0
    assert decoder.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in expected
    ]


def test_consecutive_space_merges_match_sentencepiece():
    reference, tokenizer, _, _ = backends("bpe")
    for text in (
        prefix + " " * count + suffix
        for count in range(70)
        for prefix in ("", "a")
        for suffix in ("", "the", "\n")
    ):
        assert tokenizer.encode(text).ids == reference.encode(text)
        assert tokenizer.decode(reference.encode(text)) == text


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.one_of(st.just(0), st.integers(3, 300), st.integers(3, 31_999)), max_size=12
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(ids):
    reference, _, _, decoder = backends("bpe")
    assert decoder.decode(
        pa.array([[1, *ids, 2]], pa.list_(pa.int32()))
    ).to_pylist() == [reference.decode([1, *ids, 2])]


def test_parity_check_flags_only_mismatched_texts():
    encoder = PieceEncoder(MODELS["unigram"]())
    encoder._tokenizer.add_tokens(["cab"])
    assert encoder.encode(pa.array(["the thing", "the cab"]))[1].to_pylist() == [
        True,
        False,
    ]


@pytest.mark.parametrize("content", [b"", b"not a model", b"\x0a\xff"])
def test_rejects_corrupt_model(content):
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        parse_model(content)


def test_encodes_and_decodes_documents(spark):
    text_gen = TextGenerator(11)
    reference = backends("bpe")[0]
    rows = with_edge_case_rows(
        [text_gen.text(50), "holds the ▁ marker", text_gen.text(400_000), "end"]
    )
    encoded_df = encode_pieces(
        with_columns(documents(spark, rows, 2), "ids carried parity"), MODEL_FILE
    )
    assert (
        encoded_df.columns
        == "doc_id lang source n_chars carried ids n_tokens parity round_trip".split()
    )
    result = encoded_df.select(
        "doc_id",
        "ids",
        "n_tokens",
        "parity",
        "round_trip",
        decode_pieces("ids", MODEL_FILE),
    )
    expected = [
        (doc_id, ids, len(ids), True, "▁" not in (text or ""), reference.decode(ids))
        for doc_id, text in rows
        for ids in [reference.encode(text or "")]
    ]
    assert sort_rows(result.collect()) == sort_rows(expected)


def test_decodes_null_and_out_of_range_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([None],), ([-1, 32_000],)], "ids array<int>"
    ).coalesce(1)
    assert [
        text for (text,) in ids_df.select(decode_pieces("ids", MODEL_FILE)).collect()
    ] == ["", " ⁇ ", " ⁇  ⁇ "]


def test_empty_table(spark):
    assert encode_pieces(documents(spark, [], 1), MODEL_FILE).collect() == []


def test_query_matches_sentencepiece(spark, tables):
    reference = backends("bpe")[0]
    rows = read_table_rows(tables, "documents", "doc_id", "text")
    expected = [(doc_id, reference.encode(text or "")) for doc_id, text in rows]
    assert sort_rows(queries.piece_ids(spark, tables).collect()) == sort_rows(
        (*row, len(row[1]), True, True) for row in expected
    )
