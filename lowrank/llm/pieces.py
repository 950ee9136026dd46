"""SentencePiece encoding and decoding of a corpus using ``tokenizers``, validated against ``sentencepiece``."""

from __future__ import annotations

import re
from dataclasses import replace
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lowrank.functions.kernels import (
    Batches,
    arrow_function,
    map_batches,
    null_to_empty,
)
from lowrank.llm import chunks
from lowrank.llm.arrays import (
    binary_array,
    binary_parts,
    list_parts,
    concat_ranges,
    resize_batches,
    run_sums,
    slice_bounds,
)
from lowrank.llm.frames import pack_passthrough_columns, text_or_empty
from lowrank.llm.piece_models import (
    SPACE_MARKER,
    PieceType,
    Piece,
    PieceModel,
    build_tokenizer,
    parse_model,
    without_dummy_prefix,
)

ADDED_COLUMNS = {
    "ids": "array<int>",
    "n_tokens": "bigint",
    "parity": "boolean",
    "round_trip": "boolean",
}

_SLICE_BYTES = 2 << 20
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model_file: str, *, threads: int | None = None
) -> DataFrame:
    """Replace ``text`` with its piece ``ids`` and ``n_tokens``, keeping the other columns. Requires no shuffle.

    ``parity`` is true if the sentencepiece library produces the same ids; every word of every text is
    checked. ``round_trip`` is true if decoding the ids reproduces the text, which fails when the model
    normalises it or it contains a literal ▁ marker. Null or empty text yields no ids, and duplicate
    rows are each encoded. ``model_file`` is read on the driver. Each task encodes its batches on
    ``threads`` threads, defaulting to ``spark.task.cpus`` with a minimum of two. Empty input yields an
    empty result. Encoding a text needs about 15 times its size in memory.
    """
    content = Path(model_file).read_bytes()
    parse_model(content)
    threads = threads or max(chunks.get_task_threads(docs.sparkSession), 2)

    def encode(batches: Batches) -> Batches:
        chunks.set_tokenizer_threads(threads)
        encoder = _get_encoder(content)
        decoder = _get_decoder(content)
        for batch in resize_batches(batches, "text", _SLICE_BYTES):
            ids, parity = encoder.encode(batch["text"])
            round_trip = pc.equal(decoder.decode(ids), batch["text"].cast(pa.string()))
            n_tokens = ids.value_lengths().cast(pa.int64())
            yield pa.record_batch(
                [batch["carried"], ids, n_tokens, parity, round_trip],
                ["carried", *ADDED_COLUMNS],
            )

    rows = docs.select(
        pack_passthrough_columns(docs, "text", *ADDED_COLUMNS),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    schema = rows.select(
        "carried",
        *(F.lit(None).cast(dtype).alias(name) for name, dtype in ADDED_COLUMNS.items()),
    ).schema
    return map_batches(rows, encode, schema).select("carried.*", *ADDED_COLUMNS)


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """Decode an array column of piece ids to text.

    Control pieces are omitted, and invalid UTF-8 bytes become U+FFFD. A null array decodes to an
    empty string, and a null or out-of-vocabulary id decodes as the unknown piece.
    """
    content = Path(model_file).read_bytes()

    def decode(id_lists: pa.Array) -> pa.Array:
        bounds = slice_bounds(id_lists.value_lengths().to_numpy(), _SLICE_BYTES)
        texts = [
            _get_decoder(content).decode(id_lists[start:end]) for start, end in bounds
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    return arrow_function(decode, "string")(null_to_empty(ids))


class PieceEncoder:
    """Encodes with the converted tokenizer and validates each result against the sentencepiece library.

    If the model does no normalisation and has byte fallback, texts are split between characters that are never
    adjacent in a piece, and only uncached chunks are encoded and compared. Other models encode whole texts.
    """

    def __init__(self, content: bytes):
        model = parse_model(content)
        can_split = (
            model.byte_fallback and not model.character_map and not model.squeeze_spaces
        )
        self._adds_prefix = can_split and model.dummy_prefix
        if self._adds_prefix:
            model = replace(model, dummy_prefix=False)
            content = without_dummy_prefix(content)
        self._original = SentencePieceProcessor(model_proto=content)
        self._tokenizer = build_tokenizer(model)
        self._never_joined = _never_joined(model)
        self._cache = chunks.ChunkCache(
            self._cuts if can_split else chunks.never_cut, self._describe
        )

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.BooleanArray]:
        """Return the ids of each text and whether the two libraries agree on them."""
        texts = texts.cast(pa.binary())
        if self._adds_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, b""), b"", b" "), texts, b""
            )
        offsets, rows = self._cache.rows_of(texts)
        n_mismatches = run_sums(rows["differs"].to_numpy(zero_copy_only=False), offsets)
        return chunks.concat_chunk_ids(offsets, rows), pa.array(n_mismatches == 0)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = self._never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return is_boundary

    def _describe(self, texts: pa.Array) -> pa.RecordBatch:
        ids = chunks.encode_batch(self._tokenizer, texts)
        expected_ids = self._original.encode(texts.to_pylist(), num_threads=1)
        differs = [actual != expected for actual, expected in zip(ids, expected_ids)]
        return pa.record_batch(
            {
                "ids": pa.array(ids, chunks.IDS_TYPE),
                "differs": pa.array(differs, pa.bool_()),
            }
        )


def _never_joined(model: PieceModel) -> np.ndarray:
    """Build a lookup table of the character boundaries that no piece can span.

    It is indexed by the last byte of one character and the first byte of the next.
    """

    def get_encodings(character: str) -> list[bytes]:
        return (
            [SPACE_MARKER.encode(), b" "]
            if character == SPACE_MARKER
            else [character.encode()]
        )

    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for left, right in {
        pair
        for piece in model.pieces
        if piece.matches_text
        for pair in pairwise(piece.text)
    }:
        for left_bytes in get_encodings(left):
            can_split[
                left_bytes[-1], [right_bytes[0] for right_bytes in get_encodings(right)]
            ] = False
    return can_split


class PieceDecoder:
    """Decodes ids using a lookup table of piece bytes. The table's second half holds the start-of-text variants."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._unknown_id = model.unknown_id
        surfaces = [
            self._surface(piece, at_start)
            for at_start in (False, True)
            for piece in model.pieces
        ]
        self._surfaces = pa.array(surfaces, pa.binary())
        self._leads_in = np.array(
            [
                piece.kind == PieceType.CONTROL
                or (model.squeeze_spaces and piece.text == SPACE_MARKER)
                for piece in model.pieces
            ]
        )

    def _surface(self, piece: Piece, at_start: bool) -> bytes:
        if piece.kind == PieceType.CONTROL:
            return b""
        if piece.kind == PieceType.UNKNOWN:
            return self._model.unknown_surface.encode()
        if piece.kind == PieceType.BYTE:
            return bytes([int(piece.text[1:-1], 16)])
        strip_marker = at_start and (
            self._model.dummy_prefix or self._model.squeeze_spaces
        )
        return (
            (piece.text.removeprefix(SPACE_MARKER) if strip_marker else piece.text)
            .replace(SPACE_MARKER, " ")
            .encode()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        n_pieces = len(self._model.pieces)
        offsets, ids = list_parts(id_lists)
        ids = np.where((ids >= 0) & (ids < n_pieces), ids, self._unknown_id).astype(
            np.int32, copy=False
        )
        content_indices = np.append(np.flatnonzero(~self._leads_in[ids]), len(ids))
        prefix_ends = np.minimum(
            content_indices[np.searchsorted(content_indices, offsets[:-1])] + 1,
            offsets[1:],
        )
        ids[concat_ranges(offsets[:-1], prefix_ends - offsets[:-1])] += n_pieces
        byte_offsets, data = binary_parts(self._surfaces.take(ids))
        texts = binary_array(byte_offsets[offsets], data)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped_texts = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [_UNDECODED_BYTE.sub("�", text) for text in escaped_texts], pa.string()
            )


@lru_cache(maxsize=1)
def _get_encoder(content: bytes) -> PieceEncoder:
    return PieceEncoder(content)


@lru_cache(maxsize=1)
def _get_decoder(content: bytes) -> PieceDecoder:
    return PieceDecoder(parse_model(content))
