"""Byte-level BPE tokenizer that loads a rank file and encodes with SentencePiece.

Rank-based BPE merges the adjacent pair whose concatenated bytes have the lowest rank, while
SentencePiece BPE merges the pair whose concatenated piece has the highest score. A model with one
character per byte, negated ranks as scores and no normalization therefore produces identical
tokens. This module serializes that model directly from the vocabulary, without any training.
"""

import base64
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from courtcast.execution import register_module_by_value
from courtcast.llm.batches import (
    build_list_array,
    list_lengths,
    slice_by_weight,
    slice_by_bytes,
)

register_module_by_value(__name__)

# Common byte-level pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to code point U+0100 + b, which has no special meaning in SentencePiece.
_BYTE_TO_CODE_POINT = {byte: 0x100 + byte for byte in range(256)}

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2

_TOKEN_ID_DTYPE = np.dtype("<i4")
_SLICE_SIZE = 1 << 20
_MAX_CACHE_ENTRIES = 300_000
_MAX_CACHED_TOKEN_LENGTH = 64


def _encode_varint(number: int) -> bytes:
    low_bits, high_bits = number & 0x7F, number >> 7
    return (
        bytes([low_bits | 0x80]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _encode_protobuf_message(fields: Mapping[int, int | float | bytes]) -> bytes:
    """Serialize a mapping of field numbers to values in protobuf wire format."""
    parts = []
    for field_number, value in fields.items():
        match value:
            case int():
                parts += [_encode_varint(field_number << 3), _encode_varint(value)]
            case bytes():
                parts += [
                    _encode_varint(field_number << 3 | 2),
                    _encode_varint(len(value)),
                    value,
                ]
            case float():
                parts += [
                    _encode_varint(field_number << 3 | 5),
                    struct.pack("<f", value),
                ]
    return b"".join(parts)


def _bytes_to_piece(content: bytes) -> str:
    return content.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


def build_sentencepiece_model(tokens: tuple[bytes, ...]) -> bytes:
    """Build a serialized SentencePiece model in which each token's ID is its rank.

    The format requires an ``<unk>`` piece, which is appended last and never emitted.
    """
    pieces = [
        {_PIECE_TEXT: _bytes_to_piece(token).encode(), _PIECE_SCORE: -float(rank)}
        for rank, token in enumerate(tokens)
    ]
    pieces.append({_PIECE_TEXT: b"<unk>", _PIECE_TYPE: _UNKNOWN_PIECE})
    normalizer_spec = {
        _NORMALIZER_NAME: b"identity",
        _ADD_DUMMY_PREFIX: False,
        _REMOVE_EXTRA_SPACES: False,
        _ESCAPE_SPACES: False,
    }
    settings = {
        _MODEL_TRAINER: _encode_protobuf_message({_TRAINER_MODEL_TYPE: _BPE_MODEL}),
        _MODEL_NORMALIZER: _encode_protobuf_message(normalizer_spec),
    }
    encoded_pieces = (
        _encode_protobuf_message({_MODEL_PIECE: _encode_protobuf_message(piece)})
        for piece in pieces
    )
    return b"".join([*encoded_pieces, _encode_protobuf_message(settings)])


class _PreTokenCache(dict):
    """Encodes pre-tokens to packed token IDs on lookup, caching a bounded number of short ones."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._unknown = self._processor.unk_id()

    def __missing__(self, pre_token: str) -> bytes:
        piece = _bytes_to_piece(pre_token.encode())
        # A pre-token in the vocabulary encodes to that single token, even if no merges produce it.
        piece_id = self._processor.piece_to_id(piece)
        ids = self._processor.encode(piece) if piece_id == self._unknown else [piece_id]
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if (
            len(self) < _MAX_CACHE_ENTRIES
            and len(pre_token) <= _MAX_CACHED_TOKEN_LENGTH
        ):
            self[pre_token] = packed
        return packed


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokenizer for text columns. ``tokens`` is the vocabulary in rank order."""

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not {bytes([byte]) for byte in range(256)} <= set(self.tokens):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a file with a base64 token and its rank per line. Only the driver needs the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
        if [rank for rank, _ in ranked] != list(range(len(ranked))):
            raise ValueError(f"The ranks in {path} must count up from 0 without gaps.")
        return cls(tuple(token for _, token in ranked), pattern)

    def encode(self, text: Column) -> Column:
        """Encode text to token IDs, one pre-token at a time and without special tokens.

        Null or empty text yields an empty array. Invalid UTF-8 becomes the replacement character.
        """
        model = build_sentencepiece_model(self.tokens)
        pattern = self.pattern

        @F.arrow_udf("array<int>")
        def encode_bpe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lookup_ids = _PreTokenCache(model).__getitem__
            pre_tokenize = regex.compile(pattern).findall
            for texts in batches:
                for chunk in slice_by_bytes(texts, _SLICE_SIZE):
                    packed = [
                        b"".join(map(lookup_ids, pre_tokenize(t)))
                        for t in texts[chunk].to_pylist()
                    ]
                    lengths = [len(ids) // _TOKEN_ID_DTYPE.itemsize for ids in packed]
                    yield build_list_array(
                        np.frombuffer(b"".join(packed), _TOKEN_ID_DTYPE), lengths
                    )

        # Mark the UDF nondeterministic so the optimizer does not rerun it per dependent column.
        return encode_bpe.asNondeterministic()(
            F.coalesce(F.make_valid_utf8(text), F.lit(""))
        )

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to bytes. A null array or ID yields null, and an unknown ID raises."""
        tokens = pa.array(self.tokens, pa.binary())

        @F.arrow_udf("binary")
        def decode_bpe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                lengths = list_lengths(id_lists)
                for chunk in slice_by_weight(lengths, _SLICE_SIZE):
                    pieces = build_list_array(
                        tokens.take(id_lists[chunk].flatten()), lengths[chunk]
                    )
                    yield pc.if_else(
                        id_lists[chunk].is_valid(), pc.binary_join(pieces, b""), None
                    )

        return decode_bpe(ids)
