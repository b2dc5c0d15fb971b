"""SentencePiece encoding with byte offsets into the original text, and decoding.

Text is normalized here to record the source offset of each output byte. The ``sentencepiece`` library then segments
it with its own normalization disabled. Cumulative piece lengths give offsets in the normalized text, and the
recorded alignment maps those back to the source.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.llm.arrays import counts_to_offsets, map_text_slices, build_list_array
from factorloom.llm.frames import valid_utf8_text, with_arrow_column
from factorloom.llm.long_texts import (
    CHUNK_BYTES,
    map_text_chunks,
    one_list,
    apply_chunk_offsets,
)
from factorloom.llm.normalization import SPACE_SYMBOL, CharacterMap, Normalizer
from factorloom.llm.texts import Texts
from factorloom.llm.word_cache import WordCache

_PIECES_TYPE = "struct<ids: array<int>, starts: array<int>, ends: array<int>>"

# Protobuf field numbers of ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_SPELLING, _KIND = 1, 3
_MODEL_TYPE, _SPACE_GOES_LAST, _BYTE_FALLBACK = 3, 24, 35
_CHARACTER_MAP, _ADD_SPACE, _COLLAPSE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
# Enum values for three piece types and one model type.
_NORMAL, _USER_DEFINED, _BYTE, _BPE = 1, 4, 6, 2
# A serialized NormalizerSpec with no character map and all three whitespace options disabled.
_NO_NORMALIZATION = bytes(
    [
        _NORMALIZER << 3 | 2,
        6,
        _ADD_SPACE << 3,
        0,
        _COLLAPSE_SPACES << 3,
        0,
        _ESCAPE_SPACES << 3,
        0,
    ]
)


@dataclass(frozen=True)
class PieceModel:
    """The contents of a ``.model`` file, serialized with each task. Implements ``Vocabulary``.

    A BPE model that adds a leading space and has no character map is ``divisible``: it encodes in chunks of about
    ``part_size`` bytes and decodes in chunks of as many ids. Chunking bounds memory use without affecting results.
    """

    content: bytes
    part_size: int = CHUNK_BYTES

    @classmethod
    def read(cls, path: str | Path) -> "PieceModel":
        return cls(Path(path).read_bytes())

    @property
    def token_bytes(self) -> pa.BinaryArray:
        return self._codec.token_bytes

    @property
    def divisible(self) -> bool:
        return self._codec.divisible

    def ids(self, texts: pa.Array) -> pa.ListArray:
        return self._codec.ids(texts)

    def pieces(self, texts: pa.Array) -> pa.StructArray:
        if self.divisible:
            return map_text_chunks(
                self._codec.encode, _merge_chunk_pieces, texts, self.part_size
            )
        return map_text_slices(self._codec.encode, texts)

    def texts(self, ids: pa.Array) -> pa.StringArray:
        return pa.array([self._text(row.values) for row in ids], pa.string())

    def _text(self, ids: pa.Array | None) -> str | None:
        if ids is None or ids.null_count:
            return None
        id_values = ids.to_numpy()
        all_in_vocab = ((id_values >= 0) & (id_values < len(self._decoder))).all()
        return (
            "".join(self._decoded_parts(id_values.astype(np.int32)))
            if all_in_vocab
            else None
        )

    def _decoded_parts(self, ids: np.ndarray) -> Iterator[str]:
        """Decode in chunks that overlap by one piece, to keep leading spaces and byte sequences intact."""
        start = overlap_chars = 0
        while len(ids) > start + self.part_size and self.divisible:
            search_range = range(start + self.part_size, len(ids))
            if (
                boundary := next(
                    (
                        index
                        for index in search_range
                        if self._codec.visible[ids[index]]
                    ),
                    None,
                )
            ) is None:
                break
            yield self._decoder.decode(ids[start : boundary + 1])[overlap_chars:]
            start = boundary
            overlap_chars = len(self._decoder.decode(ids[boundary : boundary + 1]))
        yield self._decoder.decode(ids[start:])[overlap_chars:]

    @cached_property
    def _decoder(self) -> Any:
        return _load_processor(self.content)

    @cached_property
    def _codec(self) -> "_Codec":
        return _Codec(self.content)

    def __reduce__(self) -> tuple:
        return type(self), (self.content, self.part_size)


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace ``pieces``: the token ``ids`` of the full text and their byte spans (``starts``, ``ends``).

    No BOS or EOS ids are added, and sampling is disabled. Spans are contiguous. If one source character produces
    several pieces, the last one gets its span and the others get empty spans.

    NULL or empty text has no pieces, and empty input returns no rows. Malformed UTF-8 is first replaced with
    U+FFFD, and spans refer to the repaired text. Rows are encoded independently, regardless of id, and other
    columns are unchanged. No shuffle is needed. Beyond the text and its result, a worker needs memory of about 60x
    the longest chunk. The whole text is one chunk if it has no spaces or the model isn't ``divisible``.
    """
    return with_arrow_column(
        docs, "pieces", _PIECES_TYPE, model.pieces, valid_utf8_text()
    )


def decode_pieces(
    encoded: DataFrame, model: PieceModel, ids_col: str = "pieces.ids"
) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from the token ids in ``ids_col``.

    The result is NULL if the array is NULL, or contains a NULL or an out-of-vocabulary id.
    """
    return with_arrow_column(encoded, "decoded", "string", model.texts, ids_col)


def explode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return one row per piece: ``doc_id``, zero-based ``position``, ``id``, ``start`` and ``end``."""
    zipped = "arrays_zip(pieces.ids, pieces.starts, pieces.ends)"
    exploded = encode_pieces(docs, model).selectExpr(
        "doc_id", f"posexplode({zipped}) AS (position, piece)"
    )
    return exploded.selectExpr(
        "doc_id",
        "position",
        "piece.ids AS id",
        "piece.starts AS start",
        "piece.ends AS end",
    )


def _merge_chunk_pieces(parts: pa.StructArray, offsets: np.ndarray) -> pa.StructArray:
    """Merge the pieces of one text's chunks. The space dropped before a chunk is added to its first piece's span."""
    ids, starts, ends = parts.flatten()
    starts, ends = (
        apply_chunk_offsets(positions.flatten(), ids, offsets)
        for positions in (starts, ends)
    )
    starts[ids.offsets.to_numpy()[1:-1]] -= 1
    return pa.StructArray.from_arrays(
        list(map(one_list, (ids.flatten(), starts, ends))), parts.type.names
    )


class _Codec:
    """A parsed SentencePiece model."""

    def __init__(self, model_proto: bytes):
        pieces = []
        specs = {_TRAINER: {}, _NORMALIZER: {}, _DENORMALIZER: {}}
        segmenter_fields = []
        for field_number, value, raw in _iter_protobuf_fields(model_proto):
            if field_number == _PIECE:
                pieces.append(_parse_protobuf_message(value))
            elif field_number in specs:
                specs[field_number] |= _parse_protobuf_message(value)
            if field_number in (_PIECE, _TRAINER):
                segmenter_fields.append(raw)
        self._segmenter = _load_processor(
            b"".join(segmenter_fields) + _NO_NORMALIZATION
        )
        self._ids = partial(self._segmenter.encode, out_type="numpy")

        user_symbols = [
            piece[_SPELLING] for piece in pieces if piece.get(_KIND) == _USER_DEFINED
        ]
        self._normalizer = Normalizer(
            CharacterMap(specs[_NORMALIZER].get(_CHARACTER_MAP, b""), user_symbols),
            *(
                bool(specs[_NORMALIZER].get(option, True))
                for option in (_ADD_SPACE, _COLLAPSE_SPACES, _ESCAPE_SPACES)
            ),
            space_goes_last=bool(specs[_TRAINER].get(_SPACE_GOES_LAST)),
        )
        piece_bytes = [
            (
                bytes([int(piece[_SPELLING][1:-1], 16)])
                if piece.get(_KIND) == _BYTE
                else piece[_SPELLING]
            )
            for piece in pieces
        ]
        self._lengths = np.array(list(map(len, piece_bytes)), np.int32)
        self.token_bytes = pa.array(
            [piece.replace(SPACE_SYMBOL.encode(), b" ") for piece in piece_bytes],
            pa.binary(),
        )

        # BPE merges stay within words as long as no piece spans a word and the space after it.
        is_byte_fallback_bpe = specs[_TRAINER].get(_MODEL_TYPE) == _BPE and specs[
            _TRAINER
        ].get(_BYTE_FALLBACK)
        crosses_words = any(
            SPACE_SYMBOL in piece[_SPELLING].decode().lstrip(SPACE_SYMBOL)
            for piece in pieces
        )
        self._words = (
            WordCache(self._ids, _word_ends, self._lengths)
            if is_byte_fallback_bpe and not crosses_words
            else None
        )

        normalizer = self._normalizer
        restores_space = (
            normalizer.add_space
            and normalizer.escape_spaces
            and not normalizer.space_goes_last
        )
        has_rewrite_rules = user_symbols or any(
            specs[step].get(_CHARACTER_MAP) for step in (_NORMALIZER, _DENORMALIZER)
        )
        self.divisible = bool(self._words and restores_space and not has_rewrite_rules)
        self.visible = [
            piece.get(_KIND, _NORMAL) == _NORMAL
            and piece[_SPELLING].decode().strip(SPACE_SYMBOL) != ""
            for piece in pieces
        ]

    def ids(self, column: pa.Array) -> pa.ListArray:
        ids, _, bounds = self._segment(
            self._normalizer.normalize(Texts.of(column)).texts()
        )
        return build_list_array(ids, bounds)

    def encode(self, column: pa.Array) -> pa.StructArray:
        texts = Texts.of(column)
        normalized = self._normalizer.normalize(texts)
        ids, lengths, bounds = self._segment(normalized.texts())
        counts = np.diff(bounds)
        offsets = counts_to_offsets(lengths)
        ends = offsets[1:] + np.repeat(normalized.starts - offsets[bounds[:-1]], counts)
        text_starts = np.repeat(texts.bounds[:-1].astype(np.int32), counts)
        spans = (
            normalized.origins[positions] - text_starts
            for positions in (ends - lengths, ends)
        )
        return pa.StructArray.from_arrays(
            [build_list_array(field, bounds) for field in (ids, *spans)],
            ["ids", "starts", "ends"],
        )

    def _segment(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize normalized texts, returning piece ids, piece lengths in bytes, and the bounds between texts."""
        if self._words:
            encoded = self._words.ids(texts)
            ids = encoded.values.to_numpy()
            return ids, self._lengths[ids], encoded.offsets.to_numpy()
        encoded = list(map(self._ids, texts))
        ids = np.concatenate([np.zeros(0, np.int32), *encoded])
        bounds = counts_to_offsets(list(map(len, encoded)))
        lengths = self._lengths[ids]
        # An unknown piece can have any length, so re-encode texts that contain one as byte strings to measure it.
        for text_index in np.unique(
            np.searchsorted(
                bounds, np.flatnonzero(ids == self._segmenter.unk_id()), "right"
            )
            - 1
        ):
            piece_bytes = self._segmenter.encode(texts[text_index], out_type=bytes)
            lengths[bounds[text_index] : bounds[text_index + 1]] = list(
                map(len, piece_bytes)
            )
        return ids, lengths, bounds


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of space symbols."""
    first, second, third = SPACE_SYMBOL.encode()
    space_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return space_offsets[np.diff(space_offsets, prepend=-4) != 3]


def _load_processor(model_proto: bytes) -> Any:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model_proto)


def _parse_protobuf_message(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: value for field_number, value, _ in _iter_protobuf_fields(message)
    }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Yield the field number, value and raw bytes of each field in a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value, varint_start = 0, offset
        while offset == varint_start or message[offset - 1] >= 0x80:
            value |= (message[offset] & 0x7F) << 7 * (offset - varint_start)
            offset += 1
        return value

    while (start := offset) < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            value = read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            value, offset = message[offset : offset + size], offset + size
        yield field_number, value, message[start:offset]
