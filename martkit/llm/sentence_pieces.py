"""Encode text with a SentencePiece model and keep track of the source bytes of every piece."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁".encode()
# Encoded words kept by a worker; the store is emptied when full.
STORED_WORDS = 250_000
# Texts whose pieces are handed over at a time.
SLICE_ROWS = 500
# Ways to cut text into words, finest first. The first parts letters from everything else.
WORDS = ("▁*[^\\W\\d_²³¹]+|▁*(?:[\\d_²³¹]|[^\\w▁])+|▁+", "▁*[^▁]+|▁+")
# SentencePiece piece types.
NORMAL, UNKNOWN, BYTE = 1, 2, 6


class CharacterMap:
    """Longest-prefix replacement rules of a compiled character map.

    The compiled form is the size of a double-array trie, the trie's 32-bit units, and the
    replacement strings, each ended by a zero byte, to which the trie's values point.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.strings = compiled[4 + size:]

    def longest(self, source: bytes, at: int) -> tuple[bytes, int]:
        """Replacement of the longest rule that matches at a position, and its source length.

        Where no rule matches, the character there stands for itself.
        """
        units, found, length = self.units, -1, 0
        node = _child_base(units[0])
        for end in range(at, len(source)):
            node ^= source[end]
            unit = units[node]
            if unit & 0x800000FF != source[end]:
                break
            node ^= _child_base(unit)
            if unit >> 8 & 1:
                found, length = units[node] & 0x7FFFFFFF, end + 1 - at
        if found >= 0:
            return self.strings[found:self.strings.index(0, found)], length
        lead = source[at]
        length = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
        return source[at:at + length], length

    def apply(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Normalised bytes, and for each the source position of what it came from (and the end)."""
        if not self.units:
            return np.frombuffer(source, np.uint8), np.arange(len(source) + 1)
        out, starts, lengths, at = [], [], [], 0
        while at < len(source):
            text, length = self.longest(source, at)
            out.append(text)
            starts.append(at)
            lengths.append(len(text))
            at += length
        origin = np.repeat(np.array(starts, dtype=np.int64), lengths)
        return np.frombuffer(b"".join(out), np.uint8), np.append(origin, len(source))


def _child_base(unit: int) -> int:
    return (unit >> 10) << ((unit & 0x200) >> 6)


class PieceCodec:
    """Encoder and decoder for one model file, given as bytes."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.rules = type(proto.normalizer_spec).FromString(proto.normalizer_spec.SerializeToString())
        if proto.trainer_spec.treat_whitespace_as_suffix or not self.rules.escape_whitespaces:
            raise ValueError("only models that mark a space before its word are supported")
        self.characters = CharacterMap(self.rules.precompiled_charsmap)
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.sizes = np.array([1 if p.type == BYTE else len(p.piece.encode()) for p in proto.pieces], np.int64)
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        # Pieces form by merging neighbours, so words that no piece reaches across are encoded
        # apart and remembered.
        self.words = next((w for w in map(re.compile, WORDS) if all(
            len(w.findall(p.piece)) == 1 for p in proto.pieces if p.type == NORMAL)), None)
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE:
            self.words = None
        self.known: dict[str, bytes] = {}
        # This copy of the model takes text that is normalised already.
        ready = proto.normalizer_spec
        ready.precompiled_charsmap = b""
        ready.add_dummy_prefix = ready.remove_extra_whitespaces = ready.escape_whitespaces = False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())

    def normalise(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Text as the model's pieces spell it, and the source position of each of its bytes."""
        text, origin = self.characters.apply(source)
        if self.rules.remove_extra_whitespaces and len(text):
            blank = text == 0x20
            filled = np.flatnonzero(~blank)
            keep = ~(blank & np.append(True, blank[:-1]))
            keep[filled[-1] + 1 if len(filled) else 0:] = False
            end = origin[filled[-1] + 1] if len(filled) else 0
            text, origin = text[keep], np.append(origin[:-1][keep], end)
        if not len(text):
            return b"", origin[-1:]
        origin = np.append(np.repeat(origin[:-1], np.where(text == 0x20, len(SPACE), 1)), origin[-1])
        spelled = text.tobytes().replace(b" ", SPACE)
        if self.rules.add_dummy_prefix:
            return SPACE + spelled, np.append(np.full(len(SPACE), origin[0]), origin)
        return spelled, origin

    def _segment(self, texts: list[str]) -> list[bytes]:
        found = self.segmenter.encode(texts, num_threads=1)
        return [struct.pack(f"<{len(ids)}i", *ids) for ids in found]

    def encode(self, source: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids with the start and end of each piece in the source bytes."""
        normalised, origin = self.normalise(source)
        text = normalised.decode()
        if self.words:
            words = self.words.findall(text)
            new = [word for word in set(words) if word not in self.known]
            if len(self.known) + len(new) > STORED_WORDS:
                self.known, new = {}, list(set(words))
            self.known.update(zip(new, self._segment(new)))
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4")
        else:
            ids = np.frombuffer(self._segment([text])[0], "<i4")
        sizes = self.sizes[ids]
        if (ids == self.unknown).any():
            pieces = self.segmenter.encode(text, out_type=str)
            sizes = np.array([len(p.encode()) for p in pieces], np.int64)
            sizes = np.where(self.sizes[ids] == 1, 1, sizes)
        ends = np.cumsum(sizes)
        origin = origin.astype(np.int32)
        return ids, origin[ends - sizes], origin[ends]


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """The worker's codec for a model, built once."""
    return PieceCodec(model)


@lru_cache(maxsize=1)
def _decoder(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _encoded_slices(batches: Iterator[pa.Array], codec: PieceCodec, ends: bool) -> Iterator[list[tuple]]:
    """Ids, starts and ends of each text, some texts at a time."""
    first, last = codec.decoder.bos_id(), codec.decoder.eos_id()
    for texts in batches:
        for begin in range(0, len(texts), SLICE_ROWS):
            found = []
            for text in texts.slice(begin, SLICE_ROWS).cast(pa.binary()):
                source = text.as_py() or b""
                row, size = codec.encode(source), len(source)
                if ends:
                    row = [np.concatenate(([a], x, [b]), dtype=np.int32)
                           for x, a, b in zip(row, (first, 0, 0), (last, size, size))]
                found.append(row)
            yield found


def encode_column(text: Column | str, model: bytes, ends: bool = True) -> Column:
    """Column of structs ``ids, starts, ends``: whole texts as the model encodes them.

    ``starts`` and ``ends`` are byte positions in the UTF-8 source; with ``ends`` set, the begin
    and end ids are added as empty pieces at either side. Null texts are encoded as empty ones.
    """
    @F.arrow_udf("struct<ids: array<int>, starts: array<int>, ends: array<int>>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for found in _encoded_slices(batches, _codec(model), ends):
            yield pa.StructArray.from_arrays([_lists([row[k] for row in found]) for k in range(3)],
                                             names=["ids", "starts", "ends"])
    return of(text)


def round_trip_column(text: Column | str, model: bytes) -> Column:
    """Column of structs ``ids, packed, decoded``: ids with the begin and end ids, the same as
    little-endian unsigned 32-bit integers, and the text that the model spells from them.

    One worker process does both directions. Null texts are encoded as empty ones.
    """
    @F.arrow_udf("struct<ids: array<int>, packed: binary, decoded: string>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for found in _encoded_slices(batches, codec, True):
            ids = [row[0] for row in found]
            yield pa.StructArray.from_arrays(
                [_lists(ids), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                 pa.array([codec.decoder.decode(x.tolist()) for x in ids], pa.string())],
                names=["ids", "packed", "decoded"])
    return of(text)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(rows), pa.int32()))


def decode_column(ids: Column | str, model: bytes) -> Column:
    """Column of texts that the model spells from arrays of ids; null ids give an empty text."""
    @F.arrow_udf("string")
    def of(rows: pa.Array) -> pa.Array:
        decode = _decoder(model).decode
        return pa.array([decode(r.values.to_pylist()) if r.is_valid else "" for r in rows], pa.string())
    return of(ids)
