"""Align the tokens of two tokenizers over the same texts and count which tokens meet.

Both tokenizers cut the same bytes, so their tokens are compared by byte offsets. Where both end a token,
a group ends: within it, tokens of one cover exactly the bytes of the other's. Texts are aligned a few
hundred at a time on flat Arrow columns.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.sentence_pieces import SPACE, PieceCodec
from martkit.session import work_dir

# White space as both tokenizers see it. A single space between words always starts a token.
BLANK = " \t-\r\x85\xa0  -     　"
BETWEEN_WORDS = re.compile(f"(?<=[^{BLANK}]) (?=[^{BLANK}])")
# Words of byte-level tokenizers.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words with their tokens kept by a worker; the store is emptied when full.
STORED_WORDS = 600_000
# Texts aligned at a time, and the bytes at which a slice ends early.
SLICE_ROWS, SLICE_BYTES = 400, 4_000_000
# Pair counts up to this many rows (about 100 MB on a machine) are sent to all tasks; more are joined by shuffle.
SENT_PAIRS = 1_000_000
# A key holds the number of a document in its slice above the byte offset of a token's end.
OFFSET_BITS = 40
ALIGNED = "struct<n_a: long, n_b: long, n_groups: long, n_links: long, groups: string, pairs: array<long>, times: array<int>>"


def byte_alphabet() -> dict[str, int]:
    """Characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the rest from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}


class TokenizerPair:
    """A byte-level tokenizer (a ``tokenizers`` file) and a SentencePiece model, both given as bytes."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        alphabet = byte_alphabet()
        vocabulary = json.loads(byte_level)["model"]["vocab"]
        ranks = {bytes(map(alphabet.__getitem__, word)): i for word, i in vocabulary.items() if alphabet.keys() >= set(word)}
        ranks = {word: i for word, i in ranks.items() if word != b"<|endoftext|>"}
        # Ids ascend in the order of merges, so they serve as ranks.
        self.first = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        codec = PieceCodec(pieces)
        self.second, self.segmenter = codec.decoder, codec.segmenter
        words = {i: word for word, i in ranks.items()}
        self.first_bytes = pa.array([words.get(i, b"") for i in range(max(words) + 1)], pa.large_binary())
        self.second_bytes = pa.array([self._piece_bytes(i) for i in range(self.second.get_piece_size())], pa.large_binary())
        spelled = [self.second.id_to_piece(i).replace("▁", " ") for i in range(self.second.get_piece_size())
                   if not (self.second.is_byte(i) or self.second.is_control(i) or self.second.is_unknown(i))]
        # With other rules or pieces across words, whole texts must be encoded at once.
        self.by_word = (codec.words is not None and not codec.characters.units and codec.rules.add_dummy_prefix
                        and not codec.rules.remove_extra_whitespaces and not any(re.search(f"[^{BLANK}] ", p) for p in spelled))
        self._forget()

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.encode().replace(SPACE, b" ")

    def _forget(self) -> None:
        """Empty the store: ``places`` numbers the words, ``tokens`` lists both tokenizers' ids of each."""
        self.places: dict[str, int] = {}
        self.tokens = [_lists([]), _lists([])]

    def _learn(self, words: list[str]) -> None:
        found = ([self.first.encode_ordinary(" " + w) for w in words],
                 self.segmenter.encode(["▁" + w.replace(" ", "▁") for w in words], num_threads=1))
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.tokens = [pa.concat_arrays([old, _lists(new)]) for old, new in zip(self.tokens, found)]

    def encode(self, texts: list[str]) -> list[pa.LargeListArray]:
        """Both tokenizers' ids of a space and each text; an empty text has none."""
        if not self.by_word:
            return [_lists([self.first.encode_ordinary(" " + t) if t else [] for t in texts]),
                    _lists([self.second.encode(t) for t in texts])]
        words = [BETWEEN_WORDS.split(t) if t else [] for t in texts]
        new = set().union(*words).difference(self.places)
        if len(self.places) + len(new) > STORED_WORDS:
            self._forget()
            new = set().union(*words)
        if new:
            self._learn(list(new))
        ends = np.cumsum([0, *map(len, words)])
        places = pa.array(np.fromiter(map(self.places.__getitem__, chain.from_iterable(words)), np.int64, ends[-1]))
        out = []
        for tokens in self.tokens:
            taken = tokens.take(places)
            out.append(pa.LargeListArray.from_arrays(taken.offsets.take(pa.array(ends)), taken.values))
        return out


def _lists(rows: list[list[int]]) -> pa.LargeListArray:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.fromiter(chain.from_iterable(rows), np.int32, ends[-1])))


@lru_cache(maxsize=1)
def _pair(byte_level: bytes, pieces: bytes) -> TokenizerPair:
    """The worker's tokenizers, built once."""
    return TokenizerPair(byte_level, pieces)


def _spelled(tokens: pa.LargeListArray, spelling: pa.Array) -> list[memoryview]:
    """The bytes that each document's tokens stand for, joined."""
    taken = spelling.take(tokens.flatten())
    ends, data = _offsets(taken)[np.asarray(tokens.offsets)], memoryview(taken.buffers()[2] or b"").cast("B")
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def _token_ends(tokens: pa.LargeListArray, spelling: pa.Array, name: str) -> pa.Table:
    """Flat table ``key, <name>`` of all tokens: where each ends within its document, and its id."""
    ids, parents = tokens.flatten(), pc.list_parent_indices(tokens)
    running = pc.cumulative_sum(pc.binary_length(spelling.take(ids)).cast(pa.int64()))
    before = pa.array(np.append(0, np.asarray(running)))
    start = before.take(tokens.offsets.cast(pa.int64())).take(parents)
    return pa.table({"key": pc.add(pc.shift_left(parents.cast(pa.int64()), OFFSET_BITS), pc.subtract(running, start)), name: ids})


def _group_texts(sides: list[pa.Array], closing: list[np.ndarray], groups: np.ndarray) -> pa.Array:
    """Each document's groups as text, ``groups`` of them.

    ``closing`` has the places of the tokens that close a group, per side. Tokens are put in reading order,
    a group's first side before its second, and spelled with the mark that follows them.
    """
    upto = [c + 1 for c in closing]
    order, marks = [], []
    for side, (ids, last) in enumerate(zip(sides, closing)):
        group = np.repeat(np.arange(len(last)), np.diff(upto[side], prepend=0))
        others = upto[1] if side else np.append(0, upto[1])
        order.append(np.arange(len(ids)) + (upto[0][group] if side else others[group]))
        mark = np.zeros(len(ids), np.int64)
        mark[last] = 1 + side
        marks.append(mark)
    ends = np.cumsum(groups)
    marks[1][closing[1][ends[groups > 0] - 1]] = 3
    total = len(sides[0]) + len(sides[1])
    spelled = np.empty(total, np.int64)
    for ids, places, mark in zip(sides, order, marks):
        spelled[places] = np.asarray(ids) * 4 + mark
    taken = _decimals(int(spelled.max(initial=0)) // 4 + 1).take(pa.array(spelled))
    tokens = np.append(0, np.append(0, upto[0] + upto[1])[ends])
    return pa.LargeStringArray.from_buffers(len(groups), pa.py_buffer(_offsets(taken)[tokens]), taken.buffers()[2]).cast(pa.string())


@lru_cache(maxsize=4)
def _decimals(size: int) -> pa.Array:
    """Numbers below ``size`` as text, each followed by a comma, a bar, a semicolon and nothing in turn."""
    return pa.array([f"{i}{mark}" for i in range(size) for mark in (",", "|", ";", "")], pa.large_string())


def _offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], "<i8", len(values) + 1, values.offset * 8)


def _nested(parents: np.ndarray, rows: int, values: pa.Array) -> pa.ListArray:
    """Values dealt to ``rows`` lists by their ascending parent numbers."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(parents, np.arange(rows + 1)), pa.int32()), values)


def align(texts: list[str], pair: TokenizerPair) -> pa.StructArray:
    """Alignment of each text; see :func:`alignment_column`."""
    first, second = pair.encode(texts)
    sources = [b" " + t.encode() if t else b"" for t in texts]
    same = [a == s and b == s for a, b, s in zip(_spelled(first, pair.first_bytes), _spelled(second, pair.second_bytes), sources)]
    if not all(same):
        none = pa.scalar([], first.type)
        first, second = (pc.if_else(pa.array(same), side, none) for side in (first, second))
    a, b = _token_ends(first, pair.first_bytes, "a"), _token_ends(second, pair.second_bytes, "b")
    # A link is a stretch between neighbouring ends of either side: one token of each covers it.
    links = a.join(b, "key", join_type="full outer", use_threads=False).sort_by("key").combine_chunks()
    valid = [links[name].combine_chunks().is_valid() for name in ("a", "b")]
    both = pc.and_(*valid)
    closing = [np.flatnonzero(np.asarray(both.filter(v))) for v in valid]
    document = lambda keys: pc.shift_right(keys, OFFSET_BITS)
    linked = pa.table({
        "document": document(links["key"]),
        "pair": pc.add(pc.shift_left(pc.fill_null_backward(links["a"]).cast(pa.int64()), 32), pc.fill_null_backward(links["b"]).cast(pa.int64()))})
    counted = linked.group_by(["document", "pair"], use_threads=False).aggregate([("pair", "count")]).sort_by("document").combine_chunks()
    size, owner = len(texts), np.asarray(counted["document"])
    per_document = lambda parents: np.bincount(np.asarray(parents), minlength=size).astype(np.int64)
    groups = per_document(document(links["key"].filter(both)))
    column = lambda name, kind: counted[name].combine_chunks().cast(kind)
    return pa.StructArray.from_arrays([
        pc.list_value_length(first), pc.list_value_length(second), pa.array(groups), pa.array(per_document(linked["document"])),
        _group_texts([a["a"].combine_chunks(), b["b"].combine_chunks()], closing, groups),
        _nested(owner, size, column("pair", pa.int64())), _nested(owner, size, column("pair_count", pa.int32())),
    ], names=["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in runs of limited rows and bytes; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        value = text.as_py() or ""
        if run and (len(run) == SLICE_ROWS or size + len(value) > SLICE_BYTES):
            yield run
            run, size = [], 0
        run.append(value)
        size += len(value)
    if run:
        yield run


def alignment_column(text: Column | str, byte_level: bytes, pieces: bytes) -> Column:
    """Column of structs that align the two tokenizers' tokens of whole texts, special tokens left out.

    ``n_a`` and ``n_b`` count tokens; ``groups`` lists the aligned groups as ``a1,a2|b1;a3|b2,b3`` with
    decimal ids. A link is a pair of tokens that share bytes: ``n_links`` counts them, ``pairs`` has each
    distinct one once (the first id times 2**32 plus the second) and ``times`` how often it occurs.

    Null and empty texts have no tokens. Neither do texts that one tokenizer changes, so that its tokens
    don't spell a space and the text: their bytes could not be compared.
    """
    @F.arrow_udf(ALIGNED)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for run in _slices(texts):
                yield align(run, _pair(byte_level, pieces))
    return of(text)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = pa.table({"pair": pc.list_flatten(batch["pairs"])})
        yield from pairs.group_by("pair", use_threads=False).aggregate([("pair", "count")]).select(
            ["pair", "pair_count"]).rename_columns(["pair", "documents"]).to_batches()


def count_links(aligned: DataFrame, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Judge each document's links by how many documents have them.

    ``aligned`` has ``pairs`` and ``times``, which are replaced by ``n_best``, the links whose count is the
    highest of all pairs with the same first token, and ``count_sum``, the counts added over all links. A pair counts
    once for each row of ``aligned`` that holds it. Other columns stay; rows without links get zeros.
    """
    spark, root = aligned.sparkSession, work_dir(aligned.sparkSession, "alignment")
    aligned.select(F.struct(*[c for c in aligned.columns if c not in ("pairs", "times")]).alias("row"), "pairs", "times",
                   F.monotonically_increasing_id().alias("row_no")).write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    counts = rows.select("pairs").mapInArrow(_partial_counts, "pair long, documents long").groupBy("pair").agg(
        F.sum("documents").alias("documents"))
    counts.write.parquet(f"{root}/counts")
    counts = spark.read.parquet(f"{root}/counts")
    token = F.shiftright("pair", 32)
    highest = counts.groupBy(token.alias("token")).agg(F.max("documents").alias("highest"))
    judged = counts.join(highest, token == F.col("token")).select(
        "pair", "documents", (F.col("documents") == F.col("highest")).cast("long").alias("best"))
    if counts.count() <= sent_pairs:
        judged = F.broadcast(judged)
    links = rows.select("row_no", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row_no", "link.pairs", "link.times")
    sums = links.join(judged, F.col("pairs") == F.col("pair")).groupBy("row_no").agg(
        F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return rows.select("row", "row_no").join(sums, "row_no", "left").select(
        "row.*", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")])
