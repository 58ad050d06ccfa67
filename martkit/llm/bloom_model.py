"""Score text with a word-pair language model whose counts live in a Bloom filter."""

from __future__ import annotations

import functools
import math
import os
import tempfile
import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import work_dir

# An n-gram's piece of the filter is chosen by the top bits of its hash. There are at least 64 pieces,
# and more when they would outgrow this size, so that a task never fills more than this at once.
PIECE_BYTES = 1 << 23
PROBES = 4
BITS_PER_ENTRY = 8
# Words whose exact counts are sent to the workers; counts of all others are looked up by a join.
FREQUENT_WORDS = 1 << 20
PAIR_SHARE = 0.2
END = b"\n"  # cannot be a word
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def grams_of(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the tokens of some texts and of each with its predecessor, and tokens per text.

    Texts are lower-cased (A-Z) and cut at ASCII white space; an end token closes each text and is
    what the first word follows. Word hashes are even, pair hashes are odd.
    """
    known: dict[bytes, int] = {END: 0}
    places, sizes = [0], []
    for text in texts:
        words = (text or b"").lower().split()
        places += [known.setdefault(word, len(known)) for word in words]
        places.append(0)
        sizes.append(len(words) + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known)) & ~np.uint64(1)
    tokens = hashes[np.array(places, np.int64)]
    pairs = _mixed(tokens[:-1] * np.uint64(3) + _mixed(tokens[1:])) | np.uint64(1)
    return tokens, pairs, np.array(sizes, np.int64)


def count_grams(texts: DataFrame) -> DataFrame:
    """Occurrences of every word and word pair in a one-column table: ``gram, n``."""
    def count(batches):
        for batch in batches:
            tokens, pairs, _ = grams_of(batch.column(0).cast(pa.binary()).to_pylist())
            for grams in (tokens[1:], pairs):
                found, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["gram", "n"])
    return texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


class CountFilter:
    """Bloom filter of quantised counts.

    An n-gram that occurs n times is entered once for each level from 1 to the number of binary digits
    of n. Asking for one level after another until an answer is no gives the level back, or 0 for an
    n-gram that was never entered; wrong answers can only raise it, and ever less likely so.
    """

    def __init__(self, pieces: np.ndarray):
        self.pieces = pieces
        self.shift = np.uint64(65 - len(pieces).bit_length())

    @staticmethod
    def places(grams: np.ndarray, level: int | np.ndarray, bits: int) -> list[np.ndarray]:
        seeds = grams + np.asarray(level, np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        return [_mixed(seeds + np.uint64(p) * _MIX) % np.uint64(bits) for p in range(PROBES)]

    def levels(self, grams: np.ndarray) -> np.ndarray:
        found = np.zeros(len(grams), np.int64)
        active, rows = np.arange(len(grams)), (grams >> self.shift).astype(np.int64)
        level = 1
        while len(active):
            hit = np.ones(len(active), bool)
            for place in self.places(grams[active], level, self.pieces.shape[1] * 8):
                byte = self.pieces[rows[active], (place >> np.uint64(3)).astype(np.int64)]
                hit &= (byte >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            active = active[hit]
            found[active] = level
            level += 1
        return found


def build_filter(counts: DataFrame, entries: int, piece_bytes: int = PIECE_BYTES) -> tuple[str, int]:
    """Fill a filter from ``gram, level`` rows, whose levels add up to ``entries``.

    The filter grows with the number of entries. It is a file that Spark copies to every machine;
    returns its name and number of pieces for :func:`open_filter`.
    """
    size = -(-entries * BITS_PER_ENTRY // 8)
    digits = max(6, (size // piece_bytes).bit_length())
    width = max(128, -(-size >> digits))

    def fill(batches):
        piece, found = None, None
        for batch in batches:
            grams, levels = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            owners = batch.column(2).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(owners)) + 1).tolist(), len(owners)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                if owners[start] != piece:
                    if piece is not None:
                        yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([found.tobytes()])], names=["piece", "bits"])
                    piece, found = int(owners[start]), np.zeros(width, np.uint8)
                # One entry for each level of each n-gram.
                own = levels[start:end]
                level = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own) + 1
                for place in CountFilter.places(np.repeat(grams[start:end], own), level, width * 8):
                    np.bitwise_or.at(found, (place >> np.uint64(3)).astype(np.int64),
                                     np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))
        if piece is not None:
            yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([found.tobytes()])], names=["piece", "bits"])

    rows = counts.select("gram", "level", F.shiftrightunsigned("gram", 64 - digits).alias("piece"))
    filled = rows.repartition("piece").sortWithinPartitions("piece").mapInArrow(fill, "piece long, bits binary")
    path = os.path.join(tempfile.mkdtemp(prefix="martkit-"), f"counts-{uuid.uuid4().hex}")
    pieces = np.memmap(path, np.uint8, "w+", shape=(1 << digits, width))
    for row in filled.toLocalIterator(prefetchPartitions=True):
        pieces[row.piece] = np.frombuffer(row.bits, np.uint8)
    pieces.flush()
    counts.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path), 1 << digits


@functools.lru_cache(1)
def open_filter(name: str, pieces: int) -> CountFilter:
    """The filter as a worker sees it: mapped, so that all workers of a machine share one copy."""
    return CountFilter(np.memmap(SparkFiles.get(name), np.uint8, "r").reshape(pieces, -1))


def score_documents(docs: DataFrame, training: DataFrame, text: str = "text", pair_share: float = PAIR_SHARE,
                    frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Log10 probabilities of whole texts under two models learned from all of ``training``.

    Returns ``doc`` (the whole input row without its text, as a struct), ``n_tokens``, ``n_known``
    (tokens that occur in ``training``), ``train_tokens``, ``base_score`` (single words, exact counts
    plus 0.1) and ``score``, which mixes each word's own frequency with its frequency after the word
    before it. The latter model gets its counts from a :class:`CountFilter` only.

    Null and empty texts are one end token. An empty training table knows no token; repeated rows
    and texts each get a result.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "word-counts")
    is_word = F.col("gram").bitwiseAND(F.lit(1)) == 0
    counts = count_grams(training.select(text))
    counts.withColumn("level", F.floor(F.log2("n")).cast("int") + 1).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    summary = counts.groupBy(is_word.alias("word"), "level").agg(F.count("*").alias("grams"), F.sum("n").alias("n")).collect()
    total, distinct = (sum(row[k] for row in summary if row.word) for k in ("n", "grams"))
    means = np.zeros((2, 66))
    for row in summary:
        means[int(row.word), row.level] = row.n / row.grams
    means = np.maximum.accumulate(means, axis=1)  # a level that only a wrong answer gives
    counted = build_filter(counts, sum(row.grams * row.level for row in summary))
    common = (counts.where(is_word).orderBy(F.desc("n"), "gram").limit(frequent_words).select("gram", "n")).toArrow()
    order = np.argsort(common["gram"].to_numpy())
    model = spark.sparkContext.broadcast((means, common["gram"].to_numpy()[order], common["n"].to_numpy()[order]))
    scale = math.log10(total + 0.1 * (distinct + 1))
    kind = "struct<n_tokens: long, n_known: long, base: double, score: double, rare: array<long>>"

    @F.arrow_udf(kind)
    def scores(texts: pa.Array) -> pa.Array:
        average, words, numbers = model.value
        levels = open_filter(*counted).levels
        out = []
        for start in range(0, len(texts), 1000):
            part = texts.slice(start, 1000).cast(pa.binary()).to_pylist()
            tokens, pairs, sizes = grams_of(part)
            starts = np.cumsum(sizes) - sizes
            seen, at = np.unique(tokens, return_inverse=True)
            own = average[1, np.minimum(levels(seen), 65)][at]
            both, pair_at = np.unique(pairs, return_inverse=True)
            follows = average[0, np.minimum(levels(both), 65)][pair_at]
            alone = (own[1:] + 0.1) / 10 ** scale
            after = np.minimum(1.0, follows / np.maximum(own[:-1], 1.0))
            score = np.add.reduceat(np.log10((1 - pair_share) * alone + pair_share * after), starts)

            signed = seen.view(np.int64)
            place = np.minimum(np.searchsorted(words, signed), max(len(words) - 1, 0))
            listed = words[place] == signed if len(words) else np.zeros(len(seen), bool)
            exact = np.where(listed, np.log10(numbers[place] + 0.1) if len(words) else 0.0, 0.0)
            known, base = listed[at][1:], exact[at][1:]
            hidden = np.flatnonzero(~known)
            ends = np.searchsorted(hidden, np.append(starts, len(known)))
            rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens[1:][hidden].view(np.int64)))
            out.append(pa.StructArray.from_arrays(
                [pa.array(sizes), pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                 pa.array(np.add.reduceat(base, starts)), pa.array(score), rare],
                names=["n_tokens", "n_known", "base", "score", "rare"]))
        return pa.concat_arrays(out)

    others = [F.col(c) for c in docs.columns if c.lower() != text.lower()]
    docs.select(F.struct(*others).alias("doc"), scores(F.col(text)).alias("s"), F.monotonically_increasing_id().alias(
        "row")).write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    rare = scored.select("row", F.explode("s.rare").alias("gram")).groupBy("row", "gram").agg(F.count("*").alias("times"))
    looked_up = rare.join(counts.where(is_word).select("gram", "n"), "gram", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("base"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"))
    zero = F.lit(0)
    return scored.join(looked_up, "row", "left").select(
        "doc", "s.n_tokens", (F.col("s.n_known") + F.coalesce("known", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("s.base") + F.coalesce("base", zero) - F.col("s.n_tokens") * scale).alias("base_score"),
        F.col("s.score").alias("score"))
