"""Find benchmark passages in documents with a Wu-Manber search over words."""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.session import shared_dir

WINDOW_WORDS = 13
# Benchmark text searched for in one pass; more text is searched for in further passes.
PASS_BYTES = 1 << 20

# Words are runs of 0-9, a-z and non-ASCII bytes; A-Z are lower-cased, all else separates.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                  for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TO_WORDS).split()


class WindowSearch:
    """Search tables for windows of equal length, counted in words.

    A block is the last one or two words of the text under the window. ``shift`` says how far the
    window may move on when it ends with a block, so positions where nothing can end are skipped.
    Where the shift is zero, ``tests`` has the windows that end with the block and begin with the
    same word, which are compared word for word.
    """

    def __init__(self, windows: dict[tuple[bytes, ...], set], length: int):
        self.length, self.block = length, min(2, length)
        self.default = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.tests: dict[tuple, list] = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.default), length - end)
            self.tests[window[length - self.block:], window[0]].append((window, items))

    def find(self, words: list[bytes]):
        """Yield the start of every occurrence and the items that hold the window."""
        end, block, length = self.length, self.block, self.length
        shift, default, tests = self.shift.get, self.default, self.tests.get
        while end <= len(words):
            last = tuple(words[end - block:end])
            step = shift(last, default)
            if step:
                end += step
                continue
            start = end - length
            for window, items in tests((last, words[start]), ()):
                if tuple(words[start:end]) == window:
                    yield start, items
            end += 1


def build_searches(items, window_words: int = WINDOW_WORDS) -> list[WindowSearch]:
    """Tables for ``(item id, text)`` rows, one for each window length that occurs.

    Items of at least ``window_words`` words give all their windows of that length, shorter ones
    are one window, and items without words are left out.
    """
    windows: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(len(words), window_words)
        for start in range(len(words) - length + 1 if words else 0):
            windows[length][tuple(words[start:start + length])].add(item)
    return [WindowSearch(found, length) for length, found in sorted(windows.items())]


def _hits(text: Column, searches: list[WindowSearch]) -> Column:
    spark_type = "struct<n_words: long, words: array<int>, items: array<string>>"

    @F.arrow_udf(spark_type)
    def of(texts: pa.Array) -> pa.Array:
        totals, hits, found = [], [], []
        for value in texts.cast(pa.binary()):
            words, hit, items = words_of(value.as_py()), set(), set()
            for search in searches:
                for start, owners in search.find(words):
                    hit.update(range(start, start + search.length))
                    items |= owners
            totals.append(len(words))
            hits.append(sorted(hit))
            found.append(sorted(x for x in items if x is not None))
        return pa.StructArray.from_arrays(
            [pa.array(totals, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(found, pa.list_(pa.string()))],
            names=["n_words", "words", "items"])
    return of(text)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window_words: int = WINDOW_WORDS,
                   pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Mark the words of each document that lie in a passage shared with a benchmark item.

    Returns ``doc`` (the whole input row as a struct, so no column names can clash), ``n_words``,
    ``hit_words`` (positions of the words inside any occurrence) and ``items`` (ids, as strings, of
    the items whose windows occur). Null and empty texts have no words and no hits, repeated rows
    are judged alike, and null item ids mark words but are not listed. An empty benchmark marks
    nothing.

    The search tables of about ``pass_bytes`` of benchmark text are sent to the workers at a time.
    Larger benchmarks take several passes over the documents, each stored in
    ``spark.checkpoint.dir``, so the broadcast size does not follow the benchmark's.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / pass_bytes))
    found = docs.select(F.struct("*").alias("doc"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("items"))
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).select(
            "item", F.col("text").cast("binary")).toLocalIterator()
        searches = build_searches(rows, window_words)
        found = found.withColumn("hits", _hits(F.col(f"doc.{text}"), searches)).select(
            "doc", F.col("hits.n_words").alias("n_words"), F.array_union("hit_words", "hits.words").alias("hit_words"),
            F.array_union("items", "hits.items").alias("items"))
        if passes > 1:
            shared_dir(docs.sparkSession)
            found = found.checkpoint()
    return found


def is_contaminated(n_words: Column, n_hit: Column, share: int = 20) -> Column:
    """At least one word in ``share`` lies in a benchmark passage."""
    return (n_hit > 0) & (share * n_hit >= n_words)
