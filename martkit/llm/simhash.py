"""Near-duplicate documents by SimHash, found through covering bit masks."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.graph import connected_components

BITS = 64
HASH_SEED = 42
# A bucket with more fingerprints than this is linked through shared neighbours instead of pairs.
PAIRED_BUCKET = 128


def simhash(text: bytes | None, width: int) -> int:
    """Fingerprint of UTF-8 text as a signed 64-bit integer.

    The text's words (separated by ASCII white space, A-Z lower-cased) form shingles of ``width``
    words, repeats included; a shorter text is one shingle. A bit is 1 if it is set in more than
    half of the shingles' XXH64 values. A text without words, or none at all, gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= width:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        ends = list(accumulate(len(w) + 1 for w in words))
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[s:e - 1], HASH_SEED) for s, e in zip([0, *ends], ends[width - 1:])]
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column | str, width: int) -> Column:
    """Column of :func:`simhash` values."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), width) for t in texts.cast(pa.binary())], pa.int64())
    return of(text)


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two values differing in at most ``radius`` bits agree under one.

    Each bit position gets a non-zero vector of ``radius + 1`` bits, and each non-zero vector v
    makes one mask, which keeps the positions whose vector has an odd overlap with v. At most
    ``radius`` differing positions leave some v that overlaps all of them evenly, so its mask hides
    every difference.
    """
    vectors = 2 ** (radius + 1) - 1
    masks = (sum(1 << bit for bit in range(BITS) if ((1 + bit % vectors) & v).bit_count() % 2)
             for v in range(1, vectors + 1))
    return [_signed(mask) for mask in masks]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def links_within(fingerprints: DataFrame, radius: int, paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """Links ``a, b`` between the distinct values of column ``fp`` that connect all close values.

    Every link joins two values at most ``radius`` bits apart (an even number), and any two values
    that close are connected through links. Values sharing a masked key are compared in pairs.
    In a bucket of more than ``paired_bucket`` values, where pairs would grow with its square,
    each value instead visits all points within half the radius; values that meet at a point are
    within the radius, and a point has a fixed number of possible visitors, so work stays in
    proportion to the number of values and no link is lost.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    keys = F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in covering_masks(radius)]))
    # The planner takes the keys for no more rows than the values they come from and would broadcast them
    # all; merge joins leave them on the workers.
    keyed = fingerprints.select("fp", keys.alias("mask", "key")).hint("merge")
    shared = keyed.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
    members = keyed.join(shared, ["mask", "key"])
    few = members.where(F.col("size") <= paired_bucket).hint("merge")
    pairs = (few.withColumnRenamed("fp", "a").join(few.select("mask", "key", F.col("fp").alias("b")), ["mask", "key"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))
             .select("a", "b"))
    flips = [_signed(sum(1 << i for i in chosen))
             for n in range(radius // 2 + 1) for chosen in combinations(range(BITS), n)]
    visits = (members.where(F.col("size") > paired_bucket).select("fp").distinct()
              .select("fp", F.explode(F.lit(flips)).alias("flip"))
              .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("point")))
    met = visits.groupBy("point").agg(F.min("fp").alias("a"), F.collect_list("fp").alias("others"))
    through = met.where(F.size("others") > 1).select("a", F.explode("others").alias("b")).where("a <> b")
    return pairs.unionByName(through)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          width: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``radius`` differing bits.

    Returns ``key``, ``fingerprint`` (16 lower-case hex digits) and ``component_id``, the smallest
    key reachable through links, for every row of ``docs``. Null and empty texts share fingerprint
    zero and are linked like any other. Rows with equal fingerprints are one node, so many exact
    copies cost no more links than one. Other columns of ``docs`` are ignored; a null key never
    names a group unless the whole group lacks keys; an empty table gives an empty result.
    """
    marked = docs.select(F.col(key).alias("key"), fingerprint(F.col(text), width).alias("fp")).checkpoint()
    nodes = marked.groupBy("fp").agg(F.min("key").alias("first"))
    grouped = connected_components(links_within(nodes.select("fp"), radius))
    # The planner judges these tables by the size of the stored texts. Copies are stored in little space, so it
    # would broadcast millions of rows; merge joins leave them on the workers.
    reached = nodes.hint("merge").join(grouped.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    named = reached.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = reached.hint("merge").join(named, "component").select("fp", "component_id")
    return marked.hint("merge").join(labels, "fp").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
