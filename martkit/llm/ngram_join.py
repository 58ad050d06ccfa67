"""Documents that share most of their word sequences, found without losing a pair.

A document can only be similar to another if most of its shingles occur elsewhere. One pass counts these
and leaves few documents. Those that share a rare shingle form blocks, and signature trees compare the
sets within each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.graph import connected_components
from martkit.llm.signature_tree import linking_pairs
from martkit.session import work_dir

# Shingles held in memory at a time: of a run of documents, of a share of all values, and of compared sets.
RUN_SHINGLES, SHARE_SHINGLES, TILE_SHINGLES = 1_000_000, 3_000_000, 1_500_000
KNOWN_WORDS = 200_000
# Keys up to this number are sent to all tasks; more are joined by shuffle.
SENT_KEYS = 2_000_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
DOCUMENTS = "documents array<struct<key: long, print: long, size: long>>"
DEALT = pa.schema([
    ("share", pa.int32()), ("run", pa.int64()), ("size", pa.int64()), ("values", pa.binary()), ("owners", pa.binary()),
    ("documents", pa.list_(pa.struct([("key", pa.int64()), ("print", pa.int64()), ("size", pa.int64())])))])


class WordHashes(dict):
    """64-bit hashes of words, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


_hashes = WordHashes()


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted 64-bit values of the distinct shingles of UTF-8 text.

    Words are separated by ASCII white space, with A-Z in lower case. A text of fewer than ``width``
    words is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = mixed * MULTIPLIER + values[k:len(words) - width + 1 + k]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * MULTIPLIER
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def _runs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    """Keys, text digests and shingles of documents, a limited number at a time."""
    rows, total = [], 0
    for batch in batches:
        for key, digest, text in zip(batch["key"].to_pylist(), batch["print"].to_pylist(), batch["text"].cast(pa.binary())):
            shingles = shingle_set(text.as_py(), width)
            rows.append((key, digest, shingles))
            total += len(shingles)
            if total >= RUN_SHINGLES:
                yield tuple(zip(*rows))
                rows, total = [], 0
    if rows:
        yield tuple(zip(*rows))


def _dealt_shingles(width: int, shares: int):
    """Deal out each run's distinct shingles by value, with the document that holds each.

    Shingles that several documents of the run hold are counted here and sent once, without an owner.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_run = TaskContext.get().partitionId() << 32
        for run, (keys, prints, sets) in enumerate(_runs(batches, width), first_run):
            sizes = np.array([len(s) for s in sets])
            values = np.concatenate(sets)
            dealt = (values >> np.uint64(32)) % np.uint64(shares) << np.uint64(32) | values & np.uint64(0xFFFFFFFF)
            order = np.argsort(dealt, kind="stable")
            dealt, owner = dealt[order], np.repeat(np.arange(1, len(sets) + 1), sizes)[order]
            first = np.append(True, dealt[1:] != dealt[:-1])[:len(dealt)]
            alone = first & np.append(first[1:], True)[:len(dealt)]
            local = np.bincount(owner[~alone], minlength=len(sets) + 1)[1:]
            dealt, owner = dealt[first], np.where(alone, owner, 0)[first].astype(np.uint32)
            cuts = np.searchsorted(dealt, np.arange(shares + 1, dtype=np.uint64) << np.uint64(32))
            low = dealt.astype(np.uint32)
            rows = [{"share": k, "run": run, "size": len(sets), "values": low[cuts[k]:cuts[k + 1]].tobytes(),
                     "owners": owner[cuts[k]:cuts[k + 1]].tobytes()} for k in range(shares) if cuts[k] < cuts[k + 1]]
            rows.append({"share": run % shares, "run": run, "size": len(sets), "values": b"", "owners": _counts(local),
                         "documents": [{"key": k, "print": p, "size": n} for k, p, n in zip(keys, prints, sizes.tolist())]})
            yield pa.RecordBatch.from_pylist(rows, DEALT)
    return deal


def _counts(numbers: np.ndarray) -> bytes:
    return numbers.astype(np.uint32).tobytes()


def _count_shared(group: pa.Table) -> pa.Table:
    """Per run and document, how many of one share's shingles other runs hold too.

    Each run's list of documents passes through with the counts it made itself.
    """
    lists = group.filter(group["documents"].is_valid())
    out = lists.select(["run", "documents"]).append_column("shared", lists["owners"])
    group = group.filter(group["documents"].is_null())
    if not group.num_rows:
        return out
    cuts = np.cumsum([0, *group["size"].to_pylist()])
    # Value and owner share one number, so that they are sorted in place.
    held = np.empty(pc.sum(pc.binary_length(group["values"])).as_py() // 4, np.uint64)
    at = 0
    for values, owners, before in zip(group["values"], group["owners"], cuts.tolist()):
        owner = np.frombuffer(owners.as_buffer(), np.uint32)
        held[at:at + len(owner)] = np.frombuffer(values.as_buffer(), np.uint32).astype(np.uint64) << np.uint64(32)
        held[at:at + len(owner)] |= np.where(owner > 0, owner + np.uint32(before), np.uint32(0))
        at += len(owner)
    held.sort()
    same = (held[1:] ^ held[:-1]) >> np.uint64(32) == 0
    several = np.append(same, False)
    several[1:] |= same
    shared = np.bincount((held[several] & np.uint64(0xFFFFFFFF)).astype(np.int64), minlength=cuts[-1] + 1)[1:]
    counted = pa.table({"run": group["run"], "documents": pa.nulls(group.num_rows, out["documents"].type),
                        "shared": pa.array([_counts(shared[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())})
    return pa.concat_tables([out, counted])


def _add_up(run: pa.Table) -> pa.Table:
    """One run's documents, each with its shared shingles of all shares."""
    documents = run["documents"].drop_null().combine_chunks().flatten()
    shared = sum(np.frombuffer(v.as_py(), np.uint32).astype(np.int64) for v in run["shared"])
    return pa.table({**{name: documents.field(name) for name in ("key", "print", "size")}, "shared": pa.array(shared)})


def _linked(percent: int):
    """Link the similar sets of a group; see :func:`martkit.llm.signature_tree.linking_pairs`."""
    def link(group: pa.Table) -> pa.Table:
        nodes = np.asarray(group["node"])
        sets = [np.asarray(s.values).view(np.uint64) for s in group["shingles"]]
        sides = None if group["side"].null_count else np.asarray(group["side"])
        pairs = linking_pairs(sets, percent, np.asarray(group["label"]), sides)
        return pa.table({"a": pa.array(nodes[[a for a, _ in pairs]] if pairs else [], pa.int64()),
                         "b": pa.array(nodes[[b for _, b in pairs]] if pairs else [], pa.int64())})
    return link


def _sent(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if keys.count() <= SENT_KEYS else keys


def _blocks(sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """``node, block``: sets that share one of their rarest shingles, directly or through others.

    Similar sets share at least ``percent`` of either's shingles, so with all shingles ranked from rare to
    common, they share one among the few first of both. Sets that share none with any other are left out.
    """
    spark = sets.sparkSession
    held = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    often = held.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = held.join(often, "shingle").groupBy("node", "size").agg(
        F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("shared"))
    # Shingles of a single set rank first and take up places among those looked at.
    least = F.ceil(F.col("size") * percent / 100)
    places = F.size("shared") - least + 1
    first = ranked.where(places > 0).select("node", F.explode(F.slice("shared", F.lit(1), places.cast("int"))["shingle"]).alias("shingle"))
    first.write.parquet(f"{folder}/rare")
    rare = spark.read.parquet(f"{folder}/rare")
    centres = rare.groupBy("shingle").agg(F.min("node").alias("centre"), F.count("*").alias("sets")).where("sets > 1")
    links = rare.join(centres, "shingle").where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    return connected_components(links).withColumnRenamed("component", "block")


def _similar_links(sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links ``a, b`` that connect all similar sets of ``node, shingles``."""
    spark = sets.sparkSession
    blocks = _blocks(sets, percent, folder)
    sets.join(_sent(blocks), "node").select("node", "shingles", "block").write.parquet(f"{folder}/blocked")
    members = spark.read.parquet(f"{folder}/blocked")
    sizes = members.groupBy("block").agg(F.sum(F.size("shingles")).alias("total"))
    total = sizes.agg(F.sum("total")).first()[0] or 0
    # A large block is cut into tiles; small ones are put together, where the trees keep them apart.
    tiles = F.ceil(F.col("total") / TILE_SHINGLES)
    tiled = members.join(sizes.select("block", tiles.alias("tiles")), "block").select(
        "node", "shingles", "block", "tiles",
        F.when(F.col("tiles") > 1, F.pmod(F.xxhash64("node"), "tiles")).otherwise(0).alias("tile"))
    packs = int(total // TILE_SHINGLES) + 1
    task = F.when(F.col("tiles") > 1, F.col("block")).otherwise(F.pmod(F.xxhash64("block"), F.lit(packs)))
    within = tiled.select(task.alias("task"), "tile", "tiles", "node", "shingles", F.col("node").alias("label"), F.lit(None).cast("int").alias("side"))
    within.groupBy("task", "tile", F.col("tiles") > 1).applyInArrow(_linked(percent), "a long, b long").write.parquet(f"{folder}/links/step=0")
    large = tiled.where("tiles > 1")
    if large.limit(1).count():
        _link_tiles(large, percent, folder)
    return spark.read.parquet(f"{folder}/links").select("a", "b")


def _link_tiles(large: DataFrame, percent: int, folder: str) -> None:
    """Link sets across the tiles of large blocks.

    First each tile meets the block's first tile, which connects a large group of near copies. Then only
    sets outside the block's largest group still have to meet all tiles.
    """
    spark = large.sparkSession

    def meet(guests: DataFrame, step: int) -> None:
        """Compare ``guests`` (with ``lot``, the part that is sent around together) with every tile."""
        links = spark.read.parquet(*[f"{folder}/links/step={k}" for k in range(step)])
        labels = connected_components(links)
        named = lambda rows: rows.join(labels.withColumnRenamed("component", "label"), "node", "left").withColumn(
            "label", F.coalesce("label", "node"))
        lots = guests.select("block", "lot").distinct()
        hosts = named(large).join(lots, "block").withColumn("side", F.lit(1))
        visits = named(guests).withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).withColumn("side", F.lit(0))
        columns = ["block", "lot", "tile", "node", "shingles", "label", "side"]
        hosts.select(*columns).unionByName(visits.select(*columns)).groupBy("block", "lot", "tile").applyInArrow(
            _linked(percent), "a long, b long").write.parquet(f"{folder}/links/step={step}")

    meet(large.where("tile = 0").withColumn("lot", F.lit(0)), 1)
    labels = connected_components(spark.read.parquet(f"{folder}/links"))
    named = large.select("node", "block").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    counted = named.groupBy("block", "component").agg(F.count("*").alias("sets"))
    main = counted.groupBy("block").agg(F.max(F.struct("sets", "component"))["component"].alias("component"))
    outside = named.join(main, ["block", "component"], "left_anti").select("node")
    guests = large.join(outside, "node", "left_semi").withColumn("lot", F.col("tile"))
    if guests.limit(1).count():
        meet(guests, 2)


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4, percent: int = 85) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more between their sets of shingles.

    Returns ``key`` (an integer), ``n_shingles`` and ``component_id``, the smallest key reachable through
    links, for every row of ``docs``. A shingle is ``width`` words in sequence, or the whole text if it has
    fewer. Null texts and texts without words have no shingles and are linked with nothing. Rows with
    equal texts or equal sets are one node. A null key never names a group unless the whole group
    lacks keys; other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "ngram-join")
    texts = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("print"), F.col(text).alias("text"))
    # A text has at most half as many words as bytes; ordinary words take about six.
    shares = int((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (6 * SHARE_SHINGLES)) + 1
    dealt = texts.mapInArrow(_dealt_shingles(width, shares), f"share int, run long, size long, values binary, owners binary, {DOCUMENTS}")
    counted = dealt.groupBy("share").applyInArrow(_count_shared, f"run long, {DOCUMENTS}, shared binary")
    counted.groupBy("run").applyInArrow(_add_up, "key long, print long, size long, shared long").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    chosen = rows.groupBy("print").agg(F.sum("shared").alias("shared"), F.max("size").alias("size"), F.min("key").alias("key")).where(
        (F.col("size") > 0) & (100 * F.col("shared") >= percent * F.col("size"))).select("print", "key")
    chosen.write.parquet(f"{folder}/chosen")
    chosen = spark.read.parquet(f"{folder}/chosen").withColumnRenamed("print", "chosen").withColumnRenamed("key", "first")

    @F.arrow_udf("array<long>")
    def shingles(values: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), width).view(np.int64) for t in values.cast(pa.binary())], pa.list_(pa.int64()))

    found = texts.join(_sent(chosen), (F.col("print") == F.col("chosen")) & F.col("key").eqNullSafe(F.col("first")))
    found.select("print", shingles("text").alias("shingles")).withColumn("node", F.xxhash64("shingles")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    links = _similar_links(sets.select("node", "shingles").dropDuplicates(["node"]), percent, folder)
    nodes = sets.select("print", "node").distinct().join(connected_components(links), "node", "left").select(
        "print", F.coalesce("component", "node").alias("component"))
    first = chosen.join(nodes, F.col("chosen") == F.col("print")).groupBy("component").agg(F.min("first").alias("component_id"))
    named = nodes.join(first, "component").select(F.col("print").alias("named"), "component_id")
    return rows.join(named, F.col("print") == F.col("named"), "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("named").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))
