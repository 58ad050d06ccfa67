"""Remove long passages that occur earlier in a text collection, byte for byte.

A passage of ``length`` bytes is filed under its anchor: of the short strings in it, the one with the
smallest hash. Equal passages have equal anchors wherever they stand, so passages meet without a
suffix array of the whole collection. Neighbouring passages with the same anchor form a segment.
Equal segments are settled by their digests. Only segments that share an anchor but differ go on to
the sorting of their text before and after the anchor. Where too many do for one task, the digests of
their single strings are grouped instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.suffix_order import sort_suffixes
from martkit.session import work_dir

ANCHOR = 24
BLOCK_BYTES = 1 << 20
SORTED_ROWS = 50_000
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.uint64((1 << 24) - 1)


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` (16 + 8) bytes from each position on."""
    step, size, kept = _CODES[data], 1, None
    while size < 16:
        step = step[:-size] * _CODES[size] + step[size:]
        size *= 2
        kept = step if size == 8 else kept
    mixed = step[:len(data) - ANCHOR + 1] * _CODES[17] + kept[16:]
    return (mixed ^ (mixed >> np.uint64(29))) * _CODES[19]


def segments(texts: list[bytes], length: int):
    """Segments of some texts as arrays ``row, start, count, offset, anchor, content``.

    ``count`` strings of ``length`` bytes begin at ``start`` and the positions after it; their common
    anchor lies ``offset`` bytes after ``start``. ``anchor`` and ``content`` are hashes of the anchor
    and of all bytes the segment covers.
    """
    found, block, size = [], [], 0
    for row, text in enumerate(texts):
        for begin in range(0, max(len(text) - length + 1, 0), BLOCK_BYTES):
            part = text[begin:begin + BLOCK_BYTES + length - 1]
            block.append((row, begin, part))
            size += len(part)
            if size >= BLOCK_BYTES:
                found.append(_block_segments(block, length))
                block, size = [], 0
    if block:
        found.append(_block_segments(block, length))
    if not found:
        return [np.zeros(0, np.int64)] * 6
    return [np.concatenate(column) for column in zip(*found)]


def _block_segments(block: list[tuple], length: int):
    data = b"".join(part for _, _, part in block)
    hashes = _anchor_hashes(np.frombuffer(data, np.uint8))
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width, size = length - ANCHOR + 1, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if width > size:
        least = np.minimum(least[:size - width], least[width - size:])
    anchor = (least & _PLACE).astype(np.int64)
    sizes = np.array([len(part) for _, _, part in block])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(block)), sizes)[:len(anchor)]
    inside = np.arange(len(anchor)) + length <= ends[owner]
    fresh = np.append(True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]) | (owner[1:] != owner[:-1]))
    starts = np.flatnonzero(fresh)
    counts = np.diff(np.append(starts, len(anchor)))
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    digest = xxhash.xxh3_64_intdigest
    content = np.array([digest(data[s:e]) for s, e in zip(starts.tolist(), (starts + counts + length - 1).tolist())], np.uint64)
    part, at = owner[starts], anchor[starts]
    shift = np.array([begin for _, begin, _ in block]) - (ends - sizes)
    return (np.array([row for row, _, _ in block])[part], starts + shift[part], counts, at - starts,
            hashes[at].view(np.int64), content.view(np.int64))


_SEGMENT = "key long, tie long, start int, count int, offset int, place long, content long, seen boolean"


def _find_segments(docs: DataFrame, length: int) -> DataFrame:
    """Segments of all texts. Of equal ones met together only the earliest is not yet ``seen``."""
    def find(batches):
        for batch in batches:
            columns = [batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary()).to_pylist()]
            rows = sorted({(key, tie): text for key, tie, text in zip(*columns)}.items())
            row, start, count, offset, anchor, content = segments([text for _, text in rows], length)
            if not len(row):
                continue
            seen = np.ones(len(row), bool)
            seen[np.unique(anchor * 31 + content, return_index=True)[1]] = False
            # Seen segments that follow each other become one.
            first = np.append(True, ~seen[1:] | ~seen[:-1] | (row[1:] != row[:-1]))
            at = np.flatnonzero(first)
            count = np.add.reduceat(count, at)
            place = np.where(seen, _CODES[3].view(np.int64) * (row * 1_000_003 + start) + anchor, anchor)
            keys = np.array([key for key, _ in rows], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[row[at], 0]), pa.array(keys[row[at], 1]), pa.array(start[at], pa.int32()),
                 pa.array(count, pa.int32()), pa.array(offset[at], pa.int32()), pa.array(place[at]),
                 pa.array(content[at]), pa.array(seen[at])], names=[f.split()[0] for f in _SEGMENT.split(", ")])
    return docs.select("key", "tie", "text").mapInArrow(find, _SEGMENT)


_CONTEXT = "place long, key long, tie long, start int, count int, offset int, before binary, after binary"


def _contexts(marked: DataFrame, length: int) -> DataFrame:
    """Text before (reversed) and after the anchor of every segment that must be compared."""
    def cut(batches):
        for batch in batches:
            rows = []
            for key, tie, text, parts in zip(*(batch.column(i) for i in range(4))):
                data = text.cast(pa.binary()).as_py()
                for part in parts.as_py() or ():
                    if part["place"] is not None and not part["crowded"]:
                        start, middle = part["start"], part["start"] + part["offset"]
                        rows.append((part["place"], key.as_py(), tie.as_py(), start, part["count"], part["offset"],
                                     data[start:middle][::-1], data[middle:start + part["count"] - 1 + length]))
            yield from _batches(rows, _CONTEXT)
    return marked.select("key", "tie", "text", "parts").mapInArrow(cut, _CONTEXT)


def _late_strings(marked: DataFrame, length: int) -> DataFrame:
    """Strings ``key, tie, start, count`` of the segments in ``parts`` that begin earlier in another one.

    Every string is a row of its own, so no task holds all the segments of an anchor.
    """
    schema = "string binary, key long, tie long, start int"

    def cut(batches):
        digest = xxhash.xxh3_128_digest
        for batch in batches:
            for key, tie, text, parts in zip(*(batch.column(i) for i in range(4))):
                data = text.cast(pa.binary()).as_py()
                for part in parts.as_py():
                    yield from _batches([(digest(data[at:at + length]), key.as_py(), tie.as_py(), at)
                                         for at in range(part["start"], part["start"] + part["count"])], schema)
    strings = marked.select("key", "tie", "text", "parts").mapInArrow(cut, schema)
    at = F.struct("key", "tie", "start")
    firsts = strings.groupBy("string").agg(F.min(at).alias("first"))
    return strings.join(firsts, "string").where(at != F.col("first")).select("key", "tie", "start", F.lit(1).alias("count"))


def _batches(rows: list[tuple], schema: str):
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    for begin in range(0, len(rows), 20_000):
        columns = zip(*rows[begin:begin + 20_000])
        yield pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)],
                                         names=[name for name, _ in fields])


def _compare(contexts: DataFrame, length: int) -> DataFrame:
    """Runs ``key, tie, start, count`` of strings that begin earlier in another compared segment."""
    def compare(batches):
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            if len(waiting) >= SORTED_ROWS:
                places = waiting["place"].to_numpy()
                whole = int(np.searchsorted(places, places[-1]))
                if whole:
                    yield from earlier_strings(waiting.slice(0, whole), length)
                    waiting = waiting.slice(whole)
        if waiting is not None and len(waiting):
            yield from earlier_strings(waiting, length)
    return contexts.repartition("place").sortWithinPartitions("place").mapInArrow(compare, "key long, tie long, start int, count int")


def earlier_strings(rows: pa.Table, length: int):
    """Compare segments that share anchors, string by string.

    Two segments hold the same string with l bytes before the anchor if their text agrees for l
    bytes back from the anchor and for the rest of the length after it. Sorting either side once
    gives, for every l, groups that agree that far.
    """
    key, tie, start, count, offset = (rows[c].to_numpy() for c in ("key", "tie", "start", "count", "offset"))
    after, after_shared = sort_suffixes(rows["after"].to_pylist(), length)
    before, before_shared = sort_suffixes(rows["before"].to_pylist(), length)
    middle = start + offset
    by_place = np.lexsort((middle, tie, key))
    moved = np.append(False, np.any([c[by_place][1:] != c[by_place][:-1] for c in (key, tie, middle)], axis=0))
    rank = np.empty(len(key), np.int64)
    rank[by_place] = np.cumsum(moved)
    late = np.zeros((len(key), length - ANCHOR + 3), np.int8)
    group = np.empty((2, len(key)), np.int64)
    for back in range(length - ANCHOR + 1):
        group[0, after] = np.append(0, np.cumsum(after_shared < length - back))
        group[1, before] = np.append(0, np.cumsum(before_shared < back))
        active = np.flatnonzero((offset - count < back) & (back <= offset))
        if len(active) < 2:
            continue
        both = group[0, active] * len(key) + group[1, active]
        order = np.lexsort((rank[active], both))
        both, ranks = both[order], rank[active][order]
        firsts = np.flatnonzero(np.append(True, both[1:] != both[:-1]))
        earliest = np.repeat(ranks[firsts], np.diff(np.append(firsts, len(both))))
        late[active[order[ranks > earliest]], back + 1] = 1
    edges = np.diff(late, axis=1)
    (row, begin), end = np.nonzero(edges == 1), np.nonzero(edges == -1)[1]
    yield pa.RecordBatch.from_arrays(
        [pa.array(key[row]), pa.array(tie[row]), pa.array(middle[row] - end + 1, pa.int32()), pa.array(end - begin, pa.int32())],
        names=["key", "tie", "start", "count"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100,
                   sorted_rows: int = SORTED_ROWS) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also begins earlier.

    Earlier means in a row with a smaller integer key, or further ahead in the same text; strings are
    judged on the input and may overlap. Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept`` (the remaining UTF-8 bytes) for every row.

    Null texts are empty. Rows with the same key and text are one document and get the same result;
    different texts with one key are ordered by a hash. A null key comes before all others. Other
    columns are ignored. At most ``sorted_rows`` different segments of one anchor are sorted in a task.
    """
    if not ANCHOR + 8 <= length <= 1 << 12:
        raise ValueError(f"length must be between {ANCHOR + 8} and {1 << 12}")
    content = F.coalesce(text, F.lit(""))
    placed = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-2 ** 63)).alias("key"),
                         F.xxhash64(content).alias("tie"), content.alias("text"))
    at = F.struct("key", "tie", "start")
    same = Window.partitionBy("place", "content").orderBy("key", "tie", "start")
    anchored = Window.partitionBy("place")
    judged = _find_segments(placed, length).select(
        "*", (F.col("seen") | (F.first(at).over(same) != at)).alias("repeated")).select(
        "*", (F.min("content").over(anchored) != F.max("content").over(anchored)).alias("disputed"),
        (F.count(F.when(~F.col("repeated"), 1)).over(anchored) > sorted_rows).alias("crowded"))
    part = F.struct("start", "count", "offset", F.when(~F.col("repeated"), F.col("place")).alias("place"), "crowded")
    folder = work_dir(docs.sparkSession, "repeats")
    judged.where("repeated or disputed").groupBy("key", "tie").agg(F.collect_list(part).alias("parts")).write.parquet(folder)
    parts = docs.sparkSession.read.parquet(folder)

    marked = placed.join(parts, ["key", "tie"], "left")
    late = _compare(_contexts(marked, length), length)
    crowded = parts.select("key", "tie", F.filter("parts", lambda p: p["crowded"] & p["place"].isNotNull()).alias("parts")).where(
        F.size("parts") > 0)
    if not crowded.isEmpty():
        late = late.unionByName(_late_strings(placed.join(crowded, ["key", "tie"]), length))
    found = late.groupBy("key", "tie").agg(
        F.collect_list(F.struct("start", "count")).alias("more"))

    @F.arrow_udf("struct<n_removed: long, n_spans: long, kept: binary>")
    def cut(texts: pa.Array, parts: pa.Array, more: pa.Array) -> pa.Array:
        rows = []
        for data, *found in zip(texts.cast(pa.binary()), parts, more):
            data = data.as_py()
            runs = [(p["start"], p["start"] + p["count"] - 1 + length) for group in found
                    for p in group.as_py() or () if p.get("place") is None]
            kept, end, spans = [], 0, 0
            for low, high in sorted(runs):
                if low > end or not spans:
                    kept.append(data[end:low])
                    spans += 1
                end = max(end, high)
            kept = b"".join([*kept, data[end:]])
            rows.append({"n_removed": len(data) - len(kept), "n_spans": spans, "kept": kept})
        return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))
    return marked.join(found, ["key", "tie"], "left").select(
        F.nullif("key", F.lit(-2 ** 63)).alias(key), F.octet_length("text").cast("long").alias("n_bytes"),
        cut("text", "parts", "more").alias("cut")).select(key, "n_bytes", "cut.*")
