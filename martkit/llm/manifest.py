"""Merkle manifest of a dataset: one digest vouches for all rows, and a short proof for any single one.

Rows are the leaves. They are numbered within their part of the dataset, every eight consecutive
digests are hashed into one until a part has a single digest, and the parts' digests are joined in
the same way. Each inner node is kept as a record ``digest, children`` that its digest finds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import work_dir

# Children of a node. A leaf's place in the tree is written with one digit of this base per level.
FANOUT = 8
SIBLINGS = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row in hexadecimal: each value is its UTF-8 byte count, a colon and its text; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


@dataclass
class Manifest:
    """A stored tree. ``leaves`` has ``row`` (a leaf's columns), ``leaf``, ``subroot`` and ``path``, the
    digits that lead from the root to the leaf; ``nodes`` has the records ``digest, children``."""

    root: str | None
    leaves: DataFrame
    nodes: DataFrame | None


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Store ``rows`` sorted by ``order`` and number them from 0 in column ``place``.

    Rows are sorted in ranges, so no task sees them all; only the ranges' sizes are summed in one place.
    """
    root = work_dir(rows.sparkSession, "numbered")
    offset = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .select("*", F.spark_partition_id().alias("range_no"), offset.alias("offset")).write.parquet(root))
    stored = rows.sparkSession.read.parquet(root)
    sizes = stored.groupBy("range_no").agg(F.count("*").alias("size"))
    before = sizes.select("range_no", (F.sum("size").over(Window.orderBy("range_no")) - F.col("size")).alias("before"))
    return stored.join(before, "range_no").select(*rows.columns, (F.col("before") + F.col("offset")).alias("place"))


def _digits(number: Column, count: Column) -> Column:
    """Digits of a place among ``count`` leaves, as many as the tree over them has levels."""
    digits = lambda n: F.conv(n.cast("string"), 10, FANOUT)
    return F.when(count > 1, F.lpad(digits(number), F.length(digits(count - 1)), "0")).otherwise("")


def _grow(nodes: DataFrame, folder: str) -> DataFrame:
    """Store the levels over ``tree, place, size, digest`` and return each tree's last digest.

    ``size`` is the number of nodes that the tree has on its level.
    """
    spark, level, tops = nodes.sparkSession, 0, []
    most = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        tops.append(nodes.where("size = 1").select("tree", "digest"))
        if most <= 1:
            break
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))
        above = (nodes.where("size > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"))
                 .agg(F.max("size").alias("size"), run["digest"].alias("children")))
        path = f"{folder}/level={level}"
        above.select("tree", "place", F.ceil(F.col("size") / FANOUT).alias("size"),
                     F.sha2(F.array_join("children", ""), 256).alias("digest"), "children").write.parquet(path)
        nodes, most, level = spark.read.parquet(path), -(-most // FANOUT), level + 1
    out = tops[0]
    for top in tops[1:]:
        out = out.unionByName(top)
    return out


def build_manifest(rows: DataFrame, digest: str, part: str, order: str) -> Manifest:
    """Build the tree over ``rows``, whose column ``digest`` holds each row's digest.

    Leaves ascend by ``order`` within each value of ``part``, and parts ascend too; nulls come first, and
    rows with the same key are ordered by digest. A part of one row is its own subtree. All other columns
    are carried along in ``row`` and may have any names. An empty table has no root and no leaves.
    """
    spark = rows.sparkSession
    folder = work_dir(spark, "manifest")
    leaves = numbered(rows.select(F.struct("*").alias("row"), F.col(part).alias("part"), F.col(order).alias("key"),
                                  F.col(digest).alias("leaf")), "part", "key", "leaf")
    parts = numbered(leaves.groupBy("part").agg(F.min("place").alias("first"), F.count("*").alias("size")), "part") \
        .withColumnRenamed("place", "tree")
    n_parts = parts.count()
    placed = leaves.join(parts, leaves["part"].eqNullSafe(parts["part"])).select(
        "row", "leaf", "tree", (F.col("place") - F.col("first")).alias("place"), "size")
    tops = _grow(placed.select("tree", "place", "size", F.col("leaf").alias("digest")), f"{folder}/parts")
    tops.write.parquet(f"{folder}/tops")
    tops = spark.read.parquet(f"{folder}/tops")
    last = _grow(tops.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(n_parts).alias("size"), "digest"),
                 f"{folder}/whole").first()
    path = F.concat(_digits(F.col("tree"), F.lit(n_parts)), _digits(F.col("place"), F.col("size")))
    found = placed.join(tops.withColumnRenamed("digest", "subroot"), "tree").select("row", "leaf", "subroot", path.alias("path"))
    nodes = None
    for name, built in (("parts", placed.where("size > 1").limit(1).count()), ("whole", n_parts > 1)):
        if built:
            level = spark.read.parquet(f"{folder}/{name}").select("digest", "children")
            nodes = level if nodes is None else nodes.unionByName(level)
    return Manifest(last and last["digest"], found, nodes)


def _beside(children: Column, place: Column) -> Column:
    """The children before and after the one at ``place``, each side joined."""
    joined = lambda start, length: F.array_join(F.slice(children, start, length), "")
    return F.struct(joined(F.lit(1), place).alias("left"), joined(place + 2, F.size(children)).alias("right"))


def prove(manifest: Manifest, wanted: DataFrame | None = None) -> DataFrame:
    """Proofs of the leaves ``wanted`` (rows of ``manifest.leaves``; all when left out).

    Adds ``siblings`` to them: per level, from the leaf up to the root, the digests to the left and right
    of the leaf's own branch. Requests go down from the root by their paths' digits. Those that share
    the start of a path share the lookups, so the root is looked up once, however many ask.
    """
    wanted = manifest.leaves if wanted is None else wanted
    none = F.array().cast(SIBLINGS)
    if manifest.nodes is None:
        return wanted.withColumn("siblings", none)
    spark = wanted.sparkSession
    folder = work_dir(spark, "proofs")
    asked = wanted.withColumn("above", F.expr("left(path, length(path) - 1)")).withColumn("turn", F.right("path", F.lit(1)))
    asked.select("above").distinct().write.parquet(f"{folder}/asked")
    paths = spark.read.parquet(f"{folder}/asked")
    deepest = paths.agg(F.max(F.length("above"))).first()[0] or 0
    nodes = manifest.nodes.dropDuplicates(["digest"])
    at = spark.range(1).select(F.lit("").alias("above"), F.lit(manifest.root).alias("digest"), none.alias("passed"))
    for level in range(deepest + 1):
        at.join(nodes, "digest").select("above", "passed", "children").write.parquet(f"{folder}/visited/level={level}")
        visited = spark.read.parquet(f"{folder}/visited/level={level}")
        turns = visited.select("above", "passed", "children", F.posexplode("children").alias("place", "digest"))
        onward = turns.select(F.concat("above", F.conv(F.col("place").cast("string"), 10, FANOUT)).alias("above"), "digest",
                              F.array_append("passed", _beside(F.col("children"), F.col("place"))).alias("passed"))
        going = paths.where(F.length("above") > level).select(F.substring("above", 1, level + 1).alias("above")).distinct()
        at = onward.join(going, "above", "left_semi")
    visited = spark.read.parquet(f"{folder}/visited").drop("level")
    place = F.conv("turn", FANOUT, 10).cast("int")
    siblings = F.reverse(F.array_append("passed", _beside(F.col("children"), place)))
    return asked.join(visited, "above").select(*wanted.columns, siblings.alias("siblings"))


def proof_text(siblings: Column) -> Column:
    """All digests of a proof joined, from the leaf's level up, left to right."""
    return F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), "")


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf's digest and its proof lead to. It differs from the manifest's if the row was changed."""
    return F.aggregate(siblings, leaf, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))
