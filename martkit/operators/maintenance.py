"""Row changes (update, delete) and file-layout rewrites (compaction, clustering) expressed as
DataFrame -> DataFrame steps; the caller commits the result as a new table version."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.sources.tables import stored

DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


def sample_keys(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """``n`` distinct values of ``key`` drawn without replacement, each equally likely, and the
    same for the same seed and input.

    Values are ordered by a seeded hash, which behaves as a random permutation but does not
    depend on partitioning or task order (unlike ``rand()``). The distinct step aggregates
    map-side, and the top ``n`` is taken per partition before the merge.
    """
    keys = df.select(key).distinct()
    return keys.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(n)


def key_list(keys: DataFrame, key: str) -> DataFrame:
    """The distinct keys as a join side, stored once so that a drawn sample is drawn once and the
    planner can choose the join by the list's true size."""
    return stored(keys.select(F.col(key).alias("_key")).distinct(), "key-list")


def rows_with_keys(df: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the key list (a semi join)."""
    return df.join(side, df[key] == side["_key"], "left_semi")


def update_by_keys(df: DataFrame, side: DataFrame, key: str, assignments: dict) -> DataFrame:
    """Apply ``assignments`` (column -> Column or value) to rows whose ``key`` is in the key list
    ``side`` (see :func:`key_list`); every copy of a matching row changes, nothing is added or
    removed."""
    side = side.withColumn("_hit", F.lit(True))
    joined = df.join(side, df[key] == side["_key"], "left")
    hit = F.col("_hit").isNotNull()
    changes = {c: F.when(hit, v if isinstance(v, F.Column) else F.lit(v)).otherwise(F.col(c))
               for c, v in assignments.items()}
    return joined.withColumns(changes).select(*df.columns)


def update_where(df: DataFrame, condition, assignments: dict) -> DataFrame:
    """Apply ``assignments`` where ``condition`` is true; a NULL condition changes nothing."""
    cond = F.coalesce(condition, F.lit(False))
    changes = {c: F.when(cond, v if isinstance(v, F.Column) else F.lit(v)).otherwise(F.col(c))
               for c, v in assignments.items()}
    return df.withColumns(changes)


def delete_where(df: DataFrame, condition) -> DataFrame:
    """Remove rows where ``condition`` is true; a NULL condition keeps the row."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def rows_per_file(files: DataFrame, target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> int:
    """Rows that fill about ``target_bytes`` of Parquet, from a file listing (file_size, rows)."""
    totals = files.agg(F.sum("file_size").alias("bytes"), F.sum("rows").alias("rows")).first()
    if not totals["rows"]:
        return 1
    return max(1, int(target_bytes * totals["rows"] / max(1, totals["bytes"])))


def _row_hash(df: DataFrame) -> F.Column:
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def files_wanted(files: DataFrame, partition_cols, target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> DataFrame:
    """One row per partition of a file listing: ``_files``, the fewest files of at most
    ``target_bytes`` that hold it, and ``_rows``, the rows of each."""
    sizes = files.groupBy(*partition_cols).agg(F.sum("file_size").alias("_bytes"), F.sum("rows").alias("_all"))
    wanted = F.greatest(F.lit(1), F.ceil(F.col("_bytes") / F.lit(target_bytes)))
    return sizes.select(*partition_cols, wanted.alias("_files"), F.ceil(F.col("_all") / wanted).alias("_rows"))


def compact(df: DataFrame, partition_cols, wanted: DataFrame, tasks: int) -> DataFrame:
    """Lay rows out for a compacting rewrite: the rows of a partition are dealt to as many tasks
    as it wants files (see :func:`files_wanted`), whatever number of files they come from."""
    hashed = df.withColumn("_hash", _row_hash(df))
    same = [hashed[c].eqNullSafe(wanted[c]) for c in partition_cols]
    part = F.pmod(F.col("_hash"), F.coalesce("_files", F.lit(1)))
    dealt = hashed.join(wanted, reduce(and_, same), "left").select(*[hashed[c] for c in df.columns], part.alias("_part"))
    return dealt.repartition(tasks, *partition_cols, "_part").drop("_part")


def cluster_by(df: DataFrame, partition_cols, cluster_col: str, total_bytes: int, max_rows_per_file: int,
               target_bytes: int = DEFAULT_TARGET_FILE_BYTES, min_tasks: int = 1) -> DataFrame:
    """Range-partition on (partition columns, cluster column) and sort within tasks, so the
    files of each partition cover ranges of ``cluster_col`` that do not overlap.

    The number of ranges is ``ceil(total_bytes / target)`` but at least ``min_tasks`` (so a
    small table is still written in parallel). A value whose rows alone exceed
    ``max_rows_per_file`` in a partition would force one oversized file and one overloaded
    task; such hot values get a salt as the last range key, so their rows are spread over
    several files that each hold that single value. Every other value stays in one file.
    """
    n = max(1, min_tasks, math.ceil(total_bytes / target_bytes))
    group = [*partition_cols, cluster_col]
    hot = stored(df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
                 .filter(F.col("_n") > max_rows_per_file)
                 .select(*group, F.ceil(F.col("_n") / F.lit(max_rows_per_file)).alias("_split")), "oversized-values")
    salted = df.join(hot, group, "left").withColumn(
        "_tie", F.when(F.col("_split").isNotNull(), F.pmod(_row_hash(df), F.col("_split"))).otherwise(F.lit(0)))
    keys = [F.col(c) for c in (*group, "_tie")]
    ranged = salted.repartitionByRange(n, *keys)
    return ranged.sortWithinPartitions(*keys).select(*df.columns)
