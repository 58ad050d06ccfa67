"""A partitioned Parquet table kept as numbered, readable versions.

Layout under ``root``::

    _versions/v=<n>/part-*.json    one manifest row per version: version, operation, rows,
                                   columns (table column order) and segments
    segments/<n>/<partition dirs>/part-*.parquet

A version's rows are the union of its segments. A segment entry names a data folder and the
partitions of that folder a later change has superseded (``skip``); readers filter those out
on the partition columns, so Spark prunes their files without opening them.

- An append writes a segment holding only the new rows.
- A change (update, delete) rewrites only the partitions holding rows it changes: their rows
  are read, changed and written as a new segment, and the older segments skip them. Updating a
  few keys of a huge table costs the size of the few partitions that hold them.
- A rewrite (compaction, clustering) writes the whole table as one new segment.

Old segments are never modified, so every earlier version stays readable and a job can read
one version while it writes the next. Limits: one writer at a time (a second writer committing
the same version number fails, because manifests are written in error-if-exists mode); a
version is visible once its manifest exists, and a run that stops before writing the manifest
leaves an unlisted segment that readers ignore.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.sources.tables import read_table_or_none

MANIFEST_SCHEMA = ("version int, operation string, rows bigint, columns array<string>, schema string, "
                   "segments array<struct<path: string, skip: array<string>>>")


class VersionedTable:
    """Open the table at ``root``; ``new=True`` starts a table known to have no versions yet
    (no storage lookup)."""

    def __init__(self, spark: SparkSession, root: str, partition_by=(), new: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = list(partition_by)
        # Manifests committed or read by this handle, by version number. A handle assumes it
        # is the only writer (see the module notes), so the cache stays current.
        self._cache: dict[int, dict] | None = {} if new else None

    # ------------------------------------------------------------ manifests

    def _manifests(self) -> DataFrame | None:
        return read_table_or_none(self.spark, f"{self.root}/_versions",
                                  schema=MANIFEST_SCHEMA + ", v int", fmt="json")

    def _load(self) -> dict[int, dict]:
        if self._cache is None:
            m = self._manifests()
            rows = [] if m is None else m.drop("v").collect()
            self._cache = {r["version"]: {**r.asDict(), "segments": [s.asDict() for s in r["segments"]]}
                           for r in rows}
        return self._cache

    def history(self, version: int | None = None) -> DataFrame:
        """One row per version, or only that of ``version``: version, operation, rows (read from
        the stored manifests)."""
        m = self._manifests()
        if m is None:
            return self.spark.createDataFrame([], "version int, operation string, rows bigint")
        rows = m.select("version", "operation", "rows")
        return rows if version is None else rows.filter(F.col("version") == version)

    def _manifest(self, version: int | None):
        known = self._load()
        if not known:
            return None
        return known[max(known)] if version is None else known.get(version)

    def latest_version(self) -> int | None:
        row = self._manifest(None)
        return None if row is None else row["version"]

    # ------------------------------------------------------------ reads

    def partition_key(self) -> Column:
        """The partition folder name of a row, e.g. 'country=US/order_date=2025-10-01'."""
        return F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in self.partition_by])

    def _segment(self, seg: dict, schema: str) -> DataFrame:
        # The version's schema: columns a segment lacks read as NULL, and a segment whose
        # partitions were all emptied (no data files) still reads as an empty table.
        df = self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(seg["path"])
        if seg.get("skip"):
            df = df.filter(~self.partition_key().isin(list(seg["skip"])))
        return df

    def _require(self, version: int | None) -> dict:
        row = self._manifest(version)
        if row is None:
            raise ValueError(f"{self.root} has no version {version if version is not None else ''}".strip())
        return row

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of ``version`` (latest when None), columns in table order. Columns added by a
        later append read as NULL in older segments."""
        row = self._require(version)
        frames = [self._segment(s, row["schema"]) for s in row["segments"]]
        df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
        return df.select(*row["columns"])

    def files(self, version: int | None = None) -> DataFrame:
        """One row per data file of ``version``: partition values, file_path, file_size, rows."""
        row = self._require(version)
        parts = [self._segment(s, row["schema"]).groupBy(*self.partition_by, F.col("_metadata.file_path").alias("file_path"),
                                          F.col("_metadata.file_size").alias("file_size"))
                 .agg(F.count(F.lit(1)).alias("rows")) for s in row["segments"]]
        return reduce(lambda a, b: a.unionByName(b), parts)

    def differing(self, version: int, other: int) -> DataFrame:
        """Rows of ``version`` without those in files that ``other`` reads too. Two versions differ only in
        these rows, so comparing them costs as much as was changed between them."""
        row, shared = self._require(version), {s["path"]: set(s.get("skip") or []) for s in self._require(other)["segments"]}
        frames = []
        for seg in row["segments"]:
            df = self._segment(seg, row["schema"])
            if seg["path"] in shared:
                # Partitions that only the other version has replaced.
                df = df.filter(self.partition_key().isin(sorted(shared[seg["path"]] - set(seg.get("skip") or []))))
            frames.append(df)
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames).select(*row["columns"])

    # ------------------------------------------------------------ writes

    def _commit(self, version: int, operation: str, rows: int, schema: StructType, segments) -> None:
        columns = schema.fieldNames()
        manifest = self.spark.createDataFrame(
            [(version, operation, rows, columns, schema.json(),
              [(s["path"], list(s.get("skip") or [])) for s in segments])],
            MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("error").json(f"{self.root}/_versions/v={version}")
        self._load()[version] = {"version": version, "operation": operation, "rows": rows, "columns": columns,
                                 "schema": schema.json(), "segments": [dict(s) for s in segments]}

    def schema(self, version: int | None = None) -> StructType:
        return StructType.fromJson(json.loads(self._require(version)["schema"]))

    def _next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def _write_segment(self, df: DataFrame, version: int, prepare=None, options=None) -> tuple[str, int]:
        path = f"{self.root}/segments/{version}"
        obs = Observation(f"segment_{version}")
        if prepare is not None:
            laid_out = prepare(df)
        elif self.partition_by:
            # Group rows by partition before writing so each directory gets few files;
            # adaptive execution splits directories that hold a large share of the rows.
            laid_out = df.hint("rebalance", *self.partition_by)
        else:
            laid_out = df
        # Counted after the layout step: range partitioning samples its input in a separate
        # job, which would count rows observed before it twice.
        observed = laid_out.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.mode("error").options(**(options or {}))
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)
        return path, obs.get["rows"]

    def overwrite(self, df: DataFrame, operation: str, prepare=None, options=None) -> int:
        """Commit ``df`` as the whole table of a new version. ``prepare`` may reshape the
        physical layout (repartition, sort) without changing rows; ``options`` go to the
        Parquet writer (for example ``maxRecordsPerFile``)."""
        version = self._next_version()
        path, rows = self._write_segment(df, version, prepare, options)
        self._commit(version, operation, rows, df.schema, [{"path": path, "skip": []}])
        return version

    def keep(self, operation: str) -> int:
        """Commit a version with the files of the latest one, for a change that finds nothing to do."""
        prev = self._require(None)
        self._commit(prev["version"] + 1, operation, prev["rows"], self.schema(), prev["segments"])
        return prev["version"] + 1

    def append(self, df: DataFrame, operation: str = "WRITE") -> int:
        """Commit a version made of the previous one plus the rows of ``df`` (whose columns may
        add to the table's)."""
        prev = self._manifest(None)
        if prev is None:
            return self.overwrite(df, operation)
        version = prev["version"] + 1
        path, rows = self._write_segment(df, version)
        old = self.schema(prev["version"])
        fields = {f.name: f for f in list(df.schema.fields) + list(old.fields)}
        if set(old.fieldNames()) <= set(df.columns):
            columns = list(df.columns)
        else:
            columns = old.fieldNames() + [c for c in df.columns if c not in old.fieldNames()]
        merged = StructType([fields[c] for c in columns])
        self._commit(version, operation, prev["rows"] + rows, merged,
                     list(prev["segments"]) + [{"path": path, "skip": []}])
        return version

    def change(self, touches, change, operation: str) -> int:
        """Commit a version in which ``change`` (DataFrame -> DataFrame, same columns) is applied
        to every partition holding a touched row; other partitions keep their files.
        ``touches`` is a predicate Column, or a function returning the touched rows of the
        current table (for example a semi join with a key list).

        The touched partitions are found with one aggregation over the partition columns (at
        most one row per partition reaches the driver); their rows are read, changed and
        written as a new segment, and the older segments skip those partitions.
        """
        prev = self._require(None)
        current = self.read()
        touched = touches(current) if callable(touches) else current.filter(F.coalesce(touches, F.lit(False)))
        keys = [r["_key"] for r in touched.select(self.partition_key().alias("_key")).distinct().collect()]
        version = prev["version"] + 1
        schema = self.schema(prev["version"])
        if not keys:
            return self.keep(operation)
        affected = current.filter(self.partition_key().isin(keys))
        # An action, not an observation: a map stage re-run after a lost executor would count
        # observed rows twice, while a count is exact (and reads only the touched partitions).
        replaced = affected.count()
        path, rows = self._write_segment(change(affected).select(*prev["columns"]), version)
        segments = [{"path": s["path"], "skip": sorted(set(s.get("skip") or []) | set(keys))}
                    for s in prev["segments"]]
        total = prev["rows"] - replaced + rows
        self._commit(version, operation, total, schema, segments + [{"path": path, "skip": []}])
        return version
