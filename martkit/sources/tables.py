"""Readers and writers for Parquet tables kept as one folder (or file) per table name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from martkit.session import work_dir


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_source(folder: str, name: str) -> str:
    """Path from which a stream reads input table ``name``, be it one file or a folder of files.

    It is a pattern that matches only that table, as streams do not take the path of a single file.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read a table written by :func:`overwrite_table` (by path under ``root``)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_table_or_none(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """Read a table (Parquet by default), or return ``None`` when the path does not exist yet."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.format(fmt).load(path)
        df.schema  # resolves the file listing now, so a missing path raises here
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def overwrite_table(df: DataFrame, root: str, name: str, partition_by=None) -> str:
    """Create or replace table ``name`` under ``root`` (schema included) and return its path.

    The writer must not read from the same path; callers write each run somewhere new or
    read a different table.
    """
    path = table_path(root, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result to a new folder of the shared work folder and read it back.

    The planner then knows its true size, so it broadcasts the result in joins when it is small
    and shuffles it when it is not.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str, partition_by=None) -> str:
    """Append a batch to a Parquet table; repeated rows are kept."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def create_typed_table(spark: SparkSession, name: str, ddl: str, path: str, partition_by=()) -> None:
    """Register Parquet table ``name`` with declared column types at ``path`` in the session
    catalog, if it does not exist yet. Loads then go through :func:`truncate_reload`, which
    keeps the declared schema."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{parts} LOCATION '{path}'")


def truncate_reload(df: DataFrame, name: str) -> None:
    """Replace every row of catalog table ``name`` with ``df``, binding columns by the table's
    declared order and types (ANSI casts: a value that does not fit fails the load)."""
    target = df.sparkSession.table(name).schema
    typed = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in target.fields])
    typed.write.insertInto(name, overwrite=True)
