"""Data-quality reports and gates.

Reports are single aggregations over the input (one scan, partial aggregation before any
shuffle). Gates return ``(check, observed, passed)`` rows; :func:`raise_on_failure` turns a
failed gate into an error after the rows exist.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from martkit.functions.scalar import any_null


class QualityGateError(RuntimeError):
    """Raised when a quality gate fails; the message lists the failed checks."""


def _stack(df_one_row: DataFrame, names, value_cols, key_name: str = "column_name") -> DataFrame:
    """Turn one wide row (``<name>__<value>`` columns) into one row per name."""
    rows = []
    for i, n in enumerate(names):
        rows.append(F.struct(
            F.lit(n).alias(key_name), F.lit(i + 1).alias("_pos"),
            *[F.col(f"`{n}__{v}`").alias(v) for v in value_cols]))
    return (df_one_row.select(F.explode(F.array(*rows)).alias("_r"))
            .select("_r.*"))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column: NULL, or NaN in a floating-point column."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"{f.name}__missing"))
    wide = df.agg(*aggs)
    return _stack(wide, df.columns, ["missing"]).select("column_name", "missing")


def schema_report(df: DataFrame) -> DataFrame:
    """Name, SQL type name, 1-based position and non-NULL count of every column."""
    wide = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"{c}__non_null") for c in df.columns])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stacked = _stack(wide, df.columns, ["non_null"])
    type_map = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
    return stacked.select(
        "column_name",
        type_map[F.col("column_name")].alias("data_type"),
        F.col("_pos").cast("int").alias("position"),
        F.col("non_null").cast("bigint").alias("non_null"),
    )


def duplicate_row_stats(df: DataFrame) -> DataFrame:
    """One row: ``rows``, ``distinct_rows`` (whole rows, NULL equal to NULL) and
    ``duplicate_rows`` (copies beyond the first). Groups of copies are collapsed map-side,
    so even a row repeated a billion times costs one partial count per task."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    out = groups.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return out.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
    )


def duplicate_key_groups(df: DataFrame, keys) -> DataFrame:
    """One row: ``duplicate_key_groups`` (keys held by two or more rows, NULL equal to NULL)
    and ``duplicate_rows`` (rows beyond the first in those keys)."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_key_groups"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1)), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def rows_with_nulls(df: DataFrame, cols) -> DataFrame:
    """Rows with a NULL in any of ``cols``, unchanged."""
    return df.filter(any_null(cols))


def violation_count(df: DataFrame, predicate, name: str = "violations") -> DataFrame:
    """One row counting rows for which ``predicate`` is true."""
    return df.agg(F.count_if(predicate).cast("bigint").alias(name))


def gate(check: str, observed: F.Column, passed: F.Column) -> F.Column:
    return F.struct(F.lit(check).alias("check"), observed.cast("bigint").alias("observed"), passed.alias("passed"))


def gate_rows(one_row: DataFrame, gates) -> DataFrame:
    """``gates`` is a list of ``(check, observed_col, passed_fn)`` evaluated on a one-row
    DataFrame; returns one ``(check, observed, passed)`` row per gate."""
    structs = [gate(name, F.col(col), fn(F.col(col))) for name, col, fn in gates]
    return one_row.select(F.explode(F.array(*structs)).alias("_g")).select("_g.*")


def union_all(dfs) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def raise_on_failure(gates: DataFrame, what: str = "quality gates") -> None:
    """Raise :class:`QualityGateError` when a gate row has ``passed`` false.

    Only the failed rows (bounded by the number of gates) reach the driver.
    """
    failed = gates.filter(~F.col("passed")).select("check", "observed").collect()
    if failed:
        detail = ", ".join(f"{r['check']} (observed {r['observed']})" for r in failed)
        raise QualityGateError(f"{what} failed: {detail}")
