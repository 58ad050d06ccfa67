"""Cleaning steps: column checks, required-value filters, typing, null filling and
deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.scalar import all_not_null


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs; the message names them."""


def check_columns(df: DataFrame, expected, table: str = "input") -> DataFrame:
    """Fail when any expected column is absent (names compared exactly); extra columns pass."""
    present = set(df.columns)
    missing = [c for c in expected if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} is missing required column(s): {', '.join(missing)}")
    return df


def project_columns(df: DataFrame, columns) -> DataFrame:
    """Select, reorder and rename: ``columns`` holds names or ``(source, target)`` pairs."""
    exprs = []
    for c in columns:
        if isinstance(c, tuple):
            exprs.append(F.col(c[0]).alias(c[1]))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def drop_null_required(df: DataFrame, cols) -> DataFrame:
    """Keep rows whose ``cols`` are all non-NULL."""
    return df.filter(all_not_null(cols))


def filter_lower_bound(df: DataFrame, col: str, bound, inclusive: bool = True) -> DataFrame:
    """Keep rows with ``col >= bound`` (or ``>`` when not inclusive); NULL is dropped."""
    c = F.col(col)
    return df.filter(c >= bound if inclusive else c > bound)


def cast_columns(df: DataFrame, types: dict) -> DataFrame:
    """Cast columns to the given SQL types (ANSI: malformed values raise)."""
    return df.withColumns({name: F.col(name).cast(t) for name, t in types.items()})


def column_mean(df: DataFrame, col: str):
    """Mean of the non-NULL values of ``col`` as a Python number (one-row aggregate), or None."""
    return df.agg(F.avg(col)).first()[0]


def fill_null_mean(df: DataFrame, col: str, cast_to: str = "bigint") -> DataFrame:
    """Replace NULL in ``col`` with the column mean truncated toward zero, then cast.

    The mean is one aggregate row; it reaches the plan as a literal, so the fill is a
    narrow projection with no join. An all-NULL column stays NULL.
    """
    mean = column_mean(df, col)
    filled = F.col(col) if mean is None else F.coalesce(F.col(col), F.lit(int(mean)))
    return df.withColumn(col, filled.cast(cast_to))


def fill_null_constant(df: DataFrame, values: dict) -> DataFrame:
    """Replace NULLs with constants per column."""
    return df.fillna(values)


def dedup_by_key(df: DataFrame, keys, keep_min) -> DataFrame:
    """One row per key (NULL equals NULL); the other ``keep_min`` columns keep their smallest
    value, so the result does not depend on partitioning or task order.

    The aggregation is partial on the map side, so a key held by many rows is collapsed
    before the shuffle.
    """
    return df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in keep_min])


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates; a column missing from a table reads as
    NULL there."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
