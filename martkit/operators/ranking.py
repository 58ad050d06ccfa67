"""Yearly ranking, growth and top-k building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.scalar import percent_change


def dense_rank_within(df: DataFrame, partition_col: str, value_col: str, rank_col: str = "Rank") -> DataFrame:
    """Dense rank of ``value_col`` (largest first) within each ``partition_col`` value.

    Meant for aggregated rows (one per group and year), so each window partition is small.
    """
    w = Window.partitionBy(partition_col).orderBy(F.col(value_col).desc())
    return df.withColumn(rank_col, F.dense_rank().over(w).cast("int"))


def growth_over(df: DataFrame, entity_cols, order_col: str, value_col: str,
                prev_col: str = "Prev_Year_Export", growth_col: str = "YoY_Growth_Percent") -> DataFrame:
    """Add the previous row's value per entity (ordered by ``order_col``; the latest earlier
    row, not necessarily the previous year) and the percent change to it."""
    w = Window.partitionBy(*entity_cols).orderBy(F.col(order_col))
    with_prev = df.withColumn(prev_col, F.lag(value_col).over(w))
    return with_prev.withColumn(growth_col, percent_change(value_col, prev_col))


def top_k(df: DataFrame, k: int, order) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k plus a merge
    (TakeOrderedAndProject), not a full sort."""
    return df.orderBy(*order).limit(k)


def top_one_by_total(df: DataFrame, name_col: str, value_col: str, out_value: str = "total_export_value") -> DataFrame:
    """The ``name_col`` value with the largest sum of ``value_col`` over all rows; a tie goes
    to the alphabetically smallest name."""
    totals = df.groupBy(name_col).agg(F.sum(F.col(value_col).cast("decimal(30,2)")).alias("_total"))
    best = top_k(totals, 1, [F.col("_total").desc(), F.col(name_col).asc()])
    return best.select(name_col, F.col("_total").cast("double").alias(out_value))


def preview_rows(df: DataFrame, order_by, n: int = 5, last: bool = False) -> DataFrame:
    """The first (or last) ``n`` rows in ``order_by`` order, as a top-n rather than a sort."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return top_k(df, n, [c.desc() if last else c.asc() for c in cols])
