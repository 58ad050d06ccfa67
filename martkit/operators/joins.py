"""Star joins between a fact and its reference lists.

No broadcast hints: the reference lists are read straight from Parquet, so the planner knows
their size and broadcasts them when they are under ``spark.sql.autoBroadcastJoinThreshold``,
and AQE re-checks with run-time sizes. A list that outgrows the threshold falls back to a
shuffle join instead of failing a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_flags(fact: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: true when the fact's ``key`` equals no ``dim`` key exactly
    (NULL keys are orphans). Rows are neither added nor removed."""
    keys = dim.select(F.col(key).alias(f"_{flag}_key")).distinct().withColumn(f"_{flag}_hit", F.lit(True))
    joined = fact.join(keys, fact[key] == keys[f"_{flag}_key"], "left")
    return joined.withColumn(flag, F.col(f"_{flag}_hit").isNull()).drop(f"_{flag}_key", f"_{flag}_hit")


def orphan_keys(fact: DataFrame, dim: DataFrame, key: str, dimension: str) -> DataFrame:
    """One row: ``dimension``, ``orphan_rows`` (fact rows whose key matches no dim key, NULL
    included, repeats counted) and ``orphan_codes`` (distinct non-NULL unmatched keys)."""
    unmatched = fact.select(key).join(dim.select(key), key, "left_anti")
    return unmatched.agg(
        F.lit(dimension).alias("dimension"),
        F.count(F.lit(1)).alias("orphan_rows"),
        F.count_distinct(F.col(key)).alias("orphan_codes"),
    )


def attach_dimension(fact: DataFrame, dim: DataFrame, key: str, columns) -> DataFrame:
    """Inner join on ``key``: the listed dimension columns replace the fact's own, and facts
    whose key is not in the dimension drop out."""
    fact_cols = [c for c in fact.columns if c not in set(columns)]
    return fact.select(*fact_cols).join(dim.select(key, *columns), key, "inner")
