"""Descriptive statistics per numeric column, with exact or approximate quartiles.

Exact quartiles use linear interpolation between the sorted values at position
``(count - 1) * p`` (1, 2, 3, 4 give 1.75, 2.5, 3.25). They are found without sorting a whole
column in one task: approximate percentiles narrow each wanted rank to a value bracket, exact
counts confirm the bracket, and the bracket is narrowed again until it holds few enough rows to
rank inside one window partition. Only per-bracket figures (a few rows per column) reach the
driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def _as_double(df: DataFrame, c: str) -> F.Column:
    return F.col(f"`{c}`").cast("double")


def moments(df: DataFrame, cols) -> DataFrame:
    """count, mean, sample std, min and max per column over non-NULL, non-NaN values (one row
    per column, one scan)."""
    aggs = []
    for c in cols:
        x = _as_double(df, c)
        v = F.when(x.isNotNull() & ~F.isnan(x), x)
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__std"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("_pos"),
                     *[F.col(f"`{c}__{m}`").alias(m) for m in ("count", "mean", "std", "min", "max")])
            for i, c in enumerate(cols)]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def long_values(df: DataFrame, cols) -> DataFrame:
    """(column_name, v) for every non-NULL, non-NaN value of ``cols``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _as_double(df, c).alias("v")) for c in cols])
    out = df.select(F.explode(pairs).alias("_p")).select("_p.*")
    return out.filter(F.col("v").isNotNull() & ~F.isnan("v"))


def _rank_targets(counts: dict, probs):
    """{(column, rank)} needed for interpolation, and per (column, p) the (lo, hi, frac)."""
    needed, plan = set(), {}
    for name, n in counts.items():
        for p in probs:
            if n == 0:
                plan[(name, p)] = None
                continue
            pos = (n - 1) * p
            lo = int(math.floor(pos))
            hi = min(lo + 1, n - 1)
            plan[(name, p)] = (lo, hi, pos - lo)
            needed.update({(name, lo), (name, hi)})
    return needed, plan


def exact_quantiles(long_df: DataFrame, probs=QUARTILES, accuracy: int = 10000, grid: int = 1000,
                    max_bracket_rows: int = 200_000) -> DataFrame:
    """Exact interpolated quantiles per ``column_name`` of ``long_df`` (column_name, v).

    Returns one row per column_name with one column ``q<p*100>`` per probability.
    """
    spark = long_df.sparkSession
    counts = {r["column_name"]: r["n"] for r in long_df.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    needed, plan = _rank_targets(counts, probs)
    # Bracket per wanted rank: [low, high] holds it; `below` values lie under low; `inside` in it.
    state = {t: {"low": None, "high": None, "below": 0, "inside": counts[t[0]]} for t in needed}
    percents = [i / grid for i in range(grid + 1)]
    while True:
        wide = {t: s for t, s in state.items() if s["inside"] > max_bracket_rows}
        if not wide:
            break
        brackets = {}
        for t, s in wide.items():
            brackets.setdefault((t[0], s["low"], s["high"]), []).append(t)
        bdf = _bracket_frame(spark, brackets)
        grids = {r["_b"]: r["_g"] for r in _in_brackets(long_df, bdf).groupBy("_b")
                 .agg(F.percentile_approx("v", percents, accuracy).alias("_g")).collect()}
        proposals = {}
        for b, (key, members) in enumerate(brackets.items()):
            for t in members:
                s = state[t]
                r = t[1] - s["below"]
                lo_i = max(0, int(math.floor(r / s["inside"] * grid)) - 1)
                hi_i = min(grid, int(math.ceil((r + 1) / s["inside"] * grid)) + 1)
                proposals[t] = (grids[b][lo_i], grids[b][hi_i])
        checks = {}
        for t, (low, high) in proposals.items():
            checks.setdefault((t[0], low, high), []).append(t)
        cdf = _bracket_frame(spark, checks)
        counted = {r["_b"]: (r["below"], r["inside"]) for r in long_df.join(
            F.broadcast(cdf), "column_name").groupBy("_b").agg(
            F.count_if(F.col("v") < F.col("_low")).alias("below"),
            F.count_if((F.col("v") >= F.col("_low")) & (F.col("v") <= F.col("_high"))).alias("inside")).collect()}
        progressed = False
        for b, ((name, low, high), members) in enumerate(checks.items()):
            below, inside = counted.get(b, (0, 0))
            for t in members:
                if below <= t[1] < below + inside and inside < state[t]["inside"]:
                    state[t] = {"low": low, "high": high, "below": below, "inside": inside}
                    progressed = True
        if not progressed:
            break
    values = _values_at_ranks(long_df, state)
    rows = []
    for name in counts:
        out = [name]
        for p in probs:
            entry = plan[(name, p)]
            if entry is None:
                out.append(None)
                continue
            lo, hi, frac = entry
            a, b = values[(name, lo)], values[(name, hi)]
            out.append(a + frac * (b - a) if frac else a)
        rows.append(tuple(out))
    schema = "column_name string, " + ", ".join(f"q{int(p * 100)} double" for p in probs)
    return spark.createDataFrame(rows, schema)


def _bracket_frame(spark, brackets: dict) -> DataFrame:
    rows = [(b, key[0], key[1], key[2]) for b, key in enumerate(brackets)]
    return spark.createDataFrame(rows, "_b int, column_name string, _low double, _high double")


def _in_brackets(long_df: DataFrame, bdf: DataFrame) -> DataFrame:
    # The bracket list has a few rows per column (proven bound), so it is broadcast.
    joined = long_df.join(F.broadcast(bdf), "column_name")
    cond = (F.col("_low").isNull() | (F.col("v") >= F.col("_low"))) & \
           (F.col("_high").isNull() | (F.col("v") <= F.col("_high")))
    return joined.filter(cond)


def _values_at_ranks(long_df: DataFrame, state: dict) -> dict:
    """Value at each wanted rank, ranking only the rows of its (narrow) bracket."""
    spark = long_df.sparkSession
    brackets = {}
    for t, s in state.items():
        brackets.setdefault((t[0], s["low"], s["high"]), []).append(t)
    bdf = _bracket_frame(spark, brackets)
    per_value = _in_brackets(long_df, bdf).groupBy("_b", "v").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_value.withColumn("_cum", F.sum("_n").over(w))
    wanted_rows = []
    for b, (key, members) in enumerate(brackets.items()):
        for t in members:
            wanted_rows.append((b, t[0], t[1], t[1] - state[t]["below"]))
    wanted = spark.createDataFrame(wanted_rows, "_b int, column_name string, rank long, _r long")
    hit = cum.join(F.broadcast(wanted), "_b").filter(
        (F.col("_cum") - F.col("_n") <= F.col("_r")) & (F.col("_r") < F.col("_cum")))
    return {(r["column_name"], r["rank"]): r["v"] for r in hit.select("column_name", "rank", "v").collect()}


def describe(df: DataFrame, cols=None, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, std, min, q25, q50, q75, max per numeric column (one row per column).

    ``approx`` uses ``percentile_approx`` (a value that occurs in the column, rank error at
    most count / accuracy); otherwise quartiles are exact and interpolated.
    """
    if cols is None:
        numeric = ("tinyint", "smallint", "int", "bigint", "float", "double")
        cols = [f.name for f in df.schema.fields
                if f.dataType.simpleString() in numeric or f.dataType.simpleString().startswith("decimal")]
    base = moments(df, cols)
    if approx:
        aggs = []
        for c in cols:
            x = _as_double(df, c)
            v = F.when(x.isNotNull() & ~F.isnan(x), x)
            aggs.append(F.percentile_approx(v, list(QUARTILES), accuracy).alias(f"{c}__q"))
        wide = df.agg(*aggs)
        rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}__q`").alias("_q")) for c in cols]
        q = wide.select(F.explode(F.array(*rows)).alias("_r")).select(
            "_r.column_name", F.col("_r._q")[0].alias("q25"), F.col("_r._q")[1].alias("q50"),
            F.col("_r._q")[2].alias("q75"))
    else:
        q = exact_quantiles(long_values(df, cols))
    out = base.join(q, "column_name", "left").orderBy("_pos")
    return out.select(
        "column_name", F.col("count").cast("bigint"), F.col("mean").cast("double"), F.col("std").cast("double"),
        F.col("min").cast("double"), F.col("q25").cast("double"), F.col("q50").cast("double"),
        F.col("q75").cast("double"), F.col("max").cast("double"))
