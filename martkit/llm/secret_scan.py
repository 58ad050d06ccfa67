"""Find secrets by pattern and by how random their characters look.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.line_quality import let

# Kind, pattern, group whose length counts, and that length. The order is the order of kinds.
RULES = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Unbroken runs that the character models judge; shorter ones say too little.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
CODES = 128
SPAN = "array<struct<start: int, rank: int, end: int, kind: string>>"


def spans_of(text: Column, pattern: str, group: int, least: int, kind: str, rank: int) -> Column:
    """Spans of the pattern's matches whose ``group`` has at least ``least`` characters.

    The text between matches gives each match's place, in characters from 0 with the end excluded.
    """
    whole, measured = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), whole.alias("match"), measured.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["before"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        fits = F.coalesce(F.length(part["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(fits, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda s: s["spans"])).otherwise(
        F.array().cast(SPAN))


def train_character_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of one character after another, random against ordinary strings.

    ``samples`` has the columns ``token`` and ``random`` (boolean). Returns one value for each pair
    of ASCII codes, first code times 128 plus second. Counts are smoothed, so an empty sample gives
    ratios near zero. Null tokens are ignored.
    """
    pair = let(F.split("token", ""), lambda c: F.transform(
        F.sequence(F.lit(0), F.size(c) - 2), lambda i: F.ascii(F.get(c, i)) * CODES + F.ascii(F.get(c, i + 1))))
    counted = (samples.where("length(token) > 1").select("random", F.explode(pair).alias("pair"))
               .where(F.col("pair").between(0, CODES * CODES - 1))
               .groupBy("pair").agg(F.count_if("random").alias("random"), F.count_if(~F.col("random")).alias("ordinary")))
    found = {row.pair: (row.random, row.ordinary) for row in counted.collect()}
    ratios = []
    for first in range(CODES):
        rows = [found.get(first * CODES + second, (0, 0)) for second in range(CODES)]
        random, ordinary = (sum(r[k] for r in rows) for k in (0, 1))
        ratios += [math.log((r + 0.5) / (random + 0.5 * 64)) - math.log((o + 0.5) / (ordinary + 0.5 * 64)) for r, o in rows]
    return ratios


def randomness(token: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio of a string's character pairs; above zero looks random."""
    def mean(c: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.size(c) - 2)
        total = F.aggregate(pairs, F.lit(0.0), lambda sum_, i: sum_ + F.get(
            ratios, F.ascii(F.get(c, i)) * CODES + F.ascii(F.get(c, i + 1))))
        return total / (F.size(c) - 1)
    return let(F.split(token, ""), mean)


def secret_spans(text: Column, ratios: list[float], threshold: float = 0.5) -> Column:
    """Secrets in a text as an array of ``start, rank, end, kind``, ordered by start, then kind.

    The pattern rules come first. The character models then add long unbroken strings (kind
    ``random``) that touch no pattern span and whose mean ratio is above ``threshold``. Null and
    empty texts have no spans.
    """
    text = F.coalesce(text, F.lit(""))
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    base = F.concat(*[spans_of(text, pattern, group, least, kind, rank)
                      for rank, (kind, pattern, group, least) in enumerate(RULES)])
    long_runs = spans_of(text, CANDIDATE, 0, 20, "random", len(RULES))

    def added(known: Column) -> Column:
        free = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        looks_random = lambda s: randomness(F.substring(text, s["start"] + 1, s["end"] - s["start"]), table) > threshold
        return F.sort_array(F.concat(known, F.filter(long_runs, lambda s: free(s) & looks_random(s))))
    return let(base, added)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every run of overlapping spans replaced by ``mask``; null stays null."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(state["text"], kept, F.lit(mask))).otherwise(state["text"]).alias("text"))
    whole = F.aggregate(spans, start, step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
