"""Text quality measures and removal of lines that a host repeats across its documents.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.session import work_dir

BLANK = r"[\x20\x09-\x0D]+"
FILLED = r"[^\x20\x09-\x0D]"
# The line end before a line that is not blank.
NEXT_LINE = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\x20\x09-\x0D])"
SYMBOLS = "#*$%&|<>"


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, for use inside array functions."""
    return F.transform(F.array(value), body)[0]


def words_in_repeats(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more.

    Windows are compared by 64-bit hash: sorting (hash, position) pairs puts equal ones together.
    """
    def repeated(pairs: Column) -> Column:
        same = F.filter(pairs, lambda p, i: (F.get(pairs, i - 1)["h"] == p["h"]) | (F.get(pairs, i + 1)["h"] == p["h"]))
        covered = F.flatten(F.transform(same, lambda p: F.sequence(p["i"], p["i"] + (width - 1))))
        return F.size(F.array_distinct(covered))

    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.struct(
            F.xxhash64(*[F.get(w, i + k) for k in range(width)]).alias("h"), i.alias("i")))
        return let(F.sort_array(windows), repeated)
    return F.when(F.size(words) > width, let(words, count)).otherwise(0).cast("long")


def text_measures(docs: DataFrame, text: str) -> DataFrame:
    """Add word, symbol and repetition counts of the whole text to the struct column ``doc``."""
    staged = docs.select("*", F.array_remove(F.split(text, BLANK), "").alias("words"),
                         F.filter(F.split(text, "\n"), lambda x: x.rlike(FILLED)).alias("filled"))
    return staged.select(
        "*", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        words_in_repeats(F.col("words")).alias("n_repeat_words")).drop("words", "filled")


def line_hash(line: Column) -> Column:
    """Hash of a line; case, digits and spacing are ignored. Null for a blank one."""
    return F.when(line.rlike(FILLED), F.xxhash64(F.trim(F.lower(F.regexp_replace(line, r"[\s\d]+", " ")))))


def hashed_lines(text: str) -> Column:
    """Hashes of the lines that ``NEXT_LINE`` separates.

    Blank lines belong to the line before them. Only the first line can be blank; its hash is null.
    """
    return F.transform(F.split(text, NEXT_LINE), line_hash)


def common_lines(docs: DataFrame, host: str, text: str, least_docs: int, share: float, most_docs: int) -> DataFrame:
    """Lines (as hashes) found in too many of a host's documents: columns ``host, line``.

    A line is common when it occurs in more than ``most_docs`` documents of the host, or in more than
    ``least_docs`` and more than ``share`` of them all. Documents with equal texts count once.
    """
    texts = docs.select(F.col(host).alias("host"), F.xxhash64(text).alias("content"), hashed_lines(text).alias("lines"))
    totals = texts.groupBy("host").agg(F.countDistinct("content").alias("docs"))
    seen = (texts.select("host", "content", F.explode(F.array_distinct("lines")).alias("line")).where("line is not null")
            .groupBy("host", "line").agg(F.countDistinct("content").alias("n")).where(F.col("n") > min(least_docs, most_docs)))
    often = (F.col("n") > most_docs) | ((F.col("n") > least_docs) & (F.col("n") > share * F.col("docs")))
    return seen.join(totals, seen.host.eqNullSafe(totals.host)).where(often).select(seen.host, "line")


def remove_common_lines(docs: DataFrame, host: str = "source", text: str = "text", least_docs: int = 10,
                        share: float = 0.01, most_docs: int = 1000) -> DataFrame:
    """Take the lines out of every text that its host repeats across documents (see :func:`common_lines`).

    Returns all columns of ``docs`` with ``left_text``, the text without these lines and the blank ones
    after them, and ``left_share``, the part of the characters in filled lines that is left. Null texts
    are taken as empty, and rows without a host form a host of their own.
    """
    rows = docs.select(F.col(host).alias("host"), F.coalesce(text, F.lit("")).alias("text"))
    common = common_lines(rows, "host", "text", least_docs, share, most_docs)
    # One list per host is far smaller than the texts. It is stored, so that the planner knows its size and
    # sends it to the texts; only lists too large for that make texts move to meet them.
    folder = work_dir(docs.sparkSession, "common-lines")
    common.groupBy("host").agg(F.collect_set("line").alias("common_")).withColumnRenamed("host", "host_").write.parquet(folder)
    lists = docs.sparkSession.read.parquet(folder)

    met = docs.join(lists, docs[host].eqNullSafe(F.col("host_")), "left")
    whole = F.coalesce(F.col(text), F.lit(""))
    is_common = lambda line: F.coalesce(F.array_contains("common_", line_hash(line)), F.lit(False))
    kept = let(F.split(whole, NEXT_LINE), lambda lines: let(F.filter(lines, lambda line: ~is_common(line)), lambda left: F.when(
        F.size(left) < F.size(lines), F.array_join(left, "\n"))))
    size = lambda value: F.length(F.array_join(F.filter(F.split(value, "\n"), lambda x: x.rlike(FILLED)), ""))
    cut = met.select(*docs.columns, F.when(F.col("common_").isNotNull(), kept).alias("cut_"))
    return cut.select(*docs.columns, F.coalesce("cut_", whole).alias("left_text"), F.when(
        F.col("cut_").isNull(), whole.rlike(FILLED).cast("double")).otherwise(size(F.col("cut_")) / size(whole)).alias("left_share"))


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text", least_docs: int = 10,
                    share: float = 0.01, least_left: float = 0.3, least_words: int = 50,
                    most_repeated: float = 0.5, most_docs: int = 1000) -> DataFrame:
    """Measure every document, remove its host's common lines and decide whether it is kept.

    Returns ``doc`` (the input row without its text, as a struct, so extra columns never clash), the counts
    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of the whole text, ``base_failed``
    (fewer than ``least_words`` words, or more than ``most_repeated`` of them in repeated windows),
    ``left_text`` and ``left_share`` (see :func:`remove_common_lines`) and ``kept`` (not failed, and at
    least ``least_left`` is left).

    Null texts count as empty ones, rows without a host form a host of their own, and repeated rows
    each get a result.
    """
    others = [F.col(c) for c in docs.columns if c.lower() != text.lower()]
    rows = docs.select(F.struct(*others).alias("doc"), F.col(host).alias("host"), F.coalesce(text, F.lit("")).alias("text"))
    measured = text_measures(remove_common_lines(rows, "host", "text", least_docs, share, most_docs), "text")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return measured.select("doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), "left_text", "left_share",
                           (~failed & (F.col("left_share") >= least_left)).alias("kept"))
