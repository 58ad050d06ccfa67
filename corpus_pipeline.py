"""Clean a document collection and encode it for training.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)``, where ``docs`` is what the
step before kept and ``folder`` holds the tables ``labels`` and ``benchmark``, and returns a
DataFrame. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import contamination, queries, secret_scan, simhash
from martkit.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = queries.toxicity_model(docs, queries.read_input(spark, folder, "labels"))
    return docs.where(model.column("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id.

    Rows without an id come last. Of rows that share the smallest id, only one stays.
    """
    root = work_dir(spark, "rows")
    docs.withColumn("row_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                                        F.monotonically_increasing_id().alias("row"))).write.parquet(root)
    rows = spark.read.parquet(root)
    groups = simhash.near_duplicate_groups(rows, key="row_key", width=4, radius=4)
    kept = groups.where("row_key = component_id").select(F.col("row_key.row").alias("kept_row"))
    # One key for each row that stays: too many to broadcast.
    return rows.join(kept.hint("merge"), F.col("row_key.row") == F.col("kept_row"), "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents of which a twentieth or more occurs in benchmark items."""
    found = contamination.benchmark_hits(docs, queries.read_input(spark, folder, "benchmark"))
    return found.where(~contamination.is_contaminated(F.col("n_words"), F.size("hit_words"))).select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts; every document stays."""
    ratios = secret_scan.train_character_models(queries.labelled_strings(docs))
    found = docs.select(F.struct("*").alias("doc"), secret_scan.secret_spans(F.col("text"), ratios).alias("spans"))
    text = secret_scan.masked(F.col("doc.text"), F.col("spans"))
    changed = found.select("doc", text.alias("masked"))
    return changed.select(*[
        F.col("masked").alias(c) if c == "text" else F.length("masked").cast("long").alias(c) if c == "n_chars"
        else F.col(f"doc.{c}") for c in docs.columns])


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return queries.encoded(docs, queries.tokenizer_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the table ``documents``; each result is stored before the next stage reads it."""
    docs, root = queries.read_input(spark, folder, "documents"), work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{place}")
        docs = spark.read.parquet(f"{root}/{place}")
    return docs
