"""The operators of this package applied to whole tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the tables as ``<name>.parquet``, and
returns one row per document or page. Digests stand in for long outputs.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import (alignment, bloom_model, contamination, language, line_quality, manifest, ngram_join,
                         repeats, secret_scan, sentence_pieces, simhash, toxicity, warc)
from martkit.session import ship_package, work_dir
from martkit.sources import tables

TOKENIZER = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An input table, with this package made available to the workers that will read it."""
    ship_package(spark)
    return tables.read_input(spark, folder, name)


def fold(key: str, folds: int) -> Column:
    """A stable fold number from the key's decimal text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages are stored in full and which only refer to an equal one, after a round trip
    through web archives."""
    root = work_dir(spark, "web-archives")
    warc.archive_pages(read_input(spark, folder, "pages"), f"{root}/crawl")
    records = warc.resolve_revisits(spark, f"{root}/crawl", f"{root}/resolved")
    return records.select(
        F.col("key").alias("page_id"), F.col("size").alias("payload_bytes"),
        F.substring_index("digest", ":", -1).alias("payload_digest"), F.col("type").alias("record_type"),
        F.split("refers_to", ":")[2].cast("long").alias("refers_to"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in four bits or fewer."""
    return simhash.near_duplicate_groups(read_input(spark, folder, "documents"), width=4, radius=4)


def line_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document, what is left without its source's common lines, and whether it is kept."""
    judged = line_quality.judge_documents(read_input(spark, folder, "documents").select("doc_id", "source", "text"))
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "left_share", F.sha2("left_text", 256).alias("left_sha256"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    model = language.train_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.column("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    found = contamination.benchmark_hits(read_input(spark, folder, "documents").select("doc_id", "text"),
                                         read_input(spark, folder, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        contamination.is_contaminated(F.col("n_words"), n_hit).alias("contaminated"))


def labelled_strings(docs: DataFrame, rows: int = 5000) -> DataFrame:
    """Samples for the secret scan's character models: ``token, random``.

    Ordinary strings are long words of at most ``rows`` documents, joined in pairs as identifiers
    are. Random ones are hashes of the same documents' keys in hexadecimal and base64.
    """
    drawn = docs.select("doc_id", F.xxhash64("doc_id").alias("draw")).orderBy("draw", "doc_id").limit(rows)
    sample = docs.join(F.broadcast(drawn.select("doc_id").distinct()), "doc_id")
    ordinary = sample.select(F.explode(F.regexp_extract_all("text", F.lit(r"\b[A-Za-z]{6,}[ _][A-Za-z]{6,}\b"), F.lit(0))).alias("token"))
    digest = F.sha2(F.col("doc_id").cast("string"), 256)
    random = drawn.select(F.explode(F.array(digest, F.base64(F.unhex(digest)))).alias("token"))
    return (ordinary.select(F.translate("token", " ", "_").alias("token"), F.lit(False).alias("random"))
            .unionByName(random.withColumn("random", F.lit(True))))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by kind and the place of each."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    ratios = secret_scan.train_character_models(labelled_strings(docs))
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text"), ratios).alias("spans"))
    base = F.filter("spans", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(secret_scan.spans_text(base), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("spans")).alias("spans"))


def tokenizer_model(path: str | None = None, name: str = TOKENIZER) -> bytes:
    """A tokenizer's file, by default the SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of each document, with digests of its ids and of the text decoded from them."""
    return encoded(read_input(spark, folder, "documents"), tokenizer_model(tokenizer)).drop("ids")


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """Token ids of the texts of ``docs`` (``doc_id, text``), with digests of ids and decoded text."""
    tokens = docs.select("doc_id", sentence_pieces.round_trip_column("text", model).alias("t"))
    return tokens.select("doc_id", "t.ids", F.size("t.ids").cast("long").alias("n_tokens"),
                         F.sha2("t.packed", 256).alias("ids_sha256"),
                         F.sha2(F.col("t.decoded").cast("binary"), 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 100 bytes or more seen before."""
    left = repeats.remove_repeats(read_input(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn from the labelled documents outside the held-out fifth."""
    return toxicity.train_toxicity_model(docs, labels.where(fold("doc_id", 5) != 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be toxic."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_input(spark, folder, "labels"))
    return docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), model.column("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of each document under models learned from nine tenths of them."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 10) == 0
    return bloom_model.score_documents(docs, docs.where(~held_out)).select("doc.doc_id", "n_tokens", "n_known",
        "train_tokens", "base_score", "score").withColumn("held_out", held_out)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a digest tree over all documents, and whether its proof still leads to the root.

    As a trial of the proofs, the texts of a third of the documents are checked with their capital
    letters A-Z made small; those that had any must fail.
    """
    docs = read_input(spark, folder, "documents")
    digest = lambda text: manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    rows = docs.select("doc_id", "lang", digest(F.col("text")).alias("leaf"),
                       F.when(fold("doc_id", 3) == 0, digest(small)).alias("changed"))
    tree = manifest.build_manifest(rows, "leaf", "lang", "doc_id")
    proofs = manifest.prove(tree).select(
        "row.doc_id", "leaf", "subroot", F.lit(tree.root).alias("root"),
        F.sha2(manifest.proof_text(F.col("siblings")), 256).alias("proof_sha256"),
        manifest.folded(F.coalesce("row.changed", "leaf"), F.col("siblings")).alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut each document: shared token ends, and how usual its
    pairs of overlapping tokens are among all documents."""
    found = alignment.alignment_column("text", tokenizer_model(name=BYTE_TOKENIZER), tokenizer_model())
    aligned = read_input(spark, folder, "documents").select("doc_id", found.alias("t")).select(
        "doc_id", "t.n_a", "t.n_b", "t.n_groups", "t.n_links", "t.pairs", "t.times",
        F.when(F.col("t.n_a") > 0, F.sha2("t.groups", 256)).otherwise("").alias("groups_sha256"))
    return alignment.count_links(aligned)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent or more of their four-word sequences."""
    return ngram_join.similar_groups(read_input(spark, folder, "documents"), width=4, percent=85)
