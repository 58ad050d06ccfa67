"""Language identification from character n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.sparse_logistic import SparseLogistic

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
SAMPLE_ROWS = 4000
UNDETERMINED = "und"


def ngram_counts(text: str, orders=ORDERS, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of the whole lower-cased text and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    counts = np.zeros(buckets, dtype=np.int64)
    for order in orders:
        if len(codes) < order:
            break
        mixed = np.full(len(codes) - order + 1, order, dtype=np.uint32)
        for offset in range(order):
            mixed = (mixed ^ codes[offset:len(codes) - order + 1 + offset]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        counts += np.bincount(mixed & np.uint32(buckets - 1), minlength=buckets)
    index = np.flatnonzero(counts)
    return index, counts[index]


def weighted(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF features of unit length."""
    index, counts = ngram_counts(text)
    value = (1.0 + np.log(counts)) * idf[index]
    return index, value / max(np.linalg.norm(value), 1e-12)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of the rows of the one-column table each n-gram bucket occurs, and the rows."""
    def count(batches):
        found, rows = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                found[ngram_counts(text.as_py() or "")[0]] += 1
            rows += len(batch)
        index = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(index, -1)), pa.array(np.append(found[index], rows))], names=["bucket", "n"])
    totals = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    by_bucket = {row.bucket: row.n for row in totals.collect()}
    rows = by_bucket.pop(-1, 0)
    frequency = np.zeros(BUCKETS)
    frequency[list(by_bucket)] = list(by_bucket.values())
    return frequency, rows


class LanguageModel:
    """Predicts one of the languages it was trained on."""

    def __init__(self, idf: np.ndarray, classifier: SparseLogistic | None):
        self.idf, self.classifier = idf, classifier

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and probability; ``und`` with 0 for null, letterless and untrained cases."""
        if not text or self.classifier is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        chances = self.classifier.probabilities(*weighted(text, self.idf))
        best = int(chances.argmax())
        return self.classifier.classes[best], float(chances[best])

    def column(self, text: Column | str) -> Column:
        """Column of structs ``lang, score``."""
        @F.arrow_udf("struct<lang: string, score: double>")
        def of(texts: pa.Array) -> pa.Array:
            found = [self.predict(t.as_py()) for t in texts]
            return pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=["lang", "score"])
        return of(text)


def train_language_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                         sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn to tell the languages of ``labelled`` apart.

    N-gram document frequencies come from every row. The classifier is fitted on a sample of at
    most ``sample_rows`` rows, shared equally among the languages and drawn by a hash of the key.
    Rows with a null text or language are left out, other columns are ignored, and a table without
    usable rows gives a model that answers ``und``.
    """
    usable = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text is not null and lang is not null")
    sizes = {row.lang: row.n for row in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel(np.zeros(BUCKETS), None)
    frequency, rows = document_frequencies(usable.select("text"))
    idf = np.log((1.0 + rows) / (1.0 + frequency)) + 1.0

    wanted = max(1, sample_rows // len(languages))
    # Only the lowest hashes of a language can be drawn: twice the rows wanted, and some, are ranked.
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, (2.0 * wanted + 50) / sizes[lang])])
    low = F.xxhash64("key") / 2.0 ** 64 + 0.5 <= shares[F.col("lang")]
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    drawn = (usable.select("key", "lang").where(low).withColumn("place", F.row_number().over(draw))
             .where(F.col("place") <= wanted).select("key").distinct())

    @F.arrow_udf("struct<index: array<int>, value: array<float>>")
    def features(texts: pa.Array) -> pa.Array:
        found = [weighted(t.as_py(), idf) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.list_(pa.int32())), pa.array([x[1] for x in found], pa.list_(pa.float32()))],
            names=["index", "value"])

    sample = usable.join(F.broadcast(drawn), "key").select("key", "lang", features("text").alias("f"))
    place = {name: i for i, name in enumerate(languages)}
    examples = sorted(((row.key, place[row.lang], np.array(row.f["index"], np.int64), np.array(row.f["value"]))
                       for row in sample.toLocalIterator()), key=lambda x: (x[0] is None, x[0], x[1]))
    classifier = SparseLogistic(languages, BUCKETS).fit([x[1:] for x in examples])
    return LanguageModel(idf, classifier)
