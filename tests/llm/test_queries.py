"""Every query of the text operators, and the corpus pipeline, on small tables written by the test."""

import random
import zlib

import pytest

import corpus_pipeline
import plain
from martkit.llm import queries

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdefghiklmnoprstu", k=RNG.randint(2, 8))) for _ in range(300)]


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


# Texts, labels and the password are made up for these tests.
PASSAGE = prose(40)
TEXTS = [prose(70) + (" you blockhead nitwit" if i % 5 == 1 else "") for i in range(120)]
TEXTS += [None, "", "x", TEXTS[0], TEXTS[0], prose(10) + " " + PASSAGE, prose(60) + " password = hunter2hunter2"]
NULLS, COPIES, LEAKED, SECRET = (120, 121), (0, 123, 124), 125, 126


def remainder(key, folds):
    return zlib.crc32(str(key).encode()) % folds


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "documents": ([(i, t, ["aa", "bb", None][i % 3], f"host{i % 2}", None if t is None else len(t)) for i, t in enumerate(TEXTS)],
                      "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i % 5 == 1)) for i in range(120)], "doc_id long, quality int, toxic int"),
        "benchmark": ([("a", PASSAGE), ("b", None)], "item_id string, text string"),
        "pages": ([(i, f"http://a/{i}", t) for i, t in enumerate(TEXTS)], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


COLUMNS = {
    queries.archived_pages: "page_id payload_bytes payload_digest record_type refers_to",
    queries.near_duplicates: "doc_id fingerprint component_id",
    queries.line_quality_report: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    queries.predicted_languages: "doc_id held_out lang_pred score",
    queries.benchmark_contamination: "doc_id n_words n_hit n_items items_sha256 contaminated",
    queries.found_secrets: "doc_id n_assign n_access n_hex base_sha256 spans",
    queries.encoded_documents: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.repeated_passages: "doc_id n_bytes n_removed n_spans kept_sha256",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    queries.similar_documents: "doc_id n_shingles component_id",
    queries.dataset_manifest: "doc_id leaf subroot root proof_sha256 folded_root verified",
    queries.tokenizer_alignment: "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256",
}


@pytest.fixture(scope="module")
def found(spark, folder):
    return {query: {row[COLUMNS[query].split()[0]]: row for row in query(spark, folder).collect()} for query in COLUMNS}


def test_every_query_returns_its_columns_for_every_row(found):
    for query, columns in COLUMNS.items():
        assert set(found[query]) == set(range(len(TEXTS))), query.__name__
        assert set(columns.split()) <= set(found[query][0].asDict()), query.__name__


def test_held_out_folds_follow_the_key(found):
    for query, folds, fold in ((queries.predicted_languages, 4, 2), (queries.toxicity_scores, 5, 0), (queries.language_model_scores, 10, 0)):
        assert all(row.held_out == (remainder(key, folds) == fold) for key, row in found[query].items())
    tokens = sum(len((t or "").split()) + 1 for i, t in enumerate(TEXTS) if remainder(i, 10))
    assert {row.train_tokens for row in found[queries.language_model_scores].values()} == {tokens}


def test_results_of_planted_rows(found):
    for query in (queries.near_duplicates, queries.similar_documents):
        assert {found[query][i].component_id for i in COPIES} == {0}
    assert [i for i, row in found[queries.benchmark_contamination].items() if row.contaminated] == [LEAKED]
    assert [i for i, row in found[queries.found_secrets].items() if row.n_assign] == [SECRET]
    assert all(found[queries.predicted_languages][i].lang_pred == "und" for i in NULLS)
    scores = found[queries.toxicity_scores]
    assert all(scores[i].predicted == (i % 5 == 1) for i in range(120))
    assert {i: tuple(row[c] for c in ("n_bytes", "n_removed", "n_spans")) for i, row in found[queries.repeated_passages].items()} == {
        i: row[:3] for i, row in enumerate(plain.without_repeats(list(enumerate(TEXTS))))}
    assert all(row.verified == (remainder(i, 3) != 0 or row.leaf is None or (TEXTS[i] or "").lower() == (TEXTS[i] or ""))
               for i, row in found[queries.dataset_manifest].items())


def test_pipeline_keeps_clean_documents(spark, folder):
    left = {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()}
    gone = {i for i in range(120) if i % 5 == 1} | {121, 123, 124, LEAKED}
    assert left == set(range(len(TEXTS))) - gone
