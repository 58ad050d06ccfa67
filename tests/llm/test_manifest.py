"""Digest trees against a plain recursive version, on small made-up rows."""

import hashlib
import zlib
import itertools

import pytest
from pyspark.sql import functions as F

from martkit.llm import manifest, queries


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """[digest] -> (root, [siblings of each node, from its level up])"""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
    root, above = tree([digest(*run) for run in runs])
    return root, [run[:k] + run[k + 1:] + up for run, up in zip(runs, above) for k in range(len(run))]


def plain(rows):
    """(doc_id, source, lang, n_chars, text) rows -> {(doc_id, leaf): (subroot, root, proof digest)}"""
    first = lambda v: (v is not None, v if v is not None else 0)
    parts = []
    for lang in sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode())):
        part = sorted((r for r in rows if r[2] == lang), key=lambda r: (first(r[0]), leaf(r)))
        parts.append((part, *tree([leaf(r) for r in part])))
    root, above = tree([p[1] for p in parts])
    return {(r[0], leaf(r)): (sub, root, digest(*own, *up))
            for (part, sub, proofs), up in zip(parts, above) for r, own in zip(part, proofs)}


def made_up(sizes):
    rows = []
    for lang, n in sizes.items():
        rows += [(7 * k % 997 + 1000 * len(rows), f"s{k % 3}", lang or None, k, f"Text é {k}" if k % 5 else None) for k in range(n)]
    return rows


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8}, {"en": 9, "é": 1}, {"": 3, "en": 600, "z": 65},
                                   {str(k): 1 + k % 3 for k in range(20)}, {}])
def test_tree_and_proofs_match_a_plain_tree(spark, tmp_path, sizes):
    rows = made_up(sizes)
    if len(sizes) > 2:
        rows += [rows[0], (None, None, None, None, None), (None, "x", None, None, "Only\nthis")]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("place", F.lit("clash")).withColumn("path", F.lit(1))
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.dataset_manifest(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    expected = plain(rows) if rows else {}
    texts = {(r[0], leaf(r)): r[4] for r in rows}
    for r in found:
        if (r.doc_id, r.leaf) == (rows[0][0], leaf(rows[0])) and len(sizes) > 2:
            continue  # the repeated row stands at two places
        assert (r.subroot, r.root, r.proof_sha256) == expected[r.doc_id, r.leaf]
        text = texts[r.doc_id, r.leaf] or ""
        changed = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and text.lower() != text
        assert r.verified != changed and (r.folded_root == r.root) == r.verified


def test_only_the_wanted_leaves_are_proved(spark):
    rows = spark.createDataFrame(made_up({"en": 100, "de": 20}), SCHEMA)
    leaves = rows.select("doc_id", "lang", manifest.row_digest(*[F.col(c) for c in rows.columns]).alias("leaf"))
    whole = manifest.build_manifest(leaves, "leaf", "lang", "doc_id")
    few = manifest.prove(whole, whole.leaves.where("row.doc_id % 10 = 3"))
    proved = few.withColumn("root", manifest.folded(F.col("leaf"), F.col("siblings"))).collect()
    assert len(proved) == leaves.where("doc_id % 10 = 3").count() > 0
    assert all(r.root == whole.root for r in proved)
