"""Similarity groups against all pairs compared one by one, on made-up texts."""

import random

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from martkit.llm import ngram_join, signature_tree
from martkit.session import ship_package

RNG = random.Random(11)
VOCABULARY = ["w%d" % k for k in range(300)]
PASSAGE = " ".join(RNG.choices(VOCABULARY, k=60))


def changed(text, edits):
    words = text.split()
    for _ in range(edits):
        words[RNG.randrange(len(words))] = RNG.choice(VOCABULARY)
    return " ".join(words)


def made_up():
    texts = [None, "", " \n", "one", "ONE ", "one two three", "one two three", "a b c d e f g h", "a b c d e f g h i"]
    for n in (9, 12, 30, 100, 400):
        base = " ".join(RNG.choices(VOCABULARY, k=n))
        texts += [base, base.upper(), *[changed(base, k) for k in (1, 1, 2, 3, 4, n // 25, n // 20) for _ in range(3)]]
    texts += [" ".join(RNG.choices(VOCABULARY, k=40)) + " " + PASSAGE for _ in range(40)]
    texts += [changed(PASSAGE, 1) for _ in range(40)]
    return texts


def shingles(text, width=4):
    words = plain.BLANK_WORDS.findall(plain.lower_ascii(text))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups(texts, percent=85):
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0 and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return {i: (len(sets[i]), label[i]) for i in range(len(texts))}


@pytest.mark.parametrize("limits", [{}, {"TILE_SHINGLES": 700, "SENT_KEYS": 0, "RUN_SHINGLES": 900, "SHARE_SHINGLES": 1500}])
def test_groups_match_all_pairs(spark, monkeypatch, limits):
    ship_package(spark)
    for name, value in limits.items():
        monkeypatch.setattr(ngram_join, name, value)
    texts = made_up()
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("key", F.lit("clash")).repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(frame).collect()}
    assert found == groups(texts)


def test_missing_and_repeated_keys(spark):
    ship_package(spark)
    rows = [(None, "only here once more"), (7, "same words in this text"), (7, "same words in this text"), (None, "same words in this text"),
            (7, "something else altogether now"), (3, "same words in THIS text")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, ngram_join.similar_groups(frame).collect()), key=str)
    assert found == sorted([(None, 1, None), (7, 2, 3), (7, 2, 3), (None, 2, 3), (7, 1, 7), (3, 2, 3)], key=str)
    assert ngram_join.similar_groups(frame.limit(0)).count() == 0


def test_tree_connects_the_same_sets_as_all_pairs():
    sets = []
    for _ in range(60):
        base = np.unique(np.array([RNG.getrandbits(64) for _ in range(RNG.choice([1, 5, 40, 900]))], np.uint64))
        sets += [np.unique(np.append(base[RNG.randrange(0, 1 + len(base) // 8):], np.array([RNG.getrandbits(64)] * (k % 2), np.uint64)))
                 for k in range(RNG.randint(1, 9))]
    labels = signature_tree.Groups(np.arange(len(sets)))
    for x in range(len(sets)):
        for y in range(x):
            a, b = labels.find(x), labels.find(y)
            if a != b and len(np.intersect1d(sets[x], sets[y])) * 100 >= 85 * len(np.union1d(sets[x], sets[y])):
                labels.merge(a, b)
    found = signature_tree.Groups(np.arange(len(sets)))
    for x, y in signature_tree.linking_pairs(sets, 85, np.arange(len(sets))):
        assert found.find(x) != found.find(y)
        found.merge(found.find(x), found.find(y))
    assert (found.labels() == labels.labels()).all()
