"""Aligned tokens against a plain version that asks both libraries, on made-up texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from martkit.llm import alignment, queries
from martkit.session import ship_package

RNG = random.Random(3)
WORDS = ["the", "Heiß", "don't", "antidisestablishment", "x1y2", "漢字仮名", "😀", "½²", "<|endoftext|>", "</s>", "'s", "…", "ÅÄ-ö"]
BLANKS = [" ", "  ", "\n", "\n\n ", "\t", "\xa0", "  ", "\x1c", "\r\n"]
TEXTS = [None, "", " ", "a", "a▁b", " lead", "trail \n", "\x00", "A" * 3000, "the the the",
         *["".join(RNG.choice(WORDS) + RNG.choice(BLANKS) for _ in range(RNG.randint(1, 60))) for _ in range(150)],
         *["".join(chr(RNG.choice([RNG.randrange(32, 0x3000), RNG.randrange(0x1F300, 0x1F700)])) for _ in range(40)) for _ in range(150)]]
TEXTS += TEXTS[20:24]


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def spans(ids, spell):
    at, out = 0, []
    for i in ids:
        out.append((at, at + len(spell(i)), i))
        at = out[-1][1]
    return out


def plain(texts, libraries):
    first, second = libraries
    alphabet = alignment.byte_alphabet()
    spell_a = lambda i: bytes(alphabet[c] for c in first.id_to_token(i))
    spell_b = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    rows, documents = [], Counter()
    for text in texts:
        a = spans(first.encode(" " + text, add_special_tokens=False).ids, spell_a) if text else []
        b = spans(second.encode(text), spell_b) if text else []
        if text and {b"".join(spell_a(i) for _, _, i in a), b"".join(spell_b(i) for _, _, i in b)} != {(" " + text).encode()}:
            a = b = []
        ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        group = lambda side, lo, hi: ",".join(str(i) for s, e, i in side if lo < e <= hi)
        text_groups = ";".join(f"{group(a, lo, hi)}|{group(b, lo, hi)}" for lo, hi in zip([0, *ends], ends))
        links = Counter((x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1])
        documents.update(links.keys())
        rows.append((len(a), len(b), len(ends), links, hashlib.sha256(text_groups.encode()).hexdigest() if a else ""))
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    return [(na, nb, ng, sum(links.values()), digest, sum(n for k, n in links.items() if documents[k] == best[k[0]]),
             sum(n * documents[k] for k, n in links.items())) for na, nb, ng, links, digest in rows]


def test_whole_table_agrees_with_both_libraries(spark, tmp_path, libraries):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.tokenizer_alignment(spark, str(tmp_path))
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in found.collect()}
    assert got == dict(enumerate(plain(TEXTS, libraries)))
    assert sum(r[0] > 0 for r in got.values()) > 250


def test_counts_are_the_same_when_joined_by_shuffle(spark):
    ship_package(spark)
    frame = spark.createDataFrame([(None, "the cat"), (1, "the dog"), (1, "the dog"), (2, None)], "row_no int, text string")
    found = alignment.alignment_column("text", queries.tokenizer_model(name=queries.BYTE_TOKENIZER), queries.tokenizer_model())
    aligned = frame.select("row_no", found.alias("t")).select("row_no", "t.pairs", "t.times")
    results = [sorted(map(str, alignment.count_links(aligned, limit).collect())) for limit in (0, 1000)]
    assert results[0] == results[1] and len(results[0]) == 4


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.tokenizer_alignment(spark, str(tmp_path)).count() == 0
