"""Restored spellings of disguised words, against a search through all readings."""

import itertools
import random

import numpy as np
import pytest

from martkit.llm import toxicity

# All texts and their corrupted spellings are made up for these tests.
EDGE = toxicity.SYMBOLS - 1
PROSE = "the stupid old clown is a loser and an idiot, as we say in the town. it is a moron on the road to a scum trap. "
INSULTS = {"stupid": 5.0, "stup*": 4.0, "idiot": 5.0, "moron": 5.0, "loser": 5.0}


@pytest.fixture(scope="module")
def model():
    return toxicity.ToxicityModel(toxicity.LetterModel(toxicity.LetterModel.count(PROSE * 20)), INSULTS)


@pytest.mark.parametrize("disguised, restored", [
    ("a s t u p i d", "a stupid"), ("st upid", "stupid"), ("s.t.u.p.i.d", "stupid"), ("1d10t", "idiot"),
    ("stu" + "p" * 40 + "id", "stupid"), ("You i d 1 0 t!!", "you idiot"), ("mor  0n", "moron"), ("m-o-r-o-n", "moron"),
    ("s\nt\nu\np\ni\nd", "stupid"), ("$tup idity", "stupidity")])
def test_disguises_are_undone_and_score_like_the_plain_word(model, disguised, restored):
    assert model.restore(disguised) == restored
    assert model.features(disguised)[1] == pytest.approx(model.features(restored)[1])


@pytest.mark.parametrize("text", ["the clown is on the road to town", "5000 50 12 3.14 a2b6zz", "don't e-mail", "", "é 漢字 ß ß ß",
                                  "a a a a i i i i", "more on the road", "an idiot is a loser"])
def test_ordinary_text_stays_as_it_is(model, text):
    assert model.restore(text) == text


def test_search_finds_the_best_of_all_readings(model):
    def spelled(text):
        total, before = 0.0, [EDGE, EDGE]
        for word in text.split(" "):
            codes = [toxicity.LETTERS.find(c) % toxicity.SYMBOLS for c in word] + [EDGE]
            around = before + codes
            steps = [model.letters.logs[a][b][c] for a, b, c in zip(around, around[1:], around[2:])]
            ways = [sum(steps)] + [toxicity.KNOWN_WORD] * (word in INSULTS)
            ways += [toxicity.KNOWN_WORD + sum(steps[n:]) for n in range(1, len(word) + 1) if word[:n] + "*" in INSULTS]
            total, before = total + max(ways), around[-2:]
        return total

    rng = random.Random(3)
    words = ["id1ot", "l 0ser", "st up", "5tup", "m0 ron", "aaa b"] + ["".join(rng.choices("stupid10 5", k=5)).strip() for _ in range(30)]
    for word in words:
        runs = [toxicity.readings(sign, min(len(list(run)), 3)) for sign, run in itertools.groupby(word)]
        best = max(spelled("".join(text for text, _ in path)) + sum(cost for _, cost in path) for path in itertools.product(*runs))
        assert model.letters.restore(word)[0] == pytest.approx(best)


def test_time_grows_with_the_length_of_a_text(model):
    text = "s t u p i d " * 20_000
    assert model.features(text)[1] > np.log1p(5.0)
    assert model.letters.restore(text.strip())[1].count("stupid") == 20_000


def test_words_and_moves_are_worked_out_once(monkeypatch):
    worked_out = []
    for owner, name in ((toxicity.LetterModel, "_steps"), (toxicity.ToxicityModel, "restore_word")):
        monkeypatch.setattr(owner, name, lambda *given, plain=getattr(owner, name): worked_out.append(given) or plain(*given))
    fresh = toxicity.ToxicityModel(toxicity.LetterModel(toxicity.LetterModel.count(PROSE)), INSULTS)
    fresh.features("a 1d10t and a st upid m0ron " * 20)
    before = len(worked_out)
    fresh.features("a 1d10t and a st upid m0ron " * 200)
    assert len(worked_out) == before > 0


def test_forgotten_moves_are_worked_out_again(model, monkeypatch):
    text = "You i d 1 0 t!! a s t u p i d l00000ser, mor  0n " * 5
    expected = model.restore(text)
    monkeypatch.setattr(toxicity, "STORED_MOVES", 10)
    assert model.restore(text) == expected
    assert sum(map(len, model.letters.moves.values())) < 100
