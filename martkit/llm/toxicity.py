"""Toxicity scores for text whose insults may be disguised."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.sparse_logistic import SparseLogistic
from martkit.session import shared_dir

SAMPLE_ROWS = 12_000
# Letters that digits and signs stand for in disguised words.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
LETTERS = "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = len(LETTERS) + 1  # the last one is anything else, which also bounds words
STORED_WORDS = 150_000
STORED_MOVES = 100_000
# Distinct words counted by a task before it hands the counts over.
COUNTED_WORDS = 100_000
# Log probabilities of what a disguise does to a text: a lookalike, a break dropped from between
# letters, and a break put back between them. The last is that of any word of the lexicon.
LOOKALIKE, DROPPED_BREAK, ADDED_BREAK, KNOWN_WORD = -1.0, -1.5, -4.0, -8.0
CODE_SIGN = -float(np.log(36))  # of each sign of a code made of 26 letters and 10 digits
_CODES = np.full(256, SYMBOLS - 1, dtype=np.int64)
_CODES[[ord(c) for c in LETTERS]] = range(len(LETTERS))
# Runs of equal signs, of which at most three are kept.
_RUNS = re.compile(r"((.)\2{0,2})\2*", re.DOTALL)


class LetterModel:
    """Smoothed probabilities of a letter after the two before it, and of a few words as a whole."""

    words: frozenset[str] = frozenset()
    beginnings: frozenset[str] = frozenset()

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
        pairs = counts.sum(axis=0) + 0.5
        backing = pairs / pairs.sum(axis=1, keepdims=True)
        self.logs = np.log((counts + 2.0 * backing) / (counts.sum(axis=2, keepdims=True) + 2.0)).tolist()
        self._forget_moves()

    def _forget_moves(self) -> None:
        self.moves: defaultdict[str, dict] = defaultdict(dict)  # by run of signs, then by state
        self.stored = 0

    def __getstate__(self):
        return self.__dict__ | {"moves": defaultdict(dict), "stored": 0}

    @staticmethod
    def count(text: str) -> np.ndarray:
        codes = np.append(_CODES[np.frombuffer(text.lower().encode("latin-1", "replace"), np.uint8)], SYMBOLS - 1)
        if len(codes) < 3:
            return np.zeros(SYMBOLS ** 3, dtype=np.int64)
        return np.bincount((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=SYMBOLS ** 3)

    def learn_words(self, words: set[str]) -> None:
        """Remember whole words, and beginnings of words, which end with ``*``."""
        self._forget_moves()
        self.words = frozenset(words)
        self.beginnings = frozenset(w[:n] for w in (word.rstrip("*") for word in words) for n in range(1, len(w) + 1))

    def _steps(self, state: tuple, letter: str):
        """States after one more letter or break, with log probabilities.

        A state is the last two letters and, inside a remembered word, the part of it read so far.
        """
        first, second, part = state
        code = LETTERS.find(letter) % SYMBOLS  # a sign that is no letter counts as an edge
        if not part or part + "*" in self.words:
            yield (second, code, ""), self.logs[first][second][code]
        if letter == " ":
            if part in self.words:
                yield (second, code, ""), 0.0
        elif part + letter in self.beginnings and (part or second == SYMBOLS - 1):
            yield (second, code, part + letter), 0.0 if part else KNOWN_WORD

    def _moves(self, state: tuple, run: str) -> list[tuple]:
        """States after a run of equal signs, each with the log probability and text of its likeliest reading."""
        self.stored += 1
        found: dict[tuple, tuple] = {}
        for text, cost in readings(run[:1], len(run)):
            ends = [(state, cost)]
            for letter in text:
                ends = [(after, total + more) for at, total in ends for after, more in self._steps(at, letter)]
            for after, total in ends:
                if after not in found or total > found[after][0]:
                    found[after] = total, text
        return [(after, total, text) for after, (total, text) in found.items()]

    def restore(self, disguised: str) -> tuple[float, str]:
        """Log probability and text of the likeliest reading of disguised words.

        Viterbi search finds the best path through the ``readings`` of each run of equal signs, in
        time that grows with the number of runs. Moves between states are worked out once and kept.
        """
        best: dict[tuple, tuple] = {(SYMBOLS - 1, SYMBOLS - 1, ""): (0.0, "", None)}
        for run, _ in [*_RUNS.findall(disguised), ("", "")]:
            if self.stored >= STORED_MOVES:
                self._forget_moves()
            moves, reached = self.moves[run], {}
            for state, path in best.items():
                if state not in moves:
                    moves[state] = self._moves(state, run)
                score = path[0]
                for after, cost, text in moves[state]:
                    total = score + cost
                    if after not in reached or total > reached[after][0]:
                        reached[after] = total, text, path
            best = reached
        path = max(best.values(), key=lambda found: found[0])
        score, texts = path[0], []
        while path:
            _, text, path = path
            texts.append(text)
        return score, " ".join("".join(reversed(texts)).split())


@lru_cache(4096)
def readings(sign: str, length: int) -> list[tuple[str, float]]:
    """What a run of equal signs may stand for, with log probabilities.

    A break may be real or dropped. Any letter may begin a word of its own, a lookalike stands for
    one of its letters, and three or more equal letters were meant once or twice. An empty run is
    the end of the text, which is always a break.
    """
    if not sign:
        return [(" ", 0.0)]
    if sign == " ":
        return [(" ", 0.0), ("", DROPPED_BREAK)]
    return [(start + letter * copies, LOOKALIKE * (letter != sign) + cost)
            for letter in LOOKALIKES.get(sign, sign) for copies in ((1, 2) if length > 2 else (length,))
            for start, cost in (("", 0.0), (" ", ADDED_BREAK))]


_PLAIN = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[a-z0-9@$!|+]+")
_STRETCHED = re.compile(r"(.)\1\1")
_BREAKS = re.compile(r"[^\w@$!|+]+|_+")
_BEFORE, _AFTER = ".,;:?\"'()[]{}*#%&-_<>/\\", ".,;:?!\"'()[]{}*#%&|-_<>/\\"
# One letter for all letters and lookalikes that can stand for one another, and 6 for other letters.
_SHAPES = bytes.maketrans("".join(LOOKALIKES).encode() + b"l" + bytes(range(128, 256)),
                          "".join(letters[0] for letters in LOOKALIKES.values()).encode() + b"i" + b"6" * 128)


def shape(text: str) -> str:
    return text.encode("latin-1", "replace").translate(_SHAPES).decode("ascii")


# What may follow a toxic word's known part: the rest of its word or the next one, and single signs.
_ENDING = re.compile(r"(?:\S+|\s+[^\W\d_]+)?(?:\s+\S(?!\S))*+")


def broken_pattern(words: set[str]) -> str:
    """Pattern of words whose letters may be repeated and have breaks between them."""
    rests: dict[str, set[str]] = {}
    for word in words:
        rests.setdefault(word[0], set()).add(word.lstrip(word[0]))
    return "(?:" + "|".join(f"{first}{first}*+" + ("" if "" in rest else f"[\\W_]*+{broken_pattern(rest)}")
                            for first, rest in sorted(rests.items())) + ")" if words else "(?!)"


def parts_of(word: str) -> list[str]:
    """A word and its beginnings of at least four letters (marked with ``*``)."""
    return [word, *(word[:n] + "*" for n in range(4, min(len(word), 12)))]


class ToxicityModel:
    """Scores text by the weight of its toxic words and how densely they occur."""

    def __init__(self, letters: LetterModel, lexicon: dict[str, float], classifier: SparseLogistic | None = None):
        self.letters, self.classifier = letters, classifier
        self.known: dict[str, float] = {}
        self.learn_words(lexicon)

    def learn_words(self, lexicon: dict[str, float]) -> None:
        """Take over toxic words and beginnings of words, with their weights."""
        self.lexicon, self.starts = lexicon, {part[:4] for part in lexicon}
        spelled = {part for part in lexicon if re.fullmatch(r"[a-z]+\*?", part)}
        self.letters.learn_words(spelled)
        self.hidden = re.compile(broken_pattern({shape(part.rstrip("*")) for part in spelled}))

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def restore(self, text: str) -> str:
        """Lower-case text with spaced, stretched and lookalike spellings undone."""
        text, restored, done = text.lower(), [], 0
        for start, end in self._broken(text):
            restored += [*map(self.restore_word, text[done:start].split()), self._joined(text[start:end])]
            done = end
        return " ".join(filter(None, restored + [*map(self.restore_word, text[done:].split())]))

    def restore_word(self, word: str) -> str:
        """A lower-case word without punctuation at its ends, with lookalikes and repeats undone.

        Words without a letter are numbers. Others are restored unless they are likelier a code.
        """
        core = word.lstrip(_BEFORE).rstrip(_AFTER)
        plain = _PLAIN.fullmatch(core)
        if plain and not _STRETCHED.search(core) or not _DISGUISED.fullmatch(core) or not any(map(str.isalpha, core)):
            return core
        score, text = self.letters.restore(core)
        return text if plain or score > CODE_SIGN * len(core) else core

    def _joined(self, text: str) -> str:
        return self.letters.restore(_BREAKS.sub(" ", text.rstrip(_AFTER)).strip())[1]

    def _broken(self, text: str):
        """Start and end of words whose signs, breaks aside, could spell a toxic word.

        Only there can other word breaks change a score, so only there are they searched.
        """
        done = 0
        for found in self.hidden.finditer(shape(text)):
            start, end = found.span()
            if start >= done and (_BREAKS.search(text, start, end) or text[end:end + 1].isspace()):
                while start > done and not text[start - 1].isspace():
                    start -= 1
                done = _ENDING.match(text, end).end()
                yield start, done

    def _weight(self, restored: str) -> float:
        return sum(max(self.lexicon.get(part, 0.0) for part in parts_of(word))
                   for word in restored.split() if word[:4] in self.starts)

    def _look_up(self, word: str) -> float:
        if len(self.known) >= STORED_WORDS:
            self.known = {}
        found = self.known[word] = self._weight(self.restore_word(word))
        return found

    def features(self, text: str | None) -> np.ndarray:
        text = (text or "").lower()
        words, known = text.split(), self.known
        total = sum([known[w] if w in known else self._look_up(w) for w in words])
        for start, end in self._broken(text):
            as_written = sum([known[w] if w in known else self._look_up(w) for w in text[start:end].split()])
            total += max(0.0, self._weight(self._joined(text[start:end])) - as_written)
        return np.array([1.0, np.log1p(total), np.log1p(100.0 * total / (len(words) + 10.0)), np.log1p(len(words)) / 5.0])

    def score(self, text: str | None) -> float:
        """Probability between 0 and 1; without training every text scores 0."""
        if self.classifier is None:
            return 0.0
        return float(self.classifier.probabilities(np.arange(4), self.features(text))[1])

    def column(self, text: Column | str) -> Column:
        """Column of scores; null texts are scored as empty ones."""
        @F.arrow_udf("double")
        def of(texts: pa.Array) -> pa.Array:
            return pa.array([self.score(t.as_py()) for t in texts], pa.float64())
        return of(text)


def letter_counts(texts: DataFrame) -> np.ndarray:
    """Counts of three letters in a row over all rows of the one-column table."""
    def count(batches):
        found = np.zeros(SYMBOLS ** 3, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                found += LetterModel.count(text.as_py() or "")
        index = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(index), pa.array(found[index])], names=["at", "n"])
    totals = np.zeros(SYMBOLS ** 3, dtype=np.int64)
    for row in texts.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        totals[row.at] = row.n
    return totals


def word_evidence(labelled: DataFrame, letters: LetterModel, least_rows: int = 3, least_weight: float = 2.5) -> dict:
    """Words and word beginnings that occur mostly in toxic rows, with their log odds.

    ``labelled`` has the columns ``text`` and ``toxic`` (0 or 1).
    """
    model = ToxicityModel(letters, {})

    def counted(found):
        parts = list(found[0].keys() | found[1].keys())
        return pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.string()), pa.array([found[1][p] for p in parts], pa.int64()),
             pa.array([found[0][p] for p in parts], pa.int64())], names=["part", "toxic", "clean"])

    def count(batches):
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                words = set(model.restore(text.as_py() or "").split())
                found[toxic.as_py()].update({part for word in words for part in parts_of(word)})
                if len(found[0]) + len(found[1]) > COUNTED_WORDS:
                    yield counted(found)
                    found = {0: Counter(), 1: Counter()}
        yield counted(found)

    rows = labelled.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    weight = F.log((F.col("toxic") + 0.5) / (rows.toxic + 1)) - F.log((F.col("clean") + 0.5) / (rows.clean + 1))
    found = (labelled.select("text", F.col("toxic").cast("int")).mapInArrow(count, "part string, toxic long, clean long")
             .groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where(F.col("toxic") >= least_rows).select("part", weight.alias("weight"))
             .where(F.col("weight") >= least_weight))
    return {row.part: row.weight for row in found.collect()}


def train_toxicity_model(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                         toxic: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn letter statistics from all of ``texts`` and toxic words from those with ``labels``.

    At most ``sample_rows`` labels, drawn by a hash of the key, fit the classifier. One half of
    their texts gives the toxic words, the other half the score's dependence on how many there are.
    Null texts and labels are not learned from, other columns are ignored, and without a label of
    either kind the model scores every text 0.
    """
    shared_dir(texts.sparkSession)
    letters = LetterModel(letter_counts(texts.select(text)))
    drawn = (labels.where(F.col(toxic).isNotNull())
             .select(F.col(key).alias("key"), F.col(toxic).alias("toxic"), F.xxhash64(key).alias("draw"))
             .orderBy("draw", "key").limit(sample_rows))
    sample = (texts.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
              .join(F.broadcast(drawn), "key").checkpoint())
    model = ToxicityModel(letters, {})
    if sample.agg(F.countDistinct("toxic")).first()[0] < 2:
        return model
    model.learn_words(word_evidence(sample.where("draw % 2 = 0").select("text", "toxic"), letters))

    @F.arrow_udf("array<double>")
    def features(column: pa.Array) -> pa.Array:
        return pa.array([model.features(t.as_py()) for t in column], pa.list_(pa.float64()))

    rest = sample.where("draw % 2 <> 0").select("draw", "toxic", features("text").alias("f")).collect()
    examples = [(int(row.toxic), np.arange(4), np.array(row.f)) for row in sorted(rest, key=lambda r: r.draw)]
    model.classifier = SparseLogistic([0, 1], 4, alpha=0.3, l1=0.0, l2=0.001).fit(examples, epochs=10)
    return model
