"""Toxicity of documents from a string-kernel classifier of their words.

Two words are compared by the characters they share in the same order, gaps
allowed: the gap-weighted subsequence kernel over four characters, where a match
counts less the further it is stretched. An insult with characters slipped in, or
with an ending of its own, therefore stays close to the insult. A linear support
vector machine (SVM) works on the words' similarities to a set of landmark words
(the Nyström approximation of the kernel).

Labels belong to whole texts, of which only a few words are insults. Training
therefore starts from words that occur far more often in toxic texts than in clean
ones, and after a first fit goes on with the clean words that were mistaken for
insults. Each insult is also learned with a strange character slipped in. A logistic curve over the insults in a text and its length gives the
text's score.

Since the machine is linear in the similarities, and these are linear in the
weighted subsequences of a word, the fitted model is one weight for each
subsequence. Each distinct word is scored once per task.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucospark.llm.tables import read_table
from glucospark.session import ship_package

BITS = 6
ORDER = 4
#: Longest stretch of a subsequence, and the weight of each character it skips.
SPAN = 7
GAP = 0.75
#: Subsequences are told apart by this many bits of a hash.
KEY_BITS = 20
START = 1
MARK = 0

#: Bounds of the training sample: labelled texts of each kind, distinct clean words, landmarks.
TOXIC_TEXTS = 1500
CLEAN_TEXTS = 4500
CLEAN_WORDS = 20_000
LANDMARKS = 240

#: Distinct words a task remembers; beyond it the table starts anew.
REMEMBERED = 600_000

#: Characters of a word that are looked at together.
LONGEST_WORD = 60

SPELLED = re.compile(r"(?<!\S)\w(?:[ .*_-]\w){3,}(?!\S)")


def _symbols(points: np.ndarray) -> np.ndarray:
    """Symbol of each code point: 26 letters, 10 digits, the rest of the letters spread over 25 more."""
    table = np.full(0x250, MARK, np.int64)
    for c in range(0x250):
        if chr(c).isalnum():
            table[c] = 2 + c - 97 if 97 <= c < 123 else 28 + c - 48 if c < 58 else 38 + c % 25
    return np.where(points < 0x250, table[np.minimum(points, 0x24F)], 38 + points % 25)


@cache
def _places(length: int) -> tuple[np.ndarray, np.ndarray]:
    """All places of ``ORDER`` characters within a word, with their weights scaled to unit length."""
    found = [(i, *rest) for i in range(length) for rest in combinations(range(i + 1, min(i + SPAN, length)), ORDER - 1)]
    places = np.array(found, np.int64).reshape(-1, ORDER).T
    weight = GAP ** (places[-1] - places[0] - ORDER + 1.0)
    return places, (weight / np.sqrt((weight**2).sum() or 1.0)).astype(np.float32)


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of equal length together: their numbers, their subsequences (a column for each word)
    and the weights of these.

    Only letters and digits count; each word begins with a mark of its start.
    """
    points = np.frombuffer(("\n" + "\n".join(words)).encode("utf-32-le"), np.uint32).astype(np.int64)
    starts = points == 10
    symbols = np.where(starts, START, _symbols(points))
    kept = symbols != MARK
    word, symbols = (np.cumsum(starts) - 1)[kept], symbols[kept].astype(np.uint32)
    lengths = np.bincount(word, minlength=len(words))
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    for n in np.unique(lengths):
        members = np.flatnonzero(lengths == n)
        places, weight = _places(int(n))
        step = max(1, 1_000_000 // max(len(weight), 1))
        for part in np.array_split(members, -(-len(members) // step)):
            s = symbols[first[part] + np.arange(n)[:, None]]
            keys = np.zeros((len(weight), len(part)), np.uint32)
            for at, row in enumerate(places):
                keys |= (s << np.uint32(BITS * at))[row]
            yield part, (keys * np.uint32(2654435761)) >> np.uint32(32 - KEY_BITS), weight


@dataclass
class WordMachine:
    """A weight for each subsequence; above 0 a word counts as an insult."""

    weights: np.ndarray
    bias: float

    def score(self, words: list[str]) -> np.ndarray:
        out = np.full(len(words), self.bias)
        for at in range(0, len(words), 50_000):
            part = out[at : at + 50_000]
            for members, keys, weight in subsequences(words[at : at + 50_000]):
                part[members] += weight @ self.weights[keys]
        return out


def _similarities(words: list[str], landmarks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kernel of each word with each landmark; the landmarks' subsequences and their weights."""
    parts = list(subsequences(landmarks))
    keys = np.unique(np.concatenate([k.ravel() for _, k, _ in parts]))
    place = np.full(1 << KEY_BITS, len(keys))
    place[keys] = np.arange(len(keys))
    table = np.zeros((len(keys) + 1, len(landmarks)), np.float32)
    for members, found, weight in parts:
        np.add.at(table, (place[found], members), np.broadcast_to(weight[:, None], found.shape))
    table[-1] = 0
    kernel = np.zeros((len(words), len(landmarks)), np.float32)
    for members, found, weight in subsequences(words):
        for keys_at, w in zip(place[found], weight):
            kernel[members] += w * table[keys_at]
    return kernel, keys, table[:-1]


def fit_machine(insults: list[str], clean: list[str], clean_weight: np.ndarray, landmarks: list[str], steps: int = 200) -> WordMachine:
    """Squared-hinge SVM on the Nyström features, by accelerated gradient descent."""
    kernel, keys, table = _similarities(insults + clean, landmarks)
    own, _, _ = _similarities(landmarks, landmarks)
    values, vectors = np.linalg.eigh(own.astype(np.float64) + 1e-3 * np.eye(len(landmarks)))
    root = vectors / np.sqrt(np.maximum(values, 1e-3))
    x = np.hstack([kernel @ root.astype(np.float32), np.ones((len(kernel), 1), np.float32)])
    y = np.concatenate([np.ones(len(insults)), -np.ones(len(clean))])
    weight = np.concatenate([np.full(len(insults), 0.2 / max(len(insults), 1)), 0.8 * clean_weight / max(clean_weight.sum(), 1e-9)])
    y, weight = y.astype(np.float32), weight.astype(np.float32)
    penalty = np.float32(1e-5)
    rate = np.float32(1) / (2 * np.linalg.norm((x * weight[:, None]).T @ x, 2) + penalty)
    w, ahead = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(1 - y * (x @ ahead), 0)
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (weight * y * short))
        ahead, w = new + np.float32(step / (step + 3)) * (new - w), new
    weights = np.zeros(1 << KEY_BITS, np.float32)
    weights[keys] = table @ (root @ w[:-1])
    return WordMachine(weights, float(w[-1]))


def words_of(text: str) -> list[str]:
    """Lower-case words; letters spelled out one by one also form a word together.

    Words beyond ``LONGEST_WORD``, as in scripts without blanks, are cut into parts that
    overlap by half, so that any insult in them lies whole in one part.
    """
    text = text.lower()
    words = text.split() + [re.sub(r"[\W_]", "", m[0]) for m in SPELLED.finditer(text)]
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [part for word in words for part in ([word] if len(word) <= LONGEST_WORD else overlapping_parts(word))]


def overlapping_parts(word: str) -> list[str]:
    return [word[at : at + LONGEST_WORD] for at in range(0, len(word) - LONGEST_WORD // 2, LONGEST_WORD // 2)]


@dataclass
class ToxicityModel:
    """The word machine, and the logistic curve over a text's insults and length."""

    machine: WordMachine
    curve: np.ndarray

    @staticmethod
    def inputs(insults: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return np.stack([np.ones(len(insults)), np.log1p(insults), np.log1p(n_words), np.minimum(insults, 1)], axis=1)

    def scores(self, insults: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(insults, n_words) @ self.curve, -30, 30)))

    @classmethod
    def fit(cls, texts: list[str], toxic: np.ndarray) -> ToxicityModel:
        """Train on labelled texts; without both kinds of text every score is the share of toxic ones."""
        one: dict[str, str] = {}  # equal words of different texts share their memory
        documents = [[one.setdefault(w, w) for w in words_of(t)] for t in texts]
        n_words = np.array([len(d) for d in documents], float)
        if not toxic.any() or toxic.all():
            share = np.clip(toxic.mean() if len(toxic) else 0.0, 0.01, 0.99)
            return cls(WordMachine(np.zeros(1 << KEY_BITS, np.float32), -1.0), np.array([np.log(share / (1 - share)), 0, 0, 0]))
        in_toxic, in_clean, seen = Counter(), Counter(), set()
        for words, label in zip(documents, toxic):
            marks = _copy_marks(words)
            if not marks & seen:  # copies of one text would make its rare words look frequent
                (in_toxic if label else in_clean).update(set(words))
            seen |= marks
        share = (len(toxic) - toxic.sum() + 1) / (toxic.sum() + 1)
        ratio = {w: (n + 0.5) / (in_clean[w] + 0.5) * share for w, n in in_toxic.items() if n >= 4}
        insults = sorted(w for w, r in ratio.items() if r >= 30)
        clean = [w for w, _ in sorted(in_clean.items(), key=lambda x: (-x[1], x[0])) if ratio.get(w, 0) < 3]
        spread = clean[: CLEAN_WORDS // 2] + clean[CLEAN_WORDS // 2 :: max(1, 2 * len(clean) // CLEAN_WORDS)]
        best = sorted(insults, key=lambda w: (-in_toxic[w], w))[: LANDMARKS // 3]
        landmarks = best + spread[:: max(1, len(spread) // (LANDMARKS // 3))][: LANDMARKS // 3]
        count = lambda words: np.array([in_clean[w] for w in words], float)
        insults += [v for word in best for v in stretched(word)]
        machine = fit_machine(insults, spread, count(spread), landmarks)
        mistaken = [w for w, s in zip(clean, machine.score(clean)) if s > -0.3]
        mistaken = sorted(mistaken, key=lambda w: (-in_clean[w], w))[: CLEAN_WORDS // 4]
        again = sorted({*spread, *mistaken})
        weight = count(again) * np.where(np.isin(again, mistaken), 5.0, 1.0)
        machine = fit_machine(insults, again, weight, landmarks + mistaken[:: max(1, len(mistaken) // (LANDMARKS // 3))][: LANDMARKS // 3])
        every = list(one)
        hits = dict(zip(every, insult_strength(machine.score(every))))
        found = np.array([sum(map(hits.__getitem__, d)) for d in documents])
        return cls(machine, _fit_curve(cls.inputs(found, n_words), toxic))


def stretched(word: str) -> list[str]:
    """A word with a strange character slipped in at each place inside it."""
    return [word[:i] + "xzqjkv0137"[i % 10] + word[i:] for i in range(1, len(word))]


def _copy_marks(words: list[str]) -> set[tuple[int, int]]:
    """Smallest hashes of the word triples under four orders; near copies share at least one."""
    triples = np.array([zlib.crc32(" ".join(t).encode()) for t in zip(words, words[1:], words[2:])], np.uint32)
    return {(k, int((triples * np.uint32(m)).min())) for k, m in enumerate((1, 2654435761, 2246822519, 3266489917)) if len(triples)}


def insult_strength(scores: np.ndarray) -> np.ndarray:
    """0 below the boundary, rising to 1 at the SVM's margin."""
    return np.clip(2 * scores, 0, 1)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w = w + np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * w)
    return w


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each text between 0 and 1; a null text counts as an empty one."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            insults, n_words = np.zeros(len(texts)), np.zeros(len(texts))
            for at in range(0, len(texts), 500):
                documents = [words_of(t) for t in texts.iloc[at : at + 500].fillna("")]
                new = {w for d in documents for w in d if w not in known}
                if len(known) + len(new) > REMEMBERED:
                    known, new = {}, {w for d in documents for w in d}
                if new:
                    words = list(new)
                    known.update(zip(words, insult_strength(model.machine.score(words)).tolist()))
                insults[at : at + 500] = [sum(map(known.__getitem__, d)) for d in documents]
                n_words[at : at + 500] = [len(d) for d in documents]
            yield pd.Series(model.scores(insults, n_words))

    return scored(text)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents outside the held-out fifth.

    The sample holds at most ``TOXIC_TEXTS`` and ``CLEAN_TEXTS`` documents, those
    with the smallest hashes of their ids. Rows without a label are left out.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    chosen = [usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for kind, most in ((1, TOXIC_TEXTS), (0, CLEAN_TEXTS))]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").orderBy("doc_id", "toxic").toPandas()
    return ToxicityModel.fit(sample["text"].fillna("").tolist(), sample["toxic"].to_numpy(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``, repeated rows included."""
    ship_package(docs.sparkSession)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the ``labels`` table."""
    docs = read_table(spark, tables_dir, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))
