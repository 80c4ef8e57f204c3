"""Quality of documents from a conditional random field over their lines.

Each line is described by its form (length, symbols, capitals, repetition) and by the
form of its neighbours. A linear chain over the lines of a document labels each of
them good or bad; forward and backward sums give the probability of either label for
every line. The quality of a document is the mean of its lines' probabilities, weighted
by length, and put on a scale on which one half parts the two kinds of labelled
documents.

No word is looked at as such, so the field needs no vocabulary and no language. It is
trained on a bounded sample of labelled documents whose lines all take the document's
label. Null and blank texts have one empty line. Without labels of both kinds, every
score is the share of good ones (one half without any label).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucospark.llm.tables import read_table
from glucospark.session import ship_package

#: Labelled documents of each kind that the field is trained on.
SAMPLED = 3000
#: Texts described and decoded at once.
BLOCK = 500
SYMBOLS = re.compile(r"[^\w\s.,;:!?'\"()-]")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
MARKS = re.compile(r"[.,;:!?'\"()-]")
DIGITS = re.compile(r"[0-9]")
LINE_FEATURES = 12
FEATURES = 1 + 3 * LINE_FEATURES


def describe(line: str, seen: set[int]) -> tuple[float, ...]:
    """What a line looks like; ``seen`` holds the hashes of the earlier lines of its text."""
    words = line.split()
    if not words:
        return (1.0,) + (0.0,) * (LINE_FEATURES - 1)
    n, size = len(words), sum(map(len, words))
    key = hash(line)
    repeated = key in seen
    seen.add(key)
    symbols = len(SYMBOLS.findall(line))
    return (
        0.0,
        min(np.log1p(n) / 5, 2.0),
        min(size / n / 10, 3.0),
        symbols / size,
        float(symbols > 0),
        len(CAPITALS.findall(line)) / size,
        len(MARKS.findall(line)) / size,
        len(DIGITS.findall(line)) / size,
        1 - len(set(words)) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        float(line.rstrip()[-1] in ".!?:\"'"),
        float(repeated),
    )


def line_table(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines (their own, the previous and the next line's), their lengths, and lines of each text."""
    own, lengths, counts = [], [], []
    for text in texts:
        seen: set[int] = set()
        lines = [line for line in text.split("\n") if line and not line.isspace()] or [""]
        own.extend(describe(line, seen) for line in lines)
        lengths.extend(len(line) + 1 for line in lines)
        counts.append(len(lines))
    own, counts = np.array(own).reshape(-1, LINE_FEATURES), np.array(counts, int)
    ends = np.cumsum(counts)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[ends - counts] = 0
    after[ends - 1] = 0
    return np.hstack([np.ones((len(own), 1)), own, before, after]), np.array(lengths, float), counts


def by_position(counts: np.ndarray) -> list[np.ndarray]:
    """For each place in a chain, the rows of all chains that are long enough, longest chain first."""
    order = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    reach = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
    return [starts[:n] + t for t, n in enumerate(reach)]


def marginals(scores: np.ndarray, moves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Label probabilities of each line, expected moves between labels, and the log sum over all labellings.

    ``scores`` has a row for each line and a column for each label. All chains of a
    block advance together; every step's sums are scaled to one.
    """
    steps = by_position(counts)
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    factor = np.exp(moves)
    forward, scale = np.empty_like(local), np.empty(len(local))
    for t, rows in enumerate(steps):
        now = local[rows] if t == 0 else (forward[rows - 1] @ factor) * local[rows]
        scale[rows] = now.sum(axis=1)
        forward[rows] = now / scale[rows, None]
    backward, pairs = np.ones_like(local), np.zeros((2, 2))
    for rows in reversed(steps[1:]):
        ahead = local[rows] * backward[rows] / scale[rows, None]
        pairs += (forward[rows - 1].T @ ahead) * factor
        backward[rows - 1] = ahead @ factor.T
    return forward * backward, pairs, np.log(scale).sum() + scores.max(axis=1).sum()


@dataclass
class LineField:
    """Weights of a line's features for ``good`` (``bad`` has none), of moves between labels, and the scale of scores."""

    weights: np.ndarray
    moves: np.ndarray
    scale: tuple[float, float]

    def good_share(self, x: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """For each text, the probability that a line is good, averaged by length."""
        good = marginals(np.column_stack([np.zeros(len(x)), x @ self.weights]), self.moves, counts)[0][:, 1]
        starts = np.cumsum(counts) - counts
        return np.add.reduceat(good * lengths, starts) / np.add.reduceat(lengths, starts)

    def scores(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        return self.scaled(self.good_share(*line_table(texts)))

    def scaled(self, share: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] + self.scale[1] * log_odds(share), -30, 30)))

    @classmethod
    def fit(cls, texts: list[str], good: np.ndarray, penalty: float = 1.0, steps: int = 300) -> LineField:
        """Maximum likelihood of the labellings, with a small penalty on all weights."""
        untrained = cls(np.zeros(FEATURES), np.zeros((2, 2)), (0.0, 0.0))
        if not len(good) or good.all() or not good.any():
            untrained.scale = (float(log_odds(np.array((good.sum() + 0.5) / (len(good) + 1)))), 0.0)
            return untrained
        x, lengths, counts = line_table(texts)
        label = np.repeat(good.astype(int), counts)
        same = np.bincount(good.astype(int), counts - 1, 2)  # moves between the lines of a document keep its label
        field, velocity, rate = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4), np.full(FEATURES + 4, 0.05)
        square = np.zeros(FEATURES + 4)
        for step in range(1, steps + 1):
            p, pairs, _ = marginals(np.column_stack([np.zeros(len(x)), x @ field[:FEATURES]]), field[FEATURES:].reshape(2, 2), counts)
            slope = np.append(x.T @ (label - p[:, 1]), (np.diag(same) - pairs).ravel()) - penalty * field
            velocity = 0.9 * velocity + 0.1 * slope
            square = 0.99 * square + 0.01 * slope**2
            field = field + rate * velocity / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        trained = cls(field[:FEATURES], field[FEATURES:].reshape(2, 2), (0.0, 1.0))
        trained.scale = fit_scale(log_odds(trained.good_share(x, lengths, counts)), good)
        return trained


def log_odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-9, 1 - 1e-9)
    return np.log(share / (1 - share))


def fit_scale(value: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one value by Newton steps."""
    x, w = np.column_stack([np.ones(len(value)), value]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (good - p) - 0.1 * w)
    return float(w[0]), float(max(w[1], 1e-6))


def line_quality(text: Column, field: LineField) -> Column:
    """Score of each text between 0 and 1; a null text counts as an empty one."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            blocks = (texts.iloc[at : at + BLOCK].fillna("").tolist() for at in range(0, len(texts), BLOCK))
            yield pd.Series(np.concatenate([field.scores(block) for block in blocks] or [np.zeros(0)]))

    return scored(text)


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_line_quality(docs: DataFrame, labels: DataFrame, sampled: int = SAMPLED) -> LineField:
    """Fit on at most ``sampled`` labelled documents of each kind, those with the smallest hashes of their ids."""
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality").distinct()
    chosen = [usable.where(F.col("quality") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sampled) for kind in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").orderBy("doc_id", "quality").toPandas()
    return LineField.fit(sample["text"].fillna("").tolist(), sample["quality"].to_numpy(float))


def score_line_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``, repeated rows included."""
    ship_package(docs.sparkSession)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), line_quality(F.col("text"), field).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned from the ``labels`` table."""
    docs = read_table(spark, tables_dir, "documents")
    return score_line_quality(docs, fit_line_quality(docs, read_table(spark, tables_dir, "labels")))
