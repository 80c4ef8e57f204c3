"""Personal data in texts: exact patterns, and a conditional random field beside them.

The patterns find well-formed e-mail addresses, IP addresses, payment cards and
phone numbers. A linear-chain conditional random field (CRF) over word shapes adds
what their forms miss, such as phone numbers without a country code or card
numbers with dots between the digits. It is trained from a small table of marked
sentences and decoded by Viterbi over batches of word sequences. What it finds is
held to the same number rules as the patterns' matches, so that a long order
number does not pass for a payment card.

A sequence is a run of words around one that holds a digit or an ``@``; every
example of the four kinds has such a word, so no other part of a text is decoded.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucospark.llm.tables import read_table
from glucospark.session import ship_package

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: An address is what stands before an ``@`` in these characters, and a domain after it.
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
#: A text without this character has no match of the kind, so the search is left out.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MARK = re.compile(r"[0-9@]")
#: Words on either side of a marked one that belong to its sequence.
REACH = 2
EXAMPLES = Path(__file__).with_name("personal_data_examples.txt")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        parts = [part.lstrip("0") for part in re.findall("[0-9]+", found)[:4]]
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Where e-mail addresses begin and end, found from each ``@`` so that long runs of letters cost no more than others."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(MAILBOX))
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            end = domain.end()
        else:
            end = at + 1
        at = text.find("@", end)


def pattern_spans(text: str) -> list[Span]:
    """Valid matches of the patterns, by kind and start; ends are exclusive."""
    found = [("email", *span) for span in addresses(text)]
    return found + [
        (kind, m.start(), m.end())
        for kind, pattern in PATTERNS.items()
        if NEEDS[kind] in text
        for m in pattern.finditer(text)
        if valid(kind, m[0])
    ]


@lru_cache(maxsize=1 << 16)
def shape(word: str) -> str:
    """Runs of letters as ``x``, of digits as ``d`` with their rough number, other characters once."""
    word = re.sub(r"[^\W\d_]+", "x", word[:80])
    word = re.sub(r"[0-9]+", lambda m: "d" + str(min(len(m[0]), 4) if len(m[0]) < 13 else 9), word)
    return re.sub(r"(\W)\1+", r"\1", word)


def features(words: list[str], i: int) -> list[str]:
    """Names of what holds for word ``i``: its shape, its marks, and the shapes beside it."""
    word = words[i]
    digits = sum(c.isdigit() for c in word)
    core = shape(word.strip(".,;:!?\"'()<>[]*#$%&|"))
    before = shape(words[i - 1]) if i else "^"
    after = shape(words[i + 1]) if i + 1 < len(words) else "$"
    return [
        "always", f"core={core}", f"digits={min(digits, 4) if digits < 7 else 7 if digits < 13 else 13}",
        f"at={'@' in word}", f"plus={word[:1] == '+'}", f"dots={min(core.count('.'), 4)}", f"letters={'x' in core}",
        f"bracket={word[:1] == '('}", f"before={before[:4]}", f"after={after[:4]}",
    ]


class ShapeCrf:
    """Linear-chain CRF: one weight for each feature and label, one for each pair of labels."""

    labels = ("none", *KINDS)

    def __init__(self, names: list[str]):
        self.index = {name: i for i, name in enumerate(names)}
        self.weights = np.zeros((len(names) + 1, len(self.labels)))  # the last row: unknown features
        self.moves = np.zeros((len(self.labels), len(self.labels)))

    def _rows(self, words: list[str]) -> list[list[int]]:
        unknown = len(self.index)
        return [[self.index.get(f, unknown) for f in features(words, i)] for i in range(len(words))]

    @classmethod
    def fit(cls, sentences: list[tuple[list[str], list[str]]], steps: int = 300, rate: float = 0.5, decay: float = 0.002) -> ShapeCrf:
        """Maximise the penalised log-likelihood by gradient ascent with the forward-backward sums."""
        crf = cls(sorted({f for words, _ in sentences for i in range(len(words)) for f in features(words, i)}))
        data = [(np.array(crf._rows(words)), np.array([cls.labels.index(t) for t in tags])) for words, tags in sentences if words]
        for _ in range(steps):
            up_weights, up_moves = -decay * crf.weights * len(data), -decay * crf.moves * len(data)
            for rows, tags in data:
                given, pairs = crf._marginals(crf.weights[rows].sum(axis=1))
                error = np.eye(len(cls.labels))[tags] - given
                np.add.at(up_weights, rows, error[:, None, :])
                np.add.at(up_moves, (tags[:-1], tags[1:]), 1.0)
                up_moves -= pairs
            crf.weights[:-1] += rate * up_weights[:-1] / len(data)
            crf.moves += rate * up_moves / len(data)
        return crf

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of each word, and expected moves between labels."""
        n = len(scores)
        local, moves = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(self.moves)
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[0] = local[0] / local[0].sum()
        for i in range(1, n):
            ahead[i] = local[i] * (ahead[i - 1] @ moves)
            ahead[i] /= ahead[i].sum()
        for i in range(n - 2, -1, -1):
            behind[i] = moves @ (local[i + 1] * behind[i + 1])
            behind[i] /= behind[i].sum()
        given = ahead * behind
        pairs = np.zeros_like(moves)
        for i in range(1, n):
            joint = ahead[i - 1][:, None] * moves * (local[i] * behind[i])[None, :]
            pairs += joint / joint.sum()
        return given / given.sum(axis=1, keepdims=True), pairs

    def decode(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """The best labels of each sequence; sequences of one length are decoded together."""
        out: list[np.ndarray] = [np.zeros(0, int)] * len(sequences)
        lengths = np.array([len(s) for s in sequences])
        for n in np.unique(lengths[lengths > 0]):
            members = np.flatnonzero(lengths == n)
            scores = self.weights[np.array([self._rows(sequences[m]) for m in members])].sum(axis=2)
            best, back = scores[:, 0], []
            for i in range(1, n):
                steps = best[:, :, None] + self.moves
                back.append(steps.argmax(axis=1))
                best = steps.max(axis=1) + scores[:, i]
            path = [best.argmax(axis=1)]
            for links in reversed(back):
                path.append(np.take_along_axis(links, path[-1][:, None], axis=1)[:, 0])
            for m, labels in zip(members, np.stack(path[::-1], axis=1)):
                out[m] = labels
        return out


def read_examples(lines: list[str]) -> list[tuple[list[str], list[str]]]:
    """Words and their labels from sentences whose spans are marked as ``<kind>...</kind>``."""
    out = []
    for line in lines:
        words, tags = [], []
        for part in re.split(r"(<(?:email|ip|card|phone)>.*?</\w+>)", line):
            m = re.fullmatch(r"<(\w+)>(.*)</\w+>", part)
            found = (m[2] if m else part).split()
            if words and found and not m and re.match(r"\S", part):  # a mark that follows the span directly
                words[-1] += found.pop(0)
            words += found
            tags += [m[1] if m else "none"] * len(found)
        out.append((words, tags))
    return out


def fit_crf(lines: list[str] | None = None) -> ShapeCrf:
    """Train on marked sentences, by default those beside this module."""
    return ShapeCrf.fit(read_examples(lines if lines is not None else EXAMPLES.read_text("utf-8").splitlines()))


def word_sequences(text: str) -> list[list[tuple[int, int]]]:
    """Places of the words around each word with a digit or ``@``; overlapping runs are joined."""
    if not MARK.search(text):
        return []
    words = [m.span() for m in WORD.finditer(text)]
    runs: list[list[int]] = []
    at = 0
    for m in MARK.finditer(text):
        if m.start() < at:
            continue
        low = _word_at(words, m.start())
        at = words[low][1]
        if runs and low - REACH <= runs[-1][1]:
            runs[-1][1] = min(low + REACH + 1, len(words))
        else:
            runs.append([max(low - REACH, 0), min(low + REACH + 1, len(words))])
    return [words[a:b] for a, b in runs]


def _word_at(words: list[tuple[int, int]], place: int) -> int:
    low, high = 0, len(words) - 1
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if words[middle][0] <= place else (low, middle - 1)
    return low


def added_spans(crf: ShapeCrf, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """What the field finds in each text beyond the spans known already."""
    runs = [(t, run) for t, text in enumerate(texts) for run in word_sequences(text)]
    labels = crf.decode([[texts[t][a:b] for a, b in run] for t, run in runs])
    out: list[list[Span]] = [[] for _ in texts]
    for (t, run), tags in zip(runs, labels):
        i = 0
        while i < len(run):
            j = i + 1
            while j < len(run) and tags[j] == tags[i]:
                j += 1
            if tags[i]:
                start, end = run[i][0], run[j - 1][1]
                found = texts[t][start:end]
                start += len(found) - len(found.lstrip("\"'<[|.,;:*#$%&"))
                end -= len(found) - len(found.rstrip("\"'>]|.,;:!?*#$%&)"))
                if valid(crf.labels[tags[i]], texts[t][start:end]) and MARK.search(texts[t], start, end) and all(end <= a or start >= b for _, a, b in known[t]):
                    out[t].append((crf.labels[tags[i]], start, end))
            i = j
    return out


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


FOUND = "base string, added string"


def personal_spans(text: Column, crf: ShapeCrf) -> Column:
    """Struct of ``base`` and ``added`` spans of each text, as ``kind:start:end`` joined by commas."""

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in batches:
            texts = column.fillna("").tolist()
            base = [pattern_spans(t) for t in texts]
            yield pd.DataFrame({"base": map(joined, base), "added": map(joined, added_spans(crf, texts, base))})

    return found(text)


def find_personal_data(docs: DataFrame, crf: ShapeCrf | None = None) -> DataFrame:
    """Personal data in every row of ``docs``, in code points of ``text``.

    ``n_<kind>`` and ``base_sha256`` describe the pattern matches; ``spans`` lists
    these and the ones the field adds. A null text counts as an empty one, repeated
    rows are searched each, other columns are ignored.
    """
    ship_package(docs.sparkSession)
    found = docs.select("doc_id", personal_spans(F.col("text"), crf or fit_crf()).alias("f"))
    return found.select(
        "doc_id",
        *(F.regexp_count("f.base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2("f.base", 256).alias("base_sha256"),
        merged_spans(F.col("f.base"), F.col("f.added")).alias("spans"),
    )


def merged_spans(base: Column, added: Column) -> Column:
    """Both lists in the order of kind and start."""
    every = F.filter(F.split(F.concat_ws(",", base, added), ","), lambda s: s != "")
    order = F.array(*map(F.lit, KINDS))
    parts = lambda s: F.split(s, ":")
    keyed = F.transform(every, lambda s: F.struct(F.array_position(order, parts(s)[0]), parts(s)[1].cast("long"), s.alias("span")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["span"]), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))
