"""Phrase mining against counting every phrase of every text."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from glucospark.llm import phrases


def brute_force(rows, least, longest, reported):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        scored = []
        for p, a in found.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and inside(q) and 100 * c >= 50 * a for q, c in found.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:reported], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return out


def made_texts(rng, n):
    words = ["the", "The", "new", "york", "city", "É", "é", " x", "a-b", "z\U0001f600", "of", "of"]
    joints = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n"]
    return ["".join(w + rng.choice(joints) for w in rng.choices(words, k=rng.choice([0, 1, 40, 300]))) for _ in range(n)]


def test_equals_counting_every_phrase(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["en", "en", "", None]), text) for text in made_texts(rng, 150)] + [("en", None), ("fr", "new york"), ("de", "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(5)
    for longest in (3, 4):
        got = phrases.collocations(docs, least=10, longest=longest, reported=60).orderBy("lang", "rank").collect()
        assert [tuple(r) for r in got] == sorted(brute_force(rows, 10, longest, 60), key=lambda r: r[:2])
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_blocks_and_slices_do_not_show(monkeypatch):
    text = b"a b. c d e" * 50 + b" no end " * 40 + b". x"
    monkeypatch.setattr(phrases, "SLICE_BYTES", 64)
    parts = list(phrases.slices(text))
    assert b"".join(parts) == text and len(parts) > 5 and all(p.endswith(b".") for p in parts[:-1])


def test_counts_take_little_room_on_their_way():
    rng = np.random.default_rng(5)
    hashes = np.sort(rng.integers(0, 1 << 32, 8000, np.uint32))
    gaps = np.diff(hashes, prepend=np.uint32(0))
    data = phrases.packed(gaps)
    assert len(data) < 0.75 * gaps.nbytes
    assert (np.cumsum(phrases.unpacked(pa.scalar(data, pa.binary()), 8000, np.uint32), dtype=np.uint32) == hashes).all()


def test_phrases_are_counted_across_blocks_and_shares(spark, monkeypatch):
    monkeypatch.setattr(phrases, "DEALT_BYTES", 200)
    monkeypatch.setattr(phrases, "SHARE_PLACES", 5000)
    rows = [("en", ["a", "\u00e9 b", ""], [3, 1 << 30, 1]), ("en", ["\u00e9 b", "a"], [1 << 30, 1]), ("de", ["a"], [4]), ("en", ["\u00e9 b"], [1 << 30]), ("fr", [], [])]
    relation = spark.createDataFrame([(*r, b"") for r in rows], phrases.RELATION).repartition(2)
    assert sorted(map(tuple, phrases.phrase_counts(relation, 4).collect())) == [("de", "a", 4), ("en", "a", 4), ("en", "\u00e9 b", 3 << 30)]
