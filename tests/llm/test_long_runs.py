"""Texts without blanks, and long runs of what patterns look for."""

import random
import re
import time

import numpy as np

from glucospark.llm import line_dedup, personal_data, toxicity

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_spans_equal_the_plain_patterns():
    rng = random.Random(1)
    parts = ["a", "b1", "@", "@", ".", ".", "_", "%", "-", "2", "25", "300", "007", " ", "+", "é", "4111111111111111"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        want = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if personal_data.valid(k, m[0])]
        assert personal_data.pattern_spans(text) == want


def test_long_runs_take_seconds():
    start = time.time()
    assert personal_data.pattern_spans("1.2.3." + "5" * 5000) == personal_data.pattern_spans("0" * 5000 + "1.2.3.") == []
    for text in ("7" * 1_000_000 + ".", "a" * 1_000_000 + "@", "@a" * 300_000, "+1" * 300_000):
        assert personal_data.pattern_spans(text) == []
    assert len(toxicity.words_of("字" * 1_000_000)) > 1
    assert time.time() - start < 20


def test_words_up_to_the_limit_stay_whole():
    longest = "w" * toxicity.LONGEST_WORD
    assert toxicity.words_of(f"short {longest}") == ["short", longest]
    insult = "i" * 20
    assert any(insult in part for part in toxicity.words_of("x" * 55 + insult + "x" * 55))


def test_long_lines_link_as_short_ones_do(monkeypatch):
    rng = random.Random(7)
    base = [bytes(rng.choices(b"abcdef ", k=300)) for _ in range(12)]
    lines = [line[: 300 - cut] + b"x" * cut for line in base for cut in (0, 10, 25, 60)]
    starts, ends = np.zeros(len(lines), int), np.full(len(lines), len(lines))
    pairs = lambda: [side.tolist() for side in line_dedup.similar_pairs(lines, starts, ends)]
    short = pairs()
    monkeypatch.setattr(line_dedup, "LONG_LINE", 100)
    assert short == pairs() and len(short[0]) >= 12
