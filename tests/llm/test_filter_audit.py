"""The filter audit against a plain run of every order."""

import random
import re
from collections import Counter
from itertools import permutations

from glucospark.llm import filter_audit

FAILS = {
    "A": lambda t, w: len(w) < 200,
    "B": lambda t, w: 100 * len(set(w)) < 50 * len(w),
    "C": lambda t, w: 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
    "D": lambda t, w: re.search(r"[#$%&*|]", t) is not None,
}


def audit(spark, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part string, failed string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return filter_audit.filter_interactions(filter_audit.with_labels(docs, marks), filter_audit.failing_ids(docs), "ABCDE").collect()


def brute_force(rows, labels):
    quality, toxic = {i: q == 1 for i, q, _ in labels}, {i: t == 1 for i, _, t in labels}
    docs, out = [], {}
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {k for k, rule in FAILS.items() if rule(text, words)}
        if any((other or "") == text and i < doc_id for i, other, *_ in rows):
            failed.add("E")
        docs.append((doc_id, source or "", failed))
    for part in {d[1] for d in docs}:
        inside, shapley = [d for d in docs if d[1] == part], Counter()
        for order in permutations("ABCDE"):
            left = inside
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[2]]
                left = [d for d in left if name not in d[2]]
                fails = sum(name in d[2] for d in inside)
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), fails - len(gone), sum(d[2] == {name} for d in inside),
                    sum(quality.get(d[0], False) for d in gone), sum(toxic.get(d[0], False) for d in gone),
                ]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return out


def test_equals_filtering_in_every_order(spark):
    rng = random.Random(4)
    pool = ["word%d" % i for i in range(400)]
    rows = []
    for i in range(120):
        words = rng.choices(pool[: rng.choice([5, 400])], k=rng.choice([0, 3, 199, 200, 260]))
        text = rng.choice([" ", "\n", "  "]).join(words) + rng.choice(["", "", "ABCDEFG" * 20, "#"])
        rows.append((i * 7, rng.choice([text, text, "same text", "", None]), rng.choice(["a", "a", "b", "", None]), "x", "y"))
    labels = [(i * 7, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 120, 2)] + [(5, 1, 1)]
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in audit(spark, rows, labels)}
    assert got == brute_force(rows, labels) and len(got) == 3 * 600


def test_odd_rows(spark):
    assert audit(spark, [], []) == []
    rows = [(None, "no id", "s", "", "")] + [(1, "same id", "s", "", "")] * 2
    got = {(r.filter_order, r.step): r for r in audit(spark, rows, [])}
    assert got["ABCDE", 1].removed == 2 and got["EDCBA", 1].removed == 0
