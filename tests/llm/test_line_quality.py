"""The field over lines against all labellings, and held-out accuracy."""

from itertools import product

import numpy as np

from glucospark.llm import line_quality


def test_marginals_equal_all_labellings():
    rng = np.random.default_rng(2)
    counts = np.array([3, 1, 4, 1, 2])
    scores, moves = rng.normal(size=(counts.sum(), 2)), rng.normal(size=(2, 2))
    got, pairs, log_sum = line_quality.marginals(scores, moves, counts)
    want, want_pairs, want_log = np.zeros_like(scores), np.zeros((2, 2)), 0.0
    for start, n in zip(np.cumsum(counts) - counts, counts):
        labellings = list(product((0, 1), repeat=int(n)))
        weight = np.array([np.exp(sum(scores[start + t, l] for t, l in enumerate(ls)) + sum(moves[a, b] for a, b in zip(ls, ls[1:]))) for ls in labellings])
        want_log += np.log(weight.sum())
        for ls, w in zip(labellings, weight / weight.sum()):
            for t, l in enumerate(ls):
                want[start + t, l] += w
            for a, b in zip(ls, ls[1:]):
                want_pairs[a, b] += w
    assert np.allclose(got, want) and np.allclose(pairs, want_pairs) and np.isclose(log_sum, want_log)


def test_held_out_documents_are_told_apart(spark, sf001):
    scored = line_quality.document_line_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality IS NOT NULL")
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert np.mean(good[:, None] > bad) > 0.97
    assert np.mean(good >= 0.5) > 0.97 and np.mean(bad < 0.5) > 0.8


def test_odd_rows(spark):
    texts = [None, "", "\n \n", "One line.", "x" * 200_000, "a b\n" * 20_000, "One line."]
    docs = spark.createDataFrame([(i, t, 0.5, "n") for i, t in enumerate(texts)], "doc_id long, text string, score double, lang string")
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(7)] * 2, "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.score for r in line_quality.score_line_quality(docs, line_quality.fit_line_quality(docs, labels)).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[6]
    untrained = line_quality.fit_line_quality(docs, labels.limit(0))
    assert {r.score for r in line_quality.score_line_quality(docs, untrained).collect()} == {0.5}
    assert line_quality.score_line_quality(docs.limit(0), untrained).collect() == []
