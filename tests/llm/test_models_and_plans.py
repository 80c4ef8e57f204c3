"""Toxicity, language model, vector search, mixing and packing."""

import math
import random
from collections import Counter

import numpy as np

from glucospark.llm import language_model, mixing, packing, toxicity, vector_search


def test_toxicity_on_held_out_and_stretched_insults():
    # Sentences and insults are made up for the test.
    rng = random.Random(2)
    plain = ["".join(rng.choice(["ta", "re", "lo", "min", "sur", "ek", "pa"]) for _ in range(rng.randint(1, 4))) for _ in range(900)]
    text = lambda bad: " ".join(rng.choice(plain) for _ in range(60)) + "".join(f" {w}" for w in bad)
    insults = ["blockhead", "numbskull", "dimwit"]
    toxic = [text(rng.choices(insults, k=2)) for _ in range(150)]
    clean = [text([]) for _ in range(400)]
    model = toxicity.ToxicityModel.fit(toxic[:100] + clean[:300], np.array([1.0] * 100 + [0.0] * 300))
    score = lambda texts: [
        float(model.scores(np.array([toxicity.insult_strength(model.machine.score(d)).sum()]), np.array([float(len(d))]))[0]) for d in map(toxicity.words_of, texts)
    ]
    assert np.mean(np.array(score(toxic[100:])) >= 0.5) > 0.95 and np.mean(np.array(score(clean[300:])) < 0.5) > 0.95
    assert min(score([text(["blockxhead", "numb.skull"]), text(["d i m w i t", "dimwit!"])])) >= 0.5


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "word " * 30000, 5), (3, "word " * 30000, 5), (None, "x", 5)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(3, None)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(got) == 5 and all(0 <= r.score < 0.5 and r.predicted == 0 for r in got)


def test_language_model_scores(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["the", "cat", "Sat", "on", "mat", "über"]) for _ in range(rng.randint(1, 40))) for _ in range(80)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100, None), (101, "unseen wörds only"), (7, texts[7])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = language_model.score_texts(docs, docs["doc_id"] > 60, block_bytes=500).collect()
    assert len(got) == len(rows)
    tokens = lambda t: (t or "").encode().lower().split() + [b"\xff"]
    counts = Counter(w for i, t in rows if i <= 60 for w in tokens(t))
    total, kinds, text = sum(counts.values()), len(counts), dict(rows)
    for r in got:
        own = tokens(text[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own), rel_tol=1e-9)
    one = language_model.score_texts(docs, docs["doc_id"] > 60).collect()
    assert np.allclose(sorted(r.score for r in one), sorted(r.score for r in got))
    assert language_model.score_texts(docs.limit(0)).collect() == []


def test_arcs_of_a_state_sum_to_one():
    every = ["", *map(chr, range(33, 127))]  # all first bytes but some never seen
    keys, n = language_model.block_counts(["abab", "abba", *every], np.array([True, True] + [False] * len(every)))
    automaton = language_model.Automaton(keys, n)
    start = int.from_bytes(bytes([language_model.BEGIN]) * (language_model.ORDER - 1), "big")
    first = automaton.arcs >> 8 == start
    total = (10 ** automaton.log_weight[first & (automaton.arcs & 255 != language_model.BEGIN)]).sum()
    unseen = 10 ** automaton.log_weight[first].min() * (256 - first.sum() + 1)
    assert math.isclose(total + unseen, 1, abs_tol=1e-3)


def test_nearest_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    x[1000:1300] = x[1000]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), shard_rows=800).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    hits = 0
    for q in range(0, 3000, 100):
        scores = (x * x[q]).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        assert [r for r, _ in sorted(found[q])] == list(range(1, 21))
        hits += len({v for _, v in found[q]} & set(want))
    assert set(found) == set(range(0, 3000, 100)) and hits >= 0.9 * 600


def test_every_prefix_of_a_cycle_is_within_one_block():
    shares = mixing.whole_shares({"a": 5.0, "b": 3.3, "c": 0.001, "d": 1.0}, 256)
    assert sum(shares.values()) == 256 and min(shares.values()) >= 1
    run = Counter()
    for turn, (source, block, at) in enumerate(mixing.cycle(shares), start=1):
        assert at == turn - 1 and block == run[source]
        run[source] += 1
        assert all(abs(run[s] - n * turn / 256) < 1 for s, n in shares.items())


def test_mixing_places_every_row(spark):
    rows = [(i, "big" if i % 3 else "small", "t") for i in range(900)] + [(1000, None, None), (1001, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_turn string")
    turns = mixing.mixing_turns(docs, {"big": 1.0, "small": 1.0}, block_documents=10).toPandas().sort_values(["mix_turn", "mix_place"])
    assert len(turns) == 902 and not turns.mix_turn.isna().any() and not turns.duplicated(["mix_turn", "mix_place"]).any()
    first = turns[turns.source.notna()].head(400).source.value_counts()
    assert abs(first["big"] - first["small"]) <= 20
    assert mixing.mixed(docs).columns == docs.columns and mixing.mixed(docs.limit(0)).count() == 0


def test_packing_respects_room_and_conflicts(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice("abcdef"), f"w{i} " * rng.randint(1, 250)) for i in range(400)]
    rows += [(500, None, None), (501, "a", ""), (502, None, "copy of one text"), (503, None, "Copy of  one text"), (504, "b", "x " * 1000)]
    placed = packing.pack(spark.createDataFrame(rows, "doc_id long, source string, text string").coalesce(1), capacity=300, lot=100).toPandas()
    source, words = {i: s for i, s, _ in rows}, {i: len((t or "").split()) for i, _, t in rows}
    assert placed.groupby("doc_id").n_words.sum().to_dict() == words
    for _, group in placed.groupby("bin_id"):
        own = [source[i] for i in group.doc_id if source[i] is not None]
        assert group.n_words.sum() <= 300 and len(own) == len(set(own)) and not {502, 503} <= set(group.doc_id)


def test_sequences_are_full_with_few_sources_and_the_same_each_time(spark):
    rng = random.Random(12)
    for sources in ("a", "abc", "abcdefghijklmnopqrst"):
        rows = [(i, rng.choice(sources), " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randint(50, 900)))) for i in range(1200)]
        docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(7)
        placed = packing.pack(docs, parts=packing.PARTS)
        bins = placed.groupBy("bin_id").sum("n_words").toPandas()["sum(n_words)"]
        assert bins.sum() / len(bins) > 0.95 * packing.CAPACITY
        assert sorted(placed.collect()) == sorted(placed.collect())


def test_repeated_rows_share_a_place_in_the_mixture(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, "a")], "doc_id long, source string")
    turns = [(r.doc_id, r.mix_turn, r.mix_place) for r in mixing.mixing_turns(docs).collect()]
    assert len(turns) == 4 and len(set(turns)) == 2


def test_sequences_follow_the_order_of_the_files(spark, tmp_path):
    # Later files are larger, so Spark reads them first.
    docs = spark.range(12000).selectExpr("id AS doc_id", "'s' || id AS source", "repeat('w' || sha2(string(id), 256) || ' ', int(1 + id / 1000)) AS text")
    docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    placed = packing.document_packing(spark, str(tmp_path)).toPandas()
    lots = placed.groupby(placed.bin_id.to_numpy() // 2**36).doc_id.agg(["min", "max"]).sort_index()
    assert len(lots) > 1 and (lots["max"].to_numpy()[:-1] < lots["min"].to_numpy()[1:]).all()


def test_near_copies_of_two_sources_do_not_share_a_sequence(spark):
    rng = random.Random(15)
    text = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    edited = [*text[:200], "edited", *text[201:]]
    docs = spark.createDataFrame([(1, "a", " ".join(text)), (2, "b", " ".join(edited)), (3, "c", "other words")], "doc_id long, source string, text string")
    placed = {r.doc_id: r.bin_id for r in packing.pack(docs).collect()}
    assert placed[1] != placed[2] and placed[3] in (placed[1], placed[2])


def test_best_fit_takes_the_tightest_bin_without_conflict():
    assert packing.best_fit([(6, 0, -1), (5, 1, -1), (4, 0, -1), (4, 2, -1)], 10) == [0, 1, 1, 0]
