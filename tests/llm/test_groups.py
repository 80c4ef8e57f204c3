"""Near duplicates, repeated lines and components against brute force."""

import random
from itertools import combinations

import numpy as np

from glucospark.llm import line_dedup, linking, near_duplicates


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n))


def brute_components(ids, near):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_close_pairs_equal_brute_force():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = np.concatenate([[c ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, k, replace=False))) for k in (0, 1, 2, 3, 4, 2, 3) * 3] for c in centres])
    starts = np.repeat(np.arange(0, len(prints), 84), 84)[: len(prints)]
    ends = np.minimum(starts + 84, len(prints))
    for radius in (1, 3, 5):
        a, b = near_duplicates.close_pairs(prints, starts, ends, radius)
        want = {(i, j) for i, j in combinations(range(len(prints)), 2) if starts[i] == starts[j] and int(prints[i] ^ prints[j]).bit_count() <= radius}
        assert set(zip(a.tolist(), b.tolist())) == want


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(60):
        base = words(rng, 300).split()
        for _ in range(rng.choice([1, 1, 3])):
            copy = list(base)
            copy[rng.randrange(300)] = "changed"
            rows.append((len(rows) + 5, " ".join(copy), "x"))
    rows += [(1, None, None), (2, "", "y"), (3, " \n", "z"), (4, "ONE two", ""), (1000, "one  TWO", ""), (1000, "one  TWO", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = near_duplicates.near_duplicate_groups(docs).collect()
    prints = {i: near_duplicates.simhash(t) for i, t, _ in rows}
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = brute_components(prints, near)
    assert len(got) == len(rows) and {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).collect() == []


def test_tiles_of_a_large_bucket_hold_every_pair(spark):
    members = spark.range(50).selectExpr("id AS item", "7L AS bucket").union(spark.sql("SELECT 99L, 8L"))
    tiles = {}
    for r in linking.tiled_buckets(members, "item", 4, chunk=10).collect():
        tiles.setdefault(r.tile, set()).add(r.item)
    assert {p for t in tiles.values() for p in combinations(sorted(t), 2)} == set(combinations(range(50), 2))


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id AS a", "id + 1 AS b").union(spark.sql("SELECT 900L, 800L"))
    got = {r.node: r.component for r in linking.connected_components(links, "test-links").collect()}
    assert got == {**{i: 1 for i in range(1, 201)}, 800: 800, 900: 800}


def test_repeated_lines_stay_once(spark):
    rng = random.Random(5)
    passage = words(rng, 60)
    edited = passage.replace(passage.split()[30], "edited", 1)
    own = [words(rng, 50) for _ in range(6)]
    rows = [
        (1, f"{own[0]}\n{passage}\nBye"),
        (2, f"{passage.upper()}\n{own[1]}\nBye"),
        (3, f"{own[2]}\n{edited}"),
        (4, None), (5, ""), (None, passage), (6, passage), (7, own[3] + "\n" + own[3]),
        (8, "ok\n\n" + own[4] + "\n\nOK"),
    ]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, removed int")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {1: rows[0][1], 2: own[1], 3: own[2], 4: None, 5: "", None: passage, 6: "", 7: own[3], 8: f"ok\n\n{own[4]}\n"}


def test_bands_find_nearly_all_similar_lines():
    rng, met, similar = random.Random(9), 0, 0
    for _ in range(300):
        line = words(rng, 40).split()
        other = list(line)
        for _ in range(2):
            other[rng.randrange(40)] = "new"
        a, b = (" ".join(x).encode() for x in (line, other))
        if len(line_dedup.similar_pairs([a, b], np.zeros(2, int), np.full(2, 2))[0]):
            similar += 1
            keys = line_dedup.band_keys([a, b])
            bands, sketches = keys[:, :-1], keys[:, -1].copy()
            met += bool(np.equal(*bands).any() and line_dedup.with_partners(np.zeros(2, int), sketches).all())
    assert similar > 100 and met >= 0.97 * similar


def test_lines_with_one_changed_character_are_linked(spark):
    line = "the boat left the harbour at dawn and came back by night"
    rows = [(1, line), (2, line.replace("dawn", "dawm")), (3, "the goat kept the harvest at down and gave back my light")]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: line, 2: "", 3: rows[2][1]}


def test_kept_lines_equal_those_of_a_comparison_of_all_pairs(spark):
    rng = random.Random(21)
    originals = [words(rng, rng.randint(8, 40)) for _ in range(60)]
    lines = []
    for _ in range(300):
        line = originals[rng.randrange(60)].split()
        if rng.random() < 0.7:  # one word changed, so that copies of short lines are less similar
            line[rng.randrange(len(line))] = words(rng, 1)
        lines.append(" ".join(line))
    rows = [(i, "\n".join(lines[i * 5 : i * 5 + 5])) for i in range(60)]
    sets = [{line[i : i + 5] for i in range(len(line) - 4)} for line in lines]
    root = list(range(len(lines)))
    for i, a in enumerate(sets):
        for j in range(i):
            if root[i] != root[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    want = {i: "\n".join(lines[k] for k in range(i * 5, i * 5 + 5) if root[k] == k) for i in range(60)}
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))
    assert 60 < sum(root[k] == k for k in range(300)) < 290
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_sketches_are_compared_within_their_tile_only():
    tile = np.array([1, 1, 1, 2, 3, 3])
    sketch = np.array([0, (1 << 40) - 1, 7, 7, 5, 5])
    assert line_dedup.with_partners(tile, sketch).tolist() == [True, False, True, False, True, True]
