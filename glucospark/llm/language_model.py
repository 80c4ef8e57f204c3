"""Log-probabilities of texts under a weighted backoff automaton of n-grams.

The model runs over the bytes of a text's words, joined by single blanks and closed
by an end mark, so it gives every text a probability, unknown words included. Its
states are the contexts of up to ``ORDER - 1`` bytes. An arc reads one byte; where a
state has no arc for it, a failure arc leads to the next shorter context at a cost.
With ``n(x)`` for how often ``x`` occurs in the training texts, the weight of an arc is

    p(c | context) = (n(context c) + STRENGTH * p(c | shorter context)) / (n(context) + STRENGTH)

and an unseen byte gets the same with ``n(context c) = 0``, which is the failure arc.

Neither the n-grams nor the words of a corpus have a bounded number, so the model is
never gathered in one place. Texts are grouped in blocks; each block names the words
and n-grams it has, Spark adds up their counts over all blocks, and sends each block
the counts of its own. On the way, the keys of a block travel as compressed arrays, one
for each share of the key space, instead of a row for each key. The block then builds its part of the automaton and reads its
texts from left to right, carrying the state and adding up the weights.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucospark.llm.tables import read_table, utf8
from glucospark.session import materialize, ship_package

ORDER = 6
STRENGTH = 4.0
#: Bytes that never occur in UTF-8.
BEGIN, END = 0xFE, 0xFF
#: Text in a block, in bytes, and the bytes that are handled at a time.
BLOCK_BYTES = 16_000_000
CHUNK_BYTES = 2_000_000


def end_token() -> bytes:
    return bytes([END])


def word_key(word: bytes) -> int:
    """A negative number for each word, from a 63-bit hash; n-grams have positive ones."""
    from xxhash import xxh64_intdigest as digest

    return (digest(word) >> 1) - (1 << 63)


def chunks(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, ``CHUNK_BYTES`` of text or one text at a time."""
    found, size = [], 0
    for text in texts:
        found.append(utf8(text).lower().split())  # on bytes, lower() and split() know only ASCII
        size += len(text or "")
        if size >= CHUNK_BYTES:
            yield found
            found, size = [], 0
    if found:
        yield found


def states(documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The last ``ORDER`` bytes at each place of the documents, packed; and where each document begins.

    The first place of a document stands before its first byte.
    """
    begin, end = bytes([BEGIN]) * ORDER, end_token()
    data = np.frombuffer(b"".join([begin + b" ".join(words) + end for words in documents]), np.uint8)
    keys = np.zeros(len(data), np.int64)
    for i in range(ORDER):
        keys[i:] |= data[: len(data) - i].astype(np.int64) << 8 * i
    starts = np.flatnonzero(keys == int.from_bytes(begin, "big"))
    own = np.ones(len(data), bool)
    for i in range(1, ORDER):
        own[starts - i] = False
    return keys[own], np.searchsorted(np.flatnonzero(own), starts)


def tagged(order: int, keys: np.ndarray) -> np.ndarray:
    """Keys of n-grams of different orders do not meet."""
    return keys | order << 8 * ORDER


def shorter(keys: np.ndarray, order: int) -> np.ndarray:
    return keys & (1 << 8 * order) - 1


def block_counts(texts: list[str | None], learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words and n-grams of a block, and how often they occur in the texts to learn from."""
    words, grams = [Counter(), Counter()], []
    at = 0
    for documents in chunks(texts):
        known = learn[at : at + len(documents)]
        at += len(documents)
        for document, learned in zip(documents, known):
            words[int(learned)].update(document)
        keys, starts = states(documents)
        learned = np.repeat(known, np.diff(np.append(starts, len(keys))))
        for group, weight in ((keys[learned], 1), (keys[~learned], 0)):
            found, n = np.unique(group, return_counts=True)
            grams.append((found, n * weight))
    words[1][end_token()] = int(learn.sum())
    every = words[1].keys() | words[0].keys()
    keys, counts = [np.fromiter(map(word_key, every), np.int64, len(every))], [np.fromiter((words[1][w] for w in every), np.int64, len(every))]
    gram, n = np.concatenate([g for g, _ in grams]), np.concatenate([n for _, n in grams])
    for order in range(ORDER, -1, -1):
        gram, place = np.unique(shorter(gram, order), return_inverse=True)
        n = np.bincount(place, weights=n).astype(np.int64)
        keys.append(tagged(order, gram))
        counts.append(n)
    return np.concatenate(keys), np.concatenate(counts)


def packed(values: np.ndarray) -> bytes:
    """A sorted or small-valued array of longs, compressed by its differences' bytes."""
    steps = np.diff(values, prepend=np.int64(0)).view(np.uint8).reshape(-1, 8)
    return pa.compress(np.ascontiguousarray(steps.T), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    steps = np.frombuffer(pa.decompress(data, 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.cumsum(np.ascontiguousarray(steps.T).view(np.int64)[:, 0])


def share_of(keys: np.ndarray, shares: int) -> np.ndarray:
    """The share of the key space that each key belongs to."""
    return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % shares


NAMED = "share int, block int, size int, keys binary, n binary"
ADDED = "block int, size int, keys binary, n binary, tokens long, kinds long"


def add_up(named: pa.Table) -> pa.Table:
    """Counts of one share of the key space over all blocks, given back to each block.

    ``tokens`` and ``kinds`` of the first row sum up the words of the share.
    """
    sizes = named["size"].to_numpy()
    keys = np.concatenate([unpacked(k, n) for k, n in zip(named["keys"].to_pylist(), sizes)])
    counts = np.concatenate([unpacked(c, n) for c, n in zip(named["n"].to_pylist(), sizes)])
    every, place = np.unique(keys, return_inverse=True)
    total = np.bincount(place, weights=counts).astype(np.int64)
    words = total[: np.searchsorted(every, 0)]
    rest = [0] * (len(sizes) - 1)
    answers = [packed(part) for part in np.split(total[place], np.cumsum(sizes)[:-1])]
    return pa.table(
        {
            "block": named["block"], "size": named["size"], "keys": named["keys"], "n": pa.array(answers, pa.binary()),
            "tokens": pa.array([int(words.sum()), *rest], pa.int64()), "kinds": pa.array([int(np.count_nonzero(words)), *rest], pa.int64()),
        }
    )


class Automaton:
    """The arcs that a block's texts need, with failure arcs resolved into their weights."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(float)
        first = int(np.searchsorted(keys, 0))
        self.word_keys, self.word_counts = keys[:first], counts[:first]
        arcs, weight = np.zeros(1, np.int64), np.full(1, 1 / 256)
        level = {k: slice(*np.searchsorted(keys, [k << 8 * ORDER, (k + 1) << 8 * ORDER])) for k in range(ORDER + 1)}
        for k in range(1, ORDER + 1):
            grams, n = shorter(keys[level[k]], k), counts[level[k]]
            contexts, total = shorter(keys[level[k - 1]], k - 1), counts[level[k - 1]]
            if k == 1:  # the place before the first byte is never read
                total = total - n[grams == BEGIN].sum()
            place = np.searchsorted(contexts, grams >> 8)
            # A context that ends a text, or the place before its first byte, is never read on from here.
            place = np.where(contexts[np.minimum(place, len(contexts) - 1)] == grams >> 8, np.minimum(place, len(contexts) - 1), 0)
            below = weight[np.searchsorted(arcs, shorter(grams, k - 1))]
            arcs, weight = grams, (n + STRENGTH * below) / (total[place] + STRENGTH)
        self.arcs, self.log_weight = arcs, np.log10(weight)
        self.shift = np.uint64(64 - 22)
        self.slots = np.zeros(1 << 22, np.int32)
        self.slots[self._slot(arcs)] = np.arange(len(arcs))

    def _slot(self, arcs: np.ndarray) -> np.ndarray:
        return (arcs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def read(self, documents: list[list[bytes]]) -> np.ndarray:
        """Log10 probability of each document."""
        keys, starts = states(documents)
        place = self.slots[self._slot(keys)]
        missed = np.flatnonzero(self.arcs[place] != keys)
        place[missed] = np.searchsorted(self.arcs, keys[missed])
        weights = self.log_weight[place]
        weights[starts] = 0
        return np.add.reduceat(weights, starts)


def _score_block(documents: pa.Table, counts: pa.Table) -> pa.Table:
    sizes = counts["size"].to_pylist()
    automaton = Automaton(*(np.concatenate([unpacked(x, n) for x, n in zip(counts[c].to_pylist(), sizes)]) for c in ("keys", "n")))
    end = automaton.word_counts[np.searchsorted(automaton.word_keys, word_key(end_token()))]
    n_tokens, n_known, base, score = [], [], [], []
    logs: dict[bytes, float] = {}
    for chunk in chunks(documents["text"].to_pylist()):
        new = list({w for words in chunk for w in words if w not in logs})
        found = automaton.word_counts[np.searchsorted(automaton.word_keys, np.fromiter(map(word_key, new), np.int64, len(new)))]
        logs.update(zip(new, np.log10(found + 0.5).tolist()))
        for words in chunk:
            values = np.fromiter(map(logs.__getitem__, words), float, len(words))
            n_tokens.append(len(words) + 1)
            n_known.append(int(np.count_nonzero(values > 0)) + int(end > 0))
            base.append(float(values.sum() + np.log10(end + 0.5)))
        score.append(automaton.read(chunk))
    return pa.table(
        {"doc_id": documents["doc_id"], "held_out": documents["held_out"], "n_tokens": pa.array(n_tokens, pa.int64()), "n_known": pa.array(n_known, pa.int64()), "base": pa.array(base, pa.float64()), "score": np.concatenate(score)}
    )


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(False))


def score_texts(docs: DataFrame, held: Column | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every row of ``docs`` with the model of the rows that are not ``held`` out.

    ``base_score`` is the same under single words with half a count added to each.
    Null texts count as empty ones, repeated rows are learned and scored each, other
    columns are ignored, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int")
    texts = docs.select(F.col("doc_id").cast("long"), "text", (held if held is not None else held_out(F.col("doc_id"))).alias("held_out"), block.alias("block"))
    dealt = texts.repartition(blocks, "block")

    def count(documents: pa.Table) -> pa.Table:
        keys, n = block_counts(documents["text"].to_pylist(), ~documents["held_out"].to_numpy())
        share = share_of(keys, blocks)
        order = np.lexsort((keys, share))
        cuts = np.flatnonzero(np.diff(share[order])) + 1
        parts = [(keys[part], n[part]) for part in np.split(order, cuts)]
        return pa.table(
            {
                "share": pa.array(share[order[[0, *cuts]]], pa.int32()),
                "block": pa.array([documents["block"][0].as_py()] * len(parts), pa.int32()),
                "size": pa.array([len(k) for k, _ in parts], pa.int32()),
                "keys": pa.array([packed(k) for k, _ in parts], pa.binary()),
                "n": pa.array([packed(c) for _, c in parts], pa.binary()),
            }
        )

    named = dealt.groupBy("block").applyInArrow(count, NAMED)
    answers = materialize(named.groupBy("share").applyInArrow(add_up, ADDED), "language-model-counts")
    tokens, kinds = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score_block, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double"
    )
    spread = F.log10(F.lit(tokens + 0.5 * (kinds + 1)))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * spread).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, learned from four fifths of them."""
    return score_texts(read_table(spark, tables_dir, "documents"))
