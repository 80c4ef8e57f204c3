"""Approximate nearest neighbours by inner product, with a forest of hash prefixes.

Each tree gives every vector a long string of bits, one for the side of each random
hyperplane it lies on, and keeps the strings in a sorted array. Vectors that share a
longer prefix with the query tend to be nearer. A query first descends to its
longest prefix match in every tree, then ascends in all trees together, one bit at a
time, until enough vectors share the prefix; these are scored exactly.

Rows are dealt out over shards of bounded size, each with a forest of its own, and
every query visits every shard as a stream. A shard's candidates do not thin out as
the table grows, so recall does not fall with its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucospark.llm.tables import read_table
from glucospark.session import materialize, ship_package

TREES = 64
PREFIX_BITS = 32
#: Prefix matches to gather over all trees of a shard, a vector counted once for each tree.
MATCHES = 20_000
SHARD_ROWS = 50_000
NEAREST = 20
#: The share of rows that the registered search takes as queries: ids divisible by this.
QUERY_STEP = 20


class PrefixForest:
    """Sorted arrays of hash strings over one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int = TREES):
        self.ids, self.vectors = ids, vectors
        norms = np.linalg.norm(vectors, axis=1)
        self.scale = norms.max()
        # One more component makes all vectors equally long, so the largest inner product is the smallest angle.
        extra = np.sqrt(np.maximum(1 - (norms / self.scale) ** 2, 0))
        random = np.random.default_rng(5)
        self.planes = random.standard_normal((trees, vectors.shape[1] + 1, PREFIX_BITS))
        strings = self._strings(np.hstack([vectors / self.scale, extra[:, None]]))
        self.order = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, x: np.ndarray) -> np.ndarray:
        powers = np.uint64(1) << np.arange(PREFIX_BITS, dtype=np.uint64)[::-1]
        return np.stack([np.where(x @ planes > 0, powers, np.uint64(0)).sum(axis=1, dtype=np.uint64) for planes in self.planes])

    def matches(self, queries: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query, the slice of the sorted array that shares the query's prefix.

        Prefixes shorten in all trees together until ``least`` places match in total.
        """
        strings = self._strings(np.hstack([queries, np.zeros((len(queries), 1))]))
        low, high = np.zeros(strings.shape, np.int64), np.full(strings.shape, len(self.ids))
        open_queries = np.arange(len(queries))
        for length in range(PREFIX_BITS, 0, -1):
            free = np.uint64(PREFIX_BITS - length)
            begin = (strings[:, open_queries] >> free) << free
            a = np.stack([np.searchsorted(s, b) for s, b in zip(self.sorted, begin)])
            b = np.stack([np.searchsorted(s, b + (np.uint64(1) << free)) for s, b in zip(self.sorted, begin)])
            enough = (b - a).sum(axis=0) >= least
            low[:, open_queries[enough]], high[:, open_queries[enough]] = a[:, enough], b[:, enough]
            open_queries = open_queries[~enough]
            if not len(open_queries):
                break
        return low, high

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, least: int = MATCHES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``k`` best candidates of each query, itself left out; ties go to smaller ids."""
        low, high = self.matches(queries, least)
        for q, (own, vector) in enumerate(zip(query_ids, queries)):
            chosen = np.zeros(len(self.ids), bool)
            for order, a, b in zip(self.order, low[:, q], high[:, q]):
                chosen[order[a:b]] = True
            found = np.flatnonzero(chosen & (self.ids != own))
            scores = (self.vectors[found] * vector).sum(axis=1)
            if len(found) > k:
                best = scores >= np.partition(scores, -k)[-k]
                found, scores = found[best], scores[best]
            first = np.lexsort((self.ids[found], -scores))[:k]
            yield self.ids[found[first]], scores[first]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows whose vector has only finite components, not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    )


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each query, itself left out.

    Both sides have ``vec_id`` and ``embedding``. Null, zero and non-finite vectors take
    no part; only vectors of the same length are compared; repeated rows count once. Of
    vectors that are equal in all components only the ``k + 1`` with the smallest ids can
    be among the ``k`` nearest of any query, so the others are not indexed.
    """
    ship_package(vectors.sparkSession)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = usable_vectors(vectors).distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    rows = materialize(rows, "search-vectors")
    shards = max(1, math.ceil(rows.count() / shard_rows))
    own = rows.withColumns({"shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)), "asks": F.lit(False)})
    asked = usable_vectors(queries).distinct().withColumns({"shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")), "asks": F.lit(True)})
    dealt = own.unionByName(asked).withColumn("length", F.size("embedding")).repartition(shards, "shard")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, forest = None, [], None
        for batch in batches:
            ids, shard, length, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "shard", "length", "asks"))
            values, at = batch.column("embedding").flatten().to_numpy(), np.concatenate([[0], np.cumsum(length)])
            cuts = np.flatnonzero((np.diff(shard) != 0) | (np.diff(length) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(ids)]):
                if a == b:
                    continue
                x = values[at[a] : at[b]].reshape(b - a, length[a])
                if place != (shard[a], length[a]):
                    place, held, forest = (shard[a], length[a]), [], None
                if not asks[a]:
                    held.append((ids[a:b], x))
                    continue
                if not held and forest is None:
                    continue
                if forest is None:
                    forest = PrefixForest(np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held]))
                    held = []
                for c in range(a, b, 256):
                    part = slice(c, min(c + 256, b))
                    found = list(forest.search(ids[part], x[part.start - a : part.stop - a], k))
                    columns = [np.repeat(ids[part], [len(i) for i, _ in found]), np.concatenate([i for i, _ in found]), np.concatenate([s for _, s in found])]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    found = dealt.sortWithinPartitions("shard", "length", "asks").mapInArrow(answer, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
