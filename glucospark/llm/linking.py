"""Shared steps of the operators that link similar items: buckets, tiles, components.

Items that may be similar meet in buckets. Buckets of any size are compared whole:
a large one is cut into chunks, and each pair of chunks forms a tile of bounded
size that one task compares. A tile passes on only a spanning forest of the links
it found, never all pairs. Components are then found by star contraction, in which
every step is a join or an aggregate, so no component gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucospark.session import materialize

#: Items in a chunk of a large bucket; a tile holds at most two chunks.
CHUNK = 1024


def tiled_buckets(members: DataFrame, item: str, partitions: int, chunk: int = CHUNK) -> DataFrame:
    """Members (``bucket``, ``item``, more columns) of all buckets with two or more different items.

    Adds ``tile``; rows of one tile are to be compared with each other, and each pair
    of items in a bucket shares at least one tile. Rows are dealt out by bucket once,
    and sizes are counted and joined back on that partitioning.
    """
    dealt = members.repartition(partitions, "bucket")
    sizes = (
        dealt.groupBy("bucket")
        .agg(F.min(item).alias("least"), F.max(item).alias("most"), F.count("*").alias("size"))
        .where("least <> most")
        .select("bucket", F.ceil(F.col("size") / chunk).cast("int").alias("chunks"))
    )
    own = F.pmod(F.xxhash64(item), F.col("chunks")).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.xxhash64(F.col("bucket"), F.least(F.col("own"), other), F.greatest(F.col("own"), other)))
    return dealt.join(sizes, "bucket").withColumn("own", own).withColumn("tile", F.explode(pair)).drop("own", "chunks", "bucket")


def in_whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Join batches sorted by ``key`` so that no group of equal keys is cut."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last == 0 and rest and rest[-1].column(key)[-1].as_py() == keys[0]:
            rest.append(batch)
            continue
        first = int(np.searchsorted(keys, rest[-1].column(key)[-1].as_py(), side="right")) if rest else 0
        if rest:
            yield pa.Table.from_batches([*rest, batch.slice(0, first)])
        if last > first:
            yield pa.Table.from_batches([batch.slice(first, last - first)])
        rest = [batch.slice(max(last, first))] if batch.num_rows > max(last, first) else []
    if rest:
        yield pa.Table.from_batches(rest)


def group_bounds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of sorted ``keys``, where its group begins and ends."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(keys)))
    return np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items, the smallest one it is connected to by the links ``a - b``."""
    root = np.arange(n)
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            break
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def connected_components(links: DataFrame, name: str) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``: long); the component is its smallest node.

    Each round links the neighbours of every node to the smallest of them, first
    the larger ones, then the smaller ones, until each component is a star around
    its smallest node. Rounds grow with the logarithm of the longest chain. Each
    round's links are written to the shared folder, which keeps plans short and
    survives lost executors.
    """

    def written(df: DataFrame) -> tuple[DataFrame, tuple]:
        table = materialize(df.distinct(), name)
        return table, tuple(table.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    ends = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    stars, before = written(ends)
    while before[0]:
        near = stars.select(F.col("high").alias("at"), F.col("low").alias("to")).union(stars.select("low", "high"))
        least = near.groupBy("at").agg(F.least(F.min("to"), F.col("at")).alias("least"))
        large = near.where("to > at").join(least, "at").select(F.col("to").alias("high"), F.col("least").alias("low"))
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        stars, now = written(small.union(lowest))
        if now == before:
            break
        before = now
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        stars.select("low", "low").distinct()
    )
