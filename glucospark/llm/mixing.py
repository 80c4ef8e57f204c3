"""Mixing sources to target weights by fair scheduling of their blocks.

The documents of each source are cut into blocks of equal size. A source with
weight ``w`` should have run ``w * t`` blocks after ``t`` turns, so its block ``k``
(from 0) is released at turn ``floor(k / w)`` and due before ``ceil((k + 1) / w)``.
Giving each turn to the released block that is due first meets all deadlines, and
no source is ever a whole block away from its share.

Weights are rounded to multiples of ``1 / turns``; the schedule then repeats after
``turns`` turns. One such cycle, whose size depends only on the number of sources,
is worked out beforehand, and the turn of any block follows from it by arithmetic,
so documents are placed by joins and sorted in parallel.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucospark.llm.tables import broadcast_if_small, read_table
from glucospark.session import materialize

BLOCK_DOCUMENTS = 32
#: Turns in a cycle for each source, at least; the finest step of a weight is one turn.
TURNS_PER_SOURCE = 64
#: Without given weights, a source weighs its number of documents to this power.
EVENING = 0.5


def whole_shares(weights: dict[str, float], turns: int) -> dict[str, int]:
    """Turns of each source in a cycle: the largest remainders round up, and each source has one at least."""
    total = sum(weights.values())
    exact = {s: w / total * turns for s, w in weights.items()}
    shares = {s: max(1, math.floor(x)) for s, x in exact.items()}
    order = sorted(exact, key=lambda s: (math.floor(exact[s]) - exact[s], s))
    for i in range(turns - sum(shares.values())):
        shares[order[i % len(order)]] += 1
    while (over := sum(shares.values()) - turns) > 0:
        largest = max(shares, key=lambda s: (shares[s] - exact[s] if shares[s] > 1 else -math.inf, s))
        shares[largest] -= min(over, 1)
    return shares


def cycle(shares: dict[str, int]) -> list[tuple[str, int, int]]:
    """``source, block, turn`` of one cycle: the earliest deadline first among released blocks."""
    turns = sum(shares.values())
    waiting = sorted((k * turns // n, -(-(k + 1) * turns // n), s, k) for s, n in shares.items() for k in range(n))
    ready: list[tuple[int, str, int]] = []
    out, next_block = [], 0
    for turn in range(turns):
        while next_block < turns and waiting[next_block][0] <= turn:
            _, due, source, k = waiting[next_block]
            heapq.heappush(ready, (due, source, k))
            next_block += 1
        _, source, k = heapq.heappop(ready)
        out.append((source, k, turn))
    return out


def mixing_turns(docs: DataFrame, weights: dict[str, float] | None = None, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``docs`` with ``mix_turn`` and ``mix_place`` (within the block) added; their order is the mixture.

    Every row gets a place; rows that share an id share one, and so follow each other. Rows without a source form a source
    of their own, named by the empty string. A source missing from ``weights`` follows
    with the smallest weight given. When a source has run out, its turns stay empty and
    the others keep their weights to each other. Blocks take a source's documents in the
    order of a hash of their ids.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source, order = F.coalesce("source", F.lit("")), F.xxhash64("doc_id", F.lit(11))
    # A large source spans many ranges: rows are numbered within a range, and ranges are then put end to end.
    keys = docs.select(source.alias("mix_source"), order.alias("mix_order"), "doc_id")
    ranged = keys.repartitionByRange(partitions, "mix_source", "mix_order", "doc_id").withColumn("range", F.spark_partition_id())
    within = Window.partitionBy("range", "mix_source").orderBy("mix_order", "doc_id")
    numbered = materialize(ranged.withColumn("number", F.row_number().over(within)), "mixing-order")
    sizes = numbered.groupBy("mix_source", "range").agg(F.max("number").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("mix_source").orderBy("range")) - F.col("rows")
    ranges = materialize(sizes.withColumn("before", before), "mixing-ranges")
    totals = dict(ranges.groupBy("mix_source").agg(F.sum("rows")).collect())
    if not totals:
        return docs.withColumns({"mix_turn": F.lit(None).cast("long"), "mix_place": F.lit(None).cast("long")})
    wanted = {s: (weights.get(s, min(weights.values())) if weights else n**EVENING) for s, n in totals.items()}
    turns = TURNS_PER_SOURCE * len(wanted)
    shares = whole_shares(wanted, turns)
    table = spark.createDataFrame([(s, k, t, shares[s]) for s, k, t in cycle(shares)], "mix_source string, block long, turn long, share long")
    share = table.select("mix_source", "share").distinct()
    place = F.col("before") + F.col("number") - 1
    blocks = (
        numbered.join(broadcast_if_small(ranges.select("mix_source", "range", "before")), ["mix_source", "range"])
        .join(broadcast_if_small(share), "mix_source")
        .select("mix_source", "doc_id", F.floor(place / block_documents).alias("at"), (place % block_documents).alias("mix_place"), "share")
        .withColumn("block", F.col("at") % F.col("share"))
        .join(broadcast_if_small(table.select("mix_source", "block", "turn")), ["mix_source", "block"])
    )
    turn = (F.floor(F.col("at") / F.col("share")) * turns + F.col("turn")).cast("long")
    placed = blocks.groupBy("doc_id").agg(F.min(F.struct(turn.alias("mix_turn"), F.col("mix_place"))).alias("mix"))
    return docs.join(placed.withColumnRenamed("doc_id", "mix_of"), F.col("doc_id").eqNullSafe(F.col("mix_of")), "left").select(
        *(docs[c] for c in docs.columns if c not in ("mix_turn", "mix_place")), "mix.mix_turn", "mix.mix_place"
    )


def mixed(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``docs`` in the order of the mixture, so that written files follow it from first to last."""
    columns = docs.columns
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = mixing_turns(docs, weights)
    order = ["mix_turn", "mix_place", "doc_id"]
    return turns.repartitionByRange(partitions, *order).sortWithinPartitions(*order).select(columns)


def document_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The turn of every document when sources are mixed by the square root of their size."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing_turns(docs)
