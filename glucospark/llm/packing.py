"""Best-fit packing of documents into training sequences, with conflicts.

A sequence (bin) holds ``capacity`` words. Pieces of near copies of one text never
share a bin, and those of one source only where sources are few, so that a sequence is
varied and never shows a text twice. Open bins are kept by their remaining room, each with a
bitmap of its sources and one of its groups of copies. A piece goes to the tightest
bin it fits: the search starts at the smallest sufficient room and moves on to the
next larger one until a bin without a conflict is found; failing that, a new bin is
opened. Texts longer than a bin are cut into full bins and a rest.

Texts are only counted and hashed where they are read; what is shuffled is a few
numbers for each. These are put in the order of the input, such as a mixture of
sources, and packed in lots of bounded size, whose bins are numbered in that order.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucospark.llm.line_dedup import minhash_bands
from glucospark.llm.linking import smallest_linked
from glucospark.llm.tables import read_table, stored_order, utf8
from glucospark.operators.ordering import with_global_position
from glucospark.session import materialize, ship_package

CAPACITY = 2048
#: Documents that are packed together; also bounds the open bins.
LOT = 4096
#: Rows that one task puts in order.
ROWS_PER_RANGE = 200_000
#: Pieces that a bin has room for as far as sources go, so that few sources still fill it.
PARTS = 20
#: Near copies share most of their runs of so many words.
SHINGLE_WORDS = 5
#: Texts hashed at once.
BLOCK = 64


def best_fit(pieces: list[tuple[int, int, int]], capacity: int) -> list[int]:
    """The bin of each piece ``(size, source, copies)``; larger pieces are placed first.

    ``source`` and ``copies`` are small numbers; a negative one conflicts with nothing.
    """
    rooms: list[int] = []  # the different remaining rooms, in order
    bins: dict[int, list[tuple[int, int, int]]] = {}  # by room: bin, bitmap of sources, bitmap of copies
    out = [0] * len(pieces)
    opened = 0
    for number in sorted(range(len(pieces)), key=lambda i: (-pieces[i][0], i)):
        size, source, copies = pieces[number]
        source_bit, copies_bit = (1 << source if source >= 0 else 0), (1 << copies if copies >= 0 else 0)
        chosen = None
        for room in rooms[bisect_left(rooms, size) :]:
            for place, (_, sources, groups) in enumerate(bins[room]):
                if not (sources & source_bit or groups & copies_bit):
                    chosen = bins[room].pop(place)
                    break
            if chosen:
                if not bins[room]:
                    del bins[room]
                    rooms.remove(room)
                break
        else:
            room, chosen, opened = capacity, (opened, 0, 0), opened + 1
        out[number] = chosen[0]
        left = room - size
        if left:
            if left not in bins:
                insort(rooms, left)
            bins.setdefault(left, []).append((chosen[0], chosen[1] | source_bit, chosen[2] | copies_bit))
    return out


PLACED = "doc_id long, piece int, bin_id long, first_word long, n_words long"


def word_shingles(words: list[bytes]) -> np.ndarray:
    """32-bit hashes of all runs of ``SHINGLE_WORDS`` words; a shorter text is one run."""
    from xxhash import xxh64_intdigest as digest

    hashes = np.array([digest(w) for w in words] or [0], np.uint64)
    size = min(SHINGLE_WORDS, len(hashes))
    key = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        key = (key ^ hashes[i : i + len(key)]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return (key >> np.uint64(32)).astype(np.uint32)


def measures(text: Column) -> Column:
    """Words of each text, and MinHash keys of which near copies have at least one in common."""

    @F.pandas_udf("n_words long, copy_keys array<long>")
    def measured(texts: pd.Series) -> pd.DataFrame:
        n_words, keys = [], []
        for at in range(0, len(texts), BLOCK):
            words = [utf8(t).lower().split() for t in texts[at : at + BLOCK]]
            shingles = [word_shingles(w) for w in words]
            starts = np.cumsum([0, *map(len, shingles[:-1])])
            n_words.extend(map(len, words))
            keys.extend(minhash_bands(np.concatenate(shingles), starts))
        return pd.DataFrame({"n_words": pd.Series(n_words, dtype="int64"), "copy_keys": pd.Series(keys, dtype=object)})

    return measured(text)


def copy_groups(keys: list[list[int]]) -> list[int]:
    """For each text of a lot, a number that it shares with the texts its keys connect it to."""
    first: dict[int, int] = {}
    links = [(i, j) for i, own in enumerate(keys) for key in own if (j := first.setdefault(key, i)) != i]
    return smallest_linked(len(keys), *np.array(links, int).reshape(-1, 2).T).tolist()


def pack(docs: DataFrame, capacity: int = CAPACITY, lot: int = LOT, order: list[Column] | None = None, parts: int = 1) -> DataFrame:
    """One row for each piece: ``doc_id, piece, bin_id, first_word, n_words``.

    Bins are numbered lot by lot in the given order of the rows; without one, in the
    order in which the partitions of ``docs`` hold them. Copies are texts that share most
    runs of words in any letter case. A source appears in a bin once, or as often as it
    takes for ``parts`` pieces where a lot has fewer sources. A text without words is in no
    bin (null); a null text counts as an empty one. Rows without a source conflict with no
    other by source; repeated rows are copies.
    """
    spark = docs.sparkSession
    ship_package(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = {f"place_{i}": c for i, c in enumerate(order or [F.monotonically_increasing_id()])}
    measured = materialize(
        docs.select(
            *(c.alias(name) for name, c in places.items()),
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            measures(F.col("text")).alias("m"),
        ).select(*places, "doc_id", "source", "m.*"),
        "packing-measures",
    )
    numbered = with_global_position(measured, [F.col(name) for name in places], "place", rows_per_range=ROWS_PER_RANGE)
    lots = numbered.withColumn("lot", F.floor((F.col("place") - 1) / lot))
    ordered = lots.repartition(partitions, "lot").sortWithinPartitions("lot", "place")

    def placed(number: int, rows: list[tuple]) -> pa.RecordBatch:
        groups = copy_groups([keys for *_, keys in rows])
        copies = {g: i for i, g in enumerate(g for g, n in Counter(groups).items() if n > 1)}
        times = -(-parts // max(1, len({source for _, source, *_ in rows})))
        sources: dict[tuple[str, int], int] = {}
        pieces, out = [], []
        for i, ((doc_id, source, words, _), group) in enumerate(zip(rows, groups)):
            share = -1 if source is None else sources.setdefault((source, i % times), len(sources))
            for piece, first in enumerate(range(0, max(words, 1), capacity)):
                size = min(capacity, words - first)
                out.append((doc_id, piece, first, size))
                if size:
                    pieces.append((size, share, copies.get(group, -1)))
        found = iter(best_fit(pieces, capacity))
        bins = [(number << 36) + next(found) if size else None for *_, size in out]
        doc_id, piece, first, size = zip(*out)
        columns = [pa.array(doc_id, pa.int64()), pa.array(piece, pa.int32()), pa.array(bins, pa.int64()), pa.array(first, pa.int64()), pa.array(size, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "bin_id", "first_word", "n_words"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for number, members in groupby(rows, key=lambda row: row[0]):
            yield placed(number, [row[1:] for row in members])

    return ordered.select("lot", "doc_id", "source", "n_words", "copy_keys").mapInArrow(packed, PLACED)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of ``CAPACITY`` words."""
    return pack(read_table(spark, tables_dir, "documents"), order=stored_order(), parts=PARTS)
