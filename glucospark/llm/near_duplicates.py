"""Near-duplicate documents by SimHash, compared on vertical bit planes.

A fingerprint has 64 bits, each set where more than half of the hashes of a
document's word shingles have it set. Documents whose fingerprints differ in few
bits are linked, and linked documents form groups.

Fingerprints within ``RADIUS`` bits of each other agree on at least two of five
bit ranges, so comparing all fingerprints that agree on a pair of ranges, ten
pairs in all, finds every link. Within a task, 64 fingerprints are compared at
once: their bits lie in 64 planes, one machine word each; differing bits are added
up plane by plane in carry-save counters; and blocks of 64 in which every distance
has passed the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucospark.llm.linking import connected_components, group_bounds, in_whole_groups, smallest_linked, tiled_buckets
from glucospark.llm.tables import broadcast_if_small, read_table, utf8
from glucospark.session import materialize, ship_package

SHINGLE_WORDS = 3
RADIUS = 3
#: First bit and width of the ranges; any two fingerprints within the radius agree on two of them.
RANGES = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
HASH_SEED = 42


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text; one without words has fingerprint 0, a short one is one shingle."""
    from xxhash import xxh64_intdigest as digest

    words = utf8(text).lower().split()  # on bytes, lower() and split() know only ASCII letters and blanks
    if not words:
        return 0
    data, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - size + 1].tolist()
    hashes = np.array([digest(data[a : b - 1], HASH_SEED) for a, b in zip(starts, ends[size - 1 :].tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, -(-len(hashes) // 65536)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of each text, as a signed long with the same 64 bits."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 rows, one for each bit; column ``w`` holds that bit of fingerprints ``64 * w`` to ``64 * w + 63``."""
    padded = np.concatenate([prints, np.zeros(-len(prints) % 64, np.uint64)])
    bits = np.unpackbits(padded.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def close_pairs(prints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group whose fingerprints differ in at most ``radius`` bits.

    ``starts`` and ``ends`` give each row's group. Each row is compared with the
    blocks of 64 rows from its own place to the end of its group.
    """
    planes, row = bit_planes(prints), np.arange(len(prints))
    blocks = (ends - 1) // 64 - row // 64 + 1
    query = np.repeat(row, blocks)
    block = np.arange(len(query)) - np.repeat(np.cumsum(blocks) - blocks, blocks) + query // 64
    ones = ~np.uint64(0)
    # Counters start so that they overflow with the first bit beyond the radius.
    width = max(1, int(radius).bit_length())
    begin = (1 << width) - 1 - radius
    counters = [np.full(len(query), ones if begin >> k & 1 else 0, np.uint64) for k in range(width)]
    beyond = np.zeros(len(query), np.uint64)
    for bit in range(64):
        carry = planes[bit][block] ^ (np.uint64(0) - (prints[query] >> np.uint64(bit) & np.uint64(1)))
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        beyond |= carry
        if bit % 8 == 7:
            alive = beyond != ones
            if not alive.all():
                query, block, beyond = query[alive], block[alive], beyond[alive]
                counters = [c[alive] for c in counters]
    near = np.unpackbits((~beyond).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, lane = np.nonzero(near)
    a, b = query[at], 64 * block[at] + lane
    real = (b > a) & (b < ends[a])
    return a[real], b[real]


def range_keys(prints: Column) -> Column:
    """For each pair of bit ranges, a hash of the fingerprint's bits in them."""
    keys = []
    for number, pair in enumerate(combinations(RANGES, 2)):
        mask = sum(((1 << width) - 1) << first for first, width in pair)
        keys.append(F.xxhash64(F.lit(number), prints.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))))
    return F.array(*keys)


def fingerprint_links(prints: DataFrame, partitions: int) -> DataFrame:
    """Links ``a, b`` that connect all of ``prints`` (``print``, ``first``) within the radius."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_whole_groups(batches, "tile"):
            starts, ends = group_bounds(table["tile"].to_numpy())
            first = table["first"].to_numpy()
            root = smallest_linked(len(first), *close_pairs(table["print"].to_numpy().view(np.uint64), starts, ends))
            linked = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(first[linked]), pa.array(first[root[linked]])], names=["a", "b"])

    members = prints.select("print", "first", F.explode(range_keys(F.col("print"))).alias("bucket"))
    tiles = tiled_buckets(members, "print", partitions).repartition(partitions, "tile").sortWithinPartitions("tile")
    return tiles.select("tile", "print", "first").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links.
    Equal fingerprints are one item from the start, so exact copies, however many,
    are never compared. Rows without an id get the component of their fingerprint;
    an empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashed = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "fingerprints")
    prints = materialize(hashed.groupBy("print").agg(F.min("doc_id").alias("first")).where("first IS NOT NULL"), "distinct-fingerprints")
    components = connected_components(fingerprint_links(prints, partitions), "fingerprint-links")
    groups = prints.join(components.withColumnRenamed("node", "first"), "first", "left").select("print", F.coalesce("component", "first").alias("component_id"))
    return hashed.join(groups, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without the documents whose group has one with a smaller id; rows without an id stay."""
    extra = materialize(near_duplicate_groups(docs, shingle_words).where("component_id < doc_id").select("doc_id").distinct(), "extra-copies")
    return docs.join(broadcast_if_small(extra), "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
