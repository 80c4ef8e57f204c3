"""Fuzzy duplicate lines across documents, found by MinHash and kept once.

Lines are compared by their sets of character shingles. Each distinct line gets a
MinHash signature; lines that agree on all hashes of a band meet in a bucket. One bit
of each hash is kept as a sketch of the line, and where the sketches of two lines differ
in many bits, their texts need not be fetched. For the others the exact Jaccard
similarity of the shingle sets decides which lines are linked. Of every component of linked lines, the occurrence with the smallest
document id and line number stays, and the others are removed from their texts.

Lines too short to have a shingle are linked to their exact copies only. Blank lines
separate paragraphs and always stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucospark.llm.linking import connected_components, group_bounds, in_whole_groups, smallest_linked, tiled_buckets
from glucospark.llm.tables import broadcast_if_small, read_table, utf8
from glucospark.session import materialize, ship_package

SHINGLE = 5
SIMILARITY = 0.8
#: A pair at the similarity threshold meets in a bucket with probability 1 - (1 - 0.8 ** 5) ** 12 = 0.991;
#: unrelated lines of one language, which share many short shingles, seldom agree on all hashes of a band.
BANDS = 12
BAND_HASHES = 5
#: Bits in which the sketches of similar lines may differ. Of the 55 hashes outside the band they met in, a pair
#: at the similarity threshold differs in 5.5 bits on average, and in more than 14 once in some 3,000 pairs.
SKETCH_BITS = 14
#: Lines hashed at once, few enough that their shingles stay in the processor's cache.
BLOCK = 256
#: Groups with a line of more bytes are compared one by one, others in blocks of so many bytes, which stay in the cache.
LONG_LINE = 2000
COMPARED_BYTES = 150_000
#: Lines in a chunk of a large bucket.
CHUNK = 256


def normal_line(line: bytes) -> bytes:
    """What lines are compared by: ASCII letters in lower case, single blanks."""
    return b" ".join(line.lower().split())


def shingle_hashes(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all byte shingles of the lines, and where each line begins."""
    data = np.frombuffer(b"".join(lines) + bytes(SHINGLE - 1), np.uint8)
    n = len(data) - SHINGLE + 1
    key = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        key = key << np.uint64(8) | data[i : i + n]
    hashes = ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    ends = np.cumsum(lengths)
    inside = np.ones(n, bool)  # shingles that run into the next line do not count
    for i in range(1, SHINGLE):
        inside[ends - i] = False
    return hashes[inside], ends - lengths - (SHINGLE - 1) * np.arange(len(lines))


def minhash_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of bucket keys, and last the sketch, for each set of shingle hashes; sets begin at ``starts``, none is empty."""
    random = np.random.default_rng(7).integers(1 << 32, size=(BANDS * BAND_HASHES, 2), dtype=np.uint32)
    least, mixed = np.empty((len(random), len(starts)), np.uint32), np.empty_like(hashes)
    for row, (factor, offset) in zip(least, random):
        np.bitwise_xor(hashes, offset, out=mixed)
        np.multiply(mixed, factor | np.uint32(1), out=mixed)
        np.minimum.reduceat(mixed, starts, out=row)
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], len(starts), axis=1)
    for i in range(BAND_HASHES):
        keys = (keys ^ least[i::BAND_HASHES]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    bits = (least * np.uint32(0x9E3779B1) >> np.uint32(31)).astype(np.uint64)
    sketch = np.bitwise_or.reduce(bits << np.arange(len(bits), dtype=np.uint64)[:, None], axis=0)
    return np.vstack([keys, sketch]).T.copy().view(np.int64)


def minhash_bands(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Only the bucket keys of ``minhash_keys``."""
    return minhash_keys(hashes, starts)[:, :BANDS]


def band_keys(lines: list[bytes]) -> np.ndarray:
    """A row of bucket keys, and last the sketch, for each line of at least ``SHINGLE`` bytes."""
    blocks = [minhash_keys(*shingle_hashes(lines[at : at + BLOCK])) for at in range(0, len(lines), BLOCK)]
    return np.concatenate([np.empty((0, BANDS + 1), np.int64), *blocks])


def line_places(docs: DataFrame) -> DataFrame:
    """``line, doc_id, line_no, bands, sketch`` for each line that is not blank.

    ``line`` is a 64-bit hash of the normal line; ``bands`` and ``sketch`` are null where
    the batch has had the line before, and where the line is too short to have a shingle.
    """
    fields = "line long, doc_id long, line_no int, bands array<long>, sketch long"

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest as digest

        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            for at in range(0, len(ids), 1000):
                found, seen, new = [], set(), []
                for doc_id, text in zip(ids[at : at + 1000], texts.slice(at, 1000).to_pylist()):
                    for number, line in enumerate(utf8(text).split(b"\n")):
                        if line := normal_line(line):
                            key = digest(line) - (1 << 63)
                            first = len(line) >= SHINGLE and key not in seen
                            found.append((key, doc_id, number, first))
                            if first:
                                seen.add(key)
                                new.append(line)
                if not found:
                    continue
                line, doc_id, number, first = zip(*found)
                first = np.array(first)
                sizes = np.where(first, BANDS, 0)
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32(), mask=np.append(~first, False))
                keys = band_keys(new)
                bands = pa.ListArray.from_arrays(offsets, pa.array(keys[:, :BANDS].ravel()))
                sketch = np.zeros(len(first), np.int64)
                sketch[first] = keys[:, BANDS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(line, pa.int64()), pa.array(doc_id, pa.int64()), pa.array(number, pa.int32()), bands, pa.array(sketch, mask=~first)],
                    names=["line", "doc_id", "line_no", "bands", "sketch"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(places, fields)


def line_texts(docs: DataFrame) -> DataFrame:
    """``line, words``: each normal line that has a shingle, once for each batch it occurs in."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest as digest

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                lines = {
                    normal_line(line)
                    for text in batch.column(0).slice(at, 1000).to_pylist()
                    for line in utf8(text).split(b"\n")
                }
                lines = [line for line in lines if len(line) >= SHINGLE]
                keys = pa.array([digest(line) - (1 << 63) for line in lines], pa.int64())
                yield pa.RecordBatch.from_arrays([keys, pa.array(lines, pa.binary())], names=["line", "words"])

    return docs.select("text").mapInArrow(texts, "line long, words binary")


def long_shingles(line: bytes) -> np.ndarray:
    """The different shingles of a line as sorted numbers."""
    data = np.frombuffer(line, np.uint8)
    keys = np.zeros(len(data) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        keys = keys << np.uint64(8) | data[i : i + len(keys)]
    return np.unique(keys)


def similar_long_lines(lines: list[bytes]) -> tuple[list[int], list[int]]:
    """What ``similar_pairs`` finds, for one group, holding little besides the shingles of its lines."""
    a, b = [], []
    sets, group = [long_shingles(line) for line in lines], list(range(len(lines)))
    for i, own in enumerate(sets):
        for j in range(i + 1, len(sets)):
            other = sets[j]
            if group[i] == group[j] or min(len(own), len(other)) < SIMILARITY * max(len(own), len(other)):
                continue
            shared = len(np.intersect1d(own, other, assume_unique=True))
            if shared >= SIMILARITY * (len(own) + len(other) - shared):
                a.append(i)
                b.append(j)
                old, new = group[j], group[i]
                group = [new if g == old else g for g in group]
    return a, b


def similar_in_block(lines: list[bytes], starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``similar_pairs`` finds, for many small groups at once.

    In each step the next line of every group is compared with the later ones it is not
    connected to yet. Most groups are connected after the first step.
    """
    data = np.frombuffer(b"".join(lines) + bytes(SHINGLE - 1), np.uint8)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    keys = np.zeros(int(lengths.sum()), np.uint64)
    for i in range(SHINGLE):
        keys = keys << np.uint64(8) | data[i : i + len(keys)]
    bits = np.uint64(8 * SHINGLE)
    keys |= np.repeat(np.arange(len(lines), dtype=np.uint64), lengths) << bits
    inside = np.ones(len(keys), bool)
    for i in range(1, SHINGLE):
        inside[np.cumsum(lengths) - i] = False
    keys = np.sort(keys[inside])
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    at = np.searchsorted(keys, np.arange(len(lines) + 1, dtype=np.uint64) << bits)
    size, root = np.diff(at), np.arange(len(lines))
    slot_bits = max(10, int(len(keys)).bit_length() + 1)
    slot = lambda k: (k * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - slot_bits)
    slots = np.zeros(1 << slot_bits, np.uint64)
    slots[slot(keys)] = keys
    found_a, found_b, rows = [], [], np.arange(len(lines))
    for step in range(int((ends - starts).max()) - 1):
        pivot = starts + step
        rows = rows[ends[rows] - starts[rows] > step + 1]
        later = rows[rows > pivot[rows]]
        later = later[root[later] != root[pivot[later]]]
        own, other = size[pivot[later]], size[later]
        later = later[np.minimum(own, other) >= SIMILARITY * np.maximum(own, other)]
        if not len(later):
            continue
        n, first = size[later], np.cumsum(size[later]) - size[later]
        places = np.repeat(at[later] - first, n) + np.arange(int(n.sum()))
        asked = keys[places] & (np.uint64(1) << bits) - np.uint64(1) | np.repeat(pivot[later].astype(np.uint64), n) << bits
        had = slots[slot(asked)] == asked
        missed = np.flatnonzero(~had)  # not in the line, or pushed out of its slot by another shingle
        had[missed] = keys[np.minimum(np.searchsorted(keys, asked[missed]), len(keys) - 1)] == asked[missed]
        shared = np.add.reduceat(had, first, dtype=np.int64)
        linked = later[shared >= SIMILARITY * (size[pivot[later]] + n - shared)]
        found_a.append(pivot[linked])
        found_b.append(linked)
        root = smallest_linked(len(lines), np.concatenate(found_a), np.concatenate(found_b))
    return np.concatenate([np.zeros(0, int), *found_a]), np.concatenate([np.zeros(0, int), *found_b])


def similar_pairs(lines: list[bytes], starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect the lines of each group whose shingle sets have at least the similarity, by exact sets.

    Lines already connected within the group are not compared again: each connected
    line is returned once, with the first line it is connected to.
    """
    a, b = [np.zeros(0, int)], [np.zeros(0, int)]
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    at = 0
    while at < len(lines):
        end = int(ends[at])
        if sizes[at:end].max() > LONG_LINE:
            found = similar_long_lines(lines[at:end])
        else:
            held = sizes[at:end].sum()
            while end < len(lines):  # more groups, as long as the block stays small
                more = sizes[end : ends[end]]
                held += more.sum()
                if held > COMPARED_BYTES or more.max() > LONG_LINE:
                    break
                end = int(ends[end])
            found = similar_in_block(lines[at:end], starts[at:end] - at, ends[at:end] - at)
        a.append(np.array(found[0], int) + at)
        b.append(np.array(found[1], int) + at)
        at = end
    root = smallest_linked(len(lines), np.concatenate(a), np.concatenate(b))
    linked = np.flatnonzero(root != np.arange(len(lines)))
    return root[linked], linked


def with_partners(tile: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Which rows, sorted by tile, have a row in their tile whose sketch differs in few bits. Lines are unique in a tile."""
    found = np.zeros(len(tile), bool)
    first, ends = np.arange(len(tile)), group_bounds(tile)[1]
    for step in range(1, len(tile)):
        first = first[first + step < ends[first]]
        if not len(first):
            break
        near = first[np.bitwise_count(sketch[first].view(np.uint64) ^ sketch[first + step].view(np.uint64)) <= SKETCH_BITS]
        found[near] = found[near + step] = True
    return found


def likely_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``tile, line`` of the lines that may be similar to another line of their tile, each once."""
    for table in in_whole_groups(batches, "tile"):
        tile, line, sketch = (table[c].to_numpy() for c in ("tile", "line", "sketch"))
        order = np.lexsort((line, tile))
        tile, line, sketch = tile[order], line[order], sketch[order]
        once = np.ones(len(tile), bool)
        once[1:] = (tile[1:] != tile[:-1]) | (line[1:] != line[:-1])
        tile, line, sketch = tile[once], line[once], sketch[once]
        found = with_partners(tile, sketch)
        yield pa.RecordBatch.from_arrays([pa.array(tile[found]), pa.array(line[found])], names=["tile", "line"])


def line_links(docs: DataFrame, places: DataFrame, partitions: int) -> DataFrame:
    """Links ``a, b`` that connect all similar lines that met in a bucket."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_whole_groups(batches, "tile"):
            starts, ends = group_bounds(table["tile"].to_numpy())
            line = table["line"].to_numpy()
            first, linked = similar_pairs(table["words"].to_pylist(), starts, ends)
            yield pa.RecordBatch.from_arrays([pa.array(line[linked]), pa.array(line[first])], names=["a", "b"])

    # The join by line implies the second condition; stated here, it lets both readers of the buckets share one shuffle.
    signed = places.where("bands IS NOT NULL AND line IS NOT NULL")
    met = tiled_buckets(signed.select("line", F.explode("bands").alias("bucket")), "line", partitions, CHUNK).select("tile", "line")
    # Most buckets hold one line; sketches are joined to what is left, so that they need not travel with every bucket key.
    sketched = met.join(signed.select("line", "sketch").dropDuplicates(["line"]), "line").repartition(partitions, "tile")
    tiles = materialize(sketched.sortWithinPartitions("tile").mapInArrow(likely_members, "tile long, line long"), "line-tiles")
    # Bands often bring the same lines together; each set of lines is compared once.
    sets = tiles.groupBy("tile").agg(F.count("*").alias("n"), F.sum(F.xxhash64("line").cast("decimal(38,0)")).alias("sum"))
    once = sets.where("n > 1").groupBy("n", "sum").agg(F.min("tile").alias("tile")).select("tile")
    wanted = materialize(tiles.join(once, "tile"), "line-tiles-once")
    texts = line_texts(docs).join(broadcast_if_small(materialize(wanted.select("line").distinct(), "compared-lines")), "line", "left_semi").dropDuplicates(["line"])
    dealt = wanted.join(texts, "line").repartition(partitions, "tile").sortWithinPartitions("tile")
    return dealt.select("tile", "line", "words").mapInArrow(compare, "a long, b long")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, removed``: the numbers (from 0) of the lines to take out of each document that has any."""
    spark = docs.sparkSession
    ship_package(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = materialize(line_places(docs.where("doc_id IS NOT NULL")), "line-places")
    groups = materialize(connected_components(line_links(docs, places, partitions), "line-links"), "line-groups")
    grouped = places.select("line", "doc_id", "line_no").join(broadcast_if_small(groups.withColumnRenamed("node", "line")), "line", "left")
    grouped = grouped.select(F.coalesce("component", "line").alias("component"), F.struct("doc_id", "line_no").alias("place"))
    firsts = grouped.groupBy("component").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    firsts = broadcast_if_small(materialize(firsts.select("component", "first"), "first-lines"))
    extra = grouped.join(firsts, "component").where("place > first")
    return extra.groupBy("place.doc_id").agg(F.collect_set("place.line_no").alias("removed"))


def remaining_text(text: Column, removed: Column) -> Column:
    """Each text without the lines whose numbers are listed in ``removed``."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        out = []
        for value, gone in zip(texts, numbers):
            if value is not None and gone is not None:
                gone = set(gone.tolist())
                value = "\n".join(line for number, line in enumerate(value.split("\n")) if number not in gone)
            out.append(value)
        return pd.Series(out, dtype=object)

    return cut(text, removed)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_removed`` added.

    All rows stay, also those whose text becomes empty. Null texts stay null; rows
    without an id keep their text; repeated rows of one id are cut alike.
    """
    removed = materialize(repeated_lines(docs).toDF("line_of_doc", "removed"), "removed-lines")
    joined = docs.join(broadcast_if_small(removed, F.size("removed")), docs["doc_id"] == removed["line_of_doc"], "left")
    text = remaining_text(docs["text"], removed["removed"])
    return joined.select(
        *(text.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "n_removed"),
        F.greatest(F.size(removed["removed"]), F.lit(0)).cast("long").alias("n_removed"),
    )


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with each repeated line kept once in the corpus."""
    return without_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
