"""Phrases whose words keep company, mined length by length from relations of occurrences.

The occurrences of all words are stored in the order of the text. To find the phrases
of the next length, occurrences of rare phrases are taken out (no frequent phrase
contains them), the rest is merge-joined with itself on adjacent places, and the
groups are counted. A relation is stored in blocks of one language: the distinct
phrases of a block, how often each occurs, and the number of the phrase at each place,
with 0 wherever the next occurrence isn't adjacent. A task joins a block by comparing
neighbours, and counts leave it once for each distinct phrase.

Most groups of a join are rare. They are first counted by their hash values, which is far
cheaper than by text, and only groups whose hash is frequent enter the next relation, where
their texts are counted. Which ones are frequent is told to the tasks by a bitmap of fixed
size. Rare phrases that share a frequent one's bit stay a while longer; counts and
thresholds are exact.

Both kinds of counts are dealt to tasks in shares, as compressed arrays in sorted order. These
take a fraction of the room of a row for each phrase.

Null texts are empty, and a null language is ``und``. Repeated rows count each, and an
empty table has no phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucospark.llm.tables import read_table, utf8
from glucospark.session import materialize, new_table_path, ship_package

LEAST_COUNT = 10
LONGEST = 3
REPORTED = 2000
#: A phrase inside a longer one that makes up at least this share (in percent) of its occurrences isn't reported.
COVERED_PERCENT = 50
#: Words of a block, and bytes of a text that are split into words at once.
BLOCK_WORDS = 25_000
SLICE_BYTES = 1 << 17
#: Pairs that a task counts at once.
SHARE_PAIRS = 1 << 21
#: Places whose phrases a task counts by text at once, and bytes of phrases that are added up before they are dealt.
SHARE_PLACES = 1 << 22
DEALT_BYTES = 1 << 26
#: Bits of the bitmap of frequent phrases (16 MB).
FILTER_BITS = 27

#: Exact in 38 digits for counts up to 10 ** 15.
SCORE = """
(CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0)) * 1000000BD) div (CAST(l AS DECIMAL(15,0)) * CAST(r AS DECIMAL(15,0)))
"""

PIECE_END = b"."
#: Upper-case letters to lower case, all ends of a piece to one, tabs to blanks.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
RELATION = "lang string, phrases array<string>, counts array<int>, places binary"


def number_type(phrases: int) -> type:
    """How the numbers of so many phrases are stored at their places."""
    return np.uint16 if phrases < 1 << 16 else np.int32


def slices(text: bytes) -> Iterator[bytes]:
    """The text in parts of bounded size, cut at the ends of pieces where there are any."""
    start = 0
    while len(text) - start > SLICE_BYTES:
        cut = text.rfind(PIECE_END, start, start + SLICE_BYTES) + 1 or text.find(PIECE_END, start + SLICE_BYTES) + 1
        if not cut:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def block_row(lang: str, phrases: list[bytes], places: np.ndarray, keep_places: bool = True) -> pa.RecordBatch:
    """One block; ``phrases`` are numbered from 1, and 0 in ``places`` is a gap."""
    counts = np.bincount(places, minlength=len(phrases) + 1)[1:]
    kept = places[(places != 0) | (np.append(0, places[:-1]) != 0)] if keep_places else places[:0]
    columns = [pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int32())]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
    kept = pa.array([kept.astype(number_type(len(phrases))).tobytes()], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([lang]), *lists, kept], names=["lang", "phrases", "counts", "places"])


class WordBlock:
    """Words of one language that have been read but not passed on yet."""

    def __init__(self) -> None:
        self.numbers = defaultdict(None, {PIECE_END: 0})
        self.numbers.default_factory = self.numbers.__len__
        self.places: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        words = text.replace(PIECE_END, b" . ").split()
        words.append(PIECE_END)
        self.places.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def row(self, lang: str) -> pa.RecordBatch:
        self.numbers.default_factory = None  # it refers to the table, which would keep both in memory
        return block_row(lang, list(self.numbers)[1:], np.concatenate(self.places))


def word_occurrences(docs: DataFrame) -> DataFrame:
    """The relation of single words."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished: defaultdict[str, WordBlock] = defaultdict(WordBlock)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in slices(utf8(text.as_py()).translate(PLAIN)):
                    unfinished[lang].add(part)
                    if unfinished[lang].size >= BLOCK_WORDS:
                        yield unfinished.pop(lang).row(lang)
        for lang, block in unfinished.items():
            yield block.row(lang)

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(blocks, RELATION)


def bitmap(hashes: DataFrame) -> np.ndarray:
    """One bit for each ``hash``; the size doesn't depend on their number."""
    slot = F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1)
    bits = hashes.select(F.shiftright(slot, 6).cast("int").alias("at"), F.expr("shiftleft(1L, cast(hash & 63 AS int))").alias("bit"))
    found = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out


def among(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit set."""
    return bits[(hashes & ((1 << FILTER_BITS) - 1)) >> 6] >> (hashes & 63) & 1 == 1


def joined_blocks(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[tuple]:
    """The merge-join of each block: ``lang, phrases, places, at, hashes``.

    ``at`` lists where a frequent phrase follows another on the next place, and ``hashes``
    tell these pairs apart. Two phrases of several words that begin on adjacent places share
    all but the first word of one and the last of the other.
    """
    from xxhash import xxh64_intdigest as digest

    for batch in batches:
        for lang, phrases, places in zip(*batch.columns):
            lang, phrases = lang.as_py(), phrases.values.cast(pa.binary()).to_pylist()
            places = np.frombuffer(places.as_py(), number_type(len(phrases)))
            own = np.fromiter((digest(p, 42) for p in phrases), np.uint64, len(phrases))
            alive = np.append(False, among(own.view(np.int64), frequent))[places]
            at = np.flatnonzero(alive[:-1] & alive[1:])
            hashes = (own[places[at] - 1] * np.uint64(0x9E3779B97F4A7C15) ^ own[places[at + 1] - 1]) + np.uint64(digest(lang))
            hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            yield lang, phrases, places, at, hashes ^ hashes >> np.uint64(32)


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and where each begins in the sorted ``keys``, with their end."""
    keys = np.sort(keys)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.append(starts, len(keys))


def packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, the first bytes of all before the second ones, since high bytes are mostly 0."""
    planes = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T
    return pa.Codec("zstd").compress(planes.tobytes(), asbytes=True)


def unpacked(data: pa.BinaryScalar, size: int, kind: type) -> np.ndarray:
    """The ``size`` numbers that were ``packed``."""
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.Codec("zstd").decompress(data.as_buffer(), size * width), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def added_up(phrases: list[pa.Array], counts: list[pa.Array]) -> pa.Table:
    """``phrase, n_sum`` of each distinct phrase."""
    return pa.table({"phrase": pa.chunked_array(phrases), "n": pa.chunked_array(counts)}).group_by("phrase").aggregate([("n", "sum")])


def phrase_counts(relation: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, n`` of all phrases in the relation that occur ``least`` times or more.

    Tasks add up their blocks and deal the phrases into shares by hash, in sorted order. The number of
    shares grows with the relation.
    """
    share_bits = (relation.count() * BLOCK_WORDS // SHARE_PLACES).bit_length() + 1

    def dealt(lang: str, phrases: list[pa.Array], counts: list[pa.Array]) -> pa.RecordBatch:
        from xxhash import xxh64_intdigest as digest

        found = added_up(phrases, counts).sort_by("phrase")
        texts = found["phrase"].combine_chunks().cast(pa.binary())
        shares = np.fromiter((digest(p, 7) for p in texts.to_pylist()), np.uint64, len(texts)) >> np.uint64(64 - share_bits)
        order = np.argsort(shares, kind="stable")
        shares, texts, totals = shares[order].astype(np.int64), texts.take(pa.array(order)), found["n_sum"].to_numpy()[order]
        ends = np.frombuffer(texts.buffers()[1], np.int32)[: len(texts) + 1]
        letters, lengths = texts.buffers()[2], np.diff(ends)
        cuts = np.flatnonzero(np.append(True, shares[1:] != shares[:-1]))
        parts = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(texts)]))
        codec = pa.Codec("zstd")
        columns = {
            "lang": pa.array([lang] * len(parts), pa.string()),
            "share": pa.array(shares[cuts]),
            "size": pa.array([j - i for i, j in parts], pa.int32()),
            "lengths": pa.array([packed(lengths[i:j]) for i, j in parts], pa.binary()),
            "letters": pa.array([codec.compress(letters[int(ends[i]) : int(ends[j])], asbytes=True) for i, j in parts], pa.binary()),
            "counts": pa.array([packed(totals[i:j]) for i, j in parts], pa.binary()),
        }
        return pa.RecordBatch.from_pydict(columns)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = defaultdict(lambda: ([], [])), 0
        for batch in batches:
            for lang, phrases, counts in zip(*batch.columns):
                if len(phrases.values):
                    for known, more in zip(waiting[lang.as_py()], (phrases.values, counts.values)):
                        known.append(more)
                        size += more.nbytes
            if size >= DEALT_BYTES:
                yield from (dealt(lang, *found) for lang, found in waiting.items())
                waiting.clear()
                size = 0
        yield from (dealt(lang, *found) for lang, found in waiting.items())

    def count(share: pa.Table) -> pa.Table:
        phrases, counts = [], []
        for size, lengths, letters, totals in zip(*(share[c] for c in ("size", "lengths", "letters", "counts"))):
            size = size.as_py()
            ends = np.append(0, np.cumsum(unpacked(lengths, size, np.int32))).astype(np.int32)
            letters = pa.Codec("zstd").decompress(letters.as_buffer(), int(ends[-1]))
            phrases.append(pa.Array.from_buffers(pa.string(), size, [None, pa.py_buffer(ends), letters]))
            counts.append(pa.array(unpacked(totals, size, np.int64)))
        found = added_up(phrases, counts)
        found = found.filter(pa.array(found["n_sum"].to_numpy() >= least))
        return pa.table({"lang": pa.array([share["lang"][0].as_py()] * len(found), pa.string()), "phrase": found["phrase"], "n": found["n_sum"]})

    shares = relation.select("lang", "phrases", "counts").mapInArrow(deal, "lang string, share long, size int, lengths binary, letters binary, counts binary")
    return shares.groupBy("lang", "share").applyInArrow(count, "lang string, phrase string, n long")


def frequent_groups(relation: DataFrame, frequent: np.ndarray, least: int) -> np.ndarray:
    """A bitmap of the hashes of all pairs that the join finds ``least`` times or more.

    Hashes are dealt into shares by their first bits, and a share is counted by one task.
    The number of shares grows with the relation. A share tells hashes apart by their last 32 bits.
    """
    share_bits = (relation.count() * BLOCK_WORDS // SHARE_PAIRS).bit_length() + 1

    def dealt(hashes: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.concatenate(hashes)
        keys, starts = counted(hashes >> np.uint64(64 - share_bits) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF))
        counts, shares = np.diff(starts).astype(np.uint32), (keys >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.append(True, shares[1:] != shares[:-1]))
        ends = [*cuts[1:], len(keys)]
        lows = keys.astype(np.uint32)
        gaps = [packed(np.diff(lows[i:j], prepend=np.uint32(0))) for i, j in zip(cuts, ends)]
        columns = [pa.array(gaps, pa.binary()), pa.array([packed(counts[i:j]) for i, j in zip(cuts, ends)], pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array(shares[cuts]), pa.array(np.diff([*cuts, len(keys)]), pa.int32()), *columns], names=["share", "size", "gaps", "counts"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for *_, hashes in joined_blocks(batches, frequent):
            if len(hashes):
                waiting.append(hashes)
                size += len(hashes)
            if size >= SHARE_PAIRS:
                yield dealt(waiting)
                waiting, size = [], 0
        if waiting:
            yield dealt(waiting)

    def count(share: pa.Table) -> pa.Table:
        sizes = share["size"].to_pylist()
        hashes = np.concatenate([np.cumsum(unpacked(gaps, size, np.uint32), dtype=np.uint32) for gaps, size in zip(share["gaps"], sizes)])
        counts = np.concatenate([unpacked(part, size, np.uint32) for part, size in zip(share["counts"], sizes)])
        order = np.argsort(hashes)
        found, starts = counted(hashes)
        totals = np.add.reduceat(counts[order].astype(np.int64), starts[:-1])
        return pa.table({"hash": found[totals >= least].astype(np.int64)})

    shares = relation.select("lang", "phrases", "places").mapInArrow(deal, "share long, size int, gaps binary, counts binary")
    return bitmap(shares.groupBy("share").applyInArrow(count, "hash long"))


def extended(relation: DataFrame, frequent: np.ndarray, groups: np.ndarray, last: bool) -> DataFrame:
    """The relation of the phrases one word longer that are in ``groups``; the ``last`` one needs no places."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, phrases, places, at, hashes in joined_blocks(batches, frequent):
            at = at[among(hashes.view(np.int64), groups)]
            if len(at):
                size = len(phrases) + 1
                pairs, numbers = np.unique(places[at] * np.int64(size) + places[at + 1], return_inverse=True)
                first, second = np.divmod(pairs, size)
                longer = [phrases[a - 1] + b" " + phrases[b - 1].rpartition(b" ")[2] for a, b in zip(first.tolist(), second.tolist())]
                joined = np.zeros(len(places), np.int32)
                joined[at] = numbers + 1
                yield block_row(lang, longer, joined, not last)

    return relation.select("lang", "phrases", "places").mapInArrow(extend, RELATION)


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Hand blocks to Python a few at a time, since each is a large row."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(relation: DataFrame, name: str) -> DataFrame:
    """The relation written to the shared folder, in row groups of a few blocks."""
    path = new_table_path(relation.sparkSession, name)
    with small_batches(relation.sparkSession):
        relation.write.option("parquet.block.size", str(2 << 20)).option("compression", "zstd").parquet(path)
    return relation.sparkSession.read.schema(relation.schema).parquet(path)


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, n, words`` of all phrases found ``least`` times or more, and ``lang, total`` of all words."""
    ship_package(docs.sparkSession)
    relation = stored(word_occurrences(docs), "occurrences-1")
    totals = relation.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total"))
    found = []
    for length in range(1, longest + 1):
        with small_batches(docs.sparkSession):
            found.append(materialize(phrase_counts(relation, least).withColumn("words", F.lit(length)), f"frequent-{length}"))
        if length < longest:
            frequent = bitmap(found[-1].select(F.xxhash64("phrase").alias("hash")))
            with small_batches(docs.sparkSession):
                groups = frequent_groups(relation, frequent, least)
            relation = stored(extended(relation, frequent, groups, length + 1 == longest), f"occurrences-{length + 1}")
    return reduce(DataFrame.union, found), materialize(totals, "words-by-language")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, reported: int = REPORTED) -> DataFrame:
    """The ``reported`` phrases of each language whose parts most seldom occur without each other.

    A phrase cut in two scores ``a * a / (l * r)`` in millionths, where ``a``, ``l`` and
    ``r`` count the phrase and its parts; its weakest cut decides.
    """
    found, totals = frequent_phrases(docs, least, longest)
    phrases = found.where("words > 1").withColumnRenamed("n", "a")
    words = F.split("phrase", " ", -1)

    def part(start, length):
        return F.array_join(F.slice(words, start, length), " ")

    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, F.col("words") - k).alias("right")))
    cut = phrases.select("lang", "phrase", "a", F.inline(cuts))
    left = found.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = found.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr(SCORE)
    scored = cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("words") - n + 1), lambda at: part(at, n))))
    covered = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.select("lang", "phrase", "cut.*").join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= reported)
    return top.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of each language in all documents."""
    return collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))
