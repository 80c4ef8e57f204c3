"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_folder)`` and returns what it keeps, which
is written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucospark.llm import line_dedup, mixing, near_duplicates, packing, toxicity
from glucospark.llm.tables import read_table, stored_order
from glucospark.session import materialize, ship_package


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below one half, by a model learned from the labelled ones among them."""
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    ship_package(spark)
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with each repeated line kept once in the corpus and ``n_chars`` counted anew."""
    cut = line_dedup.without_repeated_lines(docs)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, in an order that mixes their sources to the target weights."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of text in the training sequences."""
    return packing.pack(docs, order=stored_order(), parts=packing.PARTS)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
