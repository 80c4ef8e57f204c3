"""How document filters interact: what each removes, depending on which others ran before it.

Every filter's failing ids are stored as a table of their own. One filter after the
other, a left-semi join takes out the documents it fails and a left-anti join those
it passes, which leaves disjoint relations, one for each set of filters that a
document fails. The survivors of any sequence of filters are some of these
relations, and so are the documents that the next filter removes, or would have
removed had an earlier one not done so. Every order is therefore counted exactly
without filtering the corpus once for each.

Rows without an id can't be named in a table of ids and take no part. Rows that
repeat an id count each, and a filter that fails one of them fails all. A null text
is an empty one, a null source the empty string, and a missing label neither good
nor toxic. An empty table gives no rows.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucospark.llm.tables import read_table
from glucospark.session import materialize

WORD_BREAKS = r"[\x20\x09-\x0D]+"
#: What each order of filters is reported by; orders multiply quickly, so more than six filters are refused.
STEP_SCHEMA = "array<struct<filter_order string, step int, own int, before int>>"
MOST_FILTERS = 6


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions that a text meets or not by itself: short (A), repetitive (B), shouting (C), symbols (D)."""
    words = F.array_remove(F.split(text, WORD_BREAKS), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failing_ids(docs: DataFrame) -> DataFrame:
    """``doc_id`` by ``filter``: the failures of the text filters, and (E) of texts that a smaller id has as well.

    Texts are compared by their MD5 digests, so the texts themselves never move.
    Every digest's first id is found by an aggregate; all other ids fail, so the
    copies of one text needn't meet in one task.
    """
    text = F.coalesce("text", F.lit(""))
    failed = F.array_compact(F.array(*(F.when(fails, F.lit(name)) for name, fails in text_filters(text).items())))
    checked = docs.where("doc_id IS NOT NULL").select("doc_id", F.unhex(F.md5(text)).alias("digest"), failed.alias("failed"))
    checked = materialize(checked, "checked-documents")
    firsts = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    copies = checked.join(firsts, ["digest", "doc_id"], "left_anti").select("doc_id", F.lit("E").alias("filter"))
    failures = checked.select("doc_id", F.explode("failed").alias("filter")).union(copies)
    return materialize(failures, "failing-ids", partition_by=["filter"])


def failure_sets(docs: DataFrame, failures: DataFrame, filters: str) -> DataFrame:
    """``docs`` with ``failed``: the sum of ``2 ** i`` over the places ``i`` of the filters that a row fails."""
    rows = docs.where("doc_id IS NOT NULL").withColumn("failed", F.lit(0))
    for place, name in enumerate(filters):
        ids = failures.where(F.col("filter") == name).select("doc_id")
        failing = rows.join(ids, "doc_id", "left_semi").withColumn("failed", F.col("failed") + (1 << place))
        rows = materialize(failing.unionByName(rows.join(ids, "doc_id", "left_anti")), f"split-by-{name}")
    return rows


def all_steps(filters: str) -> str:
    """Each step of each order as JSON: its own filter and those before it, as sums of powers of two."""
    steps = []
    for order in permutations(sorted(filters)):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << filters.index(name)
            steps.append({"filter_order": "".join(order), "step": step, "own": own, "before": before})
            before |= own
    return json.dumps(steps)


def filter_interactions(docs: DataFrame, failures: DataFrame, filters: str) -> DataFrame:
    """A row for each ``part``, order of the filters and step.

    ``docs`` has ``doc_id``, ``part``, ``good`` and ``toxic`` (0 or 1); ``failures`` has
    ``filter`` (one character) and ``doc_id``. Only one count for each part and set of
    failed filters is looked at for the orders, however many documents there are.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"{len(filters)} filters have too many orders to report")
    rows = failure_sets(docs.select("doc_id", "part", "good", "toxic"), failures, filters)
    sets = rows.groupBy("part", "failed").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    parts = sets.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))
    steps = parts.select("part", "sets", F.inline(F.from_json(F.lit(all_steps(filters)), STEP_SCHEMA)))

    def total(chosen, value=lambda s: s["n"]) -> Column:
        return F.aggregate(F.filter("sets", chosen), F.lit(0).cast("long"), lambda sum_, s: sum_ + value(s))

    own, before = F.col("own"), F.col("before")
    fails = lambda s: s["failed"].bitwiseAND(own) != 0
    removed = lambda s: fails(s) & (s["failed"].bitwiseAND(before) == 0)
    # A document that fails m filters is removed by each of them in one m-th of all orders.
    share = lambda s: (s["n"] * factorial(len(filters)) / F.bit_count(s["failed"])).cast("long")
    return steps.select(
        "part", "filter_order", "step",
        total(lambda s: s["failed"].bitwiseAND(own.bitwiseOR(before)) == 0).alias("kept"),
        total(removed).alias("removed"),
        total(lambda s: fails(s) & (s["failed"].bitwiseAND(before) != 0)).alias("redundant"),
        total(lambda s: s["failed"] == own).alias("unique_fails"),
        total(removed, lambda s: s["good"]).alias("good_lost"),
        total(removed, lambda s: s["toxic"]).alias("toxic_lost"),
        total(fails, share).alias("shapley"),
    )


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source), ``good`` and ``toxic`` of every document, labelled or not."""
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"))
    joined = rows.join(marks, F.col("doc_id") == F.col("labelled"), "left")
    return joined.select("doc_id", "part", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five filters over all documents, for each source and order of application."""
    docs = read_table(spark, tables_dir, "documents")
    rows = with_labels(docs, read_table(spark, tables_dir, "labels"))
    return filter_interactions(rows, failing_ids(docs), "ABCDE")
