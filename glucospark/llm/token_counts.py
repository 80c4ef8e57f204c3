"""Token counts of documents under a byte-level BPE tokenizer, without token ids.

A byte-level BPE tokenizer first cuts a text into pre-tokens (a word with its
leading space, a number, a run of punctuation or white space) and then splits
each pre-token into pieces on its own. The number of pieces of a pre-token never
depends on its surroundings, so it is counted once per distinct pre-token, joined
to the pre-token frequencies of each document and summed. No list of token ids is
ever built and no text is shuffled: the join happens inside the task, against a
table of the distinct pre-tokens that the task has met.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from operator import mul

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucospark.llm.tables import read_table
from glucospark.session import ship_package

#: The pre-token pattern of byte-level BPE tokenizers.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"



def _printable_bytes() -> dict[int, int]:
    """Byte-level BPE writes bytes without a printable Latin-1 character as characters from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in printable)}


PRINTABLE = _printable_bytes()

#: Distinct pre-tokens a task remembers. Beyond it the table starts anew, which
#: bounds memory and only means that some pre-tokens are counted again.
REMEMBERED = 600_000

#: Documents of more tokens than this are flagged.
TOKEN_LIMIT = 512


class PieceCounter:
    """Counts the tokens of texts from the pieces of their distinct pre-tokens."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        import regex
        from tokenizers.models import BPE

        model = json.loads(tokenizer_json)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # Each pre-token is asked for once, so the model's own cache would only cost time.
        self.bpe = BPE(model["vocab"], merges, cache_capacity=0)
        self.find = regex.compile(PRE_TOKEN).findall
        special = [regex.escape(t["content"]) for t in json.loads(tokenizer_json)["added_tokens"]]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        self.pieces: dict[str, int] = {}

    def _frequencies(self, text: str) -> tuple[Counter, int]:
        """Pre-token frequencies, and the number of special tokens written out in the text."""
        if self.special is None:
            return Counter(self.find(text)), 0
        parts = self.special.split(text)
        freq = Counter(self.find(parts[0]))
        for part in parts[1:]:
            freq.update(self.find(part))
        return freq, len(parts) - 1

    def count(self, texts: list[str]) -> list[int]:
        out = []
        for text in texts:
            freq, special = self._frequencies(text)
            new = [p for p in freq if p not in self.pieces]
            if len(self.pieces) + len(new) > REMEMBERED:
                self.pieces, new = {}, list(freq)
            for pre_token in new:
                self.pieces[pre_token] = self._count_pieces(pre_token)
            out.append(special + sum(map(mul, map(self.pieces.__getitem__, freq), freq.values())))
        return out

    def _count_pieces(self, pre_token: str) -> int:
        """The BPE model sees a pre-token as one printable character per byte."""
        return len(self.bpe.tokenize(pre_token.encode("utf-8").decode("latin-1").translate(PRINTABLE)))


def _checked(tokenizer_json: str) -> str:
    spec = json.loads(tokenizer_json)
    pre = spec.get("pre_tokenizer") or {}
    plain = not any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))
    if spec.get("normalizer") or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True) or not plain:
        raise ValueError("expected a byte-level BPE tokenizer without normalizer or prefix space")
    return tokenizer_json


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of each text, as ``tokenizers`` gives them for ``tokenizer_file``.

    Special strings inside a text count as the one token the library makes of
    them; none are added. A null or empty text has no tokens. The tokenizer file
    is read by the caller's process and travels with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as fh:
        tokenizer_json = _checked(fh.read())

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(tokenizer_json)
        for texts in batches:
            yield pd.Series(counter.count(texts.fillna("").tolist()), dtype="int64")

    return counted(text)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Repeated rows are counted each; an empty table gives an empty result; other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents under the 50k byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, tables_dir, "documents"), file)
