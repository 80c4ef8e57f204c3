"""Token counts, quality measures and personal data on small texts and odd rows."""

import os
import random

import numpy as np
import pytest

from glucospark.llm import personal_data, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, spans string, n_tokens string"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, "one two  three\n\n\tfour<|endoftext|> don't é 日本 " * 3, "en", "a"),
        (4, "same words here " * 4000, None, "a"),
        (4, "same words here " * 4000, None, "a"),
        (None, "a text without an id, of more than ten words in all, as it goes", "en", None),
    ]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def test_token_counts_equal_the_library(odd):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    got = token_counts.count_tokens(odd, file).collect()
    texts = [r.text or "" for r in odd.collect()]
    assert [r.n_tokens for r in got] == [len(library.encode(t, add_special_tokens=False)) for t in texts]
    assert [r.n_bytes for r in got] == [len(t.encode()) for t in texts]
    assert token_counts.count_tokens(odd.limit(0), file).collect() == []


def test_personal_data_patterns_and_field(spark, odd):
    # Addresses and numbers here are made up for the test.
    text = "Ask joe@mail.example.com or +1 (555) 010-9988, card 4111 1111 1111 1111, host 192.0.2.7 or 192.0.2.999. Ring (555) 010-2345 now"
    spans = personal_data.pattern_spans(text)
    assert [text[a:b] for _, a, b in spans] == ["joe@mail.example.com", "192.0.2.7", "4111 1111 1111 1111", "+1 (555) 010-9988"]
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    start = text.index("(555) 010-2345")
    assert f"phone:{start}:{start + 14}" in row.spans.split(",")
    assert set(personal_data.joined(spans).split(",")) < set(row.spans.split(","))
    assert [r.spans for r in personal_data.find_personal_data(odd).collect()] == [""] * 6


def test_field_labels_unseen_sentences():
    crf = personal_data.fit_crf()
    # Made up for the test.
    for words, label in (("dial (212) 555-0188 tonight", "phone"), ("write max_b@post.example.org soon", "email"), ("node 198.51.100.77 failed", "ip")):
        assert label in {crf.labels[t] for t in crf.decode([words.split()])[0]}
    assert not crf.decode(["on 14 May 2003 they met".split()])[0].any()
