"""Single odd rows that must not end a run, nor change what other rows give."""

from __future__ import annotations

import os
from array import array

import numpy as np
import pytest

from quarry.llm import html_text, secret_scan, similarity_join, source_mix
from quarry.llm.packing import WordTokenizer


def test_sources_without_words(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "one two", "b"), (4, " ", None)],
                                 "doc_id long, text string, source string")
    got = {r.doc_id: (r["size"], r.target, r.taken) for r in source_mix.curriculum(docs).collect()}
    assert got == {1: (0, 0.0, 0), 2: (0, 0.0, 0), 3: (2, 2.0, 2), 4: (0, 0.0, 0)}


def test_mixed_documents_keep_columns_named_like_those_of_the_mix(spark):
    docs = spark.createDataFrame([(1, "one two", "a", 7, "u", 0)], "doc_id long, text string, source string, size int, use string, row int")
    assert [tuple(r) for r in source_mix.mixed_documents(docs).collect()] == [(1, "one two", "a", 7, "u", 0)]


def test_very_long_key_header(spark):
    """The key headers are invented."""
    begin, end = "-----BEGIN ", "PRIVATE KEY-----"
    texts = [begin + "WORD " * 100_000, begin + "WORD " * 50_000 + end, begin + end, begin + "RSA " + end, begin + "RSA" + end]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}
    assert got == {0: [], 4: [], **{n: [(0, len(texts[n]))] for n in (1, 2, 3)}}


@pytest.mark.parametrize("text", ["ab" + " " * 300_000, "\n" * 20_000 + "x <|endoftext|> y", " \t" * 10_000 + " end"])
def test_very_long_white_space_is_tokenized(text):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ids = array("I", tokenizer.encode(text, add_special_tokens=False).ids)
    assert WordTokenizer(os.path.join(folder, "byte_bpe_50k.tiktoken")).encode(text) == ids.tobytes()


def test_blocks_of_equal_length():
    assert html_text.main_text("<p>aaaaa</p>" * 3) == "\n\n".join(["aaaaa"] * 3)


def test_near_copies_of_one_text_stay_cheap(spark, monkeypatch):
    """Few pairs of such texts are linked, so leaders leave most of the work to the groups."""
    random = np.random.default_rng(3)
    base = [f"w{k}" for k in random.integers(0, 5000, 200)]
    made = {}
    keep = similarity_join.written

    def counted(df, name):
        table = keep(df, name)
        made[name] = table.count()
        return table

    monkeypatch.setattr(similarity_join, "written", counted)
    rows = []
    for doc_id in range(1500):
        text = list(base)
        for at in random.integers(0, 200, 3):
            text[at] = f"new{random.integers(0, 10 ** 9)}"
        rows.append((doc_id, " ".join(text)))
    got = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80)
    assert got.select("component_id").distinct().count() == 1
    assert made["group-pairs"] < 100 and made["compared"] < 2 * len(rows)
