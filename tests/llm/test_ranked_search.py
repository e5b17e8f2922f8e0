"""Ranked search against scores of every document."""

from __future__ import annotations

import math
import re
import string
from collections import Counter

import numpy as np
import pytest

from quarry.llm import ranked_search
from quarry.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def expected(docs: list, items: dict, top: int) -> list:
    vectors = [(doc_id, terms(text)) for doc_id, text in docs]
    holding = Counter(t for _, v in vectors for t in v)
    documents, all_terms = sum(bool(v) for _, v in vectors), sum(sum(v.values()) for _, v in vectors)
    found = []
    for item_id, text in items.items():
        ranked = []
        for doc_id, v in vectors:
            factor = 50 + 50 * sum(v.values()) * documents // all_terms
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * v[t] // (1000 * v[t] + 20 * factor)) for t in terms(text) if t in v)
            if score > 0:
                ranked.append((-score, doc_id))
        found += [(item_id, n + 1, doc_id, -score) for n, (score, doc_id) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows() -> tuple[list, dict]:
    """Texts of skewed words, with copies, ties, odd ones and a very long one."""
    random = np.random.default_rng(5)
    text = lambda n: " ".join(f"w{int(k)}" for k in random.zipf(1.3, n) % 900)
    docs = [text(int(n)) for n in random.integers(1, 90, 600)]
    docs += [None, "", " .-\n", "É é W1,w1;W2", "w1" + " w2", text(60_000), *[docs[0]] * 60]
    return [(3 * n, t) for n, t in enumerate(docs)], {1: docs[0], 2: "W1 w1 w2 É", 5: None, 6: "nowhere", 7: text(40), 9: "é, w7"}


@pytest.mark.parametrize("block", [8000, 10])
def test_best_documents_of_every_item(spark, rows, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block)
    docs, items = rows
    got = best_documents(spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, score int, terms int"),
                         spark.createDataFrame([*items.items(), (None, "w1")], "item_id long, text string"), 20)
    assert sorted(map(tuple, got.collect())) == expected(docs, items, 20)


def test_rows_of_one_item_are_one_query(spark, rows):
    docs = spark.createDataFrame(rows[0], "doc_id long, text string")
    split, whole = (best_documents(docs, spark.createDataFrame(i, "item_id long, text string"), 5).collect()
                    for i in ([(1, "w3 w4"), (1, None), (1, "w5")], [(1, "w3 w4 w5")]))
    assert sorted(split) == sorted(whole) and len(whole) == 5


def test_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows[0][:3], "doc_id long, text string")
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).count() == best_documents(docs, items.limit(0)).count() == 0
