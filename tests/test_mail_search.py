"""The word index of stored mail and the network of its people. All messages are made up."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from quarry.plans import mail, mail_people, mail_search

SCHEMA = "row_key string, recipients string, sender string, month string, body string"
ROWS = [
    ("a/1", "b@x", "a@x", "2001-01", "Café-bar, BAR 2nd"), ("a/2", " b@x ,c@x,,b@x", "a@x", "2001-02", "bar bar_BAR"),
    ("b/1", "a@x", "b@x", "2001-01", None), ("b/2", "b@x", "b@x", "2001-01", "... --"), ("c/1", "", "d@x", "2001-02", "İstanbul ٣"),
    ("c/2", " b@x ,c@x,,b@x", "a@x", "2001-02", "bar bar_BAR"), ("c/3", "A@x,a@x", "c@x", "2001-02", "2nd café")]


@pytest.mark.parametrize("most", [100_000, 4, 1])
def test_words_of_every_message(spark, monkeypatch, most):
    """With every word frequent, some of them and none."""
    monkeypatch.setattr(mail_search, "MOST_FREQUENT", most)
    got = {(r.term, r.row_key): (r.sender, r.month, r.occurrences, r.messages)
           for r in mail_search.word_index(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    words = {(r[0]): Counter(w.lower() for w in re.findall(r"[^\W_]+", r[4] or "")) for r in ROWS}
    # Python takes the dotted capital I apart only after matching, as the index does.
    spread = Counter(w for c in words.values() for w in c)
    assert got == {(w, r[0]): (r[2], r[3], n, spread[w]) for r in ROWS for w, n in words[r[0]].items()}
    assert got[("bar", "a/1")][2] == 2


def test_rows_of_frequent_words_are_not_shuffled_to_be_counted(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        plan = mail_search.word_index(spark.createDataFrame(ROWS, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin [term" in plan and plan.count("SortMergeJoin [term") == 1


def test_search_reads_only_stored_tables(spark, sf001, scratch):
    mail_search.run_mail_index(spark, sf001, scratch)
    messages = [r for r in mail.mail_ingest(spark, sf001).collect()]
    index = mail_search.read_index(spark, f"{scratch}/words")
    words = [r.term for r in index.groupBy("term").count().where("count between 20 and 60").orderBy("term").limit(2).collect()]
    query = f"{words[0].upper()}, ({words[1]})"
    for sender, month in [(None, None), (mail.DEFAULT_SENDER, None), (None, "2001-07")]:
        want = {m.row_key for m in messages if set(words) <= {w.lower() for w in re.findall(r"[^\W_]+", m.body)}
                and sender in (None, m.sender) and month in (None, m.month)}
        found = mail_search.find_messages(spark, scratch, query, sender, month)
        assert {r.row_key for r in found.collect()} == want
        assert sender or month or want
    assert mail_search.search(index, "?!").count() == 0
    plan = mail_search.search(index, query)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [folder" in plan and "In(term" in plan


def solved(weights: np.ndarray) -> np.ndarray:
    """Scores from the linear system itself; ``weights[a, b]`` counts messages from a to b."""
    n = len(weights)
    out = weights.sum(axis=1)
    passed = np.where(out[:, None] > 0, weights / np.maximum(out, 1)[:, None], 1 / n)
    return np.linalg.solve(np.eye(n) - 0.85 * passed.T, np.full(n, 0.15 / n))


def test_people_of_made_up_mail(spark):
    got = {r.person: (r.sent, r.received, r.score) for r in mail_people.key_people(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    people = ["a@x", "b@x", "c@x", "d@x", "A@x"]
    weights = np.zeros((5, 5))
    for a, b, n in [(0, 1, 2), (0, 2, 1), (1, 0, 1), (2, 0, 1), (2, 4, 1)]:
        weights[a, b] = n
    assert {p: v[:2] for p, v in got.items()} == dict(zip(people, [(2, 2), (2, 3), (1, 1), (1, 0), (0, 1)]))
    assert np.allclose([got[p][2] for p in people], solved(weights), rtol=1e-7)
    assert mail_people.key_people(spark.createDataFrame([], SCHEMA)).count() == 0


def test_people_of_the_archive(spark, sf001):
    pairs = Counter()
    for sender, recipients, *_ in {(m.sender, m.recipients, m.month, m.body) for m in mail.mail_ingest(spark, sf001).collect()}:
        pairs.update((sender, r) for r in {r.strip() for r in recipients.split(",")} - {""})
    people = sorted({p for pair in pairs for p in pair})
    weights = np.zeros((len(people),) * 2)
    for (a, b), n in pairs.items():
        if a != b:
            weights[people.index(a), people.index(b)] = n
    got = {r.person: r.score for r in mail_people.mail_key_people(spark, sf001).collect()}
    assert sorted(got) == people and abs(sum(got.values()) - 1) < 1e-9
    assert np.allclose([got[p] for p in people], solved(weights), rtol=1e-7)


def test_headers_inside_other_headers_are_not_found(spark):
    """Only a newline ends a header line; these separators and a lone carriage return don't."""
    head = "From: a@x\nDate: Fri, 1 Feb 2002 10:00:00 +0000\nSubject: s{}To: x@x\n\nbody"
    rows = [(f"a/{n}", None, head.format(c)) for n, c in enumerate([" ", " ", "\x85", "\r", "\n"])]
    files = spark.createDataFrame(rows, "path string, modified timestamp_ntz, content string")
    assert {r.row_key: r.reason for r in mail.parse_messages(files).collect()} == {
        **{f"a/{n}": "no_to" for n in range(4)}, "a/4": None}
