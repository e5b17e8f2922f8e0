"""The prefix trie against one built from plain tuples."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import conversation_trie
from quarry.llm.conversation_trie import prefix_trie, two_fattest


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(str(conv_id))
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1]) if node else 0
    return sorted((len(node), min(found), min(members[node[:-1]]) if node else -1, len(found), children[node], leaves[node],
                   saved[node], hashlib.sha256(",".join(ends[node]).encode()).hexdigest()) for node, found in members.items())


def found(df) -> list:
    return sorted((r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                   r.n_leaves, r.saved_tokens, r.ends_sha256) for r in df.collect())


def made_up(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    """Invented chats of few different turns, so that openings are shared; many copies and one long chat."""
    random = np.random.default_rng(seed)
    chats = {int(c): [(["user", "assistant", ""][k % 3], "é💡ab"[:random.integers(0, 5)]) for k in range(random.integers(0, 9))]
             for c in random.permutation(9 * n)[:n]}
    longest = [("user", str(k)) for k in range(700)]
    return chats | {10 ** 6 + k: longest[:300] for k in range(5)} | {10 ** 7: longest, 10 ** 7 + 1: [*longest[:299], ("user", "")]}


@pytest.mark.parametrize("limit", [10 ** 6, 40])
def test_nodes_of_shared_openings(spark, monkeypatch, limit):
    monkeypatch.setattr(conversation_trie, "TRIE_TURNS", limit)
    chats = made_up(limit, 400)
    # Null counts as empty, both as role and as text; the column "chars" must not disturb.
    rows = [(c, k if k else None, role or None, text or None, "x") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, chars string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert found(prefix_trie(turns, ids)) == expected(chats)


def test_repeated_turn_numbers_have_a_fixed_order(spark):
    """The turns are invented."""
    rows = [(c, 1, "user", t) for c, texts in ((4, "abca"), (5, "caba"), (6, "ab")) for t in texts] + [(None, 1, "user", "a")]
    got = found(prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert [r for r in got if r[0] == 4][0][1:4] == (4, 4, 2)
    assert len([r for r in got if r[0] == 4]) == 1


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_two_fattest():
    for low in range(40):
        for high in range(low + 1, 41):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)
