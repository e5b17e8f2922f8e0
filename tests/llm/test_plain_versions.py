"""Operators against plain Python versions of the same rules, on random made-up texts."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from quarry.llm import fingerprints, secret_scan, source_mix


def test_secrets_are_those_that_python_finds(spark):
    """The credentials are random strings."""
    rng = random.Random(5)
    hexes, letters = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    pieces = [
        lambda: rng.choice(["password", "Token", "API_KEY", "apikey", "secret", "passwd"]) + rng.choice(["=", " : ", '": "', "' ="]),
        lambda: "".join(rng.choices(letters + "/+=._-", k=rng.randint(5, 12))), lambda: "AKIA" + "".join(rng.choices(letters, k=rng.randint(9, 18))),
        lambda: "".join(rng.choices(hexes, k=rng.randint(28, 40))), lambda: "ghp_" + "".join(rng.choices(letters, k=rng.randint(34, 38))),
        lambda: rng.choice([" ", "\n", "é", "💡", "-----BEGIN RSA PRIVATE KEY-----", "xoxb-1234567890", "word"])]
    texts = ["".join(rng.choice(pieces)() for _ in range(rng.randint(0, 30))) for _ in range(300)]
    got = {r.doc_id: [(s.start, s.place, s.end) for s in r.spans] for r in secret_scan.find_secrets(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for n, text in enumerate(texts):
        assert got[n] == sorted((m.start(), place, m.end()) for place, rule in enumerate(secret_scan.RULES)
                                for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.least)
    assert sum(map(len, got.values())) > 300


def plain_sketch(text: str) -> set[int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    hashes = set()
    for at in range(max(1, len(words) - 4) if words else 0):
        value = 42
        for word in words[at:at + 5]:
            value = xxhash.xxh64_intdigest(word.encode(), value)
        hashes.add(value >> 1)
    return {h for h in hashes if h < 2 ** 61} or set(sorted(hashes)[:1])


def test_sketches_and_their_likeness(spark):
    rng = random.Random(6)
    texts = ["", " \n", "one", "ü 💡 three"]
    for _ in range(40):
        words = [f"w{rng.randint(0, 40)}" for _ in range(rng.randint(1, 300))]
        texts += [" ".join(words), "\t".join(words[:len(words) // 2])]
    pairs = spark.createDataFrame([(n, a, b) for n, (a, b) in enumerate(zip(texts, texts[1:]))], "n int, a string, b string")
    both = fingerprints.with_sketch(fingerprints.with_sketch(pairs, "a", "x"), "b", "y")
    for row in both.select("*", fingerprints.likeness("x", "y").alias("like"), fingerprints.containment("y", "x").alias("held")).collect():
        x, y = plain_sketch(row.a), plain_sketch(row.b)
        assert (row.x, row.y) == (sorted(x), sorted(y))
        assert row.like == pytest.approx(len(x & y) / len(x | y) if x | y else 1)
        assert row.held == pytest.approx(len(x & y) / len(y) if y else 1)


@pytest.mark.parametrize("seed", range(3))
def test_mix_targets_are_shared_by_weight(spark, seed):
    rng = random.Random(seed)
    names = ["a", "B", "é", "z", "", "web", None]
    rows = [(n, "w " * rng.randint(0, 40), s) for n, s in enumerate(
        s for k, s in enumerate(names) for _ in range(rng.choice([1, 3, 60])))]
    size = {s: sum(len(t.split()) for _, t, own in rows if own == s) for s in names}
    weight = dict(zip(sorted(names, key=lambda s: (s is None, s or "")), [5, 2, 1] * 3))
    full: set = set()
    while True:
        left = sum(size.values()) - sum(3 * size[s] for s in full)
        target = {s: 3 * size[s] if s in full else left * weight[s] / sum(weight[o] for o in names if o not in full) for s in names}
        more = {s for s in names if target[s] > 3 * size[s]}
        if not more:
            break
        full |= more
    got = source_mix.curriculum(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken = dict.fromkeys(names, 0)
    for r in got:
        source = rows[r.doc_id][2]
        assert r.target == pytest.approx(target[source]) and r.source_size == size[source] and r.taken <= 3 * r["size"]
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)
