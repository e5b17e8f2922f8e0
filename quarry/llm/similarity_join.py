"""Exact n-gram Jaccard join by a token-group matrix.

Documents are sets of word shingles; two are linked when the Jaccard similarity of their sets
reaches a threshold. Documents are first compared with a few leaders. Those that leaders do not
connect are partitioned into small groups of similar ones, each with the union of its tokens.
Groups meet in pairs; one is opened, and its members compared, only if the tokens that a document of
the other shares with its union allow a link.

Which groups a document must be held against follows from signatures. A set is cut into parts by
a hash of its tokens. Linked sets differ in few tokens, so of more parts than that at least one is
the same in both; documents that share no part cannot be linked. The cost is linear in the text,
and no link is lost.

Equal sets are one set throughout. In a large group of near copies almost all documents link to a
few leaders; documents that leaders already connect are not compared with each other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import discard, sized, written
from quarry.sources.tables import read_table

#: Tokens of all documents in a group of the matrix, about.
GROUP_TOKENS = 32_000
#: Sizes of the sets in a group differ by this factor at most.
SIZE_STEP = 1.1
#: Parts are shared among sets up to the same size limit; limits grow by this factor.
CLASS_GROWTH = 1.5
#: More parts than needed let a set leave out its smallest, least telling ones.
SPARE_PARTS = 1.2

_random = np.random.default_rng(20_240_601)
BYTE_VALUES = _random.integers(0, 2 ** 64, 256, np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE_BASE = np.uint64(pow(int(BASE), -1, 2 ** 64))
BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Shingler:
    """Hashes of the distinct word shingles of a text, sorted.

    Words are runs without white space, with A-Z in lower case. A text of fewer words than a
    shingle has its whole sequence as its only one; a text without words has none.
    """

    def __init__(self, words: int):
        self.words = words
        self.powers = self.inverses = np.ones(1, np.uint64)

    def __call__(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text.lower(), np.uint8)
        if len(data) >= len(self.powers):
            size = 2 * len(data)
            self.powers, self.inverses = (
                np.cumprod(np.append(np.uint64(1), np.full(size, b))) for b in (BASE, INVERSE_BASE))
        edges = np.flatnonzero(np.diff(BLANK[data], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.zeros(0, np.uint64)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.powers[:len(data)], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * self.inverses[starts])
        size = min(self.words, len(hashes))
        count = len(hashes) - size + 1
        shingles = np.full(count, size, np.uint64)
        for k in range(size):
            shingles = mixed(shingles * BASE + hashes[k:k + count])
        return np.unique(shingles)


def signatures(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of the set; sets that reach ``percent`` similarity share at least one.

    A linked set of n tokens differs from its partner in at most d = n * (1 - t) / t tokens. Of
    k parts, at least k - d are equal in both. Each set leaves out its k - d - 1 smallest parts
    (by size, then hash); as this order is the same for both, an equal part remains in both.
    Hashes have 48 bits, as most of the room they take is theirs.
    """
    n = len(tokens)
    differ = n * (100 - percent) // percent
    level, limit = 0, 4
    while limit < n:
        level, limit = level + 1, int(limit * CLASS_GROWTH) + 1
    found = []
    for _ in range(2):
        parts = int(SPARE_PARTS * (limit * (100 - percent) // percent)) + 2
        values = mixed(tokens + np.uint64(level + 1))
        part = (values % np.uint64(parts)).astype(np.int64)
        sizes = np.bincount(part, minlength=parts)
        high, low = (np.bincount(part, v.astype(np.float64), parts).astype(np.uint64)
                     for v in (values >> np.uint64(32), values & np.uint64(0xFFFFFFFF)))
        content = mixed(mixed(high) * BASE + low + np.arange(parts, dtype=np.uint64) * np.uint64(1 << 20)
                        + np.uint64(level)) >> np.uint64(16)
        found.append(content[np.lexsort((content, sizes))[parts - differ - 1:]])
        if n * 100 // percent <= limit:
            break
        level, limit = level + 1, int(limit * CLASS_GROWTH) + 1
    return np.concatenate(found)


def _arrays(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.append(0, np.cumsum([len(v) for v in values])).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64))


def _shingled(words: int, columns: Callable[[list[np.ndarray]], dict[str, pa.Array]]):
    """Arrow batches of (doc_id, text) to doc_id and ``columns`` of the token sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingler(text) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), **columns(sets)})

    return run


def same_set(a: Column, b: Column, percent: int) -> Column:
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= percent * (F.size(a) + F.size(b) - common)


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs of documents whose sets reach the threshold."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("tokens").alias(f"tokens_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(same_set(F.col("tokens_a"), F.col("tokens_b"), percent)).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """``doc_id, component``: the smallest id that each linked document reaches.

    Each round takes the least label among the neighbours and then that label's own label.
    """
    edges = written(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = written(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")), "labels")
    while True:
        near = (edges.join(labels.select(F.col("a").alias("b"), F.col("label").alias("other")), "b")
                .groupBy("a").agg(F.min("other").alias("other")).join(labels, "a")
                .select("a", "label", F.least("other", "label").alias("least")))
        jumped = near.join(labels.select(F.col("a").alias("least"), F.col("label").alias("next")), "least")
        labels = written(jumped.select("a", F.col("next").alias("label"), (F.col("next") != F.col("label")).alias("moved")),
                         "labels")
        if labels.where("moved").isEmpty():
            return labels.select(F.col("a").alias("doc_id"), F.col("label").alias("component"))
        labels = labels.drop("moved")


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id reachable over links between documents whose sets of
    ``words``-word shingles have a Jaccard similarity of at least ``percent`` / 100. A document
    without words, or with a null text, is linked with nothing. Rows that repeat an id each give
    a row. Only ``doc_id`` and ``text`` are read; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    signed = written(texts.mapInArrow(_shingled(words, lambda sets: {
        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
        "digest": pa.array([hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets], pa.binary()),
        "signatures": _arrays([signatures(s, percent) if len(s) else s for s in sets])}),
        "doc_id long, n_shingles long, digest binary, signatures array<long>"), "signatures")

    repeated = written(signed.where("digest is not null").groupBy("digest")
                       .agg(F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-sets")
    first_id = F.when(F.col("digest").isNotNull(), F.coalesce("least_id", "doc_id")).alias("first_id")
    members = written(signed.select("doc_id", "n_shingles", "digest").join(sized(repeated), "digest", "left")
                      .select("doc_id", "n_shingles", first_id), "sets")
    copies = written(members.where("doc_id != first_id").select("doc_id").distinct(), "equal-sets")
    # Dealt by part once, for both the leaders and the join with them.
    parts = (signed.join(sized(copies), "doc_id", "left_anti").where("n_shingles > 0")
             .select("doc_id", F.explode("signatures").alias("part")).repartition("part"))
    rank = F.xxhash64("doc_id")
    leaders = (parts.groupBy("part").agg(F.min_by("doc_id", rank).alias("leader"), F.max_by("doc_id", rank).alias("second"))
               .where("leader != second"))
    shared = written(parts.join(leaders, "part"), "shared-parts")
    discard(signed)

    near = written(shared.select("doc_id").distinct(), "near-ids")
    sets = written(texts.join(sized(near), "doc_id", "left_semi").mapInArrow(
        _shingled(words, lambda sets: {"tokens": _arrays(sets)}), "doc_id long, tokens array<long>")
        .dropDuplicates(["doc_id"]), "near-sets")
    stars = (shared.select("doc_id", F.explode(F.array("leader", "second")).alias("other")).where("doc_id != other")
             .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct())
    led = written(linked(stars, sets, percent), "led")
    compared = written(_unsettled_links(shared, sets, led, percent), "compared")
    discard(shared, sets)

    reached = components(led.unionByName(compared)).withColumnRenamed("doc_id", "first_id")
    return members.join(reached, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))


def _unsettled_links(shared: DataFrame, sets: DataFrame, led: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents that share a part and that no leaders connect.

    Groups hold documents with a common leader and similar set sizes. Two groups are held against
    each other if they share a part and hold several components, sizes allow a link, and so does
    the overlap of a document of one with the tokens of the other. ``b`` stands for its whole
    component, and links that connect nothing new between two groups are left out.
    """
    steps = math.ceil(math.log(100 / percent) / math.log(SIZE_STEP))
    home = shared.groupBy("doc_id").agg(F.min_by("leader", F.xxhash64("leader")).alias("home"))
    sized_home = home.join(sets.select("doc_id", F.size("tokens").alias("n")), "doc_id").withColumn(
        "step", F.floor(F.log("n") / math.log(SIZE_STEP)))
    # Only large groups are cut; few, they can be sent to all tasks, so that no task gathers such a group.
    cut = written(sized_home.groupBy("home", "step").agg(F.ceil(F.sum("n") / GROUP_TOKENS).alias("shares"))
                  .where("shares > 1"), "cut-groups")
    share = F.pmod(F.xxhash64("doc_id"), F.coalesce("shares", F.lit(1)))
    label = components(led).withColumnRenamed("component", "label")
    placed = written(
        sized_home.join(sized(cut), ["home", "step"], "left").join(label, "doc_id", "left").select(
            "doc_id", "step", F.coalesce("label", "doc_id").alias("label"),
            F.xxhash64("home", "step", share).alias("group")), "groups")

    ends = written(shared.select("doc_id", "part").join(placed, "doc_id").groupBy("part", "group", "step")
                   .agg(F.min("label").alias("low"), F.max("label").alias("high")), "group-parts")
    others = ends.select("part", *[F.col(c).alias(f"other_{c}") for c in ("group", "step", "low", "high")])
    settled = (F.col("low") == F.col("high")) & (F.col("other_low") == F.col("low")) & (F.col("other_high") == F.col("low"))
    pairs = (ends.join(others, "part")
             .where(~settled & (F.col("group") <= F.col("other_group"))
                    & (F.abs(F.col("step") - F.col("other_step")) <= steps))
             .select("group", "other_group").distinct())
    pairs = written(pairs, "group-pairs")
    open_groups = written(pairs.select("group").union(pairs.select("other_group")).distinct(), "open-groups")
    opened = written(placed.join(sized(open_groups), "group", "left_semi"), "open-members")
    member = F.struct("doc_id", "label", "tokens")
    # Not stored: the token sets already are, and a second copy of them would take as much room again.
    groups = (sets.join(sized(opened), "doc_id")
              .groupBy("group").agg(F.collect_list(member).alias("members")))
    queries = groups.select("group", F.col("members.doc_id").alias("doc_ids"), F.col("members.label").alias("labels"),
                            F.col("members.tokens").alias("tokens"))
    unions = groups.select(F.col("group").alias("other_group"), F.array_distinct(F.flatten("members.tokens")).alias("union"))
    near = written(pairs.join(queries.select("group", "tokens"), "group").join(unions, "other_group")
                   .select("group", "other_group", "tokens", "union").mapInArrow(_overlapping(percent), "group long, other_group long"),
                   "near-groups")
    others = queries.select(F.col("group").alias("other_group"), F.col("labels").alias("other_labels"),
                            F.col("tokens").alias("other_tokens"))
    return near.join(queries, "group").join(others, "other_group").mapInArrow(_compared(percent), "a long, b long")


def _token_sets(column: pa.Array) -> list[list[np.ndarray]]:
    """The token sets of each row's documents."""
    return [[tokens.values.to_numpy() for tokens in row] for row in column]


def _overlapping(percent: int):
    """Pairs of groups of which a document of the first may be linked with one of the other: enough of
    its tokens are in the other's union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for sets, union in zip(_token_sets(batch["tokens"]), batch["union"]):
                held = np.isin(np.concatenate(sets), union.values.to_numpy())
                sizes = np.array([len(s) for s in sets])
                common = np.add.reduceat(held, np.cumsum(sizes) - sizes, dtype=np.int64)
                keep.append(bool((100 * common >= percent * sizes).any()))
            yield batch.select(["group", "other_group"]).filter(pa.array(keep, pa.bool_()))

    return run


def _compared(percent: int):
    """Links between the documents of a group and the components of another's members."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_ids, labels, queries, other_labels, members in zip(
                    batch["doc_ids"].to_pylist(), batch["labels"].to_pylist(), _token_sets(batch["tokens"]),
                    batch["other_labels"], _token_sets(batch["other_tokens"])):
                found += _links(doc_ids, labels, queries, other_labels.values.to_numpy(), members, percent)
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _links(doc_ids: list[int], labels: list[int], queries: list[np.ndarray], other_labels: np.ndarray,
           members: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough links between two groups to connect all components that any of their links connect."""
    joined: dict[int, int] = {}

    def component(label: int) -> int:
        while label in joined:
            label = joined[label]
        return label

    sizes = np.array([len(m) for m in members])
    tokens = np.concatenate(members)
    order = np.argsort(tokens)
    tokens, owners = tokens[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    found = []
    for doc_id, label, query in zip(doc_ids, labels, queries):
        if (other_labels == label).all():
            continue
        first, last = (np.searchsorted(tokens, query, side) for side in ("left", "right"))
        count = last - first
        if 100 * np.count_nonzero(count) < percent * len(query):
            continue
        at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        common = np.bincount(owners[at], minlength=len(sizes))
        near = 100 * common >= percent * (sizes + len(query) - common)
        for other in np.unique(other_labels[near]).tolist():
            a, b = component(label), component(other)
            if a != b:
                joined[a] = b
                found.append((doc_id, other))
    return found


def keep_one_of_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the document of smallest id from each linked group."""
    dropped = written(similar_documents(docs, words, percent).where("doc_id != component_id").select("doc_id"),
                      "near-copies")
    return docs.join(sized(dropped), "doc_id", "left_anti")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar texts among all documents."""
    return similar_documents(read_table(spark, data_dir, "documents"))
