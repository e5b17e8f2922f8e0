"""Prefix trie of conversations: which openings are shared, by how many, and what that saves.

A node stands for a distinct sequence of first turns. Each task inserts its conversations into a
Z-fast trie: a compacted trie whose nodes are found by the hash of their prefix at one depth, the
two-fattest number between their parent's depth and their own. A fat binary search over these
handles finds where a conversation leaves the trie in as many look-ups as its length has bits.
The edges are then expanded to one row per node, with counts of the task's conversations, and rows
of the same node are summed over all tasks. So an opening that a third of all conversations share
takes one row per task, not one per conversation.

Prefixes are named by 128 bits: sums of hashes of position and content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import written

#: Turns that a task's trie holds before it is emptied into rows (about 50 bytes each).
TRIE_TURNS = 1_000_000
#: Conversations whose ids are joined into one piece of text before a node's digest is taken.
ID_BLOCK = 4096
NAME = 16
ROOT = bytes(NAME)
NO_IDS = hashlib.sha256(b"").hexdigest()


def _binary(names: bytes) -> pa.Array:
    """Names that follow each other as a column."""
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(NAME), len(names) // NAME, [None, pa.py_buffer(names)]).cast(pa.binary())


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` with the most trailing zero bits."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A compacted node: the prefixes of ``path`` longer than ``low`` turns, up to ``high``."""

    __slots__ = ("path", "chars", "low", "high", "parent", "members", "least")

    def __init__(self, path: bytes, chars: np.ndarray, low: int, high: int, parent: Node | None):
        self.path, self.chars, self.low, self.high, self.parent = path, chars, low, high, parent
        self.members, self.least = 0, None

    def name(self, depth: int) -> bytes:
        return self.path[depth * NAME:(depth + 1) * NAME]


class ZFastTrie:
    """Conversations by their prefixes. A path holds the names of all prefixes, the empty one first."""

    def __init__(self):
        self.root = Node(ROOT, np.zeros(1, np.int64), -1, 0, None)
        self.nodes = [self.root]
        self.handles: dict[bytes, Node] = {}
        #: Nodes by the name of the first prefix on their edge.
        self.edges: dict[bytes, Node] = {}
        self.turns = 0

    def exit_node(self, path: bytes, length: int) -> Node:
        """The node on whose edge, or at whose end, the path leaves the trie."""
        node, low, high = self.root, 0, length
        while low < high:
            depth = two_fattest(low, high)
            found = self.handles.get(path[depth * NAME:(depth + 1) * NAME])
            if found:
                node, low = found, found.high
            else:
                high = depth - 1
        if node.high < length and node.name(node.high) == path[node.high * NAME:(node.high + 1) * NAME]:
            return self.edges.get(path[(node.high + 1) * NAME:(node.high + 2) * NAME], node)
        return node

    def insert(self, conv_id: int, path: bytes, chars: np.ndarray) -> None:
        length = len(path) // NAME - 1
        node = self.exit_node(path, length)
        same, differ = max(node.low, 0), min(node.high, length) + 1
        while differ - same > 1:
            middle = (same + differ) // 2
            at = slice(middle * NAME, (middle + 1) * NAME)
            same, differ = (middle, differ) if node.path[at] == path[at] else (same, middle)
        if same < node.high:
            node = self.split(node, same)
        if same < length:
            node = self.add(Node(path, chars, same, length, node))
            self.turns += length
        node.members += 1
        node.least = conv_id if node.least is None else min(conv_id, node.least)

    def add(self, node: Node) -> Node:
        self.nodes.append(node)
        self.edges[node.name(node.low + 1)] = node
        self.handles[node.name(two_fattest(node.low, node.high))] = node
        return node

    def split(self, node: Node, depth: int) -> Node:
        """Cuts the node's edge; returns the new node that ends at ``depth``."""
        del self.handles[node.name(two_fattest(node.low, node.high))]
        upper = self.add(Node(node.path, node.chars, node.low, depth, node.parent))
        node.low, node.parent = depth, upper
        self.edges[node.name(depth + 1)] = node
        self.handles[node.name(two_fattest(depth, node.high))] = node
        return upper

    def expanded(self) -> pa.RecordBatch:
        """One row per prefix: its name, its parent's, depth, code points, conversations, least id."""
        for node in sorted(self.nodes[1:], key=lambda n: -n.high):
            above = node.parent
            above.members += node.members
            above.least = node.least if above.least is None else min(node.least, above.least)
        nodes = [n for n in self.nodes if n.members]
        lengths = np.array([n.high - n.low for n in nodes])
        ends = np.cumsum(lengths)
        depth = np.arange(lengths.sum()) - np.repeat(ends - lengths - [n.low + 1 for n in nodes], lengths)
        name = b"".join(n.path[(n.low + 1) * NAME:(n.high + 1) * NAME] for n in nodes)
        parent = b"".join(n.path[n.low * NAME:n.high * NAME] if n.high else ROOT for n in nodes)
        return pa.RecordBatch.from_pydict({
            "node": _binary(name), "parent": _binary(parent), "depth": depth.astype(np.int64),
            "chars": np.concatenate([n.chars[n.low + 1:n.high + 1] for n in nodes]),
            "n_convs": np.repeat([n.members for n in nodes], lengths),
            "conv_id": np.repeat(np.array([n.least for n in nodes], np.int64), lengths)})


def _paths(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Conversation id, names of its prefixes and code points of its turns (0 for the empty prefix)."""
    for conv_id, turns in zip(batch["conv_id"].to_pylist(), batch["turns"]):
        turns = turns.values
        names = np.zeros((len(turns) + 1, 2), np.uint64)
        place = np.arange(1, len(turns) + 1, dtype=np.uint64)
        for side, column in enumerate(("a", "b")):
            content = turns.field(column).to_numpy().view(np.uint64)
            mixed = (content ^ place * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xFF51AFD7ED558CCD)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xC4CEB9FE1A85EC53)
            np.cumsum(mixed ^ mixed >> np.uint64(29), out=names[1:, side])
        yield conv_id, names.tobytes(), np.append(0, turns.field("chars").to_numpy())


def _trie_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = ZFastTrie()
    for batch in batches:
        for path in _paths(batch):
            trie.insert(*path)
            if trie.turns >= TRIE_TURNS:
                yield trie.expanded()
                trie = ZFastTrie()
    if trie.nodes[0].members or len(trie.nodes) > 1:
        yield trie.expanded()


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node at which each conversation ends."""
    for batch in batches:
        yield pa.RecordBatch.from_pydict({
            "node": _binary(b"".join(path[-NAME:] for _, path, _ in _paths(batch))), "conv_id": batch["conv_id"]})


def _chain_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the nodes owned by a conversation add to each prefix of it: saved characters and leaves.

    A conversation owns the nodes of which it is the smallest member; they are the last ones of
    its path. A prefix gets the sum over the owned nodes from itself on.
    """
    for batch in batches:
        names, sums, leaves = [b""], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for (_, path, _), saved, leaf in zip(_paths(batch), batch["saved"], batch["leaf"].to_pylist()):
            own = np.zeros(len(path) // NAME, np.int64)
            own[saved.values.field("depth").to_numpy()] = saved.values.field("saved").to_numpy()
            names.append(path)
            sums.append(np.cumsum(own[::-1])[::-1])
            leaves.append(np.full(len(own), leaf, np.int64))
        yield pa.RecordBatch.from_pydict({
            "node": _binary(b"".join(names)), "saved": np.concatenate(sums), "leaves": np.concatenate(leaves)})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces of text, which follow each other in order."""
    node, digest = None, None
    for batch in batches:
        found = []
        for name, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if name == node:
                digest.update(b",")
            else:
                if node is not None:
                    found.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(found)
    if node is not None:
        yield _digest_rows([(node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"node": pa.array([r[0] for r in rows], pa.binary()),
                                       "ends_sha256": pa.array([r[1] for r in rows], pa.string())})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` names (in ``conv_id``) further
    ones that may have no turns. Turns are equal in role and text; a null counts as empty. They
    are ordered by ``turn``, null first; those with the same number by a hash of their content.
    Repeated rows are turns of their own. Rows without ``conv_id`` are left out. Other columns are
    ignored. Without any conversation the result is empty.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null at the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below and including this),
    ``saved_tokens`` (code points of all turns in the subtree that need not be stored or computed
    again, as an earlier conversation has them) and ``ends_sha256`` (digest of the ids, in order and
    joined by commas, of the conversations that end here).

    A task keeps 40 bytes for each turn of a conversation, never its text.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
                    F.length(text).cast("long").alias("chars"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    # Null entries are left out of the list, so a conversation without turns gets an empty one.
    whole = written(rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")), "conversations")

    local = whole.mapInArrow(_trie_rows, "node binary, parent binary, depth long, chars long, n_convs long, conv_id long")
    nodes = written(local.groupBy("node", "parent", "depth", "chars").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("node").alias("n_children"))
    counted = written(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-children")

    owned = counted.groupBy("conv_id").agg(
        F.collect_list(F.struct("depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))).alias("saved"),
        F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    sums = (whole.join(owned, "conv_id").mapInArrow(_chain_sums, "node binary, saved long, leaves long")
            .groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves")))

    blocks = (whole.mapInArrow(_ends, "node binary, conv_id long")
              .groupBy("node", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ends = (blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
            .mapInArrow(_digests, "node binary, ends_sha256 string"))

    parents = counted.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (counted.join(parents, "parent").join(sums, "node").join(ends, "node", "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")))
