"""Packing documents into training sequences by non-negative least squares.

Documents are cut into whole windows and a rest. The lengths of the pieces form a histogram of
a fixed number of bins. Shallow combinations of bins that fill a window exactly are enumerated,
their repeat counts are solved against the histogram and rounded down, and what is left is packed
greedily. All of this works on the histogram; pieces then take their places by their rank among
the pieces of the same bin, so no task sees more than its share of them.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.common import running_total, written
from quarry.sources.tables import read_table

WINDOW = 2048
END_ID = 1
#: Tokens per bin of the length histogram; at most one less is lost per piece.
BIN = 16
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
#: Where the vocabulary's tokens may begin and end.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's fast reader fails on longer runs of white space; texts with one go to the slower one.
LONG_BLANK = re.compile(r"\s{10000}")
#: Words whose ids a Python worker remembers (about 250 bytes each).
REMEMBERED_WORDS = 400_000


class WordTokenizer:
    """Token ids of whole texts, with the ids of repeated words remembered.

    A byte-level vocabulary never joins what stands before a space with what follows, unless the
    space is one of several white-space characters. Texts are cut before each space; those with
    such runs are tokenized whole.
    """

    def __init__(self, path: str):
        """``path`` holds one base64-encoded token and its rank per line; the same vocabulary as JSON lies beside it."""
        self.path = Path(path)
        ranks = {}
        for line in Path(path).read_bytes().splitlines():
            token, rank = line.split()
            ranks[base64.b64decode(token)] = int(rank)
        self.ids = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known: dict[str, bytes | None] = {}

    @cached_property
    def slow_reader(self) -> Tokenizer:
        found = Tokenizer.from_file(str(self.path.with_suffix(".json")))
        found.encode_special_tokens = True  # their names in a text are ordinary text
        return found

    def whole(self, text: str) -> bytes:
        if len(text) >= 10_000 and LONG_BLANK.search(text):
            return array("I", self.slow_reader.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.ids(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """32-bit ids of the text, in the machine's byte order (little-endian on all that run Spark)."""
        if "\0" in text:
            return self.whole(text)
        words = text.replace(" ", "\0 ").split("\0")
        known = self.known
        for word in set(words).difference(known):
            known[word] = None if word[-1:].isspace() else self.whole(word)
        ids = [known[w] for w in words]
        if len(known) > REMEMBERED_WORDS:
            self.known = {}
        return self.whole(text) if None in ids else b"".join(ids)


_tokenizers: dict[str, WordTokenizer] = {}

PIECES = "piece long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PIECES_ARROW = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")])


def _cut(window: int, tokenizer_file: str | None, keep_ids: bool):
    schema = PIECES_ARROW.append(pa.field("ids", pa.binary())) if keep_ids else PIECES_ARROW

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
        if path not in _tokenizers:
            _tokenizers[path] = WordTokenizer(path)
        piece = TaskContext.get().partitionId() << 36
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                doc_ids, texts = (c.to_pylist() for c in batch.slice(at, 200).columns)
                rows = []
                for doc_id, text in zip(doc_ids, texts):
                    ids = _tokenizers[path].encode(text) + END_ID.to_bytes(4, "little")
                    for start in range(0, len(ids), 4 * window):
                        own = ids[start:start + 4 * window]
                        rows.append((piece, doc_id, start // 4, len(own) // 4, zlib.crc32(own),
                                     len(ids) // 4, own)[:len(schema)])
                        piece += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def combinations(bins: int) -> list[tuple[int, ...]]:
    """Up to three bins that fill the window exactly."""
    pairs = [(a, bins - a) for a in range(1, bins // 2 + 1)]
    triples = [(a, b, bins - a - b) for a in range(1, bins // 3 + 1) for b in range(a, (bins - a) // 2 + 1)]
    return [(bins,), *pairs, *triples]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least ||a x - b||, by active sets (Lawson and Hanson)."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gradient = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gradient.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        used[gradient.argmax()] = True
        while True:
            columns = np.flatnonzero(used)
            solved = np.linalg.lstsq(a[:, columns], b, rcond=None)[0]
            low = solved <= 1e-12
            if not low.any():
                break
            old = x[columns]
            step = np.min(old[low] / np.maximum(old[low] - solved[low], 1e-300))
            x[columns] = old + step * (solved - old)
            used[columns[x[columns] <= 1e-12]] = False
            x[~used] = 0
        x[:] = 0
        x[columns] = solved
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of bins with their repeat counts that together use every piece.

    ``histogram[k]`` is the number of pieces in bin k; bin 0 is unused.
    """
    bins = len(histogram) - 1
    shapes = combinations(bins)
    fill = np.zeros((bins, len(shapes)))
    for j, shape in enumerate(shapes):
        np.add.at(fill[:, j], np.array(shape) - 1, 1)
    repeats = non_negative_least_squares(fill, histogram[1:].astype(float))
    left, plan = histogram.astype(np.int64).copy(), []

    def use(shape: tuple[int, ...], most: int | None = None) -> None:
        parts, each = np.unique(shape, return_counts=True)
        times = int((left[parts] // each).min())
        times = times if most is None else min(most, times)
        if times > 0:
            left[parts] -= times * each
            plan.append((shape, times))

    for j in np.argsort(-repeats, kind="stable"):
        use(shapes[j], int(repeats[j] + 1e-6))
    while left.any():
        shape, room, free = [], bins, left.copy()
        while len(fit := np.flatnonzero(free[:room + 1])):
            shape.append(int(fit[-1]))
            free[fit[-1]] -= 1
            room -= int(fit[-1])
        use(tuple(shape))
    return plan


def _place(plan: list[tuple[tuple[int, ...], int]]):
    """Sequence and place of a piece from its bin and its rank there."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    first, taken = 0, {}
    for shape, times in plan:
        for place, part in enumerate(shape):
            slots.setdefault(part, []).append((taken.get(part, 0), first, place))
            taken[part] = taken.get(part, 0) + times
        first += times
    tables = {part: np.array(rows).T for part, rows in slots.items()}

    def run(frames):
        for frame in frames:
            sequence, place = np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
            part, rank = frame.pop("bin").to_numpy(), frame.pop("rank").to_numpy()
            for p in np.unique(part):
                mine = part == p
                start, begin, at = tables[p]
                k = np.searchsorted(start, rank[mine], "right") - 1
                sequence[mine], place[mine] = begin[k] + rank[mine] - start[k], at[k]
            yield frame.assign(sequence_id=sequence, place=place)

    return run


def packed_sequences(docs: DataFrame, window: int = WINDOW, tokenizer_file: str | None = None,
                     keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset`` and, with ``keep_ids``, ``ids`` (little-endian 32-bit token ids).

    Every document ends with token 1; a null text counts as empty. Pieces lie in their sequence
    without gaps from offset 0. ``window`` must be a multiple of 16. Rows that repeat an id are
    packed as documents of their own; an empty table gives an empty result. Without
    ``tokenizer_file`` the byte-level vocabulary in ``TOKENIZER_DIR`` is used.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = written(texts.mapInArrow(_cut(window, tokenizer_file, keep_ids),
                                      PIECES + (", ids binary" if keep_ids else "")), "pieces")
    keys = pieces.select("piece", "length", F.ceil(F.col("length") / BIN).cast("long").alias("bin"),
                         F.lit(1).cast("long").alias("one"))
    histogram = np.zeros(window // BIN + 1, np.int64)
    for row in keys.groupBy("bin").count().collect():
        histogram[row["bin"]] = row["count"]
    ranked = running_total(keys, "bin", F.col("piece"), "one", "rank").select("piece", "length", "bin", "rank")
    placed = ranked.mapInPandas(_place(plan_sequences(histogram)),
                                "piece long, length long, sequence_id long, place long")
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.select("piece", "sequence_id",
                            F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    return pieces.join(offsets, "piece").drop("piece")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_sequences(read_table(spark, data_dir, "documents"))
