"""Exact deduplication of documents by Grace hashing.

Texts are equal when they are identical without white space. Records are partitioned by a hash
of their content; within a task an open-addressing table compares complete contents, and
contents that do not fit its memory go to spill files, which are partitioned again by other bits
of the hash until each fits.

Copies of one text may make up a third of all documents. Each scan task therefore collapses its
own copies first, so that a text reaches its final table once per scan task, not once per copy.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import discard, sized, written
from quarry.sources.tables import read_table

WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes of distinct content that one task's table may hold.
TABLE_BYTES = 64 << 20
FAN_OUT = 16

COLLAPSED = ("doc_id long, group long, content binary, digest binary, best_id long, "
             "best_chars long, copies long")
RESOLVED = "group long, keep_id long, group_size long, digest binary"


class ContentTable:
    """Open addressing with linear probing; entries are equal only if their contents are."""

    def __init__(self, max_bytes: int):
        self.max_bytes, self.used = max_bytes, 0
        self.entries: list[list] = []
        self.slots = [-1] * 1024

    def _slot(self, digest: bytes, content: bytes) -> int:
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[:8], "little") & mask
        while (i := self.slots[at]) >= 0 and self.entries[i][1] != content:
            at = (at + 1) & mask
        return at

    def find(self, digest: bytes, content: bytes) -> list | None:
        i = self.slots[self._slot(digest, content)]
        return self.entries[i] if i >= 0 else None

    def has_room(self, content: bytes) -> bool:
        return not self.entries or self.used + len(content) <= self.max_bytes

    def add(self, digest: bytes, content: bytes, value) -> list:
        if 2 * len(self.entries) >= len(self.slots):
            self.slots = [-1] * (4 * len(self.slots))
            for i, (d, c, _) in enumerate(self.entries):
                self.slots[self._slot(d, c)] = i
        self.slots[self._slot(digest, content)] = len(self.entries)
        self.entries.append([digest, content, value])
        self.used += len(content) + 200
        return self.entries[-1]


def grace_groups(records: Iterable[tuple[bytes, bytes, tuple]], max_bytes: int,
                 level: int = 0) -> Iterator[tuple[bytes, list[tuple]]]:
    """The digest and all values of each distinct content among (digest, content, value).

    Every pass settles at least one table's worth of contents, so equal contents never keep a
    spill file from shrinking.
    """
    table = ContentTable(max_bytes)
    with tempfile.TemporaryDirectory() as folder:
        spills: dict[int, object] = {}
        for digest, content, value in records:
            entry = table.find(digest, content)
            if entry is not None:
                entry[2].append(value)
            elif table.has_room(content):
                table.add(digest, content, [value])
            else:
                part = digest[8 + level % 24] % FAN_OUT
                if part not in spills:
                    spills[part] = Path(folder, str(part)).open("w+b")
                pickle.dump((digest, content, value), spills[part])
        for digest, _, values in table.entries:
            yield digest, values
        table = None
        for file in spills.values():
            file.seek(0)
            yield from grace_groups(_unpickled(file), max_bytes, level + 1)
            file.close()


def _unpickled(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _batch(rows: list[tuple], like: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(like)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, like)], schema=like)


COLLAPSED_ARROW = pa.schema([("doc_id", pa.int64()), ("group", pa.int64()), ("content", pa.binary()),
                             ("digest", pa.binary()), ("best_id", pa.int64()),
                             ("best_chars", pa.int64()), ("copies", pa.int64())])
RESOLVED_ARROW = pa.schema([("group", pa.int64()), ("keep_id", pa.int64()),
                            ("group_size", pa.int64()), ("digest", pa.binary())])


def _collapse(max_bytes: int):
    """One row per document with its local group, and one with the content per local group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_group = TaskContext.get().partitionId() << 32
        table = ContentTable(max_bytes)

        def flushed():
            rows = [(None, v[0], content, digest, *v[1:]) for digest, content, v in table.entries]
            for i in range(0, len(rows), 500):
                yield _batch(rows[i:i + 500], COLLAPSED_ARROW)

        for batch in batches:
            members = []
            for doc_id, text, chars in zip(*(c.to_pylist() for c in batch.columns)):
                content = text.translate(None, WHITE_SPACE)
                digest = hashlib.sha256(content).digest()
                entry = table.find(digest, content)
                if entry is None:
                    if not table.has_room(content):
                        yield from flushed()
                        table = ContentTable(max_bytes)
                    entry = table.add(digest, content, [next_group, doc_id, chars, 0])
                    next_group += 1
                best = entry[2]
                if (-chars, doc_id) < (-best[2], best[1]):
                    best[1:3] = doc_id, chars
                best[3] += 1
                members.append((doc_id, best[0], None, None, None, None, None))
            yield _batch(members, COLLAPSED_ARROW)
        yield from flushed()

    return run


def _resolve(max_bytes: int):
    """The row to keep and the number of copies for each local group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records():
            for batch in batches:
                for group, content, digest, *best in zip(*(c.to_pylist() for c in batch.columns)):
                    yield digest, content, (group, *best)

        rows = []
        for digest, values in grace_groups(records(), max_bytes):
            keep = min(values, key=lambda v: (-v[2], v[1]))[1]
            size = sum(v[3] for v in values)
            rows += [(v[0], keep, size, digest) for v in values]
            if len(rows) > 10_000:
                yield _batch(rows, RESOLVED_ARROW)
                rows = []
        yield _batch(rows, RESOLVED_ARROW)

    return run


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the most code points stays, then the one with the smallest id.
    A null text counts as empty, and all empty or blank texts are equal. Rows that repeat an id
    are separate copies and share that id's ``kept``. Other columns are ignored; an empty table
    gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.cast("binary").alias("text"),
                       F.length(text).cast("long").alias("chars"))
    collapsed = written(read.mapInArrow(_collapse(table_bytes), COLLAPSED), "collapsed")
    contents = collapsed.where("content is not null").select(
        "group", "content", "digest", "best_id", "best_chars", "copies")
    resolved = contents.repartition("digest").mapInArrow(_resolve(table_bytes), RESOLVED)
    copies = written(
        collapsed.where("content is null").select("doc_id", "group").join(resolved, "group")
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                F.lower(F.hex("digest")).alias("text_sha256")), "copies")
    discard(collapsed)  # it holds every distinct text
    return copies


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text another one holds."""
    dropped = written(exact_duplicates(docs).where(~F.col("kept")).select("doc_id"), "exact-copies")
    return docs.join(sized(dropped), "doc_id", "left_anti")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies among all documents."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
