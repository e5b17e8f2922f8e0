"""Ranked lexical search: the documents that match each of many queries best.

Documents are reduced to the terms that any query holds, with their counts. A task puts such
vectors into a tree whose paths list a document's terms from the most frequent on, so that similar
documents lie in one branch. Every branch knows the highest count of each term and the smallest
length factor in it, which bound the score of all its documents. A query walks the tree depth
first, best branch first, and skips branches that can't reach its results so far.

Only the best of each task are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import written
from quarry.sources.tables import read_table

#: Terms of the queries that are answered together; more take another pass over the documents.
BLOCK_TERMS = 8000
#: Documents in one tree. With the terms of a block it sets the memory of a task (4 bytes each).
TREE_DOCS = 2048
#: Branches of fewer documents are not divided further.
LEAF_DOCS = 32

#: Digits, letters and everything beyond ASCII belong to terms, A-Z in lower case.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def length_factor(n_terms: int, documents: int, all_terms: int) -> int:
    """100 for a document of average length, half of it regardless of length."""
    return 50 + 50 * n_terms * documents // all_terms


def scores(counts: np.ndarray, factors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores from counts by term and document; they grow with counts and fall with factors."""
    counts = counts.astype(np.int64)
    return weights @ (1_000_000_000 * counts // (1000 * counts + 20 * factors))


class DocumentTree:
    """Term vectors of some documents, sorted along the paths of a prefix tree.

    ``vectors`` hold ranks of terms, from the most frequent on, in ascending order.
    """

    def __init__(self, vectors: list[np.ndarray], counts: list[np.ndarray], ids: np.ndarray, factors: np.ndarray,
                 n_terms: int):
        paths = [v.astype(">u4").tobytes() for v in vectors]
        order = sorted(range(len(paths)), key=paths.__getitem__)
        self.ids, self.factors = ids[order], factors[order]
        self.counts = np.zeros((n_terms, len(order)), np.int32)
        for at, doc in enumerate(order):
            self.counts[vectors[doc], at] = counts[doc]

        shared = np.array([self._shared(vectors[a], vectors[b]) for a, b in zip(order, order[1:])], np.int64)
        #: Branches as (first document, end, children); children follow their parents.
        self.branches: list[tuple[int, int, list[int]]] = []
        self._grow(shared)
        self.highest = np.zeros((n_terms, len(self.branches)), np.int32)
        self.least = np.zeros(len(self.branches), np.int64)
        for n in range(len(self.branches) - 1, -1, -1):
            first, end, children = self.branches[n]
            self.highest[:, n] = (self.highest[:, children] if children else self.counts[:, first:end]).max(axis=1)
            self.least[n] = self.factors[first:end].min()

    @staticmethod
    def _shared(a: np.ndarray, b: np.ndarray) -> int:
        """Terms that two paths have in common before they part."""
        size = min(len(a), len(b))
        parted = np.flatnonzero(a[:size] != b[:size])
        return int(parted[0]) if len(parted) else size

    def _grow(self, shared: np.ndarray) -> None:
        """Divides documents where the shared path is shortest; small neighbours stay together."""
        waiting = [(0, len(shared) + 1, -1)]
        while waiting:
            first, end, parent = waiting.pop()
            if parent >= 0:
                self.branches[parent][2].append(len(self.branches))
            self.branches.append((first, end, []))
            if end - first <= LEAF_DOCS:
                continue
            inside = shared[first:end - 1]
            cuts = (first + 1 + np.flatnonzero(inside == inside.min())).tolist()
            start = first
            for at, after in zip(cuts, [*cuts[1:], end]):
                if after - start > LEAF_DOCS and at > start:
                    waiting.append((start, at, len(self.branches) - 1))
                    start = at
            waiting.append((start, end, len(self.branches) - 1))

    def search(self, found: Best, query: np.ndarray, weights: np.ndarray) -> None:
        """Adds the documents of the tree that belong to the best ones."""
        bounds = scores(self.highest[query], self.least, weights)
        waiting = [0]
        while waiting:
            n = waiting.pop()
            if bounds[n] < found.needed:
                continue
            first, end, children = self.branches[n]
            if children:
                waiting += sorted(children, key=bounds.__getitem__)
            else:
                found.add(scores(self.counts[query, first:end], self.factors[first:end], weights), self.ids[first:end])


class Best:
    """The ``top`` highest scores so far and their documents, equal scores by id."""

    def __init__(self, top: int):
        self.top, self.needed = top, 1
        self.scores = self.ids = np.zeros(0, np.int64)

    def add(self, new: np.ndarray, ids: np.ndarray) -> None:
        good = new >= self.needed
        if good.any():
            new, ids = np.append(self.scores, new[good]), np.append(self.ids, ids[good])
            order = np.lexsort((ids, -new))[:self.top]
            self.scores, self.ids = new[order], ids[order]
            if len(order) == self.top:
                self.needed = int(self.scores[-1])


def _vectors(vocabulary: dict[bytes, int]):
    """Arrow batches of (doc_id, text) to the counts of the vocabulary's terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                counts = Counter(map(vocabulary.get, words))
                counts.pop(None, None)
                sizes.append(len(words))
                found.append(counts)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_terms": pa.array(sizes, pa.int64()),
                "terms": pa.array([list(c) for c in found], pa.list_(pa.int32())),
                "counts": pa.array([list(c.values()) for c in found], pa.list_(pa.int32()))})

    return run


def _ranked(queries: dict[int, np.ndarray], weights: np.ndarray, places: np.ndarray, documents: int, all_terms: int,
            top: int):
    """Arrow batches of vectors to the task's best documents of each query.

    ``places`` are the terms' ranks by frequency, ``weights`` stand in that order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: Best(top) for item in queries}
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_DOCS):
                part = batch.slice(at, TREE_DOCS)
                vectors, counts = [], []
                for found, count in zip(part["terms"], part["counts"]):
                    vector = places[found.values.to_numpy()]
                    order = np.argsort(vector)
                    vectors.append(vector[order])
                    counts.append(count.values.to_numpy()[order])
                factors = [length_factor(n, documents, all_terms) for n in part["n_terms"].to_pylist()]
                tree = DocumentTree(vectors, counts, part["doc_id"].to_numpy(), np.array(factors, np.int64), len(places))
                for item, query in queries.items():
                    tree.search(best[item], query, weights[query])
        for item, found in best.items():
            yield pa.RecordBatch.from_pydict({
                "item_id": np.full(len(found.ids), item), "doc_id": found.ids, "score": found.scores})

    return run


def _query_blocks(items: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """Terms of each query, in blocks of about ``BLOCK_TERMS`` different ones."""
    block: dict[int, set[bytes]] = {}
    held: set[bytes] = set()
    whole = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.array_join(F.collect_list("text"), "\n").cast("binary").alias("text"))
    for row in whole.toLocalIterator():
        found = set(terms(bytes(row.text)))
        if block and len(held | found) > BLOCK_TERMS:
            yield block
            block, held = {}, set()
        block[row.item_id] = found
        held |= found
    if held:
        yield block


def best_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of highest score for each item.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count as lower case. A term
    weighs more the fewer documents hold it; its count in a document matters less and less, and
    less in a long document. Scores are whole numbers above 0; equal ones go by ``doc_id``.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``; other columns are ignored. A null
    text has no terms. Rows of ``items`` with the same id are one query with the terms of all; those
    without an id are left out. Repeated rows of ``docs`` are documents of their own. Queries without
    terms have no result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for queries in _query_blocks(items):
        vocabulary = {term: n for n, term in enumerate(sorted(set().union(*queries.values())))}
        vectors = written(texts.mapInArrow(
            _vectors(vocabulary), "doc_id long, n_terms long, terms array<int>, counts array<int>"), "term-vectors")
        documents, all_terms = vectors.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        if not documents:
            return result
        holding = np.zeros(len(vocabulary), np.int64)
        for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = count
        order = np.argsort(-holding, kind="stable")
        places = np.argsort(order).astype(np.int32)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding[order].tolist()])
        ranks = {item: places[[vocabulary[t] for t in found]] for item, found in queries.items() if found}
        found = vectors.where(F.size("terms") > 0).mapInArrow(
            _ranked(ranks, weights, places, documents, all_terms, top), "item_id long, doc_id long, score long")
        place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
        result = result.unionByName(
            found.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))
    return result


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest to each benchmark item, to see how much of it the corpus holds."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
