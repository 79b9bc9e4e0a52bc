"""The best documents for each of many queries, by the terms they share, found exactly.

A document scores the sum over a query's terms of the term's weight times its
saturated frequency in the document, so a score is the inner product of two
sparse vectors.  Both sides stand in binary trees whose nodes hold the largest
value of every coordinate below them.  The product of two nodes is therefore no
smaller than any score between their members, and when it falls below the
weakest kth score among the queries of one node, the whole pair is done.  Pairs
of leaves that remain are scored in full.

The corpus is read once to count terms and keep the frequencies that queries ask
for.  Every task then searches its own documents.  So that tasks don't start
without kth scores, ever larger random shares of the documents are searched
first; a score in the top k of a share is at most the final kth score.  All
documents take part in the last search, whose results are whole.

Weights and frequencies are whole numbers, and sums stay below 2**53 for queries
of up to 200,000 terms, so floating point holds them exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wifiscope.llm.words import PUNCTUATION, small_batches
from wifiscope.sources.tables import remove_own_folder, stage_table

#: Makes one space of every byte between terms and lower case of A to Z.
FOLD = bytes(32 if gap else b + 32 * (65 <= b <= 90) for b, gap in enumerate(PUNCTUATION))
#: Queries are searched in blocks of about so many terms, each with its own pass over the corpus.
BLOCK_TERMS = 1 << 18
QUERY_LEAF = 8
DOCUMENT_LEAF = 64
#: Vectors are compared by so many random sums of their coordinates when a tree is laid out.
SKETCH = 16
#: A tree of documents holds at most so many coordinates in its nodes.
TREE_VALUES = 1 << 23
FIRST_SHARE = 1024
SHARE_GROWTH = 64


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text in UTF-8: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return (text or "").encode().translate(FOLD).split()


def query_terms(queries: DataFrame) -> DataFrame:
    """Distinct (item_id, term) of queries (item_id, text)."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            terms = [sorted(set(terms_of(text))) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(terms, pa.list_(pa.binary()))], ["item_id", "terms"])

    return queries.mapInArrow(found, "item_id long, terms array<binary>").select("item_id", F.explode("terms").alias("term")).distinct()


def term_frequencies(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, length, terms, times): all terms of a document, and the numbers and frequencies of those in the vocabulary.

    Documents without any term are left out.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, lengths, terms, times = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = terms_of(text.as_py())
                if words:
                    known = np.array([n for n in map(vocabulary.get, words) if n is not None], np.int32)
                    own = np.unique(known, return_counts=True)
                    ids.append(doc_id)
                    lengths.append(len(words))
                    terms.append(own[0])
                    times.append(own[1].astype(np.int32))
            whole, several = pa.int64(), pa.list_(pa.int32())
            columns = [pa.array(c, k) for c, k in ((ids, whole), (lengths, whole), (terms, several), (times, several))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "terms", "times"])

    return documents.mapInArrow(counted, "doc_id long, length long, terms array<int>, times array<int>")


class _Tree:
    """A complete binary tree over vectors: node 1 is the root, 2 i and 2 i + 1 lie below i.

    ``rows``, ``terms`` and ``values`` are the entries of the vectors, in order
    of row.  ``order`` lists the vectors so that each node has a run of them.
    """

    def __init__(self, size: int, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, coordinates: int, leaf: int) -> None:
        self.size, self.depth = size, max(0, math.ceil(math.log2(max(1, size) / leaf)))
        directions = np.random.default_rng(11).standard_normal((SKETCH, coordinates), np.float32)
        sketch = np.stack([np.bincount(rows, values * direction[terms], size) for direction in directions], 1)
        sketch /= np.linalg.norm(sketch, axis=1, keepdims=True) + 1e-9
        self.order = np.arange(size)
        for node in range(1, 1 << self.depth):
            # The halves part in the direction in which the node's vectors differ most.
            own = slice(*self.run(node))
            near = sketch[self.order[own]]
            _, axes = np.linalg.eigh(np.cov(near, rowvar=False, ddof=0))
            self.order[own] = self.order[own][np.argsort(near @ axes[:, -1], kind="stable")]

    def run(self, node: int) -> tuple[int, int]:
        """First place of a node's vectors in the order, and the place after the last."""
        level = node.bit_length() - 1
        at = node - (1 << level)
        return self.size * at >> level, self.size * (at + 1) >> level

    def is_leaf(self, node: int) -> bool:
        return node >> self.depth == 1


class QueryTree(_Tree):
    """Queries as vectors of term weights; ``ids`` are in the order of the tree."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> None:
        super().__init__(len(ids), rows, terms, weights[terms].astype(float), len(weights), QUERY_LEAF)
        self.ids, self.weights = ids[self.order], weights.astype(float)
        bounds = np.searchsorted(rows, np.arange(len(ids) + 1))
        own = [terms[bounds[i] : bounds[i + 1]] for i in self.order]
        self.terms = {node: np.unique(np.concatenate(own[slice(*self.run(node))])) for node in range(1, 2 << self.depth)}
        self.leaf_weights = {}
        for node in range(1 << self.depth, 2 << self.depth):
            asked = own[slice(*self.run(node))]
            self.leaf_weights[node] = np.stack([np.isin(self.terms[node], t) * self.weights[self.terms[node]] for t in asked])


class DocumentTree(_Tree):
    """Documents as vectors of saturated frequencies."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, coordinates: int) -> None:
        super().__init__(len(ids), rows, terms, values.astype(float), coordinates, DOCUMENT_LEAF)
        self.ids, self.coordinates = ids[self.order], coordinates
        place = np.empty(len(ids), np.int64)
        place[self.order] = np.arange(len(ids))
        by_place = np.argsort(place[rows], kind="stable")
        self.rows, self.terms, self.values = place[rows][by_place], terms[by_place], values[by_place].astype(float)

    def entries(self, node: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows from 0, terms and values of a node's documents."""
        start, end = self.run(node)
        own = slice(*np.searchsorted(self.rows, [start, end]))
        return self.rows[own] - start, self.terms[own], self.values[own]

    @cached_property
    def largest(self) -> np.ndarray:
        """The largest value of every coordinate below each node; whole numbers below 2**24, which 32 bits hold."""
        found = np.zeros((2 << self.depth, self.coordinates), np.float32)
        for node in range((2 << self.depth) - 1, 0, -1):
            if self.is_leaf(node):
                _, terms, values = self.entries(node)
                np.maximum.at(found[node], terms, values.astype(np.float32))
            else:
                np.maximum(found[2 * node], found[2 * node + 1], out=found[node])
        return found


class Best:
    """The k best documents so far of every query of a tree, equal scores by ascending id."""

    def __init__(self, queries: QueryTree, k: int, least: np.ndarray) -> None:
        self.queries, self.k, self.least = queries, k, np.maximum(least, 1.0)
        self.scores, self.ids = np.zeros((queries.size, k)), np.zeros((queries.size, k), np.int64)

    def weakest(self, node: int) -> float:
        """No query of the node can use a lower score than this."""
        own = slice(*self.queries.run(node))
        return float(np.maximum(self.scores[own, -1], self.least[own]).min())

    def offer(self, node: int, scores: np.ndarray, ids: np.ndarray) -> None:
        own = slice(*self.queries.run(node))
        useful = scores >= np.maximum(self.scores[own, -1], self.least[own])[:, None]
        some = useful.any(0)
        if some.any():
            scores = np.hstack([self.scores[own], np.where(useful, scores, 0)[:, some]])
            ids = np.hstack([self.ids[own], np.broadcast_to(ids[some], (len(scores), some.sum()))])
            first = np.lexsort((ids, -scores))[:, : self.k]
            self.scores[own], self.ids[own] = np.take_along_axis(scores, first, 1), np.take_along_axis(ids, first, 1)

    def search(self, documents: DocumentTree) -> int:
        """Offer every document that may be among the best; return how many pairs of leaves were scored."""
        queries, bounds, scored = self.queries, {}, 0
        waiting = [(1, 1)]
        while waiting:
            asked, node = waiting.pop()
            if asked not in bounds:
                terms = queries.terms[asked]
                bounds[asked] = documents.largest[:, terms] @ queries.weights[terms]
            if bounds[asked][node] < self.weakest(asked):
                continue
            if not documents.is_leaf(node):
                # The more promising half comes first, since its scores may rule out the other.
                halves = sorted((2 * node, 2 * node + 1), key=bounds[asked].__getitem__)
                waiting += [(asked, half) for half in halves]
            elif not queries.is_leaf(asked):
                waiting += [(2 * asked, node), (2 * asked + 1, node)]
            else:
                self.offer(asked, *self._scores(asked, documents, node))
                scored += 1
        return scored

    def _scores(self, asked: int, documents: DocumentTree, node: int) -> tuple[np.ndarray, np.ndarray]:
        rows, terms, values = documents.entries(node)
        wanted = self.queries.terms[asked]
        at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
        common = wanted[at] == terms
        start, end = documents.run(node)
        dense = np.zeros((end - start, len(wanted)))
        dense[rows[common], at[common]] = values[common]
        return self.queries.leaf_weights[asked] @ dense.T, documents.ids[start:end]


def _searched(vectors: DataFrame, queries: QueryTree, k: int, least: np.ndarray, documents: int, total: int) -> DataFrame:
    """(item_id, doc_id, score): per task the best documents of each query, none with a score below ``least``."""
    coordinates = len(queries.weights)
    size = DOCUMENT_LEAF << max(0, int(math.log2(max(1, TREE_VALUES // coordinates))) - 1)
    size = min(size, 64 * DOCUMENT_LEAF)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries, k, least)
        for batch in small_batches(batches, size):
            flat = lambda name: batch.column(name).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            ids, lengths = (batch.column(name).to_numpy() for name in ("doc_id", "length"))
            rows = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy())
            times = flat("times")
            norm = 50 + 50 * lengths * documents // total
            best.search(DocumentTree(ids, rows, flat("terms"), 10**9 * times // (1000 * times + 20 * norm[rows]), coordinates))
        query, place = np.nonzero(best.scores)
        columns = [queries.ids[query], best.ids[query, place], best.scores[query, place].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    found = vectors.select("doc_id", "length", "terms", "times").mapInArrow(searched, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _searched_block(texts: DataFrame, asked: pa.Table, k: int) -> DataFrame | None:
    """The best documents for one block of queries, given as (item_id, term)."""
    spark = texts.sparkSession
    names = sorted(set(asked["term"].to_pylist()))
    vocabulary = {term: n for n, term in enumerate(names)}
    ids, rows = np.unique(asked["item_id"].to_numpy(), return_inverse=True)
    terms = np.array([vocabulary[t] for t in asked["term"].to_pylist()])
    by_row = np.argsort(rows, kind="stable")

    # A share of the documents is those whose random number lies below it.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    vectors, folder = stage_table(spark, term_frequencies(texts, vocabulary).withColumn("draw", draw), "term-frequencies")
    documents, total = vectors.agg(F.count("*"), F.sum("length")).first()
    if not documents:
        remove_own_folder(spark, folder)
        return None
    holding = np.zeros(len(names), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()])
    queries = QueryTree(ids, rows[by_row], terms[by_row], weights)

    least, share = np.zeros(len(ids)), 1.0
    while documents * share > FIRST_SHARE:
        share /= SHARE_GROWTH
    while share < 1:
        kth = {r.item_id: r.score for r in _searched(vectors.where(F.col("draw") < share), queries, k, least, documents, total).where(F.col("rank") == k).collect()}
        least = np.array([kth.get(i, 0) for i in queries.ids.tolist()], float)
        share *= SHARE_GROWTH
    found, _ = stage_table(spark, _searched(vectors, queries, k, least, documents, total), "ranked")
    remove_own_folder(spark, folder)
    return found


def best_documents(
    queries: DataFrame, documents: DataFrame, k: int = 50, item_id: str = "item_id", doc_id: str = "doc_id", text: str = "text", block: int = BLOCK_TERMS
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` highest scores above 0 for each query, ties by ascending doc_id.

    Ids are whole numbers.  Rows with a null id take no part.  Queries of equal
    id are one query with the terms of all; documents of equal id are ranked
    each on its own.  Null texts have no terms, queries without terms have no
    results, and other columns are ignored.
    """
    spark = documents.sparkSession
    read = lambda rows, name, key: rows.select(F.col(f"`{key}`").cast("long").alias(name), F.col(f"`{text}`").alias("text")).where(f"{name} is not null")
    asked, folder = stage_table(spark, query_terms(read(queries, "item_id", item_id)), "query-terms")
    blocks = -(-asked.count() // block)
    found = []
    for number in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).toArrow()
        if own.num_rows:
            found.append(_searched_block(read(documents, "doc_id", doc_id), own, k))
    remove_own_folder(spark, folder)
    empty = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, (f for f in found if f is not None), empty)
