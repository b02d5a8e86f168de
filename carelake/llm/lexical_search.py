"""The documents that match a set of queries best, by ranked lexical search.

A term weighs more the fewer documents hold it, counts for less the more often it has been
counted in the same document, and for less in a long document. All scores are integers, so
results never depend on rounding or on the order of additions.

Each task searches a tree of its documents. Only the queries' terms are kept of a document,
most frequent term first, so documents with the same common terms share the start of their
path. Each node knows the greatest count of every term and the smallest length measure below
it. Together they bound the score of all documents under the node, and a query goes down,
depth first, only where the bound reaches its weakest hit so far. Skipped documents could
not have been among the hits: results equal a full scan.

Hits of all tasks are then ranked by Spark, which keeps the best of each partition before it
moves rows. Queries are searched in blocks of bounded size.

Null texts hold no term; they count nowhere and are never a hit. A query without terms has no
hits. Documents with equal scores are ordered by id, those without an id last; a repeated id
is a hit for each of its rows. Repeated query ids are searched as one query each and share
their ranks. Empty tables give an empty result. Columns that are not named here are not read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from carelake.llm.terms import terms
from carelake.llm.words import slices, texts

HITS = 20
#: Query texts in one block together hold about so many bytes.
BLOCK_BYTES = 1 << 20
#: Cells of a tree's table of documents and terms.
TREE_CELLS = 4 << 20
#: Subtrees with so few documents are scored at once.
LEAF_DOCUMENTS = 32


@dataclass
class Query:
    """A query's distinct terms, as places in the vocabulary, and how often it has each."""
    name: object
    terms: np.ndarray
    repeats: np.ndarray


def length_measure(n_terms, all_documents: int, all_terms: int):
    """100 for a document of average length, less for shorter and more for longer ones."""
    return 75 + 25 * n_terms * all_documents // all_terms


def share(counts: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """How much of a term's weight a document gets; more for more occurrences or less length."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * measure)


class DocumentTree:
    """Documents by the terms they hold, with bounds for each subtree.

    ``counts`` has a row for each document and a column for each term, in descending order of
    frequency; ``measures`` are the documents' length measures.
    """

    def __init__(self, counts: np.ndarray, measures: np.ndarray):
        held = counts > 0
        # Rows in the order of their paths: the next term of a path sorts before a later one.
        paths = np.packbits(held, axis=1)
        self.order = np.argsort(paths.view(f"V{paths.shape[1]}").reshape(-1), kind="stable")[::-1]
        self._held = held[self.order]
        self.shares = share(counts, measures[:, None])[self.order]
        self._counts, self._measures = counts[self.order], measures[self.order]
        self.spans: list[tuple[int, int]] = []
        self.children: list[range] = []
        most, least = [], []
        waiting = [(0, len(counts), 0)]
        for start, end, depth in waiting:
            self.spans.append((start, end))
            most.append(self._counts[start:end].max(axis=0))
            least.append(self._measures[start:end].min())
            parts = self._split(start, end, depth) if end - start > LEAF_DOCUMENTS else []
            self.children.append(range(len(waiting), len(waiting) + len(parts)))
            waiting.extend(parts)
        self.bounds = share(np.array(most), np.array(least)[:, None])

    def _split(self, start: int, end: int, depth: int) -> list[tuple[int, int, int]]:
        """Part a node where its documents' paths part; small neighbours stay together."""
        differ = np.flatnonzero(self._held[start, depth:] != self._held[end - 1, depth:])
        if not len(differ):
            return []
        depth += int(differ[0])
        middle = start + int(np.count_nonzero(self._held[start:end, depth]))
        return [(start, middle, depth + 1), (middle, end, depth + 1)]

    def search(self, query: Query, weights: np.ndarray, hits: list[tuple[int, int]], least: int) -> int:
        """Add (score, row) of documents that score ``least`` or more; returns the new least.

        ``least`` rises to the score of the last hit as soon as there are enough of them.
        """
        waiting = [(int(self.bounds[0, query.terms] @ weights), 0)]
        while waiting:
            bound, node = waiting.pop()
            if bound < least:
                continue
            below = self.children[node]
            if below:
                bounds = self.bounds[below.start:below.stop, query.terms] @ weights
                waiting.extend(sorted(zip(bounds.tolist(), below)))
                continue
            start, end = self.spans[node]
            scores = self.shares[start:end, query.terms] @ weights
            found = np.flatnonzero(scores >= least)
            if len(found):
                hits.extend(zip(scores[found].tolist(), self.order[start + found].tolist()))
                if len(hits) >= HITS:
                    least = max(least, sorted((score for score, _ in hits), reverse=True)[HITS - 1])
        return least


class Searcher:
    """A block of queries with the corpus figures that their scores need."""

    def __init__(self, queries: list[tuple[object, list[bytes]]]):
        self.vocabulary = {term: at for at, term in enumerate(sorted({t for _, text in queries for t in text}))}
        self.queries = []
        for name, text in queries:
            counts = Counter(self.vocabulary[term] for term in text)
            self.queries.append(Query(name, np.fromiter(counts, np.int64), np.fromiter(counts.values(), np.int64)))
        self.all_documents = self.all_terms = 0
        self.weights: np.ndarray | None = None

    def places(self, text: list[bytes]) -> np.ndarray:
        """Places of the text's terms that any query has."""
        found = np.fromiter(map(self.vocabulary.get, text, repeat(-1)), np.int64, len(text))
        return found[found >= 0]

    def with_figures(self, documents: int, all_terms: int, holders: np.ndarray) -> Searcher:
        """Weigh terms by ``holders``, the documents that hold each, and order them by it."""
        self.all_documents, self.all_terms = documents, all_terms
        order = np.argsort(-holders, kind="stable")
        place = np.argsort(order)
        self.vocabulary = {term: int(place[at]) for term, at in self.vocabulary.items()}
        for query in self.queries:
            query.terms = place[query.terms]
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
                                 for n in holders[order].tolist()], np.int64)
        return self

    def trees(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[DocumentTree, pa.Array]]:
        """Trees over the documents of a task, each with its documents' ids."""
        width = len(self.vocabulary)
        for batch in slices(batches, max(LEAF_DOCUMENTS, TREE_CELLS // width)):
            docs = [terms(text) for text in texts(batch)]
            counts = np.stack([np.bincount(self.places(text), minlength=width) for text in docs])
            sizes = np.fromiter(map(len, docs), np.int64, len(docs))
            yield (DocumentTree(counts, length_measure(sizes, self.all_documents, self.all_terms)),
                   batch.column("doc_id"))

    def search(self, batches: Iterator[pa.RecordBatch]) -> list[list[tuple[int, object]]]:
        """The best (score, id) of a task's documents for each query."""
        best: list[list[tuple[int, object]]] = [[] for _ in self.queries]
        least = [1] * len(self.queries)
        for tree, ids in self.trees(batches):
            for at, query in enumerate(self.queries):
                hits: list[tuple[int, int]] = []
                tree.search(query, self.weights[query.terms] * query.repeats, hits, least[at])
                if hits:
                    named = best[at] + [(score, ids[row].as_py()) for score, row in hits]
                    best[at] = sorted(named, key=lambda hit: (-hit[0], hit[1] is None, hit[1]))[:HITS]
                    if len(best[at]) == HITS:
                        least[at] = best[at][-1][0]
        return best


def corpus_figures(docs: DataFrame, searcher: Searcher) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms in all, and how many documents hold each of the queries' terms."""
    shared = docs.sparkSession.sparkContext.broadcast(searcher)
    width = len(searcher.vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        figures = np.zeros(width + 2, np.int64)
        for batch in slices(batches):
            for text in map(terms, texts(batch)):
                figures[np.unique(shared.value.places(text))] += 1
                figures[-2:] += bool(text), len(text)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 2)), pa.array(figures)], ["place", "n"])

    figures = np.zeros(width + 2, np.int64)
    for row in (docs.select("text").mapInArrow(counted, "place long, n long").groupBy("place")
                .agg(F.sum("n").alias("n")).collect()):
        figures[row.place] = row.n
    return int(figures[-2]), int(figures[-1]), figures[:-2]


def _query_blocks(queries: DataFrame) -> Iterator[Searcher]:
    """The queries with terms, in blocks of about ``BLOCK_BYTES``."""
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = int(size // BLOCK_BYTES) + 1
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        named = [(row.item_id, terms((row.text or "").encode())) for row in part.select("item_id", "text").toLocalIterator()]
        named = [(name, text) for name, text in named if text]
        if named:
            yield Searcher(named)


def best_matches(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """The ``HITS`` best documents of each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``queries`` has ``item_id`` and ``text``. Documents that share no term are never a hit.
    """
    spark = docs.sparkSession
    doc_kind, item_kind = docs.schema["doc_id"].dataType, queries.schema["item_id"].dataType
    schema = f"item_id {item_kind.simpleString()}, doc_id {doc_kind.simpleString()}, score long"
    types = [to_arrow_type(item_kind), to_arrow_type(doc_kind), pa.int64()]
    found = spark.createDataFrame([], schema)
    for searcher in _query_blocks(queries):
        documents, all_terms, holders = corpus_figures(docs, searcher)
        if not documents:
            continue
        shared = spark.sparkContext.broadcast(searcher.with_figures(documents, all_terms, holders))

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best = shared.value.search(batches)
            rows = list(chain.from_iterable(
                ((query.name, doc, score) for score, doc in hits) for query, hits in zip(shared.value.queries, best)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 3, types)],
                ["item_id", "doc_id", "score"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(searched, schema))
    place = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= HITS).select("item_id", "rank", "doc_id", "score")
