"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over all words that any example holds. How many documents hold a
word is counted over the whole corpus. Words that tell toxic examples from others weigh more,
in steps as fine as the chi-squared test gives, but no word is left out. A document's score
is the vote of its ``NEIGHBOURS`` most similar examples by cosine, each with its similarity as
weight, together with ``PRIOR_WEIGHT`` votes at the general share of toxic texts; so a
faint likeness moves the score little. The neighbours are returned as evidence.

The search is exact. Words that many examples hold are compared with all examples, for many
texts in one matrix product. For the other words, examples lie in blocks, and an inverted index
knows for each word the largest weight in each block. Both together bound the similarity any
example of a block can have; the blocks with the highest bounds are visited first, and then only
those whose bound reaches the worst neighbour known by then.

The index is fitted on at most ``MAX_EXAMPLES`` different texts of each class, chosen by a hash
of the text; every document is scored. Null texts count as empty. A text without any word of an
example has no neighbour and gets the share of toxic texts among examples of that kind.
Repeated ids each get a score. Equally similar examples count in order of a hash of their
words, so ids don't matter. Without examples all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import stored
from carelake.llm.words import WordMemo, slices, texts

NEIGHBOURS = 15
PRIOR_WEIGHT = 0.2
MAX_EXAMPLES = 2500
PLAIN_WEIGHT = 0.1
TELLING_CHI_SQUARED = 15.0
COMMON_SHARE = 0.05
BLOCK = 16
_VISIT = 8
_EDGES = b".,;:!?\"'()[]"


class Vocabulary:
    """The words of the examples, numbered. Words lose their case and punctuation at their ends."""

    def __init__(self, example_texts: list[bytes]):
        found = {word.strip(_EDGES) for text in example_texts for word in text.lower().split()}
        self.words = sorted(found - {b""})

    def counter(self):
        """A function that gives a text's sorted word numbers and how often each occurs."""
        numbers = {word: n for n, word in enumerate(self.words)}
        memo = WordMemo(lambda word: numbers.get(word.strip(_EDGES), -1))

        def count(text: bytes) -> tuple[np.ndarray, np.ndarray]:
            words = text.lower().split()
            held, times = np.unique(np.fromiter(map(memo.__getitem__, words), np.int32, len(words)), return_counts=True)
            known = int(len(held) > 0 and held[0] < 0)
            return held[known:], times[known:]

        return count


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of several ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class ExampleIndex:
    """Block-max inverted index over the TF-IDF vectors of labelled examples.

    ``counts`` are the examples' word numbers and times, ``held_by`` tells how many of
    ``n_documents`` hold each word, and ``stand_for`` how many texts an example of each class
    stands for.
    """

    def __init__(self, ids: list, labels: np.ndarray, counts: list[tuple[np.ndarray, np.ndarray]],
                 held_by: np.ndarray, n_documents: int, stand_for: tuple[float, float] = (1.0, 1.0)):
        weights = np.array(stand_for)[labels]
        share = lambda rows: float((weights * labels)[rows].sum() / max(1e-9, weights[rows].sum()))
        empty = np.array([not len(words) for words, _ in counts], bool)
        self.prior = share(np.ones(len(ids), bool)) if len(ids) else 0.0
        self.empty_score = share(empty) if empty.any() else self.prior
        self.word_weights = (np.log((1 + n_documents) / (1 + held_by)) + 1) * self._telling(labels, counts, len(held_by))
        vectors = [self.vector(*c) for c in counts]
        digest = [xxhash.xxh3_64_intdigest(words.tobytes() + times.tobytes()) for words, times in counts]
        # Texts of one language, and those with the same weightiest word, stand together.
        main = [(words[np.argmax(held_by[words])], words[np.argmax(v)]) if len(v) else () for (words, _), v in zip(counts, vectors)]
        kept = sorted(np.flatnonzero(~empty), key=lambda i: (main[i], digest[i], labels[i]))
        self.ids, self.labels = [ids[i] for i in kept], labels[kept]
        self.order = np.argsort(np.argsort([digest[i] for i in kept], kind="stable")) if kept else np.empty(0, int)
        examples = np.repeat(np.arange(len(kept)), [len(vectors[i]) for i in kept])
        words = np.concatenate([counts[i][0] for i in kept] or [np.empty(0, np.int64)]).astype(np.int64)
        values = np.concatenate([vectors[i] for i in kept] or [np.empty(0)])
        self.n_blocks = max(1, -(-len(kept) // BLOCK))
        common = np.bincount(words, minlength=len(held_by)) > max(BLOCK, COMMON_SHARE * len(kept))
        self.common_row = np.where(common, np.cumsum(common) - 1, -1)
        self.common = np.zeros((common.sum(), self.n_blocks * BLOCK))
        self.common[self.common_row[words[common[words]]], examples[common[words]]] = values[common[words]]
        words, examples, values = (of[~common[words]] for of in (words, examples, values))
        pairs = words * self.n_blocks + examples // BLOCK
        listed = np.argsort(pairs, kind="stable")
        self.examples, self.values = examples[listed], values[listed]
        pairs, starts = np.unique(pairs[listed], return_index=True)
        self.entries = np.append(starts, len(listed))
        self.largest = np.maximum.reduceat(self.values, starts) if len(starts) else np.empty(0)
        self.in_block = pairs % self.n_blocks
        self.lists = np.searchsorted(pairs, np.arange(len(held_by) + 1) * self.n_blocks)

    @staticmethod
    def _telling(labels: np.ndarray, counts: list, n_words: int) -> np.ndarray:
        """How much more a word weighs because of what its presence says about the label."""
        held = np.zeros((2, n_words))
        for label, (words, _) in zip(labels, counts):
            held[label, words] += 1
        totals = np.bincount(labels, minlength=2).astype(float)
        (b, a), (d, c) = held, totals[:, None] - held
        spread = (a + b) * (c + d) * totals[0] * totals[1]
        chi = totals.sum() * (a * d - b * c) ** 2 / np.maximum(spread, 1)
        lift = np.abs(np.log2((a + 0.5) / (totals[1] + 1)) - np.log2((b + 0.5) / (totals[0] + 1)))
        return PLAIN_WEIGHT + lift * chi / (chi + TELLING_CHI_SQUARED)

    def vector(self, words: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The weights of a text's words, as a unit vector."""
        values = (1 + np.log(times)) * self.word_weights[words]
        return values / max(1e-12, np.sqrt((values ** 2).sum()))

    def nearest(self, words: np.ndarray, times: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The numbers and similarities of the ``k`` most similar examples, best first."""
        return next(self.nearest_to_each([(words, times)], k))

    def nearest_to_each(self, counts: list[tuple[np.ndarray, np.ndarray]],
                        k: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """What ``nearest`` gives, for several texts."""
        common, others = np.zeros((len(counts), len(self.common))), []
        for weights, (words, times) in zip(common, counts):
            values, rows = self.vector(words, times), self.common_row[words]
            weights[rows[rows >= 0]] = values[rows >= 0]
            others.append((words[rows < 0], values[rows < 0]))
        for similar, (words, values) in zip(common @ self.common, others):
            yield self._best(similar, words, values, k)

    def _best(self, similar: np.ndarray, words: np.ndarray, values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best examples, given the similarity by common words and the weights of the others."""
        first, last = self.lists[words], self.lists[words + 1]
        listed = _ranges(first, last)
        blocks, weights = self.in_block[listed], np.repeat(values, last - first)
        bounds = similar.reshape(-1, BLOCK).max(1) + np.bincount(blocks, weights * self.largest[listed], self.n_blocks)

        def added(visited: np.ndarray) -> np.ndarray:
            some = np.flatnonzero(visited[blocks])
            start, end = self.entries[listed[some]], self.entries[listed[some] + 1]
            at = _ranges(start, end)
            return np.bincount(self.examples[at], np.repeat(weights[some], end - start) * self.values[at], len(similar))

        promising = np.zeros(self.n_blocks, bool)
        promising[np.argsort(-bounds)[:_VISIT]] = True
        similar = similar + added(promising)
        worst = np.partition(similar, -k)[-k] if len(similar) > k else 0.0
        similar = (similar + added(~promising & (bounds >= worst - 1e-9))).round(12)
        worst = np.partition(similar, -k)[-k] if len(similar) > k else 0.0
        best = np.flatnonzero((similar > 0) & (similar >= worst))
        best = best[np.lexsort((self.labels[best], self.order[best], -similar[best]))][:k]
        return best, similar[best]

    def scores(self, counts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """The weighted vote of each text's nearest examples, and those examples."""
        for near, similar in self.nearest_to_each(counts):
            votes = similar @ self.labels[near] + PRIOR_WEIGHT * self.prior
            yield float(votes / (similar.sum() + PRIOR_WEIGHT)) if len(near) else self.empty_score, near, similar


def _examples(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """A bounded choice of different labelled texts, and how many there are of each class."""
    labels = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int"))
    different = stored(docs.select("doc_id", F.xxhash64("text").alias("content")).join(labels, "doc_id")
                       .groupBy("content", "label").agg(F.min("doc_id").alias("doc_id")), "labelled-texts")
    totals = {row.label: row["count"] for row in different.groupBy("label").count().collect()}
    picked = [different.where(F.col("label") == label).orderBy("content").limit(MAX_EXAMPLES) for label in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    return (docs.select("doc_id", "text", F.xxhash64("text").alias("content")).join(chosen, ["doc_id", "content"])
            .dropDuplicates(["content", "label"])), totals


def _documents_with(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """How many documents hold each word, and how many documents there are."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, held = shared.value.counter(), np.zeros(len(shared.value.words) + 1, np.int64)
        for batch in slices(batches):
            for text in texts(batch):
                held[counter(text)[0]] += 1
            held[-1] += batch.num_rows
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(vocabulary.words) + 1, np.int64)
    held[counts["word"].to_numpy()] = counts["n"].to_numpy()
    return held[:-1], int(held[-1])


def example_index(docs: DataFrame, labels: DataFrame) -> tuple[Vocabulary, ExampleIndex]:
    """Index labelled documents; ``labels`` has ``doc_id`` and ``label`` (1 is toxic)."""
    examples, totals = _examples(docs, labels)
    rows = examples.select("doc_id", "label", "text").collect()
    kinds = np.array([r.label for r in rows], int)
    contents = [(r.text or "").encode() for r in rows]
    vocabulary = Vocabulary(contents)
    taken = np.bincount(kinds, minlength=2)
    return vocabulary, ExampleIndex(
        [r.doc_id for r in rows], kinds, list(map(vocabulary.counter(), contents)), *_documents_with(docs, vocabulary),
        tuple(totals.get(label, 0) / max(1, taken[label]) for label in (0, 1)))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The toxicity (``score``, 0 to 1) of each document with its nearest examples."""
    shared = docs.sparkSession.sparkContext.broadcast(example_index(docs, labels))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, examples = shared.value
        counter = vocabulary.counter()
        for batch in slices(batches, 100):
            found = list(examples.scores(list(map(counter, texts(batch)))))
            near = [[{"doc_id": examples.ids[i], "similarity": s, "label": int(examples.labels[i])}
                     for i, s in zip(numbers, similar.tolist())] for _, numbers, similar in found]
            evidence = pa.list_(pa.struct([
                ("doc_id", batch.schema.field("doc_id").type), ("similarity", pa.float64()), ("label", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s for s, _, _ in found], pa.float64()), pa.array(near, evidence)],
                ["doc_id", "score", "evidence"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scored, f"doc_id {kind}, score double, evidence array<struct<doc_id:{kind},similarity:double,label:int>>")
