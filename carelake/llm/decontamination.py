"""Benchmark decontamination: find passages that repeat items of a benchmark.

A document's window is as long as the item that it is compared with. Each window and each
item gets a 64-bit SimHash of its weighted five-word shingles. Fingerprints are cut into
seven blocks; two fingerprints that differ in at most ``RADIUS`` = 20 bits differ in at
most two bits in some block, so looking up every block value within two bits finds all
items within the radius. Found pairs are then compared exactly: the shingles that both hold
must reach 80 percent of those that either holds, by number or by weight. A shingle that
different items of the benchmark share, such as a question's usual opening, weighs half.

A window without a shingle of any item cannot reach the limit, so only windows that line
up with a shared shingle get a fingerprint.

The benchmark is taken in blocks of bounded size, each compared with all documents, so it
may be larger than a task's memory; only the hashes of shared shingles go to every task. Case is ignored for A-Z. Null and empty documents have
no windows and are clean; null and empty items match nothing; items of fewer than five
words are one shingle; equal items each match. An empty benchmark leaves everything clean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from carelake.llm.words import SHINGLE_WORDS, hash_memo, shingle_hashes, slices, texts, word_hashes

MIN_SIMILARITY = 0.8
RADIUS = 20
BLOCK_CHARS = 32_000_000
SHARED_WEIGHT = 0.5
_BITS = np.array([9, 9, 9, 9, 9, 9, 10])
_SHIFTS = np.concatenate(([0], np.cumsum(_BITS)[:-1])).astype(np.uint64)
_BLOCK_RADIUS = 2


def simhash(shingles: np.ndarray, weights: np.ndarray) -> int:
    """A 64-bit fingerprint: per bit, whether the weight of shingles with it set prevails."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(weights @ bits * 2 > weights.sum()).tobytes(), "big")


def _near_values(value: int, bits: int) -> list[int]:
    """All values of a block within its radius of ``value``."""
    flips = [0, *(1 << i for i in range(bits)), *(1 << i | 1 << j for i in range(bits) for j in range(i))]
    return [value ^ flip for flip in flips]


class ItemIndex:
    """The items of one block of the benchmark, found by shingle and by fingerprint.

    ``shared`` has the sorted shingles that different items of the whole benchmark share.
    """

    def __init__(self, items: list[tuple], shared: np.ndarray = np.empty(0, np.uint64)):
        memo = hash_memo()
        self.shared = shared
        self.ids, self.lengths, self.shingles = [], [], []
        anchors: dict[int, list] = {}
        for item_id, text in items:
            words = word_hashes((text or "").encode("utf-8", "replace").lower(), memo)
            if not len(words):
                continue
            shingles = shingle_hashes(words)
            anchors.setdefault(min(len(words), SHINGLE_WORDS), []).append(
                (shingles, np.full(len(shingles), len(self.ids)), np.arange(len(shingles))))
            self.ids.append(item_id)
            self.lengths.append(len(words))
            self.shingles.append(np.unique(shingles))
        self.anchors = {}
        for width, parts in anchors.items():
            keys, item, offset = (np.concatenate(column) for column in zip(*parts))
            order = np.argsort(keys, kind="stable")
            self.anchors[width] = keys[order], item[order], offset[order]
        self.prints = [simhash(s, self.weigh(s)) for s in self.shingles]
        self.tables: list[dict[int, list[int]]] = [{} for _ in _BITS]
        for item, fingerprint in enumerate(self.prints):
            for table, value, bits in zip(self.tables, self._cut(fingerprint), _BITS):
                for near in _near_values(value, int(bits)):
                    table.setdefault(near, []).append(item)

    @staticmethod
    def _cut(fingerprint: int) -> list[int]:
        return [fingerprint >> int(shift) & (1 << int(bits)) - 1 for shift, bits in zip(_SHIFTS, _BITS)]

    def weigh(self, shingles: np.ndarray) -> np.ndarray:
        """Less for shingles that different items share than for all others."""
        if not len(self.shared):
            return np.ones(len(shingles))
        at = np.minimum(np.searchsorted(self.shared, shingles), len(self.shared) - 1)
        return np.where(self.shared[at] == shingles, SHARED_WEIGHT, 1.0)

    def windows(self, words: np.ndarray) -> set[tuple[int, int]]:
        """Item-sized windows (start, end) that line up with a shingle of an item."""
        found = set()
        for width, (keys, item, offset) in self.anchors.items():
            if len(words) < width:
                continue
            shingles = shingle_hashes(words, width)
            low = np.searchsorted(keys, shingles)
            for at in np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == shingles):
                high = np.searchsorted(keys, shingles[at], "right")
                for k in range(low[at], high):
                    start = int(at - offset[k])
                    found.add((max(0, start), min(len(words), start + self.lengths[item[k]])))
        return found

    def matches(self, words: np.ndarray) -> dict[int, tuple]:
        """Per matched item (distance, similarity, start, end) of the most similar window."""
        best: dict[int, tuple] = {}
        for start, end in sorted(self.windows(words)):
            window = np.unique(shingle_hashes(words[start:end]))
            weights = self.weigh(window)
            fingerprint = simhash(window, weights)
            near = {item for table, value in zip(self.tables, self._cut(fingerprint))
                    for item in table.get(value, ())}
            for item in near:
                distance = (fingerprint ^ self.prints[item]).bit_count()
                if distance > RADIUS:
                    continue
                both = np.isin(window, self.shingles[item], assume_unique=True)
                common, n_common = weights[both].sum(), np.count_nonzero(both)
                either = weights.sum() + self.weigh(self.shingles[item]).sum() - common
                similarity = float(max(common / either, n_common / (len(window) + len(self.shingles[item]) - n_common)))
                if similarity >= MIN_SIMILARITY - 1e-9 and (item not in best or similarity > best[item][1]):
                    best[item] = distance, similarity, start, end
        return best


def shared_shingles(benchmark: DataFrame) -> np.ndarray:
    """The sorted shingles that two or more different items hold; equal items count as one."""
    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = hash_memo()
        for batch in slices(batches):
            for text in texts(batch):
                words = word_hashes(text.lower(), memo)
                shingles = np.unique(shingle_hashes(words)).view(np.int64)
                item = shingle_hashes(words, max(1, len(words))).view(np.int64)[:1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles), pa.array(np.repeat(item, len(shingles)))], ["shingle", "item"])

    counted = (benchmark.select("text").mapInArrow(held, "shingle long, item long").groupBy("shingle")
               .agg(F.min("item").alias("first"), F.max("item").alias("last")).where("first < last").select("shingle"))
    return np.sort(counted.toArrow()["shingle"].to_numpy().astype(np.int64).view(np.uint64))


def _item_blocks(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over parts of the benchmark, each of about ``BLOCK_CHARS`` characters."""
    chars = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = int(chars // BLOCK_CHARS) + 1
    shared = shared_shingles(benchmark)
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = ItemIndex([tuple(row) for row in part.select("item_id", "text").toLocalIterator()], shared)
        if index.ids:
            yield index


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item of which it holds a passage.

    Gives ``doc_id``, ``item_id``, ``start_word`` and ``end_word`` of the passage, the
    fingerprints' ``distance`` and the exact ``similarity``. Clean documents have no row.
    """
    spark = docs.sparkSession
    doc_kind, item_kind = docs.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    schema = (f"doc_id {doc_kind.simpleString()}, item_id {item_kind.simpleString()}, start_word long, "
              "end_word long, distance int, similarity double")
    item_type = to_arrow_type(item_kind)
    found = spark.createDataFrame([], schema)
    for index in _item_blocks(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def matched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            memo, items = hash_memo(), shared.value
            types = [pa.int64(), pa.int64(), pa.int32(), pa.float64()]
            for batch in slices(batches):
                rows, at = [], []
                for place, text in enumerate(texts(batch)):
                    for item, (distance, similarity, start, end) in items.matches(
                            word_hashes(text.lower(), memo)).items():
                        rows.append((items.ids[item], start, end, distance, similarity))
                        at.append(place)
                if rows:
                    ids, *measures = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(at)), pa.array(ids, item_type),
                         *(pa.array(m, t) for m, t in zip(measures, types))],
                        ["doc_id", "item_id", "start_word", "end_word", "distance", "similarity"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(matched, schema))
    return found


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    for index in _item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            memo = hash_memo()
            for batch in slices(batches):
                yield batch.filter(pa.array(
                    [not shared.value.matches(word_hashes(text.lower(), memo)) for text in texts(batch)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
