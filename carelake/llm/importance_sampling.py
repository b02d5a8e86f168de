"""Drawing documents that resemble a target text collection.

Features are all runs of one to three terms, dealt into buckets by CRC-32. A bucket's gain
is the log of how much more common it is in the target than in the raw documents; a
document's weight is the sum of its features' gains. Adding a random number with a Gumbel
distribution to each weight and taking the highest sums draws documents without
replacement, with odds in proportion to their importance.

The CRC of a run follows from those of its terms, since appending a term to a text changes the
text's CRC by a step that depends only on the term and its length. So a vocabulary with a head
and a tail does the work: the states of frequent terms and the buckets of their pairs are
broadcast, and a term outside the head is hashed when it is met. Both give the same
buckets, so the choice of the head changes the speed and no result.

Null and empty texts have no features and weight 0. Repeated ids share their random number;
rows equal in score and id take ranks in any order. An empty table gives an empty result.
With an empty target all gains follow from the same formula. Columns other than ``doc_id``
and ``text`` are not read.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.storage import stored
from carelake.llm.terms import terms
from carelake.llm.words import WordMemo, slices, texts

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 5
HEAD_TERMS = 512
#: Terms counted before the frequent ones among them are passed on.
_COUNTED_TERMS = 500_000
#: Terms shorter than this take one step; longer ones take several.
_STEPS = 64


def _zero_steps() -> tuple[np.ndarray, list[np.ndarray]]:
    """What appending zero bytes does to a CRC, per byte of the CRC.

    First for 0 to ``_STEPS - 1`` bytes, then for ``_STEPS`` bytes and each doubling of that.
    """
    one = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32) ^ np.uint32(zlib.crc32(b"\0"))
    steps = np.empty((_STEPS + 1, 4, 256), np.uint32)
    steps[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(_STEPS):
        steps[n + 1] = (steps[n] >> np.uint32(8)) ^ one[steps[n] & np.uint32(255)]
    doublings = [steps[-1].reshape(-1)]
    while _STEPS << len(doublings) < 1 << 31:
        doublings.append(_stepped(doublings[-1], doublings[-1], np.int32(0)))
    return steps[:-1].reshape(-1), doublings


def _stepped(crcs: np.ndarray, steps: np.ndarray, at: np.ndarray) -> np.ndarray:
    part = crcs.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)
    return (steps.take(at + part[:, 0]) ^ steps.take(at + 256 + part[:, 1])
            ^ steps.take(at + 512 + part[:, 2]) ^ steps.take(at + 768 + part[:, 3]))


_ZEROS, _DOUBLINGS = _zero_steps()


def appended(before: np.ndarray, after: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of joined texts from the CRCs of both parts and the second part's lengths."""
    moved = _stepped(before, _ZEROS, (lengths % _STEPS).astype(np.int32) << 10)
    beyond = np.flatnonzero(lengths >= _STEPS)
    for doubling, steps in enumerate(_DOUBLINGS if len(beyond) else ()):
        far = beyond[lengths[beyond] // _STEPS >> doubling & 1 == 1]
        moved[far] = _stepped(moved[far], steps, np.int32(0))
    return moved ^ after


class HeadVocabulary:
    """CRC states of frequent terms, and of each pair of them.

    A state is one integer: the term's CRC in the upper 32 bits and its length below. For a
    term of the head, the top bit of the lower half is set and 10 bits hold its place.
    """

    def __init__(self, frequent: list[bytes]):
        frequent = [term for term in frequent if len(term) < _HEAD_LENGTH][:_TAIL]
        self.states = {term: _state(term) | _HEAD | place * _HEAD_LENGTH for place, term in enumerate(frequent)}
        crcs, _, lengths = _parts(np.array(list(self.states.values()), np.uint64))
        first, second = (part.reshape(-1) for part in np.indices((len(frequent),) * 2))
        self.pairs = np.zeros((_TAIL, _TAIL), np.uint32)
        self.pairs[first, second] = appended(
            appended(crcs[first], _SPACE, np.ones_like(lengths[first])), crcs[second], lengths[second])
        self.pairs = self.pairs.reshape(-1)
        self.pair_buckets = (self.pairs % BUCKETS).astype(np.uint16)

    def memo(self) -> WordMemo:
        """States of all terms: those of the head from the start, others when they are met."""
        known = WordMemo(_state)
        known.update(self.states)
        return known

    def features(self, docs: list[list[bytes]], memo: WordMemo) -> tuple[np.ndarray, np.ndarray]:
        """Bucket and document number of every feature of some documents."""
        counts = np.fromiter(map(len, docs), np.int64, len(docs))
        doc = np.repeat(np.arange(len(docs), dtype=np.int32), counts)
        crc, place, length = _parts(np.fromiter(
            map(memo.__getitem__, chain.from_iterable(docs)), np.uint64, len(doc)))
        spaced = appended(np.full(len(crc), _SPACE, np.uint32), crc, length)[1:]
        length = length[1:] + 1
        tail = np.flatnonzero((place[1:] == _TAIL) | (place[:-1] == _TAIL))
        pair = np.minimum(place[:-1] * _TAIL + place[1:], len(self.pairs) - 1)
        pairs, pair_buckets = self.pairs.take(pair), self.pair_buckets.take(pair)
        pairs[tail] = appended(crc[:-1][tail], spaced[tail], length[tail])
        pair_buckets[tail] = pairs[tail] % BUCKETS
        triples = appended(pairs[:-1], spaced[1:], length[1:])
        two = doc[1:] == doc[:-1]
        three = doc[2:] == doc[:-2]
        return (np.concatenate([(crc % BUCKETS).astype(np.uint16), pair_buckets[two],
                                (triples % BUCKETS).astype(np.uint16)[three]]),
                np.concatenate([doc, doc[1:][two], doc[2:][three]]))


_SPACE = np.uint32(zlib.crc32(b" "))
_HEAD = 1 << 31
_HEAD_LENGTH = 1 << 21
#: The place of terms outside the head.
_TAIL = (1 << 10) - 1


def _state(term: bytes) -> int:
    return zlib.crc32(term) << 32 | len(term)


def _parts(states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRCs, places in the head and lengths."""
    low = states.astype(np.uint32).view(np.int32)
    tail = low >= 0
    return ((states >> np.uint64(32)).astype(np.uint32), np.where(tail, _TAIL, low >> 21 & _TAIL),
            np.where(tail, low, low & (_HEAD_LENGTH - 1)))


def frequent_terms(docs: DataFrame, wanted: int = HEAD_TERMS) -> list[bytes]:
    """The most frequent terms of all documents, at most ``wanted``.

    A task passes on only terms that are more frequent than one in ``4 * wanted`` among the
    last terms it counted, so it holds few terms at a time and a common term is never lost.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def common() -> pa.RecordBatch:
            least = counts.total() / (4 * wanted)
            kept = {term: n for term, n in counts.items() if n >= least}
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(kept.keys(), pa.binary()), pa.array(kept.values(), pa.int64())], ["term", "n"])

        for batch in slices(batches):
            for text in texts(batch):
                counts.update(terms(text))
                if counts.total() >= _COUNTED_TERMS:
                    yield common()
        yield common()

    ranked = (docs.select("text").mapInArrow(counted, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "term").limit(wanted))
    return [bytes(row.term) for row in ranked.collect()]


def bucket_totals(docs: DataFrame, head: HeadVocabulary) -> np.ndarray:
    """How many features all documents together have in each bucket."""
    shared = docs.sparkSession.sparkContext.broadcast(head)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, totals = shared.value.memo(), np.zeros(BUCKETS, np.int64)
        for batch in slices(batches, 200):
            buckets, _ = shared.value.features([terms(text) for text in texts(batch)], memo)
            totals += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals)], ["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    for row in (docs.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket")
                .agg(F.sum("n").alias("n")).collect()):
        totals[row.bucket] = row.n
    return totals


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of each bucket's smoothed share in the target over that in the raw texts."""
    raw_all, target_all = float(raw.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * raw_all / ((s + 1) * target_all)))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, head: HeadVocabulary, gains: np.ndarray) -> DataFrame:
    """``doc_id`` with ``n_words``, ``n_features`` and ``weight`` of each row."""
    shared = docs.sparkSession.sparkContext.broadcast((head, gains))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, gains = shared.value
        memo = head.memo()
        for batch in slices(batches, 200):
            docs = [terms(text) for text in texts(batch)]
            buckets, owners = head.features(docs, memo)
            weights = np.bincount(owners, gains[buckets], len(docs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, docs), pa.int64()),
                 pa.array(np.bincount(owners, minlength=len(docs)), pa.int64()), pa.array(weights)],
                ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        weighed, f"doc_id {kind}, n_words long, n_features long, weight long")


def with_rank(rows: DataFrame, *order) -> DataFrame:
    """Add ``rank``, the place of each row in a total order, without sorting in one task."""
    ranged = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranged")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("part").count()
              .select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return (ranged.withColumn("place", place).join(F.broadcast(before), "part")
            .withColumn("rank", F.col("before") + F.col("place")).drop("part", "place", "before"))


def draw_like_target(docs: DataFrame, target: DataFrame, min_words: int = MIN_WORDS,
                     percent: int = DRAWN_PERCENT, seed: int = 42) -> DataFrame:
    """Score every document and rank the drawn ones; ``target`` has a column ``text``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which is null for
    documents that were not drawn. Documents under ``min_words`` terms are never drawn.
    """
    head = HeadVocabulary(frequent_terms(docs))
    gains = bucket_gains(bucket_totals(docs, head), bucket_totals(target, head))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = stored(weigh_documents(docs, head, gains).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scored")
    long_enough = F.col("n_words") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = with_rank(scored.where(long_enough).select(*columns), F.desc("score"), F.asc_nulls_last("doc_id"))
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        scored.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank")))
