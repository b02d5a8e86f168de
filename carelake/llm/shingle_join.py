"""Near duplicates by an exact Jaccard join on word shingles that skips by set relations.

Documents are sets of five-word shingles; two are linked when their sets overlap by at
least 80 percent of their union. The join looks for the connected groups of links.

* Equal sets are one class and take part once.
* Shingles are put in one order, frequent ones last, and a class is listed only under its
  first fifth of shingles: two linked sets must share one of those. How frequent a shingle
  is comes from counters of a fixed size over all documents; they only steer the order, so
  shared counters cost time and never a link.
* An index list is skipped by position: an entry with r shingles left, its own included,
  can overlap by r at most, which rules out most partners before any text is read.
* Answers come from similar sets: each entry is first compared with the list's hub, the
  set with the fewest rarer shingles. What links to the same hub belongs together, so pairs
  within a group need no comparison; only pairs across groups are checked afterwards.

Null texts and texts without words have an empty set and no links; fewer than five words
are one shingle. Repeated ids stand for one document with the texts of all their rows
being compared. An empty table gives an empty result. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.storage import stored
from carelake.llm.words import hash_memo, shingle_hashes, slices, texts, word_hashes
from carelake.operators.graph import connected_components

MIN_PERCENT = 80
COUNTERS = 1 << 20


def shingle_set(text: bytes, memo) -> np.ndarray:
    """The distinct shingles of a text as sorted hashes; A-Z count as lower case."""
    return np.unique(shingle_hashes(word_hashes(text.lower(), memo)))


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many documents hold a shingle, in ``COUNTERS`` counters that shingles share."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, counts = hash_memo(), np.zeros(COUNTERS, np.uint32)
        for batch in slices(batches):
            held = [shingle_set(text, memo) for text in texts(batch)]
            if held:
                slots = (np.concatenate(held) % np.uint64(COUNTERS)).astype(np.int64)
                counts += np.bincount(slots, minlength=COUNTERS).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])

    parts = docs.select("text").mapInArrow(counted, "counts binary").rdd.map(
        lambda row: np.frombuffer(row.counts, np.uint32))
    return parts.treeReduce(np.add, depth=3) if parts.getNumPartitions() else np.zeros(COUNTERS, np.uint32)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Per document its set size, a key that equal sets share, and the shingles to list."""
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = hash_memo()
        for batch in slices(batches):
            sizes, keys, prefixes = [], [], []
            for text in texts(batch):
                held = shingle_set(text, memo)
                size = len(held)
                sizes.append(size)
                keys.append(xxhash.xxh3_128_digest(held.tobytes()) if size else None)
                order = np.lexsort((held, counts.value[(held % np.uint64(COUNTERS)).astype(np.int64)]))
                listed = size - (MIN_PERCENT * size + 99) // 100 + 1 if size else 0
                prefixes.append(held[order[:listed]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "listed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        described, f"doc_id {kind}, n_shingles long, set_key binary, listed array<long>")


def _may_link(a: str, b: str) -> Column:
    """Whether the overlap can still reach the limit where two entries first meet."""
    size = lambda side: F.col(f"{side}.size")
    left = lambda side: size(side) - F.col(f"{side}.at")
    return F.least(left(a), left(b)) * (100 + MIN_PERCENT) >= (size(a) + size(b)) * MIN_PERCENT


def linked_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those pairs (``a``, ``b``) whose whole texts overlap by the limit or more."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, hub, hub_set = hash_memo(), None, None
        for batch in slices(batches):
            keep = []
            for text_a, text_b in zip(texts(batch, "text_a"), texts(batch, "text_b")):
                if text_a != hub:
                    hub, hub_set = text_a, shingle_set(text_a, memo)
                other = shingle_set(text_b, memo)
                common = len(np.intersect1d(hub_set, other, assume_unique=True))
                keep.append(100 * common >= MIN_PERCENT * (len(hub_set) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    with_b = pairs.join(docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = with_b.join(docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compared, f"a {kind}, b {kind}")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per ``doc_id`` its set size and the smallest id that links lead to (``component_id``)."""
    sets = stored(shingle_sets(docs), "shingle-sets")
    classes = sets.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("listed").alias("listed"))
    entries = classes.select("id", "size", F.posexplode("listed").alias("at", "shingle"))
    same = Window.partitionBy("shingle")
    shared = stored(entries.withColumn("hub", F.min(F.struct("at", "size", "id")).over(same))
                    .withColumn("n", F.count("*").over(same)).where("n > 1").drop("n"), "shared-shingles")

    to_hub = stored(shared.select("hub", F.struct("at", "size", "id").alias("own"))
                    .where("hub.id != own.id").where(_may_link("hub", "own"))
                    .select(F.col("hub.id").alias("a"), F.col("own.id").alias("b")).distinct(), "hub-pairs")
    candidates = shared.select(F.col("id").alias("doc_id")).distinct()
    read = stored(docs.select("doc_id", "text").join(candidates, "doc_id", "left_semi"), "candidate-texts")
    links = stored(linked_pairs(to_hub, read), "hub-links")

    groups = connected_components(links)
    grouped = (shared.drop("hub").join(groups.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    mixed = grouped.groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_entries = stored(grouped.join(mixed.select("shingle"), "shingle", "left_semi"), "open-entries")
    x, y = open_entries.alias("x"), open_entries.alias("y")
    across = (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component"))
                     & _may_link("x", "y"))
              .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    known = to_hub.unionByName(to_hub.select(F.col("b").alias("a"), F.col("a").alias("b")))
    more = stored(linked_pairs(stored(across.join(known, ["a", "b"], "left_anti"), "cross-pairs"), read), "cross-links")

    members = connected_components(links.unionByName(more)).withColumnRenamed("node", "id")
    by_set = classes.select("set_key", "id").join(members, "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    return sets.select("doc_id", "n_shingles", "set_key").join(by_set, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group, that with the smallest id; texts without words as they are.

    Where ids are null or repeated, rows are grouped by numbers of their own, so different
    texts under one id are different documents and equal ones are one.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        groups = near_duplicate_groups(docs)
        return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = stored(docs.where(has_words).dropDuplicates(["doc_id", "text"]).select(
        F.monotonically_increasing_id().alias("row_number"), F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row")),
        "numbered-rows")
    groups = near_duplicate_groups(rows.select(F.col("row_number").alias("doc_id"), "row.text"))
    first = (rows.select("row_number", "row.doc_id").join(groups.withColumnRenamed("doc_id", "row_number"), "row_number")
             .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_number")).alias("first"))
             .select("first.row_number"))
    return rows.join(first, "row_number", "left_semi").select("row.*").unionByName(docs.where(~has_words))
