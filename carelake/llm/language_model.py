"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

A text is its lower-cased words and one end token. The model gives each token a probability
from the ``ORDER`` - 1 words before it, interpolated with that from one word less, down to how
many different words it follows at all, and that with an even share for every word, known or
not. Below the longest n-grams, what counts is after how many different words one occurs.

Counting is a Spark job for each length. Tasks count within slices of documents and deal
sorted blocks out by key range, so an n-gram that is very frequent reaches the shuffle once
per slice. Each range is then summed and written as files of sorted 64-bit keys and of their
values. Words are keyed by hash and numbered by rank; an n-gram is keyed by the rank of all
its words but the last, and the number of the last.
Workers memory-map the files and look up sorted queries, so they read only the pages they
need and share them. The folder must be one that driver and executors can open as a path.

Null and empty texts consist of the end token. Repeated rows count each time. With no
training text every token has the same probability. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import new_work_location

END = np.uint64(1)
SLICE_DOCS = 4000
SLICE_BYTES = 16_000_000
#: Scoring keeps many numbers for each token, so it takes fewer texts at a time than counting.
SCORED_BYTES = 2_000_000
PART_DOCS = 10_000
ORDER = 3
_LOW = np.uint64(32)
_BLOCKS = "part int, keys binary, counts binary"


def _slices(batches: Iterator[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of few documents and few bytes; only a single text may be longer."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            size = min(SLICE_DOCS, max(1, int(np.searchsorted(ends, before + most, "right")) - at))
            yield batch.slice(at, size)
            at += size


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the different tokens, the place of each token among them, and the tokens of each text.

    The space after a text leaves an empty word behind it, which stands for the end token.
    """
    text = pc.ascii_ltrim_whitespace(pc.ascii_lower(pc.fill_null(batch.column("text"), "")))
    split = pc.ascii_split_whitespace(pc.if_else(pc.equal(text, ""), text, pc.binary_join_element_wise(text, "", " ")))
    tokens = split.flatten().dictionary_encode()
    words = tokens.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) if w else END for w in words), np.uint64, len(words))
    return hashes, tokens.indices.to_numpy(), pc.list_value_length(split).to_numpy().astype(np.int64)


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as steps from one to the next, like bytes together, compressed."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(block: bytes) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(columns.T).view(np.uint64).ravel(), dtype=np.uint64)


def _dealt(keys: np.ndarray, counts: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    """Blocks of sorted keys, one for each part; ``parts`` rises with the keys."""
    names, starts = np.unique(parts, return_index=True)
    cuts = [*starts, len(keys)]
    return pa.RecordBatch.from_arrays(
        [pa.array(names.astype(np.int32)),
         pa.array([_packed(keys[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
         pa.array([zstandard.compress(counts[a:b].astype(np.uint64).tobytes(), 1) for a, b in zip(cuts, cuts[1:])],
                  pa.binary())], ["part", "keys", "counts"])


def _summed(blocks: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a part, sorted, with the sums of their counts."""
    keys = np.concatenate([_unpacked(k) for k in blocks["keys"]])
    counts = np.concatenate([np.frombuffer(zstandard.decompress(c), np.uint64) for c in blocks["counts"]])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(counts, starts)


def _save(folder: str, array: np.ndarray) -> str:
    """Write one array under a name of its own, which ends with its type, and return that name."""
    name = f"{uuid.uuid4().hex}.{array.dtype}"
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path, recursive=True)
    with filesystem.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(np.ascontiguousarray(array))
    return name


def _narrow(counts: np.ndarray) -> np.ndarray:
    """The counts in the smallest type that holds them all."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


@dataclass
class SortedTable:
    """Memory-mapped parts of one table, in key order; ``sizes`` are rows per part.

    ``names`` are the files of keys and ``values`` those of values, if it has any.
    """

    folder: str
    names: list[str]
    sizes: list[int]
    values: list[str] = field(default_factory=list)
    width: int = 1
    _open: list = field(default_factory=list)

    def __len__(self) -> int:
        return sum(self.sizes)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": []}

    def _parts(self) -> list:
        if not self._open:
            _, path = fs.FileSystem.from_uri(self.folder)
            read = lambda name: np.memmap(f"{path}/{name}", name.rsplit(".")[-1], "r")
            held = [read(n).reshape(-1, self.width) for n in self.values] or [None] * len(self.names)
            self._open = list(zip(map(read, self.names), held))
            self._firsts = np.array([keys[0] for keys, _ in self._open], np.uint64)
            self._offsets = np.concatenate(([0], np.cumsum(self.sizes)))
        return self._open

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each query in the table, or -1, and its values, or zeros."""
        wanted, back = np.unique(queries, return_inverse=True)
        ranks, values = self.find_sorted(wanted)
        return ranks[back], values[back]

    def find_sorted(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for queries in rising order."""
        ranks, values = np.full(len(wanted), -1, np.int64), np.zeros((len(wanted), self.width), np.int64)
        parts = self._parts()
        if parts:
            cuts = [0, *np.searchsorted(wanted, self._firsts[1:]), len(wanted)]
            for k, (keys, held) in enumerate(parts):
                some = wanted[cuts[k]:cuts[k + 1]]
                if len(some):
                    fitting = np.minimum(some, np.iinfo(keys.dtype).max).astype(keys.dtype)
                    at = np.minimum(np.searchsorted(keys, fitting), len(keys) - 1)
                    hit = np.flatnonzero(keys[at] == some)
                    ranks[cuts[k] + hit] = self._offsets[k] + at[hit]
                    if held is not None:
                        values[cuts[k] + hit] = held[at[hit]]
        return ranks, values

    def keys_at(self, ranks: np.ndarray) -> np.ndarray:
        """The keys of these ranks; 0 for the rank after the last."""
        found = np.zeros(len(ranks), np.uint64)
        for k, (keys, _) in enumerate(self._parts()):
            here = np.flatnonzero((ranks >= self._offsets[k]) & (ranks < self._offsets[k + 1]))
            found[here] = keys[ranks[here] - self._offsets[k]]
        return found


@dataclass
class KnownWords:
    """What tables tell about words.

    That is the number of a word in the vocabulary (-1 if it has none), its count and, with
    ``follows``, after how many words it occurs.
    """

    words: SortedTable
    follows: SortedTable | None = None

    def tokens(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The facts of all texts' tokens in a row, and the number of tokens of each text."""
        hashes, places, lengths = _tokens(batch)
        ids, counts = self.words.find(hashes)
        after = np.zeros(len(ids), np.int64)
        if self.follows:
            after[ids >= 0] = self.follows.find(ids[ids >= 0].astype(np.uint64))[1][:, 0]
        return np.stack([ids, counts[:, 0], after], 1)[places], lengths


def _discounts(n: np.ndarray) -> np.ndarray:
    """What to take from counts of 0, 1, 2 and more, given how many counts are 1, 2, 3 and 4."""
    if min(n) <= 0:
        return np.array([0, 0.5, 1.0, 1.5])
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.05, k) for k in (1, 2, 3))])


@dataclass
class Level:
    """N-grams of one length with their counts, and what their contexts hold.

    A context has how many counts are 1, 2 and more, and their sum. Every context that a text
    can meet is followed by some word, so those with a single count of 1 are left out.
    """

    grams: SortedTable
    contexts: SortedTable
    discounts: np.ndarray

    def chances(self, keys: np.ndarray, bits: np.uint64) -> tuple[np.ndarray, ...]:
        """For n-grams in rising order: ranks, own chance of the last word, and the share left to shorter n-grams."""
        ranks, times = self.grams.find_sorted(keys)
        places, held = self.contexts.find_sorted(keys >> bits)
        kinds = np.where(places[:, None] >= 0, held, [1, 0, 0, 1])
        left = sum(kinds[:, k] * self.discounts[k + 1] for k in range(3))
        return ranks, (times[:, 0] - self.discounts[np.minimum(times[:, 0], 3)]) / kinds[:, 3], left / kinds[:, 3]


@dataclass
class LanguageModel:
    """Counts and discounts of a trained model; ``levels`` start with word pairs."""

    words: SortedTable
    follows: SortedTable
    levels: list[Level]
    bits: np.uint64
    n_tokens: int
    follow_discounts: np.ndarray
    spread: float

    def score(self, facts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per text: known tokens, log10 probability by word counts alone, and by the model.

        ``facts`` are those that :class:`KnownWords` gives for the tokens.
        """
        vocabulary = len(self.words)
        ids, counts, follows = facts.T
        follows = follows[ids >= 0]
        p = np.full(len(ids), self.spread / (vocabulary + 1))
        p[ids >= 0] += (follows - self.follow_discounts[np.minimum(follows, 3)]) / max(1, len(self.levels[0].grams))
        ranks, shorter = ids, self.words
        unknown = (1 << int(self.bits)) - 1  # no word has this number
        for level in self.levels:
            before = _previous(ranks, lengths, len(shorter))
            ranks, shorter = np.full(len(ids), -1, np.int64), level.grams
            if len(level.grams):
                met = np.flatnonzero(before >= 0)
                keys, back = np.unique(_keys(before[met], ids[met] & unknown, self.bits), return_inverse=True)
                found, own, left = level.chances(keys, self.bits)
                ranks[met] = found[back]
                p[met] = p[met] * left[back] + own[back]
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        base = np.log10((counts + 1.0) / (self.n_tokens + vocabulary + 1))
        return tuple(np.add.reduceat(x, starts) for x in ((ids >= 0).astype(np.int64), base, np.log10(p)))


def _previous(values: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """The value of the token before each token, ``first`` at the start of a text."""
    moved = np.roll(values, 1)
    moved[np.concatenate(([0], np.cumsum(lengths)[:-1]))] = first
    return moved


def _keys(contexts: np.ndarray, ids: np.ndarray, bits: np.uint64) -> np.ndarray:
    """N-grams as the rank of all words but the last, followed by the number of the last."""
    return contexts.astype(np.uint64) << bits | ids.astype(np.uint64)


def _without_first(tables: list[SortedTable], ranks: np.ndarray, bits: np.uint64) -> np.ndarray:
    """The ranks, one table down, of n-grams of the last table without their first word."""
    if len(tables) == 1:
        return np.zeros(len(ranks), np.int64)
    keys = tables[-1].keys_at(ranks)
    last = keys & (np.uint64(1) << bits) - np.uint64(1)
    if len(tables) == 2:
        found = last.astype(np.int64)
    else:
        contexts = _without_first(tables[:-1], (keys >> bits).astype(np.int64), bits)
        found = tables[-2].find(_keys(contexts, last, bits))[0]
    return np.where(ranks == len(tables[-1]), len(tables[-2]), found)


def _save_counts(folder: str, keys: np.ndarray, counts: np.ndarray, bits: np.uint64) -> dict:
    """Write the counts of sorted n-grams and what each context holds; return names and sizes."""
    contexts, starts = np.unique(keys >> bits, return_index=True)
    kinds = np.stack([np.add.reduceat(x, starts, dtype=np.int64) for x in
                      (counts == 1, counts == 2, counts > 2, counts)], 1)
    contexts, kinds = contexts[kinds[:, 3] > 1], kinds[kinds[:, 3] > 1]
    return {"value_name": _save(folder, _narrow(counts)), "context_name": _save(folder, _narrow(contexts)),
            "kinds_name": _save(folder, _narrow(kinds)), "n_contexts": len(contexts),
            "tally": np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:]}


_SAVED = ("part int, name string, n long, value_name string, context_name string, kinds_name string, "
          "n_contexts long, tally array<long>")


def _tally(rows: list) -> np.ndarray:
    """How many counts are 1, 2, 3, 4 and more."""
    return np.array([r.tally for r in rows] or [[0] * 5]).sum(0)


def _level(folder: str, grams: SortedTable, rows: list) -> Level:
    counts = [r.value_name for r in rows]
    rows, all_rows = [r for r in rows if r.n_contexts], rows
    return Level(SortedTable(folder, grams.names, grams.sizes, counts),
                 SortedTable(folder, [r.context_name for r in rows], [r.n_contexts for r in rows],
                             [r.kinds_name for r in rows], 4), _discounts(_tally(all_rows)[:4]))


def train(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Count n-grams of up to ``order`` words (2 or more) and store the model on shared storage."""
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark = docs.sparkSession
    folder = new_work_location(spark, "language-model")
    texts_only = docs.select("text")
    parts = docs.count() // PART_DOCS + 1

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            if batch.num_rows:
                hashes, places, _ = _tokens(batch)
                order = np.argsort(hashes)
                keys, counts = hashes[order], np.bincount(places)[order]
                yield _dealt(keys, counts, (keys >> _LOW) * np.uint64(parts) >> _LOW)

    def save_words(blocks: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _summed(blocks)
        return pd.DataFrame({"part": [blocks["part"][0]], "name": [_save(folder, keys)],
                             "value_name": [_save(folder, _narrow(counts))],
                             "n": [len(keys)], "total": [int(counts.sum(dtype=np.int64))]})

    rows = sorted(texts_only.mapInArrow(count_words, _BLOCKS).groupBy("part").applyInPandas(
        save_words, "part int, name string, value_name string, n long, total long").collect())
    words = SortedTable(folder, [r.name for r in rows], [r.n for r in rows], [r.value_name for r in rows])
    n_tokens = sum(r.total for r in rows)
    bits = np.uint64((len(words) + 1).bit_length())
    tables, levels = [words], []
    for length in range(2, order + 1):
        path = f"{folder}/grams-{length}"
        _count_grams(texts_only, tables, parts, bits, folder, length == order).write.parquet(path)
        summed = spark.read.parquet(path)
        own = sorted(summed.where("name is not null").drop("keys", "counts").collect())
        shorter = sorted(_count_followed(summed.where("name is null"), folder, bits, length == 2).collect())
        filesystem, made = fs.FileSystem.from_uri(path)
        filesystem.delete_dir(made)
        if length == 2:
            follows = SortedTable(folder, [r.name for r in shorter], [r.n for r in shorter], [r.value_name for r in shorter])
            follow_tally = _tally(shorter)
        else:
            levels.append(_level(folder, tables[-1], shorter))
        tables.append(SortedTable(folder, [r.name for r in own], [r.n for r in own]))
        if len(tables[-1]).bit_length() + int(bits) > 64:
            raise OverflowError(f"too many different n-grams of {length} words to number them")
    levels.append(_level(folder, tables[-1], own))
    follow_discounts = _discounts(follow_tally[:4])
    taken = follow_discounts[1:] @ [follow_tally[0], follow_tally[1], follow_tally[2:].sum()]
    spread = float(taken / len(tables[1])) if len(tables[1]) else 1.0
    return LanguageModel(words, follows, levels, bits, n_tokens, follow_discounts, spread)


def _count_grams(docs: DataFrame, tables: list[SortedTable], parts: int, bits: np.uint64, folder: str,
                 longest: bool) -> DataFrame:
    """Store all n-grams one word longer than those of the last table.

    Gives a row for each stored part, and blocks that tell for each n-gram one word shorter
    after how many different words it occurs. Only the longest n-grams keep their own counts.
    """
    sizes = [1, *map(len, tables)]

    def part_of(keys: np.ndarray, contexts: int) -> np.ndarray:
        return (keys >> bits) * np.uint64(parts) // np.uint64(contexts + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            if batch.num_rows:
                hashes, places, lengths = _tokens(batch)
                ids = ranks = tables[0].find(hashes)[0][places]
                for size, table in zip(sizes[1:], tables[1:]):
                    ranks = table.find(_keys(_previous(ranks, lengths, size), ids, bits))[0]
                keys, counts = np.unique(_keys(_previous(ranks, lengths, sizes[-1]), ids, bits), return_counts=True)
                yield _dealt(keys, counts if longest else np.zeros(len(keys)), part_of(keys, sizes[-1]))

    def save(blocks: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _summed(blocks)
        own = {"part": blocks["part"][0], "name": _save(folder, keys), "n": len(keys)}
        if longest:
            own |= _save_counts(folder, keys, counts, bits)
        contexts, where = np.unique(keys >> bits, return_inverse=True)
        ends = keys & (np.uint64(1) << bits) - np.uint64(1)
        shorter, times = np.unique(_keys(_without_first(tables, contexts.astype(np.int64), bits)[where], ends, bits),
                                   return_counts=True)
        at = shorter * np.uint64(parts) // np.uint64(sizes[1] + 1) if len(tables) == 1 else part_of(shorter, sizes[-2])
        empty = dict.fromkeys(column.split()[0] for column in f"{_BLOCKS}, {_SAVED[10:]}".split(", "))
        return pd.DataFrame([empty | row for row in (own, *_dealt(shorter, times, at).to_pylist())], dtype=object)

    return docs.mapInArrow(count, _BLOCKS).groupBy("part").applyInPandas(save, f"{_BLOCKS}, {_SAVED[10:]}")


def _count_followed(blocks: DataFrame, folder: str, bits: np.uint64, single: bool) -> DataFrame:
    """Store after how many different words each n-gram occurs, in the order of its table.

    Single words get keys of their own, since their table is in the order of hashes.
    """
    def save(blocks: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _summed(blocks)
        return pd.DataFrame([{"part": blocks["part"][0], "name": _save(folder, keys) if single else None,
                              "n": len(keys)} | _save_counts(folder, keys, counts, bits)])

    return blocks.select("part", "keys", "counts").groupBy("part").applyInPandas(save, _SAVED)


def _scored(model: LanguageModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = KnownWords(model.words, model.follows)
    for batch in _slices(batches, SCORED_BYTES):
        if batch.num_rows:
            facts, lengths = words.tokens(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (lengths, *model.score(facts, lengths)))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probability of each text by the model (``score``) and by word counts alone.

    Also gives ``n_tokens``, ``n_known`` (tokens that occur in the training text),
    ``train_tokens`` and ``perplexity``, the model's doubt per token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()
    scores = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _scored(shared.value, batches),
        f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scores.withColumn("train_tokens", F.lit(model.n_tokens).cast("long")).withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
