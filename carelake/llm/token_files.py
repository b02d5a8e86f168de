"""Token ids in seekable compressed files.

A token file is a row of zstandard frames, one for each document, in ascending order of
``doc_id``. A frame holds the document's ids as little-endian unsigned 32-bit integers.
The file ends in a skippable frame, the seek table: for each frame its compressed size,
its plain size and a checksum, then the number of frames. Any zstandard tool can unpack
the whole file; a reader that wants a few documents reads the seek table and unpacks only
their frames. This is the public "seekable format" of zstandard.

The index table says which file and frame hold a document, and how many ids precede it.
Null or empty texts have the end id alone; repeated ids get a frame for each row; an empty
input gives an empty index. Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.words import BatchMemo, slices, texts

END_ID = 1
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUMS = 0x80
_WORD_END = re.compile(rb"[.,](?<=[a-z0-9].)(?!\S)")
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


def seek_table(entries: list[tuple[int, int, int]]) -> bytes:
    """The trailing frame that lists (compressed size, plain size, checksum) of all frames."""
    body = np.array(entries, _ENTRY).tobytes() + struct.pack("<IBI", len(entries), _CHECKSUMS, _SEEKABLE_MAGIC)
    return struct.pack("<II", _SKIPPABLE_MAGIC, len(body)) + body


class TokenFile:
    """Random access to the frames of one token file."""

    def __init__(self, uri: str):
        filesystem, path = fs.FileSystem.from_uri(uri)
        self._file = filesystem.open_input_file(path)
        size = self._file.size()
        frames, _, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError(f"{uri} has no seek table")
        table = self._file.read_at(frames * _ENTRY.itemsize, size - 9 - frames * _ENTRY.itemsize)
        self._frames = np.frombuffer(table, _ENTRY)
        self._starts = np.concatenate(([0], np.cumsum(self._frames["packed"], dtype=np.int64)))
        self._unpack = zstandard.ZstdDecompressor()

    def frame(self, number: int) -> bytes:
        """The ids of one document as bytes; a damaged frame is an error."""
        entry = self._frames[number]
        packed = self._file.read_at(int(entry["packed"]), int(self._starts[number]))
        ids = self._unpack.decompress(packed, max_output_size=int(entry["plain"]))
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"frame {number} is damaged")
        return ids

    def close(self) -> None:
        self._file.close()


def encoded_words(text: bytes) -> list[bytes]:
    """The words of a text as the vocabulary sees them, in a form that recurs often.

    It ignores case and never joins a letter or digit with punctuation, so a comma or full
    stop that ends a word is a word of its own.
    """
    return _WORD_END.sub(rb" \g<0>", text.lower()).split()


@cache
def word_encoder(tokenizer_file: str) -> BatchMemo:
    """Ids per word, as bytes, for a vocabulary that drops white space and case.

    Such a vocabulary never merges across white space, so the ids of a text are those of
    its words in a row, and a word needs encoding only once in all tasks of a worker.
    """
    from tokenizers import Tokenizer

    # A task has one core; a pool of threads in each worker only costs time.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode(words: list[bytes]) -> Iterator[bytes]:
        found = tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        return (struct.pack(f"<{len(word.ids)}I", *word.ids) for word in found)

    return BatchMemo(encode)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None,
                      end_id: int = END_ID) -> DataFrame:
    """Encode all documents into token files below ``folder`` and return their index.

    Documents are dealt out by ranges of ``doc_id``; each task streams its range into one
    file under a name of its own, so a repeated task leaves no mixed file. The index
    (``doc_id``, ``start``, ``n_tokens``, ``path``, ``frame``) is stored in the folder.
    ``folder`` is on storage that all executors share.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = struct.pack("<I", end_id)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(tokenizer_file), zstandard.ZstdCompressor(level=1)
        shard = TaskContext.get().partitionId()
        uri = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.ids.zst"
        out, entries, before = None, [], 0
        for batch in slices(batches):
            if not batch.num_rows:
                continue
            if out is None:
                filesystem, path = fs.FileSystem.from_uri(uri)
                filesystem.create_dir(os.path.dirname(path), recursive=True)
                out = filesystem.open_output_stream(path, compression=None)
            first, starts, counts = len(entries), [], []
            for text in texts(batch):
                ids = b"".join(encoder.values_of(encoded_words(text))) + end
                packed = packer.compress(ids)
                out.write(packed)
                entries.append((len(packed), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
                starts.append(before)
                counts.append(len(ids) // 4)
                before += counts[-1]
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([shard] * n, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(counts, pa.int64()), pa.array([uri] * n), pa.array(range(first, first + n), pa.int64())],
                ["doc_id", "shard", "before", "n_tokens", "path", "frame"])
        if out is not None:
            out.write(seek_table(entries))
            out.close()

    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(written, f"doc_id {kind}, shard int, before long, n_tokens long, path string, frame long")
     .write.parquet(f"{folder}/frames"))
    frames = spark.read.parquet(f"{folder}/frames")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (frames.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
              .select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("shard_start")))
    index = frames.join(shards, "shard").select(
        "doc_id", (F.col("shard_start") + F.col("before")).alias("start"), "n_tokens", "path", "frame")
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_files(index: DataFrame) -> DataFrame:
    """The ids (``ids``, binary) of the documents in ``index``, whole or filtered."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_file, at = None, None
        for batch in slices(batches):
            ids = []
            for path, frame in zip(batch.column("path").to_pylist(), batch.column("frame").to_pylist()):
                if path != at:
                    if open_file:
                        open_file.close()
                    open_file, at = TokenFile(path), path
                ids.append(open_file.frame(frame))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())],
                                             [*batch.schema.names, "ids"])
        if open_file:
            open_file.close()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{fields}, ids binary")
