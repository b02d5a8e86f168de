"""Quality rules: how well public vocabularies fit a text, with limits per script.

Text that people write splits into tokens of a typical length. Encoded data, mojibake and
random characters split into many short tokens or fall back to single bytes; text that
repeats itself uses few distinct tokens. Two public vocabularies measure this:

* ``chars_per_token``: characters in words per token of the byte-fallback vocabulary;
* ``chars_per_token_alt``: the same with a vocabulary made for many languages;
* ``byte_share``: tokens that stand for a single byte, as a share of all;
* ``token_entropy``: bits per token of the text's own token distribution, divided by the
  most that its number of tokens allows (1 for a text that never repeats a token).

``BANDS`` has the limits for each script; a text passes on length if either vocabulary fits
it. The script is that of most letters, so it needs no language label. Besides, a text fails
when it has fewer than ten words or when over a fifth of its words lie in repeated five-word
windows. Symbols are counted but decide nothing, so tables, markup, source code and text in
capitals are judged like any other.

Null and empty texts have no words, so they fail. Repeated rows are judged one by one.
Other columns of the input pass through unread unless a column has the name of a measure;
the measure then takes its place.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from carelake.llm.words import BatchMemo, shingle_hashes, slices, texts

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
#: How the rank files of byte-level vocabularies split text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
_SPACES = b" \t\n\r\x0b\x0c"
_CONTINUATION = bytes(range(0x80, 0xC0))
_BYTE_TOKEN_IDS = range(3, 259)


@dataclass(frozen=True)
class Band:
    """Limits within which a text of a script is accepted."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float


#: Limits per script. Below the least length lie random letters (1.6 characters a token in
#: Latin script), digests and base64 (under 1.5); invented but regular words have 2 or more.
#: Alphabets outside the vocabularies' main languages split finer, and logographic text has
#: about one character a token and more single-byte tokens.
BANDS = {
    "latin": Band(1.8, 9.0, 0.10, 0.35),
    "cyrillic": Band(1.5, 8.0, 0.15, 0.35),
    "greek": Band(0.7, 6.0, 0.35, 0.30),
    "han": Band(0.3, 3.0, 0.75, 0.30),
    "other": Band(0.2, 6.0, 0.95, 0.25),
}

MEASURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
    "n_repeat_words": "long", "base_failed": "boolean", "kept": "boolean", "script": "string",
    "n_tokens": "long", "chars_per_token": "double", "chars_per_token_alt": "double",
    "byte_share": "double", "token_entropy": "double",
}


def repeat_words(words: np.ndarray) -> int:
    """Words inside five-word windows that occur twice or more."""
    if len(words) < 6:
        return 0
    windows = shingle_hashes(words)
    _, where, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[where] > 1)
    if not len(starts):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + 5, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def dup_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    if b"\n" not in text:
        return 0
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _script(text: bytes) -> str:
    """The script of most letters, told from the lead bytes of their UTF-8 forms."""
    lead = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    counts = {
        "latin": lead[65:91].sum() + lead[97:123].sum() + lead[0xC3:0xCA].sum(),
        "greek": lead[0xCD:0xD0].sum(),
        "cyrillic": lead[0xD0:0xD4].sum(),
        "han": lead[0xE3:0xEA].sum(),
        "other": lead[0xD4:0xE3].sum() + lead[0xEA:0xF5].sum(),
    }
    return max(counts, key=counts.get)


def _entropy(tokens: np.ndarray) -> float:
    """Bits per token, as a share of what this many tokens could have."""
    if len(tokens) < 2:
        return 1.0
    counts = np.bincount(tokens)
    shares = counts[counts > 0] / len(tokens)
    return float(-(shares * np.log2(shares)).sum() / np.log2(len(tokens)))


@cache
def word_facts(folder: str) -> BatchMemo:
    """Per word its hash, its number of tokens in one vocabulary and its token ids in the other.

    One lookup gives all three, and all tasks of a worker share what it has seen.
    """
    import sentencepiece
    import tiktoken

    pieces = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder, "piece_bpe_32k.model"))
    with open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    several = tiktoken.Encoding("several_languages", pat_str=SPLIT_PATTERN,
                                mergeable_ranks=ranks, special_tokens={})

    def facts(words: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
        readable = [w.decode("utf-8", "replace") for w in words]
        for word, text, ids in zip(words, readable, pieces.encode(readable, num_threads=1)):
            yield xxhash.xxh3_64_intdigest(word), len(several.encode_ordinary(" " + text)), struct.pack(f"{len(ids)}H", *ids)

    return BatchMemo(facts, 600_000)


def _judge(text: bytes, facts: BatchMemo) -> tuple:
    words = text.split()
    n_words = len(words)
    hashes, alt_counts, pieces = zip(*facts.values_of(words)) if words else ((), (), ())
    word_chars = len(text.translate(None, _SPACES + _CONTINUATION))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    repeated = repeat_words(np.array(hashes, np.uint64))
    failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * n_words
    tokens = np.frombuffer(b"".join(pieces), np.uint16)
    alt_tokens = sum(alt_counts)
    per_token = word_chars / max(1, len(tokens))
    alt_per_token = word_chars / max(1, alt_tokens)
    in_bytes = (tokens >= _BYTE_TOKEN_IDS.start) & (tokens < _BYTE_TOKEN_IDS.stop)
    byte_share = np.count_nonzero(in_bytes) / max(1, len(tokens))
    entropy = _entropy(tokens)
    script = _script(text)
    band = BANDS[script]
    kept = (not failed
            and band.min_chars_per_token <= max(per_token, alt_per_token)
            and min(per_token, alt_per_token) <= band.max_chars_per_token
            and byte_share <= band.max_byte_share
            and entropy >= band.min_entropy)
    return (n_words, word_chars, n_symbols, dup_lines(text), repeated, failed, kept, script,
            len(tokens), per_token, alt_per_token, byte_share, entropy)


def judge_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document with its measures and verdict (``kept``), one row for each input row.

    ``tokenizer_dir`` holds the vocabulary files and must exist on every executor; it
    defaults to the environment variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    carried = [f for f in docs.schema if f.name not in MEASURES]
    names = [f.name for f in carried]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in carried]
                       + [f"{name} {kind}" for name, kind in MEASURES.items()])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        facts = word_facts(folder)
        for batch in slices(batches):
            rows = [_judge(text, facts) for text in texts(batch)]
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(list(c)) for c in columns)], [*names, *MEASURES])

    return docs.select(*[f"`{n}`" for n in names]).mapInArrow(judged, schema)
