"""Words, word hashes and word shingles inside Arrow batches.

A word is a run of characters other than space and the ASCII controls tab to carriage
return, which is how ``bytes.split`` cuts UTF-8 text. Lower-casing touches A-Z only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_WORDS = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class WordMemo(dict):
    """What ``make`` gives for a word, remembered for the most recent ``bound`` words."""

    def __init__(self, make: Callable[[bytes], object], bound: int = 500_000):
        super().__init__()
        self._make = make
        self._bound = bound

    def __missing__(self, word: bytes):
        if len(self) >= self._bound:
            self.clear()
        made = self[word] = self._make(word)
        return made


class BatchMemo(dict):
    """What ``make_all`` gives for lists of words, remembered for about ``bound`` words.

    Encoders are much faster for many words in one call. A memo that a module keeps also
    serves the later tasks of its worker.
    """

    def __init__(self, make_all: Callable[[list[bytes]], Iterable], bound: int = 1_000_000):
        super().__init__()
        self._make_all = make_all
        self._bound = bound

    def values_of(self, words: list[bytes]) -> list:
        """The value of each word in text order."""
        values = list(map(self.get, words))
        if None in values:
            new = list({word for word, value in zip(words, values) if value is None})
            if len(self) + len(new) > self._bound:
                self.clear()
                new = list(set(words))
            self.update(zip(new, self._make_all(new)))
            values = list(map(self.__getitem__, words))
        return values


def hash_memo() -> WordMemo:
    """64-bit hashes of words, the same in every process."""
    return WordMemo(xxhash.xxh3_64_intdigest)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column; a null counts as an empty text."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def word_hashes(text: bytes, memo: WordMemo) -> np.ndarray:
    """One hash per word of an already lower-cased text, in text order."""
    words = text.split()
    return np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> _HALF)) * _MIX
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def shingle_hashes(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash per window of ``width`` words; a shorter text is one window, no words none."""
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    rolled = np.full(count, width, np.uint64)
    for k in range(width):
        rolled = rolled * _FACTOR + words[k:k + count]
    return mixed(rolled)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is derived from them stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
