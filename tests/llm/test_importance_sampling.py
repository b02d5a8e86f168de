"""Importance of documents against a plain computation; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from carelake.llm import importance_sampling as sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % sampling.BUCKETS for run in runs]


def plain(docs, target):
    found = [(i, *features(text)) for i, text in docs]
    raw, wanted = Counter(b for _, _, fs in found for b in fs), Counter(b for text in target for b in features(text)[1])
    s_all, t_all = raw.total() + sampling.BUCKETS, wanted.total() + sampling.BUCKETS
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((raw[b] + 1) * t_all))) for b in raw}
    rows = []
    for i, n, fs in found:
        uniform = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in fs)
        rows.append((i, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), n))
    able = sorted((r for r in rows if r[4] >= sampling.MIN_WORDS), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[:len(able) * sampling.DRAWN_PERCENT // 100])}
    return {(*r[:4], ranks.get(r[0])) for r in rows}


def corpus():
    draw = random.Random(3)
    words = ["the", "The", "of", "été", "x1", "naïve", "cat", "sat", "z" * 70, "y" * 700]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([5, 19, 20, 60])))) for i in range(400)]
    return docs + [(1000, None), (1001, ""), (1002, " .,;"), (1003, "a" * 200_000 + " the " + "b" * 100_001), (1004, "the cat")]


def test_weights_scores_and_ranks_equal_a_plain_computation(spark):
    docs, target = corpus(), ["The cat sat", None, "été of the cat", ""]
    table = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, part int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = {tuple(r) for r in sampling.draw_like_target(table, wanted).collect()}
    assert got == plain(docs, target)


def test_head_changes_no_feature():
    docs = [WORD.findall(text or "") for _, text in corpus()]
    docs = [[word.encode() for word in words] for words in docs]
    results = []
    for head in ([], [b"the", b"cat"], [b"the", b"of", "été".encode(), b"z" * 70, b"y" * 700]):
        vocabulary = sampling.HeadVocabulary(head)
        buckets, owners = vocabulary.features(docs, vocabulary.memo())
        results.append(Counter(zip(owners.tolist(), buckets.tolist())))
    assert results[0] == results[1] == results[2]


def test_frequent_terms_come_from_all_documents(spark):
    rows = [("rare" + str(i) + " common other common",) for i in range(300)]
    assert sampling.frequent_terms(spark.createDataFrame(rows, "text string"), 2) == [b"common", b"other"]


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "one two three"), (5, "one " * 30), (5, "one " * 30)], "doc_id long, text string")
    none = docs.limit(0)
    assert sampling.draw_like_target(none, docs).count() == 0
    assert sampling.draw_like_target(docs, none).count() == 3
