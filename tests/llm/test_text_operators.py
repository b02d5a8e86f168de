"""The text operators against brute force, exact round trips and held-out labels.

All texts, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelake.llm import (
    decontamination, language_model, quality_classifier, quality_rules, secrets, shingle_join, source_mix,
    surrogates, token_files, toxicity)

WORDS = [f"{a}{b}" for a in ("ba", "ko", "mi", "tu", "sel", "nor") for b in ("ra", "len", "dos", "ti", "vam", "quo")]


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(WORDS) + str(draw.choice("aeiou")) for _ in range(n)]


def odd_documents(spark, extra: str = ""):
    """Nulls, empty and blank texts, a repeated id, a long text, and near and exact copies."""
    base = prose(1, 60)
    near = base[:30] + ["changed"] + base[31:]
    far = base[:10] + prose(2, 50)
    rows = [(1, " ".join(base)), (2, " ".join(near).upper()), (3, " ".join(far)), (4, " ".join(base)), (5, None),
            (6, ""), (7, " \t\n"), (8, "two words"), (9, "two words"), (10, " ".join(prose(3, 20_000))), (11, "é ñ")]
    docs = spark.createDataFrame([(i, t, "s" if i % 3 else None, 0) for i, t in rows],
                                 "doc_id long, text string, source string, size int")
    return docs.withColumnRenamed("size", extra) if extra else docs


def links(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicate_groups_equal_brute_force(spark):
    draw = random.Random(5)
    texts = {r.doc_id: r.text for r in odd_documents(spark).collect()}
    for family in range(6):
        base = prose(100 + family, draw.choice([6, 25, 80]))
        for k in range(12):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = f"edit{draw.randrange(9)}"
            texts[1000 + 20 * family + k] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicate_groups(docs).collect()}
    assert got == links(texts)
    assert shingle_join.near_duplicate_groups(docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, scratch):
    docs = odd_documents(spark, "frame")
    index = token_files.write_token_files(docs, f"{scratch}/ids")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {r.doc_id: r for r in token_files.read_token_files(index).collect()}
    start = 0
    for row in docs.orderBy("doc_id").collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert np.frombuffer(got[row.doc_id].ids, "<u4").tolist() == ids
        assert (got[row.doc_id].start, got[row.doc_id].n_tokens) == (start, len(ids))
        start += len(ids)
    one = token_files.read_token_files(index.where("doc_id = 8")).first()
    path = one.path
    held = bytearray(open(path, "rb").read())
    held[5] ^= 255
    broken = f"{scratch}/damaged.ids.zst"
    open(broken, "wb").write(held)
    with pytest.raises(Exception):
        token_files.TokenFile(broken).frame(0)


def test_source_mix_reaches_its_targets(spark):
    sizes = random.Random(3)
    rows = [(i, " ".join(["w"] * sizes.randrange(1, 60)), ["a", "b", "c", "d", None][i % 5 if i % 3 else 0])
            for i in range(1500)] + [(9000, None, "a"), (9001, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mix.mix_sources(docs).collect()
    assert sorted(map(str, mix)) == sorted(map(str, source_mix.mix_sources(docs).collect()))
    assert len(mix) == len(rows) and all(r.taken <= 2 * r["size"] for r in mix)
    total = sum(r["size"] for r in mix)
    targets = {r.source: (r.source_size, r.target) for r in mix}
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * total)
    weights = dict(zip(["a", "b", "c", "d", "e", None], [5, 2, 1, 5, 2, 1]))
    level = max(t / weights[s] for s, (size, t) in targets.items() if t < 2 * size)
    for source, (size, target) in targets.items():
        assert target == pytest.approx(min(2 * size, level * weights[source]))
        assert abs(sum(r.taken for r in mix if r.source == source) - target) <= 60
    again = source_mix.repeat_documents(docs, source_mix.mix_sources(docs))
    assert again.columns == docs.columns and again.count() == sum(r.copies for r in mix)


def test_rows_without_an_id_or_with_a_repeated_one_are_mixed_and_deduplicated(spark):
    texts = [" ".join(prose(700 + k, 20 + k)) for k in range(40)]
    rows = ([(None, t, "a") for t in texts[:20]] + [(7, t, "b") for t in texts[20:30]] + [(8, texts[30], "b")] * 5
            + [(k, t, "a") for k, t in enumerate(texts[31:], 100)] + [(9, None, "a")] * 2)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mix.mix_sources(docs)
    wanted = Counter()
    for row in mix.join(docs.withColumn("row_key", source_mix.row_key()).dropDuplicates(["row_key"]).select("row_key", "text"),
                        "row_key").collect():
        wanted[row.doc_id, row.text] += row.copies
    assert Counter((r.doc_id, r.text) for r in source_mix.repeat_documents(docs, mix).collect()) == +wanted
    near = " ".join([*texts[0].split(), "more"])
    docs = docs.unionByName(spark.createDataFrame([(None, near, "c"), (3, texts[1], "c")], docs.schema))
    kept = Counter((r.doc_id, r.text) for r in shingle_join.without_near_duplicates(docs).collect())
    assert kept.pop((None, near), 0) + kept.pop((None, texts[0]), 0) == 1
    assert kept == Counter({(3 if t == texts[1] else i, t): 1 for i, t, _ in rows if t and t != texts[0]} | {(9, None): 2})


def test_language_model_sums_to_one_and_counts_exactly(spark):
    docs = odd_documents(spark)
    model = language_model.train(docs)
    counts = Counter(w for r in docs.collect() for w in [*(r.text or "").encode().lower().split(), "end"])
    n, v = sum(counts.values()), len(counts)
    for row in language_model.score_texts(docs, model).join(docs, "doc_id").collect():
        words = [*(row.text or "").encode().lower().split(), "end"]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), len(words), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
    small = language_model.train(spark.createDataFrame([(1, "a b a b c"), (2, "b c a")], "doc_id int, text string"))
    facts, _ = language_model.KnownWords(small.words, small.follows).tokens(pa.RecordBatch.from_pydict({"text": ["a b c x y"]}))
    known = dict(zip([*"abcxy", "end"], facts))
    for before in "abx":
        pairs = [np.stack([known[before], known[w]]) for w in ("a", "b", "c", "end", "y")]
        first = small.score(pairs[0][:1], np.array([1]))[2][0]
        assert sum(10 ** (small.score(p, np.array([2]))[2][0] - first) for p in pairs) == pytest.approx(1)


def test_counts_beyond_32_bits_stay_exact(scratch):
    keys, counts = np.array([3, 9, 2**63], np.uint64), np.array([3_000_000_000, 7, 1], np.uint64)
    blocks = language_model._dealt(keys, counts, np.zeros(3, np.int64)).to_pandas()
    keys, counts = language_model._summed(pd.concat([blocks, blocks]))
    table = language_model.SortedTable(scratch, [language_model._save(scratch, keys)], [3],
                                       [language_model._save(scratch, language_model._narrow(counts))])
    ranks, found = table.find(np.array([2**63, 3, 4], np.uint64))
    assert ranks.tolist() == [2, 0, -1] and found[:, 0].tolist() == [2, 6_000_000_000, 0]


def test_long_texts_are_cut_off_from_others():
    batch = pa.RecordBatch.from_pydict({"text": ["a", None, "b" * 20_000_000, "c", "d" * 9_000_000, "e" * 9_000_000]})
    assert [b.num_rows for b in language_model._slices([batch])] == [2, 1, 2, 1]


def test_tokens_are_cut_and_lowered_like_bytes():
    odd = ["A b", "  x\x0b\x1fY\x85 É\u00a0é \r\n", "", None, " \t ", "q\x00r \x1c"]
    hashes, places, lengths = language_model._tokens(pa.RecordBatch.from_pydict({"text": odd}))
    split = [(t or "").encode().lower().split() for t in odd]
    assert lengths.tolist() == [len(words) + 1 for words in split]
    assert hashes[places].tolist() == [
        h for words in split for h in [*map(xxhash.xxh3_64_intdigest, words), int(language_model.END)]]


def test_scoring_many_texts_at_once_takes_little_memory(spark):
    model = language_model.train(spark.createDataFrame([(1, "a b a b c"), (2, "b c a")], "doc_id int, text string"))
    batch = pa.RecordBatch.from_pydict({"doc_id": range(3000), "text": ["a b c x " * 600] * 3000})
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in language_model._scored(model, iter([batch]))) == 3000
        assert tracemalloc.get_traced_memory()[1] < 300_000_000
    finally:
        tracemalloc.stop()


def kneser_ney(texts: list[list[str]], order: int):
    """Probability of a word after a history, by plain recursion over counted tuples."""
    grams = [Counter() for _ in range(order + 1)]
    for words in texts:
        padded = ["<s>"] * (order - 1) + words + ["end"]
        for at in range(order - 1, len(padded)):
            grams[order][tuple(padded[at - order + 1:at + 1])] += 1
    for n in range(order - 1, 0, -1):
        grams[n] = Counter(g[1:] for g in grams[n + 1])
    discounts = [language_model._discounts(np.array([sum(c == k for c in g.values()) for k in (1, 2, 3, 4)])) for g in grams]

    def probability(word: str, history: tuple) -> float:
        n = len(history) + 1
        after = [c for g, c in grams[n].items() if g[:-1] == history]
        lower = probability(word, history[1:]) if history else 1 / (len(grams[1]) + 1)
        if not after:
            return lower
        count = grams[n][(*history, word)]
        taken = sum(discounts[n][min(c, 3)] for c in after)
        return (count - discounts[n][min(count, 3)] + taken * lower) / sum(after)

    return probability


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_uses_all_words_of_its_order(spark, order):
    draw = random.Random(order)
    texts = [draw.choices("abcdef", weights=[9, 5, 3, 2, 1, 1], k=draw.randrange(12)) for _ in range(60)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    probability = kneser_ney(texts[:40], order)
    model = language_model.train(docs.where("doc_id < 40"), order)
    for row in language_model.score_texts(docs, model).collect():
        padded = ["<s>"] * (order - 1) + texts[row.doc_id] + ["end"]
        wanted = sum(math.log10(probability(padded[at], tuple(padded[at - order + 1:at])))
                     for at in range(order - 1, len(padded)))
        assert row.score == pytest.approx(wanted)


def test_benchmark_passages_are_found_and_clean_text_is_kept(spark):
    items = {k: prose(500 + k, 25 + k) for k in range(20)} | {50: ["short", "item"]}
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()] + [(99, None)], "item_id int, text string")
    edited = items[3][:1] + ["other"] + items[3][2:]
    rows = [(1, " ".join(prose(7, 40) + items[2] + prose(8, 40)).upper()), (2, " ".join(prose(9, 30) + edited)),
            (3, " ".join(prose(10, 300))), (4, None), (5, ""), (6, " ".join(prose(11, 9) + items[4][:10])), (7, "a short item b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 2), (2, 3), (7, 50)}
    assert {r.doc_id for r in decontamination.without_benchmark_passages(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_edited_copies_of_repeated_items_are_found_for_any_block_size(spark, monkeypatch):
    twice, passage = prose(601, 60), prose(602, 60)
    items = [(1, twice), (2, twice)] + [(10 + k, passage + prose(610 + k, 6)) for k in range(10)]
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items], "item_id int, text string")
    changed = lambda words: " ".join([*words[:30], "changed", *words[31:]])
    docs = spark.createDataFrame([(1, changed(twice)), (2, changed(items[5][1])), (3, " ".join(prose(630, 90)))],
                                 "doc_id long, text string")
    for size in (32_000_000, 500):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", size)
        found = decontamination.benchmark_matches(docs, benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (1, 2), (2, 13)}


def test_fingerprints_within_the_radius_are_always_found():
    draw = random.Random(1)
    index = decontamination.ItemIndex([(1, " ".join(prose(1, 30)))])
    for _ in range(300):
        near = index.prints[0]
        for bit in draw.sample(range(64), draw.randrange(decontamination.RADIUS + 1)):
            near ^= 1 << bit
        assert any(0 in table.get(value, ()) for table, value in zip(index.tables, index._cut(near)))


def test_quality_measures_equal_plain_counts(spark):
    line = "alpha beta gamma delta epsilon"
    rows = [(1, f"{line}\n{line}\n\n  \n{line} # <é>"), (2, None), (3, " ".join(prose(4, 200)) + "."), (4, "x")]
    got = {r.doc_id: r for r in quality_rules.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_symbols, got[1].n_dup_lines, got[1].n_repeat_words) == (17, 3, 1, 15)
    assert got[1].word_chars == 3 * (len(line) - 4) + 4 and got[1].base_failed
    assert got[3].kept and not got[2].kept and got[2].n_words == 0 and not got[4].kept


def test_clean_tables_code_and_capitals_are_kept(spark):
    table = "\n".join(f"| {city} | {n} | {land} |" for city, n, land in [
        ("Vienna", 1982, "Austria"), ("Lisbon", 545, "Portugal"), ("Oslo", 709, "Norway"), ("Riga", 605, "Latvia")])
    code = "if (a && b) { total = total * rate; } else { *next = &items[count]; } # close <b>the</b> list"
    notice = "PLEASE KEEP THIS DOOR CLOSED AT ALL TIMES BECAUSE THE ALARM WILL SOUND"
    docs = spark.createDataFrame(list(enumerate([table, code, notice])), "doc_id long, text string")
    assert all(r.kept for r in quality_rules.judge_documents(docs).collect())


def test_nearest_examples_equal_a_full_scan():
    draw = random.Random(2)
    texts = [" ".join(draw.choices(WORDS[(n % 2) * 4:][:24 + n % 9], k=draw.randrange(1, 60))).encode() for n in range(400)]
    texts[7] = texts[8] = b"Rare, words; only"
    vocabulary = toxicity.Vocabulary(texts)
    counts = list(map(vocabulary.counter(), texts))
    held = np.bincount(np.concatenate([words for words, _ in counts]), minlength=len(vocabulary.words))
    index = toxicity.ExampleIndex(list(range(400)), np.array([0, 1] * 200), counts, held, 400)
    vectors = [dict(zip(words.tolist(), index.vector(words, times))) for words, times in counts]
    for n, mine in enumerate(vectors[:60]):
        near, similar = index.nearest(*counts[n])
        full = {i: sum(mine[w] * v for w, v in vector.items() if w in mine) for i, vector in enumerate(vectors)}
        best = sorted((v for v in full.values() if v > 0), reverse=True)[:toxicity.NEIGHBOURS]
        assert np.allclose(similar, best) and np.allclose(similar, [full[index.ids[i]] for i in near])


def test_common_words_are_not_looked_up_example_by_example(monkeypatch):
    draw = random.Random(6)
    texts = [" ".join(draw.choices(WORDS, k=30) + [f"rare{int(draw.paretovariate(0.5)) % 3000}" for _ in range(6)]).encode() for _ in range(600)]
    vocabulary = toxicity.Vocabulary(texts)
    counts = list(map(vocabulary.counter(), texts))
    held = np.bincount(np.concatenate([words for words, _ in counts]), minlength=len(vocabulary.words))
    index = toxicity.ExampleIndex(list(range(600)), np.array([0, 1] * 300), counts, held, 600)
    vectors = np.zeros((600, len(held)))
    for vector, (words, times) in zip(vectors, counts):
        vector[words] = index.vector(words, times)
    looked_up, ranges = [], toxicity._ranges
    monkeypatch.setattr(toxicity, "_ranges", lambda starts, ends: looked_up.append((ends - starts).sum()) or ranges(starts, ends))
    for n, full in enumerate(vectors @ vectors.T):
        near, similar = index.nearest(*counts[n])
        assert np.allclose(similar, np.sort(full)[::-1][:toxicity.NEIGHBOURS]) and np.allclose(similar, full[[index.ids[i] for i in near]])
    shared_words = sum(held[words].sum() for words, _ in counts)
    assert sum(looked_up) < 0.1 * shared_words


def test_toxicity_of_odd_texts_and_without_examples(spark):
    # The texts and labels are made up for the test.
    rows = [(n, f"{'vile grim' if n % 2 else 'calm mild'} word{n % 7} other{n % 5}", n % 2) for n in range(80)]
    docs = spark.createDataFrame([(n, text) for n, text, _ in rows] + [(900, None), (901, ""), (902, "unseen"), (None, "VILE grim!"),
                                                                       (3, "calm mild"), (904, "vile " * 30_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, label) for n, _, label in rows] + [(900, 0), (None, 1), (5, None)], "doc_id long, label int")
    got = sorted((r.doc_id or -1, r.score, len(r.evidence)) for r in toxicity.score_toxicity(docs, labels).collect())
    scores = {i: s for i, s, _ in got}
    assert len(got) == 86 and all(0 <= s <= 1 for _, s, _ in got)
    assert min(scores[-1], scores[904], scores[1]) > 0.7 > 0.3 > max(scores[900], scores[901], scores[2])
    renumbered = toxicity.score_toxicity(docs.selectExpr("1000 - doc_id as doc_id", "text"), labels.selectExpr("1000 - doc_id as doc_id", "label"))
    assert sorted(r.score for r in renumbered.collect()) == pytest.approx(sorted(s for _, s, _ in got))
    for some, known in ((docs, labels.limit(0)), (docs.limit(0), labels)):
        assert all(r.score == 0 for r in toxicity.score_toxicity(some, known).collect())


def test_classifiers_hold_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    split = "doc_id % 3 = 0"
    toxic = toxicity.score_toxicity(docs, labels.where(f"not {split}").selectExpr("doc_id", "toxic as label"))
    good = quality_classifier.score_quality(docs, labels.where(f"not {split} and quality = 1"))
    for scores, label in ((toxic, "toxic"), (good, "quality")):
        rows = scores.join(labels, "doc_id").where(split).select("score", label).collect()
        high, low = [[r.score for r in rows if r[label] == y] for y in (1, 0)]
        wins = np.mean([(a > b) + 0.5 * (a == b) for a in high for b in low])
        assert wins > 0.9


def test_surrogates_keep_format_and_identity(spark):
    rows = [(1, "Mr John Smith, a.b@c.org, 4111111111111111."), (2, "a.b@c.org at 10.1.2.3 or +1 (988) 555-2485"),
            (3, None), (4, ""), (5, "plain 12"), (5, "mail a.b@c.org")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = surrogates.replace_identifiers(docs, "key").collect()
    text = " ".join(r.text or "" for r in got)
    assert not any(v in text for v in ("Smith", "a.b@c.org", "4111111111111111", "10.1.2.3", "555-2485"))
    mails = {w.strip(".,") for w in text.split() if "@" in w}
    assert len(mails) == 1 and "plain 12" in text and sum(r.n_replaced for r in got) == 7
    assert sorted(map(str, got)) == sorted(map(str, surrogates.replace_identifiers(docs, "key").collect()))
    many = spark.range(600).selectExpr("concat('Mrs Anna Name', translate(cast(id as string), '0123456789', 'abcdefghij')) as value")
    table = surrogates.surrogate_table(many, "key")
    assert table.select("surrogate").distinct().count() == 600


def test_all_mentions_of_a_person_or_number_agree(spark):
    # People and numbers are made up for the test.
    rows = [(1, "Mr John Smith called. Later John Smith left; Smith's car stayed."), (2, "Mr. John Smith and Dr Smith"),
            (3, "Prof. Dr. Jane Miller, 988-555-2485"), (4, "call (988) 555-2485 or 4111 1111 1111 1111"),
            (5, "4111111111111111"), (6, "a smith named Smith")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_identifiers(docs, "key").collect()}
    given, surname = got[1].text.split(" called")[0].split()[1:]
    assert got[1].text == f"Mr {given} {surname} called. Later {given} {surname} left; {surname}'s car stayed."
    assert got[2].text == f"Mr. {given} {surname} and Dr {surname}" and got[1].n_replaced == 4
    assert "Jane" not in got[3].text and "Miller" not in got[3].text and got[6].text == rows[5][1]
    digits = {i: "".join(filter(str.isdigit, r.text)) for i, r in got.items()}
    assert digits[4] == digits[3] + digits[5] and digits[5] != "4111111111111111"


def test_addresses_of_every_script_and_length_get_surrogates(spark):
    mails = ["张三@公司.中国", "محمد@شركة.مصر", "ՀԱՅ@ՏՈՒՆ.հայ", "٣٤@٥٦.مصر", "_@-.com"]
    short = [f"{a}@{b}.org" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    table = surrogates.surrogate_table(spark.createDataFrame([(m,) for m in mails + short], "value string"), "key")
    got = {r.value: r.surrogate for r in table.collect()}
    assert len(set(got.values())) == len(mails + short) and not set(got) & set(got.values())
    for mail in mails[:4]:
        assert mail.split("@")[0] not in got[mail] and got[mail].endswith(mail[mail.rindex("."):])


def test_secret_scan_learns_from_labelled_findings(spark):
    draw = random.Random(4)
    runs = ["".join(draw.choices("0123456789abcdef", k=32)) for _ in range(120)]
    rows = [(i, f"the {'password is' if i % 2 else 'md5 checksum'} {run} here") for i, run in enumerate(runs)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    findings = secrets.find_candidates(docs)
    labelled = findings.where("doc_id < 80").selectExpr("*", "cast(doc_id % 2 as int) as label")
    dictionary = spark.createDataFrame([("the",)], "entry string")
    got = secrets.scan_secrets(docs, labelled, dictionary).where("doc_id >= 80").collect()
    assert len(got) == 40 and all(r.is_secret == bool(r.doc_id % 2) for r in got)


def test_values_after_credential_words_are_candidates(spark):
    # Made up for the test; none of these was ever a credential.
    wanted = {1: ("password: Tr0ub4dor&3 then", ["Tr0ub4dor&3"]), 2: ('{"token":"ab!9x","user":"someone"}', ["ab!9x"]),
              3: ("DB_PASSWORD=hunter-two.", ["hunter-two"]), 4: ("the password is s3cr3t here", ["s3cr3t"]),
              5: ("a token of thanks in 2024", []), 6: ('api_key = "0123456789abcdef0123"', ["0123456789abcdef0123"]),
              7: ("secret: a1$" + "b2" * 10, ["a1$" + "b2" * 10]), 8: ("id 0123456789abcdef0123 only", ["0123456789abcdef0123"])}
    docs = spark.createDataFrame([(i, text) for i, (text, _) in wanted.items()], "doc_id long, text string")
    got = {i: [] for i in wanted}
    for row in secrets.find_candidates(docs).collect():
        got[row.doc_id].append(row.value)
    assert got == {i: values for i, (_, values) in wanted.items()}


def test_secret_scan_reads_the_word_after_a_finding(spark):
    draw = random.Random(6)
    # Made up for the test: random digits, called a credential or a digest afterwards.
    rows = [(i, f"so {''.join(draw.choices('0123456789abcdef', k=32))} {'credential' if i % 2 else 'checksum'}")
            for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = secrets.find_candidates(docs).where("doc_id < 80").selectExpr("*", "cast(doc_id % 2 as int) as label")
    got = secrets.scan_secrets(docs, labelled, spark.createDataFrame([("the",)], "entry string")).where("doc_id >= 80")
    assert all(r.is_secret == bool(r.doc_id % 2) for r in got.collect())


def test_bands_drop_text_that_nobody_wrote(spark):
    draw = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"

    def runs(alphabet: str) -> str:
        return " ".join("".join(draw.choices(alphabet, k=draw.randint(3, 10))) for _ in range(200))

    written = ("The members agreed to put off the vote until the next session, since several residents had asked "
               "for more time to read the plans for the new road and its bridge.")
    junk = {"letters": runs(letters), "keyboard": runs("asdfghjkl"), "mixed": runs(letters + letters.upper() + "0123456789"),
            "base64": "\n".join(base64.b64encode(draw.randbytes(57)).decode() for _ in range(30)),
            "digests": " ".join(draw.randbytes(16).hex() for _ in range(60)), "cyrillic": runs("бвгджзклмнпрстфхцчшщаеиоуыэюя"),
            "misread": written.translate({ord("e"): "é", ord("a"): "ä"}).encode().decode("latin1")}
    good = {"english": written, "russian": "Комитет собрался во вторник, чтобы обсудить предложенные изменения в бюджете, "
            "и после долгих споров члены согласились отложить голосование.",
            "code": "def main(args):\n    for name in args.files:\n        with open(name) as lines:\n            print(len(lines), name)"}
    docs = spark.createDataFrame([*junk.items(), *good.items()], "doc_id string, text string")
    kept = {r.doc_id for r in quality_rules.judge_documents(docs).where("kept").collect()}
    assert kept == set(good)


def test_a_source_with_one_long_document_comes_near_its_target(spark):
    rows = [(1, "word " * 1000, "single")] + [(n, "word " * 10, "many") for n in range(2, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mix.mix_sources(docs, weights=(4, 1), total_ratio=0.999)
    sums = {r.source: (r.taken, r.target) for r in mix.groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    assert 990 < sums["single"][1] < 1000 and sums["single"][0] == 1000
    assert abs(sums["many"][0] - sums["many"][1]) <= 10


def test_preferred_documents_are_taken_more_often(spark):
    docs = spark.createDataFrame([(n, "word " * (2 if n % 2 else 200), "s") for n in range(2000)],
                                 "doc_id long, text string, source string")
    mix = source_mix.mix_sources(docs, total_ratio=0.5, preference=source_mix.fuller_texts())
    taken = {r.size: r.share for r in mix.groupBy("size").agg(F.avg("copies").alias("share")).collect()}
    assert taken[200] > 1.5 * taken[2] > 0


def test_columns_of_any_name_pass_through(spark):
    extra = ["row", "row_key", "each", "rest", "row_number", "names", "other", "found", "found_in", "col"]
    rows = [(1, "Mr John Smith wrote a few more words here today", "s", 5), (None, "two words", None, 6), (3, "two words", "s", 7),
            (3, "other words", "s", 8)]
    docs = spark.createDataFrame([(*row, *row[-1:] * (len(extra) - 1)) for row in rows],
                                 "doc_id long, text string, source string, " + ", ".join(f"`{c}` int" for c in extra))
    replaced = surrogates.replace_identifiers(docs, "key")
    single = shingle_join.without_near_duplicates(docs)
    repeated = source_mix.repeat_documents(docs, source_mix.mix_sources(docs, total_ratio=2.0))
    assert replaced.columns == [*docs.columns, "n_replaced"]
    assert single.columns == repeated.columns == docs.columns
    for result, expected in ((replaced, [5, 6, 7, 8]), (single, [5, 7, 8]), (repeated, None)):
        found = result.collect()
        assert all(len({r[c] for c in extra}) == 1 for r in found)
        assert expected is None or sorted(r["each"] for r in found) == expected
